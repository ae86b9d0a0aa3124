"""Sinks: parallel file output, keyed tables with last-write-wins, and
exactly-once appends from replayable micro-batches.

Keyed tables are folders of Parquet files, one sub-folder per written batch
(``batch=<id>``). A batch is written with ``mode("overwrite")`` into its own
folder, so a replayed batch replaces itself instead of adding rows, and a
reader resolves each key to its latest row. ``compact`` folds the batches
into one snapshot when the folder grows. Everything is written by the
executors in parallel; nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"


def write_csv(df: DataFrame, path: str) -> None:
    """Headerless CSV files, one per task; a null becomes an empty field.

    Values are written as they are: Spark would trim surrounding spaces by
    default, which would change plates that carry a trailing space.
    """
    (df.write.mode("overwrite").option("header", "false").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("header", "false")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write one micro-batch into the keyed table; a replay overwrites the same batch."""
    df.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/{BATCH}={int(batch_id)}")


def stored(rows: DataFrame, table_path: str, run_no: int = 0) -> DataFrame:
    """``rows`` as one run's batch of a table, read back; the same run again overwrites it."""
    write_batch(rows, table_path, run_no)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{table_path.rstrip('/')}/{BATCH}={int(run_no)}")


def table_exists(spark: SparkSession, table_path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(table_path)
    return p.getFileSystem(conf).exists(p)


def read_batches(spark: SparkSession, table_path: str) -> DataFrame:
    """All rows of a keyed table with their ``batch`` number."""
    return spark.read.parquet(table_path)


def batch_before(spark: SparkSession, table_path: str, batch_id: int) -> DataFrame | None:
    """The last batch written before ``batch_id``; None if there is none."""
    if not table_exists(spark, table_path):
        return None
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [f.getPath().getName() for f in listed]
    earlier = [n for name in names if name.startswith(f"{BATCH}=") and (n := int(name.split("=")[1])) < batch_id]
    return spark.read.parquet(f"{table_path.rstrip('/')}/{BATCH}={max(earlier)}") if earlier else None


def latest_by_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row last in ``order`` (a grouped ``max_by``)."""
    values = [c for c in rows.columns if c not in keys]
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    best = F.max_by(F.struct(*values), ordering).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])


def read_latest(spark: SparkSession, table_path: str, keys: Sequence[str],
                order: Sequence[str | Column] = (BATCH,)) -> DataFrame:
    """The keyed table as a reader sees it: the latest row per key (default: latest batch)."""
    return latest_by_key(read_batches(spark, table_path), keys, order).drop(BATCH)


def compact(spark: SparkSession, table_path: str, keys: Sequence[str], into: str,
            order: Sequence[str | Column] = (BATCH,)) -> None:
    """Fold all batches into one snapshot folder ``into`` (kept as batch 0 there)."""
    latest = latest_by_key(read_batches(spark, table_path), keys, order)
    latest.drop(BATCH).write.mode("overwrite").parquet(f"{into.rstrip('/')}/{BATCH}=0")


def merge_keyed(existing: DataFrame, staged: DataFrame, keys: Sequence[str],
                existing_rank: Sequence[str | Column]) -> DataFrame:
    """Upsert ``staged`` into ``existing``: a staged row replaces every existing
    row of its key; keys without a staged row keep their top row by
    ``existing_rank``. Running the merge again with the same staged rows
    gives the same result.
    """
    rank = F.struct(*[F.col(c) if isinstance(c, str) else c for c in existing_rank])
    old = existing.withColumn("_prio", F.lit(0)).withColumn("_rank", rank)
    new = staged.withColumn("_prio", F.lit(1)).withColumn("_rank", F.lit(None).cast(old.schema["_rank"].dataType))
    both = old.unionByName(new, allowMissingColumns=True)
    values = [c for c in both.columns if c not in keys and c not in ("_prio", "_rank")]
    best = F.max_by(F.struct(*values), F.struct("_prio", "_rank")).alias("_best")
    return both.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])


def id_ranges(lo: int, hi: int, n: int) -> list[tuple[int, int, int]]:
    """``(k, low, high)`` of ``n`` contiguous ranges ``low < id <= high`` over ``(lo, hi]``.

    Each range is ``floor((hi - lo) / n)`` wide; the last takes the remainder.
    """
    w = (hi - lo) // n
    out = []
    for k in range(n):
        low = lo + k * w
        high = hi if k == n - 1 else lo + (k + 1) * w
        out.append((k, low, high))
    return out


def scan_id_ranges(load, id_col: str, lo: int, hi: int, n: int) -> DataFrame:
    """Read ``(lo, hi]`` as ``n`` range scans, each its own task set, tagged ``range_no``.

    ``load()`` returns the source DataFrame; each range's filter is pushed
    into its scan (Parquet row-group statistics or a JDBC ``WHERE``), so
    every range reads only its own rows.
    """
    parts = []
    for k, low, high in id_ranges(lo, hi, n):
        rows = load().where((F.col(id_col) > F.lit(low)) & (F.col(id_col) <= F.lit(high)))
        parts.append(rows.select(F.lit(k).cast("int").alias("range_no"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def jdbc_range_predicates(id_col: str, lo: int, hi: int, n: int) -> list[str]:
    """``WHERE`` clauses for ``spark.read.jdbc(predicates=...)``: one partition per range."""
    return [f"{id_col} > {low} AND {id_col} <= {high}" for _, low, high in id_ranges(lo, hi, n)]


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, id_col: str, lo: int, hi: int, n: int,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Parallel JDBC scan, one connection per id range."""
    return spark.read.jdbc(url, table, predicates=jdbc_range_predicates(id_col, lo, hi, n),
                           properties=properties or {})


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                properties: dict[str, str] | None = None) -> None:
    """Insert rows in batches of ``batch_size`` from every task in parallel."""
    (df.write.mode("append").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties or {}))
