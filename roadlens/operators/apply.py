"""Running a caller's own logic across a table.

* ``map_with_resource``: a function over each task's rows, with setup and
  teardown once per task and the task's index (``mapInPandas``).
* ``window_function``: a function over all rows of one key and window.
* ``grouped_map``: the engine of both: groups clustered and sorted, walked
  by one ``mapInPandas`` pass per partition.
* ``window_aggregate``: an incremental aggregate given as Spark aggregate
  expressions, finished with the key and window bounds; it stays JVM-side
  with partial aggregation, the fast path whenever the logic is a fold.
* ``cogroup_windows``: a function over both inputs' rows of one key and
  window, either side possibly empty (a tagged union, grouped).

A group handed to a Python function is held in one task, so
``window_function`` and ``cogroup_windows`` suit windows whose rows per key
are bounded by the window length; folds belong in ``window_aggregate``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_with_resource(df: DataFrame, setup: Callable[[int], object],
                      fn: Callable[[object, int, pd.DataFrame], pd.DataFrame],
                      teardown: Callable[[object], None], schema: T.StructType | str) -> DataFrame:
    """Apply ``fn(resource, task_index, batch)`` to every Arrow batch of each task.

    ``setup(task_index)`` opens the resource once per task before the first
    batch; ``teardown(resource)`` runs after the last one, also on failure.
    ``fn`` may return more or fewer rows than it gets.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        ctx = TaskContext.get()
        index = ctx.partitionId() if ctx is not None else 0
        resource = setup(index)
        try:
            for batch in batches:
                yield fn(resource, index, batch)
        finally:
            teardown(resource)

    return df.mapInPandas(run, schema)


def grouped_map(df: DataFrame, group_cols: Sequence[str],
                fn: Callable[..., Iterable[tuple] | pd.DataFrame], schema: T.StructType | str,
                order_cols: Sequence[str] = (), views: Sequence[Sequence[str]] | None = None) -> DataFrame:
    """Call ``fn(group_key, rows)`` once per group, many groups per Python call.

    With ``views``, lists of columns, ``fn`` gets the rows once for each list,
    with these columns only. They are picked once per batch, as picking
    columns of every small group would take longer than most functions.

    Rows are hash-partitioned on the group columns and sorted within each
    partition, then one ``mapInArrow`` pass walks the groups in order; a
    group cut by a batch boundary is carried into the next batch. This
    avoids the per-group round trip of ``applyInPandas``, which dominates
    when groups are small and many. Integer columns with nulls arrive as
    Python ints (not float64), so nullable 64-bit ids stay exact. ``fn`` returns output rows as tuples in
    schema order (cheapest) or as a DataFrame.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    cols = list(group_cols)
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    out_cols = out_schema.fieldNames()
    arrow_schema = to_arrow_schema(out_schema)

    def emit(out: list) -> pa.RecordBatch:
        columns = list(zip(*out)) if out else [[] for _ in out_cols]
        return pa.RecordBatch.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(columns, arrow_schema)],
                                          schema=arrow_schema)

    def viewed(pdf: pd.DataFrame) -> list[pd.DataFrame]:
        return [pdf] if views is None else [pdf[list(v)] for v in views]

    def call(key: tuple, rows: list[pd.DataFrame], out: list) -> None:
        res = fn(key, *rows)
        if isinstance(res, pd.DataFrame):
            out.extend(res[out_cols].itertuples(index=False, name=None))
        else:
            out.extend(res)

    def run(batches):
        carry: pa.Table | None = None
        for rb in batches:
            table = pa.Table.from_batches([rb])
            if carry is not None and carry.num_rows:
                table = pa.concat_tables([carry, table])
            if table.num_rows == 0:
                continue
            pdf = table.to_pandas(integer_object_nulls=True)
            n = len(pdf)
            # Group starts: rows whose key differs from the row before (keys are sorted).
            change = np.zeros(n, dtype=bool)
            change[0] = True
            for c in cols:
                v = pdf[c]
                prev = v.shift(1)
                differs = (v != prev).fillna(False).to_numpy(dtype=bool) | (v.isna() != prev.isna()).to_numpy(dtype=bool)
                change |= differs
            starts = np.flatnonzero(change)
            last = starts[-1]
            key_values = [pdf[c].to_numpy(dtype=object) for c in cols]
            out: list = []
            frames = viewed(pdf)
            for a, b in zip(starts[:-1], starts[1:]):
                call(tuple(v[a] for v in key_values), [f.iloc[a:b] for f in frames], out)
            carry = table.slice(int(last))
            if out:
                yield emit(out)
        if carry is not None and carry.num_rows:
            pdf = carry.to_pandas(integer_object_nulls=True)
            out = []
            call(tuple(pdf[c].to_numpy(dtype=object)[0] for c in cols), viewed(pdf), out)
            if out:
                yield emit(out)

    # An explicit partition count keeps adaptive execution from merging the
    # (small in bytes, heavy in Python work) partitions into a few tasks.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartition(parts, *cols).sortWithinPartitions(*cols, *order_cols)
            .mapInArrow(run, out_schema))


def window_function(df: DataFrame, keys: Sequence[str], ts: Column, size: str,
                    fn: Callable[[tuple, pd.Timestamp, pd.Timestamp, pd.DataFrame], pd.DataFrame],
                    schema: T.StructType | str, slide: str | None = None) -> DataFrame:
    """Call ``fn(key, window_start, window_end, rows)`` once per key and window."""
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    d = df.withColumn("_w", w).withColumn("_ws", F.col("_w.start")).withColumn("_we", F.col("_w.end")).drop("_w")
    n = len(keys)

    def run(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return fn(group[:n], group[n], group[n + 1], rows)

    return grouped_map(d, [*keys, "_ws", "_we"], run, schema, views=[df.columns])


def window_aggregate(df: DataFrame, keys: Sequence[str], ts: Column, size: str,
                     aggregates: Mapping[str, Column],
                     finish: Callable[[DataFrame], DataFrame], slide: str | None = None) -> DataFrame:
    """Fold each key's window with ``aggregates``, then ``finish`` the result.

    ``finish`` sees the keys, ``window_start``, ``window_end`` and the
    aggregate columns, and returns the final rows.
    """
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    folded = (df.groupBy(*keys, w.alias("_w"))
              .agg(*[c.alias(n) for n, c in aggregates.items()])
              .withColumn("window_start", F.col("_w.start")).withColumn("window_end", F.col("_w.end"))
              .drop("_w"))
    return finish(folded)


def cogroup_windows(left: DataFrame, right: DataFrame, key: str, ts_left: Column, ts_right: Column,
                    size: str, fn: Callable[[object, pd.Timestamp, pd.DataFrame, pd.DataFrame], pd.DataFrame],
                    schema: T.StructType | str) -> DataFrame:
    """Call ``fn(key, window_start, left_rows, right_rows)`` per key and window of either side."""
    lw = left.withColumn("_ws", F.window(ts_left, size).start).withColumn("_side", F.lit(0))
    rw = right.withColumn("_ws", F.window(ts_right, size).start).withColumn("_side", F.lit(1))
    lcols, rcols = left.columns, right.columns
    both = lw.unionByName(rw, allowMissingColumns=True)

    def run(group: tuple, sides: pd.DataFrame, lrows: pd.DataFrame, rrows: pd.DataFrame) -> pd.DataFrame:
        # Rows come sorted by side, so the left rows are a prefix.
        k = int(np.searchsorted(sides["_side"].to_numpy(), 1))
        return fn(group[0], group[1], lrows.iloc[:k], rrows.iloc[k:])

    return grouped_map(both, [key, "_ws"], run, schema, order_cols=["_side"], views=[["_side"], lcols, rcols])
