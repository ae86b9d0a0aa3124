"""Shards below a byte limit by extendible hashing.

A shard is a prefix of the rows' hash bits. Starting from the empty prefix,
only shards over the limit split on one more bit, so small shards stay few
and a heavy region gets as many as it needs. The directory of hash prefixes
grows eight bits a pass, and later passes look only at rows whose prefix is
still too heavy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.common import read_table
from roadlens.session import cut_lineage

SHARD_BYTES = 32 * 1024 * 1024
BITS_PER_PASS = 8
HASH_BITS = 64
TIE_BITS = 16


def _hash_bits(*columns: str) -> Column:
    """64 bits as text: 48 from the columns, 16 that part rows equal in all of them."""

    def as_bits(h: Column, n: int) -> Column:
        return F.substring(F.lpad(F.conv(F.hex(h), 16, 2), 64, "0"), 1, n)

    return F.concat(as_bits(F.xxhash64(*columns), HASH_BITS - TIE_BITS),
                    as_bits(F.xxhash64(F.monotonically_increasing_id()), TIE_BITS))


def _directory(rows: DataFrame, depth: int, limit: int) -> DataFrame:
    """For every prefix of ``depth + 8`` bits: the shortest part of it, of at least ``depth`` bits, that fits.

    ``shard`` is null where even the whole prefix is too heavy.
    """
    deepest = depth + BITS_PER_PASS
    sizes = rows.groupBy(F.substring("bits", 1, deepest).alias("slot")).agg(
        F.sum("n_bytes").alias("b"), F.count("*").alias("r"))
    nested = sizes.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(deepest)))).withColumn(
        "prefix", F.col("slot").substr(F.lit(1), F.col("depth")))
    region = Window.partitionBy("depth", "prefix")  # 256 slots at most
    nested = nested.withColumns({"shard_bytes": F.sum("b").over(region), "shard_rows": F.sum("r").over(region)})
    fits = (F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | (F.col("depth") == HASH_BITS)
    found = F.min(F.when(fits, F.struct("depth", "prefix", "shard_bytes")))
    return nested.groupBy("slot").agg(found.alias("s")).select(
        "slot", F.col("s.prefix").alias("shard"), F.col("s.shard_bytes").alias("shard_bytes"))


def assign_shards(df: DataFrame, key: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """One row per row of ``df``: ``key``, ``n_bytes`` of text, ``shard`` (its hash bits) and ``shard_bytes``.

    A null text has 0 bytes, a null key stays null, repeated rows may go to
    different shards. Only a single text over the limit has a shard over it.
    An empty table has no shards.
    """
    rows = cut_lineage(df.select(
        F.col(key).alias("key"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        _hash_bits(key, text).alias("bits")))
    placed = None
    for depth in range(0, HASH_BITS, BITS_PER_PASS):
        directory = cut_lineage(_directory(rows, depth, limit))
        slot = F.substring("bits", 1, depth + BITS_PER_PASS)
        looked_up = rows.withColumn("slot", slot).join(directory, "slot").drop("slot")
        done = looked_up.where(F.col("shard").isNotNull()).select("key", "n_bytes", "shard", "shard_bytes")
        placed = done if placed is None else placed.unionByName(done)
        if directory.where(F.col("shard").isNull()).isEmpty():
            break
        rows = cut_lineage(looked_up.where(F.col("shard").isNull()).select("key", "n_bytes", "bits"))
    return placed.withColumnRenamed("key", key)


def shard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document, at most 32 MiB of text each."""
    return assign_shards(read_table(spark, base_dir, "documents"))
