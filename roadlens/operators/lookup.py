"""Joins against dimension tables and watch lists.

The choice between a broadcast and a shuffle join is left to Spark's own
size check: the planner broadcasts a side whose estimated size (file
statistics) is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive
execution does the same with the measured size of a side that is computed
first (an aggregate, a filter). Past the threshold the join stays a
sort-merge join, and adaptive execution splits skewed keys of the large
side. Nothing is forced into memory on an unchecked size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_default(df: DataFrame, dim: DataFrame, key: str, value: str, default,
                   out: str | None = None) -> DataFrame:
    """Add ``dim.value`` by ``key``; a key with no dimension row gets ``default``.

    A match flag tells "no row" from "a row whose value is null": the stored
    null is kept, only a miss becomes the default.
    """
    out = out or value
    d = dim.select(F.col(key).alias("_k"), F.col(value).alias("_v"), F.lit(True).alias("_hit"))
    joined = df.join(d, F.col(key) == F.col("_k"), "left")
    return (joined
            .withColumn(out, F.when(F.col("_hit"), F.col("_v")).otherwise(F.lit(default)))
            .drop("_k", "_v", "_hit"))


def join_left_dimension(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left equi-join with a dimension, keeping rows without a match."""
    return df.join(dim, key, "left")


def join_inner_dimension(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Inner equi-join with a dimension: rows without a match are dropped."""
    return df.join(dim, key, "inner")


def on_watchlist(df: DataFrame, watchlist: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` appears in ``watchlist``, each kept once (a semi join)."""
    keys = watchlist.select(key).where(F.col(key).isNotNull()).distinct()
    return df.join(keys, key, "left_semi")
