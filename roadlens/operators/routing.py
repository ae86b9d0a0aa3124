"""Routing rows to outputs and placing them in partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_rows(df: DataFrame, tag: Column, out: str = "tag") -> DataFrame:
    """Add the output tag of each row; every row gets exactly one tag."""
    return df.withColumn(out, tag)


def parity_tag(value: Column) -> Column:
    """'even' when ``value`` is divisible by 2 (negatives included), else 'odd'."""
    return F.when(F.pmod(value, F.lit(2)) == 0, F.lit("even")).otherwise(F.lit("odd"))


def write_tagged(df: DataFrame, path: str, tag: str = "tag") -> DataFrame:
    """Write each tag's rows to its own folder (``tag=<value>``) in one parallel job; all of them, read back."""
    df.write.mode("overwrite").partitionBy(tag).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def rebalance(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows evenly over ``partitions`` regardless of keys (round robin)."""
    return df.repartition(partitions)


def rows_per_partition(df: DataFrame) -> DataFrame:
    """``partition``, ``row_count`` of each non-empty partition of ``df``."""
    return (df.groupBy(F.spark_partition_id().alias("partition"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def place_by_rule(df: DataFrame, partition: Column, partitions: int) -> DataFrame:
    """Put each row in the partition ``partition`` names (0 .. partitions - 1).

    ``repartitionById`` uses the value as the partition number itself, so
    placement is exact rather than hashed.
    """
    return df.repartitionById(partitions, partition.cast("int"))
