"""Removing re-delivered records and keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_records(df: DataFrame, id_col: str = "pass_id") -> DataFrame:
    """One row per record id. Re-delivered rows are full copies, so any copy will do."""
    return df.dropDuplicates([id_col])


def distinct_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Some columns of every distinct record, its id among them.

    Copies are equal in all columns, so they can be grouped by hashing these
    columns, without the sorting that keeping a first row by id takes.
    """
    return df.select(*columns).distinct()


def _order_struct(order: Sequence[str | Column]) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row last in ``order``, as an upsert leaves it.

    A grouped ``max_by``: partial aggregation runs before the shuffle, so a
    key with many rows costs one small record per task, not all its rows.
    """
    best = F.max_by(F.struct(*[F.col(v) for v in values]), _order_struct(order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row first in ``order``."""
    best = F.min_by(F.struct(*[F.col(v) for v in values]), _order_struct(order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])


def deduplicate_sightings(passes: DataFrame) -> DataFrame:
    """Drop re-delivered rows and double camera reads.

    Rows with one ``pass_id`` are one record. Records with a car that agree in
    car, monitor and second are one sighting; the first to arrive (by
    ``arrival_time``, then ``pass_id``) is kept. Records without a car are
    all kept, since nothing says two of them are the same vehicle.
    """
    cols = passes.columns
    others = [c for c in cols if c not in ("car", "monitor_id", "action_time")]
    with_car = first_per_key(passes.where(F.col("car").isNotNull()),
                             ["car", "monitor_id", "action_time"],
                             ["arrival_time", "pass_id"], others)
    without_car = distinct_records(passes.where(F.col("car").isNull()))
    return with_car.select(*cols).unionByName(without_car.select(*cols))
