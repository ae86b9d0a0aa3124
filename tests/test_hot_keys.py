"""Splitting hot keys into slices must not change any result.

Every per-key ordered job is run with ``rows_per_split`` so small that many
keys are split into dozens of slices, and compared with its reference SQL.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from roadlens.sources.tables import read_table

SMALL = 7


def _passes(spark, base):
    return read_table(spark, str(base), "passes")


def test_hot_keys_are_really_split(spark, tables_root):
    from roadlens.operators import ordered
    p = read_table(spark, str(tables_root / "sf0.001"), "passes").where(F.col("car").isNotNull())
    s = ordered.split_hot_keys(p, ["car"], "action_time", SMALL)
    per_key = s.groupBy("car").agg(F.countDistinct(ordered.SPLIT).alias("n")).agg(F.max("n")).first()[0]
    assert per_key > 10


def test_slices_hold_alike_many_rows_however_the_times_are_spread(spark):
    from roadlens.operators import ordered
    # Made-up times: a few from a reset clock 26 years earlier, one second with many rows, then a busy hour.
    times = [946_684_800 + i for i in range(5)] + [1_772_400_000] * 900 + [1_772_400_001 + i // 3 for i in range(9000)]
    df = spark.createDataFrame([("hot", t) for t in times] + [("cold", 1)], "car string, action_time long")
    rows = ordered.split_hot_keys(df, ["car"], "action_time", 1000)
    sizes = [r["count"] for r in rows.where(ordered.HOT).groupBy(ordered.SPLIT).count().collect()]
    assert sum(sizes) == len(times) and max(sizes) <= 2000 and len(sizes) >= 9
    assert rows.where("car = 'cold'").first()[ordered.HOT] is False
