"""What keeps jobs small on large tables: few timers, little state, and shuffles without needless rows or columns."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from roadlens.operators.apply import grouped_map
from roadlens.plans import io
from roadlens.sources.tables import SCHEMAS
from roadlens.streaming import jobs


def table(spark, name, *rows):
    """Made-up rows of a table; columns that a row leaves out are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


class Store:
    """Stands in for the state store; keeps what is put and the timers that are set."""

    def __init__(self):
        self.timers, self.rows = [], []

    def getListState(self, name, schema):
        return self

    getValueState = getListState

    def appendList(self, rows):
        self.rows += rows

    def registerTimer(self, at):
        self.timers.append(at)


def test_groups_come_with_the_columns_of_each_view(spark):
    rows = spark.range(50).select((F.col("id") % 7).alias("k"), "id", (F.col("id") * 2).alias("twice"))

    def fn(key, ids, others):
        assert [*ids.columns, *others.columns] == ["id", "k", "twice"]
        return [(key[0], int(ids["id"].sum()), int(others["twice"].sum()))]

    found = grouped_map(rows, ["k"], fn, "k long, ids long, twice long", views=[["id"], ["k", "twice"]]).collect()
    assert {tuple(r) for r in found} == {(k, sum(range(k, 50, 7)), 2 * sum(range(k, 50, 7))) for k in range(7)}


def test_only_ids_and_places_are_moved_when_passes_are_placed(spark, tmp_path):
    areas = ["001", "009", None, "004"]
    table(spark, "passes", *[{"pass_id": i, "area_id": a} for i, a in enumerate(areas)]).write.parquet(f"{tmp_path}/passes.parquet")
    placed = io.partition_passes_by_area(spark, str(tmp_path))
    assert {tuple(r) for r in placed.collect()} == {(0, 0), (1, 1), (2, 1), (3, 0)}
    moved = next(line for line in optimized(placed).splitlines() if "Repartition" in line)
    assert "area_id" not in moved
