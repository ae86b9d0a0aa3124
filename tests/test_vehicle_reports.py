"""Reports on trips, cloned plates, listed plates and late corrections against their reference SQL."""

from __future__ import annotations

import pytest

from roadlens.plans import dossiers, io, movements, traffic
from roadlens.sources import sinks
from roadlens.sources.tables import read_table
from tests.compare import assert_same, duck


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize(("job", "sql"), [
    (movements.trip_flows_between_areas, movements.TRIP_FLOWS_SQL),
    (movements.cloned_plate_vehicles, movements.VEHICLES_PER_PLATE_SQL),
    (dossiers.offender_dossier, dossiers.OFFENDER_DOSSIER_SQL),
], ids=["trips", "cloned plates", "dossiers"])
def test_report_equals_its_sql(spark, tables_root, tables, job, sql):
    base = tables_root / tables
    assert assert_same(job(spark, str(base)), duck(base), sql) > 0


def test_trips_of_a_sliced_hot_car_are_whole(spark, tables_root):
    base = tables_root / "sf0.001"
    passes, monitors = (read_table(spark, str(base), name) for name in ("passes", "monitors"))
    assert_same(movements.trip_flows_of(passes, monitors, rows_per_split=50), duck(base), movements.TRIP_FLOWS_SQL)


def test_corrections_complete_the_live_table(spark, tables_root, tmp_path):
    base = tables_root / "sf0.001"
    found = io.congestion_corrections(spark, str(base), str(tmp_path))
    assert assert_same(found, duck(base), io.CONGESTION_CORRECTIONS_SQL) > 0
    table = sinks.read_latest(spark, f"{tmp_path}/congestion", ["start_time", "monitor_id"])
    columns = ["start_time", "end_time", "monitor_id", "avg_speed", "car_count"]
    assert_same(table.select(*columns), duck(base), traffic.CONGESTION_SQL)
