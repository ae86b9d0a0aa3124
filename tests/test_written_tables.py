"""Jobs write their results: the tables in the given folder, read on their own, hold what the reference SQL states."""

from __future__ import annotations

import pytest

from roadlens.plans import events, ingest, io, traffic
from roadlens.sources import sinks
from tests.compare import assert_same, duck


@pytest.mark.parametrize(("job", "table", "sql"), [
    (traffic.traffic_speeding_strict, "speeding_strict", traffic.STRICT_SPEEDING_SQL),
    (traffic.traffic_congestion_top, "congestion", traffic.CONGESTION_SQL),
    (traffic.traffic_congestion_top, "congestion_top", traffic.CONGESTION_TOP_SQL),
    (traffic.congestion_alerts, "congestion_alerts", traffic.CONGESTION_ALERTS_SQL),
    (traffic.traffic_cloned_plates, "cloned_plates", traffic.CLONED_PLATES_SQL),
    (traffic.traffic_offender_tracks, "tracks", traffic.OFFENDER_TRACKS_SQL),
    (traffic.traffic_area_distribution, "area_distribution", traffic.AREA_DISTRIBUTION_SQL),
    (events.too_late_passes, "too_late", events.TOO_LATE_PASSES_SQL),
    (ingest.publish_passes_to_topic, "messages", ingest.PUBLISH_PASSES_SQL),
], ids=lambda x: x if isinstance(x, str) and len(x) < 20 else "")
def test_table_holds_the_result(spark, tables_root, tmp_path, job, table, sql):
    base = tables_root / "sf0.001"
    for _ in range(2):  # a repeated run leaves the same rows
        job(spark, str(base), str(tmp_path))
    rows = assert_same(sinks.read_batches(spark, f"{tmp_path}/{table}").drop(sinks.BATCH), duck(base), sql)
    assert rows > 0 or table == "congestion_alerts"  # the small table has no congestion


@pytest.mark.parametrize(("job", "tag", "values"), [
    (io.route_passes_by_tag, "tag", ["even", "odd"]),
    (ingest.validate_passes, "valid", ["false", "true"]),
    (ingest.ingest_per_topic, "topic", None),
])
def test_each_kind_has_a_folder_of_its_own(spark, tables_root, tmp_path, job, tag, values):
    rows = job(spark, str(tables_root / "odd"), str(tmp_path))
    folders = sorted(p.name.partition("=")[2] for p in (tmp_path / "passes").glob(f"{tag}=*"))
    assert folders == (values or sorted(r[0] for r in rows.select(tag).distinct().collect()))
    counts = {str(r[0]).lower(): r[1] for r in rows.groupBy(tag).count().collect()}
    for folder in folders:
        assert spark.read.parquet(f"{tmp_path}/passes/{tag}={folder}").count() == counts[folder]
