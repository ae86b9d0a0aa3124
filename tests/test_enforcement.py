"""The chained traffic jobs: every table read back and compared with what the single jobs give."""

from __future__ import annotations

import tempfile

import pytest

from roadlens.plans import enforcement, io, traffic
from roadlens.sources.tables import read_table
from tests.compare import assert_same, duck
from tests.test_patterns import dangerous_model


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_chain_writes_speeding_alerts_and_tracks(spark, tables_root, dataset):
    base, work = tables_root / dataset, tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = [read_table(spark, str(base), name) for name in ("passes", "monitors", "speeding_history", "violations")]
    for _ in range(2):  # a repeated run leaves the same tables
        tracks = enforcement.enforcement_run(*tables, folder=work)
    con = duck(base)
    assert assert_same(spark.read.parquet(f"{work}/speeding").drop("batch"), con, io.SPEEDING_HISTORY_UPSERT_SQL) > 0


    def value(sql):
        return con.execute(sql).fetchall()[0][0]

    con.execute(f"CREATE TABLE merged AS SELECT car, action_time, 0 AS id, limit_speed FROM ({io.SPEEDING_HISTORY_UPSERT_SQL})")
    con.execute(f"CREATE TABLE cloned AS {traffic.CLONED_PLATES_SQL}")
    con.execute(f"CREATE TABLE old_tracks AS {traffic.OFFENDER_TRACKS_SQL}")
    con.execute("CREATE TABLE given AS SELECT * FROM violations")
    con.execute("DROP VIEW speeding_history")
    con.execute("ALTER TABLE merged RENAME TO speeding_history")
    dangerous = dangerous_model(con)
    alerts = spark.read.parquet(f"{work}/alerts").collect()
    assert len(alerts) == len({a.violation_id for a in alerts}) == len(dangerous) + value("SELECT count(*) FROM cloned")
    assert min(a.violation_id for a in alerts) > value("SELECT max(violation_id) FROM given")

    con.execute("CREATE TABLE more AS SELECT car FROM given UNION ALL SELECT car FROM cloned UNION ALL SELECT car FROM passes "
                "WHERE list_contains(?, pass_id)", [sorted(dangerous)])
    con.execute("DROP VIEW violations")
    con.execute("ALTER TABLE more RENAME TO violations")
    assert_same(tracks, con, f"""
        SELECT rowkey, cf1, cf1.car NOT IN (SELECT car FROM given WHERE car IS NOT NULL) AS newly_listed
        FROM ({traffic.OFFENDER_TRACKS_SQL})""")
    assert_same(tracks.where("NOT newly_listed").drop("newly_listed"), con, "FROM old_tracks")
