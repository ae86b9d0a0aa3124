"""Streaming jobs: restarts, replays, stateful processing and refreshing lookups.

Inputs are small files cut from the test tables or rows made up for the test.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from roadlens.plans import traffic
from roadlens.sources import sinks
from roadlens.sources.tables import SCHEMAS, read_table
from roadlens.streaming import jobs
from tests.compare import duck


def _split_into_files(spark, base, folder, parts):
    """Write the passes table as ``parts`` files named passes-<k>.parquet, in arrival order."""
    p = read_table(spark, str(base), "passes").orderBy("arrival_time", "pass_id").toPandas()
    # Keep arrival_time a UTC instant in the files, as in the table.
    p["arrival_time"] = p["arrival_time"].dt.tz_localize("UTC")
    size = (len(p) + parts - 1) // parts
    for k in range(parts):
        p.iloc[k * size:(k + 1) * size].to_parquet(f"{folder}/passes-{k:03d}.parquet", index=False,
                                                  coerce_timestamps="us")


def test_max_speed_survives_a_restart(spark, tables_root):
    base = tables_root / "sf0.001"
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, table, ckpt = f"{work}/src", f"{work}/table", f"{work}/ckpt"
    import os
    os.makedirs(src)
    all_files = f"{work}/all"
    os.makedirs(all_files)
    _split_into_files(spark, base, all_files, 6)
    names = sorted(os.listdir(all_files))
    # First run sees three files, then stops; the second run picks up the rest.
    for n in names[:3]:
        os.link(f"{all_files}/{n}", f"{src}/{n}")
    jobs.run_available(jobs.max_speed_stream(jobs.read_table_stream(spark, src, "passes", 1), table, ckpt))
    for n in names[3:]:
        os.link(f"{all_files}/{n}", f"{src}/{n}")
    jobs.run_available(jobs.max_speed_stream(jobs.read_table_stream(spark, src, "passes", 1), table, ckpt))
    got = {r.car: r.max_speed for r in sinks.read_latest(spark, table, ["car"]).collect()}
    expected = dict(duck(base).sql("SELECT car, max(speed) FROM passes WHERE car IS NOT NULL AND speed IS NOT NULL "
                                   "GROUP BY car").fetchall())
    assert got == expected


def test_speeding_stream_over_many_batches_equals_table_job(spark, tables_root):
    base = tables_root / "sf0.001"
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    import os
    os.makedirs(f"{work}/src")
    _split_into_files(spark, base, f"{work}/src", 5)
    q = jobs.speeding_stream(spark, jobs.read_table_stream(spark, f"{work}/src", "passes", 1),
                             read_table(spark, str(base), "monitors"), f"{work}/table", f"{work}/ckpt")
    jobs.run_available(q)
    got = sorted(tuple(r) for r in jobs.read_speeding_table(spark, f"{work}/table").collect())
    expected = sorted(tuple(r) for r in traffic.traffic_speeding(spark, str(base)).collect())
    assert got == expected


def test_replayed_batch_is_written_once(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    sinks.write_batch(rows, f"{work}/t", 0)
    sinks.write_batch(rows, f"{work}/t", 0)
    sinks.write_batch(spark.createDataFrame([("a", 5)], "k string, v long"), f"{work}/t", 1)
    assert sinks.read_batches(spark, f"{work}/t").count() == 3
    assert sorted(tuple(r) for r in sinks.read_latest(spark, f"{work}/t", ["k"]).collect()) == [("a", 5), ("b", 2)]


def test_merge_twice_changes_nothing(spark, tables_root):
    from roadlens.plans import io
    base = str(tables_root / "sf0.001")
    new = traffic.traffic_speeding(spark, base)
    history = read_table(spark, base, "speeding_history")
    once = io.merged_speeding_history(history, new)
    again = io.merged_speeding_history(
        once.withColumn("id", F.monotonically_increasing_id()).drop("source"), new)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))


def _closing_file(folder):
    """A made-up pass in the far future closes the input: it moves the watermark past every real pass."""
    import pandas as pd
    pd.DataFrame({"pass_id": [-1], "action_time": [4_000_000_000], "monitor_id": ["9999"], "camera_id": ["1"],
                  "car": ["END"], "speed": [0.0], "road_id": ["00"], "area_id": ["000"],
                  "arrival_time": [pd.Timestamp("2100-01-01", tz="UTC")]}).to_parquet(
        f"{folder}/passes-999.parquet", index=False, coerce_timestamps="us")


def test_congestion_feed_ranks_whole_windows(spark):
    """Made-up passes: a later batch changes one monitor of a window that has three."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = SCHEMAS["passes"]

    def arrive(name, rows):
        full = [tuple(row.get(f.name) for f in schema) for row in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.parquet(f"{work}/src/passes-{name}.parquet")

    def run():
        jobs.run_available(jobs.congestion_and_top_stream(
            jobs.read_table_stream(spark, f"{work}/src", "passes"), f"{work}/windows", f"{work}/top", f"{work}/ckpt"))

    def ranks():
        top = jobs.read_congestion_top(spark, f"{work}/top").where("end_time = 1200000")
        return {(r.rn, r.monitor_id, r.avg_speed) for r in top.collect()}

    arrive("1", [{"pass_id": i, "monitor_id": m, "speed": v, "action_time": 1000}
                 for i, (m, v) in enumerate([("A", 10.0), ("B", 20.0), ("C", 90.0)])])
    run()
    assert ranks() == {(1, "A", 10.0), (2, "B", 20.0)}
    arrive("2", [{"pass_id": 7, "monitor_id": "C", "speed": 90.0, "action_time": 1001}])
    run()
    assert ranks() == {(1, "A", 10.0), (2, "B", 20.0)}
    arrive("3", [{"pass_id": 8, "monitor_id": "A", "speed": 70.0, "action_time": 1002}])
    run()
    assert ranks() == {(1, "B", 20.0), (2, "A", 40.0)}


def test_top_users_stream_emits_each_closed_window_once(spark, tables_root):
    from roadlens.plans import activity
    import os
    import pandas as pd
    base = tables_root / "sf0.001"
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{work}/src")
    ua = read_table(spark, str(base), "user_actions").orderBy("id").toPandas()
    for k, part in enumerate([ua.iloc[: len(ua) // 2], ua.iloc[len(ua) // 2:]]):
        part.to_parquet(f"{work}/src/user_actions-{k:03d}.parquet", index=False)
    # A made-up far-future action closes the input; its own window never closes.
    pd.DataFrame({"id": [-1], "username": ["END"], "ts_ms": [4_000_000_000_000]}).to_parquet(
        f"{work}/src/user_actions-999.parquet", index=False)
    q = jobs.top_users_stream(jobs.read_table_stream(spark, f"{work}/src", "user_actions", 1), f"{work}/table",
                              f"{work}/ckpt", delay="1 hour")
    jobs.run_available(q)
    got = sorted(tuple(r) for r in sinks.read_batches(spark, f"{work}/table").drop(sinks.BATCH).collect())
    expected = sorted(tuple(r) for r in activity.top_users_per_window(spark, str(base)).collect())
    assert got == expected


def test_congestion_stream_with_generous_watermark_equals_table_job(spark, tables_root):
    import os
    import pandas as pd
    base = tables_root / "sf0.001"
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{work}/src")
    _split_into_files(spark, base, f"{work}/src", 2)
    # A made-up far-future pass closes the input; its own windows never close.
    pd.DataFrame({"pass_id": [-1], "action_time": [4_000_000_000], "monitor_id": ["9999"], "camera_id": ["1"],
                  "car": ["END"], "speed": [0.0], "road_id": ["00"], "area_id": ["000"],
                  "arrival_time": [pd.Timestamp("2100-01-01", tz="UTC")]}).to_parquet(
        f"{work}/src/passes-999.parquet", index=False, coerce_timestamps="us")
    q = jobs.congestion_stream(jobs.read_table_stream(spark, f"{work}/src", "passes", 1), f"{work}/table",
                               f"{work}/ckpt", delay="10000 days")
    jobs.run_available(q)
    got = sorted(tuple(r) for r in sinks.read_batches(spark, f"{work}/table").drop(sinks.BATCH).collect())
    expected = sorted(tuple(r) for r in traffic.traffic_congestion(spark, str(base)).collect())
    assert [g[:3] + g[4:] for g in got] == [e[:3] + e[4:] for e in expected]
