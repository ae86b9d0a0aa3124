"""Worked examples: small inputs made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from roadlens.operators.patterns import alternating_pairs, consecutive_matches
from roadlens.operators.windows import cumulative_windows
from roadlens.plans import activity, events, traffic

START = 1_700_000_100  # a full five minutes
PASS_SCHEMA = ("pass_id long, action_time long, monitor_id string, camera_id string, car string, speed double, "
               "road_id string, area_id string, arrival_time timestamp")


def passes_at(spark, rows):
    """Passes from ``(seconds after START, monitor, car, speed, road, area)`` in arrival order."""
    arrival = dt.datetime(2024, 5, 6, 7, 8, 0)
    return spark.createDataFrame(
        [(i, START + t, monitor, "1", car, float(speed), road, area, arrival + dt.timedelta(seconds=i))
         for i, (t, monitor, car, speed, road, area) in enumerate(rows, 1)], PASS_SCHEMA)


def two_cars(spark):
    return passes_at(spark, [(5, "1001", "K1", 70, "11", "501"), (8, "1002", "K1", 95, "11", "502"),
                             (30, "1002", "K2", 130, "11", "502"), (200, "1001", "K1", 50, "11", "501")])


def one_car(spark, speeds):
    return passes_at(spark, [(10 * i, "1001", "K1", v, "11", "501") for i, v in enumerate(speeds)])


def test_speeding_starts_a_tenth_over_the_limit(spark):
    monitors = spark.createDataFrame([("1001", "11", 60, "501"), ("1002", "11", 100, "502")],
                                     "monitor_id string, road_id string, speed_limit int, area_id string")
    rows = traffic.speeding_records(two_cars(spark), monitors).collect()
    assert sorted((r.car, r.action_time - START) for r in rows) == [("K1", 5), ("K2", 30)]
    assert traffic.strict_speeding_records(two_cars(spark), monitors).count() == 2


def test_congestion_windows_and_slowest_monitors(spark):
    windows = traffic.congestion_windows(two_cars(spark))
    found = sorted((r.monitor_id, r.avg_speed, r.car_count) for r in windows.collect())
    assert found == sorted([("1001", 70.0, 1)] * 3 + [("1001", 60.0, 2)] * 2 + [("1001", 50.0, 1)] * 3
                           + [("1002", 112.5, 2)] * 5)
    assert {(r.monitor_id, r.rn) for r in traffic.slowest_monitors(windows).collect()} == {("1001", 1), ("1002", 2)}


def test_one_plate_at_two_monitors_within_seconds(spark):
    rows = traffic.cloned_plate_alerts(two_cars(spark)).collect()
    assert [(r.car, r.create_time) for r in rows] == [("K1", (START + 8) * 1000)]


def test_tracks_and_areas(spark):
    watch = spark.createDataFrame([(1, "K2", "x", 0)], "violation_id long, car string, violation string, create_time long")
    assert [r.rowkey for r in traffic.offender_tracks(two_cars(spark), watch).collect()] == [f"K2_{START + 30}"]
    assert {(r.area_id, r.car_count) for r in traffic.area_distribution(two_cars(spark)).collect()} == {
        ("501", 1), ("502", 2)}


def test_count_windows_and_running_maximum(spark):
    p = one_car(spark, [4, 9, 2, 7, 7, 1])
    sums = events.speed_sum_last5_every2_of(p, rows_per_split=2).orderBy("position").collect()
    assert [r.speed_sum for r in sums] == [13.0, 22.0, 26.0]
    assert [(r.group_no, r.speed_sum) for r in events.speed_sum_per_5_passes_of(p).collect()] == [(1, 29.0)]
    assert [r.max_speed for r in events.running_max_speed_of(p).orderBy("pass_id").collect()] == [4, 9, 9, 9, 9, 9]


def test_threshold_history_follows_reading_order(spark):
    got = events.speed_threshold_history_of(one_car(spark, [52, 10, 70, 50, 61]), threshold=50.0, min_readings=3)
    assert [list(r.speeds) for r in got.collect()] == [[52.0, 70.0, 61.0]]


def test_consecutive_matches_skip_a_timed_out_start(spark):
    secs = [0, 100, 130, 150, 160, 170, 180]
    df = spark.createDataFrame([(f"p{s}", "K", s, True) for s in secs], "id string, key string, t long, ok boolean")
    got = consecutive_matches(df, "key", ["t", "id"], "ok", "t", count=3, within=120).collect()
    assert sorted(r.t for r in got) == [100, 160]


def test_purchases_in_two_cities_within_minutes(spark):
    places = [(0, "Oslo"), (4, "Bergen"), (5, "Oslo"), (30, "Bergen")]
    rows = [(i, dt.datetime(2024, 5, 6, 8, minute), "c", city, "purchase") for i, (minute, city) in enumerate(places, 1)]
    cards = spark.createDataFrame(rows, "event_id long, ts timestamp, card_id string, location string, action string")
    assert [(r.start_event_id, r.end_event_id) for r in activity.card_location_change_of(cards).collect()] == [(1, 2)]
    adjacent = activity.card_adjacent_purchases_of(cards).collect()
    assert sorted((r.first_event_id, r.second_event_id) for r in adjacent) == [(1, 2), (2, 3)]


def test_late_passes_fire_a_window_again_until_they_are_too_late(spark):
    minutes = [2, 5, 13, 4, 30, 3]
    p = passes_at(spark, [(300 + 60 * m, "1001", "K1", 50, "11", "501") for m in minutes])  # START + 300 is a full ten
    fired = {}
    for r in events.late_window_firings_of(p).collect():
        start = int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()) - START - 300
        fired.setdefault(start // 60, []).append((r.firing_no, r.pass_count))
    assert {k: sorted(v) for k, v in fired.items()} == {0: [(0, 2), (1, 3)], 10: [(0, 1)], 30: [(0, 1)]}
    assert [r.pass_id for r in events.too_late_passes_of(p).collect()] == [6]


def test_alternating_pairs_take_every_other_valid_pair(spark):
    df = spark.createDataFrame([(i, "k", i) for i in range(1, 7)], "id long, key string, t long")
    ok = F.lit(True)
    got = alternating_pairs(df, "key", ["t", "id"], ["id", "t"], ok, F.col("t")).collect()
    assert sorted(r.id for r in got) == [2, 4, 6]


def test_cumulative_windows_grow_hourly(spark):
    day = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)
    rows = [(day + dt.timedelta(hours=h), v) for h, v in ((2.25, 3.0), (2.75, 4.0), (5, 10.0))]
    df = spark.createDataFrame(rows, "ts timestamp, v double").withColumn("k", F.lit("u"))
    got = cumulative_windows(df, ["k"], F.col("ts"), "v", 3600, 86400).collect()
    assert sorted((r.window_end.hour or 24, r.pass_count, r.value_sum) for r in got) == [
        (h, 2, 7.0) if h < 6 else (h, 3, 17.0) for h in range(3, 25)]
