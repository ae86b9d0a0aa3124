"""How cars move: trips between areas, and how many vehicles must share a cloned plate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.operators import ordered
from roadlens.operators.dedup import distinct_columns
from roadlens.operators.joins import in_sessions
from roadlens.sources.tables import read_table


def trips_of(passes: DataFrame, gap_s: int = 1800, rows_per_split: int = ordered.DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """One row per trip: a car's passes, at least two, with at most ``gap_s`` between one and the next."""
    p = distinct_columns(passes.where(F.col("car").isNotNull()), "pass_id", "car", "action_time", "monitor_id")
    row = F.struct("action_time", "pass_id", "monitor_id")
    return (in_sessions(p, "car", "action_time", gap_s, rows_per_split, ties=["pass_id"])
            .groupBy("car", "session").agg(F.min(row).alias("first"), F.max(row).alias("last"))
            .where("first.pass_id != last.pass_id"))


def trip_flows_of(passes: DataFrame, monitors: DataFrame, gap_s: int = 1800,
                  rows_per_split: int = ordered.DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Trips and their mean duration per area of departure, area of arrival and hour."""
    trips = trips_of(passes, gap_s, rows_per_split).select(
        F.col("first.monitor_id").alias("from_monitor"), F.col("last.monitor_id").alias("to_monitor"),
        F.date_trunc("hour", F.timestamp_seconds("first.action_time")).alias("hour_start"),
        (F.col("last.action_time") - F.col("first.action_time")).alias("seconds"))
    # Trips are added up per pair of monitors before their areas are looked up.
    flows = trips.groupBy("from_monitor", "to_monitor", "hour_start").agg(
        F.count(F.lit(1)).alias("n"), F.sum("seconds").alias("seconds"))
    for end in ("from", "to"):
        areas = monitors.select(F.col("monitor_id").alias(f"{end}_monitor"), F.col("area_id").alias(f"{end}_area_id"))
        flows = flows.join(areas, f"{end}_monitor", "left")
    return flows.groupBy("from_area_id", "to_area_id", "hour_start").agg(
        F.sum("n").alias("trips"), (F.sum("seconds") / F.sum("n")).alias("avg_duration_s"))


def trip_flows_between_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly trips from one area to another: the origin-destination table of traffic planning."""
    return trip_flows_of(read_table(spark, base_dir, "passes"), read_table(spark, base_dir, "monitors"))


def vehicles_per_plate(passes: DataFrame, apart_s: int = 10) -> DataFrame:
    """Plates seen at several monitors within less than ``apart_s``, with the most monitors at once.

    A vehicle can't be at two monitors in that time, so each of them saw
    another one. Passes meet by car and time bucket, each in two buckets, so
    a plate with very many passes is spread over many small groups.
    """
    seen = passes.where(F.col("car").isNotNull() & F.col("monitor_id").isNotNull()).select(
        "car", "monitor_id", F.col("action_time").alias("t")).distinct()
    own = F.floor(F.col("t") / apart_s)
    near = seen.withColumn("bucket", F.explode(F.array(own - 1, own)))
    following = Window.partitionBy("car", "bucket").orderBy("t").rangeBetween(0, apart_s - 1)
    counted = near.withColumn("monitors", F.collect_set("monitor_id").over(following)).where(F.col("bucket") == own)
    several = counted.where(F.size("monitors") > 1).withColumn("monitors", F.array_sort("monitors"))
    most = F.max(F.struct(F.size("monitors").alias("n"), (-F.col("t")).alias("before"), "monitors"))
    return several.groupBy("car").agg(most.alias("most")).select(
        "car", F.col("most.n").cast("long").alias("vehicles"), (-F.col("most.before")).alias("proof_time"),
        F.col("most.monitors").alias("proof_monitors"))


def cloned_plate_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The least number of vehicles that carry each cloned plate, with the sightings that prove it."""
    return vehicles_per_plate(read_table(spark, base_dir, "passes"))


# --- reference SQL (DuckDB) ------------------------------------------------

TRIP_FLOWS_SQL = """
WITH p AS (SELECT DISTINCT ON (pass_id) * FROM passes WHERE car IS NOT NULL),
s AS (SELECT *, coalesce(action_time - lag(action_time) OVER w > 1800, true) AS starts FROM p
      WINDOW w AS (PARTITION BY car ORDER BY action_time, pass_id)),
n AS (SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY car ORDER BY action_time, pass_id) AS trip FROM s),
t AS (SELECT car, trip, min(action_time) AS t0, max(action_time) AS t1,
             first(monitor_id ORDER BY action_time, pass_id) AS m0, last(monitor_id ORDER BY action_time, pass_id) AS m1
      FROM n GROUP BY car, trip HAVING count(*) > 1)
SELECT a.area_id AS from_area_id, b.area_id AS to_area_id,
       make_timestamp(CAST(floor(t0 / 3600.0) AS BIGINT) * 3600000000) AS hour_start,
       count(*) AS trips, sum(t1 - t0) / count(*) AS avg_duration_s
FROM t LEFT JOIN monitors a ON a.monitor_id = m0 LEFT JOIN monitors b ON b.monitor_id = m1
GROUP BY ALL
"""

VEHICLES_PER_PLATE_SQL = """
WITH p AS (SELECT DISTINCT car, action_time AS t, monitor_id FROM passes WHERE car IS NOT NULL),
c AS (SELECT a.car, a.t, count(DISTINCT b.monitor_id) AS vehicles, list_sort(list(DISTINCT b.monitor_id)) AS monitors
      FROM (SELECT DISTINCT car, t FROM p) a JOIN p b ON a.car = b.car AND b.t BETWEEN a.t AND a.t + 9
      GROUP BY a.car, a.t)
SELECT DISTINCT ON (car) car, vehicles, t AS proof_time, monitors AS proof_monitors
FROM c WHERE vehicles > 1 ORDER BY car, vehicles DESC, t
"""
