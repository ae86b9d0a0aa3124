"""Per-car sequences, windows, late data and lookups over the pass log.

Each public function named after a job takes ``(spark, base_dir)`` and
returns its result over the whole tables; the ``*_of`` functions hold the
DataFrame -> DataFrame logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.operators import ordered
from roadlens.operators.dedup import distinct_columns, distinct_records
from roadlens.operators.lateness import classified_rows, watermark_before, window_firings
from roadlens.operators.lookup import join_inner_dimension, lookup_default
from roadlens.operators.windows import (
    count_windows,
    cumulative_windows,
    gap_sessions,
    sliding_count_windows,
    windowed_count_sum,
)
from roadlens.session import new_work_dir
from roadlens.sources import sinks
from roadlens.sources.tables import read_table

EVENT_ORDER = ["action_time", "pass_id"]
ARRIVAL_ORDER = ["arrival_time", "pass_id"]
RPS = ordered.DEFAULT_ROWS_PER_SPLIT
UNKNOWN_AREA = "未知"   # "unknown"


def _passes(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_records(read_table(spark, base_dir, "passes"))


def _car_passes(passes: DataFrame) -> DataFrame:
    return distinct_records(passes.where(F.col("car").isNotNull()))


def _split_cars(p: DataFrame, passes: DataFrame, rows_per_split: int) -> DataFrame:
    """Hot-car slices of ``p``, counted on the raw passes (no de-duplication needed for that)."""
    return ordered.split_hot_keys(p, ["car"], "action_time", rows_per_split,
                                  counts_from=passes.where(F.col("car").isNotNull()))


# --- previous pass and running values -----------------------------------

def previous_pass_of(passes: DataFrame, rows_per_split: int = RPS) -> DataFrame:
    p = _car_passes(passes).select("pass_id", "car", "monitor_id", "action_time")
    p = _split_cars(p, passes, rows_per_split)
    p = ordered.previous_row(p, ["car"], EVENT_ORDER, ["pass_id", "monitor_id", "action_time"], "prev")
    return p.select("pass_id", "car", "monitor_id",
                    F.col("prev.pass_id").alias("prev_pass_id"),
                    F.col("prev.monitor_id").alias("prev_monitor_id"),
                    (F.col("action_time") - F.col("prev.action_time")).alias("gap_s"))


def previous_pass(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sighting of a car with the car's previous sighting."""
    return previous_pass_of(read_table(spark, base_dir, "passes"))


def running_max_speed_of(passes: DataFrame, rows_per_split: int = RPS) -> DataFrame:
    p = _car_passes(passes).select("pass_id", "car", "speed", "action_time")
    p = _split_cars(p, passes, rows_per_split)
    p = ordered.running(p, ["car"], EVENT_ORDER, [("max_speed", "max", F.col("speed"))])
    return p.select("pass_id", "car", "speed", "max_speed")


def running_max_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every sighting, the highest speed its car has shown so far."""
    return running_max_speed_of(read_table(spark, base_dir, "passes"))


def running_fastest_pass_of(passes: DataFrame, rows_per_split: int = RPS) -> DataFrame:
    p = _car_passes(passes).select("pass_id", "car", "speed", "monitor_id", "action_time")
    # Largest speed first, then the earliest pass: negate the order columns.
    best = F.when(F.col("speed").isNotNull(), F.struct(
        F.col("speed").alias("s"), (-F.col("action_time")).alias("t"), (-F.col("pass_id")).alias("i"),
        F.col("pass_id").alias("pass_id"), F.col("monitor_id").alias("monitor_id")))
    p = _split_cars(p, passes, rows_per_split)
    p = ordered.running(p, ["car"], EVENT_ORDER, [("best", "max", best)])
    return p.select("pass_id", "car", F.col("best.pass_id").alias("best_pass_id"),
                    F.col("best.s").alias("best_speed"), F.col("best.monitor_id").alias("best_monitor_id"))


def running_fastest_pass(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every sighting, the whole record of its car's fastest pass so far."""
    return running_fastest_pass_of(read_table(spark, base_dir, "passes"))


def pass_count_changelog_of(passes: DataFrame, rows_per_split: int = RPS) -> DataFrame:
    """Per-monitor running counts as a retract/add changelog, in arrival order."""
    p = distinct_columns(passes, "pass_id", "monitor_id", "arrival_time")
    p = p.withColumn("_t", F.unix_micros("arrival_time"))
    p = ordered.split_hot_keys(p, ["monitor_id"], "_t", rows_per_split)
    p = ordered.positions(p, ["monitor_id"], ARRIVAL_ORDER, "seq")
    retract = p.where(F.col("seq") > 1).select("monitor_id", "seq", F.lit(False).alias("is_add"),
                                               (F.col("seq") - 1).alias("pass_count"))
    add = p.select("monitor_id", "seq", F.lit(True).alias("is_add"), F.col("seq").alias("pass_count"))
    return retract.unionByName(add)


def pass_count_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    return pass_count_changelog_of(read_table(spark, base_dir, "passes"))


# --- windows -------------------------------------------------------------

def distinct_cars_per_monitor_window_of(passes: DataFrame, size: str = "1 hour") -> DataFrame:
    p = passes.where(F.col("car").isNotNull())
    return (p.groupBy("monitor_id", F.window(F.timestamp_seconds("action_time"), size).alias("w"))
            .agg(F.countDistinct("car").alias("car_count"))
            .select("monitor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "car_count"))


def distinct_cars_per_monitor_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct cars per monitor in one-hour event-time windows."""
    return distinct_cars_per_monitor_window_of(read_table(spark, base_dir, "passes"))


def _count_sum(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("value_sum", "speed_sum")


def pass_counts_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pass count and speed sum per monitor in 10-minute event-time windows."""
    return _count_sum(windowed_count_sum(_passes(spark, base_dir), ["monitor_id"],
                                         F.timestamp_seconds("action_time"), "10 minutes", "speed"))


def pass_counts_arrival_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pass count and speed sum per monitor in one-minute windows of arrival time."""
    return _count_sum(windowed_count_sum(_passes(spark, base_dir), ["monitor_id"],
                                         F.col("arrival_time"), "1 minute", "speed"))


def cumulative_pass_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per monitor, count and speed sum from each UTC midnight, growing hourly to a day."""
    return _count_sum(cumulative_windows(_passes(spark, base_dir), ["monitor_id"],
                                         F.timestamp_seconds("action_time"), "speed", 3600, 86400))


def car_sessions_of(passes: DataFrame, gap_s: int = 10, rows_per_split: int = RPS) -> DataFrame:
    p = _car_passes(passes).select("pass_id", "car", "action_time", "speed")
    s = gap_sessions(p, "car", "action_time", EVENT_ORDER, gap_s, "speed", rows_per_split,
                     counts_from=passes.where(F.col("car").isNotNull()))
    return s.select("car", F.timestamp_seconds("first_time").alias("session_start"),
                    F.timestamp_seconds(F.col("last_time") + gap_s).alias("session_end"),
                    F.col("rows").alias("pass_count"), F.col("value_sum").alias("speed_sum"))


def car_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each car's sightings split into sessions ending after 10 s without a sighting."""
    return car_sessions_of(read_table(spark, base_dir, "passes"))


def speed_sum_per_5_passes_of(passes: DataFrame, rows_per_split: int = RPS) -> DataFrame:
    p = _car_passes(passes).select("pass_id", "car", "action_time", "speed")
    g = count_windows(p, "car", EVENT_ORDER, "action_time", 5, "speed", "pass_id", rows_per_split,
                      counts_from=passes.where(F.col("car").isNotNull()))
    return g.select("car", "group_no", F.col("value_sum").alias("speed_sum"),
                    F.col("last_value").alias("last_pass_id"))


def speed_sum_per_5_passes(spark: SparkSession, base_dir: str) -> DataFrame:
    return speed_sum_per_5_passes_of(read_table(spark, base_dir, "passes"))


def speed_sum_last5_every2_of(passes: DataFrame, rows_per_split: int = RPS) -> DataFrame:
    p = _car_passes(passes).select("pass_id", "car", "action_time", "speed")
    s = sliding_count_windows(p, "car", EVENT_ORDER, "action_time", 5, 2, "speed", "pass_id", rows_per_split,
                              counts_from=passes.where(F.col("car").isNotNull()))
    return s.select("car", "position", F.col("fire_id").alias("pass_id"), F.col("value_sum").alias("speed_sum"))


def speed_sum_last5_every2(spark: SparkSession, base_dir: str) -> DataFrame:
    return speed_sum_last5_every2_of(read_table(spark, base_dir, "passes"))


def speed_threshold_history_of(passes: DataFrame, threshold: float = 200.0, min_readings: int = 3,
                               rows_per_split: int = RPS) -> DataFrame:
    """From a car's ``min_readings``-th reading above ``threshold`` on, the list so far.

    The output itself grows with the square of a car's readings, so only the
    readings (not all passes) are carried: within a slice a running list, and
    the lists of earlier slices of a hot car are prepended.
    """
    r = _car_passes(passes).where(F.col("speed") > threshold).select("pass_id", "car", "action_time", "speed")
    r = ordered.split_hot_keys(r, ["car"], "action_time", rows_per_split)
    r = ordered.positions(r, ["car"], EVENT_ORDER, "_k")
    part = ["car", ordered.SPLIT]
    w = Window.partitionBy(*part).orderBy(*EVENT_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    r = r.withColumn("_local", F.collect_list("speed").over(w))
    per_split = (r.where(F.col(ordered.HOT)).groupBy(*part)
                 .agg(F.sort_array(F.collect_list(F.struct(*EVENT_ORDER, "speed"))).alias("_rows")))
    before = Window.partitionBy("car").orderBy(ordered.SPLIT).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_split.select(*part, F.flatten(F.collect_list(F.col("_rows.speed")).over(before)).alias("_carry"))
    # Few rows, but each holds a hot car's earlier readings: let Spark size-check it.
    r = r.join(carry, part, "left")
    speeds = F.when(F.col("_carry").isNull(), F.col("_local")).otherwise(F.concat("_carry", "_local"))
    return r.where(F.col("_k") >= min_readings).select("car", "pass_id", speeds.alias("speeds"))


def speed_threshold_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return speed_threshold_history_of(read_table(spark, base_dir, "passes"))


# --- watermarks and late data -------------------------------------------

def watermark_progress_of(passes: DataFrame, delay_s: int = 5) -> DataFrame:
    p = distinct_columns(passes, "pass_id", "action_time", "arrival_time")
    return watermark_before(p, ARRIVAL_ORDER, "action_time", delay_s).select("pass_id", "watermark")


def watermark_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each arriving pass, the event-time watermark in force when it arrives."""
    return watermark_progress_of(read_table(spark, base_dir, "passes"))


def _classified(passes: DataFrame) -> DataFrame:
    p = distinct_columns(passes, "pass_id", "monitor_id", "action_time", "arrival_time")
    return classified_rows(p, ARRIVAL_ORDER, "action_time", size_s=600, delay_s=60, lateness_s=300)


def late_window_firings_of(passes: DataFrame) -> DataFrame:
    return window_firings(_classified(passes), ["monitor_id"])


def late_window_firings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Firing log of 10-minute windows with 1-minute delay and 5-minute allowed lateness."""
    return late_window_firings_of(read_table(spark, base_dir, "passes"))


def too_late_passes_of(passes: DataFrame) -> DataFrame:
    c = _classified(passes)
    return c.where(F.col("lateness") == "too_late").select(
        "pass_id", "monitor_id", "action_time", F.timestamp_seconds("window_start_s").alias("window_start"),
        "watermark")


def too_late_passes(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Passes past their window's allowed lateness, written to a table ``too_late`` of their own."""
    late = too_late_passes_of(read_table(spark, base_dir, "passes"))
    return sinks.stored(late, f"{out or new_work_dir(spark, 'late')}/too_late")


# --- lookups ---------------------------------------------------------------

def pass_area_names_of(passes: DataFrame, areas: DataFrame) -> DataFrame:
    p = distinct_columns(passes, "pass_id", "area_id")
    return lookup_default(p, areas, "area_id", "area_name", UNKNOWN_AREA).select("pass_id", "area_id", "area_name")


def pass_area_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pass with its area's name, 未知 when the area is not listed."""
    return pass_area_names_of(read_table(spark, base_dir, "passes"), read_table(spark, base_dir, "areas"))


def pass_monitor_inner_lookup_of(passes: DataFrame, monitors: DataFrame) -> DataFrame:
    p = distinct_columns(passes, "pass_id", "monitor_id")
    m = monitors.select("monitor_id", "speed_limit", F.col("road_id").alias("monitor_road_id"),
                        F.col("area_id").alias("monitor_area_id"))
    return join_inner_dimension(p, m, "monitor_id").select(
        "pass_id", "monitor_id", "speed_limit", "monitor_road_id", "monitor_area_id")


def pass_monitor_inner_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return pass_monitor_inner_lookup_of(read_table(spark, base_dir, "passes"),
                                        read_table(spark, base_dir, "monitors"))


def days_since_violation_of(violations: DataFrame, passes: DataFrame) -> DataFrame:
    """Whole days between each violation and its car's latest sighting.

    The latest sighting per car is a grouped maximum (partial aggregation,
    so a hot car costs nothing extra), joined to the violations by car.
    """
    last = (passes.where(F.col("car").isNotNull()).groupBy("car")
            .agg(F.max("action_time").alias("last_pass_time")))
    v = violations.select("violation_id", "car", "create_time")
    j = v.join(last, "car", "left")
    days = ((F.col("last_pass_time") * 1000 - F.col("create_time")) / F.lit(86_400_000)).cast("long")
    return j.select("violation_id", "car", "last_pass_time", days.alias("days"))


def days_since_violation(spark: SparkSession, base_dir: str) -> DataFrame:
    return days_since_violation_of(read_table(spark, base_dir, "violations"),
                                   read_table(spark, base_dir, "passes"))


# --- reference SQL (DuckDB) ------------------------------------------------

_DISTINCT = "SELECT DISTINCT ON (pass_id) * FROM passes"
_CAR_PASSES = "SELECT DISTINCT ON (pass_id) * FROM passes WHERE car IS NOT NULL"

PREVIOUS_PASS_SQL = f"""
WITH p AS ({_CAR_PASSES})
SELECT pass_id, car, monitor_id, lag(pass_id) OVER w AS prev_pass_id, lag(monitor_id) OVER w AS prev_monitor_id,
       action_time - lag(action_time) OVER w AS gap_s
FROM p WINDOW w AS (PARTITION BY car ORDER BY action_time, pass_id)
"""

RUNNING_MAX_SPEED_SQL = f"""
WITH p AS ({_CAR_PASSES})
SELECT pass_id, car, speed, max(speed) OVER (PARTITION BY car ORDER BY action_time, pass_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_speed
FROM p
"""

RUNNING_FASTEST_PASS_SQL = f"""
WITH p AS ({_CAR_PASSES}),
b AS (SELECT pass_id, car,
             max(CASE WHEN speed IS NOT NULL THEN {{'s': speed, 't': -action_time, 'i': -pass_id,
                                                    'id': pass_id, 'm': monitor_id}} END)
               OVER (PARTITION BY car ORDER BY action_time, pass_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
      FROM p)
SELECT pass_id, car, best.id AS best_pass_id, best.s AS best_speed, best.m AS best_monitor_id FROM b
"""

PASS_COUNT_CHANGELOG_SQL = f"""
WITH p AS (SELECT monitor_id, row_number() OVER (PARTITION BY monitor_id ORDER BY arrival_time, pass_id) AS seq
           FROM ({_DISTINCT}))
SELECT monitor_id, seq, true AS is_add, seq AS pass_count FROM p
UNION ALL
SELECT monitor_id, seq, false AS is_add, seq - 1 AS pass_count FROM p WHERE seq > 1
"""

DISTINCT_CARS_PER_MONITOR_WINDOW_SQL = """
WITH p AS (SELECT monitor_id, car, CAST(floor(action_time / 3600.0) AS BIGINT) * 3600 AS ws
           FROM passes WHERE car IS NOT NULL)
SELECT monitor_id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end,
       count(DISTINCT car) AS car_count
FROM p GROUP BY monitor_id, ws
"""

PASS_COUNTS_TUMBLING_SQL = f"""
WITH p AS (SELECT monitor_id, speed, CAST(floor(action_time / 600.0) AS BIGINT) * 600 AS ws FROM ({_DISTINCT}))
SELECT monitor_id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 600) * 1000000) AS window_end,
       count(*) AS pass_count, CAST(sum(CAST(CAST(speed AS VARCHAR) AS DECIMAL(38,12))) AS DOUBLE) AS speed_sum
FROM p GROUP BY monitor_id, ws
"""

PASS_COUNTS_ARRIVAL_WINDOW_SQL = f"""
WITH p AS (SELECT monitor_id, speed, CAST(floor(epoch_us(arrival_time) / 60000000.0) AS BIGINT) * 60 AS ws
           FROM ({_DISTINCT}))
SELECT monitor_id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 60) * 1000000) AS window_end,
       count(*) AS pass_count, CAST(sum(CAST(CAST(speed AS VARCHAR) AS DECIMAL(38,12))) AS DOUBLE) AS speed_sum
FROM p GROUP BY monitor_id, ws
"""

CUMULATIVE_PASS_COUNTS_SQL = f"""
WITH p AS (SELECT monitor_id, speed, CAST(floor(action_time / 86400.0) AS BIGINT) * 86400 AS d,
                  CAST(floor((action_time - CAST(floor(action_time / 86400.0) AS BIGINT) * 86400) / 3600.0) AS INTEGER) AS h
           FROM ({_DISTINCT})),
days AS (SELECT monitor_id, d, min(h) AS first_h FROM p GROUP BY monitor_id, d),
steps AS (SELECT monitor_id, d, unnest(range(first_h + 1, 25)) AS k FROM days)
SELECT s.monitor_id, make_timestamp(s.d * 1000000) AS window_start,
       make_timestamp((s.d + s.k * 3600) * 1000000) AS window_end,
       count(*) AS pass_count, CAST(sum(CAST(CAST(p.speed AS VARCHAR) AS DECIMAL(38,12))) AS DOUBLE) AS speed_sum
FROM steps s JOIN p ON p.monitor_id = s.monitor_id AND p.d = s.d AND p.h < s.k
GROUP BY s.monitor_id, s.d, s.k
"""

CAR_SESSIONS_SQL = f"""
WITH p AS ({_CAR_PASSES}),
g AS (SELECT *, CASE WHEN lag(action_time) OVER w IS NULL OR action_time - lag(action_time) OVER w > 10
                     THEN 1 ELSE 0 END AS new_session
      FROM p WINDOW w AS (PARTITION BY car ORDER BY action_time, pass_id)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY car ORDER BY action_time, pass_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT car, make_timestamp(min(action_time) * 1000000) AS session_start,
       make_timestamp((max(action_time) + 10) * 1000000) AS session_end,
       count(*) AS pass_count, CAST(sum(CAST(CAST(speed AS VARCHAR) AS DECIMAL(38,12))) AS DOUBLE) AS speed_sum
FROM s GROUP BY car, sid
"""

SPEED_SUM_PER_5_PASSES_SQL = f"""
WITH p AS (SELECT *, row_number() OVER (PARTITION BY car ORDER BY action_time, pass_id) AS pos
           FROM ({_CAR_PASSES}))
SELECT car, CAST(floor((pos - 1) / 5) AS BIGINT) + 1 AS group_no, CAST(sum(CAST(CAST(speed AS VARCHAR) AS DECIMAL(38,12))) AS DOUBLE) AS speed_sum,
       max(CASE WHEN pos % 5 = 0 THEN pass_id END) AS last_pass_id
FROM p GROUP BY car, CAST(floor((pos - 1) / 5) AS BIGINT) + 1 HAVING count(*) = 5
"""

SPEED_SUM_LAST5_EVERY2_SQL = f"""
WITH p AS (SELECT *, row_number() OVER w AS pos,
                  CAST(sum(CAST(CAST(speed AS VARCHAR) AS DECIMAL(38,12))) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS DOUBLE) AS s5
           FROM ({_CAR_PASSES}) WINDOW w AS (PARTITION BY car ORDER BY action_time, pass_id))
SELECT car, pos AS position, pass_id, s5 AS speed_sum FROM p WHERE pos % 2 = 0
"""

SPEED_THRESHOLD_HISTORY_SQL = f"""
WITH r AS (SELECT car, pass_id, row_number() OVER w AS k,
                  list(speed) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS speeds
           FROM ({_CAR_PASSES}) WHERE speed > 200
           WINDOW w AS (PARTITION BY car ORDER BY action_time, pass_id))
SELECT car, pass_id, speeds FROM r WHERE k >= 3
"""

WATERMARK_PROGRESS_SQL = f"""
SELECT pass_id, max(action_time) OVER (ORDER BY arrival_time, pass_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5 AS watermark
FROM ({_DISTINCT})
"""

_CLASSIFIED = f"""
WITH p AS (SELECT pass_id, monitor_id, action_time,
                  max(action_time) OVER (ORDER BY arrival_time, pass_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60 AS wm,
                  CAST(floor(action_time / 600.0) AS BIGINT) * 600 AS ws
           FROM ({_DISTINCT})),
c AS (SELECT *, CASE WHEN wm IS NULL OR wm < ws + 600 THEN 'on_time'
                     WHEN wm < ws + 900 THEN 'late' ELSE 'too_late' END AS cls FROM p)
"""

LATE_WINDOW_FIRINGS_SQL = _CLASSIFIED + """,
w AS (SELECT monitor_id, ws, CAST(sum(CASE WHEN cls = 'on_time' THEN 1 ELSE 0 END) AS BIGINT) AS o,
             CAST(sum(CASE WHEN cls = 'late' THEN 1 ELSE 0 END) AS BIGINT) AS k
      FROM c WHERE cls <> 'too_late' GROUP BY monitor_id, ws),
f AS (SELECT monitor_id, ws, unnest(range(CASE WHEN o > 0 THEN o ELSE 1 END, o + k + 1)) AS pass_count,
             CASE WHEN o > 0 THEN o ELSE 1 END AS first_count FROM w)
SELECT monitor_id, make_timestamp(ws * 1000000) AS window_start,
       CAST(pass_count - first_count AS INTEGER) AS firing_no, CAST(pass_count AS BIGINT) AS pass_count
FROM f
"""

TOO_LATE_PASSES_SQL = _CLASSIFIED + """
SELECT pass_id, monitor_id, action_time, make_timestamp(ws * 1000000) AS window_start, wm AS watermark
FROM c WHERE cls = 'too_late'
"""

PASS_AREA_NAMES_SQL = f"""
SELECT p.pass_id, p.area_id, CASE WHEN a.area_id IS NULL THEN '未知' ELSE a.area_name END AS area_name
FROM ({_DISTINCT}) p LEFT JOIN areas a ON p.area_id = a.area_id
"""

PASS_MONITOR_INNER_LOOKUP_SQL = f"""
SELECT p.pass_id, p.monitor_id, m.speed_limit, m.road_id AS monitor_road_id, m.area_id AS monitor_area_id
FROM ({_DISTINCT}) p JOIN monitors m ON p.monitor_id = m.monitor_id
"""

DAYS_SINCE_VIOLATION_SQL = """
WITH l AS (SELECT car, max(action_time) AS last_pass_time FROM passes WHERE car IS NOT NULL GROUP BY car)
SELECT v.violation_id, v.car, l.last_pass_time,
       CAST(trunc((l.last_pass_time * 1000 - v.create_time) / 86400000.0) AS BIGINT) AS days
FROM violations v LEFT JOIN l ON v.car = l.car
"""
