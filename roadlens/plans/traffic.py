"""The road-traffic monitoring jobs.

Each ``*_records`` / ``*_windows`` function is a DataFrame -> DataFrame job
that works on a table and on a stream; each function named after a job takes
``(spark, base_dir)``, reads the tables it needs from ``base_dir``, writes its
result below the folder ``out`` and returns what it wrote. Without ``out`` it
writes to a new folder below the shared checkpoint folder.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions.exact import exact_avg, exceeds
from roadlens.functions.time import format_utc
from roadlens.operators import ordered
from roadlens.operators.dedup import distinct_columns, first_per_key, last_per_key
from roadlens.operators.lookup import on_watchlist
from roadlens.operators.patterns import consecutive_matches
from roadlens.operators.windows import sliding_windows
from roadlens.session import new_work_dir
from roadlens.sources import sinks
from roadlens.sources.tables import read_table

CLONED_PLATE = "涉嫌套牌车"          # "suspected cloned plate"
DANGEROUS_DRIVING = "涉嫌危险驾驶"   # "suspected dangerous driving"

ARRIVAL_ORDER = ["arrival_time", "pass_id"]
EVENT_ORDER = ["action_time", "pass_id"]


# --- speeding ------------------------------------------------------------

def with_speed_limit(passes: DataFrame, monitors: DataFrame, unknown_limit: int | None = 60,
                     null_limit: int | None = None) -> DataFrame:
    """Add ``limit_speed``: the monitor's limit; ``unknown_limit`` for a monitor
    with no row; ``null_limit`` for a listed monitor whose limit is null (None
    keeps it null, so such passes never qualify). Zero is a real limit."""
    dim = monitors.select(F.col("monitor_id").alias("_m"), F.col("speed_limit").alias("_lim"),
                          F.lit(True).alias("_known"))
    joined = passes.join(dim, F.col("monitor_id") == F.col("_m"), "left")
    limit = (F.when(F.col("_known").isNull(), F.lit(unknown_limit))
             .when(F.col("_lim").isNull(), F.lit(null_limit))
             .otherwise(F.col("_lim")))
    return joined.withColumn("limit_speed", limit.cast("int")).drop("_m", "_lim", "_known")


def speeding_passes(passes: DataFrame, monitors: DataFrame, factor: str = "1.1",
                    unknown_limit: int | None = 60, null_limit: int | None = None) -> DataFrame:
    """Passes with ``speed > limit * factor`` (exact decimal), with ``limit_speed``."""
    return (with_speed_limit(passes, monitors, unknown_limit, null_limit)
            .where(exceeds(F.col("speed"), F.col("limit_speed"), factor)))


def speeding_records(passes: DataFrame, monitors: DataFrame, factor: str = "1.1") -> DataFrame:
    """Speeding table rows, one per (car, action_time): the last arrival wins.

    Re-delivered copies agree in every column, so they need no separate
    de-duplication: the keyed reduction below keeps one of them.
    """
    fast = speeding_passes(passes.where(F.col("car").isNotNull()), monitors, factor)
    best = last_per_key(
        fast.withColumnRenamed("speed", "real_speed"),
        ["car", "action_time"], ARRIVAL_ORDER,
        ["monitor_id", "road_id", "real_speed", "limit_speed"])
    return best.select("car", "monitor_id", "road_id", "real_speed", "limit_speed", "action_time")


def traffic_speeding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship: passes over 1.1 times their monitor's limit, one per car and second."""
    return speeding_records(read_table(spark, base_dir, "passes"), read_table(spark, base_dir, "monitors"))


def strict_speeding_records(passes: DataFrame, monitors: DataFrame) -> DataFrame:
    """Every pass over its limit (a missing or null limit is 60), appended as is.

    ``real_speed`` is stored as decimal(5,2), rounded half up; the comparison
    uses the unrounded speed.
    """
    fast = speeding_passes(passes, monitors, factor="1", unknown_limit=60, null_limit=60)
    stored = F.round(F.col("speed").cast("decimal(38,12)"), 2).try_cast("decimal(5,2)")
    return fast.select("pass_id", "car", "monitor_id", "road_id", stored.alias("real_speed"),
                       "limit_speed", "action_time")


def traffic_speeding_strict(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Every pass over its limit, appended to the table ``speeding_strict``."""
    rows = strict_speeding_records(read_table(spark, base_dir, "passes"), read_table(spark, base_dir, "monitors"))
    return sinks.stored(rows, f"{out or new_work_dir(spark, 'traffic')}/speeding_strict")


# --- congestion ----------------------------------------------------------

CONGESTION_FIELDS = ("pass_id", "monitor_id", "speed", "action_time")


def congestion_windows(passes: DataFrame, size_s: int = 300, slide_s: int = 60) -> DataFrame:
    """Mean speed and number of passes per monitor in sliding event-time windows.

    ``car_count`` counts passes, not distinct cars. Input must already be one
    row per pass. On a table, passes are first aggregated per monitor and
    slide-sized step (count, exact speed sum), and only those partial sums
    are copied into the ``size_s / slide_s`` windows that contain the step,
    so rows are not multiplied before the shuffle. A stream uses Spark's
    sliding ``window`` directly, as streams allow one aggregation.
    """
    if passes.isStreaming:
        return (sliding_windows(passes, F.timestamp_seconds("action_time"), f"{size_s} seconds", f"{slide_s} seconds")
                .groupBy("window", "monitor_id")
                .agg(exact_avg(F.col("speed")).alias("avg_speed"), F.count(F.lit(1)).cast("int").alias("car_count"))
                .select(F.unix_millis(F.col("window.start")).alias("start_time"),
                        F.unix_millis(F.col("window.end")).alias("end_time"),
                        "monitor_id", "avg_speed", "car_count"))
    step = F.col("action_time") - F.pmod(F.col("action_time"), F.lit(slide_s))
    per_step = (passes.groupBy("monitor_id", step.alias("_step"))
                .agg(F.count(F.lit(1)).alias("_n"), F.count("speed").alias("_k"),
                     F.sum(F.col("speed").cast("decimal(38,12)")).alias("_s")))
    starts = F.sequence(F.col("_step") - (size_s - slide_s), F.col("_step"), F.lit(slide_s).cast("long"))
    per_window = (per_step.withColumn("_ws", F.explode(starts))
                  .groupBy("_ws", "monitor_id")
                  .agg(F.sum("_n").alias("_n"), F.sum("_k").alias("_k"), F.sum("_s").alias("_s")))
    return per_window.select((F.col("_ws") * 1000).alias("start_time"),
                             ((F.col("_ws") + size_s) * 1000).alias("end_time"), "monitor_id",
                             (F.col("_s").cast("double") / F.col("_k")).alias("avg_speed"),
                             F.col("_n").cast("int").alias("car_count"))


def traffic_congestion(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Five-minute windows sliding every minute, written to the table ``congestion``."""
    windows = congestion_windows(distinct_columns(read_table(spark, base_dir, "passes"), *CONGESTION_FIELDS))
    return sinks.stored(windows, f"{out or new_work_dir(spark, 'traffic')}/congestion")


def slowest_monitors(congestion: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` slowest monitors per window; the busier wins a tie, then the lower id.

    Means come from exact sums, so their order is the same in every run.
    ``row_number() <= n`` lets Spark cut each partition to its top rows
    before the shuffle (WindowGroupLimit).
    """
    w = Window.partitionBy("end_time").orderBy(
        F.col("avg_speed").asc_nulls_last(), F.col("car_count").desc(), F.col("monitor_id").asc())
    return (congestion.withColumn("rn", F.row_number().over(w))
            .where(F.col("rn") <= n)
            .select("start_time", "end_time", "monitor_id", "avg_speed", "car_count",
                    F.col("rn").cast("int").alias("rn")))


def traffic_congestion_top(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The two slowest monitors of each window of ``congestion``, written to the table ``congestion_top``."""
    out = out or new_work_dir(spark, "traffic")
    return sinks.stored(slowest_monitors(traffic_congestion(spark, base_dir, out)), f"{out}/congestion_top")


def congestion_alerts_from(congestion: DataFrame, monitors: DataFrame, ratio: str = "0.5",
                           min_passes: int = 5) -> DataFrame:
    """Windows whose mean speed is below ``ratio`` times the limit with enough passes."""
    lim = monitors.select("monitor_id", "speed_limit").where(
        F.col("speed_limit").isNotNull() & (F.col("speed_limit") > 0))
    j = congestion.join(lim, "monitor_id", "inner")
    # ratio * limit is exact in doubles for ratios such as 0.5.
    slow = F.col("avg_speed") < F.col("speed_limit").cast("double") * F.lit(float(Decimal(ratio)))
    return (j.where((F.col("car_count") >= min_passes) & F.col("avg_speed").isNotNull() & slow)
            .select("start_time", "end_time", "monitor_id", "avg_speed", "car_count", "speed_limit"))


def congestion_alerts(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Monitors at less than half their limit in a window of ``congestion``, appended to ``congestion_alerts``."""
    out = out or new_work_dir(spark, "traffic")
    alerts = congestion_alerts_from(traffic_congestion(spark, base_dir, out), read_table(spark, base_dir, "monitors"))
    return sinks.stored(alerts, f"{out}/congestion_alerts")


# --- cloned plates -------------------------------------------------------

def cloned_plate_alerts(passes: DataFrame, max_gap_s: int = 10,
                        rows_per_split: int = ordered.DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """A car seen at another monitor less than ``max_gap_s`` after its previous pass.

    Passes of a car are ordered by event time, then ``pass_id``; the alert is
    stamped with the later pass's time in epoch milliseconds.
    """
    p = distinct_columns(passes.where(F.col("car").isNotNull()), "pass_id", "car", "monitor_id", "action_time")
    p = ordered.split_hot_keys(p, ["car"], "action_time", rows_per_split,
                               counts_from=passes.where(F.col("car").isNotNull()))
    p = ordered.previous_row(p, ["car"], EVENT_ORDER, ["monitor_id", "action_time"], "prev")
    gap = F.col("action_time") - F.col("prev.action_time")
    hit = (F.col("prev").isNotNull() & (F.col("prev.monitor_id") != F.col("monitor_id"))
           & (gap < max_gap_s))
    return p.where(hit).select("pass_id", "car", F.lit(CLONED_PLATE).alias("violation"),
                               (F.col("action_time") * 1000).alias("create_time"))


def traffic_cloned_plates(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Cars seen at two monitors within ten seconds, appended to the alert table ``cloned_plates``."""
    alerts = cloned_plate_alerts(read_table(spark, base_dir, "passes"))
    return sinks.stored(alerts, f"{out or new_work_dir(spark, 'traffic')}/cloned_plates")


# --- offender tracks -----------------------------------------------------

TRACK_FIELDS = ["monitor_id", "camera_id", "car", "road_id", "area_id", "speed", "action_time"]


def offender_tracks(passes: DataFrame, violations: DataFrame) -> DataFrame:
    """Every pass of a listed car as one wide row per ``car_actionTime`` key.

    The watch list is a semi join, so a car listed many times is tracked
    once; a repeated row key keeps the last arrival, as an overwrite would.
    """
    tracked = on_watchlist(passes.where(F.col("car").isNotNull()), violations, "car")
    keyed = tracked.withColumn("rowkey", F.concat(F.col("car"), F.lit("_"),
                                                  F.col("action_time").cast("string")))
    best = last_per_key(keyed, ["rowkey"], ARRIVAL_ORDER, TRACK_FIELDS)
    return best.select("rowkey", F.struct(*TRACK_FIELDS).alias("cf1"))


def traffic_offender_tracks(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Sightings of listed cars, written to the table ``tracks`` with one wide row per key."""
    tracks = offender_tracks(read_table(spark, base_dir, "passes"), read_table(spark, base_dir, "violations"))
    return sinks.stored(tracks, f"{out or new_work_dir(spark, 'traffic')}/tracks")


# --- vehicles per area ---------------------------------------------------

def area_distribution(passes: DataFrame, size: str = "10 minutes", time_col: str = "arrival_time") -> DataFrame:
    """Distinct cars per area in tumbling windows of ``time_col`` (arrival time by default)."""
    p = passes.where(F.col("area_id").isNotNull() & F.col("car").isNotNull())
    return (p.groupBy(F.window(time_col, size).alias("w"), "area_id")
            .agg(F.countDistinct("car").cast("int").alias("car_count"))
            .select("area_id", "car_count",
                    format_utc(F.col("w.start")).alias("window_start"),
                    format_utc(F.col("w.end")).alias("window_end")))


def traffic_area_distribution(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Distinct cars per area and ten minutes of arrival, appended to the table ``area_distribution``."""
    cars = area_distribution(read_table(spark, base_dir, "passes"))
    return sinks.stored(cars, f"{out or new_work_dir(spark, 'traffic')}/area_distribution")


# --- dangerous driving ---------------------------------------------------

def first_recorded_limits(speeding_history: DataFrame) -> DataFrame:
    """Each car's limit: that of its earliest speeding record (by time, then id)."""
    return first_per_key(speeding_history.where(F.col("car").isNotNull()), ["car"],
                         ["action_time", "id"], ["limit_speed"])


def dangerous_driving_alerts(passes: DataFrame, speeding_history: DataFrame, factor: str = "1.2",
                             default_limit: int = 0, count: int = 3, within_s: int = 120,
                             rows_per_split: int = ordered.DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """``count`` consecutive passes of a car above ``limit * factor`` within ``within_s``.

    Matches never overlap: scanning a car's passes in event order, the
    earliest pass that starts a match is reported, and the scan resumes after
    the match's last pass.
    """
    p = distinct_columns(passes.where(F.col("car").isNotNull()), "pass_id", "car", "action_time", "speed")
    limits = first_recorded_limits(speeding_history)
    p = p.join(limits, "car", "left")
    limit = F.coalesce(F.col("limit_speed"), F.lit(default_limit))
    p = p.withColumn("ok", F.coalesce(exceeds(F.col("speed"), limit, factor), F.lit(False)))
    starts = consecutive_matches(p, "car", EVENT_ORDER, "ok", "action_time", count, within_s,
                                 rows_per_split=rows_per_split,
                                 counts_from=passes.where(F.col("car").isNotNull()))
    return starts.select("pass_id", "car", F.lit(DANGEROUS_DRIVING).alias("violation"),
                         (F.col("action_time") * 1000).alias("create_time"))


def traffic_dangerous_driving(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Cars far above their limit three times in a row, appended to the alert table ``dangerous_driving``."""
    alerts = dangerous_driving_alerts(read_table(spark, base_dir, "passes"), read_table(spark, base_dir, "speeding_history"))
    return sinks.stored(alerts, f"{out or new_work_dir(spark, 'traffic')}/dangerous_driving")


# --- reference SQL (DuckDB) ------------------------------------------------
# Each statement states a job's result directly over the tables registered
# as views; the tests compare the jobs with them.

_EXACT_SPEED = "CAST(CAST(speed AS VARCHAR) AS DECIMAL(38,12))"

SPEEDING_RECORDS_SQL = f"""
WITH j AS (
  SELECT p.*, CASE WHEN m.monitor_id IS NULL THEN 60 ELSE m.speed_limit END AS limit_speed
  FROM passes p LEFT JOIN monitors m ON p.monitor_id = m.monitor_id
  WHERE p.car IS NOT NULL),
f AS (
  SELECT * FROM j
  WHERE speed IS NOT NULL AND limit_speed IS NOT NULL
    AND {_EXACT_SPEED} > CAST(limit_speed AS DECIMAL(38,12)) * 1.1),
r AS (
  SELECT *, row_number() OVER (PARTITION BY car, action_time ORDER BY arrival_time DESC, pass_id DESC) AS rn
  FROM f)
SELECT car, monitor_id, road_id, speed AS real_speed, limit_speed, action_time FROM r WHERE rn = 1
"""

STRICT_SPEEDING_SQL = f"""
SELECT pass_id, car, p.monitor_id, p.road_id,
       CAST(round({_EXACT_SPEED}, 2) AS DECIMAL(5,2)) AS real_speed,
       CAST(coalesce(m.speed_limit, 60) AS INTEGER) AS limit_speed, action_time
FROM passes p LEFT JOIN monitors m ON p.monitor_id = m.monitor_id
WHERE speed IS NOT NULL AND {_EXACT_SPEED} > CAST(coalesce(m.speed_limit, 60) AS DECIMAL(38,12))
"""

CONGESTION_SQL = """
WITH p AS (SELECT DISTINCT ON (pass_id) * FROM passes),
w AS (SELECT monitor_id, speed,
             (CAST(floor(action_time / 60.0) AS BIGINT) - unnest(range(0, 5))) * 60 AS ws FROM p)
SELECT ws * 1000 AS start_time, (ws + 300) * 1000 AS end_time, monitor_id,
       CAST(sum(CAST(CAST(speed AS VARCHAR) AS DECIMAL(38,12))) AS DOUBLE) / count(speed) AS avg_speed, CAST(count(*) AS INTEGER) AS car_count
FROM w GROUP BY ws, monitor_id
"""

CONGESTION_TOP_SQL = f"""
WITH c AS ({CONGESTION_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY end_time
                                   ORDER BY avg_speed ASC NULLS LAST, car_count DESC, monitor_id ASC) AS rn
      FROM c)
SELECT start_time, end_time, monitor_id, avg_speed, car_count, CAST(rn AS INTEGER) AS rn FROM r WHERE rn <= 2
"""

CONGESTION_ALERTS_SQL = f"""
WITH c AS ({CONGESTION_SQL})
SELECT start_time, end_time, c.monitor_id, avg_speed, car_count, m.speed_limit
FROM c JOIN monitors m ON c.monitor_id = m.monitor_id
WHERE m.speed_limit IS NOT NULL AND m.speed_limit > 0 AND car_count >= 5
  AND avg_speed IS NOT NULL AND avg_speed < 0.5 * m.speed_limit
"""

CLONED_PLATES_SQL = """
WITH p AS (SELECT DISTINCT ON (pass_id) * FROM passes WHERE car IS NOT NULL),
l AS (SELECT pass_id, car, monitor_id, action_time,
             lag(monitor_id) OVER w AS prev_monitor, lag(action_time) OVER w AS prev_time,
             lag(pass_id) OVER w AS prev_id
      FROM p WINDOW w AS (PARTITION BY car ORDER BY action_time, pass_id))
SELECT pass_id, car, '涉嫌套牌车' AS violation, action_time * 1000 AS create_time
FROM l WHERE prev_id IS NOT NULL AND prev_monitor <> monitor_id AND action_time - prev_time < 10
"""

OFFENDER_TRACKS_SQL = """
WITH p AS (SELECT *, car || '_' || CAST(action_time AS VARCHAR) AS rowkey FROM passes
           WHERE car IN (SELECT car FROM violations WHERE car IS NOT NULL)),
r AS (SELECT *, row_number() OVER (PARTITION BY rowkey ORDER BY arrival_time DESC, pass_id DESC) AS rn FROM p)
SELECT rowkey, {'monitor_id': monitor_id, 'camera_id': camera_id, 'car': car, 'road_id': road_id,
                'area_id': area_id, 'speed': speed, 'action_time': action_time} AS cf1
FROM r WHERE rn = 1
"""

AREA_DISTRIBUTION_SQL = """
WITH p AS (SELECT area_id, car, CAST(floor(epoch_us(arrival_time) / 600000000.0) AS BIGINT) * 600 AS ws
           FROM passes WHERE area_id IS NOT NULL AND car IS NOT NULL)
SELECT area_id, CAST(count(DISTINCT car) AS INTEGER) AS car_count,
       strftime(make_timestamp(ws * 1000000), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(make_timestamp((ws + 600) * 1000000), '%Y-%m-%d %H:%M:%S') AS window_end
FROM p GROUP BY area_id, ws
"""
