"""Jobs about where rows go: routing, partition placement, file export,
range scans, keyed upserts and streaming jobs with keyed stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.exact import exact_avg
from roadlens.operators.dedup import distinct_columns, distinct_records
from roadlens.operators.lateness import watermark_before
from roadlens.operators.routing import parity_tag, place_by_rule, rebalance, rows_per_partition, tag_rows, write_tagged
from roadlens.plans.traffic import ARRIVAL_ORDER, CONGESTION_FIELDS, CONGESTION_SQL, congestion_windows, speeding_records
from roadlens.session import new_work_dir, staged
from roadlens.sources import sinks
from roadlens.sources.tables import PASS_FIELDS, PASS_RECORD, read_table
from roadlens.streaming import jobs, lateness, running, windows

CENTRAL_AREAS = ("001", "002", "003", "004")


def route_passes_by_tag(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Passes of even and of odd event seconds, each kind written to a folder of its own."""
    p = distinct_records(read_table(spark, base_dir, "passes"))
    tagged = tag_rows(p, parity_tag(F.col("action_time")))
    return write_tagged(tagged, f"{out or new_work_dir(spark, 'tagged')}/passes").select("pass_id", "tag")


def rebalance_passes(spark: SparkSession, base_dir: str, partitions: int = 5) -> DataFrame:
    """All passes spread round-robin over ``partitions`` partitions, counted per partition."""
    return rows_per_partition(rebalance(read_table(spark, base_dir, "passes"), partitions)).select(
        F.col("partition").cast("int"), "row_count")


def partition_passes_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct passes placed by rule: four central areas in partition 0, the rest in 1."""
    p = distinct_columns(read_table(spark, base_dir, "passes"), "pass_id", "area_id")
    rule = F.when(F.col("area_id").isin(*CENTRAL_AREAS), F.lit(0)).otherwise(F.lit(1))
    # Only ids and places move to the two partitions; in order, the ids also take less space on the way.
    placed = place_by_rule(p.select("pass_id", rule.alias("place")).sortWithinPartitions("pass_id"), F.col("place"), 2)
    return placed.select("pass_id", F.spark_partition_id().alias("partition"))


def export_passes_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct passes written as headerless CSV files in parallel, read back."""
    out = new_work_dir(spark, "passes-csv")
    sinks.write_csv(distinct_records(read_table(spark, base_dir, "passes")).select(*PASS_FIELDS), out)
    return sinks.read_csv(spark, out, PASS_RECORD)


def scan_speeding_by_id_ranges(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    """The speeding table read as ``n`` parallel id-range scans over ``(min(id) - 1, max(id)]``."""
    bounds = read_table(spark, base_dir, "speeding_history").agg(F.min("id"), F.max("id")).first()
    lo, hi = int(bounds[0]) - 1, int(bounds[1])
    return sinks.scan_id_ranges(lambda: read_table(spark, base_dir, "speeding_history"), "id", lo, hi, n)


HISTORY_COLUMNS = ["car", "action_time", "monitor_id", "road_id", "real_speed", "limit_speed", "source"]


def merged_speeding_history(history: DataFrame, new_records: DataFrame) -> DataFrame:
    """History with this run's records merged in, one row per (car, action_time).

    A new record replaces old ones; among old rows of one key the largest id
    stays. Merging the same new records again changes nothing.
    """
    old = history.select("id", *HISTORY_COLUMNS[:-1]).withColumn("source", F.lit("history"))
    new = new_records.select(*HISTORY_COLUMNS[:-1]).withColumn("source", F.lit("new"))
    merged = sinks.merge_keyed(old, new, ["car", "action_time"], ["id"])
    return merged.select(*HISTORY_COLUMNS)


def speeding_history_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    new = speeding_records(read_table(spark, base_dir, "passes"), read_table(spark, base_dir, "monitors"))
    return merged_speeding_history(read_table(spark, base_dir, "speeding_history"), new)


def stream_congestion_exact(passes: DataFrame, delay_s: int = 60) -> DataFrame:
    """Congestion windows as a watermarked stream computes them, evaluated per row.

    A pass counts in a window only when the watermark at its arrival (the
    largest earlier event time minus ``delay_s``) is still below the
    window's end. This is the single-task reading of the watermark; Spark's
    own streaming watermark advances per micro-batch (see
    ``roadlens.streaming.jobs.congestion_stream``).
    """
    p = distinct_columns(passes, "pass_id", "monitor_id", "speed", "action_time", "arrival_time")
    p = watermark_before(p, ARRIVAL_ORDER, "action_time", delay_s)
    base = F.col("action_time") - F.pmod(F.col("action_time"), F.lit(60))
    p = p.withColumn("_ws", F.explode(F.sequence(base - 240, base, F.lit(60).cast("long"))))
    kept = p.where(F.col("watermark").isNull() | (F.col("watermark") < F.col("_ws") + 300))
    return (kept.groupBy("_ws", "monitor_id")
            .agg(exact_avg(F.col("speed")).alias("avg_speed"), F.count(F.lit(1)).cast("int").alias("car_count"))
            .select((F.col("_ws") * 1000).alias("start_time"), ((F.col("_ws") + 300) * 1000).alias("end_time"),
                    "monitor_id", "avg_speed", "car_count"))


def stream_congestion_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_congestion_exact(read_table(spark, base_dir, "passes"))


def corrected_windows(complete: DataFrame, live: DataFrame) -> DataFrame:
    """Windows whose live row is missing or counts fewer passes than the complete one, with both figures."""
    before = live.select(F.col("start_time").alias("_start"), F.col("monitor_id").alias("_monitor"),
                         F.col("avg_speed").alias("live_avg_speed"), F.col("car_count").alias("live_car_count"))
    same = (F.col("start_time") == F.col("_start")) & F.col("monitor_id").eqNullSafe(F.col("_monitor"))
    changed = ~F.col("car_count").eqNullSafe(F.col("live_car_count"))
    return complete.join(before, same, "left").where(changed).select(
        "start_time", "end_time", "monitor_id", "live_avg_speed", "live_car_count", "avg_speed", "car_count")


def congestion_corrections(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Late passes brought into the table ``congestion``, which holds the live windows; what has changed."""
    table = f"{out or new_work_dir(spark, 'corrections')}/congestion"
    passes = read_table(spark, base_dir, "passes")
    live = sinks.stored(stream_congestion_exact(passes), table, 0)
    complete = congestion_windows(distinct_columns(passes, *CONGESTION_FIELDS))
    corrections = staged(corrected_windows(complete, live), "corrections")
    sinks.write_batch(corrections.select(*live.columns), table, 1)
    return corrections


# --- streaming jobs run to completion over the table -----------------------

def keyed_latest_pass_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streams the passes; every micro-batch overwrites each changed monitor's count."""
    work = new_work_dir(spark, "monitor-counts")
    jobs.run_available(jobs.monitor_count_stream(jobs.read_table_stream(spark, base_dir, "passes"),
                                                 f"{work}/table", f"{work}/checkpoint"))
    return sinks.read_latest(spark, f"{work}/table", ["monitor_id"]).select("monitor_id", "pass_count")


def stream_late_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The firing log of 10-minute windows kept by a streaming job: each fires when it closes and again per late pass."""
    work = new_work_dir(spark, "late-windows")
    jobs.run_available(lateness.late_window_stream(
        jobs.read_table_stream(spark, base_dir, "passes"), ["monitor_id"], "pass_id", "action_time", "arrival_time",
        work, f"{work}/checkpoint"))
    return lateness.read_firings(spark, work, ["monitor_id"], ended=True)


def _streamed(spark: SparkSession, base_dir: str, transform) -> DataFrame:
    """The rows that ``transform`` appends to a table while the pass table is read as a stream."""
    work = new_work_dir(spark, "running")
    rows = transform(jobs.read_table_stream(spark, base_dir, "passes"))
    jobs.run_available(jobs.append_stream(rows, f"{work}/table", f"{work}/checkpoint"))
    return sinks.read_batches(spark, f"{work}/table").drop(sinks.BATCH)


def stream_running_max_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pass with the highest speed of its car so far, from a stream."""
    return _streamed(spark, base_dir, running.max_speed_so_far)


def stream_pass_count_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each monitor's pass count as retractions and additions, from a stream."""
    return _streamed(spark, base_dir, running.pass_count_changes)


def stream_speed_sum_last5_every2(spark: SparkSession, base_dir: str) -> DataFrame:
    """On every second pass of a car the speed sum over its last five passes, from a stream."""
    return _streamed(spark, base_dir, lambda passes: running.speed_sums_of_last(passes, size=5, every=2))


def _ended_windows(spark: SparkSession, base_dir: str, transform) -> DataFrame:
    """As ``_streamed``, with a last pass far in the future that ends every window."""
    closing = jobs.closing_pass(spark, new_work_dir(spark, "closing"))
    return _streamed(spark, base_dir, lambda passes: transform(passes.unionByName(closing)))


def stream_distinct_cars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct cars per monitor and hour, each hour given out once when it has ended."""
    return _ended_windows(spark, base_dir, windows.distinct_cars)


def stream_cumulative_pass_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each monitor's passes since midnight, given out after every hour."""
    return _ended_windows(spark, base_dir, windows.pass_counts_since_midnight)


def resumable_max_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-car maximum speed kept by a checkpointed streaming job."""
    work = new_work_dir(spark, "max-speed")
    jobs.run_available(jobs.max_speed_stream(jobs.read_table_stream(spark, base_dir, "passes"),
                                             f"{work}/table", f"{work}/checkpoint"))
    return sinks.read_latest(spark, f"{work}/table", ["car"]).select("car", "max_speed")


def traffic_speeding_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagship as a streaming job: passes stream in, the speeding table is upserted."""
    work = new_work_dir(spark, "speeding")
    q = jobs.speeding_stream(spark, jobs.read_table_stream(spark, base_dir, "passes"),
                             read_table(spark, base_dir, "monitors"), f"{work}/table", f"{work}/checkpoint")
    jobs.run_available(q)
    return jobs.read_speeding_table(spark, f"{work}/table")


# --- reference SQL (DuckDB) ------------------------------------------------

ROUTE_PASSES_BY_TAG_SQL = """
SELECT pass_id, CASE WHEN action_time % 2 = 0 THEN 'even' ELSE 'odd' END AS tag
FROM (SELECT DISTINCT ON (pass_id) * FROM passes)
"""

PARTITION_PASSES_BY_AREA_SQL = """
SELECT pass_id, CASE WHEN area_id IN ('001', '002', '003', '004') THEN 0 ELSE 1 END AS partition
FROM (SELECT DISTINCT ON (pass_id) * FROM passes)
"""

EXPORT_PASSES_CSV_SQL = """
SELECT action_time, monitor_id, camera_id, car, speed, road_id, area_id
FROM (SELECT DISTINCT ON (pass_id) * FROM passes)
"""

SCAN_SPEEDING_BY_ID_RANGES_SQL = """
WITH b AS (SELECT min(id) - 1 AS lo, max(id) AS hi FROM speeding_history),
w AS (SELECT lo, hi, (hi - lo) // 8 AS w FROM b)
SELECT CAST(least(7, (id - lo - 1) // w) AS INTEGER) AS range_no, s.*
FROM speeding_history s, w
"""

SPEEDING_HISTORY_UPSERT_SQL = """
WITH new AS (
  SELECT * FROM (
    SELECT p.car, p.action_time, p.monitor_id, p.road_id, p.speed AS real_speed, lim AS limit_speed,
           row_number() OVER (PARTITION BY p.car, p.action_time ORDER BY arrival_time DESC, pass_id DESC) AS rn
    FROM (SELECT p.*, CASE WHEN m.monitor_id IS NULL THEN 60 ELSE m.speed_limit END AS lim
          FROM passes p LEFT JOIN monitors m ON p.monitor_id = m.monitor_id WHERE p.car IS NOT NULL) p
    WHERE speed IS NOT NULL AND lim IS NOT NULL
      AND CAST(CAST(speed AS VARCHAR) AS DECIMAL(38,12)) > CAST(lim AS DECIMAL(38,12)) * 1.1)
  WHERE rn = 1),
old AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY car, action_time ORDER BY id DESC) AS rn
                 FROM speeding_history) WHERE rn = 1)
SELECT car, action_time, monitor_id, road_id, real_speed, limit_speed, 'new' AS source FROM new
UNION ALL
SELECT o.car, o.action_time, o.monitor_id, o.road_id, o.real_speed, o.limit_speed, 'history'
FROM old o WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.car IS NOT DISTINCT FROM o.car
                                                 AND n.action_time = o.action_time)
"""

STREAM_CONGESTION_WATERMARKED_SQL = """
WITH p AS (SELECT *, max(action_time) OVER (ORDER BY arrival_time, pass_id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60 AS wm
           FROM (SELECT DISTINCT ON (pass_id) * FROM passes)),
w AS (SELECT monitor_id, speed, wm,
             (CAST(floor(action_time / 60.0) AS BIGINT) - unnest(range(0, 5))) * 60 AS ws FROM p)
SELECT ws * 1000 AS start_time, (ws + 300) * 1000 AS end_time, monitor_id,
       CAST(sum(CAST(CAST(speed AS VARCHAR) AS DECIMAL(38,12))) AS DOUBLE) / count(speed) AS avg_speed, CAST(count(*) AS INTEGER) AS car_count
FROM w WHERE wm IS NULL OR wm < ws + 300 GROUP BY ws, monitor_id
"""

CONGESTION_CORRECTIONS_SQL = f"""
WITH live AS ({STREAM_CONGESTION_WATERMARKED_SQL}), complete AS ({CONGESTION_SQL})
SELECT c.start_time, c.end_time, c.monitor_id, l.avg_speed AS live_avg_speed, l.car_count AS live_car_count,
       c.avg_speed, c.car_count
FROM complete c LEFT JOIN live l ON l.start_time = c.start_time AND l.monitor_id IS NOT DISTINCT FROM c.monitor_id
WHERE l.car_count IS DISTINCT FROM c.car_count
"""

KEYED_LATEST_PASS_COUNTS_SQL = """
SELECT monitor_id, count(DISTINCT pass_id) AS pass_count FROM passes GROUP BY monitor_id
"""

RESUMABLE_MAX_SPEED_SQL = """
SELECT car, max(speed) AS max_speed FROM passes WHERE car IS NOT NULL AND speed IS NOT NULL GROUP BY car
"""
