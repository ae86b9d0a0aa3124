"""Structured Streaming forms of the jobs.

Each job reads a stream, keeps its state in the checkpoint folder it is
given, and writes through ``foreachBatch`` into a keyed table
(``roadlens.sources.sinks``), where a replayed micro-batch overwrites itself.
Stopping a job and starting it again with the same checkpoint folder
continues where it stopped, without loss and without counting twice.

``run_available`` drains what is available now and stops, which is how the
batch entry points and the tests drive these jobs; in production the same
query runs with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.functions.text import tokens
from roadlens.plans.traffic import ARRIVAL_ORDER, congestion_windows, speeding_passes
from roadlens.sources import sinks
from roadlens.sources.tables import SCHEMAS

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``.

    ``<name>.parquet`` and ``<name>-*.parquet`` are picked up, be they files
    or folders of part files, in the order they appear; each trigger takes at
    most ``max_files_per_trigger`` new files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}")


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with ``availableNow`` has drained its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df: DataFrame, checkpoint: str, handler, mode: str = "update", once: bool = True) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="5 seconds")
    return w.start()


def closing_pass(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of one pass in the year 2255, which moves the watermark past every real pass."""
    values = {"pass_id": F.lit(-1), "car": F.lit(""), "action_time": F.lit(9_000_000_000),
              "arrival_time": F.timestamp_seconds(F.lit(9_000_000_000))}
    schema = SCHEMAS["passes"]
    row = spark.range(1).select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
    row.write.parquet(folder)
    return spark.readStream.schema(schema).parquet(folder)


def append_stream(rows: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append a stream's rows to ``table``, a folder for each micro-batch, which a replay overwrites."""
    def store(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, table, batch_id)

    return _start(rows, checkpoint, store, mode="append", once=once)


# --- speeding: stream-static lookup, keyed upsert --------------------------

SPEEDING_KEYS = ["car", "action_time"]


def speeding_stream(spark: SparkSession, passes: DataFrame, monitors: DataFrame, table: str,
                    checkpoint: str, once: bool = True) -> StreamingQuery:
    """Speeding records upserted into ``table`` keyed by (car, action_time).

    The monitor limits are a stream-static join (the dimension is broadcast
    when small). Each micro-batch keeps its last arrival per key and writes
    it with the arrival order, so a reader resolves a key across batches to
    the last arrival, as an upsert would leave it.
    """
    fast = speeding_passes(passes.where(F.col("car").isNotNull()), monitors, "1.1")
    rows = fast.select("car", "action_time", "monitor_id", "road_id", F.col("speed").alias("real_speed"),
                       "limit_speed", *ARRIVAL_ORDER)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(sinks.latest_by_key(batch, SPEEDING_KEYS, ARRIVAL_ORDER), table, batch_id)

    return _start(rows, checkpoint, upsert, mode="append", once=once)


def read_speeding_table(spark: SparkSession, table: str) -> DataFrame:
    latest = sinks.read_latest(spark, table, SPEEDING_KEYS, ARRIVAL_ORDER)
    return latest.select("car", "monitor_id", "road_id", "real_speed", "limit_speed", "action_time")


# --- running counts and maxima kept in a keyed store -----------------------

def monitor_count_stream(passes: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Each monitor's count of distinct passes, overwritten in ``table`` every micro-batch.

    Re-delivered passes are dropped by a streaming de-duplication on
    ``pass_id`` whose state lives in the checkpoint.
    """
    counts = (passes.dropDuplicates(["pass_id"]).groupBy("monitor_id")
              .agg(F.count(F.lit(1)).alias("pass_count")))

    def store(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, table, batch_id)

    return _start(counts, checkpoint, store, once=once)


def max_speed_stream(passes: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Per-car maximum speed; the state and the input position live in the checkpoint."""
    best = (passes.where(F.col("car").isNotNull() & F.col("speed").isNotNull())
            .groupBy("car").agg(F.max("speed").alias("max_speed")))

    def store(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, table, batch_id)

    return _start(best, checkpoint, store, once=once)


def word_count_stream(spark: SparkSession, text_folder: str, table: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Running word counts over text files arriving in ``text_folder``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.text(text_folder)
    counts = (lines.select(F.explode(tokens(F.col("value"))).alias("word")).where(F.col("word") != "")
              .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))

    def store(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, table, batch_id)

    return _start(counts, checkpoint, store, once=once)


# --- congestion with a watermark: each window written once when it closes --

def congestion_stream(passes: DataFrame, table: str, checkpoint: str, delay: str = "1 minute",
                      once: bool = True) -> StreamingQuery:
    """Sliding-window congestion on event time with a watermark, in append mode.

    A window is emitted once, after the watermark passes its end; passes
    behind the watermark are dropped by Spark.
    """
    timed = passes.withColumn("event_time", F.timestamp_seconds("action_time")).withWatermark("event_time", delay)
    windows = (timed.dropDuplicatesWithinWatermark(["pass_id"])
               .groupBy(F.window("event_time", "5 minutes", "1 minute"), "monitor_id")
               .agg(F.avg("speed").alias("avg_speed"), F.count(F.lit(1)).cast("int").alias("car_count"))
               .select(F.unix_millis(F.col("window.start")).alias("start_time"),
                       F.unix_millis(F.col("window.end")).alias("end_time"), "monitor_id", "avg_speed",
                       "car_count"))

    def store(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, table, batch_id)

    return _start(windows, checkpoint, store, mode="append", once=once)


def congestion_and_top_stream(passes: DataFrame, windows_table: str, top_table: str, checkpoint: str,
                              once: bool = True) -> StreamingQuery:
    """One read of the pass stream feeding two sinks: the windows and their top 2.

    Each micro-batch's changed rows are written to the window table. Their
    windows are then ranked anew over all their monitors, as that table has
    them, and the ranks overwrite the earlier ones (``read_congestion_top``).
    """
    from roadlens.plans.traffic import slowest_monitors

    windows = congestion_windows(passes.dropDuplicates(["pass_id"]))

    def both(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            sinks.write_batch(batch, windows_table, batch_id)
            whole = (read_congestion_table(batch.sparkSession, windows_table)
                     .join(batch.select("end_time").distinct(), "end_time", "left_semi"))
            sinks.write_batch(slowest_monitors(whole), top_table, batch_id)
        finally:
            batch.unpersist()

    return _start(windows, checkpoint, both, once=once)


def read_congestion_table(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_latest(spark, table, ["start_time", "end_time", "monitor_id"])


def read_congestion_top(spark: SparkSession, table: str) -> DataFrame:
    """The current ranks. A window never loses a monitor, so each rank once given is only overwritten."""
    return sinks.read_latest(spark, table, ["end_time", "rn"])


# --- top-N per window, each window emitted once after it closes ------------

def top_users_stream(actions: DataFrame, table: str, checkpoint: str, size: str = "30 seconds", n: int = 3,
                     delay: str = "15 minutes", once: bool = True) -> StreamingQuery:
    """The ``n`` most active users per event-time window, written when the window closes.

    Counts per (window, user) run in append mode under a watermark, so each
    micro-batch holds only closed windows; the ranking of those windows
    happens in ``foreachBatch``.
    """
    from roadlens.plans.activity import rank_users

    counts = (actions.withColumn("event_time", F.timestamp_millis("ts_ms")).withWatermark("event_time", delay)
              .groupBy(F.window("event_time", size).alias("w"), "username")
              .agg(F.count(F.lit(1)).alias("cnt")))

    def store(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(rank_users(batch, n), table, batch_id)

    return _start(counts, checkpoint, store, mode="append", once=once)
