"""Windows on a stream that need more than one grouped aggregate; each is given out once, when it has ended."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.exact import exact_sum


def distinct_per_window(rows: DataFrame, keys: list[str], value: str, time: str, size: str, delay: str,
                        out: str = "n") -> DataFrame:
    """Exact number of distinct ``value``s per key and window; nulls don't count.

    Two stateful steps follow each other: the first lets each value of a
    window pass once and is spread over the values, the second counts. What
    they remember goes when the window ends.
    """
    timed = rows.where(F.col(value).isNotNull()).withWatermark(time, delay)
    seen = timed.select(*keys, value, F.window(time, size).alias("window")).dropDuplicates([*keys, value, "window"])
    return seen.groupBy(*keys, "window").agg(F.count(F.lit(1)).alias(out)).select(
        *keys, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), out)


def growing_windows(rows: DataFrame, keys: list[str], value: str, time: str, row_id: str, delay: str,
                    step_s: int = 3600, whole_s: int = 86400) -> DataFrame:
    """Row count and sum of ``value`` since the start of each span of ``whole_s``, given out after every step.

    What has come by the end of a step is the sliding window of the whole
    length with that end, less the rows before the span's start. So one
    grouped aggregate does, and Spark gives out each of its windows once.
    Tasks add up their rows before they send them on. Copies of one
    ``row_id`` count once.
    """
    def span_start(seconds: Column) -> Column:
        return seconds - F.pmod(seconds, F.lit(whole_s))

    timed = rows.withWatermark(time, delay).dropDuplicatesWithinWatermark([row_id])
    slid = timed.select(*keys, value, F.unix_seconds(time).alias("_at"),
                        F.window(time, f"{whole_s} seconds", f"{step_s} seconds").alias("window"))
    since_start = slid.where(F.unix_seconds(F.col("window.start")) <= span_start(F.col("_at")))
    return since_start.groupBy(*keys, "window").agg(
        F.count(F.lit(1)).alias("row_count"), exact_sum(F.col(value)).alias("value_sum")).select(
        *keys, F.timestamp_seconds(span_start(F.unix_seconds(F.col("window.end")) - 1)).alias("window_start"),
        F.col("window.end").alias("window_end"), "row_count", "value_sum")


def distinct_cars(passes: DataFrame, size: str = "1 hour", delay: str = "10 minutes") -> DataFrame:
    """Exact number of distinct cars per monitor and hour."""
    timed = passes.withColumn("at", F.timestamp_seconds("action_time"))
    return distinct_per_window(timed, ["monitor_id"], "car", "at", size, delay, "car_count")


def pass_counts_since_midnight(passes: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Passes and speed sum per monitor since midnight, after every hour."""
    timed = passes.withColumn("at", F.timestamp_seconds("action_time"))
    return growing_windows(timed, ["monitor_id"], "speed", "at", "pass_id", delay).withColumnsRenamed(
        {"row_count": "pass_count", "value_sum": "speed_sum"})
