"""Time and count windows.

Time windows are half-open ``[start, end)`` and aligned to the epoch, so a
row exactly on a boundary belongs to the later window; windows without rows
emit nothing. All of these work on streams too, except the count windows
and cumulative windows, whose stream forms live in ``roadlens.streaming``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.exact import exact_decimal, exact_sum
from roadlens.operators import ordered


def tumbling_windows(df: DataFrame, ts: Column | str, size: str) -> DataFrame:
    """Add ``window`` (struct start, end): the fixed window holding ``ts``."""
    return df.withColumn("window", F.window(ts, size))


def sliding_windows(df: DataFrame, ts: Column | str, size: str, slide: str) -> DataFrame:
    """One row per (row, window) for overlapping windows of ``size`` every ``slide``."""
    return df.withColumn("window", F.window(ts, size, slide))


def windowed_count_sum(df: DataFrame, keys: Sequence[str], ts: Column, size: str, value: str,
                       slide: str | None = None) -> DataFrame:
    """Row count and sum of ``value`` per key and event-time window.

    ``pass_count`` counts rows (null values included); ``speed_sum`` style
    sums skip nulls and are null when all are null.
    """
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (df.groupBy(*keys, w.alias("w"))
            .agg(F.count(F.lit(1)).alias("pass_count"), exact_sum(F.col(value)).alias("value_sum"))
            .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "pass_count", "value_sum"))


def cumulative_windows(df: DataFrame, keys: Sequence[str], ts: Column, value: str,
                       step_s: int = 3600, max_s: int = 86400) -> DataFrame:
    """Windows that share a start and grow by ``step_s`` up to ``max_s``.

    Rows are aggregated per step first and the step totals expanded
    afterwards, so each row is read once rather than copied ``max/step``
    times. Once a window has a row at some step, every later step has a row.
    """
    epoch = F.unix_seconds(ts)
    start = epoch - F.pmod(epoch, F.lit(max_s))
    step = F.floor((epoch - start) / F.lit(step_s)).cast("int")
    per_step = (df.groupBy(*keys, start.alias("_start"), step.alias("_step"))
                .agg(F.count(F.lit(1)).alias("_n"), F.sum(exact_decimal(F.col(value))).alias("_s")))
    n_steps = max_s // step_s
    expanded = per_step.withColumn("_k", F.explode(F.sequence(F.col("_step") + 1, F.lit(n_steps))))
    return (expanded.groupBy(*keys, "_start", "_k")
            .agg(F.sum("_n").alias("pass_count"), F.sum("_s").cast("double").alias("value_sum"))
            .select(*keys, F.timestamp_seconds("_start").alias("window_start"),
                    F.timestamp_seconds(F.col("_start") + F.col("_k") * step_s).alias("window_end"),
                    "pass_count", "value_sum"))


def gap_sessions(df: DataFrame, key: str, time_col: str, order: Sequence[str], gap_s: int,
                 value: str, rows_per_split: int = ordered.DEFAULT_ROWS_PER_SPLIT,
                 counts_from: DataFrame | None = None) -> DataFrame:
    """Sessions of a key's rows: consecutive rows at most ``gap_s`` apart share one.

    A row starts a session when the key's previous row lies more than
    ``gap_s`` before it; the running count of starts numbers the sessions.
    Both steps are skew-safe (see ``roadlens.operators.ordered``), and the
    per-session totals are a plain grouped aggregate.
    """
    d = ordered.split_hot_keys(df, [key], time_col, rows_per_split, counts_from=counts_from)
    d = ordered.previous_row(d, [key], order, [time_col], "_prev")
    d = d.withColumn("_start", (F.col("_prev").isNull()
                                | (F.col(time_col) - F.col(f"_prev.{time_col}") > gap_s)).cast("int"))
    d = ordered.running(d, [key], order, [("_session", "sum", F.col("_start"))])
    return (d.groupBy(key, "_session")
            .agg(F.min(time_col).alias("first_time"), F.max(time_col).alias("last_time"),
                 F.count(F.lit(1)).alias("rows"), exact_sum(F.col(value)).alias("value_sum")))


def count_windows(df: DataFrame, key: str, order: Sequence[str], order_value: str, size: int,
                  value: str, last_col: str,
                  rows_per_split: int = ordered.DEFAULT_ROWS_PER_SPLIT,
                  counts_from: DataFrame | None = None) -> DataFrame:
    """Sum of ``value`` over each full group of ``size`` consecutive rows of a key.

    Group ``g`` holds positions ``size*(g-1)+1 .. size*g``; a last, partial
    group is left out. ``last_col`` of the group's last row is reported.
    """
    d = ordered.split_hot_keys(df, [key], order_value, rows_per_split, counts_from=counts_from)
    d = ordered.positions(d, [key], order, "_pos")
    g = F.floor((F.col("_pos") - 1) / size).cast("long") + 1
    return (d.groupBy(key, g.alias("group_no"))
            .agg(F.count(F.lit(1)).alias("_n"), exact_sum(F.col(value)).alias("value_sum"),
                 F.max_by(F.col(last_col), F.col("_pos")).alias("last_value"))
            .where(F.col("_n") == size)
            .drop("_n"))


def sliding_count_windows(df: DataFrame, key: str, order: Sequence[str], order_value: str,
                          size: int, slide: int, value: str, id_col: str,
                          rows_per_split: int = ordered.DEFAULT_ROWS_PER_SPLIT,
                          counts_from: DataFrame | None = None) -> DataFrame:
    """On every ``slide``-th row of a key, the sum over its last ``size`` rows (or fewer).

    Each row is sent to the (at most ``ceil(size/slide)``) firing positions
    whose frame holds it, and the frames are summed by a grouped aggregate on
    (key, position). Nothing is gathered per key, so a hot key spreads over
    all tasks.
    """
    d = ordered.split_hot_keys(df, [key], order_value, rows_per_split, counts_from=counts_from)
    d = ordered.positions(d, [key], order, "_pos")
    first_fire = F.ceil(F.col("_pos") / slide) * slide
    targets = F.sequence(first_fire.cast("long"), (F.col("_pos") + size - 1).cast("long"), F.lit(slide).cast("long"))
    t = d.select(key, "_pos", value, id_col,
                 F.explode(F.when(first_fire <= F.col("_pos") + size - 1, targets)
                           .otherwise(F.array().cast("array<bigint>"))).alias("position"))
    return (t.groupBy(key, "position")
            .agg(exact_sum(F.col(value)).alias("value_sum"),
                 F.max(F.when(F.col("_pos") == F.col("position"), F.col(id_col))).alias("fire_id"),
                 F.max(F.when(F.col("_pos") == F.col("position"), F.lit(1))).alias("_present"))
            .where(F.col("_present").isNotNull())
            .drop("_present"))
