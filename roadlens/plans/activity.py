"""Card-fraud patterns and user activity ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.operators import ordered
from roadlens.operators.dedup import distinct_records
from roadlens.operators.patterns import adjacent_pairs, alternating_pairs
from roadlens.sources.tables import read_table

CARD_ORDER = ["ts", "event_id"]
PURCHASE = "purchase"
CARD_FIELDS = ["event_id", "ts", "location", "action"]


def _elsewhere_soon(within: str) -> F.Column:
    """Current and previous rows in different known places, less than ``within`` apart."""
    return (F.col("location").isNotNull() & F.col("_prev.location").isNotNull()
            & (F.col("location") != F.col("_prev.location"))
            & (F.col("ts") < F.col("_prev.ts") + F.expr(f"INTERVAL {within}")))


def card_location_change_of(card_events: DataFrame, within: str = "10 minutes",
                            rows_per_split: int = ordered.DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Two purchases on one card in different places within ``within``, only
    non-purchases between them, matches not overlapping."""
    purchases = distinct_records(card_events, "event_id").where(F.col("action") == PURCHASE)
    m = alternating_pairs(purchases, "card_id", CARD_ORDER, CARD_FIELDS, _elsewhere_soon(within),
                          F.unix_micros("ts"), rows_per_split)
    return m.select("card_id", F.col("_prev.ts").alias("start_ts"), F.col("ts").alias("end_ts"),
                    F.col("_prev.event_id").alias("start_event_id"), F.col("event_id").alias("end_event_id"),
                    F.col("_prev.action").alias("event"))


def card_location_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return card_location_change_of(read_table(spark, base_dir, "card_events"))


def card_adjacent_purchases_of(card_events: DataFrame, within: str = "10 minutes",
                               rows_per_split: int = ordered.DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Every pair of directly adjacent purchases in different places within ``within``."""
    e = distinct_records(card_events, "event_id")
    both = (F.col("action") == PURCHASE) & (F.col("_prev.action") == PURCHASE)
    m = adjacent_pairs(e, "card_id", CARD_ORDER, CARD_FIELDS, both & _elsewhere_soon(within), F.unix_micros("ts"),
                       rows_per_split)
    return m.select("card_id", F.col("_prev.event_id").alias("first_event_id"),
                    F.col("event_id").alias("second_event_id"), F.col("_prev.ts").alias("first_ts"),
                    F.col("ts").alias("second_ts"))


def card_adjacent_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return card_adjacent_purchases_of(read_table(spark, base_dir, "card_events"))


def top_users_per_window_of(user_actions: DataFrame, size: str = "30 seconds", n: int = 3) -> DataFrame:
    """The ``n`` most active users per event-time window, ties by name.

    Counts are a grouped aggregate per (window, user); the ranking window
    partitions by window only, and ``row_number() <= n`` is cut per
    partition before the shuffle.
    """
    counts = (user_actions.groupBy(F.window(F.timestamp_millis("ts_ms"), size).alias("w"), "username")
              .agg(F.count(F.lit(1)).alias("cnt")))
    return rank_users(counts, n)


def rank_users(counts: DataFrame, n: int = 3) -> DataFrame:
    """Rank (window ``w``, username, cnt) rows within each window and keep the first ``n``."""
    w = Window.partitionBy("w").orderBy(F.col("cnt").desc(), F.col("username").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.col("rank").cast("int"), "username", "cnt"))


def top_users_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most active users in each 30-second event-time window."""
    return top_users_per_window_of(read_table(spark, base_dir, "user_actions"))


# --- reference SQL (DuckDB) ------------------------------------------------

CARD_ADJACENT_PURCHASES_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM card_events),
l AS (SELECT card_id, event_id, ts, location, action,
             lag(event_id) OVER w AS p_id, lag(ts) OVER w AS p_ts, lag(location) OVER w AS p_loc,
             lag(action) OVER w AS p_action
      FROM e WINDOW w AS (PARTITION BY card_id ORDER BY ts, event_id))
SELECT card_id, p_id AS first_event_id, event_id AS second_event_id, p_ts AS first_ts, ts AS second_ts
FROM l WHERE p_id IS NOT NULL AND action = 'purchase' AND p_action = 'purchase'
  AND location IS NOT NULL AND p_loc IS NOT NULL AND location <> p_loc
  AND ts < p_ts + INTERVAL 10 MINUTE
"""

TOP_USERS_PER_WINDOW_SQL = """
WITH c AS (SELECT CAST(floor(ts_ms / 30000.0) AS BIGINT) * 30000 AS ws, username, count(*) AS cnt
           FROM user_actions GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, username ASC) AS rank FROM c)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 30000) * 1000) AS window_end,
       CAST(rank AS INTEGER) AS rank, username, cnt
FROM r WHERE rank <= 3
"""
