"""One file per plate on the violation list, from all tables that know it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.text import WHITESPACE_RUN
from roadlens.sources.tables import read_table


def plate(car: Column) -> Column:
    """A plate as written on the car: no white space around it, letters a to z in upper case."""
    bare = F.regexp_replace(car, f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")
    return F.translate(bare, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def dossiers_of(violations: DataFrame, speeding_history: DataFrame, passes: DataFrame, monitors: DataFrame,
                areas: DataFrame) -> DataFrame:
    """Violations, speeding records, sightings and the last place of every listed plate.

    The other tables are cut down to listed plates before they are grouped.
    """
    listed = violations.withColumn("plate", plate(F.col("car"))).where("plate != ''")
    files = listed.groupBy("plate").agg(
        F.count(F.lit(1)).alias("violations"), F.array_sort(F.collect_set("violation")).alias("labels"),
        F.max("create_time").alias("last_violation"))
    plates = files.select("plate")

    speeding = (speeding_history.withColumn("plate", plate(F.col("car"))).join(plates, "plate", "left_semi")
                .groupBy("plate").agg(F.countDistinct("action_time").alias("speeding_records"),
                                      F.max(F.col("real_speed") - F.col("limit_speed")).alias("max_over")))
    last = F.max(F.struct("action_time", "pass_id", "monitor_id"))
    seen = (passes.select(plate(F.col("car")).alias("plate"), "pass_id", "action_time", "monitor_id")
            .join(plates, "plate", "left_semi").distinct()
            .groupBy("plate").agg(F.count(F.lit(1)).alias("passes"), last.alias("last"))
            .select("plate", "passes", F.col("last.action_time").alias("last_pass_time"),
                    F.col("last.monitor_id").alias("last_monitor_id")))
    places = monitors.join(areas, "area_id").select(
        F.col("monitor_id").alias("last_monitor_id"), F.col("area_name").alias("last_area_name"))
    return (files.join(speeding, "plate", "left").join(seen, "plate", "left").join(places, "last_monitor_id", "left")
            .fillna(0, ["speeding_records", "passes"])
            .select("plate", "violations", "labels", "last_violation", "speeding_records", "max_over", "passes",
                    "last_pass_time", "last_monitor_id", "last_area_name"))


def offender_dossier(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is known of every plate on the violation list."""
    names = ("violations", "speeding_history", "passes", "monitors", "areas")
    return dossiers_of(*[read_table(spark, base_dir, name) for name in names])


# --- reference SQL (DuckDB) ------------------------------------------------

_PLATE = (r"translate(regexp_replace(car, '^[\p{Z}\t\n\x{0B}\f\r\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{85}]+$', '', 'g'), "
          "'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')")

OFFENDER_DOSSIER_SQL = f"""
WITH v AS (SELECT {_PLATE} AS plate, count(*) AS violations,
                  coalesce(list_sort(list(DISTINCT violation) FILTER (violation IS NOT NULL)), []) AS labels,
                  max(create_time) AS last_violation
           FROM violations GROUP BY 1 HAVING plate != ''),
s AS (SELECT {_PLATE} AS plate, count(DISTINCT action_time) AS n, max(real_speed - limit_speed) AS max_over
      FROM speeding_history GROUP BY 1),
p AS (SELECT {_PLATE} AS plate, count(DISTINCT pass_id) AS n, max(action_time) AS t,
             last(monitor_id ORDER BY action_time, pass_id) AS m
      FROM passes GROUP BY 1)
SELECT v.plate, violations, labels, last_violation, coalesce(s.n, 0) AS speeding_records, max_over,
       coalesce(p.n, 0) AS passes, t AS last_pass_time, m AS last_monitor_id, area_name AS last_area_name
FROM v LEFT JOIN s USING (plate) LEFT JOIN p USING (plate)
LEFT JOIN monitors ON monitors.monitor_id = m LEFT JOIN areas ON areas.area_id = monitors.area_id
"""
