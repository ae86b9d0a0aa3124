"""The traffic jobs as one chain, from sightings to the tracks of every listed car.

Each step writes its table, and the next one reads what was written: speeding
records give the limits for dangerous driving, alerts extend the violation
list, and the list decides which cars are tracked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.plans.io import merged_speeding_history
from roadlens.plans.traffic import (
    DANGEROUS_DRIVING,
    cloned_plate_alerts,
    dangerous_driving_alerts,
    offender_tracks,
    speeding_records,
)
from roadlens.session import new_work_dir
from roadlens.sources import sinks
from roadlens.sources.tables import read_table


def enforcement_run(passes: DataFrame, monitors: DataFrame, speeding_history: DataFrame, violations: DataFrame,
                    folder: str, run_no: int = 0) -> DataFrame:
    """Tracks of all listed cars, with those flagged that only this run's alerts have listed.

    Writes the tables ``speeding``, ``alerts`` and ``tracks`` below
    ``folder``. Alerts have new violation ids, fixed by the alert's pass and
    kind, so a repeated run leaves the same rows.
    """
    speeding = sinks.stored(merged_speeding_history(speeding_history, speeding_records(passes, monitors)),
                            f"{folder}/speeding", run_no)
    # One record per car and time is left, so the earliest needs no id to break ties.
    dangerous = dangerous_driving_alerts(passes, speeding.withColumn("id", F.lit(0)))
    last = violations.agg(F.max("violation_id")).first()[0] or 0
    first = passes.agg(F.min("pass_id")).first()[0] or 0
    number = 2 * (F.col("pass_id") - first) + (F.col("violation") == DANGEROUS_DRIVING).cast("long")
    alerts = sinks.stored(cloned_plate_alerts(passes).unionByName(dangerous).select(
        (F.lit(last + 1) + number).alias("violation_id"), "car", "violation", "create_time"), f"{folder}/alerts", run_no)

    tracks = offender_tracks(passes, violations.select("car").unionByName(alerts.select("car")))
    listed = violations.select("car").where(F.col("car").isNotNull()).distinct().withColumn("listed", F.lit(True))
    flagged = (tracks.withColumn("car", F.col("cf1.car")).join(listed, "car", "left")
               .select("rowkey", "cf1", F.col("listed").isNull().alias("newly_listed")))
    return sinks.stored(flagged, f"{folder}/tracks", run_no)


def traffic_enforcement_run(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = [read_table(spark, base_dir, name) for name in ("passes", "monitors", "speeding_history", "violations")]
    return enforcement_run(*tables, folder=new_work_dir(spark, "enforcement"))
