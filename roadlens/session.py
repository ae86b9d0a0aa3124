"""Spark session settings and the shared folder for checkpoints and work tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time (all epoch conversions and
# formatted bounds are UTC), adaptive execution for runtime re-planning of
# joins, partition counts and skewed shuffles, and Arrow for the few Pandas
# operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "roadlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone",):
        spark.conf.set(key, DEFAULT_CONF[key])
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, made the context's checkpoint folder.

    Taken from the SparkContext (``setCheckpointDir``) or the
    ``spark.checkpoint.dir`` setting. Only when neither is set does it fall
    back to a folder under the session's warehouse directory, which is
    shared storage on a cluster. Streaming checkpoints, staged tables and
    lineage cuts (``DataFrame.checkpoint``) all live below it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/roadlens-checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def cut_lineage(df):
    """``df.checkpoint()`` into the shared checkpoint folder.

    Computes ``df`` once for all its consumers and keeps the result on
    shared storage, so a lost executor does not force recomputing the
    lineage. Never a local checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark).rstrip("/"), "roadlens", f"{label}-{uuid.uuid4().hex[:12]}")


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    Its consumers then share one computation, a lost executor costs a reread
    instead of the whole lineage, and Spark knows the table's size when it
    chooses joins.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
