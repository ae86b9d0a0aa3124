"""Streamed ingestion of the message topics into a clean table and a quarantine.

Producers send messages again, so the same sighting can come at several
positions, any time apart. The job keeps every position and every sighting it
has seen in its checkpoint: a message read twice from one position changes
nothing, and a sighting sent twice only raises its number of deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.sources import sinks
from roadlens.sources.messages import PARSED_COLUMNS, parse_by_topic
from roadlens.streaming.jobs import STATE_STORE

POSITION = ["topic", "partition", "offset"]


def sightings_stream(messages: DataFrame, clean: str, quarantine: str, checkpoint: str,
                     once: bool = True) -> StreamingQuery:
    """Write each sighting to ``clean`` and each malformed message to ``quarantine``.

    ``messages`` is a stream with Kafka's columns. Messages equal in topic,
    key and value are deliveries of one sighting; the row of a sighting is
    replaced when it is delivered again (``read_sightings``). Both tables
    hold a folder for each micro-batch, which a replay overwrites. A topic
    without a parser goes to quarantine.

    State grows by one small row for each message and holds each sighting's
    text; RocksDB keeps it on the executors' disks, spread over all of them.
    """
    messages.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    once_each = messages.dropDuplicates(POSITION)
    parsed = parse_by_topic(once_each, keep=[*POSITION, "timestamp", "key", "value"])
    # Malformed messages aren't sightings: each position keeps its own.
    own = F.when(~F.col("ok"), F.struct("partition", "offset")).alias("own")
    sightings = parsed.groupBy("topic", "key", "value", own).agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("first"), F.count(F.lit(1)).alias("deliveries"))

    def write(batch: DataFrame, batch_id: int) -> None:
        flat = batch.select("topic", "first.partition", "first.offset", "first.timestamp", "key", "value", "deliveries")
        flat.persist()
        try:
            names = [*POSITION, "deliveries", "sighting"]
            typed = parse_by_topic(flat.withColumn("sighting", F.sha2(F.to_json(F.struct("topic", "key", "value")), 256)),
                                   keep=[*names, "timestamp", "key", "value"])
            sinks.write_batch(typed.where("ok").select(*names, *PARSED_COLUMNS), clean, batch_id)
            sinks.write_batch(typed.where("NOT ok").select(*POSITION, "timestamp", "key", "value"), quarantine, batch_id)
        finally:
            flat.unpersist()

    w = sightings.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (w.trigger(availableNow=True) if once else w.trigger(processingTime="5 seconds")).start()


def read_sightings(spark: SparkSession, clean: str) -> DataFrame:
    """The clean table: each sighting once, at its first delivery, with its number of deliveries."""
    latest = sinks.read_latest(spark, clean, ["sighting"])
    return latest.select(*POSITION, *PARSED_COLUMNS, "deliveries")


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Malformed messages with their positions and raw values."""
    return sinks.read_batches(spark, quarantine).drop(sinks.BATCH)
