"""Streamed ingestion over several micro-batches, a restart and messages read again."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from roadlens.plans import ingest
from roadlens.sources.tables import read_table
from roadlens.streaming import ingestion, jobs
from tests.compare import assert_same, duck


def test_topics_are_ingested_once_over_restarts(spark, tables_root):
    base = tables_root / "sf0.001"
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    messages = read_table(spark, str(base), "pass_messages")
    late_half = F.pmod(F.xxhash64("partition", "offset"), F.lit(2)) == 1  # copies of a sighting land in both halves

    def arrive(name, rows):
        rows.coalesce(1).write.parquet(f"{work}/src/pass_messages-{name}.parquet")

    def run():
        stream = jobs.read_table_stream(spark, f"{work}/src", "pass_messages", 1)
        jobs.run_available(ingestion.sightings_stream(stream, f"{work}/clean", f"{work}/bad", f"{work}/ckpt"))

    arrive("1", messages.where(late_half))
    run()
    arrive("2", messages.where(~late_half))
    arrive("3", messages.where("offset % 3 = 0"))  # read again from the same positions
    run()
    con = duck(base)
    assert assert_same(ingestion.read_sightings(spark, f"{work}/clean"), con, ingest.INGEST_PASSES_ONCE_SQL) > 0
    assert assert_same(ingestion.read_quarantine(spark, f"{work}/bad"), con, f"""
        SELECT topic, partition, "offset", timestamp, key, value FROM pass_messages
        JOIN ({ingest.INGEST_PER_TOPIC_SQL}) USING (topic, partition, "offset") WHERE NOT ok""") > 0
