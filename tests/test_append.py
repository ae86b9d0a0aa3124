"""Appending alerts to the violation list, and streams over tables that are folders."""

from __future__ import annotations
from roadlens.plans.traffic import traffic_cloned_plates
from roadlens.sources.tables import read_table
from roadlens.streaming import jobs


def test_streams_read_tables_stored_as_folders(spark, tables_root, tmp_path):
    passes = read_table(spark, str(tables_root / "sf0.001"), "passes")
    passes.repartition(3).write.parquet(f"{tmp_path}/in/passes.parquet")
    query = (jobs.read_table_stream(spark, f"{tmp_path}/in", "passes").writeStream.trigger(availableNow=True)
             .option("checkpointLocation", f"{tmp_path}/c").format("parquet").start(f"{tmp_path}/out"))
    jobs.run_available(query)
    assert spark.read.parquet(f"{tmp_path}/out").count() == passes.count()
