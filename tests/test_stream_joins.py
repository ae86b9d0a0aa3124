"""Joins of two streams over several micro-batches against the reference SQL of the table joins."""

from __future__ import annotations

import os
import tempfile

import pytest
from roadlens.plans import events
from roadlens.sources import sinks
from roadlens.streaming import jobs, windows
from tests.compare import assert_same, duck
from tests.test_streaming import _closing_file, _split_into_files


@pytest.fixture
def pass_files(spark, tables_root, tmp_path):
    """The passes in three files by time of arrival, and a last one that ends the input."""
    _split_into_files(spark, tables_root / "sf0.001", str(tmp_path), 3)
    _closing_file(str(tmp_path))
    return str(tmp_path)


def _road_passes(spark, rows):
    """Rows made up for the test: (id, seconds, road)."""
    return spark.createDataFrame([(i, t, "car", road) for i, t, road in rows],
                                 "pass_id long, action_time long, car string, road_id string")


@pytest.mark.parametrize(("stream", "sql"), [
    (windows.distinct_cars, events.DISTINCT_CARS_PER_MONITOR_WINDOW_SQL),
    (windows.pass_counts_since_midnight, events.CUMULATIVE_PASS_COUNTS_SQL),
], ids=["distinct cars", "since midnight"])
def test_ended_windows_equal_table_job(spark, tables_root, pass_files, stream, sql):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = stream(jobs.read_table_stream(spark, pass_files, "passes", 1), delay="10000 days")
    jobs.run_available(jobs.append_stream(rows, f"{work}/table", f"{work}/ckpt"))
    assert assert_same(sinks.read_batches(spark, f"{work}/table").drop(sinks.BATCH), duck(tables_root / "sf0.001"), sql) > 0
