"""Approximate results within their stated error, and the graph job against union-find."""

from __future__ import annotations

import math

import pytest
from roadlens.sources.tables import read_table


def test_rebalance_spreads_evenly(spark, tables_root):
    from roadlens.plans import io
    base = tables_root / "sf0.01"
    rows = io.rebalance_passes(spark, str(base)).collect()
    total = read_table(spark, str(base), "passes").count()
    assert sorted(r.partition for r in rows) == [0, 1, 2, 3, 4]
    assert sum(r.row_count for r in rows) == total
    assert all(abs(r.row_count - total / 5) <= 0.01 * total / 5 for r in rows)
