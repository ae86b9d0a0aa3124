"""Sequence patterns against straightforward sequential models."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from roadlens.plans import activity, traffic
from roadlens.sources.tables import read_table
from tests.compare import duck


def dangerous_model(con) -> set[int]:
    passes = con.sql("SELECT DISTINCT ON (pass_id) pass_id, car, action_time, speed FROM passes "
                     "WHERE car IS NOT NULL").fetchall()
    hist = con.sql("SELECT car, action_time, id, limit_speed FROM speeding_history WHERE car IS NOT NULL").fetchall()
    first: dict[str, tuple] = {}
    for car, t, i, lim in hist:
        if car not in first or (t, i) < first[car][0]:
            first[car] = ((t, i), lim)
    by_car: dict[str, list] = {}
    for pid, car, t, speed in passes:
        by_car.setdefault(car, []).append((t, pid, speed))
    starts = set()
    for car, rows in by_car.items():
        rows.sort()
        limit = Decimal(first[car][1]) if car in first else Decimal(0)
        ok = [s is not None and Decimal(repr(s)) > limit * Decimal("1.2") for _, _, s in rows]
        i = 0
        while i + 2 < len(rows):
            if ok[i] and ok[i + 1] and ok[i + 2] and rows[i + 2][0] - rows[i][0] < 120:
                starts.add(rows[i][1])
                i += 3
            else:
                i += 1
    return starts


def location_change_model(con) -> set[tuple[int, int]]:
    events = con.sql("SELECT DISTINCT ON (event_id) card_id, ts, event_id, location, action FROM card_events").fetchall()
    by_card: dict[str, list] = {}
    for card, ts, eid, loc, action in events:
        if action == "purchase":
            by_card.setdefault(card, []).append((ts, eid, loc))
    out = set()
    for rows in by_card.values():
        rows.sort()
        i = 0
        while i + 1 < len(rows):
            (t1, e1, l1), (t2, e2, l2) = rows[i], rows[i + 1]
            if l1 is not None and l2 is not None and l1 != l2 and t2 - t1 < dt.timedelta(minutes=10):
                out.add((e1, e2))
                i += 2
            else:
                i += 1
    return out


@pytest.mark.parametrize("rows_per_split", [1_000_000, 5])
@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_dangerous_driving_matches_sequential_scan(spark, tables_root, dataset, rows_per_split):
    base = tables_root / dataset
    got = traffic.dangerous_driving_alerts(read_table(spark, str(base), "passes"),
                                           read_table(spark, str(base), "speeding_history"),
                                           rows_per_split=rows_per_split)
    rows = got.collect()
    assert {r.pass_id for r in rows} == dangerous_model(duck(base))
    assert len(rows) == len({r.pass_id for r in rows})
    assert all(r.violation == traffic.DANGEROUS_DRIVING for r in rows)


@pytest.mark.parametrize("rows_per_split", [1_000_000, 3])
@pytest.mark.parametrize("dataset", ["sf0.001", "odd", "sf0.01"])
def test_card_location_change_matches_sequential_scan(spark, tables_root, dataset, rows_per_split):
    base = tables_root / dataset
    got = activity.card_location_change_of(read_table(spark, str(base), "card_events"),
                                           rows_per_split=rows_per_split).collect()
    assert {(r.start_event_id, r.end_event_id) for r in got} == location_change_model(duck(base))
    assert all(r.event == "purchase" for r in got)
