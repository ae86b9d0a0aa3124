"""Order-insensitive comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ["passes", "pass_messages", "monitors", "areas", "violations", "speeding_history",
          "card_events", "user_actions", "documents"]


def duck(base_dir: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


class Approx(float):
    """A double that equals another within a relative 1e-9 and sorts coarsely."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-12)

    def __hash__(self):
        return 0

    def __repr__(self):
        return f"{float(self):.6g}"


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return Approx(v)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(norm(x) for x in r) for r in rel.fetchall()]


def assert_same(df, con, sql: str, label: str = "") -> int:
    cols, expected = rows_of_duck(con, sql)
    assert list(df.columns) == list(cols), f"{label}: columns {df.columns} != {cols}"
    got = rows_of_spark(df)
    key = repr
    got_s, exp_s = sorted(got, key=key), sorted(expected, key=key)
    if got_s != exp_s:
        from collections import Counter
        g, e = Counter(map(repr, got_s)), Counter(map(repr, exp_s))
        extra = list((g - e).keys())[:5]
        missing = list((e - g).keys())[:5]
        raise AssertionError(f"{label}: {len(got)} rows vs {len(expected)} expected; "
                             f"unexpected {extra}; missing {missing}")
    return len(got)
