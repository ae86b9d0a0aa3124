"""Per-key ordered computations that stay balanced when one key is huge.

``Window.partitionBy(key)`` sends every row of a key to one task. On traffic
data one cloned plate can hold a third of all sightings, so that task would
sort a third of the table alone. The helpers here split such hot keys:

1. ``split_hot_keys`` counts rows per key (a partial aggregate, cheap) and
   cuts the keys above ``rows_per_split`` rows into slices: ranges of the
   leading order value that hold about ``rows_per_split`` rows each, however
   unevenly the values are spread. Other keys keep split 0.
2. Window functions then partition by ``(key, split)``. What a split needs
   from the splits before it (the last row, a running total) is carried over
   from a per-split summary that only exists for hot keys, so the carry table
   is as small as the hot-key table times its split count.

Order columns must end in a unique column so that every order is total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.session import staged

SPLIT = "_split"
HOT = "_hot"

DEFAULT_ROWS_PER_SPLIT = 1_000_000
RANGES = 65_536  # of a hot key's order values, whose rows are counted before they are sliced


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def split_hot_keys(df: DataFrame, keys: Sequence[str], order_value: str | Column,
                   rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
                   counts_from: DataFrame | None = None) -> DataFrame:
    """Add ``_split`` (slice of a hot key, 0 otherwise) and ``_hot``.

    ``order_value`` is a numeric column that leads the key's order (an epoch
    value or id); slices are ranges of it, so they follow the order. Rows of
    one key with the same value share a slice. ``counts_from`` may name a
    cheaper source of the same keys and order values (for example the input
    before de-duplication): the counts only steer the slicing, so they need
    not be exact.
    """
    o = F.col(order_value) if isinstance(order_value, str) else order_value
    source = (counts_from if counts_from is not None else df).select(*keys, o.alias("_at"))
    width = F.ceil((F.max("_at") - F.min("_at") + 1) / RANGES)
    hot = staged(source.groupBy(*keys).agg(F.count("*").alias("_n"), F.min("_at").alias("_low"), width.alias("_width"))
                 .where(F.col("_n") > rows_per_split).drop("_n"), "hot-keys")
    if hot.isEmpty():
        return df.withColumn(SPLIT, F.lit(0).cast("long")).withColumn(HOT, F.lit(False))
    # Running counts come from two levels, so no task holds all order values of a key.
    part = [*keys, "_range"]
    values = (source.join(hot, list(keys)).withColumn("_range", F.floor((F.col("_at") - F.col("_low")) / F.col("_width")))
              .groupBy(*part, "_at").agg(F.count("*").alias("_n")))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = values.groupBy(*part).agg(F.sum("_n").alias("_rows")).select(*part, F.sum("_rows").over(earlier).alias("_before"))
    upto = F.coalesce("_before", F.lit(0)) + F.sum("_n").over(Window.partitionBy(*part).orderBy("_at"))
    slices = (values.join(ranges, part).withColumn("_slice", F.floor((upto - F.col("_n")) / rows_per_split))
              .groupBy(*keys, "_slice").agg(F.min("_at").alias("_from")))
    starts = staged(slices.groupBy(*keys).agg(F.sort_array(F.collect_list("_from")).alias("_starts")), "hot-slices")
    begun = F.size(F.filter("_starts", lambda start: start <= F.col("_at")))
    return (df.withColumn("_at", o).join(starts, list(keys), "left")
            .withColumn(SPLIT, F.when(F.col("_starts").isNull(), F.lit(0)).otherwise(begun).cast("long"))
            .withColumn(HOT, F.col("_starts").isNotNull())
            .drop("_starts", "_at"))


def _part(keys: Sequence[str]) -> list[str]:
    return [*keys, SPLIT]


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 fields: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: struct of ``fields`` from the key's previous row, null for the first.

    ``df`` must carry ``_split`` and ``_hot`` from ``split_hot_keys``.
    """
    part = _part(keys)
    row = F.struct(*[F.col(f) for f in fields])
    w = Window.partitionBy(*part).orderBy(*_cols(order))
    local = df.withColumn(out, F.lag(row).over(w))
    last = (df.where(F.col(HOT)).groupBy(*part)
            .agg(F.max_by(row, F.struct(*_cols(order))).alias("_last")))
    carry = (last
             .withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy(SPLIT)))
             .where(F.col("_carry").isNotNull())
             .select(*part, "_carry"))
    return (local.join(carry, part, "left")
            .withColumn(out, F.coalesce(F.col(out), F.col("_carry")))
            .drop("_carry"))


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str],
            specs: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Add running aggregates over each key's rows up to and including the current one.

    ``specs`` holds ``(out, kind, column)`` with kind ``max``, ``min``, ``sum``
    or ``count`` (count of non-null values). ``max``/``min`` also work on
    structs, which gives "the whole row with the largest value so far".
    ``df`` must carry ``_split`` and ``_hot``.
    """
    part = _part(keys)
    w = (Window.partitionBy(*part).orderBy(*_cols(order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local_fn = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.count}
    carry_fn = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.sum}
    out = df
    for name, kind, col in specs:
        out = out.withColumn(name, local_fn[kind](col).over(w))
    totals = df.where(F.col(HOT)).groupBy(*part).agg(
        *[local_fn[kind](col).alias(f"_t_{name}") for name, kind, col in specs])
    before = (Window.partitionBy(*keys).orderBy(SPLIT)
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.select(*part, *[carry_fn[kind](F.col(f"_t_{name}")).over(before).alias(f"_c_{name}")
                                   for name, kind, _ in specs])
    out = out.join(carry, part, "left")
    for name, kind, _ in specs:
        c, v = F.col(f"_c_{name}"), F.col(name)
        if kind == "max":
            merged = F.greatest(v, c)
        elif kind == "min":
            merged = F.least(v, c)
        elif kind == "count":
            merged = v + F.coalesce(c, F.lit(0))
        else:
            merged = F.when(v.isNull() & c.isNull(), F.lit(None)).otherwise(
                F.coalesce(v, F.lit(0)) + F.coalesce(c, F.lit(0)))
        out = out.withColumn(name, merged)
    return out.drop(*[f"_c_{name}" for name, _, _ in specs])


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              out: str = "pos") -> DataFrame:
    """Add ``out``: the row's 1-based position within its key in ``order``."""
    return running(df, keys, order, [(out, "count", F.lit(1))])
