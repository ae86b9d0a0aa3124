"""Sequence patterns over each key's rows in order.

* ``consecutive_matches``: ``count`` consecutive rows that all meet a flag,
  first to last within a time limit; matches never overlap.
* ``alternating_pairs``: two qualifying neighbours (e.g. two purchases in
  different places), scanned left to right so that a row used as the end of
  one match cannot start the next.
* ``adjacent_pairs``: the same pairs with overlaps allowed.

All of them are skew-safe: they use the split/carry helpers of
``roadlens.operators.ordered``, and the one step that is inherently
sequential (the greedy scan of ``consecutive_matches``) runs per bounded
slice of a key and is stitched across slices by a small per-key fold.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.operators import ordered
from roadlens.session import cut_lineage


def consecutive_matches(df: DataFrame, key: str, order: Sequence[str], flag: str, time_col: str,
                        count: int = 3, within: int = 120,
                        rows_per_split: int = ordered.DEFAULT_ROWS_PER_SPLIT,
                        counts_from: DataFrame | None = None) -> DataFrame:
    """Rows that start a non-overlapping match of ``count`` consecutive flagged rows.

    A row at position ``i`` starts a candidate when rows ``i .. i+count-1`` of
    its key all carry ``flag`` and ``time[i+count-1] - time[i] < within``.
    Scanning left to right, the earliest candidate is taken and the scan
    resumes after its last row. Returns the starting rows (all columns of
    ``df``).
    """
    d = ordered.split_hot_keys(df, [key], time_col, rows_per_split, counts_from=counts_from)
    d = ordered.running(d, [key], order, [("_pos", "count", F.lit(1)),
                                          ("_okc", "sum", F.col(flag).cast("long"))])
    # Every later step reads these positions: compute them once.
    d = cut_lineage(d)
    # Row j = i + count - 1 closes the candidate started at i: an equi-join
    # on (key, position), so a hot key spreads evenly over the shuffle.
    ends = d.select(F.col(key).alias("_ek"), (F.col("_pos") - (count - 1)).alias("_epos"),
                    F.col("_okc").alias("_eokc"), F.col(time_col).alias("_etime"))
    cand = (d.join(ends, (F.col(key) == F.col("_ek")) & (F.col("_pos") == F.col("_epos")), "inner")
            .where((F.col("_eokc") - F.col("_okc") + F.col(flag).cast("long") == count)
                   & (F.col("_etime") - F.col(time_col) < within))
            .drop("_ek", "_epos", "_eokc", "_etime"))
    cand = cut_lineage(cand)

    # Greedy scan per (key, slice), for every possible entry state of a hot
    # key's slice: the number of its leading positions still blocked by a
    # match of an earlier slice. Candidates are clustered by (key, slice) and
    # sorted, so one Python pass per partition walks all groups in order.
    key_type = df.schema[key].dataType
    split_col, hot_col = ordered.SPLIT, ordered.HOT
    pick_schema = T.StructType([T.StructField(key, key_type), T.StructField(split_col, T.LongType()),
                                T.StructField(hot_col, T.BooleanType()),
                                T.StructField("_entry", T.IntegerType()), T.StructField("_pos", T.LongType())])

    def scan(batches):
        out: list[tuple] = []
        group: list[int] = []
        current = None

        def flush():
            if not group:
                return
            k, sp, hot = current
            for entry in range(count if hot else 1):
                # Take a start when it is free; it blocks the next count - 1 positions.
                free_from = group[0] + entry
                for p in group:
                    if p >= free_from:
                        out.append((k, sp, hot, entry, p))
                        free_from = p + count

        for pdf in batches:
            for k, sp, hot, p in zip(pdf[key], pdf[split_col], pdf[hot_col], pdf["_pos"]):
                g = (k, int(sp), bool(hot))
                if g != current:
                    flush()
                    group, current = [], g
                group.append(int(p))
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=[key, split_col, hot_col, "_entry", "_pos"])
                out = []
        flush()
        yield pd.DataFrame(out, columns=[key, split_col, hot_col, "_entry", "_pos"])

    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    picks = (cand.select(key, split_col, hot_col, "_pos")
             .repartition(parts, key, split_col)
             .sortWithinPartitions(key, split_col, "_pos")
             .mapInPandas(scan, pick_schema))

    # Which entry state applies to each slice of a hot key: a fold over the
    # slices of one key, one small summary row each.
    hot = cand.where(F.col(ordered.HOT)).groupBy(key, ordered.SPLIT).agg(F.min("_pos").alias("_first"))
    exits = picks.where(F.col(hot_col)).groupBy(key, ordered.SPLIT).agg(
        *[F.max(F.when(F.col("_entry") == e, F.col("_pos"))).alias(f"_exit{e}") for e in range(count)])
    summary = hot.join(exits, [key, ordered.SPLIT], "left")
    entry_schema = T.StructType([T.StructField(key, key_type), T.StructField(split_col, T.LongType()),
                                 T.StructField("_use", T.IntegerType())])
    # (summary rows exist for hot keys only; other keys always enter at 0)

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(split_col)
        last = None
        out = []
        for _, r in pdf.iterrows():
            entry = 0 if last is None else max(0, last + count - int(r["_first"]))
            out.append((r[key], int(r[split_col]), entry))
            exit_pos = r[f"_exit{entry}"]
            if not pd.isna(exit_pos):
                last = int(exit_pos)
        return pd.DataFrame(out, columns=[key, split_col, "_use"])

    entries = summary.groupBy(key).applyInPandas(fold, entry_schema)
    chosen = (picks.join(entries, [key, ordered.SPLIT], "left")
              .where(F.coalesce(F.col("_use"), F.lit(0)) == F.col("_entry")))
    return (d.join(chosen.select(key, "_pos"), [key, "_pos"], "left_semi")
            .drop("_pos", "_okc", ordered.SPLIT, ordered.HOT))


def _prev(df: DataFrame, key: str, order: Sequence[str], fields: Sequence[str], time_col: Column,
          rows_per_split: int) -> DataFrame:
    d = df.withColumn("_t", time_col)
    d = ordered.split_hot_keys(d, [key], "_t", rows_per_split)
    return ordered.previous_row(d, [key], order, fields, "_prev")


def adjacent_pairs(df: DataFrame, key: str, order: Sequence[str], fields: Sequence[str],
                   pair_ok: Column, order_value: Column,
                   rows_per_split: int = ordered.DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Each row paired with its key's previous row (``_prev``), kept where ``pair_ok`` holds.

    ``pair_ok`` refers to the current row's columns and to ``_prev.<field>``.
    Overlapping pairs are all kept.
    """
    d = _prev(df, key, order, fields, order_value, rows_per_split)
    return d.where(F.col("_prev").isNotNull() & pair_ok).drop("_t", ordered.SPLIT, ordered.HOT)


def alternating_pairs(df: DataFrame, key: str, order: Sequence[str], fields: Sequence[str],
                      pair_ok: Column, order_value: Column,
                      rows_per_split: int = ordered.DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Non-overlapping neighbour pairs, scanned left to right.

    A pair (previous, current) is valid when ``pair_ok`` holds. In a run of
    consecutive valid pairs the scan takes the 1st, 3rd, 5th ... pair, since
    taking one consumes its second row; a row whose pair is invalid starts
    afresh. So a valid pair is taken exactly when its distance to the last
    invalid position before it is odd, which a running maximum gives.
    """
    d = _prev(df, key, order, fields, order_value, rows_per_split)
    d = d.withColumn("_valid", F.coalesce(F.col("_prev").isNotNull() & pair_ok, F.lit(False)))
    d = ordered.running(d, [key], order, [("_pos", "count", F.lit(1))])
    d = ordered.running(d, [key], order, [
        ("_reset", "max", F.when(~F.col("_valid"), F.col("_pos")))])
    taken = F.col("_valid") & (F.pmod(F.col("_pos") - F.coalesce(F.col("_reset"), F.lit(0)), F.lit(2)) == 1)
    return d.where(taken).drop("_t", "_valid", "_pos", "_reset", ordered.SPLIT, ordered.HOT)
