"""Word counts over document texts: final, running and (see streaming) continuous."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.text import tokens
from roadlens.operators import ordered
from roadlens.sources.tables import read_table


def word_occurrences(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per word occurrence: ``doc_id``, 0-based ``pos`` and ``word``."""
    occ = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(tokens(F.col(text_col))).alias("pos", "word"))
    return occ.where(F.col("word") != "")


def word_count_of(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences per distinct word (partial counts per task before the shuffle)."""
    w = docs.select(F.explode(tokens(F.col(text_col))).alias("word")).where(F.col("word") != "")
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count every word over all document texts."""
    return word_count_of(read_table(spark, base_dir, "documents"))


def running_word_count_of(docs: DataFrame, rows_per_split: int = ordered.DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """For every occurrence, the count of its word so far in (doc_id, pos) order.

    Frequent words would put most occurrences in one task under a plain
    per-word window, so hot words are split into doc_id ranges and the
    counts of earlier ranges carried over.
    """
    occ = word_occurrences(docs)
    occ = ordered.split_hot_keys(occ, ["word"], "doc_id", rows_per_split)
    occ = ordered.positions(occ, ["word"], ["doc_id", "pos"], "running_count")
    return occ.select("doc_id", F.col("pos").cast("int").alias("pos"), "word", "running_count")


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_word_count_of(read_table(spark, base_dir, "documents"))


# --- reference SQL (DuckDB) ------------------------------------------------

_WORDS = r"""
WITH w AS (SELECT doc_id, unnest(list_filter(regexp_split_to_array(text, '[\p{Z}\t\n\x{0B}\f\r\x{85}]+'),
                                             lambda x: x <> '')) AS word
           FROM documents WHERE text IS NOT NULL)
"""

WORD_COUNT_SQL = _WORDS + "SELECT word, count(*) AS cnt FROM w GROUP BY word"

RUNNING_WORD_COUNT_SQL = r"""
WITH d AS (SELECT doc_id, list_filter(regexp_split_to_array(text, '[\p{Z}\t\n\x{0B}\f\r\x{85}]+'), lambda x: x <> '') AS ws
           FROM documents WHERE text IS NOT NULL),
o AS (SELECT doc_id, CAST(unnest(range(0, len(ws))) AS INTEGER) AS pos, unnest(ws) AS word FROM d)
SELECT doc_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY doc_id, pos
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM o
"""
