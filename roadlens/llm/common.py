"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The white space that separates words: space, tab, line feed, vertical tab,
# form feed and carriage return. Everything else belongs to a word.
SEPARATORS = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once per row however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null."""
    spaced = F.translate(F.coalesce(text, F.lit("")), SEPARATORS[1:], " " * (len(SEPARATORS) - 1))
    return F.array_remove(F.split(spaced, " ", -1), "")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` below ``base_dir``, a Parquet file or folder."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
