"""Word splitting on Unicode white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: the separators (\p{Z}:
# space, no-break space, ogham mark, en quad .. hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space,
# ideographic space) plus tab, line feed, line tabulation, form feed,
# carriage return and next line.
WHITESPACE_CLASS = r"[\p{Z}\t\n\x{0B}\f\r\x{85}]"
WHITESPACE_RUN = WHITESPACE_CLASS + "+"


def tokens(text: Column) -> Column:
    """The words of ``text`` in order, possibly followed by one empty string.

    Leading white space is removed before splitting, so every element is a
    word except a last empty one (after trailing white space, or for an
    empty or null text). Drop empty strings after exploding: that keeps the
    positions of the words and avoids an array lambda, which Spark evaluates
    without code generation.
    """
    return F.split(F.regexp_replace(F.coalesce(text, F.lit("")), "^" + WHITESPACE_RUN, ""), WHITESPACE_RUN)


def words(text: Column) -> Column:
    """Array of the maximal runs of non-white-space characters, in order.

    Case and punctuation are kept. A null text gives an empty array.
    """
    return F.filter(tokens(text), lambda w: w != F.lit(""))
