"""Exact decimal thresholds.

``100 * 1.1`` in doubles is 110.00000000000001, so "faster than 1.1 times
the limit" is evaluated in decimals: the speed's shortest decimal form
against ``limit * factor`` computed exactly.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any measured speed; a double converts through its
# shortest decimal representation, so 66.1 becomes exactly 66.1.
EXACT = "decimal(38,12)"


def exact_decimal(col: Column) -> Column:
    return col.cast(EXACT)


def exceeds(speed: Column, limit: Column, factor: str | Decimal = "1") -> Column:
    """True when ``speed > limit * factor`` in exact decimal; null inputs give null."""
    f = F.lit(Decimal(str(factor)))
    return exact_decimal(speed) > limit.cast("decimal(12,0)") * f


def exact_sum(col: Column) -> Column:
    """Sum of a double column computed exactly in decimal, returned as double.

    A double sum depends on the order of addition, which depends on how the
    rows are partitioned; the decimal sum does not, so the result is the
    same on any cluster layout. Null when all inputs are null.
    """
    return F.sum(exact_decimal(col)).cast("double")


def exact_avg(col: Column) -> Column:
    """Mean of the non-null values: the exact sum (as double) over their count."""
    return exact_sum(col) / F.count(col)
