"""Numeric conversions and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole(c: Column | str) -> Column:
    """Truncate toward zero to a 64-bit integer; text like ``'2.0'`` works too.

    Counters are kept as ``bigint`` because view counts pass 2^31. Values
    that are not numbers become NULL instead of failing the job.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast("decimal(38,18)").try_cast("bigint")


def whole_or_zero(c: Column | str) -> Column:
    """``whole`` with a missing value read as 0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(whole(col), F.lit(0).cast("bigint"))


def display_number(c: Column | str, digits: int = 2) -> Column:
    """Text with ``,`` thousands separators, rounded half to even (1,234,567.50)."""
    return F.format_number(c, digits)


def parse_display_number(c: Column | str) -> Column:
    """Inverse of ``display_number``: strip separators, read as double."""
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(col, ",", "").try_cast("double")


def _exact_sums(c: Column | str) -> tuple[Column, Column, Column, Column]:
    """Count, sum and sum of squares of whole numbers, and their mean cut to a whole number."""
    x = (F.col(c) if isinstance(c, str) else c).cast("decimal(38,0)")
    n = F.nullif(F.count(x), F.lit(0)).cast("decimal(20,0)")
    total = F.sum(x)
    return n, total, F.sum(x * x), F.call_function("div", total, n)


def _share(part: Column, of: Column) -> Column:
    """``part / of`` to 18 decimals, for whole numbers of up to 20 digits."""
    return part.cast("decimal(20,0)") / of.cast("decimal(20,0)")


def truncated_mean(c: Column | str) -> Column:
    """Mean of whole numbers, cut toward zero to a whole number (an aggregate)."""
    return _exact_sums(c)[3]


def exact_mean(c: Column | str) -> Column:
    """Mean of whole numbers in exact decimal arithmetic (an aggregate).

    ``avg`` adds doubles, which drifts once a sum passes 2^53.
    """
    n, total, _, mean = _exact_sums(c)
    return mean.cast("decimal(20,0)") + _share(total - mean * n, n)


def exact_var_pop(c: Column | str) -> Column:
    """Population variance of whole numbers in exact decimal arithmetic (an aggregate).

    Squares are taken around the whole part of the mean, so no intermediate
    value grows faster than the sum of squares, however large the group is.
    """
    n, total, squares, mean = _exact_sums(c)
    rest = total - mean * n
    around = squares - mean * (total + rest)
    whole_part = F.floor(around / n)
    return whole_part + _share(around - whole_part * n, n) - _share(rest, n) * _share(rest, n)
