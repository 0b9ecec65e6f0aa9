"""Sorts, limits, pages and ranked top-k lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_ranked(df: DataFrame, value: str, tiebreak: str, k: int,
                 rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``value`` descending (NULLs last), then ``tiebreak``.

    Exactly ``min(k, rows)`` rows; the rank counts kept rows with a strictly
    higher value, so ties share a rank and leave gaps. Spark plans the limit
    as a per-task top-k before one small final merge, and the rank runs over
    those ``k`` rows only.
    """
    kept = df.orderBy(F.col(value).desc_nulls_last(), F.col(tiebreak).asc()).limit(k)
    return kept.withColumn(rank_name, F.rank().over(Window.orderBy(F.col(value).desc_nulls_last())))


def page(df: DataFrame, order: list[Column | str], offset: int, limit: int) -> DataFrame:
    """Rows ``offset + 1 .. offset + limit`` of ``df`` in ``order``."""
    return df.orderBy(*order).offset(offset).limit(limit)
