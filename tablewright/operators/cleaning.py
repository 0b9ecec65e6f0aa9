"""Cleaning transforms: fill, drop, deduplicate and profile missing values."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_missing(df: DataFrame, name: str) -> F.Column:
    """NULL, or NaN for floating-point columns."""
    kind = df.schema[name].dataType
    c = F.col(name)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def drop_incomplete(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Keep rows with a value in every column (NaN counts as missing)."""
    names = cols or df.columns
    return df.filter(~reduce(or_, [is_missing(df, n) for n in names]))


def keep_first(df: DataFrame, keys: list[str], order: list[F.Column | str]) -> DataFrame:
    """One row per key: the first by ``order`` (a unique order gives a stable answer).

    The ``row_number() == 1`` filter lets Spark keep only the first row per key
    on each map task before the shuffle, so repeated keys cost little network.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_first", rank).filter(F.col("_first") == 1).drop("_first")


def drop_repeats(df: DataFrame, same: list[str], keep_min: str) -> DataFrame:
    """Collapse rows equal in ``same`` (NULL equals NULL), keeping the smallest ``keep_min``.

    A grouped ``min`` aggregates on the map side first, so the shuffle carries
    at most one row per distinct content per task.
    """
    kept = df.groupBy(*same).agg(F.min(keep_min).alias(keep_min))
    return kept.select(*df.columns)


def null_profile(df: DataFrame) -> DataFrame:
    """One row: the number of NULLs in each column, in one pass."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
