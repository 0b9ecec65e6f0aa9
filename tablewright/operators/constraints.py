"""Data-quality checks standing in for database constraints.

Parquet tables accept ``NOT NULL`` without enforcing it and reject keys,
uniqueness and foreign keys, so these checks run before a write and return
the violating rows. Each returns a DataFrame of violations with
``table_name, column_name, row_id, value`` (``value`` as text), so checks can
be unioned into one report.

Key checks need one aggregation over the key and reference checks an anti
join or semi join; the restaurant jobs combine several tables' rules into
single passes on top of these.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import folded

VIOLATION_COLUMNS = ["table_name", "column_name", "row_id", "value"]


def _as_text(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values that are NULL or repeated: ``table_name, column_name, value, n``."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return (counted.filter(F.col(key).isNull() | (F.col("n") > 1))
            .select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
                    _as_text(key).alias("value"), "n"))


def referenced_rows(parent: DataFrame, pk: str, child: DataFrame, fk: str,
                    count_name: str = "n_refs") -> DataFrame:
    """Parent keys that child rows still refer to, with the number of references.

    Only the (usually few) selected parent keys meet the child table, so the
    child is reduced by a semi join before it is counted.
    """
    keys = parent.select(F.col(pk).alias(fk)).filter(F.col(fk).isNotNull()).distinct()
    refs = child.select(fk).join(keys, fk, "left_semi")
    return refs.groupBy(F.col(fk).alias(pk)).agg(F.count(F.lit(1)).alias(count_name))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def repeats_of_earlier(df: DataFrame, key: str, column: str) -> DataFrame:
    """Rows whose ``column`` equals that of a row with a smaller ``key``: ``key`` and that ``first`` key.

    Text is compared ignoring case and accents; NULL equals nothing. Values
    held once are dropped before rows meet their group, and a group is never
    gathered: each row only learns the smallest key.
    """
    values = df.where(F.col(column).isNotNull()).select(key, folded(column).alias("_value"))
    shared = (values.groupBy("_value").agg(F.min(key).alias("first"), F.count(F.lit(1)).alias("_n"))
              .where("_n > 1").drop("_n"))
    return values.join(shared, "_value").where(F.col(key) > F.col("first")).select(key, "first")
