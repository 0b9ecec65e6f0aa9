"""Bulk table changes expressed as new DataFrames.

Parquet tables are immutable, so an update or delete returns the changed
table and the caller writes it as a new version. Every change is one narrow
projection or filter (no shuffle), and a predicate that is NULL leaves the
row as it was, matching SQL ``UPDATE``/``DELETE`` semantics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _is_true(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def update_where(df: DataFrame, pred: Column, values: dict[str, Column]) -> DataFrame:
    """Set columns to new values on rows where ``pred`` is true; keep types."""
    hit = _is_true(pred)
    changed = {
        name: F.when(hit, value.cast(df.schema[name].dataType)).otherwise(F.col(name))
        for name, value in values.items()
    }
    return df.withColumns(changed)


def set_null_where(df: DataFrame, pred: Column, column: str) -> DataFrame:
    """Clear ``column`` on rows where ``pred`` is true."""
    return update_where(df, pred, {column: F.lit(None)})


def delete_where(df: DataFrame, pred: Column) -> DataFrame:
    """Remove rows where ``pred`` is true; a NULL predicate keeps the row."""
    return df.filter(~_is_true(pred))


def insert_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows matched by column name; absent columns become NULL."""
    return df.unionByName(rows.select(*[c for c in rows.columns if c in df.columns]),
                          allowMissingColumns=True).select(*df.columns)


def latest_changes(feed: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """The winning change per ``key``: the largest ``order`` tuple.

    Copies of one change are identical, so they need no separate pass. A
    grouped ``max_by`` keeps one row per key on each task before the shuffle.
    """
    image = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*[F.col(c) for c in order])
    return (feed.groupBy(key).agg(F.max_by(image, rank).alias("_win"))
            .select(key, *[F.col(f"_win.{c}").alias(c) for c in columns]))


def merge_changes(table: DataFrame, feed: DataFrame, key: str, order: list[str],
                  op_col: str = "op", delete_op: str = "delete") -> DataFrame:
    """Apply a change feed: the latest change per key wins; deletes remove, upserts set the row.

    Rows without changes pass through untouched. The table side is only
    filtered by an anti join on the key, so its rows never go through an
    aggregation, and the feed is reduced to one row per key first.
    """
    values = [c for c in table.columns if c != key]
    winners = latest_changes(feed, key, order, [op_col, *values])
    untouched = table.join(winners.select(key), key, "left_anti")
    upserts = winners.filter(F.col(op_col) != F.lit(delete_op)).select(key, *values)
    return untouched.unionByName(upserts).select(*table.columns)
