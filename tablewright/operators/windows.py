"""Order-dependent computations that stay balanced when one group is huge.

A window partitioned by a group key sends a whole group to one task; when a
single group holds a third of the rows that task dominates the job. These
operators range-partition on the full ordering instead, so a big group is
spread over many tasks, compute partial results per task, and then add the
totals of the earlier tasks, which form a table of at most
(groups + partitions) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import scratch_path

_PART = "_part"
_LOCAL = "_local"


def _spread(df: DataFrame, order: list[str], partitions: int | None) -> DataFrame:
    """``df`` in ranges of ``order``, with each row's range and its position there.

    Both are part of the answer and several branches read them, so the rows are
    written once and read back: no branch can meet other range bounds.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn(_PART, F.shiftright("_mid", 33))
              .withColumn(_LOCAL, F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop("_mid"))
    path = scratch_path(spark, "ranges")
    spread.write.parquet(path)
    return spark.read.schema(spread.schema).parquet(path)


def running_mean(df: DataFrame, group: str, order: list[str], value: str,
                 out: str = "running_mean", partitions: int | None = None) -> DataFrame:
    """Mean of ``value`` over each row and all rows before it within ``group``.

    ``order`` must make rows unique within a group, so the result does not
    depend on partitioning. NULL values are skipped, as ``avg`` does; a NULL
    group is a group of its own.
    """
    spread = _spread(df, [group, *order], partitions)
    local = Window.partitionBy(_PART, group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    with_local = (spread
                  .withColumn("_sum", F.sum(value).over(local))
                  .withColumn("_cnt", F.count(value).over(local)))
    totals = spread.groupBy(group, _PART).agg(F.sum(value).alias("_tsum"),
                                              F.count(value).alias("_tcnt"))
    before = Window.partitionBy(group).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        group, _PART,
        F.coalesce(F.sum("_tsum").over(before), F.lit(0)).alias("_osum"),
        F.coalesce(F.sum("_tcnt").over(before), F.lit(0)).alias("_ocnt"))
    offsets = offsets.withColumnRenamed(group, "_og").withColumnRenamed(_PART, "_op")
    same = with_local[group].eqNullSafe(offsets["_og"]) & (with_local[_PART] == offsets["_op"])
    joined = with_local.join(offsets, same, "inner").drop("_og", "_op")
    mean = ((F.col("_osum") + F.coalesce(F.col("_sum"), F.lit(0)))
            / F.nullif(F.col("_ocnt") + F.col("_cnt"), F.lit(0)))
    return joined.withColumn(out, mean.cast("double")).drop(
        _PART, _LOCAL, "_sum", "_cnt", "_osum", "_ocnt")


def consecutive_index(df: DataFrame, order: list[str], out: str = "position",
                      partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, 3... in ``order`` (which must be unique), without one-task sorts.

    Rows are range-partitioned, sorted and numbered within each task; the row
    counts of earlier ranges (one row per range, so the broadcast is bounded by
    the partition count) give the offsets.
    """
    ids = _spread(df, order, partitions)
    counts = ids.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (ids.join(F.broadcast(offsets), _PART)
            .withColumn(out, (F.col("_off") + F.col(_LOCAL)).cast("bigint"))
            .drop(_PART, _LOCAL, "_off"))


def number_states(df: DataFrame, key: str, start: str, order: list[str], is_state: str,
                  version: str = "version", end: str = "valid_to") -> DataFrame:
    """Follow the rows of each ``key`` in ``order``: number them and find where each one ends.

    ``end`` is the next row's ``start`` (NULL for the last). ``version`` counts only
    rows where ``is_state`` holds. Rows are spread over ranges of the full order,
    so a key with very many rows is shared by many tasks. Only keys that cross
    a range border need what lies in other ranges: at most two rows per range,
    which is why that table can be broadcast.
    """
    spread = _spread(df, [key, *order], None)
    own = Window.partitionBy(_PART, key).orderBy(_LOCAL)
    counted = F.count(F.when(F.col(is_state), F.lit(1)))
    per_range = spread.groupBy(key, _PART).agg(
        counted.alias("_n"), F.min_by(start, _LOCAL).alias("_start"))
    by_key = Window.partitionBy(key)
    ranges = by_key.orderBy(_PART)
    borders = (per_range.withColumn("_ranges", F.count(F.lit(1)).over(by_key))
               .where("_ranges > 1")
               .select(key, _PART,
                       F.coalesce(F.sum("_n").over(ranges.rowsBetween(Window.unboundedPreceding, -1)),
                                  F.lit(0)).alias("_before"),
                       F.lead("_start").over(ranges).alias("_next")))
    running = counted.over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    followed = spread.select("*", running.alias("_count"), F.lead(start).over(own).alias("_lead"))
    return (followed.join(F.broadcast(borders), [key, _PART], "left")
            .withColumn(version, (F.col("_count") + F.coalesce("_before", F.lit(0))).cast("int"))
            .withColumn(end, F.coalesce("_lead", "_next"))
            .drop(_PART, _LOCAL, "_count", "_lead", "_before", "_next"))


def _crossing(per_range: DataFrame, key: str) -> DataFrame:
    """Of one row per ``key`` and range, those of keys in several ranges: at most two per range."""
    counted = per_range.withColumn("_ranges", F.count(F.lit(1)).over(Window.partitionBy(key)))
    return counted.where("_ranges > 1").drop("_ranges")


def last_known(df: DataFrame, key: str, order: list[str], value: str, out: str, before: bool = False) -> DataFrame:
    """The latest ``value`` that isn't NULL among each row and the rows before it with the same ``key``.

    With ``before``, the row itself doesn't count. ``order`` must be unique within a
    key, and ``key`` never NULL. Rows are spread over ranges of the full order, and
    the last value of each range is carried over its border, so a key with most of
    the rows is shared by many tasks.
    """
    spread = _spread(df, [key, *order], None)
    own = Window.partitionBy(_PART, key).orderBy(_LOCAL)
    local = F.last(value, ignorenulls=True).over(own.rowsBetween(Window.unboundedPreceding, -1 if before else 0))
    per_range = spread.groupBy(key, _PART).agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.col(_LOCAL))).alias("_last"))
    earlier = Window.partitionBy(key).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    borders = _crossing(per_range, key).select(key, _PART, F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    return (spread.withColumn("_here", local).join(F.broadcast(borders), [key, _PART], "left")
            .withColumn(out, F.coalesce("_here", "_carried")).drop(_PART, _LOCAL, "_here", "_carried"))


def count_below(points: DataFrame, questions: DataFrame, group: list[str], value: str, out: str = "below") -> DataFrame:
    """``questions`` with the number of ``points`` in their ``group`` whose ``value`` is smaller.

    Both have the ``group`` columns and ``value``. Nothing is paired: points and
    questions are sorted together and counted in passing, over ranges that split a
    large group.
    """
    columns, key = questions.columns, F.struct(*group).alias("_group")
    asked = questions.select(key, F.col(value).alias("_value"), F.lit(0).cast("bigint").alias("_weight"), F.struct("*").alias("_row"))
    weights = points.groupBy(key, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_weight"))
    both = asked.unionByName(weights, allowMissingColumns=True).withColumn("_tie", F.xxhash64("_row"))
    spread = _spread(both, ["_group", "_value", "_weight", "_tie"], None)  # questions come before points of equal value
    own = Window.partitionBy(_PART, "_group").orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("_group").orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    per_range = spread.groupBy("_group", _PART).agg(F.sum("_weight").alias("_total"))
    borders = _crossing(per_range, "_group").select("_group", _PART, F.sum("_total").over(earlier).alias("_before"))
    return (spread.withColumn("_here", F.sum("_weight").over(own)).where("_row IS NOT NULL")
            .join(F.broadcast(borders), ["_group", _PART], "left")
            .select(*(F.col("_row")[c].alias(c) for c in columns), (F.col("_here") + F.coalesce("_before", F.lit(0))).alias(out)))
