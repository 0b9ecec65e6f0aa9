"""Orders that wait at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import equals_folded
from tablewright.operators.windows import consecutive_index, count_below, last_known
from tablewright.plans.restaurant.changes import order_history
from tablewright.plans.restaurant.lookups import PENDING
from tablewright.session import scratch_path

# Microseconds that stand for "since ever" and "without end".
EVER, NEVER = -2**62, 2**62


def count_parallel(spans: DataFrame, group: str, member: str) -> DataFrame:
    """``spans`` with ``parallel``: how many other members of the group have a span that meets this one.

    Spans run from ``start`` (included) to ``stop`` (excluded), whole numbers; those
    of one member don't overlap, and empty ones meet nothing. No pairs are made, so
    it doesn't matter how many spans of a group meet. A span meets those that
    start before its end, less those that end before its start. A member with
    several of them is counted once by taking off the gaps between its spans that
    lie wholly within this one.
    """
    solid = spans.where("start < stop").withColumn("_own", F.struct(group, member))
    gaps = (last_known(solid, "_own", ["start"], "stop", "left", before=True).where("left IS NOT NULL")
            .select(group, F.col("left"), F.col("start").alias("back"), member))
    numbered = consecutive_index(gaps, [group, "left", "back", member], "nth")
    gaps = numbered.join(numbered.groupBy(group).agg(F.min("nth").alias("_first")), group).withColumn(
        "nth", F.col("nth") - F.col("_first")).select(group, "left", "back", "nth")
    path = scratch_path(spans.sparkSession, "gaps")
    gaps.write.parquet(path)
    gaps = spans.sparkSession.read.parquet(path)

    part = lambda rows, name, value: rows.select(group, F.lit(name).alias("part"), F.col(value).alias("value"))
    points = part(solid, "start", "start").unionByName(part(solid, "stop", "stop")).unionByName(
        part(gaps, "left", "left")).unionByName(part(gaps, "back", "back"))
    first = F.col("start") + 1  # "at or before the start" is "before the next microsecond"
    asked = solid.drop("_own").withColumn("_ask", F.explode(F.array(
        F.struct(F.lit("start").alias("part"), F.col("stop").alias("value"), F.lit(1).alias("sign")),
        F.struct(F.lit("stop").alias("part"), first.alias("value"), F.lit(-1).alias("sign")),
        F.struct(F.lit("back").alias("part"), F.col("stop").alias("value"), F.lit(-1).alias("sign")),
        F.struct(F.lit("left").alias("part"), first.alias("value"), F.lit(0).alias("sign"))))).select("*", "_ask.*").drop("_ask")
    columns = spans.columns
    found = (count_below(points, asked, [group, "part"], "value").groupBy(*columns)
             .agg(F.sum(F.col("sign") * F.col("below")).alias("met"), F.max(F.when(F.col("part") == "left", F.col("below"))).alias("gone")))

    # Of the gaps that open before the span starts, those that also close before its end were taken off wrongly.
    # The first n gaps of a group are one block per binary digit of n; each gap lies in one block of every size.
    digits = int(gaps.agg(F.max("nth")).first()[0] or 0).bit_length() + 1
    sizes = F.explode(F.sequence(F.lit(0), F.lit(digits)))
    blocks = gaps.withColumn("size", sizes).select(group, "size", F.expr("shiftright(nth, size)").alias("block"), F.col("back").alias("value"))
    prefix = (found.where("gone > 0").withColumn("size", sizes).where(F.expr("shiftright(gone, size) % 2 = 1"))
              .withColumn("block", F.expr("shiftright(gone, size) - 1")).withColumn("value", F.col("stop")))
    kept = count_below(blocks, prefix, [group, "size", "block"], "value").select(
        *columns, F.lit(0).cast("bigint").alias("met"), F.col("below").alias("back"))
    every = (found.select(*columns, "met", F.lit(0).cast("bigint").alias("back")).unionByName(kept)
             .groupBy(*columns).agg((F.sum("met") + F.sum("back") - 1).alias("parallel")))  # a span meets itself
    return every.unionByName(spans.where("start >= stop").withColumn("parallel", F.lit(0).cast("bigint")))


def staff_parallel_orders(spark: SparkSession, folder: str) -> DataFrame:
    """For each time an order was pending, how many other orders of the same staff member were, too."""
    waits = order_history(spark, folder).where(equals_folded("status", PENDING) & F.col("staff_id").isNotNull()).select(
        "order_id", "version", "staff_id",
        F.coalesce(F.unix_micros("valid_from"), F.lit(EVER)).alias("start"),
        F.coalesce(F.unix_micros("valid_to"), F.lit(NEVER)).alias("stop"))
    path = scratch_path(spark, "waits")
    waits.write.parquet(path)
    return count_parallel(spark.read.parquet(path), "staff_id", "order_id").select(
        "order_id", "version", "staff_id", "parallel")
