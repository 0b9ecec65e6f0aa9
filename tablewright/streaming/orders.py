"""Streaming jobs over the order change feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import utc_date
from tablewright.functions.text import equals_folded
from tablewright.operators.changes import latest_changes
from tablewright.operators.joins import join_asof
from tablewright.operators.windows import last_known, number_states
from tablewright.plans.restaurant.lookups import PENDING
from tablewright.sources.files import VersionedDataset, list_children, read_parquet_stream
from tablewright.sources.tables import ORDER_COLUMNS, SCHEMAS, Tables, table_path
from tablewright.streaming.comments import stream_dirs
from tablewright.streaming.merge import (partition_merge_writer, replace_all,
                                         versioned_batch_writer)

STATE_COLUMNS = [*ORDER_COLUMNS, "changed_at", "update_id", "deleted"]


def initial_state(orders: DataFrame) -> DataFrame:
    """Every order as state with no change applied yet."""
    return orders.select(*ORDER_COLUMNS, F.lit(None).cast("timestamp").alias("changed_at"),
                         F.lit(None).cast("bigint").alias("update_id"),
                         F.lit(False).alias("deleted"))


def merge_feed_batch(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Fold one batch of changes into the order state.

    The state keeps, per order, the change that produced it (deleted orders
    stay as markers), so a change arriving late with an older time never
    overwrites a newer one, and a redelivered change is a no-op. Only orders
    touched by the batch are re-decided; the rest pass through.
    """
    changes = batch.select(*ORDER_COLUMNS, "changed_at", "update_id",
                           (F.col("op") == F.lit("delete")).alias("deleted"))
    if current is None:
        candidates = changes
        untouched = None
    else:
        touched = changes.select("order_id").distinct()
        untouched = current.join(touched, "order_id", "left_anti")
        candidates = current.join(touched, "order_id", "left_semi").unionByName(changes)
    decided = latest_changes(candidates, "order_id", ["changed_at", "update_id"],
                             [c for c in STATE_COLUMNS if c != "order_id"])
    decided = decided.select(*STATE_COLUMNS)
    return decided if untouched is None else untouched.unionByName(decided)


def orders_from_state(state: DataFrame) -> DataFrame:
    return state.filter(~F.col("deleted")).select(*ORDER_COLUMNS)


def order_bucket(buckets: int) -> F.Column:
    """Hash bucket of the order id: the unit a micro-batch rewrites."""
    return F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")


def bucketed_feed_merge(buckets: int):
    """``merge_feed_batch`` over the rows of the buckets a batch touches."""

    def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        base = None if current is None else current.drop("bucket")
        return merge_feed_batch(base, batch.drop("bucket")).withColumn(
            "bucket", order_bucket(buckets))

    return merge


def order_updates_stream(spark: SparkSession, folder: str, out: str | None = None,
                         checkpoint: str | None = None, files_per_batch: int | None = None,
                         buckets: int = 64) -> DataFrame:
    """Apply the change feed as a stream, merging every micro-batch into the orders.

    The order state (each order's row and the change that produced it) is
    stored in ``buckets`` hash buckets of the order id; a micro-batch
    re-decides and rewrites only the buckets its changes fall in. The state
    starts as ``restaurant_orders``; returns the orders it now holds.
    """
    source = table_path(folder, "order_updates")
    stream = read_parquet_stream(spark, source, SCHEMAS["order_updates"], files_per_batch)
    default_out, default_cp = stream_dirs(spark, "order_updates_bucketed", source)
    out, checkpoint = out or default_out, checkpoint or default_cp
    writer = partition_merge_writer(
        spark, out, "bucket", bucketed_feed_merge(buckets),
        initial=lambda: initial_state(Tables(spark, folder).restaurant_orders)
        .withColumn("bucket", order_bucket(buckets)))
    query = (stream.withColumn("bucket", order_bucket(buckets)).writeStream
             .foreachBatch(writer).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not any(n.startswith("bucket=") for n in list_children(spark, out)):
        return Tables(spark, folder).restaurant_orders
    return orders_from_state(spark.read.parquet(out))


def daily_change_counts(feed: DataFrame) -> DataFrame:
    """Distinct changes per UTC day and operation (redelivered copies count once).

    Every update id ever seen stays in the stream's state, which is exact; give
    large feeds the RocksDB state store.
    """
    return feed.dropDuplicates(["update_id"]).groupBy(utc_date("changed_at").alias("day"), "op").agg(
        F.count(F.lit(1)).alias("n"))


def daily_change_counts_stream(spark: SparkSession, folder: str, out: str | None = None,
                               checkpoint: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Changes per day and operation from the feed, deduplicated across batches.

    The set of seen update ids lives in the stream's state, so a copy
    arriving in a later batch is still recognised. The small result table is
    rewritten as a new version after each batch.
    """
    source = table_path(folder, "order_updates")
    stream = read_parquet_stream(spark, source, SCHEMAS["order_updates"], files_per_batch)
    default_out, default_cp = stream_dirs(spark, "daily_change_counts", source)
    out, checkpoint = out or default_out, checkpoint or default_cp
    writer = versioned_batch_writer(spark, out, replace_all)
    query = (daily_change_counts(stream).writeStream.outputMode("complete")
             .foreachBatch(writer).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return VersionedDataset(spark, out).read()


WEEK_MICROS = 7 * 24 * 3600 * 1_000_000


def followed_changes(spark: SparkSession, folder: str, job: str, columns: list[str],
                     follow: Callable[[DataFrame], DataFrame], out: str | None, checkpoint: str | None,
                     files_per_batch: int | None, buckets: int) -> DataFrame:
    """The change feed as a stream, with what ``follow`` adds to the changes of an order from one another.

    All changes stay in a table in hash ``buckets`` of the order id. A micro-batch
    adds its changes, each ``update_id`` once, and follows the orders of the buckets
    that it touches anew, so changes may arrive in any order and however late.
    """
    source = table_path(folder, "order_updates")
    stream = read_parquet_stream(spark, source, SCHEMAS["order_updates"], files_per_batch)
    default_out, default_cp = stream_dirs(spark, job, source)
    out, checkpoint = out or default_out, checkpoint or default_cp
    kept = ["update_id", "order_id", "changed_at", *columns]

    def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        batch = batch.select(kept)
        every = batch if current is None else current.select(kept).unionByName(batch)
        return follow(every.dropDuplicates(["update_id"])).withColumn("bucket", order_bucket(buckets))

    query = (stream.select(kept).withColumn("bucket", order_bucket(buckets)).writeStream
             .foreachBatch(partition_merge_writer(spark, out, "bucket", merge))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if any(name.startswith("bucket=") for name in list_children(spark, out)):
        return spark.read.parquet(out)
    return follow(spark.createDataFrame([], SCHEMAS["order_updates"]).select(kept))


def with_last_upsert(changes: DataFrame) -> DataFrame:
    """Changes of orders; each deletion has the ``upsert_id`` of the last upsert in the week before it, if any."""
    placed = changes.withColumn("at", F.struct("changed_at", "update_id"))
    upserts = placed.where("op = 'upsert'")
    found = join_asof(placed.where("op = 'delete'"), upserts.select("order_id", "at"), "order_id", "at", "update_id", "last")
    recent = F.unix_micros("changed_at") - F.unix_micros("last.at.changed_at") <= WEEK_MICROS
    matched = found.withColumn("upsert_id", F.when(recent, F.col("last.at.update_id"))).drop("last")
    return matched.unionByName(upserts, allowMissingColumns=True).drop("at")


def deleted_orders_stream(spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
                          files_per_batch: int | None = None, buckets: int = 64) -> DataFrame:
    """Every deletion in the change feed, with the order's last upsert if that was within seven days before."""
    changes = followed_changes(spark, folder, "deleted_orders", ["op"], with_last_upsert, out, checkpoint, files_per_batch, buckets)
    return changes.where("op = 'delete'").select("update_id", "order_id", F.col("changed_at").alias("deleted_at"), "upsert_id")


def with_waits(changes: DataFrame) -> DataFrame:
    """Changes of orders; the first of each run of pending ones ``begins`` a wait, which lasts ``until`` the run's end."""
    order = ["changed_at", "update_id"]
    pending = F.coalesce((F.col("op") == "upsert") & equals_folded("status", PENDING), F.lit(False))
    before = last_known(changes.withColumn("_pending", pending), "order_id", order, "_pending", "_was", before=True)
    turn = F.col("_pending") != F.coalesce("_was", F.lit(False))
    turns = number_states(before.where(turn), "order_id", "changed_at", order, "_pending", "_nth", "until")
    return (turns.withColumn("begins", F.col("_pending")).drop("_nth")
            .unionByName(before.where(~turn).withColumn("begins", F.lit(False)), allowMissingColumns=True)
            .drop("_pending", "_was"))


def overdue_orders_stream(spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
                          files_per_batch: int | None = None, buckets: int = 64) -> DataFrame:
    """Each time an order stayed pending for more than seven days, with the staff member of the change that began it.

    A wait that has not ended is as long as the feed goes on after it.
    """
    changes = followed_changes(spark, folder, "overdue_orders", ["op", "status", "staff_id"], with_waits, out, checkpoint,
                               files_per_batch, buckets)
    latest = changes.agg(F.max("changed_at")).scalar()
    waited = F.unix_micros(F.coalesce("until", latest)) - F.unix_micros("changed_at")
    return changes.where(F.col("begins") & (waited > WEEK_MICROS)).select(
        "order_id", F.col("changed_at").alias("pending_since"), "staff_id")
