"""Streams over files that arrive in several parts, stopped and restarted."""

import datetime as dt
import os
import random
from decimal import Decimal


from tablewright.operators.changes import merge_changes
from tablewright.sources.tables import SCHEMAS, table_path
from tablewright.streaming import comments as C
from tablewright.streaming import orders as O
from tests.helpers import order_row, write_tables

T0 = dt.datetime(2022, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def add_part(spark, folder, name, rows, part):
    """Drop one more Parquet file into ``<folder>/<name>.parquet/``."""
    df = spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1)
    df.write.mode("overwrite").parquet(os.path.join(folder, f"_staging_{name}_{part}"))
    staged = os.path.join(folder, f"_staging_{name}_{part}")
    target = table_path(folder, name)
    os.makedirs(target, exist_ok=True)
    for f in os.listdir(staged):
        if f.endswith(".parquet"):
            os.link(os.path.join(staged, f), os.path.join(target, f"part-{part:03d}.parquet"))


def comment(i, video, text, sentiment=1.0, minutes=0):
    return (i, video, text, 1.0, sentiment, T0 + dt.timedelta(minutes=minutes))


def naive(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v


def rows(df):
    return sorted((tuple(naive(v) for v in r) for r in df.collect()), key=repr)


def test_comment_ingest_exactly_once(spark, scratch):
    # Made-up comments with commas, quotes, line breaks, emoji, empty text and NULLs.
    parts = [
        [comment(1, "a", 'say "hi", ok'), comment(2, "a", "line1\nline2"), comment(3, None, None)],
        [comment(4, "b", ""), comment(5, "b", "🙂 fine"), comment(6, "a", "line1\nline2")],
        [comment(7, "c", "x" * 5000)],
    ]
    out, cp = scratch + "/out", scratch + "/cp"
    add_part(spark, scratch, "video_comments", parts[0], 0)
    first = C.comment_ingest_stream(spark, scratch, out=out, checkpoint=cp).count()
    add_part(spark, scratch, "video_comments", parts[1], 1)
    add_part(spark, scratch, "video_comments", parts[2], 2)
    C.comment_ingest_stream(spark, scratch, out=out, checkpoint=cp)
    final = C.comment_ingest_stream(spark, scratch, out=out, checkpoint=cp)
    assert first == 3
    assert rows(final) == sorted((tuple(naive(v) for v in r) for p in parts for r in p), key=repr)


def test_sentiment_counts_include_late_rows(spark, scratch):
    out, cp = scratch + "/out", scratch + "/cp"
    add_part(spark, scratch, "video_comments",
             [comment(1, "a", "x", 0.0, 10), comment(2, "a", "y", 2.0, 2000)], 0)
    C.comment_sentiment_stream(spark, scratch, out=out, checkpoint=cp)
    # A late row for the first day arrives after the second day was seen.
    add_part(spark, scratch, "video_comments",
             [comment(3, "a", "late", None, 5), comment(4, None, "no video", 1.0, 5)], 1)
    got = rows(C.comment_sentiment_stream(spark, scratch, out=out, checkpoint=cp))
    assert got == [("a", dt.date(2022, 3, 1), 2, 1, 0, 0), ("a", dt.date(2022, 3, 2), 1, 0, 0, 1)]


def feed_row(uid, oid, op, minutes, status="Pendente", qty=1):
    values = (None,) * 7 if op == "delete" else (1, 1, 1, qty, Decimal("9.99"), dt.date(2025, 1, 1),
                                                 status)
    return (uid, oid, op, *values[:3], values[3], values[4], values[5], values[6],
            T0 + dt.timedelta(minutes=minutes))


def test_order_feed_stream_equals_batch_merge(spark, scratch):
    write_tables(spark, scratch, {"restaurant_orders": [order_row(i, 1, 1, 1) for i in range(1, 9)]})
    rnd = random.Random(4)
    feed = [feed_row(uid, rnd.randint(1, 12), rnd.choice(["upsert", "upsert", "delete"]),
                     rnd.randint(0, 30), status=rnd.choice(["Pendente", None]), qty=uid)
            for uid in range(40)]
    feed.append(feed_row(100, 2, "delete", 500))          # newest change for order 2
    feed.append(feed_row(101, 2, "upsert", 1, qty=7))     # arrives later but is older
    feed.append(feed_row(102, 3, "upsert", 600, qty=8))
    feed.append(feed_row(103, 3, "upsert", 600, qty=9))   # same time, larger id wins
    batches = [feed[:15], feed[15:30] + feed[3:5], feed[30:]]   # includes redeliveries
    out, cp = scratch + "/out", scratch + "/cp"
    for n, batch in enumerate(batches):
        add_part(spark, scratch, "order_updates", batch, n)
        result = O.order_updates_stream(spark, scratch, out=out, checkpoint=cp, files_per_batch=1)
    result = O.order_updates_stream(spark, scratch, out=out, checkpoint=cp)
    orders = spark.read.parquet(table_path(scratch, "restaurant_orders"))
    all_feed = spark.createDataFrame(feed + feed[3:5], SCHEMAS["order_updates"])
    expected = merge_changes(orders, all_feed, "order_id", ["changed_at", "update_id"])
    assert rows(result) == rows(expected)
    by_id = {r.order_id: r for r in result.collect()}
    assert 2 not in by_id and by_id[3].quantity == 9


def test_daily_change_counts_dedupe_across_batches(spark, scratch):
    first = [feed_row(1, 1, "upsert", 0), feed_row(2, 1, "delete", 1)]
    second = [feed_row(1, 1, "upsert", 0), feed_row(3, 2, "upsert", 60 * 24)]
    out, cp = scratch + "/out", scratch + "/cp"
    add_part(spark, scratch, "order_updates", first, 0)
    O.daily_change_counts_stream(spark, scratch, out=out, checkpoint=cp)
    add_part(spark, scratch, "order_updates", second, 1)
    got = rows(O.daily_change_counts_stream(spark, scratch, out=out, checkpoint=cp))
    assert got == [(dt.date(2022, 3, 1), "delete", 1), (dt.date(2022, 3, 1), "upsert", 1),
                   (dt.date(2022, 3, 2), "upsert", 1)]


def test_watermark_drops_too_late_rows(spark, scratch):
    out, cp = scratch + "/out", scratch + "/cp"
    add_part(spark, scratch, "video_comments",
             [comment(1, "a", "x", 1.0, 0), comment(2, "a", "y", 1.0, 3 * 60)], 0)
    add_part(spark, scratch, "video_comments", [comment(3, "a", "z", 1.0, 10 * 60)], 1)
    # By now the first hour is final (watermark 20:00), so this row is dropped.
    add_part(spark, scratch, "video_comments",
             [comment(4, "a", "too late", 1.0, 1), comment(5, "a", "w", 1.0, 20 * 60)], 2)
    got = C.comment_volume_watermarked(spark, scratch, delay="2 hours", out=out, checkpoint=cp,
                                       files_per_batch=1)
    counts = {r.hour_start.replace(tzinfo=None) if r.hour_start.tzinfo else r.hour_start: r.n
              for r in got.collect()}
    first_hour = dt.datetime(2022, 3, 1, 12, 0)
    assert counts[first_hour] == 1          # the row 1 minute in arrived after the watermark
    assert sum(counts.values()) == 3        # hours before the watermark are final


def test_interrupted_seeding_and_merging_recover(spark, scratch):
    from pyspark.sql import functions as F

    from tablewright.streaming.merge import partition_merge_writer, upsert_by_key

    path = scratch + "/table"
    seed = spark.range(10).select("id", (F.col("id") % 5).alias("part"), F.lit("old").alias("v"))
    write = partition_merge_writer(spark, path, "part", upsert_by_key(["id"]), initial=lambda: seed)
    # Made-up leftovers of a seeding that was stopped after one partition.
    seed.filter("part = 1").drop("part").write.parquet(f"{path}/part=1")
    batch = spark.createDataFrame([(1, 1, "new"), (12, 2, "new")], "id long, part long, v string")
    write(batch, 0)
    want = {i: "old" for i in range(10)} | {1: "new", 12: "new"}
    assert {r.id: r.v for r in spark.read.parquet(path).collect()} == want
    # A merge that was staged in full, but whose copy was stopped with a partition gone.
    merged = spark.read.parquet(path).filter("part = 3").withColumn("v", F.lit("newer"))
    merged.select("id", F.col("part").cast("long"), "v").write.parquet(f"{path}_staging/batch_1/merged")
    write(spark.createDataFrame([(3, 3, "newer")], "id long, part long, v string"), 1)
    assert {r.id: r.v for r in spark.read.parquet(path).collect()} == want | {3: "newer", 8: "newer"}
