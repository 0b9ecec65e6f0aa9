"""Streaming jobs over arriving comment files.

Each job reads the comment files with the declared schema, keeps its
progress in a checkpoint below the work folder, and runs until the files
present are processed (``availableNow``); started again it resumes where
it stopped, and a long-running deployment can use a processing-time
trigger instead.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import utc_date
from tablewright.session import work_path
from tablewright.sources.files import list_children, read_parquet_stream
from tablewright.sources.tables import SCHEMAS, table_path
from tablewright.streaming.merge import partition_merge_writer, upsert_by_key


def _tag(path: str) -> str:
    return hashlib.sha1(path.encode()).hexdigest()[:12]


def stream_dirs(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """Output and checkpoint folders of a streaming job reading ``source``."""
    base = work_path(spark, "streams", job, _tag(source))
    return f"{base}/output", f"{base}/checkpoint"


def comment_stream(spark: SparkSession, folder: str,
                   files_per_batch: int | None = None) -> tuple[DataFrame, str]:
    source = table_path(folder, "video_comments")
    return read_parquet_stream(spark, source, SCHEMAS["video_comments"], files_per_batch), source


def comment_ingest_stream(spark: SparkSession, folder: str, out: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Append arriving comment rows, unchanged, to a Parquet dataset exactly once.

    The file sink records each committed batch in its own log and the
    checkpoint records what was read, so a restart neither loses nor repeats
    rows. Returns the dataset's rows.
    """
    stream, source = comment_stream(spark, folder)
    default_out, default_cp = stream_dirs(spark, "comment_ingest", source)
    out, checkpoint = out or default_out, checkpoint or default_cp
    query = (stream.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(SCHEMAS["video_comments"]).parquet(out)


def sentiment_counts(comments: DataFrame) -> DataFrame:
    """Counts per video and UTC day: all rows and rows per sentiment code."""
    rows = comments.filter(F.col("video_id").isNotNull() & F.col("commented_at").isNotNull())
    return rows.groupBy("video_id", utc_date("commented_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("sentiment") == 0).alias("negative"),
        F.count_if(F.col("sentiment") == 1).alias("neutral"),
        F.count_if(F.col("sentiment") == 2).alias("positive"))


def comment_sentiment_stream(spark: SparkSession, folder: str, out: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Running comment counts per video, day and sentiment; late rows are still counted.

    The aggregation runs in update mode with no watermark, so a late comment
    revises its day's counts. Each micro-batch's revised rows are merged into
    a result table partitioned by month, rewriting only the months it touched.
    """
    stream, source = comment_stream(spark, folder)
    default_out, default_cp = stream_dirs(spark, "comment_sentiment_by_month", source)
    out, checkpoint = out or default_out, checkpoint or default_cp
    writer = partition_merge_writer(spark, out, "month", upsert_by_key(["video_id", "day"]))
    counts = sentiment_counts(stream).withColumn("month", F.trunc("day", "month"))
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(writer).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    result = spark.read.parquet(out)
    return result.select("video_id", F.col("day").cast("date").alias("day"), "n", "negative",
                         "neutral", "positive")


def hourly_volume(comments: DataFrame, delay: str) -> DataFrame:
    """Comments per video and hour, finalised once the watermark passes the hour."""
    rows = comments.filter(F.col("video_id").isNotNull() & F.col("commented_at").isNotNull())
    return (rows.withWatermark("commented_at", delay)
            .groupBy("video_id", F.window("commented_at", "1 hour").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("video_id", F.col("hour.start").alias("hour_start"),
                    F.col("hour.end").alias("hour_end"), "n"))


def comment_volume_watermarked(spark: SparkSession, folder: str, delay: str = "1 day",
                               out: str | None = None, checkpoint: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Hourly comment counts per video, written once final.

    Rows arriving more than ``delay`` behind the latest event time seen are
    dropped as too late; each hour is appended once the watermark passes
    its end, so the output never changes after it is written.
    """
    stream, source = comment_stream(spark, folder, files_per_batch)
    default_out, default_cp = stream_dirs(spark, "comment_volume", source)
    out, checkpoint = out or default_out, checkpoint or default_cp
    query = (hourly_volume(stream, delay).writeStream.format("parquet").outputMode("append")
             .option("path", out).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out)


BURST_COLUMNS = ["video_id", "first_at", "last_at", "n"]


def joined_bursts(spans: DataFrame, minutes: int = 30) -> DataFrame:
    """Spans of comments (``BURST_COLUMNS``) joined where a pause is no longer than ``minutes``.

    A video has at most one span per ``minutes`` of its time and batch, however
    many comments that holds, so a window by video stays small.
    """
    by_video = Window.partitionBy("video_id").orderBy("first_at", "last_at")
    reached = F.max("last_at").over(by_video.rowsBetween(Window.unboundedPreceding, -1))
    apart = reached.isNull() | (F.col("first_at") > reached + F.make_dt_interval(mins=F.lit(minutes)))
    numbered = spans.withColumn("_apart", apart.cast("int")).withColumn("_burst", F.sum("_apart").over(by_video))
    return numbered.groupBy("video_id", "_burst").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n").alias("n")).drop("_burst")


def comment_spans(comments: DataFrame, minutes: int = 30) -> DataFrame:
    """Comments added up by video and slot of ``minutes``: those of one slot are always of one burst."""
    slot = F.floor(F.unix_micros("commented_at") / F.lit(minutes * 60_000_000))
    return (comments.where("video_id IS NOT NULL AND commented_at IS NOT NULL").groupBy("video_id", slot.alias("_slot"))
            .agg(F.min("commented_at").alias("first_at"), F.max("commented_at").alias("last_at"), F.count(F.lit(1)).alias("n"))
            .drop("_slot"))


def comment_bursts_stream(spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
                          minutes: int = 30, buckets: int = 64, files_per_batch: int | None = None) -> DataFrame:
    """Runs of comments on a video without a pause of more than ``minutes``, kept up to date as comments arrive.

    A late comment may extend a burst or join two, however late it is. Bursts are
    stored in hash ``buckets`` of the video id; a micro-batch rewrites those it touches.
    """
    stream, source = comment_stream(spark, folder, files_per_batch)
    default_out, default_cp = stream_dirs(spark, f"comment_bursts_{minutes}", source)
    out, checkpoint = out or default_out, checkpoint or default_cp
    bucket = F.pmod(F.xxhash64("video_id"), F.lit(buckets)).cast("int")

    def merge(current: DataFrame | None, spans: DataFrame) -> DataFrame:
        spans = spans.select(BURST_COLUMNS)
        every = spans if current is None else current.select(BURST_COLUMNS).unionByName(spans)
        return joined_bursts(every, minutes).withColumn("bucket", bucket)

    write = partition_merge_writer(spark, out, "bucket", merge)
    query = (stream.select("video_id", "commented_at").writeStream
             .foreachBatch(lambda batch, number: write(comment_spans(batch, minutes).withColumn("bucket", bucket), number))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if not any(name.startswith("bucket=") for name in list_children(spark, out)):
        return spark.createDataFrame([], "video_id string, first_at timestamp, last_at timestamp, n bigint")
    return spark.read.parquet(out).select(BURST_COLUMNS)
