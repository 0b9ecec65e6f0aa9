"""Cleaning of raw video statistics and comments.

Clean videos: rows with an id, one per id (the earliest export row),
counters as exact 64-bit integers with missing values read as 0, a
publication date parsed leniently, plus interaction (likes + comments +
views) and year. Clean comments: rows with an id, likes as whole numbers,
sentiment as an integer code.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import lenient_date
from tablewright.functions.numbers import whole, whole_or_zero
from tablewright.operators.cleaning import drop_incomplete, drop_repeats, keep_first, null_profile
from tablewright.operators.joins import join_skewed
from tablewright.session import job_output
from tablewright.sources.files import write_parquet
from tablewright.sources.tables import Tables

log = logging.getLogger(__name__)

CLEAN_VIDEO_COLUMNS = ["video_id", "title", "published_at", "keyword", "likes", "comments",
                       "views", "interaction", "year"]
COMMENT_CONTENT = ["video_id", "comment", "likes", "sentiment", "commented_at"]


def clean_video_rows(stats: DataFrame) -> DataFrame:
    """Clean a raw (or already clean) video table; applying it twice changes nothing."""
    order = ["row_index"] if "row_index" in stats.columns else ["video_id"]
    first = keep_first(stats.filter(F.col("video_id").isNotNull()), ["video_id"], order)
    counters = {c: whole_or_zero(c) for c in ("likes", "comments", "views")}
    typed = first.withColumns({
        **counters,
        "published_at": lenient_date(F.col("published_at").cast("string")),
    })
    return typed.select(
        "video_id", "title", "published_at", "keyword", "likes", "comments", "views",
        (F.col("likes") + F.col("comments") + F.col("views")).alias("interaction"),
        F.year("published_at").alias("year"))


def clean_comment_rows(comments: DataFrame) -> DataFrame:
    """Comments with an id; likes truncated to whole numbers, sentiment to an integer."""
    return comments.filter(F.col("video_id").isNotNull()).select(
        "video_id", "comment", whole("likes").alias("likes_comment"),
        whole("sentiment").cast("int").alias("sentiment"), "commented_at")


def clean_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Clean videos of a folder, without writing."""
    return clean_video_rows(Tables(spark, folder).video_stats)


def complete_clean_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Clean videos with a value in every column (the rows the model uses)."""
    return drop_incomplete(clean_frame(spark, folder))


def clean_videos(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean the raw video statistics and write them as a Parquet dataset.

    The missing-value counts of the written rows (``video_null_profile``) are
    written beside it as ``<out>_null_profile``. Returns the written rows;
    the same input always gives the same dataset.
    """
    path = out or job_output(spark, folder, "video", "clean_videos")
    write_parquet(clean_frame(spark, folder), path)
    written = spark.read.parquet(path)
    write_parquet(null_profile(written).coalesce(1), f"{path}_null_profile")
    return written


def commented_videos(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Inner join of clean comments to clean videos on the exact id.

    A handful of videos carry a large share of all comments, so their rows
    are joined against a broadcast copy of those few videos.
    """
    joined = join_skewed(comments, videos, "video_id")
    return joined.select(*videos.columns, "comment", "likes_comment", "sentiment",
                         "commented_at")


def clean_comment_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Clean comments of known videos joined to those videos, without writing."""
    t = Tables(spark, folder)
    return commented_videos(clean_video_rows(t.video_stats), clean_comment_rows(t.video_comments))


def clean_video_comments(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write clean comments joined to clean videos (one row per comment of a known video)."""
    path = out or job_output(spark, folder, "video", "clean_video_comments")
    write_parquet(clean_comment_frame(spark, folder), path)
    return spark.read.parquet(path)


def video_row_validation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Raw video rows that cleaning drops or cannot parse, one row per reason.

    ``no_id``: no video id; ``repeated_id``: an earlier export row has the
    same id; ``bad_date``: the publication text is missing or not a date.
    The quarantine (the raw rows with their reason) is written next to the
    clean output; the result lists ``row_index, video_id, reason``.
    """
    stats = Tables(spark, folder).video_stats
    raw_columns = stats.columns
    # The first export row per id, aggregated on the map side and joined back
    # with hot ids served from a broadcast, so a much re-scraped id is no
    # bigger a task than any other.
    firsts = (stats.filter(F.col("video_id").isNotNull()).groupBy("video_id")
              .agg(F.min("row_index").alias("_first")))
    stats = join_skewed(stats, firsts, "video_id", "left")
    first_row = F.col("_first")
    reasons = F.array(
        F.when(F.col("video_id").isNull(), F.lit("no_id")),
        F.when(F.col("video_id").isNotNull() & (F.col("row_index") > first_row),
               F.lit("repeated_id")),
        F.when(lenient_date("published_at").isNull(), F.lit("bad_date")))
    flagged = stats.select(*raw_columns,
                           F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
    path = out or job_output(spark, folder, "video", "quarantine")
    write_parquet(flagged, path)
    return spark.read.parquet(path).select("row_index", "video_id", "reason")


def dedupe_video_comments(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Comments without repeats: rows equal in every content column collapse to the earliest.

    The kept rows are written as a Parquet dataset; the numbers of rows
    read, kept and removed are written beside it (``<out>_report``) and
    logged. Counting the written copies reads only file footers.
    """
    path = out or job_output(spark, folder, "video", "deduped_comments")
    comments = Tables(spark, folder).video_comments
    write_parquet(drop_repeats(comments, COMMENT_CONTENT, "row_index"), path)
    kept = spark.read.parquet(path)
    report = dedupe_counts(comments, kept)
    write_parquet(report.coalesce(1), f"{path}_report")
    removed = spark.read.parquet(f"{path}_report").first()["rows_removed"]
    log.info("removed %d repeated comment rows", removed)
    return kept


def dedupe_counts(comments: DataFrame, kept: DataFrame) -> DataFrame:
    """One row: rows read, rows kept and rows removed."""
    read = comments.agg(F.count(F.lit(1))).scalar()
    return kept.agg(read.alias("rows_read"), F.count(F.lit(1)).alias("rows_kept")).withColumn(
        "rows_removed", F.col("rows_read") - F.col("rows_kept"))


def dedupe_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, kept and removed by ``dedupe_video_comments``, as one row."""
    comments = Tables(spark, folder).video_comments
    return dedupe_counts(comments, drop_repeats(comments, COMMENT_CONTENT, "row_index"))


def video_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, rows with an id and distinct ids for the raw video and comment tables."""
    t = Tables(spark, folder)
    parts = []
    for name, df in [("video_stats", t.video_stats), ("video_comments", t.video_comments)]:
        parts.append(df.agg(
            F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows_read"),
            F.count("video_id").alias("rows_with_key"),
            F.count_distinct("video_id").alias("distinct_keys"))
            .withColumn("duplicates_removed", F.col("rows_with_key") - F.col("distinct_keys")))
    return parts[0].unionByName(parts[1])


def video_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the clean videos, as one row."""
    return null_profile(clean_frame(spark, folder))
