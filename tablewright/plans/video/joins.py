"""Joins of videos with their comments and with the trending list."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import utc_date
from tablewright.operators.joins import hot_keys, join_asof, join_salted, join_skewed
from tablewright.plans.video.cleaning import clean_comment_rows, complete_clean_frame, clean_frame
from tablewright.session import job_output, scratch_path
from tablewright.sources.files import write_parquet
from tablewright.sources.tables import Tables

log = logging.getLogger(__name__)

# Pairs of prepared videos and their cleaned comments, over two named views.
VIDEO_COMMENT_PAIRS_SQL = """
SELECT v.title, v.views, v.likes, c.likes_comment, c.sentiment
FROM {videos} v
INNER JOIN {comments} c ON v.video_id = c.video_id
"""

# The same pairs with the few videos that carry many comments ({hot}) joined
# against a broadcast of just those videos, and all others joined as usual.
VIDEO_COMMENT_PAIRS_SPLIT_SQL = """
SELECT /*+ BROADCAST(v) */ v.title, v.views, v.likes, c.likes_comment, c.sentiment
FROM {videos} v
INNER JOIN {comments} c ON v.video_id = c.video_id
WHERE v.video_id IN ({hot}) AND c.video_id IN ({hot})
UNION ALL
SELECT v.title, v.views, v.likes, c.likes_comment, c.sentiment
FROM {videos} v
INNER JOIN {comments} c ON v.video_id = c.video_id
WHERE v.video_id NOT IN ({hot}) AND c.video_id NOT IN ({hot})
"""


def engagement_join(spark: SparkSession, folder: str, out: str | None = None,
                    min_likes: int = 10_000, sentiment: int = 1) -> DataFrame:
    """Popular videos joined to their comments of one sentiment; written as Parquet.

    Both sides are filtered and pruned before the join. The sentiment test
    is written on the raw value (``s <= raw < s + 1`` is the same as the
    truncated code equalling ``s`` for codes >= 0) so it reaches the Parquet
    reader.
    """
    t = Tables(spark, folder)
    videos = (complete_clean_frame(spark, folder).filter(F.col("likes") > F.lit(min_likes))
              .select("video_id", "title", "views", "likes"))
    raw = t.video_comments.filter((F.col("sentiment") >= F.lit(float(sentiment)))
                                  & (F.col("sentiment") < F.lit(float(sentiment + 1))))
    comments = clean_comment_rows(raw).select("video_id", "likes_comment", "sentiment")
    joined = join_skewed(comments, videos, "video_id").select(
        "video_id", "title", "views", "likes", "likes_comment", "sentiment")
    path = out or job_output(spark, folder, "video", "engagement")
    write_parquet(joined, path)
    return spark.read.parquet(path)


def register_pair_views(spark: SparkSession, folder: str, partitions: int | None = None,
                        videos_view: str = "prepared_videos",
                        comments_view: str = "clean_comments") -> tuple[str, str]:
    """Register prepared videos and clean comments as views (optionally hash-partitioned)."""
    t = Tables(spark, folder)
    videos = complete_clean_frame(spark, folder).select("video_id", "title", "views", "likes")
    comments = clean_comment_rows(t.video_comments).select("video_id", "likes_comment",
                                                           "sentiment")
    if partitions:
        videos = videos.repartition(partitions, "video_id")
        comments = comments.repartition(partitions, "video_id")
    videos.createOrReplaceTempView(videos_view)
    comments.createOrReplaceTempView(comments_view)
    return videos_view, comments_view


def video_comment_pairs(spark: SparkSession, folder: str, partitions: int | None = None,
                        narrow_to: int | None = None, out: str | None = None) -> DataFrame:
    """Every prepared video paired with each of its clean comments, in SQL over views.

    ``partitions`` hash-partitions both inputs on the id first and
    ``narrow_to`` coalesces the result; neither changes the rows. Videos
    that carry a large share of the comments are joined against a broadcast
    of just those videos. The pairs are written to ``out`` and their number,
    read from the written files' footers, is logged.
    """
    videos, comments = register_pair_views(spark, folder, partitions)
    # Ids are scraped text, so they reach the statement as parameters.
    hot = {f"hot{i}": key for i, key in enumerate(hot_keys(Tables(spark, folder).video_comments, "video_id"))}
    sql = VIDEO_COMMENT_PAIRS_SPLIT_SQL if hot else VIDEO_COMMENT_PAIRS_SQL
    pairs = spark.sql(sql.format(videos=videos, comments=comments, hot=", ".join(f":{name}" for name in hot)), args=hot)
    if narrow_to:  # the join itself keeps its width; only a copy of its result is narrowed
        full = scratch_path(spark, "pairs")
        write_parquet(pairs, full)
        pairs = spark.read.parquet(full).coalesce(narrow_to)
    path = out or job_output(spark, folder, "video", "video_comment_pairs")
    write_parquet(pairs, path)
    written = spark.read.parquet(path)
    log.info("video-comment pairs: %d", pair_count(written))
    return written


def video_comment_pairs_copartitioned(spark: SparkSession, folder: str,
                                      partitions: int = 200, narrow_to: int = 4) -> DataFrame:
    """The pairing join with both inputs hash-partitioned on the id and the result
    narrowed to a few partitions; it returns the same rows as the plain join."""
    return video_comment_pairs(spark, folder, partitions=partitions, narrow_to=narrow_to,
                               out=job_output(spark, folder, "video", "video_comment_pairs_copart"))


def pair_count(pairs: DataFrame) -> int:
    """Number of pairs (reported by the pairing job)."""
    return pairs.count()


def trending_title_join(spark: SparkSession, folder: str) -> DataFrame:
    """Clean videos matched to trending rows with exactly the same title (all pairs).

    Titles common on either side (found from small samples of the raw tables)
    are joined with salting of that side, so the pairs of a very common title
    are produced by many tasks.
    """
    videos = clean_frame(spark, folder).select("title", "video_id").filter(
        F.col("title").isNotNull())
    trending = Tables(spark, folder).trending_videos.select(
        "title", "channel_title", "category_id", "tags")
    hot = hot_keys(Tables(spark, folder).video_stats, "title")
    return join_salted(videos, trending, "title", hot, salt_of="video_id",
                       hot_right=hot_keys(trending, "title")).select(
        "title", "video_id", "channel_title", "category_id", "tags")


def comment_trending_context(spark: SparkSession, folder: str) -> DataFrame:
    """Every comment with the last day on or before it on which its video's title was trending.

    ``views`` are the most that a row of that title and day has. A video with very
    many comments is spread over tasks in both joins.
    """
    t = Tables(spark, folder)
    titles = clean_frame(spark, folder).select("video_id", "title")
    comments = join_skewed(t.video_comments.select("row_index", "video_id", utc_date("commented_at").alias("day")),
                           titles, "video_id", how="left")
    trending = t.trending_videos.groupBy("title", F.col("trending_date").alias("day")).agg(F.max("views").alias("views"))
    return join_asof(comments, trending, "title", "day", tie="row_index").select(
        "row_index", "video_id", F.col("event.day").alias("trending_date"), F.col("event.views").alias("views"),
        F.datediff("day", "event.day").alias("days_since"))
