"""Aggregate and window reports over clean videos, comments and trending lists.

Grouped statistics aggregate partially on every task before the shuffle,
so a keyword that holds most videos still sends one partial row per task.
Order-dependent results use ``running_mean``, which spreads a large keyword
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import utc_date
from tablewright.functions.numbers import display_number, exact_mean, exact_var_pop, truncated_mean
from tablewright.operators.windows import running_mean
from tablewright.plans.video.cleaning import (clean_comment_rows, clean_frame,
                                              complete_clean_frame)
from tablewright.sources.tables import Tables


def keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean videos per keyword (exact text, NULL one group), largest first."""
    return (clean_frame(spark, folder).groupBy("keyword").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("keyword").asc_nulls_first()))


def keyword_mean_interaction(spark: SparkSession, folder: str) -> DataFrame:
    """Mean interaction per keyword and its display text, sorted by the number."""
    means = clean_frame(spark, folder).groupBy("keyword").agg(
        exact_mean("interaction").alias("_mean"))
    return (means.select("keyword", F.col("_mean").cast("double").alias("mean_interaction"),
                         display_number("_mean").alias("mean_text"))
            .orderBy(F.col("mean_interaction").desc(), F.col("keyword").asc_nulls_first()))


def keyword_max_interaction(spark: SparkSession, folder: str) -> DataFrame:
    """Largest interaction per keyword."""
    return (clean_frame(spark, folder).groupBy("keyword")
            .agg(F.max("interaction").alias("max_interaction"))
            .orderBy(F.col("max_interaction").desc()))


def keyword_views_mean_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population variance of views per keyword, with display texts."""
    stats = clean_frame(spark, folder).groupBy("keyword").agg(
        exact_mean("views").alias("_mean"), exact_var_pop("views").alias("_var"))
    return (stats.select(
        "keyword", F.col("_mean").cast("double").alias("mean_views"), F.col("_var").cast("double").alias("var_views"),
        display_number("_mean").alias("mean_views_text"), display_number("_var").alias("var_views_text"))
        .orderBy(F.col("mean_views").desc()))


def keyword_views_int_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-number mean, minimum and maximum of views per keyword, by maximum."""
    return (clean_frame(spark, folder).groupBy("keyword")
            .agg(truncated_mean("views").alias("mean_views"),
                 F.min("views").alias("min_views"), F.max("views").alias("max_views"))
            .orderBy(F.col("max_views").desc()))


def keyword_publication_span(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest publication date per keyword, latest first."""
    return (clean_frame(spark, folder).groupBy("keyword")
            .agg(F.min("published_at").alias("first_published"),
                 F.max("published_at").alias("last_published"))
            .orderBy(F.col("last_published").desc()))


def title_count_vs_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Number of titles and of distinct titles (exact text) among clean videos."""
    return clean_frame(spark, folder).agg(F.count("title").alias("total_titles"),
                                          F.count_distinct("title").alias("distinct_titles"))


def videos_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Clean videos per publication year, ascending (NULL year first)."""
    return (clean_frame(spark, folder).groupBy("year").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("year").asc_nulls_first()))


def videos_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Clean videos per publication year and month."""
    return (clean_frame(spark, folder)
            .groupBy("year", F.month("published_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()))


def keyword_running_mean_likes(spark: SparkSession, folder: str) -> DataFrame:
    """Running mean of likes within each keyword, in year then id order, one row per video."""
    videos = complete_clean_frame(spark, folder).select("keyword", "year", "video_id", "likes")
    return running_mean(videos, "keyword", ["year", "video_id"], "likes",
                        "running_mean_likes").select(
        "keyword", "year", "video_id", "likes", "running_mean_likes")


def keyword_sentiment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword: videos, comments on them, sentiment mix and mean comment likes.

    Comments are first reduced to one row per video (partial aggregation
    absorbs the videos that carry most comments); only then do they meet
    the videos, one row per side.
    """
    t = Tables(spark, folder)
    videos = clean_frame(spark, folder).select("video_id", "keyword")
    per_video = (clean_comment_rows(t.video_comments).groupBy("video_id")
                 .agg(F.count(F.lit(1)).alias("c"),
                      F.count_if(F.col("sentiment") == 0).alias("neg"),
                      F.count_if(F.col("sentiment") == 1).alias("neu"),
                      F.count_if(F.col("sentiment") == 2).alias("pos"),
                      F.sum("likes_comment").alias("like_sum"),
                      F.count("likes_comment").alias("like_n")))
    joined = videos.join(per_video, "video_id", "left")
    summary = joined.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("videos"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("comments"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("negative"),
        F.coalesce(F.sum("neu"), F.lit(0)).cast("bigint").alias("neutral"),
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positive"),
        F.sum("like_sum").alias("_like_sum"), F.sum("like_n").alias("_like_n"))
    return summary.select(
        "keyword", "videos", "comments", "negative", "neutral", "positive",
        F.try_divide(F.col("positive").cast("double"), F.nullif("comments", F.lit(0)))
        .alias("positive_share"),
        F.try_divide(F.col("_like_sum").cast("double"), F.nullif("_like_n", F.lit(0)))
        .alias("mean_comment_likes"))


def approx_keyword_view_quantiles(spark: SparkSession, folder: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of views per keyword (actual values).

    ``percentile_approx`` keeps a mergeable sketch per task, so no group is
    ever sorted in full; the rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("views", [0.5, 0.9], accuracy)
    return (clean_frame(spark, folder).groupBy("keyword").agg(q.alias("_q"))
            .select("keyword", F.col("_q")[0].alias("p50_views"),
                    F.col("_q")[1].alias("p90_views")))


def approx_distinct_videos_per_day(spark: SparkSession, folder: str,
                                   lg_k: int = 12) -> DataFrame:
    """Approximate distinct commented videos per UTC day, from mergeable HLL sketches.

    Each task builds one small sketch per day (2^lg_k buckets, about 1.6%
    standard error at 12) and only sketches are shuffled. Small days stay in
    the sketch's exact list mode, so a day with a handful of videos is not
    thrown off by a hash collision.
    """
    comments = Tables(spark, folder).video_comments.filter(
        F.col("video_id").isNotNull() & F.col("commented_at").isNotNull())
    return (comments.groupBy(utc_date("commented_at").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("video_id", lg_k)).alias("videos")))


def channel_trending_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: distinct trending videos and video-days, peak views, first and last day."""
    trending = Tables(spark, folder).trending_videos
    return trending.groupBy("channel_title").agg(
        F.count_distinct("trend_video_id").alias("videos"),
        F.count_distinct("trend_video_id", "trending_date").alias("days"),
        F.max("views").alias("max_views"),
        F.min("trending_date").alias("first_day"),
        F.max("trending_date").alias("last_day"))


def trending_top_videos_per_day(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` trending rows with the most views on each trending day.

    Ties are broken by video id, then title, then channel; ``position`` runs
    1..k. The ``row_number() <= k`` filter lets Spark keep only ``k`` rows
    per day on each task before the shuffle, so even a day holding most of
    the list moves just ``k`` rows per task.
    """
    trending = Tables(spark, folder).trending_videos.select(
        "trending_date", "trend_video_id", "title", "channel_title", "views")
    order = Window.partitionBy("trending_date").orderBy(
        F.col("views").desc_nulls_last(), "trend_video_id", "title", "channel_title")
    return (trending.withColumn("position", F.row_number().over(order))
            .filter(F.col("position") <= k)
            .select("trending_date", "position", "trend_video_id", "title", "channel_title",
                    "views"))


# A tag in double quotes may hold the separator, and two quotes in it stand for one.
QUOTED_TAG = r'"[^"]*+(?:""[^"]*+)*+"'


def tag_list(tags: Column) -> Column:
    """The tags of a ``|``-separated list; ``[none]`` has none, and empty tags are left out."""
    listed = F.when(tags != "[none]", F.concat(F.lit("|"), tags))
    parts = F.regexp_extract_all(listed, F.lit(rf"\|(?:{QUOTED_TAG}(?=\||\z)|[^|]*)"), F.lit(0))

    def bare(part: Column) -> Column:
        tag = F.substring(part, 2, 2**31 - 1)
        return F.when(tag.rlike(rf"\A{QUOTED_TAG}\z"),
                      F.replace(F.regexp_replace(tag, r'\A"|"\z', ""), F.lit('""'), F.lit('"'))).otherwise(tag)

    return F.filter(F.transform(parts, bare), lambda tag: tag != "")


def trending_tag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag: its trending videos, the sum of their peak views, first and last day.

    Rows are first reduced to one per tag and video, so a tag that most videos
    carry is spread over many tasks before its totals are added up.
    """
    trending = Tables(spark, folder).trending_videos
    tagged = trending.select(F.explode(tag_list(F.col("tags"))).alias("tag"), "trend_video_id", "views", "trending_date")
    per_video = tagged.groupBy("tag", "trend_video_id").agg(
        F.max("views").alias("peak"), F.min("trending_date").alias("first_day"), F.max("trending_date").alias("last_day"))
    return per_video.groupBy("tag").agg(
        F.count("trend_video_id").alias("videos"), F.sum("peak").alias("peak_views"),
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
