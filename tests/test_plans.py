"""Plan shape: filters and columns reach the Parquet scan; no Python runs per row."""

import contextlib
import io

import pytest

from tablewright.jobs import JOBS
from tablewright.plans.restaurant import lookups
from tablewright.plans.video import joins

WRITING_OR_STREAMING = {
    "restaurant_integrity_report", "apply_order_updates", "backup_orders", "clean_videos",
    "clean_video_comments", "video_row_validation", "prepare_video_features",
    "train_comment_regression", "engagement_join", "ingest_video_stats", "ingest_video_comments",
    "shop_dashboard_data", "comment_ingest_stream", "comment_sentiment_stream",
    "comment_volume_watermarked", "order_updates_stream", "daily_change_counts_stream",
    "create_restaurant_schema", "load_restaurant_tables", "label_comment_sentiment",
}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_filter_and_columns_pushed_to_scan(spark, sf0001):
    text = plan_text(lookups.menu_above_price(spark, sf0001))
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,30.00)]" in text
    assert "ReadSchema: struct<product_id:bigint,name:string,price:decimal(10,2),category:string>" in text


def test_date_bound_is_pushed(spark, sf0001):
    text = plan_text(lookups.diners_born_before_year(spark, sf0001))
    assert "LessThan(birth_date,1985-01-01)" in text


def test_sentiment_test_reaches_comment_scan(spark, sf0001):
    videos, comments = joins.register_pair_views(spark, sf0001)
    from tablewright.plans.video.cleaning import clean_comment_rows
    from tablewright.sources.tables import Tables
    from pyspark.sql import functions as F
    raw = Tables(spark, sf0001).video_comments.filter(
        (F.col("sentiment") >= 1.0) & (F.col("sentiment") < 2.0))
    text = plan_text(clean_comment_rows(raw).select("video_id", "sentiment"))
    assert "GreaterThanOrEqual(sentiment,1.0)" in text and "LessThan(sentiment,2.0)" in text
    assert "comment:" not in text.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("name", sorted(set(JOBS) - WRITING_OR_STREAMING))
def test_no_python_in_plan(spark, sf0001, name):
    text = plan_text(JOBS[name](spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                   "PythonUDF"):
        assert marker not in text, f"{name} runs Python per row: {marker}"


def test_top_rows_per_day_limited_before_shuffle(spark, sf0001):
    from tablewright.plans.video.reports import trending_top_videos_per_day
    text = plan_text(trending_top_videos_per_day(spark, sf0001))
    before_shuffle = text.split("Exchange")[1] if "Exchange" in text else ""
    assert "WindowGroupLimit" in before_shuffle


def test_hot_keys_reach_the_scan(spark, sf001):
    from tablewright.plans.video.cleaning import clean_comment_frame
    text = plan_text(clean_comment_frame(spark, sf001))
    assert "In(video_id," in text and "BroadcastExchange" in text


def test_running_mean_has_no_single_task_step(spark, sf0001):
    from tablewright.plans.video.reports import keyword_running_mean_likes
    text = plan_text(keyword_running_mean_likes(spark, sf0001))
    assert "hashpartitioning(_part" in text  # the ranges of a keyword go to different tasks
    assert "SinglePartition" not in text


def test_mean_comparison_does_not_repeat_the_star_join(spark, sf0001, scratch):
    from tablewright.plans.restaurant.views import order_vs_mean
    text = plan_text(order_vs_mean(spark, sf0001, out=scratch + "/totals"))
    assert "diners.parquet" not in text and "staff.parquet" not in text
    assert text.count("totals") >= 2  # the mean and the labels both read the written totals
