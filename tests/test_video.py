import os

import pytest
from pyspark.sql import functions as F

from tablewright.plans.video import cleaning, ingest, joins, reports
from tablewright.sources.tables import Tables
from tests.helpers import write_tables


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cleaning_is_idempotent(spark, sf001):
    once = cleaning.clean_frame(spark, sf001)
    twice = cleaning.clean_video_rows(once)
    assert same_rows(once, twice)


def test_cleaning_rules_on_made_up_rows(spark):
    # Made-up raw rows: a repeated id, a NULL id, padded and invalid dates, huge views.
    raw = spark.createDataFrame([
        (1, "v1", "t", " 2020-05-06 ", "tech", None, 2.9, 3.0e9),
        (2, "v1", "later copy", "2021-01-01", "tech", 1.0, 1.0, 1.0),
        (3, None, "no id", "2020-01-01", "tech", 1.0, 1.0, 1.0),
        (4, "v2", None, "unknown", None, 5.0, None, None),
        (5, "V2", "case", "2020-02-30T00:00:00Z", "Tech", 1.0, 1.0, 1.0),
    ], "row_index long, video_id string, title string, published_at string, keyword string, "
       "likes double, comments double, views double")
    got = {r.video_id: r for r in cleaning.clean_video_rows(raw).collect()}
    assert sorted(got) == ["V2", "v1", "v2"]
    assert got["v1"].title == "t" and got["v1"].likes == 0 and got["v1"].comments == 2
    assert got["v1"].views == 3_000_000_000 and got["v1"].interaction == 3_000_000_002
    assert str(got["v1"].published_at) == "2020-05-06" and got["v1"].year == 2020
    assert got["v2"].published_at is None and got["v2"].year is None
    assert got["V2"].published_at is None


def test_row_validation_reasons(spark, sf001, scratch):
    flagged = cleaning.video_row_validation(spark, sf001, out=scratch + "/q")
    raw = Tables(spark, sf001).video_stats
    no_id = raw.filter(F.col("video_id").isNull()).count()
    assert flagged.filter("reason = 'no_id'").count() == no_id
    kept = cleaning.clean_frame(spark, sf001).count()
    repeated = flagged.filter("reason = 'repeated_id'").count()
    assert raw.count() - no_id - repeated == kept


def test_dedupe_report_adds_up(spark, sf001, scratch):
    report = cleaning.dedupe_report(spark, sf001).first()
    assert report.rows_read - report.rows_kept == report.rows_removed > 0
    kept = cleaning.dedupe_video_comments(spark, sf001, out=scratch + "/d")
    assert kept.count() == report.rows_kept
    written = spark.read.parquet(scratch + "/d_report").first()
    assert tuple(written) == tuple(report)


def test_clean_videos_writes_null_profile(spark, sf001, scratch):
    clean = cleaning.clean_videos(spark, sf001, out=scratch + "/c")
    profile = spark.read.parquet(scratch + "/c_null_profile").first().asDict()
    assert profile["likes"] == 0 and profile["video_id"] == 0
    assert profile["published_at"] == clean.filter("published_at IS NULL").count()


def test_quarantine_keeps_raw_rows(spark, sf001, scratch):
    cleaning.video_row_validation(spark, sf001, out=scratch + "/q")
    raw = spark.read.parquet(scratch + "/q")
    assert raw.columns == [*Tables(spark, sf001).video_stats.columns, "reason"]


def test_ingest_registers_catalog_table(spark, sf0001, scratch):
    listed = ingest.ingest_video_stats(spark, sf0001, out=scratch + "/raw", table="tw_raw_videos")
    assert ingest.table_listed(spark, "tw_raw_videos")
    assert spark.table("tw_raw_videos").count() == Tables(spark, sf0001).video_stats.count()
    first = sorted((tuple(r) for r in listed.collect()), key=repr)
    views = [r[1] for r in listed.collect()]
    assert [v for v in views if v is not None] == sorted([v for v in views if v is not None],
                                                         reverse=True)
    again = ingest.ingest_video_stats(spark, sf0001, out=scratch + "/raw", table="tw_raw_videos")
    assert sorted((tuple(r) for r in again.collect()), key=repr) == first


@pytest.mark.parametrize("partitions,narrow", [(200, None), (None, 4), (200, 4)])
def test_pairs_do_not_depend_on_partitioning(spark, sf0001, scratch, partitions, narrow):
    plain = joins.video_comment_pairs(spark, sf0001, out=scratch + "/plain")
    other = joins.video_comment_pairs(spark, sf0001, partitions=partitions, narrow_to=narrow,
                                      out=scratch + "/other")
    assert same_rows(plain, other)
    if narrow:
        assert other.rdd.getNumPartitions() <= narrow


def test_sentiment_filter_on_raw_values_matches_truncation(spark, sf001, scratch):
    joined = joins.engagement_join(spark, sf001, out=scratch + "/e")
    assert joined.filter("sentiment <> 1").count() == 0
    complete = cleaning.complete_clean_frame(spark, sf001).select("video_id")
    comments = (cleaning.clean_comment_frame(spark, sf001)
                .filter("sentiment = 1 AND likes > 10000").join(complete, "video_id", "left_semi"))
    assert joined.count() == comments.count()


def test_running_mean_independent_of_partitioning(spark, sf001):
    a = reports.keyword_running_mean_likes(spark, sf001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = reports.keyword_running_mean_likes(spark, sf001)
        assert same_rows(a, b)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_approximations_within_bounds(spark, data_root, tables):
    sf001 = os.path.join(data_root, tables)
    approx = {r.day: r.videos for r in reports.approx_distinct_videos_per_day(spark, sf001).collect()}
    comments = Tables(spark, sf001).video_comments.filter(
        F.col("video_id").isNotNull() & F.col("commented_at").isNotNull())
    from tablewright.functions.dates import utc_date
    exact = {r.day: r.n for r in comments.groupBy(utc_date("commented_at").alias("day"))
             .agg(F.count_distinct("video_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.1 * exact[d] for d in exact)
    quantiles = reports.approx_keyword_view_quantiles(spark, sf001).collect()
    clean = cleaning.clean_frame(spark, sf001).select("keyword", "views").toPandas()
    for row in quantiles:
        group = clean[clean.keyword.isna()] if row.keyword is None else clean[clean.keyword == row.keyword]
        values = sorted(group.views)
        n = len(values)
        for q, got in [(0.5, row.p50_views), (0.9, row.p90_views)]:
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_report_orderings(spark, sf001):
    counts = [(r.n, r.keyword) for r in reports.keyword_counts(spark, sf001).collect()]
    assert counts == sorted(counts, key=lambda x: (-x[0], x[1] is not None, x[1] or ""))
    means = [r.mean_interaction for r in reports.keyword_mean_interaction(spark, sf001).collect()]
    assert means == sorted(means, reverse=True)
    years = [r.year for r in reports.videos_per_year(spark, sf001).collect()]
    assert years[0] is None and years[1:] == sorted(years[1:])
    months = [(r.year or 0, r.month or 0) for r in reports.videos_per_month(spark, sf001).collect()]
    assert months == sorted(months)
    peaks = [r.max_views for r in reports.keyword_views_int_stats(spark, sf001).collect()]
    assert peaks == sorted(peaks, reverse=True)
    spans = [r.last_published for r in reports.keyword_publication_span(spark, sf001).collect()]
    present = [d for d in spans if d is not None]
    assert present == sorted(present, reverse=True)


@pytest.mark.parametrize("partitions", [None, 20])
def test_pairs_of_hot_videos_with_any_id(spark, scratch, partitions):
    # Made-up ids with quotes and backslashes, as scraped text may have.
    ids = ["a\\'b", "it's", "x\\", "'); --", 'say "v"', "plain"]
    videos = [(i, v, f"t{i}", "2020-01-01", "tech", 1.0, 1.0, 1.0) for i, v in enumerate(ids)]
    comments = [(i, ids[i % 6], "c", float(i), 1.0, None) for i in range(3000)]
    write_tables(spark, scratch, {"video_stats": videos, "video_comments": comments})
    pairs = joins.video_comment_pairs(spark, scratch, partitions=partitions, out=f"{scratch}/out")
    assert {r.title: r["count"] for r in pairs.groupBy("title").count().collect()} == {f"t{i}": 500 for i in range(6)}
