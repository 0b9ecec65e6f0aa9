"""Model features for clean videos and a regression of comment counts.

Features are (likes, views, year, month, keyword index); they are scaled by
their sample deviation and projected on the first principal component, all
fitted on every row before any split. The regression predicts the comment
count from the scaled features and is scored on a hash-selected holdout,
so the split is the same on any cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.hashing import in_holdout
from tablewright.operators.features import (as_array, component_sign, feature_pipeline,
                                            fit_linear, label_index_table, regression_scores)
from tablewright.operators.joins import join_skewed
from tablewright.plans.video.cleaning import CLEAN_VIDEO_COLUMNS, complete_clean_frame
from tablewright.session import job_output, scratch_path
from tablewright.sources.files import write_parquet

NUMERIC_FEATURES = ["likes_f", "views_f", "year_f", "month_f"]


def keyword_index_map(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords of complete clean videos with their counts and model index."""
    videos = complete_clean_frame(spark, folder)
    return label_index_table(videos, "keyword", "keyword_index").select(
        "keyword", "n", "keyword_index")


def prepared_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Complete clean videos with month, keyword index, vectors and the component score.

    The keyword numbers, the scaler and the component each need a pass over the
    rows, so the clean rows are written once to the work folder and every pass
    reads that copy instead of repeating the cleaning shuffle. Keywords are free
    text, so their numbers stay a table that rows are joined to; a keyword with a
    large share of the videos needs no shuffle for that.
    """
    staged = scratch_path(spark, "model_input")
    write_parquet(complete_clean_frame(spark, folder), staged)
    videos = spark.read.parquet(staged).withColumn("month", F.month("published_at"))
    numbers = scratch_path(spark, "keyword_numbers")
    write_parquet(label_index_table(videos, "keyword", "keyword_index").drop("n"), numbers)
    inputs = join_skewed(videos, spark.read.parquet(numbers), "keyword").withColumns({
        "likes_f": F.col("likes").cast("double"), "views_f": F.col("views").cast("double"),
        "year_f": F.col("year").cast("double"), "month_f": F.col("month").cast("double")})
    model = feature_pipeline([*NUMERIC_FEATURES, "keyword_index"]).fit(inputs)
    sign = component_sign(model)
    out = model.transform(inputs)
    return out.select(
        *CLEAN_VIDEO_COLUMNS, "month", "keyword_index",
        as_array("features").alias("features"),
        as_array("features_normal").alias("features_normal"),
        (as_array("pca_vector")[0] * F.lit(sign)).alias("pca"))


def prepare_video_features(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build and write the model features of complete clean videos."""
    path = out or job_output(spark, folder, "video", "prepared_videos")
    write_parquet(prepared_frame(spark, folder), path)
    return spark.read.parquet(path)


def train_comment_regression(spark: SparkSession, folder: str, seed: int = 42,
                             prepared: str | None = None) -> DataFrame:
    """Fit comments ~ scaled features on about 80% of videos and score the rest.

    ``prepared`` names a dataset that ``prepare_video_features`` has written;
    without it the features are built first.
    """
    from pyspark.ml.functions import array_to_vector

    videos = spark.read.parquet(prepared) if prepared else prepare_video_features(spark, folder)
    rows = (videos.select("video_id", "comments", "features_normal")
            .withColumn("x", array_to_vector("features_normal"))
            .withColumn("is_test", in_holdout("video_id", seed)))
    train = rows.filter(~F.col("is_test"))
    test = rows.filter(F.col("is_test"))
    model = fit_linear(train, "x", "comments")
    scores = regression_scores(model.transform(test), "comments")
    return scores.select(
        train.agg(F.count(F.lit(1))).scalar().alias("train_rows"),
        F.col("n").alias("test_rows"), "r2", "rmse")
