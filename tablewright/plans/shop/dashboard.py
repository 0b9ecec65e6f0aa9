"""Dashboard data over complete shop products.

Each chart is computed by Spark from the complete rows (every column
present, NaN counted as missing): price histogram, price/rating points,
correlations of five measures, top brands by rating, season shares, and a
review-count trend line over a reproducible sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import stats as S
from tablewright.operators.cleaning import drop_incomplete
from tablewright.session import job_output
from tablewright.sources.files import write_parquet
from tablewright.sources.tables import Tables

MEASURES = ["rating", "review_count", "discount", "price", "sales_code"]
SHOP_COLUMNS = ["product_id", "title", "rating", "review_count", "discount", "brand", "season",
                "sales_code", "price"]


def complete_products(spark: SparkSession, folder: str) -> DataFrame:
    """Shop products with a value in every column."""
    return drop_incomplete(Tables(spark, folder).shop_products)


def shop_price_histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """Price distribution of complete products in ``bins`` equal-width bins, empty bins included."""
    return S.equal_width_histogram(complete_products(spark, folder), "price", bins)


def shop_price_rating_points(spark: SparkSession, folder: str) -> DataFrame:
    """Scatter data of price against rating: the number of products at each distinct point."""
    return S.point_counts(complete_products(spark, folder), "price", "rating")


def shop_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations of rating, review count, discount, price and sales code (25 cells)."""
    return S.correlation_matrix(complete_products(spark, folder), MEASURES)


def top_brands_by_rating(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` brands (exact text) with the highest mean rating, ties by brand."""
    return S.top_groups_by_mean(complete_products(spark, folder), "brand", "rating", k,
                                "mean_rating")


def season_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Products per season label (exact text) and their share of all complete products."""
    return S.value_shares(complete_products(spark, folder), "season")


def shop_sample(spark: SparkSession, folder: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A reproducible sample of ``n`` complete products, chosen by a seeded hash of the id."""
    return S.hash_sample(complete_products(spark, folder), "product_id", n, seed).select(
        *SHOP_COLUMNS)


def shop_review_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of review count on sales code over the reproducible sample."""
    return S.least_squares_line(shop_sample(spark, folder), "sales_code", "review_count")


def dashboard_frames(complete: DataFrame) -> dict[str, DataFrame]:
    """The six charts' data from one set of complete rows."""
    sample = S.hash_sample(complete, "product_id")
    return {
        "price_histogram": S.equal_width_histogram(complete, "price"),
        "price_rating_points": S.point_counts(complete, "price", "rating"),
        "correlation_matrix": S.correlation_matrix(complete, MEASURES),
        "top_brands": S.top_groups_by_mean(complete, "brand", "rating", 10, "mean_rating"),
        "season_shares": S.value_shares(complete, "season"),
        "review_trend": S.least_squares_line(sample, "sales_code", "review_count"),
    }


def shop_dashboard_data(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All six charts in one run, as one long table ``chart, label, x, y, n``.

    The complete rows are written once to the work folder and every chart
    reads that copy, which cuts the lineage and avoids re-cleaning per chart.
    """
    base = out or job_output(spark, folder, "shop", "dashboard")
    write_parquet(complete_products(spark, folder), f"{base}/complete_products")
    complete = spark.read.parquet(f"{base}/complete_products")
    f = dashboard_frames(complete)
    null_d, null_s, null_n = (F.lit(None).cast("double"), F.lit(None).cast("string"),
                              F.lit(None).cast("bigint"))
    parts = [
        f["price_histogram"].select(F.lit("price_histogram").alias("chart"),
                                    F.col("bin").cast("string").alias("label"),
                                    F.col("lo").alias("x"), F.col("hi").alias("y"), "n"),
        f["price_rating_points"].select(F.lit("price_rating_points").alias("chart"),
                                        null_s.alias("label"), F.col("price").alias("x"),
                                        F.col("rating").alias("y"), "n"),
        f["correlation_matrix"].select(F.lit("correlation_matrix").alias("chart"),
                                       F.concat_ws("|", "a", "b").alias("label"),
                                       null_d.alias("x"), F.col("r").alias("y"), null_n.alias("n")),
        f["top_brands"].select(F.lit("top_brands").alias("chart"), F.col("brand").alias("label"),
                               null_d.alias("x"), F.col("mean_rating").alias("y"),
                               null_n.alias("n")),
        f["season_shares"].select(F.lit("season_shares").alias("chart"),
                                  F.col("season").alias("label"), null_d.alias("x"),
                                  F.col("share").alias("y"), "n"),
        f["review_trend"].select(F.lit("review_trend").alias("chart"),
                                 F.lit("slope|intercept").alias("label"),
                                 F.col("slope").alias("x"), F.col("intercept").alias("y"),
                                 null_n.alias("n")),
    ]
    data = parts[0]
    for p in parts[1:]:
        data = data.unionByName(p)
    write_parquet(data, f"{base}/charts")
    return spark.read.parquet(f"{base}/charts")
