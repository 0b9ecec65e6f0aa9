"""What diners are likely to order next, learned from the orders before a day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.session import scratch_path
from tablewright.sources.files import write_parquet
from tablewright.sources.tables import Tables

FIRST_DAY = dt.date(2024, 7, 6)
#: Recommendations are worked out for about so many diners per task.
TASK_DINERS = 2000


def forecast_dish_demand(spark: SparkSession, folder: str, first_day: dt.date = FIRST_DAY, weeks: int = 4,
                         half_life: int = 182) -> DataFrame:
    """Units of each menu product expected in each of the ``weeks`` from ``first_day`` on.

    This is the mean of its earlier days, in which a day counts half as much as one
    ``half_life`` days later. Products without earlier orders are expected to sell nothing.
    """
    t = Tables(spark, folder)
    known = t.restaurant_orders.where(F.col("order_date") < F.lit(first_day))
    keep = 0.5 ** (1 / half_life)
    days = F.datediff(F.lit(first_day), "order_date")
    sold = known.groupBy("product_id").agg(F.sum(F.col("quantity") * F.pow(F.lit(keep), days)).alias("sold"))
    # The weights of all days since the first order add up to this.
    weight = keep * (1 - F.pow(F.lit(keep), known.agg(F.max(days)).scalar())) / (1 - keep)
    starts = F.array(*(F.lit(first_day + dt.timedelta(7 * week)) for week in range(weeks)))
    return (t.menu_products.select("product_id").join(sold, "product_id", "left")
            .select("product_id", F.explode(starts).alias("week_start"),
                    F.greatest(F.coalesce(7 * F.col("sold") / weight, F.lit(0.0)), F.lit(0.0)).alias("units")))


def recommend_dishes(spark: SparkSession, folder: str, first_day: dt.date = FIRST_DAY, dishes: int = 5,
                     caution: float = 3.0) -> DataFrame:
    """The ``dishes`` menu products, new to each diner, that they most likely order from ``first_day`` on.

    A product counts by the share of diners who order it. It gains where the diner
    has products with which it is ordered more often than by chance. Only what is left
    after ``caution`` standard deviations counts, so that rare pairs do not displace
    popular products. Diners never meet the whole menu: only products that gain and the most
    popular new ones can be among the best.
    """
    t = Tables(spark, folder)
    menu = t.menu_products.select("product_id").distinct()
    baskets = (t.restaurant_orders.where((F.col("order_date") < F.lit(first_day)) & F.col("diner_id").isNotNull())
               .join(menu, "product_id", "left_semi")
               .groupBy("diner_id").agg(F.collect_set("product_id").alias("products")))
    diners, largest = baskets.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("products")), F.lit(0))).first()
    ordered = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    shares = menu.join(ordered, "product_id", "left").select(
        "product_id", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce(F.col("n") / max(diners, 1), F.lit(0.0)).alias("share"))

    pairs = (baskets.select("products", F.explode("products").alias("has"))
             .select("has", F.explode("products").alias("product_id")).where("has <> product_id")
             .groupBy("has", "product_id").agg(F.count(F.lit(1)).alias("both")))
    extra = F.col("both") - caution * F.sqrt("both") - F.col("n_has") * F.col("share")
    gains = (pairs.join(shares.select(F.col("product_id").alias("has"), F.col("n").alias("n_has")), "has")
             .join(shares, "product_id").select("has", "product_id", (extra / F.col("n_has")).alias("gain"), "share").where("gain > 0"))
    # What a diner has is not new to them, whatever it gains.
    own = shares.select(F.col("product_id").alias("has"), "product_id", F.lit(float("-inf")).alias("gain"), "share")
    # Written first, so that Spark knows the size: the gains of a menu mostly go to where the diners are.
    path = scratch_path(spark, "dish-gains")
    write_parquet(gains.union(own), path)
    gains = spark.read.parquet(path)

    # However many of the most popular products a diner has, enough new ones are left in this list.
    popular = (shares.orderBy(F.desc("n"), "product_id").limit(largest + dishes)
               .agg(F.sort_array(F.collect_list(F.struct(-F.col("n"), "product_id"))).product_id).scalar())
    new = (baskets.select("diner_id", F.explode(F.slice(F.array_except(popular, "products"), 1, dishes)).alias("product_id"))
           .join(shares, "product_id").select("diner_id", "product_id", F.col("share").alias("score")))
    best = Window.partitionBy("diner_id").orderBy(F.desc("score"), "product_id")
    gained = (baskets.repartition(diners // TASK_DINERS + 1, "diner_id").select("diner_id", F.explode("products").alias("has"))
              .join(gains, "has").groupBy("diner_id", "product_id").agg(F.sum("gain").alias("gain"), F.max("share").alias("share"))
              .where("gain > 0").select("diner_id", "product_id", (F.col("share") + F.col("gain")).alias("score"))
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= dishes).drop("rank"))
    # A popular product that also gains is in both; its higher score is the right one.
    return (new.union(gained).groupBy("diner_id", "product_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= dishes)
            .select("diner_id", "rank", "product_id"))
