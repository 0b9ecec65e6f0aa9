"""Aggregate reports over the restaurant tables.

Aggregations group first and join names afterwards: grouping by id keeps
namesakes apart, and the fact table is reduced to one row per key (with a
map-side partial aggregate) before it meets a dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import month_start
from tablewright.functions.text import equals_folded, folded, plain
from tablewright.plans.restaurant.lookups import COMPLETED, PENDING
from tablewright.sources.tables import Tables


def _zero_money() -> F.Column:
    return F.lit(0).cast("decimal(31,2)")


def restaurant_headline_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, distinct ordering diners, and mean, lowest and highest menu price, in one row."""
    t = Tables(spark, folder)
    prices = t.menu_products.agg(F.avg("price").alias("mean_price"),
                                 F.min("price").alias("min_price"),
                                 F.max("price").alias("max_price"))
    # The menu figures join the order counts as scalar subqueries over the
    # same one-row aggregate, which Spark evaluates once.
    return t.restaurant_orders.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("diner_id").alias("ordering_diners"),
        prices.select("mean_price").scalar().alias("mean_price"),
        prices.select("min_price").scalar().alias("min_price"),
        prices.select("max_price").scalar().alias("max_price"))


def category_mean_price(spark: SparkSession, folder: str) -> DataFrame:
    """Mean menu price per category text (exact; NULL is one group)."""
    menu = Tables(spark, folder).menu_products
    return menu.groupBy("category").agg(F.avg("price").alias("mean_price"))


def supplier_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Product references per supplier, suppliers compared ignoring case and accents.

    A group shows the smallest of its spellings, so the output is stable.
    """
    details = Tables(spark, folder).menu_details
    return (details.groupBy(folded("supplier").alias("_s"))
            .agg(F.min("supplier").alias("supplier"),
                 F.count("product_id").alias("n_products"))
            .select(plain("supplier").alias("supplier"), "n_products"))


def suppliers_with_several_products(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers with more than one product reference."""
    return supplier_product_counts(spark, folder).filter(F.col("n_products") > 1)


def _orders_per_diner(t: Tables) -> DataFrame:
    return (t.restaurant_orders.filter(F.col("diner_id").isNotNull())
            .groupBy("diner_id").agg(F.count(F.lit(1)).alias("n_orders")))


def single_order_diners(spark: SparkSession, folder: str) -> DataFrame:
    """Diners with exactly one order, grouped by id (namesakes stay apart)."""
    t = Tables(spark, folder)
    single = _orders_per_diner(t).filter(F.col("n_orders") == 1)
    return (single.join(t.diners.select("diner_id", "name", "email"), "diner_id")
            .select("diner_id", "name", "email", "n_orders"))


def orders_per_diner(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per diner, largest first; diners without orders are absent."""
    t = Tables(spark, folder)
    return (_orders_per_diner(t)
            .join(t.diners.select("diner_id", F.col("name").alias("diner_name")), "diner_id")
            .select("diner_id", "diner_name", "n_orders")
            .orderBy(F.col("n_orders").desc()))


def _valued_orders(t: Tables) -> DataFrame:
    """Orders with ``value`` = quantity x current menu price (NULL if the product is unknown)."""
    prices = t.menu_products.select("product_id", F.col("price").alias("_menu_price"))
    orders = t.restaurant_orders
    return (orders.join(prices, "product_id", "left")
            .withColumn("value", F.col("quantity") * F.col("_menu_price")))


def diner_spend_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per diner: number of orders, value at current menu prices and last order date."""
    t = Tables(spark, folder)
    per_diner = (_valued_orders(t).filter(F.col("diner_id").isNotNull())
                 .groupBy("diner_id")
                 .agg(F.count(F.lit(1)).alias("n_orders"),
                      F.sum("value").alias("total_value"),
                      F.max("order_date").alias("last_order")))
    return (t.diners.select("diner_id", "name").join(per_diner, "diner_id", "left")
            .select("diner_id", "name",
                    F.coalesce("n_orders", F.lit(0).cast("bigint")).alias("n_orders"),
                    F.coalesce("total_value", _zero_money()).alias("total_value"),
                    "last_order"))


def product_sales_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per menu product, ranked within its category.

    The ranking window runs over the menu (one row per product), never over
    the orders.
    """
    t = Tables(spark, folder)
    units = (t.restaurant_orders.filter(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.sum("quantity").alias("_units")))
    menu = t.menu_products.select("product_id", "category", "price")
    ranked = (menu.join(units, "product_id", "left")
              .withColumn("units", F.coalesce("_units", F.lit(0)).cast("bigint"))
              .withColumn("revenue", F.col("units") * F.col("price")))
    in_category = Window.partitionBy(folded("category")).orderBy(F.col("revenue").desc_nulls_last())
    return ranked.select("product_id", "category", "units", "revenue",
                         F.rank().over(in_category).alias("category_rank"))


def monthly_order_report(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per month split by status, with their value at current prices."""
    t = Tables(spark, folder)
    completed = equals_folded("status", COMPLETED)
    pending = equals_folded("status", PENDING)
    cancelled = F.col("status").isNull()
    return (_valued_orders(t).groupBy(month_start("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(completed).alias("completed"),
                 F.count_if(pending).alias("pending"),
                 F.count_if(cancelled).alias("cancelled"),
                 F.count_if(~cancelled & ~completed & ~pending).alias("other"),
                 F.coalesce(F.sum("value"), _zero_money()).alias("value")))


def staff_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders handled and value sold per staff member (zero when none)."""
    t = Tables(spark, folder)
    per_staff = (_valued_orders(t).filter(F.col("staff_id").isNotNull())
                 .groupBy("staff_id")
                 .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("value").alias("value")))
    return (t.staff.select("staff_id", "name", "role").join(per_staff, "staff_id", "left")
            .select("staff_id", "name", "role",
                    F.coalesce("n_orders", F.lit(0).cast("bigint")).alias("n_orders"),
                    F.coalesce("value", _zero_money()).alias("value")))


def menu_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per menu product with orders: how many orders were stored at another price
    than the current menu price, and the lowest and highest stored price.

    Order values elsewhere use the current menu price; this shows how far the
    prices stored on orders have drifted from it. Orders without a product or
    a stored price, or naming a product not on the menu, are not counted; a
    product without a current price counts every order as drifted.
    """
    t = Tables(spark, folder)
    orders = t.restaurant_orders.filter(F.col("product_id").isNotNull()
                                        & F.col("price").isNotNull())
    menu = t.menu_products.select("product_id", F.col("price").alias("menu_price"))
    return (orders.join(menu, "product_id").groupBy("product_id", "menu_price")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(~F.col("price").eqNullSafe(F.col("menu_price")))
                 .alias("drifted_orders"),
                 F.min("price").alias("min_stored_price"),
                 F.max("price").alias("max_stored_price")))


def diner_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of first order, how many diners ordered again in each later month.

    Orders are first reduced to one row per diner and month, so what follows does
    not depend on how often a diner orders.
    """
    active = (Tables(spark, folder).restaurant_orders.filter("diner_id IS NOT NULL AND order_date IS NOT NULL")
              .select("diner_id", F.trunc("order_date", "month").alias("month")).distinct())
    cohorts = active.withColumn("cohort", F.min("month").over(Window.partitionBy("diner_id")))
    months = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = cohorts.groupBy("cohort", months.cast("int").alias("months_later")).agg(F.count(F.lit(1)).alias("diners"))
    size = F.first("diners").over(Window.partitionBy("cohort").orderBy("months_later"))  # month 0 has the whole cohort
    return counts.withColumn("share", F.col("diners") / size)


def dish_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Menu products that the same diners order, with how much more often than by chance.

    A diner's products are gathered once (never more than the menu has) and
    paired within that row, so orders are shuffled once and pairs are counted
    where they arise.
    """
    t = Tables(spark, folder)
    baskets = (t.restaurant_orders.filter("diner_id IS NOT NULL")
               .join(t.menu_products.select("product_id").distinct(), "product_id", "left_semi")
               .groupBy("diner_id").agg(F.sort_array(F.collect_set("product_id")).alias("products")))
    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    diners = baskets.agg(F.count(F.lit(1))).scalar()
    later = F.expr("slice(products, at + 2, size(products))")
    pairs = (baskets.select("products", F.posexplode("products").alias("at", "product_a"))
             .select("product_a", F.explode(later).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("diners_both")))
    a, b = (single.select(F.col("product").alias(f"product_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    lift = F.col("diners_both").cast("double") * diners / (F.col("n_a").cast("double") * F.col("n_b"))
    return (pairs.join(a, "product_a").join(b, "product_b")
            .select("product_a", "product_b", "diners_both", lift.alias("lift")))
