"""Joins of the restaurant fact table (orders) with its dimensions.

All are equi-joins written fact-first without hints: Spark broadcasts a
dimension whose size it knows to be small (the fixed menu) and otherwise
sort-merges, and adaptive execution revisits that choice from runtime
sizes. Dimensions are pruned to the columns used before they meet the fact
table, and anti joins are written as such rather than as an outer join with
an ``IS NULL`` filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import equals_folded
from tablewright.plans.restaurant.lookups import PENDING
from tablewright.sources.tables import Tables


def line_value() -> F.Column:
    """Quantity times the menu's current price, exact: int x decimal(10,2) -> decimal(21,2)."""
    return F.col("quantity") * F.col("unit_price")


def diner_names(t: Tables) -> DataFrame:
    return t.diners.select("diner_id", F.col("name").alias("diner_name"),
                           F.col("email").alias("diner_email"))


def staff_names(t: Tables) -> DataFrame:
    return t.staff.select("staff_id", F.col("name").alias("staff_name"))


def menu_prices(t: Tables) -> DataFrame:
    return t.menu_products.select("product_id", F.col("name").alias("product_name"),
                                  F.col("price").alias("unit_price"))


def product_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    """Menu products with each of their ingredient rows (inner join on product id)."""
    t = Tables(spark, folder)
    menu = t.menu_products.select("product_id", "name", "description")
    details = t.menu_details.select("product_id", "detail_id", "ingredients")
    return menu.join(details, "product_id").select(
        "product_id", "name", "description", "detail_id", "ingredients")


def orders_with_diner(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with the diner's name and email; unknown or missing diners drop the order."""
    t = Tables(spark, folder)
    orders = t.restaurant_orders.select("order_id", "diner_id", "quantity", "order_date")
    return orders.join(diner_names(t), "diner_id").select(
        "order_id", "quantity", "order_date", "diner_name", "diner_email")


def orders_with_diner_and_staff(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with diner and staff names."""
    t = Tables(spark, folder)
    orders = t.restaurant_orders.select("order_id", "diner_id", "staff_id", "quantity",
                                        "order_date")
    return (orders.join(diner_names(t).drop("diner_email"), "diner_id")
            .join(staff_names(t), "staff_id")
            .select("order_id", "quantity", "order_date", "diner_name", "staff_name"))


def star(t: Tables) -> DataFrame:
    """Orders joined to diners, staff and menu (inner): the order summary's core."""
    orders = t.restaurant_orders.select("order_id", "diner_id", "staff_id", "product_id",
                                        "quantity", "order_date")
    return (orders.join(diner_names(t), "diner_id")
            .join(staff_names(t), "staff_id")
            .join(menu_prices(t), "product_id"))


def order_star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with diner, staff and product names and the current unit price."""
    return star(Tables(spark, folder)).select(
        "order_id", "order_date", "diner_name", "staff_name", "product_name", "quantity",
        "unit_price")


def diner_pending_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Pending orders with the diner's name, the most recent id first."""
    t = Tables(spark, folder)
    pending = (t.restaurant_orders.filter(equals_folded("status", PENDING))
               .select("order_id", "diner_id", "status"))
    return (pending.join(diner_names(t).drop("diner_email"), "diner_id")
            .select("diner_name", "order_id", "status")
            .orderBy(F.col("order_id").desc()))


def diners_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Diners that no order refers to."""
    t = Tables(spark, folder)
    ordering = t.restaurant_orders.select("diner_id").filter(F.col("diner_id").isNotNull())
    return t.diners.select("diner_id", "name", "email").join(ordering, "diner_id", "left_anti")


def order_line_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's value at current menu prices, highest first (NULL values last)."""
    t = Tables(spark, folder)
    orders = t.restaurant_orders.select("order_id", "diner_id", "product_id", "quantity")
    return (orders.join(menu_prices(t).drop("product_name"), "product_id")
            .join(diner_names(t).drop("diner_email"), "diner_id")
            .select("order_id", "diner_name", line_value().alias("order_value"))
            .orderBy(F.col("order_value").desc_nulls_last()))
