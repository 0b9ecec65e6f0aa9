"""Sales over time: subtotals, momentum and the ingredients they need.

Orders are added up per product and day (or month) first, which every task does
for its own rows. What follows works on that small table, whatever the number of
orders of one product or staff member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import month_start
from tablewright.functions.text import folded
from tablewright.sources.tables import Tables


def order_value_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and their value by menu category, month and staff member, with every subtotal.

    ``by_category``, ``by_month`` and ``by_staff`` tell a subtotal over all values from
    the row of the orders that have none.
    """
    t = Tables(spark, folder)
    sold = t.restaurant_orders.groupBy("product_id", month_start("order_date").alias("month"), "staff_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"))
    value = F.coalesce(F.col("units") * F.col("price"), F.lit(0)).cast("decimal(31,2)")
    priced = sold.join(t.menu_products.select("product_id", "category", "price"), "product_id").withColumn("value", value)
    inside = lambda column: F.grouping(column) == 0
    return (priced.groupBy("category", "month", "staff_id").agg(F.sum("orders").alias("orders"), F.sum("value").alias("value"))
            .cube("category", "month", "staff_id")
            .agg(inside("category").alias("by_category"), inside("month").alias("by_month"), inside("staff_id").alias("by_staff"),
                 F.sum("orders").alias("orders"), F.sum("value").cast("decimal(31,2)").alias("value"))
            .select("by_category", "by_month", "by_staff", "category", "month", "staff_id", "orders", "value"))


def dish_sales_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Units of each menu product in the seven days up to each day it was ordered, and in the seven days before those."""
    t = Tables(spark, folder)
    days = (t.restaurant_orders.where("order_date IS NOT NULL").groupBy("product_id", F.col("order_date").alias("day"))
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))
    by_day = Window.partitionBy("product_id").orderBy(F.unix_date("day"))
    units = lambda first, last: F.coalesce(F.sum("units").over(by_day.rangeBetween(first, last)), F.lit(0))
    return (days.select("product_id", "day", units(-6, 0).alias("units_7d"), units(-13, -7).alias("units_before"))
            .join(t.menu_products.select("product_id", "price"), "product_id")
            .select("product_id", "day", "units_7d", "units_before",
                    (F.col("units_7d") * F.col("price")).cast("decimal(31,2)").alias("value_7d")))


def ingredient_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Portions ordered per month of the products that need each ingredient.

    Ingredients that differ only in case or accents are one, shown in the first of
    their spellings; a product needs each once.
    """
    t = Tables(spark, folder)
    listed = (t.menu_details.select("product_id", F.explode(F.split("ingredients", ",")).alias("part"))
              .select("product_id", F.trim("part").alias("ingredient")).where("ingredient <> ''")
              .withColumn("same", folded("ingredient")))
    names = listed.groupBy("same").agg(F.min("ingredient").alias("ingredient"))
    needed = (listed.where("product_id IS NOT NULL").select("same", "product_id").distinct()
              .join(names, "same").select("ingredient", "product_id"))
    sold = t.restaurant_orders.groupBy("product_id", month_start("order_date").alias("month")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    return needed.join(sold, "product_id").groupBy("ingredient", "month").agg(
        F.count(F.lit(1)).alias("products"), F.sum("units").alias("portions"))
