"""The order summary view, its totals, the comparison with the mean, and lookups.

The summary is a named SQL view so analysts can query it by name;
redefining it replaces it and later reads see the new definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.restaurant.joins import line_value, menu_prices, star
from tablewright.plans.restaurant.lookups import ABOVE_MEAN, BELOW_MEAN
from tablewright.session import scratch_path
from tablewright.sources.files import write_parquet
from tablewright.sources.tables import Tables

AT_MEAN = "Na média"
SUMMARY_VIEW = "order_summary"

# The first definition of the summary, without the total column.
SUMMARY_BASE_SQL = """
CREATE OR REPLACE TEMPORARY VIEW {view} AS
SELECT o.order_id, o.order_date, d.name AS diner_name, d.email AS diner_email,
       s.name AS staff_name, p.name AS product_name, o.quantity, p.price AS unit_price
FROM {orders} o
JOIN {diners} d ON o.diner_id = d.diner_id
JOIN {staff} s ON o.staff_id = s.staff_id
JOIN {menu} p ON o.product_id = p.product_id
"""

# The replacement that adds the exact line total.
SUMMARY_WITH_TOTAL_SQL = """
CREATE OR REPLACE TEMPORARY VIEW {view} AS
SELECT o.order_id, o.order_date, d.name AS diner_name, d.email AS diner_email,
       s.name AS staff_name, p.name AS product_name, o.quantity, p.price AS unit_price,
       o.quantity * p.price AS order_total
FROM {orders} o
JOIN {diners} d ON o.diner_id = d.diner_id
JOIN {staff} s ON o.staff_id = s.staff_id
JOIN {menu} p ON o.product_id = p.product_id
"""


def register_inputs(spark: SparkSession, folder: str, prefix: str = "src_") -> dict[str, str]:
    """Register the restaurant tables as temporary views; returns their names."""
    t = Tables(spark, folder)
    names = {}
    for key, table in [("orders", "restaurant_orders"), ("diners", "diners"),
                       ("staff", "staff"), ("menu", "menu_products"),
                       ("details", "menu_details")]:
        view = f"{prefix}{table}"
        getattr(t, table).createOrReplaceTempView(view)
        names[key] = view
    return names


def order_summary_view(spark: SparkSession, folder: str, view: str = SUMMARY_VIEW) -> DataFrame:
    """Define the summary view, replace it with the version carrying ``order_total``, read it."""
    names = register_inputs(spark, folder)
    spark.sql(SUMMARY_BASE_SQL.format(view=view, **names))
    spark.sql(SUMMARY_WITH_TOTAL_SQL.format(view=view, **names))
    return spark.table(view)


def order_summary(t: Tables) -> DataFrame:
    """The summary as a DataFrame (same rows as the view)."""
    return star(t).select("order_id", "order_date", "diner_name", "diner_email", "staff_name",
                          "product_name", "quantity", "unit_price",
                          line_value().alias("order_total"))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Order id, diner name and line total from the summary."""
    return order_summary(Tables(spark, folder)).select("order_id", "diner_name", "order_total")


# ``avg`` would round to six decimals first; one division with enough of them rounds once.
MEAN_TOTAL = ("round(cast(sum(order_total) AS decimal(24,2)) "
              "/ nullif(cast(count(order_total) AS decimal(12,0)), 0), 2)")


def every_order_total(t: Tables) -> DataFrame:
    """Each order with its summary total, NULL for orders that the summary leaves out."""
    orders = t.restaurant_orders.select("order_id", "diner_id", "staff_id", "product_id", "quantity")
    diners = t.diners.select("diner_id", F.lit(True).alias("has_diner"))
    staff = t.staff.select("staff_id", F.lit(True).alias("has_staff"))
    return (orders.join(menu_prices(t).drop("product_name"), "product_id", "left")
            .join(staff, "staff_id", "left").join(diners, "diner_id", "left")
            .select("order_id", F.when(F.col("has_diner") & F.col("has_staff"), line_value())
                    .alias("order_total")))


def order_vs_mean(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Label every order's total as above, below or at the mean order total.

    Every order is written once with its total to the work folder, so the
    four-way join runs once and feeds both the mean and the labels. The mean
    (rounded to cents) is a scalar subquery over that copy: one small aggregate
    whose value every task receives, with no join. Orders missing from the
    summary, or with no total, are at the mean.
    """
    t = Tables(spark, folder)
    path = out or scratch_path(spark, "order_totals")
    write_parquet(every_order_total(t), path)
    totals = spark.read.parquet(path)
    mean = totals.agg(F.expr(MEAN_TOTAL)).scalar()
    verdict = (F.when(F.col("order_total") > mean, F.lit(ABOVE_MEAN))
               .when(F.col("order_total") < mean, F.lit(BELOW_MEAN))
               .otherwise(F.lit(AT_MEAN)))
    return totals.select("order_id", "order_total", verdict.alias("verdict"))


def product_ingredient_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each menu product's ingredient text, with the number of detail rows found.

    ``ingredients`` is set only when exactly one detail row matches; zero or
    several matches leave it NULL and show in ``matches``. The same lookup
    is registered as the SQL function ``product_ingredients_of(product_id)``,
    which raises an error when a product has several detail rows.
    """
    t = Tables(spark, folder)
    t.menu_details.createOrReplaceTempView("src_menu_details")
    register_ingredient_function(spark, "src_menu_details")
    per_product = (t.menu_details.filter(F.col("product_id").isNotNull())
                   .groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("matches"),
                        F.any_value("ingredients").alias("_any")))
    return (t.menu_products.select("product_id").join(per_product, "product_id", "left")
            .select("product_id", F.coalesce("matches", F.lit(0)).alias("matches"),
                    F.when(F.col("matches") == 1, F.col("_any")).alias("ingredients")))


def register_ingredient_function(spark: SparkSession, details_view: str,
                                 name: str = "product_ingredients_of") -> str:
    """SQL function ``name(product_id)`` returning the product's ingredient text.

    No match gives NULL; several matches raise an error, as a scalar subquery
    returning more than one row does.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(pid BIGINT) RETURNS STRING
        RETURN (SELECT ingredients FROM {details_view} WHERE product_id = pid)
    """)
    return name


def register_order_verdict_function(spark: SparkSession, summary_view: str = SUMMARY_VIEW,
                                    name: str = "order_verdict") -> str:
    """SQL function ``name(order_id)``: the order's total against the mean order total.

    Same labels as ``order_vs_mean``; an unknown order or a NULL total is at
    the mean. Spark rewrites the two scalar subqueries into joins, so the
    mean is computed once per query, not once per call.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(oid BIGINT) RETURNS STRING
        RETURN CASE
          WHEN (SELECT max(order_total) FROM {summary_view} WHERE order_id = oid)
               > (SELECT {MEAN_TOTAL} FROM {summary_view}) THEN '{ABOVE_MEAN}'
          WHEN (SELECT max(order_total) FROM {summary_view} WHERE order_id = oid)
               < (SELECT {MEAN_TOTAL} FROM {summary_view}) THEN '{BELOW_MEAN}'
          ELSE '{AT_MEAN}' END
    """)
    return name


def order_verdict_by_function(spark: SparkSession, folder: str) -> DataFrame:
    """Every order's verdict from the SQL function ``order_verdict(order_id)``.

    The function holds two scalar subqueries over the summary view; Spark
    turns the per-row lookup into a join with the summary and the mean into
    a single aggregate, so calling it for every order stays one pass.
    """
    names = register_inputs(spark, folder)
    spark.sql(SUMMARY_WITH_TOTAL_SQL.format(view=SUMMARY_VIEW, **names))
    fn = register_order_verdict_function(spark, SUMMARY_VIEW)
    return spark.sql(f"SELECT order_id, {fn}(order_id) AS verdict FROM {names['orders']}")
