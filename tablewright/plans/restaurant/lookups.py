"""Filters, sorts and labels over single restaurant tables.

Each is a narrow projection or filter over one scan, so Spark pushes the
predicates and the column list into the Parquet reader. Text matches ignore
case and accents (see ``tablewright.functions.text``); comparisons with
dates and decimals use typed literals so they stay pushable.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import (contains_any_folded, contains_folded, equals_folded,
                                        folded, starts_with_folded)
from tablewright.operators.ordering import page, top_k_ranked
from tablewright.sources.tables import Tables

COMPLETED = "Concluído"
PENDING = "Pendente"
CANCELLED_LABEL = "Cancelado"
ABOVE_MEAN = "Acima da média"
BELOW_MEAN = "Abaixo da média"


def menu_above_price(spark: SparkSession, folder: str,
                     threshold: Decimal = Decimal("30.00")) -> DataFrame:
    """Menu products priced strictly above ``threshold``."""
    menu = Tables(spark, folder).menu_products
    return menu.filter(F.col("price") > F.lit(threshold)).select("product_id", "name", "category")


def diners_born_before_year(spark: SparkSession, folder: str, year: int = 1985) -> DataFrame:
    """Diners born before January 1 of ``year``; written as a date bound so Parquet can skip."""
    diners = Tables(spark, folder).diners
    return (diners.filter(F.col("birth_date") < F.lit(dt.date(year, 1, 1)))
            .select("diner_id", "name", "phone", "birth_date"))


def details_with_ingredient(spark: SparkSession, folder: str, term: str = "carne") -> DataFrame:
    """Detail rows whose ingredients contain ``term``, ignoring case and accents."""
    details = Tables(spark, folder).menu_details
    return (details.filter(contains_folded("ingredients", term))
            .select("detail_id", "product_id", "ingredients"))


def details_with_any_ingredient(spark: SparkSession, folder: str,
                                terms: tuple[str, ...] = ("carne", "frango")) -> DataFrame:
    """Detail rows whose ingredients contain any of ``terms``."""
    details = Tables(spark, folder).menu_details
    return details.filter(contains_any_folded("ingredients", list(terms)))


def menu_sorted_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """The whole menu by category, then name (ignoring case and accents, NULLs first)."""
    menu = Tables(spark, folder).menu_products
    return (menu.select("product_id", "name", "category")
            .orderBy(folded("category").asc_nulls_first(), folded("name").asc_nulls_first()))


def top_priced_products(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most expensive products with their price rank (ties share a rank)."""
    menu = Tables(spark, folder).menu_products.select("product_id", "name", "price")
    return top_k_ranked(menu, "price", "product_id", k, "price_rank")


def main_course_page(spark: SparkSession, folder: str, category: str = "Prato Principal",
                     offset: int = 5, limit: int = 2) -> DataFrame:
    """One page of a category's products ordered by id."""
    menu = Tables(spark, folder).menu_products
    chosen = menu.filter(equals_folded("category", category)).select(
        "product_id", "name", "price", "category")
    return page(chosen, ["product_id"], offset, limit)


def staff_pending_orders(spark: SparkSession, folder: str, staff_id: int = 4) -> DataFrame:
    """Pending orders handled by one staff member."""
    orders = Tables(spark, folder).restaurant_orders
    return orders.filter((F.col("staff_id") == F.lit(staff_id)) & equals_folded("status", PENDING))


def orders_not_completed(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with a status other than completed; cancelled (NULL) orders drop out."""
    orders = Tables(spark, folder).restaurant_orders
    return orders.filter(F.col("status").isNotNull() & ~equals_folded("status", COMPLETED))


def orders_for_products(spark: SparkSession, folder: str,
                        product_ids: tuple[int, ...] = (1, 3, 5, 7, 8)) -> DataFrame:
    """Orders for any of ``product_ids``."""
    orders = Tables(spark, folder).restaurant_orders
    return orders.filter(F.col("product_id").isin(list(product_ids)))


def diners_name_prefix(spark: SparkSession, folder: str, prefix: str = "C") -> DataFrame:
    """Diners whose name starts with ``prefix``, ignoring case and accents ('Ç' matches 'C')."""
    diners = Tables(spark, folder).diners
    return diners.filter(starts_with_folded("name", prefix))


def menu_price_band(spark: SparkSession, folder: str, low: Decimal = Decimal("20.00"),
                    high: Decimal = Decimal("30.00")) -> DataFrame:
    """Menu products with ``low <= price <= high``."""
    menu = Tables(spark, folder).menu_products
    return menu.filter(F.col("price").between(F.lit(low), F.lit(high)))


def cancelled_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose status is NULL (cancelled)."""
    return Tables(spark, folder).restaurant_orders.filter(F.col("status").isNull())


def orders_before_date(spark: SparkSession, folder: str,
                       date: dt.date = dt.date(2024, 7, 6)) -> DataFrame:
    """Orders dated strictly before ``date``."""
    orders = Tables(spark, folder).restaurant_orders
    return orders.filter(F.col("order_date") < F.lit(date))


def order_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with its status; NULL is shown as cancelled."""
    orders = Tables(spark, folder).restaurant_orders
    return orders.select("order_id",
                         F.coalesce("status", F.lit(CANCELLED_LABEL)).alias("status_report"))


def staff_salary_band(spark: SparkSession, folder: str,
                      reference: Decimal = Decimal("3000.00")) -> DataFrame:
    """Label salaries above or below a fixed reference; a NULL salary counts as below."""
    staff = Tables(spark, folder).staff
    band = F.when(F.col("salary") > F.lit(reference), F.lit(ABOVE_MEAN)).otherwise(F.lit(BELOW_MEAN))
    return staff.select("staff_id", "name", "role", "salary", band.alias("band"))
