"""Declared schemas of the raw input tables and a reader that applies them.

Reading with an explicit schema skips footer inference, fixes the column
types the jobs rely on, and lets the Parquet reader prune columns and push
filters for every job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _I = T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType()
_DATE, _TS = T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "video_stats": _schema(
        ("row_index", _L), ("video_id", _S), ("title", _S), ("published_at", _S),
        ("keyword", _S), ("likes", _D), ("comments", _D), ("views", _D)),
    "video_comments": _schema(
        ("row_index", _L), ("video_id", _S), ("comment", _S), ("likes", _D),
        ("sentiment", _D), ("commented_at", _TS)),
    "trending_videos": _schema(
        ("trend_video_id", _S), ("trending_date", _DATE), ("title", _S),
        ("channel_title", _S), ("category_id", _I), ("publish_time", _TS), ("tags", _S),
        ("views", _L), ("likes", _L), ("dislikes", _L), ("comment_count", _L),
        ("description", _S)),
    "shop_products": _schema(
        ("product_id", _L), ("title", _S), ("rating", _D), ("review_count", _L),
        ("discount", _D), ("brand", _S), ("season", _S), ("sales_code", _D), ("price", _D)),
    "diners": _schema(
        ("diner_id", _L), ("name", _S), ("tax_id", _S), ("birth_date", _DATE),
        ("address", _S), ("phone", _S), ("email", _S), ("registered_on", _DATE)),
    "staff": _schema(
        ("staff_id", _L), ("name", _S), ("tax_id", _S), ("birth_date", _DATE),
        ("address", _S), ("phone", _S), ("email", _S), ("role", _S),
        ("salary", T.DecimalType(12, 2)), ("hired_on", _DATE)),
    "menu_products": _schema(
        ("product_id", _L), ("name", _S), ("description", _S),
        ("price", T.DecimalType(10, 2)), ("category", _S)),
    "menu_details": _schema(
        ("detail_id", _L), ("product_id", _L), ("ingredients", _S), ("supplier", _S)),
    "restaurant_orders": _schema(
        ("order_id", _L), ("diner_id", _L), ("staff_id", _L), ("product_id", _L),
        ("quantity", _I), ("price", T.DecimalType(10, 2)), ("order_date", _DATE),
        ("status", _S)),
    "order_updates": _schema(
        ("update_id", _L), ("order_id", _L), ("op", _S), ("diner_id", _L),
        ("staff_id", _L), ("product_id", _L), ("quantity", _I),
        ("price", T.DecimalType(10, 2)), ("order_date", _DATE), ("status", _S),
        ("changed_at", _TS)),
}

ORDER_COLUMNS = [f.name for f in SCHEMAS["restaurant_orders"].fields]


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` datasets."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Access to the raw tables of one folder: ``Tables(spark, f).diners``.

    Each table is opened once per instance (one file listing), however often
    a job refers to it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.folder, name)
        return self._opened[name]
