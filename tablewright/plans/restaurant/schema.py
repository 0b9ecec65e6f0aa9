"""Create the restaurant database and its empty typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablewright.sources.tables import table_path

RESTAURANT_TABLES = ["staff", "diners", "menu_products", "menu_details", "restaurant_orders"]
# Columns the schema declares NOT NULL (Parquet tables accept the
# declaration without enforcing it; the integrity checks enforce it).
REQUIRED_COLUMNS = {
    ("staff", "staff_id"), ("staff", "name"), ("staff", "tax_id"),
    ("diners", "diner_id"), ("diners", "name"),
    ("menu_products", "product_id"), ("menu_products", "name"), ("menu_products", "price"),
    ("restaurant_orders", "order_id"), ("menu_details", "detail_id"),
}
# Declared column types that differ from the raw inputs.
DECLARED_TYPES = {("staff", "salary"): T.DecimalType(10, 2)}


def declared_schema(table: str, source: T.StructType) -> T.StructType:
    """The table's declared schema: the columns of its input, with declared overrides."""
    return T.StructType([
        T.StructField(f.name, DECLARED_TYPES.get((table, f.name), f.dataType),
                      (table, f.name) not in REQUIRED_COLUMNS)
        for f in source.fields])


def _ddl(schema: T.StructType) -> str:
    cols = []
    for f in schema.fields:
        required = "" if f.nullable else " NOT NULL"
        cols.append(f"`{f.name}` {f.dataType.simpleString()}{required}")
    return ", ".join(cols)


def create_restaurant_schema(spark: SparkSession, folder: str,
                             database: str = "restaurant") -> DataFrame:
    """Create the database and its five empty tables if absent; list their columns.

    Rerunning changes nothing. The listing (``table_name, column_name,
    position, data_type, required``) comes from the catalog's view of the
    created tables, one row per column.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    rows = []
    for table in RESTAURANT_TABLES:
        schema = declared_schema(table, spark.read.parquet(table_path(folder, table)).schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({_ddl(schema)}) "
                  "USING parquet")
        created = spark.table(f"`{database}`.`{table}`").schema
        for position, field in enumerate(created.fields, start=1):
            rows.append((table, field.name, position, field.dataType.simpleString(),
                         (table, field.name) in REQUIRED_COLUMNS))
    listing = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
        T.StructField("position", T.IntegerType()), T.StructField("data_type", T.StringType()),
        T.StructField("required", T.BooleanType())])
    return spark.createDataFrame(rows, listing)
