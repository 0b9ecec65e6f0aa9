"""Catalog tables over Parquet datasets."""

from __future__ import annotations

from pyspark.sql import SparkSession


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Point catalog table ``name`` at the Parquet dataset in ``path``, replacing the entry.

    The table is external: dropping or replacing the entry never touches the
    files, and a new session can register the same files again.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")


def table_listed(spark: SparkSession, name: str) -> bool:
    """True when the session catalog lists table ``name``."""
    database, _, table = name.rpartition(".")
    listed = spark.catalog.listTables(database) if database else spark.catalog.listTables()
    return any(t.name == table for t in listed)
