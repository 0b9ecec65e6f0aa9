"""Ingest of raw video exports into Parquet datasets and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import job_output
from tablewright.sources.catalog import register_table, table_listed
from tablewright.sources.files import NULL_MARK, read_csv, write_parquet
from tablewright.sources.tables import SCHEMAS, Tables


def ingest_video_stats(spark: SparkSession, folder: str, out: str | None = None,
                       table: str = "video_stats_raw", min_likes: float = 1_000_000) -> DataFrame:
    """Load raw video statistics into a Parquet dataset and a catalog table.

    Every row is kept as delivered. The catalog table is then queried with
    SQL for videos with more than ``min_likes`` likes, by views descending.
    """
    path = out or job_output(spark, folder, "video", "video_stats_raw")
    write_parquet(Tables(spark, folder).video_stats, path)
    register_table(spark, table, path)
    if not table_listed(spark, table):
        raise RuntimeError(f"table {table} is not listed in the catalog")
    return spark.sql(f"""
        SELECT title, views, likes FROM {table}
        WHERE likes > {float(min_likes)!r}
        ORDER BY views DESC NULLS LAST
    """)


def ingest_video_comments(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Copy the raw comments, unchanged, into a Parquet dataset and return the written rows."""
    path = out or job_output(spark, folder, "video", "video_comments_raw")
    write_parquet(Tables(spark, folder).video_comments, path)
    return spark.read.schema(SCHEMAS["video_comments"]).parquet(path)


def ingest_comment_csv(spark: SparkSession, csv_path: str, out: str,
                       null_value: str = NULL_MARK) -> DataFrame:
    """Load a comment CSV export whose quoted text may hold commas, doubled quotes
    and line breaks, with the declared schema, into a Parquet dataset."""
    rows = read_csv(spark, csv_path, schema=SCHEMAS["video_comments"], multiline=True,
                    null_value=null_value)
    write_parquet(rows, out)
    return spark.read.parquet(out)
