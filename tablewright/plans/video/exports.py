"""Raw CSV exports of videos and comments: typed rows, and a quarantine for the rest.

Exports arrive as one text per record, some of them damaged. Spark's CSV reader
would read damaged quotes as text, so records are split here by an expression
that accepts exactly well-formed ones and says why others fail.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import job_output
from tablewright.sources.files import write_parquet
from tablewright.sources.tables import Tables, table_path

VIDEO_FIELDS = ["row_index", "video_id", "title", "published_at", "keyword", "likes", "comments", "views"]
COMMENT_FIELDS = ["row_index", "video_id", "comment", "likes", "sentiment", "commented_at"]

# A comma and a field: quoted text with doubled quotes inside, or plain text up to the next comma.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|(?!")[^,]*+)'
_NUMBER = r"^-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?\z"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"


def _value(field: Column) -> Column:
    """A field's text; an empty one is NULL, a quoted empty one is not."""
    quoted = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), quoted).when(field != "", field)


def _number(name: str) -> Column:
    return F.nullif(F.trim(F.col(name)), F.lit(""))


def split_records(exports: DataFrame, fields: list[str], numbers: list[str], time: str | None = None) -> DataFrame:
    """``record_id``, ``record``, the text of each field, and ``reason`` where a record can't be read.

    The first reason that applies: ``quotes``, ``fields``, ``number`` or ``time``.
    """
    record = F.concat(F.lit(","), F.col("record"))
    parts = exports.select("record_id", "record", F.regexp_extract_all(record, F.lit(_FIELD), F.lit(1)).alias("_parts"),
                           record.rlike(f"(?s)^(?:{_FIELD})*+\\z").alias("_whole"))
    rows = parts.select("*", *(_value(F.get("_parts", F.lit(i))).alias(name) for i, name in enumerate(fields)))
    index = F.trim("row_index")
    bad_number = ~F.coalesce(index.rlike(r"^[0-9]+\z") & index.try_cast("bigint").isNotNull(), F.lit(False))
    for name in numbers:
        bad_number = bad_number | F.coalesce(~_number(name).rlike(_NUMBER), F.lit(False))
    reason = (F.when(~F.col("_whole"), "quotes").when(F.size("_parts") != len(fields), "fields")
              .when(bad_number, "number"))
    if time:
        text = F.nullif(F.col(time), F.lit(""))
        reason = reason.when(text.isNotNull() & (~text.rlike(_TIME) | F.try_to_timestamp(text).isNull()), "time")
    return rows.withColumn("reason", reason).drop("_parts", "_whole")


def video_csv_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load a raw video export into typed rows, and set aside the records that can't be read.

    Writes ``<out>/videos`` and ``<out>/quarantine`` (both replaced by a rerun) and
    returns one row per record, with its columns or the reason why it has none.
    """
    numbers = ["likes", "comments", "views"]
    rows = split_records(spark.read.parquet(table_path(folder, "video_exports")), VIDEO_FIELDS, numbers)
    typed = {name: F.col(name) for name in VIDEO_FIELDS} | {"row_index": F.trim("row_index").try_cast("bigint")}
    typed |= {name: F.translate(_number(name), ",", "").try_cast("double") for name in numbers}
    readable = F.col("reason").isNull()
    path = out or job_output(spark, folder, "video", "video_exports")
    write_parquet(rows.filter(readable).select("record_id", *(c.alias(n) for n, c in typed.items())), f"{path}/videos")
    write_parquet(rows.filter(~readable).select("record_id", "record", "reason"), f"{path}/quarantine")
    return (spark.read.parquet(f"{path}/videos").withColumn("reason", F.lit(None).cast("string"))
            .unionByName(spark.read.parquet(f"{path}/quarantine").drop("record"), allowMissingColumns=True))


def comment_csv_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The records of a raw comment export that can't be read, unchanged, each with the reason."""
    rows = split_records(spark.read.parquet(table_path(folder, "comment_exports")), COMMENT_FIELDS,
                         ["likes", "sentiment"], "commented_at")
    path = out or job_output(spark, folder, "video", "comment_quarantine")
    write_parquet(rows.filter("reason IS NOT NULL").select("record_id", "record", "reason"), path)
    return spark.read.parquet(path)


def load_comment_delivery(spark: SparkSession, folder: str, stored: str | None = None, out: str | None = None,
                          table: str | None = None, buckets: int = 64) -> DataFrame:
    """Add the readable records of a delivered export to the stored comments, in buckets of their video.

    ``stored`` names the table that an earlier load returned; without it, the raw
    comments are what is stored. A comment stays as it is when a record has its
    ``row_index``, so loading a delivery again adds nothing. Writes ``<out>/comments``,
    registered as ``table``, and ``<out>/quarantine`` with the reason of each
    unreadable record. Joins by ``video_id`` read the buckets as they lie, without
    a shuffle of the comments.
    """
    numbers = ["likes", "sentiment"]
    rows = split_records(spark.read.parquet(table_path(folder, "comment_exports")), COMMENT_FIELDS, numbers, "commented_at")
    typed = {name: F.col(name) for name in COMMENT_FIELDS} | {"row_index": F.trim("row_index").try_cast("bigint")}
    typed |= {name: F.translate(_number(name), ",", "").try_cast("double") for name in numbers}
    typed |= {"commented_at": F.try_to_timestamp(F.nullif("commented_at", F.lit("")))}
    values = [name for name in COMMENT_FIELDS if name != "row_index"]
    first = (rows.where("reason IS NULL").select("record_id", *(c.alias(n) for n, c in typed.items()))
             .groupBy("row_index").agg(F.min_by(F.struct(*values), "record_id").alias("row")).select("row_index", "row.*"))
    comments = spark.table(stored) if stored else Tables(spark, folder).video_comments
    every = comments.unionByName(first.join(comments.select("row_index"), "row_index", "left_anti"))

    path = out or job_output(spark, folder, "video", "comments_by_video")
    name = table or f"comments_by_video_{uuid.uuid4().hex}"
    write_parquet(rows.where("reason IS NOT NULL").select("record_id", "record", "reason"), f"{path}/quarantine")
    # Rebalancing splits the share of a video with very many comments among several files of its bucket.
    (every.hint("rebalance", "video_id").write.bucketBy(buckets, "video_id").sortBy("video_id")
     .option("path", f"{path}/comments").saveAsTable(name))
    return spark.table(name)


#: Types that a field may have, the narrowest first.
FIELD_TYPES = ["bigint", "double", "date", "timestamp"]


def _fits(text: Column) -> dict[str, Column]:
    """Whether a text without outer spaces can be read as each of ``FIELD_TYPES``."""
    number = text.rlike(_NUMBER)
    return {"bigint": number & ~text.contains(".") & F.translate(text, ",", "").try_cast("bigint").isNotNull(),
            "double": number,
            "date": text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(text, "yyyy-MM-dd").isNotNull(),
            "timestamp": text.rlike(_TIME) & F.try_to_timestamp(text).isNotNull()}


def field_types(spark: SparkSession, folder: str, table: str, fields: list[str], share: float) -> DataFrame:
    """The narrowest type that at least ``share`` of each field's values fit, counted in one pass."""
    rows = split_records(spark.read.parquet(table_path(folder, table)), fields, []).where(
        "reason IS NULL OR reason NOT IN ('quotes', 'fields')")
    counts = [F.struct(F.lit(i).alias("position"), F.count(name).alias("filled"),
                       *(F.count_if(fits).alias(kind) for kind, fits in _fits(F.trim(name)).items()))
              for i, name in enumerate(fields, 1)]
    found = rows.agg(F.array(*counts).alias("fields")).select(F.inline("fields"))
    kind, misfits = F.lit("string"), F.lit(0).cast("bigint")
    for name in reversed(FIELD_TYPES):
        enough = (F.col("filled") > 0) & (F.col(name) >= F.lit(share) * F.col("filled"))
        kind, misfits = F.when(enough, name).otherwise(kind), F.when(enough, F.col("filled") - F.col(name)).otherwise(misfits)
    return found.select(F.lit(table).alias("table_name"), "position", kind.alias("type"), "filled", misfits.alias("misfits"))


def infer_export_types(spark: SparkSession, folder: str, share: float = 0.95) -> DataFrame:
    """The column types of the raw exports, worked out from their values, and how many values don't fit them."""
    return field_types(spark, folder, "video_exports", VIDEO_FIELDS, share).unionByName(
        field_types(spark, folder, "comment_exports", COMMENT_FIELDS, share))
