"""Exact deduplication of texts that differ in white space only.

Groups of copies can be huge, so they are combined in steps: Spark first merges
the copies within each task, then within each of several salts of a digest,
and last the winners of the salts. Every step groups by the digest *and* the
whole normalised text, so texts that merely share a digest never merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import free_name, read

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SALTS = 16


def _keys(docs: DataFrame) -> DataFrame:
    docs = docs.select("doc_id", "text")
    content = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, "")
    return docs.withColumn("_content", content).withColumn("_digest", F.sha2("_content", 256))


def _chars() -> Column:
    return F.length(F.coalesce("text", F.lit("")))


def kept_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per distinct text: ``digest``, ``check``, ``keep_id`` and ``group_size``.

    The row with the most code points stays, then the one with the smallest
    ``doc_id``. A null text counts as empty.
    """
    # Sorting smallest first puts the longest original first, then the smallest id.
    rank = F.struct((-_chars()).alias("shorter"), F.col("doc_id"))
    salted = (_keys(docs)
              .groupBy("_digest", "_content", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
              .agg(F.min(rank).alias("best"), F.count(F.lit(1)).alias("copies")))
    return (salted.groupBy("_digest", "_content")
            .agg(F.min("best").alias("best"), F.sum("copies").alias("group_size"))
            .select(F.col("_digest").alias("digest"), F.xxhash64("_content").alias("check"),
                    F.col("best.doc_id").alias("keep_id"), "group_size"))


def copy_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with the row that stays for it.

    Adds ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text
    without white space) to ``doc_id``. Members meet their group by digest and a
    second hash; the group side has one row per text, so Spark can split the
    member side of a huge group over many tasks.
    """
    members = _keys(docs).select("doc_id", F.col("_digest").alias("digest"),
                                 F.xxhash64("_content").alias("check"))
    return (members.join(kept_copies(docs, salts), ["digest", "check"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    Rows repeated with the same ``doc_id`` count as copies too: one stays.
    """
    key = free_name(docs, "key")  # one column for both steps, so that texts are shuffled once for them
    named = lambda digest, doc_id: F.concat_ws(":", digest, F.col(doc_id).cast("string")).alias(key)
    content = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, "")
    kept = kept_copies(docs, salts).select(named("digest", "keep_id"))
    return (docs.select("*", named(F.sha2(content, 256), "doc_id")).join(kept, key, "left_semi")
            .dropDuplicates([key]).select(docs.columns))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Copy groups of all documents."""
    return copy_groups(read(spark, folder, "documents"))
