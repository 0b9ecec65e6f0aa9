"""From raw documents to packed token sequences, in five stages.

Each stage takes the documents that the one before it kept and returns those it
keeps, with all their columns; the last returns their places in the sequences.
Every stage's result is written before the next one reads it, so a failure costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import free_name, read, written
from tablewright.llm.decontamination import find_leaks
from tablewright.llm.exact_dedup import drop_copies
from tablewright.llm.jaccard_join import near_equal
from tablewright.llm.language_id import ADDED, UNKNOWN, identify, train
from tablewright.llm.packing import pack_documents
from tablewright.llm.tokens import tokenizer_file


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is clearly in one of the languages that the labelled ones have."""
    lang, score, ambiguous = names = tuple(free_name(docs, n) for n in ADDED)
    found = identify(docs, train(docs), names)
    return found.where((F.col(lang) != UNKNOWN) & ~F.col(ambiguous)).drop(*names)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that differs in white space only."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group that shares 80 percent of its five-word shingles.

    Rows are told apart by id and text together, so documents that share a
    ``doc_id`` are judged one by one.
    """
    key = free_name(docs, "key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    groups = near_equal(keyed.select(F.col(key).alias("doc_id"), "text")).where("doc_id <> component_id")
    groups = written(groups.select(F.explode(F.array("doc_id", "component_id")).alias(key), "component_id").distinct(),
                     "near-copies")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", key)
    first = (keyed.select("doc_id", key).join(groups, key).groupBy("component_id")
             .agg(F.min_by(key, order).alias(key)).select(key))
    return keyed.join(groups.join(first, key, "left_anti"), key, "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    leaks = free_name(docs, "leaks")
    return find_leaks(docs, read(spark, folder, "benchmark"), leaks).where(F.size(leaks) == 0).drop(leaks)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
