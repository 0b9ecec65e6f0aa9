"""Best-fit packing of documents into token sequences, planned over a length histogram.

Packing needs only how many pieces have each length, so the plan is made from at
most ``capacity`` counts, whatever the number of documents. The plan says which
ranks within a length go to which sequences; the pieces then take their places
by joining on length and rank.
"""

from __future__ import annotations

import base64
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.common import read, record_batches, written
from tablewright.llm.tokens import split_long, tokenizer_file

CAPACITY = 2048
END = (0).to_bytes(4, "little")
#: How the vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Ranks are counted in cells of about this many pieces of one length.
CELL_ROWS = 100_000


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(length, first rank, first sequence, pieces per sequence, offset)``.

    Longest pieces go first, each into the sequence with the least room that
    still holds it. Sequences in the same state are handled together.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> groups of (first sequence, sequences)
    open_: list[int] = []
    runs, used = [], 0

    def put(free: int, first: int, n: int) -> None:
        if free and n:
            if free not in room:
                room[free] = []
                insort(open_, free)
            room[free].append((first, n))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(open_, length)
            if at < len(open_):
                free = open_[at]
                first, n = room[free].pop()
                if not room[free]:
                    del room[free], open_[at]
            else:
                free, first, n = capacity, used, ceil(left / (capacity // length))
                used += n
            each = free // length
            whole = min(n, left // each)
            if whole:
                runs.append((length, rank, first, each, capacity - free))
                put(free - each * length, first, whole)
                rank, left = rank + whole * each, left - whole * each
            if whole < n:
                if 0 < left < each:
                    runs.append((length, rank, first + whole, each, capacity - free))
                    put(free - left * length, first + whole, 1)
                    whole, left = whole + 1, 0
                put(free, first + whole, n - whole)
    return runs


def encoder(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary in a file of ranks; its end-of-text mark takes the next free id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """The ids of every text, closed by id 0, as pieces of at most ``capacity`` tokens.

    ``tokenizer`` is a file of ranks (see :func:`encoder`). Only longer documents are cut; their first piece takes the remainder. ``ids``
    holds the piece's ids if asked for (little-endian, 32 bits each), else null.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        vocabulary = encoder(tokenizer)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = b"".join([*(vocabulary.encode_to_numpy(x, allowed_special="all").astype("<u4").tobytes()
                                  for x in split_long(text.as_py() or "")), END])
                start, end = 0, (len(ids) // 4 - 1) % capacity + 1
                for piece in range(ceil(len(ids) / 4 / capacity)):
                    own = ids[4 * start:4 * end]
                    yield {"doc_id": doc_id, "piece": piece, "start": start, "length": end - start,
                           "ids_crc32": zlib.crc32(own), "ids": own if with_ids else None}
                    start, end = end, end + capacity

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: record_batches(pieces(batches), schema),
        "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


def pack(pieces: DataFrame, capacity: int = CAPACITY, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``pieces`` (with ``length`` from 1 to ``capacity``) plus ``sequence_id`` and ``offset``.

    Offsets within a sequence are gapless from 0. ``pieces`` is read several
    times, so pass a written table. Equal rows are interchangeable.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    parts = [ceil(counts.get(n, 0) / cell_rows) or 1 for n in range(capacity + 1)]
    of_length = F.element_at(F.lit(parts), (F.col("length") + 1).cast("int"))
    cells = pieces.withColumn("_cell", F.pmod(F.xxhash64("doc_id", "piece"), of_length))

    sizes = cells.groupBy("length", "_cell").count()
    before = Window.partitionBy("length").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_cell").orderBy("doc_id", "piece")
    ranked = (cells.withColumn("_rank", F.row_number().over(within))
              .join(sizes, ["length", "_cell"])
              .withColumn("_rank", F.col("_rank") - 1 + F.col("_before")))

    runs: dict[int, list] = {}
    for length, *run in best_fit(counts, capacity):
        runs.setdefault(length, []).append(tuple(run))
    # One row per length, a few runs each: bounded by the capacity.
    plan = spark.createDataFrame(list(runs.items()),
                                 "length long, _runs array<struct<rank: long, seq: long, each: long, at: long>>")
    run = F.element_at(F.filter("_runs", lambda r: r["rank"] <= F.col("_rank")), -1)
    nth = F.col("_rank") - F.col("_run.rank")
    return (ranked.join(F.broadcast(plan), "length").withColumn("_run", run)
            .withColumn("sequence_id", F.col("_run.seq") + F.floor(nth / F.col("_run.each")))
            .withColumn("offset", F.col("_run.at") + nth % F.col("_run.each") * F.col("length"))
            .drop("_cell", "_before", "_rank", "_runs", "_run"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in a sequence; a null text counts as empty."""
    pieces = written(token_pieces(docs, tokenizer, capacity, with_ids), "token-pieces")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return pack(pieces, capacity).select(*columns, *["ids"] * with_ids)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
