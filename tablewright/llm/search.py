"""The best documents for each of many queries, with what the queries share scored once.

Queries have many terms in common. Sets of terms that several queries hold are
mined first, two at a time, which gives a graph of partial sums: every shared set
is the sum of two smaller ones, and a query is the sum of a few sets. For each
batch of documents, the partial sums are made once, in that order, and all queries
are put together from them.

Texts are read once, for the places and counts of the queries' terms. The
statistics of the whole corpus and the scores both come from that small table.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.common import grouped, read, utf8, written
from tablewright.llm.decontamination import GAP
from tablewright.llm.words import words

#: Queries that are scored in one pass over the texts; more of them take several passes.
QUERIES_PER_PASS = 1000
#: Texts are scored in tables of so many partial sums.
TABLE_CELLS = 4_000_000
SALTS = 64


def share_sums(queries: list[set[int]], terms: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Pairs of sums that several queries need, and what each query is the sum of.

    Numbers below ``terms`` are single terms; pair ``i`` makes the sum ``terms + i``.
    The pair that most queries need comes first.
    """
    left = [set(q) for q in queries]
    holders: dict[int, set[int]] = {}
    for i, query in enumerate(left):
        for term in query:
            holders.setdefault(term, set()).add(i)
    shared = [sorted(t for t in query if len(holders[t]) > 1) for query in left]
    counts = Counter(pair for query in shared for pair in combinations(query, 2))
    heap = [(-n, *pair) for pair, n in counts.items() if n > 1]
    heapq.heapify(heap)
    pairs: list[tuple[int, int]] = []
    while heap:
        n, a, b = heapq.heappop(heap)
        both = holders[a] & holders[b]
        if len(both) < 2:
            continue
        if len(both) < -n:  # some of its queries have merged one of the two since
            heapq.heappush(heap, (-len(both), a, b))
            continue
        new = terms + len(pairs)
        pairs.append((a, b))
        near: Counter[int] = Counter()
        for i in both:
            left[i] -= {a, b}
            near.update(t for t in left[i] if len(holders[t]) > 1)
            left[i].add(new)
        holders[a], holders[b], holders[new] = holders[a] - both, holders[b] - both, both
        for other, count in near.items():
            if count > 1:
                heapq.heappush(heap, (-count, other, new))
    return pairs, [sorted(q) for q in left]


def query_terms(text: str | None) -> np.ndarray:
    """Hashes of the distinct terms of a text."""
    return np.unique(words(np.frombuffer((text or "").encode(), np.uint8), GAP)[0])


def term_counts(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Per text with a word: ``doc_id``, number of words ``n``, and which of the sorted ``terms`` it has how often."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(1 << 22, bool)  # most words are ruled out by 22 bits of their hash
        known[terms >> np.uint64(42)] = True
        for batch in batches:
            for first, texts in grouped(utf8(batch.column("text"))):
                hashes, starts, _ = words(np.frombuffer(b" ".join(texts), np.uint8), GAP)
                ends = np.cumsum([len(t) + 1 for t in texts])
                n = np.diff(np.searchsorted(starts, ends), prepend=0)
                doc = np.repeat(np.arange(len(texts)), n)
                near = known[hashes >> np.uint64(42)]
                hashes, doc = hashes[near], doc[near]
                at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                held = terms[at] == hashes
                cells, times = np.unique(doc[held] * len(terms) + at[held], return_counts=True)
                offsets = pa.array(np.searchsorted(cells, np.arange(len(texts) + 1) * len(terms)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (cells % len(terms), times)]
                ids = batch.column("doc_id").slice(first, len(texts))
                out = pa.RecordBatch.from_arrays([ids, pa.array(n, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])
                yield out.filter(pa.array(n > 0))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        counted, "doc_id long, n long, terms array<int>, times array<int>")


def corpus_statistics(counts: DataFrame, terms: int) -> tuple[int, int, np.ndarray]:
    """Number of texts with a word, their words, and how many of them hold each term."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms + 2, np.int64)
        for batch in batches:
            total[:terms] += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=terms)
            total[terms:] += len(batch), batch.column("n").to_numpy().sum()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

    total = np.zeros(terms + 2, np.int64)
    for term, n in counts.select("n", "terms").mapInArrow(summed, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        total[term] = n
    return int(total[-2]), int(total[-1]), total[:terms]


class Best:
    """The highest-scoring documents of each query so far; of equal scores the smaller id is better."""

    def __init__(self, queries: int, best: int):
        self.best, self.rows = best, np.empty((3, 0), np.int64)  # query, document, score
        self.least = np.ones(queries, np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        query, at = np.nonzero(scores >= self.least[:, None])
        rows = np.concatenate((self.rows, [query, docs[at], scores[query, at]]), axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        last = rows[:, rank == self.best - 1]
        self.least[last[0]] = last[2]
        self.rows = rows[:, rank < self.best]


def _scored(counts: DataFrame, queries: list[np.ndarray], terms: np.ndarray, best: int) -> DataFrame:
    """The best documents of each task for each query: ``query``, ``doc_id`` and ``score``."""
    texts, length, held = corpus_statistics(counts, len(terms))
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    pairs, parts = share_sums([set(np.searchsorted(terms, q).tolist()) for q in queries], len(terms))
    size = len(terms) + len(pairs)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, step = Best(len(parts), best), max(1, TABLE_CELLS // size)
        for whole in batches:
            for batch in (whole.slice(at, step) for at in range(0, len(whole), step)):
                term, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                doc = np.repeat(np.arange(len(batch)), np.diff(batch.column("terms").offsets.to_numpy()))
                share = 10 + 90 * batch.column("n").to_numpy() * texts // length
                sums = np.zeros((size, len(batch)), np.int64)
                sums[term, doc] = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * share[doc]))
                for i, (a, b) in enumerate(pairs, len(terms)):
                    np.add(sums[a], sums[b], out=sums[i])
                scores = np.stack([sums[own].sum(axis=0) for own in parts])
                found.add(scores, batch.column("doc_id").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found.rows], ["query", "doc_id", "score"])

    return counts.where("doc_id is not null").mapInArrow(scored, "query long, doc_id long, score long")


def _blocks(rows: Iterable, size: int) -> Iterator[list]:
    rows = iter(rows)
    while block := list(islice(rows, size)):
        yield block


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 10, per_pass: int = QUERIES_PER_PASS) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``best`` documents for each item's text.

    Scores are whole numbers in the manner of BM25, over the distinct terms of the
    item (runs of letters and digits, A-Z in lower case). Documents that share no
    term have none, so an item may have fewer rows or, without text, no rows. Rows
    without ``doc_id`` count in the statistics only. Items that share an id are
    ranked one by one.
    """
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rows = items.where("text is not null").select(F.col("item_id").cast("long"), "text").toLocalIterator()
    for block in _blocks(rows, per_pass):
        queries = [(row["item_id"], own) for row in block if len(own := query_terms(row["text"]))]
        if not queries:
            continue
        terms = np.unique(np.concatenate([own for _, own in queries]))
        scored = _scored(written(term_counts(docs, terms), "term-counts"), [own for _, own in queries], terms, best)
        order = [F.col("score").desc(), "doc_id"]
        top = lambda rows, *keys: rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= best)
        # Every task has its own best: two steps, so that no query's rows all meet at once.
        tops = top(top(scored.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))), "query", "salt"), "query")
        ids = F.array(*(F.lit(i) for i, _ in queries))
        found = found.union(tops.select(F.get(ids, F.col("query").cast("int")), "rank", "doc_id", "score"))
    return found


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
