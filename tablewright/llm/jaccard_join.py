"""An exact join of near-equal texts by the Jaccard similarity of their shingles.

Jaccard distance is a metric, which is what divides the work:

1. Texts with equal shingle sets form one class, and one of them stands for it.
2. Pivots are single shingles, rare ones first. A set is nearest to the first
   pivot it holds. Two sets within the allowed distance share so many shingles
   that both hold a common pivot among their first few; so each set is copied to
   the cells of that many pivots, and no link is lost between cells.
3. A cell divides by set size: by the triangle inequality with the empty set as
   the third point, linked sets differ little in size, so each size window takes
   the sets just below it as guests. What is still too large is joined in blocks.
4. Each cell is joined by itself, on short bit patterns instead of texts. These
   differ in no more bits than the sets differ in shingles, so sets that share a
   passage only are told apart, and no link is missed.
5. What may be linked forms regions, and each region is joined exactly on its
   texts. That returns a spanning forest of the links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.common import read, utf8, written
from tablewright.llm.words import U, mix, runs, words
from tablewright.operators.graph import components

#: A task joins at most about this many texts, and this many shingles.
REGION_TEXTS, REGION_SHINGLES = 4000, 4_000_000
#: Small cells are joined together, about this many of their sets in a task.
CELL_SETS = 20_000


def shingles(text: memoryview, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; a shorter text is a single run."""
    return np.unique(runs(words(np.frombuffer(text, np.uint8))[0], size))


def least_shared(n: int, percent: int) -> int:
    """How many shingles a set of ``n`` must share with any set that it links to."""
    return -(-percent * n // 100)


def pivot_limit(percent: int) -> int:
    """Pivots are the shingles with a hash below this: a third more than a link can turn on, so rare ones can be chosen."""
    return min(2**64 - 1, 2**64 * (100 - percent) * 4 // 300)


def bit_pattern(own: np.ndarray) -> bytes:
    """One bit per remainder of the shingles' hashes: whether an odd number of them has it."""
    size = 1 << max(8, (len(own) - 1).bit_length())
    odd = np.bincount((own & U(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def shingle_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per text: ``doc_id``, ``n_shingles``, a 128-bit fingerprint of the set, its ``pattern`` and its possible ``pivots``."""
    limit = U(pivot_limit(percent))

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, patterns, pivots = [], [], [], []
            for text in utf8(batch.column("text")):
                own = shingles(text, size)
                sizes.append(len(own))
                prints.append((mix(own ^ U(1)).sum(dtype=U), mix(own ^ U(2)).sum(dtype=U)))
                patterns.append(bit_pattern(own))
                # The smallest hashes: all below the limit, and never fewer than a link can turn on.
                least = len(own) - least_shared(len(own), percent) + 1
                pivots.append(own[:max(least, np.searchsorted(own, limit))])
            ends = np.cumsum([0, *map(len, pivots)]).astype(np.int32)
            values = np.concatenate([*pivots, np.empty(0, U)]).view(np.int64)
            a, b = np.array(prints, U).reshape(-1, 2).view(np.int64).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(a), pa.array(b), pa.array(patterns, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                ["doc_id", "n_shingles", "print_a", "print_b", "pattern", "pivots"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        made, "doc_id long, n_shingles long, print_a long, print_b long, pattern binary, pivots array<long>")


def joined(sets: list[np.ndarray], block: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among ``sets``; links within one of two blocks are left to others."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, token, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    ends = np.cumsum(held)
    holders = owner[np.argsort(token, kind="stable")]  # by shingle, then by set
    first = np.cumsum([0, *(len(s) for s in sets)])
    root = list(range(len(sets)))
    two_blocks = block.min() != block.max()

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    links = []
    for i, own in enumerate(sets):
        mine = token[first[i]:first[i + 1]]
        mine = mine[held[mine] > 1]
        if not len(mine):
            continue
        counts = held[mine]
        at = np.repeat(ends[mine] - np.cumsum(counts), counts) + np.arange(counts.sum())
        shared = np.bincount(holders[at], minlength=i + 1)[:i]
        near = np.flatnonzero(shared * 100 >= percent * len(own))
        for j in near.tolist():
            both = int(shared[j])
            if 100 * both >= percent * (len(own) + len(sets[j]) - both) and not (two_blocks and block[i] == block[j]):
                if top(i) != top(j):
                    root[top(i)] = top(j)
                    links.append((i, j))
    return links


def cells(sets: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``pivot`` of every class that shares one of its first pivots with another."""
    pivots = sets.select("doc_id", F.explode("pivots").alias("pivot"))
    common = pivots.groupBy("pivot").count().where("count > 1").select("pivot")
    held = pivots.join(common, "pivot").join(classes.select("doc_id"), "doc_id", "left_semi")
    held = written(held.hint("rebalance"), "pivots")  # few rows are left: a few files hold them
    spread = held.groupBy("pivot").count().where("count > 1")
    # Pivots that no other class holds come first in the order and can't meet anyone: they only use up places.
    limit = F.lit(pivot_limit(percent) - 2**63).cast("long")
    unsigned = F.col("pivot").bitwiseXOR(F.lit(-2**63).cast("long"))
    order = Window.partitionBy("doc_id").orderBy(unsigned >= limit, "count", "pivot")
    places = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / F.lit(100)) + 1
    near = (held.join(spread, "pivot")
            .withColumns({"rank": F.row_number().over(order),
                          "met": F.count(F.lit(1)).over(Window.partitionBy("doc_id"))})
            .join(sets.select("doc_id", "n_shingles", F.size("pivots").alias("own")), "doc_id")
            .where(F.col("rank") + F.col("own") - F.col("met") <= places).select("doc_id", "n_shingles", "pivot"))
    return written(near, "cells")


def size_window(percent: int) -> Column:
    """Linked sets lie in the same size window or in neighbouring ones."""
    return F.floor(F.log("n_shingles") / np.log(100 / percent) + 1e-9)


def blocks(texts: Column, shingles: Column) -> Column:
    """How many blocks keep a group within what a task joins."""
    return F.ceil(F.greatest(texts / REGION_TEXTS, shingles / REGION_SHINGLES))


def in_blocks(members: DataFrame) -> DataFrame:
    """``members`` once for each pair of ``blocks`` (``i``, ``j``) that their own ``block`` is in."""
    return (members.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}))


def possible(sizes: np.ndarray, patterns: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the pairs whose patterns allow a link; ``sizes`` ascend."""
    width = np.array([len(p) for p in patterns])
    first = np.searchsorted(100 * sizes, percent * sizes)  # the smallest set that each one can link to
    group, links, level = np.arange(len(sizes)), [], 0
    for i in np.flatnonzero(first < np.arange(len(sizes))).tolist():
        low = int(first[i])
        if width[low] != level:  # wider patterns fold to the width of the smallest set
            level, start = int(width[low]), int(np.searchsorted(width, width[low]))
            end = int(np.searchsorted(width, 2 * level, "right"))
            table = np.array([np.bitwise_xor.reduce(p.reshape(-1, level)) for p in patterns[start:end]])
        apart = np.bitwise_count(table[low - start:i - start] ^ table[i - start]).sum(axis=1, dtype=np.int64)
        near = low + np.flatnonzero(apart * (100 + percent) <= (sizes[low:i] + sizes[i]) * (100 - percent))
        if len(near):
            groups, at = np.unique(group[near], return_index=True)
            links += [(i, j) for j in near[at].tolist()]
            group[:i][np.isin(group[:i], groups)] = i
    return links


def regions(sets: DataFrame, near: DataFrame, percent: int) -> DataFrame:
    """``doc_id`` and ``region`` of every class that may link to another one of its cells (``near``)."""
    cell = ["pivot", "window"]
    window = size_window(percent)
    near = near.withColumn("window", F.explode(F.array(window, window + 1)))
    # Texts with much in common meet in many cells: one cell of those with the same members is enough.
    held = near.groupBy(*cell).agg(
        F.count(F.lit(1)).alias("texts"), F.sum("n_shingles").alias("shingles"),
        F.bit_xor(F.xxhash64("doc_id")).alias("a"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("b"))
    held = (held.where("texts > 1").groupBy("texts", "shingles", "a", "b").agg(F.min(F.struct(*cell)).alias("cell"))
            .select("cell.*", blocks(F.col("texts"), F.col("shingles")).alias("blocks")))
    parts = written(in_blocks(near.join(held, cell)).select("doc_id", F.xxhash64(*cell, "i", "j").alias("cell")), "cell-parts")
    tasks = parts.count() // CELL_SETS + 1

    def linked(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("n_shingles", "ascending")])
        ids, sizes, cell = (table.column(c).to_numpy() for c in ("doc_id", "n_shingles", "cell"))
        patterns = [np.frombuffer(p, "<u8") for p in utf8(table.column("pattern"))]
        edges = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1], [True]))).tolist()
        found = [(a + i, a + j) for a, b in zip(edges, edges[1:]) for i, j in possible(sizes[a:b], patterns[a:b], percent)]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    links = (parts.join(sets.select("doc_id", "n_shingles", "pattern"), "doc_id")
             .groupBy(F.pmod("cell", F.lit(tasks)).alias("task")).applyInArrow(linked, "a long, b long"))
    return components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("region"))


def region_links(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect what is linked within each region of ``members``."""
    total = members.groupBy("region").agg(F.count(F.lit(1)).alias("texts"), F.sum("n_shingles").alias("shingles"))
    window = size_window(percent)
    parts = (members.join(total, "region").withColumn("large", blocks(F.col("texts"), F.col("shingles")) > 1)
             # Small regions need no windows.
             .withColumn("window", F.explode(F.when(F.col("large"), F.array(window, window + 1)).otherwise(F.array(F.lit(0).cast("long"))))))
    held = parts.groupBy("region", "window").agg(blocks(F.count(F.lit(1)), F.sum("n_shingles")).alias("blocks"))
    parts = in_blocks(parts.join(held, ["region", "window"])).select("doc_id", "region", "window", "block", "i", "j")

    def linked(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        found = joined([shingles(t, size) for t in utf8(table.column("text"))], table.column("block").to_numpy(), percent)
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    # Regions grow with the collection, so texts meet them in a shuffle whatever the size.
    return (docs.select(F.col("doc_id").cast("long"), "text").join(parts.hint("merge"), "doc_id")
            .groupBy("region", "window", "i", "j").applyInArrow(linked, "a long, b long"))


def near_equal(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Texts link when their sets of ``size``-word shingles have a Jaccard similarity
    of at least ``percent``; a component's id is its smallest ``doc_id``. A null
    text or one without words links to nothing. Rows without ``doc_id`` have no
    component.
    """
    if not 50 <= percent < 100:
        raise ValueError("percent must be from 50 to 99")
    sets = written(shingle_sets(docs, size, percent), "shingle-sets")
    same = ["print_a", "print_b", "n_shingles"]
    classes = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("doc_id"))
    members = written(regions(sets, cells(sets, classes, percent), percent).join(sets.select("doc_id", "n_shingles"), "doc_id"), "regions")
    linked = components(region_links(docs, members, size, percent))
    found = classes.join(linked, F.col("doc_id") == F.col("node"), "left").select(
        *same, F.coalesce("component", "doc_id").alias("component_id"))
    return sets.join(found, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose four-word shingles agree to 85 percent or more, with their component."""
    return near_equal(read(spark, folder, "documents"), size=4, percent=85)
