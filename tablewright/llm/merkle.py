"""A Merkle manifest of a dataset, and inclusion proofs for any of its rows.

Rows are leaves of one tree per group, and the groups' roots are the leaves of a
last tree above them. Nodes have up to eight children. Leaves lie in blocks of a
whole subtree each. Proofs are made per block, as one multiproof: the block's rows
tell which nodes are missing to compute the root, only these are fetched, once for
all rows, what lies between is derived, and each row's own proof is read off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import read, written
from tablewright.operators.windows import consecutive_index

CHILDREN = 8
#: A block is a subtree of so many levels: 4096 leaves.
BLOCK_LEVELS = 4
BLOCK = CHILDREN ** BLOCK_LEVELS

#: A row's way up: for each level, its place among the children of its parent and the other ones, left to right.
PATH = "array<struct<at: int, others: array<string>>>"
PATH_TYPE = pa.list_(pa.struct([("at", pa.int32()), ("others", pa.list_(pa.string()))]))


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _joined(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` (``tree``, ``digest`` and more) with their ``place`` in the tree, from 0, and its ``size``."""
    every = consecutive_index(leaves, ["tree", *order, "digest"], "place")
    trees = every.groupBy("tree").agg(F.min("place").alias("_first"), F.count(F.lit(1)).alias("size"))
    return written(every.join(trees, "tree").withColumn("place", F.col("place") - F.col("_first")).drop("_first"), "leaves")


def _grown(table: pa.Table) -> pa.Table:
    """The nodes above one block of neighbouring nodes, for as many levels as the block spans."""
    table = table.sort_by("place")
    tree, level, place, size = (table.column(c)[0].as_py() for c in ("tree", "level", "place", "size"))
    digests, rows = table.column("digest").to_pylist(), []
    for _ in range(BLOCK_LEVELS):
        if size == 1:
            break
        digests = [_joined(digests[i:i + CHILDREN]) for i in range(0, len(digests), CHILDREN)]
        level, place, size = level + 1, place // CHILDREN, -(-size // CHILDREN)
        rows += [(tree, level, place + i, size, digest) for i, digest in enumerate(digests)]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, table.schema.types)], table.column_names)


def nodes_of(leaves: DataFrame) -> DataFrame:
    """Every node (``tree``, ``level``, ``place``, ``size`` of its level, ``digest``), leaves included."""
    layer = leaves.select("tree", F.lit(0).alias("level"), "place", "size", "digest")
    every, level = layer, 0
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        above = written(layer.groupBy("tree", F.floor(F.col("place") / BLOCK)).applyInArrow(
            _grown, "tree string, level int, place long, size long, digest string"), "nodes")
        every, level, largest = every.unionByName(above), level + BLOCK_LEVELS, -(-largest // BLOCK)
        layer = above.where((F.col("level") == level) & (F.col("size") > 1))
    return every


def missing(places: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Level and place of the fewest nodes that give the root of a tree of ``size`` leaves together with some of these."""
    level = 0
    while size > 1:
        parents = np.unique(places // CHILDREN)
        needed = (parents[:, None] * CHILDREN + np.arange(CHILDREN)).ravel()
        for place in np.setdiff1d(needed[needed < size], places).tolist():
            yield level, place
        places, size, level = parents, -(-size // CHILDREN), level + 1


def _lacking(table: pa.Table) -> pa.Table:
    size = table.column("size")[0].as_py()
    lacks = [{"level": a, "place": b} for a, b in missing(np.unique(table.column("place").to_numpy()), size)]
    return pa.table({"tree": table.column("tree")[:1], "block": table.column("block")[:1],
                     "lacks": pa.array([lacks], pa.list_(pa.struct([("level", pa.int32()), ("place", pa.int64())])))})


def _proved(rows: pa.Table, fetched: pa.Table) -> pa.Table:
    """The rows of one block with their paths, from the nodes that were fetched for it."""
    places, size = rows.column("place").to_pylist(), rows.column("size")[0].as_py()
    above = fetched.column("above")[0].as_py() or []
    layers: list[dict[int, str]] = []
    for node in fetched.column("nodes")[0].as_py():
        layers += [{} for _ in range(node["level"] + 1 - len(layers))]
        layers[node["level"]][node["place"]] = node["digest"]
    known, ways, sizes = dict(zip(places, rows.column("digest").to_pylist())), [], []
    while size > 1:
        level = len(ways)
        layer = known | (layers[level] if level < len(layers) else {})
        ways.append((known, layer))
        sizes.append(size)
        run = lambda parent: [layer[p] for p in range(parent * CHILDREN, min((parent + 1) * CHILDREN, size))]
        known, size = {p: _joined(run(p)) for p in {p // CHILDREN for p in known}}, -(-size // CHILDREN)
    paths = {0: above}
    for (own, layer), size in zip(reversed(ways), reversed(sizes)):  # what neighbours share is made once
        paths = {p: [{"at": p % CHILDREN, "others": [layer[q] for q in range(p - p % CHILDREN, min(p - p % CHILDREN + CHILDREN, size)) if q != p]},
                     *paths[p // CHILDREN]] for p in own}
    kept = rows.drop_columns(["tree", "block", "place", "size"])
    return (kept.append_column("tree_root", pa.array([known[0]] * len(places), pa.string()))
            .append_column("path", pa.array([paths[p] for p in places], PATH_TYPE)))


def prove(wanted: DataFrame, nodes: DataFrame, above: DataFrame | None = None) -> DataFrame:
    """Some leaves of :func:`placed` with their ``tree_root`` and ``path``; place and tree go.

    ``nodes`` are all nodes of the trees. ``above`` may have a ``path`` by ``tree``
    that goes on from its root.
    """
    wanted = wanted.withColumn("block", F.floor(F.col("place") / BLOCK))
    lacks = written(wanted.select("tree", "block", "place", "size").groupBy("tree", "block").applyInArrow(
        _lacking, "tree string, block long, lacks array<struct<level: int, place: long>>"), "missing-nodes")
    needed = lacks.select("tree", "block", F.inline("lacks"))
    lowest = needed.agg(F.min("level")).first()[0]  # whole blocks need no leaves of others
    found = (needed.join(nodes.where(F.col("level") >= F.lit(lowest)), ["tree", "level", "place"])
             .groupBy("tree", "block").agg(F.collect_list(F.struct("level", "place", "digest")).alias("nodes")))
    fetched = lacks.select("tree", "block").join(found, ["tree", "block"], "left")
    fetched = (fetched.withColumn("above", F.lit(None).cast(PATH)) if above is None
               else fetched.join(above.select("tree", F.col("path").alias("above")), "tree", "left"))
    fetched = fetched.withColumn("nodes", F.coalesce("nodes", F.array().cast("array<struct<level: int, place: long, digest: string>>")))
    schema = wanted.drop("tree", "block", "place", "size").withColumns(
        {"tree_root": F.lit(""), "path": F.array().cast(PATH)}).schema
    return wanted.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(_proved, schema)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and its ``path`` give."""
    text = lambda digests: F.array_join(digests, "")
    return F.aggregate(path, leaf, lambda own, step: F.sha2(F.concat(
        text(F.slice(step["others"], F.lit(1), step["at"])), own,
        text(F.slice(step["others"], step["at"] + 1, F.lit(CHILDREN)))), 256))


def siblings(path: Column) -> Column:
    """All digests of a path as one text, from the leaf up."""
    return F.array_join(F.flatten(F.transform(path, lambda step: step["others"])), "")


@dataclass
class Manifest:
    """The trees of a dataset; ``root`` stands for all of it (None if it is empty)."""

    leaves: DataFrame
    nodes: DataFrame
    above: DataFrame
    root: str | None

    def prove(self, wanted: DataFrame | None = None) -> DataFrame:
        """``leaves``, or those ``wanted`` of them, with ``tree_root`` and the ``path`` from leaf to ``root``."""
        return prove(self.leaves if wanted is None else wanted, self.nodes, self.above)


def build_manifest(rows: DataFrame, group: str, order: list[str]) -> Manifest:
    """The manifest of ``rows``, which have a ``digest``: a tree per value of ``group``, leaves sorted by ``order``.

    Null groups and nulls in ``order`` come first; rows with equal ``order`` are
    sorted by digest. ``rows`` must not have columns named ``tree``, ``place``,
    ``size``, ``block``, ``tree_root`` or ``path``.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null sorts before all others
    leaves = placed(rows.withColumn("tree", tree), order)
    nodes = nodes_of(leaves)
    roots = nodes.where("size = 1").select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest")
    tops = placed(roots, ["member"])
    above = written(prove(tops, nodes_of(tops)), "tree-proofs")
    top = above.select("tree_root").first()
    return Manifest(leaves, nodes, above.select(F.col("member").alias("tree"), "path"), top and top[0])


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf, proof and the root that it gives; a third of the texts are altered after signing.

    Altered texts have their A-Z in lower case. Those without any are as before,
    so they still verify.
    """
    docs = read(spark, folder, "documents").select(F.col("doc_id").cast("long"), "source", "lang", "n_chars", "text")
    digest = lambda text: leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select("doc_id", "lang", digest(F.col("text")).alias("digest"), F.when(altered, digest(small)).alias("altered"))
    manifest = build_manifest(leaves, "lang", ["doc_id"])
    root = F.lit(manifest.root).cast("string")
    return manifest.prove().select(
        "doc_id", F.col("digest").alias("leaf"), F.col("tree_root").alias("subroot"), root.alias("root"),
        F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"),
        folded(F.coalesce("altered", "digest"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
