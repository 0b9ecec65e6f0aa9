"""Manifests and proofs against trees built one node at a time."""

import zlib
from hashlib import sha256

import numpy as np
import pytest

from tablewright.llm import merkle
from tablewright.llm.merkle import build_manifest, document_proofs, folded, missing
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root and, per leaf, its siblings from the bottom up."""
    layer, own, proofs = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(layer) > 1:
        for i, at in enumerate(own):
            start = at // 8 * 8
            proofs[i] += [d for j, d in enumerate(layer[start:start + 8], start) if j != at]
            own[i] = at // 8
        layer = [H(*layer[i:i + 8]) for i in range(0, len(layer), 8)]
    return layer[0], proofs


def plain_proofs(rows):
    def leaf(i, text, lang, source, n):
        return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n, text)))

    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: plain_tree([leaf(*r) for r in groups[x]]) for x in langs}
    root, tops = plain_tree([trees[x][0] for x in langs])
    out = {}
    for lang, top in zip(langs, tops):
        for row, proof in zip(groups[lang], trees[lang][1]):
            small = "".join(c.lower() if "A" <= c <= "Z" else c for c in row[1] or "")
            changed = zlib.crc32(str(row[0]).encode()) % 3 == 0 and small != (row[1] or "")
            out[row[0]] = (leaf(*row), trees[lang][0], root, H(*proof, *top), not changed)
    return out


@pytest.mark.parametrize("levels", [4, 1])
def test_proofs_of_a_table(spark, scratch, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 8 ** levels)
    langs = ["en"] * 150 + [None] * 9 + ["é", "zz", "", "a", "b", "c", "d", "e", "f"] + ["pt"] * 65
    rows = [(i * 7 % 1009, [None, "", "Abc é", "low"][i % 4], lang, [None, "web"][i % 2], i if i % 5 else None)
            for i, lang in enumerate(langs)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{scratch}/documents.parquet")
    got = document_proofs(spark, scratch).collect()
    wanted = plain_proofs(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) == wanted[r["doc_id"]]
        assert r["verified"] == (r["folded_root"] == r["root"])


def test_few_rows_are_proved_with_few_nodes(spark):
    rows = [(i, "a", H(str(i))) for i in range(700)] + [(5, "b", H("x"))]
    manifest = build_manifest(spark.createDataFrame(rows, "i long, g string, digest string"), "g", ["i"])
    wanted = manifest.leaves.where("i in (0, 3, 699)")
    got = manifest.prove(wanted).withColumn("found", folded(F.col("digest"), F.col("path"))).collect()
    assert len(got) == 3 and all(r["found"] == manifest.root for r in got)


def test_missing_nodes_are_the_fewest():
    assert list(missing(np.arange(9), 9)) == []
    assert list(missing(np.array([8]), 9)) == [(1, 0)]
    assert list(missing(np.array([0, 1, 9]), 17)) == [(0, p) for p in [2, 3, 4, 5, 6, 7, 8, *range(10, 16)]] + [(1, 2)]
    assert list(missing(np.array([0]), 1)) == []


def test_repeated_and_missing_ids_and_no_rows(spark):
    rows = [(1, None, H("a")), (1, None, H("a")), (None, None, H("b")), (None, "x", H("c"))]
    docs = spark.createDataFrame(rows, "i long, g string, digest string")
    manifest = build_manifest(docs, "g", ["i"])
    tree = H(H("b"), H("a"), H("a"))
    assert manifest.root == H(tree, H("c")) and manifest.prove().count() == 4
    assert build_manifest(docs.limit(0), "g", ["i"]).prove().count() == 0
