"""Ranked search against scores computed one document and term at a time."""

import math
import random
import re

import pytest

from tablewright.llm import search
from tablewright.llm.search import benchmark_matches, rank_documents, share_sums

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, items, best=10):
    own = {i: terms(t) for i, t in docs if terms(t)}
    count, length = len(own), sum(map(len, own.values()))
    out = []
    for item, text in items:
        scores = []
        for doc, words in own.items():
            m, score = 100 - 90 + 90 * len(words) * count // length, 0
            for term in set(terms(text)) & set(words):
                df, tf = sum(term in w for w in own.values()), words.count(term)
                score += math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1))) * (1000000000 * tf // (1000 * tf + 8 * m))
            scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0])[:best], 1)]
    return sorted(out)


def made_up_tables(seed, docs=150, items=25):
    """Invented texts over a few words, so that scores tie and items share terms; some odd ones."""
    rng = random.Random(seed)
    words = ["the", "The", "é", "ÉA", "x1", "a_b", "c\x7fd", "zz漢"] + ["".join(rng.choice("abcd") for _ in range(3)) for _ in range(40)]
    text = lambda most: " ".join(rng.choice(words[:rng.randint(1, len(words))]) for _ in range(rng.randint(1, most)))
    rows = [None, "", " .,", "the", "the"] + [text(40) for _ in range(docs)]
    rng.shuffle(rows)
    queries = [None, "", "nowhere", "the the THE", "the"] + [text(20) for _ in range(items)]
    return list(enumerate(rows, 5)), list(enumerate(queries))


@pytest.mark.parametrize("seed,per_pass,cells", [(1, 1000, 4_000_000), (2, 11, 300)])
def test_ranking_matches_plain_scores(spark, scratch, monkeypatch, seed, per_pass, cells):
    monkeypatch.setattr(search, "TABLE_CELLS", cells)
    docs, items = made_up_tables(seed)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string")
    got = rank_documents(frame, queries, per_pass=per_pass)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, items)


def test_shared_sums_add_up_to_the_queries():
    rng = random.Random(3)
    for _ in range(50):
        queries = [set(rng.sample(range(30), rng.randint(0, 20))) for _ in range(rng.randint(1, 12))]
        pairs, parts = share_sums(queries, 30)
        held = [{i} for i in range(30)]
        for a, b in pairs:
            assert not held[a] & held[b]
            held.append(held[a] | held[b])
        for query, own in zip(queries, parts):
            assert sum(len(held[i]) for i in own) == len(query) and set().union(*(held[i] for i in own)) == query
        users = [[n for n, own in enumerate(parts) if i in own] for i in range(30 + len(pairs))]
        for i, pair in reversed(list(enumerate(pairs, 30))):
            for part in pair:
                users[part] = [*users[part], *users[i]]
            assert len(users[i]) > 1  # nothing is made for a single query


def test_odd_rows_and_empty_tables(spark, scratch):
    docs = [(None, "the cat"), (1, "the cat"), (1, "the cat"), (2, None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(4, "cat"), (4, "the"), (None, "cat")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = benchmark_matches(spark, scratch).collect()
    assert sorted((str(r["item_id"]), r["rank"], r["doc_id"]) for r in got) == [
        ("4", 1, 1), ("4", 1, 1), ("4", 2, 1), ("4", 2, 1), ("None", 1, 1), ("None", 2, 1)]
    frame = spark.read.parquet(f"{scratch}/documents.parquet")
    items = spark.read.parquet(f"{scratch}/benchmark.parquet")
    assert rank_documents(frame, items.limit(0)).count() == 0 and rank_documents(frame.limit(0), items).count() == 0
