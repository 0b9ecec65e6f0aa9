"""Token counts, packing and sharding: round trips and exact totals."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm.packing import best_fit, pack_documents
from tablewright.llm.sharding import shard_by_bytes
from tablewright.llm import tokens
from tablewright.llm.tokens import RARE, WORD, TokenCounter, token_counts, tokenizer_file

JSON = tokenizer_file("byte_bpe_50k.json")
RANKS = tokenizer_file("byte_bpe_50k.tiktoken")
TEXTS = [None, "", "a", "Hello  world\n\n  again ", " lead", "x\u00a0 y\u2003z", "end<|endoftext|> of<|endoftext|>text",
         "tab\x1cbreak \x1f x", "don't stop 123 456!!", "é ü 漢字 🙂", "   ", "word " * 30000, "a  b\n\n" * 20000, "z" * 3000, "a\r\n\r\nb"]


def reference_ids(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(JSON).encode(text or "", add_special_tokens=False).ids


def documents(spark, texts=TEXTS):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_counts_match_the_tokenizer(spark):
    got = {r[0]: tuple(r)[1:] for r in token_counts(documents(spark), JSON, limit=3).collect()}
    for i, text in enumerate(TEXTS):
        n = len(reference_ids(text))
        assert got[i] == (len((text or "").encode()), n, n > 3), text


def test_words_are_encoded_once_however_often_they_come_up():
    counter, text = TokenCounter(JSON), "one word, " * 5000
    assert counter.count([text, text]) == [len(reference_ids(text))] * 2
    assert counter.known == {"one": 1, " one": 1, " word": 1, ",": 1, " ": 1}


def test_words_are_those_of_the_tokenizer():
    splitter = TokenCounter(JSON).encoder.pre_tokenizer
    for c in map(chr, [*range(0xd800), *range(0xe000, 0x20000)]):
        if not RARE.search(c):
            text = f"a{c}b {c}1{c} !{c}_  {c}{c} '{c}\n"
            assert WORD.findall(text) == [text[a:b] for _, (a, b) in splitter.pre_tokenize_str(text)], ascii(c)


def test_counts_do_not_depend_on_the_words_remembered(monkeypatch):
    monkeypatch.setattr(tokens, "HELD_CHARS", 0)
    counter = TokenCounter(JSON)
    for text in [*TEXTS[1:], *TEXTS[1:]]:
        assert counter.count([text, "a b"]) == [len(reference_ids(text)), 2], text[:50]


def test_vocabulary_that_splits_in_another_way(spark, scratch):
    from tokenizers import Tokenizer, pre_tokenizers

    other = Tokenizer.from_file(JSON)
    other.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    other.save(f"{scratch}/other.json")
    texts = ["word", "\nword", "don't", "a  b", None]
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts(documents(spark, texts), f"{scratch}/other.json").collect()}
    assert got == {i: len(other.encode(text or "", add_special_tokens=False).ids) for i, text in enumerate(texts)}


def test_repeated_and_null_ids_keep_their_rows(spark):
    rows = [(1, "a b"), (1, "a b"), (1, None), (None, "é ²"), (None, None)]
    got = token_counts(spark.createDataFrame(rows, "doc_id long, text string"), JSON).collect()
    assert sorted(map(str, got)) == sorted(
        str(type(got[0])(doc_id=i, n_bytes=len((t or "").encode()), n_tokens=len(reference_ids(t)), over_limit=False))
        for i, t in rows)


def test_packed_pieces_restore_every_document(spark):
    capacity = 64
    rows = pack_documents(documents(spark), RANKS, capacity, with_ids=True).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert r["ids_crc32"] == zlib.crc32(r["ids"]) and len(r["ids"]) == 4 * r["length"]
    for i, text in enumerate(TEXTS):
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        assert np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist() == [*reference_ids(text), 0]
        assert all(r["length"] == capacity for r in pieces[1:])
        assert [r["start"] for r in pieces] == np.cumsum([0, *(r["length"] for r in pieces)])[:-1].tolist()
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity


def test_best_fit_places_every_piece_once():
    rng = random.Random(2)
    for _ in range(50):
        capacity = rng.randint(1, 40)
        counts = {n: rng.randint(1, 30) for n in range(1, capacity + 1) if rng.random() < 0.5}
        used, total = {}, sum(n * c for n, c in counts.items())
        runs = best_fit(counts, capacity)
        for length, count in counts.items():
            own = sorted(r[1:] for r in runs if r[0] == length)
            for rank in range(count):
                first, sequence, each, at = max(r for r in own if r[0] <= rank)
                nth = rank - first
                used.setdefault(sequence + nth // each, []).append((at + nth % each * length, length))
        for places in used.values():
            ends = np.cumsum([0, *(length for _, length in sorted(places))])
            assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= capacity
        assert len(used) <= max(1, 2 * total / capacity + 1) or not counts


@pytest.mark.parametrize("cell_rows,cell_bytes", [(1_000_000, 1 << 28), (7, 1 << 28), (1_000_000, 90)])
def test_shards_have_near_equal_bytes_and_gapless_slots(spark, cell_rows, cell_bytes):
    rng = random.Random(3)
    # A third of the rows share one key; some have none.
    rows = [(rng.choice([5, 5, None, *range(6, 400)]) if i % 3 else 5, rng.randint(1, 50)) for i in range(900)]
    got = shard_by_bytes(spark.createDataFrame(rows, "k long, n long"), "k", F.col("n"), 7, cell_rows, cell_bytes).collect()
    assert sorted((str(r["k"]), r["n"]) for r in got) == sorted((str(k), n) for k, n in rows)
    sizes = [sum(r["n"] for r in got if r["_shard"] == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 100
    for s in range(7):
        own = sorted(r["_slot"] for r in got if r["_shard"] == s)
        assert own == list(range(len(own)))


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert token_counts(docs, JSON).count() == 0
    assert pack_documents(docs, RANKS).count() == 0
    assert shard_by_bytes(docs, "doc_id", F.lit(1)).count() == 0
