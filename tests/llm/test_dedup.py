"""Exact copies, near copies and repeated strings against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest

from tablewright.llm.exact_dedup import copy_groups, drop_copies
from tablewright.llm.jaccard_join import near_equal
from tablewright.llm import jaccard_join, repeated_text
from tablewright.llm.repeated_text import remove_repeats
from tablewright.operators.graph import components

SCHEMA = "doc_id long, text string"


def made_up_texts(seed=1, bases=6, copies=7):
    """Invented texts: edited copies of a few bases, a shared passage, and odd ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    shared = " ".join(word() for _ in range(30))
    texts = [None, "", " \n\t", "one two", "One  two", "x" * 5000, "ab" * 400, "ab" * 300, "word " * 800]
    for _ in range(bases):
        base = [word() for _ in range(rng.randint(5, 160))]
        for _ in range(copies):
            own = list(base)
            for _ in range(rng.randint(0, 3)):
                own[rng.randrange(len(own))] = word()
            texts.append(" ".join(own) + rng.choice(["", f" {shared} {word()}"]))
    rng.shuffle(texts)
    return list(enumerate(texts, start=3))


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def linked_components(rows, size, percent):
    sets = {i: shingle_set(t, size) for i, t in rows}
    found = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and found[a] != found[b]:
                low, high = sorted((found[a], found[b]))
                found = {i: low if c == high else c for i, c in found.items()}
    return {i: (len(sets[i]), found[i]) for i in sets}


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80), (1, 60)])
def test_near_equal_finds_the_components_of_all_pairs(spark, size, percent):
    rows = made_up_texts(seed=size)
    got = {r[0]: (r[1], r[2]) for r in near_equal(spark.createDataFrame(rows, SCHEMA), size, percent).collect()}
    assert got == linked_components(rows, size, percent)


def test_near_equal_splits_large_regions_without_losing_links(spark, monkeypatch):
    rows = made_up_texts(seed=9, bases=2, copies=25)
    monkeypatch.setattr(jaccard_join, "REGION_TEXTS", 6)
    got = {r[0]: (r[1], r[2]) for r in near_equal(spark.createDataFrame(rows, SCHEMA), 4, 85).collect()}
    assert got == linked_components(rows, 4, 85)


def test_texts_that_share_passages_in_a_chain_are_no_region(spark):
    passage = lambda i: " ".join(f"w{i}x{n}" for n in range(40))
    rows = [(i, f"{passage(i)} {passage(i + 1)}") for i in range(30)] + [(90, passage(0)), (91, passage(0) + " end")]
    sets = jaccard_join.shingle_sets(spark.createDataFrame(rows, SCHEMA), 5, 80).cache()
    near = jaccard_join.cells(sets, sets, 80)
    assert near.select("doc_id").distinct().count() == 32
    found = jaccard_join.regions(sets, near, 80).collect()
    assert sorted(map(tuple, found)) == [(90, 90), (91, 90)]


@pytest.mark.parametrize("percent", [50, 80, 85])
def test_bit_patterns_miss_no_link(percent):
    rng = np.random.default_rng(percent)
    base = rng.integers(0, 2**64, 700, np.uint64)
    sets = [np.unique(base[rng.random(700) < share]) for share in rng.choice([.3, .5, .9, .97, 1], 60)]
    sets = sorted(sets, key=len)
    patterns = [np.frombuffer(jaccard_join.bit_pattern(s), "<u8") for s in sets]
    group = list(range(60))
    for i, j in jaccard_join.possible(np.array([len(s) for s in sets]), patterns, percent):
        group = [group[i] if g == group[j] else g for g in group]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(np.intersect1d(a, b))
            assert group[i] == group[j] or 100 * both < percent * (len(a) + len(b) - both)


def test_words_that_differ_everywhere_do_not_link(spark):
    # The Thue-Morse word and its complement: sums of powers modulo 2^64 can't tell them apart.
    word = "a"
    while len(word) < 1024:
        word += word.translate({97: 98, 98: 97})
    rows = [(1, word), (2, word.translate({97: 98, 98: 97})), (3, word.upper())]
    got = {r[0]: r[2] for r in near_equal(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: 1, 2: 2, 3: 1}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = dict(map(tuple, components(edges).collect()))
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_copy_groups_keep_the_longest_then_the_first(spark):
    rows = [(5, "a b"), (2, "ab"), (3, "a  b"), (4, "a\n\tb"), (7, None), (6, " "), (8, "a\u00a0b"), (9, "é é"), (1, "éé")]
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"])
           for r in copy_groups(spark.createDataFrame(rows, SCHEMA), salts=3).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert {i: got[i][:3] for i in got} == {
        5: (3, 4, False), 2: (3, 4, False), 3: (3, 4, True), 4: (3, 4, False), 7: (6, 2, False), 6: (6, 2, True),
        8: (8, 1, True), 9: (9, 2, True), 1: (9, 2, False)}
    assert got[2][3] == sha("ab") and got[7][3] == sha("") and got[9][3] == sha("éé")


def test_drop_copies_keeps_columns_and_one_of_repeated_rows(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (2, "ab", "y"), (None, "c", "z"), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.distinct().where("doc_id is null or doc_id <> 2").collect()))


@pytest.mark.parametrize("crowd", [1000, 1])
def test_remove_repeats_against_every_window(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    rows, length = made_up_texts(seed=4), 24
    seen, wanted = set(), {}
    for i, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        own = [raw[s:s + length] for s in range(len(raw) - length + 1)]
        for s, window in enumerate(own):
            if window in seen:
                gone[s:s + length] = b"\1" * length
        seen.update(own)
        wanted[i] = (len(raw), sum(map(bool, bytes(gone).split(b"\0"))), bytes(b for b, g in zip(raw, gone) if not g))
    got = {r["doc_id"]: (r["n_bytes"], len(r["spans"]), bytes(r["kept"]))
           for r in remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3), length).collect()}
    assert got == wanted


def test_texts_that_share_only_a_phrase_send_no_bytes(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(9))
    phrase = "as everyone knows by now"
    rows = [(i, " ".join([word(), word(), word(), phrase, word(), word(), word()])) for i in range(20)]
    rows.append((900, f"{rows[0][1][:60]} {word()} {word()}"))
    marks = repeated_text._packed(spark.createDataFrame(rows, SCHEMA), 50, 4).groupBy("bucket").applyInArrow(
        repeated_text._compared, "doc_id long, mark int")
    assert {r.doc_id for r in marks.collect()} == {0, 900}


def test_long_texts_are_searched_in_pieces(monkeypatch):
    rng = random.Random(5)
    data = np.frombuffer("".join(rng.choice("ab") * rng.choice([1, 2, 30]) for _ in range(300)).encode(), np.uint8)
    whole = repeated_text.entries(data, 24)
    monkeypatch.setattr(repeated_text, "PLACES", repeated_text.PLACES[:64])
    pieces = repeated_text.entries(data, 24)
    assert len(pieces[0]) > len(whole[0])
    for first, end, gram, place in (whole, pieces):
        assert first[0] == 0 and end[-1] == len(data) - 23 and (first[1:] == end[:-1]).all()
        assert all(p < 0 or e - 1 <= p <= f + 8 for f, e, p in zip(first, end, place))
    assert (np.repeat(whole[2], whole[1] - whole[0]) == np.repeat(pieces[2], pieces[1] - pieces[0])).all()


@pytest.mark.parametrize("rows", [[(None, "a")], [(1, "a"), (1, "b")]])
def test_repeats_need_ids_that_tell_texts_apart(spark, rows):
    with pytest.raises(ValueError):
        remove_repeats(spark.createDataFrame(rows, SCHEMA))


@pytest.mark.parametrize("operator", [near_equal, copy_groups, drop_copies, remove_repeats])
def test_an_empty_table_gives_an_empty_result(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
