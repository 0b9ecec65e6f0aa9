"""Encoding and decoding against the tokenizers library."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm import bpe
from tablewright.llm.bpe import Merges, codec, decode_ids, document_encodings, encode_texts
from tablewright.llm.tokens import tokenizer_file

FILES = [tokenizer_file("word_bpe_49k.json"), tokenizer_file("byte_bpe_50k.json")]
TEXTS = [None, "", " ", "Hello, WORLD's 123 words", "<|endoftext|>", "a<|startoftext|>b<|endoftext|> c", "ΑΣ ΟΔΟΣ σΣ", "é é İI",
         "\0 \x1c\x85\xa0x　y", "漢字 かな 한국 🙂👍🏽", "՘Ɤ\U0001d6a6", "z" * 3000, "ab" * 900, "don't we'll\n\n'tis", "word " * 40000]


def made_up_texts(seed, count=400):
    rng = random.Random(seed)
    return ["".join(rng.choice("aabcdeehilnorstxzé'ΣİA .,4<|>漢́ ") for _ in range(rng.randint(1, 60))) for _ in range(count)]


@pytest.mark.parametrize("path", FILES)
def test_ids_and_decoded_texts_are_those_of_the_library(spark, path):
    library, texts = Tokenizer.from_file(path), TEXTS + made_up_texts(1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("old"))
    rows = decode_ids(encode_texts(docs, path, decoded="same"), path).collect()
    assert all(row["same"] == row["text"] for row in rows)
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids, texts[row["doc_id"]]
        assert row["text"] == library.decode(ids, skip_special_tokens=False)


def test_forgetting_words_changes_nothing(monkeypatch):
    texts, own = made_up_texts(2), codec(FILES[0])
    wanted = own.encode(texts)
    monkeypatch.setattr(bpe, "HELD_CHARS", 50)
    assert [own.encode([t])[0] for t in texts] == wanted


def test_common_characters_are_read_as_the_library_does():
    own = codec(FILES[0])
    common = [chr(c) for c in range(0x1F650) if not 0xD800 <= c < 0xE000 and not bpe.RARE.search(chr(c))]
    for c in common:
        fast = ["".join(map(bpe.BYTE_CHARS.__getitem__, w.encode())) for w in own.words(f"a{c}1") if w[0] != " "]
        assert not fast or fast == [w for w, _ in own.splitter.pre_tokenize_str(own.normalizer.normalize_str(f"a{c}1"))], hex(ord(c))


def plain_encoding(word, merges):
    """Merge the pair of lowest rank, the leftmost one first, until none is left."""
    rank, parts = {pair: i for i, pair in enumerate(merges)}, list(word)
    while found := [(rank[pair], i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in rank]:
        i = min(found)[1]
        parts[i:i + 2] = ["".join(parts[i:i + 2])]
    return parts


def test_words_match_merging_step_by_step():
    rng = random.Random(5)
    for _ in range(60):  # vocabularies grown at random, some of whose tokens can never come up
        parts, merges = list("ab"), []
        for _ in range(rng.randint(1, 12)):
            pair = rng.choice(parts), rng.choice(parts)
            if "".join(pair) not in parts:
                merges.append(pair)
                parts.append("".join(pair))
        words = {"".join(rng.choice("ab") for _ in range(rng.randint(1, 14))) for _ in range(60)}
        got = dict(Merges({p: i for i, p in enumerate(parts)}, merges).encoded(words))
        assert {w: [parts[t] for t in ids] for w, ids in got.items()} == {w: plain_encoding(w, merges) for w in words}


def test_other_kinds_of_vocabulary_are_refused(tmp_path):
    text = re.sub(r'"byte_fallback":\s*false', '"byte_fallback": true', open(FILES[1], encoding="utf-8").read())
    (tmp_path / "other.json").write_text(text, encoding="utf-8")
    with pytest.raises(ValueError):
        codec(str(tmp_path / "other.json"))


def test_document_encodings_of_a_table(spark, scratch):
    docs = spark.createDataFrame([(4, None), (7, "The <|endoftext|>")], "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    sha = lambda raw: hashlib.sha256(raw).hexdigest()
    the = Tokenizer.from_file(FILES[0]).token_to_id("the</w>")
    got = document_encodings(spark, scratch)
    assert got.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sorted(map(tuple, got.collect())) == [
        (4, 0, sha(b""), sha(b"")), (7, 2, sha(np.array([the, 49407], "<u4").tobytes()), sha(b"the</w> <|endoftext|>"))]


def test_an_empty_table_has_no_encodings(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(docs, FILES[0]), FILES[0]).count() == 0
