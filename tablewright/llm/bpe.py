"""Byte-pair encoding and decoding of whole texts, with shared prefixes encoded once.

The encoding of a prefix is known from its last token alone: what comes before
that token is the encoding of a shorter prefix. So the distinct words of a batch
are visited as a trie, depth first, each letter adding one last token to a stack;
words that begin alike share that part of the stack. A token can follow another
exactly if no merge across the border between them would come before the merges
that make the two.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import grouped, read, utf8
from tablewright.llm.tokens import BYTE_CHARS, RARE, batches_of, tokenizer_file

#: A task remembers words of about so many characters, their entries' own size included.
HELD_CHARS = 30_000_000
ENTRY_CHARS = 100
#: So many pairs of tokens are remembered, too.
HELD_PAIRS = 200_000


def common_length(a: str, b: str) -> int:
    """How many characters ``a`` and ``b`` share at their beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


class Merges:
    """A vocabulary's merges, and the encoding of words by them. ``ending`` marks the last letter of a word."""

    def __init__(self, vocab: dict[str, int], merges: Iterable[tuple[str, str]], ending: str = ""):
        self.vocab, self.ending = {}, ending
        self.rank: dict[tuple[int, int], int] = {}
        #: Per token, from its first letter up: what begins it, and the merge that took that in; likewise what ends it.
        self.begins: dict[int, list[tuple[int, float]]] = {}
        self.ends: dict[int, list[tuple[int, float]]] = {}
        self.fits: dict[int, bool] = {}
        for text, token in vocab.items():
            if len(text.removesuffix(ending) if text != ending else text) == 1:
                self._add(text, token, [], [])
        pairs = [(vocab[a], vocab[b], a + b) for a, b in merges]
        self.rank = {(a, b): rank for rank, (a, b, _) in enumerate(pairs)}
        for rank, (a, b, text) in enumerate(pairs):
            # A token whose own letters would merge in another way never comes up.
            if a in self.begins and b in self.begins and self._apart(a, b, rank):
                self._add(text, vocab[text], self._grown(self.begins[a], rank), self._grown(self.ends[b], rank))
        self.size = {token: len(text.removesuffix(ending)) or 1 for text, token in self.vocab.items()}
        self.longest = max(self.size.values(), default=0)

    def _add(self, text: str, token: int, begins: list, ends: list) -> None:
        self.vocab[text] = token
        self.begins[token] = [*begins, (token, float("inf"))]
        self.ends[token] = [*ends, (token, float("inf"))]

    @staticmethod
    def _grown(side: list[tuple[int, float]], rank: int) -> list[tuple[int, float]]:
        return [*side[:-1], (side[-1][0], rank)]

    def _apart(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Whether the two tokens stay apart until merge ``until``: no merge across their border comes first."""
        ends, begins, i, j = self.ends[left], self.begins[right], 0, 0
        while True:
            (x, x_goes), (y, y_goes) = ends[i], begins[j]
            merge = self.rank.get((x, y), until)
            # Of equal merges the leftmost comes first: before one within ``right``, after one within ``left``.
            if merge < until and merge < x_goes and merge <= y_goes:
                return False
            if x_goes == y_goes == float("inf"):
                return True
            i, j = (i + 1, j) if x_goes <= y_goes else (i, j + 1)

    def _last(self, word: str, end: int, ending: str, stack: list[int]) -> int:
        """The last token of ``word[:end]``, from the last tokens of all shorter prefixes."""
        for size in range(min(self.longest, end), 0, -1):
            token = self.vocab.get(word[end - size:end] + ending)
            if token is None:
                continue
            if size == end:
                return token
            before = stack[end - size - 1]
            pair = before << 32 | token
            fits = self.fits.get(pair)
            if fits is None:
                if len(self.fits) > HELD_PAIRS:
                    self.fits.clear()
                fits = self.fits[pair] = self._apart(before, token)
            if fits:
                return token
        raise ValueError(f"the vocabulary lacks {word[end - 1] + ending!r}")

    def encoded(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Every word with its tokens; words come in the order of a depth-first walk of their trie."""
        stack: list[int] = []
        before = ""
        for word in sorted(words):
            del stack[min(common_length(before, word), len(word) - 1):]
            for end in range(len(stack) + 1, len(word)):
                stack.append(self._last(word, end, "", stack))
            tokens, at = [], len(word)
            token = self._last(word, at, self.ending, stack)
            while True:
                tokens.append(token)
                at -= self.size[token]
                if not at:
                    break
                token = stack[at - 1]
            yield word, tokens[::-1]
            before = word


class Codec:
    """Texts to token ids and back, as the ``tokenizers`` library does with the same file.

    The file must hold a byte-level BPE model without dropout or unknown token. Its
    own normaliser and word splitter are used. For common characters the usual
    ones (composed, lower case, words found by a pattern) have a faster way.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model, added = config["model"], config["added_tokens"]
        odd = [k for k in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges") if model.get(k)]
        odd += [t["content"] for t in added if t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"]]
        if model["type"] != "BPE" or odd:
            raise ValueError(f"{path}: not a plain byte-level BPE vocabulary {odd}")
        library = Tokenizer.from_file(path)
        self.normalizer, self.splitter, self.decoder = library.normalizer, library.pre_tokenizer, library.decoder
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = Merges(model["vocab"], pairs, model.get("end_of_word_suffix") or "")
        self.special = {t["content"]: t["id"] for t in added}
        self.is_special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.text = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.pattern = self._pattern(config)
        self.known: dict[str, bytes] = {}
        self.held = 0

    @staticmethod
    def _pattern(config: dict) -> regex.Pattern | None:
        """What a word is, if texts are composed and lower-cased and all that is no word is dropped."""
        steps = [s["type"] for s in (config["normalizer"] or {}).get("normalizers", [])]
        split, *rest = (config["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
        usual = (steps == ["NFC", "Replace", "Lowercase"] and config["normalizer"]["normalizers"][1]["pattern"] == {"Regex": r"\s+"}
                 and split.get("type") == "Split" and split["invert"] and split["behavior"] == "Removed"
                 and [(r["type"], r["add_prefix_space"], r["use_regex"]) for r in rest] == [("ByteLevel", False, False)])
        return regex.compile(split["pattern"]["Regex"]) if usual else None

    def words(self, text: str) -> list[str]:
        """The words of a text without special tokens: as written, or after a space in the vocabulary's alphabet."""
        if self.pattern and not RARE.search(text) and unicodedata.is_normalized("NFC", text):
            return self.pattern.findall(text.replace("Σ", "σ").lower())  # a capital sigma has one small form here
        text = self.normalizer.normalize_str(text) if self.normalizer else text
        return [f" {word}" for word, _ in self.splitter.pre_tokenize_str(text)]

    def _learn(self, words: set[str]) -> None:
        """Encode the words that are not known yet; forget all others first if they are too many."""
        if self.held > HELD_CHARS:
            self.known, self.held = {}, 0
        spelt: dict[str, list[str]] = {}
        for word in words - self.known.keys():
            letters = word[1:] if word[0] == " " else "".join(map(BYTE_CHARS.__getitem__, word.encode()))
            spelt.setdefault(letters, []).append(word)
            self.held += len(word) + ENTRY_CHARS
        for letters, tokens in self.merges.encoded(spelt):
            raw = np.array(tokens, "<u4").tobytes()
            for word in spelt[letters]:
                self.known[word] = raw

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers. Special tokens in a text are found."""
        parts: list[list[list[str] | bytes]] = []
        for text in texts:
            own, at = [], 0
            for found in self.is_special.finditer(text):
                own += [self.words(text[at:found.start()]), np.array([self.special[found[0]]], "<u4").tobytes()]
                at = found.end()
            parts.append([*own, self.words(text[at:])])
        self._learn({word for own in parts for part in own if isinstance(part, list) for word in part})
        known = self.known.__getitem__
        return [b"".join(chain.from_iterable([part] if isinstance(part, bytes) else map(known, part) for part in own)) for own in parts]

    def decode(self, ids: bytes) -> str:
        tokens = list(map(self.text.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return self.decoder.decode(tokens) if self.decoder else " ".join(tokens)


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a vocabulary file, made once in each worker process."""
    return Codec(path)


def encode_texts(docs: DataFrame, tokenizer: str, out: str = "ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of ``text`` as binary (unsigned 32-bit, little-endian) in place of the text.

    ``tokenizer`` is the path of a vocabulary for the ``tokenizers`` library. No
    special tokens are added. A null text counts as empty and has no ids. ``decoded``
    may name a last column for the text that the ids give, as :func:`decode_ids`
    adds it, made in the same pass. Columns that have these names already are replaced.
    """
    docs = docs.drop(*({out, decoded} - {"text", None}))
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    at, names = docs.columns.index("text"), [out if c == "text" else c for c in docs.columns]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer)
        for batch, first, texts in ((b, first, texts) for b in batches for first, texts in grouped(utf8(b.column(at)))):
            ids = [[] for _ in texts]
            for rows, pieces in batches_of(str(t, "utf-8") for t in texts):
                for row, found in zip(rows, own.encode(pieces)):
                    ids[row].append(found)
            columns = batch.slice(first, len(texts)).columns
            columns[at] = pa.array(map(b"".join, ids), pa.binary())
            if decoded:
                columns.append(pa.array((own.decode(x.as_py()) for x in columns[at]), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = docs.withColumn("text", F.lit(b"")).withColumnRenamed("text", out)
    if decoded:
        names, schema = [*names, decoded], schema.withColumn(decoded, F.lit(""))
    return docs.mapInArrow(encoded, schema.schema)


def decode_ids(docs: DataFrame, tokenizer: str, ids: str = "ids", out: str = "text") -> DataFrame:
    """``docs`` with a last column ``out``: the text of the tokens in ``ids``, special ones included.

    Null ids stay null. A column named as ``out`` is replaced.
    """
    docs = docs.drop(out)
    names = [*docs.columns, out]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer)
        for batch in batches:
            texts = (None if x is None else own.decode(x) for x in batch.column(ids).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names)

    return docs.mapInArrow(decoded, docs.withColumn(out, F.lit("")).schema)


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, and digests of the ids and of the text they give."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    docs = read(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    return encode_texts(docs, tokenizer, decoded="text").select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
