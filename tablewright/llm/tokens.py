"""Token counts of whole texts.

Texts are encoded in batches inside Arrow functions, and only their lengths leave
the task. Batches are balanced by bytes rather than rows. Long texts are split
before a blank or line break that follows something else, where a byte-level
vocabulary never has a token across, so no text is ever encoded in one piece.
Tokens never cross from one word to the next either, so a word that comes up
again is not encoded again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import read

BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")
PIECE_CHARS = 1 << 16
BATCH_CHARS = 1 << 20
#: Byte-level vocabularies write bytes that are not printable as characters from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: chr(b) for b in PRINTABLE} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
#: Characters that other Unicode versions may class or lower-case in another way.
RARE = re.compile(r"[^\x00-\u0557\u2010-\u2027\u3041-\u30fe\u4e00-\u9fff\uac00-\ud7a3\U0001f300-\U0001f64f]")
#: White space, but for the rare characters.
SPACE = r"\t-\r \x85\xa0"
#: What a byte-level vocabulary takes for a word in texts without rare characters: letters, digits, signs or white space.
WORD = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[^\W\d_¹²³¼-¾]+| ?[\d¹²³¼-¾]+| ?(?:[^\w{SPACE}]|_)+"
                  rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: A task remembers words of about so many characters, their entries' own size included.
HELD_CHARS = 20_000_000
ENTRY_CHARS = 100
#: Texts are cut into words in smaller batches, since a list of words takes several times the room of its text.
WORDS_CHARS = 1 << 18


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_long(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in pieces of ``size`` characters or as few more as the next safe boundary takes."""
    start = 0
    while len(text) - start > size and (cut := BOUNDARY.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def batches_of(texts: Iterable[str], size: int = BATCH_CHARS) -> Iterator[tuple[list[int], list[str]]]:
    """The pieces of all texts in batches of about ``size`` characters, each with its text's number."""
    rows, pieces, held = [], [], 0
    for row, text in enumerate(texts):
        for piece in split_long(text):
            rows.append(row)
            pieces.append(piece)
            held += len(piece)
            if held >= size:
                yield rows, pieces
                rows, pieces, held = [], [], 0
    yield rows, pieces


class TokenCounter:
    """Counts the tokens of texts as the ``tokenizers`` library does, but encodes a word that comes up again only once.

    The library takes longer to split a text than to merge the bytes of its words,
    so it gets the words one by one. It still splits texts that hold special tokens
    or rare characters, and all texts if the vocabulary has a normaliser or other words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.encoder = Tokenizer.from_file(path)
        self.encoder.no_truncation()
        self.encoder.no_padding()
        self.word_encoder = Tokenizer(self.encoder.model)
        splitter = self.encoder.pre_tokenizer
        self.usual = (self.encoder.normalizer is None and isinstance(splitter, ByteLevel)
                      and splitter.use_regex and not splitter.add_prefix_space)
        self.special = [token.content for token in self.encoder.get_added_tokens_decoder().values()]
        self.known: dict[str, int] = {}
        self.held = 0

    def words(self, text: str) -> list[str] | None:
        """The words of a text, or None if the library has to find them."""
        if self.usual and not RARE.search(text) and not any(token in text for token in self.special):
            return WORD.findall(text)
        return None

    def _learn(self, words: set[str]) -> None:
        """Encode the words that are not known yet; forget all others first if they are too many."""
        if self.held > HELD_CHARS:
            self.known, self.held = {}, 0
        new = list(words.difference(self.known))
        spelt = ["".join(map(BYTE_CHARS.__getitem__, word.encode())) for word in new]
        self.known.update(zip(new, map(len, self.word_encoder.encode_batch_fast(spelt, add_special_tokens=False))))
        self.held += sum(map(len, new)) + ENTRY_CHARS * len(new)

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        words = [self.words(text) for text in texts]
        whole = [text for text, own in zip(texts, words) if own is None]
        encoded = iter(self.encoder.encode_batch_fast(whole, add_special_tokens=False))
        self._learn(set().union(*filter(None, words)))
        return [len(next(encoded)) if own is None else sum(map(self.known.__getitem__, own)) for own in words]


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every text; null counts as empty.

    ``tokenizer`` is the path of a byte-level vocabulary for the ``tokenizers``
    library. No special tokens are added; those written in a text count as one.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        counter = TokenCounter(tokenizer)
        for batch in batches:
            tokens = [0] * batch.num_rows
            for rows, pieces in batches_of((x.as_py() for x in batch.column("text")), WORDS_CHARS):
                for row, count in zip(rows, counter.count(pieces)):
                    tokens[row] += count
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64()),
                 pa.array([n > limit for n in tokens], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("n_bytes", F.octet_length("text").cast("long"))
    return rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents."""
    return token_counts(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
