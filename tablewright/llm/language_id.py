"""Language identification with error-correcting output codes.

Every language has a codeword; one naive Bayes classifier per bit predicts it
from hashed byte trigrams of the whole text. Decoding weighs each bit's loss by
how well that bit separates the language, and takes the nearest codeword. When
the runner-up is almost as near, the prediction is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import read, utf8, written

BUCKETS = 1 << 13
UNKNOWN = "und"
#: A task adds up the counts of so many languages before it passes them on.
HELD_LANGUAGES = 500
#: Below this lead over the next language a prediction is ambiguous.
LEAD = 0.02

#: A-Z in lower case; every other ASCII byte that is no letter is a space.
FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def trigram_counts(text: memoryview) -> np.ndarray:
    """How often each hashed trigram occurs in the folded text, with a space at either end."""
    b = np.concatenate(([32], FOLD[np.frombuffer(text, np.uint8)], [32])).astype(np.uint32)
    gram = (b[:-2] << 16 | b[1:-1] << 8 | b[2:])[(b[:-2] != 32) | (b[1:-1] != 32)]
    return np.bincount((gram * np.uint32(2654435761)) >> np.uint32(19), minlength=BUCKETS)


def codewords(classes: int, seed: int = 3) -> np.ndarray:
    """A row of -1 and 1 per class: all splits for up to 6 classes, else random balanced ones."""
    if classes <= 6:
        splits = [c for c in product((1, -1), repeat=classes) if c[0] == 1 and -1 in c]
        return np.array(splits or [(1,)] * classes).T.reshape(classes, -1)
    rng, half = np.random.default_rng(seed), np.arange(classes) % 2 * 2 - 1
    return np.stack([rng.permutation(half) for _ in range(12 * int(np.ceil(np.log2(classes))))], 1)


class Model:
    """Bit classifiers and codewords made from trigram counts per language.

    ``counts()`` yields the counts of each language in the order of ``languages``.
    It is called twice, and one language's counts are held at a time.
    """

    def __init__(self, languages: list[str], counts: Callable[[], Iterable[np.ndarray]]):
        self.languages = languages
        if not languages:
            return
        shares = lambda: ((n + 0.5) / (n.sum() + 0.5 * BUCKETS) for n in counts())
        self.codes = codewords(len(languages))
        ones, others = self.codes == 1, self.codes == -1
        sums = np.zeros((2, BUCKETS, self.codes.shape[1]))  # trigram x bit
        for one, other, share in zip(ones, others, shares()):
            sums[0][:, one] += share[:, None]
            sums[1][:, other] += share[:, None]
        mean = sums / np.maximum((ones.sum(0), others.sum(0)), 1)[:, None]
        self.weights = np.log(mean[0] + 1e-12) - np.log(mean[1] + 1e-12)
        # What each bit yields on average for each language: its scale, and how far it can be trusted.
        usual = self.codes * np.stack([share @ self.weights for share in shares()])
        self.scale = np.maximum(np.abs(usual).mean(0), 1e-9)
        self.trust = np.maximum(usual / self.scale, 1e-3)
        self.trust /= self.trust.sum(1, keepdims=True)

    def predict(self, counts: np.ndarray) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the runner-up is almost as near."""
        margin = counts @ self.weights / max(counts.sum(), 1) / self.scale
        loss = (self.trust * np.exp(-np.clip(self.codes * margin, -4, 4))).sum(1)
        near = np.exp(-4 * (loss - loss.min()))
        order = np.argsort(loss, kind="stable")
        lead = 1.0 if len(loss) == 1 else (loss[order[1]] - loss[order[0]]) / loss[order[1]]
        return self.languages[order[0]], float(1 / near.sum()), bool(lead < LEAD)


def train(docs: DataFrame) -> Model:
    """Learn from every row with a ``text`` and a ``lang``.

    Tasks add up trigram counts per language; the driver reads them language by
    language and never sees a text. With nothing to learn from, the model knows
    no language.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}

        def summed() -> Iterator[pa.RecordBatch]:
            while total:
                lang, n = total.popitem()
                used = np.flatnonzero(n)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "gram": used.astype(np.int32), "n": n[used]})

        for batch in batches:
            for text, lang in zip(utf8(batch.column("text")), batch.column("lang").to_pylist()):
                total[lang] = total.get(lang, 0) + trigram_counts(text)
                if len(total) > HELD_LANGUAGES:
                    yield from summed()
        yield from summed()

    rows = docs.where("text is not null and lang is not null").select("text", "lang")
    sums = (rows.mapInArrow(counted, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .groupBy("lang").agg(F.collect_list("gram").alias("grams"), F.collect_list("n").alias("n")))
    sums = written(sums, "trigrams").orderBy("lang")

    def counts() -> Iterator[np.ndarray]:
        for row in sums.toLocalIterator():
            own = np.zeros(BUCKETS)
            own[row["grams"]] = row["n"]
            yield own

    return Model([row["lang"] for row in sums.select("lang").toLocalIterator()], counts)


ADDED = ("lang_pred", "score", "ambiguous")


def identify(docs: DataFrame, model: Model, names: tuple[str, str, str] = ADDED) -> DataFrame:
    """``docs`` with predicted language, score and whether it is ambiguous, under ``names``.

    A text that is null or has no letter is ``und`` with score 0. Columns that
    have these names already are replaced.
    """
    docs = docs.drop(*names)
    keep = docs.columns
    schema = docs.select("*", *(F.lit(x).alias(n) for x, n in zip(("", 0.0, True), names))).schema

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(trigram_counts(raw)) if model.languages and raw and any(map(str.isalpha, str(raw, "utf-8")))
                     else (UNKNOWN, 0.0, False) for raw in utf8(batch.column("text"))]
            lang, score, unsure = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(unsure, pa.bool_())],
                [*keep, *names])

    return docs.mapInArrow(predicted, schema)


def held_out() -> Column:
    """A third of the documents, by a checksum of their id, that no model learns from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the two thirds that are not held out."""
    docs = read(spark, folder, "documents")
    model = train(docs.where(~held_out()))
    return (identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous"))
