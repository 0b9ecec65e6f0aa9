"""Benchmark questions hidden in training texts, re-parameterised ones included.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of five template words are looked up among those of the benchmark. An
item counts as leaked when such windows cover most of its words, and when each
of its values was replaced consistently: a name or number that comes back in the
item must also come back in the text. Each place of a text is judged by itself, so
other sentences of the same pattern do not hide a copy. A long quote of an item
counts too, whatever its share of the item.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import read, utf8, written
from tablewright.llm.words import U, mix, runs, words

WINDOW = 5
MIN_COVER = 0.8
#: So many words of an item in a row, word for word, count as a leak whatever their share of it.
LONG_QUOTE = 13
#: Benchmark items that are held in memory at a time; larger benchmarks take several passes.
ITEMS_PER_PASS = 50_000
UNITS = ("mm cm m km in ft yd mi g kg mg lb oz t l ml cl s ms min h day days hour hours minute minutes second seconds "
         "week weeks month months year years metre metres meter meters kilometre kilometres kilometer kilometers mile "
         "miles foot feet inch inches gram grams kilogram kilograms pound pounds litre litres liter liters gallon "
         "gallons percent dollar dollars euro euros cent cents degree degrees").split()

BYTES = np.arange(256)
DIGIT = (BYTES >= 48) & (BYTES <= 57)
UPPER = (BYTES >= 65) & (BYTES <= 90)
SMALL = (BYTES >= 97) & (BYTES <= 122)
#: Letters, digits and all bytes of non-ASCII characters make up words.
GAP = ~(DIGIT | UPPER | SMALL | (BYTES >= 128))
STOP = np.isin(BYTES, list(b".!?:;\r\n"))
UNIT_HASHES = np.sort(np.concatenate([words(np.frombuffer(u.encode(), np.uint8), GAP)[0] for u in UNITS]))
NUMBER, NAME, UNIT = U(1), U(2), U(3)


def readings(text: bytes | memoryview) -> list[np.ndarray]:
    """The bytes of a text, and once more with numbers such as 1,200.50 as one word if it has any.

    Within those numbers, bytes that no text has stand for the point and the comma.
    Both are needed: "(3,4)" may be a pair that is written "(3, 4)" elsewhere.
    """
    data = np.frombuffer(text, np.uint8)
    marks = np.flatnonzero((data[1:-1] == 44) | (data[1:-1] == 46)) + 1
    marks = marks[DIGIT[data[marks - 1]] & DIGIT[data[marks + 1]]]
    if not len(marks):
        return [data]
    joined = data.copy()
    joined[marks] = np.where(data[marks] == 46, 254, 255)
    return [data, joined]


class Template:
    """A text's words (``literal``), its words with placeholders (``typed``), and which are placeholders (``slot``).

    The capital letter of a sentence's first word does not tell whether it is a
    name. Such words (``opener``) stay as they are in ``typed``, and windows are
    also made with a placeholder for them.
    """

    def __init__(self, data: np.ndarray):
        self.literal, starts, ends = words(data, GAP)
        self.typed, self.slot, self.opener = self.literal.copy(), np.zeros(len(starts), bool), np.zeros(len(starts), bool)
        if not len(starts):
            return
        stops = np.concatenate(([0], np.cumsum(STOP[data])))
        inside = np.concatenate(([False], stops[starts[1:]] == stops[ends[:-1]]))  # not the first word of a sentence
        number = DIGIT[data[starts]]
        capital = UPPER[data[starts]] & ((ends - starts == 1) | SMALL[data[np.minimum(starts + 1, len(data) - 1)]])
        name, self.opener = capital & inside, capital & ~inside
        at = np.minimum(np.searchsorted(UNIT_HASHES, self.literal), len(UNIT_HASHES) - 1)
        unit = np.concatenate(([False], number[:-1])) & (UNIT_HASHES[at] == self.literal)
        for kind, found in ((NAME, name), (UNIT, unit), (NUMBER, number)):
            self.typed[found] = kind
        self.slot = number | name | unit
        self.opener &= ~unit

    def windows(self, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Hashes and first words of the windows: with placeholders, literal, and with first words as names."""
        typed, literal = runs(self.typed, size), runs(self.literal, size)
        every = np.arange(len(typed))
        return [(typed, every), (literal, every), self._named(size)]

    def _named(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The windows that hold first words of sentences, for every choice of these that are names."""
        openers = np.concatenate(([0], np.cumsum(self.opener)))
        at = np.flatnonzero(openers[size:] != openers[:len(openers) - size])
        count, hashes = len(at), np.zeros(len(at), U)
        for i in range(size):  # as in runs(); a word with two readings doubles its windows
            both = np.flatnonzero(self.opener[at + i])
            hashes = hashes * U(3)
            hashes = np.concatenate((hashes + self.typed[at + i], hashes[both] + NAME))
            hashes = mix(hashes) if i else hashes
            at = np.concatenate((at, at[both]))
        return hashes[count:], at[count:]  # the first ones have no opener as a name


def _bound(values: dict[int, int], own: np.ndarray, other: np.ndarray) -> dict[int, int] | None:
    """``values`` with what further values of an item became in the text, or None where that contradicts them."""
    values = dict(values)
    for before, after in zip(own.tolist(), other.tolist()):
        if values.setdefault(before, after) != after:
            return None
    return values


def _copies(own: Template, doc: Template, at: np.ndarray, start: np.ndarray, slot: np.ndarray) -> Iterator[tuple[float, int]]:
    """Share of words found and minus the number of changed values, for each place of the text that holds the item.

    Word ``start`` of the text stands for word ``at`` of the item, in rows of one
    window each; ``slot`` tells which of these are values. The words of a place
    are equally far from those of the item. Words that it lacks come from the
    nearest places around it that agree with its values, so a copy may have words
    more or less, or a sentence moved.
    """
    n = len(own.typed)
    if len(np.unique(at)) < MIN_COVER * n:
        return

    def judged(words: int, values: dict[int, int] | None) -> Iterator[tuple[float, int]]:
        if values is not None and words >= MIN_COVER * n:
            yield words / n, -sum(a != b for a, b in values.items())

    # Parts spread over the whole text, unchanged ones first.
    same = (own.literal[at] == doc.literal[start]).all(axis=1)
    order = np.argsort(same, kind="stable")
    chosen = dict(zip(at[order].ravel().tolist(), zip(start[order].ravel().tolist(), slot[order].ravel().tolist())))
    pairs = np.array([(a, s) for a, (s, value) in chosen.items() if value], int).reshape(-1, 2)
    yield from judged(len(chosen), _bound({}, own.literal[pairs[:, 0]], doc.literal[pairs[:, 1]]))

    shift = (start - at).ravel()
    order = np.lexsort((at.ravel(), shift))
    shift, at, slot = shift[order], at.ravel()[order], slot.ravel()[order]
    once = np.concatenate(([True], (np.diff(shift) != 0) | (np.diff(at) != 0)))
    shift, at, slot = shift[once], at[once], slot[once]
    shifts, first = np.unique(shift, return_index=True)
    last = np.append(first[1:], len(shift))
    low, high = np.searchsorted(shifts, shifts - n), np.searchsorted(shifts, shifts + n, "right")
    for middle in np.flatnonzero(last[high - 1] - first[low] >= MIN_COVER * n).tolist():
        around = np.arange(low[middle], high[middle])
        missing, values = np.ones(n, bool), {}
        for i in around[np.argsort(np.abs(shifts[around] - shifts[middle]), kind="stable")].tolist():
            rows = np.arange(first[i], last[i])[missing[at[first[i]:last[i]]]]
            held = rows[slot[rows]]
            more = _bound(values, own.literal[at[held]], doc.literal[at[held] + shifts[i]])
            if more is not None:
                values, missing[at[rows]] = more, False
            elif i == middle:
                break
            if not missing.any():
                break
        yield from judged(n - int(missing.sum()), values)


def _quotes(own: Template, doc: Template, at: np.ndarray, start: np.ndarray) -> Iterator[tuple[float, int]]:
    """As ``_copies``, for the longest part of the item that the text has word for word, if it is long."""
    same = (own.literal[at] == doc.literal[start]).all(axis=1)
    first, shift = at[same, 0], start[same, 0] - at[same, 0]
    if len(first):
        # Windows that follow each other have neighbouring numbers; the gap keeps places apart.
        place = np.unique((shift - shift.min()) * (len(own.typed) + 1) + first)
        edges = np.flatnonzero(np.diff(place, prepend=-2, append=place[-1] + 2) != 1)
        words = int(np.diff(edges).max()) + at.shape[1] - 1
        if words >= LONG_QUOTE:
            yield words / len(own.typed), 0


class Benchmark:
    """The windows of some benchmark items, ready to be probed."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        read = [(n, Template(data)) for n, (_, text) in enumerate(items) for data in readings(text.encode())]
        self.row, self.items = [n for n, _ in read], [item for _, item in read]  # an item may have two readings
        size = [min(WINDOW, len(item.typed)) for item in self.items]  # short items have windows of their own length
        self.sizes = sorted({*size} - {0})
        rows = [(h, n, at) for n, item in enumerate(self.items) if size[n] for h, at in item.windows(size[n]) if len(h)]
        hashes = np.concatenate([h for h, _, _ in rows] or [np.empty(0, U)])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.concatenate([np.full(len(h), n) for h, n, _ in rows] or [np.empty(0, int)])[order]
        self.at = np.concatenate([p for _, _, p in rows] or [np.empty(0, int)])[order]
        # Windows that a copy or a long quote has.
        self.least = np.array([min(MIN_COVER * len(item.typed) / WINDOW, LONG_QUOTE - WINDOW + 1) for item in self.items])
        self.seen = np.zeros(1 << 22, bool)  # most windows of a text are ruled out by 22 bits of their hash
        self.seen[self.hashes >> U(42)] = True

    def hits(self, doc: Template) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Items with enough windows in the text, and where these start in the item and in the text."""
        windows = [w for size in self.sizes if size <= len(doc.typed) for w in doc.windows(size)]
        if not windows:
            return
        hashes, places = (np.concatenate(x) for x in zip(*windows))
        near = np.flatnonzero(self.seen[hashes >> U(42)])
        hashes, places = hashes[near], places[near]
        low, high = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
        count = high - low
        rows = np.repeat(high - np.cumsum(count), count) + np.arange(count.sum())
        item, at, start = self.item[rows], self.at[rows], np.repeat(places, count)
        if not len(item):
            return
        order = np.argsort(item, kind="stable")
        items, first, count = np.unique(item[order], return_index=True, return_counts=True)
        for i in np.flatnonzero(count >= self.least[items]).tolist():
            rows = order[first[i]:first[i] + count[i]]
            yield int(items[i]), at[rows], start[rows]

    def leaks(self, text: memoryview) -> list[dict]:
        """Items that the text holds, with the share of their words found and how many values were changed."""
        found: dict[int, tuple[float, int]] = {}
        for doc in map(Template, readings(text)):
            for item, at, start in self.hits(doc):
                own = self.items[item]
                size = np.arange(min(WINDOW, len(own.typed)))
                at, start = at[:, None] + size, start[:, None] + size
                if len(size) < WINDOW and len(doc.typed) > len(size):  # within a text, values alone tell nothing
                    same = own.literal[at] == doc.literal[start]
                    told = (same & ~own.slot[at]).any(axis=1) | same.all(axis=1)
                    at, start = at[told], start[told]
                # First words are taken as they are, and then as names wherever they changed or are names elsewhere in the item.
                changed = own.opener[at] & (own.literal[at] != doc.literal[start])
                plain = ~changed.any(axis=1)
                places = [*_quotes(own, doc, at, start), *_copies(own, doc, at[plain], start[plain], own.slot[at[plain]])]
                if not plain.all():
                    names = own.slot | own.opener & np.isin(own.literal, own.literal[own.slot])
                    places += _copies(own, doc, at, start, names[at] | changed)
                if places:
                    row = self.row[item]
                    found[row] = max(*places, found.get(row, (0.0, 0)))
        return [{"item_id": self.ids[row], "cover": cover, "changed_values": -kept} for row, (cover, kept) in found.items()]


LEAKS = "array<struct<item_id: bigint, cover: double, changed_values: bigint>>"
LEAK_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("cover", pa.float64()), ("changed_values", pa.int64())]))


def _passes(items: Iterable, size: int) -> Iterator[list]:
    held: list = []
    for row in items:
        held.append((row["item_id"], row["text"]))
        if len(held) == size:
            yield held
            held = []
    if held:
        yield held


def find_leaks(docs: DataFrame, benchmark: DataFrame, column: str = "leaks",
               items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """``docs`` with a last ``column``: the benchmark items (``item_id``, ``text``) that each text holds.

    Texts never move: a bounded block of items goes to them, block after block, and
    what one block found is written before the next one comes.
    Null texts and items without a word leak nothing. An item of fewer than five
    words is found wherever the text has all of them in a row; if its values were
    changed, another word must be left. An existing column of that name is replaced.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    out = docs.drop(column).withColumn(column, F.array().cast(LEAKS))
    names = out.columns
    for number, block in enumerate(_passes(items.toLocalIterator(), items_per_pass)):
        if number:
            out = written(out, "leaks")  # so that no task holds two blocks

        def probed(batches: Iterator[pa.RecordBatch], block: list = block) -> Iterator[pa.RecordBatch]:
            known = Benchmark(block)
            for batch in batches:
                before = batch.column(column).to_pylist()
                found = [old + known.leaks(text) for old, text in zip(before, utf8(batch.column("text")))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, LEAK_TYPE)], names)

        out = out.mapInArrow(probed, out.schema)
    return out


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A row per document and benchmark item found in it; clean documents have none."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return find_leaks(docs, read(spark, folder, "benchmark")).select("doc_id", F.inline("leaks"))
