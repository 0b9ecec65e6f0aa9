"""Removal of byte strings that already occur in an earlier document.

This is suffix sorting cut down to what repeats. Suffixes fall into buckets by
a q-gram, and buckets are refined by the bucket identifiers of later offsets
until they stand for strings of the full length. Only some suffixes start the
sort: every window of the full length belongs to the q-gram with the smallest
hash in it, so neighbouring windows share a bucket entry, and equal windows meet
in the same bucket wherever they occur.

1. Entries (q-gram, short hashes of what surrounds it, hash of all their windows,
   document) meet by q-gram. An entry whose windows all occur in an earlier
   document is settled: they go.
2. Entries that share more than their q-gram with another document, but not all,
   send their few bytes, and the refinement finds which of their windows repeat. Where a common
   passage goes on in very many ways, each window goes to a bucket of its own,
   and each batch of documents sends the same window only once.
3. The texts lose the bytes that those windows cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import grouped, read, utf8
from tablewright.llm.words import U, mix, span_hashes

LENGTH = 50
GRAM = 16
#: A q-gram's hash leaves so many bits for its place; longer texts are searched in pieces.
PLACE_BITS = U(20)
PLACES = np.arange(1 << 20, dtype=U)
#: Buckets are so many that each stands for about this much text.
BUCKET_BYTES = 32 << 20
#: A q-gram with more different entries than this (a few megabytes) deals them out again, window by window.
CROWD = 50_000
#: ``near`` in three parts, and the hash of all windows of the entry.
ENTRY = np.dtype([("near0", "<u2"), ("near1", "<u2"), ("near2", "<u2"), ("all", "<u8"), ("doc", "<i8"), ("nth", "<i4")])


def entries(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share their smallest q-gram: first window, end window, the q-gram's hash and place.

    The place is -1 if the q-gram occurs again within the run and is then the smallest of later windows.
    """
    step = len(PLACES) - length
    parts = [_entries(data[at:at + step + length - 1], length, at) for at in range(0, max(len(data) - length + 1, 1), step)]
    return parts[0] if len(parts) == 1 else tuple(map(np.concatenate, zip(*parts)))


def _entries(data: np.ndarray, length: int, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    windows = len(data) - length + 1
    if windows < 1:
        return np.empty(0, int), np.empty(0, int), np.empty(0, U), np.empty(0, int)
    eight = mix(np.lib.stride_tricks.sliding_window_view(data, 8).copy().view(U).ravel())
    least = mix(eight[:-8] * U(3) + eight[8:])
    # With the place in the low bits, every window takes the first of equal q-grams.
    least <<= PLACE_BITS
    least |= PLACES[:len(least)]
    width, wanted = 1, length - GRAM + 1
    while width < wanted:  # the minimum over twice as many q-grams, from two overlapping halves
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    gram, place = least[starts] >> PLACE_BITS, (least[starts] & PLACES[-1]).astype(np.int64)
    runs = np.flatnonzero(np.concatenate(([True], gram[1:] != gram[:-1])))
    alone = np.diff(np.append(runs, len(starts))) == 1
    first = starts[runs]
    return first + at, np.append(first[1:], windows) + at, gram[runs], np.where(alone, place[runs] + at, -1)


def near(data: np.ndarray, length: int, first: np.ndarray, end: np.ndarray, gram: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Of each entry, 24 bits for its q-gram and 12 each for half of what surrounds it in a window, before and after it.

    Equal windows have their q-gram at the same place, so one of the halves is
    equal too. A half that no window of the entry holds is 0; both are 0 if the
    q-gram has no single place.
    """
    before = (length - GRAM) // 2
    after = length - GRAM - before
    eight = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))

    def half(offsets: range, held: np.ndarray) -> np.ndarray:
        found = gram
        for offset in offsets:  # eight bytes at a time; some of them may be the q-gram's
            found = found * U(0x9E3779B97F4A7C15) + eight[np.where(held, place + offset, 0)]
        return np.where(held, np.maximum(mix(found) >> U(52), U(1)), U(0))

    left = half(range(-before, 0, 8), (place >= 0) & (place - first >= before))
    right = half(range(GRAM + after - 8, GRAM - 8, -8), (place >= 0) & (place - end < before))
    return (gram >> U(16) & U(0xFFFFFF)) << U(24) | left << U(12) | right


def _packed(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """The entries of all texts, many to a row, by bucket of their q-gram.

    Within a batch, entries with an equal one in an earlier document are settled
    at once (bucket -1), so a passage in very many documents sends few entries.
    """
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            parts, places = [np.empty(0, ENTRY)], []
            ids = batch.column("doc_id").to_numpy()
            for start, texts in grouped(utf8(batch.column("text"))):
                found = [entries(np.frombuffer(text, np.uint8), length) for text in texts]
                counts = [len(first) for first, *_ in found]
                shift = np.repeat(np.cumsum([0, *map(len, texts[:-1])]), counts)
                first, end, gram, place = map(np.concatenate, zip(*found))
                first, end, place = first + shift, end + shift, np.where(place < 0, -1, place + shift)
                data = np.frombuffer(b"".join(texts), np.uint8)
                own = np.empty(len(first), ENTRY)
                if len(first):
                    sides = near(data, length, first, end, gram, place)
                    for i in range(3):
                        own[f"near{i}"] = sides >> U(16 * i) & U(0xFFFF)
                    own["all"] = span_hashes(data, first, end + (length - 1))
                own["doc"] = np.repeat(ids[start:start + len(texts)], counts)
                own["nth"] = np.concatenate([np.arange(n) for n in counts])
                parts.append(own)
                places.append((gram % U(buckets)).astype(np.int64))
            if not (all_ := np.concatenate(parts)).size:
                continue
            order = np.lexsort((all_["doc"], all_["all"]))
            later = _later(all_["doc"][order], np.diff(all_["all"][order]) != 0)
            settled = np.zeros(len(all_), bool)
            settled[order] = later
            bucket = np.where(settled, -1, np.concatenate(places))
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order])) + 1
            groups = np.split(order, cuts)
            # Column by column: document ids and numbers then compress to almost nothing.
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array([int(bucket[g[0]]) if bucket[g[0]] >= 0 else -1 - int(all_["doc"][g[0]] % buckets) for g in groups], pa.int64()),
                "packed": pa.array([pack.compress(b"".join(all_[name][g].tobytes() for name in ENTRY.names)) for g in groups], pa.binary())})

    return docs.mapInArrow(made, "bucket long, packed binary")


def _later(doc: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Of rows sorted by group and document: whether the group has an earlier document."""
    starts = np.flatnonzero(np.concatenate(([True], change)))
    return doc > np.repeat(doc[starts], np.diff(np.append(starts, len(doc))))


def _unpacked(packed: pa.ChunkedArray) -> np.ndarray:
    parts = []
    for raw in (zstandard.decompress(x.as_py()) for x in packed):
        own = np.empty(len(raw) // ENTRY.itemsize, ENTRY)
        at = 0
        for name in ENTRY.names:
            size = ENTRY[name].itemsize * len(own)
            own[name] = np.frombuffer(raw[at:at + size], ENTRY[name])
            at += size
        parts.append(own)
    return np.concatenate(parts)


def _mixed(change: np.ndarray, kind: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of rows sorted by group and kind: whether the group has several kinds and documents, and its number of kinds."""
    starts = np.flatnonzero(np.concatenate(([True], change)))
    sizes = np.diff(np.append(starts, len(doc)))
    low, high = np.minimum.reduceat(doc, starts), np.maximum.reduceat(doc, starts)
    kinds = np.add.reduceat(np.concatenate(([1], change | (kind[1:] != kind[:-1]))), starts)
    return np.repeat((low != high) & (kinds > 1), sizes), np.repeat(kinds, sizes)


def _compared(table: pa.Table) -> pa.Table:
    """Marks of the entries of one bucket: 4 x number, plus 1 if settled, 2 if open and crowded; others are open."""
    rows = _unpacked(table.column("packed"))
    if table.column("bucket")[0].as_py() < 0:
        return pa.table({"doc_id": rows["doc"], "mark": rows["nth"] * 4 + 1})
    sides = sum(rows[f"near{i}"].astype(U) << U(16 * i) for i in range(3))
    order = np.lexsort((rows["doc"], rows["all"], sides))
    rows, sides, doc = rows[order], sides[order], rows["doc"][order]
    new = (sides[1:] != sides[:-1]) | (rows["all"][1:] != rows["all"][:-1])
    settled = _later(doc, new)
    # An entry stays open if a different one of another document has the same q-gram and an equal half beside it.
    kind = np.cumsum(np.concatenate(([0], new)))
    gram, left, right = sides >> U(24), sides >> U(12) & U(0xFFF), sides & U(0xFFF)
    new_gram = gram[1:] != gram[:-1]
    met, kinds = _mixed(new_gram, kind, doc)
    starts = np.flatnonzero(np.concatenate(([True], new_gram)))
    unplaced = np.repeat(np.logical_or.reduceat(left + right == 0, starts), np.diff(np.append(starts, len(rows))))
    halves = (left > 0) & _mixed(np.diff(sides >> U(12)) != 0, kind, doc)[0]
    key = gram << U(12) | right
    order = np.argsort(key, kind="stable")
    halves[order] |= (right[order] > 0) & _mixed(np.diff(key[order]) != 0, kind[order], doc[order])[0]
    open_ = met & (unplaced | halves) & ~settled
    keep = settled | open_
    return pa.table({"doc_id": doc[keep], "mark": (rows["nth"] * 4 + settled + 2 * (open_ & (kinds > CROWD)))[keep].astype(np.int32)})


def refine(data: np.ndarray, length: int) -> np.ndarray:
    """An identifier per offset; two are equal exactly if the ``length`` bytes from there are.

    Buckets of eight bytes are refined by the identifiers at the end of what
    they cover so far, which doubles that each time.
    """
    ids = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view(U).ravel()
    covered = 8
    while covered < length:
        ids = np.unique(ids, return_inverse=True)[1].astype(U)
        step = min(covered, length - covered)
        ids = ids[:-step] << U(32) | ids[step:]
        covered += step
    return ids


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping or touching spans as one; ``starts`` must rise."""
    if not len(starts):
        return starts, ends
    reach = np.maximum.accumulate(ends)
    new = np.concatenate(([True], starts[1:] > reach[:-1]))
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)]


def _dealt(windows: list[tuple[int, int, bytes]], length: int, buckets: int) -> list[tuple]:
    """Single windows by bucket of their own hash; those that an earlier document of the batch has are settled."""
    if not windows:
        return []
    data, doc = np.frombuffer(b"".join(w for _, _, w in windows), np.uint8), np.array([d for d, _, _ in windows])
    at = np.arange(len(windows)) * length
    ids = refine(data, length)[at]
    order = np.lexsort((doc, ids))
    gone = np.zeros(len(ids), bool)
    gone[order] = _later(doc[order], ids[order][1:] != ids[order][:-1])
    place = (span_hashes(data, at, at + length) % U(buckets)).tolist()
    return [(-1 - d % buckets, d, a, a + length, None) if settled else (bucket, d, a, a + length, raw)
            for (d, a, raw), settled, bucket in zip(windows, gone.tolist(), place)]


SPANS = "bucket long, doc_id long, start long, stop long, bytes binary"


def _opened(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """Settled spans (``bytes`` null), and the bytes of open entries by bucket."""
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, alone = [], []
            batch = batch.filter(batch.column("marks").is_valid())
            for doc, packed, marks in zip(*(batch.column(c) for c in ("doc_id", "packed", "marks"))):
                doc, data = doc.as_py(), np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8)
                marks = np.sort(marks.values.to_numpy())
                first, end, gram, _ = entries(data, length)
                gone = marks[marks % 4 == 1] // 4
                for a, b in zip(*_merged(first[gone], end[gone] + (length - 1))):
                    rows.append((-1 - doc % buckets, doc, int(a), int(b), None))
                for i in (marks[marks % 4 == 2] // 4).tolist():
                    alone += [(doc, a, data[a:a + length].tobytes()) for a in range(int(first[i]), int(end[i]))]
                for i in (marks[marks % 4 == 0] // 4).tolist():
                    a, b = int(first[i]), int(end[i]) + length - 1
                    rows.append((int(gram[i] % U(buckets)), doc, a, b, data[a:b].tobytes()))
            rows += _dealt(alone, length, buckets)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])],
                                                 ["bucket", "doc_id", "start", "stop", "bytes"])

    return texts.mapInArrow(made, SPANS)


def _refined(length: int):
    def spans(table: pa.Table) -> pa.Table:
        """The spans of one bucket that repeat an earlier document."""
        if table.column("bucket")[0].as_py() < 0:
            return table.select(["doc_id", "start", "stop"])
        doc, start, stop = (table.column(c).to_numpy() for c in ("doc_id", "start", "stop"))
        data = np.frombuffer(b"".join(utf8(table.column("bytes"))), np.uint8)
        sizes = stop - start
        windows = sizes - length + 1
        row = np.repeat(np.arange(len(doc)), windows)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        ids = refine(data, length)[np.repeat(np.cumsum(sizes) - sizes, windows) + nth]
        order = np.lexsort((doc[row], ids))
        gone = np.zeros(len(row), bool)
        gone[order] = _later(doc[row][order], ids[order][1:] != ids[order][:-1])
        row, at = row[gone], nth[gone]
        cut = np.concatenate(([True], (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1))) if len(row) else gone[:0]
        ends = np.append(np.flatnonzero(cut)[1:] - 1, len(row) - 1) if len(row) else np.empty(0, int)
        first = start[row[cut]] + at[cut]
        return pa.table({"doc_id": doc[row[cut]], "start": first, "stop": start[row[ends]] + at[ends] + length})

    return spans


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, removed ``spans`` and the ``kept`` bytes of every row of ``docs``.

    ``docs`` has unique whole-number ``doc_id`` and ``text``, taken as UTF-8; null
    counts as empty. A null or repeated ``doc_id`` is an error. A byte goes if a string of ``length`` bytes (24 or more)
    covers it that also starts in a document with a smaller ``doc_id``. Strings
    never cross documents and are judged on the input.
    """
    if length < 24:
        raise ValueError("length must be 24 or more")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    size, rows, ids = docs.agg(F.sum(F.octet_length("text")), F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if rows != ids:
        raise ValueError("doc_id must be unique and not null")
    buckets = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), (size or 0) // BUCKET_BYTES)

    def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([pack.compress(t) for t in utf8(batch.column("text"))], pa.binary())],
                ["doc_id", "packed"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for packed, found in zip(batch.column("packed"), batch.column("spans").to_pylist()):
                data = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8)
                found = np.array(sorted((s["start"], s["stop"]) for s in found or []), np.int64).reshape(-1, 2)
                own = list(zip(*(x.tolist() for x in _merged(found[:, 0], found[:, 1]))))
                edges = [0, *(x for span in own for x in span), len(data)]
                sizes.append(len(data))
                spans.append([{"start": a, "stop": b} for a, b in own])
                kept.append(b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"])

    texts = docs.mapInArrow(compressed, "doc_id long, packed binary")
    marks = (_packed(docs, length, buckets).groupBy("bucket").applyInArrow(_compared, "doc_id long, mark int")
             .groupBy("doc_id").agg(F.collect_list("mark").alias("marks")))
    # Both joins take all texts, by document, so that Spark moves them only once.
    spans = (_opened(texts.join(marks, "doc_id", "left"), length, buckets)
             .groupBy("bucket").applyInArrow(_refined(length), "doc_id long, start long, stop long")
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    return texts.join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when 50-byte strings of earlier documents go, and a digest of the rest."""
    return remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
