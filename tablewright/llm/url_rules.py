"""URL allow and block rules, probed in a memory-mapped array of sorted digests.

A rule such as ``example.org/es/`` fits a host, its subdomains, and every path
that starts like its own. The 64-bit digests of all rules lie sorted in one file
that each worker maps into memory; every host ending and path start of a URL is
looked up by binary search, a batch of URLs at a time, and a hit counts only if
the stored rule text is the same.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import read

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/")]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class RuleFile:
    """The memory-mapped rules: sorted digests, where each rule's text starts, and the texts."""

    def __init__(self, path: str):
        count = int(np.fromfile(path, np.int64, 1)[0])
        self.digests = np.memmap(path, np.uint64, "r", 8, (count,)) if count else np.empty(0, np.uint64)
        self.starts = np.memmap(path, np.int64, "r", 8 + 8 * count, (count + 1,))
        self.text = np.memmap(path, np.uint8, "r", 16 + 16 * count) if count else np.empty(0, np.uint8)

    @staticmethod
    def write(path: str, rules: Iterable[tuple[str, str]]) -> None:
        """Each rule's text is stored after the first letter of its verdict."""
        rows = sorted((xxhash.xxh64_intdigest(rule), f"{verdict[0]}{rule}".encode()) for verdict, rule in dict(
            (rule, (verdict, rule)) for verdict, rule in rules).values())
        with open(path, "wb") as out:
            np.array([len(rows)], np.int64).tofile(out)
            np.array([digest for digest, _ in rows], np.uint64).tofile(out)
            np.cumsum([0, *(len(text) for _, text in rows)], dtype=np.int64).tofile(out)
            out.write(b"".join(text for _, text in rows))

    def find(self, keys: list[str]) -> list[str | None]:
        """The verdict of the rule with exactly each key, or None."""
        wanted = np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64)
        found: list[str | None] = [None] * len(keys)
        at = np.searchsorted(self.digests, wanted)
        for i in np.flatnonzero(np.searchsorted(self.digests, wanted, "right") > at).tolist():
            row, key = int(at[i]), keys[i].encode()
            while row < len(self.digests) and self.digests[row] == wanted[i] and found[i] is None:
                text = self.text[self.starts[row]:self.starts[row + 1]].tobytes()
                found[i] = {b"a": "allow", b"b": "block"}[text[:1]] if text[1:] == key else None
                row += 1
        return found


def split_url(urls: DataFrame) -> DataFrame:
    """``urls`` with ``host`` (A-Z in lower case) and ``path``; both empty without a ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return urls.withColumns({"host": F.translate(part(1), UPPER, LOWER), "path": part(2)})


def judge_urls(urls: DataFrame, rules: list[tuple[str, str]], default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row with ``page_id`` and ``url``.

    The longest fitting rule decides; a URL that none fits gets ``default``.
    """
    context = urls.sparkSession.sparkContext
    name = f"url-rules-{uuid.uuid4().hex}"
    path = os.path.join(tempfile.mkdtemp(prefix="url-rules-"), name)
    RuleFile.write(path, rules)
    context.addFile(path)  # Spark copies it to every executor
    lengths = sorted({len(rule) - rule.index("/") for _, rule in rules})

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored = RuleFile(SparkFiles.get(name))
        for batch in batches:
            keys, rows = [], []
            for row, (host, path) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("host", "path")))):
                labels = host.split(".")
                for ending in (".".join(labels[i:]) for i in range(len(labels))):
                    own = [ending + path[:n] for n in lengths if len(path) >= n]
                    keys += own
                    rows += [row] * len(own)
            best: dict[int, tuple[int, str, str]] = {}
            for row, key, verdict in zip(rows, keys, stored.find(keys)):
                if verdict:
                    best[row] = max(best.get(row, (0, "", "")), (len(key), key, verdict))
            fits = [best.get(i, (0, None, default)) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[1] for f in fits], pa.string()), pa.array([f[2] for f in fits], pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])

    return split_url(urls).select(F.col("page_id").cast("long"), "host", "path").mapInArrow(
        judged, "page_id long, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read(spark, folder, "pages"), RULES)
