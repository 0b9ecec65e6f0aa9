"""What the operators share: reading tables, scratch tables and Arrow helpers."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablewright.session import work_path

#: Neighbouring texts are handled together up to about so many bytes.
GROUP_BYTES = 4 << 20


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared work folder and read back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and everything that reads the table sees the same rows.
    """
    path = work_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def utf8(column: pa.Array | pa.ChunkedArray) -> list[memoryview]:
    """The UTF-8 bytes of each text of an Arrow column, without copying; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        return [view for chunk in column.chunks for view in utf8(chunk)]
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if data is None or not len(column):
        return [memoryview(b"")] * len(column)
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = memoryview(data)
    valid = column.is_valid().to_pylist() if column.null_count else None
    return [data[a:b] if valid is None or valid[i] else memoryview(b"")
            for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist()))]


def grouped(texts: list[memoryview]) -> Iterator[tuple[int, list[memoryview]]]:
    """Neighbouring texts of about ``GROUP_BYTES`` together, each group with the number of its first text."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= GROUP_BYTES:
            yield start, texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]


def record_batches(rows: Iterable[dict], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most ``size`` rows."""
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)
