"""Sharding by sampled splitters: ranges of a key with near-equal bytes.

Keys are sampled in proportion to record size; quantiles of that sample cut the
key range into many ranges of similar weight, and ranges that still hold too
many rows are subdivided. Exact row and byte totals of these cells then place
every record by its position in the whole order, so shards differ by about one
record and no task ever sorts more than one cell.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.common import read


def _at(values: list, index: Column) -> Column:
    return F.element_at(F.lit(values), (index + 1).cast("int"))


def _range_of(key: Column, bounds: list) -> Column:
    """How many of the sorted ``bounds`` are at most ``key``, by a two-level search."""
    step = max(1, round(len(bounds) ** 0.5))
    blocks = [bounds[i:i + step] for i in range(0, len(bounds), step)]
    block = F.greatest(F.size(F.filter(F.lit([b[0] for b in blocks]), lambda b: b <= key)) - 1, F.lit(0))
    inside = F.element_at(F.array(*map(F.lit, blocks)), block + 1)
    return block * step + F.size(F.filter(inside, lambda b: b <= key))


def shard_by_bytes(records: DataFrame, key: str, size: Column, shards: int = 16,
                   cell_rows: int = 1_000_000, cell_bytes: int = 256 << 20, seed: int = 11) -> DataFrame:
    """``records`` with ``_size``, ``_shard`` (0 to shards - 1) and ``_slot`` (gapless from 0).

    ``key`` is a numeric column that orders the records; rows without one come
    first. ``size`` is a positive whole number per record. Many rows may share a
    key: their range is subdivided by a hash of key and size. A task sorts one cell
    of about ``cell_rows`` records or ``cell_bytes`` of their sizes, whichever is
    less; a record is never split. An empty table stays empty. The added names, and others that start with an underscore, are reserved.
    """
    rows = records.withColumn("_size", size)
    total = rows.agg(F.count(F.lit(1)).alias("rows"), F.sum("_size").alias("bytes")).first()
    if not total["rows"]:
        return rows.withColumns({"_shard": F.lit(0), "_slot": F.lit(0).cast("long")})
    ranges = max(8 * shards, ceil(total["rows"] / cell_rows), ceil(total["bytes"] / cell_bytes))
    drawn = rows.where(F.rand(seed) * total["bytes"] < F.col("_size") * (64 * ranges))
    bounds = drawn.agg(F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 64 * ranges)).first()[0]
    bounds = sorted(set(bounds or [])) or [0]

    rows = rows.withColumn("_range", F.when(F.col(key).isNull(), 0).otherwise(_range_of(F.col(key), bounds)))
    held = {r: (n, b) for r, n, b in rows.groupBy("_range").agg(F.count(F.lit(1)), F.sum("_size")).collect()}
    full = max(cell_rows, 2 * ceil(total["rows"] / ranges)), max(cell_bytes, 2 * ceil(total["bytes"] / ranges))
    parts = [max(1, *(ceil(has / most) for has, most in zip(held.get(i, (0, 0)), full))) for i in range(len(bounds) + 1)]
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(key, "_size"), _at(parts, F.col("_range"))))

    # One row per cell: at most the ranges plus one cell for each `cell_rows` records or `cell_bytes`.
    cells = sorted(rows.groupBy("_range", "_part").agg(F.count(F.lit(1)), F.sum("_size")).collect())
    before, row, byte = [], 0, 0
    for r, p, n, b in cells:
        before.append((r, p, row, byte))
        row, byte = row + n, byte + b
    starts = records.sparkSession.createDataFrame(before, "_range int, _part long, _row0 long, _byte0 long")
    order = Window.partitionBy("_range", "_part").orderBy(key, "_size").rowsBetween(Window.unboundedPreceding, 0)

    def placed(of: DataFrame) -> DataFrame:
        of = (of.withColumns({"_row": F.count(F.lit(1)).over(order) - 1,
                              "_byte": F.sum("_size").over(order) - F.col("_size")})
              .join(F.broadcast(starts), ["_range", "_part"]))
        of = of.withColumns({"_row": F.col("_row") + F.col("_row0"), "_byte": F.col("_byte") + F.col("_byte0")})
        return of.withColumn("_shard", F.floor(F.col("_byte") * shards / F.lit(total["bytes"])).cast("int"))

    # The first row of each shard lies in, or right after, the cell that its first byte falls into.
    edges = [ceil(total["bytes"] * s / shards) for s in range(shards)]
    cut = [next(i for i in reversed(range(len(before))) if before[i][3] <= e) for e in edges]
    near = rows.select(key, "_size", "_range", "_part").where(
        F.struct("_range", "_part").isin([F.struct(F.lit(before[i][0]), F.lit(before[i][1]).cast("long")) for i in set(cut)]))
    counted = placed(near).groupBy("_range", "_part", "_shard").count().collect()
    first = []
    for s, i in enumerate(cut):
        r, p, row0, _ = before[i]
        first.append(row0 + sum(c["count"] for c in counted if (c["_range"], c["_part"]) == (r, p) and c["_shard"] < s))
    return (placed(rows).withColumn("_slot", F.col("_row") - _at(first, F.col("_shard")))
            .drop("_range", "_part", "_row", "_byte", "_row0", "_byte0"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes; a document weighs its text's bytes plus one."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, folder, "documents").select(  # texts stay where they are
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_by_bytes(docs, "doc_id", F.col("size")).select(
        "doc_id", "size", "text_crc32",
        F.lit("bytes").alias("law"), F.col("_shard").alias("shard"), F.col("_slot").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
