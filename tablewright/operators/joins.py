"""Joins that stay balanced when a few keys carry a large share of the rows.

A shuffle join sends every row of a key to one task, so a key holding a
third of a table makes one task do a third of the work. ``join_skewed``
finds such keys from a small sample and joins their rows against a
broadcast of the matching dimension rows (no shuffle for them at all),
while all other keys take the ordinary shuffle join. The split only
changes the physical plan: both branches together still see every row, so
the result is the same whichever keys the sample flags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.windows import last_known


def hot_keys(df: DataFrame, key: str, fraction: float = 0.01, share: float = 0.01,
             min_hits: int = 3, seed: int = 17) -> list:
    """Keys holding at least ``share`` of a ``fraction`` sample of the rows.

    At most ``1 / share`` keys qualify, so the list returned to the driver
    is bounded whatever the table size. A key with 1% of the rows shows up
    in any sample of a few thousand rows, so on very large inputs a smaller
    ``fraction`` (1e-4 for billions of rows) finds the same keys for less.
    """
    sample = df.select(key).filter(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = sample.agg(F.count(F.lit(1))).scalar()
    flagged = counts.filter((F.col("_n") >= F.lit(min_hits)) & (F.col("_n") >= total * share))
    return [row[0] for row in flagged.orderBy(F.col("_n").desc()).limit(int(1 / share)).collect()]


def join_skewed(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                hot: list | None = None, **detect) -> DataFrame:
    """``big.join(small, key, how)`` with hot keys of ``big`` served by a broadcast.

    ``small`` must hold few rows per key (a dimension), so its rows for the
    hot keys form a table bounded by the number of hot keys and can be
    broadcast. ``how`` may be ``inner`` or ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError("join_skewed supports inner and left joins")
    keys = hot_keys(big, key, **detect) if hot is None else hot
    if not keys:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(keys)
    hot_part = big.filter(is_hot).join(F.broadcast(small.filter(is_hot)), key, how)
    cold_part = big.filter(~is_hot | F.col(key).isNull()).join(small.filter(~is_hot), key, how)
    return hot_part.unionByName(cold_part)


def join_salted(left: DataFrame, right: DataFrame, key: str, hot: list,
                salts: int = 16, salt_of: str | None = None, hot_right: list | None = None) -> DataFrame:
    """Inner ``left.join(right, key)`` for many-to-many keys, with hot keys spread by salting.

    ``hot`` lists keys with many rows in ``left``, ``hot_right`` those with many
    in ``right`` (they win where both do). Rows of the heavy side get a salt in
    ``[0, salts)``, rows of the light side are copied once per salt: the pairs
    of a key are then produced by ``salts`` tasks, and every pair still appears
    exactly once. Other keys take the ordinary join. ``salt_of`` names a column
    of ``left`` that varies within a key.
    """
    heavy_right = list(hot_right or [])
    heavy_left = [k for k in hot if k not in set(heavy_right)]
    every = F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    parts = [left.join(right, key)]
    if heavy_left or heavy_right:
        cold = ~F.col(key).isin(heavy_left + heavy_right)
        parts = [left.filter(cold).join(right.filter(cold), key)]
    if heavy_left:
        source = F.xxhash64(salt_of) if salt_of else F.monotonically_increasing_id()
        parts.append(_salted(left, source, right, every, key, heavy_left, salts))
    if heavy_right:
        # Rows may be equal in all columns, so their place in the scan tells them apart.
        pairs = _salted(right, F.monotonically_increasing_id(), left, every, key, heavy_right, salts)
        parts.append(pairs.select(parts[0].columns))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _salted(heavy: DataFrame, source: Column, light: DataFrame, every: Column, key: str, keys: list,
            salts: int) -> DataFrame:
    chosen = F.col(key).isin(keys)
    return (heavy.filter(chosen).withColumn("_salt", F.pmod(source, F.lit(salts)).cast("int"))
            .join(light.filter(chosen).withColumn("_salt", every), [key, "_salt"]).drop("_salt"))


def join_asof(rows: DataFrame, events: DataFrame, key: str, at: str, tie: str, out: str = "event") -> DataFrame:
    """``rows`` with the latest of the ``events`` of their ``key`` at or before ``at``, as a struct ``out``.

    Both have ``key`` and ``at`` (any type that sorts); ``tie`` is unique among
    ``rows``. Without such an event, or without key or time, ``out`` is NULL. Of
    events at the same time, any one counts. A key may hold most of the rows or
    events: both are spread over ranges of time, and each range starts with the
    last event before it.
    """
    columns = rows.columns
    placed = F.col(key).isNotNull() & F.col(at).isNotNull()
    known = events.where(placed).select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct("*").alias(out))
    asked = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.col(tie).alias("_tie"), F.struct("*").alias("_row"))
    with_place = F.col("_key").isNotNull() & F.col("_at").isNotNull()
    both = known.unionByName(asked.where(with_place), allowMissingColumns=True).withColumn("_is_row", F.col("_row").isNotNull())
    found = last_known(both, "_key", ["_at", "_is_row", "_tie"], out, "_found").where("_is_row")
    alone = asked.where(~with_place).withColumn("_found", F.lit(None).cast(known.schema[out].dataType))
    return found.select("_row", "_found").unionByName(alone.select("_row", "_found")).select(
        *(F.col("_row")[c].alias(c) for c in columns), F.col("_found").alias(out))
