"""Seeded hashing for reproducible samples and splits.

``random`` based sampling depends on how the data happens to be
partitioned; a hash of a seed and the row's key gives the same answer on
any cluster and partitioning, and needs no shuffle to evaluate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(key: Column | str, seed: int = 42) -> Column:
    """Lower-case md5 hex of ``'<seed>:<key>'`` (the key as decimal text)."""
    col = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), col.cast("string")))


def in_holdout(key: Column | str, seed: int = 42, threshold: str = "cccd") -> Column:
    """True for rows whose hash starts at or above ``threshold`` (about 20% for 'cccd')."""
    return F.substring(seeded_md5(key, seed), 1, len(threshold)) >= F.lit(threshold)
