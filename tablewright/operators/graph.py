"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import scratch_path


def _written(edges: DataFrame) -> DataFrame:
    path = scratch_path(edges.sparkSession, "edges")
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node ``a`` to the smaller node ``b``, without loops."""
    edges = edges.toDF("a", "b").where("a <> b")
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node that has an edge.

    Large-star and small-star steps alternate until every node points straight
    at its component. Each step groups and joins by node, so no component is
    ever gathered in one task; each round is written, so a lost executor costs
    one round at most.
    """
    edges, before = _written(_downward(edges)), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = _downward(both.where("b > a").join(least, "a").select("b", "m").union(least))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = _written(_downward(large.join(least, "a").select("b", "m").union(least)))
