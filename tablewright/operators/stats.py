"""Descriptive statistics as Spark aggregates: histograms, correlations, shares, samples, lines.

Each returns the data a chart needs rather than the chart, and every one
is a single aggregation pass (plus scalar subqueries over one-row
aggregates, which Spark evaluates once and hands to every task).
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.hashing import seeded_md5


def equal_width_histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """``bins`` equal-width bins between the column's min and max: ``bin, lo, hi, n``.

    The maximum falls in the last bin and a constant column puts every row
    in bin 1. Empty bins are listed with ``n = 0``, so counts add up to the
    non-NULL rows.
    """
    spark = df.sparkSession
    bounds = df.agg(F.min(col).cast("double").alias("lo0"), F.max(col).cast("double").alias("hi0"))
    lo0 = bounds.select("lo0").scalar()
    hi0 = bounds.select("hi0").scalar()
    width = (hi0 - lo0) / F.lit(float(bins))
    raw_bin = F.floor((F.col(col).cast("double") - lo0) / width) + F.lit(1)
    bin_of = F.when(hi0 == lo0, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int")
    counts = df.filter(F.col(col).isNotNull()).groupBy(bin_of.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    every_bin = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (every_bin.join(counts, "bin", "left")
            .select("bin", (lo0 + (F.col("bin") - 1) * width).alias("lo"),
                    (lo0 + F.col("bin") * width).alias("hi"),
                    F.coalesce("n", F.lit(0).cast("bigint")).alias("n")))


def point_counts(df: DataFrame, x: str, y: str) -> DataFrame:
    """Scatter data as the number of rows at each distinct ``(x, y)``."""
    return df.groupBy(x, y).agg(F.count(F.lit(1)).alias("n"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols``: ``a, b, r``.

    All covariances and deviations come from one aggregation. A column with
    zero deviation gives NULL rather than an error; the diagonal is exactly 1
    otherwise, and ``r(a, b) = r(b, a)``. Expressions are SQL text, so the
    whole matrix is a handful of calls into the JVM.
    """
    aggs = [f"stddev_samp(CAST(`{c}` AS DOUBLE)) AS sd_{i}" for i, c in enumerate(cols)]
    aggs += [f"covar_samp(CAST(`{cols[i]}` AS DOUBLE), CAST(`{cols[j]}` AS DOUBLE)) AS cov_{i}_{j}"
             for i, j in combinations(range(len(cols)), 2)]
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                r = f"CASE WHEN sd_{i} > 0 THEN 1.0D END"
            else:
                lo, hi = min(i, j), max(i, j)
                r = f"try_divide(cov_{lo}_{hi}, nullif(sd_{lo} * sd_{hi}, 0.0D))"
            cells.append(f"named_struct('a', '{a}', 'b', '{b}', 'r', CAST({r} AS DOUBLE))")
    moments = df.selectExpr(*aggs)
    return (moments.selectExpr(f"explode(array({', '.join(cells)})) AS c")
            .selectExpr("c.a", "c.b", "c.r"))


def top_groups_by_mean(df: DataFrame, key: str, value: str, k: int = 10,
                       out: str = "mean") -> DataFrame:
    """The ``k`` groups with the highest unweighted mean, ties by key ascending."""
    means = df.groupBy(key).agg(F.avg(value).alias(out))
    return means.orderBy(F.col(out).desc(), F.col(key).asc()).limit(k)


def value_shares(df: DataFrame, col: str) -> DataFrame:
    """Rows per value and each value's share of all rows (shares add up to 1)."""
    total = df.agg(F.count(F.lit(1))).scalar()
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("share", F.col("n") / total))


def hash_sample(df: DataFrame, key: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows chosen by a seeded hash of ``key``.

    Reproducible on any cluster; Spark keeps a top-``n`` per task and merges
    those, so no task ever sorts the whole table.
    """
    return df.orderBy(seeded_md5(key, seed), F.col(key)).limit(n)


def least_squares_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: ``slope, intercept, r2`` of ``y = intercept + slope * x`` (NULL if x is constant)."""
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    return df.agg(F.regr_slope(yd, xd).alias("slope"),
                  F.regr_intercept(yd, xd).alias("intercept"),
                  F.regr_r2(yd, xd).alias("r2"))
