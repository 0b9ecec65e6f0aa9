import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.operators.stats import (correlation_matrix, equal_width_histogram, hash_sample,
                                         least_squares_line, point_counts, top_groups_by_mean,
                                         value_shares)


def test_histogram_edges_and_totals(spark):
    vals = [0.0, 1.0, 2.5, 9.99, 10.0, 10.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    hist = {r.bin: r for r in equal_width_histogram(df, "x", 5).collect()}
    assert sorted(hist) == [1, 2, 3, 4, 5]
    assert hist[5].n == 3 and hist[1].n == 2 and hist[2].n == 1
    assert sum(r.n for r in hist.values()) == 6
    assert hist[1].lo == 0.0 and hist[5].hi == 10.0


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(4.0,)] * 3, "x double")
    hist = {r.bin: r.n for r in equal_width_histogram(df, "x", 50).collect()}
    assert hist[1] == 3 and sum(hist.values()) == 3 and len(hist) == 50


def test_correlation_against_numpy_and_constant(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=200)
    b = 2 * a + rng.normal(size=200)
    data = [(float(x), float(y), 1.0) for x, y in zip(a, b)]
    df = spark.createDataFrame(data, "a double, b double, c double")
    cells = {(r.a, r.b): r.r for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(cells) == 9
    assert cells[("a", "b")] == pytest.approx(np.corrcoef(a, b)[0, 1], rel=1e-9)
    assert cells[("a", "b")] == cells[("b", "a")]
    assert cells[("a", "a")] == 1.0
    assert cells[("c", "c")] is None and cells[("a", "c")] is None


def test_shares_points_and_top_groups(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 3.0), ("Y", 5.0), ("y", 4.0), ("z", 4.0)],
                               "g string, v double")
    shares = {r.g: (r.n, r.share) for r in value_shares(df, "g").collect()}
    assert shares["x"] == (2, 0.4) and sum(s for _, s in shares.values()) == pytest.approx(1.0)
    assert [tuple(r) for r in top_groups_by_mean(df, "g", "v", 2).collect()] == [("Y", 5.0), ("y", 4.0)]
    assert point_counts(df, "g", "v").filter(F.col("n") > 1).count() == 0


@pytest.mark.parametrize("n_rows", [999, 1000, 1001])
def test_hash_sample_size_and_choice(spark, n_rows):
    df = spark.range(n_rows).withColumnRenamed("id", "k")
    got = [r.k for r in hash_sample(df, "k", 1000).collect()]
    assert len(got) == min(n_rows, 1000)
    want = sorted(range(n_rows), key=lambda k: (hashlib.md5(f"42:{k}".encode()).hexdigest(), k))
    assert got == want[:1000]


def test_least_squares_line(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 13, 300).astype(float)
    y = 3 + 2 * x + rng.normal(size=300)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    line = least_squares_line(df, "x", "y").first()
    slope, intercept = np.polyfit(x, y, 1)
    assert line.slope == pytest.approx(slope) and line.intercept == pytest.approx(intercept)
    assert line.r2 == pytest.approx(np.corrcoef(x, y)[0, 1] ** 2)
    flat = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert tuple(least_squares_line(flat, "x", "y").first()) == (None, None, None)
