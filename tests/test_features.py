"""Model features and the regression checked against NumPy on the small tables."""

import hashlib

import numpy as np
import pytest

from tablewright.plans.video.features import (keyword_index_map, prepared_frame,
                                              train_comment_regression)


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    return prepared_frame(spark, sf001).toPandas()


def test_keyword_index_is_frequency_then_text(spark, sf001, prepared):
    table = keyword_index_map(spark, sf001).toPandas()
    ordered = table.sort_values(["n", "keyword"], ascending=[False, True], kind="mergesort")
    assert list(ordered["keyword_index"]) == [float(i) for i in range(len(table))]
    mapping = dict(zip(table["keyword"], table["keyword_index"]))
    assert all(mapping[k] == i for k, i in zip(prepared["keyword"], prepared["keyword_index"]))


def test_scaling_and_component(prepared):
    x = np.vstack(prepared["features"].to_numpy())
    scaled = np.vstack(prepared["features_normal"].to_numpy())
    sd = x.std(axis=0, ddof=1)
    want = np.where(sd > 0, x / np.where(sd > 0, sd, 1), 0.0)
    assert np.allclose(scaled, want, rtol=1e-9, atol=1e-12)
    values, vectors = np.linalg.eigh(np.cov(scaled, rowvar=False))
    top = vectors[:, np.argmax(values)]
    top = top if top[np.argmax(np.abs(top))] > 0 else -top
    assert np.allclose(prepared["pca"].to_numpy(), scaled @ top, rtol=1e-6, atol=1e-6)


def test_regression_matches_least_squares(spark, sf001, prepared):
    result = train_comment_regression(spark, sf001).first()
    test = np.array([hashlib.md5(f"42:{v}".encode()).hexdigest()[:4] >= "cccd"
                     for v in prepared["video_id"]])
    x = np.vstack(prepared["features_normal"].to_numpy())
    y = prepared["comments"].to_numpy(dtype=float)
    design = np.hstack([np.ones((len(x), 1)), x])
    coef, *_ = np.linalg.lstsq(design[~test], y[~test], rcond=None)
    pred = design[test] @ coef
    sse = ((y[test] - pred) ** 2).sum()
    sst = ((y[test] - y[test].mean()) ** 2).sum()
    assert result.train_rows == int((~test).sum()) and result.test_rows == int(test.sum())
    assert result.train_rows + result.test_rows == len(prepared)
    assert result.r2 == pytest.approx(1 - sse / sst, rel=1e-6, abs=1e-9)
    assert result.rmse == pytest.approx(np.sqrt(sse / test.sum()), rel=1e-6)
