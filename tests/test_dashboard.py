"""The one-run dashboard data equals the six chart queries run one by one."""

import pytest

from tablewright.plans.shop import dashboard as D


def test_dashboard_matches_chart_queries(spark, sf001, scratch):
    data = D.shop_dashboard_data(spark, sf001, out=scratch + "/dash").toPandas()
    charts = dict(tuple(data.groupby("chart")))
    assert set(charts) == {"price_histogram", "price_rating_points", "correlation_matrix",
                           "top_brands", "season_shares", "review_trend"}
    hist = D.shop_price_histogram(spark, sf001).toPandas().sort_values("bin")
    got = charts["price_histogram"].assign(bin=lambda d: d.label.astype(int)).sort_values("bin")
    assert list(got.n) == list(hist.n) and got.x.tolist() == pytest.approx(hist.lo.tolist())
    points = D.shop_price_rating_points(spark, sf001).count()
    assert len(charts["price_rating_points"]) == points
    assert charts["price_rating_points"].n.sum() == D.complete_products(spark, sf001).count()
    corr = {f"{r.a}|{r.b}": r.r for r in D.shop_correlation_matrix(spark, sf001).collect()}
    for label, value in zip(charts["correlation_matrix"].label, charts["correlation_matrix"].y):
        assert (value != value and corr[label] is None) or value == pytest.approx(corr[label])
    brands = [(r.brand, r.mean_rating) for r in D.top_brands_by_rating(spark, sf001).collect()]
    assert sorted(zip(charts["top_brands"].label, charts["top_brands"].y)) == sorted(brands)
    shares = {r.season: r.share for r in D.season_shares(spark, sf001).collect()}
    assert dict(zip(charts["season_shares"].label, charts["season_shares"].y)) == shares
    trend = D.shop_review_trend(spark, sf001).first()
    row = charts["review_trend"].iloc[0]
    assert row.x == pytest.approx(trend.slope) and row.y == pytest.approx(trend.intercept)
