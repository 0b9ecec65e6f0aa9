"""Forecasts and recommendations on small tables made up for the tests."""

import datetime as dt

import pytest

from tablewright.plans.restaurant.outlook import forecast_dish_demand, recommend_dishes
from tests.helpers import menu_row, order_row, write_tables

DAY = dt.date(2024, 7, 6)
before = lambda days: DAY - dt.timedelta(days)


def folder(spark, scratch, products, orders):
    rows = [order_row(i, diner, 1, product, qty, date=date) for i, (diner, product, qty, date) in enumerate(orders)]
    return write_tables(spark, scratch, {"menu_products": [menu_row(p) for p in products], "restaurant_orders": rows})


def test_steady_sales_are_forecast_to_go_on(spark, scratch):
    orders = [(1, 1, 2, before(n)) for n in range(1, 61)]
    orders += [(1, 2, None, before(3)), (1, 3, 50, DAY), (1, 3, 50, None), (None, 9, 5, before(1))]
    got = {(r.product_id, r.week_start): r.units for r in
           forecast_dish_demand(spark, folder(spark, scratch, [1, 2, 3], orders)).collect()}
    weeks = [DAY + dt.timedelta(7 * n) for n in range(4)]
    assert got == {(p, w): pytest.approx(14 if p == 1 else 0) for p in (1, 2, 3) for w in weeks}


def test_late_sales_count_more(spark, scratch):
    orders = [(1, 1, 7, before(1)), (1, 2, 7, before(11))]
    got = {r.product_id: r.units for r in
           forecast_dish_demand(spark, folder(spark, scratch, [1, 2], orders), weeks=1, half_life=10).collect()}
    assert got[1] == pytest.approx(2 * got[2])


def test_dishes_that_go_together_come_before_popular_ones(spark, scratch):
    # Products 7 and 8 are ordered together by 40 of 141 diners; 1 and 2 have 50 diners each; diner 500 has only 7.
    orders = [(d, p, 1, before(9)) for d in range(40) for p in (7, 8)]
    orders += [(d, 1 + d // 150, 1, before(9)) for d in range(100, 200)]
    orders += [(500, 7, 1, before(1)), (500, 7, None, before(2)), (500, 8, 1, DAY), (500, 8, 1, None), (None, 3, 1, before(1)),
               (500, 99, 1, before(1)), (600, 99, 1, before(1))]
    got = {}
    for r in recommend_dishes(spark, folder(spark, scratch, [1, 2, 3, 4, 7, 8], orders)).orderBy("diner_id", "rank").collect():
        got.setdefault(r.diner_id, []).append((r.rank, r.product_id))
    ranked = lambda *products: list(enumerate(products, start=1))
    assert got[500] == ranked(8, 1, 2, 3, 4)
    assert got[0] == ranked(1, 2, 3, 4)
    assert got[100] == ranked(2, 7, 8, 3, 4)
    assert len(got) == 141


def test_nothing_known_recommends_nothing(spark, scratch):
    path = folder(spark, scratch, [1, 2], [(1, 1, 1, DAY)])
    assert recommend_dishes(spark, path).collect() == []
    assert {r.units for r in forecast_dish_demand(spark, path).collect()} == {0.0}


def test_gains_are_added_up_where_the_diners_are(spark, scratch, capsys):
    orders = [(d, p, 1, before(9)) for d in range(40) for p in (7, 8)]
    recommend_dishes(spark, folder(spark, scratch, [1, 2, 7, 8], orders)).explain()
    steps = capsys.readouterr().out.splitlines()
    added = next(i for i, step in enumerate(steps) if "functions=[sum(gain" in step)
    assert "partial_sum(gain" in steps[added + 1]  # no exchange between the two
