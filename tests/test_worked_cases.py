"""Restaurant queries on one small chain, with answers worked out by hand.

All rows are made up for the tests. They hold missing values, references to
nothing, equal prices and several spellings of one text.
"""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from tablewright.plans.restaurant import changes, joins, lookups, reports
from tests.helpers import D, diner_row, menu_row, order_row, staff_row, write_tables

M = lambda text: Decimal(text)
JAN, FEB, JUL = dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 7, 6)


@pytest.fixture(scope="module")
def chain(spark):
    return write_tables(spark, tempfile.mkdtemp(prefix="tw-chain-"), {
        "menu_products": [
            menu_row(1, M("25.00"), "A", "Prato Principal"), menu_row(2, M("30.00"), "B", "prato principal"), menu_row(3, M("30.00"), "C", None),
            menu_row(4, None, "D", "Entrada"), menu_row(5, M("20.00"), "E", "Entrada"), menu_row(6, M("10.00"), "F", "Entrada")],
        "menu_details": [
            (1, 1, "Carne, sal", "Forn A"), (2, 1, "FRANGO", "forn a"), (3, 2, "peixe", None), (4, None, "câRné", "Forn A"),
            (5, 9, None, None), (6, 5, "ovo", "Outro")],
        "diners": [diner_row(1, name="Carla"), diner_row(2, name="Çelik"), diner_row(3, name=" Caio"), diner_row(4, name=None), diner_row(5, name="bia")],
        "staff": [staff_row(4, "111", salary=M("3000.00")), staff_row(5, "111", salary=M("3000.01")), staff_row(6, None, salary=None)],
        "restaurant_orders": [
            order_row(1, 1, 4, 1, qty=2), order_row(2, 1, 4, 2, status="pendente"), order_row(3, 2, 5, 4, qty=3, status="concluido", date=JUL),
            order_row(4, None, 4, 5, status=None, date=None), order_row(5, 9, 4, 9, status="Cancelado", date=dt.date(2024, 2, 1)),
            order_row(6, 3, None, 3, qty=None, status="Concluído", date=FEB), order_row(7, 5, 9, 1, status="", date=JAN)]})


@pytest.mark.parametrize("query, key, wanted", [
    (lookups.details_with_ingredient, "detail_id", [1, 4]),
    (lookups.details_with_any_ingredient, "detail_id", [1, 2, 4]),
    (lambda s, f: lookups.main_course_page(s, f, offset=1), "product_id", [2]),
    (lookups.staff_pending_orders, "order_id", [1, 2]),
    (lookups.orders_not_completed, "order_id", [1, 2, 5, 7]),
    (lookups.orders_for_products, "order_id", [1, 4, 6, 7]),
    (lookups.diners_name_prefix, "diner_id", [1, 2]),
    (lookups.menu_price_band, "product_id", [1, 2, 3, 5]),
    (lookups.cancelled_orders, "order_id", [4]),
    (lookups.orders_before_date, "order_id", [1, 2, 5, 6, 7]),
    (joins.product_ingredients, "detail_id", [1, 2, 3, 6]),
    (joins.orders_with_diner, "order_id", [1, 2, 3, 6, 7]),
    (joins.orders_with_diner_and_staff, "order_id", [1, 2, 3]),
    (joins.diners_without_orders, "diner_id", [4]),
    (reports.single_order_diners, "diner_id", [2, 3, 5]),
])
def test_rows_that_are_found(spark, chain, query, key, wanted):
    assert sorted(r[key] for r in query(spark, chain).collect()) == wanted


@pytest.mark.parametrize("query, columns, wanted", [
    (lookups.top_priced_products, ["product_id", "price_rank"], {(2, 1), (3, 1), (1, 3), (5, 4), (6, 5)}),
    (lookups.order_status_report, ["order_id", "status_report"], {
        (1, "Pendente"), (2, "pendente"), (3, "concluido"), (4, "Cancelado"), (5, "Cancelado"), (6, "Concluído"), (7, "")}),
    (lookups.staff_salary_band, ["staff_id", "band"], {(4, "Abaixo da média"), (5, "Acima da média"), (6, "Abaixo da média")}),
    (joins.order_star_join, ["order_id", "product_name", "unit_price"], {(1, "A", M("25.00")), (2, "B", M("30.00")), (3, "D", None)}),
    (reports.restaurant_headline_counts, None, {(7, 5, M("23"), M("10"), M("30"))}),
    (reports.category_mean_price, None, {("Prato Principal", M("25")), ("prato principal", M("30")), (None, M("30")), ("Entrada", M("15"))}),
    (reports.supplier_product_counts, None, {("Forn A", 2), (None, 2), ("Outro", 1)}),
    (reports.suppliers_with_several_products, None, {("Forn A", 2), (None, 2)}),
    (reports.diner_spend_summary, ["diner_id", "n_orders", "total_value", "last_order"], {
        (1, 2, M("80"), D), (2, 1, M("0"), JUL), (3, 1, M("0"), FEB), (4, 0, M("0"), None), (5, 1, M("25"), JAN)}),
    (reports.product_sales_ranking, ["product_id", "units", "revenue", "category_rank"], {
        (1, 3, M("75"), 1), (2, 1, M("30"), 2), (3, 0, M("0"), 1), (4, 3, None, 3), (5, 1, M("20"), 1), (6, 0, M("0"), 2)}),
    (reports.monthly_order_report, ["month", "orders", "completed", "pending", "cancelled", "other", "value"], {
        (JAN.replace(day=1), 3, 0, 2, 0, 1, M("105")), (FEB.replace(day=1), 2, 1, 0, 0, 1, M("0")),
        (JUL.replace(day=1), 1, 1, 0, 0, 0, M("0")), (None, 1, 0, 0, 1, 0, M("20"))}),
    (reports.staff_sales_summary, ["staff_id", "n_orders", "value"], {(4, 4, M("100")), (5, 1, M("0")), (6, 0, M("0"))}),
    (changes.update_staff_by_tax_id, ["staff_id", "role", "salary"], {
        (4, "Garçonete", M("2700")), (5, "Garçonete", M("2700")), (6, "role", None)}),
])
def test_values(spark, chain, query, columns, wanted):
    result = query(spark, chain)
    rows = result.select(columns or result.columns).collect()
    assert {tuple(r) for r in rows} == wanted and len(rows) == len(wanted)
