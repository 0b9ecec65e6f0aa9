import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright.plans.restaurant import changes, integrity, joins, lookups, reports, schema, views
from tablewright.sources.files import VersionedDataset
from tests.helpers import D, diner_row, menu_row, order_row, staff_row, write_tables


@pytest.fixture()
def planted(spark, scratch):
    """Two NULL emails, a NULL reference, an orphan reference and a repeated key (made up)."""
    return write_tables(spark, scratch, {
        "staff": [staff_row(1, "111", None), staff_row(2, "222", None), staff_row(3, "333", "a@x")],
        "diners": [diner_row(1, "d@x"), diner_row(2, "D@X "), diner_row(3, None)],
        "menu_products": [menu_row(1), menu_row(1, name="Outro"), menu_row(2)],
        "menu_details": [(1, 1, "carne", "Forn A"), (2, None, "frango", "Forn B")],
        "restaurant_orders": [order_row(1, 1, 1, 1), order_row(2, None, 3, 2),
                              order_row(3, 99, 3, 2)],
    })


def test_planted_violations(spark, planted):
    report = integrity.integrity_violations(spark, planted).collect()
    got = {(r.rule, r.table_name, r.column_name, r.row_id, r.value) for r in report}
    assert got == {
        ("primary_key", "menu_products", "product_id", None, "1"),
        ("foreign_key", "restaurant_orders", "diner_id", 3, "99"),
    }


def test_unique_ignores_case_and_accents_not_spaces(spark, scratch):
    folder = write_tables(spark, scratch, {
        "staff": [staff_row(1, "1", "Jose@x"), staff_row(2, "2", "josé@X"),
                  staff_row(3, "3", " jose@x")],
        "diners": [diner_row(1)], "menu_products": [menu_row(1)], "menu_details": [],
        "restaurant_orders": []})
    got = {(r.row_id, r.value) for r in integrity.check_unique(spark, folder).collect()}
    assert got == {(1, "Jose@x"), (2, "josé@X")}


def test_validated_write_is_refused(spark, planted, scratch):
    with pytest.raises(integrity.IntegrityError):
        integrity.write_validated_tables(spark, planted, scratch + "/out")
    assert spark.read.parquet(scratch + "/out/_violations").count() == 2


def test_delete_restricted(spark, planted):
    blocked = integrity.check_delete_restrict(spark, planted, ["111", "222"]).collect()
    assert [(r.staff_id, r.n_orders) for r in blocked] == [(1, 1)]
    left = changes.delete_staff_restricted(spark, planted, ["111", "222"])
    assert sorted(r.staff_id for r in left.collect()) == [1, 3]


def test_ingredient_function_cardinality(spark, scratch):
    folder = write_tables(spark, scratch, {
        "menu_details": [(1, 1, "um", "F"), (2, 2, "dois", "F"), (3, 2, "outro", "F")],
        "menu_products": [menu_row(1), menu_row(2), menu_row(3)],
        "staff": [], "diners": [], "restaurant_orders": []})
    views.register_inputs(spark, folder, prefix="t_")
    fn = views.register_ingredient_function(spark, "t_menu_details")
    assert spark.sql(f"SELECT {fn}(1), {fn}(3)").first() == ("um", None)
    with pytest.raises(Exception):
        spark.sql(f"SELECT {fn}(2)").collect()
    lookup = {r.product_id: (r.matches, r.ingredients)
              for r in views.product_ingredient_lookup(spark, folder).collect()}
    assert lookup == {1: (1, "um"), 2: (2, None), 3: (0, None)}


def test_mean_comparison_cases(spark, scratch):
    folder = write_tables(spark, scratch, {
        "staff": [staff_row(1, "1")], "diners": [diner_row(1)],
        "menu_products": [menu_row(1, Decimal("10.00")), menu_row(2, Decimal("10.01")),
                          menu_row(3, None)],
        "restaurant_orders": [order_row(1, 1, 1, 1), order_row(2, 1, 1, 1), order_row(3, 1, 1, 2),
                              order_row(4, 1, 1, 3), order_row(5, 7, 1, 1)],
        "menu_details": []})
    got = {r.order_id: r.verdict for r in views.order_vs_mean(spark, folder).collect()}
    assert got == {1: "Na média", 2: "Na média", 3: "Acima da média", 4: "Na média",
                   5: "Na média"}
    views.order_summary_view(spark, folder)
    fn = views.register_order_verdict_function(spark)
    sql = {r[0]: r[1] for r in spark.sql(
        f"SELECT order_id, {fn}(order_id) FROM order_summary").collect()}
    assert sql == {k: v for k, v in got.items() if k in sql}


def test_orderings(spark, sf0001):
    names = [(r.category, r.name) for r in lookups.menu_sorted_by_category(spark, sf0001).collect()]
    keys = [(c is not None, c.lower() if c else "") for c, _ in names]
    assert keys == sorted(keys)
    pend = [r.order_id for r in joins.diner_pending_orders(spark, sf0001).collect()]
    assert pend == sorted(pend, reverse=True)
    values = [r.order_value for r in joins.order_line_totals(spark, sf0001).collect()]
    present = [v for v in values if v is not None]
    assert present == sorted(present, reverse=True) and values[:len(present)] == present
    counts = [r.n_orders for r in reports.orders_per_diner(spark, sf0001).collect()]
    assert counts == sorted(counts, reverse=True)


def test_status_changes(spark, sf0001):
    cutoff = dt.date(2024, 7, 6)
    done = changes.complete_orders_before_date(spark, sf0001, cutoff)
    before = done.filter(F.col("order_date") < F.lit(cutoff))
    assert before.filter(F.col("status").eqNullSafe("Concluído")).count() == before.count()
    assert done.count() == changes.Tables(spark, sf0001).restaurant_orders.count()
    cancelled = changes.cancel_orders(spark, sf0001, [6, 10**12])
    assert cancelled.filter("order_id = 6").first().status is None


def test_backup_is_not_refreshed(spark, sf0001, sf001, scratch):
    first = changes.backup_orders(spark, sf0001, backup_path=scratch + "/b").count()
    again = changes.backup_orders(spark, sf001, backup_path=scratch + "/b").count()
    assert first == again == changes.Tables(spark, sf0001).restaurant_orders.count()


def test_schema_creation_is_repeatable(spark, sf0001):
    one = sorted(tuple(r) for r in schema.create_restaurant_schema(spark, sf0001, "tw_test_db").collect())
    two = sorted(tuple(r) for r in schema.create_restaurant_schema(spark, sf0001, "tw_test_db").collect())
    assert one == two
    assert ("staff", "salary", 9, "decimal(10,2)", False) in one
    assert spark.table("tw_test_db.staff").count() == 0


def test_merge_writes_versions(spark, sf0001, scratch):
    a = changes.apply_order_updates(spark, sf0001, target=scratch + "/orders")
    b = changes.apply_order_updates(spark, sf0001, target=scratch + "/orders")
    assert VersionedDataset(spark, scratch + "/orders").committed_versions() == [1, 2]
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert VersionedDataset(spark, scratch + "/orders").read(1).count() == a.count()


def test_new_ids_are_consecutive(spark, sf001):
    ids = sorted(r.new_order_id for r in changes.assign_order_ids(spark, sf001).collect())
    top = changes.Tables(spark, sf001).restaurant_orders.agg(F.max("order_id")).first()[0]
    assert ids == list(range(top + 1, top + 1 + len(ids)))


def test_new_ids_start_at_one_without_orders(spark, scratch):
    feed = [(i, 100 - i, "upsert", 1, 1, 1, 1, None, D, None, dt.datetime(2024, 1, 1)) for i in (5, 3, 4)]
    write_tables(spark, scratch, {"restaurant_orders": [], "order_updates": feed})
    assert sorted(map(tuple, changes.assign_order_ids(spark, scratch).collect())) == [(3, 1), (4, 2), (5, 3)]


def test_validated_write_succeeds_on_clean_tables(spark, scratch):
    folder = write_tables(spark, scratch + "/in", {
        "staff": [staff_row(1, "111", "a@x")], "diners": [diner_row(1, "b@x")],
        "menu_products": [menu_row(1)], "menu_details": [(1, 1, "carne", "Forn A")],
        "restaurant_orders": [order_row(1, 1, 1, 1), order_row(2, None, None, None)]})
    report = integrity.write_validated_tables(spark, folder, scratch + "/out")
    assert report.count() == 0
    assert spark.read.parquet(scratch + "/out/restaurant_orders").count() == 2


def test_every_staff_member_is_a_candidate_by_default(spark, sf001):
    blocked = {r.staff_id: r.n_orders for r in integrity.check_delete_restrict(spark, sf001).collect()}
    orders = changes.Tables(spark, sf001).restaurant_orders
    staff_ids = {r.staff_id for r in changes.Tables(spark, sf001).staff.select("staff_id").collect()}
    want = {r.staff_id: r["count"] for r in orders.filter(F.col("staff_id").isin(list(staff_ids)))
            .groupBy("staff_id").count().collect()}
    assert blocked == want
    left = {r.staff_id for r in changes.delete_staff_restricted(spark, sf001).collect()}
    no_tax_id = {r.staff_id for r in changes.Tables(spark, sf001).staff.filter("tax_id IS NULL").collect()}
    assert left == set(want) | no_tax_id
