"""Order history, merged diners, validated loading, tags and comment sentiment on small cases.

All rows are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright.plans.restaurant import changes, integrity
from tablewright.plans.video.reports import tag_list
from tablewright.plans.video.sentiment import label_comment_sentiment
from tablewright.sources.tables import ORDER_COLUMNS, Tables
from tests.helpers import D, diner_row, menu_row, order_row, staff_row, write_tables


def test_history_of_one_order_with_most_changes(spark, scratch):
    at = [dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i) for i in range(3000)]
    feed = [(i, 7, "delete" if i % 100 == 99 else "upsert", 1, 1, 1, i, Decimal("1.00"), D, "x", at[i])
            for i in range(3000)]
    write_tables(spark, scratch, {
        "restaurant_orders": [order_row(7, 1, 1, 1, qty=-1), order_row(8, 1, 1, 1)],
        "order_updates": feed + feed[:50] + [(9000, 9, "delete", 1, 1, 1, 0, Decimal("1.00"), D, "x", at[0])]})
    rows = changes.order_history(spark, scratch).orderBy("order_id", "version").collect()
    assert [r.order_id for r in rows].count(8) == 1 and all(r.order_id != 9 for r in rows)
    states = [r for r in rows if r.order_id == 7]
    assert [r.version for r in states] == list(range(1, 2972))
    assert [r.quantity for r in states] == [-1] + [i for i in range(3000) if i % 100 != 99]
    assert [r.valid_to for r in states] == [at[0]] + [at[i + 1] for i in range(2999) if i % 100 != 99]


def test_open_states_are_the_merged_orders(spark, sf001):
    states = changes.order_history(spark, sf001).where("valid_to IS NULL").select(ORDER_COLUMNS)
    merged = changes.merged_orders(spark, sf001)
    assert states.exceptAll(merged).isEmpty() and merged.exceptAll(states).isEmpty()


def test_diners_merge_through_chains(spark, scratch):
    write_tables(spark, scratch, {
        "diners": [diner_row(1, "a@x", tax_id="1"), diner_row(5, "b@x", tax_id="1"), diner_row(3, "B@X", tax_id="2"),
                   diner_row(4, "c@x", tax_id=""), diner_row(6, None, tax_id=""), diner_row(7, "c@x ", tax_id=None),
                   diner_row(2, "é@x", tax_id="9"), diner_row(8, "E@x", tax_id="2")],
        "restaurant_orders": [order_row(1, 8, 1, 1), order_row(2, None, 1, 1), order_row(3, 77, 1, 1)]})
    got = changes.merge_duplicate_diners(spark, scratch, orders_out=f"{scratch}/moved").collect()
    assert {r.diner_id: r.person_id for r in got} == {1: 1, 2: 1, 3: 1, 5: 1, 8: 1, 4: 4, 6: 6, 7: 7}
    moved = spark.read.parquet(f"{scratch}/moved")
    assert {r.order_id: r.diner_id for r in moved.collect()} == {1: 1, 2: None, 3: 77}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_loaded_tables_break_no_rule(spark, data_root, scratch, tables):
    folder = f"{data_root}/{tables}"
    verdicts = integrity.load_restaurant_tables(spark, folder, f"{scratch}/loaded")
    for name in integrity.PRIMARY_KEYS:
        rows = getattr(Tables(spark, folder), name)
        loaded = spark.read.parquet(f"{scratch}/loaded/accepted/{name}")
        assert loaded.exceptAll(rows).isEmpty()
        assert verdicts.where(F.col("table_name") == name).count() == rows.count()
        assert verdicts.where((F.col("table_name") == name) & F.col("accepted")).count() == loaded.count()
        loaded.write.parquet(f"{scratch}/again/{name}.parquet")
    assert integrity.integrity_violations(spark, f"{scratch}/again").where("rule <> 'primary_key'").isEmpty()


def test_rows_of_rejected_parents_are_rejected(spark, scratch):
    write_tables(spark, scratch, {
        "staff": [staff_row(1, "111", "a@x"), staff_row(2, "112", "A@x"), staff_row(3, None), staff_row(4, "112", "d@x")],
        "diners": [diner_row(1), diner_row(2, name=None)],
        "menu_products": [menu_row(1), menu_row(2, price=None)],
        "menu_details": [(1, 1, "a", "F"), (2, 2, "b", "F"), (3, None, "c", "F" * 256)],
        "restaurant_orders": [order_row(1, 1, 1, 1), order_row(2, 2, 1, 1), order_row(3, None, 2, None),
                              order_row(4, None, None, None)]})
    got = integrity.load_restaurant_tables(spark, scratch, f"{scratch}/loaded").where("accepted").collect()
    assert {(r.table_name, r.row_id) for r in got} == {
        ("staff", 1), ("diners", 1), ("menu_products", 1), ("menu_details", 1),
        ("restaurant_orders", 1), ("restaurant_orders", 4)}
    reasons = {r.staff_id: r.reasons for r in spark.read.parquet(f"{scratch}/loaded/rejected/staff").collect()}
    assert reasons == {2: ["unique: email"], 3: ["not_null: tax_id"], 4: ["unique: tax_id"]}


@pytest.mark.parametrize("text, tags", [
    ("[none]", None), ("", []), ("a", ["a"]), ("|a||A |", ["a", "A "]), ('"a|b"|c', ["a|b", "c"]),
    ('x|"say ""hi"""', ["x", 'say "hi"']), ('""|"""|"', ['"|']), ('"open|b', ['"open', "b"]), ('a"b"|c', ['a"b"', "c"]),
    ('"a\n"|b\n', ["a\n", "b\n"]), (None, None)])
def test_tags(spark, text, tags):
    assert spark.createDataFrame([(text,)], "t string").select(tag_list(F.col("t"))).first()[0] == tags


def test_sentiment_is_learnt_from_labelled_comments(spark, scratch):
    words = {0.0: "bad awful", 1.0: "plain usual", 2.0: "good great"}
    rows = [(i, "v", f"{words[float(i % 3)]} {i}", 0.0, float(i % 3) if i % 5 else None, None) for i in range(600)]
    rows += [(600, "v", "", 0.0, None, None), (601, "v", None, 0.0, 1.0, None), (602, "v", "good", 0.0, 7.0, None)]
    write_tables(spark, scratch, {"video_comments": rows})
    got = {r.row_index: r.predicted for r in label_comment_sentiment(spark, scratch, f"{scratch}/out").collect()}
    assert set(got) == set(range(601)) | {602} and None not in got.values()
    assert all(got[i] == i % 3 for i in range(600)) and got[602] == 2
    assert spark.read.parquet(f"{scratch}/out/accuracy").first().accuracy == 1.0


def test_sentiment_without_labels_is_neutral(spark, scratch):
    write_tables(spark, scratch, {"video_comments": [(1, "v", "hm", 0.0, None, None)]})
    assert [r.predicted for r in label_comment_sentiment(spark, scratch, f"{scratch}/out").collect()] == [1]
