"""As-of joins, counts over spans, sales over time and order streams, on small cases and against plain loops.

All rows are made up for the tests.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright.operators.joins import join_asof
from tablewright.operators.windows import count_below, last_known
from tablewright.plans.restaurant import changes, sales
from tablewright.plans.restaurant.waits import count_parallel
from tablewright.plans.video import exports
from tablewright.sources.tables import SCHEMAS, table_path
from tablewright.streaming import comments as stream_comments
from tablewright.streaming import orders as stream_orders
from tests.helpers import D, menu_row, order_row, write_tables

T0 = dt.datetime(2024, 1, 1)


def test_latest_event_is_found_across_ranges(spark):
    rng = random.Random(1)
    # Most rows and events share one key; some have no key, no time or no event before them.
    keys = ["hot"] * 8 + ["cold", None]
    rows = [(i, rng.choice(keys), rng.choice([*range(60), None])) for i in range(900)]
    events = [(k, a, i) for i, (k, a) in enumerate({(rng.choice(keys), rng.choice([*range(10, 60, 3), None])) for _ in range(60)})]
    got = join_asof(spark.createDataFrame(rows, "id long, k string, at int"),
                    spark.createDataFrame(events, "k string, at int, v int"), "k", "at", "id")
    wanted = {}
    for i, key, at in rows:
        before = [(a, v) for k, a, v in events if None not in (k, a, key, at) and k == key and a <= at]
        wanted[i] = max(before)[1] if before else None
    assert {r["id"]: r["event"] and r["event"]["v"] for r in got.collect()} == wanted


def test_last_known_value_with_and_without_the_row_itself(spark):
    rows = spark.createDataFrame([("a", i, i if i % 7 == 0 else None) for i in range(200)] + [("b", 0, None)], "k string, n int, v int")
    for before in (False, True):
        got = {(r.k, r.n): r.known for r in last_known(rows, "k", ["n"], "v", "known", before).collect()}
        assert got == {("a", i): (i - before) // 7 * 7 if i - before >= 0 else None for i in range(200)} | {("b", 0): None}


def test_smaller_points_are_counted(spark):
    rng = random.Random(2)
    points = [(rng.choice("aaab"), rng.randint(0, 20)) for _ in range(500)]
    asked = [(i, rng.choice("aabc"), rng.randint(-1, 22)) for i in range(300)]
    got = count_below(spark.createDataFrame(points, "g string, v int"), spark.createDataFrame(asked, "id int, g string, v int"), ["g"], "v")
    assert {r.id: r.below for r in got.collect()} == {i: sum(h == g and w < v for h, w in points) for i, g, v in asked}


def test_parallel_spans_match_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for member in range(120):
        at = rng.choice([-100, rng.randint(0, 30)])
        for _ in range(rng.randint(1, 5)):  # spans of one member follow each other, some at once, some empty
            stop = at + rng.choice([0, 1, 5, 20])
            rows.append((len(rows), 1 if member % 4 else 2, member, at, stop))
            at = stop + rng.choice([0, 0, 3, 10])
        if rng.random() < 0.5:
            rows[-1] = (*rows[-1][:4], 10_000)
    got = count_parallel(spark.createDataFrame(rows, "id int, staff long, member long, start long, stop long"), "staff", "member")
    wanted = {i: len({n for _, t, n, b, e in rows if t == s and n != m and b < e and start < stop and b < stop and start < e})
              for i, s, m, start, stop in rows}
    assert {r.id: r.parallel for r in got.collect()} == wanted


def test_subtotals_tell_missing_values_from_totals(spark, scratch):
    orders = [order_row(1, 1, 5, 1, qty=2), order_row(2, 1, None, 1, qty=None), order_row(3, 1, 5, 2, qty=3, date=None), order_row(4, 1, 5, 9)]
    write_tables(spark, scratch, {"menu_products": [menu_row(1), menu_row(2, category=None)], "restaurant_orders": orders})
    got = {tuple(r)[:6]: tuple(r)[6:] for r in sales.order_value_subtotals(spark, scratch).collect()}
    month = D.replace(day=1)
    assert got[(False, False, False, None, None, None)] == (3, Decimal("50.00"))
    assert got[(False, False, True, None, None, None)] == (1, Decimal("0.00"))
    assert got[(True, False, False, None, None, None)] == (1, Decimal("30.00"))
    assert got[(True, True, True, "Entrada", month, 5)] == (1, Decimal("20.00"))
    for subset in {k[:3] for k in got}:
        assert sum(v[0] for k, v in got.items() if k[:3] == subset) == 3
    assert len({k[:3] for k in got}) == 8


def test_sales_of_seven_days_and_the_seven_before(spark, scratch):
    day = lambda n: D + dt.timedelta(days=n)
    orders = [order_row(i, 1, 1, 1, qty=q, date=day(n)) for i, (n, q) in enumerate([(0, 1), (6, 2), (6, None), (7, 4), (13, 8), (14, 16), (40, 0)])]
    orders += [order_row(90, 1, 1, 2, qty=5, date=D), order_row(91, 1, 1, 3, date=D), order_row(92, 1, 1, 1, date=None)]
    write_tables(spark, scratch, {"menu_products": [menu_row(1), menu_row(2, price=None)], "restaurant_orders": orders})
    got = {(r.product_id, (r.day - D).days): (r.units_7d, r.units_before, r.value_7d) for r in sales.dish_sales_momentum(spark, scratch).collect()}
    money = lambda n: Decimal(n * 10)
    assert got == {(1, 0): (1, 0, money(1)), (1, 6): (3, 0, money(3)), (1, 7): (6, 1, money(6)), (1, 13): (12, 3, money(12)),
                   (1, 14): (24, 6, money(24)), (1, 40): (0, 0, money(0)), (2, 0): (5, 0, None)}


def test_ingredients_are_counted_once_per_product(spark, scratch):
    write_tables(spark, scratch, {
        "menu_details": [(1, 1, "Limão, sal ,,LIMAO", "F"), (2, 1, "limao", "F"), (3, 2, "sal", "F"), (4, None, "Sal", "F"), (5, 3, None, "F")],
        "restaurant_orders": [order_row(1, 1, 1, 1, qty=2), order_row(2, 1, 1, 2, qty=None), order_row(3, 1, 1, 2, qty=3, date=None), order_row(4, 1, 1, 3)]})
    month = D.replace(day=1)
    assert sorted(map(tuple, sales.ingredient_demand(spark, scratch).collect()), key=str) == sorted(
        [("LIMAO", month, 1, 2), ("Sal", month, 2, 2), ("Sal", None, 1, 3)], key=str)


def change(update, order, op, minutes, status="Pendente", staff=1, qty=1):
    return (update, order, op, 1, staff, 1, qty, Decimal("10.00"), D, status, T0 + dt.timedelta(minutes=minutes))


def test_versions_are_compared_value_by_value(spark, scratch):
    write_tables(spark, scratch, {
        "restaurant_orders": [order_row(i, 1, 1, 1) for i in range(1, 6)],
        "order_updates": [change(1, 1, "delete", 1), change(2, 2, "upsert", 1, "pendente", qty=None), change(3, 3, "upsert", 1),
                          change(4, 8, "upsert", 1), change(5, 9, "upsert", 1), change(6, 9, "delete", 2), change(6, 9, "delete", 2)]})
    got = {r.order_id: (r.change, r.changed_columns) for r in changes.compare_order_versions(spark, scratch).collect()}
    assert got == {1: ("removed", None), 2: ("changed", ["quantity", "status"]), 8: ("added", None)}


def delivered(spark, scratch, records):
    rows = spark.createDataFrame(list(enumerate(records, 1)), "record_id long, record string")
    rows.write.mode("overwrite").parquet(table_path(scratch, "comment_exports"))


def test_a_delivery_is_added_once_and_joins_without_a_shuffle(spark, scratch):
    write_tables(spark, scratch, {"video_comments": [(1, "v", "old", 1.0, None, T0), (2, None, None, None, None, None)]})
    delivered(spark, scratch, ['1,v,new,5,1,', '7,w,"a, ""b""\n","1,234",2.0,2023-08-04T05:06:07.123Z', "7,x,later,,,", '8,"","",,,', "9,v,lost", "8,v,x,much,,"])
    first = exports.load_comment_delivery(spark, scratch, out=f"{scratch}/a", table="first_delivery", buckets=4)
    assert {r.row_index: tuple(r)[1:5] for r in first.collect()} == {
        1: ("v", "old", 1.0, None), 2: (None, None, None, None), 7: ("w", 'a, "b"\n', 1234.0, 2.0), 8: ("", "", None, None)}
    assert first.where("row_index = 7").select(F.unix_micros("commented_at")).first()[0] == 1691125567123000
    assert {r.record_id: r.reason for r in spark.read.parquet(f"{scratch}/a/quarantine").collect()} == {5: "fields", 6: "number"}
    again = exports.load_comment_delivery(spark, scratch, stored="first_delivery", out=f"{scratch}/b", table="second_delivery", buckets=4)
    assert again.exceptAll(first).isEmpty() and first.exceptAll(again).isEmpty()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = first.join(again, "video_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_types_are_worked_out_from_values(spark, scratch):
    records = ['1,v,2023-08-04,"1,234",1.5,2023-08-04T05:06:07Z', '2,"v, w",2023-02-28,-3,2,2023-08-04T05:06:07.5Z',
               "3,7, 2024-02-29 ,,x,", '4,"",2023-01-01,9,3,2023-08-04T05:06:07Z', "5,broken"]
    delivered(spark, scratch, records)
    got = exports.field_types(spark, scratch, "comment_exports", exports.COMMENT_FIELDS, 0.75).orderBy("position").collect()
    assert [tuple(r)[1:] for r in got] == [(1, "bigint", 4, 0), (2, "string", 4, 0), (3, "date", 4, 0), (4, "bigint", 3, 0),
                                           (5, "double", 4, 1), (6, "timestamp", 3, 0)]
    delivered(spark, scratch, [",,,,,"])
    assert {r.type for r in exports.field_types(spark, scratch, "comment_exports", exports.COMMENT_FIELDS, 0.9).collect()} == {"string"}


def arrive(spark, scratch, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(table_path(scratch, table))


def plain_time(at):
    return int((at.replace(tzinfo=None) - T0).total_seconds() // 60)


def test_late_comments_join_bursts_also_after_restarts(spark, scratch):
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    batches = [[("a", 0), ("a", 30), ("a", 91), ("b", 5), (None, 5), ("a", None)], [("a", 61), ("a", 0)], [("a", 60), ("c", 1)]]
    wanted = [{("a", 0, 30, 2), ("a", 91, 91, 1), ("b", 5, 5, 1)}, {("a", 0, 30, 3), ("a", 61, 91, 2), ("b", 5, 5, 1)},
              {("a", 0, 91, 6), ("b", 5, 5, 1), ("c", 1, 1, 1)}]
    for n, batch in enumerate(batches):
        arrive(spark, scratch, "video_comments", [(100 * n + i, v, "x", 1.0, 1.0, None if m is None else at(m)) for i, (v, m) in enumerate(batch)])
        for _ in range(2 if n == 1 else 1):  # a restart without new comments changes nothing
            got = stream_comments.comment_bursts_stream(spark, scratch, f"{scratch}/out", f"{scratch}/cp", buckets=3)
        assert {(r.video_id, plain_time(r.first_at), plain_time(r.last_at), r.n) for r in got.collect()} == wanted[n]


DAY = 24 * 60


@pytest.mark.parametrize("order", [1, -1])
def test_changes_are_followed_in_any_order_of_arrival(spark, scratch, order):
    feed = [change(1, 1, "upsert", 0), change(2, 1, "delete", 7 * DAY), change(3, 1, "delete", 7 * DAY), change(4, 1, "delete", 7 * DAY + 1),
            change(5, 2, "delete", 3), change(6, 2, "upsert", 3, "PENDENTE", staff=7), change(7, 2, "upsert", 9 * DAY, staff=8), change(7, 2, "upsert", 9 * DAY, staff=8),
            change(8, 3, "upsert", 0, "Concluído"), change(9, 3, "upsert", 5, None), change(10, 3, "upsert", 10 * DAY),
            change(11, 4, "upsert", 0), change(12, 4, "upsert", 8 * DAY, "Concluído"), change(13, 4, "upsert", 9 * DAY), change(14, 9, "delete", 17 * DAY)]
    deleted, overdue = set(), set()
    for part in [feed[:6], feed[6:11], feed[11:]][::order]:
        arrive(spark, scratch, "order_updates", part)
        deleted = {(r.update_id, r.upsert_id) for r in stream_orders.deleted_orders_stream(
            spark, scratch, f"{scratch}/d", f"{scratch}/dc", buckets=2).collect()}
        overdue = sorted((r.order_id, plain_time(r.pending_since), r.staff_id) for r in stream_orders.overdue_orders_stream(
            spark, scratch, f"{scratch}/o", f"{scratch}/oc", buckets=2).collect())
    assert deleted == {(2, 1), (3, 1), (4, None), (5, None), (14, None)}
    assert overdue == [(2, 3, 7), (4, 0, 1), (4, 9 * DAY, 1)]
