"""Raw CSV exports against a character-by-character reader, and appended orders."""

import datetime as dt
import re

import pytest

from tablewright.plans.restaurant.changes import append_new_orders
from tablewright.plans.video.exports import comment_csv_quarantine, split_records, video_csv_ingest
from tablewright.sources.tables import Tables

NUMBER = re.compile(r"-?(\d+|\d{1,3}(,\d{3})+)(\.\d+)?", re.ASCII)


def plain_fields(record):
    """The fields of a record, or None if a quote is not closed properly."""
    fields, at = [], 0
    while True:
        if record[at:at + 1] == '"':
            text, at = "", at + 1
            while True:
                if at >= len(record):
                    return None
                if record[at] != '"':
                    text, at = text + record[at], at + 1
                elif record[at + 1:at + 2] == '"':
                    text, at = text + '"', at + 2
                else:
                    break
            at += 1
            if record[at:at + 1] not in ("", ","):
                return None
        else:
            end = record.find(",", at)
            end = len(record) if end < 0 else end
            text, at = record[at:end] or None, end
        fields.append(text)
        if at >= len(record):
            return fields
        at += 1


def plain_reason(record, count, numbers, time=None):
    fields = plain_fields(record)
    if fields is None:
        return "quotes"
    if len(fields) != count:
        return "fields"
    index = (fields[0] or "").strip(" ")
    if not re.fullmatch("[0-9]+", index) or int(index) >= 2**63:
        return "number"
    if any((fields[i] or "").strip(" ") and not NUMBER.fullmatch(fields[i].strip(" ")) for i in numbers):
        return "number"
    if time and fields[time]:
        if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z", fields[time], re.ASCII):
            return "time"
        try:
            dt.datetime.fromisoformat(fields[time][:19])
        except ValueError:
            return "time"
    return None


def test_video_records_are_typed_or_set_aside(spark, sf001, scratch):
    records = {r.record_id: r.record for r in spark.read.parquet(f"{sf001}/video_exports.parquet").collect()}
    got = {r.record_id: r for r in video_csv_ingest(spark, sf001, scratch).collect()}
    assert got.keys() == records.keys() and len({r.reason for r in got.values()}) == 4
    for i, record in records.items():
        assert got[i].reason == plain_reason(record, 8, (5, 6, 7)), record
        want = plain_fields(record) if got[i].reason is None else [None] * 8
        number = lambda x: float(x.replace(",", "")) if x and x.strip(" ") else None
        assert tuple(got[i])[1:9] == (want[0] and int(want[0]), *want[1:5], *map(number, want[5:])), record


def test_unreadable_comment_records_keep_their_text(spark, sf001, scratch):
    records = {r.record_id: r.record for r in spark.read.parquet(f"{sf001}/comment_exports.parquet").collect()}
    reasons = {i: (r, plain_reason(r, 6, (3, 4), 5)) for i, r in records.items()}
    got = {r.record_id: (r.record, r.reason) for r in comment_csv_quarantine(spark, sf001, scratch).collect()}
    assert got == {i: r for i, r in reasons.items() if r[1]}


@pytest.mark.parametrize("record", ["", ",", '""', '"', 'a"b,c', '"a""b",', '"a"b', ",,", '"a,\n""",x', '"a","'])
def test_fields_of_odd_records(spark, record):
    df = spark.createDataFrame([(1, record)], "record_id long, record string")
    row = split_records(df, ["row_index", "b"], []).first()
    want = plain_fields(record)
    assert (row.reason == "quotes") == (want is None)
    if want and len(want) == 2:
        assert [row.row_index, row.b] == want


def test_new_orders_are_appended_once(spark, sf0001, scratch):
    old = {r.order_id: r for r in Tables(spark, sf0001).restaurant_orders.collect()}
    feed = {r.update_id: r for r in Tables(spark, sf0001).order_updates.collect() if r.op == "upsert" and r.order_id not in old}
    new = sorted(feed.values(), key=lambda r: (r.changed_at, r.update_id))
    for _ in range(2):
        got = {r.order_id: r for r in append_new_orders(spark, sf0001, scratch).collect()}
        assert len(got) == len(old) + len(new) and all(got[i] == r for i, r in old.items())
        assert [tuple(got[max(old) + n + 1])[1:] for n in range(len(new))] == [
            (r.diner_id, r.staff_id, r.product_id, r.quantity, r.price, r.order_date, r.status) for r in new]
