"""Property tests against plain-Python versions of the same rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewright.functions.dates import lenient_date
from tablewright.operators.changes import merge_changes

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?", t, flags=re.S):
        return None
    try:
        return dt.date.fromisoformat(t[:10])
    except ValueError:
        return None


date_texts = st.one_of(
    st.none(),
    st.builds(lambda y, m, d, tail, pad: " " * pad + f"{y:04d}-{m:02d}-{d:02d}" + tail + " " * pad,
              st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32),
              st.sampled_from(["", "T10:00:00Z", " 12:00", "x", "T"]), st.integers(0, 2)),
    st.text(max_size=12))


@SETTINGS
@given(st.lists(date_texts, min_size=1, max_size=30))
def test_lenient_date_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(lenient_date("s")).collect()]
    assert got == [python_date(t) for t in texts]


changes = st.lists(st.tuples(st.integers(0, 8), st.sampled_from(["upsert", "delete"]),
                             st.integers(0, 5)), max_size=25)


@SETTINGS
@given(st.sets(st.integers(0, 8), max_size=6), changes)
def test_merge_matches_replay(spark, existing, feed):
    table = [(k, f"base{k}") for k in sorted(existing)]
    rows = [(uid, k, op, f"u{uid}", ts) for uid, (k, op, ts) in enumerate(feed)]
    state = dict(table)
    for uid, k, op, val, ts in sorted(rows, key=lambda r: (r[4], r[0])):
        if op == "delete":
            state.pop(k, None)
        else:
            state[k] = val
    t = spark.createDataFrame(table, "order_id int, val string")
    f = spark.createDataFrame(rows, "update_id int, order_id int, op string, val string, ts int")
    got = sorted(tuple(r) for r in merge_changes(t, f, "order_id", ["ts", "update_id"]).collect())
    assert got == sorted(state.items())


values = st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1,
                  max_size=40)


@SETTINGS
@given(values, st.integers(1, 12))
def test_histogram_accounts_for_every_value(spark, xs, bins):
    from tablewright.operators.stats import equal_width_histogram
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    hist = sorted(equal_width_histogram(df, "x", bins).collect())
    present = [x for x in xs if x is not None]
    assert [h.bin for h in hist] == list(range(1, bins + 1))
    assert sum(h.n for h in hist) == len(present)
    if present and max(present) > min(present):
        assert hist[-1].n >= 1
        # Edges are lo0 + k * width, which can miss a value by a rounding step.
        tol = 1e-9 * (max(present) - min(present))
        for x in present:
            inside = [h for h in hist if h.lo - tol <= x <= h.hi + tol]
            assert inside
