import datetime as dt
from fractions import Fraction

from pyspark.sql import functions as F


from tablewright.functions.dates import lenient_date, utc_date
from tablewright.functions.hashing import in_holdout, seeded_md5
from tablewright.functions.numbers import (display_number, exact_mean, exact_var_pop, parse_display_number, truncated_mean,
                                           whole, whole_or_zero)
from tablewright.functions.text import (contains_any_folded, contains_folded, equals_folded,
                                        starts_with_folded)


def test_folded_matching(spark):
    df = spark.createDataFrame([("Limão e sal",), ("LIMAO",), (None,), ("lima",), (" Cesar",),
                                ("Çarla",), ("carla",)], "t string")
    rows = df.select("t", contains_folded("t", "limao").alias("c"),
                     starts_with_folded("t", "C").alias("p"),
                     equals_folded("t", "limão").alias("e"),
                     contains_any_folded("t", ["sal", "lima"]).alias("a")).collect()
    got = {r.t: (r.c, r.p, r.e, r.a) for r in rows}
    assert got["Limão e sal"] == (True, False, False, True)
    assert got["LIMAO"] == (True, False, True, True)
    assert got[None] == (None, None, None, None)
    assert got[" Cesar"][1] is False  # a leading space is not trimmed
    assert got["Çarla"][1] is True and got["carla"][1] is True


def test_whole_numbers(spark):
    df = spark.createDataFrame([("2.0",), ("abc",), ("3000000000",), ("-2.7",), (None,)], "s string")
    got = [r[0] for r in df.select(whole("s")).collect()]
    assert got == [2, None, 3_000_000_000, -2, None]
    doubles = spark.createDataFrame([(3e9,), (None,), (float("nan"),), (7.9,)], "d double")
    assert [r[0] for r in doubles.select(whole_or_zero("d")).collect()] == [3_000_000_000, 0, 0, 7]


def test_lenient_date(spark):
    cases = [("2021-03-04", dt.date(2021, 3, 4)), ("  2021-03-04  ", dt.date(2021, 3, 4)),
             ("2021-03-04T10:11:12Z", dt.date(2021, 3, 4)), ("2021-03-04 10:11", dt.date(2021, 3, 4)),
             ("2021-02-30", None), ("unknown", None), (None, None), ("2021-3-4", None),
             ("2021-03-04x", None), ("", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    assert [r[0] for r in df.select(lenient_date("s")).collect()] == [w for _, w in cases]


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2022, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t")).first()[0] == dt.date(2022, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_display_number_round_trip(spark):
    df = spark.createDataFrame([(1234567.5,), (0.125,), (0.135,), (999.995,)], "x double")
    texts = [r[0] for r in df.select(display_number("x")).collect()]
    assert texts[0] == "1,234,567.50" and texts[1] == "0.12"
    back = [r[0] for r in df.select(parse_display_number(display_number("x"))).collect()]
    assert back[0] == 1234567.5


def test_exact_variance_matches_fractions(spark):
    xs = [3_000_000_000, 1, 7, 7, 123_456_789_012, None]
    df = spark.createDataFrame([(x,) for x in xs], "x bigint")
    got = df.agg(exact_var_pop("x")).first()[0]
    vals = [x for x in xs if x is not None]
    mean = Fraction(sum(vals), len(vals))
    want = sum((Fraction(x) - mean) ** 2 for x in vals) / len(vals)
    assert abs(Fraction(got) - want) < Fraction(1, 10**9)


def test_seeded_hash_and_holdout(spark):
    df = spark.createDataFrame([(7,), (8,)], "k bigint")
    import hashlib
    got = [r[0] for r in df.select(seeded_md5("k")).collect()]
    assert got == [hashlib.md5(b"42:7").hexdigest(), hashlib.md5(b"42:8").hexdigest()]
    many = spark.range(20000).select(in_holdout("id").alias("h"))
    share = many.filter("h").count() / 20000
    assert 0.18 < share < 0.22


def test_means_and_variance_stay_exact_in_large_groups(spark):
    df = spark.range(20_000_001).select(F.lit(3_000_000_001).alias("x"), (F.col("id") % 2 * 4_000_000_001).alias("y"))
    mean, cut, variance, spread = df.agg(exact_mean("x"), truncated_mean("x"), exact_var_pop("x"), exact_var_pop("y")).first()
    n, ones = 20_000_001, 10_000_000
    assert (mean, cut, variance) == (3_000_000_001, 3_000_000_001, 0)
    assert abs(Fraction(spread) - Fraction(4_000_000_001**2 * ones * (n - ones), n**2)) < Fraction(1, 10**9)


def test_whole_cuts_and_dates_end_where_the_text_does(spark):
    df = spark.createDataFrame([(2.9999999, "2021-03-04\n"), (-2.9999999, "2021-03-04")], "x double, d string")
    got = [tuple(r) for r in df.select(whole("x"), lenient_date("d")).collect()]
    assert got == [(2, None), (-2, dt.date(2021, 3, 4))]
