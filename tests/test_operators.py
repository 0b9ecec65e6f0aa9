import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.operators.changes import delete_where, merge_changes, update_where
from tablewright.operators.cleaning import drop_incomplete, drop_repeats, keep_first, null_profile
from tablewright.operators.joins import hot_keys, join_skewed
from tablewright.operators.ordering import page, top_k_ranked
from tablewright.operators.windows import consecutive_index, running_mean


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_top_k_ties_keep_exactly_k(spark):
    df = spark.createDataFrame([(1, 9.0), (2, 8.0), (3, 8.0), (4, 8.0), (5, None)], "id int, p double")
    got = [(r.id, r.rank) for r in top_k_ranked(df, "p", "id", 2).collect()]
    assert got == [(1, 1), (2, 2)]
    got = [(r.id, r.rank) for r in top_k_ranked(df, "p", "id", 4).collect()]
    assert got == [(1, 1), (2, 2), (3, 2), (4, 2)]
    assert top_k_ranked(df, "p", "id", 10).count() == 5


def test_page(spark):
    df = spark.range(20).withColumnRenamed("id", "k")
    assert [r.k for r in page(df, [F.col("k").desc()], 5, 2).collect()] == [14, 13]


@pytest.mark.parametrize("parts", [1, 7])
def test_running_mean_matches_brute_force(spark, parts):
    rnd = random.Random(3)
    data = []
    for i in range(400):
        group = "hot" if i % 3 else rnd.choice(["a", "b", None])
        data.append((group, rnd.choice([2019, 2020, 2021]), f"v{i:04d}",
                     None if i % 17 == 0 else rnd.randint(0, 100)))
    df = spark.createDataFrame(data, "g string, y int, id string, x long").repartition(parts)
    got = {r.id: r.rm for r in running_mean(df, "g", ["y", "id"], "x", "rm", partitions=5).collect()}
    pdf = pd.DataFrame(data, columns=["g", "y", "id", "x"]).sort_values(["y", "id"])
    want = {}
    for _, grp in pdf.groupby(pdf["g"].fillna("\0"), sort=False):
        s = c = 0
        for _, r in grp.iterrows():
            if not pd.isna(r.x):
                s += r.x
                c += 1
            want[r.id] = s / c if c else None
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (got[k] is None and v is None) or abs(got[k] - v) < 1e-9


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_consecutive_index(spark, parts):
    rnd = random.Random(parts)
    data = [(rnd.randint(0, 50), i) for i in range(300)]
    df = spark.createDataFrame(data, "t int, u int")
    got = consecutive_index(df, ["t", "u"], "pos", partitions=parts).collect()
    want = {u: i + 1 for i, (t, u) in enumerate(sorted(data))}
    assert {r.u: r.pos for r in got} == want


def test_keep_first_and_repeats(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("b", 2, None), ("b", 5, None),
                                (None, 4, "z")], "k string, i int, v string")
    assert set(rows(keep_first(df, ["k"], ["i"]))) == {("a", 1, "y"), ("b", 2, None), (None, 4, "z")}
    kept = drop_repeats(df.select("i", "v"), ["v"], "i")
    assert set(rows(kept)) == {(1, "y"), (2, None), (3, "x"), (4, "z")}


def test_drop_incomplete_counts_nan(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (None, "c"), (2.0, None)], "x double, s string")
    assert rows(drop_incomplete(df)) == [(1.0, "a")]
    assert null_profile(df).first().asDict() == {"x": 1, "s": 1}


def test_null_predicates_leave_rows(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, 1)], "id int, v int")
    updated = update_where(df, F.col("v") > 2, {"v": F.lit(0)})
    assert set(rows(updated)) == {(1, None), (2, 0), (3, 1)}
    assert set(rows(delete_where(df, F.col("v") > 2))) == {(1, None), (3, 1)}


def brute_merge(table, feed):
    state = {r[0]: r for r in table}
    best = {}
    for f in feed:
        uid, oid, op, val, ts = f
        if oid not in best or (ts, uid) > (best[oid][4], best[oid][0]):
            best[oid] = f
    for oid, (uid, _, op, val, ts) in best.items():
        if op == "delete":
            state.pop(oid, None)
        else:
            state[oid] = (oid, val)
    return sorted(state.values())


def test_merge_changes_brute_force(spark):
    rnd = random.Random(11)
    table = [(i, f"v{i}") for i in range(30)]
    feed = []
    for uid in range(120):
        oid = rnd.randint(0, 40)
        feed.append((uid, oid, rnd.choice(["upsert", "delete"]), f"u{uid}", rnd.randint(0, 20)))
    feed += feed[:10]  # redelivered copies
    t = spark.createDataFrame(table, "order_id int, val string")
    f = spark.createDataFrame(feed, "update_id int, order_id int, op string, val string, ts int")
    got = rows(merge_changes(t, f, "order_id", ["ts", "update_id"]))
    assert got == sorted(brute_merge(table, feed), key=repr)


def test_join_skewed_equals_plain_join(spark):
    big = [(("hot" if i % 2 else f"k{i % 40}") if i % 23 else None, i) for i in range(3000)]
    small = [("hot", "H")] + [(f"k{i}", f"K{i}") for i in range(0, 40, 3)] + [(None, "N")]
    b = spark.createDataFrame(big, "k string, i int")
    s = spark.createDataFrame(small, "k string, name string")
    assert "hot" in hot_keys(b, "k", fraction=0.5)
    for how in ["inner", "left"]:
        assert rows(join_skewed(b, s, "k", how, fraction=0.5)) == rows(b.join(s, "k", how))
    assert rows(join_skewed(b, s, "k", "inner", hot=[])) == rows(b.join(s, "k"))


def test_join_salted_equals_plain_join(spark):
    from tablewright.operators.joins import join_salted
    left = [("hot" if i % 3 else f"t{i % 7}", i) for i in range(300)] + [(None, -1)]
    right = [("hot", f"r{j}") for j in range(25)] + [(f"t{j}", f"s{j}") for j in range(0, 7, 2)]
    a = spark.createDataFrame(left, "title string, vid int")
    b = spark.createDataFrame(right + [(None, "n")], "title string, other string")
    plain = rows(a.join(b, "title"))
    assert rows(join_salted(a, b, "title", ["hot"], salts=5, salt_of="vid")) == plain
    assert rows(join_salted(a, b, "title", [], salts=5)) == plain
    assert rows(join_salted(a, b, "title", ["t2"], salts=5, hot_right=["hot", "t2"])) == plain


def test_a_title_that_is_heavy_on_the_right_is_spread(spark):
    from pyspark.sql import functions as F

    from tablewright.operators.joins import join_salted
    left = spark.createDataFrame([("a", 1)], "title string, vid int")
    right = spark.range(200_000, numPartitions=8).select(F.lit("a").alias("title"), F.lit("same").alias("channel"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        pairs = join_salted(left, right, "title", [], hot_right=["a"])
        held = [r["count"] for r in pairs.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    finally:
        for name in ("autoBroadcastJoinThreshold", "adaptive.enabled"):
            spark.conf.unset(f"spark.sql.{name}")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sum(held) == 200_000 and len(held) >= 8 and max(held) <= 60_000


def test_numbers_and_means_do_not_need_a_reused_shuffle(spark):
    df = spark.range(200_000).selectExpr("(id * 7919) % 200000 AS t", "id % 3 AS g")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        numbered = consecutive_index(df, ["t"], "pos")
        assert numbered.where("pos <> t + 1").count() == 0 and numbered.count() == 200_000
        means = running_mean(df.selectExpr("0 AS g", "t"), "g", ["t"], "t")
        assert means.where("abs(running_mean - t / 2) > 1e-6").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
