import os

from pyspark.sql import functions as F

from tablewright.operators.changes import insert_rows
from tablewright.sources.catalog import register_table, table_listed
from tablewright.sources.files import (VersionedDataset, read_csv, read_csv_raw, write_csv,
                                       write_parquet_if_absent)


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_raw_and_inferred_csv(spark, scratch):
    # A made-up export with an unnamed index column, as spreadsheet tools write it.
    write_text(scratch + "/v/part.csv", ',Video ID,Likes,Title\n0,a1,10,"x, y"\n1,b2,,"say ""hi"""\n')
    raw = read_csv_raw(spark, scratch + "/v")
    assert raw.columns == ["_c0", "_c1", "_c2", "_c3"] and raw.count() == 3
    assert raw.first()[1] == "Video ID"
    typed = read_csv(spark, scratch + "/v", multiline=False)
    assert typed.columns == ["_c0", "Video ID", "Likes", "Title"]
    assert dict(typed.dtypes)["Likes"] == "int"
    rows = {r["Video ID"]: r for r in typed.collect()}
    assert rows["a1"].Title == "x, y" and rows["b2"].Title == 'say "hi"' and rows["b2"].Likes is None


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up text with the characters CSV handles worst.
    df = spark.createDataFrame([(1, 'a,"b"\nc'), (2, ""), (3, None), (4, "  padded  ")],
                               "id int, t string")
    write_csv(df, scratch + "/c")
    back = read_csv(spark, scratch + "/c", schema=df.schema, null_value="\\N")
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_exports_are_files_of_bounded_length(spark, scratch):
    write_csv(spark.range(250_000).coalesce(1), scratch + "/c")
    back = read_csv(spark, scratch + "/c", schema=spark.range(1).schema)
    assert back.distinct().count() == 250_000
    assert max(r["count"] for r in back.groupBy(F.input_file_name()).count().collect()) <= 100_000


def test_insert_rows_by_name(spark):
    table = spark.createDataFrame([(1, "a", 2.0)], "id int, name string, price double")
    rows = spark.createDataFrame([("b", 2)], "name string, id int")
    got = sorted(tuple(r) for r in insert_rows(table, rows).collect())
    assert got == [(1, "a", 2.0), (2, "b", None)]


def test_write_if_absent_and_versions(spark, scratch):
    write_parquet_if_absent(spark.range(3), scratch + "/once")
    write_parquet_if_absent(spark.range(10), scratch + "/once")
    assert spark.read.parquet(scratch + "/once").count() == 3
    versions = VersionedDataset(spark, scratch + "/t")
    assert versions.latest_version() is None
    versions.write(spark.range(2))
    versions.write(spark.range(5))
    os.makedirs(scratch + "/t/v0000000009")  # an unfinished write: no commit marker
    assert versions.committed_versions() == [1, 2] and versions.read().count() == 5
    register_table(spark, "tw_versions_latest", versions.version_path(2))
    assert table_listed(spark, "tw_versions_latest")


def test_versioned_batch_writer_skips_replayed_batches(spark, scratch):
    from tablewright.streaming.merge import upsert_by_key, versioned_batch_writer
    path = scratch + "/counts"
    write = versioned_batch_writer(spark, path, upsert_by_key(["k"]))
    first = spark.createDataFrame([("a", 1), ("b", 1)], "k string, n int")
    second = spark.createDataFrame([("a", 5)], "k string, n int")
    write(first, 0)
    write(second, 1)
    write(second.selectExpr("k", "n + 100 AS n"), 1)  # a replay of batch 1 is ignored
    versions = VersionedDataset(spark, path)
    assert versions.committed_versions() == [1, 2]
    assert sorted(tuple(r) for r in versions.read().collect()) == [("a", 5), ("b", 1)]


def test_partition_merge_replay_is_harmless(spark, scratch):
    from tablewright.streaming.merge import partition_merge_writer, upsert_by_key
    path = scratch + "/by_month"
    write = partition_merge_writer(spark, path, "m", upsert_by_key(["k"]))
    write(spark.createDataFrame([("a", 1, 1), ("b", 2, 1)], "k string, m int, n int"), 0)
    update = spark.createDataFrame([("a", 1, 7)], "k string, m int, n int")
    write(update, 1)
    write(update, 1)  # replayed after a restart
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "m", "n").collect())
    assert got == [("a", 1, 7), ("b", 2, 1)]
