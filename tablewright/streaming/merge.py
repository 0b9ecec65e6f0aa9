"""Exactly-once merges of micro-batches into versioned Parquet tables.

Spark's file sink only appends, so a stream that updates rows (running
counts, a change feed) merges each micro-batch inside ``foreachBatch``:
the batch with id ``b`` writes version ``b + 1`` of the table from the
latest committed version before it. A batch that is replayed after a
restart finds its version already committed and does nothing, so no merge
is ever applied twice; a half-written version has no ``_SUCCESS`` marker
and is simply rewritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.files import VersionedDataset

Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


def versioned_batch_writer(spark: SparkSession, path: str, merge: Merge,
                           initial: Callable[[], DataFrame] | None = None):
    """A ``foreachBatch`` function merging each batch into the dataset at ``path``.

    ``merge(current, batch)`` returns the new table; ``current`` is the
    latest committed version (or ``initial()``, or None when there is none).
    """
    dataset = VersionedDataset(spark, path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        committed = dataset.committed_versions()
        if version in committed:
            return
        earlier = [v for v in committed if v < version]
        if earlier:
            current = dataset.read(earlier[-1])
        else:
            current = initial() if initial is not None else None
        dataset.write(merge(current, batch), version)

    return write_batch


def replace_all(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge for complete-mode results: the batch is the whole new table."""
    return batch


def upsert_by_key(keys: list[str]) -> Merge:
    """Merge that replaces rows of ``current`` by the batch rows with the same key."""

    def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        if current is None:
            return batch
        kept = current.join(batch.select(*keys), keys, "left_anti")
        return kept.unionByName(batch.select(*current.columns))

    return merge


def partition_merge_writer(spark: SparkSession, path: str, partition: str, merge: Merge,
                           initial: Callable[[], DataFrame] | None = None):
    """A ``foreachBatch`` function merging each batch into a dataset partitioned by ``partition``.

    Only the partitions the batch touches are read, merged with
    ``merge(current_rows_of_those_partitions, batch)`` and rewritten
    (dynamic partition overwrite), so the cost of a batch follows its size,
    not the size of the table. ``initial()``, if given, seeds the table on
    the first batch. The merged partitions are staged first, because Spark will not
    overwrite a path that the same job reads. They stay until the next batch is
    merged: should Spark replay a batch, its result is found and only copied
    again, so even counts are never added twice. A restart after any interruption
    goes on from what was committed: a table counts as seeded once its first
    complete write left ``_SUCCESS``, and merged partitions that were staged in
    full are only copied again, never merged anew from a half-written table.
    """
    from pyspark.sql import functions as F

    from tablewright.sources.files import delete_own_path, path_exists

    def committed(folder: str) -> bool:
        return path_exists(spark, f"{folder}/_SUCCESS")

    merged_before: list[str] = []  # by this writer, so they are its own to remove

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        staged = f"{path}_staging/batch_{batch_id}"
        if not committed(path) and initial is not None:
            initial().write.mode("overwrite").partitionBy(partition).parquet(path)
        if not committed(f"{staged}/merged"):
            batch.write.mode("overwrite").parquet(f"{staged}/batch")
            rows = session.read.parquet(f"{staged}/batch")
            current = None
            if committed(path):
                touched = [r[0] for r in rows.select(partition).distinct().collect()]
                current = session.read.parquet(path).filter(F.col(partition).isin(touched))
            merge(current, rows).write.mode("overwrite").parquet(f"{staged}/merged")
        # The first write replaces the whole folder, which leaves the marker.
        mode = "dynamic" if committed(path) else "static"
        (session.read.parquet(f"{staged}/merged").write.mode("overwrite")
         .option("partitionOverwriteMode", mode).partitionBy(partition).parquet(path))
        while merged_before:
            delete_own_path(spark, merged_before.pop())
        merged_before.append(staged)

    return write_batch
