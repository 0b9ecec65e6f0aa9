"""File sources and sinks: CSV readers, Parquet writers and versioned folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """Every field as a string, columns ``_c0.._cN``; a header line stays a data row."""
    return spark.read.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = True, multiline: bool = True, escape: str = '"',
             null_value: str | None = None) -> DataFrame:
    """Read a CSV export with a header.

    With ``multiline`` a quoted field may hold line breaks and ``escape='"'``
    reads doubled quotes inside quoted fields, so free text survives intact.
    A multi-line file cannot be split between tasks, so large exports should
    arrive as many files. Without a schema the types are inferred, which costs
    an extra pass over the data. ``null_value`` names the text read as NULL
    (``NULL_MARK`` for files from ``write_csv``).
    """
    reader = (spark.read.option("header", header).option("multiLine", multiline)
              .option("escape", escape).option("timestampFormat", MICROS_TIMESTAMP))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


# Timestamps keep their microseconds and offset in text form.
MICROS_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# NULL is written as \N (the usual text-export marker) so it differs from "".
NULL_MARK = "\\N"


def write_csv(df: DataFrame, path: str, records_per_file: int = 100_000) -> None:
    """Write with a header, quoting text so commas, quotes and breaks round-trip.

    Spaces at either end of a text are kept, and NULL is written as ``\\N``
    so that it stays distinct from an empty text. A file with line breaks inside
    quotes can't be split between the tasks that read it, so each file ends after
    ``records_per_file`` records.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
       .option("quoteAll", True).option("timestampFormat", MICROS_TIMESTAMP)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("nullValue", NULL_MARK).option("maxRecordsPerFile", records_per_file).csv(path))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet dataset at ``path`` (optionally partitioned by columns)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_parquet_if_absent(df: DataFrame, path: str) -> None:
    """Write unless a committed copy exists at ``path``; one that was interrupted is replaced."""
    if not path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster's file system."""
    fs, hadoop_path = _fs(spark, path)
    return bool(fs.exists(hadoop_path))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is absent)."""
    fs, hadoop_path = _fs(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


class VersionedDataset:
    """A folder of immutable Parquet versions ``v0000000001``, ``v0000000002``...

    A new state of a table is written beside the old one and becomes current
    only once Spark's commit has written its ``_SUCCESS`` marker, so readers
    keep seeing the previous version until the write is done, and a failed
    write leaves no trace that counts. Writing a version number again
    replaces it with the same content, which makes retried batches harmless.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @staticmethod
    def version_name(number: int) -> str:
        return f"v{number:010d}"

    def committed_versions(self) -> list[int]:
        numbers = []
        for name in list_children(self.spark, self.path):
            if name.startswith("v") and name[1:].isdigit():
                if path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                    numbers.append(int(name[1:]))
        return sorted(numbers)

    def latest_version(self) -> int | None:
        versions = self.committed_versions()
        return versions[-1] if versions else None

    def version_path(self, number: int) -> str:
        return f"{self.path}/{self.version_name(number)}"

    def read(self, version: int | None = None) -> DataFrame:
        number = self.latest_version() if version is None else version
        if number is None:
            raise FileNotFoundError(f"no committed version in {self.path}")
        return self.spark.read.parquet(self.version_path(number))

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as ``version`` (default: one past the latest) and return it."""
        if version is None:
            latest = self.latest_version()
            version = 1 if latest is None else latest + 1
        df.write.mode("overwrite").parquet(self.version_path(version))
        return version


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def read_parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                        files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving at ``path`` with a fixed schema.

    ``path`` may be a folder that files are added to, or a single file (then
    its folder is watched for that file name). ``files_per_batch`` bounds
    the work of one micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent)


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (staging data); never call it on inputs."""
    fs, hadoop_path = _fs(spark, path)
    if fs.exists(hadoop_path):
        fs.delete(hadoop_path, True)
