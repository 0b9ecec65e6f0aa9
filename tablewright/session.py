"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library is designed around. Adaptive execution
# re-plans joins from runtime sizes (broadcast when a side turns out small,
# split skewed partitions, coalesce tiny ones); UTC keeps dates stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "tablewright") -> SparkSession:
    """A single-machine session for trying jobs out; the UI stays off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder, choosing a private one only in local mode.

    A cluster must name a folder every executor can reach; a machine-local
    temporary folder would break checkpoints and job outputs there.
    """
    found = checkpoint_dir(spark)
    if found:
        return found
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tablewright-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below ``<checkpoint dir>/tablewright`` for job outputs."""
    return "/".join([ensure_checkpoint_dir(spark), "tablewright", *parts])


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in the work folder for a copy that only this call reads back."""
    return work_path(spark, "scratch", f"{name}-{uuid.uuid4().hex}")


def source_tag(folder: str) -> str:
    """A short stable tag of an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def kept_output(spark: SparkSession, folder: str, *parts: str) -> str:
    """The output folder that all runs over ``folder`` share: ``<work>/<parts>/<source tag>``."""
    return work_path(spark, *parts, source_tag(folder))


def job_output(spark: SparkSession, folder: str, *parts: str) -> str:
    """Default output folder of one run, so results of earlier or parallel runs stay readable."""
    return f"{kept_output(spark, folder, *parts)}/{uuid.uuid4().hex}"


def sizing_conf(input_bytes: int, target_partition_bytes: int = 256 * 1024 ** 2,
                cores: int = 8) -> dict[str, str]:
    """Suggested settings for an input of ``input_bytes`` on ``cores`` task slots.

    Scans are split into ``target_partition_bytes`` pieces; the initial
    shuffle partition count is sized so that a shuffle of the whole input
    still fits that size per task (adaptive execution then merges small
    ones), and never below three waves of tasks.
    """
    partitions = max(3 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }
