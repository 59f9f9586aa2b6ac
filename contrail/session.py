"""Spark session defaults and shared-storage helpers."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every contrail job relies on: adaptive execution to size shuffles and
# split skewed partitions at run time, a fixed session time zone so that dates and
# timestamps without zone read the same everywhere, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "contrail", master: str | None = None,
                  conf: dict[str, str] | None = None, shared_folder: str | None = None) -> SparkSession:
    """Create (or reuse) a session with contrail's defaults plus `conf`.

    `shared_folder` becomes `spark.checkpoint.dir`, the folder all machines of the
    cluster share; jobs that work in steps need one from here or from Spark's own
    configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    shared = {"spark.checkpoint.dir": shared_folder} if shared_folder else {}
    for key, value in {**DEFAULT_CONF, **shared, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def sizing_conf(input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Scan and shuffle settings that keep each task near `partition_bytes`.

    Scans split files into `partition_bytes` pieces; shuffles start with one
    partition per piece of input (at least 200) and adaptive execution then
    merges small ones up to half that size, or splits skewed ones, at run
    time. Pass the result as `conf` to `build_session`.
    """
    partitions = max(200, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes * 2),
    }


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    Streaming progress, checkpoints and intermediate tables live here so that
    they survive the loss of any executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("this job works in steps and needs a folder that all machines share: "
                           "set spark.checkpoint.dir or pass shared_folder to build_session")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make `DataFrame.checkpoint()` write to the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of every query as soon as it ends, while the block runs.

    Otherwise they stay until the driver happens to collect its garbage, so that a job of
    many steps fills the executors' disks. A DataFrame that runs again has to shuffle
    again, and one made before the block keeps its files.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
