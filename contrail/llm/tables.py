"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from contrail.session import shared_dir, shuffles_dropped


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name below `spark.checkpoint.dir` that nothing uses yet.

    Clear `llm-tables` in the shared folder once no job is running.
    """
    return f"{shared_dir(spark)}/llm-tables/{name}-{uuid.uuid4().hex}"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1_000) -> Iterator[None]:
    """Hand Python at most `rows` rows at once while the block runs.

    Whole texts are long: Spark's 10,000 rows of them fill hundreds of megabytes beside
    the heap of every executor.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write `frame` as Parquet to a new shared folder and read it back.

    Later steps then start from files that outlive any executor, and read only the
    columns they use.
    """
    path = new_folder(frame.sparkSession, name)
    with small_batches(frame.sparkSession), shuffles_dropped(frame.sparkSession):
        frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
