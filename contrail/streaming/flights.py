"""Streaming flight reports: daily cancellations and delays, with or without a cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions.values import truncate
from contrail.operators.typing import typed_flights
from contrail.sources.layouts import FLIGHT_RECORD_DDL
from contrail.streaming.common import (
    landing_stream, latest_changes, publish_changes, read_batches, run_batches, write_batch, write_folding,
)


def _flights(spark: SparkSession, landing_dir: str, files_per_batch: int) -> DataFrame:
    return typed_flights(landing_stream(spark, landing_dir, FLIGHT_RECORD_DDL, files_per_batch))


def start_cancellations_by_date(spark: SparkSession, landing_dir: str, output_dir: str,
                                files_per_batch: int = 1,
                                available_now: bool = True) -> StreamingQuery:
    """Keep cancelled-flight counts per date current as flight files land.

    A stateful streaming aggregate: late rows, however late, update their own
    date's state; each batch logs the dates it changed.
    """
    counts = (_flights(spark, landing_dir, files_per_batch).groupBy("fl_date")
              .agg(F.sum(truncate("cancelled")).alias("cancellations")))
    return publish_changes(counts, ["fl_date"], output_dir, available_now)


def cancellations_by_date_result(spark: SparkSession, output_dir: str) -> DataFrame:
    return latest_changes(spark, output_dir, ["fl_date"]).orderBy("fl_date")


def start_daily_delays(spark: SparkSession, landing_dir: str, output_dir: str,
                       files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep mean delays per date current, over rows with both delays."""
    rows = _flights(spark, landing_dir, files_per_batch).where(
        F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull())
    means = rows.groupBy("fl_date").agg(F.avg("dep_delay").alias("avg_dep_delay"),
                                        F.avg("arr_delay").alias("avg_arr_delay"))
    return publish_changes(means, ["fl_date"], output_dir, available_now)


def daily_delays_result(spark: SparkSession, output_dir: str) -> DataFrame:
    return latest_changes(spark, output_dir, ["fl_date"]).orderBy("fl_date")


# --- daily counts with a lateness cutoff ---------------------------------------------------


def _cutoff_parts(batch: DataFrame, lateness_days: int) -> DataFrame:
    """Per-date partial counts of one batch under the lateness rule.

    A row counts when it was loaded before the start of its flight date plus
    `lateness_days + 1` days, i.e. within the allowed lateness after its day
    ends. The rule depends on the row alone, so batching cannot change it.
    """
    close = F.date_add("fl_date", lateness_days + 1).cast("timestamp_ntz")
    counted = F.col("loaded_at") < close
    flag = F.when(counted, F.col("cancelled"))
    return (batch.groupBy("fl_date")
            .agg(F.count(F.when(counted, 1)).alias("counted_rows"),
                 F.count(flag).alias("flights"),
                 F.sum(truncate(flag)).alias("cancellations"),
                 F.count(F.when(~counted, 1)).alias("dropped_rows"),
                 F.max("loaded_at").alias("last_loaded_at")))


def start_cancellations_with_late_cutoff(spark: SparkSession, landing_dir: str, output_dir: str,
                                         lateness_days: int = 45, files_per_batch: int = 1,
                                         available_now: bool = True) -> StreamingQuery:
    """Daily counts that close each day `lateness_days` after it ends.

    Each micro-batch writes, idempotently under its batch id: its per-date
    partial counts (`parts/`), the rows it dropped for lateness (`dropped/`),
    and the days whose window closed by the latest load time seen so far and
    that no earlier batch closed (`closed/`). Closed days never change again,
    since every later row of theirs is dropped.
    """
    out = output_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = typed_flights(batch)
        close = F.date_add("fl_date", lateness_days + 1).cast("timestamp_ntz")
        write_folding(_cutoff_parts(batch, lateness_days), f"{out}/parts", batch_id, _add_parts)
        write_batch(batch.where(F.col("loaded_at") >= close), f"{out}/dropped", batch_id)
        parts = read_batches(spark, f"{out}/parts", before=batch_id + 1)
        clock = parts.agg(F.max("last_loaded_at")).first()[0]
        totals = _sum_parts(parts)
        closed = totals.where(F.date_add("fl_date", lateness_days + 1).cast("timestamp_ntz")
                              <= F.lit(clock).cast("timestamp_ntz"))
        if batch_id > 0:
            earlier = (spark.read.parquet(f"{out}/closed")
                       .where(F.col("batch_id") < batch_id).select("fl_date"))
            closed = closed.join(earlier, "fl_date", "left_anti")
        # Rows dropped later still add to a closed day's dropped_rows, so those stay out.
        write_batch(closed.drop("dropped_rows"), f"{out}/closed", batch_id)

    stream = landing_stream(spark, landing_dir, FLIGHT_RECORD_DDL, files_per_batch)
    return run_batches(stream, output_dir, handle, available_now)


def _add_parts(parts: DataFrame) -> DataFrame:
    """One row of partial counts per date for those of many batches."""
    counts = ["counted_rows", "flights", "cancellations", "dropped_rows"]
    return parts.groupBy("fl_date").agg(*[F.sum(c).alias(c) for c in counts], F.max("last_loaded_at").alias("last_loaded_at"))


def _sum_parts(parts: DataFrame) -> DataFrame:
    return (parts.groupBy("fl_date")
            .agg(F.sum("counted_rows").alias("_counted"), F.sum("flights").alias("flights"),
                 F.sum("cancellations").alias("cancellations"),
                 F.sum("dropped_rows").alias("dropped_rows"))
            .where(F.col("_counted") > 0)
            .select("fl_date", "flights", "cancellations", "dropped_rows"))


def cancellations_with_late_cutoff_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """Final counts per date with at least one counted row, plus dropped rows."""
    parts = read_batches(spark, f"{output_dir.rstrip('/')}/parts")
    return _sum_parts(parts).orderBy("fl_date")
