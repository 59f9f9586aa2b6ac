"""Streaming net income per quarter as filings and amendments arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions.periods import year_quarter
from contrail.operators.typing import typed_income
from contrail.sources.layouts import INCOME_RECORD_DDL
from contrail.streaming.common import landing_stream, latest_changes, publish_changes


def start_net_income_by_quarter(spark: SparkSession, landing_dir: str, output_dir: str,
                                files_per_batch: int = 1,
                                available_now: bool = True) -> StreamingQuery:
    """Keep the exact decimal net income per year-quarter current."""
    income = typed_income(landing_stream(spark, landing_dir, INCOME_RECORD_DDL, files_per_batch))
    sums = (income.where(F.col("net_income").isNotNull())
            .groupBy(year_quarter("year", "quarter").alias("period"))
            .agg(F.sum("net_income").alias("net_income")))
    return publish_changes(sums, ["period"], output_dir, available_now)


def net_income_by_quarter_result(spark: SparkSession, output_dir: str) -> DataFrame:
    return (latest_changes(spark, output_dir, ["period"])
            .select("period", F.col("net_income").cast("double").alias("net_income"))
            .orderBy("period"))
