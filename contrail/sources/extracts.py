"""The Parquet extracts: one file per raw table in an extract folder.

An extract folder holds `flight_records.parquet`, `t100_market.parquet`,
`p12_income.parquet`, `market_lines.parquet`, `flight_legs.parquet` and
`t100_segment.parquet`, each the raw text of the
source files plus the loader's `source_file` (and `loaded_at`) columns.
Reading goes through `spark.read.parquet`, so column pruning and filter
push-down reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.layouts import (
    FLIGHT_RECORD_DDL,
    INCOME_RECORD_DDL,
    MARKET_LINES_DDL,
    MARKET_RECORD_DDL,
)

FLIGHTS = "flight_records"
MARKET = "t100_market"
INCOME = "p12_income"
MARKET_LINES = "market_lines"

# The extract tables' layouts; reading with them skips schema inference.
SCHEMAS = {
    FLIGHTS: FLIGHT_RECORD_DDL,
    MARKET: MARKET_RECORD_DDL,
    INCOME: INCOME_RECORD_DDL,
    MARKET_LINES: MARKET_LINES_DDL,
}


def read_extract(spark: SparkSession, extract_dir: str, name: str) -> DataFrame:
    """Read one raw table of an extract folder, with its known layout."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{extract_dir.rstrip('/')}/{name}.parquet")


def flight_records(spark: SparkSession, extract_dir: str) -> DataFrame:
    return read_extract(spark, extract_dir, FLIGHTS)


def market_records(spark: SparkSession, extract_dir: str) -> DataFrame:
    return read_extract(spark, extract_dir, MARKET)


def income_records(spark: SparkSession, extract_dir: str) -> DataFrame:
    return read_extract(spark, extract_dir, INCOME)


def market_lines(spark: SparkSession, extract_dir: str) -> DataFrame:
    return read_extract(spark, extract_dir, MARKET_LINES)


def typed_market_table(spark: SparkSession, table_path: str, start: int | None = None,
                       stop: int | None = None) -> DataFrame:
    """A typed market table written by the market load, optionally for [start, stop).

    The table is partitioned by year, so a year range prunes whole partition
    folders before any file is opened; the reports accept the result as is.
    """
    table = spark.read.parquet(table_path)
    if start is not None:
        table = table.where(F.col("year") >= start)
    if stop is not None:
        table = table.where(F.col("year") < stop)
    return table


def flight_legs(spark: SparkSession, extract_dir: str) -> DataFrame:
    return read_extract(spark, extract_dir, "flight_legs")


def segment_records(spark: SparkSession, extract_dir: str) -> DataFrame:
    return read_extract(spark, extract_dir, "t100_segment")
