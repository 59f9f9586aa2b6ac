"""Readers for the raw CSV files as they arrive from the source.

All fields are read as text with an explicit schema (no inference), in the
default PERMISSIVE mode: rows are checked later by their values, so a trailing
comma, a short row or a header line never fails or silently drops a row here.
Each reader adds `source_file` (the file name) and `loaded_at` (the file's
modification time) from Spark's file metadata, which gives the same shape as
the Parquet extracts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.layouts import (
    FLIGHT_FIELDS,
    INCOME_FIELDS,
    MARKET_FIELDS,
    text_schema,
)

_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def _file_name() -> Column:
    return F.col("_metadata.file_name")


def _file_time() -> Column:
    return F.col("_metadata.file_modification_time").cast("timestamp_ntz")


def read_flight_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Monthly on-time flight files, each with a header line.

    `paths` may be a glob, a folder or a list. The result has the columns of
    the `flight_records` extract: ids, date and flight number typed, delays and
    the cancelled flag kept as text.
    """
    raw = (spark.read.schema(text_schema(FLIGHT_FIELDS, extra=1))
           .options(header=True, **_CSV_OPTIONS).csv(paths))
    return raw.select(
        F.col("airline_id").try_cast("bigint").alias("airline_id"),
        F.col("fl_date").try_cast("date").alias("fl_date"),
        "unique_carrier", "origin", "state", "dest",
        F.col("flight_num").try_cast("int").alias("flight_num"),
        "dep_delay", "arr_delay", "cancelled",
        _file_name().alias("source_file"),
        _file_time().alias("loaded_at"),
    )


def read_market_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Yearly T-100 Market files: 41 text fields, header lines kept as rows.

    Lines may or may not end in a comma; the extra field absorbs it. Header
    lines are not skipped here because a file may lack one; reports drop them
    by value.
    """
    raw = (spark.read.schema(text_schema(MARKET_FIELDS, extra=1))
           .options(header=False, **_CSV_OPTIONS).csv(paths))
    return raw.select(*MARKET_FIELDS, _file_name().alias("source_file"),
                      _file_time().alias("loaded_at"))


def read_income_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Schedule P-1.2 income files: four text fields, header lines kept as rows."""
    raw = (spark.read.schema(text_schema(INCOME_FIELDS, extra=1))
           .options(header=False, **_CSV_OPTIONS).csv(paths))
    return raw.select(*INCOME_FIELDS, _file_name().alias("source_file"))


def market_year_paths(folder: str, start: int, stop: int) -> list[str]:
    """Paths of `t100_market_<year>.csv` for start <= year < stop."""
    folder = folder.rstrip("/")
    return [f"{folder}/t100_market_{year}.csv" for year in range(start, stop)]


def read_market_year_files(spark: SparkSession, folder: str, start: int = 1990,
                           stop: int = 2020) -> DataFrame:
    """The yearly market files of a half-open year range, chosen by file name.

    A missing yearly file fails the read, as Spark does for any missing path.
    """
    return read_market_files(spark, market_year_paths(folder, start, stop))


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw text lines with their file name and a unique line id.

    The id is unique within one read; it does not encode the line's position.
    """
    return (spark.read.text(paths)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    _file_name().alias("source_file"),
                    F.col("value").alias("line")))
