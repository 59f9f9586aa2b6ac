"""Row filters shared by the reports. Each is a predicate Spark pushes to the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def for_source(df: DataFrame, code: str) -> DataFrame:
    """Rows whose data source code is exactly `code` (e.g. DU, IU)."""
    return df.where(F.col("data_source") == code)


def for_carrier(df: DataFrame, carrier: str | None, column: str = "unique_carrier_name"
                ) -> DataFrame:
    """Rows of one carrier by exact name; no filter when `carrier` is None.

    Matching is exact and case-sensitive, and a NULL name never matches.
    """
    return df if carrier is None else df.where(F.col(column) == carrier)


def drop_invalid(df: DataFrame, *measures: str) -> DataFrame:
    """Rows whose measures all parsed (typed value not NULL)."""
    return df.dropna(subset=list(measures))
