"""Grouped aggregates the reports are built from.

Each returns a grouped DataFrame with one row per key combination. Keys may
be column names or expressions (aliased). All are ordinary Spark aggregates,
so they pre-aggregate map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.values import truncate

Key = str | Column


def count_flag(df: DataFrame, keys: list[Key], flag: str, name: str) -> DataFrame:
    """Sum of a 0/1 flag truncated toward zero; NULL when the group has no valid flag."""
    return df.groupBy(*keys).agg(F.sum(truncate(flag)).alias(name))


def rate(df: DataFrame, keys: list[Key], flag: str, name: str) -> DataFrame:
    """Mean of the valid flags (missing flags leave numerator and denominator)."""
    return df.groupBy(*keys).agg(F.avg(flag).alias(name))


def means(df: DataFrame, keys: list[Key], measures: dict[str, str]) -> DataFrame:
    """Means of several measures over the rows where all of them are present.

    One shared row count: a row lacking any of the measures is left out of
    every mean. `measures` maps input column to output name.
    """
    complete = df.dropna(subset=list(measures))
    return complete.groupBy(*keys).agg(*[F.avg(c).alias(n) for c, n in measures.items()])


def sums(df: DataFrame, keys: list[Key], measures: dict[str, str]) -> DataFrame:
    """Untruncated sums of several measures, each skipping its own NULLs."""
    return df.groupBy(*keys).agg(*[F.sum(c).alias(n) for c, n in measures.items()])


def whole_sums(df: DataFrame, keys: list[Key], measure: str, name: str) -> DataFrame:
    """Sum of a measure with each value truncated toward zero first."""
    return df.groupBy(*keys).agg(F.sum(truncate(measure)).alias(name))
