"""Load-audit operators: repeated rows and rejection reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_bad(text: Column, parsed: Column) -> Column:
    """A value that is present but does not parse."""
    return text.isNotNull() & parsed.isNull()


def reasons(checks: list[tuple[str, Column]]) -> Column:
    """Comma-joined names of the failing checks, in the given order; NULL if none."""
    parts = F.concat_ws(",", *[F.when(failed, F.lit(name)) for name, failed in checks])
    return F.when(parts != "", parts)


def audit_by(df: DataFrame, key: str, metrics: dict[str, Column]) -> DataFrame:
    """Per `key`: row count, each 0/1 metric summed, and repeated rows.

    Repeated rows are rows minus distinct rows over all columns (NULLs equal).
    One scan: rows are first grouped on all columns, which collapses copies
    map-side before the shuffle even when one group of copies is huge; the
    metrics are functions of the row, so they are weighted by the copy count
    in the second, per-key aggregation.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    n = F.col("_copies")
    return copies.groupBy(key).agg(
        F.sum(n).alias("rows"),
        *[F.sum(F.when(flag, n).otherwise(0)).alias(name) for name, flag in metrics.items()],
        (F.sum(n) - F.count(F.lit(1))).alias("repeated_rows"),
    )
