"""Top-k per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group under `order`, numbered 1..k.

    `order` must break all ties (end it with a unique key) so ranks are
    unique. A `row_number() <= k` filter lets Spark insert a partial
    per-group limit before the shuffle, so a large group sends at most k rows
    per input partition across the network.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))
