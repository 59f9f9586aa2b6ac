"""Rows that no other row of their group beats on all measures together."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _front(table: pa.Table, measures: list[str]) -> pa.Table:
    """The rows not outdone within a table; equal rows stay together.

    Whatever outdoes a point comes before it in falling order, so comparing with the front so far is enough.
    """
    points = list(zip(*(table[m].to_pylist() for m in measures), strict=True))
    front = []
    for point in sorted(set(points), reverse=True):
        if not any(all(a >= b for a, b in zip(other, point, strict=True)) for other in front):
            front.append(point)
    kept = set(front)
    return table.filter(pa.array([p in kept for p in points], pa.bool_()))


def not_outdone(rows: DataFrame, keys: list[str], measures: list[str], parts: int = 32) -> DataFrame:
    """The rows of each group that no other is at least equal to in all measures and above in one.

    Higher is better; rows with a null measure are left out. Each group is dealt into
    `parts`, whose own fronts are found first, so a large group takes many tasks and only
    fronts meet in one.
    """
    known = rows.dropna(subset=measures)
    dealt = known.withColumn("_part", F.pmod(F.xxhash64(*known.columns), F.lit(parts)))
    local = dealt.groupBy(*keys, "_part").applyInArrow(lambda table: _front(table, measures), dealt.schema).drop("_part")
    return local.groupBy(*keys).applyInArrow(lambda table: _front(table, measures), local.schema)
