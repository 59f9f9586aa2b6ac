"""Combining partial results: per-measure joins and unions of extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_measures(per_measure: list[DataFrame], keys: list[str]) -> DataFrame:
    """Inner equi-join of per-measure aggregates on their group keys.

    Keys compare NULL-safe, so a NULL carrier name is a real group that meets
    itself. A group survives only if every input has it, i.e. every measure
    had at least one valid value. One aggregate with all measures followed by
    dropping groups with a NULL total gives the same rows from a single scan;
    this operator exists for inputs that arrive as separate aggregates.
    """
    out = per_measure[0]
    for i, other in enumerate(per_measure[1:]):
        renamed = other.select(*[F.col(k).alias(f"_k{i}_{k}") for k in keys],
                               *[c for c in other.columns if c not in keys])
        cond = [out[k].eqNullSafe(renamed[f"_k{i}_{k}"]) for k in keys]
        out = out.join(renamed, cond, "inner").drop(*[f"_k{i}_{k}" for k in keys])
    return out


def union_all(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name: repeated rows stay repeated.

    Reading several files in one scan does the same for files; this is for
    extracts that are already DataFrames (for example separately loaded
    years or amendment tables).
    """
    return reduce(lambda a, b: a.unionByName(b), frames)
