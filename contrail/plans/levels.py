"""Lasting shifts in a carrier's traffic, by the cheapest way to cut its history into levels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.plans.traffic import NAME, domestic_monthly_traffic


def level_starts(values: np.ndarray, shortest: int = 12) -> list[int]:
    """Where each level of a series begins.

    A split costs the squared distance of all values from their level's mean, in units of
    the series' variance, and 2 ln(n) for each cut. The cheapest split of every tail of
    the series is found from the end backwards; of equal costs, fewer and then earlier cuts win.
    """
    n = len(values)
    if n < 2 * shortest or values.min() == values.max():
        return [0]
    scaled = (values - values.mean()) / values.std()
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (scaled, scaled**2))
    cost, cuts, end = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    cost[n] = -2 * np.log(n)  # the last level ends without a cut
    cuts[n] = -1
    for i in range(n - shortest, -1, -1):
        ends = np.arange(i + shortest, n + 1)
        total = (squares[ends] - squares[i] - (sums[ends] - sums[i])**2 / (ends - i)) + 2 * np.log(n) + cost[ends]
        equal = ends[total <= total.min() + 1e-9 * n]
        end[i] = equal[np.argmin(cuts[equal])]
        cost[i], cuts[i] = total[end[i] - i - shortest], cuts[end[i]] + 1
    starts = [0]
    while end[starts[-1]] < n:
        starts.append(int(end[starts[-1]]))
    return starts


def traffic_level_shifts(market: DataFrame) -> DataFrame:
    """Each carrier's levels of monthly domestic passengers: when they began and ended, and their mean.

    A carrier's series has a value per month at most, so one carrier always fits one task.
    """
    monthly = domestic_monthly_traffic(market).where(f"period IS NOT NULL AND {NAME} IS NOT NULL")

    def levels(table: pa.Table) -> pa.Table:
        table = table.sort_by("period")
        periods, values = table["period"].to_pylist(), table["total_passengers"].to_numpy()
        starts = level_starts(values)
        ends = [*starts[1:], len(values)]
        return pa.table({
            NAME: pa.array([table[NAME][0].as_py()] * len(starts), pa.string()),
            "from_period": pa.array([periods[a] for a in starts], pa.string()),
            "to_period": pa.array([periods[b - 1] for b in ends], pa.string()),
            "months": pa.array([b - a for a, b in zip(starts, ends, strict=True)], pa.int64()),
            "mean_passengers": pa.array([float(values[a:b].mean()) for a, b in zip(starts, ends, strict=True)])})

    return (monthly.select(NAME, "period", F.col("total_passengers").cast("double")).groupBy(NAME)
            .applyInArrow(levels, f"{NAME} string, from_period string, to_period string, months bigint, mean_passengers double")
            .orderBy(NAME, "from_period"))
