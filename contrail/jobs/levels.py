"""Traffic level jobs over the `t100_market` extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.typing import typed_market
from contrail.plans import levels as plans
from contrail.sources.extracts import market_records


def traffic_level_shifts(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.traffic_level_shifts(typed_market(market_records(spark, extract_dir)))
