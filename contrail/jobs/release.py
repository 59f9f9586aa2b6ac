"""All all-carrier reports as one release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.typing import typed_flights, typed_income, typed_market
from contrail.plans import published
from contrail.session import shared_dir
from contrail.sources import extracts


def publish_reports(spark: SparkSession, extract_dir: str, site: str | None = None) -> DataFrame:
    """Publish at `site`, by default `published-reports` in the shared folder."""
    return published.publish(
        typed_flights(extracts.flight_records(spark, extract_dir)), typed_market(extracts.market_records(spark, extract_dir)),
        typed_income(extracts.income_records(spark, extract_dir)), extracts.market_lines(spark, extract_dir),
        site or f"{shared_dir(spark)}/published-reports")
