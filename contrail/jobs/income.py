"""Net income jobs over the `p12_income` extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.typing import typed_income
from contrail.plans import income as plans
from contrail.sources.extracts import income_records, read_extract

DEFAULT_CARRIER = plans.DEFAULT_CARRIER


def _income(spark: SparkSession, extract_dir: str) -> DataFrame:
    return typed_income(income_records(spark, extract_dir))


def load_income_filings(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Typed filings, header rows dropped, every other row kept."""
    return _income(spark, extract_dir)


def net_income_by_quarter(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.net_income_by_quarter(_income(spark, extract_dir))


def net_income_by_carrier(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.net_income_by_carrier(_income(spark, extract_dir))


def carrier_net_income_by_quarter(spark: SparkSession, extract_dir: str,
                                  carrier: str = DEFAULT_CARRIER) -> DataFrame:
    return plans.carrier_net_income_by_quarter(_income(spark, extract_dir), carrier)


def net_income_reports_one_scan(spark: SparkSession, extract_dir: str,
                                carrier: str = DEFAULT_CARRIER) -> DataFrame:
    return plans.net_income_reports_one_scan(_income(spark, extract_dir), carrier)


def net_income_by_carrier_year(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.net_income_by_carrier_year(_income(spark, extract_dir))


def cumulative_net_income_by_carrier(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.cumulative_net_income_by_carrier(_income(spark, extract_dir))


def top_carriers_by_net_income_per_year(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.top_carriers_by_net_income_per_year(_income(spark, extract_dir))


def repeated_income_filings(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.repeated_income_filings(income_records(spark, extract_dir))


def income_rejected_rows(spark: SparkSession, extract_dir: str) -> DataFrame:
    return plans.income_rejected_rows(income_records(spark, extract_dir))


def reconcile_income_totals(spark: SparkSession, extract_dir: str,
                            carrier: str = DEFAULT_CARRIER) -> DataFrame:
    return plans.reconcile_income_totals(_income(spark, extract_dir), carrier)


def net_income_by_quarter_p11(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Net income per quarter of the carriers that file Schedule P-1.1."""
    return plans.net_income_by_quarter(typed_income(read_extract(spark, extract_dir, "p11_income")))
