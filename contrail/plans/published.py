"""Reports in the form in which they are published, alone or together as a release.

A release is a folder with every all-carrier report. Its line in the site's `manifest`
table is what publishes it: that line arrives as one file, once all reports are written
and checked. Readers go by the newest line, so they see one whole release or the one
before it, never a mixture.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.graph import checkpoint
from contrail.plans import flights, income, rollups, traffic
from contrail.sources import sinks

MONTHLY = ["domestic_monthly_traffic", "international_monthly_traffic"]
TOTALS = ["domestic_total_traffic", "international_total_traffic"]
INCOME = {"net_income_by_quarter": (income.QUARTER_HEADER, ["period"]),
          "net_income_by_carrier": (income.CARRIER_HEADER, ["unique_carrier_name"]),
          "carrier_net_income_by_quarter": (income.CARRIER_QUARTER_HEADER, ["period"])}
ROLLUPS = ["passengers_by_source_month", "distance_by_source_month", "passengers_by_region_carrier_month"]
ALL_CARRIERS = [*flights.FLIGHT_REPORTS, *ROLLUPS, *MONTHLY, *TOTALS, "net_income_by_quarter", "net_income_by_carrier"]
SAME_TOTALS = [("cancellations_by_date", "cancellations_by_state"), ("net_income_by_quarter", "net_income_by_carrier")]

_MANIFEST = """published_at timestamp, release string,
               reports array<struct<report: string, row_count: bigint, total: double>>"""


def write_flight_reports(one: DataFrame, folder: str) -> None:
    """Headerless CSV of each report in the rows of `flight_reports_one_scan`."""
    for report in flights.FLIGHT_REPORTS:
        if report == "daily_delays":
            cols = [F.col("key_date").alias("fl_date"), F.col("value1").alias("avg_dep_delay"), F.col("value2").alias("avg_arr_delay")]
        else:
            whole = report.startswith("cancellations")
            cols = [F.col("key_date" if report.endswith("by_date") else "key_state"), F.col("value1").cast("long") if whole else F.col("value1")]
        sinks.write_csv_parts(one.where(F.col("report") == report).select(*cols).orderBy(cols[0]), f"{folder}/{report}")


def write_traffic_reports(one: DataFrame, folder: str) -> None:
    """One CSV with a header of each report in the rows of `carrier_traffic_reports_one_scan`."""
    for report in MONTHLY + TOTALS:
        part = one.where(F.col("report") == report).drop("report")
        if report in MONTHLY:
            sinks.write_report(part, f"{folder}/{report}", traffic.MONTHLY_HEADER, ["period", "unique_carrier_name"])
        else:
            sinks.write_report(part.drop("period"), f"{folder}/{report}", traffic.TOTAL_HEADER, ["unique_carrier_name"])


def write_income_reports(one: DataFrame, folder: str, reports: list[str] | None = None) -> None:
    """One CSV with a header of each report in the rows of `net_income_reports_one_scan`."""
    for report in reports or INCOME:
        header, order = INCOME[report]
        keys = {"net_income_by_quarter": ["period"], "net_income_by_carrier": ["unique_carrier_name"]}.get(report, ["period", "unique_carrier_name"])
        sinks.write_report(one.where(F.col("report") == report).select(*keys, "net_income"), f"{folder}/{report}", header, order)


def check_shared_totals(totals: dict[str, tuple]) -> None:
    """Fail unless reports over the same rows add up to the same total, apart from rounding.

    `totals` holds (row count, total, sum of absolute values) per report.
    """
    for a, b in SAME_TOTALS:
        (_, x, size), (_, y, _) = totals[a], totals[b]
        if abs((x or 0) - (y or 0)) > 1e-9 * (size or 0):
            raise ValueError(f"nothing is published: {a} adds up to {x}, {b} to {y}")


def publish(flight_rows: DataFrame, market: DataFrame, filings: DataFrame, lines: DataFrame, site: str) -> DataFrame:
    """Write all all-carrier reports below `site` as one release and return `current_release`.

    Each typed table is aggregated once for all of its reports. If totals disagree or the
    job ends early, readers keep the release before. Older releases stay in `site/releases`
    until whoever keeps the site removes them.
    """
    spark, release = flight_rows.sparkSession, uuid.uuid4().hex
    folder = f"{site.rstrip('/')}/releases/{release}"
    by_flight = checkpoint(flights.flight_reports_one_scan(flight_rows))
    by_carrier = checkpoint(traffic.carrier_traffic_reports_one_scan(market))
    by_income = checkpoint(income.net_income_reports_one_scan(filings))
    by_line = {name: checkpoint(getattr(rollups, name)(lines)) for name in ROLLUPS}

    values = [by_flight.select("report", F.col("value1").cast("double").alias("value")),
              by_carrier.select("report", F.col(traffic.TOTALS[0]).cast("double").alias("value")),
              by_income.select("report", F.col("net_income").cast("double").alias("value")),
              *(rows.select(F.lit(name).alias("report"), F.col(rows.columns[-1]).cast("double").alias("value")) for name, rows in by_line.items())]
    sums = (functools.reduce(DataFrame.unionByName, values).groupBy("report")
            .agg(F.count(F.lit(1)), F.sum("value"), F.sum(F.abs("value"))).collect())  # one row per report
    totals = dict.fromkeys(ALL_CARRIERS, (0, None, None)) | {name: tuple(rest) for name, *rest in sums}
    check_shared_totals(totals)

    write_flight_reports(by_flight, folder)
    write_traffic_reports(by_carrier, folder)
    write_income_reports(by_income, folder, ["net_income_by_quarter", "net_income_by_carrier"])
    for name, rows in by_line.items():
        sinks.write_tuples(rows, f"{folder}/{name}")
    line = (dt.datetime.now(dt.UTC), release, [(name, *totals[name][:2]) for name in ALL_CARRIERS])
    spark.createDataFrame([line], _MANIFEST).coalesce(1).write.mode("append").parquet(f"{site.rstrip('/')}/manifest")
    return current_release(spark, site)


def current_release(spark: SparkSession, site: str) -> DataFrame:
    """(report, row_count, total) of the newest release; its files are in `releases/<release>`.

    `total` sums a report's first value column and is null without a value.
    """
    newest = (spark.read.schema(_MANIFEST).parquet(f"{site.rstrip('/')}/manifest")
              .agg(F.max_by("reports", F.struct("published_at", "release")).alias("reports")))
    return newest.select(F.inline("reports")).orderBy("report")


def _totals_sql(report: str, sql: str, value: str) -> str:
    return f"SELECT '{report}' AS report, count(*) AS row_count, CAST(sum({value}) AS DOUBLE) AS total FROM ({sql.strip().rstrip(';')})"


_VALUES = {"cancellations_by_date": "cancellations", "cancellations_by_state": "cancellations", "daily_delays": "avg_dep_delay",
           "cancellation_rate_by_date": "cancellation_rate", "cancellation_rate_by_state": "cancellation_rate",
           "passengers_by_source_month": "passengers", "distance_by_source_month": "distance", "passengers_by_region_carrier_month": "passengers",
           "net_income_by_quarter": "net_income", "net_income_by_carrier": "net_income"}

PUBLISHED_TOTALS_SQL = "\nUNION ALL ".join(
    _totals_sql(name, next(getattr(module, f"{name.upper()}_SQL") for module in (flights, traffic, rollups, income)
                           if hasattr(module, f"{name.upper()}_SQL")), _VALUES.get(name, traffic.TOTALS[0]))
    for name in ALL_CARRIERS) + "\nORDER BY report"
