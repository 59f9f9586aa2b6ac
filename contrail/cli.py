"""Run one report as a batch job and write it in its published format.

    spark-submit -m contrail.cli REPORT [inputs] --output PATH [options]
    python -m contrail.cli REPORT [inputs] --output PATH [options]

Inputs come either from raw files as they arrive from the source or from an
extract folder of Parquet tables:

    --flights PATH       monthly on-time CSV files (glob or folder), with header
    --market PATH        yearly T-100 Market CSV files (glob, folder or list)
    --market-dir DIR     folder of t100_market_<year>.csv files, chosen by year
    --income PATH        Schedule P-1.2 CSV file(s)
    --extract DIR        folder with flight_records / t100_market / p12_income /
                         market_lines Parquet extracts

Output formats: the daily and state flight reports write headerless CSV part
files and refuse an existing folder; the carrier and income reports write one
sorted CSV with a header, replacing an earlier one; the raw-line roll-ups
write tuple lines such as (DU,1992-1,3506929); the one-scan jobs write each
report to its own sub-folder from a single read; the load, quarantine and
de-duplication jobs write Parquet tables.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.graph import checkpoint
from contrail.operators.typing import typed_flights, typed_income, typed_market
from contrail.plans import flights, income, published, rollups, traffic
from contrail.plans.published import INCOME, MONTHLY, TOTALS
from contrail.session import build_session, sizing_conf
from contrail.sources import csv_files, extracts, sinks

HEADERLESS = ["cancellations_by_date", "cancellations_by_state", "cancellation_rate_by_date",
              "cancellation_rate_by_state", "daily_delays"]
TUPLES = ["passengers_by_source_month", "distance_by_source_month",
          "passengers_by_region_carrier_month"]
ONE_SCAN = ["flight_reports_one_scan", "carrier_traffic_reports_one_scan",
            "net_income_reports_one_scan"]
LOADS = ["load_flight_records", "load_market_table", "load_income_filings",
         "market_lines_to_table"]
TABLES = ["market_rejected_rows", "income_rejected_rows", "dedupe_market_rows"]
REPORTS = HEADERLESS + TUPLES + MONTHLY + TOTALS + list(INCOME) + ONE_SCAN + LOADS + TABLES
JOB_MODULES = ["flights", "traffic", "rollups", "income", "analysis", "legs", "schedule", "carriers", "levels", "network", "models", "release"]


def other_jobs() -> dict:
    """Every other job of `contrail.jobs`, runnable from an extract folder."""
    found = {}
    for module in JOB_MODULES:
        jobs = importlib.import_module(f"contrail.jobs.{module}")
        for name, fn in inspect.getmembers(jobs, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == jobs.__name__ and name not in REPORTS:
                found[name] = fn
    return found


def _flights(spark: SparkSession, args) -> DataFrame:
    raw = (csv_files.read_flight_files(spark, args.flights) if args.flights
           else extracts.flight_records(spark, args.extract))
    return typed_flights(raw)


def _raw_market(spark: SparkSession, args) -> DataFrame:
    if args.market:
        return csv_files.read_market_files(spark, args.market)
    if args.market_dir:
        return csv_files.read_market_year_files(spark, args.market_dir, args.start, args.stop)
    return extracts.market_records(spark, args.extract)


def _raw_income(spark: SparkSession, args) -> DataFrame:
    return (csv_files.read_income_files(spark, args.income) if args.income
            else extracts.income_records(spark, args.extract))


def _lines(spark: SparkSession, args, by_year: bool) -> DataFrame:
    if args.market_dir:
        paths = (csv_files.market_year_paths(args.market_dir, args.start, args.stop) if by_year
                 else args.market_dir)
        return csv_files.read_text_lines(spark, paths)
    return extracts.market_lines(spark, args.extract)


def run(spark: SparkSession, args) -> None:
    name, out = args.report, args.output
    if name in HEADERLESS:
        sinks.write_csv_parts(getattr(flights, name)(_flights(spark, args)), out)
    elif name in TUPLES:
        by_year = name != "passengers_by_region_carrier_month"
        lines = _lines(spark, args, by_year)
        report = (getattr(rollups, name)(lines) if not by_year
                  else getattr(rollups, name)(lines, args.start, args.stop, check_missing=not args.market_dir))
        sinks.write_tuples(report, out)
    elif name in MONTHLY:
        report = getattr(traffic, name)(typed_market(_raw_market(spark, args)), args.carrier)
        sinks.write_report(report, out, traffic.MONTHLY_HEADER, ["period", "unique_carrier_name"])
    elif name in TOTALS:
        report = getattr(traffic, name)(typed_market(_raw_market(spark, args)))
        sinks.write_report(report, out, traffic.TOTAL_HEADER, ["unique_carrier_name"])
    elif name in INCOME:
        header, order = INCOME[name]
        inc = typed_income(_raw_income(spark, args))
        report = (income.carrier_net_income_by_quarter(inc, args.carrier or income.DEFAULT_CARRIER)
                  if name == "carrier_net_income_by_quarter" else getattr(income, name)(inc))
        sinks.write_report(report, out, header, order)
    elif name == "flight_reports_one_scan":
        published.write_flight_reports(checkpoint(flights.flight_reports_one_scan(_flights(spark, args))), out)
    elif name == "carrier_traffic_reports_one_scan":
        published.write_traffic_reports(checkpoint(traffic.carrier_traffic_reports_one_scan(typed_market(_raw_market(spark, args)))), out)
    elif name == "net_income_reports_one_scan":
        carrier = args.carrier or income.DEFAULT_CARRIER
        published.write_income_reports(checkpoint(income.net_income_reports_one_scan(typed_income(_raw_income(spark, args)), carrier)), out)
    elif name == "load_flight_records":
        sinks.write_table(_flights(spark, args), out)
    elif name == "load_market_table":
        sinks.write_table(typed_market(_raw_market(spark, args)), out, ["year"], only=args.replace_year)
    elif name == "load_income_filings":
        sinks.write_table(typed_income(_raw_income(spark, args)), out)
    elif name == "market_lines_to_table":
        sinks.write_table(rollups.market_lines_to_table(_lines(spark, args, False)), out, ["year"])
    elif name == "market_rejected_rows":
        sinks.write_table(traffic.market_rejected_rows(_raw_market(spark, args)), out)
    elif name == "dedupe_market_rows":
        sinks.write_table(traffic.dedupe_market_rows(_raw_market(spark, args)), out)
    elif name == "income_rejected_rows":
        sinks.write_table(income.income_rejected_rows(_raw_income(spark, args)), out)
    elif name in other_jobs():
        if not args.extract:
            raise SystemExit(f"{name} reads an extract folder: pass --extract")
        other_jobs()[name](spark, args.extract).write.mode("overwrite") \
            .option("header", True).options(quote='"', escape='"').csv(out)
    else:
        raise SystemExit(f"unknown report {name}")


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="contrail", description=__doc__.split("\n\n")[0])
    p.add_argument("report", choices=REPORTS + sorted(other_jobs()))
    p.add_argument("--output", required=True)
    p.add_argument("--flights")
    p.add_argument("--market", nargs="+")
    p.add_argument("--market-dir")
    p.add_argument("--income", nargs="+")
    p.add_argument("--extract")
    p.add_argument("--carrier")
    p.add_argument("--start", type=int, default=1990)
    p.add_argument("--stop", type=int, default=2020)
    p.add_argument("--replace-year", type=int, help="load_market_table: replace this year alone, with its rows "
                   "from all given files; files of neighbouring years may hold some")
    p.add_argument("--shared-folder", help="folder that all machines share, for jobs that work in steps")
    p.add_argument("--input-bytes", type=int, help="size of the input, to size partitions by")
    p.add_argument("--master")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session(f"contrail-{args.report}", master=args.master, shared_folder=args.shared_folder,
                          conf=sizing_conf(args.input_bytes) if args.input_bytes else None)
    run(spark, args)


if __name__ == "__main__":
    main()
