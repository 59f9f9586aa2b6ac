"""Builders for small raw tables in the shape of the extracts."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from contrail.sources.layouts import MARKET_FIELDS

FLIGHT_SCHEMA = ("airline_id bigint, fl_date date, unique_carrier string, origin string, "
                 "state string, dest string, flight_num int, dep_delay string, arr_delay string, "
                 "cancelled string, source_file string, loaded_at timestamp_ntz")
MARKET_SCHEMA = ", ".join(f"{c} string" for c in MARKET_FIELDS) + \
    ", source_file string, loaded_at timestamp_ntz"
INCOME_SCHEMA = ("net_income string, unique_carrier_name string, year string, quarter string, "
                 "source_file string")
LINES_SCHEMA = "line_id bigint, source_file string, line string"

LOADED = dt.datetime(2001, 2, 3, 4, 5, 6)


def flights_df(spark, rows):
    """rows: (fl_date 'YYYY-MM-DD', state, dep_delay, arr_delay, cancelled[, source_file[, loaded_at]])"""
    out = []
    for r in rows:
        day = dt.date.fromisoformat(r[0])
        source = r[5] if len(r) > 5 else f"flights_{day:%Y_%m}.csv"
        loaded = r[6] if len(r) > 6 else LOADED
        out.append((100, day, "AA", "ORD", r[1], "LGA", 7, r[2], r[3], r[4], source, loaded))
    return spark.createDataFrame(out, FLIGHT_SCHEMA)


def market_row(**fields) -> tuple:
    values = [fields.get(c) for c in MARKET_FIELDS]
    return tuple(values) + (fields.get("source_file", "t100_market_1990.csv"),
                            fields.get("loaded_at", dt.datetime(1991, 3, 1)))


def market_df(spark, dict_rows):
    return spark.createDataFrame([market_row(**r) for r in dict_rows], MARKET_SCHEMA)


def csv_field(value) -> str:
    if value is None:
        return ""
    if any(ch in value for ch in ',"'):
        return '"' + value.replace('"', '""') + '"'
    return value


def market_line(trailing_comma: bool = True, **fields) -> str:
    line = ",".join(csv_field(fields.get(c)) for c in MARKET_FIELDS)
    return line + ("," if trailing_comma else "")


def income_df(spark, rows):
    """rows: (net_income, name, year, quarter[, source_file])"""
    return spark.createDataFrame(
        [tuple(r[:4]) + ((r[4] if len(r) > 4 else "schedule_p12.csv"),) for r in rows],
        INCOME_SCHEMA)


def norm(value):
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value.isoformat()
    return value


def as_set(rows) -> list:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def as_list(rows) -> list:
    return [tuple(norm(v) for v in r) for r in rows]
