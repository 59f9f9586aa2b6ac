"""Typing of the raw extracts: text in, typed columns out.

Each function keeps one output row per input row (except the header rows a
table names) and never corrects values: a field is either parsed exactly or
set to NULL. Text fields are copied unchanged, without trimming or re-casing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.values import cents_sql, int_sql, month_sql, number_sql, quarter_sql
from contrail.sources.layouts import (
    INCOME_HEADER_NET_INCOME,
    MARKET_FIELDS,
    MARKET_HEADER_PASSENGERS,
)

MEASURES = ["passengers", "freight", "mail", "distance"]
FLIGHT_VALUES = ["dep_delay", "arr_delay", "cancelled"]


def _q(name: str) -> str:
    return f"`{name}`"


def typed_flights(raw: DataFrame) -> DataFrame:
    """Flight records with delays and the cancelled flag as doubles."""
    return raw.selectExpr(
        "CAST(airline_id AS BIGINT) AS airline_id", "CAST(fl_date AS DATE) AS fl_date",
        "unique_carrier", "origin", "state", "dest", "CAST(flight_num AS INT) AS flight_num",
        *[f"{number_sql(c)} AS {c}" for c in FLIGHT_VALUES],
        "source_file", "loaded_at")


def is_market_header(passengers_text) -> F.Column:
    """True on a header line of a market file (never NULL)."""
    return F.coalesce(passengers_text == F.lit(MARKET_HEADER_PASSENGERS), F.lit(False))


_NOT_MARKET_HEADER = f"NOT coalesce(passengers = '{MARKET_HEADER_PASSENGERS}', false)"
_MARKET_TYPED = MEASURES + ["airline_id", "unique_carrier_name", "region", "year", "quarter",
                            "month", "data_source"]


def typed_market(raw: DataFrame) -> DataFrame:
    """Market rows without header lines, measures and date parts typed.

    The reported columns come first; the other text fields of the layout
    follow unchanged, then `loaded_at` when the input has it.
    """
    rest = [_q(c) for c in MARKET_FIELDS if c not in _MARKET_TYPED]
    tail = ["loaded_at"] if "loaded_at" in raw.columns else []
    lead = ["line_id"] if "line_id" in raw.columns else []
    return (raw.where(_NOT_MARKET_HEADER)
            .selectExpr(
                *lead,
                *[f"{number_sql(c)} AS {c}" for c in MEASURES],
                f"CAST({int_sql('airline_id')} AS BIGINT) AS airline_id",
                "unique_carrier_name", "region",
                f"{int_sql('year')} AS year",
                f"{quarter_sql('quarter')} AS quarter",
                f"{month_sql('month')} AS month",
                "data_source", "source_file", *rest, *tail))


def typed_income(raw: DataFrame) -> DataFrame:
    """Income filings without header rows, amount as decimal(18,2)."""
    return (raw.where(f"NOT coalesce(net_income = '{INCOME_HEADER_NET_INCOME}', false)")
            .selectExpr(f"{cents_sql('net_income')} AS net_income", "unique_carrier_name",
                        f"{int_sql('year')} AS year", f"{quarter_sql('quarter')} AS quarter",
                        "source_file"))
