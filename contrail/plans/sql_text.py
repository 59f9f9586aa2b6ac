"""SQL text fragments that restate the parsing rules for the `_SQL` checks.

They mirror `contrail.functions` in DuckDB's dialect: `regexp_full_match`
anchors the same patterns, and casts are spelled so that DuckDB and Spark
agree (truncation toward zero, NULL for anything unusable).
"""

from __future__ import annotations

DECIMAL_RE = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"
CENTS_RE = "[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})"
INTEGER_RE = "[+-]?[0-9]+"


def num(c: str) -> str:
    """Finite decimal text to DOUBLE, else NULL."""
    return f"(CASE WHEN regexp_full_match({c}, '{DECIMAL_RE}') THEN CAST({c} AS DOUBLE) END)"


def cents(c: str) -> str:
    """Money text with at most two decimals to DECIMAL(18,2), else NULL."""
    return f"(CASE WHEN regexp_full_match({c}, '{CENTS_RE}') THEN TRY_CAST({c} AS DECIMAL(18,2)) END)"


def integer(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{INTEGER_RE}') THEN TRY_CAST({c} AS INTEGER) END)"


def month(c: str) -> str:
    return f"(CASE WHEN {integer(c)} BETWEEN 1 AND 12 THEN {integer(c)} END)"


def quarter(c: str) -> str:
    return f"(CASE WHEN {integer(c)} BETWEEN 1 AND 4 THEN {integer(c)} END)"


def trunc_long(x: str) -> str:
    return f"CAST(trunc({x}) AS BIGINT)"


def ym(year: str, mon: str) -> str:
    """`1992-1` from typed year and month, NULL if either is NULL."""
    return f"(CAST({year} AS VARCHAR) || '-' || CAST({mon} AS VARCHAR))"


def ymm(year: str, mon: str) -> str:
    """`1990-01` from typed year and month."""
    return f"(CAST({year} AS VARCHAR) || '-' || lpad(CAST({mon} AS VARCHAR), 2, '0'))"


def mdy(year: str, mon: str) -> str:
    return f"(CAST({mon} AS VARCHAR) || '/01/' || CAST({year} AS VARCHAR))"
