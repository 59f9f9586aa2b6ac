"""Parsing of text measures and date parts.

The extracts keep every measure as text, exactly as a CSV reader with an
all-text schema returns it. Header lines, `NaN`, `Infinity`, `NA`, words and
blanks all occur. These expressions turn text into typed values and return
NULL for anything that is not a usable value, so that aggregates skip it.
They are plain Catalyst expressions (regular-expression match plus cast), so
they run inside whole-stage code generation with no Python involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction, or a
# bare fraction. No exponent, no white space (a final line feed included), no NaN or Infinity.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# A money amount: a decimal number with at most two digits after the point.
CENTS_PATTERN = r"^[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})\z"
# An integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

_INF = float("inf")


def _quoted(name: str) -> str:
    return f"`{name}`"


def _literal(pattern: str) -> str:
    """A pattern as a SQL string, in which a backslash is written twice."""
    return "'" + pattern.replace("\\", "\\\\") + "'"


# --- the rules as Spark SQL expression text -------------------------------------------
# Building a typed projection from SQL text costs one call into the JVM per
# column instead of one per operator, which keeps wide projections cheap to plan.


def number_sql(name: str) -> str:
    """SQL text of `to_number` for a column name."""
    c = _quoted(name)
    return (f"CASE WHEN {c} RLIKE {_literal(DECIMAL_PATTERN)} AND abs(try_cast({c} AS DOUBLE)) < "
            f"CAST('Infinity' AS DOUBLE) THEN try_cast({c} AS DOUBLE) END")


def cents_sql(name: str) -> str:
    """SQL text of `to_cents` for a column name."""
    c = _quoted(name)
    return f"CASE WHEN {c} RLIKE {_literal(CENTS_PATTERN)} THEN try_cast({c} AS DECIMAL(18,2)) END"


def int_sql(name: str) -> str:
    """SQL text of `to_int` for a column name."""
    c = _quoted(name)
    return f"CASE WHEN {c} RLIKE {_literal(INTEGER_PATTERN)} THEN try_cast({c} AS INT) END"


def month_sql(name: str) -> str:
    """SQL text of `to_month` for a column name."""
    i = int_sql(name)
    return f"CASE WHEN ({i}) BETWEEN 1 AND 12 THEN ({i}) END"


def quarter_sql(name: str) -> str:
    """SQL text of `to_quarter` for a column name."""
    i = int_sql(name)
    return f"CASE WHEN ({i}) BETWEEN 1 AND 4 THEN ({i}) END"


# --- the same rules as Column expressions ----------------------------------------------


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c: Column | str) -> Column:
    """Text to double when it is a finite decimal number, else NULL."""
    if isinstance(c, str):
        return F.expr(number_sql(c))
    value = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(_INF)), value)


def to_cents(c: Column | str) -> Column:
    """Text to decimal(18,2) when it has at most two decimals, else NULL."""
    if isinstance(c, str):
        return F.expr(cents_sql(c))
    return F.when(c.rlike(CENTS_PATTERN), c.try_cast("decimal(18,2)"))


def to_int(c: Column | str) -> Column:
    """Text to int when it is an integer that fits, else NULL."""
    if isinstance(c, str):
        return F.expr(int_sql(c))
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def _in_range(value: Column, low: int, high: int) -> Column:
    return F.when(value.between(low, high), value)


def to_month(c: Column | str) -> Column:
    """Text to a month number 1 to 12, else NULL (so month 13 is NULL)."""
    if isinstance(c, str):
        return F.expr(month_sql(c))
    return _in_range(to_int(c), 1, 12)


def to_quarter(c: Column | str) -> Column:
    """Text to a quarter number 1 to 4, else NULL."""
    if isinstance(c, str):
        return F.expr(quarter_sql(c))
    return _in_range(to_int(c), 1, 4)


def truncate(c: Column | str) -> Column:
    """A double truncated toward zero to a long (NULL stays NULL)."""
    return _col(c).try_cast("long")
