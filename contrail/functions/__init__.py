"""Column expressions used by the readers and reports."""

from contrail.functions.values import (
    CENTS_PATTERN,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    to_cents,
    to_int,
    to_month,
    to_number,
    to_quarter,
    truncate,
)
from contrail.functions.periods import (
    day_month_year,
    month_key,
    year_month,
    year_month_padded,
    year_quarter,
)

__all__ = [
    "CENTS_PATTERN", "DECIMAL_PATTERN", "INTEGER_PATTERN",
    "to_cents", "to_int", "to_month", "to_number", "to_quarter", "truncate",
    "day_month_year", "month_key", "year_month", "year_month_padded", "year_quarter",
]
