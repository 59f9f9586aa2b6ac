"""Period labels for reports.

Every label is NULL when one of its parts is NULL, so an incomplete date gives
one NULL period rather than text such as `1990-` or `null-3`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(year: Column | str, month: Column | str) -> Column:
    """`1992-1`: year, dash, unpadded month."""
    return F.concat(_col(year).cast("string"), F.lit("-"), _col(month).cast("string"))


def year_month_padded(year: Column | str, month: Column | str) -> Column:
    """`1990-01`: year, dash, two-digit month; sorts in time order."""
    return F.concat(_col(year).cast("string"), F.lit("-"),
                    F.lpad(_col(month).cast("string"), 2, "0"))


def day_month_year(year: Column | str, month: Column | str) -> Column:
    """`2/01/1993`: first of the month with an unpadded month."""
    return F.concat(_col(month).cast("string"), F.lit("/01/"), _col(year).cast("string"))


def year_quarter(year: Column | str, quarter: Column | str) -> Column:
    """`1990-1`: year, dash, quarter number without a `Q`."""
    return F.concat(_col(year).cast("string"), F.lit("-"), _col(quarter).cast("string"))


def month_key(day: Column | str) -> Column:
    """`2001-07` for a date: the calendar month it falls in."""
    return F.date_format(_col(day), "yyyy-MM")


def epoch_seconds(time: str) -> Column:
    """Seconds since 1970 of a timestamp without zone, whatever the session's zone."""
    return (F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("long") * 86400
            + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time))
