"""Cancellation and delay reports over on-time flight records.

Input is a typed flight table (`contrail.operators.typing.typed_flights`):
`dep_delay`, `arr_delay` and `cancelled` are doubles, NULL when the text was
not a finite decimal number. Rules shared by all reports:

* every row counts, repeated rows included;
* a cancellation count sums the flag truncated toward zero, and a group whose
  flags are all missing gets NULL rather than 0;
* a rate is the mean of the valid flags, so missing flags leave both the
  numerator and the denominator;
* mean delays use only rows that carry both delays, one shared count;
* states are exact text: `Ohio`, `OHIO` and `Ohio ` are three groups, and a
  NULL state is a group of its own.

Every report is one scan, a partial aggregate before one hash exchange, and at
most one range exchange for the final order.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.functions.periods import month_key
from contrail.functions.values import to_number, truncate
from contrail.operators.aggregates import count_flag, means, rate
from contrail.operators.quality import audit_by
from contrail.plans import sql_text as q

# --- shared aggregate expressions -------------------------------------------------


def _cancellations() -> Column:
    return F.sum(truncate("cancelled"))


def _rate() -> Column:
    return F.avg("cancelled")


def _valid_flags() -> Column:
    return F.count("cancelled")


def _both_delays() -> Column:
    return F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull()


def _with_both_delays(flights: DataFrame) -> DataFrame:
    return flights.where(_both_delays())


# --- the five classic reports ------------------------------------------------------


def cancellations_by_date(flights: DataFrame) -> DataFrame:
    """Cancelled flights per flight date, ordered by date."""
    return count_flag(flights, ["fl_date"], "cancelled", "cancellations").orderBy("fl_date")


def cancellations_by_state(flights: DataFrame) -> DataFrame:
    """Cancelled flights per origin state text, ordered by state, NULL first."""
    return count_flag(flights, ["state"], "cancelled", "cancellations").orderBy("state")


def cancellation_rate_by_date(flights: DataFrame) -> DataFrame:
    """Share of valid flags that are cancellations, per flight date."""
    return rate(flights, ["fl_date"], "cancelled", "cancellation_rate").orderBy("fl_date")


def cancellation_rate_by_state(flights: DataFrame) -> DataFrame:
    """Share of valid flags that are cancellations, per state text."""
    return rate(flights, ["state"], "cancelled", "cancellation_rate").orderBy("state")


def daily_delays(flights: DataFrame) -> DataFrame:
    """Mean departure and arrival delay per date over rows with both delays."""
    return (means(flights, ["fl_date"],
                  {"dep_delay": "avg_dep_delay", "arr_delay": "avg_arr_delay"})
            .orderBy("fl_date"))


# --- all five in one pass ------------------------------------------------------------

FLIGHT_REPORTS = [
    "cancellations_by_date", "cancellations_by_state", "cancellation_rate_by_date",
    "cancellation_rate_by_state", "daily_delays",
]


def _report_row(name: str, key_date: Column, key_state: Column, v1: Column,
                v2: Column) -> Column:
    return F.struct(F.lit(name).alias("report"), key_date.cast("date").alias("key_date"),
                    key_state.cast("string").alias("key_state"),
                    v1.cast("double").alias("value1"), v2.cast("double").alias("value2"))


def flight_reports_one_scan(flights: DataFrame) -> DataFrame:
    """The five reports as (report, key_date, key_state, value1, value2) rows.

    One aggregate over GROUPING SETS ((fl_date), (state)) reads the table once
    and shuffles once; `grouping_id` tells a NULL state group apart from the
    date-level rows. Each aggregated row then fans out to its reports.
    """
    both = _both_delays()
    parts = (flights.groupingSets([["fl_date"], ["state"]], "fl_date", "state")
             .agg(F.grouping_id().alias("_set"),
                  _cancellations().alias("cancellations"),
                  _rate().alias("rate"),
                  F.count(F.when(both, 1)).alias("both"),
                  F.avg(F.when(both, F.col("dep_delay"))).alias("dep"),
                  F.avg(F.when(both, F.col("arr_delay"))).alias("arr")))
    none = F.lit(None)
    by_date = F.col("_set") == 1
    by_state = F.col("_set") == 2
    rows = F.array(
        F.when(by_date, _report_row("cancellations_by_date", F.col("fl_date"), none,
                                    F.col("cancellations"), none)),
        F.when(by_state, _report_row("cancellations_by_state", none, F.col("state"),
                                     F.col("cancellations"), none)),
        F.when(by_date, _report_row("cancellation_rate_by_date", F.col("fl_date"), none,
                                    F.col("rate"), none)),
        F.when(by_state, _report_row("cancellation_rate_by_state", none, F.col("state"),
                                     F.col("rate"), none)),
        F.when(by_date & (F.col("both") > 0),
               _report_row("daily_delays", F.col("fl_date"), none, F.col("dep"), F.col("arr"))),
    )
    return parts.select(F.inline(F.filter(rows, lambda r: r.isNotNull())))


# --- further flight reports ----------------------------------------------------------


def cancellations_by_date_state(flights: DataFrame) -> DataFrame:
    """Valid flags, cancellations and rate per (date, state text)."""
    return (flights.groupBy("fl_date", "state")
            .agg(_valid_flags().alias("flights"),
                 _cancellations().alias("cancellations"),
                 _rate().alias("cancellation_rate")))


def on_time_share_by_carrier_month(flights: DataFrame, minutes: int = 15) -> DataFrame:
    """Share of each carrier's flights per month that arrive at most `minutes` late."""
    counts = (flights.where("arr_delay IS NOT NULL")
              .groupBy("unique_carrier", F.date_format("fl_date", "yyyy-MM").alias("month"))
              .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("arr_delay") <= minutes).alias("on_time")))
    return (counts.withColumn("on_time_share", F.col("on_time") / F.col("flights"))
            .orderBy("unique_carrier", "month"))


def delays_and_cancellations_by_route(flights: DataFrame) -> DataFrame:
    """Flights, cancellations and mean delays (rows with both delays) per directed route."""
    both = F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull()
    return (flights.groupBy("origin", "dest")
            .agg(F.count(F.lit(1)).alias("flights"), F.sum(F.col("cancelled").cast("long")).alias("cancellations"),
                 F.avg("cancelled").alias("cancellation_rate"),
                 F.avg(F.when(both, F.col("dep_delay"))).alias("avg_dep_delay"),
                 F.avg(F.when(both, F.col("arr_delay"))).alias("avg_arr_delay"))
            .orderBy("origin", "dest"))


def delays_by_state(flights: DataFrame) -> DataFrame:
    """Rows with both delays, and their mean delays, per state text."""
    return (_with_both_delays(flights).groupBy("state")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.avg("dep_delay").alias("avg_dep_delay"),
                 F.avg("arr_delay").alias("avg_arr_delay"))
            .orderBy("state"))


def delays_by_carrier(flights: DataFrame) -> DataFrame:
    """Flights, cancellation rate and mean delays per carrier code.

    Rates use valid flags; mean delays use rows with both delays, as in the
    daily reports.
    """
    both = _both_delays()
    return (flights.groupBy("unique_carrier")
            .agg(F.count(F.lit(1)).alias("rows"),
                 _cancellations().alias("cancellations"),
                 _rate().alias("cancellation_rate"),
                 F.count(F.when(both, 1)).alias("flights_with_delays"),
                 F.avg(F.when(both, F.col("dep_delay"))).alias("avg_dep_delay"),
                 F.avg(F.when(both, F.col("arr_delay"))).alias("avg_arr_delay"))
            .orderBy("unique_carrier"))


def cancellations_by_origin_airport(flights: DataFrame) -> DataFrame:
    """Rows, valid flags, cancellations and cancellation rate per origin airport code."""
    return (flights.groupBy("origin")
            .agg(F.count(F.lit(1)).alias("rows"), _valid_flags().alias("flights"),
                 _cancellations().alias("cancellations"), _rate().alias("cancellation_rate"))
            .orderBy("origin"))


def delays_by_day_of_week(flights: DataFrame) -> DataFrame:
    """Cancellation rate and mean delays per weekday (1 = Sunday ... 7 = Saturday)."""
    both = _both_delays()
    return (flights.groupBy(F.dayofweek("fl_date").alias("day_of_week"))
            .agg(F.count(F.lit(1)).alias("rows"), _rate().alias("cancellation_rate"),
                 F.count(F.when(both, 1)).alias("flights_with_delays"),
                 F.avg(F.when(both, F.col("dep_delay"))).alias("avg_dep_delay"),
                 F.avg(F.when(both, F.col("arr_delay"))).alias("avg_arr_delay"))
            .orderBy("day_of_week"))


def monthly_flight_summary(flights: DataFrame) -> DataFrame:
    """Per calendar month of the flight date (late rows count in their own month)."""
    both = _both_delays()
    return (flights.groupBy(month_key("fl_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 _cancellations().alias("cancellations"),
                 _rate().alias("cancellation_rate"),
                 F.avg(F.when(both, F.col("dep_delay"))).alias("avg_dep_delay"),
                 F.avg(F.when(both, F.col("arr_delay"))).alias("avg_arr_delay"))
            .orderBy("month"))


def reconcile_cancellation_totals(flights: DataFrame) -> DataFrame:
    """One row checking that the date and state reports share their totals.

    Both reports come from one GROUPING SETS aggregate, then a global
    aggregate adds up each side.
    """
    parts = (flights.groupingSets([["fl_date"], ["state"]], "fl_date", "state")
             .agg(F.grouping_id().alias("_set"),
                  _cancellations().alias("cancellations"),
                  _valid_flags().alias("flights")))
    by_date = F.col("_set") == 1
    by_state = F.col("_set") == 2
    totals = parts.agg(
        F.sum(F.when(by_date, F.col("cancellations"))).alias("by_date_cancellations"),
        F.sum(F.when(by_state, F.col("cancellations"))).alias("by_state_cancellations"),
        F.sum(F.when(by_date, F.col("flights"))).alias("by_date_flights"),
        F.sum(F.when(by_state, F.col("flights"))).alias("by_state_flights"))
    holds = (F.col("by_date_cancellations").eqNullSafe(F.col("by_state_cancellations"))
             & F.col("by_date_flights").eqNullSafe(F.col("by_state_flights")))
    return totals.withColumn("holds", holds)


_FILE_MONTH = r"^flights_([0-9]{4})_([0-9]{2})[.]csv$"


def _file_month(source_file: Column) -> Column:
    """`2001-07` for `flights_2001_07.csv`, NULL for other names."""
    year = F.regexp_extract(source_file, _FILE_MONTH, 1)
    mon = F.regexp_extract(source_file, _FILE_MONTH, 2)
    return F.when(year != "", F.concat(year, F.lit("-"), mon))


def flight_load_quality_by_file(raw_flights: DataFrame) -> DataFrame:
    """Load audit per monthly flight file, over the raw (text) flight records."""
    dep, arr, flag = F.col("dep_delay"), F.col("arr_delay"), F.col("cancelled")

    def bad(c: Column) -> Column:
        return c.isNotNull() & to_number(c).isNull()

    metrics = {
        "late_rows": month_key("fl_date") < _file_month(F.col("source_file")),
        "missing_both_delays": dep.isNull() & arr.isNull(),
        "arrival_only_missing": dep.isNotNull() & arr.isNull(),
        "bad_values": bad(dep) | bad(arr) | bad(flag),
        "null_cancelled": flag.isNull(),
    }
    return audit_by(raw_flights, "source_file", metrics).orderBy("source_file")


def late_flight_corrections(flights: DataFrame) -> DataFrame:
    """Per flight month: on-time versus late rows and their effect on cancellations."""
    on_time = F.col("source_file") == F.concat(
        F.lit("flights_"), F.date_format("fl_date", "yyyy_MM"), F.lit(".csv"))
    on_time = F.coalesce(on_time, F.lit(False))
    cancelled = truncate("cancelled")
    return (flights.groupBy(month_key("fl_date").alias("month"))
            .agg(F.count(F.when(on_time, 1)).alias("on_time_rows"),
                 F.count(F.when(~on_time, 1)).alias("late_rows"),
                 F.coalesce(F.sum(F.when(on_time, cancelled)), F.lit(0)).cast("bigint")
                 .alias("on_time_cancellations"),
                 F.coalesce(F.sum(cancelled), F.lit(0)).cast("bigint").alias("all_cancellations"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .orderBy("month"))


def delay_anomaly_days(flights: DataFrame, threshold: float = 3.0) -> DataFrame:
    """(state, date) pairs whose mean departure delay is over `threshold` sigma out.

    Daily means are aggregated first; the per-state mean and population
    standard deviation then run as a window over those daily rows, whose
    number per state is bounded by the calendar, not by the flight count.
    """
    daily = (_with_both_delays(flights).where(F.col("state").isNotNull())
             .groupBy("state", "fl_date")
             .agg(F.avg("dep_delay").alias("mean_dep_delay")))
    per_state = Window.partitionBy("state")
    scored = (daily.withColumn("_mu", F.avg("mean_dep_delay").over(per_state))
              .withColumn("_sigma", F.stddev_pop("mean_dep_delay").over(per_state)))
    return (scored.where((F.col("_sigma") > 0)
                         & (F.abs(F.col("mean_dep_delay") - F.col("_mu"))
                            > threshold * F.col("_sigma")))
            .select("state", "fl_date", "mean_dep_delay",
                    ((F.col("mean_dep_delay") - F.col("_mu")) / F.col("_sigma")).alias("z"))
            .orderBy("state", "fl_date"))


def approx_daily_delay_quantiles(flights: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of departure delay per date.

    `percentile_approx` keeps a mergeable quantile sketch per group, so a date
    with very many flights costs memory bounded by `accuracy`, and partial
    sketches combine before the shuffle. Rank error is at most n / accuracy.
    """
    valid = flights.where(F.col("dep_delay").isNotNull())
    return (valid.groupBy("fl_date")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.percentile_approx("dep_delay", [0.5, 0.9], accuracy).alias("_q"))
            .select("fl_date", "flights", F.col("_q")[0].alias("p50_dep_delay"),
                    F.col("_q")[1].alias("p90_dep_delay"))
            .orderBy("fl_date"))


# --- SQL statements of the same reports over the raw `flight_records` table ---------

_TYPED = (f"SELECT fl_date, state, source_file, loaded_at, {q.num('dep_delay')} AS dep, "
          f"{q.num('arr_delay')} AS arr, {q.num('cancelled')} AS c FROM flight_records")

CANCELLATIONS_BY_DATE_SQL = f"""
SELECT fl_date, CAST(SUM({q.trunc_long('c')}) AS BIGINT) AS cancellations
FROM ({_TYPED}) GROUP BY fl_date ORDER BY fl_date"""

CANCELLATIONS_BY_STATE_SQL = f"""
SELECT state, CAST(SUM({q.trunc_long('c')}) AS BIGINT) AS cancellations
FROM ({_TYPED}) GROUP BY state ORDER BY state NULLS FIRST"""

CANCELLATION_RATE_BY_DATE_SQL = f"""
SELECT fl_date, AVG(c) AS cancellation_rate
FROM ({_TYPED}) GROUP BY fl_date ORDER BY fl_date"""

CANCELLATION_RATE_BY_STATE_SQL = f"""
SELECT state, AVG(c) AS cancellation_rate
FROM ({_TYPED}) GROUP BY state ORDER BY state NULLS FIRST"""

DAILY_DELAYS_SQL = f"""
SELECT fl_date, AVG(dep) AS avg_dep_delay, AVG(arr) AS avg_arr_delay
FROM ({_TYPED}) WHERE dep IS NOT NULL AND arr IS NOT NULL
GROUP BY fl_date ORDER BY fl_date"""

FLIGHT_REPORTS_ONE_SCAN_SQL = f"""
SELECT 'cancellations_by_date' AS report, fl_date AS key_date, CAST(NULL AS VARCHAR) AS key_state,
       CAST(cancellations AS DOUBLE) AS value1, CAST(NULL AS DOUBLE) AS value2
FROM ({CANCELLATIONS_BY_DATE_SQL})
UNION ALL
SELECT 'cancellations_by_state', CAST(NULL AS DATE), state, CAST(cancellations AS DOUBLE), NULL
FROM ({CANCELLATIONS_BY_STATE_SQL})
UNION ALL
SELECT 'cancellation_rate_by_date', fl_date, NULL, cancellation_rate, NULL
FROM ({CANCELLATION_RATE_BY_DATE_SQL})
UNION ALL
SELECT 'cancellation_rate_by_state', CAST(NULL AS DATE), state, cancellation_rate, NULL
FROM ({CANCELLATION_RATE_BY_STATE_SQL})
UNION ALL
SELECT 'daily_delays', fl_date, NULL, avg_dep_delay, avg_arr_delay
FROM ({DAILY_DELAYS_SQL})"""

LOAD_FLIGHT_RECORDS_SQL = f"""
SELECT airline_id, fl_date, unique_carrier, origin, state, dest, flight_num,
       {q.num('dep_delay')} AS dep_delay, {q.num('arr_delay')} AS arr_delay,
       {q.num('cancelled')} AS cancelled, source_file, loaded_at
FROM flight_records"""

CANCELLATIONS_BY_DATE_STATE_SQL = f"""
SELECT fl_date, state, COUNT(c) AS flights,
       CAST(SUM({q.trunc_long('c')}) AS BIGINT) AS cancellations, AVG(c) AS cancellation_rate
FROM ({_TYPED}) GROUP BY fl_date, state"""

DELAYS_BY_STATE_SQL = f"""
SELECT state, COUNT(*) AS flights, AVG(dep) AS avg_dep_delay, AVG(arr) AS avg_arr_delay
FROM ({_TYPED}) WHERE dep IS NOT NULL AND arr IS NOT NULL
GROUP BY state ORDER BY state NULLS FIRST"""

DELAYS_BY_CARRIER_SQL = f"""
SELECT unique_carrier, COUNT(*) AS rows, CAST(SUM({q.trunc_long('c')}) AS BIGINT) AS cancellations,
       AVG(c) AS cancellation_rate,
       COUNT(*) FILTER (WHERE dep IS NOT NULL AND arr IS NOT NULL) AS flights_with_delays,
       AVG(CASE WHEN dep IS NOT NULL AND arr IS NOT NULL THEN dep END) AS avg_dep_delay,
       AVG(CASE WHEN dep IS NOT NULL AND arr IS NOT NULL THEN arr END) AS avg_arr_delay
FROM (SELECT unique_carrier, {q.num('dep_delay')} AS dep, {q.num('arr_delay')} AS arr,
             {q.num('cancelled')} AS c FROM flight_records)
GROUP BY 1 ORDER BY 1"""

CANCELLATIONS_BY_ORIGIN_AIRPORT_SQL = f"""
SELECT origin, COUNT(*) AS rows, COUNT(c) AS flights,
       CAST(SUM({q.trunc_long('c')}) AS BIGINT) AS cancellations, AVG(c) AS cancellation_rate
FROM (SELECT origin, {q.num('cancelled')} AS c FROM flight_records) GROUP BY 1 ORDER BY 1"""

DELAYS_BY_DAY_OF_WEEK_SQL = f"""
SELECT CAST(dayofweek(fl_date) + 1 AS INTEGER) AS day_of_week, COUNT(*) AS rows,
       AVG(c) AS cancellation_rate,
       COUNT(*) FILTER (WHERE dep IS NOT NULL AND arr IS NOT NULL) AS flights_with_delays,
       AVG(CASE WHEN dep IS NOT NULL AND arr IS NOT NULL THEN dep END) AS avg_dep_delay,
       AVG(CASE WHEN dep IS NOT NULL AND arr IS NOT NULL THEN arr END) AS avg_arr_delay
FROM ({_TYPED}) GROUP BY 1 ORDER BY 1"""

MONTHLY_FLIGHT_SUMMARY_SQL = f"""
SELECT strftime(fl_date, '%Y-%m') AS month, COUNT(*) AS rows,
       CAST(SUM({q.trunc_long('c')}) AS BIGINT) AS cancellations, AVG(c) AS cancellation_rate,
       AVG(CASE WHEN dep IS NOT NULL AND arr IS NOT NULL THEN dep END) AS avg_dep_delay,
       AVG(CASE WHEN dep IS NOT NULL AND arr IS NOT NULL THEN arr END) AS avg_arr_delay
FROM ({_TYPED}) GROUP BY 1 ORDER BY 1"""

RECONCILE_CANCELLATION_TOTALS_SQL = f"""
WITH d AS (SELECT fl_date, SUM({q.trunc_long('c')}) AS n, COUNT(c) AS f FROM ({_TYPED}) GROUP BY fl_date),
     s AS (SELECT state, SUM({q.trunc_long('c')}) AS n, COUNT(c) AS f FROM ({_TYPED}) GROUP BY state),
     t AS (SELECT (SELECT CAST(SUM(n) AS BIGINT) FROM d) AS by_date_cancellations,
                  (SELECT CAST(SUM(n) AS BIGINT) FROM s) AS by_state_cancellations,
                  (SELECT CAST(SUM(f) AS BIGINT) FROM d) AS by_date_flights,
                  (SELECT CAST(SUM(f) AS BIGINT) FROM s) AS by_state_flights)
SELECT *, (by_date_cancellations IS NOT DISTINCT FROM by_state_cancellations
           AND by_date_flights IS NOT DISTINCT FROM by_state_flights) AS holds FROM t"""

_BAD = "({c} IS NOT NULL AND {n} IS NULL)"

FLIGHT_LOAD_QUALITY_BY_FILE_SQL = f"""
WITH r AS (SELECT *, COUNT(*) OVER (PARTITION BY airline_id, fl_date, unique_carrier, origin, state,
                                   dest, flight_num, dep_delay, arr_delay, cancelled, source_file,
                                   loaded_at) AS copies FROM flight_records)
SELECT source_file, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE strftime(fl_date, '%Y-%m') <
      (CASE WHEN regexp_full_match(source_file, 'flights_[0-9]{{4}}_[0-9]{{2}}[.]csv')
            THEN substr(source_file, 9, 4) || '-' || substr(source_file, 14, 2) END)) AS late_rows,
  COUNT(*) FILTER (WHERE dep_delay IS NULL AND arr_delay IS NULL) AS missing_both_delays,
  COUNT(*) FILTER (WHERE dep_delay IS NOT NULL AND arr_delay IS NULL) AS arrival_only_missing,
  COUNT(*) FILTER (WHERE {_BAD.format(c='dep_delay', n=q.num('dep_delay'))}
                      OR {_BAD.format(c='arr_delay', n=q.num('arr_delay'))}
                      OR {_BAD.format(c='cancelled', n=q.num('cancelled'))}) AS bad_values,
  COUNT(*) FILTER (WHERE cancelled IS NULL) AS null_cancelled,
  CAST(SUM(1.0 - 1.0 / copies) AS BIGINT) AS repeated_rows
FROM r GROUP BY source_file ORDER BY source_file"""

LATE_FLIGHT_CORRECTIONS_SQL = f"""
WITH t AS (SELECT *, COALESCE(source_file = 'flights_' || strftime(fl_date, '%Y_%m') || '.csv', false)
                     AS on_time FROM ({_TYPED}))
SELECT strftime(fl_date, '%Y-%m') AS month,
       COUNT(*) FILTER (WHERE on_time) AS on_time_rows,
       COUNT(*) FILTER (WHERE NOT on_time) AS late_rows,
       CAST(COALESCE(SUM(CASE WHEN on_time THEN {q.trunc_long('c')} END), 0) AS BIGINT)
         AS on_time_cancellations,
       CAST(COALESCE(SUM({q.trunc_long('c')}), 0) AS BIGINT) AS all_cancellations,
       MAX(loaded_at) AS last_loaded_at
FROM t GROUP BY 1 ORDER BY 1"""

DELAY_ANOMALY_DAYS_SQL = f"""
WITH d AS (SELECT state, fl_date, AVG(dep) AS mean_dep_delay FROM ({_TYPED})
           WHERE dep IS NOT NULL AND arr IS NOT NULL AND state IS NOT NULL GROUP BY state, fl_date),
     s AS (SELECT *, AVG(mean_dep_delay) OVER (PARTITION BY state) AS mu,
                  STDDEV_POP(mean_dep_delay) OVER (PARTITION BY state) AS sigma FROM d)
SELECT state, fl_date, mean_dep_delay, (mean_dep_delay - mu) / sigma AS z
FROM s WHERE sigma > 0 AND abs(mean_dep_delay - mu) > 3 * sigma ORDER BY state, fl_date"""


# --- past states ---------------------------------------------------------------------


def cancellations_as_known_on(flights: DataFrame) -> DataFrame:
    """Every state the daily cancellation counts have been in, with the days between which it held.

    Rows are summed per flight date and day of loading; running sums over the loading days
    then give what was known. The report of any day D is the rows with `known_from` on or
    before D and `known_to` after D or null (`cancellations_known_on` picks them).
    """
    loads = (flights.groupBy("fl_date", F.to_date("loaded_at").alias("known_from"))
             .agg(F.count("cancelled").alias("flights"), F.sum(truncate(F.col("cancelled"))).alias("cancellations")))
    order = Window.partitionBy("fl_date").orderBy("known_from")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return loads.select("fl_date", "known_from", F.lead("known_from").over(order).alias("known_to"), F.sum("flights").over(so_far).alias("flights"),
                        F.sum("cancellations").over(so_far).cast("long").alias("cancellations")).orderBy("fl_date", "known_from")


def cancellations_known_on(states: DataFrame, day: date) -> DataFrame:
    """The daily cancellation report as it stood at the end of `day`, from all its past states."""
    at = F.lit(day)
    held = (F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at))
    return states.where(held).select("fl_date", "cancellations").orderBy("fl_date")


CANCELLATIONS_AS_KNOWN_ON_SQL = f"""
WITH loads AS (SELECT fl_date, CAST(loaded_at AS DATE) AS day, count({q.num('cancelled')}) AS n, sum({q.trunc_long(q.num('cancelled'))}) AS off
               FROM flight_records GROUP BY 1, 2)
SELECT fl_date, day AS known_from, lead(day) OVER w AS known_to, CAST(sum(n) OVER w AS BIGINT) AS flights,
       CAST(sum(off) OVER w AS BIGINT) AS cancellations
FROM loads WINDOW w AS (PARTITION BY fl_date ORDER BY day) ORDER BY 1, 2
"""
