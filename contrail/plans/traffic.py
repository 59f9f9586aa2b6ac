"""Carrier traffic reports over T-100 Market rows.

Input is a typed market table (`contrail.operators.typing.typed_market`):
measures are doubles, NULL when their text was not a finite decimal number,
and `year`, `month` (1 to 12) and `quarter` (1 to 4) are ints or NULL. Rules:

* a data source code is matched exactly: `DU` domestic and `IU`
  international traffic of US carriers;
* each measure is validated on its own; a bad freight value leaves the row's
  passengers and mail counted;
* carriers are identified by exact name text; a NULL name is a real group;
* a group whose passengers, freight or mail total has no valid value at all
  is dropped, since the report could not state that total;
* totals are untruncated sums.

Each report is one scan with a partial aggregate before the shuffle, so even a
carrier holding a large share of all rows is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.periods import year_month_padded
from contrail.functions.values import to_int, to_month, to_number, truncate
from contrail.operators.aggregates import sums
from contrail.operators.combine import combine_measures
from contrail.operators.filters import drop_invalid, for_carrier, for_source
from contrail.operators.quality import audit_by, is_bad, reasons
from contrail.operators.typing import MEASURES, is_market_header
from contrail.plans import sql_text as q
from contrail.sources.layouts import MARKET_FIELDS

DOMESTIC = "DU"
INTERNATIONAL = "IU"
NAME = "unique_carrier_name"
TOTALS = ["total_passengers", "total_freight", "total_mail"]
TRAFFIC = {"passengers": "total_passengers", "freight": "total_freight", "mail": "total_mail"}
MONTHLY_HEADER = ["DATE", "UNIQUE_CARRIER_NAME", "TOTAL_PASSENGERS", "TOTAL_FREIGHT", "TOTAL_MAIL"]
TOTAL_HEADER = ["UNIQUE_CARRIER_NAME", "TOTAL_PASSENGERS", "TOTAL_FREIGHT", "TOTAL_MAIL"]
# Carrier reported by the one-carrier reports when no other is named.
DEFAULT_CARRIER = "Meridian Skyways Co."


def _traffic() -> list[Column]:
    return [F.sum("passengers").alias("total_passengers"),
            F.sum("freight").alias("total_freight"),
            F.sum("mail").alias("total_mail")]


def _period() -> Column:
    return year_month_padded("year", "month")


def carrier_monthly_traffic(market: DataFrame, source: str,
                            carrier: str | None = None) -> DataFrame:
    """Passengers, freight and mail per month and carrier for one source code.

    Rows without a valid month drop out. With `carrier`, only rows whose name
    equals it exactly count; the filter is pushed to the scan.
    """
    rows = for_carrier(for_source(market, source).where(F.col("month").isNotNull()), carrier)
    return (sums(rows, [_period().alias("period"), NAME], TRAFFIC)
            .dropna(subset=TOTALS)
            .orderBy("period", NAME))


def carrier_monthly_traffic_by_measure(market: DataFrame, source: str,
                                       carrier: str | None = None) -> DataFrame:
    """The monthly report built as three per-measure aggregates joined on their keys.

    Each measure is summed over the rows where it is valid, then the three
    totals are inner-joined NULL-safe on (period, name): a group survives only
    with all three. It equals `carrier_monthly_traffic`, which gets the same
    rows from one aggregate; this form reads the input once per measure.
    """
    rows = for_carrier(for_source(market, source).where(F.col("month").isNotNull()), carrier)
    keys = ["period", NAME]
    parts = [sums(drop_invalid(rows, m), [_period().alias("period"), NAME], {m: f"total_{m}"})
             for m in ("passengers", "freight", "mail")]
    return combine_measures(parts, keys).orderBy(*keys)


def carrier_total_traffic(market: DataFrame, source: str) -> DataFrame:
    """Passengers, freight and mail per carrier over all years and months."""
    return (sums(for_source(market, source), [NAME], TRAFFIC)
            .dropna(subset=TOTALS)
            .orderBy(NAME))


def domestic_monthly_traffic(market: DataFrame, carrier: str | None = None) -> DataFrame:
    return carrier_monthly_traffic(market, DOMESTIC, carrier)


def international_monthly_traffic(market: DataFrame, carrier: str | None = None) -> DataFrame:
    return carrier_monthly_traffic(market, INTERNATIONAL, carrier)


def domestic_total_traffic(market: DataFrame) -> DataFrame:
    return carrier_total_traffic(market, DOMESTIC)


def international_total_traffic(market: DataFrame) -> DataFrame:
    return carrier_total_traffic(market, INTERNATIONAL)


TRAFFIC_REPORTS = {
    ("DU", True): "domestic_monthly_traffic",
    ("IU", True): "international_monthly_traffic",
    ("DU", False): "domestic_total_traffic",
    ("IU", False): "international_total_traffic",
}


def carrier_traffic_reports_one_scan(market: DataFrame) -> DataFrame:
    """The four DU/IU monthly and all-years reports from one read.

    One aggregate over GROUPING SETS ((data_source, month_ok, period, name),
    (data_source, name)): the first set gives the monthly reports (keeping
    rows with a valid month), the second the all-years totals.
    """
    rows = (market.where(F.col("data_source").isin(DOMESTIC, INTERNATIONAL))
            .withColumn("_month_ok", F.col("month").isNotNull())
            .withColumn("period", _period()))
    parts = (rows.groupingSets([["data_source", "_month_ok", "period", NAME],
                                ["data_source", NAME]],
                               "data_source", "_month_ok", "period", NAME)
             .agg(F.grouping_id().alias("_set"), *_traffic()))
    monthly = F.col("_set") == 0
    report = F.when(monthly & (F.col("data_source") == DOMESTIC), F.lit(TRAFFIC_REPORTS[("DU", True)])) \
        .when(monthly, F.lit(TRAFFIC_REPORTS[("IU", True)])) \
        .when(F.col("data_source") == DOMESTIC, F.lit(TRAFFIC_REPORTS[("DU", False)])) \
        .otherwise(F.lit(TRAFFIC_REPORTS[("IU", False)]))
    return (parts.where(~monthly | F.col("_month_ok"))
            .dropna(subset=TOTALS)
            .select(report.alias("report"),
                    F.when(monthly, F.col("period")).alias("period"),
                    NAME, *TOTALS))


def traffic_by_source_month(market: DataFrame) -> DataFrame:
    """Rows and four measure totals per data source and month."""
    any_valid = (F.col("passengers").isNotNull() | F.col("freight").isNotNull()
                 | F.col("mail").isNotNull() | F.col("distance").isNotNull())
    return (market.where(any_valid)
            .groupBy("data_source", _period().alias("period"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("passengers").alias("total_passengers"),
                 F.sum("freight").alias("total_freight"),
                 F.sum("mail").alias("total_mail"),
                 F.sum("distance").alias("total_distance"))
            .orderBy("data_source", "period"))


# --- raw-text audits -------------------------------------------------------------------

_FILE_YEAR = r"^t100_market_([0-9]{4})[.]csv$"


def file_year(source_file: Column) -> Column:
    """The year in `t100_market_YYYY.csv` as int, NULL for other names."""
    year = F.regexp_extract(source_file, _FILE_YEAR, 1)
    return F.when(year != "", year.cast("int"))


def market_rejected_rows(raw_market: DataFrame) -> DataFrame:
    """Header rows and rows with a present but unusable measure or month."""
    header = is_market_header(F.col("passengers"))
    checks = [(m, is_bad(F.col(m), to_number(m))) for m in MEASURES]
    checks.append(("month", is_bad(F.col("month"), to_month("month"))))
    reason = F.when(header, F.lit("header")).otherwise(reasons(checks))
    return (raw_market.select("source_file", *MEASURES, "month", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def market_load_quality_by_file(raw_market: DataFrame) -> DataFrame:
    """Load audit per yearly market file over the raw text rows."""
    header = is_market_header(F.col("passengers"))
    body = ~header
    bad_measure = F.lit(False)
    for m in MEASURES:
        bad_measure = bad_measure | is_bad(F.col(m), to_number(m))
    year = to_int("year")
    metrics = {
        "header_rows": header,
        "bad_measures": body & bad_measure,
        "null_passengers": body & F.col("passengers").isNull(),
        "bad_month": body & is_bad(F.col("month"), to_month("month")),
        "null_month": body & F.col("month").isNull(),
        "null_carrier_name": body & F.col(NAME).isNull(),
        "year_mismatch": body & (year != file_year(F.col("source_file"))),
    }
    return audit_by(raw_market, "source_file", metrics).orderBy("source_file")


def columns_first(df: DataFrame, lead: list[str]) -> DataFrame:
    """All columns of `df`, with `lead` moved to the front in the given order."""
    return df.select(*lead, *[c for c in df.columns if c not in lead])


# Provenance first, then the fields a reviewer of duplicates looks at.
DEDUPE_LEAD = ["source_file", "loaded_at", "passengers", "unique_carrier_name", "year", "month",
               "data_source", "origin", "dest"]
# File name next to the YEAR column, so the two can be compared at a glance.
YEAR_FILES_LEAD = ["source_file", "year", "passengers", "unique_carrier_name", "month",
                   "data_source"]


def dedupe_market_rows(raw_market: DataFrame) -> DataFrame:
    """One copy of each exactly repeated row, comparing every column."""
    return columns_first(raw_market.distinct(), DEDUPE_LEAD)


def market_file_year_mismatch(raw_market: DataFrame) -> DataFrame:
    """Rows whose integer YEAR differs from the year in their file's name."""
    year = to_int("year")
    return (raw_market.where(year != file_year(F.col("source_file")))
            .groupBy("source_file", "year")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(to_number("passengers")).alias("passengers"))
            .orderBy("source_file", "year"))


def yearly_file_names(start: int, stop: int) -> list[str]:
    """`t100_market_<year>.csv` for start <= year < stop."""
    return [f"t100_market_{year}.csv" for year in range(start, stop)]


def select_market_years(raw_market: DataFrame, start: int, stop: int,
                        check_missing: bool = True) -> DataFrame:
    """Rows loaded from the yearly files of [start, stop), chosen by file name.

    The YEAR column plays no part. With `check_missing`, the distinct file
    names present in the range (at most stop - start of them) are fetched
    first and a missing year raises, like a missing path in a file read.
    """
    names = yearly_file_names(start, stop)
    chosen = raw_market.where(F.col("source_file").isin(names))
    if check_missing and names:
        present = {r[0] for r in chosen.select("source_file").distinct().collect()}
        missing = [n for n in names if n not in present]
        if missing:
            raise FileNotFoundError(f"missing yearly market files: {', '.join(missing)}")
    return chosen


# --- reconciliations --------------------------------------------------------------------


def reconcile_source_passenger_totals(market: DataFrame) -> DataFrame:
    """Whole-passenger roll-up versus carrier total report, for DU and IU.

    Per (source, carrier) one aggregate yields both the truncated roll-up part
    and the report's three totals; a second, tiny aggregate adds them up per
    source, keeping only report groups that have all three totals.
    """
    per_carrier = (market.where(F.col("data_source").isin(DOMESTIC, INTERNATIONAL))
                   .groupBy("data_source", NAME)
                   .agg(F.sum(truncate("passengers")).alias("_rollup"), *_traffic()))
    kept = F.col("total_passengers").isNotNull() & F.col("total_freight").isNotNull() \
        & F.col("total_mail").isNotNull()
    sources = market.sparkSession.createDataFrame(
        [(DOMESTIC,), (INTERNATIONAL,)], "data_source string")
    per_source = (per_carrier.groupBy("data_source")
                  .agg(F.sum("_rollup").alias("rollup_passengers"),
                       F.sum(F.when(kept, F.col("total_passengers"))).alias("report_passengers")))
    out = sources.join(per_source, "data_source", "left")
    diff = F.col("report_passengers") - F.col("rollup_passengers")
    return (out.select("data_source", F.col("rollup_passengers").cast("bigint"),
                       "report_passengers", diff.alias("difference"),
                       F.coalesce(diff == 0, F.lit(False)).alias("holds"))
            .orderBy("data_source"))


def reconcile_carrier_monthly_totals(market: DataFrame) -> DataFrame:
    """Each carrier's monthly rows, summed, against its all-years totals.

    One aggregate at (source, month_ok, period, carrier) grain feeds both
    sides: a monthly report row is a valid-month group with all three totals;
    the all-years totals are the sums over every group of the carrier.
    """
    base = (market.where(F.col("data_source").isin(DOMESTIC, INTERNATIONAL))
            .groupBy("data_source", F.col("month").isNotNull().alias("_month_ok"),
                     _period().alias("period"), NAME)
            .agg(*_traffic()))
    complete = F.col("total_passengers").isNotNull() & F.col("total_freight").isNotNull() \
        & F.col("total_mail").isNotNull()
    monthly_row = F.col("_month_ok") & complete
    sums = (base.groupBy("data_source", NAME)
            .agg(F.count(F.when(monthly_row, 1)).alias("_months"),
                 *[F.sum(F.when(monthly_row, F.col(t))).alias(f"monthly_{t[6:]}") for t in TOTALS],
                 *[F.sum(t).alias(f"_all_{t[6:]}") for t in TOTALS]))
    all_present = F.col("_all_passengers").isNotNull() & F.col("_all_freight").isNotNull() \
        & F.col("_all_mail").isNotNull()
    out = sums.select(
        "data_source", NAME,
        "monthly_passengers", "monthly_freight", "monthly_mail",
        *[F.when(all_present, F.col(f"_all_{m}")).alias(f"total_{m}")
          for m in ("passengers", "freight", "mail")],
        F.col("_months"), all_present.alias("_in_total"))
    holds = F.lit(True)
    for m in ("passengers", "freight", "mail"):
        holds = holds & F.coalesce(F.col(f"monthly_{m}") == F.col(f"total_{m}"), F.lit(False))
    return (out.where((F.col("_months") > 0) | F.col("_in_total"))
            .select("data_source", NAME, "monthly_passengers", "monthly_freight", "monthly_mail",
                    "total_passengers", "total_freight", "total_mail", holds.alias("holds"))
            .orderBy("data_source", NAME))


# --- SQL statements over the raw `t100_market` table -------------------------------------

MARKET_TYPED_SQL = f"""
SELECT {q.num('passengers')} AS passengers, {q.num('freight')} AS freight, {q.num('mail')} AS mail,
       {q.num('distance')} AS distance, unique_carrier_name, region,
       {q.integer('year')} AS year, {q.quarter('quarter')} AS quarter, {q.month('month')} AS month,
       data_source, source_file, origin, dest, loaded_at
FROM t100_market WHERE passengers IS DISTINCT FROM 'PASSENGERS'"""


def _monthly_sql(source: str, carrier: str | None = None) -> str:
    name_filter = f" AND unique_carrier_name = '{carrier}'" if carrier else ""
    return f"""
SELECT * FROM (
  SELECT {q.ymm('year', 'month')} AS period, unique_carrier_name,
         SUM(passengers) AS total_passengers, SUM(freight) AS total_freight, SUM(mail) AS total_mail
  FROM ({MARKET_TYPED_SQL}) WHERE data_source = '{source}' AND month IS NOT NULL{name_filter}
  GROUP BY 1, 2)
WHERE total_passengers IS NOT NULL AND total_freight IS NOT NULL AND total_mail IS NOT NULL
ORDER BY period NULLS FIRST, unique_carrier_name NULLS FIRST"""


def _total_sql(source: str) -> str:
    return f"""
SELECT * FROM (
  SELECT unique_carrier_name, SUM(passengers) AS total_passengers, SUM(freight) AS total_freight,
         SUM(mail) AS total_mail
  FROM ({MARKET_TYPED_SQL}) WHERE data_source = '{source}' GROUP BY 1)
WHERE total_passengers IS NOT NULL AND total_freight IS NOT NULL AND total_mail IS NOT NULL
ORDER BY unique_carrier_name NULLS FIRST"""


DOMESTIC_MONTHLY_TRAFFIC_SQL = _monthly_sql("DU")
INTERNATIONAL_MONTHLY_TRAFFIC_SQL = _monthly_sql("IU")
DOMESTIC_TOTAL_TRAFFIC_SQL = _total_sql("DU")
INTERNATIONAL_TOTAL_TRAFFIC_SQL = _total_sql("IU")
DOMESTIC_MONTHLY_TRAFFIC_FOR_CARRIER_SQL = _monthly_sql("DU", DEFAULT_CARRIER)
INTERNATIONAL_MONTHLY_TRAFFIC_FOR_CARRIER_SQL = _monthly_sql("IU", DEFAULT_CARRIER)
DF_MONTHLY_TRAFFIC_SQL = _monthly_sql("DF")

CARRIER_TRAFFIC_REPORTS_ONE_SCAN_SQL = f"""
SELECT 'domestic_monthly_traffic' AS report, * FROM ({DOMESTIC_MONTHLY_TRAFFIC_SQL})
UNION ALL SELECT 'international_monthly_traffic', * FROM ({INTERNATIONAL_MONTHLY_TRAFFIC_SQL})
UNION ALL SELECT 'domestic_total_traffic', NULL, * FROM ({DOMESTIC_TOTAL_TRAFFIC_SQL})
UNION ALL SELECT 'international_total_traffic', NULL, * FROM ({INTERNATIONAL_TOTAL_TRAFFIC_SQL})"""

_TYPED_LEAD = ["passengers", "freight", "mail", "distance", "airline_id", "unique_carrier_name",
               "region", "year", "quarter", "month", "data_source"]
_TEXT_REST = ", ".join(c for c in MARKET_FIELDS if c not in _TYPED_LEAD)

LOAD_MARKET_TABLE_SQL = f"""
SELECT {q.num('passengers')} AS passengers, {q.num('freight')} AS freight, {q.num('mail')} AS mail,
       {q.num('distance')} AS distance, CAST({q.integer('airline_id')} AS BIGINT) AS airline_id,
       unique_carrier_name, region, {q.integer('year')} AS year, {q.quarter('quarter')} AS quarter,
       {q.month('month')} AS month, data_source, source_file, {_TEXT_REST}, loaded_at
FROM t100_market WHERE passengers IS DISTINCT FROM 'PASSENGERS'"""

TRAFFIC_BY_SOURCE_MONTH_SQL = f"""
SELECT data_source, {q.ymm('year', 'month')} AS period, COUNT(*) AS rows,
       SUM(passengers) AS total_passengers, SUM(freight) AS total_freight, SUM(mail) AS total_mail,
       SUM(distance) AS total_distance
FROM ({MARKET_TYPED_SQL})
WHERE passengers IS NOT NULL OR freight IS NOT NULL OR mail IS NOT NULL OR distance IS NOT NULL
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""

_BAD = "({c} IS NOT NULL AND {n} IS NULL)"
_FILE_YEAR_SQL = ("(CASE WHEN regexp_full_match(source_file, 't100_market_[0-9]{4}[.]csv') "
                  "THEN CAST(substr(source_file, 13, 4) AS INTEGER) END)")

MARKET_REJECTED_ROWS_SQL = f"""
SELECT * FROM (
  SELECT source_file, passengers, freight, mail, distance, month,
    CASE WHEN passengers = 'PASSENGERS' THEN 'header' ELSE NULLIF(concat_ws(',',
      CASE WHEN {_BAD.format(c='passengers', n=q.num('passengers'))} THEN 'passengers' END,
      CASE WHEN {_BAD.format(c='freight', n=q.num('freight'))} THEN 'freight' END,
      CASE WHEN {_BAD.format(c='mail', n=q.num('mail'))} THEN 'mail' END,
      CASE WHEN {_BAD.format(c='distance', n=q.num('distance'))} THEN 'distance' END,
      CASE WHEN {_BAD.format(c='month', n=q.month('month'))} THEN 'month' END), '') END AS reason
  FROM t100_market)
WHERE reason IS NOT NULL"""

_ALL_MARKET_COLUMNS = (
    "passengers, freight, mail, distance, unique_carrier, airline_id, unique_carrier_name, "
    "unique_carrier_entity, region, carrier, carrier_name, carrier_group, carrier_group_new, "
    "origin_airport_id, origin_airport_seq_id, origin_city_market_id, origin, origin_city_name, "
    "origin_state_abr, origin_state_fips, origin_state_nm, origin_country, origin_country_name, "
    "origin_wac, dest_airport_id, dest_airport_seq_id, dest_city_market_id, dest, dest_city_name, "
    "dest_state_abr, dest_state_fips, dest_state_nm, dest_country, dest_country_name, dest_wac, "
    "year, quarter, month, distance_group, class, data_source, source_file, loaded_at")

MARKET_LOAD_QUALITY_BY_FILE_SQL = f"""
WITH r AS (SELECT *, COUNT(*) OVER (PARTITION BY {_ALL_MARKET_COLUMNS}) AS copies,
                  COALESCE(passengers = 'PASSENGERS', false) AS hdr FROM t100_market)
SELECT source_file, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE hdr) AS header_rows,
  COUNT(*) FILTER (WHERE NOT hdr AND ({_BAD.format(c='passengers', n=q.num('passengers'))}
      OR {_BAD.format(c='freight', n=q.num('freight'))} OR {_BAD.format(c='mail', n=q.num('mail'))}
      OR {_BAD.format(c='distance', n=q.num('distance'))})) AS bad_measures,
  COUNT(*) FILTER (WHERE NOT hdr AND passengers IS NULL) AS null_passengers,
  COUNT(*) FILTER (WHERE NOT hdr AND {_BAD.format(c='month', n=q.month('month'))}) AS bad_month,
  COUNT(*) FILTER (WHERE NOT hdr AND month IS NULL) AS null_month,
  COUNT(*) FILTER (WHERE NOT hdr AND unique_carrier_name IS NULL) AS null_carrier_name,
  COUNT(*) FILTER (WHERE NOT hdr AND {q.integer('year')} <> {_FILE_YEAR_SQL}) AS year_mismatch,
  CAST(SUM(1.0 - 1.0 / copies) AS BIGINT) AS repeated_rows
FROM r GROUP BY source_file ORDER BY source_file"""

_ALL_RAW_COLUMNS = MARKET_FIELDS + ["source_file", "loaded_at"]


def _lead_sql(lead: list[str]) -> str:
    return ", ".join(lead + [f'"{c}"' for c in _ALL_RAW_COLUMNS if c not in lead])


DEDUPE_MARKET_ROWS_SQL = f"SELECT DISTINCT {_lead_sql(DEDUPE_LEAD)} FROM t100_market"

MARKET_FILE_YEAR_MISMATCH_SQL = f"""
SELECT source_file, year, COUNT(*) AS rows, SUM({q.num('passengers')}) AS passengers
FROM t100_market WHERE {q.integer('year')} <> {_FILE_YEAR_SQL}
GROUP BY 1, 2 ORDER BY 1, 2"""


def read_market_years_sql(start: int, stop: int) -> str:
    names = ", ".join(f"'{n}'" for n in yearly_file_names(start, stop))
    return f"SELECT {_lead_sql(YEAR_FILES_LEAD)} FROM t100_market WHERE source_file IN ({names})"


READ_MARKET_YEARS_SQL = read_market_years_sql(1995, 2005)

RECONCILE_SOURCE_PASSENGER_TOTALS_SQL = f"""
WITH r AS (SELECT data_source, SUM({q.trunc_long('passengers')}) AS rollup_passengers
           FROM ({MARKET_TYPED_SQL}) WHERE data_source IN ('DU', 'IU') GROUP BY 1),
     t AS (SELECT 'DU' AS data_source, SUM(total_passengers) AS report_passengers
           FROM ({DOMESTIC_TOTAL_TRAFFIC_SQL})
           UNION ALL SELECT 'IU', SUM(total_passengers) FROM ({INTERNATIONAL_TOTAL_TRAFFIC_SQL}))
SELECT t.data_source, CAST(r.rollup_passengers AS BIGINT) AS rollup_passengers, t.report_passengers,
       t.report_passengers - r.rollup_passengers AS difference,
       COALESCE(t.report_passengers - r.rollup_passengers = 0, false) AS holds
FROM t LEFT JOIN r USING (data_source) ORDER BY 1"""

RECONCILE_CARRIER_MONTHLY_TOTALS_SQL = f"""
WITH m AS (SELECT 'DU' AS data_source, * FROM ({DOMESTIC_MONTHLY_TRAFFIC_SQL})
           UNION ALL SELECT 'IU', * FROM ({INTERNATIONAL_MONTHLY_TRAFFIC_SQL})),
     ms AS (SELECT data_source, unique_carrier_name, SUM(total_passengers) AS p, SUM(total_freight) AS f,
                   SUM(total_mail) AS ml FROM m GROUP BY 1, 2),
     t AS (SELECT 'DU' AS data_source, * FROM ({DOMESTIC_TOTAL_TRAFFIC_SQL})
           UNION ALL SELECT 'IU', * FROM ({INTERNATIONAL_TOTAL_TRAFFIC_SQL}))
SELECT COALESCE(ms.data_source, t.data_source) AS data_source,
       CASE WHEN ms.data_source IS NOT NULL THEN ms.unique_carrier_name ELSE t.unique_carrier_name END
         AS unique_carrier_name,
       ms.p AS monthly_passengers, ms.f AS monthly_freight, ms.ml AS monthly_mail,
       t.total_passengers, t.total_freight, t.total_mail,
       COALESCE(ms.p = t.total_passengers AND ms.f = t.total_freight AND ms.ml = t.total_mail, false)
         AS holds
FROM ms FULL OUTER JOIN t ON ms.data_source = t.data_source
     AND ms.unique_carrier_name IS NOT DISTINCT FROM t.unique_carrier_name"""
