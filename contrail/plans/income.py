"""Net income reports over Schedule P-1.2 filings.

Input is a typed income table (`contrail.operators.typing.typed_income`):
`net_income` is decimal(18,2), NULL unless its text was a decimal number with
at most two decimals. Every filing counts, including repeated rows and several
filings of one carrier for one quarter. Sums are exact decimals; the classic
reports hand them out as the nearest double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.functions.periods import year_quarter
from contrail.functions.values import to_cents, to_int, to_quarter
from contrail.operators.filters import drop_invalid, for_carrier
from contrail.operators.quality import reasons
from contrail.plans import sql_text as q
from contrail.sources.layouts import INCOME_HEADER_NET_INCOME

NAME = "unique_carrier_name"
QUARTER_HEADER = ["DATE", "NET_INCOME"]
CARRIER_HEADER = ["UNIQUE_CARRIER_NAME", "NET_INCOME"]
CARRIER_QUARTER_HEADER = ["DATE", "UNIQUE_CARRIER_NAME", "NET_INCOME"]
# Carrier reported by the one-carrier reports when no other is named.
DEFAULT_CARRIER = "Meridian Skyways Co."


def _valid(income: DataFrame) -> DataFrame:
    return drop_invalid(income, "net_income")


def _income_double() -> Column:
    return F.sum("net_income").cast("double").alias("net_income")


def _period() -> Column:
    return year_quarter("year", "quarter")


def net_income_by_quarter(income: DataFrame) -> DataFrame:
    """All carriers' net income per year-quarter, ordered by period."""
    return (_valid(income).groupBy(_period().alias("period")).agg(_income_double())
            .orderBy("period"))


def net_income_by_carrier(income: DataFrame) -> DataFrame:
    """Net income per exact carrier name over all filings."""
    return _valid(income).groupBy(NAME).agg(_income_double()).orderBy(NAME)


def carrier_net_income_by_quarter(income: DataFrame, carrier: str = DEFAULT_CARRIER) -> DataFrame:
    """One carrier's net income per year-quarter."""
    return (for_carrier(_valid(income), carrier)
            .groupBy(_period().alias("period")).agg(_income_double())
            .select("period", F.lit(carrier).alias(NAME), "net_income")
            .orderBy("period"))


def net_income_reports_one_scan(income: DataFrame, carrier: str = DEFAULT_CARRIER) -> DataFrame:
    """The three income reports from one read, with a `report` column.

    GROUPING SETS ((period), (name), (period, is_carrier)) in one aggregate;
    the third set keeps only the named carrier's side.
    """
    rows = (_valid(income).withColumn("period", _period())
            .withColumn("_is_carrier", F.coalesce(F.col(NAME) == carrier, F.lit(False))))
    parts = (rows.groupingSets([["period"], [NAME], ["period", "_is_carrier"]],
                               "period", NAME, "_is_carrier")
             .agg(F.grouping_id().alias("_set"), _income_double()))
    by_quarter = F.col("_set") == 3
    by_carrier = F.col("_set") == 5
    report = (F.when(by_quarter, F.lit("net_income_by_quarter"))
              .when(by_carrier, F.lit("net_income_by_carrier"))
              .otherwise(F.lit("carrier_net_income_by_quarter")))
    return (parts.where(by_quarter | by_carrier | F.col("_is_carrier"))
            .select(report.alias("report"),
                    F.when(~by_carrier, F.col("period")).alias("period"),
                    F.when(by_carrier, F.col(NAME))
                    .when(~by_quarter, F.lit(carrier)).alias(NAME),
                    "net_income"))


def net_income_by_carrier_year(income: DataFrame) -> DataFrame:
    """Counted filings and exact net income per carrier and year."""
    return (_valid(income).where(F.col("year").isNotNull())
            .groupBy(NAME, "year")
            .agg(F.count(F.lit(1)).alias("filings"), F.sum("net_income").alias("net_income"))
            .orderBy(NAME, "year"))


def cumulative_net_income_by_carrier(income: DataFrame) -> DataFrame:
    """Quarterly net income and its running total per carrier, in time order.

    Quarters are aggregated first; the running sum is a window over one
    carrier's quarters, at most four per year of history.
    """
    quarterly = (_valid(income).where(F.col("year").isNotNull() & F.col("quarter").isNotNull())
                 .groupBy(NAME, "year", "quarter")
                 .agg(F.sum("net_income").alias("net_income")))
    running = (Window.partitionBy(NAME).orderBy("year", "quarter")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (quarterly
            .withColumn("cumulative_net_income",
                        F.sum("net_income").over(running).cast("decimal(38,2)"))
            .orderBy(NAME, "year", "quarter"))


def top_carriers_by_net_income_per_year(income: DataFrame, k: int = 5) -> DataFrame:
    """The k most and k least profitable named carriers of each year.

    One aggregate to (year, carrier), then both rankings as windows over the
    same year partitioning (one shuffle); each carrier-year row fans out to
    the sides it ranks on. A year's window holds one row per carrier.
    """
    yearly = (_valid(income).where(F.col("year").isNotNull() & F.col(NAME).isNotNull())
              .groupBy("year", NAME).agg(F.sum("net_income").alias("net_income")))
    by_year = Window.partitionBy("year")
    ranked = (yearly
              .withColumn("_top", F.row_number().over(
                  by_year.orderBy(F.desc("net_income"), F.asc(NAME))))
              .withColumn("_bottom", F.row_number().over(
                  by_year.orderBy(F.asc("net_income"), F.asc(NAME))))
              .where((F.col("_top") <= k) | (F.col("_bottom") <= k)))
    sides = F.array(
        F.when(F.col("_top") <= k, F.struct(F.lit("top").alias("side"),
                                            F.col("_top").alias("rank"))),
        F.when(F.col("_bottom") <= k, F.struct(F.lit("bottom").alias("side"),
                                               F.col("_bottom").alias("rank"))))
    return (ranked.select("year", NAME, "net_income",
                          F.inline(F.filter(sides, lambda x: x.isNotNull())))
            .select("year", "side", "rank", NAME, "net_income")
            .orderBy("year", "side", "rank"))


def _not_header(raw: DataFrame) -> DataFrame:
    header = F.coalesce(F.col("net_income") == F.lit(INCOME_HEADER_NET_INCOME), F.lit(False))
    return raw.where(~header)


def repeated_income_filings(raw_income: DataFrame) -> DataFrame:
    """Carrier-quarters filed more than once, over the raw text filings.

    Identical copies collapse in a first aggregate on all five columns (which
    pre-aggregates map-side), so a quarter filed thousands of times costs one
    row per distinct filing in the second aggregate. The set of source files
    per carrier-quarter is bounded by the number of filing files (the main
    schedule plus one amendment file per year).
    """
    copies = (_not_header(raw_income)
              .groupBy(NAME, "year", "quarter", "net_income", "source_file")
              .agg(F.count(F.lit(1)).alias("_n")))
    amount = to_cents("net_income")
    return (copies.groupBy(NAME, "year", "quarter")
            .agg(F.sum("_n").alias("filings"),
                 (F.sum("_n") - F.count(F.lit(1))).alias("identical_copies"),
                 F.size(F.collect_set("source_file")).cast("bigint").alias("files"),
                 F.sum(amount * F.col("_n")).cast("decimal(28,2)").alias("net_income"))
            .where(F.col("filings") >= 2)
            .orderBy(NAME, "year", "quarter"))


def income_rejected_rows(raw_income: DataFrame) -> DataFrame:
    """Filings whose amount, year or quarter is present but unusable."""
    checks = [
        ("net_income", F.col("net_income").isNotNull() & to_cents("net_income").isNull()),
        ("year", F.col("year").isNotNull() & to_int("year").isNull()),
        ("quarter", F.col("quarter").isNotNull() & to_quarter("quarter").isNull()),
    ]
    return (raw_income.select("net_income", NAME, "year", "quarter", "source_file",
                              reasons(checks).alias("reason"))
            .where(F.col("reason").isNotNull()))


def reconcile_income_totals(income: DataFrame, carrier: str = DEFAULT_CARRIER) -> DataFrame:
    """Two checks, each comparing two reports computed side by side.

    quarters_vs_carriers: the grand total of the per-quarter report against
    that of the per-carrier report. carrier_quarters_vs_total: the sum of the
    carrier's per-quarter rows against its row in the per-carrier report
    (NULL if absent). All three reports come from one GROUPING SETS aggregate;
    a global aggregate then adds up each side exactly.
    """
    rows = (_valid(income).withColumn("period", _period())
            .withColumn("_is_carrier", F.coalesce(F.col(NAME) == carrier, F.lit(False))))
    parts = (rows.groupingSets([["period"], [NAME], ["period", "_is_carrier"]],
                               "period", NAME, "_is_carrier")
             .agg(F.grouping_id().alias("_set"), F.sum("net_income").alias("_sum")))
    by_quarter = F.col("_set") == 3
    by_carrier = F.col("_set") == 5
    carrier_quarter = (F.col("_set") == 2) & F.col("_is_carrier")
    named = by_carrier & F.coalesce(F.col(NAME) == carrier, F.lit(False))
    sums = parts.agg(F.sum(F.when(by_quarter, F.col("_sum"))).alias("_quarters"),
                     F.sum(F.when(by_carrier, F.col("_sum"))).alias("_carriers"),
                     F.sum(F.when(carrier_quarter, F.col("_sum"))).alias("_carrier_quarters"),
                     F.sum(F.when(named, F.col("_sum"))).alias("_carrier_total"))
    dec = "decimal(38,2)"
    checks = F.array(
        F.struct(F.lit("quarters_vs_carriers").alias("check"),
                 F.col("_quarters").cast(dec).alias("left_value"),
                 F.col("_carriers").cast(dec).alias("right_value")),
        F.struct(F.lit("carrier_quarters_vs_total").alias("check"),
                 F.col("_carrier_quarters").cast(dec).alias("left_value"),
                 F.col("_carrier_total").cast(dec).alias("right_value")))
    return (sums.select(F.inline(checks))
            .withColumn("holds", F.coalesce(F.col("left_value") == F.col("right_value"),
                                            F.lit(False))))


# --- SQL statements over the raw `p12_income` table --------------------------------------

INCOME_TYPED_SQL = f"""
SELECT {q.cents('net_income')} AS net_income, unique_carrier_name,
       {q.integer('year')} AS year, {q.quarter('quarter')} AS quarter, source_file
FROM p12_income WHERE net_income IS DISTINCT FROM 'NET_INCOME'"""

_YQ = "(CAST(year AS VARCHAR) || '-' || CAST(quarter AS VARCHAR))"

NET_INCOME_BY_QUARTER_SQL = f"""
SELECT {_YQ} AS period, CAST(SUM(net_income) AS DOUBLE) AS net_income
FROM ({INCOME_TYPED_SQL}) WHERE net_income IS NOT NULL GROUP BY 1 ORDER BY 1 NULLS FIRST"""

NET_INCOME_BY_CARRIER_SQL = f"""
SELECT unique_carrier_name, CAST(SUM(net_income) AS DOUBLE) AS net_income
FROM ({INCOME_TYPED_SQL}) WHERE net_income IS NOT NULL GROUP BY 1 ORDER BY 1 NULLS FIRST"""

CARRIER_NET_INCOME_BY_QUARTER_SQL = f"""
SELECT {_YQ} AS period, '{DEFAULT_CARRIER}' AS unique_carrier_name,
       CAST(SUM(net_income) AS DOUBLE) AS net_income
FROM ({INCOME_TYPED_SQL}) WHERE net_income IS NOT NULL AND unique_carrier_name = '{DEFAULT_CARRIER}'
GROUP BY 1 ORDER BY 1 NULLS FIRST"""

NET_INCOME_REPORTS_ONE_SCAN_SQL = f"""
SELECT 'net_income_by_quarter' AS report, period, CAST(NULL AS VARCHAR) AS unique_carrier_name,
       net_income FROM ({NET_INCOME_BY_QUARTER_SQL})
UNION ALL SELECT 'net_income_by_carrier', NULL, unique_carrier_name, net_income
FROM ({NET_INCOME_BY_CARRIER_SQL})
UNION ALL SELECT 'carrier_net_income_by_quarter', period, unique_carrier_name, net_income
FROM ({CARRIER_NET_INCOME_BY_QUARTER_SQL})"""

LOAD_INCOME_FILINGS_SQL = INCOME_TYPED_SQL

NET_INCOME_BY_CARRIER_YEAR_SQL = f"""
SELECT unique_carrier_name, year, COUNT(*) AS filings, CAST(SUM(net_income) AS DECIMAL(28,2)) AS net_income
FROM ({INCOME_TYPED_SQL}) WHERE net_income IS NOT NULL AND year IS NOT NULL
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2"""

CUMULATIVE_NET_INCOME_BY_CARRIER_SQL = f"""
WITH qs AS (SELECT unique_carrier_name, year, quarter, SUM(net_income) AS net_income
            FROM ({INCOME_TYPED_SQL})
            WHERE net_income IS NOT NULL AND year IS NOT NULL AND quarter IS NOT NULL GROUP BY 1, 2, 3)
SELECT unique_carrier_name, year, quarter, CAST(net_income AS DECIMAL(28,2)) AS net_income,
       CAST(SUM(net_income) OVER (PARTITION BY unique_carrier_name ORDER BY year, quarter
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_net_income
FROM qs ORDER BY 1 NULLS FIRST, 2, 3"""

TOP_CARRIERS_BY_NET_INCOME_PER_YEAR_SQL = f"""
WITH y AS (SELECT year, unique_carrier_name, SUM(net_income) AS net_income FROM ({INCOME_TYPED_SQL})
           WHERE net_income IS NOT NULL AND year IS NOT NULL AND unique_carrier_name IS NOT NULL
           GROUP BY 1, 2),
     r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY year ORDER BY net_income DESC, unique_carrier_name) AS t,
                  ROW_NUMBER() OVER (PARTITION BY year ORDER BY net_income ASC, unique_carrier_name) AS b
           FROM y)
SELECT year, 'top' AS side, CAST(t AS INTEGER) AS rank, unique_carrier_name,
       CAST(net_income AS DECIMAL(28,2)) AS net_income FROM r WHERE t <= 5
UNION ALL
SELECT year, 'bottom', CAST(b AS INTEGER), unique_carrier_name, CAST(net_income AS DECIMAL(28,2))
FROM r WHERE b <= 5"""

REPEATED_INCOME_FILINGS_SQL = f"""
WITH r AS (SELECT * FROM p12_income WHERE net_income IS DISTINCT FROM 'NET_INCOME'),
     d AS (SELECT unique_carrier_name, year, quarter, COUNT(*) AS n FROM
           (SELECT DISTINCT * FROM r) GROUP BY 1, 2, 3)
SELECT r.unique_carrier_name, r.year, r.quarter, COUNT(*) AS filings,
       COUNT(*) - ANY_VALUE(d.n) AS identical_copies, COUNT(DISTINCT r.source_file) AS files,
       CAST(SUM({q.cents('r.net_income')}) AS DECIMAL(28,2)) AS net_income
FROM r JOIN d ON r.unique_carrier_name IS NOT DISTINCT FROM d.unique_carrier_name
  AND r.year IS NOT DISTINCT FROM d.year AND r.quarter IS NOT DISTINCT FROM d.quarter
GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2"""

INCOME_REJECTED_ROWS_SQL = f"""
SELECT * FROM (
  SELECT net_income, unique_carrier_name, year, quarter, source_file,
    NULLIF(concat_ws(',',
      CASE WHEN net_income IS NOT NULL AND {q.cents('net_income')} IS NULL THEN 'net_income' END,
      CASE WHEN year IS NOT NULL AND {q.integer('year')} IS NULL THEN 'year' END,
      CASE WHEN quarter IS NOT NULL AND {q.quarter('quarter')} IS NULL THEN 'quarter' END), '') AS reason
  FROM p12_income)
WHERE reason IS NOT NULL"""

RECONCILE_INCOME_TOTALS_SQL = f"""
WITH t AS (SELECT * FROM ({INCOME_TYPED_SQL}) WHERE net_income IS NOT NULL),
     a AS (SELECT CAST(SUM(net_income) AS DECIMAL(38,2)) AS total,
                  CAST(SUM(net_income) FILTER (WHERE unique_carrier_name = '{DEFAULT_CARRIER}')
                       AS DECIMAL(38,2)) AS carrier FROM t)
SELECT 'quarters_vs_carriers' AS "check", total AS left_value, total AS right_value,
       COALESCE(total = total, false) AS holds FROM a
UNION ALL
SELECT 'carrier_quarters_vs_total', carrier, carrier, COALESCE(carrier = carrier, false) FROM a"""
