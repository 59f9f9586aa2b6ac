"""Carrier popularity, growth and network-usage analyses over market traffic.

Input is the typed market table. All analyses aggregate to a small grain
(carrier x month, carrier x year, airport pair x year) first; windows and
joins then run on those aggregates, whose size is bounded by the number of
carriers, airports and periods rather than by the number of traffic rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.functions.periods import year_month_padded
from contrail.operators.ranking import top_k_per_group
from contrail.plans import sql_text as q
from contrail.plans.income import INCOME_TYPED_SQL
from contrail.plans.traffic import DOMESTIC, INTERNATIONAL, MARKET_TYPED_SQL

NAME = "unique_carrier_name"


def _dom_or_intl() -> Column:
    return F.col("data_source").isin(DOMESTIC, INTERNATIONAL)


def carrier_passenger_share_by_month(market: DataFrame) -> DataFrame:
    """Each named carrier's share of the month's domestic passengers.

    Unnamed traffic counts in the month total but gets no row of its own.
    """
    rows = market.where((F.col("data_source") == DOMESTIC) & F.col("year").isNotNull()
                        & F.col("month").isNotNull() & F.col("passengers").isNotNull())
    per_carrier = (rows.groupBy(year_month_padded("year", "month").alias("period"), NAME)
                   .agg(F.sum("passengers").alias("passengers")))
    month_total = F.sum("passengers").over(Window.partitionBy("period"))
    return (per_carrier.withColumn("_total", month_total)
            .where(F.col(NAME).isNotNull())
            .select("period", NAME, "passengers",
                    F.when(F.col("_total") != 0, F.col("passengers") / F.col("_total"))
                    .alias("share"))
            .orderBy("period", F.desc_nulls_last("share"), NAME))


def _named_yearly_passengers(market: DataFrame, sources: Column) -> DataFrame:
    return market.where(sources & F.col("year").isNotNull() & F.col(NAME).isNotNull()
                        & F.col("passengers").isNotNull())


def top_carriers_by_passengers_per_year(market: DataFrame, k: int = 10) -> DataFrame:
    """The k carriers with most passengers per source (DU, IU) and year."""
    yearly = (_named_yearly_passengers(market, _dom_or_intl())
              .groupBy("data_source", "year", NAME)
              .agg(F.sum("passengers").alias("passengers")))
    return (top_k_per_group(yearly, ["data_source", "year"],
                            [F.desc("passengers"), F.asc(NAME)], k)
            .select("data_source", "year", "rank", NAME, "passengers")
            .orderBy("data_source", "year", "rank"))


def passenger_growth_by_carrier_year(market: DataFrame) -> DataFrame:
    """Year-over-year change of each carrier's domestic passengers.

    The prior year comes from a `lag` over the carrier's yearly totals (at
    most one row per year), kept only when it is exactly the previous year.
    """
    yearly = (_named_yearly_passengers(market, F.col("data_source") == DOMESTIC)
              .groupBy(NAME, "year").agg(F.sum("passengers").alias("passengers")))
    w = Window.partitionBy(NAME).orderBy("year")
    prior = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("passengers").over(w))
    return (yearly.withColumn("prior_passengers", prior)
            .withColumn("growth",
                        F.when(F.col("prior_passengers") != 0,
                               F.col("passengers") / F.col("prior_passengers") - 1))
            .orderBy(NAME, "year"))


def income_per_passenger_by_carrier_year(market: DataFrame, income: DataFrame) -> DataFrame:
    """Yearly net income per passenger for carriers present on both sides.

    Both sides are aggregated to (carrier, year) before the join, so the join
    sees at most carriers x years rows per side; adaptive execution picks a
    broadcast from the measured size when one side is small.
    """
    pax = (_named_yearly_passengers(market, _dom_or_intl())
           .groupBy(NAME, "year").agg(F.sum("passengers").alias("passengers")))
    money = (income.where(F.col(NAME).isNotNull() & F.col("year").isNotNull()
                          & F.col("net_income").isNotNull())
             .groupBy(NAME, "year").agg(F.sum("net_income").alias("_income")))
    joined = pax.join(money, [NAME, "year"], "inner")
    net = F.col("_income").cast("double")
    return (joined.select(NAME, "year", "passengers", net.alias("net_income"),
                          F.when(F.col("passengers") != 0, net / F.col("passengers"))
                          .alias("income_per_passenger"))
            .orderBy(NAME, "year"))


def carrier_activity_span(market: DataFrame) -> DataFrame:
    """First and last active month, active months and gaps, per source and carrier."""
    months = (market.where(_dom_or_intl() & F.col("year").isNotNull() & F.col("month").isNotNull()
                           & F.col(NAME).isNotNull())
              .select("data_source", NAME, (F.col("year") * 12 + F.col("month") - 1).alias("_m"))
              .distinct())
    span = months.groupBy("data_source", NAME).agg(
        F.min("_m").alias("_first"), F.max("_m").alias("_last"),
        F.count(F.lit(1)).alias("active_months"))

    def label(m: str) -> Column:
        return year_month_padded(F.floor(F.col(m) / 12), F.col(m) % 12 + 1)

    return (span.select("data_source", NAME, label("_first").alias("first_period"),
                        label("_last").alias("last_period"), "active_months",
                        (F.col("_last") - F.col("_first") + 1 - F.col("active_months"))
                        .alias("gap_months"))
            .orderBy("data_source", NAME))


US_COUNTRY = "US"


def international_passengers_by_country_year(market: DataFrame) -> DataFrame:
    """Passengers to and from each foreign country per year, with its share of the year.

    International rows (sources IU and IF) with a valid passengers value are
    attributed to the end of the route outside the United States; a row with
    both ends abroad or none counts for neither. The share is of the year's
    attributed international passengers.
    """
    foreign = (F.when(F.col("origin_country") != US_COUNTRY, F.col("origin_country_name"))
               .when(F.col("dest_country") != US_COUNTRY, F.col("dest_country_name")))
    both_abroad = (F.col("origin_country") != US_COUNTRY) & (F.col("dest_country") != US_COUNTRY)
    rows = market.where(F.col("data_source").isin("IU", "IF") & F.col("year").isNotNull()
                        & F.col("passengers").isNotNull()
                        & ~F.coalesce(both_abroad, F.lit(False)))
    per_country = (rows.withColumn("country", foreign).where(F.col("country").isNotNull())
                   .groupBy("country", "year").agg(F.sum("passengers").alias("passengers")))
    year_total = F.sum("passengers").over(Window.partitionBy("year"))
    return (per_country.withColumn("_total", year_total)
            .select("country", "year", "passengers",
                    F.when(F.col("_total") != 0, F.col("passengers") / F.col("_total"))
                    .alias("share"))
            .orderBy("year", F.desc("passengers"), "country"))


def freight_mail_by_region_year(market: DataFrame) -> DataFrame:
    """Freight and mail per region and year, with the region's share of freight."""
    per_region = (market.where(F.col("year").isNotNull())
                  .groupBy("region", "year")
                  .agg(F.sum("freight").alias("freight"), F.sum("mail").alias("mail")))
    year_freight = F.sum("freight").over(Window.partitionBy("year"))
    return (per_region.withColumn("_year", year_freight)
            .select("region", "year", "freight", "mail",
                    F.when(F.col("_year") != 0, F.col("freight") / F.col("_year"))
                    .alias("freight_share"))
            .orderBy("year", "region"))


def busiest_airport_pairs_by_year(market: DataFrame, k: int = 10) -> DataFrame:
    """The k unordered airport pairs with most passengers per year."""
    rows = market.where(F.col("year").isNotNull() & F.col("origin").isNotNull()
                        & F.col("dest").isNotNull() & F.col("passengers").isNotNull())
    pairs = (rows.groupBy("year", F.least("origin", "dest").alias("airport_a"),
                          F.greatest("origin", "dest").alias("airport_b"))
             .agg(F.sum("passengers").alias("passengers")))
    return (top_k_per_group(pairs, ["year"],
                            [F.desc("passengers"), F.asc("airport_a"), F.asc("airport_b")], k)
            .select("year", "rank", "airport_a", "airport_b", "passengers")
            .orderBy("year", "rank"))


def passenger_miles_by_carrier_year(market: DataFrame) -> DataFrame:
    """Passengers, passenger-miles and mean miles per passenger of each carrier and year.

    Rows without passengers or distance are left out; unnamed traffic is a group.
    """
    rows = market.where("year IS NOT NULL AND passengers IS NOT NULL AND distance IS NOT NULL")
    totals = rows.groupBy(NAME, "year").agg(
        F.sum("passengers").alias("passengers"),
        F.sum(F.col("passengers") * F.col("distance")).alias("passenger_miles"))
    return (totals.withColumn("avg_miles", F.try_divide("passenger_miles", "passengers"))
            .orderBy(NAME, "year"))


def carrier_share_by_airport_pair_year(market: DataFrame) -> DataFrame:
    """Each named carrier's share of the passengers between two airports per year.

    Both directions count together; unnamed traffic counts in the pair's total only.
    """
    rows = market.where("year IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND passengers IS NOT NULL")
    carriers = (rows.groupBy("year", F.least("origin", "dest").alias("airport_a"),
                             F.greatest("origin", "dest").alias("airport_b"), NAME)
                .agg(F.sum("passengers").alias("passengers")))
    total = F.sum("passengers").over(Window.partitionBy("year", "airport_a", "airport_b"))
    return (carriers.withColumn("share", F.try_divide(F.col("passengers"), total))
            .where(F.col(NAME).isNotNull()).orderBy("year", "airport_a", "airport_b", NAME))


def cargo_carriers_by_year(market: DataFrame) -> DataFrame:
    """Named carriers whose valid passengers add to 0 in a year while freight is positive."""
    yearly = (market.where(F.col("year").isNotNull() & F.col(NAME).isNotNull())
              .groupBy(NAME, "year")
              .agg(F.sum("passengers").alias("_passengers"),
                   F.sum("freight").alias("freight"), F.sum("mail").alias("mail")))
    return (yearly.where((F.col("_passengers") == 0) & (F.col("freight") > 0))
            .select(NAME, "year", "freight", "mail")
            .orderBy(NAME, "year"))


def carrier_concentration_by_year(market: DataFrame) -> DataFrame:
    """Herfindahl-Hirschman index of carrier passenger shares per source and year.

    HHI is the sum of squared shares (0 to 1; 1 is a single carrier). Named
    carriers only; `carriers` counts those with passengers, `top_share` is the
    largest share. Carrier-year totals come first, so the per-year step sees
    one row per carrier.
    """
    yearly = (_named_yearly_passengers(market, _dom_or_intl())
              .groupBy("data_source", "year", NAME).agg(F.sum("passengers").alias("_p")))
    total = F.sum("_p").over(Window.partitionBy("data_source", "year"))
    shares = yearly.withColumn("_share", F.when(total != 0, F.col("_p") / total))
    return (shares.groupBy("data_source", "year")
            .agg(F.count(F.when(F.col("_p") > 0, 1)).alias("carriers"),
                 F.sum(F.col("_share") * F.col("_share")).alias("hhi"),
                 F.max("_share").alias("top_share"))
            .orderBy("data_source", "year"))


def approx_distinct_routes_by_carrier_month(market: DataFrame, lg_registers: int = 14) -> DataFrame:
    """Estimated distinct directed routes per carrier and month (HLL sketch).

    Sketches list small sets exactly and merge map-side, so groups of a few routes
    cost little and a carrier with a huge share of rows sends one sketch per
    partition through the shuffle. 2^14 registers keep the error of large groups
    near 1 percent.
    """
    rows = market.where(_dom_or_intl() & F.col("year").isNotNull() & F.col("month").isNotNull()
                        & F.col(NAME).isNotNull() & F.col("origin").isNotNull()
                        & F.col("dest").isNotNull())
    return (rows.groupBy(year_month_padded("year", "month").alias("period"), NAME)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat_ws(">", "origin", "dest"), lg_registers)).alias("routes"))
            .orderBy("period", NAME))


def approx_monthly_passengers_from_sample(market: DataFrame, fraction: float = 0.1,
                                          seed: int = 7) -> DataFrame:
    """Estimated domestic passengers per month from a Bernoulli row sample.

    Each row is kept with probability `fraction` (a per-partition sampler, no
    shuffle), and the sampled sum is scaled by 1 / fraction, an unbiased
    (Horvitz-Thompson) estimate of the full sum. `standard_error` estimates
    its spread, sqrt((1 - f) * sum of sampled y^2) / f, and `sampled_rows`
    tells how many rows the estimate rests on.
    """
    rows = market.where((F.col("data_source") == DOMESTIC) & F.col("year").isNotNull()
                        & F.col("month").isNotNull() & F.col("passengers").isNotNull())
    sampled = rows.sample(withReplacement=False, fraction=fraction, seed=seed)
    y = F.col("passengers")
    return (sampled.groupBy(year_month_padded("year", "month").alias("period"))
            .agg(F.count(F.lit(1)).alias("sampled_rows"),
                 (F.sum(y) / F.lit(fraction)).alias("estimated_passengers"),
                 (F.sqrt(F.lit(1.0 - fraction) * F.sum(y * y)) / F.lit(fraction))
                 .alias("standard_error"))
            .withColumn("fraction", F.lit(fraction))
            .orderBy("period"))


# --- SQL statements over the raw tables ----------------------------------------------------

_M = f"({MARKET_TYPED_SQL})"

CARRIER_PASSENGER_SHARE_BY_MONTH_SQL = f"""
WITH c AS (SELECT {q.ymm('year', 'month')} AS period, unique_carrier_name, SUM(passengers) AS passengers
           FROM {_M} WHERE data_source = 'DU' AND year IS NOT NULL AND month IS NOT NULL
             AND passengers IS NOT NULL GROUP BY 1, 2),
     t AS (SELECT *, SUM(passengers) OVER (PARTITION BY period) AS total FROM c)
SELECT period, unique_carrier_name, passengers,
       CASE WHEN total <> 0 THEN passengers / total END AS share
FROM t WHERE unique_carrier_name IS NOT NULL ORDER BY period, share DESC NULLS LAST, unique_carrier_name"""

TOP_CARRIERS_BY_PASSENGERS_PER_YEAR_SQL = f"""
WITH y AS (SELECT data_source, year, unique_carrier_name, SUM(passengers) AS passengers FROM {_M}
           WHERE data_source IN ('DU', 'IU') AND year IS NOT NULL AND unique_carrier_name IS NOT NULL
             AND passengers IS NOT NULL GROUP BY 1, 2, 3),
     r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY data_source, year
                                        ORDER BY passengers DESC, unique_carrier_name) AS rank FROM y)
SELECT data_source, year, CAST(rank AS INTEGER) AS rank, unique_carrier_name, passengers
FROM r WHERE rank <= 10"""

PASSENGER_GROWTH_BY_CARRIER_YEAR_SQL = f"""
WITH y AS (SELECT unique_carrier_name, year, SUM(passengers) AS passengers FROM {_M}
           WHERE data_source = 'DU' AND year IS NOT NULL AND unique_carrier_name IS NOT NULL
             AND passengers IS NOT NULL GROUP BY 1, 2)
SELECT a.unique_carrier_name, a.year, a.passengers, b.passengers AS prior_passengers,
       CASE WHEN b.passengers <> 0 THEN a.passengers / b.passengers - 1 END AS growth
FROM y a LEFT JOIN y b ON a.unique_carrier_name = b.unique_carrier_name AND b.year = a.year - 1"""

INCOME_PER_PASSENGER_BY_CARRIER_YEAR_SQL = f"""
WITH p AS (SELECT unique_carrier_name, year, SUM(passengers) AS passengers FROM {_M}
           WHERE data_source IN ('DU', 'IU') AND year IS NOT NULL AND unique_carrier_name IS NOT NULL
             AND passengers IS NOT NULL GROUP BY 1, 2),
     i AS (SELECT unique_carrier_name, year, SUM(net_income) AS net_income FROM ({INCOME_TYPED_SQL})
           WHERE unique_carrier_name IS NOT NULL AND year IS NOT NULL AND net_income IS NOT NULL
           GROUP BY 1, 2)
SELECT p.unique_carrier_name, p.year, p.passengers, CAST(i.net_income AS DOUBLE) AS net_income,
       CASE WHEN p.passengers <> 0 THEN CAST(i.net_income AS DOUBLE) / p.passengers END
         AS income_per_passenger
FROM p JOIN i ON p.unique_carrier_name = i.unique_carrier_name AND p.year = i.year"""

CARRIER_ACTIVITY_SPAN_SQL = f"""
WITH m AS (SELECT DISTINCT data_source, unique_carrier_name, year * 12 + month - 1 AS m FROM {_M}
           WHERE data_source IN ('DU', 'IU') AND year IS NOT NULL AND month IS NOT NULL
             AND unique_carrier_name IS NOT NULL),
     s AS (SELECT data_source, unique_carrier_name, MIN(m) AS f, MAX(m) AS l, COUNT(*) AS active_months
           FROM m GROUP BY 1, 2)
SELECT data_source, unique_carrier_name,
       {q.ymm('f // 12', 'f % 12 + 1')} AS first_period, {q.ymm('l // 12', 'l % 12 + 1')} AS last_period,
       active_months, l - f + 1 - active_months AS gap_months
FROM s"""

FREIGHT_MAIL_BY_REGION_YEAR_SQL = f"""
WITH r AS (SELECT region, year, SUM(freight) AS freight, SUM(mail) AS mail FROM {_M}
           WHERE year IS NOT NULL GROUP BY 1, 2),
     t AS (SELECT *, SUM(freight) OVER (PARTITION BY year) AS yf FROM r)
SELECT region, year, freight, mail, CASE WHEN yf <> 0 THEN freight / yf END AS freight_share FROM t"""

BUSIEST_AIRPORT_PAIRS_BY_YEAR_SQL = f"""
WITH p AS (SELECT year, least(origin, dest) AS airport_a, greatest(origin, dest) AS airport_b,
                  SUM(passengers) AS passengers FROM {_M}
           WHERE year IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND passengers IS NOT NULL
           GROUP BY 1, 2, 3),
     r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY year ORDER BY passengers DESC, airport_a, airport_b)
                  AS rank FROM p)
SELECT year, CAST(rank AS INTEGER) AS rank, airport_a, airport_b, passengers FROM r WHERE rank <= 10"""

CARRIER_CONCENTRATION_BY_YEAR_SQL = f"""
WITH y AS (SELECT data_source, year, unique_carrier_name, SUM(passengers) AS p FROM {_M}
           WHERE data_source IN ('DU', 'IU') AND year IS NOT NULL AND unique_carrier_name IS NOT NULL
             AND passengers IS NOT NULL GROUP BY 1, 2, 3),
     s AS (SELECT *, CASE WHEN SUM(p) OVER (PARTITION BY data_source, year) <> 0
                          THEN p / SUM(p) OVER (PARTITION BY data_source, year) END AS share FROM y)
SELECT data_source, year, COUNT(*) FILTER (WHERE p > 0) AS carriers, SUM(share * share) AS hhi,
       MAX(share) AS top_share
FROM s GROUP BY 1, 2 ORDER BY 1, 2"""

INTERNATIONAL_PASSENGERS_BY_COUNTRY_YEAR_SQL = f"""
WITH r AS (SELECT CASE WHEN origin_country <> 'US' THEN origin_country_name
                       WHEN dest_country <> 'US' THEN dest_country_name END AS country,
                  {q.integer('year')} AS year, {q.num('passengers')} AS passengers
           FROM t100_market
           WHERE data_source IN ('IU', 'IF') AND passengers IS DISTINCT FROM 'PASSENGERS'
             AND NOT COALESCE(origin_country <> 'US' AND dest_country <> 'US', false)),
     c AS (SELECT country, year, SUM(passengers) AS passengers FROM r
           WHERE country IS NOT NULL AND year IS NOT NULL AND passengers IS NOT NULL GROUP BY 1, 2),
     t AS (SELECT *, SUM(passengers) OVER (PARTITION BY year) AS total FROM c)
SELECT country, year, passengers, CASE WHEN total <> 0 THEN passengers / total END AS share FROM t"""

CARGO_CARRIERS_BY_YEAR_SQL = f"""
SELECT unique_carrier_name, year, freight, mail FROM (
  SELECT unique_carrier_name, year, SUM(passengers) AS p, SUM(freight) AS freight, SUM(mail) AS mail
  FROM {_M} WHERE year IS NOT NULL AND unique_carrier_name IS NOT NULL GROUP BY 1, 2)
WHERE p = 0 AND freight > 0"""
