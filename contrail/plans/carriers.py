"""Reports that bring a carrier's capacity, network, money and punctuality together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.functions.periods import month_key, year_month_padded
from contrail.functions.values import to_int, to_month, to_number
from contrail.operators.skyline import not_outdone
from contrail.plans.sql_text import cents, integer, month, num, ymm

NAME = "unique_carrier_name"


def load_factor_by_carrier_month(segments: DataFrame) -> DataFrame:
    """Passenger-miles as a share of seat-miles, per month and carrier.

    Takes the raw segment table; rows without a usable period, seats, passengers or
    distance are left out.
    """
    typed = segments.select(
        year_month_padded(to_int("year"), to_month("month")).alias("period"), NAME, to_number("departures_performed").alias("departures"),
        *[to_number(c).alias(c) for c in ("seats", "passengers", "distance")])
    return (typed.dropna(subset=["period", "seats", "passengers", "distance"]).groupBy("period", NAME)
            .agg(*[F.sum(c).alias(c) for c in ("departures", "seats", "passengers")],
                 F.sum(F.col("passengers") * F.col("distance")).alias("_flown"), F.sum(F.col("seats") * F.col("distance")).alias("_offered"))
            .select("period", NAME, "departures", "seats", "passengers",
                    F.when(F.col("_offered") != 0, F.col("_flown") / F.col("_offered")).alias("load_factor"))
            .orderBy("period", NAME))


LOAD_FACTOR_BY_CARRIER_MONTH_SQL = f"""
SELECT {ymm(integer('year'), month('month'))} AS period, unique_carrier_name, sum({num('departures_performed')}) AS departures,
       sum({num('seats')}) AS seats, sum({num('passengers')}) AS passengers,
       CASE WHEN sum({num('seats')} * {num('distance')}) <> 0
            THEN sum({num('passengers')} * {num('distance')}) / sum({num('seats')} * {num('distance')}) END AS load_factor
FROM t100_segment
WHERE {integer('year')} IS NOT NULL AND {month('month')} IS NOT NULL AND {num('seats')} IS NOT NULL
  AND {num('passengers')} IS NOT NULL AND {num('distance')} IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


def routes_started_and_dropped_by_year(market: DataFrame) -> DataFrame:
    """Routes each carrier served, started and dropped per year.

    Every served route counts for its year and, as the year before, for the next one, so
    one more aggregate compares the years and no join is needed.
    """
    served = market.where(f"year IS NOT NULL AND {NAME} IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND passengers > 0")
    span = served.agg(F.min("year").alias("first"), F.max("year").alias("last"))
    routes = served.select(NAME, F.least("origin", "dest").alias("a"), F.greatest("origin", "dest").alias("b"),
                           F.explode(F.array(F.struct("year", F.lit(1).alias("now")),
                                             F.struct((F.col("year") + 1).alias("year"), F.lit(0).alias("now")))).alias("_at"))
    states = (routes.groupBy(NAME, "a", "b", F.col("_at.year").alias("year"))
              .agg(F.max("_at.now").alias("now"), F.max(1 - F.col("_at.now")).alias("before")))
    return (states.where((F.col("year") > span.select("first").scalar()) & (F.col("year") <= span.select("last").scalar()))
            .groupBy(NAME, "year")
            .agg(F.sum("now").cast("long").alias("routes"), F.count_if(F.expr("now = 1 AND before = 0")).alias("started"),
                 F.count_if(F.expr("now = 0 AND before = 1")).alias("dropped"))
            .orderBy(NAME, "year"))


ROUTES_STARTED_AND_DROPPED_BY_YEAR_SQL = f"""
WITH served AS (SELECT DISTINCT unique_carrier_name AS name, least(origin, dest) AS a, greatest(origin, dest) AS b, {integer('year')} AS y
                FROM t100_market WHERE {integer('year')} IS NOT NULL AND unique_carrier_name IS NOT NULL AND origin IS NOT NULL
                 AND dest IS NOT NULL AND {num('passengers')} > 0),
both_years AS (SELECT coalesce(n.name, p.name) AS name, coalesce(n.y, p.y + 1) AS y, n.y IS NOT NULL AS now, p.y IS NOT NULL AS before
               FROM served n FULL JOIN served p ON n.name = p.name AND n.a = p.a AND n.b = p.b AND n.y = p.y + 1)
SELECT name AS unique_carrier_name, y AS year, count(*) FILTER (now) AS routes, count(*) FILTER (now AND NOT before) AS started,
       count(*) FILTER (before AND NOT now) AS dropped
FROM both_years WHERE y > (SELECT min(y) FROM served) AND y <= (SELECT max(y) FROM served)
GROUP BY 1, 2 ORDER BY 1, 2
"""


def carrier_year_scorecard(market: DataFrame, income: DataFrame, flights: DataFrame) -> DataFrame:
    """Passengers, net income and punctuality per carrier id and year.

    Income filings know carriers by name; a filing counts for every id that bears exactly
    that name in the market table. Each table is summed to carrier and year before the
    joins.
    """
    carriers = market.where("airline_id IS NOT NULL")
    traffic = (carriers.where("year IS NOT NULL AND passengers IS NOT NULL").groupBy("airline_id", "year")
               .agg(F.sum("passengers").alias("passengers")))
    names = carriers.where(f"{NAME} IS NOT NULL").select("airline_id", NAME).distinct()
    money = (income.where("year IS NOT NULL").groupBy(NAME, "year").agg(F.sum("net_income").alias("net_income"))
             .join(names, NAME).groupBy("airline_id", "year").agg(F.sum("net_income").cast("decimal(28,2)").alias("net_income")))
    on_time = F.when(F.col("arr_delay").isNotNull(), (F.col("arr_delay") <= 15).cast("double"))
    punctual = (flights.groupBy("airline_id", F.year("fl_date").alias("year"))
                .agg(F.count(F.lit(1)).alias("flights"), F.avg("cancelled").alias("cancellation_rate"), F.avg(on_time).alias("on_time_share")))
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.desc("passengers")))
    return (traffic.withColumn("passenger_rank", rank).join(money, ["airline_id", "year"], "left").join(punctual, ["airline_id", "year"], "left")
            .select("airline_id", "year", "passengers", "passenger_rank", "net_income", F.coalesce("flights", F.lit(0)).alias("flights"),
                    "cancellation_rate", "on_time_share")
            .orderBy("year", "passenger_rank", "airline_id"))


CARRIER_YEAR_SCORECARD_SQL = f"""
WITH market AS (SELECT {integer('airline_id')} AS id, {integer('year')} AS y, {num('passengers')} AS p, unique_carrier_name AS name FROM t100_market),
traffic AS (SELECT id, y, sum(p) AS p FROM market WHERE id IS NOT NULL AND y IS NOT NULL AND p IS NOT NULL GROUP BY 1, 2),
money AS (SELECT id, {integer('year')} AS y, sum({cents('net_income')}) AS net
          FROM p12_income JOIN (SELECT DISTINCT id, name FROM market WHERE id IS NOT NULL) ON name = unique_carrier_name GROUP BY 1, 2),
punctual AS (SELECT airline_id AS id, year(fl_date) AS y, count(*) AS n, avg({num('cancelled')}) AS off,
                    count(*) FILTER ({num('arr_delay')} <= 15) / nullif(count({num('arr_delay')}), 0) AS on_time
             FROM flight_records GROUP BY 1, 2)
SELECT t.id AS airline_id, t.y AS year, p AS passengers, rank() OVER (PARTITION BY t.y ORDER BY p DESC) AS passenger_rank,
       net AS net_income, coalesce(n, 0) AS flights, off AS cancellation_rate, on_time AS on_time_share
FROM traffic t LEFT JOIN money m ON m.id = t.id AND m.y = t.y LEFT JOIN punctual f ON f.id = t.id AND f.y = t.y
"""


def carrier_name_crosswalk(market: DataFrame, income: DataFrame) -> DataFrame:
    """The carrier id behind every name in the raw income filings.

    A name matches exactly, or else by its letters and digits alone whatever their case.
    `airline_id` is null where several carriers match equally well.
    """
    def plain(name: str) -> F.Column:
        return F.nullif(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", ""), F.lit(""))

    known = market.where(f"airline_id IS NOT NULL AND {NAME} IS NOT NULL").select(NAME, "airline_id").distinct()

    def ids(key: F.Column, name: str) -> DataFrame:
        return known.groupBy(key.alias(name)).agg(
            F.count_distinct("airline_id").alias(f"{name}_n"), F.min("airline_id").alias(f"{name}_id"))

    names = income.where(f"{NAME} IS NOT NULL").select(NAME).distinct().withColumn("_plain", plain(NAME))
    found = (names.join(ids(F.col(NAME), "_exact"), F.col(NAME) == F.col("_exact"), "left")
             .join(ids(plain(NAME), "_near"), F.col("_plain") == F.col("_near"), "left"))
    candidates = F.coalesce("_exact_n", "_near_n", F.lit(0))
    return found.select(
        NAME, F.when(F.col("_exact_n").isNotNull(), "exact").when(F.col("_near_n").isNotNull(), "near").otherwise("none").alias("match"),
        candidates.alias("candidates"), F.when(candidates == 1, F.coalesce("_exact_id", "_near_id")).alias("airline_id")).orderBy(NAME)


CARRIER_NAME_CROSSWALK_SQL = f"""
WITH known AS (SELECT DISTINCT unique_carrier_name AS name, {integer('airline_id')} AS id FROM t100_market
               WHERE unique_carrier_name IS NOT NULL AND {integer('airline_id')} IS NOT NULL),
names AS (SELECT DISTINCT unique_carrier_name AS name FROM p12_income WHERE unique_carrier_name IS NOT NULL),
matches AS (SELECT n.name, k.id, k.name = n.name AS same
            FROM names n LEFT JOIN known k ON k.name = n.name
             OR (regexp_replace(lower(k.name), '[^\\p{{L}}\\p{{Nd}}]', '', 'g') = regexp_replace(lower(n.name), '[^\\p{{L}}\\p{{Nd}}]', '', 'g')
                 AND regexp_replace(lower(n.name), '[^\\p{{L}}\\p{{Nd}}]', '', 'g') <> '')),
levels AS (SELECT name, coalesce(bool_or(same), false) AS exact, count(DISTINCT id) FILTER (same) AS e, count(DISTINCT id) AS n,
                  min(id) FILTER (same) AS e_id, min(id) AS n_id FROM matches GROUP BY 1)
SELECT name AS unique_carrier_name, CASE WHEN exact THEN 'exact' WHEN n > 0 THEN 'near' ELSE 'none' END AS match,
       CASE WHEN exact THEN e ELSE n END AS candidates,
       CASE WHEN exact AND e = 1 THEN e_id WHEN NOT exact AND n = 1 THEN n_id END AS airline_id
FROM levels
"""


def carriers_not_outdone(market: DataFrame, income: DataFrame, flights: DataFrame) -> DataFrame:
    """Each year's carriers that no rival matches on passengers, income and punctuality and beats on one."""
    measures = ["passengers", "net_income", "on_time_share"]
    scores = carrier_year_scorecard(market, income, flights).select("year", "airline_id", *measures)
    return not_outdone(scores, ["year"], measures).orderBy("year", "airline_id")


CARRIERS_NOT_OUTDONE_SQL = f"""
WITH scores AS (SELECT year, airline_id, passengers, net_income, on_time_share FROM ({CARRIER_YEAR_SCORECARD_SQL})
                WHERE passengers IS NOT NULL AND net_income IS NOT NULL AND on_time_share IS NOT NULL)
SELECT * FROM scores b WHERE NOT EXISTS (
  SELECT 1 FROM scores a WHERE a.year = b.year AND a.passengers >= b.passengers AND a.net_income >= b.net_income
   AND a.on_time_share >= b.on_time_share
   AND (a.passengers > b.passengers OR a.net_income > b.net_income OR a.on_time_share > b.on_time_share))
ORDER BY 1, 2
"""


def passenger_hours_lost_by_carrier_month(legs: DataFrame, segments: DataFrame) -> DataFrame:
    """Passenger hours lost to late arrivals, and passengers stranded, per carrier and month.

    Legs don't say how many were on board; the carrier's mean passengers per flight of
    that month stand in. Takes the raw tables; both are summed before they meet.
    """
    load = (segments.select("unique_carrier", year_month_padded(to_int("year"), to_month("month")).alias("month"),
                            to_number("passengers").alias("passengers"), to_number("departures_performed").alias("departures"))
            .dropna().groupBy("unique_carrier", "month")
            .agg(F.try_divide(F.sum("passengers"), F.sum("departures")).alias("passengers_per_flight")))
    late = F.greatest(F.coalesce(to_number("arr_delay"), F.lit(0.0)), F.lit(0.0))
    flown = (legs.distinct().groupBy("unique_carrier", month_key("fl_date").alias("month"))
             .agg(F.count_if(to_number("cancelled") == 1).alias("cancelled_flights"), F.sum(late).alias("late_minutes")))
    each = F.col("passengers_per_flight")
    return (flown.join(load, ["unique_carrier", "month"], "left")
            .select("unique_carrier", "month", each, "cancelled_flights", (F.col("cancelled_flights") * each).alias("stranded_passengers"),
                    "late_minutes", (F.col("late_minutes") * each / 60).alias("passenger_hours_lost"))
            .orderBy("unique_carrier", "month"))


PASSENGER_HOURS_LOST_BY_CARRIER_MONTH_SQL = f"""
WITH load AS (SELECT unique_carrier, {ymm(integer('year'), month('month'))} AS month,
                     sum({num('passengers')}) / nullif(sum({num('departures_performed')}), 0) AS each FROM t100_segment
              WHERE {num('passengers')} IS NOT NULL AND {num('departures_performed')} IS NOT NULL GROUP BY 1, 2),
flown AS (SELECT unique_carrier, strftime(fl_date, '%Y-%m') AS month, count(*) FILTER ({num('cancelled')} = 1) AS off,
                 sum(greatest(coalesce({num('arr_delay')}, 0), 0)) AS late
          FROM (SELECT DISTINCT * FROM flight_legs) GROUP BY 1, 2)
SELECT f.unique_carrier, f.month, each AS passengers_per_flight, off AS cancelled_flights, off * each AS stranded_passengers,
       late AS late_minutes, late * each / 60 AS passenger_hours_lost
FROM flown f LEFT JOIN load l ON l.unique_carrier = f.unique_carrier AND l.month = f.month ORDER BY 1, 2
"""
