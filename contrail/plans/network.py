"""Airport network analyses per year over market traffic.

An airport pair with passengers forms an edge of that year's graph. The
edge list is aggregated first (one row per year and airport pair), so the
graph algorithms see a number of rows bounded by the airport pairs in use,
not by the traffic rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.graph import closed_triangles, connected_components, core_levels, weighted_pagerank
from contrail.plans.sql_text import integer, num


def _passenger_edges(market: DataFrame) -> DataFrame:
    return (market.where(F.col("year").isNotNull() & F.col("origin").isNotNull()
                         & F.col("dest").isNotNull() & (F.col("passengers") > 0))
            .groupBy("year", "origin", "dest").agg(F.sum("passengers").alias("passengers")))


def airport_network_components(market: DataFrame) -> DataFrame:
    """Connected airport networks per year (links ignore direction)."""
    edges = _passenger_edges(market)
    return (connected_components(edges, "year", "origin", "dest")
            .select("year", F.col("node").alias("airport"), "component", "component_size")
            .orderBy("year", "airport"))


def airport_passenger_rank(market: DataFrame, damping: float = 0.85) -> DataFrame:
    """Passenger-weighted random-walk importance of each airport, per year."""
    edges = _passenger_edges(market)
    return (weighted_pagerank(edges, "year", "origin", "dest", "passengers", damping)
            .select("year", F.col("node").alias("airport"), "score")
            .orderBy("year", F.desc("score"), "airport"))


def closed_triangles_by_airport(market: DataFrame) -> DataFrame:
    """How many pairs of each airport's neighbours are linked with each other, per year."""
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return (closed_triangles(_passenger_edges(market), "year", "origin", "dest")
            .select("year", F.col("node").alias("airport"), "neighbours", "triangles",
                    F.when(F.col("neighbours") > 1, F.col("triangles") / pairs).alias("closed_share"))
            .orderBy("year", "airport"))


CLOSED_TRIANGLES_BY_AIRPORT_SQL = f"""
WITH one_way AS (SELECT DISTINCT {integer('year')} AS y, origin AS a, dest AS b FROM t100_market
                 WHERE {integer('year')} IS NOT NULL AND origin <> dest AND {num('passengers')} > 0),
links AS (SELECT * FROM one_way UNION SELECT y, b, a FROM one_way),
counts AS (SELECT y, a, count(*) AS n FROM links GROUP BY 1, 2),
closed AS (SELECT p.y, p.a, count(*) AS t FROM links p JOIN links q ON q.y = p.y AND q.a = p.a AND p.b < q.b
           JOIN links r ON r.y = p.y AND r.a = p.b AND r.b = q.b GROUP BY 1, 2)
SELECT y AS year, a AS airport, n AS neighbours, coalesce(t, 0) AS triangles,
       CASE WHEN n > 1 THEN coalesce(t, 0) / (n * (n - 1) / 2) END AS closed_share
FROM counts LEFT JOIN closed USING (y, a) ORDER BY 1, 2
"""


def airport_core_levels(market: DataFrame) -> DataFrame:
    """How deep each airport lies in the core of its year's network."""
    return (core_levels(_passenger_edges(market), "year", "origin", "dest")
            .select("year", F.col("node").alias("airport"), "core_level").orderBy("year", "airport"))
