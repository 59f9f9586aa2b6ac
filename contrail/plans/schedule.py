"""Reports on the timetable behind flight legs: journeys, aircraft rotations and stands.

Only scheduled times count here, never delays. An aircraft's legs meet in one window, and
airports, whatever their size, are worked on in pieces of a day.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.functions.periods import epoch_seconds
from contrail.functions.values import to_number
from contrail.plans.sql_text import num

LONGEST_REST = "INTERVAL 6 HOURS"
SHORTEST_CHANGE = 45 * 60 * 1_000_000  # microseconds
ORIGINS_AT_ONCE = 1_024
UNREACHED, NEVER = 1 << 30, np.iinfo(np.int64).max


def earliest_arrival_by_airport_pair(legs: DataFrame) -> DataFrame:
    """How early a traveller can arrive on each date between any two airports, and with how few legs.

    Of the legs between two airports, those that leave no later and arrive no earlier than
    another are no use, so what is left is bounded by the minutes of a day. Each date's
    timetable is then gone through once in the order of time, for all airports of origin
    together, so that the work grows with the legs and not with the ways to change.
    """
    timed = (legs.where("fl_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND sched_arr_utc > sched_dep_utc")
             .select("fl_date", "origin", "dest", F.col("sched_dep_utc").alias("leaves"), F.col("sched_arr_utc").alias("arrives")))
    no_earlier = (Window.partitionBy("fl_date", "origin", "dest").orderBy(F.desc("leaves"), "arrives")
                  .rowsBetween(Window.unboundedPreceding, -1))
    useful = timed.withColumn("better", F.min("arrives").over(no_earlier)).where("better IS NULL OR arrives < better").drop("better")
    return (useful.groupBy("fl_date").applyInArrow(_first_arrivals, "fl_date date, origin string, dest string, arrival_utc timestamp_ntz, legs int")
            .orderBy("fl_date", "origin", "dest"))


def _first_arrivals(legs: pa.Table) -> pa.Table:
    """The earliest arrival between any two airports on one date, given that date's legs.

    `fewest[a, o]` is the number of legs it takes from o to stand at a, ready to leave.
    """
    ends = pa.chunked_array(legs["origin"].chunks + legs["dest"].chunks).combine_chunks().dictionary_encode()
    airports, (start, end) = ends.dictionary, ends.indices.to_numpy().reshape(2, -1)
    leaves, arrives = (legs[c].to_numpy().astype("datetime64[us]").astype(np.int64) for c in ("leaves", "arrives"))
    # Travellers who are ready at a leg's very departure catch it, so they come first.
    departs = np.repeat([False, True], len(legs))
    order = np.lexsort((departs, np.concatenate([arrives + SHORTEST_CHANGE, leaves])))
    events = list(zip(departs[order].tolist(), (order % len(legs)).tolist(), strict=True))
    start, end, times = start.tolist(), end.tolist(), arrives.tolist()
    found = []
    for first in range(0, len(airports), ORIGINS_AT_ONCE):
        origins = np.arange(first, min(first + ORIGINS_AT_ONCE, len(airports)))
        fewest = np.full((len(airports), len(origins)), UNREACHED, np.int32)
        fewest[origins, origins - first] = 0
        arrival, count, flying = np.full(fewest.shape, NEVER), np.zeros_like(fewest), {}
        for leaving, leg in events:
            if leaving:
                flying[leg] = fewest[start[leg]] + 1
                continue
            taken, to = flying.pop(leg), end[leg]
            better = taken < fewest[to]
            if better.any():
                earliest = better & (arrival[to] >= times[leg])
                arrival[to, earliest], count[to, earliest] = times[leg], taken[earliest]
                fewest[to, better] = taken[better]
        to, origin = np.nonzero(arrival < NEVER)
        found.append(pa.table({"fl_date": pa.repeat(legs["fl_date"][0], len(to)), "origin": airports.take(pa.array(origin + first)),
                               "dest": airports.take(pa.array(to)), "arrival_utc": pa.array(arrival[to, origin].astype("datetime64[us]")),
                               "legs": pa.array(count[to, origin])}))
    return pa.concat_tables(found)


EARLIEST_ARRIVAL_BY_AIRPORT_PAIR_SQL = """
WITH RECURSIVE legs AS (SELECT DISTINCT fl_date, origin, dest, sched_dep_utc AS dep, sched_arr_utc AS arr
                        FROM flight_legs WHERE sched_arr_utc > sched_dep_utc),
journeys AS (SELECT fl_date, origin, dest, arr, 1 AS n FROM legs
             UNION SELECT j.fl_date, j.origin, l.dest, l.arr, n + 1 FROM journeys j JOIN legs l
              ON l.fl_date = j.fl_date AND l.origin = j.dest AND l.dep >= j.arr + INTERVAL 45 MINUTE)
SELECT fl_date, origin, dest, min(arr) AS arrival_utc, CAST(arg_min(n, (arr, n)) AS INTEGER) AS legs
FROM journeys WHERE origin <> dest GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def aircraft_legs(legs: DataFrame) -> DataFrame:
    """The legs each known aircraft flies, repeated ones once, with the leg before each.

    `before` holds the arrival and dest of the aircraft's leg before, null for its first.
    """
    flown = (legs.where(F.col("tail_num").isNotNull() & ~F.coalesce(to_number("cancelled") == 1, F.lit(False)))
             .select("tail_num", F.col("sched_dep_utc").alias("leaves"), F.col("sched_arr_utc").alias("arrives"), "origin", "dest").distinct())
    order = Window.partitionBy("tail_num").orderBy("leaves", "arrives", "origin", "dest")
    return flown.withColumn("before", F.lag(F.struct("arrives", "dest")).over(order)).withColumn("place", F.row_number().over(order))


def aircraft_rotations(legs: DataFrame) -> DataFrame:
    """Chains of legs that an aircraft flies without a gap in place or more than six hours' rest."""
    goes_on = ((F.col("before.dest") == F.col("origin"))
               & F.col("leaves").between(F.col("before.arrives"), F.col("before.arrives") + F.expr(LONGEST_REST)))
    so_far = Window.partitionBy("tail_num").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chained = aircraft_legs(legs).withColumn("rotation", F.sum(F.when(goes_on, 0).otherwise(1)).over(so_far))
    return (chained.groupBy("tail_num", "rotation")
            .agg(F.min_by("leaves", "place").alias("start_utc"), F.max_by("arrives", "place").alias("end_utc"),
                 F.min_by("origin", "place").alias("origin"), F.max_by("dest", "place").alias("dest"), F.count(F.lit(1)).alias("legs"),
                 (F.sum(epoch_seconds("arrives") - epoch_seconds("leaves")) / 60).alias("flight_minutes"))
            .drop("rotation").orderBy("tail_num", "start_utc", "end_utc"))


_AIRCRAFT_LEGS_SQL = f"""
WITH legs AS (SELECT DISTINCT tail_num, origin, dest, sched_dep_utc AS dep, sched_arr_utc AS arr FROM flight_legs
              WHERE tail_num IS NOT NULL AND NOT coalesce({num('cancelled')} = 1, false))"""

AIRCRAFT_ROTATIONS_SQL = f"""{_AIRCRAFT_LEGS_SQL},
marked AS (SELECT *, CASE WHEN lag(dest) OVER w = origin AND dep BETWEEN lag(arr) OVER w AND lag(arr) OVER w + INTERVAL 6 HOUR
                          THEN 0 ELSE 1 END AS starts, row_number() OVER w AS n
           FROM legs WINDOW w AS (PARTITION BY tail_num ORDER BY dep, arr, origin, dest)),
chained AS (SELECT *, sum(starts) OVER (PARTITION BY tail_num ORDER BY n) AS rotation FROM marked)
SELECT tail_num, arg_min(dep, n) AS start_utc, arg_max(arr, n) AS end_utc, arg_min(origin, n) AS origin, arg_max(dest, n) AS dest,
       count(*) AS legs, sum(epoch(arr) - epoch(dep)) / 60 AS flight_minutes
FROM chained GROUP BY tail_num, rotation ORDER BY 1, 2, 3
"""


def peak_aircraft_on_ground(legs: DataFrame) -> DataFrame:
    """The most aircraft that stand at each airport at once, and since when.

    Arrivals add one and departures take one away. Changes are summed per minute, then per
    day; a day's running count starts from the sum of the days before, so that even the
    busiest airport is counted by many tasks.
    """
    stays = aircraft_legs(legs).where((F.col("before.dest") == F.col("origin")) & (F.col("leaves") > F.col("before.arrives")))
    changes = (stays.select(F.col("origin").alias("airport"), F.inline(F.array(
                   F.struct(F.col("before.arrives").alias("time"), F.lit(1).alias("change")),
                   F.struct(F.col("leaves").alias("time"), F.lit(-1).alias("change")))))
               .groupBy("airport", "time").agg(F.sum("change").alias("change")).withColumn("day", F.to_date("time")))
    days = (changes.groupBy("airport", "day").agg(F.sum("change").alias("change"), F.collect_list(F.struct("time", "change")).alias("changes")))
    earlier = Window.partitionBy("airport").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("airport", "day").orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    standing = (days.withColumn("before", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
                .select("airport", "day", "before", F.inline("changes"))
                .withColumn("standing", F.col("before") + F.sum("change").over(within)))
    return (standing.groupBy("airport").agg(F.max("standing").alias("peak"), F.min_by("time", F.struct(-F.col("standing"), "time")).alias("peak_from_utc"))
            .orderBy("airport"))


PEAK_AIRCRAFT_ON_GROUND_SQL = f"""{_AIRCRAFT_LEGS_SQL},
stays AS (SELECT dest AS airport, arr AS begins, lead(dep) OVER w AS ends, lead(origin) OVER w AS next_origin
          FROM legs WINDOW w AS (PARTITION BY tail_num ORDER BY dep, arr, origin, dest)),
real AS (SELECT * FROM stays WHERE next_origin = airport AND ends > begins),
counts AS (SELECT m.airport, m.begins, count(*) AS n
           FROM (SELECT DISTINCT airport, begins FROM real) m JOIN real s
             ON s.airport = m.airport AND s.begins <= m.begins AND m.begins < s.ends GROUP BY 1, 2)
SELECT airport, max(n) AS peak, arg_min(begins, (-n, begins)) AS peak_from_utc FROM counts GROUP BY 1 ORDER BY 1
"""
