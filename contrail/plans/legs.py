"""Reports on flight legs with their aircraft and clock times.

Legs carry scheduled times in UTC without a zone; delays are minutes as text. All
aggregates combine before the shuffle, and legs meet only on an aircraft or on an
airport within a few hours, never as all pairs of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.functions.periods import epoch_seconds, month_key
from contrail.functions.values import to_number
from contrail.operators.graph import checkpoint, observed_checkpoint
from contrail.plans.sql_text import num

FEEDER_HOURS = 6
SHORTEST_CHANGE, LONGEST_CHANGE = 45, 180


def _typed(legs: DataFrame) -> DataFrame:
    return legs.withColumns({c: to_number(c) for c in ("dep_delay", "arr_delay", "cancelled")})


def delays_by_departure_hour(legs: DataFrame) -> DataFrame:
    """Flights, cancellation rate and mean delays per scheduled local departure hour."""
    clock = F.when(F.col("crs_dep_time").rlike(r"^[0-9]{1,4}\z"), F.col("crs_dep_time").try_cast("int"))
    both = F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull()
    return (_typed(legs).withColumn("_clock", clock)
            .where((F.col("_clock") < 2400) & (F.col("_clock") % 100 < 60))
            .groupBy(F.floor(F.col("_clock") / 100).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("flights"), F.avg("cancelled").alias("cancellation_rate"),
                 F.avg(F.when(both, F.col("dep_delay"))).alias("avg_dep_delay"),
                 F.avg(F.when(both, F.col("arr_delay"))).alias("avg_arr_delay"))
            .orderBy("hour"))


DELAYS_BY_DEPARTURE_HOUR_SQL = f"""
SELECT CAST(substr(t, 1, 2) AS INTEGER) AS hour, count(*) AS flights, avg({num('cancelled')}) AS cancellation_rate,
       avg(CASE WHEN {num('arr_delay')} IS NOT NULL THEN {num('dep_delay')} END) AS avg_dep_delay,
       avg(CASE WHEN {num('dep_delay')} IS NOT NULL THEN {num('arr_delay')} END) AS avg_arr_delay
FROM (SELECT *, lpad(crs_dep_time, 4, '0') AS t FROM flight_legs WHERE length(crs_dep_time) BETWEEN 1 AND 4)
WHERE regexp_full_match(t, '([01][0-9]|2[0-3])[0-5][0-9]')
GROUP BY 1 ORDER BY 1
"""


def _with_feeders(legs: DataFrame) -> DataFrame:
    """(leg, feeder) for every distinct leg with a departure delay, as structs.

    The feeder is the aircraft's last arrival at the leg's airport, at most six hours
    earlier by schedule. Each leg becomes its departure and its arrival, and an aircraft's
    events at an airport are read once in time order, so no pairs are formed. Departures
    without a known aircraft have no feeder and are spread over all tasks.
    """
    legs = _typed(legs.distinct())
    known = F.col("tail_num").isNotNull() & F.col("origin").isNotNull() & F.col("sched_dep_utc").isNotNull()
    landed = F.expr("arr_delay IS NOT NULL AND tail_num IS NOT NULL AND dest IS NOT NULL AND sched_arr_utc IS NOT NULL")
    departure = F.struct(F.col("origin").alias("airport"), F.col("sched_dep_utc").alias("time"), F.lit(1).alias("departs"),
                         F.when(~known, F.xxhash64("fl_date", "flight_num", "dest", "origin")).alias("alone"))
    arrival = F.struct(F.col("dest").alias("airport"), F.col("sched_arr_utc").alias("time"), F.lit(0).alias("departs"),
                       F.lit(None).cast("long").alias("alone"))
    events = F.array_compact(F.array(F.when(F.col("dep_delay").isNotNull(), departure), F.when(landed, arrival)))
    leg = F.struct("tail_num", "unique_carrier", "fl_date", "origin", "sched_dep_utc", "sched_arr_utc", "dep_delay", "arr_delay")
    so_far = (Window.partitionBy("leg.tail_num", "airport", "alone")
              .orderBy("time", "departs", "leg.arr_delay", "leg.sched_dep_utc", F.desc("leg.origin"), F.asc_nulls_first("leg.dep_delay"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.last(F.when(F.col("departs") == 0, F.col("leg")), ignorenulls=True).over(so_far)
    recent = F.col("last.sched_arr_utc") >= F.col("time") - F.expr(f"INTERVAL {FEEDER_HOURS} HOURS")
    return (legs.select(leg.alias("leg"), F.inline(events)).withColumn("last", last).where("departs = 1")
            .select("leg", F.when(recent, F.col("last")).alias("feeder")))


def inherited_delay_by_carrier_month(legs: DataFrame) -> DataFrame:
    """How much departure delay came from the same aircraft arriving late before."""
    flights = _with_feeders(legs).select("leg.unique_carrier", month_key("leg.fl_date").alias("month"), "leg.dep_delay",
                                         F.col("feeder.arr_delay").alias("fed_delay"))
    late = F.when(F.col("dep_delay") > 0, F.col("dep_delay")).otherwise(0.0)
    inherited = F.when((F.col("dep_delay") > 0) & (F.col("fed_delay") > 0), F.least("dep_delay", "fed_delay")).otherwise(0.0)
    return (flights.groupBy("unique_carrier", "month")
            .agg(F.count(F.lit(1)).alias("flights"), F.sum(late).alias("late_minutes"), F.sum(inherited).alias("inherited_minutes"))
            .withColumn("inherited_share", F.when(F.col("late_minutes") != 0, F.col("inherited_minutes") / F.col("late_minutes")))
            .orderBy("unique_carrier", "month"))


INHERITED_DELAY_BY_CARRIER_MONTH_SQL = f"""
WITH legs AS (SELECT row_number() OVER () AS id, *, {num('dep_delay')} AS dep, {num('arr_delay')} AS arr
              FROM (SELECT DISTINCT * FROM flight_legs)),
fed AS (SELECT f.id, arg_max(p.arr, (p.sched_arr_utc, p.arr)) AS arr
        FROM legs f JOIN legs p ON p.tail_num = f.tail_num AND p.dest = f.origin AND p.arr IS NOT NULL
         AND p.sched_arr_utc BETWEEN f.sched_dep_utc - INTERVAL 6 HOUR AND f.sched_dep_utc
        WHERE f.dep IS NOT NULL GROUP BY f.id),
sums AS (SELECT unique_carrier, strftime(fl_date, '%Y-%m') AS month, count(*) AS flights, sum(greatest(dep, 0)) AS late,
                sum(CASE WHEN dep > 0 AND fed.arr > 0 THEN least(dep, fed.arr) ELSE 0 END) AS inherited
         FROM legs LEFT JOIN fed USING (id) WHERE dep IS NOT NULL GROUP BY 1, 2)
SELECT unique_carrier, month, flights, late AS late_minutes, inherited AS inherited_minutes,
       CASE WHEN late <> 0 THEN inherited / late END AS inherited_share
FROM sums ORDER BY 1, 2
"""


def knock_on_delay_by_root_airport(legs: DataFrame) -> DataFrame:
    """Late departures caused by a late aircraft, counted where the lateness began.

    A knock-on leaves late after its feeder arrived late. Its root is found by going back
    from feeder to feeder; every round doubles the distance, so a chain of n flights takes
    about log n rounds. Legs that do not arrive after they leave are left out.
    """
    place = ["tail_num", "origin", "leaves"]
    late = (_with_feeders(legs.where("sched_arr_utc > sched_dep_utc")).where("leg.dep_delay > 0 AND feeder.arr_delay > 0")
            .select("leg.tail_num", "leg.origin", F.col("leg.sched_dep_utc").alias("leaves"), "feeder",
                    F.least("leg.dep_delay", "feeder.arr_delay").alias("minutes")))
    # All flights of an aircraft that leave an airport at one time have the same feeder.
    back = F.struct(F.col("feeder.origin").alias("root"), F.when(F.col("feeder.dep_delay") > 0, F.col("feeder.sched_dep_utc")).alias("left"))
    traced = checkpoint(late.groupBy(*place).agg(F.count(F.lit(1)).alias("flights"), F.sum("minutes").alias("minutes"), F.min(back).alias("back"))
                        .select(*place, "flights", "minutes", "back.*", F.lit(1).alias("chain")))
    open_ends = 1
    while open_ends:
        before = traced.select("tail_num", F.col("origin").alias("root"), F.col("leaves").alias("left"),
                               F.struct("root", "left", "chain").alias("before"))
        traced, seen = observed_checkpoint(
            traced.join(before, ["tail_num", "root", "left"], "left")
            .select(*place, "flights", "minutes", F.coalesce("before.root", "root").alias("root"), F.col("before.left").alias("left"),
                    (F.col("chain") + F.coalesce("before.chain", F.lit(0))).alias("chain")),
            F.count("left").alias("open_ends"))
        open_ends = seen["open_ends"]
    return (traced.groupBy(F.col("root").alias("airport"))
            .agg(F.sum("flights").alias("knock_on_flights"), F.sum("minutes").alias("knock_on_minutes"), F.max("chain").alias("longest_chain"))
            .orderBy("airport"))


KNOCK_ON_DELAY_BY_ROOT_AIRPORT_SQL = f"""
WITH RECURSIVE legs AS MATERIALIZED (
    SELECT row_number() OVER () AS id, *, {num('dep_delay')} AS dep, {num('arr_delay')} AS arr
    FROM (SELECT DISTINCT * FROM flight_legs) WHERE sched_arr_utc > sched_dep_utc),
fed AS (SELECT f.id, f.dep, p.id AS feeder, p.arr
        FROM legs f JOIN legs p ON p.tail_num = f.tail_num AND p.dest = f.origin AND p.arr IS NOT NULL
         AND p.sched_arr_utc BETWEEN f.sched_dep_utc - INTERVAL 6 HOUR AND f.sched_dep_utc
        QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY p.sched_arr_utc DESC, p.arr DESC, p.sched_dep_utc DESC,
                                   p.origin, p.dep DESC NULLS LAST) = 1),
knock_ons AS MATERIALIZED (SELECT id, feeder, least(dep, arr) AS minutes FROM fed WHERE dep > 0 AND arr > 0),
back AS (SELECT feeder AS here, minutes, 1 AS chain FROM knock_ons
         UNION ALL SELECT k.feeder, b.minutes, b.chain + 1 FROM back b JOIN knock_ons k ON k.id = b.here)
SELECT origin AS airport, count(*) AS knock_on_flights, sum(minutes) AS knock_on_minutes, max(chain) AS longest_chain
FROM back JOIN legs ON legs.id = here WHERE here NOT IN (SELECT id FROM knock_ons) GROUP BY 1 ORDER BY 1
"""


def missed_connections_by_airport(legs: DataFrame) -> DataFrame:
    """Connections of 45 to 180 minutes per airport and month, and how many broke.

    Legs alike in everything that matters are counted first. A departure then meets only
    arrivals of its carrier in two neighbouring slots of time, as long as the range of
    changes is wide.
    """
    legs = _typed(legs.distinct()).withColumn("off", F.coalesce(F.col("cancelled") == 1, F.lit(False)))
    slot = (LONGEST_CHANGE - SHORTEST_CHANGE) * 60
    into = (legs.select("unique_carrier", F.col("dest").alias("airport"), F.col("origin").alias("came_from"), "off",
                        epoch_seconds("sched_arr_utc").alias("due_in"), F.col("arr_delay").alias("late_in"))
            .groupBy("unique_carrier", "airport", "came_from", "off", "due_in", "late_in").agg(F.count(F.lit(1)).alias("n_in")))
    first_slot = F.floor((F.col("due_in") + SHORTEST_CHANGE * 60) / slot)
    into = into.withColumn("slot", F.explode(F.array(first_slot, first_slot + 1)))
    out = (legs.select("unique_carrier", F.col("origin").alias("airport"), F.col("dest").alias("goes_to"), F.col("off").alias("off_out"),
                       month_key("fl_date").alias("month"), epoch_seconds("sched_dep_utc").alias("due_out"), F.col("dep_delay").alias("late_out"))
           .groupBy("unique_carrier", "airport", "goes_to", "off_out", "month", "due_out", "late_out").agg(F.count(F.lit(1)).alias("n_out"))
           .withColumn("slot", F.floor(F.col("due_out") / slot)))
    change = F.col("due_out") - F.col("due_in")
    missed = F.when(F.col("off") | F.col("off_out"), F.lit(True)).otherwise(
        F.col("due_in") + F.col("late_in") * 60 > F.col("due_out") + F.col("late_out") * 60)
    return (into.join(out, ["unique_carrier", "airport", "slot"])
            .where(change.between(SHORTEST_CHANGE * 60, LONGEST_CHANGE * 60) & (F.col("goes_to") != F.col("came_from")))
            .select("airport", "month", (F.col("n_in") * F.col("n_out")).alias("n"), missed.alias("broke")).where("broke IS NOT NULL")
            .groupBy("airport", "month")
            .agg(F.sum("n").alias("connections"), F.sum(F.when(F.col("broke"), F.col("n")).otherwise(0)).alias("missed"))
            .withColumn("missed_share", F.col("missed") / F.col("connections")).orderBy("airport", "month"))


MISSED_CONNECTIONS_BY_AIRPORT_SQL = f"""
WITH legs AS (SELECT *, {num('dep_delay')} AS dep, {num('arr_delay')} AS arr, coalesce({num('cancelled')} = 1, false) AS off
              FROM (SELECT DISTINCT * FROM flight_legs)),
pairs AS (SELECT b.origin AS airport, strftime(b.fl_date, '%Y-%m') AS month,
                 CASE WHEN a.off OR b.off THEN true
                      ELSE epoch(a.sched_arr_utc) + 60 * a.arr > epoch(b.sched_dep_utc) + 60 * b.dep END AS broke
          FROM legs a JOIN legs b ON a.unique_carrier = b.unique_carrier AND a.dest = b.origin AND b.dest <> a.origin
           AND b.sched_dep_utc BETWEEN a.sched_arr_utc + INTERVAL 45 MINUTE AND a.sched_arr_utc + INTERVAL 180 MINUTE)
SELECT airport, month, count(*) AS connections, count(*) FILTER (broke) AS missed, count(*) FILTER (broke) / count(*) AS missed_share
FROM pairs WHERE broke IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""
