"""Timetable reports on hand-made legs and against a plain search."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow as pa
from pyspark.sql import functions as F

from contrail.plans import carriers, legs as leg_reports, schedule

SCHEMA = ("fl_date date, unique_carrier string, tail_num string, flight_num int, origin string, dest string, crs_dep_time string, "
          "sched_dep_utc timestamp_ntz, sched_arr_utc timestamp_ntz, dep_delay string, arr_delay string, cancelled string, source_file string")
DAY = dt.datetime(2001, 3, 4)


def at(minutes: int) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minutes)


def legs_df(spark, legs):
    """legs: (tail, origin, dest, departure, arrival[, cancelled]) with times in minutes of one day."""
    rows = [(DAY.date(), "AA", t, 1, o, d, None, at(a), at(b), None, None, rest[0] if rest else "0.00", "f") for t, o, d, a, b, *rest in legs]
    return spark.createDataFrame(rows, SCHEMA)


def test_rotations_break_at_jumps_and_rests(spark):
    legs = [("N1", "A", "B", 0, 60), ("N1", "A", "B", 0, 60), ("N1", "B", "C", 420, 500), ("N1", "C", "A", 861, 900),
            ("N1", "B", "A", 930, 990), ("N1", "A", "B", 980, 1100), ("N2", "A", "B", 5, 10, "1.00"), (None, "A", "B", 0, 60)]
    got = [tuple(r) for r in schedule.aircraft_rotations(legs_df(spark, legs)).collect()]
    assert got == [("N1", at(0), at(500), "A", "C", 2, 140.0), ("N1", at(861), at(900), "C", "A", 1, 39.0),
                   ("N1", at(930), at(990), "B", "A", 1, 60.0), ("N1", at(980), at(1100), "A", "B", 1, 120.0)]


def test_peak_counts_an_exchange_of_aircraft_once(spark):
    legs = [("N1", "X", "H", 0, 100), ("N1", "H", "X", 200, 300), ("N2", "X", "H", 0, 200), ("N2", "H", "X", 2000, 2100),
            ("N3", "X", "H", 0, 1500), ("N3", "H", "X", 1700, 1800), ("N4", "X", "H", 0, 50), ("N4", "Y", "X", 60, 90)]
    got = [tuple(r) for r in schedule.peak_aircraft_on_ground(legs_df(spark, legs)).collect()]
    assert got == [("H", 2, at(1500))]


def test_journeys_match_a_plain_search(spark):
    rng = random.Random(4)
    legs = []
    for _ in range(250):
        start = rng.randrange(1000)
        legs.append((None, *rng.choices("ABCDEFG", k=2), start, start + rng.randrange(-5, 200)))
    best = {}

    for origin in "ABCDEFG":
        reached = {(origin, -45, 0)}  # every (airport, arrival, legs) of any journey
        todo = list(reached)
        while todo:
            here, now, count = todo.pop()
            for _, a, b, leaves, arrives in legs:
                state = (b, arrives, count + 1)
                if a == here and arrives > leaves >= now + 45 and state not in reached and count < 8:
                    reached.add(state)
                    todo.append(state)
        for b, arrives, count in reached:
            if b != origin:
                best[origin, b] = min(best.get((origin, b), (9999, 0)), (arrives, count))
    got = {(r.origin, r.dest): (r.arrival_utc, r.legs) for r in schedule.earliest_arrival_by_airport_pair(legs_df(spark, legs)).collect()}
    assert got == {pair: (at(arrives), count) for pair, (arrives, count) in best.items()}
    assert any(count > 1 for _, count in best.values())


def test_lost_hours_use_the_months_own_load(spark):
    legs = legs_df(spark, [("N1", "A", "B", 0, 60), ("N2", "A", "B", 0, 60, "1.00")]).withColumn("arr_delay", F.lit("30.00"))
    segments = spark.createDataFrame([("AA", "2001", "3", "100.00", "2.00"), ("AA", "2001", "3", "NaN", "7.00"), ("AA", "2001", "4", "9.00", "1.00")],
                                     "unique_carrier string, year string, month string, passengers string, departures_performed string")
    assert [tuple(r) for r in carriers.passenger_hours_lost_by_carrier_month(legs, segments).collect()] == [
        ("AA", "2001-03", 50.0, 1, 50.0, 60.0, 50.0)]


def test_knock_ons_count_where_the_lateness_began(spark):
    """A late start at A delays four later flights; a rest of over six hours ends the chain."""
    stops = "ABCDEFG"
    legs = [("N1", stops[i], stops[i + 1], 100 * i + (400 if i > 4 else 0), 100 * i + 50 + (400 if i > 4 else 0)) for i in range(6)]
    late = F.when(F.col("origin") == "C", "10.00").otherwise("20.00")
    frame = legs_df(spark, legs).withColumn("dep_delay", late).withColumn("arr_delay", F.lit("15.00"))
    got = [tuple(r) for r in leg_reports.knock_on_delay_by_root_airport(frame.unionByName(frame)).collect()]
    assert got == [("A", 4, 55.0, 4)]


def test_journeys_come_from_one_scan_without_joining_legs(spark, tmp_path):
    """Joined legs multiply at busy airports; one pass over a date's timetable does not."""
    legs_df(spark, [("N1", "A", "B", 0, 60), ("N1", "B", "C", 105, 200)]).write.parquet(str(tmp_path / "legs"))
    found = schedule.earliest_arrival_by_airport_pair(spark.read.parquet(str(tmp_path / "legs")))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert [tuple(r)[1:] for r in found.collect()] == [("A", "B", at(60), 1), ("A", "C", at(200), 2), ("B", "C", at(200), 1)]


def test_journeys_do_not_depend_on_how_many_origins_go_together(monkeypatch):
    rng = random.Random(5)
    starts = [rng.randrange(1000) for _ in range(200)]
    legs = pa.table({"fl_date": [DAY.date()] * 200, "origin": rng.choices("ABCDEFG", k=200), "dest": rng.choices("ABCDEFG", k=200),
                     "leaves": [at(s) for s in starts], "arrives": [at(s + rng.randrange(5, 200)) for s in starts]})
    together = schedule._first_arrivals(legs).to_pylist()
    monkeypatch.setattr(schedule, "ORIGINS_AT_ONCE", 2)
    apart = schedule._first_arrivals(legs).to_pylist()
    assert len(apart) == 42 and sorted(map(str, apart)) == sorted(map(str, together))
