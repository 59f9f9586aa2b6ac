"""Level shifts, skylines, past states and network cores against exhaustive versions."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random

import numpy as np

from contrail.operators.graph import closed_triangles, core_levels
from contrail.operators.skyline import not_outdone
from contrail.operators.typing import typed_flights
from contrail.plans import flights
from contrail.plans.levels import level_starts
from tests.helpers import flights_df


def test_levels_match_an_exhaustive_search():
    rng = np.random.default_rng(3)
    for trial in range(30):
        n = int(rng.integers(5, 16))
        values = np.repeat(rng.normal(0, 3, 4), 4)[:n] + rng.normal(0, [0.1, 1][trial % 2], n)

        def cost(cuts):
            parts = np.split(values, cuts)
            return sum(((p - p.mean())**2).sum() for p in parts) / values.var() + 2 * np.log(n) * len(cuts)

        splits = [list(cuts) for k in range(n // 3) for cuts in itertools.combinations(range(3, n - 2), k)
                  if all(b - a >= 3 for a, b in zip([0, *cuts], [*cuts, n]))]
        assert level_starts(values, shortest=3)[1:] == (min(splits, key=cost) if n >= 6 else [])
    assert level_starts(np.array([5.0] * 100)) == [0]
    assert level_starts(np.array([1.0] * 23 + [9.0] * 30)) == [0, 23]


def test_cores_and_triangles_match_plain_versions(spark):
    rng = random.Random(8)
    edges = [(y, rng.choice("ABCDEFGHIJKLM"), rng.choice("ABCDEFGHIJKLM")) for y in (1, 2) for _ in range(45)]
    edges += [(1, "HUB", f"leaf{i}") for i in range(50)] + [(None, "A", "B"), (1, None, "A"), (3, "A", "A")]
    near = collections.defaultdict(set)
    for y, a, b in edges:
        if y and a and b and a != b:
            near[y, a].add((y, b))
            near[y, b].add((y, a))
    table = spark.createDataFrame(edges, "year int, src string, dst string")
    got = {(r.year, r.node): (r.neighbours, r.triangles) for r in closed_triangles(table, "year").collect()}
    assert got == {n: (len(own), sum(b in near[a] for a, b in itertools.combinations(own, 2))) for n, own in near.items()}
    levels, left = {}, {n: set(own) for n, own in near.items()}
    level = 0
    while left:  # take away the node with the fewest neighbours left
        node = min(left, key=lambda n: len(left[n]))
        level = max(level, len(left[node]))
        levels[node] = level
        for other in left.pop(node):
            left[other].discard(node)
    assert {(r.year, r.node): r.core_level for r in core_levels(table, "year").collect()} == levels


def test_skyline_matches_all_comparisons(spark):
    rng = random.Random(6)
    rows = [(g, i, *(rng.choice([None, *range(12)]) if rng.random() < 0.1 else rng.randrange(12) for _ in range(3)))
            for i, g in enumerate([1] * 150 + [2] * 3)]
    known = [r for r in rows if None not in r]
    expected = {r for r in known if not any(o[0] == r[0] and o[2:] != r[2:] and all(a >= b for a, b in zip(o[2:], r[2:])) for o in known)}
    got = not_outdone(spark.createDataFrame(rows, "g int, id int, x int, y int, z int"), ["g"], ["x", "y", "z"], parts=7)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_past_reports_can_be_rebuilt(spark):
    loads = [dt.datetime(2001, 2, d, h) for d, h in ((1, 5), (1, 9), (3, 0), (9, 23))]
    rows = [(f"2001-01-0{1 + i % 3}", "Ohio", None, None, [None, "0.00", "1.00", "NaN"][i % 4], "f", loads[i % len(loads) - i // 7 % 2])
            for i in range(40)]
    raw = flights_df(spark, rows)
    states = flights.cancellations_as_known_on(typed_flights(raw))
    for day in (dt.date(2001, 1, 31), dt.date(2001, 2, 1), dt.date(2001, 2, 2), dt.date(2001, 2, 8), dt.date(2001, 3, 1)):
        then = flights.cancellations_by_date(typed_flights(raw.where(f"to_date(loaded_at) <= '{day}'"))).collect()
        assert [tuple(r) for r in flights.cancellations_known_on(states, day).collect()] == [tuple(r) for r in then]
