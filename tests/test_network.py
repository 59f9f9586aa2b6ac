"""Graph jobs against brute-force answers computed in the test itself."""

from __future__ import annotations

import collections
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.jobs import network as jobs
from contrail.operators.graph import checkpoint, connected_components, node_ids, weighted_pagerank


def _union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for node in parent:
        groups[find(node)].append(node)
    return {n: (min(members), len(members)) for members in groups.values() for n in members}


def _dense_pagerank(edges, damping=0.85):
    nodes = sorted({n for a, b, _ in edges for n in (a, b)})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[idx[a], idx[b]] += x
    out = w.sum(axis=1)
    m = np.full((n, n), 1.0 / n)  # row-stochastic transition matrix of the walk
    for i in range(n):
        if out[i] > 0:
            m[i] = damping * w[i] / out[i] + (1 - damping) / n
    a = np.vstack([(m.T - np.eye(n)), np.ones(n)])
    rhs = np.zeros(n + 1)
    rhs[-1] = 1.0
    r = np.linalg.lstsq(a, rhs, rcond=None)[0]
    return dict(zip(nodes, r))


# Small graphs with made-up airport codes.


def test_components_small_graph(spark):
    edges = spark.createDataFrame(
        [(1, "B", "C"), (1, "C", "D"), (1, "Z", "Y"), (1, "E", "E"), (2, "B", "A"), (2, "C", "D"),
         (1, "D", "B")], "g int, src string, dst string")
    got = {(r.g, r.node): (r.component, r.component_size)
           for r in connected_components(edges, "g").collect()}
    assert got == {(1, "B"): ("B", 3), (1, "C"): ("B", 3), (1, "D"): ("B", 3),
                   (1, "Y"): ("Y", 2), (1, "Z"): ("Y", 2), (1, "E"): ("E", 1),
                   (2, "A"): ("A", 2), (2, "B"): ("A", 2), (2, "C"): ("C", 2), (2, "D"): ("C", 2)}


def test_components_random_graph_many_partitions(spark):
    # Made-up node names in mixed case, so code-point order differs from
    # case-insensitive order; a few links have a missing end.
    rng = np.random.default_rng(7)
    names = [f"{c}{i:03d}" for i in range(60) for c in ("a", "Q")]
    rows = []
    for g in (1, 2, 3):
        for _ in range(70):
            a, b = rng.choice(len(names), 2)
            rows.append((g, names[a], names[b]))
    rows += [(1, "zz", None), (2, None, "a001"), (None, "x", "y")]
    edges = spark.createDataFrame(rows, "g int, src string, dst string").repartition(5)
    got = {(r.g, r.node): (r.component, r.component_size)
           for r in connected_components(edges, "g").collect()}
    expected = {}
    for g in (1, 2, 3):
        links = [(a, b) for gg, a, b in rows if gg == g and a is not None and b is not None]
        expected.update({(g, n): v for n, v in _union_find_components(links).items()})
        for gg, a, b in rows:
            for n in (a, b):
                if gg == g and n is not None and (g, n) not in expected:
                    expected[(g, n)] = (n, 1)
    assert got == expected


def test_node_ids_follow_node_order(spark):
    # Made-up names; several range partitions, so ids span partition indexes.
    names = [f"{c}{i:04d}" for i in range(400) for c in ("b", "A", "_")]
    links = (spark.createDataFrame([(i % 3, n, names[(i * 7) % len(names)])
                                    for i, n in enumerate(names)], "g int, a string, b string")
             .repartition(7))
    settings = {"spark.sql.shuffle.partitions": "6",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    saved = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        rows = node_ids(links).collect()
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
    assert len({r.id for r in rows}) == len(rows)
    assert len({r.id >> 33 for r in rows}) > 1  # the upper bits hold the partition index
    assert [(r.g, r.node) for r in sorted(rows, key=lambda r: r.id)] == sorted(
        (r.g, r.node) for r in rows)


def test_pagerank_small_graph_with_dangling_node(spark):
    rows = [(1, "A", "B", 3.0), (1, "A", "C", 1.0), (1, "B", "C", 2.0), (1, "C", "A", 1.0),
            (1, "C", "D", 1.0), (2, "X", "Y", 5.0), (2, "Y", "X", 5.0)]
    got = {(r.g, r.node): r.score for r in
           weighted_pagerank(spark.createDataFrame(rows, "g int, src string, dst string, w double"),
                             "g", weight="w").collect()}
    for g in (1, 2):
        expected = _dense_pagerank([(a, b, w) for gg, a, b, w in rows if gg == g])
        for node, score in expected.items():
            assert got[(g, node)] == pytest.approx(score, abs=1e-9)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def yearly_edges(folder):
    path = os.path.join(folder, "t100_market.parquet")
    rows = duckdb.sql(f"""
        SELECT CAST(year AS INTEGER), origin, dest, SUM(CAST(passengers AS DOUBLE)) FROM '{path}'
        WHERE regexp_full_match(year, '[0-9]+') AND origin IS NOT NULL AND dest IS NOT NULL
          AND regexp_full_match(passengers, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
          AND CAST(passengers AS DOUBLE) > 0
        GROUP BY 1, 2, 3""").fetchall()
    by_year = collections.defaultdict(list)
    for year, a, b, p in rows:
        by_year[year].append((a, b, p))
    return by_year


def test_long_chain_is_one_component_in_few_rounds(spark):
    chain = spark.range(1, 2000).selectExpr("1 AS g", "lpad(id, 5, '0') AS src", "lpad(id - 1, 5, '0') AS dst")
    got = connected_components(chain, "g").groupBy("component", "component_size").count().collect()
    assert [tuple(r) for r in got] == [("00000", 2000, 2000)]


def test_loops_restore_session_settings(spark):
    edges = spark.createDataFrame([(1, "A", "B", 1.0), (1, "B", "A", 2.0)],
                                  "g int, src string, dst string, w double")
    saved = (spark.conf.get("spark.sql.shuffle.partitions"),
             spark.conf.get("spark.sql.adaptive.enabled"))
    connected_components(edges, "g").collect()
    weighted_pagerank(edges, "g", weight="w").collect()
    assert (spark.conf.get("spark.sql.shuffle.partitions"),
            spark.conf.get("spark.sql.adaptive.enabled")) == saved


def test_components_job_matches_union_find(spark, folder, yearly_edges):
    got = jobs.airport_network_components(spark, folder).collect()
    expected = {}
    for year, edges in yearly_edges.items():
        for node, comp in _union_find_components([(a, b) for a, b, _ in edges]).items():
            expected[(year, node)] = comp
    assert {(r.year, r.airport): (r.component, r.component_size) for r in got} == expected


def test_rank_job_matches_dense_solve(spark, folder, yearly_edges):
    got = jobs.airport_passenger_rank(spark, folder).collect()
    assert len(got) == sum(len({n for a, b, _ in e for n in (a, b)}) for e in yearly_edges.values())
    scores = {(r.year, r.airport): r.score for r in got}
    for year, edges in yearly_edges.items():
        for node, score in _dense_pagerank(edges).items():
            assert scores[(year, node)] == pytest.approx(score, rel=1e-7, abs=1e-10)


def test_steps_leave_no_shuffle_files(spark):
    """A job of many steps must not fill the disks with what earlier steps shuffled."""
    def blocks():
        return spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()

    frame = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    before = blocks()
    saved = checkpoint(frame)
    assert blocks() <= before
    assert saved.count() == 10
