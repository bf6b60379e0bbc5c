"""Sketches, graph analytics and models checked against brute force or their quality laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripyard.operators import graph, sketches
from tripyard.plans.model import TripModel


@pytest.fixture(scope="module")
def fact(spark, data_root):
    return TripModel(spark, f"{data_root}/sf0.01").persist_fact()


def test_distinct_routes_within_five_percent(fact):
    est = {r["pickup_month"]: (r["est_distinct_routes"], r["trip_count"])
           for r in sketches.approx_distinct_routes(fact).collect()}
    exact = {r["m"]: (r["n"], r["t"]) for r in fact.groupBy(
        F.date_format("pickup_date", "yyyy-MM").alias("m")).agg(
        F.countDistinct("pu_zone_id", "do_zone_id").alias("n"), F.count("*").alias("t")).collect()}
    assert est.keys() == exact.keys()
    for m, (n, t) in exact.items():
        assert abs(est[m][0] - n) <= 0.05 * n and est[m][1] == t


def test_fare_quantiles_within_rank_bounds(fact):
    fares = {}
    for r in fact.select("pickup_date", "fare_amount").collect():
        fares.setdefault(r[0], []).append(r[1])
    for r in sketches.fare_quantiles_daily(fact).collect():
        xs = sorted(fares[r["pickup_date"]])
        n = len(xs)
        assert r["trip_count"] == n
        for q, v in ((0.5, r["fare_p50"]), (0.9, r["fare_p90"]), (0.99, r["fare_p99"])):
            target = math.ceil(q * n)
            lo = xs.index(v) + 1
            hi = n - xs[::-1].index(v)
            slack = max(1, 0.01 * n)
            assert lo - slack <= target <= hi + slack


def test_heavy_hitters_exact_bounds(fact):
    out = {(r["pickup_month"], r["pu_zone_id"], r["do_zone_id"]): r["est_trip_count"]
           for r in sketches.heavy_hitter_routes(fact).collect()}
    counts = fact.groupBy(F.date_format("pickup_date", "yyyy-MM").alias("m"),
                          "pu_zone_id", "do_zone_id").count().collect()
    month_n = {}
    for r in counts:
        month_n[r["m"]] = month_n.get(r["m"], 0) + r["count"]
    for r in counts:
        share = r["count"] / month_n[r["m"]]
        key = (r["m"], r["pu_zone_id"], r["do_zone_id"])
        if share >= 0.01:
            assert key in out and abs(out[key] - r["count"]) <= 0.002 * month_n[r["m"]]
        if share < 0.008:
            assert key not in out


def test_hash_sample_is_reproducible_and_unbiased(spark, fact):
    a = sketches.hash_sample(fact, "trip_sk", 0.1, 3)
    b = sketches.hash_sample(fact.repartition(7), "trip_sk", 0.1, 3)
    assert sorted(r[0] for r in a.select("trip_sk").collect()) == \
        sorted(r[0] for r in b.select("trip_sk").collect())
    n, k = fact.count(), a.count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)


def _numpy_pagerank(edges, d=0.85, tol=1e-12):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for u, v, w in edges:
        m[idx[u], idx[v]] += w
    out = m.sum(axis=1)
    r = np.full(len(nodes), 1 / len(nodes))
    while True:
        spread = np.array([r[i] / out[i] if out[i] else 0 for i in range(len(nodes))])
        dangling = sum(r[i] for i in range(len(nodes)) if not out[i])
        nxt = d * (spread @ m) + (1 - d + d * dangling) / len(nodes)
        if np.abs(nxt - r).sum() < tol:
            return dict(zip(nodes, nxt))
        r = nxt


def test_pagerank_matches_power_iteration(spark):
    # A small made-up graph with a self-loop, a dangling node (4) and unequal weights.
    edges = [(1, 2, 3), (2, 1, 1), (2, 3, 2), (3, 3, 1), (3, 4, 5), (1, 3, 1)]
    df = spark.createDataFrame(edges, "src int, dst int, weight long")
    got = {r["node"]: r["score"] for r in graph.pagerank(df).collect()}
    want = _numpy_pagerank(edges)
    assert got.keys() == want.keys()
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-8)


def test_zone_flow_rank_on_trips(fact):
    edges = [(r[0], r[1], r[2]) for r in fact.groupBy("pu_zone_id", "do_zone_id").count().collect()]
    want = _numpy_pagerank(edges)
    rows = graph.zone_flow_rank(fact).collect()
    assert len(rows) == len(want)
    for r in rows:
        assert r["score"] == pytest.approx(want[r["zone_id"]], abs=1e-8)
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))


def test_connected_components_match_union_find(spark):
    # Made-up graph: two chains, one isolated node.
    links = [(1, 2), (2, 3), (5, 4), (7, 7)]
    nodes = spark.createDataFrame([(i,) for i in range(1, 9)], "node int")
    edges = spark.createDataFrame(links, "src int, dst int")
    got = {r["node"]: r["label"] for r in graph.connected_components(nodes, edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8}
