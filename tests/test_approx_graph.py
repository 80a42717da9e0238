"""Approximate summaries within their stated bounds; network jobs against
brute-force versions on the same trips."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from conftest import scale_dir
from spokes.functions import rider_class
from spokes.plans import approx, core, network
from spokes.plans.common import enriched_from_tables


def rank_ok(values, v, q):
    """Some 1-based rank r of v in sorted values has |r - q n| <= 0.01 n + 1."""
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    target, slack = q * n, 0.01 * n + 1
    return lo <= hi and (lo - slack <= target <= hi + slack)


def test_median_rank_bound(spark):
    data_dir = scale_dir("odd")
    groups = defaultdict(list)
    for r in enriched_from_tables(spark, data_dir).select("start_date", "tripduration").collect():
        if r.start_date is not None and r.tripduration is not None:
            groups[r.start_date].append(r.tripduration)
    for r in approx.approx_median_duration_per_day(spark, data_dir).collect():
        vals = sorted(groups.get(r.start_date, []))
        if not vals:
            assert r.median_duration is None
        else:
            assert rank_ok(vals, r.median_duration, 0.5)


def test_quantiles_rank_bound(spark):
    data_dir = scale_dir("sf0.001")
    t = enriched_from_tables(spark, data_dir).where(F.col("year").isNotNull())
    groups = defaultdict(list)
    for r in t.select("year", "month", rider_class("member_casual").alias("c"), "tripduration").collect():
        if r.tripduration is not None:
            groups[(r.year, r.month, r.c)].append(r.tripduration)
    for r in approx.approx_duration_quantiles_by_class(spark, data_dir).collect():
        vals = sorted(groups.get((r.year, r.month, r.rider_class), []))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (v is None) if not vals else rank_ok(vals, v, q)


def test_distinct_bikes_within_five_percent(spark):
    from spokes.operators.bikes import legacy_bike_trips
    from spokes.sources.tables import read_legacy

    data_dir = scale_dir("sf0.01")
    exact = (legacy_bike_trips(read_legacy(spark, data_dir))
             .where(F.col("bikeid").isNotNull() & F.col("started_at").isNotNull())
             .groupBy(F.year("started_at").alias("y"), F.month("started_at").alias("m"))
             .agg(F.count_distinct("bikeid").alias("b"), F.count(F.lit(1)).alias("t")))
    want = {(r.y, r.m): (r.t, r.b) for r in exact.collect()}
    got = {(r.year, r.month): (r.trips, r.bikes) for r in approx.approx_distinct_bikes_per_month(spark, data_dir).collect()}
    assert set(got) == set(want)
    for k, (t, b) in want.items():
        assert got[k][0] == t and abs(got[k][1] - b) <= 0.05 * b


def test_heavy_hitters_bounds(spark):
    data_dir = scale_dir("sf0.001")
    t = enriched_from_tables(spark, data_dir).where(F.col("year").isNotNull() & F.col("start_station_id").isNotNull())
    counts = {(r.year, r.month, r.start_station_id): r["count"]
              for r in t.groupBy("year", "month", "start_station_id").count().collect()}
    totals = defaultdict(int)
    for (y, m, _), c in counts.items():
        totals[(y, m)] += c
    got = {(r.year, r.month, r.start_station_id): r.est_trips
           for r in approx.approx_station_heavy_hitters(spark, data_dir).collect()}
    for k, c in counts.items():
        n = totals[k[:2]]
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.005 * totals[k[:2]]


def test_stratified_sample_size_and_repeatability(spark):
    data_dir = scale_dir("sf0.01")
    s1 = approx.stratified_trip_sample(spark, data_dir)
    s2 = approx.stratified_trip_sample(spark, data_dir)
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, s2.collect()))
    sizes = {(r.year, r.month): r["count"] for r in s1.groupBy("year", "month").count().collect()}
    pop = {(r.year, r.month): r["count"]
           for r in enriched_from_tables(spark, data_dir).where(F.col("year").isNotNull())
           .groupBy("year", "month").count().collect()}
    for k, n in pop.items():
        assert abs(sizes.get(k, 0) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


def pagerank_numpy(edges, d=0.85, rounds=2000):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    ix = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v, c in edges:
        w[ix[u], ix[v]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        dangling = r[out == 0].sum()
        flow = np.divide(r, out, out=np.zeros(n), where=out > 0) @ w
        r = (1 - d) / n + d * (flow + dangling / n)
    return dict(zip(nodes, r))


def test_pagerank_matches_dense_power_iteration(spark):
    data_dir = scale_dir("sf0.001")
    trips = core.enrich_trips(spark, data_dir).where(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
        & (F.col("start_station_id") != F.col("end_station_id")))
    edges = [(r.start_station_id, r.end_station_id, r["count"])
             for r in trips.groupBy("start_station_id", "end_station_id").count().collect()]
    want = pagerank_numpy(edges)
    got = {r.station_id: r for r in network.station_flow_rank(spark, data_dir).collect()}
    assert set(got) == set(want)
    assert abs(sum(r.rank for r in got.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert abs(got[k].rank - v) < 1e-9
    outs = defaultdict(int)
    for u, _, c in edges:
        outs[u] += c
    assert all(got[k].out_trips == outs.get(k, 0) for k in got)


def test_components_match_union_find(spark):
    data_dir = scale_dir("odd")
    t = core.canonical_trips(spark, data_dir).select("start_station_id", "end_station_id").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in t:
        for x in (a, b):
            if x is not None:
                parent.setdefault(x, x)
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(list)
    for x in parent:
        comps[find(x)].append(x)
    want = {x: (min(m), len(m)) for m in comps.values() for x in m}
    got = {r.station_id: (r.component, r.component_size) for r in network.station_components(spark, data_dir).collect()}
    assert got == want


def test_components_on_a_long_path_need_many_rounds(spark):
    from spokes.operators.graph import connected_components

    # Made-up graph: two paths of 15 stations, numbered so that the smallest
    # id sits at the far end and labels must travel the whole path, plus an
    # isolated station.
    first = [f"s{i:02d}" for i in range(30, 15, -1)]
    second = [f"t{i:02d}" for i in range(15)]
    links = [(a, b) for path in (first, second) for a, b in zip(path, path[1:])]
    nodes = spark.createDataFrame([(n,) for n in first + second + ["lonely"]], "node string")
    got = {r.node: r.component for r in connected_components(
        nodes, spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {**{n: "s16" for n in first}, **{n: "t00" for n in second}, "lonely": "lonely"}


def test_pagerank_with_dangling_and_source_only_nodes(spark):
    from spokes.operators.graph import pagerank

    # Made-up graph: 'd' has no out-edges (its rank is spread evenly) and
    # 'e' has no in-edges (it holds only the teleport share).
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "d", 1), ("e", "a", 5), ("b", "d", 2)]
    got = {r.node: r.rank for r in pagerank(spark.createDataFrame(edges, "src string, dst string, w long")).collect()}
    nodes = sorted(got)
    n, d = len(nodes), 0.85
    ix = {v: i for i, v in enumerate(nodes)}
    w = np.zeros((n, n))
    for u, v, c in edges:
        w[ix[u], ix[v]] += c
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    m = np.eye(n) - d * p.T - d * np.outer(np.full(n, 1.0 / n), (out == 0).astype(float))
    exact = np.linalg.solve(m, np.full(n, (1 - d) / n))
    for v in nodes:
        assert abs(got[v] - exact[ix[v]]) < 1e-10
