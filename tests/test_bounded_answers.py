"""Jobs without one exact answer, checked against brute force, error bounds,
reproducibility or held-out accuracy."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicsift import jobs
from civicsift.functions.text import normalised_name, region_rule
from civicsift.plans import clean, entities
from civicsift.sources.tables import read_raw_table


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_near_duplicates_equal_brute_force(spark, sf001):
    councils = clean.clean_local_authorities(read_raw_table(spark, sf001, "local_authorities"))
    got = {tuple(r) for r in entities.council_name_near_duplicates(councils).collect()}
    names = councils.select("region_name", normalised_name("council_name").alias("n")) \
        .filter(F.col("region_name").isNotNull() & F.col("n").isNotNull()).distinct().collect()
    by_region = defaultdict(list)
    for r in names:
        by_region[r.region_name].append(r.n)
    want = set()
    for region, ns in by_region.items():
        for a in ns:
            for b in ns:
                if a < b:
                    d = _levenshtein(a, b)
                    if 1 <= d <= 2:
                        want.add((region, a, b, d))
    assert got == want


def test_near_duplicates_odd_names(spark):
    # Made-up council names for the test, with padding, case and non-ASCII letters.
    rows = [("London", "Glenŵy Council"), ("London", "glenwy council"), ("London", "  GLENŴY   COUNCIL "),
            ("London", "Glenwyy Council"), ("North East", "Glenwy Council"), (None, "Glenwy Council"),
            ("London", None), ("London", "Ab"), ("London", "Abc")]
    df = spark.createDataFrame(rows, "region_name string, council_name string")
    got = sorted(tuple(r) for r in entities.council_name_near_duplicates(df).collect())
    assert got == [
        ("London", "ab", "abc", 1),
        ("London", "glenwy council", "glenwyy council", 1),
        ("London", "glenwy council", "glenŵy council", 1),
        ("London", "glenwyy council", "glenŵy council", 2),
    ]


def _components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_entity_clusters_equal_union_find(spark, sf001):
    raw = read_raw_table(spark, sf001, "local_authorities")
    got = {r.council_id: (r.cluster_id, r.cluster_size) for r in entities.council_entity_clusters(raw).collect()}
    rows = raw.select(F.trim("council_id").alias("id"), normalised_name("council_name").alias("n"),
                      region_rule("region_name").alias("r")).collect()
    nodes = {r.id for r in rows if r.id is not None}
    blocks = defaultdict(set)
    for r in rows:
        if r.id is not None and r.n is not None and r.r is not None:
            blocks[(r.r, r.n)].add(r.id)
    edges = [(min(ids), i) for ids in blocks.values() for i in ids]
    assert got == _components(edges, nodes)


def test_entity_clusters_chain(spark):
    # Made-up records: A-B share a name, B-C share another name, D is alone.
    rows = [("A", "x council", "London"), ("B", "X Council ", "London"), ("B", "y council", "London"),
            ("C", "Y COUNCIL", "Greater London"), ("D", "x council", "North East"), (None, "x council", "London"),
            ("E", None, "London")]
    df = spark.createDataFrame(rows, "council_id string, council_name string, region_name string")
    got = {r.council_id: (r.cluster_id, r.cluster_size) for r in entities.council_entity_clusters(df).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1), "E": ("E", 1)}


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r.source_table: r.distinct_ids_estimate for r in jobs.approx_distinct_councils(spark, sf001).collect()}
    for t, est in got.items():
        exact = read_raw_table(spark, sf001, t).select(F.trim("council_id")).filter(
            F.trim("council_id").isNotNull()).distinct().count()
        assert abs(est - exact) <= 0.05 * exact


def test_backlog_quantiles_rank_bound(spark, sf001):
    roads = jobs._roads(spark, sf001).filter(
        F.col("region_name").isNotNull() & F.col("maintenance_backlog_GBP").isNotNull())
    values = defaultdict(list)
    for r in roads.select("region_name", F.col("maintenance_backlog_GBP").cast("double").alias("v")).collect():
        values[r.region_name].append(r.v)
    for r in jobs.approx_backlog_quantiles(spark, sf001).collect():
        vs = values[r.region_name]
        n = len(vs)
        assert r.surveys == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert est in vs
            rank = sum(1 for v in vs if v <= est)
            assert (q - 0.01) * n <= rank <= (q + 0.01) * n + 1


def test_top_contractors_bounds(spark, sf001):
    raw = read_raw_table(spark, sf001, "projects_register")
    exact = Counter(r.c for r in raw.select(F.trim("contractor").alias("c")).collect() if r.c is not None)
    n = sum(exact.values())
    got = {r.contractor: r.projects_estimate for r in jobs.approx_top_contractors(spark, sf001).collect()}
    for c, k in exact.items():
        if k >= 0.01 * n:
            assert c in got
        if k < 0.005 * n:
            assert c not in got
    for c, est in got.items():
        assert abs(est - exact[c]) <= 0.001 * n
