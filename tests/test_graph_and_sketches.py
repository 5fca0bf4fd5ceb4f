import random

import numpy as np
from pyspark.sql import functions as F

from lodestar.operators.graph import connected_components, pagerank
from lodestar.operators.sketches import heavy_hitter_candidates
from lodestar.plans.sampling import bernoulli_sample


def _components(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in range(n):
        groups.setdefault(find(i), []).append(i)
    return {i: min(g) for g in groups.values() for i in g}


def test_components_match_union_find(spark):
    rnd = random.Random(1)
    n = 300
    edges = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(220)]
    edges += [(i, i + 1) for i in range(100, 160)]  # a long chain
    got = connected_components(
        spark.createDataFrame([(i,) for i in range(n)], "id long"),
        spark.createDataFrame(edges, "src long, dst long"),
    )
    want = _components(n, edges)
    assert {r.id: r.component for r in got.collect()} == want


def test_pagerank_matches_dense_power_iteration(spark):
    rnd = random.Random(2)
    n = 40
    pairs = {}
    for _ in range(90):
        a, b = rnd.randrange(30), rnd.randrange(30)
        if a != b:
            pairs[(min(a, b), max(a, b))] = rnd.randint(1, 5)
    w = np.zeros((n, n))
    for (a, b), x in pairs.items():
        w[a, b] = w[b, a] = x
    strength = w.sum(axis=1)
    d = 0.85
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[strength == 0].sum()
        flow = np.where(strength > 0, r / np.where(strength > 0, strength, 1), 0.0)
        r = (1 - d) / n + d * (w @ flow + dangling / n)
    got = pagerank(
        spark.createDataFrame([(i,) for i in range(n)], "id long"),
        spark.createDataFrame([(a, b, float(x)) for (a, b), x in pairs.items()], "src long, dst long, weight double"),
    )
    ranks = {row.id: row.rank for row in got.collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-9
    for i in range(n):
        assert abs(ranks[i] - r[i]) / r[i] < 1e-6


def test_heavy_hitter_estimates_bound_the_truth(spark):
    rnd = random.Random(4)
    rows = [(7, 50.0)] * 40 + [(rnd.randrange(1000), float(rnd.randint(1, 3))) for _ in range(3000)]
    df = spark.createDataFrame(rows, "item long, weight double").repartition(4)
    k = 50
    est = {r.item: r.estimate for r in heavy_hitter_candidates(df, "item", "weight", k).collect()}
    total = sum(w for _, w in rows)
    truth = {}
    for i, w in rows:
        truth[i] = truth.get(i, 0) + w
    for i, t in truth.items():
        assert est.get(i, 0) <= t + 1e-9
        assert est.get(i, 0) >= t - total / (k + 1) - 1e-9


def test_bernoulli_sample_is_repeatable_and_near_rate(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    a = bernoulli_sample(df, "k", 0.05, 9)
    b = bernoulli_sample(df.repartition(3), "k", 0.05, 9)
    assert a.exceptAll(b).count() == 0
    n = a.count()
    assert abs(n - 1000) <= 4 * (20000 * 0.05 * 0.95) ** 0.5 + 1
    assert a.select(F.countDistinct("k")).first()[0] == n
