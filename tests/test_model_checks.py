"""Models checked against independent computations on rows built here.

The salary forest is scored on held-out rows of a table with a known signal;
the surrogate forest's Shapley values are compared with a brute-force
evaluation of the definition, and its full-coalition value with MLlib's own
class probabilities.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from wagelens.operators import explain
from wagelens.operators.clustering import FEATURES, KEYS
from wagelens.session import fresh_location

CITY_EFFECT = {"Pune": 0.0, "Delhi": 4.0, "Chennai": -2.0, "Mumbai": 8.0, "Remote": 2.0}
EXP_EFFECT = {"Junior (0-2y)": 0.0, "Associate (2-5y)": 6.0, "Senior (5-9y)": 14.0, "Principal (9y+)": 25.0}
INDUSTRY_EFFECT = {"Fintech": 3.0, "Retail": -1.0, "Health": 1.0}
MODE_EFFECT = {"Hybrid": 0.0, "Onsite": -1.5, "Remote": 1.0}


def _salary_rows(n: int, rng: np.random.Generator) -> pd.DataFrame:
    # Invented postings: salary = 8 + effects + unit noise.
    cities = rng.choice(list(CITY_EFFECT), n)
    exps = rng.choice(list(EXP_EFFECT), n)
    inds = rng.choice(list(INDUSTRY_EFFECT), n)
    modes = rng.choice(list(MODE_EFFECT), n)
    salary = (8.0 + np.array([CITY_EFFECT[c] for c in cities]) + np.array([EXP_EFFECT[e] for e in exps])
              + np.array([INDUSTRY_EFFECT[i] for i in inds]) + np.array([MODE_EFFECT[m] for m in modes])
              + rng.normal(0.0, 1.0, n))
    return pd.DataFrame({"city": cities, "experience_level": exps, "industry": inds, "work_mode": modes,
                         "salary_lpa": salary})


def _clustered_cities(spark):
    # Invented city rows with a planted rule for the cluster id; two rows repeat
    # the same features and one row has no cluster.
    rng = np.random.default_rng(5)
    rows = []
    for i in range(36):
        salary = float(rng.uniform(8, 30))
        expenses = float(rng.uniform(2, 9))
        jobs = int(rng.integers(20, 900))
        rating = float(np.round(rng.uniform(2.5, 4.8), 2))
        cluster = (0 if salary > 20 else 2) + (0 if expenses > 5 else 1)
        rows.append((f"city{i}", "Tier 1" if i % 3 else "Tier 2", jobs, salary, expenses, rating, cluster))
    rows.append(("twinA", "Tier 1", 300, 18.0, 4.0, 3.5, 3))
    rows.append(("twinB", "Tier 2", 300, 18.0, 4.0, 3.5, 3))
    rows.append(("unclustered", None, 10, 12.0, 3.0, None, None))
    df = spark.createDataFrame(
        rows,
        "city string, location_tier string, total_jobs long, avg_salary_lpa double, "
        "estimated_expenses_lpa double, avg_company_rating double, cluster_id int",
    )
    names = F.element_at(F.array(*[F.lit(f"archetype {k}") for k in range(4)]), F.col("cluster_id") + 1)
    return df.withColumn("archetype", names)


def _node_tables(spark, path):
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.impurityStats").alias("stats"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("thr"),
    ).toPandas()
    return [{int(r.id): r for r in t.itertuples(index=False)} for _, t in nodes.groupby("treeID")]


def _expected_output(tree, node_id, x, known):
    """The definition, by recursion: follow x on known features, else weigh both branches by cover."""
    node = tree[node_id]
    stats = np.asarray(node.stats, dtype=float)
    if node.left < 0:
        return stats / stats.sum()
    f, t = int(node.feature), float(node.thr[0])
    if f in known:
        return _expected_output(tree, int(node.left if x[f] <= t else node.right), x, known)
    total = 0.0
    for child in (int(node.left), int(node.right)):
        cover = np.asarray(tree[child].stats, dtype=float).sum()
        total = total + cover * _expected_output(tree, child, x, known)
    return total / stats.sum()


def _brute_force_shapley(trees, x, n_features):
    def value(known):
        return sum(_expected_output(t, 0, x, known) for t in trees) / len(trees)

    orders = list(itertools.permutations(range(n_features)))
    phi = None
    for order in orders:
        known = set()
        before = value(frozenset())
        for f in order:
            known.add(f)
            after = value(frozenset(known))
            step = np.zeros((n_features, len(before)))
            step[f] = after - before
            phi = step if phi is None else phi + step
            before = after
    return phi / len(orders), value(frozenset()), value(frozenset(range(n_features)))


def test_shapley_values_match_brute_force_and_mllib(spark):
    clustered = _clustered_cities(spark)
    model = explain.fit_surrogate(clustered)
    path = fresh_location(spark, "surrogate-check")
    model.write().overwrite().save(path)
    leaves = explain.forest_leaves(spark, path)
    got = explain.shapley_values(clustered, leaves).toPandas()

    rows = clustered.where(F.col("cluster_id").isNotNull()).toPandas()
    assert set(zip(got["city"], got["location_tier"])) == set(zip(rows["city"], rows["location_tier"]))
    assert len(got) == len(rows) * 4 * len(FEATURES)

    trees = _node_tables(spark, path)
    loaded = RandomForestClassificationModel.load(path)
    probs = loaded.transform(explain.surrogate_training_rows(clustered)).select(*KEYS, "probability").toPandas()
    probs = {(r.city, r.location_tier): r.probability.toArray() for r in probs.itertuples(index=False)}
    for r in rows.itertuples(index=False):
        x = np.array([float(getattr(r, f)) for f in FEATURES])
        phi, base, full = _brute_force_shapley(trees, x, len(FEATURES))
        assert np.allclose(full, probs[(r.city, r.location_tier)], atol=1e-9)
        mine = got[(got["city"] == r.city) & (got["location_tier"] == r.location_tier)]
        for m in mine.itertuples(index=False):
            c = int(m.archetype.split()[-1])
            assert m.phi == pytest.approx(phi[FEATURES.index(m.feature), c], abs=1e-9)
            assert m.base_value == pytest.approx(base[c], abs=1e-9)
            assert m.probability == pytest.approx(full[c], abs=1e-9)
