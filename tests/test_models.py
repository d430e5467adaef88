"""Laws of the fitted models: k-means, the salary forest, Shapley values, recommendations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wagelens.operators import clustering
from wagelens.plans import archetypes


def _planted_mart(spark):
    # Four tight, well separated groups of invented cities.
    centres = [(30.0, 8.0, 500, 4.5), (20.0, 4.0, 100, 3.0), (10.0, 7.0, 900, 4.0), (5.0, 2.0, 50, 2.0)]
    rows = []
    for g, (s, e, j, r) in enumerate(centres):
        for k in range(5):
            rows.append((f"g{g}c{k}", "Tier 1", j + k, s + 0.1 * k, e + 0.01 * k, r + 0.01 * k))
    return spark.createDataFrame(
        rows, "city string, location_tier string, total_jobs long, avg_salary_lpa double, "
              "estimated_expenses_lpa double, avg_company_rating double")


def test_standardized_features_have_zero_mean_unit_deviation(spark):
    z = clustering.standardize_features(_planted_mart(spark)).toPandas()
    for c in clustering.Z_NAMES:
        assert z[c].mean() == pytest.approx(0.0, abs=1e-9)
        assert z[c].std(ddof=0) == pytest.approx(1.0)


def test_kmeans_recovers_planted_groups_numbered_by_salary(spark):
    mart = _planted_mart(spark)
    ids = clustering.kmeans_clusters(clustering.standardize_features(mart), mart).toPandas()
    ids["group"] = ids["city"].str[1].astype(int)
    assert ids.groupby("group")["cluster_id"].nunique().max() == 1
    # Group 0 has the highest salary, so it is cluster 0, and so on.
    assert dict(zip(ids["group"], ids["cluster_id"])) == {0: 0, 1: 1, 2: 2, 3: 3}


def test_kmeans_needs_four_distinct_points(spark):
    mart = _planted_mart(spark).where(F.col("city").isin("g0c0", "g1c0", "g2c0"))
    with pytest.raises(ValueError):
        clustering.kmeans_clusters(clustering.standardize_features(mart), mart)


def test_kmeans_is_a_fixed_point_on_real_cities(spark, folder):
    z = archetypes.standardized_features(spark, folder).toPandas()
    ids = archetypes.kmeans_assignments(spark, folder).toPandas()
    df = z.merge(ids, on=["city", "location_tier"], how="inner")
    assert sorted(df["cluster_id"].unique()) == [0, 1, 2, 3]
    x = df[clustering.Z_NAMES].to_numpy()
    centres = np.stack([x[df["cluster_id"] == c].mean(axis=0) for c in range(4)])
    d = ((x[:, None, :] - centres[None]) ** 2).sum(axis=2)
    own = d[np.arange(len(df)), df["cluster_id"].to_numpy()]
    assert np.all(own <= d.min(axis=1) + 1e-9)


def test_cluster_profile_reproduces_archetypes(spark, folder):
    prof = archetypes.cluster_profiles(spark, folder)
    renamed = {r["cluster_id"]: r["archetype"] for r in clustering.name_archetypes(prof).collect()}
    stored = {r["cluster_id"]: r["archetype"] for r in archetypes.city_clusters(spark, folder)
              .where(F.col("cluster_id").isNotNull()).select("cluster_id", "archetype").distinct().collect()}
    assert renamed == stored


def test_shapley_values_add_up(spark, folder):
    sv = archetypes.shapley_values(spark, folder).toPandas()
    per = sv.groupby(["city", "location_tier", "archetype"], dropna=False).agg(
        phi=("phi", "sum"), base=("base_value", "first"), p=("probability", "first"))
    assert np.allclose(per["base"] + per["phi"], per["p"], atol=1e-9)
    rows = per.groupby(["city", "location_tier"], dropna=False)["p"].sum()
    assert np.allclose(rows, 1.0)
    assert sv.groupby("archetype")["base_value"].nunique().max() == 1
    assert set(sv["feature"]) == set(clustering.FEATURES)
