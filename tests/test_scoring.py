"""Match scoring and archetype naming on hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from wagelens.operators import clustering


def _means(spark, rows):
    return spark.createDataFrame(
        [(i, 1, float(s), float(e)) for i, (s, e) in enumerate(rows)],
        "cluster_id int, cities long, mean_salary double, mean_expenses double",
    )


def test_archetypes_by_quadrant(spark):
    named = clustering.name_archetypes(_means(spark, [(24, 3), (22, 6), (16, 2), (14, 5)]))
    got = [r["archetype"] for r in named.orderBy("cluster_id").collect()]
    assert got == ["High-Yield Hidden Gems", "Metro Wealth Hubs", "Budget Growth Zones", "Cost-of-Living Traps"]


def test_archetypes_by_salary_rank_when_names_repeat(spark):
    named = clustering.name_archetypes(_means(spark, [(24, 6), (22, 5), (16, 3), (14, 2)]))
    got = [r["archetype"] for r in named.orderBy("cluster_id").collect()]
    assert got == ["Metro Wealth Hubs", "High-Yield Hidden Gems", "Cost-of-Living Traps", "Budget Growth Zones"]


def test_quartile_groups_are_near_equal_and_larger_first(spark):
    mart = spark.createDataFrame(
        [(f"c{i}", "Tier 1", float(i), 5.0) for i in range(10)],
        "city string, location_tier string, avg_salary_lpa double, estimated_expenses_lpa double",
    )
    sizes = [r["n"] for r in clustering.quartile_clusters(mart).groupBy("cluster_id").agg(F.count("*").alias("n"))
             .orderBy("cluster_id").collect()]
    assert sizes == [3, 3, 2, 2]
    assert clustering.name_archetypes_stand_in(mart.limit(3)).count() == 0
