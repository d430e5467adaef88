"""Approximate heavy hitters against exact counts."""

from __future__ import annotations

import pandas as pd

from wagelens.operators import heavy_hitters, staging
from wagelens.plans.inputs import Inputs


def _check(values, col, top=15):
    exact = values.groupBy(col).count().toPandas().set_index(col)["count"]
    n = int(exact.sum())
    c15 = exact.sort_values(ascending=False).iloc[min(top, len(exact)) - 1]
    got = heavy_hitters.heavy_hitters(values, col, top=top).toPandas().set_index(col)["approx_mentions"]
    assert len(got) <= top
    for value, approx in got.items():
        assert abs(approx - exact[value]) <= 0.001 * n
        assert exact[value] >= c15 - 0.002 * n
    must = exact[exact > c15 + 0.002 * n]
    assert set(must.index) <= set(got.index)


def test_skill_mentions(spark, folder):
    _check(staging.explode_skills(Inputs(spark, folder).postings), "skill")


def test_small_summaries_on_a_long_tail(spark):
    # One value holds a third of all rows, then a long tail of distinct values.
    rows = [("hot",)] * 3000 + [(f"v{i % 4000}",) for i in range(6000)]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["v"])).repartition(7)
    exact = df.groupBy("v").count().toPandas().set_index("v")["count"]
    got = heavy_hitters.heavy_hitters(df, "v", top=3, tracked=64).toPandas().set_index("v")["approx_mentions"]
    assert "hot" in got.index
    n = len(rows)
    for value, approx in got.items():
        assert abs(exact[value] - approx) <= 4 * n / 64
