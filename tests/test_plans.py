"""Plan shape: no Python in JVM-only reports, pruned scans, broadcast lookups, stable results."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from wagelens.plans import reports

JVM_ONLY = [
    reports.city_mart,
    reports.live_city_stats,
    reports.market_kpis,
    reports.hiring_trends,
    reports.skill_stats,
    reports.role_skill_frequency,
    reports.duplicate_job_ids,
    reports.current_postings,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", JVM_ONLY, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, folder, report):
    plan = _plan(report(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_mart_scan_is_pruned_and_costs_broadcast(spark, folder):
    df = reports.city_mart(spark, folder)
    text = df._jdf.queryExecution().simpleString()
    assert "BroadcastExchange" in text or "BroadcastHashJoin" in text
    assert "ReadSchema: struct<job_id:string,city:string,location_tier:string,salary_lpa:double," \
           "company_rating:double>" in df._jdf.queryExecution().executedPlan().toString() or \
           "skills_required" not in text.split("ReadSchema")[1].split("\n")[0]


def test_results_do_not_depend_on_partitioning(spark, folder):
    before = reports.live_city_stats(spark, folder).toPandas()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = reports.live_city_stats(spark, folder).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert_same_rows(after, before)
