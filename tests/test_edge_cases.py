"""Hand-worked results on the nine-row edge fixture."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.fixtures import edge_city_order, edge_company_cities, edge_costs, edge_postings, facet_requests
from wagelens.operators import dashboard, economics, resolve, skills, staging


@pytest.fixture(scope="module")
def edge(spark):
    return {
        "postings": edge_postings(spark),
        "costs": edge_costs(spark),
        "companies": edge_company_cities(spark),
        "order": edge_city_order(spark),
    }


def test_staging_row_counts(edge):
    p = edge["postings"]
    assert staging.clean_postings(p).count() == 7
    assert staging.explode_skills(p).count() == 11
    assert staging.skill_facts(p).count() == 9


def test_explode_keeps_empty_and_repeated_pieces(edge):
    skills_of = {
        r["job_id"]: r["s"]
        for r in staging.explode_skills(edge["postings"]).groupBy("job_id").agg(F.sort_array(F.collect_list("skill")).alias("s")).collect()
    }
    assert skills_of["r3"] == ["", "Go"]
    assert skills_of["r2"] == ["Python", "Python"]
    assert "r4" not in skills_of


def test_city_mart_rounds_half_up_before_deriving(edge):
    mart = {
        (r["city"], r["location_tier"]): r
        for r in economics.city_mart(edge["postings"], edge["costs"]).collect()
    }
    alpha = mart[("Alpha", "Tier 1")]
    assert (alpha.total_jobs, alpha.avg_salary_lpa, alpha.avg_disposable_income_lpa, alpha.purchasing_power_ratio) == (
        2, 15.01, 9.01, 12.01)
    remote = mart[("Remote", "Remote")]
    assert (remote.total_jobs, remote.avg_salary_lpa, remote.avg_disposable_income_lpa,
            remote.purchasing_power_ratio) == (3, 17.0, 15.0, 34.0)
    beta = mart[("Beta", None)]
    assert (beta.total_jobs, beta.avg_salary_lpa, beta.avg_disposable_income_lpa, beta.purchasing_power_ratio) == (
        1, 6.0, 3.0, 7.5)
    gamma = mart[("Gamma", "Tier 2")]
    assert (gamma.total_jobs, gamma.avg_salary_lpa, gamma.avg_disposable_income_lpa,
            gamma.purchasing_power_ratio) == (1, 8.0, None, None)
    assert alpha.avg_company_rating == 4.0


def test_skill_pay(edge):
    got = {r["skill"]: (r["job_count"], r["avg_salary_lpa"]) for r in skills.skill_pay(edge["postings"]).collect()}
    assert got == {"Go": (1, 30.0), "": (1, 30.0), "Python": (3, 16.67), "SQL": (4, 8.25)}


def test_resolve_city(edge):
    got = {
        r["job_id"]: r["resolved_city"]
        for r in resolve.resolve_city(staging.clean_postings(edge["postings"]), edge["companies"], edge["order"]).collect()
    }
    # ' Firm A' is stripped and looked up; 'Acme' has code points summing to 374,
    # 374 mod 3 = 2, the third city; a null employer gets the default city.
    assert (got["r3"], got["r4"], got["r5"]) == ("Beta", "Gamma", "Alpha")
    assert got["r1"] == "Alpha"


def _profile(edge):
    start = economics.median_split(economics.unrounded_city_table(edge["postings"], edge["costs"]))
    return economics.city_profile(start)


def _resolved(edge):
    return resolve.with_resolved_city(staging.clean_postings(edge["postings"]), edge["companies"], edge["order"])


def test_live_city_stats_disposable(spark, edge):
    requests = facet_requests(spark, [(1, [], [], [])])
    got = {
        (r["city"], r["location_tier"]): r["avg_disposable_income_lpa"]
        for r in dashboard.live_city_stats(_resolved(edge), requests, _profile(edge)).collect()
    }
    assert got.keys() == {("Beta", "Remote"), ("Alpha", "Tier 1"), ("Gamma", "Remote"), ("Gamma", "Tier 2"),
                          ("Alpha", "Remote")}
    assert got[("Beta", "Remote")] == pytest.approx(27.0)
    assert got[("Alpha", "Tier 1")] == pytest.approx(9.005)
    assert got[("Gamma", "Remote")] == pytest.approx(8.0)
    assert got[("Gamma", "Tier 2")] == pytest.approx(4.0)
    assert got[("Alpha", "Remote")] == pytest.approx(3.0)


def test_market_kpis_and_empty_request(spark, edge):
    requests = facet_requests(spark, [(1, [], [], []), (2, ["Nobody"], [], [])])
    got = {r["request_id"]: r for r in dashboard.market_kpis(_resolved(edge), requests, _profile(edge)).collect()}
    assert got[1]["job_count"] == 7
    assert got[1]["avg_salary_lpa"] == pytest.approx(95.01 / 7)
    assert (got[1]["top_city"], got[1]["top_disposable_lpa"]) == ("Beta", pytest.approx(27.0))
    assert (got[2]["job_count"], got[2]["avg_salary_lpa"], got[2]["top_city"], got[2]["top_disposable_lpa"]) == (
        0, 0.0, "N/A", 0.0)


def test_facet_filters_null_in_no_list(spark, edge):
    requests = facet_requests(spark, [(1, ["Dev"], [], ["Hybrid", "Hybrid"]), (2, [], ["Mid"], ["Remote"])])
    got = {r["request_id"]: r["matched_postings"] for r in
           dashboard.benchmark_salary(staging.clean_postings(edge["postings"]), requests).collect()}
    # Dev + Hybrid: r1 and r9 (the repeated list entry counts once); Remote: r3, r4, r5.
    assert got == {1: 2, 2: 3}


def test_role_skill_frequency(edge):
    stats = skills.role_skill_stats(edge["postings"]).where(F.col("job_title") == "Dev")
    got = {r["skill"]: r["frequency_pct"] for r in stats.collect()}
    assert got == {"Python": 75.0, "SQL": 50.0, "Go": 25.0, "": 25.0}


def test_median_split_ties_nulls_and_even_counts(spark):
    median_split, COST_TRAP, HIGH_YIELD = economics.median_split, economics.COST_TRAP, economics.HIGH_YIELD
    schema = "city string, avg_disposable_income_lpa double"
    # Even count: the median is the mean of 2.0 and 3.0; a null is never above it.
    rows = [("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", 4.0), ("e", None)]
    got = {r["city"]: (r["cluster_id"], r["archetype"])
           for r in median_split(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"a": (1, COST_TRAP), "b": (1, COST_TRAP), "c": (0, HIGH_YIELD), "d": (0, HIGH_YIELD),
                   "e": (1, COST_TRAP)}
    # Values equal to the median are not strictly above it.
    ties = [("a", 5.0), ("b", 5.0), ("c", 5.0), ("d", 9.0)]
    got = {r["city"]: r["cluster_id"] for r in median_split(spark.createDataFrame(ties, schema)).collect()}
    assert got == {"a": 1, "b": 1, "c": 1, "d": 0}
    # No values at all: every row is a trap.
    empty = [("a", None), ("b", None)]
    got = {r["city"]: r["cluster_id"] for r in median_split(spark.createDataFrame(empty, schema)).collect()}
    assert got == {"a": 1, "b": 1}
