"""What the jobs leave behind beside the table they return."""

from __future__ import annotations

from tests.conftest import assert_same_rows
from wagelens.operators import economics, skills, staging
from wagelens.plans import archetypes, jobs
from wagelens.session import fresh_location


def test_validation_passes_clean_rows_on_to_the_mart(spark, folder, duck):
    output = fresh_location(spark, "validation-check")
    clean, rejected = jobs.run_validation_job(spark, folder, output)
    assert clean.count() + rejected.count() == spark.read.parquet(f"{folder}/postings.parquet").count()
    assert_same_rows(spark.read.parquet(f"{output}/city_mart").toPandas(), duck.execute(economics.CITY_MART_SQL).df())


def test_ingest_stores_its_counts(spark, folder):
    target = fresh_location(spark, "ingest-check")
    table = jobs.ingested_postings(spark, folder, target)
    assert [tuple(row) for row in spark.read.parquet(f"{target}-counts").collect()] == [(table.count(), len(table.columns))]


def test_mart_job_opens_the_staging_views(spark, folder):
    jobs.run_mart_job(spark, folder, fresh_location(spark, "mart-check"))
    assert spark.table("clean_postings").where("salary_lpa is null or city is null").isEmpty()
    assert spark.table("skill_mentions").columns == ["job_id", "skill"]


def test_archetype_job_stores_its_reports(spark, folder, duck):
    output = fresh_location(spark, "archetypes-check")
    archetypes.run_city_archetype_job(spark, folder, output)
    for name, sql in {
        "hidden_gems": economics.HIDDEN_GEMS_SQL,
        "value_traps": economics.VALUE_TRAPS_SQL,
        "top_skills": skills.TOP_SKILLS_SQL,
    }.items():
        assert_same_rows(spark.read.parquet(f"{output}/{name}").toPandas(), duck.execute(sql).df())


def test_dashboard_start_stores_its_working_set(spark, folder, duck):
    working = jobs.load_working_set(spark, folder)
    assert not working.from_stored_clusters
    assert_same_rows(working.clean.toPandas(), duck.execute(staging.CLEAN_POSTINGS_SQL).df())
    assert_same_rows(working.skill_facts.toPandas(), duck.execute(staging.SKILL_FACTS_SQL).df())
    again = jobs.load_working_set(spark, folder)
    assert sorted(again.clean.inputFiles()) == sorted(working.clean.inputFiles())

    clusters = fresh_location(spark, "clusters")
    spark.range(3).write.parquet(clusters)
    assert jobs.load_working_set(spark, folder, clusters).city_table.count() == 3
