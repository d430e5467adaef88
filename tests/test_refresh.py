"""Stored tables and views: what a refresh stores, and what readers see of unfinished saves."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from wagelens.operators import economics, staging
from wagelens.plans import refresh
from wagelens.sources import ingest
from wagelens.sources.warehouse import save_table


def _report(spark):
    return {row.object_name: (row.row_count, row.salary_total) for row in refresh.stored_objects(spark, "labour").collect()}


def test_a_refresh_stores_what_is_there_now(spark, folder, duck, tmp_path):
    for name in ("postings", "city_costs"):
        shutil.copyfile(f"{folder}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    spark.sql("CREATE DATABASE IF NOT EXISTS labour")
    refresh.refresh(spark, str(tmp_path), "labour")
    first = _report(spark)
    assert list(first) == list(refresh.OBJECTS) and first["mart_city_economics"] == first["mart_city_clusters"]
    assert_same_rows(spark.table("labour.mart_city_economics").toPandas(), duck.execute(economics.CITY_MART_SQL).df())
    clean = f"WITH raw AS ({ingest.INGEST_POSTINGS_SQL}) {staging.CLEAN_POSTINGS_SQL.replace('FROM postings', 'FROM raw')}"
    assert_same_rows(spark.table("labour.stg_salaries").toPandas(), duck.execute(clean).df())
    archetypes = [row.archetype or "~" for row in spark.table("labour.mart_city_clusters").collect()]
    assert archetypes == sorted(archetypes)
    assert refresh.stored_salary_forest(spark, "labour").stages

    # The same file with half of its rows: the next refresh follows it.
    half = spark.read.parquet(f"{folder}/postings.parquet").where(F.xxhash64("job_id") % 2 == 0).toPandas()
    half.to_parquet(f"{tmp_path}/postings.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
    refresh.refresh(spark, str(tmp_path), "labour")
    assert _report(spark)["raw_salaries"][0] == len(half) < first["raw_salaries"][0]
    refresh.refresh(spark, str(tmp_path), "labour")
    assert _report(spark)["stg_skills"][0] < first["stg_skills"][0]


def test_a_save_that_fails_shows_nothing(spark):
    save_table(spark.range(3), "kept_numbers")
    broken = spark.range(1000).select(F.when(F.col("id") == 999, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        save_table(broken, "kept_numbers")
    assert spark.table("kept_numbers").count() == 3
    assert save_table(spark.range(5), "kept_numbers").count() == 5
    assert save_table(spark.range(5).withColumn("more", F.lit("x")), "kept_numbers").columns == ["id", "more"]
