"""Loading: table profiles, size checks before broadcasting, and their memo across rewrites."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from wagelens.session import fresh_location
from wagelens.sources.ingest import table_profile
from wagelens.sources.tables import load_lookups, table_path, table_rows


def _write_costs(spark, folder, cities):
    # Invented cost rows.
    rows = [(c, "Tier 1", 50.0, 1.0, 5.0) for c in cities]
    df = spark.createDataFrame(rows, "city string, location_tier string, numbeo_index double, "
                                     "cost_of_living_index double, estimated_expenses_lpa double")
    df.write.mode("overwrite").parquet(f"{folder}/city_costs.parquet")


def test_row_counts_follow_a_rewritten_table(spark):
    folder = fresh_location(spark, "lookups")
    _write_costs(spark, folder, ["A", "B", "C"])
    assert table_rows(spark.read.parquet(f"{folder}/city_costs.parquet")) == 3
    assert table_rows(spark.read.parquet(f"{folder}/city_costs.parquet")) == 3
    _write_costs(spark, folder, ["A", "B", "C", "D", "E"])
    assert table_rows(spark.read.parquet(f"{folder}/city_costs.parquet")) == 5


def test_only_small_lookups_are_broadcast(spark):
    folder = fresh_location(spark, "lookups")
    _write_costs(spark, folder, [f"city{i}" for i in range(20)])
    small = load_lookups(spark, folder, max_rows=20).city_costs
    large = load_lookups(spark, folder, max_rows=19).city_costs
    assert "broadcast" in small._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in large._jdf.queryExecution().analyzed().toString().lower()


def test_table_profile_matches_parquet_footers(spark, data_root):
    names = ["postings", "city_costs", "city_coords", "company_cities", "city_order", "salary_requests",
             "seeker_requests", "trend_requests", "facet_requests"]
    for sub in ("sf0.01", "odd"):
        folder = os.path.join(data_root, sub)
        got = {r["table_name"]: r for r in table_profile(spark, folder, names).collect()}
        assert sorted(got) == sorted(names)
        for name in names:
            meta = pq.ParquetFile(table_path(folder, name)).metadata
            cols = [c.lower() for c in pq.read_schema(table_path(folder, name)).names]
            assert got[name]["row_count"] == meta.num_rows
            assert got[name]["column_count"] == len(cols)
            assert list(got[name]["column_names"]) == cols
