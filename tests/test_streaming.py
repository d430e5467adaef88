"""Streaming jobs equal their batch counterparts, across a stop and restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from wagelens.operators import economics, quality
from wagelens.sources.tables import load_lookups, load_postings
from wagelens.streaming import postings as stream


@pytest.fixture(scope="module")
def arrivals(spark, folder):
    """The sf0.01 postings cut into four arrival batches (oldest first)."""
    raw = spark.read.parquet(os.path.join(folder, "postings.parquet"))
    edges = raw.selectExpr("percentile_approx(ingested_at, array(0.25, 0.5, 0.75)) AS e").first()["e"]
    bounds = [None, *edges, None]
    parts = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("ingested_at") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("ingested_at") <= F.lit(hi))
        parts.append(raw.where(cond))
    return raw, parts


def _land(parts, landing):
    for p in parts:
        p.coalesce(1).write.mode("append").parquet(landing)


def test_stream_city_mart_restarts_without_double_counting(spark, folder, arrivals):
    raw, parts = arrivals
    base = tempfile.mkdtemp(prefix="stream-mart-")
    landing, ckpt, out = f"{base}/landing", f"{base}/ckpt", f"{base}/out"
    costs = load_lookups(spark, folder).city_costs
    _land(parts[:2], landing)
    stream.stream_city_mart(spark, landing, costs, ckpt, out)
    _land(parts[2:], landing)
    got = stream.stream_city_mart(spark, landing, costs, ckpt, out)
    # Running again with nothing new changes nothing.
    again = stream.stream_city_mart(spark, landing, costs, ckpt, out)
    expected = economics.city_mart(load_postings(spark, folder), costs)
    assert_same_rows(got.toPandas(), expected.toPandas())
    assert_same_rows(again.toPandas(), expected.toPandas())


def test_stream_skill_demand_counts_every_mention_once(spark, folder, arrivals):
    raw, parts = arrivals
    base = tempfile.mkdtemp(prefix="stream-skills-")
    landing, ckpt, out = f"{base}/landing", f"{base}/ckpt", f"{base}/out"
    _land(parts[:1], landing)
    stream.stream_skill_demand(spark, landing, ckpt, out)
    _land(parts[1:], landing)
    got = stream.stream_skill_demand(spark, landing, ckpt, out).toPandas()
    total = got["mentions"].sum()
    from wagelens.operators import staging

    clean = raw.where(staging.is_clean())
    assert total == staging.explode_skills(clean).count()


def test_stream_upsert_equals_batch_merge(spark, folder, arrivals):
    raw, parts = arrivals
    base = tempfile.mkdtemp(prefix="stream-upsert-")
    landing, ckpt, out = f"{base}/landing", f"{base}/ckpt", f"{base}/out"
    _land(parts[:3], landing)
    stream.stream_upsert_postings(spark, landing, ckpt, out)
    _land(parts[3:], landing)
    got = stream.stream_upsert_postings(spark, landing, ckpt, out)
    assert_same_rows(got.toPandas(), quality.latest_versions(raw).toPandas())


def test_running_groups_lie_in_few_partitions(spark, folder, arrivals):
    raw, parts = arrivals
    base = tempfile.mkdtemp(prefix="stream-state-")
    landing, ckpt, out = f"{base}/landing", f"{base}/ckpt", f"{base}/out"
    lookups, usual = load_lookups(spark, folder), spark.conf.get("spark.sql.shuffle.partitions")
    _land(parts[:1], landing)
    stream.stream_monthly_hiring(spark, landing, lookups.company_cities, lookups.city_order, ckpt, out)
    held = [name for name in os.listdir(f"{ckpt}/state/0") if name.isdigit()]
    assert len(held) == stream.STATE_PARTITIONS < int(usual) == int(spark.conf.get("spark.sql.shuffle.partitions"))
