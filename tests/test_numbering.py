"""Numbering over many tasks equals sorting in one place."""

from __future__ import annotations

from pyspark.sql import functions as F

from wagelens.operators.numbering import numbered


def test_places_follow_the_order_without_gaps(spark):
    # A third of the rows share one value, and some have none.
    value = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 50 != 1, F.pmod(F.xxhash64("id"), F.lit(1000)))
    rows = spark.range(5000).select("id", value.alias("value"))
    got = sorted((row.position, row.value) for row in numbered(rows, F.col("value").desc_nulls_last()).collect())
    assert [place for place, _ in got] == list(range(5000))
    assert [value for _, value in got] == sorted((row.value for row in rows.collect()), key=lambda v: (v is None, -(v or 0)))


def test_ties_are_broken_by_the_next_column_and_an_empty_table_stays_empty(spark):
    rows = spark.createDataFrame([("b", 1), ("a", 1), ("c", 0)], "name string, value int")
    assert {row.name: row.place for row in numbered(rows, "value", "name", name="place").collect()} == {"c": 0, "a": 1, "b": 2}
    assert numbered(rows.limit(0), "value").count() == 0
