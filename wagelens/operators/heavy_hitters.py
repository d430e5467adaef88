"""Approximate heavy hitters by Spark's mergeable frequent-items sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values tracked at once: counts are off by less than 4 in this many of all rows.
TRACKED = 10_000


def heavy_hitters(values: DataFrame, col: str, top: int = 15, tracked: int = TRACKED) -> DataFrame:
    """The ``top`` values by estimated count, with their estimates, from one pass of bounded memory."""
    found = values.where(F.col(col).isNotNull()).agg(F.expr(f"approx_top_k(`{col}`, {top}, {tracked})").alias("top"))
    return found.select(F.inline("top")).select(F.col("item").alias(col), F.col("count").cast("long").alias("approx_mentions"))
