"""Removing single rows from a table whose ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.warehouse import written

ROW = "_row"


def with_row_keys(df: DataFrame) -> DataFrame:
    """``df`` written once with a key of its own for each row, in the column ``ROW``."""
    return written(df.withColumn(ROW, F.monotonically_increasing_id()), "keyed-rows")


def without_rows(keyed: DataFrame, gone: DataFrame) -> DataFrame:
    """``keyed`` without the rows whose keys are in ``gone``, and without the keys."""
    return keyed.join(gone.select(ROW), ROW, "left_anti").drop(ROW)
