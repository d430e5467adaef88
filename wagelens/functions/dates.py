"""Posting dates arrive as text; only exact ``YYYY-MM-DD`` calendar dates count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_posted_date(c: Column | str) -> Column:
    """The date, or null when the text is not a valid date written YYYY-MM-DD."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def month_label(d: Column) -> Column:
    """``2024-11``."""
    return F.date_format(d, "yyyy-MM")


def quarter_label(d: Column) -> Column:
    """``2024Q4``."""
    return F.when(d.isNotNull(), F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string")))
