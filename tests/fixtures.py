"""Small hand-made tables for exact, hand-worked checks.

The nine postings are invented for the tests. They cover a padded employer
name, an unlisted employer, a null employer, a null salary, a null city, a null
tier, a trailing empty skill, a repeated skill and a null skill list.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from wagelens import schemas
from wagelens.sources.tables import CityOrder, city_order_from

T0 = datetime.datetime(2024, 6, 1, 9, 0, 0)

EDGE_ROWS = [
    # job_id, title, company, city, tier, mode, salary, rating, date, skills
    ("r1", "Dev", "Firm A", "Alpha", "Tier 1", "Hybrid", 10.00, 4.0, "2024-01-15", "SQL, Python"),
    ("r2", "Dev", "Firm A", "Alpha", "Tier 1", "On-Site", 20.01, None, "2024-03-31", "Python,Python"),
    ("r3", "Dev", " Firm A", "Remote", "Remote", "Remote", 30.00, 3.0, "2024-04-01", "Go,"),
    ("r4", "Analyst", "Acme", "Remote", "Remote", "Remote", 12.00, 5.0, "2024-04-02", None),
    ("r5", "Analyst", None, "Remote", "Remote", "Remote", 9.00, 4.0, "2024-12-31", "SQL"),
    ("r6", "Analyst", "Firm B", "Gamma", "Tier 2", "Hybrid", 8.00, 3.5, "2025-01-01", "SQL"),
    ("r7", "Dev", "Firm B", "Beta", "Tier 2", "Hybrid", None, 4.0, "2024-02-01", "Rust"),
    ("r8", "Dev", "Firm B", None, "Tier 2", "Hybrid", 50.00, 4.0, "2024-02-01", "Rust"),
    ("r9", "Dev", "Firm B", "Beta", None, "Hybrid", 6.00, 4.5, "2024-02-29", "SQL"),
]


def edge_postings(spark: SparkSession) -> DataFrame:
    rows = [
        (j, t, c, "IT", city, tier, "Mid", mode, sal, rat, d, sk, T0 + datetime.timedelta(hours=n))
        for n, (j, t, c, city, tier, mode, sal, rat, d, sk) in enumerate(EDGE_ROWS)
    ]
    return spark.createDataFrame(rows, schemas.POSTINGS)


def edge_costs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [("Alpha", "Tier 1", 25.0, 1.25, 6.0), ("Beta", "Tier 2", 18.0, 0.80, 3.0), ("Remote", "Remote", 15.0, 0.50, 2.0)],
        schemas.CITY_COSTS,
    )


def edge_company_cities(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("Firm A", "Beta")], schemas.COMPANY_CITIES)


def edge_city_order(spark: SparkSession) -> CityOrder:
    df = spark.createDataFrame([(1, "Alpha", True), (2, "Beta", False), (3, "Gamma", False)], schemas.CITY_ORDER)
    return city_order_from(df)


def facet_requests(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.FACET_REQUESTS)
