"""Load postings and the lookup tables from a folder of Parquet files.

Lookup tables (city costs, coordinates, company home cities, the ordered city
list) are small by nature. They are counted once when loaded; only a table whose
row count is under ``max_rows`` is marked for broadcast, otherwise joins fall
back to an ordinary shuffle join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas

LOOKUP_MAX_ROWS = 100_000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table by name, projected and cast to its declared schema."""
    df = spark.read.parquet(table_path(folder, name))
    schema = schemas.TABLES.get(name)
    if schema is None:
        return df
    lowered = df.toDF(*[c.lower() for c in df.columns])
    return lowered.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def nan_to_null(c: Column | str) -> Column:
    """NaN is a missing value, like null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def load_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw postings with NaN salaries and ratings turned into nulls."""
    df = read_table(spark, folder, "postings")
    return df.withColumns(
        {"salary_lpa": nan_to_null("salary_lpa"), "company_rating": nan_to_null("company_rating")}
    )


def table_rows(df: DataFrame) -> int:
    """Row count of ``df``, a scan of whole files with a projection (no filter)."""
    return df.count()


def checked_broadcast(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    """Mark a lookup table for broadcast only when it is proven small by counting it."""
    return F.broadcast(df) if table_rows(df) <= max_rows else df


@dataclass
class CityOrder:
    """The ordered city list used to place remote postings of unlisted employers."""

    table: DataFrame
    size: int
    default_city: str | None


class Lookups:
    """The lookup tables of one data folder, each size-checked on first use."""

    def __init__(self, spark: SparkSession, folder: str, max_rows: int = LOOKUP_MAX_ROWS):
        self._spark = spark
        self._folder = folder
        self._max_rows = max_rows
        self._cache: dict[str, object] = {}

    def _get(self, name: str):
        if name not in self._cache:
            df = read_table(self._spark, self._folder, name)
            self._cache[name] = (
                city_order_from(df, self._max_rows) if name == "city_order" else checked_broadcast(df, self._max_rows)
            )
        return self._cache[name]

    @property
    def city_costs(self) -> DataFrame:
        return self._get("city_costs")

    @property
    def city_coords(self) -> DataFrame:
        return self._get("city_coords")

    @property
    def company_cities(self) -> DataFrame:
        return self._get("company_cities")

    @property
    def city_order(self) -> CityOrder:
        return self._get("city_order")


def city_order_from(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS) -> CityOrder:
    """Summarise the city list: its size and default city come from one aggregate row."""

    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.col("city"), F.when(F.col("is_default"), F.col("pos"))).alias("default_city"),
    ).first()
    n, default_city = int(row["n"]), row["default_city"]
    table = df.select("pos", "city")
    if n <= max_rows:
        table = F.broadcast(table)
    return CityOrder(table=table, size=n, default_city=default_city)


def load_lookups(spark: SparkSession, folder: str, max_rows: int = LOOKUP_MAX_ROWS) -> Lookups:
    return Lookups(spark, folder, max_rows)
