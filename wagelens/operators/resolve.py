"""Place remote postings in a physical city.

A posting whose city is exactly ``Remote`` takes its employer's home city: the
default city when the employer is unknown (null), the listed home city when the
stripped name is in the company table, and otherwise a city chosen from the
ordered city list by the sum of the name's code points. Everything is a column
expression plus two broadcast lookups, so it runs inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import CityOrder
from ..functions.text import code_point_sum, strip_ws
from .staging import CLEAN_CTE

REMOTE = "Remote"


def with_home_city(df: DataFrame, company_cities: DataFrame, city_order: CityOrder,
                   company_col: str = "company", needed: Column | None = None) -> DataFrame:
    """Add ``_home_city`` and ``_home_source`` for the employer in ``company_col``.

    ``needed`` limits the (per-row, CPU-only) name stripping and code-point sum
    to the rows that use the result; other rows get nulls.
    """
    needed = F.lit(True) if needed is None else needed
    lookup = company_cities.select(F.col("company").alias("_stripped"), F.col("city").alias("_listed_city"))
    order = city_order.table.select(F.col("pos").alias("_pos"), F.col("city").alias("_picked_city"))
    n = max(city_order.size, 1)
    out = (
        df.withColumn("_stripped", F.when(needed, strip_ws(F.col(company_col))))
        .join(lookup, "_stripped", "left")
        .withColumn(
            "_pos",
            F.when(needed & F.col("_listed_city").isNull(), F.pmod(code_point_sum("_stripped"), F.lit(n)) + 1).cast(
                "int"
            ),
        )
        .join(order, "_pos", "left")
    )
    home = (
        F.when(F.col(company_col).isNull(), F.lit(city_order.default_city))
        .when(F.col("_listed_city").isNotNull(), F.col("_listed_city"))
        .otherwise(F.col("_picked_city"))
    )
    source = (
        F.when(F.col(company_col).isNull(), F.lit("default"))
        .when(F.col("_listed_city").isNotNull(), F.lit("lookup"))
        .otherwise(F.lit("code_point"))
    )
    return out.withColumn("_home_city", home).withColumn("_home_source", source).drop(
        "_stripped", "_listed_city", "_pos", "_picked_city"
    )


def with_resolved_city(df: DataFrame, company_cities: DataFrame, city_order: CityOrder) -> DataFrame:
    """Add ``resolved_city``: the city, or the employer's home city for ``Remote``."""
    remote = F.col("city") == REMOTE
    out = with_home_city(df, company_cities, city_order, needed=remote)
    resolved = F.when(remote, F.col("_home_city")).otherwise(F.col("city"))
    return out.withColumn("resolved_city", resolved).drop("_home_city", "_home_source")


def resolve_city(clean: DataFrame, company_cities: DataFrame, city_order: CityOrder) -> DataFrame:
    """``job_id, company, city, resolved_city`` for every clean posting row."""
    return with_resolved_city(clean.select("job_id", "company", "city"), company_cities, city_order).select(
        "job_id", "company", "city", "resolved_city"
    )


def company_home_city(postings: DataFrame, company_cities: DataFrame, city_order: CityOrder) -> DataFrame:
    """Home city of every distinct employer name (null included) and how it was found."""
    companies = postings.select("company").distinct()
    return with_home_city(companies, company_cities, city_order).select(
        "company", F.col("_home_city").alias("home_city"), F.col("_home_source").alias("source")
    )


# Oracle CTEs (DuckDB): clean rows with their resolved city, and every company's home city.
HOME_CITY_EXPR = """CASE WHEN {company} IS NULL THEN (SELECT city FROM city_order WHERE is_default)
       ELSE coalesce(
         (SELECT cc.city FROM company_cities cc
          WHERE cc.company = regexp_replace({company}, '^\\s+|\\s+$', '', 'g')),
         (SELECT o.city FROM city_order o
          WHERE o.pos = 1 + coalesce(list_sum([unicode(ch) FOR ch IN
                 string_split(regexp_replace({company}, '^\\s+|\\s+$', '', 'g'), '') IF ch <> '']), 0)
                 % (SELECT count(*) FROM city_order))) END"""

RESOLVED_CTE = f"""resolved AS (
  SELECT q.*, CASE WHEN q.city <> 'Remote' THEN q.city ELSE {HOME_CITY_EXPR.format(company='q.company')} END
         AS resolved_city
  FROM clean AS q)"""

RESOLVE_CITY_SQL = f"""
WITH {CLEAN_CTE}, {RESOLVED_CTE}
SELECT job_id, company, city, resolved_city FROM resolved
"""

COMPANY_HOME_CITY_SQL = f"""
SELECT q.company, {HOME_CITY_EXPR.format(company='q.company')} AS home_city,
       CASE WHEN q.company IS NULL THEN 'default'
            WHEN regexp_replace(q.company, '^\\s+|\\s+$', '', 'g') IN (SELECT cc.company FROM company_cities cc)
            THEN 'lookup'
            ELSE 'code_point' END AS source
FROM (SELECT DISTINCT company FROM postings) AS q
"""
