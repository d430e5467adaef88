"""Hiring trends: postings volume and mean salary per period, for trend requests.

A trend request names cities and industries (an empty list selects nothing),
optional title, experience and work-mode filters (an empty list keeps all), a
split (by city or by industry) and a grain (monthly, or quarterly for ``Q``).
Postings are aggregated per resolved city, industry, facet values and month
once; every request then picks its partials with one equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_label, parse_posted_date
from .resolve import RESOLVED_CTE
from .staging import CLEAN_CTE

FACETS = {"job_title": "job_titles", "experience_level": "experience_levels", "work_mode": "work_modes"}
FACET_COLS = list(FACETS)


def _quarter_of_month(month: F.Column) -> F.Column:
    """``2024-11`` -> ``2024Q4``."""
    m = F.substring(month, 6, 2).cast("int")
    return F.concat(F.substring(month, 1, 4), F.lit("Q"), (F.floor((m - 1) / 3) + 1).cast("int").cast("string"))


def _listed(values: str, col: str) -> F.Column:
    """An empty list keeps every row; otherwise the value must be in the list."""
    return (F.size(values) == 0) | F.coalesce(F.array_contains(values, F.col(col)), F.lit(False))


def hiring_trends(resolved_clean: DataFrame, trend_requests: DataFrame) -> DataFrame:
    """Per request, period and split value: non-null job ids and mean salary.

    Postings are aggregated once to partial sums per resolved city, industry,
    title, experience, mode and month. A trend request always names its cities
    and industries, so it is exploded into (city, industry) pairs and
    equi-joined on them; the optional title, experience and mode lists are then
    a filter on the joined partials.
    """
    month = month_label(parse_posted_date("date_posted"))
    fine = (
        resolved_clean.withColumn("month", month)
        .where(F.col("month").isNotNull())
        .groupBy("resolved_city", "industry", *FACET_COLS, "month")
        .agg(
            F.count("job_id").alias("jobs"),
            F.sum("salary_lpa").alias("sal_sum"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    keys = (
        trend_requests.select("request_id", "split_by", "grain", *FACETS.values(),
                              F.explode(F.array_distinct("cities")).alias("resolved_city"), "industries")
        .select("*", F.explode(F.array_distinct("industries")).alias("industry"))
        .drop("industries")
    )
    joined = keys.join(fine, ["resolved_city", "industry"]).where(
        _listed("job_titles", "job_title") & _listed("experience_levels", "experience_level")
        & _listed("work_modes", "work_mode")
    )
    period = F.when(F.col("grain") == "Q", _quarter_of_month(F.col("month"))).otherwise(F.col("month"))
    split = F.when(F.col("split_by") == "city", F.col("resolved_city")).otherwise(F.col("industry"))
    return (
        joined.withColumns({"period": period, "split_value": split})
        .groupBy("request_id", "period", "split_value")
        .agg(F.sum("jobs").alias("job_count"), (F.sum("sal_sum") / F.sum("rows")).alias("avg_salary_lpa"))
    )


def hiring_growth(trends: DataFrame) -> DataFrame:
    """Each request's trend in order of time, with growth since the period just before.

    Growth is null where the split value has no row in that period: an older one
    does not stand in for it.
    """
    year, rest = F.substring("period", 1, 4).cast("int"), F.substring("period", 6, 2).cast("int")
    number = F.when(F.substring("period", 5, 1) == "Q", year * 4 + rest).otherwise(year * 12 + rest)
    line = Window.partitionBy("request_id", "split_value").orderBy("_number")
    order = Window.partitionBy("request_id").orderBy("period", "split_value")

    def growth(name: str) -> F.Column:
        before = F.when(F.lag("_number").over(line) == F.col("_number") - 1, F.lag(name).over(line))
        return F.try_divide((F.col(name) - before) * 100.0, before)

    return trends.withColumn("_number", number).select(
        "request_id",
        F.row_number().over(order).cast("int").alias("position"),
        "period",
        "split_value",
        "job_count",
        "avg_salary_lpa",
        growth("job_count").alias("job_growth_pct"),
        growth("avg_salary_lpa").alias("salary_growth_pct"),
    )


# Oracle (DuckDB): every trend request joined to every posting it keeps.
HIRING_TRENDS_SQL = f"""
WITH {CLEAN_CTE}, {RESOLVED_CTE},
d AS (SELECT *, CASE WHEN regexp_full_match(date_posted, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN try_strptime(date_posted, '%Y-%m-%d')::DATE END AS posted FROM resolved)
SELECT r.request_id,
       CASE WHEN r.grain = 'Q' THEN CAST(year(p.posted) AS VARCHAR) || 'Q' || CAST(quarter(p.posted) AS VARCHAR)
            ELSE strftime(p.posted, '%Y-%m') END AS period,
       CASE WHEN r.split_by = 'city' THEN p.resolved_city ELSE p.industry END AS split_value,
       count(p.job_id) AS job_count, avg(p.salary_lpa) AS avg_salary_lpa
FROM trend_requests r JOIN d p
  ON list_contains(r.cities, p.resolved_city) AND list_contains(r.industries, p.industry)
 AND (len(r.job_titles) = 0 OR list_contains(r.job_titles, p.job_title))
 AND (len(r.experience_levels) = 0 OR list_contains(r.experience_levels, p.experience_level))
 AND (len(r.work_modes) = 0 OR list_contains(r.work_modes, p.work_mode))
WHERE p.posted IS NOT NULL
GROUP BY ALL
"""

HIRING_GROWTH_SQL = f"""
WITH t AS ({HIRING_TRENDS_SQL}),
n AS (SELECT *, CASE WHEN period LIKE '%Q%' THEN period[:4]::INT * 4 + period[6:]::INT
                     ELSE period[:4]::INT * 12 + period[6:]::INT END AS number FROM t)
SELECT a.request_id, CAST(row_number() OVER (PARTITION BY a.request_id ORDER BY a.period, a.split_value) AS INTEGER) AS position,
       a.period, a.split_value, a.job_count, a.avg_salary_lpa,
       (a.job_count - b.job_count) * 100.0 / nullif(b.job_count, 0) AS job_growth_pct,
       (a.avg_salary_lpa - b.avg_salary_lpa) * 100.0 / nullif(b.avg_salary_lpa, 0) AS salary_growth_pct
FROM n a LEFT JOIN n b ON a.request_id = b.request_id AND a.split_value = b.split_value AND b.number = a.number - 1
"""
