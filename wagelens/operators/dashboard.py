"""Dashboard statistics for a whole table of facet requests.

A facet request keeps clean postings whose title, experience level and work
mode are each in the request's list for that attribute (an empty list keeps
all). Remote postings are placed in their employer's home city first. Every
function answers all requests in one plan (see ``operators.requests``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_label, parse_posted_date
from ..functions.numeric import exact_mean, round_double
from .economics import COST_COLUMNS, DEFAULT_COST_INDEX, DEFAULT_EXPENSES, DEFAULT_NUMBEO, START_TABLE_CTE
from .requests import join_requests, request_keys, rolled_partials
from .resolve import RESOLVED_CTE
from .staging import CLEAN_CTE

FACETS = {"job_title": "job_titles", "experience_level": "experience_levels", "work_mode": "work_modes"}
FACET_COLS = list(FACETS)

CITY_SUMS = ["rows", "jobs", "sal_sum", "sal_n", "rat_sum", "rat_n"]


def _city_partials(resolved_clean: DataFrame) -> DataFrame:
    """Partial sums per facet combination, resolved city and tier."""
    fine = (
        resolved_clean.withColumn("city", F.col("resolved_city"))
        .groupBy(*FACET_COLS, "city", "location_tier")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("job_id").alias("jobs"),
            F.sum("salary_lpa").alias("sal_sum"),
            F.count("salary_lpa").alias("sal_n"),
            F.sum("company_rating").alias("rat_sum"),
            F.count("company_rating").alias("rat_n"),
        )
    )
    return rolled_partials(fine, FACET_COLS, ["city", "location_tier"], CITY_SUMS)


def _per_request_city(resolved_clean: DataFrame, facet_requests: DataFrame) -> DataFrame:
    """Summed partials per (request_id, city, tier), null tiers included."""
    keys = request_keys(facet_requests, FACETS)
    joined = join_requests(keys, _city_partials(resolved_clean), FACET_COLS)
    return joined.groupBy("request_id", "city", "location_tier").agg(*[F.sum(s).alias(s) for s in CITY_SUMS])


def _with_costs(stats: DataFrame, profile: DataFrame) -> DataFrame:
    costs = profile.select("city", *COST_COLUMNS)
    out = stats.join(costs, "city", "left")
    return out.withColumns(
        {
            "numbeo_index": F.coalesce("numbeo_index", F.lit(DEFAULT_NUMBEO)),
            "cost_of_living_index": F.coalesce("cost_of_living_index", F.lit(DEFAULT_COST_INDEX)),
            "estimated_expenses_lpa": F.coalesce("estimated_expenses_lpa", F.lit(DEFAULT_EXPENSES)),
        }
    )


LIVE_COLUMNS = [
    "city",
    "location_tier",
    "total_jobs",
    "avg_salary_lpa",
    "avg_company_rating",
    "numbeo_index",
    "cost_of_living_index",
    "estimated_expenses_lpa",
    "avg_disposable_income_lpa",
    "purchasing_power_ratio",
]


def _finish_live(summed: DataFrame, profile: DataFrame, lead: list[str]) -> DataFrame:
    stats = summed.where(F.col("location_tier").isNotNull()).select(
        *lead,
        "city",
        "location_tier",
        F.col("jobs").alias("total_jobs"),
        F.try_divide("sal_sum", F.when(F.col("sal_n") > 0, F.col("sal_n"))).alias("avg_salary_lpa"),
        F.try_divide("rat_sum", F.when(F.col("rat_n") > 0, F.col("rat_n"))).alias("avg_company_rating"),
    )
    out = _with_costs(stats, profile)
    out = out.withColumns(
        {
            "avg_disposable_income_lpa": F.col("avg_salary_lpa") - F.col("estimated_expenses_lpa"),
            "purchasing_power_ratio": F.try_divide(
                "avg_salary_lpa",
                F.when(F.col("cost_of_living_index") != 0, F.col("cost_of_living_index")),
            ),
        }
    )
    return out.select(*lead, *LIVE_COLUMNS)


def live_city_stats(resolved_clean: DataFrame, facet_requests: DataFrame, profile: DataFrame) -> DataFrame:
    """Jobs, pay, rating, costs and purchasing power per request, resolved city and tier.

    ``resolved_clean`` is clean postings with ``resolved_city``; ``profile`` is
    the per-city profile (``economics.city_profile``). Cities without a profile
    take the default costs. Groups with a null tier are left out.
    """
    return _finish_live(_per_request_city(resolved_clean, facet_requests), profile, ["request_id"])


def unfiltered_city_stats(resolved_clean: DataFrame, profile: DataFrame) -> DataFrame:
    """``live_city_stats`` for a request that filters nothing, without request ids."""
    summed = (
        resolved_clean.withColumn("city", F.col("resolved_city"))
        .groupBy("city", "location_tier")
        .agg(
            F.count("job_id").alias("jobs"),
            F.sum("salary_lpa").alias("sal_sum"),
            F.count("salary_lpa").alias("sal_n"),
            F.sum("company_rating").alias("rat_sum"),
            F.count("company_rating").alias("rat_n"),
        )
    )
    return _finish_live(summed, profile, [])


def archetype_city_stats(resolved_clean: DataFrame, facet_requests: DataFrame, profile: DataFrame) -> DataFrame:
    """Filtered jobs and pay per resolved city next to the stored archetype."""
    summed = _per_request_city(resolved_clean, facet_requests).where(F.col("location_tier").isNotNull())
    stats = summed.select(
        "request_id",
        "city",
        "location_tier",
        F.col("jobs").alias("total_jobs"),
        F.try_divide("sal_sum", F.when(F.col("sal_n") > 0, F.col("sal_n"))).alias("avg_salary_lpa"),
    )
    out = stats.join(profile.select("city", "estimated_expenses_lpa", "archetype"), "city", "left")
    return out.select(
        "request_id",
        "city",
        "location_tier",
        "total_jobs",
        "avg_salary_lpa",
        F.coalesce("estimated_expenses_lpa", F.lit(DEFAULT_EXPENSES)).alias("estimated_expenses_lpa"),
        "archetype",
    )


def market_kpis(resolved_clean: DataFrame, facet_requests: DataFrame, profile: DataFrame) -> DataFrame:
    """Per request: matching postings, their mean salary and the top disposable-income city."""
    cities = _with_costs(_per_request_city(resolved_clean, facet_requests), profile).withColumn(
        "_left", F.try_divide("sal_sum", F.when(F.col("sal_n") > 0, F.col("sal_n"))) - F.col("estimated_expenses_lpa")
    )
    # Cities without a tier count in the totals, but are not ranked.
    ranked = F.col("location_tier").isNotNull()
    place = F.struct(F.col("_left").isNull().alias("n0"), (-F.col("_left")).alias("d"), F.col("city").alias("c"), F.col("location_tier").alias("t"))
    totals = cities.groupBy("request_id").agg(
        F.sum("rows").alias("job_count"),
        F.sum("sal_sum").alias("_s"),
        F.sum("sal_n").alias("_n"),
        F.sum(F.when(ranked, F.col("jobs"))).alias("_jobs"),
        F.min_by(F.struct("city", F.col("_left").alias("avg_disposable_income_lpa")), F.when(ranked, place)).alias("_top"),
    )
    out = facet_requests.select("request_id").join(totals, "request_id", "left")
    has_top = F.coalesce(F.col("_jobs"), F.lit(0)) > 0
    return out.select(
        "request_id",
        F.coalesce("job_count", F.lit(0)).cast("long").alias("job_count"),
        F.coalesce(F.try_divide("_s", F.when(F.col("_n") > 0, F.col("_n"))), F.lit(0.0)).alias("avg_salary_lpa"),
        F.when(has_top, F.col("_top.city")).otherwise(F.lit("N/A")).alias("top_city"),
        F.when(has_top, F.col("_top.avg_disposable_income_lpa")).otherwise(F.lit(0.0)).alias("top_disposable_lpa"),
    )


def _amount(name: str) -> F.Column:
    """``19.80 LPA``. Rounding to nine places first takes out the noise of floating-point sums."""
    rounded = F.round(F.col(name).cast("decimal(38,9)"), 2).cast("decimal(31,2)")
    return F.concat(rounded.cast("string"), F.lit(" LPA"))


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """The headline figures of ``market_kpis`` as the texts that the dashboard shows."""
    return kpis.select(
        "request_id",
        F.format_number("job_count", 0).alias("jobs_label"),
        _amount("avg_salary_lpa").alias("salary_label"),
        F.col("top_city").alias("city_label"),
        F.concat(F.lit("Disposable Income: "), _amount("top_disposable_lpa")).alias("savings_label"),
    )


def benchmark_salary(clean: DataFrame, facet_requests: DataFrame) -> DataFrame:
    """Per request: matched postings and their mean salary, else the overall mean."""
    fine = clean.groupBy(*FACET_COLS).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("salary_lpa").alias("sal_sum")
    )
    partials = rolled_partials(fine, FACET_COLS, [], ["rows", "sal_sum"])
    keys = request_keys(facet_requests, FACETS)
    per_request = join_requests(keys, partials, FACET_COLS).groupBy("request_id").agg(
        F.sum("rows").alias("rows"), F.sum("sal_sum").alias("sal_sum")
    )
    overall = clean.agg(exact_mean("salary_lpa")).first()[0]
    out = facet_requests.select("request_id").join(per_request, "request_id", "left")
    matched = F.coalesce("rows", F.lit(0)).cast("long")
    return out.select(
        "request_id",
        matched.alias("matched_postings"),
        F.when(matched > 0, F.col("sal_sum") / F.col("rows"))
        .otherwise(F.lit(overall).cast("double"))
        .alias("benchmark_salary_lpa"),
    )


def monthly_salary_by_mode(clean: DataFrame, facet_requests: DataFrame) -> DataFrame:
    """Mean salary per request, posting month and work mode (unresolved cities)."""
    month = month_label(parse_posted_date("date_posted"))
    fine = (
        clean.withColumn("month", month)
        .where(F.col("month").isNotNull() & F.col("work_mode").isNotNull())
        .groupBy("job_title", "experience_level", "work_mode", "month")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("salary_lpa").alias("sal_sum"))
    )
    te = ["job_title", "experience_level"]
    partials = rolled_partials(fine, te, ["work_mode", "month"], ["rows", "sal_sum"])
    keys = request_keys(
        facet_requests, {"job_title": "job_titles", "experience_level": "experience_levels"}, carry=["work_modes"]
    )
    joined = join_requests(keys, partials, te).where(
        (F.size("work_modes") == 0) | F.array_contains("work_modes", F.col("work_mode"))
    )
    return joined.groupBy("request_id", "month", "work_mode").agg(
        (F.sum("sal_sum") / F.sum("rows")).alias("avg_salary_lpa")
    )


def city_savings_table(unfiltered: DataFrame) -> DataFrame:
    """The city table shown to users, rounded for display, with a savings band."""
    rounded = unfiltered.select(
        "city",
        "location_tier",
        "total_jobs",
        round_double("avg_salary_lpa").alias("avg_salary_lpa"),
        round_double("numbeo_index").alias("numbeo_index"),
        round_double("estimated_expenses_lpa").alias("estimated_expenses_lpa"),
        round_double("avg_disposable_income_lpa").alias("avg_disposable_income_lpa"),
        round_double("purchasing_power_ratio").alias("purchasing_power_ratio"),
    )
    band = (
        F.when(F.col("avg_disposable_income_lpa") >= 16.0, F.lit("high"))
        .when(F.col("avg_disposable_income_lpa") < 13.5, F.lit("low"))
        .otherwise(F.lit("neutral"))
    )
    order = [
        F.col("avg_disposable_income_lpa").desc_nulls_last(),
        F.col("city").asc_nulls_last(),
        F.col("location_tier").asc_nulls_last(),
    ]
    # One row per city and tier: a small table, numbered by a global sort.
    return rounded.withColumn("savings_band", band).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "city",
        "location_tier",
        "total_jobs",
        "avg_salary_lpa",
        "numbeo_index",
        "estimated_expenses_lpa",
        "avg_disposable_income_lpa",
        "purchasing_power_ratio",
        "savings_band",
    )


def geocode_cities(unfiltered: DataFrame, city_coords: DataFrame) -> DataFrame:
    """Map points: unfiltered city statistics with coordinates; cities without any are dropped."""
    return unfiltered.join(city_coords.select("city", "lat", "lon"), "city").select(
        "city", "location_tier", "total_jobs", "avg_salary_lpa", "avg_disposable_income_lpa", "lat", "lon"
    )


FACET_VALUE_COLUMNS = ["job_title", "experience_level", "work_mode", "industry", "city"]


def facet_values(clean: DataFrame) -> DataFrame:
    """Distinct values offered as filters, numbered in code-point order per facet."""
    pairs = clean.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("facet"), F.col(c).alias("value")) for c in FACET_VALUE_COLUMNS],
                F.struct(
                    F.lit("physical_city").alias("facet"),
                    F.when(F.col("city") != "Remote", F.col("city")).alias("value"),
                ),
            )
        ).alias("p")
    ).select("p.facet", "p.value")
    distinct = pairs.where(F.col("value").isNotNull()).distinct()
    # Spark compares strings by their UTF-8 bytes, which is code-point order.
    w = Window.partitionBy("facet").orderBy("value")
    return distinct.select("facet", "value", F.row_number().over(w).cast("int").alias("position"))


# --- oracles (DuckDB): every request joined to every posting it keeps --------

FACET_MATCH = """(len(r.job_titles) = 0 OR list_contains(r.job_titles, p.job_title))
  AND (len(r.experience_levels) = 0 OR list_contains(r.experience_levels, p.experience_level))
  AND (len(r.work_modes) = 0 OR list_contains(r.work_modes, p.work_mode))"""

_FILTERED_CTE = f"""{START_TABLE_CTE}, {RESOLVED_CTE},
filtered AS (SELECT r.request_id, p.* FROM facet_requests r JOIN resolved p ON {FACET_MATCH}),
live AS (
  SELECT f.request_id, f.resolved_city AS city, f.location_tier, count(f.job_id) AS total_jobs,
         avg(f.salary_lpa) AS avg_salary_lpa, avg(f.company_rating) AS avg_company_rating,
         coalesce(any_value(pr.numbeo_index), 20.0) AS numbeo_index,
         coalesce(any_value(pr.cost_of_living_index), 1.0) AS cost_of_living_index,
         coalesce(any_value(pr.estimated_expenses_lpa), 4.0) AS estimated_expenses_lpa,
         any_value(pr.archetype) AS archetype
  FROM filtered f LEFT JOIN profile pr ON pr.city = f.resolved_city
  WHERE f.location_tier IS NOT NULL
  GROUP BY f.request_id, f.resolved_city, f.location_tier)"""

LIVE_CITY_STATS_SQL = f"""
WITH {_FILTERED_CTE}
SELECT request_id, city, location_tier, total_jobs, avg_salary_lpa, avg_company_rating, numbeo_index,
       cost_of_living_index, estimated_expenses_lpa, avg_salary_lpa - estimated_expenses_lpa AS avg_disposable_income_lpa,
       avg_salary_lpa / nullif(cost_of_living_index, 0) AS purchasing_power_ratio
FROM live
"""

ARCHETYPE_CITY_STATS_SQL = f"""
WITH {_FILTERED_CTE}
SELECT request_id, city, location_tier, total_jobs, avg_salary_lpa, estimated_expenses_lpa, archetype FROM live
"""

MARKET_KPIS_SQL = f"""
WITH {_FILTERED_CTE},
totals AS (SELECT request_id, count(*) AS job_count, avg(salary_lpa) AS avg_salary_lpa FROM filtered GROUP BY request_id),
ranked AS (SELECT request_id, city, avg_salary_lpa - estimated_expenses_lpa AS d,
                  sum(total_jobs) OVER (PARTITION BY request_id) AS jobs,
                  row_number() OVER (PARTITION BY request_id ORDER BY avg_salary_lpa - estimated_expenses_lpa DESC,
                                     city, location_tier) AS rn
           FROM live)
SELECT r.request_id, coalesce(t.job_count, 0) AS job_count, coalesce(t.avg_salary_lpa, 0.0) AS avg_salary_lpa,
       CASE WHEN k.jobs > 0 THEN k.city ELSE 'N/A' END AS top_city,
       CASE WHEN k.jobs > 0 THEN k.d ELSE 0.0 END AS top_disposable_lpa
FROM facet_requests r LEFT JOIN totals t ON t.request_id = r.request_id
LEFT JOIN ranked k ON k.request_id = r.request_id AND k.rn = 1
"""

BENCHMARK_SALARY_SQL = f"""
WITH {CLEAN_CTE},
m AS (SELECT r.request_id, count(p.salary_lpa) AS n, avg(p.salary_lpa) AS a
      FROM facet_requests r LEFT JOIN clean p ON {FACET_MATCH} GROUP BY r.request_id)
SELECT request_id, n AS matched_postings,
       CASE WHEN n > 0 THEN a ELSE (SELECT avg(salary_lpa) FROM clean) END AS benchmark_salary_lpa
FROM m
"""

MONTHLY_SALARY_BY_MODE_SQL = f"""
WITH {CLEAN_CTE},
d AS (SELECT *, CASE WHEN regexp_full_match(date_posted, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN try_strptime(date_posted, '%Y-%m-%d')::DATE END AS posted FROM clean)
SELECT r.request_id, strftime(p.posted, '%Y-%m') AS month, p.work_mode, avg(p.salary_lpa) AS avg_salary_lpa
FROM facet_requests r JOIN d p ON {FACET_MATCH}
WHERE p.posted IS NOT NULL AND p.work_mode IS NOT NULL
GROUP BY ALL
"""

_UNFILTERED_CTE = f"""{START_TABLE_CTE}, {RESOLVED_CTE},
u AS (
  SELECT g.*, coalesce(pr.numbeo_index, 20.0) AS numbeo_index, coalesce(pr.cost_of_living_index, 1.0) AS cost_index,
         coalesce(pr.estimated_expenses_lpa, 4.0) AS estimated_expenses_lpa
  FROM (SELECT resolved_city AS city, location_tier, count(job_id) AS total_jobs, avg(salary_lpa) AS avg_salary_lpa
        FROM resolved WHERE location_tier IS NOT NULL GROUP BY ALL) g
  LEFT JOIN profile pr ON pr.city = g.city)"""

CITY_SAVINGS_TABLE_SQL = f"""
WITH {_UNFILTERED_CTE},
r AS (SELECT city, location_tier, total_jobs,
             round(CAST(CAST(avg_salary_lpa AS VARCHAR) AS DECIMAL(38,12)), 2) AS s,
             round(CAST(CAST(numbeo_index AS VARCHAR) AS DECIMAL(38,12)), 2) AS nb,
             round(CAST(CAST(estimated_expenses_lpa AS VARCHAR) AS DECIMAL(38,12)), 2) AS e,
             round(CAST(CAST(avg_salary_lpa - estimated_expenses_lpa AS VARCHAR) AS DECIMAL(38,12)), 2) AS d,
             round(CAST(CAST(avg_salary_lpa / nullif(cost_index, 0) AS VARCHAR) AS DECIMAL(38,12)), 2) AS ppr
      FROM u)
SELECT CAST(row_number() OVER (ORDER BY d DESC NULLS LAST, city, location_tier) AS INTEGER) AS position,
       city, location_tier, total_jobs, CAST(s AS DOUBLE) AS avg_salary_lpa, CAST(nb AS DOUBLE) AS numbeo_index,
       CAST(e AS DOUBLE) AS estimated_expenses_lpa, CAST(d AS DOUBLE) AS avg_disposable_income_lpa,
       CAST(ppr AS DOUBLE) AS purchasing_power_ratio,
       CASE WHEN d >= 16.0 THEN 'high' WHEN d < 13.5 THEN 'low' ELSE 'neutral' END AS savings_band
FROM r
"""

GEOCODE_CITIES_SQL = f"""
WITH {_UNFILTERED_CTE}
SELECT u.city, u.location_tier, u.total_jobs, u.avg_salary_lpa, u.avg_salary_lpa - u.estimated_expenses_lpa
       AS avg_disposable_income_lpa, c.lat, c.lon
FROM u JOIN city_coords c ON c.city = u.city
"""

FACET_VALUES_SQL = f"""
WITH {CLEAN_CTE},
v AS (SELECT DISTINCT 'job_title' AS facet, job_title AS value FROM clean
      UNION SELECT 'experience_level', experience_level FROM clean
      UNION SELECT 'work_mode', work_mode FROM clean
      UNION SELECT 'industry', industry FROM clean
      UNION SELECT 'city', city FROM clean
      UNION SELECT 'physical_city', city FROM clean WHERE city <> 'Remote')
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS position
FROM v WHERE value IS NOT NULL
"""

KPI_LABELS_SQL = f"""
WITH k AS ({MARKET_KPIS_SQL})
SELECT request_id, format('{{:,}}', CAST(job_count AS BIGINT)) AS jobs_label,
       CAST(CAST(CAST(avg_salary_lpa AS DECIMAL(38,9)) AS DECIMAL(31,2)) AS VARCHAR) || ' LPA' AS salary_label,
       top_city AS city_label,
       'Disposable Income: ' || CAST(CAST(CAST(top_disposable_lpa AS DECIMAL(38,9)) AS DECIMAL(31,2)) AS VARCHAR) || ' LPA' AS savings_label
FROM k
"""
