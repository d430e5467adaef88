"""City economics: the mart, its rankings, the start-up city table and profiles.

The mart aggregates postings per (city, tier) first and joins the 17-row cost
table afterwards, so the only shuffle carries one partial row per group and
task. Means shown rounded are exact decimal means (see ``functions.numeric``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import decimal_of, decimal_sum, rounded_mean
from .staging import CLEAN_CTE, clean_postings

MART_COLUMNS = [
    "city",
    "location_tier",
    "total_jobs",
    "avg_salary_lpa",
    "numbeo_index",
    "cost_of_living_index",
    "estimated_expenses_lpa",
    "avg_disposable_income_lpa",
    "purchasing_power_ratio",
    "avg_company_rating",
]

COST_COLUMNS = ["numbeo_index", "cost_of_living_index", "estimated_expenses_lpa"]

# Defaults for a city without cost figures: Numbeo index, cost index, expenses.
DEFAULT_NUMBEO = 20.0
DEFAULT_COST_INDEX = 1.0
DEFAULT_EXPENSES = 4.0
# Defaults for a city without a profile row at all.
DEFAULT_TIER = "Tier 2"
DEFAULT_ARCHETYPE = "Budget Growth Zones"

HIGH_YIELD = "High-Yield Hidden Gems"
COST_TRAP = "Cost-of-Living Traps"


def _costs(city_costs: DataFrame) -> DataFrame:
    return city_costs.select("city", *COST_COLUMNS)


def mart_partials(clean: DataFrame) -> DataFrame:
    """Additive partial sums per (city, tier): the state the mart is built from."""
    return clean.groupBy("city", "location_tier").agg(
        F.count("job_id").alias("total_jobs"),
        decimal_sum("salary_lpa").alias("_sal_sum"),
        F.count("salary_lpa").alias("_sal_n"),
        decimal_sum("company_rating").alias("_rat_sum"),
        F.count("company_rating").alias("_rat_n"),
    )


def mart_from_partials(groups: DataFrame, city_costs: DataFrame, *keys: str) -> DataFrame:
    """Finish the mart from partial sums: rounded means, costs, disposable income and ratio. ``keys`` are passed on."""
    salary = rounded_mean(F.col("_sal_sum"), F.col("_sal_n"))
    rating = rounded_mean(F.col("_rat_sum"), F.col("_rat_n"))
    joined = groups.withColumns({"_salary": salary, "_rating": rating}).join(_costs(city_costs), "city", "left")
    expenses = decimal_of("estimated_expenses_lpa")
    index = decimal_of("cost_of_living_index", 12, 6)
    return joined.select(
        *keys,
        "city",
        "location_tier",
        F.col("total_jobs").cast("long").alias("total_jobs"),
        F.col("_salary").cast("double").alias("avg_salary_lpa"),
        *COST_COLUMNS,
        F.round(F.col("_salary") - expenses, 2).cast("double").alias("avg_disposable_income_lpa"),
        F.when(index != 0, F.round(F.col("_salary").cast("decimal(12,2)") / index, 2))
        .cast("double")
        .alias("purchasing_power_ratio"),
        F.col("_rating").cast("double").alias("avg_company_rating"),
    )


def city_mart(postings: DataFrame, city_costs: DataFrame) -> DataFrame:
    """Postings per city and tier with rounded mean pay and rating, joined to costs.

    ``total_jobs`` counts non-null job ids; a null tier is its own group. Disposable
    income and purchasing power derive from the rounded mean salary and are
    rounded again, half away from zero. The 17-row cost table joins after the
    aggregate, so only one partial row per group and task is shuffled.
    """
    return mart_from_partials(mart_partials(clean_postings(postings)), city_costs)


# Oracle for the mart over views postings and city_costs (DuckDB). Means are
# rounded from integer cents so a half cent always rounds up.
CITY_MART_SQL = """
WITH c AS (
  SELECT * REPLACE (CASE WHEN isnan(company_rating) THEN NULL ELSE company_rating END AS company_rating)
  FROM postings WHERE salary_lpa IS NOT NULL AND NOT isnan(salary_lpa) AND city IS NOT NULL),
g AS (
  SELECT city, location_tier, count(job_id) AS total_jobs,
         sum(CAST(round(salary_lpa * 100) AS HUGEINT)) AS s, count(salary_lpa) AS n,
         sum(CAST(round(company_rating * 100) AS HUGEINT)) AS rs, count(company_rating) AS rn
  FROM c GROUP BY city, location_tier),
r AS (
  SELECT city, location_tier, total_jobs,
         CAST((2 * s + n) // (2 * n) AS DECIMAL(38,0)) / 100 AS avg_salary,
         CASE WHEN rn > 0 THEN CAST((2 * rs + rn) // (2 * rn) AS DECIMAL(38,0)) / 100 END AS avg_rating
  FROM g)
SELECT r.city, r.location_tier, r.total_jobs, CAST(r.avg_salary AS DOUBLE) AS avg_salary_lpa,
       k.numbeo_index, k.cost_of_living_index, k.estimated_expenses_lpa,
       CAST(round(CAST(r.avg_salary AS DECIMAL(18,2)) - CAST(k.estimated_expenses_lpa AS DECIMAL(18,6)), 2) AS DOUBLE)
         AS avg_disposable_income_lpa,
       -- cents by millionths, so that half a cent rounds up here too
       (2000000 * CAST(r.avg_salary * 100 AS HUGEINT) + CAST(round(k.cost_of_living_index * 1000000) AS HUGEINT))
         // NULLIF(2 * CAST(round(k.cost_of_living_index * 1000000) AS HUGEINT), 0) / 100 AS purchasing_power_ratio,
       CAST(r.avg_rating AS DOUBLE) AS avg_company_rating
FROM r LEFT JOIN city_costs k ON r.city = k.city
"""


def _ranked(mart: DataFrame, ascending: bool, k: int) -> DataFrame:
    disposable = F.col("avg_disposable_income_lpa")
    order = [
        disposable.asc_nulls_last() if ascending else disposable.desc_nulls_last(),
        F.col("city").asc_nulls_last(),
        F.col("location_tier").asc_nulls_last(),
    ]
    cols = ["city", "location_tier", "avg_salary_lpa", "estimated_expenses_lpa", "avg_disposable_income_lpa"]
    top = mart.select(*cols).orderBy(*order).limit(k)
    # ``limit`` after ``orderBy`` is a single TakeOrderedAndProject; numbering
    # the k survivors needs only a window over k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def salary_band_by_experience(clean: DataFrame) -> DataFrame:
    """Exact salary quartiles per experience level and city; a missing level is a group of its own.

    Tasks merge counts per distinct salary, so a large city costs no more than the
    salaries that occur in it.
    """
    bands = clean.groupBy("experience_level", "city").agg(
        F.count(F.lit(1)).alias("postings"), F.percentile("salary_lpa", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q")
    )
    names = ("q1_lpa", "median_lpa", "q3_lpa")
    return bands.select("experience_level", "city", "postings", *(F.col("q")[i].alias(name) for i, name in enumerate(names)))


SALARY_BAND_BY_EXPERIENCE_SQL = f"""
WITH {CLEAN_CTE}
SELECT experience_level, city, count(*) AS postings, quantile_cont(salary_lpa, 0.25) AS q1_lpa,
       quantile_cont(salary_lpa, 0.5) AS median_lpa, quantile_cont(salary_lpa, 0.75) AS q3_lpa
FROM clean GROUP BY experience_level, city
"""


def hidden_gems(mart: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` mart rows with the highest disposable income (nulls last)."""
    return _ranked(mart, ascending=False, k=k)


def value_traps(mart: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` mart rows with the lowest disposable income (nulls last)."""
    return _ranked(mart, ascending=True, k=k)


def unrounded_city_table(postings: DataFrame, city_costs: DataFrame) -> DataFrame:
    """The mart's grain and columns with unrounded means, as the dashboard derives it."""
    groups = (
        clean_postings(postings)
        .groupBy("city", "location_tier")
        .agg(
            F.count("job_id").alias("total_jobs"),
            F.avg("salary_lpa").alias("avg_salary_lpa"),
            F.avg("company_rating").alias("avg_company_rating"),
        )
    )
    joined = groups.join(_costs(city_costs), "city", "left")
    return joined.select(
        "city",
        "location_tier",
        "total_jobs",
        "avg_salary_lpa",
        *COST_COLUMNS,
        (F.col("avg_salary_lpa") - F.col("estimated_expenses_lpa")).alias("avg_disposable_income_lpa"),
        F.try_divide("avg_salary_lpa", F.when(F.col("cost_of_living_index") != 0, F.col("cost_of_living_index"))).alias(
            "purchasing_power_ratio"
        ),
        "avg_company_rating",
    )


def median_split(city_table: DataFrame) -> DataFrame:
    """Two-way archetypes: disposable income strictly above the median, or not.

    The exact median is taken over the whole table in a window. The table has
    one row per city and tier, so it is small whatever the posting volume, and
    the split stays part of the same lazy plan (no separate job, no second scan).
    """
    median = F.median("avg_disposable_income_lpa").over(Window.partitionBy())
    above = F.coalesce(F.col("avg_disposable_income_lpa") > F.col("_median"), F.lit(False))
    return (
        city_table.withColumn("_median", median)
        .withColumns(
            {
                "cluster_id": F.when(above, 0).otherwise(1).cast("int"),
                "archetype": F.when(above, F.lit(HIGH_YIELD)).otherwise(F.lit(COST_TRAP)),
            }
        )
        .drop("_median")
    )


def city_profile(start_table: DataFrame) -> DataFrame:
    """One profile per city: the row with most jobs, then the smallest tier.

    Missing cost figures take the documented defaults.
    """
    pick = F.min_by(
        F.struct("location_tier", *COST_COLUMNS, "cluster_id", "archetype"),
        F.struct(
            (-F.col("total_jobs")).alias("neg_jobs"),
            F.col("location_tier").isNull().alias("tier_null"),
            F.col("location_tier").alias("tier"),
        ),
    )
    best = start_table.groupBy("city").agg(pick.alias("p"))
    return best.select(
        "city",
        F.col("p.location_tier").alias("location_tier"),
        F.coalesce("p.numbeo_index", F.lit(DEFAULT_NUMBEO)).alias("numbeo_index"),
        F.coalesce("p.cost_of_living_index", F.lit(DEFAULT_COST_INDEX)).alias("cost_of_living_index"),
        F.coalesce("p.estimated_expenses_lpa", F.lit(DEFAULT_EXPENSES)).alias("estimated_expenses_lpa"),
        F.col("p.cluster_id").cast("int").alias("cluster_id"),
        F.col("p.archetype").alias("archetype"),
    )


def role_city_disposable(postings: DataFrame, city_costs: DataFrame) -> DataFrame:
    """Disposable income per role and posting city, flagging roles paid below costs."""
    groups = (
        clean_postings(postings)
        .where(F.col("job_title").isNotNull())
        .groupBy("job_title", "city")
        .agg(F.count(F.lit(1)).alias("job_count"), F.avg("salary_lpa").alias("avg_salary_lpa"))
    )
    out = groups.join(city_costs.select("city", "estimated_expenses_lpa"), "city", "left")
    disposable = F.col("avg_salary_lpa") - F.col("estimated_expenses_lpa")
    return out.select(
        "job_title",
        "city",
        "job_count",
        "avg_salary_lpa",
        "estimated_expenses_lpa",
        disposable.alias("disposable_lpa"),
        (disposable < 0).alias("negative"),
    )


ROLE_CITY_DISPOSABLE_SQL = """
SELECT p.job_title, p.city, count(*) AS job_count, avg(p.salary_lpa) AS avg_salary_lpa,
       any_value(k.estimated_expenses_lpa) AS estimated_expenses_lpa,
       avg(p.salary_lpa) - any_value(k.estimated_expenses_lpa) AS disposable_lpa,
       avg(p.salary_lpa) - any_value(k.estimated_expenses_lpa) < 0 AS negative
FROM postings p LEFT JOIN city_costs k ON p.city = k.city
WHERE p.salary_lpa IS NOT NULL AND NOT isnan(p.salary_lpa) AND p.city IS NOT NULL AND p.job_title IS NOT NULL
GROUP BY p.job_title, p.city
"""


def startup_kpis(postings: DataFrame, start_table: DataFrame) -> DataFrame:
    """One row: clean postings, their mean salary, and the best disposable-income city.

    The best city is a single row taken from the per-city table and attached as
    literals, so no join is needed between the two one-row results.
    """
    best = hidden_gems(start_table, 1).first()
    top_city = best["city"] if best is not None else None
    top_disposable = best["avg_disposable_income_lpa"] if best is not None else None
    return clean_postings(postings).agg(
        F.count(F.lit(1)).alias("job_count"),
        F.avg("salary_lpa").alias("avg_salary_lpa"),
        F.lit(top_city).cast("string").alias("top_city"),
        F.lit(top_disposable).cast("double").alias("top_disposable_lpa"),
    )


def _ranked_sql(direction: str) -> str:
    return f"""
WITH mart AS ({CITY_MART_SQL})
SELECT CAST(row_number() OVER (ORDER BY avg_disposable_income_lpa {direction} NULLS LAST, city ASC NULLS LAST,
                                location_tier ASC NULLS LAST) AS INTEGER) AS rank,
       city, location_tier, avg_salary_lpa, estimated_expenses_lpa, avg_disposable_income_lpa
FROM mart
ORDER BY rank LIMIT 5
"""


HIDDEN_GEMS_SQL = _ranked_sql("DESC")
VALUE_TRAPS_SQL = _ranked_sql("ASC")

# Oracle CTEs (DuckDB): the start-up city table (unrounded, median split) and city profiles.
START_TABLE_CTE = f"""{CLEAN_CTE},
city_table AS (
  SELECT g.city, g.location_tier, g.total_jobs, g.avg_salary_lpa, k.numbeo_index, k.cost_of_living_index,
         k.estimated_expenses_lpa, g.avg_salary_lpa - k.estimated_expenses_lpa AS avg_disposable_income_lpa,
         g.avg_salary_lpa / nullif(k.cost_of_living_index, 0) AS purchasing_power_ratio, g.avg_company_rating
  FROM (SELECT city, location_tier, count(job_id) AS total_jobs, avg(salary_lpa) AS avg_salary_lpa,
               avg(company_rating) AS avg_company_rating
        FROM clean GROUP BY city, location_tier) g
  LEFT JOIN city_costs k ON g.city = k.city),
start_table AS (
  SELECT *, CAST(CASE WHEN avg_disposable_income_lpa >
                  (SELECT median(avg_disposable_income_lpa) FROM city_table) THEN 0 ELSE 1 END AS INTEGER) AS cluster_id,
         CASE WHEN avg_disposable_income_lpa > (SELECT median(avg_disposable_income_lpa) FROM city_table)
              THEN 'High-Yield Hidden Gems' ELSE 'Cost-of-Living Traps' END AS archetype
  FROM city_table),
profile AS (
  SELECT city, location_tier, coalesce(numbeo_index, 20.0) AS numbeo_index,
         coalesce(cost_of_living_index, 1.0) AS cost_of_living_index,
         coalesce(estimated_expenses_lpa, 4.0) AS estimated_expenses_lpa, cluster_id, archetype
  FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY total_jobs DESC, location_tier ASC NULLS LAST) AS rn
        FROM start_table)
  WHERE rn = 1)"""

DASHBOARD_START_SQL = f"WITH {START_TABLE_CTE} SELECT * FROM start_table"

CITY_PROFILE_SQL = f"WITH {START_TABLE_CTE} SELECT * FROM profile"

STARTUP_KPIS_SQL = f"""
WITH {START_TABLE_CTE},
top AS (SELECT city, avg_disposable_income_lpa FROM start_table
        ORDER BY avg_disposable_income_lpa DESC NULLS LAST, city ASC, location_tier ASC NULLS LAST LIMIT 1)
SELECT (SELECT count(*) FROM clean) AS job_count, (SELECT avg(salary_lpa) FROM clean) AS avg_salary_lpa,
       (SELECT city FROM top) AS top_city, (SELECT avg_disposable_income_lpa FROM top) AS top_disposable_lpa
"""
