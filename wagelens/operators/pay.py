"""Pay checks: implausible salaries, employers against the market, and a pay index.

The first two compare a posting with all clean postings of the same role and experience
level. A missing role or level counts as a value of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_posted_date, quarter_label
from ..functions.numeric import SUM_DECIMAL, decimal_sum, exact_mean, mean_of
from ..functions.text import strip_ws
from .staging import CLEAN_CTE

#: Salaries further than so many quartile ranges outside the quartiles are implausible.
FENCE = 1.5
#: Salaries closer than this to a bound count as inside.
TOLERANCE = 0.000001


def _join_role(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on equal role and level, missing ones included."""
    right = right.withColumnsRenamed({"job_title": "_title", "experience_level": "_level"})
    same = F.col("job_title").eqNullSafe(F.col("_title")) & F.col("experience_level").eqNullSafe(F.col("_level"))
    return left.join(right, same).drop("_title", "_level")


def _with_side(clean: DataFrame) -> DataFrame:
    """``clean`` with the bounds of plausible pay, and the ``side`` on which a salary lies outside them, else null."""
    quartiles = clean.groupBy("job_title", "experience_level").agg(
        F.percentile("salary_lpa", F.array(F.lit(0.25), F.lit(0.75))).alias("q")
    )
    reach = FENCE * (F.col("q")[1] - F.col("q")[0])
    bounds = quartiles.select(
        "job_title",
        "experience_level",
        (F.col("q")[0] - reach).alias("lower_bound_lpa"),
        (F.col("q")[1] + reach).alias("upper_bound_lpa"),
    )
    side = F.when(F.col("lower_bound_lpa") - F.col("salary_lpa") >= TOLERANCE, "low").when(
        F.col("salary_lpa") - F.col("upper_bound_lpa") >= TOLERANCE, "high"
    )
    return _join_role(clean, bounds).withColumn("side", side)


def salary_outliers(clean: DataFrame) -> DataFrame:
    """Clean postings paid far below or above others of their role and level, such as zeros and unit slips."""
    columns = ["job_id", "job_title", "experience_level", "city", "company", "salary_lpa"]
    marked = _with_side(clean.select(*columns))
    return marked.where(F.col("side").isNotNull()).select(*columns, "lower_bound_lpa", "upper_bound_lpa", "side")


SALARY_OUTLIERS_SQL = f"""
WITH {CLEAN_CTE},
q AS (SELECT job_title, experience_level, quantile_cont(salary_lpa, 0.25) AS q1, quantile_cont(salary_lpa, 0.75) AS q3
      FROM clean GROUP BY job_title, experience_level),
b AS (SELECT job_title, experience_level, q1 - 1.5 * (q3 - q1) AS lower_bound_lpa, q3 + 1.5 * (q3 - q1) AS upper_bound_lpa FROM q)
SELECT c.job_id, c.job_title, c.experience_level, c.city, c.company, c.salary_lpa, b.lower_bound_lpa, b.upper_bound_lpa,
       CASE WHEN c.salary_lpa < b.lower_bound_lpa THEN 'low' ELSE 'high' END AS side
FROM clean c JOIN b ON c.job_title IS NOT DISTINCT FROM b.job_title AND c.experience_level IS NOT DISTINCT FROM b.experience_level
WHERE c.salary_lpa <= b.lower_bound_lpa - 0.000001 OR c.salary_lpa >= b.upper_bound_lpa + 0.000001
"""


def employer_pay_premium(clean: DataFrame) -> DataFrame:
    """Per employer: mean pay, what the market pays for the same roles and levels, and the gap in percent.

    White space around employer names is ignored. Postings are summed once per
    employer, role and level; everything else comes from those sums.
    """
    fine = clean.groupBy(strip_ws("company").alias("employer"), "job_title", "experience_level").agg(
        F.count(F.lit(1)).alias("n"),
        decimal_sum("salary_lpa").alias("paid"),
        decimal_sum("company_rating").alias("stars"),
        F.count("company_rating").alias("rated"),
    )
    market = fine.groupBy("job_title", "experience_level").agg(mean_of(F.sum("paid").cast(SUM_DECIMAL), F.sum("n")).alias("market"))
    employers = _join_role(fine.where(F.col("employer").isNotNull()), market).groupBy("employer").agg(
        F.sum("n").alias("postings"),
        mean_of(F.sum("paid").cast(SUM_DECIMAL), F.sum("n")).alias("avg_salary_lpa"),
        (F.sum(F.col("market") * F.col("n")) / F.sum("n")).alias("market_salary_lpa"),
        mean_of(F.sum("stars").cast(SUM_DECIMAL), F.sum("rated")).alias("avg_company_rating"),
    )
    gap = (F.col("avg_salary_lpa") - F.col("market_salary_lpa")) * 100.0
    return employers.select(
        "employer",
        "postings",
        "avg_salary_lpa",
        "market_salary_lpa",
        F.try_divide(gap, F.col("market_salary_lpa")).alias("premium_pct"),
        "avg_company_rating",
    )


EMPLOYER_PAY_PREMIUM_SQL = f"""
WITH {CLEAN_CTE},
m AS (SELECT job_title, experience_level, avg(salary_lpa) AS market FROM clean GROUP BY job_title, experience_level),
e AS (SELECT regexp_replace(c.company, '^\\s+|\\s+$', '', 'g') AS employer, count(*) AS postings,
             avg(c.salary_lpa) AS avg_salary_lpa, avg(m.market) AS market_salary_lpa, avg(c.company_rating) AS avg_company_rating
      FROM clean c JOIN m ON c.job_title IS NOT DISTINCT FROM m.job_title AND c.experience_level IS NOT DISTINCT FROM m.experience_level
      WHERE c.company IS NOT NULL GROUP BY employer)
SELECT employer, postings, avg_salary_lpa, market_salary_lpa,
       (avg_salary_lpa - market_salary_lpa) / nullif(market_salary_lpa, 0) * 100 AS premium_pct, avg_company_rating
FROM e
"""


def pay_index(clean: DataFrame) -> DataFrame:
    """Per quarter, how pay moved since the quarter before for an unchanged mix of roles, levels and cities.

    A cell is a role, level and city; missing ones count as values. Cells of both quarters
    are weighted by their postings in the earlier one, so pay_index, 100 in the first
    quarter, does not move when only the mix of postings does; plain_index, from the plain
    means, does. Implausible salaries are left out.
    """
    cell = ["job_title", "experience_level", "city"]
    rows = _with_side(clean.select(*cell, "salary_lpa", quarter_label(parse_posted_date("date_posted")).alias("quarter")))
    rows = rows.where(F.col("side").isNull() & F.col("quarter").isNotNull())
    cells = rows.groupBy("quarter", *cell).agg(F.count(F.lit(1)).alias("n"), exact_mean("salary_lpa").alias("mean"))

    in_time = Window.orderBy("quarter")  # one row a quarter
    quarters = rows.groupBy("quarter").agg(exact_mean("salary_lpa").alias("plain")).withColumn("before", F.lag("quarter").over(in_time))
    earlier = lambda name: F.lag(name).over(Window.partitionBy(*cell).orderBy("quarter"))
    pairs = cells.select("quarter", "mean", earlier("quarter").alias("before"), earlier("n").alias("n"), earlier("mean").alias("was"))
    matched = pairs.join(F.broadcast(quarters.select("quarter", "before")), ["quarter", "before"]).groupBy("quarter").agg(
        F.count(F.lit(1)).alias("matched"), F.try_divide(F.sum(F.col("n") * F.col("mean")), F.sum(F.col("n") * F.col("was"))).alias("ratio")
    )
    return quarters.join(matched, "quarter", "left").select(
        "quarter",
        F.when(F.col("before").isNotNull(), F.coalesce("matched", F.lit(0))).cast("long").alias("matched_cells"),
        ((F.col("ratio") - 1) * 100).alias("growth_pct"),
        (F.product(F.coalesce("ratio", F.lit(1.0))).over(in_time) * 100).alias("pay_index"),
        (F.try_divide(F.col("plain"), F.first("plain").over(in_time)) * 100).alias("plain_index"),
    )


PAY_INDEX_SQL = f"""
WITH {CLEAN_CTE},
bounds AS (SELECT job_title, experience_level, quantile_cont(salary_lpa, 0.25) AS q1, quantile_cont(salary_lpa, 0.75) AS q3
      FROM clean GROUP BY job_title, experience_level),
dated AS (SELECT *, CASE WHEN regexp_full_match(date_posted, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(date_posted, '%Y-%m-%d') END AS d FROM clean),
p AS (SELECT year(d) || 'Q' || quarter(d) AS quarter, coalesce(c.job_title, chr(1)) AS t, coalesce(c.experience_level, chr(1)) AS e, c.city, c.salary_lpa
      FROM dated c JOIN bounds b ON c.job_title IS NOT DISTINCT FROM b.job_title AND c.experience_level IS NOT DISTINCT FROM b.experience_level
      WHERE d IS NOT NULL AND c.salary_lpa > b.q1 - 1.5 * (b.q3 - b.q1) - 0.000001 AND c.salary_lpa < b.q3 + 1.5 * (b.q3 - b.q1) + 0.000001),
q AS (SELECT quarter, avg(salary_lpa) AS plain, lag(quarter) OVER (ORDER BY quarter) AS earlier FROM p GROUP BY quarter),
cells AS (SELECT quarter, t, e, city, count(*) AS n, avg(salary_lpa) AS mean FROM p GROUP BY ALL),
m AS (SELECT q.quarter, any_value(q.earlier) AS earlier, any_value(q.plain) AS plain, count(y.n) AS matched,
             sum(x.n * y.mean) / nullif(sum(x.n * x.mean) FILTER (y.n IS NOT NULL), 0) AS ratio
      FROM q LEFT JOIN cells x ON x.quarter = q.earlier
      LEFT JOIN cells y ON y.quarter = q.quarter AND y.t = x.t AND y.e = x.e AND y.city = x.city GROUP BY q.quarter)
SELECT quarter, CASE WHEN earlier IS NOT NULL THEN matched END AS matched_cells, (ratio - 1) * 100 AS growth_pct,
       100 * product(coalesce(ratio, 1)) OVER (ORDER BY quarter) AS pay_index,
       100 * plain / nullif(first_value(plain) OVER (ORDER BY quarter), 0) AS plain_index
FROM m
"""
