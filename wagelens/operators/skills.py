"""Skill pay, demand and per-role skill analysis.

All skill statistics are sums over skill facts (a mention paired with each
clean row of its job id). They are computed from ``weighted_skill_facts``, which
aggregates both sides per job id before joining, so a job id repeated many times
never multiplies rows. Skills are exact texts: ``''`` is a skill, and case or
white-space variants are separate skills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import exact_mean, mean_of, rounded_mean
from ..functions.text import strip_ws
from ..sources.warehouse import written
from .numbering import numbered
from .requests import join_requests, request_keys, rolled_partials
from .staging import CLEAN_CTE, SKILL_FACTS_SQL, clean_postings, weighted_skill_facts

FACETS = {"job_title": "job_titles", "experience_level": "experience_levels", "work_mode": "work_modes"}
FACET_COLS = list(FACETS)

# Skills-gap thresholds: significant skills need this many mentions in the role,
# unless fewer than ``MIN_SIGNIFICANT`` skills qualify.
SIGNIFICANT_MENTIONS = 3
MIN_SIGNIFICANT = 5
DEFAULT_ROLE = "Software Engineer"


def _top(df: DataFrame, part: list[str], order: list, k: int) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def paid_skills(postings: DataFrame) -> DataFrame:
    """Per skill: skill-fact rows and their mean salary, rounded."""
    return weighted_skill_facts(postings, keys=[]).select(
        "skill",
        F.col("mentions").alias("job_count"),
        rounded_mean(F.col("salary_dsum"), F.col("mentions")).cast("double").alias("avg_salary_lpa"),
    )


def skill_pay(postings: DataFrame) -> DataFrame:
    """The rows of ``paid_skills`` with their position, from 1, best-paid first."""
    skills = written(paid_skills(postings), "paid-skills")
    ranked = numbered(skills, F.col("avg_salary_lpa").desc_nulls_last(), F.col("skill").asc())
    return ranked.withColumn("position", F.col("position") + 1)


def top_skills(pay: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-paid skills by rounded mean salary, no minimum count."""
    order = [F.col("avg_salary_lpa").desc_nulls_last(), F.col("skill").asc()]
    best = pay.select("skill", "job_count", "avg_salary_lpa").orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "skill", "job_count", "avg_salary_lpa"
    )


def skill_stats(postings: DataFrame, facet_requests: DataFrame) -> DataFrame:
    """Per facet request and skill: mentions and the unrounded mean salary."""
    fine = weighted_skill_facts(postings, keys=FACET_COLS)
    partials = rolled_partials(fine, FACET_COLS, ["skill"], ["mentions", "salary_dsum"])
    joined = join_requests(request_keys(facet_requests, FACETS), partials, FACET_COLS)
    return joined.groupBy("request_id", "skill").agg(
        F.sum("mentions").alias("mentions"), mean_of(F.sum("salary_dsum"), F.sum("mentions")).alias("avg_salary_lpa")
    )


def top_paying_skills(stats: DataFrame, k: int = 15, min_mentions: int = 5) -> DataFrame:
    """Per request, the ``k`` best-paid skills with at least ``min_mentions`` mentions."""
    ranked = _top(
        stats.where(F.col("mentions") >= min_mentions),
        ["request_id"],
        [F.col("avg_salary_lpa").desc(), F.col("skill").asc()],
        k,
    )
    return ranked.select("request_id", "rank", "skill", "mentions", "avg_salary_lpa")


def top_demand_skills(stats: DataFrame, k: int = 15) -> DataFrame:
    """Per request, the ``k`` most-mentioned skills."""
    ranked = _top(stats, ["request_id"], [F.col("mentions").desc(), F.col("skill").asc()], k)
    return ranked.select("request_id", "rank", "skill", "mentions", "avg_salary_lpa")


ALL_SKILLS = "All Skills"


def skill_demand_rollup(top_demand: DataFrame) -> DataFrame:
    """Tree-map rows: each listed skill under one parent that sums exactly those skills."""
    children = top_demand.select(
        "request_id", F.col("skill").alias("node"), F.lit(ALL_SKILLS).alias("parent"), "mentions"
    )
    parents = top_demand.groupBy("request_id").agg(F.sum("mentions").alias("mentions")).select(
        "request_id", F.lit(ALL_SKILLS).alias("node"), F.lit(None).cast("string").alias("parent"), "mentions"
    )
    return children.unionByName(parents)


def default_role(postings: DataFrame) -> DataFrame:
    """The job title with the most skill-fact rows; a fixed title when there are none."""
    per_title = weighted_skill_facts(postings, keys=["job_title"]).where(F.col("job_title").isNotNull())
    counts = per_title.groupBy("job_title").agg(F.sum("mentions").alias("mentions"))
    best = counts.agg(
        F.min_by(F.struct("job_title", "mentions"), F.struct((-F.col("mentions")).alias("m"), F.col("job_title")))
        .alias("b")
    )
    return best.select(
        F.coalesce(F.col("b.job_title"), F.lit(DEFAULT_ROLE)).alias("job_title"),
        F.coalesce(F.col("b.mentions"), F.lit(0)).cast("long").alias("mentions"),
    )


def role_skill_stats(postings: DataFrame) -> DataFrame:
    """Per (job_title, skill): mentions, postings of the title, frequency and mean pay."""
    facts = weighted_skill_facts(postings, keys=["job_title"]).where(F.col("job_title").isNotNull())
    postings_per_title = (
        clean_postings(postings)
        .where(F.col("job_title").isNotNull())
        .groupBy("job_title")
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    out = facts.join(postings_per_title, "job_title", "left")
    divisor = F.greatest(F.coalesce(F.col("postings"), F.lit(0)), F.lit(1))
    return out.select(
        "job_title",
        "skill",
        strip_ws("skill").alias("label"),
        divisor.cast("long").alias("postings"),
        F.col("mentions").cast("long").alias("mentions"),
        (F.col("mentions") / divisor * 100.0).alias("frequency_pct"),
        mean_of(F.col("salary_dsum"), F.col("mentions")).alias("avg_salary_lpa"),
    )


def role_skill_frequency(role_stats: DataFrame) -> DataFrame:
    """Mentions per hundred postings of the role, for every role and skill."""
    return role_stats.select("job_title", "skill", "label", "postings", "mentions", "frequency_pct")


def core_skills(role_stats: DataFrame, k: int = 10) -> DataFrame:
    """Per role, its ``k`` most frequently requested skills."""
    ranked = _top(role_stats, ["job_title"], [F.col("mentions").desc(), F.col("skill").asc()], k)
    return ranked.select("job_title", "rank", "skill", "label", "mentions", "frequency_pct")


def niche_skills(role_stats: DataFrame, k: int = 10) -> DataFrame:
    """Per role, the ``k`` rarest skills asked for more than once (or of all, if none is)."""
    w = Window.partitionBy("job_title")
    marked = role_stats.withColumn("_has_repeat", F.max(F.col("mentions")).over(w) > 1)
    candidates = marked.where(~F.col("_has_repeat") | (F.col("mentions") > 1))
    ranked = _top(candidates, ["job_title"], [F.col("mentions").asc(), F.col("skill").asc()], k)
    return ranked.select("job_title", "rank", "skill", "label", "mentions", "frequency_pct")


def premium_skills(role_stats: DataFrame, k: int = 10) -> DataFrame:
    """Per role, the ``k`` best-paid skills among those it asks for often enough."""
    w = Window.partitionBy("job_title")
    qualifying = F.sum(F.when(F.col("mentions") >= SIGNIFICANT_MENTIONS, 1).otherwise(0)).over(w)
    marked = role_stats.withColumn("_qualifying", qualifying)
    candidates = marked.where(
        (F.col("_qualifying") < MIN_SIGNIFICANT) | (F.col("mentions") >= SIGNIFICANT_MENTIONS)
    )
    ranked = _top(candidates, ["job_title"], [F.col("avg_salary_lpa").desc(), F.col("skill").asc()], k)
    return ranked.select("job_title", "rank", "skill", "label", "mentions", "avg_salary_lpa")


def skill_premium_over_average(postings: DataFrame) -> DataFrame:
    """Per skill: how far the mean salary of its mentions sits from the overall mean, in percent."""
    overall = clean_postings(postings).agg(exact_mean("salary_lpa")).first()[0]
    per_skill = weighted_skill_facts(postings, keys=[])
    avg = mean_of(F.col("salary_dsum"), F.col("mentions"))
    return per_skill.select(
        "skill",
        F.col("mentions").cast("long").alias("mentions"),
        avg.alias("avg_salary_lpa"),
        F.try_divide((avg - F.lit(overall)) * 100.0, F.lit(overall)).alias("premium_pct"),
    )


def skill_gap_by_city(postings: DataFrame) -> DataFrame:
    """Per role and city where it is hired: core skills of the role that are rare in that city.

    A skill is rare when its mentions per hundred postings of the city, whatever their
    role, are less than half of its frequency in the role. Both are compared as whole
    numbers. A skill never mentioned in the city counts as rare with frequency 0.
    """
    counts = clean_postings(postings).groupBy("job_title", "city").agg(F.count(F.lit(1)).alias("n"))
    per_role = counts.groupBy("job_title").agg(F.sum("n").alias("role_postings"))
    per_city = counts.groupBy("city").agg(F.sum("n").alias("city_postings"))
    in_city = weighted_skill_facts(postings, keys=["city"]).select("city", "skill", F.col("mentions").alias("city_mentions"))
    core = core_skills(role_skill_stats(postings)).join(per_role, "job_title")
    here = (
        counts.select("job_title", "city").join(core, "job_title").join(per_city, "city")
        .join(in_city, ["city", "skill"], "left")
        .withColumn("city_mentions", F.coalesce("city_mentions", F.lit(0)).cast("long"))
    )
    whole = lambda name: F.col(name).cast("decimal(18,0)")
    rare = whole("city_mentions") * whole("role_postings") * 2 < whole("mentions") * whole("city_postings")
    city_pct = F.col("city_mentions") / F.col("city_postings") * 100.0
    return here.where(rare).select(
        "job_title", "city", "skill", "frequency_pct", "city_mentions",
        city_pct.alias("city_frequency_pct"), (F.col("frequency_pct") - city_pct).alias("gap_pct"),
    )


# --- oracles (DuckDB) ---------------------------------------------------------

_FACTS_CTE = f"facts AS ({SKILL_FACTS_SQL})"

SKILL_PAY_SQL = f"""
WITH {_FACTS_CTE},
g AS (SELECT skill, count(*) AS job_count, sum(CAST(round(salary_lpa * 100) AS HUGEINT)) AS s FROM facts GROUP BY skill)
SELECT skill, job_count, CAST(CAST((2 * s + job_count) // (2 * job_count) AS DECIMAL(38,0)) / 100 AS DOUBLE)
       AS avg_salary_lpa,
       row_number() OVER (ORDER BY (2 * s + job_count) // (2 * job_count) DESC, skill) AS position
FROM g
"""

TOP_SKILLS_SQL = f"""
WITH p AS ({SKILL_PAY_SQL})
SELECT CAST(position AS INTEGER) AS rank, skill, job_count, avg_salary_lpa FROM p WHERE position <= 5
"""

FACET_MATCH = """(len(r.job_titles) = 0 OR list_contains(r.job_titles, p.job_title))
  AND (len(r.experience_levels) = 0 OR list_contains(r.experience_levels, p.experience_level))
  AND (len(r.work_modes) = 0 OR list_contains(r.work_modes, p.work_mode))"""

SKILL_STATS_SQL = f"""
WITH {_FACTS_CTE}
SELECT r.request_id, p.skill, count(*) AS mentions, avg(p.salary_lpa) AS avg_salary_lpa
FROM facet_requests r JOIN facts p ON {FACET_MATCH}
GROUP BY r.request_id, p.skill
"""

TOP_PAYING_SKILLS_SQL = f"""
WITH s AS ({SKILL_STATS_SQL}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY avg_salary_lpa DESC, skill)
                     AS INTEGER) AS rank
      FROM s WHERE mentions >= 5)
SELECT request_id, rank, skill, mentions, avg_salary_lpa FROM r WHERE rank <= 15
"""

TOP_DEMAND_SKILLS_SQL = f"""
WITH s AS ({SKILL_STATS_SQL}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY mentions DESC, skill)
                     AS INTEGER) AS rank FROM s)
SELECT request_id, rank, skill, mentions, avg_salary_lpa FROM r WHERE rank <= 15
"""

SKILL_DEMAND_ROLLUP_SQL = f"""
WITH t AS ({TOP_DEMAND_SKILLS_SQL})
SELECT request_id, skill AS node, 'All Skills' AS parent, mentions FROM t
UNION ALL
SELECT request_id, 'All Skills', NULL, sum(mentions) FROM t GROUP BY request_id
"""

DEFAULT_ROLE_SQL = f"""
WITH {_FACTS_CTE},
c AS (SELECT job_title, count(*) AS mentions FROM facts WHERE job_title IS NOT NULL GROUP BY job_title
      ORDER BY mentions DESC, job_title LIMIT 1)
SELECT coalesce((SELECT job_title FROM c), 'Software Engineer') AS job_title,
       coalesce((SELECT mentions FROM c), 0) AS mentions
"""

ROLE_SKILLS_CTE = f"""{_FACTS_CTE}, {CLEAN_CTE},
n AS (SELECT job_title, count(*) AS postings FROM clean WHERE job_title IS NOT NULL GROUP BY job_title),
rs AS (
  SELECT f.job_title, f.skill, regexp_replace(f.skill, '^\\s+|\\s+$', '', 'g') AS label,
         greatest(coalesce(any_value(n.postings), 0), 1) AS postings, count(*) AS mentions,
         count(*) * 100.0 / greatest(coalesce(any_value(n.postings), 0), 1) AS frequency_pct,
         avg(f.salary_lpa) AS avg_salary_lpa
  FROM facts f LEFT JOIN n ON n.job_title = f.job_title
  WHERE f.job_title IS NOT NULL
  GROUP BY f.job_title, f.skill)"""

ROLE_SKILL_FREQUENCY_SQL = f"""
WITH {ROLE_SKILLS_CTE}
SELECT job_title, skill, label, postings, mentions, frequency_pct FROM rs
"""

CORE_SKILLS_SQL = f"""
WITH {ROLE_SKILLS_CTE},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY job_title ORDER BY mentions DESC, skill)
                     AS INTEGER) AS rank FROM rs)
SELECT job_title, rank, skill, label, mentions, frequency_pct FROM r WHERE rank <= 10
"""

NICHE_SKILLS_SQL = f"""
WITH {ROLE_SKILLS_CTE},
c AS (SELECT *, max(mentions) OVER (PARTITION BY job_title) AS top FROM rs),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY job_title ORDER BY mentions ASC, skill)
                     AS INTEGER) AS rank
      FROM c WHERE top <= 1 OR mentions > 1)
SELECT job_title, rank, skill, label, mentions, frequency_pct FROM r WHERE rank <= 10
"""

PREMIUM_SKILLS_SQL = f"""
WITH {ROLE_SKILLS_CTE},
c AS (SELECT *, count(*) FILTER (WHERE mentions >= 3) OVER (PARTITION BY job_title) AS q FROM rs),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY job_title ORDER BY avg_salary_lpa DESC, skill)
                     AS INTEGER) AS rank
      FROM c WHERE q < 5 OR mentions >= 3)
SELECT job_title, rank, skill, label, mentions, avg_salary_lpa FROM r WHERE rank <= 10
"""

SKILL_PREMIUM_OVER_AVERAGE_SQL = f"""
WITH {_FACTS_CTE}, {CLEAN_CTE}
SELECT skill, count(*) AS mentions, avg(salary_lpa) AS avg_salary_lpa,
       (avg(salary_lpa) - (SELECT avg(salary_lpa) FROM clean)) / (SELECT avg(salary_lpa) FROM clean) * 100
       AS premium_pct
FROM facts GROUP BY skill
"""

SKILL_GAP_BY_CITY_SQL = f"""
WITH core AS ({CORE_SKILLS_SQL}), {_FACTS_CTE}, {CLEAN_CTE},
role AS (SELECT job_title, count(*) AS n FROM clean GROUP BY job_title),
town AS (SELECT city, count(*) AS n FROM clean GROUP BY city),
m AS (SELECT city, skill, count(*) AS n FROM facts GROUP BY city, skill),
pairs AS (SELECT DISTINCT job_title, city FROM clean WHERE job_title IS NOT NULL)
SELECT p.job_title, p.city, c.skill, c.frequency_pct, coalesce(m.n, 0) AS city_mentions,
       coalesce(m.n, 0) * 100.0 / town.n AS city_frequency_pct,
       c.frequency_pct - coalesce(m.n, 0) * 100.0 / town.n AS gap_pct
FROM pairs p JOIN core c USING (job_title) JOIN role USING (job_title) JOIN town ON town.city = p.city
LEFT JOIN m ON m.city = p.city AND m.skill = c.skill
WHERE 2 * coalesce(m.n, 0) * role.n < c.mentions * town.n
"""
