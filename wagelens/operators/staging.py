"""Staging views over raw postings: clean rows, skill mentions, skill facts.

``clean_postings`` keeps rows usable for pay statistics. ``explode_skills`` turns
the comma-separated skill list of every raw row into one row per mention.
``skill_facts`` joins mentions back to clean rows by job id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_label, parse_posted_date, quarter_label
from ..functions.numeric import SUM_DECIMAL
from ..functions.text import skill_list_pieces, trim_skill

CLEAN_COLUMNS = [
    "job_id",
    "job_title",
    "company",
    "industry",
    "city",
    "location_tier",
    "experience_level",
    "work_mode",
    "salary_lpa",
    "company_rating",
    "date_posted",
]

FACT_COLUMNS = ["job_id", "job_title", "industry", "city", "experience_level", "work_mode", "salary_lpa"]

# Oracle for clean_postings, in DuckDB SQL over a view named postings.
CLEAN_POSTINGS_SQL = """
SELECT job_id, job_title, company, industry, city, location_tier, experience_level, work_mode,
       salary_lpa, CASE WHEN isnan(company_rating) THEN NULL ELSE company_rating END AS company_rating,
       date_posted
FROM postings
WHERE salary_lpa IS NOT NULL AND NOT isnan(salary_lpa) AND city IS NOT NULL
"""


# The clean view as a DuckDB common table expression, for the oracles of later queries.
CLEAN_CTE = f"clean AS ({CLEAN_POSTINGS_SQL})"


def is_clean() -> F.Column:
    """A row is usable for pay statistics when it has a salary and a city."""
    return F.col("salary_lpa").isNotNull() & ~F.isnan("salary_lpa") & F.col("city").isNotNull()


def clean_postings(postings: DataFrame) -> DataFrame:
    """Rows with a salary and a city, reduced to eleven columns; repeats kept."""
    return postings.where(is_clean()).select(
        *[
            F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)
            if c == "company_rating"
            else F.col(c)
            for c in CLEAN_COLUMNS
        ]
    )


def explode_skills(postings: DataFrame) -> DataFrame:
    """One row per skill mention of every raw row (``job_id``, ``skill``)."""
    return (
        postings.where(F.col("skills_required").isNotNull())
        .select("job_id", F.explode(skill_list_pieces("skills_required")).alias("skill"))
        .withColumn("skill", trim_skill("skill"))
    )


EXPLODE_SKILLS_SQL = """
SELECT job_id, trim(piece, ' ') AS skill
FROM (SELECT job_id, unnest(string_split(skills_required, ',')) AS piece
      FROM postings WHERE skills_required IS NOT NULL AND skills_required <> ''
      UNION ALL
      SELECT job_id, '' FROM postings WHERE skills_required = '')
"""


def skill_facts(postings: DataFrame) -> DataFrame:
    """Skill mentions joined to clean rows on equal, non-null job id.

    A job id held by k clean rows multiplies each of its mentions k times. Both
    sides are hash-partitioned on ``job_id``; null ids are filtered out before
    the shuffle, so they cannot form a hot partition.
    """
    mentions = explode_skills(postings.where(F.col("job_id").isNotNull()))
    clean = clean_postings(postings).where(F.col("job_id").isNotNull()).select(*FACT_COLUMNS)
    return mentions.join(clean, "job_id").select("skill", *FACT_COLUMNS)


SKILL_FACTS_SQL = f"""
WITH m AS ({EXPLODE_SKILLS_SQL}), c AS ({CLEAN_POSTINGS_SQL})
SELECT m.skill, c.job_id, c.job_title, c.industry, c.city, c.experience_level, c.work_mode, c.salary_lpa
FROM m JOIN c ON m.job_id = c.job_id
"""


def weighted_skill_facts(postings: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Skill facts pre-aggregated per job id before the join.

    Rows: ``skill`` plus the clean-row attributes in ``keys``, with ``mentions``
    (the number of skill-fact rows they stand for) and ``salary_dsum``, their exact
    salary sum. Both sides are aggregated per job id before
    the join, so a job id repeated many times costs one row per distinct skill and
    attribute combination instead of a product of rows.
    """
    keys = keys if keys is not None else ["job_title", "industry", "city", "experience_level", "work_mode"]
    with_id = postings.where(F.col("job_id").isNotNull())
    mentions = (
        explode_skills(with_id).groupBy("job_id", "skill").agg(F.count(F.lit(1)).alias("m"))
    )
    clean = (
        clean_postings(with_id)
        .groupBy("job_id", *keys)
        .agg(
            F.count(F.lit(1)).alias("c"),
            F.sum(F.col("salary_lpa").cast(SUM_DECIMAL)).alias("ds"),
        )
    )
    joined = mentions.join(clean, "job_id")
    return joined.groupBy("skill", *keys).agg(
        F.sum(F.col("m") * F.col("c")).alias("mentions"),
        F.sum(F.col("ds") * F.col("m")).cast(SUM_DECIMAL).alias("salary_dsum"),
    )


def quarantine_postings(postings: DataFrame) -> DataFrame:
    """Rows that fail validation, with every failed rule in ``reasons``.

    Rules, in order: ``salary_missing`` (null or NaN salary), ``city_missing``.
    Rows failing no rule are exactly the clean postings.
    """
    reasons = F.filter(
        F.array(
            F.when(F.col("salary_lpa").isNull() | F.isnan("salary_lpa"), F.lit("salary_missing")),
            F.when(F.col("city").isNull(), F.lit("city_missing")),
        ),
        lambda r: r.isNotNull(),
    )
    return postings.withColumn("reasons", reasons).where(F.size("reasons") > 0)


def split_valid(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows with all raw columns, rejected rows with reasons)."""
    return postings.where(is_clean()), quarantine_postings(postings)


QUARANTINE_POSTINGS_SQL = """
SELECT *, list_filter([CASE WHEN salary_lpa IS NULL OR isnan(salary_lpa) THEN 'salary_missing' END,
                       CASE WHEN city IS NULL THEN 'city_missing' END], lambda x: x IS NOT NULL) AS reasons
FROM postings
WHERE salary_lpa IS NULL OR isnan(salary_lpa) OR city IS NULL
"""


def posting_periods(postings: DataFrame) -> DataFrame:
    """Parsed posting date with its month and quarter labels, per raw row."""
    d = parse_posted_date("date_posted")
    return postings.select(
        "job_id",
        "date_posted",
        d.alias("posted_date"),
        month_label(d).alias("month"),
        quarter_label(d).alias("quarter"),
    )


POSTING_PERIODS_SQL = """
WITH p AS (
  SELECT job_id, date_posted,
         CASE WHEN regexp_full_match(date_posted, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(date_posted, '%Y-%m-%d')::DATE END AS posted_date
  FROM postings)
SELECT job_id, date_posted, posted_date, strftime(posted_date, '%Y-%m') AS month,
       CAST(year(posted_date) AS VARCHAR) || 'Q' || CAST(quarter(posted_date) AS VARCHAR) AS quarter
FROM p
"""
