"""The newest postings for every job seeker, above the salary that each expects.

A seeker's wishes choose segments of postings: a title or any, a level or any, an industry
and a work mode. For any salary asked for, the newest ``k`` postings of a segment are among
those with fewer than ``k`` newer ones that pay as much or more. Only these few are kept
per segment before seekers join, so neither a segment nor a seeker gathers all its postings.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .economics import CITY_PROFILE_SQL, DEFAULT_EXPENSES
from .quality import LATEST_VERSIONS_SQL
from .recommend import SEEKER_COLS, SEEKER_FACETS
from .requests import FREE, GID, key_name, request_keys

SEGMENT = [GID, *map(key_name, SEEKER_COLS), "industry", "work_mode"]


def _unbeaten(k: int):
    """Rows with fewer than ``k`` earlier ones of their segment that pay as much; segments lie together, newest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, best = None, []
        for batch in batches:
            keep = []
            segments = zip(*(batch.column(name).to_pylist() for name in SEGMENT))
            for own, salary in zip(segments, batch.column("salary_lpa").to_pylist()):
                if own != segment:
                    segment, best = own, []
                keep.append(len(best) < k or salary > best[0])
                if keep[-1]:
                    (heapq.heappush if len(best) < k else heapq.heapreplace)(best, salary)
            yield batch.filter(pa.array(keep, pa.bool_()))

    return run


def unbeaten_postings(jobs: DataFrame, k: int) -> DataFrame:
    """Those rows of ``jobs``, one per segment and job, that can be among the newest ``k`` for some salary.

    Each task first drops what it can by itself; what is left of a segment then meets in one.
    """
    order = [*SEGMENT, F.desc("ingested_at"), "job_id"]
    first = jobs.sortWithinPartitions(*order).mapInArrow(_unbeaten(k), jobs.schema)
    return first.repartition(*SEGMENT).sortWithinPartitions(*order).mapInArrow(_unbeaten(k), jobs.schema)


def recommend_postings(current: DataFrame, seekers: DataFrame, profile: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest postings that match each seeker and pay what they expect, with what is left after living costs.

    ``current`` has each job's latest rows. Rows without job id, city or salary match nobody.
    A job that matches with several rows counts once, with its best salary and then the first
    city. A seeker whom nothing matches has no rows.
    """
    salary = F.col("salary_lpa").isNotNull() & ~F.isnan("salary_lpa")
    usable = F.col("job_id").isNotNull() & F.col("city").isNotNull() & salary
    title, level = SEEKER_COLS
    keys = [F.struct(F.lit(free_title + 2 * free_level).alias(GID),
                     (F.lit(FREE) if free_title else F.col(title)).alias(key_name(title)),
                     (F.lit(FREE) if free_level else F.col(level)).alias(key_name(level)))
            for free_title in (0, 1) for free_level in (0, 1)]
    rows = current.where(usable).select(F.explode(F.array(*keys)).alias("key"), "industry", "work_mode", "job_id", "ingested_at", "salary_lpa", "city")
    rows = rows.select("key.*", *rows.columns[1:]).dropna(subset=SEGMENT)
    offer = F.min(F.struct((-F.col("salary_lpa")).alias("least"), "city"))
    jobs = rows.groupBy(*SEGMENT, "job_id", "ingested_at").agg(offer.alias("offer"))
    jobs = jobs.select(*SEGMENT, "job_id", "ingested_at", (-F.col("offer.least")).alias("salary_lpa"), "offer.city")

    asked = request_keys(seekers, SEEKER_FACETS, carry=["industry", "work_mode", "expected_salary"])
    found = asked.join(unbeaten_postings(jobs, k), SEGMENT).where("salary_lpa >= expected_salary")
    found = found.groupBy("request_id", "job_id", "ingested_at").agg(offer.alias("offer"))
    newest = Window.partitionBy("request_id").orderBy(F.desc("ingested_at"), "job_id")
    best = found.withColumn("rank", F.row_number().over(newest)).where(F.col("rank") <= k)
    best = best.select("request_id", F.col("rank").cast("int"), "job_id", "offer.city", (-F.col("offer.least")).alias("salary_lpa"), "ingested_at")
    expenses = F.coalesce("estimated_expenses_lpa", F.lit(DEFAULT_EXPENSES))
    return best.join(profile.select("city", "estimated_expenses_lpa"), "city", "left").select(
        "request_id", "rank", "job_id", "city", "salary_lpa", "ingested_at",
        expenses.alias("estimated_expenses_lpa"), (F.col("salary_lpa") - expenses).alias("savings_lpa"),
    )


# The same by matching every seeker with every posting (DuckDB).
RECOMMEND_POSTINGS_SQL = f"""
WITH latest AS ({LATEST_VERSIONS_SQL}), profile AS ({CITY_PROFILE_SQL}),
m AS (SELECT r.request_id, p.job_id, p.ingested_at, p.salary_lpa, p.city,
             row_number() OVER (PARTITION BY r.request_id, p.job_id ORDER BY p.salary_lpa DESC, p.city) AS version
      FROM seeker_requests r JOIN latest p
        ON p.industry = r.industry AND p.work_mode = r.work_mode AND p.salary_lpa >= r.expected_salary
       AND (len(r.job_titles) = 0 OR list_contains(r.job_titles, p.job_title))
       AND (len(r.experience_levels) = 0 OR list_contains(r.experience_levels, p.experience_level))
      WHERE p.job_id IS NOT NULL AND p.city IS NOT NULL AND NOT isnan(p.salary_lpa)),
t AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ingested_at DESC, job_id) AS place FROM m WHERE version = 1)
SELECT request_id, CAST(place AS INTEGER) AS rank, job_id, t.city, salary_lpa, ingested_at,
       coalesce(estimated_expenses_lpa, {DEFAULT_EXPENSES}) AS estimated_expenses_lpa,
       salary_lpa - coalesce(estimated_expenses_lpa, {DEFAULT_EXPENSES}) AS savings_lpa
FROM t LEFT JOIN profile ON t.city = profile.city WHERE place <= 10
"""
