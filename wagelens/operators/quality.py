"""Data quality of the raw feed: repeated job ids and the current version of each job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_label, parse_posted_date
from ..schemas import POSTING_COLUMNS


def duplicate_job_ids(postings: DataFrame) -> DataFrame:
    """Job ids held by more than one raw row: occurrences, distinct versions, arrival span.

    A row's version is a hash of all its columns and of which of them are null, so
    only the id, the hash and the arrival time are shuffled. Versions are counted
    before they leave a task: a job id holding a large share of all rows sends one
    row per version.
    """
    version = F.xxhash64(*POSTING_COLUMNS, *(F.col(c).isNull() for c in POSTING_COLUMNS))
    versions = (
        postings.where(F.col("job_id").isNotNull())
        .groupBy("job_id", "ingested_at", version.alias("version"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_job = versions.groupBy("job_id").agg(
        F.sum("n").alias("occurrences"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return per_job.where(F.col("occurrences") > 1)


DUPLICATE_JOB_IDS_SQL = """
WITH v AS (
  SELECT job_id, job_title, company, industry, city, location_tier, experience_level, work_mode,
         salary_lpa, company_rating, date_posted, skills_required, ingested_at, count(*) AS n
  FROM postings WHERE job_id IS NOT NULL
  GROUP BY ALL)
SELECT job_id, sum(n) AS occurrences, count(*) AS distinct_versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM v GROUP BY job_id HAVING sum(n) > 1
"""


def latest_versions(rows: DataFrame) -> DataFrame:
    """The current table: per job id the rows at its latest arrival, each distinct row once.

    Rows without a job id cannot be matched and are kept, each distinct row once.
    The latest arrival per job id is a partial aggregate; rows are matched to it
    on (job_id, ingested_at), a key that spreads even a hot job id over tasks,
    with a hash join that needs no sort.
    """
    rows = rows.select(*POSTING_COLUMNS)
    latest = (
        rows.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.max("ingested_at").alias("ingested_at"))
        .withColumn("_latest", F.lit(True))
    )
    marked = rows.join(latest.hint("shuffle_hash"), ["job_id", "ingested_at"], "left")
    kept = marked.where(F.col("job_id").isNull() | F.col("_latest")).select(*POSTING_COLUMNS)
    return kept.dropDuplicates(POSTING_COLUMNS)


LATEST_VERSIONS_SQL = """
SELECT DISTINCT p.* FROM postings p
WHERE p.job_id IS NULL
   OR p.ingested_at = (SELECT max(q.ingested_at) FROM postings q WHERE q.job_id = p.job_id)
"""


LATE_DAYS = 30


def arrival_delays(postings: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per posting month: rows, rows arriving ``late_days`` or more days after their
    posting date, that share, and the longest delay in days.

    Rows without a valid posting date are left out. Late rows are the ones a
    windowed stream with a short watermark would drop, so this report shows how
    long state must be kept.
    """
    posted = parse_posted_date("date_posted")
    delay = F.datediff(F.to_date("ingested_at"), posted)
    rows = postings.select(month_label(posted).alias("month"), delay.alias("delay_days")).where(
        F.col("month").isNotNull()
    )
    late = F.col("delay_days") >= late_days
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        (F.count(F.when(late, 1)) / F.count(F.lit(1))).alias("late_share"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
    )


ARRIVAL_DELAYS_SQL = """
WITH d AS (
  SELECT CASE WHEN regexp_full_match(date_posted, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(date_posted, '%Y-%m-%d')::DATE END AS posted, ingested_at
  FROM postings)
SELECT strftime(posted, '%Y-%m') AS month, count(*) AS rows,
       count(*) FILTER (WHERE CAST(ingested_at AS DATE) - posted >= 30) AS late_rows,
       count(*) FILTER (WHERE CAST(ingested_at AS DATE) - posted >= 30) / count(*) AS late_share,
       CAST(max(CAST(ingested_at AS DATE) - posted) AS INTEGER) AS max_delay_days
FROM d WHERE posted IS NOT NULL GROUP BY 1
"""
