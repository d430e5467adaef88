"""Streaming jobs: city mart, monthly hiring, skill demand and the current-postings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..functions.dates import month_label, parse_posted_date
from ..functions.text import skill_list_pieces, trim_skill
from ..operators import economics, staging
from ..operators.resolve import with_resolved_city
from ..sources.tables import CityOrder
from ..operators.resolve import RESOLVED_CTE
from ..plans.upsert import current_postings, merge_postings

POSTINGS_STREAM_SCHEMA = schemas.POSTINGS

#: Partitions of a stream's running groups. They are few (cities, months, skills), and each
#: micro-batch opens, saves and writes every partition, however little is in it.
STATE_PARTITIONS = 4
_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def read_postings_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Postings files of ``landing`` as a stream, oldest file first, NaN read as null."""
    raw = (
        spark.readStream.schema(POSTINGS_STREAM_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    return raw.withColumns(
        {
            "salary_lpa": F.when(F.isnan("salary_lpa"), None).otherwise(F.col("salary_lpa")),
            "company_rating": F.when(F.isnan("company_rating"), None).otherwise(F.col("company_rating")),
        }
    )


def _run(stream: DataFrame, checkpoint: str, on_batch, mode: str = "complete") -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
    )
    conf = stream.sparkSession.conf
    usual = conf.get(_PARTITIONS_CONF)
    if mode == "complete":
        conf.set(_PARTITIONS_CONF, min(int(usual), STATE_PARTITIONS))  # a stream keeps the settings that it starts with
    try:
        query = writer.start()
    finally:
        conf.set(_PARTITIONS_CONF, usual)
    query.awaitTermination()
    return query


def stream_city_mart(spark: SparkSession, landing: str, city_costs: DataFrame, checkpoint: str, output: str,
                     files_per_batch: int = 1) -> DataFrame:
    """Keep the city mart current from arriving postings; returns the mart at ``output``.

    The running state is the additive partial sums per (city, tier); after each
    micro-batch the mart is finished from the whole state and replaces the table.
    """
    clean = read_postings_stream(spark, landing, files_per_batch).where(staging.is_clean())
    partials = economics.mart_partials(clean)

    def write(batch: DataFrame, batch_id: int) -> None:
        economics.mart_from_partials(batch, city_costs).write.mode("overwrite").parquet(output)

    _run(partials, checkpoint, write)
    return spark.read.parquet(output)


def stream_monthly_hiring(spark: SparkSession, landing: str, company_cities: DataFrame, city_order: CityOrder,
                          checkpoint: str, output: str, files_per_batch: int = 1) -> DataFrame:
    """Running postings count and mean salary per resolved city and posting month."""
    clean = read_postings_stream(spark, landing, files_per_batch).where(staging.is_clean())
    resolved = with_resolved_city(clean, company_cities, city_order)
    dated = resolved.withColumn("period", month_label(parse_posted_date("date_posted"))).where(
        F.col("period").isNotNull()
    )
    running = dated.groupBy(F.col("resolved_city").alias("city"), "period").agg(
        F.count("job_id").alias("job_count"), F.sum("salary_lpa").alias("_s"), F.count("salary_lpa").alias("_n")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("city", "period", "job_count", (F.col("_s") / F.col("_n")).alias("avg_salary_lpa")).write.mode(
            "overwrite"
        ).parquet(output)

    _run(running, checkpoint, write)
    return spark.read.parquet(output)


def stream_skill_demand(spark: SparkSession, landing: str, checkpoint: str, output: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Running mentions and mean salary per skill over clean postings."""
    clean = read_postings_stream(spark, landing, files_per_batch).where(
        staging.is_clean() & F.col("skills_required").isNotNull()
    )
    mentions = clean.select(F.explode(skill_list_pieces("skills_required")).alias("skill"), "salary_lpa").withColumn(
        "skill", trim_skill("skill")
    )
    running = mentions.groupBy("skill").agg(
        F.count(F.lit(1)).alias("mentions"), F.sum("salary_lpa").alias("_s")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("skill", "mentions", (F.col("_s") / F.col("mentions")).alias("avg_salary_lpa")).write.mode(
            "overwrite"
        ).parquet(output)

    _run(running, checkpoint, write)
    return spark.read.parquet(output)


def stream_upsert_postings(spark: SparkSession, landing: str, checkpoint: str, output: str,
                           files_per_batch: int = 1) -> DataFrame:
    """Merge each micro-batch of arrivals into the current-postings table by job id.

    A micro-batch replayed after a stop is merged again, which changes nothing.
    Returns the current table.
    """
    raw = spark.readStream.schema(POSTINGS_STREAM_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(
        landing
    )
    _run(raw, checkpoint, lambda batch, batch_id: merge_postings(spark, output, batch, f"micro-batch {batch_id}"), mode="append")
    return current_postings(spark, output)


# --- oracles (DuckDB): the final results once every row has arrived -----------

STREAM_MONTHLY_HIRING_SQL = f"""
WITH {staging.CLEAN_CTE}, {RESOLVED_CTE},
d AS (SELECT *, CASE WHEN regexp_full_match(date_posted, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN try_strptime(date_posted, '%Y-%m-%d')::DATE END AS posted FROM resolved)
SELECT resolved_city AS city, strftime(posted, '%Y-%m') AS period, count(job_id) AS job_count,
       avg(salary_lpa) AS avg_salary_lpa
FROM d WHERE posted IS NOT NULL GROUP BY ALL
"""

STREAM_SKILL_DEMAND_SQL = """
SELECT trim(piece, ' ') AS skill, count(*) AS mentions, avg(salary_lpa) AS avg_salary_lpa
FROM (SELECT unnest(CASE WHEN skills_required = '' THEN [''] ELSE string_split(skills_required, ',') END) AS piece,
             salary_lpa
      FROM postings
      WHERE salary_lpa IS NOT NULL AND NOT isnan(salary_lpa) AND city IS NOT NULL AND skills_required IS NOT NULL)
GROUP BY 1
"""
