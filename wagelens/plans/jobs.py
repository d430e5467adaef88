"""Table-building jobs: ingest, validate, build the mart, start the dashboard, merge arrivals.

Each job writes whole tables (one overwrite per table), so rerunning a job after
a failure yields the same tables. Output locations are parameters; the
registered reports write into a fresh folder under the checkpoint root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import economics, harmonize, heavy_hitters, history, staging
from ..schemas import TABLES
from ..session import fresh_location
from ..sources.ingest import ingest_postings, table_profile
from ..sources.tables import nan_to_null, table_path
from ..sources.warehouse import read_if_present, replace_table
from .inputs import Inputs
from .store import stored_table
from .upsert import run_upsert_job

INPUT_TABLES = list(TABLES)


def ingested_postings(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the postings feed of ``folder`` into a raw postings table and return it.

    The table's row and column counts are stored beside it, under its name and ``-counts``.
    """
    target = target or f"{fresh_location(spark, 'raw_postings')}/postings"
    table, counts = ingest_postings(spark, table_path(folder, "postings"), target)
    replace_table(spark.createDataFrame([(counts["rows"], counts["columns"])], "row_count long, column_count int"), f"{target}-counts")
    return table


def input_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column count and column names of every input table."""
    return table_profile(spark, folder, INPUT_TABLES)


def run_validation_job(spark: SparkSession, folder: str, output: str) -> tuple[DataFrame, DataFrame]:
    """Split raw postings: rejected rows with reasons to ``output/quarantine``, clean rows
    to ``output/clean_postings``, and from those the mart to ``output/city_mart``.
    Returns (clean, quarantined) as written."""
    i = Inputs(spark, folder)
    clean, rejected = staging.split_valid(i.raw_postings)
    clean = replace_table(clean, f"{output}/clean_postings")
    replace_table(economics.city_mart(clean.withColumn("company_rating", nan_to_null("company_rating")), i.lookups.city_costs), f"{output}/city_mart")
    return clean, replace_table(rejected, f"{output}/quarantine")


def city_mart_table(spark: SparkSession, folder: str) -> DataFrame:
    """Run the mart job into a fresh folder and return the written mart."""
    return run_mart_job(spark, folder, fresh_location(spark, "mart"))


def quarantine_table(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table written by the validation job."""
    _, rejected = run_validation_job(spark, folder, fresh_location(spark, "validation"))
    return rejected


def run_mart_job(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Rebuild the city economics mart at ``output/city_mart`` (replaced whole).

    The staging tables stay open to SQL in this session, as the views
    ``clean_postings`` and ``skill_mentions``.
    """
    i = Inputs(spark, folder)
    i.clean.createOrReplaceTempView("clean_postings")
    staging.explode_skills(i.postings).createOrReplaceTempView("skill_mentions")
    return replace_table(economics.city_mart(i.postings, i.lookups.city_costs), f"{output}/city_mart")


def mart_history_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the mart of every month's end to ``output`` (replaced whole; a fresh folder if not given) and return it."""
    i = Inputs(spark, folder)
    return replace_table(history.mart_history(i.raw_postings, i.lookups.city_costs), output or fresh_location(spark, "mart_history"))


@dataclass
class WorkingSet:
    """What the dashboard works with: the city table, and clean postings and skill facts as stored tables."""

    city_table: DataFrame
    clean: DataFrame
    skill_facts: DataFrame
    from_stored_clusters: bool


def load_working_set(spark: SparkSession, folder: str, clusters_table: str | None = None) -> WorkingSet:
    """Use the stored city clusters table when present; otherwise derive the city table
    from postings with a two-way median split. Only a missing table triggers the
    fallback; any other error is raised. Clean postings and skill facts are stored when
    first asked for, and later requests, also of other sessions, read them until the data
    files change."""
    i = Inputs(spark, folder)
    stored = read_if_present(spark, clusters_table or table_path(folder, "city_clusters"))
    city_table = stored if stored is not None else i.start_table
    clean = stored_table(spark, "clean-postings", folder, lambda: i.clean)
    facts = stored_table(spark, "skill-facts", folder, lambda: staging.skill_facts(i.postings))
    return WorkingSet(city_table, clean, facts, stored is not None)


def dashboard_start(spark: SparkSession, folder: str) -> DataFrame:
    """Store the dashboard's working set for the data in ``folder``, and return its start-up city table."""
    return load_working_set(spark, folder).city_table


def approx_top_demand_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate most-mentioned skills across all postings, with bounded count error."""
    mentions = staging.explode_skills(Inputs(spark, folder).postings)
    return heavy_hitters.heavy_hitters(mentions, "skill")


def current_postings_table(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the raw postings year by year of arrival into a fresh current-postings table."""
    arrivals = Inputs(spark, folder).raw_postings
    return run_upsert_job(spark, arrivals, fresh_location(spark, "current_postings"), grain="year")


def run_harmonize_job(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write the postings with one spelling per value to ``output/postings``, and what was merged to ``output/merged_spellings``."""
    postings = Inputs(spark, folder).raw_postings
    found = harmonize.spellings(postings)
    replace_table(found.where("value <> replacement"), f"{output}/merged_spellings")
    return replace_table(harmonize.harmonized(postings, found), f"{output}/postings")


def harmonized_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The postings of ``folder`` without spelling variants, as the job wrote them."""
    return run_harmonize_job(spark, folder, fresh_location(spark, "harmonized"))
