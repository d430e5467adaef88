"""Keep the stored tables and views up to date, under names that SQL users can query.

    raw_salaries         table   postings as loaded
    city_cost_of_living  table   living costs per city
    stg_salaries         view    postings with a salary and a city
    stg_skills           view    a row per skill that a posting asks for
    mart_city_economics  table   pay against living costs per city
    mart_city_clusters   table   the mart with an archetype per city, sorted by archetype
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import SUM_DECIMAL
from ..operators import clustering, economics, salary_model
from ..operators.staging import CLEAN_COLUMNS
from ..session import fresh_location
from ..sources.ingest import normalize_postings
from ..sources.tables import read_table, table_path
from ..sources.warehouse import save_table

#: Each stored object: its kind, and the column that its report adds up.
OBJECTS = {
    "raw_salaries": ("table", "salary_lpa"),
    "city_cost_of_living": ("table", None),
    "stg_salaries": ("view", "salary_lpa"),
    "stg_skills": ("view", None),
    "mart_city_economics": ("table", "avg_salary_lpa"),
    "mart_city_clusters": ("table", "avg_salary_lpa"),
}
_FOREST = "salary_forest"


def _name(database: str, name: str) -> str:
    return f"`{database}`.{name}"


def refresh(spark: SparkSession, folder: str, database: str = "default") -> None:
    """Store all objects anew from the postings and costs in ``folder``, each from those before it.

    The salary forest is fitted anew too; ``stored_salary_forest`` loads it.
    """
    postings = save_table(normalize_postings(spark.read.parquet(table_path(folder, "postings"))), _name(database, "raw_salaries"))
    costs = save_table(read_table(spark, folder, "city_costs"), _name(database, "city_cost_of_living"))
    raw = _name(database, "raw_salaries")
    spark.sql(
        f"CREATE OR REPLACE VIEW {_name(database, 'stg_salaries')} AS "
        f"SELECT {', '.join(CLEAN_COLUMNS)} FROM {raw} WHERE salary_lpa IS NOT NULL AND city IS NOT NULL"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {_name(database, 'stg_skills')} AS "
        f"SELECT job_id, trim(piece) AS skill FROM (SELECT job_id, explode(split(skills_required, ',', -1)) AS piece FROM {raw})"
    )
    mart = save_table(economics.city_mart(postings, costs), _name(database, "mart_city_economics"))
    save_table(clustering.in_archetype_order(clustering.cluster_cities(mart)), _name(database, "mart_city_clusters"))
    path = fresh_location(spark, _FOREST)
    salary_model.fit_salary_model(spark.table(_name(database, "stg_salaries"))).write().save(path)
    spark.sql(f"ALTER TABLE {raw} SET TBLPROPERTIES ('{_FOREST}' = '{path}')")


def stored_salary_forest(spark: SparkSession, database: str = "default") -> PipelineModel:
    """The salary forest that the last refresh fitted."""
    found = spark.sql(f"SHOW TBLPROPERTIES {_name(database, 'raw_salaries')}").where(F.col("key") == _FOREST).first()
    if found is None:
        raise LookupError(f"no salary forest is stored in {database}; run a refresh first")
    return PipelineModel.load(found["value"])


def stored_objects(spark: SparkSession, database: str = "default") -> DataFrame:
    """What each stored object holds, read by its name: rows, and the sum of its salaries where it has any."""
    parts = []
    for name, (kind, salary) in OBJECTS.items():
        total = F.coalesce(F.sum(F.col(salary).cast(SUM_DECIMAL)).cast("double"), F.lit(0.0)) if salary else F.lit(None).cast("double")
        counted = spark.table(_name(database, name)).agg(F.count(F.lit(1)).alias("row_count"), total.alias("salary_total"))
        parts.append(counted.select(F.lit(name).alias("object_name"), F.lit(kind).alias("kind"), "row_count", "salary_total"))
    return reduce(DataFrame.union, parts)


def refreshed_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored tables and views from ``folder`` and report what each holds."""
    refresh(spark, folder)
    return stored_objects(spark)
