"""The city archetype job and its reports.

``run_city_archetype_job`` rebuilds the mart, reports the best and worst cities
and the best-paid skills, clusters the mart into four named archetypes, stores
the cluster table, fits the surrogate forest and stores Shapley importance. The
report functions reuse the stored cluster table of the same data folder.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clustering, economics, explain, skills
from ..sources.warehouse import replace_table
from .inputs import Inputs
from .store import saved_model, stored_table


def _mart(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return stored_table(spark, "city_mart", folder, lambda: economics.city_mart(i.postings, i.lookups.city_costs))


def city_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The mart with k-means cluster ids and archetype names (stored once per data folder)."""
    mart = _mart(spark, folder)
    return stored_table(spark, "city_clusters", folder, lambda: clustering.in_archetype_order(clustering.cluster_cities(mart)))


def standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scores of the four clustering features per complete mart row."""
    return clustering.standardize_features(_mart(spark, folder))


def kmeans_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """k-means cluster id per complete mart row."""
    return city_clusters(spark, folder).where(F.col("cluster_id").isNotNull()).select(
        "city", "location_tier", "cluster_id"
    )


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per cluster: cities, mean salary and mean expenses."""
    return clustering.cluster_profile(city_clusters(spark, folder))


def archetypes_by_salary_quartile(spark: SparkSession, folder: str) -> DataFrame:
    """Archetype naming on salary-quartile clusters of the mart."""
    return clustering.name_archetypes_stand_in(_mart(spark, folder))


def surrogate_model(spark: SparkSession, folder: str) -> tuple[RandomForestClassificationModel, str]:
    clustered = city_clusters(spark, folder)
    return saved_model(
        spark, "cluster_surrogate", folder, lambda: explain.fit_surrogate(clustered), RandomForestClassificationModel
    )


def surrogate_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The surrogate forest's view of each clustered city: predicted cluster and its probability."""
    model, _ = surrogate_model(spark, folder)
    rows = explain.surrogate_training_rows(city_clusters(spark, folder))
    scored = model.transform(rows)
    return scored.select(
        "city",
        "location_tier",
        F.col("label").cast("int").alias("cluster_id"),
        F.col("prediction").cast("int").alias("predicted_cluster"),
        F.element_at(vector_to_array(F.col("probability")), F.col("label").cast("int") + 1).alias(
            "cluster_probability"
        ),
    )


def shapley_values(spark: SparkSession, folder: str) -> DataFrame:
    """Exact tree Shapley values per clustered city, archetype and feature."""
    _, path = surrogate_model(spark, folder)
    leaves = explain.forest_leaves(spark, path)
    return explain.shapley_values(city_clusters(spark, folder), leaves)


def shapley_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute Shapley value per archetype and feature."""
    return explain.shapley_importance(shapley_values(spark, folder))


def run_city_archetype_job(spark: SparkSession, folder: str, output: str) -> dict[str, DataFrame]:
    """Cluster the mart, store the cluster table and the explanation under ``output``.

    Returns what it stored: the mart, hidden gems, value traps, top skills, the
    cluster table and Shapley importance.
    """
    i = Inputs(spark, folder)
    mart = replace_table(economics.city_mart(i.postings, i.lookups.city_costs), f"{output}/city_mart")
    found = {
        "hidden_gems": economics.hidden_gems(mart),
        "value_traps": economics.value_traps(mart),
        "top_skills": skills.top_skills(skills.paid_skills(i.postings)),
    }
    reports = {"city_mart": mart} | {name: replace_table(df, f"{output}/{name}") for name, df in found.items()}
    clustered = replace_table(clustering.in_archetype_order(clustering.cluster_cities(mart)), f"{output}/city_clusters")
    model = explain.fit_surrogate(clustered)
    model.write().overwrite().save(f"{output}/cluster_surrogate")
    leaves = explain.forest_leaves(spark, f"{output}/cluster_surrogate")
    importance = explain.shapley_importance(explain.shapley_values(clustered, leaves))
    reports["city_clusters"] = clustered
    reports["shapley_importance"] = replace_table(importance, f"{output}/shapley_importance")
    return reports


def city_archetype_table(spark: SparkSession, folder: str) -> DataFrame:
    """Run the archetype job into a fresh folder and return the stored cluster table."""
    from ..session import fresh_location

    return run_city_archetype_job(spark, folder, fresh_location(spark, "archetypes"))["city_clusters"]
