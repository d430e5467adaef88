"""City archetypes: k-means on standardized city features, named by pay and cost.

The input is the city mart (one row per city and tier), which stays small
whatever the volume of postings. Features are z-scored with the population
standard deviation; k-means runs from ten seeds and keeps the lowest cost.
Clusters are numbered by descending mean salary and named by comparing each
cluster's mean pay and cost with the medians of the cluster means.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .economics import CITY_MART_SQL

FEATURES = ["avg_salary_lpa", "estimated_expenses_lpa", "total_jobs", "avg_company_rating"]
Z_NAMES = ["z_salary", "z_expenses", "z_jobs", "z_rating"]
K = 4
STARTS = 10
SEED = 42
KEYS = ["city", "location_tier"]

# Archetype names, and the order used when the quadrant rule repeats a name.
METRO = "Metro Wealth Hubs"
HIDDEN_GEMS = "High-Yield Hidden Gems"
TRAPS = "Cost-of-Living Traps"
GROWTH = "Budget Growth Zones"
BY_SALARY_RANK = [METRO, HIDDEN_GEMS, TRAPS, GROWTH]


def complete_rows(mart: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    return mart.where(cond)


def standardize_features(mart: DataFrame) -> DataFrame:
    """Z-scores (population deviation) of the four features over complete rows; 0 when constant."""
    rows = complete_rows(mart)
    stats = rows.agg(
        *[F.avg(F.col(f).cast("double")).alias(f"m{i}") for i, f in enumerate(FEATURES)],
        *[F.stddev_pop(F.col(f).cast("double")).alias(f"s{i}") for i, f in enumerate(FEATURES)],
    ).first()
    cols = []
    for i, (f, z) in enumerate(zip(FEATURES, Z_NAMES)):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        if m is None or not s:
            cols.append(F.lit(0.0).alias(z))
        else:
            cols.append(((F.col(f).cast("double") - F.lit(m)) / F.lit(s)).alias(z))
    return rows.select(*KEYS, *cols)


def kmeans_clusters(z: DataFrame, mart: DataFrame, k: int = K, starts: int = STARTS, seed: int = SEED) -> DataFrame:
    """Cluster ids 0..k-1 per row, the best of ``starts`` k-means runs, numbered by
    descending mean salary of the members."""
    distinct_points = z.select(*Z_NAMES).distinct().count()
    if distinct_points < k:
        raise ValueError(f"k-means needs at least {k} distinct rows, got {distinct_points}")
    points = VectorAssembler(inputCols=Z_NAMES, outputCol="features").transform(z).cache()

    def fit(i: int):
        model = KMeans(k=k, seed=seed + i, maxIter=300, tol=1e-12).fit(points)
        return model.summary.trainingCost, i, model

    # The starts are independent Spark jobs; submitting them together lets the
    # scheduler run them side by side. Ties in cost go to the earliest seed.
    with ThreadPoolExecutor(max_workers=min(starts, 4)) as pool:
        fits = list(pool.map(fit, range(starts)))
    best = min(fits, key=lambda f: (f[0], f[1]))[2]
    assigned = best.transform(points).select(*KEYS, F.col("prediction").alias("raw_cluster"))
    points.unpersist()
    with_salary = assigned.join(mart.select(*KEYS, "avg_salary_lpa"), [assigned[c].eqNullSafe(mart[c]) for c in KEYS])
    with_salary = with_salary.select(*[assigned[c] for c in KEYS], "raw_cluster", "avg_salary_lpa")
    order = with_salary.groupBy("raw_cluster").agg(F.avg("avg_salary_lpa").alias("m"))
    order = order.select(
        "raw_cluster", (F.row_number().over(Window.orderBy(F.col("m").desc(), "raw_cluster")) - 1).alias("cluster_id")
    )
    return with_salary.join(order, "raw_cluster").select(*KEYS, F.col("cluster_id").cast("int"))


def cluster_means(members: DataFrame) -> DataFrame:
    """Per cluster: members, unweighted mean salary and mean expenses."""
    return members.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cities"),
        F.avg("avg_salary_lpa").alias("mean_salary"),
        F.avg("estimated_expenses_lpa").alias("mean_expenses"),
    )


def name_archetypes(means: DataFrame) -> DataFrame:
    """Archetype per cluster from its mean pay and cost against the medians of the means.

    A mean at or above the median is high. If the quadrant names repeat, the
    clusters are named by descending mean salary instead.
    """
    med = means.agg(
        F.median("mean_salary").alias("ms"), F.median("mean_expenses").alias("me"), F.count(F.lit(1)).alias("n")
    ).first()
    high_pay = F.col("mean_salary") >= F.lit(med["ms"])
    high_cost = F.col("mean_expenses") >= F.lit(med["me"])
    quadrant = (
        F.when(high_pay & high_cost, F.lit(METRO))
        .when(high_pay, F.lit(HIDDEN_GEMS))
        .when(high_cost, F.lit(TRAPS))
        .otherwise(F.lit(GROWTH))
    )
    named = means.withColumn("_quadrant", quadrant)
    # The cluster-mean table has one row per cluster (four rows).
    all_rows = Window.partitionBy()
    repeats = F.size(F.collect_set("_quadrant").over(all_rows)) < F.count(F.lit(1)).over(all_rows)
    rank = F.row_number().over(Window.orderBy(F.col("mean_salary").desc(), "cluster_id"))
    by_rank = F.element_at(F.array(*[F.lit(n) for n in BY_SALARY_RANK]), rank.cast("int"))
    return named.withColumn("archetype", F.when(repeats, by_rank).otherwise(F.col("_quadrant"))).drop("_quadrant")


def quartile_clusters(mart: DataFrame) -> DataFrame:
    """Stand-in clusters: rows ordered by salary cut into four near-equal groups."""
    rows = mart.where(F.col("avg_salary_lpa").isNotNull() & F.col("estimated_expenses_lpa").isNotNull())
    w = Window.orderBy(
        F.col("avg_salary_lpa").asc(), F.col("city").asc_nulls_last(), F.col("location_tier").asc_nulls_last()
    )
    return rows.withColumn("cluster_id", (F.ntile(K).over(w) - 1).cast("int"))


def name_archetypes_stand_in(mart: DataFrame) -> DataFrame:
    """Archetype naming applied to salary-quartile clusters; fewer than four rows give none."""
    members = quartile_clusters(mart)
    if members.count() < K:
        return members.select(
            *KEYS,
            "cluster_id",
            F.lit(None).cast("double").alias("mean_salary"),
            F.lit(None).cast("double").alias("mean_expenses"),
            F.lit(None).cast("string").alias("archetype"),
        ).where(F.lit(False))
    named = name_archetypes(cluster_means(members))
    return members.join(named.drop("cities"), "cluster_id").select(
        *KEYS, "cluster_id", "mean_salary", "mean_expenses", "archetype"
    )


def cluster_cities(mart: DataFrame, k: int = K, starts: int = STARTS, seed: int = SEED) -> DataFrame:
    """The mart with ``cluster_id`` and ``archetype``; incomplete rows get nulls."""
    z = standardize_features(mart)
    ids = kmeans_clusters(z, mart, k, starts, seed)
    members = mart.join(ids, [mart[c].eqNullSafe(ids[c]) for c in KEYS]).select(mart["*"], ids["cluster_id"])
    names = name_archetypes(cluster_means(members)).select("cluster_id", "archetype")
    labelled = ids.join(names, "cluster_id")
    out = mart.join(labelled, [mart[c].eqNullSafe(labelled[c]) for c in KEYS], "left")
    return out.select(mart["*"], labelled["cluster_id"], labelled["archetype"])


def in_archetype_order(clusters: DataFrame) -> DataFrame:
    """The clusters table sorted by archetype, then city and tier, in one file so that readers find it sorted.

    It has a row per city and tier, however many postings there are.
    """
    order = [F.col(name).asc_nulls_last() for name in ("archetype", "city", "location_tier")]
    return clusters.repartition(1).sortWithinPartitions(*order)


def cluster_profile(clustered: DataFrame) -> DataFrame:
    """Per k-means cluster: cities, mean salary and mean expenses in original units."""
    return cluster_means(clustered.where(F.col("cluster_id").isNotNull())).select(
        F.col("cluster_id").cast("int"), "cities", "mean_salary", "mean_expenses"
    )


# --- oracles (DuckDB) ---------------------------------------------------------

STANDARDIZE_FEATURES_SQL = f"""
WITH mart AS ({CITY_MART_SQL}),
c AS (SELECT * FROM mart WHERE avg_salary_lpa IS NOT NULL AND estimated_expenses_lpa IS NOT NULL
      AND total_jobs IS NOT NULL AND avg_company_rating IS NOT NULL)
SELECT city, location_tier,
  coalesce((avg_salary_lpa - avg(avg_salary_lpa) OVER ()) / nullif(stddev_pop(avg_salary_lpa) OVER (), 0), 0.0) AS z_salary,
  coalesce((estimated_expenses_lpa - avg(estimated_expenses_lpa) OVER ())
           / nullif(stddev_pop(estimated_expenses_lpa) OVER (), 0), 0.0) AS z_expenses,
  coalesce((total_jobs - avg(total_jobs) OVER ()) / nullif(stddev_pop(total_jobs) OVER (), 0), 0.0) AS z_jobs,
  coalesce((avg_company_rating - avg(avg_company_rating) OVER ())
           / nullif(stddev_pop(avg_company_rating) OVER (), 0), 0.0) AS z_rating
FROM c
"""

NAME_ARCHETYPES_STAND_IN_SQL = f"""
WITH mart AS ({CITY_MART_SQL}),
m AS (SELECT city, location_tier, avg_salary_lpa, estimated_expenses_lpa,
             CAST(ntile(4) OVER (ORDER BY avg_salary_lpa, city NULLS LAST, location_tier NULLS LAST) - 1 AS INTEGER)
               AS cluster_id
      FROM mart WHERE avg_salary_lpa IS NOT NULL AND estimated_expenses_lpa IS NOT NULL),
k AS (SELECT cluster_id, avg(avg_salary_lpa) AS mean_salary, avg(estimated_expenses_lpa) AS mean_expenses
      FROM m GROUP BY cluster_id),
q AS (SELECT *, CASE WHEN mean_salary >= (SELECT median(mean_salary) FROM k)
                     THEN CASE WHEN mean_expenses >= (SELECT median(mean_expenses) FROM k)
                               THEN 'Metro Wealth Hubs' ELSE 'High-Yield Hidden Gems' END
                     ELSE CASE WHEN mean_expenses >= (SELECT median(mean_expenses) FROM k)
                               THEN 'Cost-of-Living Traps' ELSE 'Budget Growth Zones' END END AS quadrant,
             row_number() OVER (ORDER BY mean_salary DESC, cluster_id) AS r
      FROM k),
n AS (SELECT cluster_id, mean_salary, mean_expenses,
             CASE WHEN (SELECT count(DISTINCT quadrant) FROM q) < (SELECT count(*) FROM q)
                  THEN ['Metro Wealth Hubs', 'High-Yield Hidden Gems', 'Cost-of-Living Traps',
                        'Budget Growth Zones'][r]
                  ELSE quadrant END AS archetype
      FROM q)
SELECT m.city, m.location_tier, m.cluster_id, n.mean_salary, n.mean_expenses, n.archetype
FROM m JOIN n ON n.cluster_id = m.cluster_id
WHERE (SELECT count(*) FROM m) >= 4
"""
