"""Explaining the city archetypes: a surrogate forest and exact tree Shapley values.

A 50-tree classifier learns the k-means cluster from the unscaled city
features. Each city's class probabilities are then split into per-feature
contributions with the path-dependent tree Shapley value (Lundberg et al.,
"Consistent Individualized Feature Attribution for Tree Ensembles", 2018):
for a set S of known features, a tree's expected output follows the row's
branch at splits on features in S and weighs both branches by their training
cover elsewhere. With four features all 16 sets are enumerated exactly.

The forest's nodes come from its saved form (MLlib's Parquet ``data`` folder);
the forest is small (bounded by the number of cities), so its flattened leaves
travel with the task closure while Spark spreads the rows over tasks.
"""

from __future__ import annotations

import math
import sys
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from .clustering import FEATURES, KEYS

NUM_TREES = 50
SEED = 42
MAX_DEPTH = 30


def surrogate_training_rows(clustered: DataFrame) -> DataFrame:
    rows = clustered.where(F.col("cluster_id").isNotNull())
    rows = rows.select(*KEYS, *[F.col(f).cast("double").alias(f) for f in FEATURES],
                       F.col("cluster_id").cast("double").alias("label"))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def fit_surrogate(clustered: DataFrame, num_trees: int = NUM_TREES, seed: int = SEED) -> RandomForestClassificationModel:
    """A classifier from the unscaled features to the cluster id."""
    forest = RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        numTrees=num_trees,
        maxDepth=MAX_DEPTH,
        featureSubsetStrategy="sqrt",
        seed=seed,
    )
    return forest.fit(surrogate_training_rows(clustered))


def forest_leaves(spark: SparkSession, model_path: str) -> dict:
    """Flatten a saved forest into padded leaf arrays.

    Returns ``feat``, ``thr``, ``left``, ``ratio`` and ``valid`` (leaves x depth)
    describing each leaf's path, ``value`` (leaves x classes, the leaf's class
    shares) and ``trees``.
    """
    nodes = spark.read.parquet(f"{model_path}/data").select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.impurityStats").alias("stats"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("thr"),
    )
    table = nodes.toPandas()
    leaves = []
    trees = 0
    for _, tree in table.groupby("treeID"):
        trees += 1
        by_id = {int(r.id): r for r in tree.itertuples(index=False)}
        stack = [(0, [])]
        while stack:
            node_id, path = stack.pop()
            node = by_id[node_id]
            stats = np.asarray(node.stats, dtype=float)
            if node.left < 0:
                total = stats.sum()
                leaves.append((path, stats / total if total > 0 else stats))
                continue
            cover = stats.sum()
            for child, goes_left in ((int(node.left), True), (int(node.right), False)):
                ccover = np.asarray(by_id[child].stats, dtype=float).sum()
                step = (int(node.feature), float(node.thr[0]), goes_left, ccover / cover if cover > 0 else 0.0)
                stack.append((child, path + [step]))
    depth = max((len(p) for p, _ in leaves), default=0) or 1
    n_classes = max(len(v) for _, v in leaves)
    n = len(leaves)
    feat = np.zeros((n, depth), dtype=np.int64)
    thr = np.zeros((n, depth))
    left = np.zeros((n, depth), dtype=bool)
    ratio = np.ones((n, depth))
    valid = np.zeros((n, depth), dtype=bool)
    value = np.zeros((n, n_classes))
    for i, (path, v) in enumerate(leaves):
        value[i, : len(v)] = v
        for d, (f, t, g, r) in enumerate(path):
            feat[i, d], thr[i, d], left[i, d], ratio[i, d], valid[i, d] = f, t, g, r, True
    return {"feat": feat, "thr": thr, "left": left, "ratio": ratio, "valid": valid, "value": value, "trees": trees}


def coalition_values(x: np.ndarray, leaves: dict, n_features: int) -> np.ndarray:
    """Expected forest output for every feature subset: (rows, 2**features, classes)."""
    feat, thr, left, ratio, valid = leaves["feat"], leaves["thr"], leaves["left"], leaves["ratio"], leaves["valid"]
    # Does each row follow each path step? (rows x leaves x depth)
    xv = x[:, feat]
    follows = (xv <= thr[None]) == left[None]
    out = np.zeros((x.shape[0], 1 << n_features, leaves["value"].shape[1]))
    for s in range(1 << n_features):
        known = ((s >> feat) & 1).astype(bool)
        step = np.where(known[None], follows.astype(float), ratio[None])
        step = np.where(valid[None], step, 1.0)
        weight = step.prod(axis=2)
        out[:, s, :] = weight @ leaves["value"] / leaves["trees"]
    return out


def shapley_from_values(v: np.ndarray, n_features: int) -> np.ndarray:
    """Exact Shapley values (rows, features, classes) from all coalition values."""
    m = n_features
    phi = np.zeros((v.shape[0], m, v.shape[2]))
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for size in range(m):
            w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
            for subset in combinations(others, size):
                s = sum(1 << j for j in subset)
                phi[:, i, :] += w * (v[:, s | (1 << i), :] - v[:, s, :])
    return phi


SHAPLEY_SCHEMA = StructType(
    [
        StructField("city", StringType()),
        StructField("location_tier", StringType()),
        StructField("class_id", IntegerType()),
        StructField("feature", StringType()),
        StructField("phi", DoubleType()),
        StructField("base_value", DoubleType()),
        StructField("probability", DoubleType()),
    ]
)


def shapley_values(clustered: DataFrame, leaves: dict) -> DataFrame:
    """Per clustered row, class and feature: phi, the base value and the class probability."""
    m = len(FEATURES)

    def explain(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[FEATURES].to_numpy(dtype=float)
            v = coalition_values(x, leaves, m)
            phi = shapley_from_values(v, m)
            full = (1 << m) - 1
            rows = []
            for r in range(len(pdf)):
                for c in range(v.shape[2]):
                    for i, f in enumerate(FEATURES):
                        rows.append((pdf["city"].iat[r], pdf["location_tier"].iat[r], c, f,
                                     float(phi[r, i, c]), float(v[r, 0, c]), float(v[r, full, c])))
            yield pd.DataFrame(rows, columns=[f.name for f in SHAPLEY_SCHEMA.fields])

    rows = clustered.where(F.col("cluster_id").isNotNull()).select(
        *KEYS, *[F.col(f).cast("double").alias(f) for f in FEATURES]
    )
    # Ship this module's helpers with the task, so executors need not have the
    # package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    per_class = rows.mapInPandas(explain, SHAPLEY_SCHEMA)
    names = clustered.where(F.col("cluster_id").isNotNull()).select(
        F.col("cluster_id").cast("int").alias("class_id"), "archetype"
    ).distinct()
    return per_class.join(names, "class_id").select(
        *KEYS, "archetype", "feature", "phi", "base_value", "probability"
    )


def shapley_importance(values: DataFrame) -> DataFrame:
    """Mean absolute contribution per archetype and feature (a summary plot's data)."""
    return values.groupBy("archetype", "feature").agg(
        F.avg(F.abs("phi")).alias("mean_abs_phi"), F.count(F.lit(1)).alias("cities")
    )
