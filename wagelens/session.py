"""Session helpers: sensible defaults for local runs and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "wagelens") -> SparkSession:
    """A local session for tests and single-machine runs.

    On a cluster, build the session with the cluster's own settings instead; the
    operators only rely on AQE being on (the Spark default) and a UTC session zone.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream progress and written tables.

    Read from ``spark.checkpoint.dir``, else from the context's checkpoint folder.
    When neither is set, a local session gets a fresh temporary folder; on a
    cluster that is an error, since a folder on one machine is not shared.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="wagelens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root; whoever writes there creates the folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
