"""Reading and replacing stored tables, as Parquet folders or by name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_location

_ABSENT = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")


def read_if_present(spark: SparkSession, path: str | None) -> DataFrame | None:
    """The stored table at ``path``, or None when no table is there.

    Only a missing table counts as absent; any other failure is raised.
    """
    if not path:
        return None
    try:
        df = spark.read.parquet(path)
        df.schema  # resolve now, so a missing path is reported here
        return df
    except AnalysisException as exc:
        if (exc.getCondition() or "") in _ABSENT or any(tag in str(exc) for tag in _ABSENT):
            return None
        raise


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the whole table at ``path``, replacing any earlier one.

    The write is one overwrite: a rerun after a failure writes the same table.
    Returns the table read back from storage.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table in the shared checkpoint folder, and read back.

    Cuts the lineage: later steps, and reruns after a lost executor, read the
    table instead of computing it again.
    """
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` the whole table called ``name`` in the session's catalog, and return it read back by name.

    The rows are written to a new folder, and only then does the name move to it: readers
    see the old table or the new one, and what a stopped save left behind is never read.
    Folders of earlier tables stay, for readers that are still at work on them.
    """
    spark = df.sparkSession
    path = fresh_location(spark, name.replace("`", "").replace(".", "-"))
    df.write.parquet(path)
    if spark.catalog.tableExists(name):
        if spark.table(name).schema == spark.read.parquet(path).schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        spark.sql(f"DROP TABLE {name}")  # the catalog's entry; the files stay
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    return spark.table(name)
