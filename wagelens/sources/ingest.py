"""Loading the raw postings feed: declared types, lower-case names, missing-value tokens.

The feed comes as Parquet; see ``delivered`` for CSV files. Column names are
lower-cased, every column is cast to its declared type by name, string values
that are missing-value tokens become null, and NaN numbers become null. Nothing
else is changed: no trimming, no case change, no dropped or added rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from .. import schemas
from .tables import table_path
from .warehouse import replace_table

# Text values read as missing, as common CSV readers do by default.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]


def or_missing(text: Column) -> Column:
    """``text``, or null where it is a missing-value token."""
    return F.when(~F.array_contains(F.array(*[F.lit(t) for t in MISSING_TOKENS]), text), text)


def normalized_columns(df: DataFrame) -> list[Column]:
    """The columns of the postings table from those of ``df``: missing-value tokens nulled, cast to the declared types."""
    cols = []
    for field in schemas.POSTINGS.fields:
        c = F.col(field.name)
        source_type = df.schema[field.name].dataType
        if isinstance(source_type, StringType):
            c = or_missing(c)
        c = c.cast(field.dataType)
        if isinstance(field.dataType, DoubleType):
            c = F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
        cols.append(c.alias(field.name))
    return cols


def normalize_postings(raw: DataFrame) -> DataFrame:
    """Lower-case names, null the missing-value tokens, cast to the declared schema."""
    df = raw.toDF(*[c.lower() for c in raw.columns])
    return df.select(*normalized_columns(df))


def ingest_postings(spark: SparkSession, source: str, target: str) -> tuple[DataFrame, dict]:
    """Load the feed at ``source`` into the raw postings table at ``target``, replacing it whole.

    Returns the written table and its row and column counts.
    """
    table = replace_table(normalize_postings(spark.read.parquet(source)), target)
    return table, {"rows": table.count(), "columns": len(table.columns)}


def table_profile(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Row count, column count and lower-case column names of each named table."""
    parts = []
    for name in names:
        df = spark.read.parquet(table_path(folder, name))
        cols = [c.lower() for c in df.columns]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(cols)).cast("int").alias("column_count"),
                F.array(*[F.lit(c) for c in cols]).alias("column_names"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _token_null(col: str) -> str:
    listed = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    return f"CASE WHEN {col} IN ({listed}) THEN NULL ELSE {col} END AS {col}"


# Oracle (DuckDB) for the ingested raw postings table.
INGEST_POSTINGS_SQL = f"""
SELECT {_token_null('job_id')}, {_token_null('job_title')}, {_token_null('company')}, {_token_null('industry')},
       {_token_null('city')}, {_token_null('location_tier')}, {_token_null('experience_level')},
       {_token_null('work_mode')},
       CASE WHEN isnan(salary_lpa) THEN NULL ELSE salary_lpa END AS salary_lpa,
       CASE WHEN isnan(company_rating) THEN NULL ELSE company_rating END AS company_rating,
       {_token_null('date_posted')}, {_token_null('skills_required')}, ingested_at
FROM postings
"""
