"""One spelling for values that differ only in case or outer white space."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from ..sources.warehouse import written

COLUMNS = ("job_title", "company", "industry", "city", "location_tier", "experience_level", "work_mode")
SKILLS = "skills_required"


def spellings(postings: DataFrame) -> DataFrame:
    """Every value of the text columns, and every skill, with the spelling that replaces it.

    Values form a group when they are equal without outer white space and in lower case. A
    group gets its most frequent spelling without that white space; of equally frequent ones
    the first by code point. Returns (column, value, rows, replacement), read from a table.
    """
    named = lambda name, value: F.struct(F.lit(name).alias("column"), value.alias("value"))
    every = F.array(*(named(name, F.col(name)) for name in COLUMNS))
    skills = F.transform(F.split(SKILLS, ",", -1), lambda skill: named(SKILLS, skill))
    every = F.when(F.col(SKILLS).isNull(), every).otherwise(F.concat(every, skills))
    # Equal values are counted before they leave a task, so a frequent one costs a row.
    values = postings.select(F.explode(every).alias("v")).select("v.*").where("value is not null")
    values = values.groupBy("column", "value").agg(F.count("*").alias("rows"))
    values = written(values.withColumn("spelling", strip_ws("value")).withColumn("same", F.lower("spelling")), "values")
    counts = values.groupBy("column", "same", "spelling").agg(F.sum("rows").alias("n"))
    best = counts.groupBy("column", "same").agg(F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("replacement"))
    return written(values.join(best, ["column", "same"]).select("column", "value", "rows", "replacement"), "spellings")


def harmonized(postings: DataFrame, found: DataFrame) -> DataFrame:
    """``postings`` with each value and skill in the spelling that ``found``, from ``spellings``, gives it.

    One row per row. Nulls and other columns stay as they are; skills keep their order,
    empty and repeated ones stay, and a comma alone joins them. Only values that change are
    joined, which Spark broadcasts while they are few.
    """
    changes = found.where("value <> replacement")
    pieces = postings.select(F.col(SKILLS).alias("value")).where("value is not null").distinct()
    pieces = pieces.select("value", F.posexplode(F.split("value", ",", -1)).alias("place", "skill"))
    of_skills = changes.where(F.col("column") == SKILLS).select(F.col("value").alias("skill"), "replacement")
    lists = pieces.join(of_skills, "skill", "left").groupBy("value").agg(
        F.array_sort(F.collect_list(F.struct("place", F.coalesce("replacement", "skill").alias("skill")))).alias("pieces")
    )
    lists = lists.select("value", F.array_join("pieces.skill", ",").alias("replacement")).where("value <> replacement")

    def replaced(df: DataFrame, column: str) -> DataFrame:
        of = lists if column == SKILLS else changes.where(F.col("column") == column).select("value", "replacement")
        joined = df.join(of.toDF(column, "_replacement"), column, "left")
        return joined.withColumn(column, F.coalesce("_replacement", column)).drop("_replacement")

    return reduce(replaced, (*COLUMNS, SKILLS), postings).select(*postings.columns)
