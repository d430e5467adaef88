"""Clean a text corpus for training a language model, stage by stage.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before it
kept and ``folder`` holds the tables that a stage may need beside it. All but the last
return the columns of ``documents``; the last returns token ids and the
text that they decode to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagelens.llm.bpe import encode_texts
from wagelens.llm.contamination import without_contamination
from wagelens.llm.lines import without_repeated_lines
from wagelens.llm.near_duplicates import without_near_duplicates
from wagelens.llm.quality import without_low_quality
from wagelens.sources.warehouse import written


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_low_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return encode_texts(docs, decoded=True)


STAGES = [
    ("quality", drop_low_quality),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written as a table before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
