"""Line deduplication that can be undone document by document.

A line index keeps two tables. The reference table has a row for each line key and
document that holds it: it gives exact counts, and the document that keeps the line.
The other has a cuckoo filter for each shard of the key space, with the keys that
two or more documents hold. Most lines are unique, and the filters spare them the
join with the reference table. Adding and deleting documents changes a filter only
where a key's count passes between one and two.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from ..sources.warehouse import written
from .cuckoo import CuckooFilter

#: Lines whose key has fewer characters always stay.
LEAST_CHARS = 10
#: The key space is cut into at least so many shards, each with a filter of its own.
SHARDS = 64
#: Shards double in number until they hold fewer references than this on average. Lines are tested in groups of at most about so many.
GROUP_ROWS = 500_000

_SPACE = "\t\n\x0b\x0c\r "
_FILTERS = "shard long, filter binary"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    """The hash of a line without white space at its ends and in lower case; null for a short one."""
    plain = F.translate(F.btrim(line, F.lit(_SPACE)), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(plain) >= LEAST_CHARS, F.xxhash64(plain))


def _shard(key: str, shards: int) -> Column:
    return F.pmod(F.col(key), F.lit(shards)).alias("shard")


@F.pandas_udf(ArrayType(BooleanType()))
def _stays(keys: pd.Series, dropped: pd.Series) -> pd.Series:
    """For each line of a document, given by its key (0 for a short line), whether it is not among those to drop."""
    return pd.Series([None if gone is None else ~np.isin(lines, gone) for lines, gone in zip(keys, dropped)])


def references(documents: DataFrame) -> DataFrame:
    """(key, doc_id) for each long enough line key of ``documents(doc_id, text)``, once a document."""
    keys = F.array_distinct(F.filter(F.transform(_lines(F.col("text")), _key), lambda key: key.isNotNull()))
    return documents.where("doc_id is not null").select(F.explode(keys).alias("key"), "doc_id")


def _change_filters(left: pa.Table, right: pa.Table) -> pa.Table:
    """One shard's filter after the keys of ``right`` have entered or left it."""
    held = CuckooFilter.from_bytes(left.column("filter")[0].as_py() if len(left) else None)
    shard = (left if len(left) else right).column("shard")[0]
    keys, enters = right.column("key").to_numpy(), right.column("enters").to_numpy(zero_copy_only=False).astype(bool)
    held.remove(keys[~enters])
    held.add(keys[enters])
    return pa.table({"shard": pa.array([shard.as_py()], pa.int64()), "filter": pa.array([held.to_bytes()], pa.binary())})


def _test_keys(left: pa.Table, right: pa.Table) -> pa.Table:
    """The rows of ``left`` whose key the shard's filter may hold."""
    rows = left.select(["key", "doc_id"])
    if not len(right) or not len(left):
        return rows.slice(0, 0)
    return rows.filter(pa.array(CuckooFilter.from_bytes(right.column("filter")[0].as_py()).found(rows.column("key").to_numpy())))


@dataclass(frozen=True)
class LineIndex:
    """Which documents hold which lines. Adding and deleting give a new index and leave the old one as it was."""

    references: DataFrame
    filters: DataFrame
    shards: int = SHARDS

    @classmethod
    def empty(cls, spark: SparkSession) -> LineIndex:
        return cls(spark.createDataFrame([], "key long, doc_id long"), spark.createDataFrame([], _FILTERS))

    def _with(self, kept: DataFrame, touched: DataFrame) -> LineIndex:
        """The index over the references ``kept``; ``touched`` has the keys whose count may have changed."""
        several = F.min("doc_id") < F.max("doc_id")
        shards = self.shards
        while kept.count() > shards * GROUP_ROWS:
            shards *= 2
        if shards > self.shards:  # a filter cannot be split, but the references have all that it holds
            shared = kept.groupBy("key").agg(several.alias("enters")).where("enters").select(_shard("key", shards), "key", "enters")
            return LineIndex(kept, self._changed(self.filters.limit(0), shared), shards)
        before = self.references.join(touched, "key", "left_semi").groupBy("key").agg(several.alias("was"))
        after = kept.join(touched, "key", "left_semi").groupBy("key").agg(several.alias("is"))
        changed = before.join(after, "key", "full").select(
            _shard("key", shards), "key", F.coalesce("is", F.lit(False)).alias("enters"), F.coalesce("was", F.lit(False)).alias("was")
        ).where("enters <> was").drop("was")
        return LineIndex(kept, self._changed(self.filters, changed), shards)

    @staticmethod
    def _changed(filters: DataFrame, changes: DataFrame) -> DataFrame:
        return written(filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(_change_filters, _FILTERS), "line-filters")

    def add(self, documents: DataFrame) -> LineIndex:
        """Take in ``documents(doc_id, text)``. Documents already there may come again with the same text."""
        new = written(references(documents), "line-references")
        return self._with(self.references.union(new), new.select("key").distinct())

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Forget the documents in ``doc_ids(doc_id)``; lines that they kept go to the next document."""
        gone = self.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi").select("key").distinct()
        kept = written(self.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti").select("key", "doc_id"), "line-references")
        return self._with(kept, gone)

    def deduplicate(self, documents: DataFrame, lines: DataFrame | None = None) -> DataFrame:
        """``documents`` with each shared line left only in the smallest doc_id that holds it.

        Adds ``n_lines``, the lines before, and ``n_dropped``. A null or empty text is one
        empty line. Rows without doc_id keep all their lines. Rows that repeat a doc_id
        count as one document, and lines repeated inside the document that keeps them
        stay. Other columns pass through. ``lines`` may give the documents' references
        where they are known, which saves cutting the texts once more.
        """
        lines = written(references(documents), "document-lines") if lines is None else lines
        lines = lines.select("*", _shard("key", self.shards))
        # A filter is copied only where a frequent line overfills its shard.
        loads = lines.groupBy("shard").agg(F.ceil(F.count("*") / (2 * GROUP_ROWS)).alias("salts"))
        loads = written(loads, "line-loads")
        salted = lines.join(loads, "shard").select("key", "doc_id", "shard", F.pmod(F.xxhash64("doc_id"), "salts").alias("salt"))
        copies = self.filters.join(loads, "shard").select("shard", "filter", F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1)).alias("salt"))
        maybe = salted.groupBy("shard", "salt").cogroup(copies.groupBy("shard", "salt")).applyInArrow(_test_keys, "key long, doc_id long")
        maybe = written(maybe, "shared-lines")
        keepers = self.references.join(maybe.select("key").distinct(), "key", "left_semi").groupBy("key").agg(F.min("doc_id").alias("keeper"))
        keepers = written(keepers, "line-keepers")  # joined as a table, so that Spark can split a line that very many documents hold
        dropped = maybe.join(keepers, "key").where("keeper < doc_id").groupBy("doc_id").agg(F.collect_set("key").alias("_dropped"))

        keys = F.when(F.col("_dropped").isNotNull(), F.transform(_lines(F.col("text")), lambda line: F.coalesce(_key(line), F.lit(0))))
        joined = documents.join(dropped, "doc_id", "left").withColumn("_stays", _stays(keys, "_dropped"))
        stays = lambda _, i: F.get("_stays", i)
        kept = F.when(F.col("_dropped").isNull(), _lines(F.col("text"))).otherwise(F.filter(_lines(F.col("text")), stays))
        joined = joined.withColumn("_kept", kept)
        sizes = {"n_lines": F.size(_lines(F.col("text"))).cast("long"), "n_dropped": (F.size(_lines(F.col("text"))) - F.size("_kept")).cast("long")}
        result = joined.withColumns(sizes).withColumn("text", F.array_join("_kept", "\n"))
        return result.select(*(c for c in documents.columns if c not in sizes), *sizes)


def document_lines(spark, folder: str) -> DataFrame:
    """Line deduplication over all documents of a data folder, with a check sum of what is left of each."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    index = LineIndex.empty(spark).add(documents)
    return index.deduplicate(documents, index.references).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with each line of some length left in one document only. All rows stay."""
    index = LineIndex.empty(documents.sparkSession).add(documents)
    return index.deduplicate(documents, index.references).select(*documents.columns)
