"""Loading postings that are delivered as CSV files, with malformed records set aside.

Large files are read in parts by many tasks. A quoted field may hold line breaks, so a
part can begin inside a record: the number of quotes before each line tells whether it
does, and only parts with such records are sorted to put them together.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from .ingest import normalized_columns, or_missing
from .warehouse import replace_table, written

_OPTIONS = {"escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1", "columnNameOfCorruptRecord": "_broken"}


def csv_records(spark: SparkSession, source: str) -> DataFrame:
    """The records of all CSV files at ``source`` as received: (file, record, header).

    ``header`` marks the first line of each file. Blank lines between records are left out.
    """
    turns = F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1  # the line opens or closes a field with line breaks
    lines = spark.read.text(source, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("line"),  # fixed by writing the table
        "value",
        turns.alias("turns"),
    )
    lines = written(lines, "csv-lines")

    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "part").agg(F.count_if("turns").alias("inside"), F.min("line").alias("first"))
    parts = parts.withColumn("before", F.coalesce(F.sum("inside").over(earlier), F.lit(0)))
    lines = lines.join(F.broadcast(parts), ["file", "part"]).withColumn("header", (F.col("part") == 0) & (F.col("line") == F.col("first")))
    simple = (F.col("inside") == 0) & (F.col("before") % 2 == 0)

    so_far = Window.partitionBy("file", "part").orderBy("line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = lines.where(~simple).withColumn("count", F.col("before") + F.count_if("turns").over(so_far))
    broken = F.col("turns") | (F.col("count") % 2 == 1)
    # The first and last line of the n-th record with line breaks have the counts 2n - 1 and 2n.
    joined = counted.where(broken).groupBy("file", F.ceil(F.col("count") / 2).alias("n")).agg(
        F.array_sort(F.collect_list(F.struct("part", "line", "value"))).alias("lines"), F.max("header").alias("header")
    )
    joined = joined.select("file", F.array_join("lines.value", "\n").alias("record"), "header")
    whole = lines.where(simple).unionByName(counted.where(~broken).drop("count")).select("file", F.col("value").alias("record"), "header")
    return whole.unionByName(joined).withColumn("record", F.regexp_replace("record", r"\r\z", "")).where("record <> ''")


def _field_names(records: DataFrame) -> list[str]:
    found = records.where("header").select(F.ltrim("record", F.lit("\ufeff")).alias("record")).distinct().limit(2).collect()
    if len(found) > 1:
        raise ValueError(f"the files have different header lines: {found[0].record!r} and {found[1].record!r}")
    names = [name.strip().lower() for name in next(csv.reader([found[0].record]))] if found else schemas.POSTINGS.names
    if missing := set(schemas.POSTINGS.names) - set(names):
        raise ValueError(f"the header line lacks {', '.join(sorted(missing))}")
    return names


def load_postings_files(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load the CSV files at ``source`` into the raw postings table at ``target``, replacing it whole.

    All files need the same header line, with the columns of the table in any order.
    Texts stay as they are, but for missing-value tokens, which become null. A record
    with too few or too many fields, or a value that is not of its column's type, is
    not loaded: ``target`` and ``-rejected`` has it as received, with its file and the
    reason. ``target`` and ``-counts`` has the numbers of loaded and rejected records.
    """
    records = csv_records(spark, source)
    names = _field_names(records)
    schema = ", ".join(f"`{name}` string" for name in [*names, "_broken"])
    fields = F.from_csv("record", schema, _OPTIONS)
    parsed = records.where("not header").select("file", "record", F.inline(F.array(fields)))  # parses a record once, not for each field
    wrong = [
        F.when(or_missing(F.col(field.name)).isNotNull() & F.col(field.name).try_cast(field.dataType).isNull(), F.lit(f"{field.name} is not of type {field.dataType.simpleString()}"))
        for field in schemas.POSTINGS.fields
    ]
    reason = F.coalesce(F.when(F.col("_broken").isNotNull(), F.lit(f"the record does not have {len(names)} fields")), *wrong)
    parsed = parsed.withColumn("reason", reason)
    # A sound record is kept as the table's values, a rejected one as received.
    loaded = F.col("reason").isNull()
    values = parsed.withColumns({name: F.when(loaded, F.col(name)) for name in schemas.POSTINGS.names})
    received = [F.when(~loaded, F.col(name)).alias(name) for name in ("file", "record")]
    parsed = written(values.select(*received, "reason", *normalized_columns(values)), "parsed-postings")

    table = replace_table(parsed.where("reason is null").select(*schemas.POSTINGS.names), target)
    replace_table(parsed.where("reason is not null").select("file", "record", "reason"), f"{target}-rejected")
    replace_table(parsed.agg(F.count_if(F.col("reason").isNull()).alias("loaded"), F.count("reason").alias("rejected")), f"{target}-counts")
    return table
