"""Splitting a corpus into shards of nearly equal size by sampled splitters.

Documents are ordered by a hash of their text, so equal texts lie next to each
other. A sample in which a document's chance grows with its size gives boundaries
that cut this order into ranges of about equal bytes. A range that one text's
copies overfill is cut again by document. Running sums inside the ranges, added to
the ranges' totals, then place every document exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.warehouse import written

SAMPLES_PER_RANGE = 100
#: Ranges are made so that each holds about this many bytes, but at least and at most so many of them.
RANGE_BYTES, LEAST_RANGES, MOST_RANGES = 256 << 20, 384, 4096


def _range_of(key: Column, bounds: list[int], first: int = 0) -> Column:
    """The number of ``bounds`` at or below ``key``, by halving them."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    return F.when(key < bounds[middle], _range_of(key, bounds[:middle], first)).otherwise(
        _range_of(key, bounds[middle + 1 :], first + middle + 1)
    )


def assign_shards(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Put every row of ``documents(doc_id, text)`` into one of ``shards`` shards of nearly equal bytes.

    Returns doc_id; ``size``, the UTF-8 bytes of the text plus 8; ``text_crc32``; the
    ``law`` that holds, "bytes"; ``shard``, from 0; ``slot``, the row's place in its shard,
    without gaps; and ``grown_shard``, null, since this law keeps no place when shards are
    added. A null text counts as empty. Copies of a text share a shard unless they
    overfill a range. Rows without doc_id and repeated rows are placed like others, and
    copies that overfill a range are spread row by row.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    rows = written(
        documents.select(
            "doc_id",
            (F.octet_length(data) + 8).cast("long").alias("size"),
            F.crc32(data).alias("text_crc32"),
            F.xxhash64(data).alias("key"),
            F.monotonically_increasing_id().alias("row"),  # fixed by writing the table
        ),
        "document-sizes",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    ranges = int(min(MOST_RANGES, max(LEAST_RANGES, total // RANGE_BYTES)))
    drawn = F.pmod(F.xxhash64("key", "row"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = rows.where(drawn < F.col("size") * (ranges * SAMPLES_PER_RANGE / max(total, 1)))
    cuts = sample.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0]
    rows = rows.withColumn("range", _range_of(F.col("key"), sorted(set(cuts or []))))

    filled = rows.groupBy("range").agg(F.sum("size").alias("bytes"))
    fill = F.col("bytes") * ranges / max(total, 1)
    parts = F.when(fill > 2, F.ceil(fill)).otherwise(1).cast("long")
    rows = rows.join(F.broadcast(filled.select("range", parts.alias("parts"))), "range")  # one row a range: MOST_RANGES at most
    mixed = F.xxhash64("row")
    rows = rows.withColumns(
        {"part": F.pmod(mixed, F.col("parts")), "key": F.when(F.col("parts") > 1, mixed).otherwise(F.col("key"))}
    )
    rows = written(rows.drop("parts", "row"), "ranges")

    # At most MOST_RANGES ranges and about as many parts more: a bounded table for one task.
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("range", "part").agg(F.sum("size").alias("bytes")).select(
        "range", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("offset")
    )
    inside = Window.partitionBy("range", "part").orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.col("offset") + F.sum("size").over(inside)
    rows = rows.join(F.broadcast(offsets), ["range", "part"]).withColumn(
        "shard", F.least(F.lit(shards - 1), F.floor((end - 1) * shards / max(total, 1))).cast("int")
    )
    rows = written(rows.drop("offset"), "shards")

    piece = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = rows.groupBy("shard", "range", "part").agg(F.count("*").alias("n")).select(
        "shard", "range", "part", F.coalesce(F.sum("n").over(piece), F.lit(0)).alias("first")
    )
    order = Window.partitionBy("shard", "range", "part").orderBy("key", "doc_id")
    return rows.join(F.broadcast(firsts), ["shard", "range", "part"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("first") + F.row_number().over(order) - 1).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark, folder: str) -> DataFrame:
    """24 shards of nearly equal bytes for all documents of a data folder."""
    return assign_shards(spark.read.parquet(f"{folder}/documents.parquet"))
