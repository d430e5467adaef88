"""Near-duplicate documents by HyperMinHash sketches.

A document's set holds its distinct runs of five words. Two documents are linked
when their sets' Jaccard similarity reaches a threshold; linked documents form
groups, and the smallest ``doc_id`` of each group is kept.

1. Equal sets are one class from the start, however many documents share it.
2. A sketch splits the hash range into ``REGISTERS`` buckets and keeps each
   bucket's smallest hash as 16 bits: its leading zeros and ten mantissa bits.
   Bands of registers are hashed; classes that agree in a band become neighbours.
   Each member of a band is tied to the band's smallest class only, so a band of
   n classes costs n rows.
3. Neighbourhoods (connected bands) are cut into blocks of bounded size, and every
   pair of blocks is compared in a task of its own: similarity is first estimated
   from the sketches, corrected for registers that agree by chance, and what may
   reach the threshold is confirmed on the full sets. A task returns only links
   that join what it had not yet joined, so copies never expand into all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.warehouse import written
from .components import connected_components
from .rows import ROW, with_row_keys, without_rows
from .words import mix, shingle_set

REGISTERS = 256
MANTISSA_BITS = 10
EMPTY = np.uint16(0xFFFF)
#: Chance that a pair exactly at the threshold agrees in no band.
MISS = 1e-5
#: A block holds at most about so many classes, and so many shingles.
BLOCK_CLASSES, BLOCK_SHINGLES = 1000, 1_000_000

_STARTS = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(56)
#: For each bucket an order of all buckets, the same on every machine: an empty bucket copies the first filled one.
_ORDER = mix(np.arange(REGISTERS * REGISTERS, dtype=np.uint64)).reshape(REGISTERS, REGISTERS)


def rows_per_band(threshold: float) -> int:
    """The most registers a band can have while a pair at ``threshold`` is missed with chance ``MISS`` at most."""
    fits = [r for r in range(1, 17) if (1 - threshold**r) ** (REGISTERS // r) <= MISS]
    return max(fits, default=1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One register per bucket of the hash range: its smallest hash in 16 bits, or ``EMPTY``."""
    first = np.searchsorted(shingles, _STARTS)
    low = shingles[np.minimum(first, len(shingles) - 1)]
    filled = (first < len(shingles)) & (low >> np.uint64(56) == np.arange(REGISTERS, dtype=np.uint64))
    mantissa, exponent = np.frexp((low << np.uint64(8)).astype(np.float64) + 1)
    zeros = np.clip(64 - exponent, 0, 62).astype(np.uint16)
    bits = ((mantissa - 0.5) * (2 << MANTISSA_BITS)).astype(np.uint16)
    return np.where(filled, (zeros << np.uint16(MANTISSA_BITS)) | bits, EMPTY)


def bands(registers: np.ndarray, rows: int) -> np.ndarray:
    """A hash for each run of ``rows`` registers; empty registers first copy a filled one."""
    filled = np.flatnonzero(registers != EMPTY)
    empty = np.flatnonzero(registers == EMPTY)
    whole = registers.astype(np.uint64)
    if len(empty):
        whole[empty] = whole[filled[_ORDER[np.ix_(empty, filled)].argmin(axis=1)]]
    table = whole[: REGISTERS // rows * rows].reshape(-1, rows)
    hashes = np.arange(1, len(table) + 1, dtype=np.uint64)
    for i in range(rows):
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + table[:, i])
    return hashes.view(np.int64)


def estimated_similarity(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> tuple:
    """Jaccard estimates of a sketch against the rows of ``others``, and the registers each rests on.

    Different smallest hashes agree in their 16 bits with a chance of about
    0.17 / 2^MANTISSA_BITS for sets of equal size, and less for unequal ones;
    that share is taken out again.
    """
    used = ((one != EMPTY) | (others != EMPTY)).sum(axis=1)
    equal = ((one == others) & (one != EMPTY)).sum(axis=1)
    ratio = size / sizes
    chance = 0.17 / (1 << MANTISSA_BITS) * 4 * ratio / (1 + ratio) ** 2
    return (equal / used - chance) / (1 - chance), used


def joining_links(sets: list[np.ndarray], left: np.ndarray, threshold: float) -> Iterator[tuple[int, int]]:
    """Confirmed links that join ``sets``; every link left out lies inside what the others have joined.

    ``left`` marks one side of a comparison of two blocks; where all are marked,
    all pairs count.
    """
    percent = round(100 * threshold)
    sizes = np.array([len(s) for s in sets])
    sketches = np.stack([sketch(s) for s in sets])
    group = np.arange(len(sets))
    everyone = bool(left.all())
    for i in np.flatnonzero(left):
        rest = np.arange(i + 1, len(sets)) if everyone else np.flatnonzero(~left)
        fits = 100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])
        rest = rest[fits & (group[rest] != group[i])]
        if not len(rest):
            continue
        likely, used = estimated_similarity(sketches[i], sketches[rest], sizes[i], sizes[rest])
        margin = 5 * math.sqrt(threshold * (1 - threshold)) / np.sqrt(used)
        order = np.argsort(-likely, kind="stable")
        for j in rest[order[likely[order] >= (threshold - margin)[order]]]:
            if group[i] == group[j]:
                continue
            small, large = sorted((sets[i], sets[j]), key=len)
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            shared = int(np.count_nonzero(large[at] == small))
            if 100 * shared >= percent * (len(small) + len(large) - shared):
                group[group == group[j]] = group[i]
                yield int(i), int(j)


def _fingerprints(rows: int):
    """Per document: its set's size and hash, and the band hashes of its sketch."""

    def run(batches):
        for batch in batches:
            sizes, keys, band_lists = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py() or b"")
                sizes.append(len(shingles))
                keys.append(set_hash(shingles) if len(shingles) else None)
                band_lists.append(bands(sketch(shingles), rows) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(band_lists, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )

    return run


def set_hash(shingles: np.ndarray) -> int:
    """One 64-bit hash of a whole set."""
    total = mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)
    return int(mix(np.array([total]))[:1].view(np.int64)[0])


def _compare_blocks(threshold: float):
    """Links of each pair of blocks; a partition holds whole pairs, one after the other."""

    def links(pair: list[tuple[int, bool, bytes]]) -> list[tuple[int, int]]:
        seen = {}
        for key, on_left, text in pair:
            if key not in seen:
                shingles = shingle_set(text)
                if set_hash(shingles) == key:  # else another document under the same doc_id
                    seen[key] = shingles, on_left
        if len(seen) < 2:
            return []
        keys = list(seen)
        left = np.array([on_left for _, on_left in seen.values()])
        if not left.any():
            return []
        return [(keys[i], keys[j]) for i, j in joining_links([s for s, _ in seen.values()], left, threshold)]

    def run(batches):
        current, members = None, []
        for batch in batches:
            found = []
            for pair, key, on_left, text in zip(*(batch.column(c).to_pylist() for c in ("pair", "set_key", "on_left", "text"))):
                if pair != current:
                    found += links(members)
                    current, members = pair, []
                members.append((key, on_left, text))
            yield _link_batch(found)
        yield _link_batch(links(members))

    return run


def _link_batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def _block_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Send each class of ``members(set_key, cloud, n_shingles, ...)`` to all pairs of blocks it belongs to.

    A small neighbourhood is one block, compared with itself. A large one is cut
    by set size, in steps so wide that only equal and adjacent steps can reach the
    threshold, and each step into parts of bounded size.
    """
    many = (F.col("classes") > BLOCK_CLASSES) | (F.col("shingles") > BLOCK_SHINGLES)
    whole = members.groupBy("cloud").agg(F.count("*").alias("classes"), F.sum("n_shingles").alias("shingles"))
    members = members.join(whole.select("cloud", many.alias("large")), "cloud")
    members = members.withColumn(
        "step", F.when(F.col("large"), F.floor(F.log("n_shingles") / -math.log(threshold))).otherwise(F.lit(0))
    )
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_CLASSES, F.sum("n_shingles") / BLOCK_SHINGLES))
    steps = members.groupBy("cloud", "step").agg(F.when(F.first("large"), parts).otherwise(1).cast("long").alias("parts"))
    steps = written(steps, "steps")
    below = steps.select("cloud", (F.col("step") + 1).alias("step"), F.col("parts").alias("parts_below"))
    above = steps.select("cloud", (F.col("step") - 1).alias("step"), F.col("parts").alias("parts_above"))
    members = members.join(steps.join(below, ["cloud", "step"], "left").join(above, ["cloud", "step"], "left"), ["cloud", "step"])
    part = F.pmod(F.xxhash64("set_key"), F.col("parts"))
    pair = lambda first, i, second, j: F.struct(first.alias("s"), i.alias("i"), second.alias("t"), j.alias("j"))
    side = lambda where, on_left: F.struct(where.alias("at"), on_left.alias("on_left"))
    upto = lambda n: F.when(n > 0, F.sequence(F.lit(0).cast("long"), n - 1)).otherwise(F.array().cast("array<long>"))
    here, step = F.col("part"), F.col("step")
    return (
        members.withColumn("part", part)
        .withColumn(
            "to",
            F.explode(
                F.concat(
                    F.transform(upto(F.col("parts")), lambda k: side(pair(step, F.least(here, k), step, F.greatest(here, k)), here <= k)),
                    F.transform(upto(F.coalesce("parts_above", F.lit(0).cast("long"))), lambda k: side(pair(step, here, step + 1, k), F.lit(True))),
                    F.transform(upto(F.coalesce("parts_below", F.lit(0).cast("long"))), lambda k: side(pair(step - 1, k, step, here), F.lit(False))),
                )
            ),
        )
        .select(F.xxhash64("cloud", "to.at").alias("pair"), "set_key", "to.on_left", "doc_id")
    )


def near_duplicate_groups(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Group the documents of ``documents(doc_id, text)`` whose word sets are similar.

    Returns one row per input row: ``doc_id``; ``n_shingles``, the size of its set;
    ``component_id``, the smallest doc_id that links lead to, itself included; and
    ``kept``, true where the two are equal. ``threshold`` counts in hundredths.

    A null or empty text, or one of white space, has an empty set and is linked
    with nothing. A row without doc_id is linked with nothing, has no component and
    is kept. Rows that repeat a doc_id are compared each by its own text. Other
    columns are not read.
    """
    rows = rows_per_band(threshold)
    prints = written(
        documents.select("doc_id", F.col("text").cast("binary").alias("text"))
        .mapInArrow(_fingerprints(rows), "doc_id long, n_shingles long, set_key long, bands array<long>"),
        "fingerprints",
    )
    known = prints.where("doc_id is not null and set_key is not null")
    classes = written(
        known.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")),
        "classes",
    )
    in_bands = classes.select("set_key", F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).where("low <> high")
    ties = in_bands.join(shared, "band").select(F.col("set_key").alias("a"), F.col("low").alias("b"))
    clouds = connected_components(ties).toDF("set_key", "cloud")

    members = written(clouds.join(classes.drop("bands"), "set_key"), "members")
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    compared = (
        _block_pairs(members, threshold)
        .join(texts, "doc_id")
        .repartition("pair")
        .sortWithinPartitions("pair")
        .select("pair", "set_key", "on_left", "text")
        .mapInArrow(_compare_blocks(threshold), "a long, b long")
    )
    groups = connected_components(compared).toDF("set_key", "linked")

    # Tables are written between the joins, so that Spark can split a group with very many members.
    first = classes.select("set_key", "doc_id")
    lowest = written(groups.join(first, "set_key").groupBy("linked").agg(F.min("doc_id").alias("lowest")), "lowest")
    in_groups = groups.join(lowest, "linked").select("set_key", "lowest")
    components = first.join(in_groups, "set_key", "left").select("set_key", F.coalesce("lowest", "doc_id").alias("lowest"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("lowest", "doc_id"))
    return prints.drop("bands").join(written(components, "components"), "set_key", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Groups of near copies among all documents of a data folder, at a similarity of 0.85 or more."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), threshold=0.85)


def without_near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``documents`` with one row of each group of near copies, whether ids are missing or repeated or not."""
    keyed = with_row_keys(documents)
    groups = near_duplicate_groups(keyed.select(F.col(ROW).alias("doc_id"), "text"), threshold)
    return without_rows(keyed, groups.where(~F.col("kept")).select(F.col("doc_id").alias(ROW)))
