"""A Merkle manifest of a corpus: one digest that stands for every document, and proofs that lead to it.

Every document is a leaf. The leaves of a source, in order of doc_id, form a tree in which
each run of three nodes has a parent; the roots of all sources, in order of source, form one
more. A digest is the lower-case hex SHA-256 of what it covers, digests as hex text.

Trees are built and read in blocks: six levels over at most 729 neighbouring nodes, stored
as one record that leads from each digest to its children. A tree of a billion documents is
four blocks high. Proofs descend from the root, block by block: the digits of a leaf's rank
choose the child at each level, the children not chosen are collected, and each block's part
of the path is turned around to lead upwards. No task holds more than one block and its leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.numbering import numbered
from ..sources.warehouse import written

RUN, LEVELS = 3, 6
BLOCK = RUN**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])
_BLOCKS = "tree long, block long, total long, levels long, top string, children map<string,array<string>>"
_PATH = "path array<struct<left:string,right:string>>"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(text: Column) -> Column:
    """The digest of a document with this text: of each field ``-`` if it is null, else its UTF-8 bytes, a colon and the value."""
    values = [text if name == "text" else F.col(name).cast("string") for name in FIELDS]
    framed = [F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")) for value in values]
    return F.sha2(F.concat(*framed).cast("binary"), 256)


def height(nodes: int) -> int:
    """How many levels of parents lie over so many nodes."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // RUN), levels + 1
    return levels


def _build_block(nodes: pa.Table) -> pa.Table:
    """The record of one block: its top digest, and the children of each digest inside it."""
    nodes = nodes.sort_by("place")
    tree, place, total = (nodes.column(name)[0].as_py() for name in ("tree", "place", "total"))
    level, children, levels = nodes.column("digest").to_pylist(), {}, min(LEVELS, height(total))
    for _ in range(levels):
        runs = [level[i : i + RUN] for i in range(0, len(level), RUN)]
        level = [digest(*run) for run in runs]
        children.update(zip(level, runs))
    kinds = {"tree": pa.int64(), "block": pa.int64(), "total": pa.int64(), "levels": pa.int64(), "top": pa.string(), "children": pa.map_(pa.string(), pa.list_(pa.string()))}
    row = tree, place // BLOCK, -(-total // BLOCK), levels, level[0], list(children.items())
    return pa.table({name: pa.array([value], kind) for (name, kind), value in zip(kinds.items(), row)})


def build_trees(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """Trees over ``nodes(tree, place, total, digest)``, where ``total`` counts a tree's nodes and is at most ``largest``.

    Returns the tables of blocks, lowest first. A tree ends where its ``total`` of blocks
    is one; the top of that block is its root.
    """
    tables = []
    while True:
        blocks = written(nodes.groupBy("tree", F.floor(F.col("place") / BLOCK)).applyInArrow(_build_block, _BLOCKS), "manifest-blocks")
        tables.append(blocks)
        if largest <= BLOCK:
            return tables
        largest = -(-largest // BLOCK)
        nodes = blocks.where("total > 1").select("tree", F.col("block").alias("place"), "total", F.col("top").alias("digest"))


def roots(tables: list[DataFrame]) -> DataFrame:
    """(tree, root) of all trees."""
    found = [blocks.where("total = 1").select("tree", F.col("top").alias("root")) for blocks in tables]
    return reduce(DataFrame.union, found)


def _descend(block: dict, place: int) -> list[dict]:
    """What stands left and right of the path from the node at ``place`` up to the block's top, a step for each level."""
    node, steps = block["top"], []
    for level in reversed(range(block["levels"])):
        run, digit = block["children"][node], place // RUN**level % RUN
        steps.append({"left": "".join(run[:digit]), "right": "".join(run[digit + 1 :])})
        node = run[digit]
    return steps[::-1] + block["path"]


def _block(row: dict) -> dict:
    return row | {"children": dict(row["children"])}


def _descend_to_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The paths of all nodes at the foot of each block."""
    for batch in batches:
        for i in range(len(batch)):
            block = _block(batch.slice(i, 1).to_pylist()[0])
            nodes = [block["top"]]
            for _ in range(block["levels"]):
                nodes = [child for node in nodes for child in block["children"][node]]
            places = range(block["block"] * BLOCK, block["block"] * BLOCK + len(nodes))
            columns = pa.array([block["tree"]] * len(nodes), pa.int64()), pa.array(places, pa.int64()), pa.array([_descend(block, place) for place in places], pa.list_(_STEP))
            yield pa.RecordBatch.from_arrays(list(columns), ["tree", "place", "path"])


def _descend_to_leaves(leaves: pa.Table, block: pa.Table) -> pa.Table:
    """``leaves`` of one block with their paths."""
    if not len(leaves):
        return leaves.append_column("path", pa.array([], pa.list_(_STEP)))
    found = _block(block.to_pylist()[0])
    return leaves.append_column("path", pa.array([_descend(found, place) for place in leaves.column("place").to_pylist()], pa.list_(_STEP)))


def lowest_with_paths(tables: list[DataFrame], base: DataFrame) -> DataFrame:
    """The lowest table of blocks with the path of each block's top, where ``base(tree, path)`` has that of each tree's root."""
    above = None
    for blocks in reversed(tables):
        found = blocks.where("total = 1").join(base, "tree")
        if above is not None:
            found = found.unionByName(blocks.where("total > 1").join(above.withColumnRenamed("place", "block"), ["tree", "block"]))
        found = written(found, "manifest-paths")
        above = found.mapInArrow(_descend_to_all, f"tree long, place long, {_PATH}")
    return found


def document_proofs(documents: DataFrame, received: str = "text") -> DataFrame:
    """Build the manifest of ``documents`` and check the texts in the column ``received`` against it.

    Needs the columns of ``FIELDS``; ``received`` names the column with each document's text
    as it is in some copy of the corpus. Returns a row per input row: doc_id; ``leaf``,
    ``subroot`` and ``root``, the digests of the document, its source and the corpus;
    ``path``, what stands left and right of the document's path at each level, from the leaf
    up; ``folded_root``, which follows from the received text and the path; and
    ``verified``, whether it is the root.

    Nulls are told apart from empty values. Rows without doc_id come first in their source,
    and rows without source form the first tree. Rows that repeat a doc_id are leaves each,
    in order of their digests. An empty table has no rows. Other columns are not read.
    """
    leaves = documents.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), leaf_digest(F.col("text")).alias("digest"), leaf_digest(F.col(received)).alias("received")
    )
    order = F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("digest")
    leaves = numbered(written(leaves, "leaves"), *order)
    sources = written(leaves.groupBy("source").agg(F.min("position").alias("tree"), F.count("*").alias("total")), "manifest-sources")
    same = leaves["source"].eqNullSafe(sources["source"])
    leaves = leaves.join(sources, same).select("tree", (F.col("position") - F.col("tree")).alias("place"), "total", "doc_id", "digest", "received")
    leaves = written(leaves, "placed-leaves")
    found = sources.agg(F.count("*").alias("sources"), F.max("total").alias("largest")).first()

    trees = build_trees(leaves.select("tree", "place", "total", "digest"), found["largest"] or 0)
    subroots = written(roots(trees), "subroots")  # trees are numbered in order of source
    tops = numbered(subroots, "tree", name="place").select(F.lit(0).cast("long").alias("tree"), "place", F.lit(found["sources"]).alias("total"), F.col("root").alias("digest"), F.col("tree").alias("below"))
    top = build_trees(tops.drop("below"), found["sources"])
    root = (roots(top).first() or {"root": None})["root"]

    start = documents.sparkSession.createDataFrame([(0, [])], f"tree long, {_PATH}")
    above = lowest_with_paths(top, start).mapInArrow(_descend_to_all, f"tree long, place long, {_PATH}")
    base = above.join(tops.select("place", "below"), "place").select(F.col("below").alias("tree"), "path")
    blocks = lowest_with_paths(trees, base)

    leaves = leaves.drop("total").withColumn("block", F.floor(F.col("place") / BLOCK))
    paths = leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        _descend_to_leaves, f"tree long, place long, doc_id long, digest string, received string, block long, {_PATH}"
    )
    folded = F.aggregate("path", F.col("received"), lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]).cast("binary"), 256))
    return paths.join(subroots.withColumnRenamed("root", "subroot"), "tree").withColumn("folded_root", folded).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(root).cast("string").alias("root"), "path", "folded_root", (F.col("folded_root") == root).alias("verified")
    )


def proof_digests(documents: DataFrame, received: str = "text") -> DataFrame:
    """``document_proofs`` with ``proof_sha256``, one digest over all that is in a path, in place of the path."""
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    return document_proofs(documents, received).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"), "folded_root", "verified"
    )
