"""Hard negatives for contrastive training: close vectors of another label.

Vectors become integers, so all scores are exact. Anchors and candidates are dealt into
blocks of bounded size, and each pair of blocks is a task group in which Strassen's
recursive multiplication gives the scores of a tile. A first pass over the pairs finds
the positives of each anchor. A second one finds, for each positive, the best negatives
in the window of scores that it sets. What the blocks find is merged by heaps.
"""

from __future__ import annotations

import heapq
import math
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.warehouse import written

#: A component x becomes floor(SCALE * x).
SCALE = 256
#: A block holds about so many components, whatever the length of the vectors.
ANCHOR_VALUES, CANDIDATE_VALUES = 1 << 20, 1 << 18
#: Anchors multiplied at once, and the side from which a product is no longer split.
TILE, LEAF = 256, 32


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of two integer arrays by Strassen's seven products of halves; odd sides are padded with zeros."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, k, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * j), dtype=a.dtype)
    out[:i, :j] = m1 + m4 - m5 + m7
    out[:i, j:] = m3 + m5
    out[i:, :j] = m2 + m4
    out[i:, j:] = m1 - m2 + m3 + m6
    return out[:rows, :columns]


def _integers(table: pa.Table) -> np.ndarray:
    """One row for each vector of ``table``, as 64-bit integers."""
    values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(table), -1)


def _scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products. Sums inside the recursion may wrap around, which the last additions undo."""
    largest = [max(abs(int(part.min())), abs(int(part.max()))) for part in (anchors, candidates)]
    if largest[0] * largest[1] * anchors.shape[1] * 100 >= 1 << 63:
        raise OverflowError(f"vectors with components up to {max(largest) // SCALE} have scores too large for 64 bits")
    return strassen(anchors, candidates.T)


def _best(rows: list[tuple], names: list[str]) -> pa.Table:
    return pa.table([pa.array([row[i] for row in rows], pa.int64()) for i in range(len(names))], names=names)


_POSITIVES = ["anchor_id", "positive_id", "positive_score"]
_NEGATIVES = [*_POSITIVES, "negative_id", "negative_score"]


def _find_positives(count: int):
    """The ``count`` best candidates of each anchor's own label in a pair of blocks."""

    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(anchors) and len(candidates):
            ids, of = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
            other_ids, other_of = candidates.column("vec_id").to_numpy(), candidates.column("label").to_numpy()
            a, b = _integers(anchors), _integers(candidates)
            for label in np.intersect1d(of, other_of):
                own, other = np.flatnonzero(of == label), np.flatnonzero(other_of == label)
                for at in range(0, len(own), TILE):
                    tile = own[at : at + TILE]
                    for i, scores in zip(tile, _scores(a[tile], b[other])):
                        order = np.lexsort((other_ids[other], -scores))[: count + 1]
                        order = order[other_ids[other[order]] != ids[i]][:count]
                        found += [(ids[i], other_ids[other[j]], scores[j]) for j in order]
        return _best(found, _POSITIVES)

    return run


def _find_negatives(count: int, low: int, high: int):
    """The ``count`` best candidates of another label in the window of each positive, in a pair of blocks."""

    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(anchors) and len(candidates):
            candidates = candidates.sort_by("vec_id")
            ids, of = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
            other_ids, other_of = candidates.column("vec_id").to_numpy(), candidates.column("label").to_numpy()
            positives = anchors.column("positives").to_pylist()
            a, b = _integers(anchors), _integers(candidates)
            for at in range(0, len(ids), TILE):
                for i, scores in enumerate(_scores(a[at : at + TILE], b), start=at):
                    worth = [p["score"] for p in positives[i]]
                    near = np.flatnonzero((other_of != of[i]) & (100 * scores >= low * min(worth)) & (100 * scores <= high * max(worth)))
                    near = near[np.argsort(-scores[near], kind="stable")]
                    for positive in positives[i]:
                        fits = (100 * scores[near] >= low * positive["score"]) & (100 * scores[near] <= high * positive["score"])
                        for j in near[np.flatnonzero(fits)[:count]]:
                            found.append((ids[i], positive["id"], positive["score"], other_ids[j], scores[j]))
        return _best(found, _NEGATIVES)

    return run


def _merge(names: list[str], keys: int, count: int):
    """The ``count`` rows of largest last column for each value of the first ``keys`` columns, best first.

    A partition holds all rows of its keys, one key after the other. Ties go to the smaller id.
    """

    def run(batches):
        rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in names)))
        best: list[tuple] = []
        for _, group in groupby(rows, key=itemgetter(*range(keys))):
            best += [(*row, rank) for rank, row in enumerate(heapq.nsmallest(count, group, key=lambda row: (-row[-1], row[-2])), start=1)]
            if len(best) > 10_000:
                yield from _best(best, [*names, "rank"]).to_batches()
                best = []
        yield from _best(best, [*names, "rank"]).to_batches()

    return run


def _merged(found: DataFrame, names: list[str], keys: int, count: int) -> DataFrame:
    dealt = found.repartition(*names[:keys]).sortWithinPartitions(*names[:keys])
    return dealt.mapInArrow(_merge(names, keys, count), ", ".join(f"{name} long" for name in [*names, "rank"]))


def _blocks(df: DataFrame, values: int) -> int:
    """How many blocks of about ``values`` components hold all of ``df``."""
    return max(1, math.ceil((df.agg(F.sum("length")).first()[0] or 0) / values))


def _dealt(df: DataFrame, own: str, parts: int, other: str, others: int):
    """``df`` in ``parts`` blocks, each once for every one of the ``others`` blocks it meets."""
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
    return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn(other, every).groupBy("length", "a", "c")


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector, length) with integer components, for the rows that can take part."""
    finite = lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))  # false for NaN, which Spark sorts last
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite))
    integers = F.transform("vector", lambda x: F.floor(x * SCALE).cast("long"))
    one = rows.select("vec_id", F.struct("label", integers.alias("vector")).alias("row")).groupBy("vec_id").agg(F.min("row").alias("row"))
    return one.select("vec_id", "row.*", F.size("row.vector").cast("long").alias("length"))


def hard_negatives(
    anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """For each row of ``anchors(vec_id)`` and each of its positives, the best negatives in ``vectors(vec_id, label, embedding)``.

    A score is the inner product of integer vectors. An anchor's positives are the
    ``positives`` other rows of its label with the highest scores. A negative has another
    label and a score of ``low`` to ``high`` hundredths of the positive's. Returns
    (anchor_id, positive_id, rank, negative_id, positive_score, negative_score), best first;
    ties go to the smaller vec_id.

    Rows with a null vec_id, label or vector, an empty vector, or a null or non-finite
    component take no part, as anchors or otherwise. Vectors are compared only with those of
    the same length. Of rows that repeat a vec_id the one with the smallest label and then
    vector counts. Scores that a hundredfold would not fit into 64 bits are an error. An anchor without positives, and a positive without negatives in its
    window, have no rows. Other columns are not read.
    """
    vectors = written(usable_vectors(vectors), "integer-vectors")
    anchors = written(vectors.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi"), "anchors")
    blocks = _blocks(anchors, ANCHOR_VALUES), _blocks(vectors, CANDIDATE_VALUES)
    candidates = lambda: _dealt(vectors, "c", blocks[1], "a", blocks[0])

    kinds = lambda names: ", ".join(f"{name} long" for name in names)
    found = _dealt(anchors, "a", blocks[0], "c", blocks[1]).cogroup(candidates()).applyInArrow(_find_positives(positives), kinds(_POSITIVES))
    best = _merged(found, _POSITIVES, 1, positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    anchors = written(anchors.join(best, "vec_id"), "anchors-with-positives")
    found = _dealt(anchors, "a", blocks[0], "c", blocks[1]).cogroup(candidates()).applyInArrow(_find_negatives(negatives, low, high), kinds(_NEGATIVES))
    return _merged(found, _NEGATIVES, 3, negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score"
    )
