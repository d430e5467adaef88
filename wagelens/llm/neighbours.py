"""Nearest neighbours by a block matrix join over int8 codes.

Queries and candidates are dealt into blocks of bounded size, and every pair of
blocks is one task group. There a product of int8 codes gives each inner product
up to a known error. Only candidates that can still be among the nearest are
computed again in double precision, so the result is exact. Heaps merge what the
blocks found.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK, CANDIDATE_BLOCK, TILE = 4096, 8192, 256


def quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of the rows of ``x``, their scales, and the length of what the codes leave out."""
    scale = np.abs(x).max(axis=1) / 127
    scale[scale == 0] = 1
    codes = np.rint(x / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(x - codes * scale[:, None], axis=1)


def nearest_in_blocks(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int):
    """The ``k`` candidates of largest inner product for each query, as (query id, id, score)."""
    codes, scale, left_out = quantised(candidates)
    lengths = np.linalg.norm(candidates, axis=1)
    codes = codes.astype(np.float32 if candidates.shape[1] <= 1024 else np.float64)  # holds sums of products of codes exactly
    for at in range(0, len(queries), TILE):
        tile, tile_ids = queries[at : at + TILE], query_ids[at : at + TILE]
        q_codes, q_scale, q_left_out = quantised(tile)
        likely = (q_codes.astype(codes.dtype) @ codes.T) * (q_scale[:, None] * scale)
        error = q_left_out[:, None] * lengths + (np.linalg.norm(tile, axis=1) + q_left_out)[:, None] * left_out
        error += 1e-6 * (np.linalg.norm(tile, axis=1)[:, None] * lengths)  # rounding
        own = tile_ids[:, None] == ids
        least = np.where(own, -np.inf, likely - error)
        bound = np.partition(least, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(tile), -np.inf)
        open_ = (likely + error >= bound[:, None]) & ~own
        for query, query_id, chosen in zip(tile, tile_ids, open_):
            chosen = np.flatnonzero(chosen)
            scores = (candidates[chosen] * query).sum(axis=1)
            for i in np.lexsort((ids[chosen], -scores))[:k]:
                yield int(query_id), int(ids[chosen[i]]), float(scores[i])


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(schema.types)], schema=schema)


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _compare(k: int):
    def vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = table.column("vector").combine_chunks()
        return values.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1), table.column("vec_id").to_numpy()

    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return _table([], _FOUND)
        return _table(list(nearest_in_blocks(*vectors(queries), *vectors(candidates), k)), _FOUND)

    return run


def _merge(k: int):
    """Keep the best ``k`` rows of each query in a heap; a partition holds all rows of its queries."""

    def run(batches):
        heaps: dict[int, list] = {}
        for batch in batches:
            for query, vector, score in zip(*(batch.column(name).to_pylist() for name in _FOUND.names)):
                heap = heaps.setdefault(query, [])
                if len(heap) < k:
                    heapq.heappush(heap, (score, -vector))
                else:
                    heapq.heappushpop(heap, (score, -vector))
        for query, heap in heaps.items():
            best = sorted(heap, reverse=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([query] * len(best), pa.int64()),
                    pa.array(range(1, len(best) + 1), pa.int32()),
                    pa.array([-v for _, v in best], pa.int64()),
                    pa.array([s for s, _ in best], pa.float64()),
                ],
                ["query_id", "rank", "vec_id", "score"],
            )

    return run


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors(vec_id, embedding)`` of largest inner product with each row of ``queries``.

    Returns (query_id, rank, vec_id, score), nearest first, ties to the smaller
    vec_id. A query's own vec_id is no candidate. Vectors that are null, empty, zero,
    or hold null or non-finite components take no part, nor do rows without vec_id.
    Vectors are compared only with those of the same length. A repeated vec_id counts
    as one row for each of its different vectors. Other columns are not read.
    """

    def usable(df: DataFrame) -> DataFrame:
        finite = lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))  # false for NaN, which Spark sorts last
        rows = df.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where("vec_id is not null")
        return rows.where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)).distinct()

    queries, vectors = usable(queries), usable(vectors)
    query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    blocks = max(1, math.ceil(vectors.count() / CANDIDATE_BLOCK))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return df.select(
            F.size("vector").alias("length"),
            F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other),
            "vec_id",
            "vector",
        )

    left = dealt(queries, "q", query_blocks, "c", blocks).groupBy("length", "q", "c")
    right = dealt(vectors, "c", blocks, "q", query_blocks).groupBy("length", "q", "c")
    found = left.cogroup(right).applyInArrow(_compare(k), "query_id long, vec_id long, score double")
    return found.repartition("query_id").mapInArrow(_merge(k), "query_id long, rank int, vec_id long, score double")


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one (vec_id divisible by 20) of a data folder."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors)
