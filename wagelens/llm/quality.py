"""Document quality by regularised quadratic discriminant analysis.

Each document becomes a short vector of statistics of its text. Labelled documents
give a mean and a covariance for each of the two classes; covariances are shrunk
towards their diagonal and never fall below a floor. The score is the probability
of class 1 from the difference of the two Gaussian log densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.warehouse import written
from .rows import ROW, with_row_keys, without_rows
from .words import word_hashes, word_spans

FEATURES = ("words", "word_length", "capitals", "symbols", "digits", "variety", "repeats", "pairs", "bars", "commonest", "stops")
#: Weight of the diagonal in a class's covariance, and the least variance of a feature.
SHRINKAGE, FLOOR = 0.1, 1e-3
#: A document is accepted from this score on.
ACCEPTED = 0.7

_KINDS = np.zeros((5, 256), dtype=np.int64)
_KINDS[0, [c for c in range(128) if chr(c).isupper()]] = 1
_KINDS[1, [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"-()?"]] = 1
_KINDS[2, [c for c in range(128) if chr(c).isdigit()]] = 1
_KINDS[3, ord("|")] = 1
_KINDS[4, [ord(c) for c in ".!?"]] = 1


def text_statistics(text: bytes) -> np.ndarray:
    """The transformed statistics of one text, in the order of ``FEATURES``; zeros for one without words."""
    words = word_hashes(text)
    n = len(words)
    if not n:
        return np.zeros(len(FEATURES))
    starts, ends = word_spans(text)
    kinds = _KINDS @ np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    length = int((ends - starts).sum())
    _, counts = np.unique(words, return_counts=True)
    repeats = np.count_nonzero(words[1:] == words[:-1]) / n
    pairs = 1 - len(np.unique(words[1:] * np.uint64(3) + words[:-1])) / (n - 1) if n > 1 else 0.0
    shares = np.sqrt(np.array([kinds[0] / length, kinds[1] / length, kinds[2] / length, repeats, pairs, kinds[3] / n, counts.max() / n, kinds[4] / n]))
    variety = np.log(len(counts)) / np.log(n) if n > 1 else 1.0
    return np.array([np.log1p(n) / 10, np.log(length / n), *shares[:3], variety, *shares[3:]])


@dataclass
class Discriminant:
    """Two Gaussians: means, inverse Cholesky factors of the covariances, and log weights."""

    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of ``x``."""
        logs = [
            w - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) + np.log(np.diag(f)).sum()
            for m, f, w in zip(self.means, self.factors, self.weights)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit(labelled: DataFrame) -> Discriminant | None:
    """Fit on ``labelled(features, quality)`` with one pass of sums; None if a class has no row."""
    k = len(FEATURES)
    x = [F.col("features")[i] for i in range(k)]
    products = [F.sum(x[i] * x[j]) for i in range(k) for j in range(i + 1)]
    rows = labelled.where("quality in (0, 1)").groupBy("quality").agg(
        F.count("*").alias("n"), F.array(*map(F.sum, x)).alias("sums"), F.array(*products).alias("products")
    )
    found = {row["quality"]: row for row in rows.collect()}  # two rows
    if len(found) < 2:
        return None
    means, factors, weights = [], [], []
    for row in (found[0], found[1]):
        mean = np.array(row["sums"]) / row["n"]
        second = np.zeros((k, k))
        second[np.tril_indices(k)] = np.array(row["products"]) / row["n"]
        second += np.tril(second, -1).T
        covariance = second - np.outer(mean, mean)
        covariance = (1 - SHRINKAGE) * covariance + SHRINKAGE * np.diag(np.diag(covariance)) + FLOOR * np.eye(k)
        means.append(mean)
        factors.append(np.linalg.inv(np.linalg.cholesky(covariance)))
        weights.append(np.log(row["n"]))
    return Discriminant(np.array(means), np.array(factors), np.array(weights))


def _statistics(batches):
    for batch in batches:
        rows = [text_statistics(text.as_py() or b"") for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], ["key", "doc_id", "features"])


def quality_scores(documents: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Score ``documents(doc_id, text)`` by what ``labels(doc_id, quality)`` marks as good (1) and bad (0).

    Labels of documents whose crc32 of the id as text leaves 2 when divided by 4 are
    held out of the fit. Returns a row per input row: doc_id, ``held_out``, ``score``
    from 0 to 1 and ``predicted``, 1 from ``ACCEPTED`` on. Null and empty texts are
    scored as texts without words. Without labels of both classes every score is 1,
    so that nothing is rejected on no evidence. Null labels and ids take no part in
    the fit. ``key`` may name an integer column to return as ``key`` beside the others, to
    tell rows apart; other columns are not read.
    """
    prints = written(
        documents.select(F.col(key).alias("key"), "doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(_statistics, "key long, doc_id long, features array<double>"),
        "text-statistics",
    )
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit(prints.where(~held_out).join(labels.select("doc_id", "quality"), "doc_id"))

    def run(batches):
        for batch in batches:
            x = np.array(batch.column("features").to_pylist()).reshape(-1, len(FEATURES))
            scores = model.score(x) if model else np.ones(len(x))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("doc_id"), pa.array(scores, pa.float64())], ["key", "doc_id", "score"])

    scored = prints.mapInArrow(run, "key long, doc_id long, score double")
    named = [] if key == "doc_id" else ["key"]
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"), *named)


def document_quality(spark, folder: str) -> DataFrame:
    """Quality scores of all documents of a data folder, learned from its labels."""
    return quality_scores(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))


def without_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without the rows that are rejected, each judged by its own text."""
    keyed = with_row_keys(documents)
    rejected = quality_scores(keyed, labels, key=ROW).where("predicted = 0")
    return without_rows(keyed, rejected.select(F.col("key").alias(ROW)))
