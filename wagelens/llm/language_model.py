"""Scoring texts by a class-based bigram language model.

Every word that occurs a few times is a unit of its own; the others share a unit with
those of the same ending. Exchange clustering puts the units into classes so that the
classes of neighbouring words tell most about each other: first the most frequent words,
one at a time, then in each sweep over the texts all others at once. A word's probability
is that of its class after the class before, times that of its unit in the class, times
its own share of the unit. Counts cover all training documents.

Texts are hashed once to count words and once to number them; all later passes read
the numbers. The words with a unit of their own travel to the numbering tasks at 8 bytes
each, and their classes and counts to later ones at no more. The counts of the rest are
joined, where no single word can hold many rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.warehouse import written
from .words import mix, word_hashes, word_spans

#: A word that occurs so often has a unit of its own.
LEAST = 5
#: Words placed one at a time before all others; units for endings; classes.
FIRST_WORDS, ENDINGS, CLASSES = 1535, 512, 64
SWEEPS = 8
#: Sweeps over the texts end when one adds less than this to the log-likelihood of a token.
GAIN = 0.002
#: Units whose contexts are added up together.
SLICE = 8192
#: Tokens counted together before a task hands on what it has.
CHUNK = 4_000_000
END = int(mix(np.array([7], dtype=np.uint64)).view(np.int64)[0])


def tokens(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the ending of each word of ``text``, and last those of the end token."""
    hashes = word_hashes(text).view(np.int64)
    starts, ends = word_spans(text)
    data = np.frombuffer(text.lower(), dtype=np.uint8).astype(np.uint64)
    ending = np.zeros(len(hashes), dtype=np.uint64)
    for i in range(3):
        at = ends - 1 - i
        ending = ending * np.uint64(256) + np.where(at >= starts, data[np.maximum(at, 0)] if len(data) else 0, 0).astype(np.uint64)
    return np.append(hashes, END), np.append((mix(ending) % np.uint64(ENDINGS)).astype(np.int64), 0)


def _count_words(batches):
    """(word, ending, n) of the texts, summed over many texts at a time."""
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        words, endings = (np.concatenate([np.empty(0, np.int64), *part]) for part in (zip(*held) if held else ((), ())))
        found, first, counts = np.unique(words, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(endings[first]), pa.array(counts.astype(np.int64))], ["word", "ending", "n"])

    for batch in batches:
        for text in batch.column("text"):
            held.append(tokens(text.as_py() or b""))
            size += len(held[-1][0])
            if size > CHUNK:
                yield counted()
                held, size = [], 0
    yield counted()


@dataclass
class Units:
    """The unit of every word: 0 for the end of a text, then one for each of ``words``, then one for each ending."""

    words: np.ndarray  # sorted hashes

    def __len__(self) -> int:
        return 1 + len(self.words) + ENDINGS

    def of(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        units = 1 + len(self.words) + endings
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            units = np.where(self.words[at] == words, 1 + at, units)
        return np.where(words == END, 0, units)


def _number_words(units: Units):
    """The units of each text in order, as unsigned 32-bit integers, and the words that have no unit of their own."""

    def run(batches):
        for batch in batches:
            numbers, rare = [], []
            for text in batch.column("text"):
                words, endings = tokens(text.as_py() or b"")
                unit = units.of(words, endings)
                numbers.append(unit.astype(np.uint32).tobytes())
                rare.append(words[unit > len(units.words)])
            columns = [batch.column(name) for name in ("row", "doc_id", "held_out")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(numbers, pa.binary()), pa.array(rare, pa.list_(pa.int64()))], ["row", "doc_id", "held_out", "units", "rare"])

    return run


def _unit_rows(batches):
    """The units of each text in a table that ``_number_words`` made."""
    for batch in batches:
        for numbers in batch.column("units"):
            yield np.frombuffer(numbers.as_buffer(), dtype=np.uint32).astype(np.int64)


def _count_pairs(among: np.ndarray, size: int):
    """How often units follow each other, as (pair, n), with ``among`` giving each its place among ``size``; a text starts after an end."""

    def run(batches):
        total = np.zeros(size**2, dtype=np.int64)
        for row in _unit_rows(batches):
            row = among[row].astype(np.int64)
            np.add.at(total, np.append(0, row[:-1]) * size + row, 1)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    return run


def exchange_clustering(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each unit, given how often each unit (row) comes before each other one (column).

    Starts from classes dealt by frequency and moves one unit at a time to the class
    in which the likelihood of the class bigrams is highest, until none moves.
    The end of a text, unit 0, keeps class 0 to itself.
    """
    totals = pairs.sum(axis=0)
    order = np.argsort(-totals, kind="stable")
    of = np.zeros(len(pairs), dtype=np.int64)
    others = order[order != 0]
    of[others] = 1 + np.arange(len(others)) % (classes - 1)
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    gain = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(sweeps):
        moved = 0
        for unit in others[totals[others] > 0]:
            after, before, self_ = pairs[unit] @ member, member.T @ pairs[:, unit], pairs[unit, unit]
            old = of[unit]
            after[old] -= self_
            before[old] -= self_
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= self_
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            value = (gain(table + after) - gain(table)).sum(axis=1) + (gain(table + before[:, None]) - gain(table)).sum(axis=0)
            corner = np.diag(table)
            value += gain(corner + after + before + self_) - gain(corner + after) - gain(corner + before) + gain(corner)
            value -= gain(rows + after.sum() + self_) - gain(rows) + gain(columns + before.sum() + self_) - gain(columns)
            value[0] = -np.inf
            new = int(value.argmax())
            if value[new] <= value[old] + 1e-6:
                new = old
            table[new] += after
            table[:, new] += before
            table[new, new] += self_
            member[unit, old], member[unit, new] = 0, 1
            of[unit] = new
            moved += new != old
        if not moved:
            break
    return of


def _count_contexts(of: np.ndarray):
    """How often each unit comes after each class and before each class, packed by slices of units."""
    width = SLICE * 2 * CLASSES

    def run(batches):
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate([np.empty(0, np.int64), *held]), return_counts=True)
            slices = np.unique(keys // width)
            cuts = np.searchsorted(keys, np.append(slices, len(of)) * width)
            parts = [slice(*cut) for cut in zip(cuts[:-1], cuts[1:])]
            places = [(keys[part] % width).astype(np.uint32).tobytes() for part in parts]
            numbers = [counts[part].astype(np.uint32).tobytes() for part in parts]
            return pa.RecordBatch.from_arrays([pa.array(slices, pa.int64()), pa.array(places, pa.binary()), pa.array(numbers, pa.binary())], ["slice", "places", "counts"])

        for row in _unit_rows(batches):
            classes = of[row].astype(np.int64)
            held += [row * (2 * CLASSES) + np.append(0, classes[:-1]), row[:-1] * (2 * CLASSES) + CLASSES + classes[1:]]
            size += len(row)
            if size > CHUNK:
                yield packed()
                held, size = [], 0
        yield packed()

    return run


def _add_contexts(parts: pa.Table) -> pa.Table:
    """All counts of one slice, added up."""
    total = np.zeros(SLICE * 2 * CLASSES, dtype=np.int64)
    for places, counts in zip(parts.column("places"), parts.column("counts")):
        total[np.frombuffer(places.as_py(), dtype=np.uint32)] += np.frombuffer(counts.as_py(), dtype=np.uint32)
    places = np.flatnonzero(total)
    return pa.table({"slice": parts.column("slice")[:1], "places": [places.astype(np.uint32).tobytes()], "counts": [total[places].tobytes()]})


def _slices(batches, of: np.ndarray):
    """Each slice of a table of contexts: its number, the classes of its units, and their counts after and before each class."""
    for batch in batches:
        for at, places, counts in zip(*(column.to_pylist() for column in batch.columns)):
            total = np.zeros(SLICE * 2 * CLASSES)
            total[np.frombuffer(places, dtype=np.uint32)] = np.frombuffer(counts, dtype=np.int64)
            own = of[at * SLICE : (at + 1) * SLICE]
            total = total.reshape(SLICE, 2, CLASSES)[: len(own)]
            yield at, own, total[:, 0], total[:, 1]


def _count_classes(of: np.ndarray):
    """How often each class follows each other one, as (pair, n)."""

    def run(batches):
        table = np.zeros((CLASSES, CLASSES))
        for _, own, before, _ in _slices(batches, of):
            table += before.T @ np.eye(CLASSES)[own]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES**2)), pa.array(table.ravel().astype(np.int64))], ["pair", "n"])

    return run


def _choose_classes(of: np.ndarray, table: np.ndarray):
    """The class in which each unit's contexts are most likely, its own counts taken out of its present class."""
    some = 0.1  # of each pair of classes, seen or not

    def run(batches):
        for at, own, before, after in _slices(batches, of):
            value = np.zeros((len(own), CLASSES))
            for counts, seen in ((before, table.T), (after, table)):
                value += counts @ np.log((seen + some) / (seen.sum(axis=1, keepdims=True) + CLASSES * some)).T
            stay = np.zeros(len(own))
            for counts, seen in ((before, table.T), (after, table)):
                rest = np.maximum(seen[own] - counts, 0) + some
                stay += (counts * np.log(rest / rest.sum(axis=1, keepdims=True))).sum(axis=1)
            value[np.arange(len(own)), own] = stay
            value[:, 0] = -np.inf
            best = value.argmax(axis=1)
            best = np.where(value[np.arange(len(own)), best] > stay + 1e-6, best, own).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int64()), pa.array([best.tobytes()], pa.binary())], ["slice", "classes"])

    return run


def _likelihood(table: np.ndarray) -> float:
    """What the classes of neighbouring tokens tell about each other, per token."""
    gain = lambda x: (x * np.log(np.maximum(x, 1))).sum()
    return (gain(table) + gain(table.sum()) - gain(table.sum(axis=0)) - gain(table.sum(axis=1))) / max(table.sum(), 1)


def cluster_units(training: DataFrame, of: np.ndarray, fixed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of each unit, and how often each class (row) comes before each other one (column) in ``training(units)``.

    Starts from the classes ``of``, and moves all units but the ``fixed`` ones in each sweep.
    """
    best = None
    for _ in range(SWEEPS + 1):
        contexts = training.mapInArrow(_count_contexts(of), "slice long, places binary, counts binary")
        contexts = written(contexts.groupBy("slice").applyInArrow(_add_contexts, "slice long, places binary, counts binary"), "word-contexts")
        found = contexts.mapInArrow(_count_classes(of), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()  # CLASSES squared at most
        table = np.zeros(CLASSES**2)
        table[found["pair"].to_numpy()] = found["n"].to_numpy()
        table = table.reshape(CLASSES, CLASSES)
        gained = np.inf if best is None else _likelihood(table) - _likelihood(best[1])
        if gained > 0:
            best = of, table
        if gained < GAIN:
            break
        of = of.copy()
        for row in contexts.mapInArrow(_choose_classes(of, table), "slice long, classes binary").toLocalIterator():
            part = slice(row["slice"] * SLICE, (row["slice"] + 1) * SLICE)
            of[part] = np.where(fixed[part], of[part], np.frombuffer(row["classes"], dtype=np.uint8))
    return best


def _score(words: int, of: np.ndarray, counts: np.ndarray, after: np.ndarray, sizes: np.ndarray, shared: np.ndarray):
    """Per text: what the task can add up itself, without the words whose counts it does not know.

    ``words`` is how many units are words; ``after`` has the log10 of each class after each
    class, ``sizes`` that of the tokens in each class, and ``shared`` that of each ending's
    tokens less its size as a unit.
    """

    def run(batches):
        for batch in batches:
            rows = []
            for unit in _unit_rows([batch]):
                classes = of[unit]
                known = unit <= words
                seen = counts[unit[known]]
                model = after[np.append(0, classes[:-1]), classes].sum() - sizes[classes].sum() + np.log10(seen + 0.5).sum() + shared[unit[~known] - words - 1].sum()
                rows.append((len(unit), int((seen > 0).sum()), np.log10(seen + 1.0).sum(), model))
            kinds = pa.int64(), pa.int64(), pa.float64(), pa.float64()
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            kept = [batch.column(name) for name in ("row", "doc_id", "held_out")]
            yield pa.RecordBatch.from_arrays([*kept, *columns], ["row", "doc_id", "held_out", "n_tokens", "n_known", "logs", "model"])

    return run


def text_scores(documents: DataFrame) -> DataFrame:
    """log10 probabilities of every text of ``documents(doc_id, text)``.

    The model learns from the documents whose crc32 of the id as text does not leave 2
    when divided by 7. Returns a row per input row: doc_id, ``held_out``, ``n_tokens``
    (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` of a unigram model with add-one smoothing, and ``score``. Null and
    empty texts have only their end. Rows without doc_id are learned from, and repeated
    rows count as often as they occur. Other columns are not read.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    texts = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", held_out.alias("held_out"), F.col("text").cast("binary").alias("text")
    )
    counts = written(
        texts.where("not held_out").select("text").mapInArrow(_count_words, "word long, ending long, n long").groupBy("word").agg(F.sum("n").alias("n"), F.first("ending").alias("ending")),
        "word-counts",
    )
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("types")).first()
    often = (F.col("n") >= LEAST) | (F.col("word") == END)
    top = counts.where(often).select("word", "ending", "n").toArrow()
    words, endings, numbers = (column.to_numpy() for column in top.columns)
    ends = numbers[words == END].sum()
    order = np.argsort(words)
    order = order[words[order] != END]
    units, endings, numbers = Units(words[order]), endings[order], np.append(ends, numbers[order])

    numbered = written(texts.mapInArrow(_number_words(units), "row long, doc_id long, held_out boolean, units binary, rare array<long>"), "numbered-texts")
    training = numbered.where("not held_out").select("units")

    first = 1 + np.sort(np.lexsort((units.words, -numbers[1:]))[:FIRST_WORDS])
    few = 1 + len(first) + ENDINGS
    among = np.concatenate([[0], 1 + len(first) + endings, 1 + len(first) + np.arange(ENDINGS)]).astype(np.uint16)
    among[first] = 1 + np.arange(len(first))
    pairs = np.zeros(few**2)
    found = training.mapInArrow(_count_pairs(among, few), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()  # as many rows at most
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    placed = exchange_clustering(pairs.reshape(few, few)).astype(np.uint8)

    # Every other word starts in the class of its ending.
    of, fixed = placed[among], np.zeros(len(units), dtype=bool)
    fixed[first] = fixed[0] = True
    of, table = cluster_units(training, of, fixed)

    n, types = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for row in counts.where(~often).groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect():
        n[row["ending"]], types[row["ending"]] = row["n"], row["types"]  # ENDINGS rows at most
    sizes = np.bincount(of, weights=np.append(numbers, n) + 0.5, minlength=CLASSES)
    share = (table.sum(axis=0) + 1) / (table.sum() + CLASSES)
    after = np.log10((table + CLASSES * share) / (table.sum(axis=1, keepdims=True) + CLASSES))
    parts = after, np.log10(np.maximum(sizes, 0.5)), np.log10(n + 0.5) - np.log10(n + types + 1)

    partial = numbered.select("row", "doc_id", "held_out", "units").mapInArrow(
        _score(len(units.words), of, numbers, *parts),
        "row long, doc_id long, held_out boolean, n_tokens long, n_known long, logs double, model double",
    )
    rare = numbered.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    more = F.coalesce("rare_logs", F.lit(0.0))
    return partial.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(int(total["tokens"])).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * float(np.log10(total["tokens"] + total["types"] + 1))).alias("base_score"),
        (F.col("model") + more).alias("score"),
    )


def document_scores(spark, folder: str) -> DataFrame:
    """Language-model scores of all documents of a data folder."""
    return text_scores(spark.read.parquet(f"{folder}/documents.parquet"))
