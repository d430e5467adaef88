"""Finding benchmark texts inside training documents, with Spark's own functions only.

Texts are cut into lower-cased words of letters and digits. A benchmark item gives
one window for each run of ten words, or one window in all if it is shorter. Tasks
scan the word windows of documents against a hash set of the item windows; what
matches is then joined on the words themselves.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.warehouse import written
from .rows import ROW, with_row_keys, without_rows

WINDOW = 10
#: The most windows that tasks get as a hash set. Beyond it all document windows go to the join.
SET_SIZE = 200_000


_BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"  # what separates words


def _words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, f"[{_BETWEEN}]+"), lambda word: word != "")


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, though ``use`` may ask for it many times."""
    return F.transform(F.array(value), use)[0]


def _mark(words: Column, start: Column, length: int, taken: int) -> Column:
    """A hash of ``taken`` words spread over the ``length`` words from ``start``, counted from 0."""
    places = sorted({i * (length - 1) // max(taken - 1, 1) for i in range(taken)})
    return F.xxhash64(*(F.get(words, start + place) for place in places))


def item_windows(benchmark: DataFrame) -> DataFrame:
    """The distinct windows of ``benchmark(item_id, text)``: (item_id, window)."""
    words = benchmark.where("item_id is not null").select("item_id", _words(F.col("text")).alias("words"))
    size = F.least(F.size("words"), F.lit(WINDOW))
    windows = F.transform(F.sequence(F.lit(1), F.size("words") - size + 1), lambda i: F.slice("words", i, size))
    return words.where(F.size("words") > 0).select("item_id", F.explode(windows).alias("window")).distinct()


def contaminated_words(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where items of ``benchmark(item_id, text)`` occur in ``documents(doc_id, text)``.

    Returns a row per input row: doc_id; ``n_words``; ``n_hit``, the words inside any
    occurrence of a window; ``spans``, the runs of such words, as first and last word
    counted from 0; and ``items``, the sorted ids, as text, of the items that have such
    windows. Null and empty texts have no words, and an item without words or
    without item_id is found nowhere. Repeated rows and rows without doc_id are scanned
    like others; other columns are not read.
    """
    windows = written(item_windows(benchmark), "item-windows")
    lengths = [row["n"] for row in windows.select(F.size("window").alias("n")).distinct().collect()]  # WINDOW at most
    small = windows.count() <= SET_SIZE

    def hits(words: Column, n: int) -> Column:
        """Start and words of the windows of ``n`` words that look like an item's: first by three words, then by all."""
        sets = [[], []]
        if small:
            window = F.col("window")
            marks = windows.where(F.size(window) == n).select(_mark(window, F.lit(0), n, 3), _mark(window, F.lit(0), n, n))
            sets = [sorted(set(column)) for column in zip(*marks.collect())]
        likely = lambda i: _mark(words, i, n, 3).isin(sets[0]) & _mark(words, i, n, n).isin(sets[1]) if small else F.lit(True)
        last = F.size(words) - n
        starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(F.filter(starts, likely), lambda i: F.struct(i.alias("start"), F.slice(words, i + 1, n).alias("window")))

    def scan(words: Column) -> Column:
        nothing = F.array().cast("array<struct<start:int,window:array<string>>>")
        return F.struct(F.size(words).alias("n_words"), F.concat(nothing, *(hits(words, n) for n in lengths)).alias("hits"))

    scanned = documents.select(
        F.monotonically_increasing_id().alias("row"),  # fixed by writing the table
        "doc_id",
        _let(_words(F.col("text")), scan).alias("scan"),
    )
    scanned = written(scanned.select("row", "doc_id", "scan.*"), "scanned")
    matched = scanned.select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    matched = matched.join(F.broadcast(windows) if small else windows, "window")
    covered = F.flatten(F.collect_set(F.sequence("start", F.col("start") + F.size("window") - 1)))
    found = matched.groupBy("row").agg(
        F.array_sort(F.array_distinct(covered)).alias("hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    hit = F.coalesce("hit", F.array().cast("array<int>"))
    beside = lambda step: F.array_except(hit, F.transform(hit, lambda place: place + step))
    return scanned.join(found, "row", "left").select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size(hit).cast("long").alias("n_hit"),
        F.zip_with(beside(1), beside(-1), lambda first, last: F.struct(first.alias("first"), last.alias("last"))).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def document_contamination(spark, folder: str) -> DataFrame:
    """What all documents of a data folder share with its benchmark, with a check sum of the items found."""
    found = contaminated_words(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the rows that hold a window of a benchmark item, whether ids are missing or repeated or not."""
    keyed = with_row_keys(documents)
    found = contaminated_words(keyed.select(F.col(ROW).alias("doc_id"), "text"), benchmark)
    return without_rows(keyed, found.where("n_hit > 0").select(F.col("doc_id").alias(ROW)))


def without_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` with the words of benchmark windows cut out of their texts, each with what follows it up to the next word.

    All rows stay, and texts without such words stay as they are.
    """
    keyed = with_row_keys(documents)
    found = contaminated_words(keyed.select(F.col(ROW).alias("doc_id"), "text"), benchmark).where("n_hit > 0")
    cut = F.flatten(F.transform("_spans", lambda span: F.sequence(span["first"], span["last"])))
    start = F.regexp_extract("text", f"^[{_BETWEEN}]*", 0)
    pieces = F.regexp_extract_all("text", F.lit(f"[^{_BETWEEN}]+[{_BETWEEN}]*"), F.lit(0))
    left = lambda pieces: F.transform(F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), cut), lambda i: F.get(pieces, i))
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.concat(start, F.array_join(_let(pieces, left), "")))
    joined = keyed.join(found.select(F.col("doc_id").alias(ROW), F.col("spans").alias("_spans")), ROW, "left")
    return joined.withColumn("text", text).select(*documents.columns)
