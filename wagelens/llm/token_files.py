"""Token ids of a corpus as flat binary files that training jobs map into memory.

Documents are sorted by doc_id, then encoded and written by as many tasks as Spark likes.
Each task writes pairs of files: ``.bin`` holds nothing but ids, one after the other, as unsigned
integers of 16 bits (32 if the vocabulary needs them); ``.idx`` holds 64-bit integers, where
each document starts in it, the end of the last one, and then the doc_ids. All numbers are
little-endian. Sums over the files before it tell where a file starts in the whole corpus.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_location
from ..sources.warehouse import written

TOKENIZER_FILE = "byte_bpe_50k.json"
END = 2
#: A file is closed once it holds so many tokens, so that later reads can share the work.
FILE_TOKENS = 1 << 27
#: Bytes of text encoded at once. More of them share more words; the memory for it is up to twenty times as large.
TEXT_BYTES = 20_000_000
#: Ids read before a task hands on what it has.
READ_IDS = 1_000_000
#: Words encoded as one text, at most. Short texts take less time a word than long ones.
RUN_WORDS = 50
#: Stands for a doc_id that is null.
NO_ID = -(1 << 63)
#: Stands between texts while they are cut into words. No text in UTF-8 holds this byte.
BREAK = b"\xff"
#: What a byte can be: an ASCII letter or digit, what ends a run of them, a space, or the start of a visible character.
_WORDY, _ENDING, _SPACE, _VISIBLE, _BREAK = 1, 2, 4, 8, 16


def _kind(byte: int) -> int:
    if byte >= 0x80:  # white space beyond ASCII starts with C2, E1, E2 or E3
        return _BREAK if byte == BREAK[0] else _VISIBLE if byte >= 0xC3 and byte not in (0xE1, 0xE2, 0xE3) else 0
    if chr(byte).isalnum():
        return _WORDY | _VISIBLE
    return (_ENDING if byte != ord("'") else 0) | (_SPACE if byte == ord(" ") else _VISIBLE if byte > ord(" ") else 0)


_KINDS = bytes(map(_kind, range(256)))


@lru_cache(maxsize=1)
def tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task keeps to its own core
    found = Tokenizer.from_file(path)
    found.encode_special_tokens = True  # what looks like a control token in a text is ordinary text
    return found


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or else the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def id_type(path: str) -> str:
    """The smallest of the two integer types that holds all ids of a tokenizer."""
    return "<u2" if tokenizer(path).get_vocab_size() <= 1 << 16 else "<u4"


def _strings(starts: np.ndarray, data) -> pa.LargeBinaryArray:
    """The pieces of ``data`` between each of ``starts`` and the next."""
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])


def _parts(strings: pa.LargeBinaryArray) -> tuple[np.ndarray, pa.Buffer]:
    """What ``_strings`` made an array of."""
    _, starts, data = strings.buffers()
    return np.frombuffer(starts, np.int64)[: len(strings) + 1], data


def _words(texts: list[str]) -> pa.DictionaryArray:
    """The words of all texts in their order, with a BREAK before the first text and after each.

    Texts are cut where no token of a byte-level tokenizer runs across: before a space that
    a visible character follows, and after an ASCII letter or digit that other ASCII
    characters follow. An apostrophe stays, since "it's" is one word to some tokenizers.
    """
    data = BREAK + b"".join(text.encode() + BREAK for text in texts)
    kinds = np.frombuffer(data.translate(_KINDS), np.uint8)
    left, right = kinds[:-1], kinds[1:]
    cut = ((left & _WORDY) != 0) & ((right & _ENDING) != 0) | (((left | right) & _BREAK) != 0)
    cut[:-1] |= ((right[:-1] & _SPACE) != 0) & ((right[1:] & _VISIBLE) != 0)
    return _strings(np.concatenate([[0], np.flatnonzero(cut) + 1, [len(data)]]), data).dictionary_encode()


class Encoder:
    """Encodes texts into packed ids, each different word of theirs once.

    Words are encoded many at a time, as one text. How many bytes each token stands
    for then tells which of the ids belong to which word.
    """

    def __init__(self, path: str):
        found = tokenizer(path)
        self.encode = found.encode_batch_fast
        self.kind = id_type(path)
        vocabulary = found.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.sizes[list(vocabulary.values())] = list(map(len, vocabulary))  # a character of a token stands for a byte

    def _ids(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """The packed ids of each word. The first word is BREAK, which has none."""
        starts, data = _parts(words)
        data = data.to_pybytes()[: starts[-1]]
        kinds = np.frombuffer(data.translate(_KINDS) + b"\0", np.uint8)
        first = starts[1:-1]
        spaced = ((kinds[first] & _SPACE) != 0) & ((kinds[first + 1] & _VISIBLE) != 0) & (np.diff(starts[1:]) > 1)
        runs = first[~spaced | (np.arange(len(first)) % RUN_WORDS == 0)].tolist()  # only words with a space of their own join others
        found = (self.encode([data[start:end].decode()], add_special_tokens=False)[0].ids for start, end in zip(runs, [*runs[1:], len(data)]))
        ids = np.fromiter(chain.from_iterable(found), self.kind)
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), starts[1:] - len(BREAK), side="right")
        return _strings(np.concatenate([[0], ends * ids.itemsize]), ids)

    def __call__(self, texts: list[str]) -> list[bytes]:
        words = _words(texts)
        starts, data = _parts(self._ids(words.dictionary).take(words.indices))
        breaks = starts[:-1][words.indices.to_numpy() == 0].tolist()
        return [data[start:end].to_pybytes() for start, end in zip(breaks, breaks[1:])]


def _encoded(batches: Iterable[pa.RecordBatch], path: str, end: int) -> Iterator[tuple[int | None, bytes]]:
    """doc_id and packed ids of each text, with the end id behind them."""
    encode = Encoder(path)
    last = np.array([end], encode.kind).tobytes()
    doc_ids, held, size = [], [], 0
    for batch in batches:
        texts = batch.column("text")
        for doc_id, text, length in zip(batch.column("doc_id").to_pylist(), texts, pc.binary_length(texts).to_pylist()):
            doc_ids.append(doc_id)
            held.append(text.as_py() or "")
            size += length or 0
            if size > TEXT_BYTES:
                yield from zip(doc_ids, (ids + last for ids in encode(held)))
                doc_ids, held, size = [], [], 0
    yield from zip(doc_ids, (ids + last for ids in encode(held)))


_FILES = "task long, number long, path string, documents long, tokens long, width long"


def _write(folder: str, tokenizer_file: str, end: int):
    """Encode and write a partition's documents in their order, and return the finished pairs of files."""

    def run(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        width = np.dtype(id_type(tokenizer_file)).itemsize
        out, name, starts, doc_ids = None, "", [0], []
        finished = []

        def close() -> None:
            out.close()
            with store.open_output_stream(f"{root}/{name}.idx", compression=None) as index:
                index.write(np.array([*starts, *doc_ids], dtype="<i8").tobytes())
            finished.append((name, len(doc_ids), starts[-1]))

        for doc_id, ids in _encoded(batches, tokenizer_file, end):
            if out is None:
                name, starts, doc_ids = uuid.uuid4().hex, [0], []
                out = store.open_output_stream(f"{root}/{name}.bin", compression=None)
            out.write(ids)
            starts.append(starts[-1] + len(ids) // width)
            doc_ids.append(NO_ID if doc_id is None else doc_id)
            if starts[-1] > FILE_TOKENS:
                close()
                out = None
        if out is not None:
            close()
        task = TaskContext.get().partitionId()
        rows = [(task, number, f"{folder}/{name}", documents, tokens, width) for number, (name, documents, tokens) in enumerate(finished)]
        kinds = pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], [field.split(" ")[0] for field in _FILES.split(", ")])

    return run


def write_tokens(documents: DataFrame, folder: str, path: str | None = None, end: int = END) -> DataFrame:
    """Encode every whole text of ``documents(doc_id, text)`` and write the ids under ``folder``, in order of doc_id.

    ``folder`` must be on storage that all executors reach. ``path`` names a tokenizer file
    of the tokenizers library, of the byte-level kind; ``end`` follows each document.
    Returns the finished pairs of files: ``path`` without its ending, ``first``, the tokens
    in the files before it, ``documents``, ``tokens``, and ``width``, the bytes of an id. A
    file that a failed task left behind is not among them.

    A null or empty text has only its end. Rows without doc_id come first. Rows that repeat
    a doc_id follow each other. An empty table has no files. Other columns are not read.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row"))
    order = F.col("doc_id").asc_nulls_first(), F.col("row")
    texts = texts.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    files = written(texts.mapInArrow(_write(folder, tokenizer_path(path), end), _FILES), "token-files")
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)  # over the list of files, not over documents
    return files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"), "documents", "tokens", "width")


def _mapped(path: str) -> pa.Buffer:
    """A file's content: mapped into memory where the file is local, else read whole."""
    store, at = fs.FileSystem.from_uri(path)
    if isinstance(store, fs.LocalFileSystem):
        return pa.memory_map(at).read_buffer()
    with store.open_input_file(at) as file:
        return file.read_buffer()


def open_tokens(path: str, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of a pair of files, where each document starts in them and the last one ends, and the doc_ids."""
    index = np.frombuffer(_mapped(f"{path}.idx"), dtype="<i8")
    documents = len(index) // 2
    tokens = np.frombuffer(_mapped(f"{path}.bin"), dtype=f"<u{width}")
    return tokens, index[: documents + 1], index[documents + 1 :]


def read_tokens(files: DataFrame, ids: bool = True) -> DataFrame:
    """All documents in ``files``, as ``write_tokens`` returns them, each pair in one task.

    Returns doc_id; ``start``, the tokens of all documents before it; ``n_tokens``;
    ``ids_crc32``, the check sum of its ids as little-endian unsigned 32-bit integers; and
    ``ids``, null if ``ids`` is false.
    """

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    def run(batches):
        for batch in batches:
            for path, first, width in zip(*(batch.column(name).to_pylist() for name in ("path", "first", "width"))):
                tokens, starts, doc_ids = open_tokens(path, width)
                rows, size = [], 0
                for doc_id, start, end in zip(doc_ids.tolist(), starts.tolist(), starts[1:].tolist()):
                    own = tokens[start:end].astype("<u4")
                    rows.append((None if doc_id == NO_ID else doc_id, first + start, end - start, zlib.crc32(own), own.view(np.int32) if ids else None))
                    size += len(own)
                    if len(rows) >= 10_000 or (ids and size > READ_IDS):
                        yield batch_of(rows)
                        rows, size = [], 0
                yield batch_of(rows)

    chosen = files.select("path", "first", "width")
    return chosen.repartition(max(1, files.count())).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>")


def document_tokens(spark, folder: str) -> DataFrame:
    """Write the tokens of all documents of a data folder to binary files, and list what reading the files finds."""
    files = write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), fresh_location(spark, "tokens"))
    return read_tokens(files, ids=False).drop("ids")
