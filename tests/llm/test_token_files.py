"""Binary token files against the tokenizers library, over small texts built here."""

from __future__ import annotations

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wagelens.llm import token_files
from wagelens.session import fresh_location

SCHEMA = "doc_id long, text string, ids string, row string"


@pytest.fixture(scope="module")
def library():
    found = Tokenizer.from_file(token_files.tokenizer_path())
    found.encode_special_tokens = True
    return found


def test_files_hold_the_ids_of_the_library_in_order(spark, library):
    texts = ["plain words", None, "", "über 漢字 🙂\n\n  x", "<|endoftext|> made up", "don't " * 400_000, "tail \t "]
    rows = [(100 - i, text, "x", None) for i, text in enumerate(texts)] + [(None, "no id", None, None), (98, "again", None, None)]
    files = token_files.write_tokens(spark.createDataFrame(rows, SCHEMA), fresh_location(spark, "tokens"))
    got = token_files.read_tokens(files).orderBy("start").collect()
    assert [row.doc_id for row in got] == sorted((row[0] for row in rows), key=lambda i: (i is not None, i or 0))
    expected = sorted((row[0] or -1, library.encode(row[1] or "", add_special_tokens=False).ids + [2]) for row in rows)
    assert sorted((row.doc_id or -1, row["ids"]) for row in got) == expected
    assert [row.start for row in got] == np.cumsum([0, *(row.n_tokens for row in got)])[:-1].tolist()
    assert all(row.ids_crc32 == zlib.crc32(np.array(row["ids"], "<u4")) and row.n_tokens == len(row["ids"]) for row in got)


def test_ids_lie_flat_in_the_files(spark, library):
    rows = spark.createDataFrame([(2, "second", None, None), (1, "first one", None, None)], SCHEMA).coalesce(1)
    for file in token_files.write_tokens(rows, fresh_location(spark, "tokens")).collect():
        ids, starts, doc_ids = token_files.open_tokens(file.path, file.width)
        assert file.width == 2 and len(ids) == file.tokens == starts[-1] and len(doc_ids) == file.documents
        for doc_id, start, end in zip(doc_ids, starts, starts[1:]):
            assert library.decode(ids[start : end - 1].tolist()) == ("first one", "second")[doc_id - 1] and ids[end - 1] == 2


def test_words_are_cut_where_no_token_runs_across(library):
    encode = token_files.Encoder(token_files.tokenizer_path())
    texts = ["it's  two   spaces\n and a\t tab ,  , x", "nospaceatallinthistext", " a b \u3000 c\u00a0 d e \x1c f ", "a b", ""]
    for _ in range(2):  # unknown words, then known ones
        assert [np.frombuffer(ids, encode.kind).tolist() for ids in encode(texts)] == [library.encode(text).ids for text in texts]


def test_all_short_texts_have_the_ids_of_the_library(library):
    encode = token_files.Encoder(token_files.tokenizer_path())
    texts = ["".join(text) for size in range(5) for text in product("as1.' \n\té\u00a0\u3000\u0301\x1c漢", repeat=size)]
    expected = [found.ids for found in library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, encode.kind).tolist() for ids in encode(texts)] == expected


def test_texts_encoded_in_several_parts_keep_their_order(library, monkeypatch):
    monkeypatch.setattr(token_files, "TEXT_BYTES", 12)
    rows = [(1, "first text"), (2, None), (3, " über 漢字"), (None, ""), (5, "x"), (6, "the last one")]
    batches = [pa.RecordBatch.from_pylist([{"doc_id": doc_id, "text": text} for doc_id, text in part]) for part in (rows[:4], rows[4:])]
    got = [(doc_id, np.frombuffer(ids, "<u2").tolist()) for doc_id, ids in token_files._encoded(batches, token_files.tokenizer_path(), 2)]
    assert got == [(doc_id, library.encode(text or "", add_special_tokens=False).ids + [2]) for doc_id, text in rows]


def test_a_word_is_encoded_once_whatever_follows_it():
    encode = token_files.Encoder(token_files.tokenizer_path())
    given, whole = [], encode.encode
    encode.encode = lambda texts, **options: given.extend(texts) or whole(texts, **options)
    encode(["".join(f" word{mark}" for mark in ".,;:!?)\n\t")] * 3)
    assert "".join(given).count("word") == 1


def test_an_empty_table_has_no_files(spark):
    files = token_files.write_tokens(spark.createDataFrame([], SCHEMA), fresh_location(spark, "tokens"))
    assert files.count() == 0 and token_files.read_tokens(files).count() == 0
