"""What the stages of the corpus pipeline keep where ids are missing or repeated."""

from __future__ import annotations

import random

from wagelens.llm.bpe import encode_texts, token_digests
from wagelens.llm.contamination import without_contamination
from wagelens.llm.near_duplicates import without_near_duplicates
from wagelens.llm.quality import without_low_quality

SCHEMA = "doc_id long, text string, lang string, _x string"


def _prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(5000)}" for _ in range(words))


def _texts(df):
    return sorted((row.text or "" for row in df.collect()))


def test_one_copy_of_each_text_stays_whatever_its_id(spark):
    a, b = _prose(1), _prose(2)
    rows = [(1, b, "x", None), (4, a, "x", None), (4, b, "x", None), (None, a, "x", None), (None, _prose(3), "x", None), (5, None, None, None)]
    kept = without_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "lang", "_x"]
    assert _texts(kept) == sorted([a, b, _prose(3), ""])


def test_leaks_go_and_clean_texts_stay_whatever_their_id(spark):
    item = _prose(9, 12)
    rows = [(4, f"start {item} end", None, None), (4, _prose(1), None, None), (None, item, None, None), (None, _prose(2), None, None)]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert _texts(without_contamination(spark.createDataFrame(rows, SCHEMA), benchmark)) == sorted([_prose(1), _prose(2)])


def test_each_row_is_judged_by_its_own_text(spark):
    # Made-up good and bad texts, and labels for them.
    bad = lambda i: " ".join([f"spam{i}"] * 40 + ["!!!! $$$$"] * 20)
    rows = [(i, _prose(i, 60 + i % 90), "", "") for i in range(300)] + [(1000 + i, bad(i), "", "") for i in range(200)]
    labels = spark.createDataFrame([(row[0], int(row[0] < 1000)) for row in rows], "doc_id long, quality int")
    odd = [(None, bad(500), "", ""), (None, _prose(700, 80), "", ""), (5000, bad(501), "", ""), (5000, _prose(701, 80), "", "")]
    kept = set(_texts(without_low_quality(spark.createDataFrame(rows + odd, SCHEMA), labels)))
    assert {_prose(700, 80), _prose(701, 80)} <= kept and not {bad(500), bad(501)} & kept


def test_tokens_come_with_the_text_that_they_decode_to(spark):
    rows = spark.createDataFrame([(1, "über alles 漢字", None, None), (None, None, None, None)], SCHEMA)
    assert _texts(encode_texts(rows, decoded=True)) == ["", "über alles 漢字"]
    null = token_digests(spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")).first()
    assert null.n_tokens == 0
