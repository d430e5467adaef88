"""Hard negatives against brute force over small vectors built here."""

from __future__ import annotations

import math

import numpy as np
import pytest

from wagelens.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<double>, length string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 35), (97, 40, 133), (64, 129, 64)])
def test_strassen_equals_the_plain_product(shape):
    draw = np.random.default_rng(1)
    a, b = draw.integers(-5000, 5000, shape[:2]), draw.integers(-5000, 5000, shape[1:])
    assert (negatives.strassen(a, b) == a @ b).all()


def test_scores_beyond_64_bits_are_an_error():
    large = np.full((2, 4), 1 << 30)
    with pytest.raises(OverflowError):
        negatives._scores(large, large)


def _expected(rows, anchors, positives, count, low, high):
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor in anchors & usable.keys():
        label, vector = usable[anchor]
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in usable.items() if len(v) == len(vector)}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if usable[i][0] == label and i != anchor][:positives]:
            fits = [i for i in order if usable[i][0] != label and low * score[positive] <= 100 * score[i] <= high * score[positive]]
            out += [(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(fits[:count], start=1)]
    return sorted(out)


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHOR_VALUES", 200)
    monkeypatch.setattr(negatives, "CANDIDATE_VALUES", 1500)
    draw = np.random.default_rng(2)
    rows = [(i, int(i % 4 if i % 3 else 0), draw.normal(0.3, 0.4, 12).round(1).tolist(), "x") for i in range(400)]
    rows[5] = rows[5][:2] + (rows[6][2], "x")  # ties
    odd = [(400, 1, None, "x"), (401, None, [1.0] * 12, "x"), (None, 1, [1.0] * 12, "x"), (402, 1, [math.nan] * 12, "x"), (410, 2, [math.inf] + [0.0] * 11, "x"), (420, 1, [], None), (430, 3, [0.0] * 12, None), (440, 9, [1.0, 2.0], None), (450, 9, [None] * 12, None)]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    got = negatives.hard_negatives(table.where("vec_id % 10 = 0"), table.union(table), positives=3, negatives=4)
    expected = _expected(rows + odd, set(range(0, 500, 10)), 3, 4, 30, 90)
    assert expected and sorted(tuple(row) for row in got.collect()) == expected


def test_empty_tables_give_no_rows(spark):
    table = spark.createDataFrame([(1, 1, [1.0], None), (2, 1, [1.0], None)], SCHEMA)
    assert negatives.hard_negatives(table.limit(0), table).count() == 0
    assert negatives.hard_negatives(table, table.limit(0)).count() == 0
    assert negatives.hard_negatives(table, table).count() == 0  # no other label
