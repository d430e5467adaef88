"""The Merkle manifest against a plain recursive one, over small tables built here."""

from __future__ import annotations

import hashlib

import pytest

from wagelens.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, place string, received string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text):
    values = (row[0], row[3], row[2], row[4], text)
    return _hash(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in values))


def _proofs(digests):
    """The root over ``digests``, and for each what stands beside its path, as (left, right) from the leaf up."""
    paths, level, above = [[] for _ in digests], list(digests), list(range(len(digests)))
    while len(level) > 1:
        for i, at in enumerate(above):
            run = level[at // 3 * 3 : at // 3 * 3 + 3]
            paths[i].append(("".join(run[: at % 3]), "".join(run[at % 3 + 1 :])))
            above[i] = at // 3
        level = [_hash(*level[i : i + 3]) for i in range(0, len(level), 3)]
    return level[0], paths


def _expected(rows):
    sources = sorted({row[3] for row in rows}, key=lambda source: (source is not None, (source or "").encode()))
    trees = []
    for source in sources:
        members = sorted((row for row in rows if row[3] == source), key=lambda row: (row[0] is not None, row[0] or 0, _leaf(row, row[1])))
        trees.append((members, *_proofs([_leaf(row, row[1]) for row in members])))
    root, above = _proofs([subroot for _, subroot, _ in trees])
    out = []
    for (members, subroot, paths), upper in zip(trees, above):
        for row, path in zip(members, paths):
            folded = _leaf(row, row[7])
            for left, right in path + upper:
                folded = _hash(left, folded, right)
            proof = _hash(*(part for step in path + upper for part in step))
            out.append((row[0], _leaf(row, row[1]), subroot, root, proof, folded, folded == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("count", [70, 2300])
def test_proofs_equal_a_plain_tree(spark, count):
    """The larger table has a source of more than one block."""
    rows = []
    for i in range(count):
        source = None if i % 9 == 0 else "alone" if i == 1 else ("b", "Ü", "a")[min(i % 7, 2)]
        text = None if i % 11 == 0 else "" if i % 13 == 0 else f"line {i}\nnext ü"
        received = text and text.replace("\n", "") if i % 2 else text
        rows.append((None if i % 17 == 3 else i % (count - 9), text, None if i % 5 == 0 else "de", source, i, "x", None, received))
    got = manifest.proof_digests(spark.createDataFrame(rows, SCHEMA), "received").collect()
    expected = _expected(rows)
    assert sorted((tuple(row) for row in got), key=repr) == expected
    assert 0 < sum(row.verified for row in got) < len(got)


def test_an_empty_corpus_and_a_single_document(spark):
    one = spark.createDataFrame([(1, "text", "de", "a", 4, None, None, None)], SCHEMA)
    assert manifest.document_proofs(one.limit(0)).count() == 0
    row = manifest.document_proofs(one).first()
    assert row.leaf == row.subroot == row.root and row.path == [] and row.verified
