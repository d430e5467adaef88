"""Harmonized postings against brute force, on the odd rows and on rows built here."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from wagelens.operators import harmonize
from wagelens.plans import jobs
from wagelens.schemas import POSTING_COLUMNS
from wagelens.session import fresh_location

TEXTS = harmonize.COLUMNS


def _merge(values):
    """The replacement of each value, by counting stripped spellings in groups of equal lower case."""
    groups = defaultdict(Counter)
    for value in values:
        groups[value.strip().lower()][value.strip()] += 1
    return {value: min(groups[value.strip().lower()].items(), key=lambda item: (-item[1], item[0]))[0] for value in set(values)}


def _expected(rows):
    best = {name: _merge([row[name] for row in rows if row[name] is not None]) for name in TEXTS}
    skills = _merge([skill for row in rows if row["skills_required"] is not None for skill in row["skills_required"].split(",")])
    out = []
    for row in rows:
        new = dict(row) | {name: best[name].get(row[name]) for name in TEXTS}
        if row["skills_required"] is not None:
            new["skills_required"] = ",".join(skills[skill] for skill in row["skills_required"].split(","))
        out.append(new)
    return out


def _sorted(rows):
    return sorted(repr([row[name] for name in POSTING_COLUMNS]) for row in rows)


def test_harmonizing_equals_brute_force_and_changes_nothing_twice(spark, data_root):
    output = fresh_location(spark, "harmonize-check")
    once = jobs.run_harmonize_job(spark, os.path.join(data_root, "odd"), output)
    rows = [row.asDict() for row in spark.read.parquet(os.path.join(data_root, "odd", "postings.parquet")).collect()]
    assert _sorted(row.asDict() for row in once.collect()) == _sorted(_expected(rows))
    found = harmonize.spellings(once)
    assert found.where("value <> replacement").isEmpty()
    merged = spark.read.parquet(f"{output}/merged_spellings")
    assert merged.count() > 0 and merged.columns == ["column", "value", "rows", "replacement"]


def test_ties_nulls_and_repeated_skills(spark):
    rows = [("b ", " x,,X ,\tx"), ("B", None), (None, ""), (" B", "y"), ("b", "x")]
    columns = {name: None for name in TEXTS}
    table = spark.createDataFrame([columns | {"city": city, "skills_required": skills} for city, skills in rows], ", ".join(f"{name} string" for name in (*TEXTS, "skills_required")))
    got = harmonize.harmonized(table, harmonize.spellings(table)).collect()
    assert sorted(((row.city, row.skills_required) for row in got), key=repr) == sorted([("B", "x,,x,x"), ("B", None), (None, ""), ("B", "y"), ("B", "x")], key=repr)
