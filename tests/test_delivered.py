"""CSV deliveries: quotes, line breaks inside fields, malformed records, and files read in parts."""

from __future__ import annotations

import csv
import datetime
import io

import pytest

from wagelens import schemas
from wagelens.sources import delivered
from wagelens.sources.delivered import load_postings_files

NAMES = schemas.POSTINGS.names
ARRIVED = datetime.datetime(2025, 3, 4, 5, 6, 7, 123456)
# Invented employers whose names are hard to read back from CSV.
COMPANIES = ["Plain", " outer space ", 'the "quoted" one', "a,b", "two\nlines", '"\n"\n,\n', "back\\slash\\", "carriage\r\nreturn", "", "N/A", "é 日本", "x\n" * 40 + "end"]


def _record(number: int, company: str, salary: str = "12.5") -> list[str]:
    row = dict.fromkeys(NAMES, "") | {"job_id": f"J{number}", "company": company, "salary_lpa": salary, "ingested_at": str(ARRIVED)}
    return [row[name] for name in NAMES]


def _text(rows: list[list[str]], end: str = "\n") -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator=end).writerows(rows)
    return out.getvalue()


@pytest.fixture(params=["128MB", "70"])
def part_size(spark, request):
    """Files read whole, and in parts far smaller than some records."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield request.param
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_texts_come_back_exactly_and_malformed_records_are_set_aside(spark, tmp_path, part_size):
    good = [_record(i, company) for i, company in enumerate(COMPANIES)]
    short, long, unpriced = _record(90, "two\nlines")[:-1], [*_record(91, "x"), "more"], _record(92, 'a "b"', "on request")
    files = tmp_path / "files"
    files.mkdir()
    (files / "a.csv").write_text(_text([NAMES, *good[:6], short, *good[6:]]), newline="")
    (files / "b.csv").write_text(_text([NAMES, long, unpriced, good[0]], "\r\n") + "\r\n", newline="")
    (files / "c.csv").write_text(_text([NAMES]), newline="")

    target = f"file://{tmp_path}/postings"
    table = load_postings_files(spark, f"file://{files}", target)
    assert table.schema == schemas.POSTINGS
    got = sorted((int(row.job_id[1:]), row.company, row.salary_lpa, row.ingested_at) for row in table.collect())
    expected = [(i, company if company not in ("", "N/A") else None, 12.5, ARRIVED) for i, company in enumerate(COMPANIES)]
    assert got == sorted([expected[0], *expected])

    rejected = {row.record: row.reason for row in spark.read.parquet(f"{target}-rejected").collect()}
    fields = "the record does not have 13 fields"
    assert rejected == {_text([short], ""): fields, _text([long], ""): fields, _text([unpriced], ""): "salary_lpa is not of type double"}
    assert [tuple(row) for row in spark.read.parquet(f"{target}-counts").collect()] == [(len(COMPANIES) + 1, 3)]


def test_headers_must_agree_and_be_complete(spark, tmp_path):
    for name, header in {"a.csv": NAMES, "b.csv": NAMES[::-1]}.items():
        (tmp_path / name).write_text(_text([header]))
    with pytest.raises(ValueError, match="different header lines"):
        load_postings_files(spark, f"file://{tmp_path}", f"file://{tmp_path}/out")
    with pytest.raises(ValueError, match="lacks"):
        (tmp_path / "c.csv").write_text(_text([NAMES[1:]]))
        load_postings_files(spark, f"file://{tmp_path}/c.csv", f"file://{tmp_path}/out")


def test_plain_lines_are_neither_shuffled_nor_stored_beside_their_values(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text(_text([NAMES, _record(1, "x"), _record(2, "y", "on request")]))
    stored = {}
    monkeypatch.setattr(delivered, "written", lambda df, name, write=delivered.written: stored.setdefault(name, write(df, name)))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large files
    try:
        plan = delivered.csv_records(spark, f"file://{tmp_path}/a.csv")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    load_postings_files(spark, f"file://{tmp_path}/a.csv", f"file://{tmp_path}/out")
    assert [row.reason for row in stored["parsed-postings"].where("record is not null").collect()] == ["salary_lpa is not of type double"]
