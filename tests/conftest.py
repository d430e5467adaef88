"""Shared fixtures: one local Spark session, data folders and a DuckDB connection."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd
import pytest

from wagelens.session import checkpoint_root, local_session

TABLES = [
    "postings",
    "city_costs",
    "city_coords",
    "company_cities",
    "city_order",
    "salary_requests",
    "seeker_requests",
    "trend_requests",
    "facet_requests",
]


@pytest.fixture(scope="session")
def spark():
    s = local_session(4, shuffle_partitions=8, app="wagelens-tests")
    s.sparkContext.setLogLevel("ERROR")
    # The session's checkpoint folder, or a fresh one when none is configured.
    checkpoint_root(s)
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def folder(data_root) -> str:
    """The sf0.01 tables."""
    return os.path.join(data_root, "sf0.01")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(folder):
    return duck_for(folder)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0) and v.tzinfo is None:
        return v.date()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=_key)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Equal as multisets of rows; doubles compared with a tolerance."""
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (c, ra, rb)
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (c, ra, rb)
            else:
                if hasattr(y, "date") and hasattr(x, "date") and type(x) is not type(y):
                    x, y = pd.Timestamp(x), pd.Timestamp(y)
                assert x == y, (c, ra, rb)
