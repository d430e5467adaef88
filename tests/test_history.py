"""The mart's history against a mart built anew from what had arrived by each month's end."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same_rows, duck_for
from wagelens.operators.economics import CITY_MART_SQL
from wagelens.operators.quality import LATEST_VERSIONS_SQL
from wagelens.plans.jobs import mart_history_table


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_every_month_is_the_mart_of_that_time(spark, data_root, name):
    folder = os.path.join(data_root, name)
    got = mart_history_table(spark, folder).toPandas()
    duck = duck_for(folder)
    months = duck.execute("SELECT unnest(generate_series(date_trunc('month', min(ingested_at)), max(ingested_at), INTERVAL 1 MONTH)) FROM postings").fetchall()
    duck.execute("ALTER VIEW postings RENAME TO arrivals")
    assert set(got.month) <= {f"{month:%Y-%m}" for (month,) in months}
    for (month,) in months:
        duck.execute(f"CREATE OR REPLACE TABLE arrived AS SELECT * FROM arrivals WHERE ingested_at < TIMESTAMP '{month}' + INTERVAL 1 MONTH")
        duck.execute(f"CREATE OR REPLACE TABLE postings AS {LATEST_VERSIONS_SQL.replace('postings', 'arrived')}")
        assert_same_rows(got[got.month == f"{month:%Y-%m}"].drop(columns="month"), duck.execute(CITY_MART_SQL).df())
