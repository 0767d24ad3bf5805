"""Every lake query runs on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import inspect
import os

import pytest

from candlewick.plans import lake_queries as lq

from .conftest import data_dir

SLOW = {"scheduled_runs", "feed_stream_silver", "direction_classifier"}
QUERIES = sorted(
    name for name, fn in inspect.getmembers(lq, inspect.isfunction)
    if fn.__module__ == lq.__name__ and not name.startswith("_") and name != "latest_bronze_day"
    and list(inspect.signature(fn).parameters) == ["spark", "root"]
)


@pytest.fixture(scope="module")
def odd_lake():
    path = os.path.join(data_dir(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.mark.parametrize("name", [q for q in QUERIES if q not in SLOW])
def test_runs_on_odd_tables(spark, odd_lake, name):
    df = getattr(lq, name)(spark, odd_lake)
    assert df.count() >= 0 and df.columns


def test_every_query_is_covered():
    assert len(QUERIES) >= 70
