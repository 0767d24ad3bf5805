"""Replaying scheduler triggers over a lake copy."""

from __future__ import annotations

import datetime as dt
import glob
from candlewick.plans.silver import silver_daily, silver_days
from candlewick.schema import BRONZE_LAKE_SCHEMA
from tests.frames import assert_same, rows_of

UTC = dt.timezone.utc


def _days(first: dt.date, number: int) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range(number)]


def _bronze(spark, series: dict[str, list[dt.date]]):
    """Made-up bars whose prices differ from day to day."""
    rows = []
    for k, (symbol, days) in enumerate(series.items()):
        for i, d in enumerate(days):
            close = 100.0 + k + (i * 37 % 23) / 7
            bar = {"bar_date": dt.datetime(d.year, d.month, d.day), "symbol": symbol, "open": close, "high": close + 1,
                   "low": close - 1, "close": close, "adj_close": close, "volume": 1000.0 + i * 13 % 101,
                   "year": d.year, "month": d.month, "day": d.day}
            rows.append(tuple(bar.get(c) for c in BRONZE_LAKE_SCHEMA.names))
    return spark.createDataFrame(rows, BRONZE_LAKE_SCHEMA)


def test_days_refreshed_together_equal_days_refreshed_alone(spark):
    days = _days(dt.date(2023, 1, 1), 420)
    bronze = _bronze(spark, {
        "EVERYDAY": days, "WEEKDAYS": [d for d in days if d.weekday() < 5], "SPARSE": days[::7], "NEW": days[-30:],
    })
    chosen = [days[250], days[390], days[397], days[419], dt.date(2025, 1, 1)]
    alone = [row for d in chosen for row in rows_of(silver_daily(bronze, d))]
    assert len(alone) > 8
    assert_same(silver_days(bronze, chosen), alone)
