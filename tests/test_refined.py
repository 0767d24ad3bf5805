"""Refined-table runs without output, mixed bronze names and refined-table upkeep, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from candlewick.operators.models import symbol_clusters
from candlewick.operators.refined import refined_day_gaps
from candlewick.schema import BARS_SCHEMA


def test_refined_day_gaps(spark):
    d1, d2, d3, d4 = (dt.date(2024, 1, n) for n in (1, 2, 3, 4))
    nan = float("nan")

    def bars(*rows):
        return spark.createDataFrame([(d, s, c, c, c, c, None, v) for d, s, c, v in rows], BARS_SCHEMA)

    clean = bars((d1, "A", 1.0, 5), (d2, "A", 1.0, 5), (d2, "B", nan, None), (d3, "A", 1.0, 5), (d3, "B", 2.0, 5))
    kept = bars((d2, "A", 1.0, 5), (d2, "B", nan, None), (d3, "A", 1.0, 6), (d3, "C", 2.0, 5), (d4, "A", 1.0, 1))
    got = sorted(tuple(r) for r in refined_day_gaps(clean, kept).collect())
    # the first day was never refined, the second agrees, the third has a revised, a new and a lost bar
    assert got == [(d1, "missing", 1, 0, 1), (d3, "changed", 2, 2, 3), (d4, "changed", 0, 1, 1)]


def test_clusters_keep_symbols_without_returns(spark):
    days = [dt.date(2024, 1, n) for n in range(1, 6)]
    rows = [(d, s, r) for s, r0 in (("A", 0.1), ("B", -0.1)) for d, r in zip(days, (r0, r0 * 2, r0, r0 / 2, r0))] + [(days[0], "NEW", None)]
    found = {r.symbol: r.cluster for r in symbol_clusters(spark.createDataFrame(rows, "date date, symbol string, daily_return double"), k=2).collect()}
    assert set(found) == {"A", "B", "NEW"} and found["NEW"] is None and found["A"] != found["B"]
