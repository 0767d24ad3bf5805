"""Approximate summaries stay within their stated error against exact answers."""

from __future__ import annotations

import math

from candlewick.operators.approx import (
    approx_daily_tickers,
    approx_heavy_tickers,
    approx_median_turnover,
    approx_return_quantiles,
)
from candlewick.operators.clean import clean_bars
from candlewick.plans.silver import silver_backfill


def _ok_rank(values, returned, q, slack):
    vs = sorted(values)
    n = len(vs)
    target = max(1, math.ceil(q * n))
    lo = next(i for i, v in enumerate(vs) if v == returned) + 1
    hi = max(i for i, v in enumerate(vs) if v == returned) + 1
    return lo <= target + slack and hi >= target - slack


def test_daily_tickers(spark, lake, duck):
    got = {r.date: r.tickers for r in approx_daily_tickers(spark.read.parquet(f"{lake}/quote_feed.parquet")).collect()}
    exact = dict(duck.execute(
        "SELECT TRY_CAST(substr(bar_date, 1, 10) AS DATE), count(DISTINCT ticker) FROM quote_feed GROUP BY 1"
    ).fetchall())
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert got[d] == n if n < 100 else abs(got[d] - n) <= 0.05 * n


def test_heavy_tickers(spark, lake, duck):
    got = {r.ticker: r.approx_rows for r in approx_heavy_tickers(spark.read.parquet(f"{lake}/quote_feed.parquet")).collect()}
    total = duck.execute("SELECT count(*) FROM quote_feed").fetchone()[0]
    exact = dict(duck.execute("SELECT ticker, count(*) FROM quote_feed GROUP BY 1").fetchall())
    for t, n in exact.items():
        if n >= 0.01 * total:
            assert t in got
        if n < 0.005 * total:
            assert t not in got
    for t, n in got.items():
        assert abs(n - exact[t]) <= 0.005 * total


def test_median_turnover(spark, lake):
    bars = clean_bars(spark.read.parquet(f"{lake}/bronze_bars.parquet"))
    values = {}
    for r in bars.filter("volume IS NOT NULL").select("symbol", "close", "volume").collect():
        values.setdefault(r.symbol, []).append(r.close * r.volume)
    for r in approx_median_turnover(bars).collect():
        vs = values[r.symbol]
        assert r.n == len(vs)
        assert _ok_rank(vs, r.median_turnover, 0.5, math.ceil(0.01 * len(vs)))


def test_return_quantiles(spark, lake):
    silver = silver_backfill(spark.read.parquet(f"{lake}/bronze_bars.parquet"))
    values = {}
    for r in silver.filter("daily_return IS NOT NULL").select("date", "daily_return").collect():
        values.setdefault(r.date, []).append(r.daily_return)
    for r in approx_return_quantiles(silver).collect():
        vs = values[r.date]
        slack = math.ceil(0.01 * len(vs))
        assert r.n == len(vs)
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert _ok_rank(vs, v, q, slack)
