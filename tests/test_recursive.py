"""Recursive EMAs and Wilder's RSI against a plain row-by-row loop."""

from __future__ import annotations

import pytest

from candlewick.operators.clean import clean_bars
from candlewick.operators.recursive import ema_recursive, wilder_rsi


def _series(bars):
    out = {}
    for r in bars.select("symbol", "date", "close").orderBy("symbol", "date").collect():
        out.setdefault(r.symbol, []).append((r.date, r.close))
    return out


def _ema_loop(xs, n):
    a, out = 2.0 / (n + 1), []
    for i, x in enumerate(xs):
        out.append(x if i == 0 else a * x + (1 - a) * out[-1])
    return out


def _wilder_loop(closes, period=14):
    gains = [0.0] + [max(b - a, 0.0) for a, b in zip(closes, closes[1:])]
    losses = [0.0] + [max(a - b, 0.0) for a, b in zip(closes, closes[1:])]
    ag, al = [], []
    for i in range(len(closes)):
        if i < period:
            ag.append(sum(gains[: i + 1]) / (i + 1))
            al.append(sum(losses[: i + 1]) / (i + 1))
        else:
            ag.append(((period - 1) * ag[-1] + gains[i]) / period)
            al.append(((period - 1) * al[-1] + losses[i]) / period)
    rsi = [100.0 if l == 0 else 100.0 - 100.0 / (1.0 + g / l) for g, l in zip(ag, al)]
    return ag, al, rsi


@pytest.fixture(scope="module")
def bars(spark, tiny_lake):
    df = clean_bars(spark.read.parquet(f"{tiny_lake}/bronze_bars.parquet")).cache()
    yield df
    df.unpersist()


def test_ema_matches_loop(bars):
    got = {(r.symbol, r.date): r for r in ema_recursive(bars).collect()}
    for symbol, rows in _series(bars).items():
        closes = [c for _, c in rows]
        e12, e26 = _ema_loop(closes, 12), _ema_loop(closes, 26)
        macd = [a - b for a, b in zip(e12, e26)]
        signal = _ema_loop(macd, 9)
        for i, (d, _) in enumerate(rows):
            r = got[(symbol, d)]
            assert r.ema_12 == pytest.approx(e12[i], rel=1e-9)
            assert r.ema_26 == pytest.approx(e26[i], rel=1e-9)
            assert r.macd_signal == pytest.approx(signal[i], rel=1e-7, abs=1e-9)
            assert r.macd_histogram == pytest.approx(macd[i] - signal[i], rel=1e-7, abs=1e-9)
    assert len(got) == bars.count()


def test_wilder_matches_loop(bars):
    got = {(r.symbol, r.date): r for r in wilder_rsi(bars).collect()}
    for symbol, rows in _series(bars).items():
        ag, al, rsi = _wilder_loop([c for _, c in rows])
        for i, (d, _) in enumerate(rows):
            r = got[(symbol, d)]
            assert r.avg_gain == pytest.approx(ag[i], rel=1e-9, abs=1e-12)
            assert r.avg_loss == pytest.approx(al[i], rel=1e-9, abs=1e-12)
            assert r.rsi_wilder == pytest.approx(rsi[i], rel=1e-9, abs=1e-9)
