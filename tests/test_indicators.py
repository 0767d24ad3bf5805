"""Indicator values on short hand-computed series, and their invariants."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlewick.operators.indicators import add_indicators
from candlewick.plans.silver import silver_backfill, silver_daily

BARS = "date date, symbol string, open double, high double, low double, close double, adj_close double, volume bigint"


def _bars(spark, closes, volumes, start=dt.date(2024, 1, 1), symbol="AAA", weekdays=False):
    rows, d = [], start
    for c, v in zip(closes, volumes):
        if weekdays:
            while d.weekday() >= 5:
                d += dt.timedelta(days=1)
        c = None if c is None else float(c)
        rows.append((d, symbol, c, c, c, c, c, v))
        d += dt.timedelta(days=1)
    return spark.createDataFrame(rows, BARS)


def _by_row(df):
    return [r.asDict() for r in df.orderBy("date").collect()]


def test_warmup_missing_and_zero_volume(spark):
    out = _by_row(add_indicators(_bars(spark, [10, 11, 9, 12, 12], [100, 200, None, 0, 300])))
    expected = [
        (10, 100, None, None, None, 100, 1),
        (10.5, 100, 11.914214, 9.085786, 0.1, 150, 1.333333),
        (10, 33.333333, 12, 8, -0.181818, 150, None),
        (10.5, 66.666667, 13.081989, 7.918011, 0.333333, 100, 0),
        (10.8, 66.666667, 13.407681, 8.192319, 0, 150, 2),
    ]
    cols = ["sma_20", "rsi_14", "bollinger_upper", "bollinger_lower", "daily_return", "volume_sma_20", "volume_ratio"]
    for row, exp in zip(out, expected):
        for c, e in zip(cols, exp):
            if e is None:
                assert row[c] is None, (c, row)
            else:
                assert row[c] == pytest.approx(e, abs=1e-6), (c, row[c], e)
        # With five rows every moving mean is the same and MACD is flat.
        for c in ("sma_50", "sma_200", "ema_12", "ema_26"):
            assert row[c] == pytest.approx(row["sma_20"])
        assert row["macd"] == pytest.approx(0) and row["macd_signal"] == pytest.approx(0)


def test_frame_boundaries(spark):
    n = 250
    out = _by_row(add_indicators(_bars(spark, [float(i) for i in range(1, n + 1)], [1000] * n, weekdays=True)))
    golden = {
        13: (7, 7, 7, 7.5, 7, 0.5, 0.055556, 0.444444, 14.788881),
        26: (16.5, 13.5, 13.5, 20.5, 13.5, 7, 5, 2, 28.33216),
        34: (24.5, 17.5, 17.5, 28.5, 21.5, 7, 7, 0, 36.33216),
        200: (190.5, 175.5, 100.5, 194.5, 187.5, 7, 7, 0, 202.33216),
        250: (240.5, 225.5, 150.5, 244.5, 237.5, 7, 7, 0, 252.33216),
    }
    cols = ["sma_20", "sma_50", "sma_200", "ema_12", "ema_26", "macd", "macd_signal", "macd_histogram",
            "bollinger_upper"]
    for i, exp in golden.items():
        row = out[i - 1]
        for c, e in zip(cols, exp):
            assert row[c] == pytest.approx(e, abs=1e-5), (i, c, row[c], e)
    assert all(r["rsi_14"] == 100 for r in out)
    assert all(r["volume_ratio"] == pytest.approx(1) for r in out)


def test_daily_lookback_differs_from_backfill(spark):
    n = 250
    bars = _bars(spark, [float(i) for i in range(1, n + 1)], [1000] * n, start=dt.date(2024, 1, 1), weekdays=True)
    last = bars.agg(F.max("date")).first()[0]
    assert last.weekday() == 4  # row 250 falls on a Friday
    bronze = bars.select(F.to_timestamp_ntz(F.col("date").cast("string")).alias("bar_date"), "symbol", "open",
                         "high", "low", "close", "adj_close", F.col("volume").cast("double"))
    daily = silver_daily(bronze, last, 200).first()
    full = silver_daily(bronze, last, None).first()
    assert daily["sma_200"] == pytest.approx(178)
    assert full["sma_200"] == pytest.approx(150.5)
    backfill = silver_backfill(bronze).filter(F.col("date") == last).first()
    assert full.asDict() == backfill.asDict()


@pytest.mark.parametrize(
    "closes, check",
    [
        ([5.0] * 30, "flat"),
        ([30.0 - i for i in range(30)], "falling"),
    ],
)
def test_edge_series(spark, closes, check):
    out = _by_row(add_indicators(_bars(spark, closes, [10] * len(closes))))
    if check == "flat":
        assert all(r["rsi_14"] == 100 for r in out)
        for r in out[1:]:
            assert r["bollinger_upper"] == pytest.approx(r["close"]) and r["bollinger_lower"] == pytest.approx(r["close"])
    else:
        assert out[0]["rsi_14"] == 100 and all(r["rsi_14"] == 0 for r in out[1:])


def test_zero_previous_close_and_zero_volumes(spark):
    out = _by_row(add_indicators(_bars(spark, [0.0, 5.0, 6.0], [0, 0, 0])))
    assert out[1]["daily_return"] is None
    assert all(r["volume_ratio"] is None for r in out)


def test_invariants_on_sample(spark, lake):
    rows = silver_backfill(spark.read.parquet(f"{lake}/bronze_bars.parquet"))
    bad = rows.filter(
        (F.col("rsi_14") < 0) | (F.col("rsi_14") > 100)
        | (F.col("bollinger_upper") < F.col("sma_20") - 1e-9)
        | (F.col("bollinger_lower") > F.col("sma_20") + 1e-9)
    )
    assert bad.count() == 0


def test_later_bars_do_not_change_earlier_rows(spark, lake):
    bronze = spark.read.parquet(f"{lake}/bronze_bars.parquet")
    cut = dt.datetime(2022, 1, 1)
    early = silver_backfill(bronze.filter(F.col("bar_date") < F.lit(cut).cast("timestamp_ntz")))
    full = silver_backfill(bronze).filter(F.col("date") < F.lit(cut.date()))
    assert early.exceptAll(full).count() == 0 and full.exceptAll(early).count() == 0
