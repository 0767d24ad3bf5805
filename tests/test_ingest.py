"""Universe batches, download coverage and the market gate on small made-up inputs."""

from __future__ import annotations

import datetime as dt
from candlewick.operators.universe import assign_batches, batch_ticker_lists, preview_symbols, symbol_universe

FEED = (
    "fetch_id bigint, fetched_at timestamp, mode string, batch_no int, ticker string, bar_date string, "
    "open double, high double, low double, close double, adj_close double, volume double"
)
UTC = dt.timezone.utc


def _listing(spark, symbols):
    return spark.createDataFrame([(s, "EQ", "X") for s in symbols], "symbol string, series string, isin string")


def test_101_symbols_make_batches_of_100_and_1(spark):
    symbols = [f"S{i:03d}" for i in range(101)]
    out = assign_batches(symbol_universe(_listing(spark, symbols)), 100).collect()
    sizes = {}
    for r in out:
        sizes[r.batch] = sizes.get(r.batch, 0) + 1
    assert sizes == {1: 100, 2: 1}
    assert {r.symbol: r.position for r in out}["S100"] == 101


def test_universe_is_distinct_and_exact(spark):
    listing = _listing(spark, ["B", "A ", "A", "B", None])
    assert sorted(r.symbol for r in symbol_universe(listing).collect()) == ["A", "A ", "B"]
    lists = batch_ticker_lists(symbol_universe(listing), 2).orderBy("batch").collect()
    assert [(r.symbols, r.tickers) for r in lists] == [(2, "A.NS A .NS"), (1, "B.NS")]
    assert [r.symbol for r in preview_symbols(symbol_universe(listing), 2).collect()] == ["A", "A "]


def _feed(spark, rows):
    return spark.createDataFrame(rows, FEED)


def _bar(fetch, at, mode, ticker, day, close=1.0):
    return (fetch, at, mode, 1, ticker, f"{day}T00:00:00+05:30", close, close, close, close, close, 1.0)


def test_single_ticker_download_and_projection(spark):
    from candlewick.operators.feed import project_bronze, tag_single_symbol

    flat = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 1.5, 10.0, 0.0), (dt.datetime(2024, 1, 3), None, None, None,
                                                                        None, None, None, None)],
        "bar_date timestamp_ntz, open double, high double, low double, close double, adj_close double, "
        "volume double, dividends double",
    )
    out = tag_single_symbol(flat, "ABC&D")
    assert out.columns == ["bar_date", "symbol", "open", "high", "low", "close", "adj_close", "volume"]
    assert out.count() == 2 and {r.symbol for r in out.collect()} == {"ABC&D"}
    partial = project_bronze(flat.select("volume", "bar_date", "close"))
    assert partial.columns == ["bar_date", "close", "volume"]
