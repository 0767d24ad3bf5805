"""Cleaning: column handling, dropped rows, the duplicate rule and the quarantine law."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from candlewick.operators.clean import bar_quarantine, clean_bars, duplicate_bar_report

BRONZE = (
    "bar_date timestamp_ntz, symbol string, open double, high double, low double, close double, "
    "adj_close double, volume double, dividends double, stock_splits double, year int, month int, day int"
)


def _ts(d):
    return dt.datetime(d.year, d.month, d.day)


def _row(day, symbol, close, volume=100.0, open_=1.0):
    return (_ts(day) if day else None, symbol, open_, 2.0, 0.5, close, close, volume, 0.0, 0.0,
            day.year if day else 2024, day.month if day else 1, day.day if day else 1)


D1, D2 = dt.date(2024, 4, 15), dt.date(2024, 4, 16)


def test_drops_incomplete_rows_and_keeps_partial_ones(spark):
    rows = [
        _row(None, "A", 10.0),
        _row(D1, None, 10.0),
        _row(D1, "A", None),
        _row(D1, "B", float("nan")),
        _row(D1, "C", 10.0, volume=None, open_=None),
    ]
    out = clean_bars(spark.createDataFrame(rows, BRONZE)).collect()
    assert [(r.symbol, r.open, r.volume) for r in out] == [("C", None, None)]


def test_duplicate_rule_and_truncation(spark):
    rows = [
        _row(D1, "A", 10.0, volume=100.7),
        _row(D1, "A", 11.0, volume=50.0),
        _row(D1, "A", None, volume=1000.0),
        _row(D2, "A", 12.0, volume=10.0),
        _row(D2, "A", 12.0, volume=10.0),
    ]
    out = {r.date: r for r in clean_bars(spark.createDataFrame(rows, BRONZE)).collect()}
    assert out[D1].close == 10.0 and out[D1].volume == 100
    assert out[D2].close == 12.0 and len(out) == 2


def test_symbols_kept_as_stored_and_unknown_columns_dropped(spark):
    df = spark.createDataFrame([_row(D1, " abc ", 5.0)], BRONZE).withColumn("extra", F.lit(1))
    out = clean_bars(df)
    assert out.columns == ["date", "symbol", "open", "high", "low", "close", "adj_close", "volume"]
    assert out.first().symbol == " abc "


def test_vendor_style_names(spark):
    df = spark.createDataFrame([_row(D1, "A", 5.0)], BRONZE).select(
        F.col("bar_date").alias("Date"), F.col("symbol").alias("Symbol"), F.col("open").alias("Open"),
        F.col("high").alias("High"), F.col("low").alias("Low"), F.col("close").alias("Close"),
        F.col("adj_close").alias("Adj Close"), F.col("volume").cast("bigint").alias("Volume"),
        F.col("dividends").alias("Dividends"), F.col("stock_splits").alias("Stock Splits"),
    )
    assert clean_bars(df).first().close == 5.0


def test_result_ignores_row_order(spark, lake):
    bronze = spark.read.parquet(f"{lake}/bronze_bars.parquet")
    a = clean_bars(bronze)
    b = clean_bars(bronze.repartition(13).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quarantine_accounts_for_every_row(spark, lake):
    bronze = spark.read.parquet(f"{lake}/bronze_bars.parquet")
    q = bar_quarantine(bronze)
    assert clean_bars(bronze).count() + q.count() == bronze.count()
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {"null_key", "null_close", "duplicate"}


def test_quarantine_identical_copies(spark):
    rows = [_row(D1, "A", 10.0)] * 3 + [_row(D1, "A", 9.0, volume=5.0), _row(D1, "B", None)]
    df = spark.createDataFrame(rows, BRONZE)
    q = bar_quarantine(df).collect()
    reasons = sorted(r.reason for r in q)
    assert reasons == ["duplicate", "duplicate", "duplicate", "null_close"]
    assert clean_bars(df).count() + len(q) == len(rows)


def test_duplicate_report(spark):
    rows = [_row(D1, "A", 10.0), _row(D1, "A", 10.0), _row(D1, "A", 10.0, volume=50.0), _row(D2, "A", 1.0)]
    out = duplicate_bar_report(spark.createDataFrame(rows, BRONZE)).collect()
    assert [(r.copies, r.versions, r.kept_volume) for r in out] == [(3, 2, 100)]
