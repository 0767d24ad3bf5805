"""Zone, calendar and storage-key expressions."""

from __future__ import annotations

import datetime as dt

import pytest

from candlewick.functions.dates import bronze_key, exchange_date, key_date, silver_dir, text_date


def test_text_dates_keep_the_exchange_date(spark):
    df = spark.createDataFrame([("2025-04-14T00:00:00+05:30",), ("2025-04-14 00:00:00",), ("junk",)], "t string")
    got = [r[0] for r in df.select(text_date("t")).collect()]
    assert got == [dt.date(2025, 4, 14), dt.date(2025, 4, 14), None]


def test_exchange_date_turns_at_1830_utc(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 4, 14, 18, 29, 59, tzinfo=dt.timezone.utc),),
         (dt.datetime(2025, 4, 14, 18, 30, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
    got = [r[0] for r in df.select(exchange_date("ts")).collect()]
    assert got == [dt.date(2025, 4, 14), dt.date(2025, 4, 15)]


@pytest.mark.parametrize("key, expected", [
    ("bronze/stocks/year=2025/month=04/day=14/data.parquet", dt.date(2025, 4, 14)),
    ("bronze/stocks/year=2025/month=4/day=7/part-0.parquet", dt.date(2025, 4, 7)),
    ("bronze/stocks/_SUCCESS", None),
    ("bronze/stocks/stray.parquet", None),
    ("bronze/stocks/year=2025/month=02/day=30/data.parquet", None),
    ("bronze/stocks/year=2025/month=13/day=01/data.parquet", None),
    ("bronze/stocks_old/year=2025/month=01/day=01/data.parquet", None),
    ("bronze/stocks/year=2025/month=01/day=01.parquet", None),
])
def test_key_dates(spark, key, expected):
    assert spark.createDataFrame([(key,)], "k string").select(key_date("k")).first()[0] == expected


def test_keys_round_trip(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 5),)], "d date")
    row = df.select(bronze_key("d").alias("k"), silver_dir("d").alias("s")).first()
    assert row.k == "bronze/stocks/year=2024/month=03/day=05/data.parquet"
    assert row.s == "year=2024/month=3/day=5"
    assert spark.createDataFrame([(row.k,)], "k string").select(key_date("k")).first()[0] == dt.date(2024, 3, 5)


def test_lookback_bounds(spark):
    from candlewick.plans.silver import bronze_lookback

    as_of = dt.date(2024, 12, 1)
    rows = [(dt.datetime.combine(as_of - dt.timedelta(days=k), dt.time()),) for k in (200, 201, -3)]
    df = spark.createDataFrame(rows, "bar_date timestamp_ntz")
    kept = sorted(r[0].date() for r in bronze_lookback(df, as_of, 200).collect())
    assert kept == [as_of - dt.timedelta(days=200), as_of + dt.timedelta(days=3)]
