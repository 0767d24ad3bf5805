"""Streaming jobs: any arrival order and batch split gives the batch result; restarts resume."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from candlewick.operators.feed import feed_latest_bars
from candlewick.operators.indicators import add_indicators
from candlewick.schema import QUOTE_FEED_SCHEMA
from candlewick.streaming.feed_stream import LatestBarsJob, RefinedRowsJob, feed_stream


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def feed_files(spark, tiny_lake, tmp_path_factory):
    """The small feed split into six files in a shuffled order (late rows first)."""
    feed = spark.read.parquet(f"{tiny_lake}/quote_feed.parquet")
    folder = str(tmp_path_factory.mktemp("feed"))
    shuffled = feed.withColumn("_part", F.pmod(F.xxhash64("fetch_id", "ticker", "bar_date"), F.lit(6)))
    for i in (5, 2, 0, 4, 1, 3):
        shuffled.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")
    files = []
    for i, sub in enumerate((5, 2, 0, 4, 1, 3)):
        src = [f for f in os.listdir(f"{folder}/part{sub}") if f.endswith(".parquet")][0]
        dst = f"{folder}/feed-{i:02d}.parquet"
        os.link(f"{folder}/part{sub}/{src}", dst)
        files.append(dst)
    return folder, feed


def _state(scratch):
    return f"{scratch}/state-{uuid.uuid4().hex}"


def _stream(spark, folder, per_trigger):
    return feed_stream(spark, folder, max_files_per_trigger=per_trigger).filter(
        F.input_file_name().rlike("feed-[0-9]+[.]parquet$"))


def test_latest_bars_any_order(spark, feed_files, scratch):
    folder, feed = feed_files
    job = LatestBarsJob(spark, _state(scratch))
    job.start(_stream(spark, folder, 1)).awaitTermination()
    assert _same(job.table(), feed_latest_bars(feed))


def test_latest_bars_restart_resumes(spark, feed_files, scratch):
    folder, feed = feed_files
    state = _state(scratch)
    first = LatestBarsJob(spark, state)
    q = first.start(_stream(spark, folder, 2), available_now=False)
    q.processAllAvailable()
    q.stop()
    # A second run on the same state folder sees nothing new and keeps the table.
    again = LatestBarsJob(spark, state)
    again.start(_stream(spark, folder, 2)).awaitTermination()
    assert _same(again.table(), feed_latest_bars(feed))


def test_refined_rows_match_batch(spark, feed_files, scratch):
    folder, feed = feed_files
    job = RefinedRowsJob(spark, _state(scratch))
    job.start(_stream(spark, folder, 2)).awaitTermination()
    latest = feed_latest_bars(feed).filter(F.col("close").isNotNull() & ~F.isnan("close")).drop("fetched_at")
    expected = add_indicators(latest).select(
        "*", F.year("date").alias("year"), F.month("date").alias("month"), F.dayofmonth("date").alias("day"))
    got = job.refined()
    assert got.count() == expected.count()
    cols = [c for c in expected.columns if c not in ("date", "symbol")]
    joined = got.alias("g").join(expected.alias("e"), ["symbol", "date"])
    assert joined.count() == expected.count()
    diffs = joined.filter(
        F.exists(F.array(*[
            ~F.coalesce(F.abs(F.col(f"g.{c}") - F.col(f"e.{c}")) <= 1e-6, F.col(f"g.{c}").isNull() & F.col(f"e.{c}").isNull())
            for c in cols
        ]), lambda x: x)
    )
    assert diffs.count() == 0


def test_day_coverage_resumes_after_restart(spark, tiny_lake, scratch):
    from candlewick.functions.dates import text_date
    from candlewick.streaming.feed_stream import day_coverage, run_aggregate

    feed = spark.read.parquet(f"{tiny_lake}/quote_feed.parquet")
    folder, state = f"{scratch}/deliveries", _state(scratch)
    halves = feed.withColumn("_h", F.pmod(F.xxhash64("fetch_id", "ticker", "bar_date"), F.lit(2)))

    def deliver(half, name):
        halves.filter(F.col("_h") == half).drop("_h").coalesce(2).write.parquet(f"{folder}/{name}")
        for f in os.listdir(f"{folder}/{name}"):
            if f.endswith(".parquet"):
                os.link(f"{folder}/{name}/{f}", f"{folder}/{name}-{f}")

    deliver(0, "first")

    def run_once():
        stream = feed_stream(spark, folder).filter(F.input_file_name().rlike("/deliveries/[a-z]+-part"))
        run_aggregate(day_coverage(stream), f"{state}/table", f"{state}/checkpoint").awaitTermination()

    run_once()
    deliver(1, "second")
    run_once()
    got = spark.read.parquet(f"{state}/table")
    d = feed.withColumn("date", text_date("bar_date"))
    expected = d.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(F.col("close").isNotNull(), F.col("ticker"))).alias("symbols"),
        F.count_distinct("fetch_id").alias("fetches"),
    )
    assert _same(got.select("date", "rows", "symbols", "fetches"), expected)


def test_refined_rows_restart_ends_with_the_same_table(spark, feed_files, scratch):
    folder, feed = feed_files
    state = _state(scratch)
    first = RefinedRowsJob(spark, state)
    q = first.start(_stream(spark, folder, 3), available_now=False)
    q.processAllAvailable()
    q.stop()
    RefinedRowsJob(spark, state).start(_stream(spark, folder, 3)).awaitTermination()
    uninterrupted = RefinedRowsJob(spark, _state(scratch))
    uninterrupted.start(_stream(spark, folder, 6)).awaitTermination()
    assert _same(RefinedRowsJob(spark, state).refined(), uninterrupted.refined())


def test_late_revisions_empty_days_and_leave_distant_ones(spark, scratch):
    # made-up deliveries: AAA trades on 260 days, BBB on one more day that is withdrawn later
    first = dt.date(2023, 1, 1)

    def delivery(number, bars):
        rows = []
        for ticker, offset, close in bars:
            row = dict.fromkeys(QUOTE_FEED_SCHEMA.names, close)
            row |= {
                "fetch_id": number, "fetched_at": dt.datetime(2024, 1, number), "mode": "daily", "batch_no": 1,
                "ticker": f"{ticker}.NS", "bar_date": f"{first + dt.timedelta(offset)}T00:00:00+05:30", "volume": 10.0,
            }
            rows.append(tuple(row[c] for c in QUOTE_FEED_SCHEMA.names))
        return spark.createDataFrame(rows, QUOTE_FEED_SCHEMA)

    def files(offset):
        day = first + dt.timedelta(offset)
        return sorted(os.listdir(f"{job.silver_path}/year={day.year}/month={day.month}/day={day.day}"))

    old = delivery(1, [("AAA", i, 100.0 + i % 7) for i in range(260)] + [("BBB", 300, 5.0)])
    new = delivery(2, [("AAA", 20, 150.0), ("BBB", 300, None)])
    job = RefinedRowsJob(spark, _state(scratch))
    job.process(old, 0)
    near, distant = files(219), files(220)
    job.process(new, 1)
    assert files(219) != near and files(220) == distant
    latest = feed_latest_bars(old.union(new)).filter("close is not null").drop("fetched_at")
    expected = {(r.symbol, r.date): r for r in add_indicators(latest).collect()}
    got = {(r.symbol, r.date): r for r in job.refined().collect()}
    assert got.keys() == expected.keys() and len(got) == 260
    for key, row in expected.items():
        assert got[key].sma_200 == pytest.approx(row.sma_200) and got[key].rsi_14 == pytest.approx(row.rsi_14)
