"""Lake-level entry points: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the lake's tables (``listing``, ``index_bars``,
``quote_feed``, ``bronze_bars``, ``object_keys``, ``run_requests``,
``quote_panel``).  Each function loads what it needs and calls the
operator with its default parameters.  Business dates that a caller would
normally pass are resolved from the data with one small aggregate:

* refresh-style queries use the latest day stored in bronze;
* ingestion-style queries use the exchange date of the latest daily download.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.dates import bronze_key, midnight_lit, silver_dir
from candlewick.operators import approx as approx_ops
from candlewick.operators import calendar as calendar_ops
from candlewick.operators import clean as clean_ops
from candlewick.operators import feed as feed_ops
from candlewick.operators import ingest as ingest_ops
from candlewick.operators import market as market_ops
from candlewick.operators import models as model_ops
from candlewick.operators import performance as perf_ops
from candlewick.operators import quality as quality_ops
from candlewick.operators import recursive as recursive_ops
from candlewick.operators import refined as refined_ops
from candlewick.operators import resample as resample_ops
from candlewick.operators import signals as signal_ops
from candlewick.operators import universe as universe_ops
from candlewick.operators.indicators import add_indicators
from candlewick.plans import ingest as ingest_plans
from candlewick.plans import repair as repair_plans
from candlewick.plans import silver as silver_plans
from candlewick.schema import SILVER_SCHEMA
from candlewick.sources import bronze as bronze_src
from candlewick.sources.lake import load
from candlewick.sources.sinks import write_silver
from candlewick.sources.workdir import fresh_dir


#: Stands for the latest day of a table without rows: nothing is stored on it.
NO_DAY = dt.date(1900, 1, 1)


def latest_bronze_day(bronze: DataFrame) -> dt.date:
    """Latest calendar day of a bronze table's bar timestamps; an empty table gives a day before any market."""
    latest = bronze.agg(F.max("bar_date")).first()[0]
    return latest.date() if latest is not None else NO_DAY


# ---------------------------------------------------------------- bronze and silver


def clean_bars(spark: SparkSession, root: str) -> DataFrame:
    """Typed daily bars, one per (symbol, date), from every stored bronze row."""
    return clean_ops.clean_bars(load(spark, root, "bronze_bars"))


def silver_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars with the fourteen per-symbol indicator columns."""
    return add_indicators(clean_ops.clean_bars(load(spark, root, "bronze_bars")))


def silver_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The whole refined table rebuilt from all bronze history."""
    return silver_plans.silver_backfill(load(spark, root, "bronze_bars"))


def silver_daily(spark: SparkSession, root: str) -> DataFrame:
    """Refined rows of the latest stored bronze day from a 200-day lookback."""
    bronze = load(spark, root, "bronze_bars")
    return silver_plans.silver_daily(bronze, latest_bronze_day(bronze), 200)


def silver_repair_range(spark: SparkSession, root: str) -> DataFrame:
    """Refined rows of the month holding the latest stored day, over full history."""
    bronze = load(spark, root, "bronze_bars")
    end = latest_bronze_day(bronze)
    return silver_plans.silver_repair_range(bronze, end.replace(day=1), end)


def lookback_drift(spark: SparkSession, root: str) -> DataFrame:
    """Lookback refresh against full rebuild on the latest stored day."""
    bronze = load(spark, root, "bronze_bars")
    return silver_plans.lookback_drift(bronze, latest_bronze_day(bronze))


def bronze_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows a refresh of the latest stored day reads (200-day lookback)."""
    bronze = load(spark, root, "bronze_bars")
    return silver_plans.bronze_lookback(bronze, latest_bronze_day(bronze), 200)


def read_or_empty(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored under the latest bronze day folder."""
    bronze = load(spark, root, "bronze_bars")
    return bronze_src.bronze_day(bronze, latest_bronze_day(bronze))


def bar_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows cleaning rejects, with the reason."""
    return clean_ops.bar_quarantine(load(spark, root, "bronze_bars"))


def duplicate_bar_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars held more than once per (symbol, day)."""
    return clean_ops.duplicate_bar_report(load(spark, root, "bronze_bars"))


def corporate_actions(spark: SparkSession, root: str) -> DataFrame:
    """Dividends and splits recorded in older bronze files."""
    return clean_ops.corporate_actions(load(spark, root, "bronze_bars"))


def partition_keys(spark: SparkSession, root: str) -> DataFrame:
    """Bronze file key and refined folder of every stored day."""
    days = load(spark, root, "bronze_bars").select(F.to_date("bar_date").alias("date")).distinct()
    return days.select("date", bronze_key("date").alias("bronze_key"), silver_dir("date").alias("silver_dir"))


# ---------------------------------------------------------------- storage listing


def list_data_files(spark: SparkSession, root: str) -> DataFrame:
    """Parquet data files under the bronze prefix of the object listing."""
    return bronze_src.list_data_files(load(spark, root, "object_keys"))


def existing_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Days already stored in bronze, parsed from data-file keys."""
    return bronze_src.existing_partitions(load(spark, root, "object_keys"))


# ---------------------------------------------------------------- universe and feed


def symbol_universe(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listed symbols."""
    return universe_ops.symbol_universe(load(spark, root, "listing"))


def assign_batches(spark: SparkSession, root: str) -> DataFrame:
    """Daily request batches (100 symbols) of the universe."""
    return universe_ops.assign_batches(universe_ops.symbol_universe(load(spark, root, "listing")), 100)


def batch_ticker_lists(spark: SparkSession, root: str) -> DataFrame:
    """Vendor request string of each daily batch."""
    return universe_ops.batch_ticker_lists(universe_ops.symbol_universe(load(spark, root, "listing")), 100)


def preview_symbols(spark: SparkSession, root: str) -> DataFrame:
    """First twenty symbols of the universe."""
    return universe_ops.preview_symbols(universe_ops.symbol_universe(load(spark, root, "listing")))


def universe_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Landed quotes of listed symbols."""
    return feed_ops.universe_quotes(load(spark, root, "listing"), load(spark, root, "quote_feed"))


def unlisted_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Feed tickers without a listed symbol."""
    return feed_ops.unlisted_tickers(load(spark, root, "listing"), load(spark, root, "quote_feed"))


def feed_latest_bars(spark: SparkSession, root: str) -> DataFrame:
    """Latest delivered version of every bar."""
    return feed_ops.feed_latest_bars(load(spark, root, "quote_feed"))


def feed_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Bars revised between deliveries."""
    return feed_ops.feed_revisions(load(spark, root, "quote_feed"))


def feed_day_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per exchange date, listed symbols delivered with a usable close and the shortfall."""
    return feed_ops.feed_day_completeness(load(spark, root, "listing"), load(spark, root, "quote_feed"))


def panel_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Long bronze rows from the wide vendor panel."""
    return feed_ops.panel_ingest(load(spark, root, "quote_panel"))


def market_gate(spark: SparkSession, root: str) -> DataFrame:
    """Whether the market traded on each trigger's business date."""
    return calendar_ops.market_gate(load(spark, root, "run_requests"), load(spark, root, "index_bars"))


def request_market_dates(spark: SparkSession, root: str) -> DataFrame:
    """Business date, lookback cutoff and weekday of each trigger."""
    return calendar_ops.request_market_dates(load(spark, root, "run_requests"))


def period_filter(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows in the default 5-year period ending at the latest daily run's date."""
    feed = load(spark, root, "quote_feed")
    return calendar_ops.feed_period_filter(feed, "5y", ingest_ops.latest_daily_date(feed))


def batch_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Requested, returned and failed symbols per download and batch."""
    return ingest_ops.batch_coverage(load(spark, root, "listing"), load(spark, root, "quote_feed"))


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Run totals per download."""
    return ingest_ops.ingest_summary(load(spark, root, "listing"), load(spark, root, "quote_feed"))


def missing_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Listed symbols each download returned nothing for."""
    return ingest_ops.missing_symbols(load(spark, root, "listing"), load(spark, root, "quote_feed"))


def rows_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Numbered dates of the latest full-history download with row counts."""
    return ingest_ops.rows_per_day(load(spark, root, "listing"), load(spark, root, "quote_feed"))


def backfill_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dates a default (5-year) backfill would write and skip."""
    feed = load(spark, root, "quote_feed")
    stored = bronze_src.existing_partitions(load(spark, root, "object_keys"))
    return ingest_ops.backfill_summary(
        load(spark, root, "listing"), feed, stored, "5y", ingest_ops.backfill_as_of(feed)
    )


def backfill_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Rows a default (5-year) backfill appends to bronze."""
    stored = bronze_src.existing_partitions(load(spark, root, "object_keys"))
    return ingest_plans.backfill_bronze_rows(
        load(spark, root, "listing"), load(spark, root, "quote_feed"), stored, "5y"
    )


def ingest_daily(spark: SparkSession, root: str) -> DataFrame:
    """Rows the latest daily run lands in bronze."""
    feed = load(spark, root, "quote_feed")
    return ingest_plans.ingest_daily_rows(
        load(spark, root, "listing"), load(spark, root, "index_bars"), feed, ingest_ops.latest_daily_date(feed)
    )


def daily_run(spark: SparkSession, root: str) -> DataFrame:
    """Refined rows of the latest daily run's date after landing that day."""
    feed = load(spark, root, "quote_feed")
    return ingest_plans.daily_run_rows(
        load(spark, root, "listing"), load(spark, root, "index_bars"), feed,
        load(spark, root, "bronze_bars"), ingest_ops.latest_daily_date(feed),
    )


# ---------------------------------------------------------------- analytics over refined rows


def _bronze(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "bronze_bars")


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return silver_plans.silver_backfill(_bronze(spark, root))


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_ops.clean_bars(_bronze(spark, root))


def _bronze_between(bronze: DataFrame, start: dt.date | None, end: dt.date) -> DataFrame:
    """Bronze rows with bar dates in ``[start, end]``, as a filter Spark pushes into the scan.

    Cleaning keeps or drops whole (symbol, date) groups, so removing whole
    days first never changes the bars that remain.
    """
    cond = F.col("bar_date") < midnight_lit(end + dt.timedelta(days=1))
    if start is not None:
        cond = cond & (F.col("bar_date") >= midnight_lit(start))
    return bronze.filter(cond)


def _silver_upto(bronze: DataFrame, as_of: dt.date) -> DataFrame:
    """Refined rows up to ``as_of``; later bars cannot change them, so they are pruned at the scan."""
    return silver_plans.silver_backfill(bronze.filter(F.col("bar_date") < midnight_lit(as_of + dt.timedelta(days=1))))


def bollinger_breakouts(spark: SparkSession, root: str) -> DataFrame:
    """Bars closing outside their Bollinger bands."""
    return signal_ops.bollinger_breakouts(_silver(spark, root))


def macd_crossovers(spark: SparkSession, root: str) -> DataFrame:
    """MACD crossings of its signal line."""
    return signal_ops.macd_crossovers(_silver(spark, root))


def sma_crossovers(spark: SparkSession, root: str) -> DataFrame:
    """Golden and death crosses."""
    return signal_ops.sma_crossovers(_silver(spark, root))


def volume_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Bars with volume at least three times the 20-row mean."""
    return signal_ops.volume_spikes(_silver(spark, root))


def gap_moves(spark: SparkSession, root: str) -> DataFrame:
    """Opening gaps of at least five percent."""
    return signal_ops.gap_moves(_clean(spark, root))


def rsi_screen(spark: SparkSession, root: str) -> DataFrame:
    """Overbought and oversold symbols on the latest stored day."""
    bronze = _bronze(spark, root)
    as_of = latest_bronze_day(bronze)
    return signal_ops.rsi_screen(_silver_upto(bronze, as_of), as_of)


def rolling_52w_extremes(spark: SparkSession, root: str) -> DataFrame:
    """252-row highs and lows with new-extreme flags."""
    return signal_ops.rolling_extremes(_clean(spark, root))


def return_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Returns at least four deviations from the symbol's recent distribution."""
    return signal_ops.return_anomalies(_silver(spark, root))


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Rolling 20-row return volatility."""
    return signal_ops.rolling_volatility(_silver(spark, root))


def daily_top_movers(spark: SparkSession, root: str) -> DataFrame:
    """Ten biggest gainers and losers per date."""
    return market_ops.daily_top_movers(_silver(spark, root))


def return_rank(spark: SparkSession, root: str) -> DataFrame:
    """Percentile rank of each return within its date."""
    return market_ops.return_rank(_silver(spark, root))


def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Advancers, decliners and the advance-decline line."""
    return market_ops.market_breadth(_silver(spark, root))


def equal_weight_index(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weighted index of daily returns."""
    return market_ops.equal_weight_index(_silver(spark, root))


def index_beta(spark: SparkSession, root: str) -> DataFrame:
    """Beta and correlation against the market index."""
    return market_ops.index_beta(_silver(spark, root), load(spark, root, "index_bars"))


def liquidity_rank(spark: SparkSession, root: str) -> DataFrame:
    """Top hundred symbols by 30-day median turnover up to the latest stored day."""
    bronze = _bronze(spark, root)
    as_of = latest_bronze_day(bronze)
    recent = _bronze_between(bronze, as_of - dt.timedelta(days=30), as_of)
    return market_ops.liquidity_rank(clean_ops.clean_bars(recent), as_of)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's latest refined row on or before the latest stored day."""
    bronze = _bronze(spark, root)
    as_of = latest_bronze_day(bronze)
    return market_ops.latest_snapshot(_silver_upto(bronze, as_of), as_of)


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Largest peak-to-trough fall per symbol."""
    return perf_ops.max_drawdown(_clean(spark, root))


def period_returns(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date return of each symbol up to the latest stored day."""
    bronze = _bronze(spark, root)
    end = latest_bronze_day(bronze)
    start = end.replace(month=1, day=1)
    return perf_ops.period_returns(clean_ops.clean_bars(_bronze_between(bronze, start, end)), start, end)


def price_trend_fit(spark: SparkSession, root: str) -> DataFrame:
    """Log-linear price trend per symbol."""
    return perf_ops.price_trend_fit(_clean(spark, root))


def monthly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-month bars."""
    return resample_ops.monthly_bars(_clean(spark, root))


def weekly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Monday-to-Sunday week bars."""
    return resample_ops.weekly_bars(_clean(spark, root))


def ohlc_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Impossible price and volume combinations."""
    return quality_ops.ohlc_consistency_check(_clean(spark, root))


def symbol_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol span, bar count and missing trading days."""
    return quality_ops.symbol_coverage(_clean(spark, root), load(spark, root, "index_bars"))


def missing_bars(spark: SparkSession, root: str) -> DataFrame:
    """Trading days without a bar inside each symbol's history."""
    return quality_ops.missing_bars(_clean(spark, root), load(spark, root, "index_bars"))


def stale_prices(spark: SparkSession, root: str) -> DataFrame:
    """Runs of five or more unchanged closes."""
    return quality_ops.stale_prices(_clean(spark, root))


def bronze_feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars against the latest feed delivery on stored days."""
    latest = feed_ops.feed_latest_bars(load(spark, root, "quote_feed"))
    return quality_ops.bronze_feed_reconciliation(_clean(spark, root), latest)


def approx_daily_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct tickers per exchange date."""
    return approx_ops.approx_daily_tickers(load(spark, root, "quote_feed"))


def approx_heavy_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Tickers with at least one percent of the feed's rows."""
    return approx_ops.approx_heavy_tickers(load(spark, root, "quote_feed"))


def approx_median_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median turnover per symbol."""
    return approx_ops.approx_median_turnover(_clean(spark, root))


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate return percentiles per date."""
    return approx_ops.approx_return_quantiles(_silver(spark, root))


def ema_recursive(spark: SparkSession, root: str) -> DataFrame:
    """True recursive EMAs and MACD."""
    return recursive_ops.ema_recursive(_clean(spark, root))


def wilder_rsi(spark: SparkSession, root: str) -> DataFrame:
    """Wilder-smoothed RSI."""
    return recursive_ops.wilder_rsi(_clean(spark, root))


def volume_forecast_model(spark: SparkSession, root: str) -> DataFrame:
    """Pooled next-day log-volume regression."""
    return model_ops.volume_forecast_model(_silver(spark, root))


def direction_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Held-out metrics of the next-close direction classifier."""
    return model_ops.direction_classifier(_silver(spark, root))


def symbol_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Return/volatility clusters of symbols."""
    return model_ops.symbol_clusters(_silver(spark, root))


# ---------------------------------------------------------------- streams over the feed


def _stream_source(spark: SparkSession, root: str) -> DataFrame:
    from candlewick.sources.lake import table_path
    from candlewick.streaming.feed_stream import feed_stream

    return feed_stream(spark, table_path(root, "quote_feed"))


def feed_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed into a latest-bar table (fresh state folder) and return the final table."""
    from candlewick.streaming.feed_stream import LatestBarsJob

    job = LatestBarsJob(spark, fresh_dir(spark, "feed_stream_latest"))
    job.start(_stream_source(spark, root)).awaitTermination()
    return job.table()


def feed_stream_silver(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed into latest bars and refined rows (fresh state folder); return the refined table."""
    from candlewick.streaming.feed_stream import RefinedRowsJob

    job = RefinedRowsJob(spark, fresh_dir(spark, "feed_stream_silver"))
    job.start(_stream_source(spark, root)).awaitTermination()
    return job.refined()


def _stream_aggregate(spark: SparkSession, root: str, name: str, build) -> DataFrame:
    from candlewick.streaming.feed_stream import run_aggregate

    state = fresh_dir(spark, name)
    run_aggregate(build(_stream_source(spark, root)), f"{state}/table", f"{state}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{state}/table")


def feed_stream_day_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Streamed per-date delivery coverage."""
    from candlewick.streaming.feed_stream import day_coverage

    return _stream_aggregate(spark, root, "feed_stream_day_coverage", day_coverage)


def feed_stream_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Streamed histogram of delivery lateness per mode."""
    from candlewick.streaming.feed_stream import lateness_histogram

    return _stream_aggregate(spark, root, "feed_stream_lateness", lateness_histogram)


# ---------------------------------------------------------------- trigger replay and model checks


def scheduled_runs(spark: SparkSession, root: str) -> DataFrame:
    """Replay every trigger over a copy of the stored bronze; returns the run log.

    The lake copy and its refined table live in a fresh folder under the
    shared checkpoint folder.
    """
    from candlewick.plans.schedule import Lake, replay_triggers, seed_lake

    base = fresh_dir(spark, "scheduled_runs")
    lake = Lake(bronze_root=f"{base}/bronze", silver_root=f"{base}/silver")
    seed_lake(spark, _bronze(spark, root), lake)
    return replay_triggers(
        spark, load(spark, root, "run_requests"), load(spark, root, "listing"),
        load(spark, root, "index_bars"), load(spark, root, "quote_feed"), lake,
    )


def ema_stand_in_gap(spark: SparkSession, root: str) -> DataFrame:
    """Gap between the refined table's simple-mean EMAs and the recursive EMAs, per symbol."""
    bronze = _bronze(spark, root)
    return recursive_ops.ema_stand_in_gap(silver_plans.silver_backfill(bronze), clean_ops.clean_bars(bronze))


def provisional_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Per date, how often the same-day delivery of a bar was revised later."""
    return feed_ops.provisional_revisions(load(spark, root, "quote_feed"))


def silver_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Write the refined table's current rows as one file per day, in a new folder, and return that table."""
    target = f"{fresh_dir(spark, 'silver_compaction')}/silver"
    write_silver(refined_ops.current_rows(load(spark, root, "refined_rows")), target)
    return spark.read.schema(SILVER_SCHEMA).parquet(target)


def bronze_repair(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars corrected by the latest deliveries, with the action taken for each."""
    return repair_plans.repaired_bars(
        load(spark, root, "bronze_bars"), load(spark, root, "quote_feed"), load(spark, root, "listing")
    )


#: The benchmark fund, which rides along in every download.
BENCHMARK_SYMBOL = "IDXETF"


def symbol_refetch(spark: SparkSession, root: str, symbol: str = BENCHMARK_SYMBOL) -> DataFrame:
    """One symbol's refined history rebuilt from its latest full download."""
    download = repair_plans.one_ticker_download(load(spark, root, "quote_feed"), symbol)
    return repair_plans.refetched_history(download, load(spark, root, "bronze_bars"), symbol)


def refined_day_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stored bronze days that need refining: never refined, or changed since."""
    current = refined_ops.current_rows(load(spark, root, "refined_rows"))
    return refined_ops.refined_day_gaps(clean_bars(spark, root), current)
