"""Operators over the landed vendor feed.

The feed holds every row a download returned, long form: one row per
(download, ticker, bar date), with repeats across downloads and retries.
A bar's exchange date is the first ten characters of its date text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.dates import exchange_date, text_date
from candlewick.functions.tickers import ticker_symbol, vendor_ticker
from candlewick.operators.sizing import sized_broadcast
from candlewick.operators.universe import symbol_universe
from candlewick.schema import BAR_VALUES, PRICE_COLUMNS


def keyed_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with ``symbol`` (ticker without ``.NS``) and exchange ``date``."""
    return feed.withColumns({"symbol": ticker_symbol("ticker"), "date": text_date("bar_date")})


def universe_tickers(listing: DataFrame) -> DataFrame:
    """``(ticker, symbol)`` of every distinct listed symbol."""
    return symbol_universe(listing).select(vendor_ticker("symbol").alias("ticker"), "symbol")


def universe_quotes(listing: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed rows of listed tickers (exact match) labelled with the listed symbol.

    The universe is distinct, so a symbol listed in two series does not
    double rows; repeated feed rows stay.
    """
    tickers = sized_broadcast(universe_tickers(listing))
    return feed.join(tickers, "ticker", "inner").select(*feed.columns, "symbol")


def unlisted_tickers(listing: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed tickers that match no listed symbol, with row, fetch and date spans."""
    tickers = sized_broadcast(universe_tickers(listing).select("ticker"))
    unlisted = feed.join(tickers, "ticker", "left_anti")
    # Pre-aggregate per (ticker, fetch) so a ticker's repeats collapse before the final group.
    per_fetch = unlisted.groupBy("ticker", "fetch_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(text_date("bar_date")).alias("lo"),
        F.max(text_date("bar_date")).alias("hi"),
    )
    return per_fetch.groupBy("ticker").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("fetches"),
        F.min("lo").alias("first_date"),
        F.max("hi").alias("last_date"),
    )


def _latest_struct() -> F.Column:
    return F.struct(
        F.col("fetched_at"), F.col("fetch_id"), F.col("close").isNotNull().alias("has_close"),
        *[F.col(c) for c in ["volume", "close", "open", "high", "low", "adj_close"]],
    )


def feed_latest_bars(feed: DataFrame) -> DataFrame:
    """The latest delivered version of every bar, one row per (symbol, date).

    The winner has the greatest ``fetched_at``, then ``fetch_id``; remaining
    ties prefer a non-null close, then the greatest volume, close, open,
    high, low, adj_close (nulls last).  Map-side partial aggregation folds
    repeated deliveries before the shuffle.
    """
    keyed = keyed_feed(feed)
    won = keyed.groupBy("symbol", "date").agg(F.max(_latest_struct()).alias("w"))
    return won.select(
        "date", "symbol",
        *[F.col(f"w.{c}").alias(c) for c in PRICE_COLUMNS],
        F.col("w.volume").try_cast("bigint").alias("volume"),
        F.col("w.fetched_at").alias("fetched_at"),
    )


def feed_revisions(feed: DataFrame) -> DataFrame:
    """Bars whose close or volume changed between deliveries.

    Two-level aggregation: first per (symbol, date, close, volume) version,
    then per bar, so heavily repeated bars shrink before the second shuffle.
    """
    keyed = keyed_feed(feed).filter(F.col("close").isNotNull() & F.col("volume").isNotNull())
    order = F.struct("fetched_at", "fetch_id", "close", "volume")
    versions = keyed.groupBy("symbol", "date", "close", "volume").agg(
        F.count(F.lit(1)).alias("n"), F.min(order).alias("first"), F.max(order).alias("last")
    )
    per_bar = versions.groupBy("symbol", "date").agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    return per_bar.filter(F.col("versions") >= 2).select(
        "symbol", "date", "deliveries", "versions",
        F.col("first.close").alias("first_close"), F.col("first.volume").alias("first_volume"),
        F.col("last.close").alias("last_close"), F.col("last.volume").alias("last_volume"),
    )


def panel_ingest(panel: DataFrame, date_col: str = "bar_date") -> DataFrame:
    """Long bronze rows from a wide panel of one bar struct per ticker column.

    Every (panel row, ticker column) pair becomes a row, including all-null
    bars and tickers with no data (a null struct reads as an all-null bar).
    The symbol is the column name without its final ``_ns``, upper-cased,
    with ``_`` read as ``&``.
    """
    tickers = [c for c in panel.columns if c != date_col]
    if not tickers:
        return panel.select(F.col(date_col).alias("bar_date"), F.lit(None).cast("string").alias("symbol"),
                            *[F.lit(None).cast("double").alias(c) for c in BAR_VALUES]).limit(0)
    long = panel.unpivot(date_col, tickers, "column", "bar")
    name = F.regexp_replace(F.col("column"), "_ns$", "")
    return long.select(
        F.col(date_col).alias("bar_date"),
        F.upper(F.translate(name, "_", "&")).alias("symbol"),
        *[F.col(f"bar.{c}").alias(c) for c in BAR_VALUES],
    )


_LISTED_SQL = "SELECT DISTINCT symbol, symbol || '.NS' AS ticker FROM listing WHERE symbol IS NOT NULL"
_FEED_KEYED_SQL = """
SELECT *, CASE WHEN ends_with(ticker, '.NS') THEN substr(ticker, 1, length(ticker) - 3) ELSE ticker END AS symbol,
       TRY_CAST(substr(bar_date, 1, 10) AS DATE) AS date
FROM quote_feed
"""

def tag_single_symbol(frame: DataFrame, symbol: str, date_col: str = "bar_date") -> DataFrame:
    """Long bronze rows from a flat one-ticker download: every row labelled with ``symbol``.

    A download for a single ticker has plain bar columns instead of one
    struct per ticker; this gives it the same shape as :func:`panel_ingest`.
    """
    return project_bronze(frame.withColumnRenamed(date_col, "bar_date").withColumn("symbol", F.lit(symbol)))


def project_bronze(rows: DataFrame) -> DataFrame:
    """Keep whichever of the eight bronze columns exist, in bronze order; others are dropped."""
    from candlewick.schema import BRONZE_COLUMNS

    return rows.select(*[c for c in BRONZE_COLUMNS if c in rows.columns])


def feed_day_completeness(listing: DataFrame, feed: DataFrame) -> DataFrame:
    """Per exchange date in the feed: listed symbols, how many were delivered with a usable close, the shortfall.

    A symbol counts as delivered on a date when any delivery of that date
    carries a non-null, non-NaN close for it.  Counts only - distinct
    (date, ticker) pairs are folded map-side and joined to the broadcast
    universe - so dates are never paired with the whole universe.
    """
    universe = universe_tickers(listing)
    listed = universe.count()
    usable = feed.filter(F.col("close").isNotNull() & ~F.isnan("close"))
    pairs = usable.select(text_date("bar_date").alias("date"), "ticker").distinct()
    delivered = pairs.join(sized_broadcast(universe.select("ticker")), "ticker", "left_semi").groupBy("date").agg(
        F.count(F.lit(1)).alias("delivered")
    )
    dates = feed.select(text_date("bar_date").alias("date")).distinct()
    return dates.join(delivered, "date", "left").select(
        "date",
        F.lit(listed).cast("bigint").alias("listed"),
        F.coalesce(F.col("delivered"), F.lit(0)).cast("bigint").alias("delivered"),
        (F.lit(listed) - F.coalesce(F.col("delivered"), F.lit(0))).cast("bigint").alias("missing"),
    )


#: DuckDB SQL of :func:`universe_quotes` over ``listing`` and ``quote_feed`` views.
UNIVERSE_QUOTES_SQL = f"SELECT f.*, u.symbol FROM quote_feed f JOIN ({_LISTED_SQL}) u ON f.ticker = u.ticker"

#: DuckDB SQL of :func:`unlisted_tickers`.
UNLISTED_TICKERS_SQL = f"""
SELECT ticker, count(*) AS rows, count(DISTINCT fetch_id) AS fetches,
       min(TRY_CAST(substr(bar_date, 1, 10) AS DATE)) AS first_date,
       max(TRY_CAST(substr(bar_date, 1, 10) AS DATE)) AS last_date
FROM quote_feed WHERE ticker NOT IN (SELECT ticker FROM ({_LISTED_SQL}) u)
GROUP BY ticker
"""

#: DuckDB SQL of :func:`feed_latest_bars` over a ``quote_feed`` view.
FEED_LATEST_BARS_SQL = f"""
SELECT date, symbol, open, high, low, close, adj_close, TRY_CAST(trunc(volume) AS BIGINT) AS volume, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, fetch_id DESC,
      (close IS NOT NULL) DESC, volume DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST,
      high DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST) AS rn
  FROM ({_FEED_KEYED_SQL}) k
) r WHERE rn = 1
"""

#: DuckDB SQL of :func:`feed_revisions` over a ``quote_feed`` view.
FEED_REVISIONS_SQL = f"""
WITH k AS (SELECT * FROM ({_FEED_KEYED_SQL}) x WHERE close IS NOT NULL AND volume IS NOT NULL),
g AS (
  SELECT symbol, date, count(*) AS deliveries, count(DISTINCT (close, volume)) AS versions,
         arg_min((close, volume), (fetched_at, fetch_id, close, volume)) AS f,
         arg_max((close, volume), (fetched_at, fetch_id, close, volume)) AS l
  FROM k GROUP BY symbol, date
)
SELECT symbol, date, deliveries, versions, f[1] AS first_close, f[2] AS first_volume,
       l[1] AS last_close, l[2] AS last_volume
FROM g WHERE versions >= 2
"""

#: DuckDB SQL of :func:`panel_ingest` over a ``quote_panel`` view.
PANEL_INGEST_SQL = """
SELECT bar_date, upper(replace(regexp_replace(col, '_ns$', ''), '_', '&')) AS symbol,
       bar.open AS open, bar.high AS high, bar.low AS low, bar.close AS close,
       bar.adj_close AS adj_close, bar.volume AS volume
FROM quote_panel UNPIVOT INCLUDE NULLS (bar FOR col IN (COLUMNS(* EXCLUDE (bar_date)))) u
"""


def provisional_revisions(feed: DataFrame) -> DataFrame:
    """Per exchange date: bars first delivered on their own date and how many were later revised.

    A bar's same-day delivery is the latest delivery made on the bar's own
    exchange date; its final delivery is the overall latest (the
    :func:`feed_latest_bars` winner).  Only bars with a same-day delivery
    carrying a close count.  Output: ``same_day_bars``, ``revised`` (final
    close or volume differs, nulls compared as values), ``revised_share``
    and ``mean_abs_close_change`` (relative, over revised bars with a final
    close).
    """
    keyed = keyed_feed(feed).withColumn("_fetch_date", exchange_date("fetched_at"))
    order = F.struct("fetched_at", "fetch_id", F.col("close").isNotNull().alias("has_close"),
                     "volume", "close", "open", "high", "low", "adj_close")
    per_bar = keyed.groupBy("symbol", "date").agg(
        F.max(F.when(F.col("_fetch_date") == F.col("date"), order)).alias("same_day"),
        F.max(order).alias("final"),
    ).filter(F.col("same_day").isNotNull() & F.col("same_day.close").isNotNull())
    revised = ~(F.col("same_day.close").eqNullSafe(F.col("final.close"))
                & F.col("same_day.volume").eqNullSafe(F.col("final.volume")))
    change = F.abs(F.col("final.close") - F.col("same_day.close")) / F.abs(F.col("same_day.close"))
    return per_bar.withColumn("_rev", revised).groupBy("date").agg(
        F.count(F.lit(1)).alias("same_day_bars"),
        F.count_if("_rev").alias("revised"),
        F.avg(F.col("_rev").cast("double")).alias("revised_share"),
        F.avg(F.when(F.col("_rev") & F.col("final.close").isNotNull() & (F.col("same_day.close") != 0), change))
        .alias("mean_abs_close_change"),
    )


#: DuckDB SQL of :func:`provisional_revisions` over a ``quote_feed`` view.
PROVISIONAL_REVISIONS_SQL = f"""
WITH k AS (
  SELECT *, CAST((fetched_at AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE AS DATE) AS fetch_date
  FROM ({_FEED_KEYED_SQL}) x
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, fetch_id DESC, (close IS NOT NULL) DESC,
        volume DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
        low DESC NULLS LAST, adj_close DESC NULLS LAST) AS rn_final
  FROM k
),
same AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, fetch_id DESC, (close IS NOT NULL) DESC,
        volume DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
        low DESC NULLS LAST, adj_close DESC NULLS LAST) AS rn_same
  FROM k WHERE fetch_date = date
),
bars AS (
  SELECT s.date, s.close AS s_close, s.volume AS s_volume, f.close AS f_close, f.volume AS f_volume,
         NOT (s.close IS NOT DISTINCT FROM f.close AND s.volume IS NOT DISTINCT FROM f.volume) AS rev
  FROM same s JOIN ranked f ON s.symbol = f.symbol AND s.date = f.date AND f.rn_final = 1
  WHERE s.rn_same = 1 AND s.close IS NOT NULL
)
SELECT date, count(*) AS same_day_bars, count(*) FILTER (WHERE rev) AS revised,
       avg(CAST(rev AS DOUBLE)) AS revised_share,
       avg(CASE WHEN rev AND f_close IS NOT NULL AND s_close <> 0 THEN abs(f_close - s_close) / abs(s_close) END)
         AS mean_abs_close_change
FROM bars GROUP BY date
"""


#: DuckDB SQL of :func:`feed_day_completeness` over ``listing`` and ``quote_feed`` views.
FEED_DAY_COMPLETENESS_SQL = f"""
WITH u AS ({_LISTED_SQL}),
d AS (SELECT DISTINCT TRY_CAST(substr(bar_date, 1, 10) AS DATE) AS date FROM quote_feed),
got AS (
  SELECT TRY_CAST(substr(bar_date, 1, 10) AS DATE) AS date, count(DISTINCT ticker) AS delivered
  FROM quote_feed WHERE close IS NOT NULL AND NOT isnan(close) AND ticker IN (SELECT ticker FROM u)
  GROUP BY 1
)
SELECT d.date, (SELECT count(*) FROM u) AS listed, coalesce(got.delivered, 0) AS delivered,
       (SELECT count(*) FROM u) - coalesce(got.delivered, 0) AS missing
FROM d LEFT JOIN got ON d.date IS NOT DISTINCT FROM got.date
"""
