"""Data-quality checks over clean bars, the trading calendar and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.calendar import trading_calendar
from candlewick.operators.indicators import series_window
from candlewick.operators.sizing import sized_broadcast

#: Rules of :func:`ohlc_consistency_check`, in report order.
OHLC_RULES = ("high_below_low", "open_outside", "close_outside", "nonpositive_price", "negative_volume")


def ohlc_consistency_check(bars: DataFrame) -> DataFrame:
    """One row per (bar, broken rule); rules only judge non-null fields."""
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    checks = {
        "high_below_low": h < lo,
        "open_outside": (o < lo) | (o > h),
        "close_outside": (c < lo) | (c > h),
        "nonpositive_price": (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0),
        "negative_volume": v < 0,
    }
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
    return bars.select("symbol", "date", F.explode(F.array_compact(broken)).alias("rule"))


def _spans(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("bars")
    )


def missing_bars(bars: DataFrame, index_bars: DataFrame) -> DataFrame:
    """Trading days inside each symbol's own first-to-last span with no bar of the symbol.

    Each span is expanded day by day (work proportional to the span), kept
    on calendar dates through a broadcast semi-join of the calendar (one row
    per trading day, size-checked), and bars are removed with an anti-join.
    """
    days = _spans(bars).select("symbol", F.explode(F.sequence("first_date", "last_date")).alias("date"))
    cal = sized_broadcast(trading_calendar(index_bars))
    on_calendar = days.join(cal, "date", "left_semi")
    return on_calendar.join(bars.select("symbol", "date"), ["symbol", "date"], "left_anti").select("symbol", "date")


def symbol_coverage(bars: DataFrame, index_bars: DataFrame) -> DataFrame:
    """Per symbol: first and last bar, bar count, and calendar days missing in between."""
    missing = missing_bars(bars, index_bars).groupBy("symbol").agg(F.count(F.lit(1)).alias("missing_days"))
    return _spans(bars).join(missing, "symbol", "left").select(
        "symbol", "first_date", "last_date", "bars",
        F.coalesce(F.col("missing_days"), F.lit(0)).cast("bigint").alias("missing_days"),
    )


def stale_prices(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Runs of at least ``min_bars`` consecutive bars with an unchanged close (any day gap)."""
    w = series_window()
    changed = F.coalesce(F.col("close") != F.lag("close").over(w), F.lit(True))
    runs = bars.select("symbol", "date", "close", changed.cast("int").alias("_chg")).withColumn(
        "_run", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    agg = runs.groupBy("symbol", "_run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("bars"), F.max("close").alias("close"),
    )
    return agg.filter(F.col("bars") >= min_bars).select("symbol", "start_date", "end_date", "bars", "close")


def bronze_feed_reconciliation(clean: DataFrame, latest: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Differences between stored clean bars and the latest feed delivery on stored days.

    Statuses: ``bronze_only``, ``feed_only``, ``close_differs`` (relative
    difference above ``rel_tol``) and ``volume_differs`` (closes agree,
    volumes differ, null equal to null).  Matching pairs are omitted.
    """
    days = sized_broadcast(clean.select("date").distinct())
    feed = latest.filter(F.col("close").isNotNull()).join(days, "date", "left_semi")
    a = clean.select("symbol", "date", F.col("close").alias("bronze_close"), F.col("volume").alias("bronze_volume"))
    b = feed.select("symbol", "date", F.col("close").alias("feed_close"), F.col("volume").alias("feed_volume"))
    both = a.join(b, ["symbol", "date"], "full_outer")
    scale = F.greatest(F.abs("bronze_close"), F.abs("feed_close"))
    close_diff = F.abs(F.col("bronze_close") - F.col("feed_close")) > F.lit(rel_tol) * scale
    status = (
        F.when(F.col("feed_close").isNull(), F.lit("bronze_only"))
        .when(F.col("bronze_close").isNull(), F.lit("feed_only"))
        .when(close_diff, F.lit("close_differs"))
        .when(~F.col("bronze_volume").eqNullSafe(F.col("feed_volume")), F.lit("volume_differs"))
    )
    return both.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        "symbol", "date", "bronze_close", "feed_close", "bronze_volume", "feed_volume", "status"
    )


def _sql():
    from candlewick.operators.clean import CLEAN_BARS_SQL
    from candlewick.operators.feed import FEED_LATEST_BARS_SQL

    cal = "SELECT DISTINCT CAST(bar_date AS DATE) AS date FROM index_bars WHERE bar_date IS NOT NULL"
    spans = f"SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS bars FROM ({CLEAN_BARS_SQL}) c GROUP BY symbol"
    missing = f"""
SELECT s.symbol, k.date FROM ({spans}) s JOIN ({cal}) k ON k.date BETWEEN s.first_date AND s.last_date
WHERE NOT EXISTS (SELECT 1 FROM ({CLEAN_BARS_SQL}) b WHERE b.symbol = s.symbol AND b.date = k.date)"""
    return {
        "ohlc_consistency_check": f"""
SELECT symbol, date, rule FROM (
  SELECT symbol, date, 'high_below_low' AS rule FROM ({CLEAN_BARS_SQL}) c WHERE high < low
  UNION ALL SELECT symbol, date, 'open_outside' FROM ({CLEAN_BARS_SQL}) c WHERE open < low OR open > high
  UNION ALL SELECT symbol, date, 'close_outside' FROM ({CLEAN_BARS_SQL}) c WHERE close < low OR close > high
  UNION ALL SELECT symbol, date, 'nonpositive_price' FROM ({CLEAN_BARS_SQL}) c
      WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
  UNION ALL SELECT symbol, date, 'negative_volume' FROM ({CLEAN_BARS_SQL}) c WHERE volume < 0
) x""",
        "missing_bars": missing,
        "symbol_coverage": f"""
SELECT s.symbol, s.first_date, s.last_date, s.bars, coalesce(m.k, 0) AS missing_days
FROM ({spans}) s LEFT JOIN (SELECT symbol, count(*) AS k FROM ({missing}) mm GROUP BY symbol) m ON s.symbol = m.symbol""",
        "stale_prices": f"""
SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS bars, max(close) AS close
FROM (SELECT *, sum(chg) OVER (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING) AS run
      FROM (SELECT symbol, date, close,
                   CASE WHEN lag(close) OVER (PARTITION BY symbol ORDER BY date) = close THEN 0 ELSE 1 END AS chg
            FROM ({CLEAN_BARS_SQL}) c) a) b
GROUP BY symbol, run HAVING count(*) >= 5""",
        "bronze_feed_reconciliation": f"""
WITH a AS (SELECT symbol, date, close AS bronze_close, volume AS bronze_volume FROM ({CLEAN_BARS_SQL}) c),
days AS (SELECT DISTINCT date FROM a),
b AS (SELECT symbol, date, close AS feed_close, volume AS feed_volume FROM ({FEED_LATEST_BARS_SQL}) f
      WHERE close IS NOT NULL AND date IN (SELECT date FROM days)),
j AS (SELECT coalesce(a.symbol, b.symbol) AS symbol, coalesce(a.date, b.date) AS date,
             bronze_close, feed_close, bronze_volume, feed_volume
      FROM a FULL OUTER JOIN b ON a.symbol = b.symbol AND a.date = b.date)
SELECT *, CASE WHEN feed_close IS NULL THEN 'bronze_only' WHEN bronze_close IS NULL THEN 'feed_only'
               WHEN abs(bronze_close - feed_close) > 1e-9 * greatest(abs(bronze_close), abs(feed_close)) THEN 'close_differs'
               ELSE 'volume_differs' END AS status
FROM j
WHERE feed_close IS NULL OR bronze_close IS NULL
   OR abs(bronze_close - feed_close) > 1e-9 * greatest(abs(bronze_close), abs(feed_close))
   OR bronze_volume IS DISTINCT FROM feed_volume""",
    }


#: DuckDB SQL of the data-quality queries, keyed by query name.
QUALITY_SQL = _sql()
