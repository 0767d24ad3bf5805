"""Per-symbol technical indicators of the refined table.

All indicators share one window, ``partitionBy("symbol").orderBy("date")``,
with row-count frames: "last n" is the current row and up to n - 1 earlier
rows, never a span of days, and frames have no minimum size.  The columns
are computed in three projections (one per dependency level) over that one
window, so the plan shuffles by symbol once and sorts once.

Definitions, kept deliberately simple and stable across releases:

* ``sma_20/50/200`` - mean close over the last 20/50/200 rows.
* ``ema_12/26`` - **simple** mean close over the last 12/26 rows (a
  moving-average stand-in stored under the EMA names; the recursive EMA is
  :func:`candlewick.operators.recursive.ema_recursive`).
* ``macd = ema_12 - ema_26``; ``macd_signal`` = simple mean of ``macd`` over
  the last 9 rows; ``macd_histogram = macd - macd_signal``.
* ``rsi_14`` - simple 14-row means of gains and losses (both 0 on a symbol's
  first row); 100 when the mean loss is 0.
* ``bollinger_upper/lower = sma_20 +/- 2 x`` sample standard deviation of
  close over the last 20 rows (null on a symbol's first row).
* ``daily_return`` - change over the previous row's close, as a fraction;
  null on the first row or after a zero close.
* ``volume_sma_20`` - mean volume over the last 20 rows, skipping nulls;
  ``volume_ratio = volume / volume_sma_20``, null when either is null or the
  mean is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlewick.schema import INDICATOR_COLUMNS


@dataclass(frozen=True)
class IndicatorWindows:
    """Frame lengths (in rows) of the indicators."""

    sma: tuple[int, int, int] = (20, 50, 200)
    ema: tuple[int, int] = (12, 26)
    signal: int = 9
    rsi: int = 14
    bands: int = 20
    band_width: float = 2.0
    volume: int = 20


DEFAULT_WINDOWS = IndicatorWindows()


def series_window(key: str = "symbol", order: Column | str = "date") -> WindowSpec:
    """The per-symbol, date-ordered window all series operators share."""
    return Window.partitionBy(key).orderBy(order)


def last_rows(w: WindowSpec, n: int) -> WindowSpec:
    """Frame of the current row and up to ``n - 1`` earlier rows."""
    return w.rowsBetween(-(n - 1), Window.currentRow)


def _mean(col: str, w: WindowSpec, n: int) -> Column:
    return F.avg(col).over(last_rows(w, n))


def add_indicators(bars: DataFrame, windows: IndicatorWindows = DEFAULT_WINDOWS) -> DataFrame:
    """Append the fourteen indicator columns to clean daily bars.

    ``bars`` must be unique per (symbol, date) with a non-null close.  Input
    columns are kept in front; the indicators follow in table order.
    """
    w = series_window()
    s20, s50, s200 = windows.sma
    e12, e26 = windows.ema
    keep = list(bars.columns)

    prev = F.lag("close").over(w)
    level1 = bars.select(
        *keep,
        _mean("close", w, s20).alias("sma_20"),
        _mean("close", w, s50).alias("sma_50"),
        _mean("close", w, s200).alias("sma_200"),
        _mean("close", w, e12).alias("ema_12"),
        _mean("close", w, e26).alias("ema_26"),
        prev.alias("_prev_close"),
        F.stddev_samp("close").over(last_rows(w, windows.bands)).alias("_std"),
        _mean("volume", w, windows.volume).alias("volume_sma_20"),
    )
    chg = F.col("close") - F.col("_prev_close")
    level2 = level1.select(
        "*",
        (F.col("ema_12") - F.col("ema_26")).alias("macd"),
        F.when(chg > 0, chg).otherwise(F.lit(0.0)).alias("_gain"),
        F.when(chg < 0, -chg).otherwise(F.lit(0.0)).alias("_loss"),
        F.try_divide(chg, F.col("_prev_close")).alias("daily_return"),
    )
    level3 = level2.select(
        "*",
        _mean("macd", w, windows.signal).alias("macd_signal"),
        _mean("_gain", w, windows.rsi).alias("_avg_gain"),
        _mean("_loss", w, windows.rsi).alias("_avg_loss"),
    )
    band = F.lit(windows.band_width) * F.col("_std")
    rsi = F.when(F.col("_avg_loss") == 0, F.lit(100.0)).otherwise(
        F.lit(100.0) - F.try_divide(F.lit(100.0), F.lit(1.0) + F.try_divide(F.col("_avg_gain"), F.col("_avg_loss")))
    )
    return level3.select(
        *keep,
        "sma_20", "sma_50", "sma_200", "ema_12", "ema_26", "macd", "macd_signal",
        (F.col("macd") - F.col("macd_signal")).alias("macd_histogram"),
        rsi.alias("rsi_14"),
        (F.col("sma_20") + band).alias("bollinger_upper"),
        (F.col("sma_20") - band).alias("bollinger_lower"),
        "daily_return",
        "volume_sma_20",
        F.try_divide(F.col("volume"), F.col("volume_sma_20")).alias("volume_ratio"),
    )


__all__ = ["INDICATOR_COLUMNS", "IndicatorWindows", "add_indicators", "series_window", "last_rows"]


def indicators_sql(bars_sql: str) -> str:
    """DuckDB SQL of :func:`add_indicators` over the rows of ``bars_sql``."""
    return f"""
WITH b AS ({bars_sql}),
l1 AS (
  SELECT *,
    avg(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20,
    avg(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS sma_50,
    avg(close) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS sma_200,
    avg(close) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS ema_12,
    avg(close) OVER (w ROWS BETWEEN 25 PRECEDING AND CURRENT ROW) AS ema_26,
    lag(close) OVER w AS prev_close,
    stddev_samp(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS std_20,
    avg(volume) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS volume_sma_20
  FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
l2 AS (
  SELECT *, ema_12 - ema_26 AS macd,
    CASE WHEN close - prev_close > 0 THEN close - prev_close ELSE 0.0 END AS gain,
    CASE WHEN close - prev_close < 0 THEN prev_close - close ELSE 0.0 END AS loss,
    (close - prev_close) / nullif(prev_close, 0) AS daily_return
  FROM l1
),
l3 AS (
  SELECT *,
    avg(macd) OVER (w ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS macd_signal,
    avg(gain) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_gain,
    avg(loss) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_loss
  FROM l2 WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT date, symbol, open, high, low, close, adj_close, volume,
  sma_20, sma_50, sma_200, ema_12, ema_26, macd, macd_signal, macd - macd_signal AS macd_histogram,
  CASE WHEN avg_loss = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + avg_gain / avg_loss) END AS rsi_14,
  sma_20 + 2.0 * std_20 AS bollinger_upper,
  sma_20 - 2.0 * std_20 AS bollinger_lower,
  daily_return, volume_sma_20,
  volume / nullif(volume_sma_20, 0) AS volume_ratio
FROM l3
"""


def _silver_rows_sql() -> str:
    from candlewick.operators.clean import CLEAN_BARS_SQL

    return (
        "SELECT *, year(date) AS year, month(date) AS month, day(date) AS day FROM ("
        + indicators_sql(CLEAN_BARS_SQL)
        + ") s"
    )


def _silver_indicators_sql() -> str:
    from candlewick.operators.clean import CLEAN_BARS_SQL

    return indicators_sql(CLEAN_BARS_SQL)


#: DuckDB SQL of the refined rows (clean bars, indicators, day parts) over a ``bronze_bars`` view.
SILVER_ROWS_SQL = _silver_rows_sql()

#: DuckDB SQL of :func:`add_indicators` over clean bars of a ``bronze_bars`` view.
SILVER_INDICATORS_SQL = _silver_indicators_sql()

#: DuckDB SQL of the latest calendar day stored in a ``bronze_bars`` view.
LATEST_BRONZE_DAY_SQL = "(SELECT CAST(max(bar_date) AS DATE) FROM bronze_bars)"
