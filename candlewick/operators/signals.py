"""Per-symbol signals over refined (silver) or clean bars.

Every operator here is a window over the symbol's own date-ordered series,
so the plan shuffles by symbol once and each task holds whole series.
``n`` is a row's 1-based position in its symbol's series; most signals
ignore the warm-up rows whose frames are not yet full.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.dates import day_lit
from candlewick.functions.numeric import snapped
from candlewick.operators.indicators import last_rows, series_window


def _numbered(df: DataFrame) -> DataFrame:
    return df.withColumn("n", F.row_number().over(series_window()))


def bollinger_breakouts(silver: DataFrame, warmup: int = 20) -> DataFrame:
    """Bars closing above the upper or below the lower band, once the band frame is full."""
    side = (
        F.when(F.col("close") > F.col("bollinger_upper"), F.lit("above"))
        .when(F.col("close") < F.col("bollinger_lower"), F.lit("below"))
    )
    return (
        _numbered(silver).filter(F.col("n") >= warmup)
        .withColumn("side", side).filter(F.col("side").isNotNull())
        .select("symbol", "date", "close", "bollinger_upper", "bollinger_lower", "side")
    )


def _crossings(df: DataFrame, value, warmup: int, up: str, down: str, keep: list[str]) -> DataFrame:
    value = snapped(value, F.col("close"))
    w = series_window()
    prev = F.lag(value).over(w)
    cross = F.when((prev <= 0) & (value > 0), F.lit(up)).when((prev >= 0) & (value < 0), F.lit(down))
    return (
        df.select("*", F.row_number().over(w).alias("n"), cross.alias("cross"))
        .filter((F.col("n") >= warmup) & F.col("cross").isNotNull())
        .select("symbol", "date", "cross", *keep)
    )


def macd_crossovers(silver: DataFrame, warmup: int = 35) -> DataFrame:
    """Bullish and bearish crossings of MACD over its signal line (histogram sign changes)."""
    return _crossings(silver, F.col("macd_histogram"), warmup, "bullish", "bearish", ["macd", "macd_signal"])


def sma_crossovers(silver: DataFrame, warmup: int = 201) -> DataFrame:
    """Golden and death crosses of the 50-row over the 200-row moving average."""
    return _crossings(silver, F.col("sma_50") - F.col("sma_200"), warmup, "golden", "death", ["sma_50", "sma_200"])


def volume_spikes(silver: DataFrame, ratio: float = 3.0, warmup: int = 20) -> DataFrame:
    """Bars whose volume is at least ``ratio`` times its 20-row mean (null ratios never qualify)."""
    return (
        _numbered(silver)
        .filter((F.col("n") >= warmup) & (F.col("volume_ratio") >= ratio))
        .select("symbol", "date", "volume", "volume_sma_20", "volume_ratio")
    )


def gap_moves(bars: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Bars opening at least ``threshold`` away from the previous row's close."""
    prev = F.lag("close").over(series_window())
    with_prev = bars.select("symbol", "date", "open", prev.alias("prev_close"))
    gap = F.col("open") / F.col("prev_close") - 1
    return (
        with_prev.filter(F.col("open").isNotNull() & F.col("prev_close").isNotNull() & (F.col("prev_close") > 0))
        .withColumn("gap", gap)
        .filter(F.abs(F.col("gap")) >= threshold)
        .select("symbol", "date", "prev_close", "open", "gap")
    )


def rsi_screen(silver: DataFrame, as_of: dt.date, overbought: float = 70.0, oversold: float = 30.0) -> DataFrame:
    """Overbought (RSI >= 70) and oversold (RSI <= 30) symbols on ``as_of``."""
    signal = (
        F.when(F.col("rsi_14") >= overbought, F.lit("overbought"))
        .when(F.col("rsi_14") <= oversold, F.lit("oversold"))
    )
    return (
        silver.filter(F.col("date") == day_lit(as_of))
        .withColumn("signal", signal).filter(F.col("signal").isNotNull())
        .select("symbol", "date", "close", "rsi_14", "signal")
    )


def rolling_extremes(bars: DataFrame, rows: int = 252) -> DataFrame:
    """Rolling ``rows``-row high and low, flagging new highs and lows once the frame is full."""
    w = series_window()
    frame = last_rows(w, rows)
    df = bars.select(
        "symbol", "date", "high", "low",
        F.row_number().over(w).alias("n"),
        F.max("high").over(frame).alias("high_252"),
        F.min("low").over(frame).alias("low_252"),
    )
    full = F.col("n") >= rows
    return df.select(
        "symbol", "date", "high_252", "low_252",
        F.coalesce(full & (F.col("high") == F.col("high_252")), F.lit(False)).alias("is_new_high"),
        F.coalesce(full & (F.col("low") == F.col("low_252")), F.lit(False)).alias("is_new_low"),
    )


def return_anomalies(silver: DataFrame, lookback: int = 60, min_values: int = 20, z_limit: float = 4.0) -> DataFrame:
    """Daily returns at least ``z_limit`` sample deviations from the symbol's previous ``lookback`` rows.

    The comparison window excludes the current row and skips null
    returns; it needs ``min_values`` values and a non-zero deviation.
    """
    ref = series_window().rowsBetween(-lookback, -1)
    df = silver.select(
        "symbol", "date", "daily_return",
        F.count("daily_return").over(ref).alias("_k"),
        F.avg("daily_return").over(ref).alias("_m"),
        F.stddev_samp("daily_return").over(ref).alias("_s"),
    )
    z = (F.col("daily_return") - F.col("_m")) / F.col("_s")
    return (
        df.filter(F.col("daily_return").isNotNull() & (F.col("_k") >= min_values)
                  & F.col("_s").isNotNull() & (F.col("_s") != 0))
        .withColumn("z", z)
        .filter(F.abs(F.col("z")) >= z_limit)
        .select("symbol", "date", "daily_return", "z")
    )


def rolling_volatility(silver: DataFrame, rows: int = 20, periods_per_year: int = 252) -> DataFrame:
    """Sample deviation of daily returns over the last ``rows`` rows, raw and annualised."""
    vol = F.stddev_samp("daily_return").over(last_rows(series_window(), rows))
    return silver.select("symbol", "date", vol.alias("vol_20")).withColumn(
        "vol_20_annual", F.col("vol_20") * F.lit(math.sqrt(periods_per_year))
    )


__all__ = [
    "bollinger_breakouts", "macd_crossovers", "sma_crossovers", "volume_spikes", "gap_moves",
    "rsi_screen", "rolling_extremes", "return_anomalies", "rolling_volatility",
]


def _sql():
    from candlewick.operators.clean import CLEAN_BARS_SQL
    from candlewick.operators.indicators import LATEST_BRONZE_DAY_SQL, SILVER_ROWS_SQL

    numbered = f"SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n FROM ({SILVER_ROWS_SQL}) s"
    return {
        "bollinger_breakouts": f"""
SELECT symbol, date, close, bollinger_upper, bollinger_lower,
       CASE WHEN close > bollinger_upper THEN 'above' ELSE 'below' END AS side
FROM ({numbered}) x WHERE n >= 20 AND (close > bollinger_upper OR close < bollinger_lower)""",
        "macd_crossovers": f"""
SELECT symbol, date, CASE WHEN h > 0 THEN 'bullish' ELSE 'bearish' END AS cross, macd, macd_signal
FROM (SELECT *, lag(h) OVER (PARTITION BY symbol ORDER BY date) AS ph
      FROM (SELECT *, CASE WHEN abs(macd_histogram) <= 1e-12 * abs(close) THEN 0.0 ELSE macd_histogram END AS h
            FROM ({numbered}) x0) x) y
WHERE n >= 35 AND ((ph <= 0 AND h > 0) OR (ph >= 0 AND h < 0))""",
        "sma_crossovers": f"""
SELECT symbol, date, CASE WHEN d > 0 THEN 'golden' ELSE 'death' END AS cross, sma_50, sma_200
FROM (SELECT *, lag(d) OVER (PARTITION BY symbol ORDER BY date) AS pd
      FROM (SELECT *, CASE WHEN abs(sma_50 - sma_200) <= 1e-12 * abs(close) THEN 0.0 ELSE sma_50 - sma_200 END AS d
            FROM ({numbered}) x0) x) y
WHERE n >= 201 AND ((pd <= 0 AND d > 0) OR (pd >= 0 AND d < 0))""",
        "volume_spikes": f"""
SELECT symbol, date, volume, volume_sma_20, volume_ratio FROM ({numbered}) x
WHERE n >= 20 AND volume_ratio >= 3""",
        "gap_moves": f"""
SELECT symbol, date, prev_close, open, open / prev_close - 1 AS gap
FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close FROM ({CLEAN_BARS_SQL}) c) x
WHERE open IS NOT NULL AND prev_close IS NOT NULL AND prev_close > 0 AND abs(open / prev_close - 1) >= 0.05""",
        "rsi_screen": f"""
SELECT symbol, date, close, rsi_14, CASE WHEN rsi_14 >= 70 THEN 'overbought' ELSE 'oversold' END AS signal
FROM ({SILVER_ROWS_SQL}) s WHERE date = {LATEST_BRONZE_DAY_SQL} AND (rsi_14 >= 70 OR rsi_14 <= 30)""",
        "rolling_52w_extremes": f"""
SELECT symbol, date, high_252, low_252,
       coalesce(n >= 252 AND high = high_252, false) AS is_new_high,
       coalesce(n >= 252 AND low = low_252, false) AS is_new_low
FROM (SELECT *, row_number() OVER w AS n,
        max(high) OVER (w ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) AS high_252,
        min(low) OVER (w ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) AS low_252
      FROM ({CLEAN_BARS_SQL}) c WINDOW w AS (PARTITION BY symbol ORDER BY date)) x""",
        "return_anomalies": f"""
SELECT symbol, date, daily_return, (daily_return - m) / s AS z
FROM (SELECT *, count(daily_return) OVER w AS k, avg(daily_return) OVER w AS m, stddev_samp(daily_return) OVER w AS s
      FROM ({SILVER_ROWS_SQL}) x
      WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)) y
WHERE daily_return IS NOT NULL AND k >= 20 AND s IS NOT NULL AND s <> 0 AND abs((daily_return - m) / s) >= 4""",
        "rolling_volatility": f"""
SELECT symbol, date, vol_20, vol_20 * sqrt(252) AS vol_20_annual
FROM (SELECT symbol, date, stddev_samp(daily_return) OVER (PARTITION BY symbol ORDER BY date
        ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vol_20 FROM ({SILVER_ROWS_SQL}) s) x""",
    }


#: DuckDB SQL of the per-symbol signal queries, keyed by query name.
SIGNALS_SQL = _sql()
