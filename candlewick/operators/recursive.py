"""Recursively smoothed indicators: true EMAs, MACD and Wilder's RSI.

A recursive average depends on every earlier row, which no fixed window
frame expresses.  Each symbol's series (bounded by its number of trading
days) is therefore handed to pandas through ``applyInPandas``: Spark
shuffles by symbol and streams each group to a Python worker in Arrow
batches, where the recursion runs as a vectorised exponentially weighted
mean.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.numeric import snapped

EMA_SCHEMA = (
    "symbol string, date date, ema_12 double, ema_26 double, macd double, macd_signal double, "
    "macd_histogram double"
)
WILDER_SCHEMA = "symbol string, date date, avg_gain double, avg_loss double, rsi_wilder double"


def ema(values: pd.Series, span: int) -> pd.Series:
    """``e(1) = x(1)``, ``e(i) = a x(i) + (1 - a) e(i-1)`` with ``a = 2 / (span + 1)``."""
    return values.ewm(alpha=2.0 / (span + 1), adjust=False).mean()


def _ema_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date", kind="stable")
    close = pdf["close"].astype("float64")
    e12, e26 = ema(close, 12), ema(close, 26)
    macd = e12 - e26
    signal = ema(macd, 9)
    return pd.DataFrame({
        "symbol": pdf["symbol"].values, "date": pdf["date"].values,
        "ema_12": e12.values, "ema_26": e26.values, "macd": macd.values,
        "macd_signal": signal.values, "macd_histogram": (macd - signal).values,
    })


def ema_recursive(bars: DataFrame) -> DataFrame:
    """True 12- and 26-row EMAs of close, MACD, its 9-row EMA signal and histogram, per bar."""
    return bars.select("symbol", "date", "close").groupBy("symbol").applyInPandas(_ema_group, EMA_SCHEMA)


def wilder_average(values: np.ndarray, period: int) -> np.ndarray:
    """Plain running mean for the first ``period`` rows, then ``((period - 1) prev + x) / period``."""
    n = len(values)
    out = np.empty(n, dtype="float64")
    head = min(n, period)
    out[:head] = np.cumsum(values[:head]) / np.arange(1, head + 1)
    if n > period:
        seeded = np.concatenate(([out[period - 1]], values[period:]))
        out[period - 1:] = pd.Series(seeded).ewm(alpha=1.0 / period, adjust=False).mean().to_numpy()
    return out


WILDER_PERIOD = 14


def _wilder_group(pdf: pd.DataFrame) -> pd.DataFrame:
    period = WILDER_PERIOD
    pdf = pdf.sort_values("date", kind="stable")
    close = pdf["close"].to_numpy(dtype="float64")
    change = np.diff(close, prepend=np.nan)
    gain = np.where(change > 0, change, 0.0)
    loss = np.where(change < 0, -change, 0.0)
    avg_gain, avg_loss = wilder_average(gain, period), wilder_average(loss, period)
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = np.where(avg_loss == 0, 100.0, 100.0 - 100.0 / (1.0 + avg_gain / avg_loss))
    return pd.DataFrame({
        "symbol": pdf["symbol"].values, "date": pdf["date"].values,
        "avg_gain": avg_gain, "avg_loss": avg_loss, "rsi_wilder": rsi,
    })


def wilder_rsi(bars: DataFrame) -> DataFrame:
    """Relative strength index with Wilder's recursive smoothing (period 14), per bar."""
    return (
        bars.select("symbol", "date", F.col("close").cast("double"))
        .groupBy("symbol")
        .applyInPandas(_wilder_group, WILDER_SCHEMA)
    )


def _sql():
    from candlewick.operators.clean import CLEAN_BARS_SQL

    numbered = f"SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS i FROM ({CLEAN_BARS_SQL}) c"
    ema = f"""
WITH RECURSIVE b AS ({numbered}),
e(symbol, i, date, ema_12, ema_26, macd_signal) AS (
  SELECT symbol, i, date, CAST(close AS DOUBLE), CAST(close AS DOUBLE), CAST(0 AS DOUBLE) FROM b WHERE i = 1
  UNION ALL
  SELECT b.symbol, b.i, b.date,
         (2 / 13.0e0) * b.close + (1 - 2 / 13.0e0) * e.ema_12,
         (2 / 27.0e0) * b.close + (1 - 2 / 27.0e0) * e.ema_26,
         0.2e0 * (((2 / 13.0e0) * b.close + (1 - 2 / 13.0e0) * e.ema_12)
                  - ((2 / 27.0e0) * b.close + (1 - 2 / 27.0e0) * e.ema_26))
           + 0.8e0 * e.macd_signal
  FROM e JOIN b ON b.symbol = e.symbol AND b.i = e.i + 1
)
SELECT symbol, date, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal, ema_12 - ema_26 - macd_signal AS macd_histogram
FROM e"""
    moves = f"""
SELECT *, avg(gain) OVER (w ROWS UNBOUNDED PRECEDING) AS mean_gain,
       avg(loss) OVER (w ROWS UNBOUNDED PRECEDING) AS mean_loss
FROM (
  SELECT symbol, date, i,
         CASE WHEN close - lag(close) OVER w0 > 0 THEN close - lag(close) OVER w0 ELSE CAST(0 AS DOUBLE) END AS gain,
         CASE WHEN close - lag(close) OVER w0 < 0 THEN lag(close) OVER w0 - close ELSE CAST(0 AS DOUBLE) END AS loss
  FROM ({numbered}) n WINDOW w0 AS (PARTITION BY symbol ORDER BY date)
) g WINDOW w AS (PARTITION BY symbol ORDER BY date)"""
    wilder = f"""
WITH RECURSIVE m AS (SELECT * FROM ({moves}) x),
r(symbol, i, date, avg_gain, avg_loss) AS (
  SELECT symbol, i, date, mean_gain, mean_loss FROM m WHERE i = 14
  UNION ALL
  SELECT m.symbol, m.i, m.date, (13 * r.avg_gain + m.gain) / 14.0e0, (13 * r.avg_loss + m.loss) / 14.0e0
  FROM r JOIN m ON m.symbol = r.symbol AND m.i = r.i + 1
),
a AS (
  SELECT symbol, date, mean_gain AS avg_gain, mean_loss AS avg_loss FROM m WHERE i < 14
  UNION ALL SELECT symbol, date, avg_gain, avg_loss FROM r
)
SELECT symbol, date, avg_gain, avg_loss,
       CASE WHEN avg_loss = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + avg_gain / avg_loss) END AS rsi_wilder
FROM a"""
    return {"ema_recursive": ema, "wilder_rsi": wilder}


#: DuckDB SQL (recursive CTEs) of the recursive indicators, keyed by query name.
RECURSIVE_SQL = _sql()


def ema_stand_in_gap(silver: DataFrame, bars: DataFrame) -> DataFrame:
    """How far the refined table's simple-mean EMA columns sit from the true recursive EMAs, per symbol.

    Joins each refined row with the recursive EMAs of the same bar and
    reports, per symbol: ``bars``; mean absolute gaps of ``ema_12``,
    ``ema_26`` and ``macd`` relative to the close; and ``macd_sign_flips``,
    the share of bars where the two MACD values have opposite signs.
    """
    true_ema = ema_recursive(bars).select(
        "symbol", "date", F.col("ema_12").alias("t12"), F.col("ema_26").alias("t26"), F.col("macd").alias("tmacd")
    )
    joined = silver.select("symbol", "date", "close", "ema_12", "ema_26", "macd").join(true_ema, ["symbol", "date"])
    def rel(a: str, b: str):
        return F.abs(F.col(a) - F.col(b)) / F.abs(F.col("close"))

    return joined.filter(F.col("close") != 0).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.avg(rel("ema_12", "t12")).alias("ema_12_gap"),
        F.avg(rel("ema_26", "t26")).alias("ema_26_gap"),
        F.avg(rel("macd", "tmacd")).alias("macd_gap"),
        F.avg((F.signum(snapped(F.col("macd"), F.col("close"))) * F.signum(snapped(F.col("tmacd"), F.col("close"))) < 0)
              .cast("double")).alias("macd_sign_flips"),
    )


def _gap_sql() -> str:
    from candlewick.operators.indicators import SILVER_ROWS_SQL

    return f"""
SELECT s.symbol, count(*) AS bars,
       avg(abs(s.ema_12 - t.ema_12) / abs(s.close)) AS ema_12_gap,
       avg(abs(s.ema_26 - t.ema_26) / abs(s.close)) AS ema_26_gap,
       avg(abs(s.macd - t.macd) / abs(s.close)) AS macd_gap,
       avg(CAST(sign(CASE WHEN abs(s.macd) <= 1e-12 * abs(s.close) THEN 0.0 ELSE s.macd END)
                * sign(CASE WHEN abs(t.macd) <= 1e-12 * abs(s.close) THEN 0.0 ELSE t.macd END) < 0 AS DOUBLE))
         AS macd_sign_flips
FROM ({SILVER_ROWS_SQL}) s JOIN ({RECURSIVE_SQL["ema_recursive"]}) t ON s.symbol = t.symbol AND s.date = t.date
WHERE s.close <> 0
GROUP BY s.symbol"""


#: DuckDB SQL of :func:`ema_stand_in_gap` over a ``bronze_bars`` view.
EMA_STAND_IN_GAP_SQL = _gap_sql()
