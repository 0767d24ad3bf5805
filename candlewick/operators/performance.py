"""Per-symbol performance measures over clean bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.dates import day_lit
from candlewick.operators.indicators import series_window


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of the close over each symbol's history (closes > 0).

    One windowed pass computes the running peak and the date that peak was
    first reached; a per-symbol ``min`` over (drawdown, date, peak date)
    then picks the earliest deepest trough.  0 when the close never falls.
    """
    w = series_window()
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    pos = bars.filter(F.col("close") > 0).select("symbol", "date", "close")
    prev_peak = F.max("close").over(before)
    marked = pos.select(
        "symbol", "date", "close",
        F.max("close").over(upto).alias("peak"),
        F.when(prev_peak.isNull() | (F.col("close") > prev_peak), F.col("date")).alias("_new_peak"),
    )
    dd = marked.select(
        "symbol", "date",
        (F.col("close") / F.col("peak") - 1).alias("drawdown"),
        F.last("_new_peak", ignorenulls=True).over(upto).alias("peak_date"),
    )
    agg = dd.groupBy("symbol").agg(
        F.min(F.struct("drawdown", "date", "peak_date")).alias("t"),
        F.count(F.lit(1)).alias("bars"),
    )
    return agg.select(
        "symbol",
        F.col("t.drawdown").alias("max_drawdown"),
        F.col("t.peak_date").alias("peak_date"),
        F.col("t.date").alias("trough_date"),
        "bars",
    )


def period_returns(bars: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Close-to-close return of each symbol between its first and last bar in ``[start, end]``."""
    inside = bars.filter(F.col("date").between(day_lit(start), day_lit(end)))
    agg = inside.groupBy("symbol").agg(
        F.min(F.struct("date", "close")).alias("f"),
        F.max(F.struct("date", "close")).alias("l"),
        F.count(F.lit(1)).alias("bars"),
    )
    return agg.select(
        "symbol",
        F.col("f.date").alias("first_date"), F.col("f.close").alias("first_close"),
        F.col("l.date").alias("last_date"), F.col("l.close").alias("last_close"),
        (F.try_divide(F.col("l.close"), F.col("f.close")) - 1).alias("total_return"),
        "bars",
    )


def price_trend_fit(bars: DataFrame, min_bars: int = 3) -> DataFrame:
    """Least-squares fit of ``ln(close) = alpha + slope x t`` per symbol (``t`` = 1-based position).

    Uses Spark's regression aggregates; ``r2`` is null when every close is equal.
    """
    t = F.row_number().over(series_window()).cast("double")
    pts = bars.filter(F.col("close") > 0).select("symbol", t.alias("t"), F.ln("close").alias("y"))
    fit = pts.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "t").alias("slope"),
        F.regr_intercept("y", "t").alias("alpha"),
        F.regr_r2("y", "t").alias("_r2"),
        F.var_pop("y").alias("_vy"),
    )
    return fit.filter(F.col("n") >= min_bars).select(
        "symbol", "n", "slope", "alpha", F.when(F.col("_vy") > 0, F.col("_r2")).alias("r2")
    )


def _sql():
    from candlewick.operators.clean import CLEAN_BARS_SQL
    from candlewick.operators.indicators import LATEST_BRONZE_DAY_SQL

    latest = LATEST_BRONZE_DAY_SQL
    return {
        "max_drawdown": f"""
WITH c AS (SELECT symbol, date, close FROM ({CLEAN_BARS_SQL}) x WHERE close > 0),
p AS (SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING) AS peak FROM c),
d AS (SELECT *, close / peak - 1 AS dd FROM p),
t AS (SELECT symbol, min(dd) AS mdd, count(*) AS bars FROM d GROUP BY symbol),
tr AS (SELECT d.symbol, min(d.date) AS trough_date FROM d JOIN t ON d.symbol = t.symbol AND d.dd = t.mdd GROUP BY d.symbol),
pk AS (SELECT d.symbol, d.peak FROM d JOIN tr ON d.symbol = tr.symbol AND d.date = tr.trough_date)
SELECT t.symbol, t.mdd AS max_drawdown,
       (SELECT min(c.date) FROM c WHERE c.symbol = t.symbol AND c.date <= tr.trough_date AND c.close = pk.peak) AS peak_date,
       tr.trough_date, t.bars
FROM t JOIN tr ON t.symbol = tr.symbol JOIN pk ON t.symbol = pk.symbol""",
        "period_returns": f"""
SELECT symbol, min(date) AS first_date, arg_min_null(close, date) AS first_close,
       max(date) AS last_date, arg_max_null(close, date) AS last_close,
       arg_max_null(close, date) / nullif(arg_min_null(close, date), 0) - 1 AS total_return, count(*) AS bars
FROM ({CLEAN_BARS_SQL}) c
WHERE date BETWEEN date_trunc('year', {latest}) AND {latest}
GROUP BY symbol""",
        "price_trend_fit": f"""
SELECT symbol, count(*) AS n, regr_slope(y, t) AS slope, regr_intercept(y, t) AS alpha,
       CASE WHEN var_pop(y) > 0 THEN regr_r2(y, t) END AS r2
FROM (SELECT symbol, ln(close) AS y,
             CAST(row_number() OVER (PARTITION BY symbol ORDER BY date) AS DOUBLE) AS t
      FROM ({CLEAN_BARS_SQL}) c WHERE close > 0) x
GROUP BY symbol HAVING count(*) >= 3""",
    }


#: DuckDB SQL of the performance queries, keyed by query name.
PERFORMANCE_SQL = _sql()
