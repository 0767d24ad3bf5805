"""Resampling daily bars into calendar-month and Monday-to-Sunday week bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _resample(bars: DataFrame, period: Column, name: str) -> DataFrame:
    agg = bars.groupBy("symbol", period.alias(name)).agg(
        F.min(F.struct("date", "open")).alias("f"),
        F.max(F.struct("date", "close")).alias("l"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )
    return agg.select(
        "symbol", name, F.col("f.open").alias("open"), "high", "low", F.col("l.close").alias("close"),
        F.col("volume").cast("bigint"), "bars",
    )


def monthly_bars(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, calendar month): first open, last close, extremes, summed volume."""
    return _resample(bars, F.trunc("date", "month"), "month")


def weekly_bars(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, week starting Monday)."""
    return _resample(bars, F.to_date(F.date_trunc("week", "date")), "week_start")


def _sql():
    from candlewick.operators.clean import CLEAN_BARS_SQL

    def bars(period: str, name: str) -> str:
        return f"""
SELECT symbol, CAST(date_trunc('{period}', date) AS DATE) AS {name},
       arg_min_null(open, date) AS open, max(high) AS high, min(low) AS low, arg_max_null(close, date) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM ({CLEAN_BARS_SQL}) c GROUP BY 1, 2"""

    return {"monthly_bars": bars("month", "month"), "weekly_bars": bars("week", "week_start")}


#: DuckDB SQL of the resampling queries, keyed by query name.
RESAMPLE_SQL = _sql()
