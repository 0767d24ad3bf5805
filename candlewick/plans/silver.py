"""Building the refined ("silver") table from bronze.

* :func:`silver_backfill` - every bronze row, all history.
* :func:`silver_daily` - one business date from a calendar-day lookback.
  Windows only see the lookback, so ``sma_200`` (and, for sparse symbols,
  other indicators) can differ from a full rebuild; ``lookback_days=None``
  reads all history and equals the backfill rows of that date.
* :func:`silver_days` - the daily refresh of several business dates at once.
* :func:`silver_repair_range` - a date range, computed over full history.

The day filter of the daily and repair plans sits above the windows, so
earlier rows still feed the indicators.  The lookback filter sits on the
scan, where Spark pushes it into Parquet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.dates import date_parts, day_lit, midnight_lit
from candlewick.operators.clean import clean_bars
from candlewick.operators.indicators import DEFAULT_WINDOWS, IndicatorWindows, add_indicators, series_window
from candlewick.schema import SILVER_COLUMNS


def with_day_parts(df: DataFrame) -> DataFrame:
    """Append integer ``year``, ``month`` and ``day`` of ``date``."""
    return df.select("*", *date_parts("date"))


def refine(bronze: DataFrame, windows: IndicatorWindows = DEFAULT_WINDOWS) -> DataFrame:
    """Clean bars plus indicators plus day parts, in refined-table column order."""
    return with_day_parts(add_indicators(clean_bars(bronze), windows)).select(*SILVER_COLUMNS)


def silver_backfill(bronze: DataFrame, windows: IndicatorWindows = DEFAULT_WINDOWS) -> DataFrame:
    """Refined rows of every (symbol, date) that survives cleaning, all history."""
    return refine(bronze, windows)


def bronze_lookback(bronze: DataFrame, as_of: dt.date, lookback_days: int | None = 200) -> DataFrame:
    """Bronze rows from ``as_of - lookback_days`` onward (inclusive, no upper bound).

    Compared on the bar timestamp against a typed midnight literal, which is
    exactly "calendar date >= cutoff" and is pushed into the Parquet scan.
    ``None`` keeps every row.
    """
    if lookback_days is None:
        return bronze
    cutoff = as_of - dt.timedelta(days=lookback_days)
    return bronze.filter(F.col("bar_date") >= midnight_lit(cutoff))


def silver_daily(
    bronze: DataFrame,
    as_of: dt.date,
    lookback_days: int | None = 200,
    windows: IndicatorWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Refined rows of one business date, computed from a bronze lookback."""
    rows = refine(bronze_lookback(bronze, as_of, lookback_days), windows)
    return rows.filter(F.col("date") == day_lit(as_of))


def silver_days(
    bronze: DataFrame,
    days: list[dt.date],
    lookback_days: int = 200,
    windows: IndicatorWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Refined rows of several business dates, each as :func:`silver_daily` gives them, from one pass.

    A lookback that fills every frame but that of the long mean gives the same
    indicators as longer history does, so only that mean is taken over the
    lookback.  Symbols with fewer bars before a date are computed from that
    date's own lookback.
    """
    bars = clean_bars(bronze_lookback(bronze, min(days), lookback_days))
    lookback = series_window(order=F.unix_date("date")).rangeBetween(-lookback_days, 0)
    seen, mean = F.count("close").over(lookback), F.avg("close").over(lookback)
    long = windows.sma[2]
    filled = max(*windows.sma[:2], max(windows.ema) + windows.signal - 1, windows.rsi + 1, windows.bands, windows.volume)
    of_days = F.col("date").isin(days)

    rows = add_indicators(bars.select("*", seen.alias("_seen"), mean.alias("_mean")), windows)
    whole = rows.filter(of_days & (F.col("_seen") >= filled)).withColumn(
        "sma_200", F.when(F.col("_seen") < long, F.col("_mean")).otherwise(F.col("sma_200"))
    )
    short = bars.select("symbol", "date", seen.alias("_seen")).filter(of_days & (F.col("_seen") < filled))
    own = bars.join(short.select("symbol", F.col("date").alias("_day")), "symbol").filter(
        F.col("date").between(F.date_sub("_day", lookback_days), F.col("_day"))
    )
    series = own.withColumn("symbol", F.struct("symbol", "_day")).drop("_day")  # one series per symbol and business date
    few = add_indicators(series, windows).filter(F.col("date") == F.col("symbol._day"))
    both = whole.drop("_seen", "_mean").unionByName(few.withColumn("symbol", F.col("symbol.symbol")))
    return with_day_parts(both).select(*SILVER_COLUMNS)


def silver_repair_range(
    bronze: DataFrame, start: dt.date, end: dt.date, windows: IndicatorWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Backfill rows dated ``start`` to ``end`` inclusive, using all earlier history.

    Bars after ``end`` cannot influence rows in the range (every frame looks
    backwards), so they are pruned at the scan.
    """
    upto = bronze.filter(F.col("bar_date") < midnight_lit(end + dt.timedelta(days=1)))
    rows = refine(upto, windows)
    return rows.filter(F.col("date").between(day_lit(start), day_lit(end)))


def lookback_drift(bronze: DataFrame, as_of: dt.date, lookback_days: int = 200) -> DataFrame:
    """How the lookback refresh of ``as_of`` differs from a full rebuild, per symbol.

    ``lookback_rows`` counts the symbol's clean bars from ``as_of -
    lookback_days`` to ``as_of``; ``history_rows`` all its clean bars up to
    ``as_of``.  One row per symbol with a full-history row on ``as_of``.
    """
    upto = bronze.filter(F.col("bar_date") < midnight_lit(as_of + dt.timedelta(days=1)))
    bars = clean_bars(upto)
    full = add_indicators(bars).filter(F.col("date") == day_lit(as_of))
    daily = silver_daily(upto, as_of, lookback_days)
    cutoff = as_of - dt.timedelta(days=lookback_days)
    counts = bars.groupBy("symbol").agg(
        F.count_if(F.col("date") >= day_lit(cutoff)).alias("lookback_rows"),
        F.count(F.lit(1)).alias("history_rows"),
    )
    return (
        full.select("symbol", F.col("sma_200").alias("full_sma_200"), F.col("sma_50").alias("full_sma_50"),
                    F.col("macd_signal").alias("full_macd_signal"))
        .join(daily.select("symbol", F.col("sma_200").alias("daily_sma_200"), F.col("sma_50").alias("daily_sma_50"),
                           F.col("macd_signal").alias("daily_macd_signal")), "symbol", "left")
        .join(counts, "symbol", "left")
        .select("symbol", "full_sma_200", "daily_sma_200", "full_sma_50", "daily_sma_50",
                "full_macd_signal", "daily_macd_signal",
                F.col("lookback_rows").cast("bigint"), F.col("history_rows").cast("bigint"))
    )


def _with_parts_sql(sql: str) -> str:
    return f"SELECT *, year(date) AS year, month(date) AS month, day(date) AS day FROM ({sql}) s"


def refined_sql(source: str = "bronze_bars") -> str:
    """DuckDB SQL of :func:`refine` over the rows of ``source`` (a view name or a subquery)."""
    from candlewick.operators.clean import clean_bars_sql
    from candlewick.operators.indicators import indicators_sql

    return _with_parts_sql(indicators_sql(clean_bars_sql(source)))


#: DuckDB SQL of the latest calendar day in a ``bronze_bars`` view.
_LATEST = "(SELECT CAST(max(bar_date) AS DATE) FROM bronze_bars)"

#: DuckDB SQL of :func:`silver_backfill` over a ``bronze_bars`` view.
SILVER_BACKFILL_SQL = refined_sql()

#: DuckDB SQL of the bronze rows a refresh of the latest stored day reads (200-day lookback).
BRONZE_LOOKBACK_SQL = f"SELECT * FROM bronze_bars WHERE CAST(bar_date AS DATE) >= {_LATEST} - INTERVAL 200 DAY"

#: DuckDB SQL of :func:`silver_daily` for the latest stored day with a 200-day lookback.
SILVER_DAILY_SQL = f"SELECT * FROM ({refined_sql('(' + BRONZE_LOOKBACK_SQL + ')')}) r WHERE date = {_LATEST}"

#: DuckDB SQL of :func:`silver_repair_range` for the month holding the latest stored day.
SILVER_REPAIR_RANGE_SQL = (
    f"SELECT * FROM ({SILVER_BACKFILL_SQL}) r WHERE date BETWEEN date_trunc('month', {_LATEST}) AND {_LATEST}"
)

#: DuckDB SQL of :func:`lookback_drift` on the latest stored day.
LOOKBACK_DRIFT_SQL = f"""
WITH f AS (SELECT * FROM ({SILVER_BACKFILL_SQL}) r WHERE date = {_LATEST}),
d AS ({SILVER_DAILY_SQL}),
c AS (
  SELECT symbol, count(*) FILTER (WHERE date >= {_LATEST} - INTERVAL 200 DAY) AS lookback_rows,
         count(*) AS history_rows
  FROM ({refined_sql()}) x WHERE date <= {_LATEST} GROUP BY symbol
)
SELECT f.symbol, f.sma_200 AS full_sma_200, d.sma_200 AS daily_sma_200, f.sma_50 AS full_sma_50,
       d.sma_50 AS daily_sma_50, f.macd_signal AS full_macd_signal, d.macd_signal AS daily_macd_signal,
       c.lookback_rows, c.history_rows
FROM f LEFT JOIN d ON f.symbol = d.symbol LEFT JOIN c ON f.symbol = c.symbol
"""

#: DuckDB SQL of the rows stored under the latest bronze day folder.
READ_OR_EMPTY_SQL = f"""
SELECT * FROM bronze_bars
WHERE year = year({_LATEST}) AND month = month({_LATEST}) AND day = day({_LATEST})
"""

#: DuckDB SQL of the stored days' bronze keys and refined folders.
PARTITION_KEYS_SQL = """
SELECT DISTINCT CAST(bar_date AS DATE) AS date,
       printf('bronze/stocks/year=%04d/month=%02d/day=%02d/data.parquet',
              year(bar_date), month(bar_date), day(bar_date)) AS bronze_key,
       printf('year=%d/month=%d/day=%d', year(bar_date), month(bar_date), day(bar_date)) AS silver_dir
FROM bronze_bars WHERE bar_date IS NOT NULL
"""
