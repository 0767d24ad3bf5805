"""Upkeep of the stored refined table: current rows, and days that need refining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.dates import date_parts
from candlewick.operators.clean import WINNER_ORDER
from candlewick.schema import BAR_COLUMNS, BAR_VALUES, INDICATOR_COLUMNS, SILVER_COLUMNS


def current_rows(refined: DataFrame) -> DataFrame:
    """One refined row per (symbol, date) from all rows of all data files.

    The row written last wins, then the one of the later file; remaining ties go
    to the greater values, nulls last, so row order doesn't matter.  The winner's
    columns stay as stored.
    """
    order = ["written_at", "file_no", *WINNER_ORDER, *INDICATOR_COLUMNS]
    won = refined.groupBy("symbol", "date").agg(F.max(F.struct(*order)).alias("w"))
    stored = [c for c in BAR_COLUMNS + INDICATOR_COLUMNS if c not in ("date", "symbol")]
    rows = won.select("date", "symbol", *(F.col(f"w.{c}").alias(c) for c in stored))
    return rows.select("*", *date_parts("date")).select(*SILVER_COLUMNS)


def refined_day_gaps(bars: DataFrame, refined: DataFrame) -> DataFrame:
    """Days on which clean ``bars`` and the current ``refined`` rows differ.

    ``status`` is ``missing`` for a day without refined rows, else ``changed``.
    ``differing`` counts the (symbol, date) pairs that only one side has or whose
    values aren't equal; null equals null and NaN equals NaN.
    """
    values = F.struct(*BAR_VALUES)
    left = bars.select("symbol", "date", values.alias("clean"))
    right = refined.select("symbol", "date", values.alias("kept"))
    both = left.join(right, ["symbol", "date"], "full")
    days = both.groupBy("date").agg(
        F.count("clean").alias("clean_bars"),
        F.count("kept").alias("refined_bars"),
        F.count_if(~F.col("clean").eqNullSafe(F.col("kept"))).alias("differing"),
    )
    status = F.when(F.col("refined_bars") == 0, "missing").otherwise("changed")
    return days.filter("differing > 0").select("date", status.alias("status"), "clean_bars", "refined_bars", "differing")


#: DuckDB SQL of :func:`current_rows` over a ``refined_rows`` view.
CURRENT_ROWS_SQL = f"""
SELECT {", ".join(BAR_COLUMNS + INDICATOR_COLUMNS)}, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day
FROM refined_rows
QUALIFY row_number() OVER (
  PARTITION BY symbol, date
  ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in ["written_at", "file_no", *WINNER_ORDER, *INDICATOR_COLUMNS])}
) = 1
"""


def _gaps_sql() -> str:
    from candlewick.operators.clean import CLEAN_BARS_SQL

    differs = " OR ".join(f"c.{v} IS DISTINCT FROM r.{v}" for v in ["symbol", *BAR_VALUES])
    return f"""
SELECT date, CASE WHEN refined_bars = 0 THEN 'missing' ELSE 'changed' END AS status, clean_bars, refined_bars, differing FROM (
  SELECT coalesce(c.date, r.date) AS date, count(c.symbol) AS clean_bars, count(r.symbol) AS refined_bars,
    count(*) FILTER (WHERE {differs}) AS differing
  FROM ({CLEAN_BARS_SQL}) c FULL JOIN ({CURRENT_ROWS_SQL}) r ON c.symbol = r.symbol AND c.date = r.date
  GROUP BY 1
) WHERE differing > 0
"""


#: DuckDB SQL of :func:`refined_day_gaps` over ``bronze_bars`` and ``refined_rows`` views.
REFINED_DAY_GAPS_SQL = _gaps_sql()
