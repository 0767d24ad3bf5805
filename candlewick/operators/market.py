"""Cross-sectional market analytics: per-date rankings, breadth and indices.

Per-date work meets a different scale risk than per-symbol work: one date
holds one row per traded symbol, which is unbounded as the universe grows.
Per-date counts and means are plain aggregations (combined map-side); the
top-k report keeps the best rows of each date before the exchange; running totals are windows over the per-date aggregate, one row per
date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.dates import bar_day, day_lit
from candlewick.operators.sizing import ranks_within_groups, sized_broadcast
from candlewick.sources.workdir import checkpoint_root


def _returns(silver: DataFrame) -> DataFrame:
    return silver.filter(F.col("daily_return").isNotNull())


def daily_top_movers(silver: DataFrame, k: int = 10) -> DataFrame:
    """Per date, the ``k`` biggest gainers and losers by daily return (ties by symbol)."""
    rets = _returns(silver).select("date", "symbol", "daily_return", "close")
    # Each row stands once on either side; ranked together, both sides need one pass.  Spark keeps
    # only the first k rows of each group before the exchange, so no task receives a whole date.
    sides = F.explode(F.array(
        F.struct(F.lit("gainer").alias("side"), (-F.col("daily_return")).alias("order")),
        F.struct(F.lit("loser").alias("side"), F.col("daily_return").alias("order")),
    ))
    both = rets.select("*", sides.alias("s")).select("date", "s.side", "s.order", "symbol", "daily_return", "close")
    rank = F.row_number().over(Window.partitionBy("date", "side").orderBy("order", "symbol"))
    return both.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "date", "side", "rank", "symbol", "daily_return", "close"
    )


def return_rank(silver: DataFrame) -> DataFrame:
    """Percentile rank of each daily return within its date: ``(rank - 1) / (n - 1)``, 0 when alone.

    Ties share the lowest rank.  Ranks come from running totals over all dates
    in order, so no task sorts a whole date's cross-section.
    """
    # The ranking reads its input twice (sizes, then ranks); a reliable
    # checkpoint of the three narrow columns avoids recomputing the indicators.
    checkpoint_root(silver.sparkSession)
    rets = _returns(silver).select("date", "symbol", "daily_return").checkpoint(eager=True)
    ranked = ranks_within_groups(rets, "date", "daily_return")
    pct = F.when(F.col("_n") > 1, (F.col("rank") - 1) / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    return ranked.select("date", "symbol", "daily_return", pct.alias("rank_pct"))


def market_breadth(silver: DataFrame) -> DataFrame:
    """Per date: advancers, decliners, unchanged and the cumulative advance-decline line."""
    per_day = _returns(silver).groupBy("date").agg(
        F.count_if(F.col("daily_return") > 0).alias("advancers"),
        F.count_if(F.col("daily_return") < 0).alias("decliners"),
        F.count_if(F.col("daily_return") == 0).alias("unchanged"),
    )
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn(
        "ad_line", F.sum(F.col("advancers") - F.col("decliners")).over(running).cast("bigint")
    )


def equal_weight_index(silver: DataFrame, base: float = 100.0) -> DataFrame:
    """Index level compounding each date's mean daily return from ``base``."""
    per_day = _returns(silver).groupBy("date").agg(
        F.count(F.lit(1)).alias("n"), F.avg("daily_return").alias("mean_return")
    )
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("level", F.lit(base) * F.product(F.lit(1.0) + F.col("mean_return")).over(running))


def index_returns(index_bars: DataFrame) -> DataFrame:
    """Index close-to-close returns per calendar date (greatest close when a date repeats)."""
    per_day = index_bars.groupBy(bar_day("bar_date").alias("date")).agg(F.max("close").alias("close"))
    prev = F.lag("close").over(Window.orderBy("date"))
    return per_day.select("date", F.try_divide(F.col("close"), prev).alias("_ratio")).select(
        "date", (F.col("_ratio") - 1).alias("index_return")
    )


def index_beta(silver: DataFrame, index_bars: DataFrame, min_pairs: int = 20) -> DataFrame:
    """Beta and correlation of each symbol's daily returns against the index's.

    The per-date index returns (one row per trading date) are broadcast after
    a size check; the symbol side is aggregated with map-side combining.
    """
    idx = sized_broadcast(index_returns(index_bars).filter(F.col("index_return").isNotNull()))
    pairs = _returns(silver).select("symbol", "date", "daily_return").join(idx, "date")
    stats = pairs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("daily_return", "index_return").alias("_cov"),
        F.var_samp("index_return").alias("_vx"),
        F.var_samp("daily_return").alias("_vy"),
        F.corr("daily_return", "index_return").alias("_corr"),
    )
    return stats.filter(F.col("n") >= min_pairs).select(
        "symbol", "n",
        F.when(F.col("_vx") != 0, F.col("_cov") / F.col("_vx")).alias("beta"),
        F.when((F.col("_vx") != 0) & (F.col("_vy") != 0), F.col("_corr")).alias("correlation"),
    )


def liquidity_rank(bars: DataFrame, as_of: dt.date, days: int = 30, k: int = 100) -> DataFrame:
    """Top ``k`` symbols by median daily turnover over the ``days`` calendar days up to ``as_of``.

    The median is exact (mean of the two middle values for even counts); a
    symbol's window holds at most ``days`` bars.  Ranking is a distributed
    top-k, numbered after the cut.
    """
    start = as_of - dt.timedelta(days=days)
    recent = bars.filter(
        (F.col("date") > day_lit(start)) & (F.col("date") <= day_lit(as_of)) & F.col("volume").isNotNull()
    )
    per_symbol = recent.groupBy("symbol").agg(
        F.median(F.col("close") * F.col("volume")).alias("median_turnover"),
        F.count(F.lit(1)).alias("bars"),
    )
    top = per_symbol.orderBy(F.desc("median_turnover"), F.asc("symbol")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("median_turnover"), F.asc("symbol"))).cast("int")
    )
    return ranked.select("rank", "symbol", "median_turnover", "bars")


def latest_snapshot(silver: DataFrame, as_of: dt.date) -> DataFrame:
    """Each symbol's latest refined row on or before ``as_of`` and its staleness in days.

    A per-symbol ``max`` over a (date, row) struct rather than a ranking
    window, so it is combined map-side.
    """
    cols = [c for c in silver.columns]
    upto = silver.filter(F.col("date") <= day_lit(as_of))
    latest = upto.groupBy("symbol").agg(F.max(F.struct("date", *[c for c in cols if c not in ("date", "symbol")])).alias("r"))
    return latest.select(
        *[F.col("symbol") if c == "symbol" else F.col(f"r.{c}").alias(c) for c in cols],
        F.datediff(day_lit(as_of), F.col("r.date")).cast("int").alias("days_stale"),
    )


def _sql():
    from candlewick.operators.clean import CLEAN_BARS_SQL
    from candlewick.operators.indicators import LATEST_BRONZE_DAY_SQL, SILVER_ROWS_SQL

    rets = f"SELECT * FROM ({SILVER_ROWS_SQL}) s WHERE daily_return IS NOT NULL"
    latest = LATEST_BRONZE_DAY_SQL
    return {
        "daily_top_movers": f"""
SELECT date, side, CAST(rank AS INTEGER) AS rank, symbol, daily_return, close FROM (
  SELECT date, 'gainer' AS side, row_number() OVER (PARTITION BY date ORDER BY daily_return DESC, symbol) AS rank,
         symbol, daily_return, close FROM ({rets}) a
  UNION ALL
  SELECT date, 'loser', row_number() OVER (PARTITION BY date ORDER BY daily_return ASC, symbol),
         symbol, daily_return, close FROM ({rets}) b
) x WHERE rank <= 10""",
        "return_rank": f"""
SELECT date, symbol, daily_return, percent_rank() OVER (PARTITION BY date ORDER BY daily_return) AS rank_pct
FROM ({rets}) r""",
        "market_breadth": f"""
SELECT date, advancers, decliners, unchanged,
       CAST(sum(advancers - decliners) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS ad_line
FROM (SELECT date, count(*) FILTER (WHERE daily_return > 0) AS advancers,
             count(*) FILTER (WHERE daily_return < 0) AS decliners,
             count(*) FILTER (WHERE daily_return = 0) AS unchanged
      FROM ({rets}) r GROUP BY date) d""",
        "equal_weight_index": f"""
SELECT date, n, mean_return, 100.0 * product(1.0 + mean_return) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS level
FROM (SELECT date, count(*) AS n, avg(daily_return) AS mean_return FROM ({rets}) r GROUP BY date) d""",
        "index_beta": f"""
WITH i AS (SELECT CAST(bar_date AS DATE) AS date, max(close) AS close FROM index_bars GROUP BY 1),
ir AS (SELECT date, close / nullif(lag(close) OVER (ORDER BY date), 0) - 1 AS index_return FROM i),
p AS (SELECT r.symbol, r.daily_return AS y, ir.index_return AS x FROM ({rets}) r JOIN ir ON r.date = ir.date
      WHERE ir.index_return IS NOT NULL)
SELECT symbol, count(*) AS n,
       CASE WHEN var_samp(x) <> 0 THEN covar_samp(y, x) / var_samp(x) END AS beta,
       CASE WHEN var_samp(x) <> 0 AND var_samp(y) <> 0 THEN corr(y, x) END AS correlation
FROM p GROUP BY symbol HAVING count(*) >= 20""",
        "liquidity_rank": f"""
SELECT CAST(row_number() OVER (ORDER BY median_turnover DESC, symbol) AS INTEGER) AS rank, symbol, median_turnover, bars
FROM (SELECT symbol, median(close * volume) AS median_turnover, count(*) AS bars FROM ({CLEAN_BARS_SQL}) c
      WHERE date > {latest} - INTERVAL 30 DAY AND date <= {latest} AND volume IS NOT NULL GROUP BY symbol) m
QUALIFY rank <= 100""",
        "latest_snapshot": f"""
SELECT s.*, CAST({latest} - date AS INTEGER) AS days_stale
FROM ({SILVER_ROWS_SQL}) s
WHERE date <= {latest}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1""",
    }


#: DuckDB SQL of the cross-sectional market queries, keyed by query name.
MARKET_SQL = _sql()
