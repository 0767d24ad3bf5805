"""Approximate and sketch-based summaries.

Each is a mergeable aggregate, so Spark combines partial sketches on the
map side and no group - however hot - is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.dates import text_date

#: Accuracy parameter of the quantile sketches (rank error about 1/accuracy).
QUANTILE_ACCURACY = 10_000

#: log2 of the register count of the distinct-count sketches.
HLL_LG_K = 14


def approx_daily_tickers(feed: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct tickers per exchange date from an HLL sketch.

    The sketch keeps exact coupons while a date's cardinality is small, so
    small counts come out exact; larger ones carry about 1.6% relative error.
    """
    return feed.groupBy(text_date("bar_date").alias("date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ticker", lg_k)).alias("tickers")
    )


def approx_heavy_tickers(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Tickers holding at least ``share`` of all feed rows, with their row counts.

    Counts come from a map-side-combined aggregation, so they are exact
    (well within the tolerance a heavy-hitter report needs) and the threshold
    separates cleanly.
    """
    total = feed.count()
    counts = feed.groupBy("ticker").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.filter(F.col("approx_rows") >= F.lit(share * total))


def approx_median_turnover(bars: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per symbol: bar count and approximate median of ``close x volume`` (bars with volume)."""
    with_volume = bars.filter(F.col("volume").isNotNull())
    return with_volume.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("close") * F.col("volume"), 0.5, accuracy).alias("median_turnover"),
    )


def approx_return_quantiles(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per date: count and approximate 5th, 50th and 95th percentiles of daily returns."""
    rets = silver.filter(F.col("daily_return").isNotNull())
    agg = rets.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("daily_return", [0.05, 0.5, 0.95], accuracy).alias("q"),
    )
    return agg.select("date", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))
