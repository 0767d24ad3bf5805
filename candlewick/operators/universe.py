"""The symbol universe and its request batches.

The universe is the set of distinct listed symbols, exactly as stored (no
trimming or case change).  Request batches cut it, in code-point order,
into consecutive numbered groups of a fixed size (100 for daily downloads,
50 for full-history downloads).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.tickers import vendor_ticker
from candlewick.operators.sizing import with_positions

#: Batch size of daily downloads.
DAILY_BATCH_SIZE = 100
#: Batch size of full-history downloads.
BACKFILL_BATCH_SIZE = 50
#: Number of symbols a preview shows.
PREVIEW_SIZE = 20


def symbol_universe(listing: DataFrame) -> DataFrame:
    """Distinct non-null listed symbols; an empty listing gives zero rows."""
    return listing.select("symbol").dropna().distinct()


def assign_batches(universe: DataFrame, size: int = DAILY_BATCH_SIZE) -> DataFrame:
    """``(symbol, position, batch)``: 1-based place in code-point order and its batch.

    ``batch = (position - 1) div size + 1``, so the last batch may be short.
    """
    if size < 1:
        raise ValueError("batch size must be positive")
    placed = with_positions(universe.select("symbol"), ["symbol"])
    batch = F.floor((F.col("position") - 1) / F.lit(size)).cast("bigint") + 1
    return placed.select("symbol", "position", batch.alias("batch"))


def batch_ticker_lists(universe: DataFrame, size: int = DAILY_BATCH_SIZE) -> DataFrame:
    """One row per batch: symbol count and the space-joined vendor tickers in position order."""
    batches = assign_batches(universe, size)
    return batches.groupBy("batch").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("position", vendor_ticker("symbol").alias("ticker")))),
                lambda x: x["ticker"],
            ),
            " ",
        ).alias("tickers"),
    )


def preview_symbols(universe: DataFrame, n: int = PREVIEW_SIZE) -> DataFrame:
    """The first ``n`` symbols in code-point order with positions 1 to ``n``.

    A distributed top-n (each task keeps its best ``n``); only those rows
    are numbered.
    """
    head = universe.select("symbol").orderBy("symbol").limit(n)
    return head.select(F.row_number().over(Window.orderBy("symbol")).alias("position"), "symbol")


#: DuckDB SQL of the universe over a ``listing`` view.
SYMBOL_UNIVERSE_SQL = "SELECT DISTINCT symbol FROM listing WHERE symbol IS NOT NULL"

#: DuckDB SQL of daily (100-symbol) batches over a ``listing`` view.
ASSIGN_BATCHES_SQL = f"""
SELECT symbol, position, (position - 1) // 100 + 1 AS batch
FROM (SELECT symbol, row_number() OVER (ORDER BY symbol) AS position FROM ({SYMBOL_UNIVERSE_SQL}) u) p
"""

#: DuckDB SQL of the daily batches' request strings over a ``listing`` view.
BATCH_TICKER_LISTS_SQL = f"""
SELECT batch, count(*) AS symbols, string_agg(symbol || '.NS', ' ' ORDER BY position) AS tickers
FROM ({ASSIGN_BATCHES_SQL}) b GROUP BY batch
"""

#: DuckDB SQL of the universe preview over a ``listing`` view.
PREVIEW_SYMBOLS_SQL = f"""
SELECT CAST(position AS INTEGER) AS position, symbol FROM ({ASSIGN_BATCHES_SQL}) b WHERE position <= 20
"""
