"""Vendor ticker expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick.schema import TICKER_SUFFIX


def vendor_ticker(symbol: Column | str, suffix: str = TICKER_SUFFIX) -> Column:
    """Vendor ticker of an exchange symbol: the symbol followed by the suffix."""
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.concat(s, F.lit(suffix))


def ticker_symbol(ticker: Column | str, suffix: str = TICKER_SUFFIX) -> Column:
    """Exchange symbol of a vendor ticker: the ticker without its final suffix."""
    t = F.col(ticker) if isinstance(ticker, str) else ticker
    stripped = F.substring(t, F.lit(1), F.length(t) - F.lit(len(suffix)))
    return F.when(t.endswith(suffix), stripped).otherwise(t)
