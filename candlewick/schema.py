"""Column lists and Spark schemas of the lake's tables."""

from pyspark.sql import types as T

#: The six value columns of a daily bar, in storage order.
BAR_VALUES = ["open", "high", "low", "close", "adj_close", "volume"]

#: Price columns (everything in a bar except volume).
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]

#: Legacy bronze columns that only older day files carry.
LEGACY_COLUMNS = ["dividends", "stock_splits"]

#: Partition columns of both stored tables.
DAY_PARTS = ["year", "month", "day"]

#: Columns of a stored bronze row, in order (legacy columns excluded).
BRONZE_COLUMNS = ["bar_date", "symbol"] + BAR_VALUES

#: Typed, deduplicated daily bars.
BAR_COLUMNS = ["date", "symbol"] + BAR_VALUES

#: The fourteen indicator columns of the refined table, in order.
INDICATOR_COLUMNS = [
    "sma_20", "sma_50", "sma_200",
    "ema_12", "ema_26",
    "macd", "macd_signal", "macd_histogram",
    "rsi_14",
    "bollinger_upper", "bollinger_lower",
    "daily_return",
    "volume_sma_20", "volume_ratio",
]

#: Refined ("silver") table columns, in order.
SILVER_COLUMNS = BAR_COLUMNS + INDICATOR_COLUMNS + DAY_PARTS

_D = T.DoubleType()

BRONZE_SCHEMA = T.StructType(
    [T.StructField("bar_date", T.TimestampNTZType()), T.StructField("symbol", T.StringType())]
    + [T.StructField(c, _D) for c in BAR_VALUES]
)

#: Bronze as read from a lake root: values, legacy columns, then the folder parts.
BRONZE_LAKE_SCHEMA = T.StructType(
    BRONZE_SCHEMA.fields
    + [T.StructField(c, _D) for c in LEGACY_COLUMNS]
    + [T.StructField(c, T.IntegerType()) for c in DAY_PARTS]
)

BARS_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("symbol", T.StringType())]
    + [T.StructField(c, _D) for c in PRICE_COLUMNS]
    + [T.StructField("volume", T.LongType())]
)

SILVER_SCHEMA = T.StructType(
    BARS_SCHEMA.fields
    + [T.StructField(c, _D) for c in INDICATOR_COLUMNS]
    + [T.StructField(c, T.IntegerType()) for c in DAY_PARTS]
)

QUOTE_FEED_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("mode", T.StringType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("bar_date", T.StringType()),
] + [T.StructField(c, _D) for c in BAR_VALUES])

#: Suffix the vendor appends to an exchange symbol.
TICKER_SUFFIX = ".NS"

#: Exchange wall-clock offset from UTC, in minutes (UTC+05:30, no daylight saving).
EXCHANGE_UTC_OFFSET_MINUTES = 330
