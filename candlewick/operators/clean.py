"""Turning stored bronze rows into typed, deduplicated daily bars.

Bronze is neither null-filtered nor deduplicated.  Cleaning keeps exactly
one bar per (symbol, date):

1. drop the legacy ``dividends``/``stock_splits`` columns and any unknown column;
2. rename vendor-style columns to snake case;
3. cast: ``date`` from the zone-less bar timestamp, five doubles, ``volume``
   truncated toward zero to bigint (bad values become null, never errors);
4. drop rows missing ``date``, ``symbol`` or ``close`` (a NaN close counts as missing);
5. keep, per (symbol, date), the copy with the greatest volume, then close,
   open, high, low, adj_close, each descending with nulls last.

Step 5 is an aggregation (``max`` over an ordered struct), not a window:
Spark combines copies on the map side before the shuffle, so even a key
holding a large share of all rows is reduced before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.dates import bar_day, text_date
from candlewick.schema import BAR_COLUMNS, PRICE_COLUMNS

#: Vendor-style bronze names and their snake-case equivalents.
VENDOR_NAMES = {
    "Date": "bar_date",
    "Symbol": "symbol",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
    "Dividends": "dividends",
    "Stock Splits": "stock_splits",
}

#: Tie-break order of duplicate bars: each compared descending, nulls last.
WINNER_ORDER = ["volume", "close", "open", "high", "low", "adj_close"]


def snake_case_bronze(bronze: DataFrame) -> DataFrame:
    """Rename vendor-style bronze columns (``Adj Close`` ...) to snake case."""
    present = {old: new for old, new in VENDOR_NAMES.items() if old in bronze.columns}
    return bronze.withColumnsRenamed(present) if present else bronze


def _date_of(df: DataFrame, name: str = "bar_date") -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return text_date(name)
    return bar_day(name)


def typed_bars(bronze: DataFrame) -> DataFrame:
    """Drop legacy and unknown columns, rename and cast (no row is removed).

    Volume passes through double before the truncating cast so text such as
    ``'12.7'`` gives 12 rather than null.
    """
    df = snake_case_bronze(bronze)
    return df.select(
        _date_of(df).alias("date"),
        F.col("symbol").cast("string").alias("symbol"),
        *[F.col(c).try_cast("double").alias(c) for c in PRICE_COLUMNS],
        F.col("volume").try_cast("double").try_cast("bigint").alias("volume"),
    )


def complete_rows(bars: DataFrame) -> Column:
    """Predicate of rows cleaning keeps: date, symbol and a real close present."""
    return (
        F.col("date").isNotNull()
        & F.col("symbol").isNotNull()
        & F.col("close").isNotNull()
        & ~F.isnan("close")
    )


def winner_struct(order: list[str] = WINNER_ORDER, extra: list[str] | None = None) -> Column:
    """Struct whose maximum is the surviving copy of a duplicated bar.

    Struct comparison is field by field with nulls smallest, so ``max`` picks
    the greatest ``order[0]``, then ``order[1]`` and so on, nulls last.
    """
    return F.struct(*[F.col(c) for c in order + (extra or [])])


def dedupe_bars(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, date): the winner under :data:`WINNER_ORDER`.

    Identical copies collapse into one.  The result does not depend on row
    order or partitioning.
    """
    won = bars.groupBy("symbol", "date").agg(F.max(winner_struct()).alias("w"))
    return won.select("date", "symbol", *[F.col(f"w.{c}").alias(c) for c in PRICE_COLUMNS + ["volume"]])


def clean_bars(bronze: DataFrame) -> DataFrame:
    """Typed daily bars, one per (symbol, date), from raw bronze rows."""
    typed = typed_bars(bronze)
    return dedupe_bars(typed.filter(complete_rows(typed))).select(*BAR_COLUMNS)


def _ranked_row(cols: list[str]) -> Column:
    """A bronze row as a struct ordered by the cleaning rule, then all stored columns.

    Its maximum over a key is the surviving row; the trailing stored columns
    make the winner one exact stored row even among near copies.
    """
    rank = [F.col("_volume"), F.col("_close")] + [F.col(c).try_cast("double") for c in ("open", "high", "low", "adj_close")]
    names = ["_r_volume", "_r_close", "_r_open", "_r_high", "_r_low", "_r_adj_close"]
    return F.struct(*[c.alias(n) for c, n in zip(rank, names)], *[F.col(c) for c in cols])


def bar_quarantine(bronze: DataFrame) -> DataFrame:
    """Every bronze row cleaning rejects, unchanged, tagged with a reason.

    Reasons: ``null_key`` (no bar date or symbol), ``null_close`` (null or
    NaN close) and ``duplicate`` (another copy won its (symbol, date)).  Of
    identical winning copies exactly one is kept.  Clean rows plus
    quarantined rows always equal the input row count.

    The winner of each key stored more than once is found by an aggregation;
    only rows of such keys meet their winner in an equi-join (adaptive execution splits a skewed key), and
    surplus identical copies of the winner are re-emitted from a count
    instead of being ranked inside one task.
    """
    df = snake_case_bronze(bronze)
    cols = list(df.columns)
    keyed = df.withColumns({
        "_date": _date_of(df),
        "_close": F.col("close").try_cast("double"),
        "_volume": F.col("volume").try_cast("double").try_cast("bigint"),
    })
    reason = (
        F.when(F.col("_date").isNull() | F.col("symbol").isNull(), F.lit("null_key"))
        .when(F.col("_close").isNull() | F.isnan("_close"), F.lit("null_close"))
    )
    tagged = keyed.withColumn("reason", reason)
    rejected = tagged.filter(F.col("reason").isNotNull()).select(*cols, "reason")

    valid = tagged.filter(F.col("reason").isNull()).withColumn("_row", _ranked_row(cols))
    winners = valid.groupBy("symbol", "_date").agg(
        F.max("_row").alias("_win"), F.count(F.lit(1)).alias("_stored")
    ).filter("_stored > 1").drop("_stored")
    joined = valid.join(winners, ["symbol", "_date"], "inner").withColumn(
        "_is_winner", F.col("_row").eqNullSafe(F.col("_win"))
    )
    losers = joined.filter(~F.col("_is_winner")).select(*cols, F.lit("duplicate").alias("reason"))
    # Identical copies of the winner: all but one are duplicates.
    copies = joined.filter(F.col("_is_winner")).groupBy("_row").agg(F.count(F.lit(1)).alias("_n"))
    surplus = (
        copies.filter(F.col("_n") > 1)
        .select("_row", F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in cols], F.lit("duplicate").alias("reason"))
    )
    return rejected.unionByName(losers).unionByName(surplus)


def duplicate_bar_report(bronze: DataFrame) -> DataFrame:
    """Stored bars present more than once for one (symbol, date).

    Over rows with a real close: ``copies`` counts them, ``versions`` counts
    distinct stored value tuples (open to volume as stored, nulls equal),
    ``kept_volume`` is the volume of the copy cleaning keeps.
    """
    df = snake_case_bronze(bronze)
    typed = df.select(
        _date_of(df).alias("date"),
        F.col("symbol"),
        F.struct(*[F.col(c) for c in PRICE_COLUMNS + ["volume"]]).alias("v"),
        *[F.col(c).try_cast("double").alias(c) for c in PRICE_COLUMNS],
        F.col("volume").try_cast("double").try_cast("bigint").alias("volume"),
    )
    valid = typed.filter(complete_rows(typed))
    # Distinct stored tuples first (a pre-aggregation), then one row per key.
    per_version = valid.groupBy("symbol", "date", "v").agg(
        F.count(F.lit(1)).alias("n"), F.max(winner_struct()).alias("w")
    )
    return (
        per_version.groupBy("symbol", "date")
        .agg(
            F.sum("n").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.max("w").alias("w"),
        )
        .filter(F.col("copies") > 1)
        .select("symbol", "date", F.col("copies").cast("bigint"), F.col("versions").cast("bigint"),
                F.col("w.volume").alias("kept_volume"))
    )


def corporate_actions(bronze: DataFrame) -> DataFrame:
    """Dividends and stock splits recorded in older bronze files, one row per distinct tuple."""
    df = snake_case_bronze(bronze)
    def nonzero(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != 0)

    return (
        df.filter(nonzero("dividends") | nonzero("stock_splits"))
        .select(
            F.col("symbol"),
            _date_of(df).alias("date"),
            F.col("dividends").alias("dividend"),
            F.col("stock_splits").alias("split"),
        )
        .distinct()
    )


def clean_bars_sql(source: str = "bronze_bars") -> str:
    """DuckDB SQL of :func:`clean_bars` over the rows of ``source`` (a view name or a subquery)."""
    return f"""
SELECT date, symbol, open, high, low, close, adj_close, volume
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY symbol, date
      ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST,
               high DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST) AS rn
  FROM (
    SELECT CAST(bar_date AS DATE) AS date, symbol, open, high, low, close, adj_close,
           TRY_CAST(trunc(volume) AS BIGINT) AS volume
    FROM {source} src
    WHERE bar_date IS NOT NULL AND symbol IS NOT NULL AND close IS NOT NULL AND NOT isnan(close)
  ) typed
) ranked
WHERE rn = 1
"""


#: DuckDB SQL of :func:`clean_bars` over a ``bronze_bars`` view.
CLEAN_BARS_SQL = clean_bars_sql()

_BRONZE_COLS = "bar_date, symbol, open, high, low, close, adj_close, volume, dividends, stock_splits, year, month, day"

#: DuckDB SQL of :func:`bar_quarantine` over a ``bronze_bars`` view.
BAR_QUARANTINE_SQL = f"""
WITH t AS (SELECT *, CAST(bar_date AS DATE) AS _d, TRY_CAST(trunc(volume) AS BIGINT) AS _v FROM bronze_bars),
bad AS (
  SELECT {_BRONZE_COLS},
         CASE WHEN _d IS NULL OR symbol IS NULL THEN 'null_key' ELSE 'null_close' END AS reason
  FROM t WHERE _d IS NULL OR symbol IS NULL OR close IS NULL OR isnan(close)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, _d ORDER BY
      _v DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
      low DESC NULLS LAST, adj_close DESC NULLS LAST, bar_date DESC NULLS LAST, open DESC NULLS LAST,
      high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, adj_close DESC NULLS LAST,
      volume DESC NULLS LAST, dividends DESC NULLS LAST, stock_splits DESC NULLS LAST,
      year DESC NULLS LAST, month DESC NULLS LAST, day DESC NULLS LAST) AS rn
  FROM t WHERE NOT (_d IS NULL OR symbol IS NULL OR close IS NULL OR isnan(close))
)
SELECT * FROM bad
UNION ALL
SELECT {_BRONZE_COLS}, 'duplicate' FROM ranked WHERE rn > 1
"""


#: DuckDB SQL of :func:`duplicate_bar_report` over a ``bronze_bars`` view.
DUPLICATE_BAR_REPORT_SQL = """
WITH typed AS (
  SELECT CAST(bar_date AS DATE) AS date, symbol, open, high, low, close, adj_close, volume
  FROM bronze_bars
  WHERE bar_date IS NOT NULL AND symbol IS NOT NULL AND close IS NOT NULL AND NOT isnan(close)
), kept AS (""" + CLEAN_BARS_SQL + """)
SELECT t.symbol, t.date, count(*) AS copies,
       count(DISTINCT (t.open, t.high, t.low, t.close, t.adj_close, t.volume)) AS versions,
       any_value(k.volume) AS kept_volume
FROM typed t JOIN kept k ON t.symbol = k.symbol AND t.date = k.date
GROUP BY t.symbol, t.date
HAVING count(*) > 1
"""

#: DuckDB SQL of :func:`corporate_actions` over a ``bronze_bars`` view.
CORPORATE_ACTIONS_SQL = """
SELECT DISTINCT symbol, CAST(bar_date AS DATE) AS date, dividends AS dividend, stock_splits AS split
FROM bronze_bars
WHERE (dividends IS NOT NULL AND dividends <> 0) OR (stock_splits IS NOT NULL AND stock_splits <> 0)
"""
