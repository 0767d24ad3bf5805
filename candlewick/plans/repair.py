"""Repairs of stored tables in place: newer deliveries, one symbol's history, many-file days.

Each run first finishes a replacement that an earlier run left half done, then
rewrites only the day folders that change.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.dates import date_parts, midnight, text_date
from candlewick.functions.tickers import vendor_ticker
from candlewick.operators.clean import clean_bars, clean_bars_sql
from candlewick.operators.feed import FEED_LATEST_BARS_SQL, feed_latest_bars, tag_single_symbol
from candlewick.operators.refined import current_rows
from candlewick.operators.universe import SYMBOL_UNIVERSE_SQL, symbol_universe
from candlewick.plans.silver import refine, refined_sql
from candlewick.schema import BAR_VALUES, BRONZE_COLUMNS, DAY_PARTS, LEGACY_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA
from candlewick.sources.bronze import scan_bronze
from candlewick.sources.sinks import padded_parts_from_bar_date
from candlewick.sources.staged_days import replace_days, resume_replacements
from candlewick.sources.workdir import exists, fresh_dir

# ---------------------------------------------------------------- newer deliveries


def repaired_bars(bronze: DataFrame, feed: DataFrame, listing: DataFrame) -> DataFrame:
    """Stored bars corrected by each bar's latest delivery, with the ``action`` taken.

    ``added`` bars were only delivered, ``updated`` ones differ from the stored
    bar in any value, all others are ``kept``.  Only listed symbols, days that
    bronze already holds and deliveries with a real close count.
    """
    days = bronze.select(F.to_date("bar_date").alias("date")).dropna().distinct()
    usable = feed_latest_bars(feed).filter(F.col("close").isNotNull() & ~F.isnan("close"))
    delivered = usable.join(days, "date", "left_semi").join(symbol_universe(listing), "symbol", "left_semi")
    stored = clean_bars(bronze).select("symbol", "date", F.struct(*BAR_VALUES).alias("old"))
    both = stored.join(delivered.select("symbol", "date", F.struct(*BAR_VALUES).alias("new")), ["symbol", "date"], "full")
    same = reduce(lambda a, b: a & b, (F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in BAR_VALUES))
    action = F.when(F.col("old").isNull(), "added").when(F.col("new").isNotNull() & ~same, "updated").otherwise("kept")
    value = F.coalesce("new", "old")
    return both.select("date", "symbol", *(value[c].alias(c) for c in BAR_VALUES), action.alias("action"))


@dataclass
class RepairReport:
    """Counters of one bronze repair."""

    added: int
    updated: int
    days_written: int


def run_bronze_repair(spark: SparkSession, listing: DataFrame, feed: DataFrame, bronze_root: str) -> RepairReport:
    """Rewrite the stored days that have an added or updated bar; a second run writes nothing.

    A rewritten day holds one clean row per symbol.  Its dividends and splits stay.
    """
    resume_replacements(spark, bronze_root)
    bronze = scan_bronze(spark, bronze_root)
    bars_path = f"{fresh_dir(spark, 'bronze_repair')}/bars"
    repaired_bars(bronze, feed, listing).write.parquet(bars_path)
    bars = spark.read.parquet(bars_path)
    changed = bars.filter("action <> 'kept'")
    counts = changed.agg(F.count_if(F.col("action") == "added"), F.count_if(F.col("action") == "updated"), F.countDistinct("date")).first()
    if counts[2]:
        days = changed.select("date").distinct()
        rows = bars.join(days, "date", "left_semi").withColumn("bar_date", midnight("date"))
        legacy = (
            bronze.filter(" OR ".join(f"{c} IS NOT NULL" for c in LEGACY_COLUMNS))
            .groupBy("symbol", F.to_date("bar_date").alias("date")).agg(*(F.max(c).alias(c) for c in LEGACY_COLUMNS))
        )
        full = rows.join(legacy, ["symbol", "date"], "left").withColumn("volume", F.col("volume").cast("double"))
        replace_days(full.select(*BRONZE_COLUMNS, *LEGACY_COLUMNS, *padded_parts_from_bar_date()), bronze_root)
    return RepairReport(*counts)


# ---------------------------------------------------------------- one symbol's history


def one_ticker_download(feed: DataFrame, symbol: str) -> DataFrame:
    """The latest full-history download of one symbol, flat as a one-ticker response has it."""
    rows = feed.filter((F.col("mode") == "backfill") & (F.col("ticker") == vendor_ticker(F.lit(symbol))))
    latest = rows.groupBy("fetched_at", "fetch_id").count().orderBy(F.desc("fetched_at"), F.desc("fetch_id")).limit(1)
    return rows.join(latest, ["fetched_at", "fetch_id"], "left_semi").select("bar_date", *BAR_VALUES)


def refetched_history(download: DataFrame, bronze: DataFrame, symbol: str) -> DataFrame:
    """Refined rows of ``symbol`` from a flat download, and from bronze on dates the download lacks.

    A downloaded date replaces the stored one even without a close, so that date
    then has no row.
    """
    dated = download.withColumn("bar_date", midnight(text_date("bar_date")))
    fresh = tag_single_symbol(dated, symbol)
    stored = bronze.filter(F.col("symbol") == symbol).withColumn("_date", F.to_date("bar_date"))
    older = stored.join(fresh.select(F.to_date("bar_date").alias("_date")).distinct(), "_date", "left_anti")
    return refine(fresh.unionByName(older.select(*fresh.columns)))


def run_symbol_refetch(spark: SparkSession, history: DataFrame, symbol: str, silver_root: str) -> int:
    """Replace one symbol's rows in the refined table by ``history``; returns the number of its rows.

    Rows of other symbols on the same days stay as they are.  A day on which only
    this symbol was stored, and which ``history`` lacks, is left with an empty file.
    """
    resume_replacements(spark, silver_root)
    path = f"{fresh_dir(spark, 'symbol_refetch')}/history"
    history.select(*SILVER_COLUMNS).write.parquet(path)
    fresh = spark.read.schema(SILVER_SCHEMA).parquet(path)
    if not exists(spark, silver_root):
        replace_days(fresh, silver_root)
        return fresh.count()
    table = spark.read.schema(SILVER_SCHEMA).parquet(silver_root)
    own = table.filter(F.col("symbol") == symbol).select(*DAY_PARTS)
    days = own.union(fresh.select(*DAY_PARTS)).distinct()
    others = table.filter(~F.col("symbol").eqNullSafe(F.lit(symbol))).join(F.broadcast(days), DAY_PARTS, "left_semi")  # one row per calendar day
    emptied = own.distinct().join(others.select(*DAY_PARTS).union(fresh.select(*DAY_PARTS)), DAY_PARTS, "left_anti").collect()
    replace_days(others.select(*SILVER_COLUMNS).unionByName(fresh), silver_root)
    for year, month, day in emptied:
        folder = f"{silver_root.rstrip('/')}/year={year}/month={month}/day={day}"
        fresh.drop(*DAY_PARTS).limit(0).write.mode("overwrite").parquet(folder)
    return fresh.count()


# ---------------------------------------------------------------- days of many files


def run_silver_compaction(spark: SparkSession, silver_root: str) -> int:
    """Merge the refined table's days of several files into one file each; returns the number of days.

    Of several rows for one symbol and date, the one in the file written last
    stays.  Days that already have a single file are neither read in full nor written.
    """
    resume_replacements(spark, silver_root)
    table = spark.read.schema(SILVER_SCHEMA).parquet(silver_root)
    files = table.select(*DAY_PARTS, "_metadata.file_name").distinct().groupBy(*DAY_PARTS).count()
    days = files.filter("count > 1").select(*DAY_PARTS).checkpoint()
    found = days.count()
    if found:
        rows = table.select(
            "*", F.col("_metadata.file_modification_time").alias("written_at"), F.col("_metadata.file_name").alias("file_no")
        )
        replace_days(current_rows(rows.join(F.broadcast(days), DAY_PARTS, "left_semi")), silver_root)
    return found


# ---------------------------------------------------------------- the same in SQL

_SAME_SQL = " AND ".join(f"s.{c} IS NOT DISTINCT FROM d.{c}" for c in BAR_VALUES)

#: DuckDB SQL of :func:`repaired_bars` over views ``bronze_bars``, ``quote_feed`` and ``listing``.
BRONZE_REPAIR_SQL = f"""
WITH s AS ({clean_bars_sql()}),
d AS (
  SELECT * FROM ({FEED_LATEST_BARS_SQL}) l
  WHERE close IS NOT NULL AND NOT isnan(close) AND symbol IN ({SYMBOL_UNIVERSE_SQL})
    AND date IN (SELECT CAST(bar_date AS DATE) FROM bronze_bars WHERE bar_date IS NOT NULL)
)
SELECT coalesce(s.date, d.date) AS date, coalesce(s.symbol, d.symbol) AS symbol,
  {", ".join(f"CASE WHEN d.date IS NULL THEN s.{c} ELSE d.{c} END AS {c}" for c in BAR_VALUES)},
  CASE WHEN s.date IS NULL THEN 'added' WHEN d.date IS NULL OR ({_SAME_SQL}) THEN 'kept' ELSE 'updated' END AS action
FROM s FULL JOIN d ON s.symbol = d.symbol AND s.date = d.date
"""


def symbol_refetch_sql(symbol: str) -> str:
    """DuckDB SQL of the refetched history of ``symbol`` over views ``quote_feed`` and ``bronze_bars``."""
    quoted = "'" + symbol.replace("'", "''") + "'"
    rows = f"""(
  WITH f AS (SELECT * FROM quote_feed WHERE mode = 'backfill' AND ticker = {quoted} || '.NS'),
  w AS (
    SELECT TRY_CAST(substr(bar_date, 1, 10) AS DATE) AS d, * FROM f
    WHERE (fetched_at, fetch_id) = (SELECT (fetched_at, fetch_id) FROM f ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1)
  )
  SELECT d AS bar_date, {quoted} AS symbol, {", ".join(BAR_VALUES)} FROM w
  UNION ALL
  SELECT CAST(bar_date AS DATE), symbol, {", ".join(BAR_VALUES)} FROM bronze_bars
  WHERE symbol = {quoted} AND CAST(bar_date AS DATE) NOT IN (SELECT d FROM w WHERE d IS NOT NULL)
)"""
    return refined_sql(rows)
