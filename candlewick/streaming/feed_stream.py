"""Streaming maintenance of the latest bars and the refined rows they drive.

Deliveries arrive as Parquet files of feed rows, in any order and any
batch split.  Four streaming jobs consume them:

* :func:`day_coverage` - per exchange date, rows, distinct tickers with a
  usable close and distinct downloads (streaming deduplication feeding a
  streaming aggregation; no watermark, so late deliveries still count).
* :func:`lateness_histogram` - rows per (mode, days between bar date and
  delivery date); a streaming aggregation that never drops late rows.
* :class:`LatestBarsJob` - upserts every micro-batch into a bar table keyed
  by (symbol, date).  The table is partitioned by month; a batch rewrites
  only the months it touches, merging stored and new versions with the
  same winner rule as the batch operator, so replaying a batch is harmless
  and the final table does not depend on arrival order.
* :class:`RefinedRowsJob` - additionally recomputes the indicator rows that
  late or revised bars affect and rewrites just those day partitions of a
  refined table.

Both upsert jobs cut lineage with ``checkpoint()`` (to the session's shared
checkpoint folder) before overwriting partitions they read, and use the
stream checkpoint for exactly-once progress across restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.dates import date_parts, exchange_date, text_date
from candlewick.functions.tickers import ticker_symbol
from candlewick.operators.indicators import add_indicators
from candlewick.operators.sizing import sized_broadcast
from candlewick.schema import PRICE_COLUMNS, QUOTE_FEED_SCHEMA, SILVER_COLUMNS
from candlewick.sources.workdir import checkpoint_root, exists, is_dir

#: Rows a refined indicator looks back at most (the 200-row mean's frame, less the current row).
LOOKBACK_ROWS = 199

#: Months of stored bars read around the earliest changed date before checking for a short halo.
HALO_MONTHS = 13

#: Tasks that write the bars of one month.
MONTH_TASKS = 4


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of feed rows from a folder of Parquet files, or from one file.

    A single file is streamed through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(QUOTE_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent or ".")


# ---------------------------------------------------------------- streaming aggregates


def day_coverage(stream: DataFrame) -> DataFrame:
    """Per exchange date: all rows, distinct tickers with a non-null close, distinct downloads.

    The two distinct counts come from streaming deduplication on
    (date, ticker) and (date, download); the three branches are unioned and
    counted in one streaming aggregation.
    """
    d = stream.withColumn("date", text_date("bar_date"))
    rows = d.select("date", F.lit("row").alias("kind"), F.lit(None).cast("string").alias("k"))
    symbols = (
        d.filter(F.col("close").isNotNull())
        .select("date", F.lit("symbol").alias("kind"), F.col("ticker").alias("k"))
        .dropDuplicates(["date", "kind", "k"])
    )
    fetches = (
        d.select("date", F.lit("fetch").alias("kind"), F.col("fetch_id").cast("string").alias("k"))
        .dropDuplicates(["date", "kind", "k"])
    )
    return rows.unionByName(symbols).unionByName(fetches).groupBy("date").agg(
        F.count_if(F.col("kind") == "row").alias("rows"),
        F.count_if(F.col("kind") == "symbol").alias("symbols"),
        F.count_if(F.col("kind") == "fetch").alias("fetches"),
    )


def lateness_histogram(stream: DataFrame) -> DataFrame:
    """Rows per (mode, lateness_days): exchange date of delivery minus bar date."""
    late = F.datediff(exchange_date("fetched_at"), text_date("bar_date")).cast("int")
    return stream.groupBy("mode", late.alias("lateness_days")).agg(F.count(F.lit(1)).alias("rows"))


def run_aggregate(agg: DataFrame, table: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Run a streaming aggregate in complete mode, replacing ``table`` with each batch's result.

    The result holds one row per group (dates, histogram buckets), so each
    micro-batch rewrites a small table; progress and state live under
    ``checkpoint``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = agg.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


# ---------------------------------------------------------------- latest bars


def _winner(df: DataFrame) -> DataFrame:
    """Winner per (symbol, date) of rows carrying the ordering columns (see :func:`feed_latest_bars`)."""
    order = F.struct(
        "fetched_at", "fetch_id", F.col("close").isNotNull().alias("has_close"),
        "volume", "close", "open", "high", "low", "adj_close",
    )
    won = df.groupBy("symbol", "date").agg(F.max(order).alias("w"))
    return won.select(
        "symbol", "date", F.trunc("date", "month").alias("month"),
        *[F.col(f"w.{c}").alias(c) for c in ("fetched_at", "fetch_id", *PRICE_COLUMNS, "volume")],
    )


def latest_view(bars: DataFrame) -> DataFrame:
    """The stored bar table in the shape of the batch latest-bars report."""
    return bars.select(
        "date", "symbol", *PRICE_COLUMNS, F.col("volume").try_cast("bigint").alias("volume"), "fetched_at"
    )


class LatestBarsJob:
    """Upserts streamed deliveries into a month-partitioned latest-bar table.

    ``state_dir`` holds ``bars/`` (the table) and ``checkpoint/`` (stream
    progress).  A restart with the same folder resumes where it stopped.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.bars_path = f"{self.state_dir}/bars"
        self.index_path = f"{self.state_dir}/symbols"
        self.checkpoint = f"{self.state_dir}/checkpoint"
        checkpoint_root(spark)

    # One micro-batch ------------------------------------------------------

    def _stored(self) -> DataFrame | None:
        if not exists(self.spark, self.bars_path):
            return None
        return self.spark.read.parquet(self.bars_path)

    def upsert(self, batch: DataFrame) -> DataFrame:
        """Merge one batch into the table; returns the (symbol, date) pairs whose winner changed."""
        keyed = batch.withColumns({"symbol": ticker_symbol("ticker"), "date": text_date("bar_date")})
        incoming = _winner(keyed).checkpoint(eager=True)
        months = [r[0] for r in incoming.select("month").distinct().collect()]
        stored = self._stored()
        had_stored = stored is not None and bool(months)
        if had_stored:
            touched = stored.filter(F.col("month").isin(months))
            merged = _winner(touched.drop("month").unionByName(incoming.drop("month"))).checkpoint(eager=True)
        else:
            merged = incoming
        (
            merged.repartition("month", F.pmod(F.xxhash64("symbol"), F.lit(MONTH_TASKS))).write.option("partitionOverwriteMode", "dynamic")
            .mode("overwrite").partitionBy("month").parquet(self.bars_path)
        )
        self._update_symbol_index(incoming)
        return self._changed(merged, incoming, had_stored)

    def _update_symbol_index(self, incoming: DataFrame) -> None:
        """Keep ``symbols/``: each symbol's first bar date (one row per symbol)."""
        firsts = incoming.groupBy("symbol").agg(F.min("date").alias("first_date"))
        if exists(self.spark, self.index_path):
            firsts = firsts.unionByName(self.spark.read.parquet(self.index_path)).groupBy("symbol").agg(
                F.min("first_date").alias("first_date")
            )
        firsts.checkpoint(eager=True).write.mode("overwrite").parquet(self.index_path)

    @staticmethod
    def _changed(merged: DataFrame, incoming: DataFrame, had_stored: bool) -> DataFrame:
        if not had_stored:
            return incoming.select("symbol", "date")
        cols = ["fetched_at", "fetch_id", *PRICE_COLUMNS, "volume"]
        m = merged.select("symbol", "date", F.struct(*cols).alias("mv"))
        i = incoming.select("symbol", "date", F.struct(*cols).alias("iv"))
        return m.join(i, ["symbol", "date"]).filter(F.col("mv").eqNullSafe(F.col("iv"))).select("symbol", "date")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.upsert(batch)

    # Stream ----------------------------------------------------------------

    def start(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def table(self) -> DataFrame:
        """The latest-bar table in report shape."""
        return latest_view(self.spark.read.parquet(self.bars_path))


class RefinedRowsJob(LatestBarsJob):
    """Keeps a refined (indicator) table current as deliveries stream in.

    After each upsert, the symbols whose bars changed are recomputed from
    their earliest changed date on.  Every indicator looks back at most
    :data:`LOOKBACK_ROWS` rows, so rows further behind a symbol's last change
    keep their values, and each symbol needs only that many rows of history
    before its earliest change: the job reads a window of recent
    months (partition-pruned) and falls back to older months only for
    symbols whose history there is too short.  The refined rows of the
    affected days are then replaced with dynamic partition overwrite; a day
    that lost all its rows is left with an empty file.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self.silver_path = f"{self.state_dir}/silver"

    def _valid(self, bars: DataFrame) -> DataFrame:
        return bars.filter(F.col("close").isNotNull() & ~F.isnan("close")).select(
            "date", "symbol", *PRICE_COLUMNS, F.col("volume").try_cast("bigint").alias("volume")
        )

    def _history(self, starts: DataFrame) -> DataFrame:
        """Stored valid bars of the changed symbols, enough to recompute from each start."""
        bars = self.spark.read.parquet(self.bars_path)
        earliest = starts.agg(F.min("start")).first()[0]
        floor_month = (earliest.replace(day=1) - dt.timedelta(days=31 * HALO_MONTHS)).replace(day=1)
        syms = sized_broadcast(starts)
        recent = self._valid(bars.filter(F.col("month") >= F.lit(floor_month))).join(syms, "symbol")
        before = recent.filter(F.col("date") < F.col("start")).groupBy("symbol").agg(F.count(F.lit(1)).alias("k"))
        # Symbols with a short recent halo need older months only if they have bars there.
        index = self.spark.read.parquet(self.index_path)
        short = (
            starts.join(before, "symbol", "left")
            .filter(F.coalesce(F.col("k"), F.lit(0)) < LOOKBACK_ROWS)
            .join(index, "symbol")
            .filter(F.col("first_date") < F.lit(floor_month))
            .select("symbol", "start")
            .checkpoint(eager=True)
        )
        if short.isEmpty():
            return recent
        older = self._valid(bars.filter(F.col("month") < F.lit(floor_month))).join(sized_broadcast(short), "symbol")
        return recent.unionByName(older)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        changed = self.upsert(batch)
        spans = changed.groupBy("symbol").agg(F.min("date").alias("start"), F.max("date").alias("last")).checkpoint(eager=True)
        if spans.isEmpty():
            return
        history = self._history(spans.select("symbol", "start"))
        behind = F.count_if(F.col("date") > F.col("last")).over(Window.partitionBy("symbol").orderBy("date"))
        refined = add_indicators(history.drop("start")).join(spans, "symbol").withColumn("behind", behind)
        fresh = refined.filter((F.col("date") >= F.col("start")) & (F.col("behind") <= LOOKBACK_ROWS))
        fresh = fresh.select("*", *date_parts("date")).select(*SILVER_COLUMNS).checkpoint(eager=True)
        out = fresh
        if exists(self.spark, self.silver_path):
            silver = self.spark.read.parquet(self.silver_path)
            day = F.make_date("year", "month", "day")
            ends = fresh.groupBy("symbol").agg(F.max("date").alias("end"))
            # Stored rows of a symbol from its first change to the last row computed anew give way.
            spans = spans.join(ends, "symbol", "left").select("symbol", "start", F.greatest("last", "end").alias("end"))
            spans = spans.checkpoint(eager=True)
            first = spans.agg(F.min("start")).first()[0]
            stale = silver.filter(day >= F.lit(first)).join(spans, "symbol").filter(day.between(F.col("start"), F.col("end")))
            days = fresh.select("date").union(stale.select(day)).distinct().checkpoint(eager=True)
            keep = (
                silver.join(sized_broadcast(days.select(F.col("date").alias("_d"))), day == F.col("_d"), "left_semi")
                .join(spans, "symbol", "left")
                .filter(F.col("start").isNull() | ~F.col("date").between(F.col("start"), F.col("end")))
                .select(*SILVER_COLUMNS)
            )
            out = keep.unionByName(fresh).checkpoint(eager=True)
            for (emptied,) in days.join(out.select("date").distinct(), "date", "left_anti").collect():  # dates of the calendar
                self._empty_day(emptied, out)
        (
            out.repartition("year", "month", "day").write.option("partitionOverwriteMode", "dynamic")
            .mode("overwrite").partitionBy("year", "month", "day").parquet(self.silver_path)
        )

    def _empty_day(self, day: dt.date, rows: DataFrame) -> None:
        """Replace one day's partition by an empty file, which overwriting by rows cannot do."""
        folder = f"{self.silver_path}/year={day.year}/month={day.month}/day={day.day}"
        rows.drop("year", "month", "day").limit(0).write.mode("overwrite").parquet(folder)

    def refined(self) -> DataFrame:
        """The refined table, with ``date`` first as in the batch refined rows."""
        return self.spark.read.parquet(self.silver_path).select(*SILVER_COLUMNS)


__all__ = [
    "feed_stream", "day_coverage", "lateness_histogram", "run_aggregate", "LatestBarsJob",
    "RefinedRowsJob", "latest_view",
]


def _sql():
    from candlewick.operators.feed import FEED_LATEST_BARS_SQL
    from candlewick.operators.indicators import indicators_sql

    valid = (
        f"SELECT date, symbol, open, high, low, close, adj_close, volume FROM ({FEED_LATEST_BARS_SQL}) l "
        "WHERE close IS NOT NULL AND NOT isnan(close)"
    )
    return {
        "feed_stream_latest": FEED_LATEST_BARS_SQL,
        "feed_stream_silver": (
            "SELECT *, year(date) AS year, month(date) AS month, day(date) AS day FROM ("
            + indicators_sql(valid) + ") s"
        ),
        "feed_stream_day_coverage": """
SELECT TRY_CAST(substr(bar_date, 1, 10) AS DATE) AS date, count(*) AS rows,
       count(DISTINCT ticker) FILTER (WHERE close IS NOT NULL) AS symbols, count(DISTINCT fetch_id) AS fetches
FROM quote_feed GROUP BY 1""",
        "feed_stream_lateness": """
SELECT mode, CAST(CAST((fetched_at AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE AS DATE)
                  - TRY_CAST(substr(bar_date, 1, 10) AS DATE) AS INTEGER) AS lateness_days,
       count(*) AS rows
FROM quote_feed GROUP BY 1, 2""",
    }


#: DuckDB SQL of the final tables of the streaming jobs, keyed by query name.
STREAM_SQL = _sql()
