"""Command-line entry point for the lake's runs, for ``spark-submit`` or ``python -m candlewick``.

Subcommands:

* ``silver-backfill --bronze B --silver S``
* ``silver-daily --bronze B --silver S [--as-of D] [--lookback-days N | --all-history]``
* ``silver-repair --bronze B --silver S --start D --end D``
* ``ingest-daily --tables T --bronze B [--as-of D]``
* ``backfill-bronze --tables T --bronze B [--period 5y] [--as-of D]``
* ``daily-run --tables T --bronze B --silver S [--as-of D]``

``--tables`` is a folder holding the landed ``listing``, ``index_bars`` and
``quote_feed`` tables.  Without ``--as-of`` a run uses today's exchange date
(UTC+05:30), resolved once at start.  Each run prints one JSON line of
counters; a failed daily run exits non-zero.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from candlewick.schema import EXCHANGE_UTC_OFFSET_MINUTES


def exchange_today() -> dt.date:
    """Today's date on the exchange's wall clock."""
    now = dt.datetime.now(dt.timezone.utc) + dt.timedelta(minutes=EXCHANGE_UTC_OFFSET_MINUTES)
    return now.date()


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="candlewick", description="Runs of the daily equity-bar lake.")
    sub = p.add_subparsers(dest="command", required=True)

    s = sub.add_parser("import-bronze", help="copy day files of any names and types into a bronze lake of one schema")
    s.add_argument("--source", required=True)
    s.add_argument("--bronze", required=True)

    s = sub.add_parser("silver-backfill", help="rebuild the refined table from all bronze history")
    s.add_argument("--bronze", required=True)
    s.add_argument("--silver", required=True)

    s = sub.add_parser("silver-daily", help="refresh one business date of the refined table")
    s.add_argument("--bronze", required=True)
    s.add_argument("--silver", required=True)
    s.add_argument("--as-of", type=_date)
    s.add_argument("--lookback-days", type=int, default=200)
    s.add_argument("--all-history", action="store_true")

    s = sub.add_parser("silver-repair", help="recompute a date range of the refined table")
    s.add_argument("--bronze", required=True)
    s.add_argument("--silver", required=True)
    s.add_argument("--start", type=_date, required=True)
    s.add_argument("--end", type=_date, required=True)

    s = sub.add_parser("silver-compact", help="merge the refined table's days of several files into one file each")
    s.add_argument("--silver", required=True)

    s = sub.add_parser("bronze-repair", help="correct stored bronze days from the newest deliveries")
    s.add_argument("--tables", required=True)
    s.add_argument("--bronze", required=True)

    s = sub.add_parser("symbol-refetch", help="replace one symbol's refined history from its latest full download")
    s.add_argument("--tables", required=True)
    s.add_argument("--bronze", required=True)
    s.add_argument("--silver", required=True)
    s.add_argument("--symbol", required=True)

    s = sub.add_parser("ingest-daily", help="land one trading day into bronze")
    s.add_argument("--tables", required=True)
    s.add_argument("--bronze", required=True)
    s.add_argument("--as-of", type=_date)

    s = sub.add_parser("backfill-bronze", help="append the full-history download's missing days")
    s.add_argument("--tables", required=True)
    s.add_argument("--bronze", required=True)
    s.add_argument("--period", default="5y")
    s.add_argument("--as-of", type=_date)

    s = sub.add_parser("daily-run", help="ingest a day, then refresh its refined partition")
    s.add_argument("--tables", required=True)
    s.add_argument("--bronze", required=True)
    s.add_argument("--silver", required=True)
    s.add_argument("--as-of", type=_date)
    return p


def _plain(obj):
    """Counters of a run report as JSON-ready values (DataFrames are left out)."""
    if dataclasses.is_dataclass(obj):
        return {
            f.name: _plain(getattr(obj, f.name))
            for f in dataclasses.fields(obj)
            if not hasattr(getattr(obj, f.name), "schema")
        }
    return obj


def _report(obj) -> str:
    return json.dumps(_plain(obj), default=str)


def _name_missing(report) -> None:
    """One line on standard error for each listed symbol that an ingestion found no quotes for."""
    if report is not None and report.missing is not None:
        for (symbol,) in report.missing.select("symbol").orderBy("symbol").toLocalIterator():
            print(f"no quotes for {symbol}", file=sys.stderr)


def run(argv: list[str], spark: SparkSession | None = None) -> int:
    """Parse ``argv`` and run one command; returns the process exit code."""
    from candlewick.plans import ingest, refresh, repair
    from candlewick.sources.bronze import scan_bronze
    from candlewick.sources.day_files import import_day_files
    from candlewick.sources.lake import load

    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"candlewick-{args.command}").getOrCreate()
    as_of = getattr(args, "as_of", None) or exchange_today()

    if args.command == "import-bronze":
        print(_report({"rows_stored": import_day_files(spark, args.source, args.bronze).count()}))
    elif args.command == "silver-backfill":
        print(_report(refresh.run_silver_backfill(spark, args.bronze, args.silver)))
    elif args.command == "silver-daily":
        lookback = None if args.all_history else args.lookback_days
        print(_report(refresh.run_silver_daily(spark, args.bronze, args.silver, as_of, lookback)))
    elif args.command == "silver-repair":
        print(_report(refresh.run_silver_repair(spark, args.bronze, args.silver, args.start, args.end)))
    elif args.command == "silver-compact":
        print(_report({"days_written": repair.run_silver_compaction(spark, args.silver)}))
    elif args.command == "symbol-refetch":
        download = repair.one_ticker_download(load(spark, args.tables, "quote_feed"), args.symbol)
        history = repair.refetched_history(download, scan_bronze(spark, args.bronze), args.symbol)
        print(_report({"rows_written": repair.run_symbol_refetch(spark, history, args.symbol, args.silver)}))
    else:
        listing, feed = load(spark, args.tables, "listing"), load(spark, args.tables, "quote_feed")
        if args.command == "bronze-repair":
            print(_report(repair.run_bronze_repair(spark, listing, feed, args.bronze)))
        elif args.command == "ingest-daily":
            index_bars = load(spark, args.tables, "index_bars")
            report = ingest.run_ingest_daily(listing, index_bars, feed, as_of, args.bronze)
            _name_missing(report)
            print(_report(report))
        elif args.command == "backfill-bronze":
            report = ingest.run_backfill_bronze(listing, feed, args.bronze, args.period, args.as_of)
            _name_missing(report)
            print(_report(report))
        else:
            index_bars = load(spark, args.tables, "index_bars")
            status = ingest.run_daily(spark, listing, index_bars, feed, as_of, args.bronze, args.silver)
            _name_missing(status.ingest)
            print(_report(status))
            return 0 if status.status == "ok" else 1
    return 0


def main() -> None:
    sys.exit(run(sys.argv[1:]))


if __name__ == "__main__":
    main()
