"""Calendar, zone and storage-key expressions.

All of these are built-in Column expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick.schema import EXCHANGE_UTC_OFFSET_MINUTES

_MICROS_PER_DAY = 86_400 * 1_000_000

#: Layout of a bronze data-file key; month and day are zero-padded.
BRONZE_KEY_FORMAT = "bronze/stocks/year=%04d/month=%02d/day=%02d/data.parquet"

#: Prefix under which bronze data files live in the object store.
BRONZE_PREFIX = "bronze/stocks/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exchange_date(instant: Column | str, utc_offset_minutes: int = EXCHANGE_UTC_OFFSET_MINUTES) -> Column:
    """Exchange wall-clock date of a UTC instant.

    Computed from epoch microseconds, so the answer does not depend on the
    session time zone.  With the default UTC+05:30 offset, 18:29:59 UTC keeps
    the UTC date and 18:30:00 UTC is already the next exchange date.
    """
    shift = utc_offset_minutes * 60 * 1_000_000
    days = F.floor((F.unix_micros(_col(instant)) + F.lit(shift)) / F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def text_date(text: Column | str) -> Column:
    """Date from the first ten characters (``YYYY-MM-DD``) of a vendor date text.

    The zone suffix, if any, is ignored: the vendor writes the exchange's
    wall-clock date, and dropping the zone keeps that date in every session
    zone.  Unparseable text gives null rather than an error.
    """
    return F.try_to_date(F.substring(_col(text), 1, 10), "yyyy-MM-dd")


def bar_day(bar_date: Column | str) -> Column:
    """Calendar date of a zone-less bar timestamp (no zone shift)."""
    return F.to_date(_col(bar_date))


def midnight(day: Column | str) -> Column:
    """Zone-less midnight timestamp of a date."""
    return F.to_timestamp_ntz(F.date_format(_col(day), "yyyy-MM-dd"), F.lit("yyyy-MM-dd"))


def date_parts(day: Column | str) -> list[Column]:
    """Integer ``year``, ``month`` and ``day`` columns of a date (unpadded)."""
    d = _col(day)
    return [F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")]


def iso_weekday(day: Column | str) -> Column:
    """ISO day number, Monday 1 to Sunday 7."""
    return (F.weekday(_col(day)) + 1).cast("int")


def bronze_key(day: Column | str) -> Column:
    """Zero-padded bronze data-file key of a stored day."""
    d = _col(day)
    return F.format_string(BRONZE_KEY_FORMAT, F.year(d), F.month(d), F.dayofmonth(d))


def silver_dir(day: Column | str) -> Column:
    """Unpadded ``year=Y/month=M/day=D`` folder of the refined table."""
    d = _col(day)
    return F.format_string("year=%d/month=%d/day=%d", F.year(d), F.month(d), F.dayofmonth(d))


def key_date(key: Column | str, prefix: str = BRONZE_PREFIX) -> Column:
    """Stored day encoded in a data-file key, or null for a malformed key.

    The three path segments right after ``prefix`` must be ``year=Y``,
    ``month=M`` and ``day=D`` with decimal integers (leading zeros optional)
    forming a real calendar date; anything else yields null.
    """
    pattern = "^" + prefix.replace(".", "\\.") + r"year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/"
    k = _col(key)
    parts = [F.regexp_extract(k, pattern, i) for i in (1, 2, 3)]
    nums = [F.when(p != "", p).try_cast("bigint") for p in parts]
    text = F.format_string("%04d-%02d-%02d", *nums)
    ok = nums[0].isNotNull() & nums[1].isNotNull() & nums[2].isNotNull() & (nums[0] < 10000)
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def day_lit(value: dt.date | str) -> Column:
    """A typed date literal (strings are parsed as ISO dates)."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def midnight_lit(value: dt.date | str) -> Column:
    """A typed zone-less midnight literal, usable as a pushed-down Parquet filter."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(dt.datetime(value.year, value.month, value.day)).cast("timestamp_ntz")
