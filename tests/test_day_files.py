"""Day files as pandas scripts store them: mixed names, types and columns."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from candlewick.operators.clean import clean_bars
from candlewick.sources.day_files import import_day_files

DAYS = [dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4)]


def _store(root, day, frame):
    folder = root / f"year={day.year:04d}" / f"month={day.month:02d}" / f"day={day.day:02d}"
    folder.mkdir(parents=True)
    frame.to_parquet(folder / "data.parquet", index=False)


def _bar(**changed):
    return {"Open": [1.0], "High": [3.0], "Low": [0.5], "Close": [2.0], "Adj Close": [1.9], "Volume": [7]} | changed


def _mixed(root):
    """Made-up bars of one symbol: nanosecond dates and whole volumes, the stored names, a zone."""
    nanos = pd.Series(pd.to_datetime(["2024-01-02"])).astype("datetime64[ns]")
    _store(root, DAYS[0], pd.DataFrame({"Date": nanos, "Symbol": ["ABC"], **_bar()}))
    stored = {k.lower().replace(" ", "_"): v for k, v in _bar(Volume=[None]).items()}
    _store(root, DAYS[1], pd.DataFrame({"bar_date": pd.to_datetime(["2024-01-03"]), "symbol": ["ABC"], **stored, "dividends": [0.5]}))
    zoned = pd.to_datetime(["2024-01-04"]).tz_localize("Asia/Kolkata")
    _store(root, DAYS[2], pd.DataFrame({"Date": zoned, "Symbol": ["ABC"], **_bar(Volume=[7.0])}))


def test_mixed_day_files_become_one_bronze_lake(spark, tmp_path):
    _mixed(tmp_path / "landed")
    lake = import_day_files(spark, str(tmp_path / "landed"), str(tmp_path / "bronze"))
    rows = sorted(lake.collect(), key=lambda r: r.bar_date)
    assert [r.bar_date.date() for r in rows] == DAYS and all(r.bar_date.hour == 0 for r in rows)
    assert [(r.year, r.month, r.day) for r in rows] == [(d.year, d.month, d.day) for d in DAYS]
    assert [r.volume for r in rows] == [7.0, None, 7.0]
    assert [r.dividends for r in rows] == [None, 0.5, None]
    assert {(r.symbol, r.open, r.high, r.low, r.close, r.adj_close) for r in rows} == {("ABC", 1.0, 3.0, 0.5, 2.0, 1.9)}
    assert clean_bars(lake).count() == 3
    again = import_day_files(spark, str(tmp_path / "landed"), str(tmp_path / "bronze"))
    assert sorted(again.collect(), key=lambda r: r.bar_date) == rows
