"""Property checks of cleaning and latest-delivery selection on generated rows."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from candlewick.operators.clean import bar_quarantine, clean_bars
from candlewick.operators.feed import feed_latest_bars

BRONZE = (
    "bar_date timestamp_ntz, symbol string, open double, high double, low double, close double, "
    "adj_close double, volume double, dividends double, stock_splits double, year int, month int, day int"
)
DAYS = [dt.datetime(2024, 1, d) for d in (2, 3, 4)]
SMALL = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, 7.0]))
CLOSE = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([1.0, 2.0, 3.0]))
VOLUME = st.one_of(st.none(), st.sampled_from([0.0, 10.0, 10.4, 20.0]))

rows_strategy = st.lists(
    st.tuples(st.sampled_from(DAYS), st.sampled_from(["A", "B"]), SMALL, SMALL, SMALL, CLOSE, SMALL, VOLUME),
    min_size=1, max_size=25,
)


def _key(v):
    return (v is not None, v if v is not None else 0.0)


def _expected(rows):
    best = {}
    for d, s, o, h, lo, c, a, v in rows:
        if c is None or math.isnan(c):
            continue
        vol = None if v is None else int(v)
        rank = tuple(_key(x) for x in (vol, c, o, h, lo, a))
        k = (d.date(), s)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, (d.date(), s, o, h, lo, c, a, vol))
    return sorted((v[1] for v in best.values()), key=str)


def _bronze(spark, rows):
    full = [(d, s, o, h, lo, c, a, v, None, None, d.year, d.month, d.day) for d, s, o, h, lo, c, a, v in rows]
    return spark.createDataFrame(full, BRONZE)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_clean_bars_follows_the_rule(spark, rows):
    df = _bronze(spark, rows)
    got = sorted((tuple(r) for r in clean_bars(df).collect()), key=str)
    assert got == _expected(rows)
    assert len(got) + bar_quarantine(df).count() == len(rows)


FEED = (
    "fetch_id bigint, fetched_at timestamp, mode string, batch_no int, ticker string, bar_date string, "
    "open double, high double, low double, close double, adj_close double, volume double"
)
feed_strategy = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from(["A.NS", "B.NS"]), st.sampled_from(["2024-01-02", "2024-01-03"]),
              st.one_of(st.none(), st.sampled_from([1.0, 2.0])), VOLUME),
    min_size=1, max_size=20,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=feed_strategy)
def test_latest_delivery_ignores_row_order(spark, rows):
    def at(fetch):
        return dt.datetime(2024, 1, 5, 10, fetch, tzinfo=dt.timezone.utc)

    data = [(f, at(f), "daily", 1, t, f"{d}T00:00:00+05:30", c, c, c, c, c, v) for f, t, d, c, v in rows]
    a = feed_latest_bars(spark.createDataFrame(data, FEED))
    b = feed_latest_bars(spark.createDataFrame(list(reversed(data)), FEED).repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    winners = {}
    for f, t, d, c, v in rows:
        key = (t, d)
        rank = (f, c is not None, _key(v), _key(c))
        if key not in winners or rank > winners[key]:
            winners[key] = rank
    assert a.count() == len(winners)
