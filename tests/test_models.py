"""Model fits against direct computation and on inputs with a known answer."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.operators.models import direction_classifier, symbol_clusters, volume_forecast_model
from candlewick.operators.indicators import series_window
from candlewick.plans.silver import silver_backfill


@pytest.fixture(scope="module")
def silver(spark, lake):
    df = silver_backfill(spark.read.parquet(f"{lake}/bronze_bars.parquet")).cache()
    yield df
    df.unpersist()


def test_volume_model_matches_least_squares(silver):
    nxt = F.lead("volume").over(series_window())
    rows = (
        silver.select("volume", "volume_sma_20", nxt.alias("nv"))
        .filter("volume IS NOT NULL AND volume_sma_20 IS NOT NULL AND nv IS NOT NULL")
        .collect()
    )
    y = np.array([math.log1p(r.nv) for r in rows])
    x = np.array([[1.0, math.log1p(r.volume), math.log1p(r.volume_sma_20)] for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    r2 = 1 - np.sum((y - x @ beta) ** 2) / np.sum((y - y.mean()) ** 2)
    got = volume_forecast_model(silver).first()
    assert got.n_rows == len(rows)
    assert [got.intercept, got.coef_volume, got.coef_volume_sma] == pytest.approx(list(beta), rel=1e-6, abs=1e-8)
    assert got.r2 == pytest.approx(r2, rel=1e-6)


def test_volume_model_rank_deficient_is_null(spark):
    # Made-up bars whose volume equals its mean: the two regressors coincide.
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), "AAA", 100, 100.0) for i in range(30)]
    df = spark.createDataFrame(rows, "date date, symbol string, volume bigint, volume_sma_20 double")
    got = volume_forecast_model(df).first()
    assert got.coef_volume is None and got.intercept is None


def test_direction_classifier_reports_held_out_metrics(silver):
    rows = {r.split: r for r in direction_classifier(silver).collect()}
    assert set(rows) == {"train", "test"}
    for r in rows.values():
        assert r.rows > 0 and 0 <= r.accuracy <= 1 and 0 <= r.base_rate <= 1 and 0 <= r.auc <= 1
    assert rows["train"].rows > rows["test"].rows


def test_clusters_separate_distinct_profiles(spark):
    # Made-up return series: calm risers against volatile fallers.
    rng = np.random.default_rng(1)
    rows = []
    for s in range(12):
        calm = s < 6
        for i in range(250):
            r = (0.002 + rng.normal(0, 0.002)) if calm else (-0.01 + rng.normal(0, 0.03))
            rows.append((dt.date(2024, 1, 1) + dt.timedelta(days=i), f"S{s:02d}", float(r)))
    df = spark.createDataFrame(rows, "date date, symbol string, daily_return double")
    out = {r.symbol: r.cluster for r in symbol_clusters(df, k=2).collect()}
    calm = {out[f"S{s:02d}"] for s in range(6)}
    wild = {out[f"S{s:02d}"] for s in range(6, 12)}
    assert len(calm) == 1 and len(wild) == 1 and calm != wild
