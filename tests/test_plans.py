"""Physical plans: pushed filters, pruned columns, shuffles and no Python in the hot path."""

from __future__ import annotations

import datetime as dt

from candlewick.plans.silver import silver_backfill, silver_daily


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_refined_plan_has_no_python_and_two_exchanges(spark, lake):
    spark.catalog.clearCache()
    df = silver_backfill(spark.read.parquet(f"{lake}/bronze_bars.parquet"))
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "Python" not in plan and "ArrowEvalPython" not in plan
    # One shuffle to combine duplicate bars, one to gather each symbol's series.
    assert plan.count("Arguments: hashpartitioning(") == 2
    assert "dividends" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_lookback_is_pushed_into_the_scan(spark, lake):
    df = silver_daily(spark.read.parquet(f"{lake}/bronze_bars.parquet"), dt.date(2024, 11, 29), 200)
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "GreaterThanOrEqual(bar_date,2024-05-13T00:00)" in plan
    assert _plan(df)
