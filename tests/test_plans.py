"""Plan shape: baseline paths stay in the JVM, windows are partitioned, scans are pruned."""

from __future__ import annotations

from shelfcast.operators import cleaning
from shelfcast.plans import features, series
from shelfcast.sources.tables import read_sales

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_windows_are_partitioned_by_series(spark, small_dir):
    plan = _plan(features.change_features(spark, small_dir))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    assert all("], [sku_forecast" in line for line in windows), windows


def test_downstream_jobs_read_only_the_columns_they_need(spark, small_dir):
    plan = _plan(series.weekly_demand(spark, small_dir))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("description" not in s and "customer_name" not in s for s in scans), scans


def test_cleaning_cuts_each_sku_once_and_parses_dates_without_a_pattern(spark, small_dir):
    rules = cleaning.CleaningRules(sku_recovery="never")
    fact = cleaning.clean_sales(read_sales(spark, small_dir), rules, collapse_repeats=False)
    plan = _plan(fact.select("sku_forecast", "sale_date"))
    assert plan.count("split(") == 1, plan
    assert "yyyy-MM-dd" not in plan and "regexp_replace(" not in plan, plan
