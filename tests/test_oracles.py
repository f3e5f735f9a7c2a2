"""Spark jobs against reference SQL over the mid-size tables."""

from __future__ import annotations

import pytest

from shelfcast.plans import features, forecasting, inventory, sales, series
from shelfcast.plans import evaluation_sql, inventory_sql, planning, planning_sql
from shelfcast.plans import requests as rq
from tests.oracle import assert_same, duck

CASES = [
    ("clean_sales", sales.clean_sales, sales.CLEAN_FACT_SQL),
    ("sales_summary", sales.sales_summary, sales.SALES_SUMMARY_SQL),
    ("channel_catalog", sales.channel_catalog, sales.CHANNEL_CATALOG_SQL),
    ("parent_catalog", sales.parent_catalog, sales.PARENT_CATALOG_SQL),
    ("weekly_demand", series.weekly_demand, series.WEEKLY_DEMAND_SQL),
    ("monthly_demand", series.monthly_demand, series.MONTHLY_DEMAND_SQL),
    ("build_series", series.build_series, series.WEEKLY_SERIES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["mid", "odd"])
def test_matches_reference_sql(spark, mid_dir, odd_dir, name, job, sql, folder):
    d = mid_dir if folder == "mid" else odd_dir
    got = job(spark, d)
    expected = duck(d, sql)
    assert_same(got, expected, list(got.columns))




MORE = [
    ("sku_hierarchy", sales.sku_hierarchy, sales.SKU_HIERARCHY_SQL),
    ("series_stats", series.series_stats, series.SERIES_STATS_SQL),
    ("parent_rollup", series.parent_rollup, series.PARENT_ROLLUP_SQL),
    ("weighted_price", series.weighted_price, series.WEIGHTED_PRICE_SQL),
    ("recent_periods", series.recent_periods, series.RECENT_PERIODS_SQL),
    ("forecast_naive", forecasting.forecast_naive, forecasting.FORECAST_NAIVE_SQL),
    ("forecast_moving_average", forecasting.forecast_moving_average, forecasting.FORECAST_MOVING_AVERAGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", MORE, ids=[c[0] for c in MORE])
def test_series_jobs_match_reference_sql(spark, mid_dir, name, job, sql):
    got = job(spark, mid_dir)
    assert_same(got, duck(mid_dir, sql), list(got.columns))



RAW = [
    ("validate_sales", sales.validate_sales, sales.VALIDATE_SALES_SQL),
    ("inventory_params_current", inventory.inventory_params_current, inventory.INVENTORY_PARAMS_CURRENT_SQL),
]


@pytest.mark.parametrize("name,job,sql", RAW, ids=[c[0] for c in RAW])
@pytest.mark.parametrize("folder", ["mid", "odd"])
def test_line_checks_match_reference_sql(spark, mid_dir, odd_dir, name, job, sql, folder):
    d = mid_dir if folder == "mid" else odd_dir
    got = job(spark, d)
    assert_same(got, duck(d, sql), list(got.columns))

SIMPLE = [
    ("parse_sales_dates", sales.parse_sales_dates, sales.PARSE_SALES_DATES_SQL),
    ("sku_aggregation_key", sales.sku_aggregation_key, sales.SKU_AGGREGATION_KEY_SQL),
    ("filter_sku_level", sales.filter_sku_level, sales.FILTER_SKU_LEVEL_SQL),
    ("series_overview", series.series_overview, series.SERIES_OVERVIEW_SQL),
    ("parent_style_rollup", series.parent_style_rollup, series.PARENT_STYLE_ROLLUP_SQL),
    ("lag_features", features.lag_features, features.LAG_FEATURES_SQL),
    ("promotion_flags", features.promotion_flags, features.PROMOTION_FLAGS_SQL),
    ("volume_flags", features.volume_flags, features.VOLUME_FLAGS_SQL),
    ("demand_pattern", forecasting.demand_pattern, forecasting.DEMAND_PATTERN_SQL),
]


@pytest.mark.parametrize("name,job,sql", SIMPLE, ids=[c[0] for c in SIMPLE])
def test_more_jobs_match_reference_sql(spark, mid_dir, name, job, sql):
    got = job(spark, mid_dir)
    assert_same(got, duck(mid_dir, sql), list(got.columns))

FLAGS = [
    ("calendar_features", features.calendar_features, features.CALENDAR_FEATURES_SQL),
    ("forecast_seasonal_naive", forecasting.forecast_seasonal_naive, forecasting.FORECAST_SEASONAL_NAIVE_SQL),
    ("product_flags", sales.product_flags, sales.PRODUCT_FLAGS_SQL),
    ("market_one_hot", sales.market_one_hot, sales.MARKET_ONE_HOT_SQL),
    ("channel_flags", sales.channel_flags, sales.CHANNEL_FLAGS_SQL),
]


@pytest.mark.parametrize("name,job,sql", FLAGS, ids=[c[0] for c in FLAGS])
@pytest.mark.parametrize("folder", ["mid", "odd"])
def test_flag_jobs_match_reference_sql(spark, mid_dir, odd_dir, name, job, sql, folder):
    d = mid_dir if folder == "mid" else odd_dir
    got = job(spark, d)
    assert_same(got, duck(d, sql), list(got.columns))

SMOOTHING = [
    ("forecast_ses", forecasting.forecast_ses, forecasting.FORECAST_SES_SQL),
    ("forecast_croston", forecasting.forecast_croston, forecasting.FORECAST_CROSTON_SQL),
]


@pytest.mark.parametrize("name,job,sql", SMOOTHING, ids=[c[0] for c in SMOOTHING])
def test_smoothing_jobs_match_reference_sql(spark, mid_dir, name, job, sql):
    got = job(spark, mid_dir)
    assert_same(got, duck(mid_dir, sql), list(got.columns))

REQUESTS = [
    ("request_sku_matches", rq.request_sku_matches, rq.REQUEST_SKU_MATCHES_SQL),
    ("family_summary", rq.family_summary, rq.FAMILY_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", REQUESTS, ids=[c[0] for c in REQUESTS])
@pytest.mark.parametrize("folder", ["mid", "odd"])
def test_request_jobs_match_reference_sql(spark, mid_dir, odd_dir, name, job, sql, folder):
    d = mid_dir if folder == "mid" else odd_dir
    got = job(spark, d)
    assert_same(got, duck(d, sql), list(got.columns))

KEYS_AND_CATALOGUES = [
    ("split_skus", sales.split_skus, sales.SPLIT_SKUS_SQL),
    ("forecast_sku", sales.forecast_sku, sales.FORECAST_SKU_SQL),
    ("normalize_sizes", sales.normalize_sizes, sales.NORMALIZE_SIZES_SQL),
    ("standardize_skus", sales.standardize_skus, sales.STANDARDIZE_SKUS_SQL),
    ("sku_catalog", sales.sku_catalog, sales.SKU_CATALOG_SQL),
    ("family_history", rq.family_history, rq.FAMILY_HISTORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", KEYS_AND_CATALOGUES, ids=[c[0] for c in KEYS_AND_CATALOGUES])
@pytest.mark.parametrize("folder", ["mid", "odd"])
def test_key_jobs_match_reference_sql(spark, mid_dir, odd_dir, name, job, sql, folder):
    d = mid_dir if folder == "mid" else odd_dir
    got = job(spark, d)
    assert_same(got, duck(d, sql), list(got.columns))

WINDOWED = [
    ("rolling_features", features.rolling_features, features.ROLLING_FEATURES_SQL),
    ("change_points", forecasting.change_points, forecasting.CHANGE_POINTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", WINDOWED, ids=[c[0] for c in WINDOWED])
def test_windowed_jobs_match_reference_sql(spark, mid_dir, name, job, sql):
    got = job(spark, mid_dir)
    assert_same(got, duck(mid_dir, sql), list(got.columns), rel=1e-8)


def test_all_grain_series_matches_reference_sql(spark, odd_dir):
    got = series.all_grain_series(spark, odd_dir)
    assert_same(got, duck(odd_dir, series.ALL_GRAIN_SERIES_SQL), list(got.columns))


@pytest.mark.parametrize("folder", ["mid", "odd"])
def test_validation_report_matches_reference_sql(spark, mid_dir, odd_dir, folder):
    d = mid_dir if folder == "mid" else odd_dir
    got = sales.validation_report(spark, d)
    assert_same(got, duck(d, sales.VALIDATION_REPORT_SQL), list(got.columns))


def test_holt_winters_matches_reference_sql(spark, mid_dir):
    got = forecasting.forecast_holt_winters(spark, mid_dir)
    assert_same(got, duck(mid_dir, forecasting.FORECAST_HOLT_WINTERS_SQL), list(got.columns), rel=1e-8)


@pytest.mark.parametrize("folder", ["small", "mid"])
def test_catalogue_forecast_matches_reference_sql(spark, small_dir, mid_dir, folder):
    d = small_dir if folder == "small" else mid_dir
    got = forecasting.forecast_catalog(spark, d)
    assert_same(got, duck(d, forecasting.FORECAST_CATALOG_SQL), list(got.columns), rel=1e-8)


def test_prediction_intervals_match_reference_sql(spark, mid_dir):
    got = forecasting.prediction_intervals(spark, mid_dir)
    assert_same(got, duck(mid_dir, forecasting.PREDICTION_INTERVALS_SQL), list(got.columns), rel=1e-8)


def test_inventory_signals_match_reference_sql(spark, mid_dir):
    got = inventory.inventory_signals(spark, mid_dir)
    assert_same(got, duck(mid_dir, inventory_sql.INVENTORY_SIGNALS_SQL), list(got.columns), rel=1e-8)

POLICY = [
    ("demand_statistics", inventory.demand_statistics, inventory_sql.DEMAND_STATISTICS_SQL),
    ("safety_stock", inventory.safety_stock, inventory_sql.SAFETY_STOCK_SQL),
    ("reorder_levels", inventory.reorder_levels, inventory_sql.REORDER_LEVELS_SQL),
    ("suggested_orders", inventory.suggested_orders, inventory_sql.SUGGESTED_ORDERS_SQL),
    ("stockout_risk", inventory.stockout_risk, inventory_sql.STOCKOUT_RISK_SQL),
    ("cover_and_turnover", inventory.cover_and_turnover, inventory_sql.COVER_AND_TURNOVER_SQL),
]


@pytest.mark.parametrize("name,job,sql", POLICY, ids=[c[0] for c in POLICY])
def test_policy_jobs_match_reference_sql(spark, mid_dir, name, job, sql):
    got = job(spark, mid_dir)
    assert_same(got, duck(mid_dir, sql), list(got.columns), rel=1e-8)

PLANNING = [
    ("revenue_projection", planning.revenue_projection, planning_sql.REVENUE_PROJECTION_SQL),
    ("planning_table", planning.planning_table, planning_sql.PLANNING_TABLE_SQL),
]


@pytest.mark.parametrize("name,job,sql", PLANNING, ids=[c[0] for c in PLANNING])
def test_planning_jobs_match_reference_sql(spark, mid_dir, name, job, sql):
    got = job(spark, mid_dir)
    assert_same(got, duck(mid_dir, sql), list(got.columns), rel=1e-8)


def test_planning_summary_matches_reference_sql(spark, mid_dir):
    got = planning.planning_summary(spark, mid_dir)
    assert_same(got, duck(mid_dir, planning_sql.PLANNING_SUMMARY_SQL), list(got.columns), rel=1e-7)

CHOICES = [
    ("select_model", forecasting.select_model, evaluation_sql.SELECT_MODEL_SQL),
    ("change_uplift", forecasting.change_uplift, evaluation_sql.CHANGE_UPLIFT_SQL),
    ("hierarchy_forecast", planning.hierarchy_forecast, evaluation_sql.HIERARCHY_FORECAST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CHOICES, ids=[c[0] for c in CHOICES])
def test_choice_jobs_match_reference_sql(spark, mid_dir, name, job, sql):
    got = job(spark, mid_dir)
    assert_same(got, duck(mid_dir, sql), list(got.columns), rel=1e-8)


def test_change_features_match_reference_sql(spark, mid_dir):
    got = features.change_features(spark, mid_dir)
    assert_same(got, duck(mid_dir, features.CHANGE_FEATURES_SQL), list(got.columns), rel=1e-8)


def test_engineer_features_match_reference_sql(spark, mid_dir):
    got = features.engineer_features(spark, mid_dir)
    assert len(got.columns) == 74
    assert_same(got, duck(mid_dir, features.ENGINEER_FEATURES_SQL), list(got.columns), rel=1e-8)


def test_planning_report_matches_reference_sql(spark, mid_dir):
    got = planning.planning_report(spark, mid_dir)
    assert_same(got, duck(mid_dir, planning_sql.PLANNING_REPORT_SQL), list(got.columns), rel=1e-7)


def test_order_schedule_matches_reference_sql(spark, mid_dir):
    got = inventory.order_schedule(spark, mid_dir)
    assert_same(got, duck(mid_dir, inventory_sql.ORDER_SCHEDULE_SQL), list(got.columns), rel=1e-8)


FOLLOW_UP = [
    ("replenishment_exceptions", inventory.replenishment_exceptions, inventory_sql.REPLENISHMENT_EXCEPTIONS_SQL),
    ("size_order_plan", inventory.size_order_plan, inventory_sql.SIZE_ORDER_PLAN_SQL),
]


@pytest.mark.parametrize("name,job,sql", FOLLOW_UP, ids=[c[0] for c in FOLLOW_UP])
@pytest.mark.parametrize("folder", ["mid", "odd"])
def test_order_follow_up_matches_reference_sql(spark, mid_dir, odd_dir, name, job, sql, folder):
    d = mid_dir if folder == "mid" else odd_dir
    got = job(spark, d)
    assert_same(got, duck(d, sql), list(got.columns), rel=1e-8)
