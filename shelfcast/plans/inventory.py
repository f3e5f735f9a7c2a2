"""Inventory jobs: current stock parameters and replenishment signals per series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import storage
from shelfcast.functions import models as M
from shelfcast.operators import inventory as INV
from shelfcast.plans.inputs import clean_fact, default_packed
from shelfcast.sources.stores import VersionedTable
from shelfcast.sources.tables import read_table

KEYS = ["sku_forecast", "market_channel"]
HORIZON = 13
PARAM_OUTPUT = ["sku_key", "market_channel", "param_id", *INV.PARAM_COLUMNS, "updated_at"]


def upsert_params(spark: SparkSession, root: str, updates: DataFrame) -> DataFrame:
    """Merge parameter updates into the stored current table (latest update per key wins)."""
    table = VersionedTable(spark, root)
    current = table.current()
    incoming = updates.select("param_id", "sku", "market_channel", *INV.PARAM_COLUMNS, "updated_at")
    if current is not None:
        incoming = incoming.unionByName(current.withColumnRenamed("sku_key", "sku").select(*incoming.columns))
    table.write(INV.current_params(incoming))
    return table.current()


def inventory_params_current(spark: SparkSession, data_dir: str) -> DataFrame:
    root = storage.new_run_dir(spark, "inventory_params", data_dir)
    current = upsert_params(spark, root, read_table(spark, data_dir, "inventory_params"))
    return INV.with_defaults(current).select(*PARAM_OUTPUT)


def signal_frame(spark: SparkSession, data_dir: str, params: DataFrame | None = None,
                 packed: DataFrame | None = None) -> DataFrame:
    """One row per (forecast SKU, channel) series with history, forecast, parameters and signals."""
    packed = packed if packed is not None else default_packed(spark, data_dir, KEYS, "W")
    if params is None:
        params = INV.current_params(read_table(spark, data_dir, "inventory_params"))
    fc = packed.withColumn("f", M.auto_forecast(F.col("y"), HORIZON)["forecast"])
    return INV.signals(INV.resolve_params(fc, params))


SIGNAL_COLUMNS = ["safety_stock", "reorder_point", "order_up_to_level", "suggested_order_quantity",
                  "stockout_risk_percent", "service_level_achieved", "weeks_of_cover", "turnover_rate"]


def inventory_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store signals, the order schedule and the parameters used per series; return the signals."""
    out = storage.new_run_dir(spark, "inventory_signals", data_dir)
    frame = storage.write_and_read(spark, signal_frame(spark, data_dir), out + "/frame")
    storage.write_parquet(INV.order_schedule(frame, KEYS), out + "/order_schedule")
    storage.write_parquet(frame.select(*KEYS, "param_source", "param_id", *INV.PARAM_COLUMNS), out + "/parameters_used")
    signals = frame.select(*KEYS, *SIGNAL_COLUMNS)
    return storage.write_and_read(spark, signals, out + "/signals")


def demand_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_frame(spark, data_dir).select(
        *KEYS, "mean_demand", "std_demand", "cv_demand", "total_historical_units", "periods_with_demand",
        "total_periods", "forecast_mean", "forecast_std", "lead_time_demand")


def safety_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_frame(spark, data_dir).select(*KEYS, "z", "safety_stock")


def reorder_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_frame(spark, data_dir).select(*KEYS, "reorder_point", "order_up_to_level")


def suggested_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_frame(spark, data_dir).select(*KEYS, "position", "suggested_order_quantity")


def stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_frame(spark, data_dir).select(*KEYS, "stockout_risk_percent", "service_level_achieved")


def cover_and_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_frame(spark, data_dir).select(*KEYS, "weeks_of_cover", "turnover_rate")


def order_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return INV.order_schedule(signal_frame(spark, data_dir), KEYS)


def replenishment_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series for planners to follow up: short of safety stock, or with cover for over a year."""
    return INV.replenishment_exceptions(signal_frame(spark, data_dir), KEYS)


def size_order_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order schedule in whole units per size, as suppliers need it."""
    return INV.size_order_plan(order_schedule(spark, data_dir), clean_fact(spark, data_dir), KEYS)


# Reference SQL (DuckDB dialect): the newest update per key with the policy defaults filled.
INVENTORY_PARAMS_CURRENT_SQL = r"""
WITH k AS (
  SELECT *, upper(regexp_replace(sku, '^\s+|\s+$', '', 'g')) AS sku_key,
    row_number() OVER (PARTITION BY upper(regexp_replace(sku, '^\s+|\s+$', '', 'g')), market_channel
                       ORDER BY updated_at DESC, param_id DESC) AS rn
  FROM inventory_params)
SELECT sku_key, market_channel, param_id,
  coalesce(CASE WHEN NOT isnan(current_on_hand) THEN current_on_hand END, 0.0) AS current_on_hand,
  coalesce(CASE WHEN NOT isnan(on_order) THEN on_order END, 0.0) AS on_order,
  coalesce(CASE WHEN NOT isnan(target_service_level) THEN target_service_level END, 0.95) AS target_service_level,
  coalesce(CASE WHEN NOT isnan(safety_stock_multiplier) THEN safety_stock_multiplier END, 1.0)
    AS safety_stock_multiplier,
  coalesce(CASE WHEN NOT isnan(minimum_order_quantity) THEN minimum_order_quantity END, 0.0)
    AS minimum_order_quantity,
  coalesce(CASE WHEN NOT isnan(order_multiple) THEN order_multiple END, 1.0) AS order_multiple,
  coalesce(lead_time_periods, 4) AS lead_time_periods, coalesce(review_period, 1) AS review_period, updated_at
FROM k WHERE rn = 1
"""
