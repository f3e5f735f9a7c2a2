"""Planning jobs: planner tables, summaries, reports and forecast publications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import storage
from shelfcast.functions import models as M
from shelfcast.operators import forecast as FC
from shelfcast.operators import planning as PL
from shelfcast.operators import series as S
from shelfcast.plans.forecasting import forecast_catalog_frame
from shelfcast.plans.inputs import DEFAULT_GRAIN, clean_fact, default_series

KEYS = DEFAULT_GRAIN
HISTORY_PERIODS = 52
HORIZON = 13


def plan_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    packed = S.packed_measures(clean_fact(spark, data_dir), KEYS, "W")
    return PL.plan_frames(packed, KEYS, HISTORY_PERIODS, HORIZON)


def planning_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the planning table, its per-series summary and forecast metadata; return the table."""
    out = storage.new_run_dir(spark, "planning_table", data_dir)
    frames = storage.write_and_read(spark, plan_frames(spark, data_dir), out + "/frames")
    table = storage.write_and_read(spark, PL.planning_table(frames, KEYS), out + "/table")
    storage.write_parquet(PL.planning_summary(frames, KEYS), out + "/summary")
    storage.write_parquet(PL.planning_metadata(frames, KEYS, HORIZON, HISTORY_PERIODS, 0.95), out + "/metadata")
    return table


def revenue_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.revenue_projection(plan_frames(spark, data_dir), KEYS)


def planning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.planning_summary(plan_frames(spark, data_dir), KEYS)


def planning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the long report and the (field, value) metadata per series; return the report."""
    out = storage.new_run_dir(spark, "planning_report", data_dir)
    frames = storage.write_and_read(spark, plan_frames(spark, data_dir), out + "/frames")
    report = storage.write_and_read(spark, PL.planning_report(PL.planning_summary(frames, KEYS), KEYS), out + "/report")
    storage.write_parquet(PL.planning_metadata(frames, KEYS, HORIZON, HISTORY_PERIODS, 0.95), out + "/metadata")
    return report


def export_planning_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the planning table as CSV with a header row and return the exported rows."""
    rows = PL.export_planning_csv(PL.planning_table(plan_frames(spark, data_dir), KEYS), KEYS)
    out = storage.new_run_dir(spark, "planning_csv", data_dir)
    rows.write.mode("errorifexists").option("header", True).csv(out)
    return spark.read.option("header", True).schema(rows.schema).csv(out)


def export_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each series forecast as one JSON document and as T+n labelled CSV rows."""
    fc = forecast_catalog_frame(spark, data_dir)
    entry = F.struct("step", "period", "forecast", "lower_bound", "upper_bound")
    per = fc.groupBy(*KEYS).agg(F.first("model_used").alias("model_used"), F.array_sort(F.collect_list(entry)).alias("_s"))
    doc = F.to_json(F.struct(
        F.col("sku_forecast"), F.col("model_used"),
        F.transform("_s", lambda e: F.date_format(e["period"], "yyyy-MM-dd")).alias("periods"),
        F.transform("_s", lambda e: e["forecast"]).alias("forecast"),
        F.transform("_s", lambda e: e["lower_bound"]).alias("lower_bound"),
        F.transform("_s", lambda e: e["upper_bound"]).alias("upper_bound")))
    docs = per.select(*KEYS, doc.alias("document"), F.size("_s").cast("int").alias("steps"))
    out = storage.new_run_dir(spark, "export_forecast", data_dir)
    stored = storage.write_and_read(spark, docs, out + "/documents")
    stored.select("document").write.mode("errorifexists").text(out + "/json")
    fc.select(*KEYS, F.concat(F.lit("T+"), F.col("step").cast("string")).alias("step"), "forecast",
              "lower_bound", "upper_bound").write.mode("errorifexists").option("header", True).csv(out + "/csv")
    return stored


def hierarchy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every parent and parent-style rollup with the automatic model (no reconciliation)."""
    series = default_series(spark, data_dir)
    parents = S.parent_rollup(series).select(F.lit("parent").alias("level"), "sku_parent",
                                              F.lit(None).cast("string").alias("sku_style"), "period", "units")
    styles = S.parent_style_rollup(series).select(F.lit("parent_style").alias("level"), "sku_parent", "sku_style",
                                                   "period", "units")
    keys = ["level", "sku_parent", "sku_style"]
    roll = parents.unionByName(styles)
    packed = roll.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("period", "units"))).alias("_s")).select(
        *keys, F.transform("_s", lambda e: e["units"]).alias("y"),
        F.get(F.col("_s"), F.size("_s") - 1)["period"].alias("last_period"))
    return FC.auto_forecast(packed, keys, HORIZON).select(
        *keys, "step", "period", "forecast", "lower_bound", "upper_bound", "model_used")
