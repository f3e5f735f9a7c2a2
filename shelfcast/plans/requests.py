"""Jobs answering planner requests (forecast_requests) from the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import storage
from shelfcast.functions import models as M
from shelfcast.operators import inventory as INV
from shelfcast.operators import requests as RQ
from shelfcast.plans.inputs import clean_fact, requests
from shelfcast.plans.sales import CLEAN_FACT_SQL
from shelfcast.sources.tables import read_table


def request_sku_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return RQ.matched_sku_totals(requests(spark, data_dir), clean_fact(spark, data_dir)).select(
        "request_id", "sku", "lines", "units", "amount_net")


def family_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return RQ.family_summary(requests(spark, data_dir), clean_fact(spark, data_dir))


def family_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return RQ.family_history(requests(spark, data_dir), clean_fact(spark, data_dir))


def family_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return RQ.family_forecast(requests(spark, data_dir), clean_fact(spark, data_dir))


def forecast_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return RQ.forecast_kpis(requests(spark, data_dir), clean_fact(spark, data_dir))


def batch_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return RQ.batch_forecast(requests(spark, data_dir), clean_fact(spark, data_dir))


def batch_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals for each requested series with a success flag; stores the per-request rows and the counts."""
    clean = clean_fact(spark, data_dir)
    j = RQ.request_series(requests(spark, data_dir), clean)
    err = F.coalesce(F.col("series_error"),
                     F.when((F.col("H") < 1) | (F.col("H") > 52), F.concat(F.lit("horizon must be 1 to 52, got "), F.col("H").cast("string"))))
    j = j.withColumn("error", err)
    j = j.withColumn("f", F.when(F.col("error").isNull(), M.auto_forecast(F.col("y"), F.col("H"))["forecast"]))
    j = j.withColumn("sku_forecast", F.col("_sku"))
    params = INV.current_params(read_table(spark, data_dir, "inventory_params"))
    sig = INV.signals(INV.resolve_params(j, params))
    ok = F.col("error").isNull()
    out = sig.select("request_id", ok.alias("success"), "error",
                     *[F.when(ok, F.col(c)).alias(c) for c in
                       ["reorder_point", "suggested_order_quantity", "stockout_risk_percent", "weeks_of_cover"]])
    path = storage.new_run_dir(spark, "batch_inventory", data_dir)
    stored = storage.write_and_read(spark, out, path + "/requests")
    storage.write_parquet(stored.agg(F.count_if("success").alias("successful"), F.count_if(~F.col("success")).alias("failed")),
                          path + "/counts")
    return stored


# Reference SQL (DuckDB dialect): requests matched to clean SKUs by prefix or exact text.
_MATCHED_LINES_SQL = "WITH clean AS (" + CLEAN_FACT_SQL + r"""),
r AS (SELECT request_id, sku_input, regexp_replace(sku_input, '^\s+|\s+$', '', 'g') AS p,
  coalesce(include_prebook, true) AS inc FROM forecast_requests),
rk AS (SELECT *, len(string_split(p, '-')) <= 2 OR (len(string_split(p, '-')) = 3
  AND regexp_matches(string_split(p, '-')[3], '^[0-9]+$')) AS by_prefix FROM r),
m AS (SELECT rk.request_id, rk.sku_input, c.* FROM rk JOIN clean c
  ON CASE WHEN rk.by_prefix THEN starts_with(c.sku, rk.p) ELSE c.sku = rk.p END
  WHERE rk.inc OR (c.order_type IS NOT NULL AND c.order_type <> 'Prebook'))"""

REQUEST_SKU_MATCHES_SQL = _MATCHED_LINES_SQL + """
SELECT request_id, sku, count(*) AS lines, sum(units) AS units,
  CAST(sum(CAST(amount_net AS DECIMAL(38,6))) AS DOUBLE) AS amount_net
FROM m GROUP BY request_id, sku"""

FAMILY_SUMMARY_SQL = _MATCHED_LINES_SQL + """
SELECT request_id, any_value(sku_input) AS sku_input, count(DISTINCT sku) AS total_skus,
  sum(units) AS total_units, CAST(sum(CAST(amount_net AS DECIMAL(38,6))) AS DOUBLE) AS total_sales,
  CASE WHEN sum(units) <> 0 THEN CAST(sum(CAST(amount_net AS DECIMAL(38,6))) AS DOUBLE) / sum(units) ELSE 0.0 END
    AS avg_selling_price,
  min(sale_date) AS first_date, max(sale_date) AS last_date
FROM m GROUP BY request_id"""

FAMILY_HISTORY_SQL = _MATCHED_LINES_SQL + """,
hp AS (SELECT request_id, coalesce(history_periods, 52) AS keep FROM forecast_requests),
w AS (SELECT request_id, CAST(date_trunc('week', sale_date) AS DATE) AS period, sum(units) AS units,
  CAST(sum(CAST(amount_net AS DECIMAL(38,6))) AS DOUBLE) AS net_sales, count(*) AS transactions FROM m GROUP BY ALL),
k AS (SELECT w.*, hp.keep, row_number() OVER (PARTITION BY w.request_id ORDER BY period DESC) AS rn,
  count(*) OVER (PARTITION BY w.request_id) AS cnt FROM w JOIN hp USING (request_id))
SELECT request_id, period, units, net_sales, transactions,
  CASE WHEN units <> 0 AND isfinite(net_sales / units) THEN net_sales / units ELSE 0.0 END AS avg_selling_price,
  CAST(least(cnt, keep) - rn + 1 AS INT) AS position
FROM k WHERE rn <= keep"""
