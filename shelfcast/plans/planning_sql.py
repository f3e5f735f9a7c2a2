"""Reference SQL (DuckDB dialect) for the planning table, over views named after the input tables.

Each series keeps its latest 52 weeks; the automatic forecast runs on those
weeks only (list-fold baselines) and is priced at their plain mean price.
"""

from __future__ import annotations

from shelfcast.plans.evaluation_sql import AUTO_FORECAST_CTES, model_state_ctes
from shelfcast.plans.series import WEEKLY_SERIES_SQL

_LAST = "WITH s AS (" + WEEKLY_SERIES_SQL + """),
r AS (SELECT *, row_number() OVER (PARTITION BY sku_forecast ORDER BY period DESC) AS rn FROM s),
kept AS (SELECT * FROM r WHERE rn <= 52),
tr AS (SELECT sku_forecast, list(units ORDER BY period) AS t, max(period) AS last_period,
  avg(avg_selling_price) AS price FROM kept GROUP BY 1)"""


def _label(x: str) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(38, 10)), 1) AS DECIMAL(38, 1))::VARCHAR"


REVENUE_PROJECTION_SQL = model_state_ctes(_LAST) + AUTO_FORECAST_CTES + """,
sg AS (SELECT *, sqrt(list_var_pop(f)) AS sigma FROM fc),
st AS (SELECT sku_forecast, last_period, price, CAST(step AS INT) AS step, f[step] AS fu,
  greatest(0.0, f[step] - 1.96 * sigma) AS lo, f[step] + 1.96 * sigma AS hi FROM sg, range(1, 14) q(step))
SELECT sku_forecast, step, CAST(last_period + CAST(7 * step AS INTEGER) AS DATE) AS period, fu AS forecast_units,
  fu * price AS forecast_sales, lo AS lower_bound, hi AS upper_bound,
  """ + _label("lo") + " || ' - ' || " + _label("hi") + """ AS confidence_interval
FROM st"""

PLANNING_TABLE_SQL = "WITH rv AS (" + REVENUE_PROJECTION_SQL + "), " + _LAST[len("WITH "):] + """,
rows AS (
  SELECT sku_forecast, period, 'Historical' AS data_type, units, net_sales, avg_selling_price, discount_rate,
    NULL::DOUBLE AS forecast_units, NULL::DOUBLE AS forecast_sales, NULL::DOUBLE AS lower_bound,
    NULL::DOUBLE AS upper_bound, NULL::VARCHAR AS confidence_interval, units AS total_units, net_sales AS total_sales
  FROM kept
  UNION ALL
  SELECT sku_forecast, period, 'Forecast', NULL, NULL, NULL, NULL, forecast_units, forecast_sales, lower_bound,
    upper_bound, confidence_interval, forecast_units, forecast_sales FROM rv)
SELECT *, CAST(row_number() OVER (PARTITION BY sku_forecast ORDER BY period) AS INT) AS period_number,
  CAST(year(period) AS INT) AS year, CAST(month(period) AS INT) AS month, CAST(quarter(period) AS INT) AS quarter
FROM rows"""


def _growth(f: str, h: str) -> str:
    return f"CASE WHEN {h} > 0 THEN ({f} - {h}) / {h} ELSE 0.0 END"


PLANNING_SUMMARY_SQL = "WITH pt AS (" + PLANNING_TABLE_SQL + """),
hs AS (SELECT sku_forecast, count(*) AS h_periods, sum(units) AS h_total_units, avg(units) AS h_mean_units,
  stddev_pop(units) AS h_std_units, sum(net_sales) AS h_total_sales, avg(net_sales) AS h_mean_sales,
  stddev_pop(net_sales) AS h_std_sales, count(*) FILTER (WHERE units = 0) AS h_zero_periods,
  count(*) FILTER (WHERE units <> 0) AS h_non_zero_periods FROM pt WHERE data_type = 'Historical' GROUP BY 1),
fs AS (SELECT sku_forecast, count(*) AS f_periods, sum(forecast_units) AS f_total_units,
  avg(forecast_units) AS f_mean_units, stddev_pop(forecast_units) AS f_std_units,
  sum(forecast_sales) AS f_total_sales, avg(forecast_sales) AS f_mean_sales,
  stddev_pop(forecast_sales) AS f_std_sales FROM pt WHERE data_type = 'Forecast' GROUP BY 1)
SELECT sku_forecast, h_periods, h_total_units, h_mean_units, h_std_units, h_total_sales, h_mean_sales, h_std_sales,
  CASE WHEN h_mean_units > 0 THEN h_std_units / h_mean_units ELSE 0.0 END AS h_cv_units,
  h_zero_periods, h_non_zero_periods, f_periods, f_total_units, f_mean_units, f_std_units, f_total_sales,
  f_mean_sales, f_std_sales, """ + ", ".join([
    _growth("f_mean_units", "h_mean_units") + " AS units_growth_rate",
    _growth("f_mean_sales", "h_mean_sales") + " AS sales_growth_rate",
    _growth("f_total_units", "h_total_units") + " AS total_units_growth",
    _growth("f_total_sales", "h_total_sales") + " AS total_sales_growth"]) + """
FROM hs JOIN fs USING (sku_forecast)"""

# Statistics of the planning summary, in column order.
_SUMMARY_STATS = ["h_periods", "h_total_units", "h_mean_units", "h_std_units", "h_total_sales", "h_mean_sales",
                  "h_std_sales", "h_cv_units", "h_zero_periods", "h_non_zero_periods", "f_periods", "f_total_units",
                  "f_mean_units", "f_std_units", "f_total_sales", "f_mean_sales", "f_std_sales", "units_growth_rate",
                  "sales_growth_rate", "total_units_growth", "total_sales_growth"]


def _report_row(column: str) -> str:
    if column.startswith("h_"):
        category, name, value = "Historical", column[2:], column
    elif column.startswith("f_"):
        category, name, value = "Forecast", column[2:], column
    else:
        category, name, value = "Growth", column, f"{column} * 100.0"
    metric = name.replace("_", " ").title()
    return f"SELECT sku_forecast, '{category}' AS category, '{metric}' AS metric, CAST({value} AS DOUBLE) AS value FROM ps"


PLANNING_REPORT_SQL = ("WITH ps AS (" + PLANNING_SUMMARY_SQL + ") "
                       + " UNION ALL ".join(_report_row(c) for c in _SUMMARY_STATS))
