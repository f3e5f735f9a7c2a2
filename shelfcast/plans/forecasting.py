"""Forecasting jobs over a data folder: the catalogue forecast and its building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import storage
from shelfcast.functions import models as M
from shelfcast.operators import forecast as FC
from shelfcast.plans.inputs import DEFAULT_GRAIN, default_packed
from shelfcast.plans.series import WEEKLY_SERIES_SQL

KEYS = DEFAULT_GRAIN
HORIZON = 13


def forecast_catalog_frame(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Weekly 13-step automatic forecast of every forecast SKU, not yet stored."""
    return FC.auto_forecast(default_packed(spark, data_dir), KEYS, horizon)


def forecast_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship job: forecast every forecast SKU 13 weeks ahead and store the table.

    Each series picks its baseline from its demand pattern; a series whose
    model cannot run keeps null values and an error text.
    """
    out = storage.new_run_dir(spark, "forecast_catalog", data_dir)
    return storage.write_and_read(spark, forecast_catalog_frame(spark, data_dir), out)


def demand_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.pattern_table(default_packed(spark, data_dir), KEYS)


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.model_choice(default_packed(spark, data_dir), KEYS)


def _named(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    return FC.named_forecast(default_packed(spark, data_dir), KEYS, model, HORIZON)


def forecast_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    return _named(spark, data_dir, "naive")


def forecast_seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    return _named(spark, data_dir, "seasonal_naive")


def forecast_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return _named(spark, data_dir, "moving_average")


def forecast_croston(spark: SparkSession, data_dir: str) -> DataFrame:
    return _named(spark, data_dir, "croston")


def forecast_ses(spark: SparkSession, data_dir: str) -> DataFrame:
    packed = default_packed(spark, data_dir)
    fc = M.ses(F.col("y"), HORIZON)
    res = packed.select(*KEYS, "last_period", fc.alias("_f"))
    return FC._explode_steps(res, KEYS, {"forecast": "_f"}, "W", [], HORIZON)


def forecast_holt_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _named(spark, data_dir, "exponential_smoothing").withColumn(
        "model_used", F.lit("exponential_smoothing"))


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds recomputed from the catalogue forecast rows with a per-series window."""
    fc = forecast_catalog_frame(spark, data_dir).select(*KEYS, "step", "forecast")
    return FC.add_intervals(fc, KEYS, 0.95).select(
        *KEYS, "step", "forecast", "lower_bound", "upper_bound", "confidence_level")


def change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.change_points(default_packed(spark, data_dir), KEYS)


def change_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue forecasts raised by 10% for series with a level change."""
    packed = default_packed(spark, data_dir)
    res = packed.withColumn("_a", M.auto_forecast(F.col("y"), HORIZON)).withColumn("_f", F.col("_a.forecast"))
    res = FC.change_uplift(res, KEYS, "_f", 1.1)
    out = FC._explode_steps(res, KEYS, {"forecast": "_f"}, "W", ["uplifted"], HORIZON)
    return out.select(*KEYS, "step", "forecast", "uplifted")


def _last_values_sql(value: str) -> str:
    return ("WITH s AS (" + WEEKLY_SERIES_SQL + "), "
            "r AS (SELECT sku_forecast, period, units, row_number() OVER "
            "(PARTITION BY sku_forecast ORDER BY period DESC) AS rn FROM s), "
            "f AS (SELECT sku_forecast, max(period) AS last_period, " + value + " AS forecast, count(*) AS n "
            "FROM r GROUP BY 1) "
            "SELECT sku_forecast, CAST(step AS INT) AS step, CAST(last_period + CAST(7 * step AS INTEGER) AS DATE) AS period, forecast "
            "FROM f, range(1, 14) t(step)")


# Reference SQL (DuckDB dialect): the last value, and the mean of the last four values, repeated.
FORECAST_NAIVE_SQL = _last_values_sql("max(units) FILTER (WHERE rn = 1)")
FORECAST_MOVING_AVERAGE_SQL = _last_values_sql("avg(units) FILTER (WHERE rn <= 4)") + " WHERE n >= 4"


# Reference SQL (DuckDB dialect): pattern statistics of every dense weekly series.
DEMAND_PATTERN_SQL = "WITH s AS (" + WEEKLY_SERIES_SQL + """),
st AS (SELECT sku_forecast, avg(units) AS mean, stddev_pop(units) AS std,
  avg(CASE WHEN units = 0 THEN 1.0 ELSE 0.0 END) AS intermittency, count(units) AS n FROM s GROUP BY 1)
SELECT sku_forecast, mean, std, CASE WHEN mean > 0 THEN std / mean ELSE 0.0 END AS cv, intermittency,
  CASE WHEN n = 0 THEN 'empty' WHEN intermittency > 0.5 THEN 'intermittent'
       WHEN (CASE WHEN mean > 0 THEN std / mean ELSE 0.0 END) > 1.0 THEN 'erratic'
       WHEN (CASE WHEN mean > 0 THEN std / mean ELSE 0.0 END) < 0.2 THEN 'smooth' ELSE 'regular' END AS pattern
FROM st"""

FORECAST_SEASONAL_NAIVE_SQL = "WITH s AS (" + WEEKLY_SERIES_SQL + """),
a AS (SELECT sku_forecast, list(units ORDER BY period) AS y, max(period) AS last_period FROM s GROUP BY 1)
SELECT sku_forecast, CAST(step AS INT) AS step, CAST(last_period + CAST(7 * step AS INTEGER) AS DATE) AS period,
  y[len(y) - 52 + ((step - 1) % 52) + 1] AS forecast
FROM a, range(1, 14) t(step) WHERE len(y) >= 52"""

_PACKED_SQL = "WITH s AS (" + WEEKLY_SERIES_SQL + """),
a AS (SELECT sku_forecast, list(units ORDER BY period) AS y, max(period) AS last_period FROM s GROUP BY 1)"""


def _flat_forecast_sql(level: str, where: str = "") -> str:
    return (_PACKED_SQL + ", f AS (SELECT sku_forecast, last_period, " + level + " AS forecast FROM a " + where + ") "
            "SELECT sku_forecast, CAST(step AS INT) AS step, "
            "CAST(last_period + CAST(7 * step AS INTEGER) AS DATE) AS period, forecast FROM f, range(1, 14) t(step)")


# Simple exponential smoothing from the first value (alpha 0.3), floored at 0.
FORECAST_SES_SQL = _flat_forecast_sql(
    "greatest(0.0, list_reduce(y[2:], lambda s, x: 0.3::DOUBLE * x + 0.7::DOUBLE * s, y[1]))")

# Croston (alpha 0.1): smoothed demand size over smoothed gap between demands.
FORECAST_CROSTON_SQL = (_PACKED_SQL + """,
p AS (SELECT *, list_filter(y, lambda x: x > 0) AS sizes,
  list_filter(list_transform(range(len(y)), lambda i: CASE WHEN y[i + 1] > 0 THEN i ELSE -1 END),
              lambda i: i >= 0) AS pos FROM a),
g AS (SELECT *, CAST((CASE WHEN len(pos) > 0 AND pos[1] > 0 THEN [pos[1]] ELSE [] END)
  || list_transform(range(1, len(pos)), lambda k: pos[k + 1] - pos[k]) AS DOUBLE[]) AS gaps FROM p),
f AS (SELECT sku_forecast, last_period, CASE WHEN len(sizes) = 0 THEN 0.0 ELSE
  list_reduce(sizes[2:], lambda s, x: 0.1::DOUBLE * x + 0.9::DOUBLE * s, list_avg(sizes))
  / CASE WHEN len(gaps) = 0 THEN CAST(len(y) AS DOUBLE)
         ELSE list_reduce(gaps[2:], lambda s, x: 0.1::DOUBLE * x + 0.9::DOUBLE * s, list_avg(gaps)) END END
  AS forecast FROM g)
SELECT sku_forecast, CAST(step AS INT) AS step, CAST(last_period + CAST(7 * step AS INTEGER) AS DATE) AS period,
  forecast FROM f, range(1, 14) t(step)""")

CHANGE_POINTS_SQL = _PACKED_SQL + """,
b AS (SELECT sku_forecast, y, len(y) AS n, least(8, len(y) // 4) AS w,
  list_avg(y[1:len(y) // 2]) AS mu, sqrt(list_var_pop(y[1:len(y) // 2])) AS sigma,
  last_period - CAST(7 * (len(y) - 1) AS INTEGER) AS first_period FROM a WHERE len(y) >= 20),
p AS (SELECT *, unnest(range(w, n)) AS i FROM b)
SELECT sku_forecast, CAST(i AS INT) AS position, CAST(first_period + CAST(7 * i AS INTEGER) AS DATE) AS period
FROM p WHERE abs(list_avg(y[i - w + 1:i]) - mu) > 2 * sigma"""

# Additive Holt-Winters (alpha 0.3, beta 0.1, gamma 0.1, season 52) as a fold with a season ring;
# simple smoothing when fewer than two seasons exist.
FORECAST_HOLT_WINTERS_SQL = _PACKED_SQL + """,
i AS (SELECT *, list_avg(y[1:52]) AS l0 FROM a),
sz AS (SELECT *, (list_avg(y[53:104]) - l0) / 52.0 AS t0,
  list_transform(range(52), lambda j: list_avg(list_filter(y, lambda x, k: (k - 1) % 52 = j)) - l0) AS s0 FROM i),
fit AS (SELECT *, list_reduce(y[53:], lambda st, x: {'L': 0.3::DOUBLE * (x - st.S[1]) + 0.7::DOUBLE * (st.L + st.T),
    'T': 0.1::DOUBLE * ((0.3::DOUBLE * (x - st.S[1]) + 0.7::DOUBLE * (st.L + st.T)) - st.L) + 0.9::DOUBLE * st.T,
    'S': list_concat(st.S[2:], [0.1::DOUBLE * (x - (0.3::DOUBLE * (x - st.S[1]) + 0.7::DOUBLE * (st.L + st.T)))
                                + 0.9::DOUBLE * st.S[1]])},
  {'L': l0, 'T': t0, 'S': s0}) AS fin FROM sz WHERE len(y) >= 104),
seasonal AS (SELECT sku_forecast, last_period, CAST(step AS INT) AS step,
  greatest(0.0, fin.L + step * fin.T + fin.S[((step - 1 - len(y) % 52) % 52 + 52) % 52 + 1]) AS forecast
  FROM fit, range(1, 14) t(step)),
flat AS (SELECT sku_forecast, last_period, CAST(step AS INT) AS step,
  greatest(0.0, list_reduce(y[2:], lambda v, x: 0.3::DOUBLE * x + 0.7::DOUBLE * v, y[1])) AS forecast
  FROM a, range(1, 14) t(step) WHERE len(y) < 104)
SELECT sku_forecast, step, CAST(last_period + CAST(7 * step AS INTEGER) AS DATE) AS period, forecast,
  'exponential_smoothing' AS model_used
FROM (SELECT * FROM seasonal UNION ALL SELECT * FROM flat)"""

# The catalogue forecast: each series' pattern picks one of the model queries above; bounds from
# the population deviation of its own 13 steps (z 1.96).
FORECAST_CATALOG_SQL = (
    "WITH pt AS (" + DEMAND_PATTERN_SQL + "), "
    "len AS (SELECT sku_forecast, count(*) AS n FROM (" + WEEKLY_SERIES_SQL + ") GROUP BY 1), "
    "ch AS (SELECT pt.sku_forecast, pattern, CASE WHEN pattern = 'intermittent' THEN 'croston' "
    "WHEN pattern = 'erratic' THEN 'moving_average' WHEN pattern = 'smooth' THEN 'exponential_smoothing' "
    "WHEN n >= 52 THEN 'exponential_smoothing' ELSE 'naive' END AS model_used FROM pt JOIN len USING (sku_forecast)), "
    "fc AS (SELECT 'naive' AS m, * FROM (" + FORECAST_NAIVE_SQL + ") UNION ALL "
    "SELECT 'moving_average', * FROM (" + FORECAST_MOVING_AVERAGE_SQL + ") UNION ALL "
    "SELECT 'croston', * FROM (" + FORECAST_CROSTON_SQL + ") UNION ALL "
    "SELECT 'exponential_smoothing', * EXCLUDE (model_used) FROM (" + FORECAST_HOLT_WINTERS_SQL + ")), "
    "pick AS (SELECT fc.sku_forecast, fc.step, fc.period, fc.forecast, ch.model_used, ch.pattern FROM fc "
    "JOIN ch ON fc.sku_forecast = ch.sku_forecast AND fc.m = ch.model_used), "
    "sg AS (SELECT *, stddev_pop(forecast) OVER (PARTITION BY sku_forecast) AS sigma FROM pick) "
    "SELECT sku_forecast, step, period, forecast, greatest(0.0, forecast - 1.96 * sigma) AS lower_bound, "
    "forecast + 1.96 * sigma AS upper_bound, model_used, pattern, 0.95 AS confidence_level, "
    "CAST(NULL AS VARCHAR) AS error FROM sg"
)

PREDICTION_INTERVALS_SQL = ("SELECT sku_forecast, step, forecast, lower_bound, upper_bound, confidence_level FROM ("
                            + FORECAST_CATALOG_SQL + ")")
