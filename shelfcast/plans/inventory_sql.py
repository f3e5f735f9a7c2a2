"""Reference SQL (DuckDB dialect) for the inventory signals, over views named after the input tables.

Series are the weekly (sku_forecast, market_channel) series; the automatic
forecast is the list-fold form of the baselines; parameters come from the
exact channel row, else the SKU's all-channel row, else the defaults.
"""

from __future__ import annotations

from shelfcast.plans.evaluation_sql import AUTO_FORECAST_CTES, model_state_ctes
from shelfcast.plans.inventory import INVENTORY_PARAMS_CURRENT_SQL
from shelfcast.plans.sales import CLEAN_FACT_SQL, STANDARD_SIZE_SQL, trimmed
from shelfcast.plans.series import series_sql

PARAMS = ["current_on_hand", "on_order", "target_service_level", "safety_stock_multiplier",
          "minimum_order_quantity", "order_multiple", "lead_time_periods", "review_period"]
DEFAULTS = {"current_on_hand": "0.0", "on_order": "0.0", "target_service_level": "0.95",
            "safety_stock_multiplier": "1.0", "minimum_order_quantity": "0.0", "order_multiple": "1.0",
            "lead_time_periods": "4", "review_period": "1"}
Z_LEVELS = "(VALUES (0.80, 0.84), (0.85, 1.04), (0.90, 1.28), (0.95, 1.65), (0.99, 2.33), (0.999, 3.09))"

_SERIES = "WITH s AS (" + series_sql(["sku_forecast", "market_channel"]) + """),
packed AS (SELECT sku_forecast, market_channel, list(units ORDER BY period) AS y FROM s GROUP BY 1, 2),
tr AS (SELECT sku_forecast, market_channel, y AS t FROM packed)"""

_PICK = ", ".join(
    f"CASE WHEN e.sku_key IS NOT NULL THEN e.{c} WHEN g.sku_key IS NOT NULL THEN g.{c} ELSE {DEFAULTS[c]} END AS {c}"
    for c in PARAMS)

INVENTORY_FRAME_SQL = model_state_ctes(_SERIES) + AUTO_FORECAST_CTES + """,
prm AS (""" + INVENTORY_PARAMS_CURRENT_SQL + """),
dst AS (SELECT sku_forecast, market_channel, f, list_filter(t, lambda x: x >= 0) AS h FROM fc),
st AS (SELECT *, coalesce(list_avg(h), 0.0) AS mu, CASE WHEN len(h) > 1 THEN sqrt(list_var_pop(h)) ELSE 0.0 END
  AS sigma, list_avg(f[1:4]) AS ltd FROM dst),
rs AS (SELECT st.sku_forecast, st.market_channel, h, f, mu, sigma, ltd, """ + _PICK + """,
  e.sku_key IS NOT NULL OR g.sku_key IS NOT NULL AS has_parameters FROM st
  LEFT JOIN prm e ON e.sku_key = st.sku_forecast AND e.market_channel = st.market_channel
  LEFT JOIN prm g ON g.sku_key = st.sku_forecast AND g.market_channel IS NULL),
zz AS (SELECT *, (SELECT z FROM """ + Z_LEVELS + """ v(level, z)
  ORDER BY abs(level - target_service_level), level LIMIT 1) AS z FROM rs),
lv AS (SELECT *, z * sigma * sqrt(lead_time_periods) * safety_stock_multiplier AS safety_stock,
  current_on_hand + on_order AS pos FROM zz),
rp AS (SELECT *, ltd * lead_time_periods + safety_stock AS reorder_point FROM lv),
up AS (SELECT *, reorder_point + mu * review_period AS order_up_to_level,
  sigma * sqrt(lead_time_periods) AS den, ltd * lead_time_periods AS ltdem FROM rp),
rk AS (SELECT *, CASE WHEN den = 0 THEN CASE WHEN pos < ltdem THEN 1.0 ELSE 0.0 END
  ELSE least(1.0, greatest(0.0, 1.0 - 0.5 * (1.0 + sign((pos - ltdem) / den)
    * sqrt(1.0 - exp(-2.0 * ((pos - ltdem) / den) * ((pos - ltdem) / den) / pi()))))) END AS risk,
  CASE WHEN pos > reorder_point THEN 0.0 ELSE greatest(order_up_to_level - pos, minimum_order_quantity) END AS q
  FROM up)
SELECT sku_forecast, market_channel, mu AS mean_demand, sigma AS std_demand,
  CASE WHEN mu > 0 THEN sigma / mu ELSE 0.0 END AS cv_demand, coalesce(list_sum(h), 0.0) AS total_historical_units,
  len(list_filter(h, lambda x: x > 0)) AS periods_with_demand, len(h) AS total_periods,
  list_avg(f) AS forecast_mean, sqrt(list_var_pop(f)) AS forecast_std, ltd AS lead_time_demand, z,
  safety_stock, reorder_point, order_up_to_level, pos AS position,
  CASE WHEN order_multiple > 1 THEN ceil(q / order_multiple) * order_multiple ELSE q END AS suggested_order_quantity,
  100.0 * risk AS stockout_risk_percent, 1.0 - risk AS service_level_achieved,
  CASE WHEN mu > 0 THEN pos / mu ELSE 'inf'::DOUBLE END AS weeks_of_cover,
  CASE WHEN pos > 0 THEN 52.0 * mu / (pos / 2.0) ELSE 0.0 END AS turnover_rate,
  f, current_on_hand, on_order, minimum_order_quantity, order_multiple, has_parameters
FROM rk"""


def _columns(*names: str) -> str:
    return "SELECT sku_forecast, market_channel, " + ", ".join(names) + " FROM (" + INVENTORY_FRAME_SQL + ")"


INVENTORY_SIGNALS_SQL = _columns("safety_stock", "reorder_point", "order_up_to_level", "suggested_order_quantity",
                                 "stockout_risk_percent", "service_level_achieved", "weeks_of_cover", "turnover_rate")
DEMAND_STATISTICS_SQL = _columns("mean_demand", "std_demand", "cv_demand", "total_historical_units",
                                 "periods_with_demand", "total_periods", "forecast_mean", "forecast_std",
                                 "lead_time_demand")
SAFETY_STOCK_SQL = _columns("z", "safety_stock")
REORDER_LEVELS_SQL = _columns("reorder_point", "order_up_to_level")
SUGGESTED_ORDERS_SQL = _columns("position", "suggested_order_quantity")
STOCKOUT_RISK_SQL = _columns("stockout_risk_percent", "service_level_achieved")
COVER_AND_TURNOVER_SQL = _columns("weeks_of_cover", "turnover_rate")


def _order(pos: str) -> str:
    """The suggested-order rule at stock position ``pos``."""
    raw = f"greatest(order_up_to_level - ({pos}), minimum_order_quantity)"
    return (f"CASE WHEN ({pos}) > reorder_point THEN 0.0 WHEN order_multiple > 1 "
            f"THEN ceil({raw} / order_multiple) * order_multiple ELSE {raw} END")


# Period-by-period plan: a recursive walk over the 13 forecast steps of every series.
ORDER_SCHEDULE_SQL = """WITH RECURSIVE fr AS (""" + INVENTORY_FRAME_SQL + """),
walk(sku_forecast, market_channel, step, inv, oo) AS (
  SELECT sku_forecast, market_channel, 1, current_on_hand, on_order FROM fr
  UNION ALL
  SELECT w.sku_forecast, w.market_channel, w.step + 1,
    greatest(0.0, CASE WHEN w.inv + w.oo <= fr.reorder_point THEN w.inv + """ + _order("w.inv + w.oo") + """
                      ELSE w.inv END - fr.f[w.step]),
    CASE WHEN w.inv + w.oo <= fr.reorder_point THEN 0.0 ELSE w.oo END
  FROM walk w JOIN fr ON fr.sku_forecast = w.sku_forecast AND fr.market_channel IS NOT DISTINCT FROM w.market_channel
  WHERE w.step < 13)
SELECT w.sku_forecast, w.market_channel, CAST(w.step AS INT) AS step, fr.f[w.step] AS forecast_demand,
  w.inv AS inventory_before, w.oo AS on_order_before, """ + _order("w.inv + w.oo") + """ AS order_quantity,
  w.inv + """ + _order("w.inv + w.oo") + """ AS inventory_after, w.oo + """ + _order("w.inv + w.oo") + """ AS on_order_after
FROM walk w JOIN fr ON fr.sku_forecast = w.sku_forecast AND fr.market_channel IS NOT DISTINCT FROM w.market_channel"""

REPLENISHMENT_EXCEPTIONS_SQL = "SELECT * FROM (" + _columns(
    "position", "safety_stock", "weeks_of_cover", "suggested_order_quantity",
    "round(position, 6) < round(safety_stock, 6) AS below_safety_stock",
    "weeks_of_cover = 'inf'::DOUBLE OR round(weeks_of_cover, 6) > 52 AS excess_cover",
    "has_parameters") + ") WHERE below_safety_stock OR excess_cover"

# Largest remainders: each size's exact part rounded down, then one unit each by remainder and name.
SIZE_ORDER_PLAN_SQL = "WITH ord AS (" + ORDER_SCHEDULE_SQL + "), sold AS (SELECT sku_forecast, market_channel, " + STANDARD_SIZE_SQL.format(
    t=trimmed("sku_size")) + " AS size, sum(units) AS sold FROM (" + CLEAN_FACT_SQL + """) GROUP BY ALL),
tot AS (SELECT *, sum(sold) OVER (PARTITION BY sku_forecast, market_channel) AS all_sold FROM sold),
pt AS (SELECT o.sku_forecast, o.market_channel, o.step, size, CAST(ceil(round(order_quantity, 6)) AS BIGINT) AS total_units,
  round(ceil(round(order_quantity, 6)) * sold / all_sold, 6) AS part FROM ord o JOIN tot t
  ON t.sku_forecast = o.sku_forecast AND t.market_channel IS NOT DISTINCT FROM o.market_channel),
rk AS (SELECT *, row_number() OVER (PARTITION BY sku_forecast, market_channel, step
    ORDER BY round(part - floor(part), 6) DESC, size) AS place,
  total_units - sum(floor(part)) OVER (PARTITION BY sku_forecast, market_channel, step) AS spare FROM pt)
SELECT sku_forecast, market_channel, step, size, units, total_units FROM (
  SELECT *, CAST(floor(part) + CASE WHEN place <= spare THEN 1 ELSE 0 END AS BIGINT) AS units FROM rk) WHERE units > 0"""
