"""Reference SQL (DuckDB dialect) for holdout scoring, over views named after the input tables.

Each series is packed as a list ``y`` in period order; the training part is
all but its last 13 values and the baselines run on it as list folds.
"""

from __future__ import annotations

from shelfcast.plans.evaluation import BACKTEST_WINDOWS_SQL
from shelfcast.plans.forecasting import CHANGE_POINTS_SQL, DEMAND_PATTERN_SQL, FORECAST_CATALOG_SQL
from shelfcast.plans.series import WEEKLY_SERIES_SQL

TEST = 13
_A = "0.3::DOUBLE"
_SES = f"greatest(0.0, list_reduce(t[2:], lambda v, x: {_A} * x + 0.7::DOUBLE * v, t[1]))"


def _steps(expr: str) -> str:
    """A list of 13 forecasts from a per-series expression over the training list ``t``."""
    return f"list_transform(range(1, {TEST + 1}), lambda h: {expr})"


_CROSTON_POS = "list_filter(list_transform(range(len(t)), lambda i: CASE WHEN t[i + 1] > 0 THEN i ELSE -1 END), lambda i: i >= 0)"

MODEL_LISTS = {
    "naive": _steps("t[len(t)]"),
    "seasonal_naive": _steps("t[len(t) - 52 + ((h - 1) % 52) + 1]"),
    "moving_average": _steps("list_avg(t[len(t) - 3:])"),
    "croston": _steps("cr"),
    "exponential_smoothing": "CASE WHEN len(t) >= 104 THEN hw ELSE " + _steps(_SES) + " END",
}
MODEL_NEEDS = {"naive": 1, "seasonal_naive": 52, "moving_average": 4, "croston": 1, "exponential_smoothing": 0}

_SERIES = "WITH s AS (" + WEEKLY_SERIES_SQL + """),
packed AS (SELECT sku_forecast, list(units ORDER BY period) AS y, min(period) AS first_period FROM s GROUP BY 1),"""


def model_state_ctes(training: str) -> str:
    """CTEs ``cp`` .. ``pk`` adding Croston and Holt-Winters state to the training lists of ``tr``."""
    return training + f""",
cp AS (SELECT *, list_filter(t, lambda x: x > 0) AS sizes, {_CROSTON_POS} AS pos FROM tr),
cg AS (SELECT *, CAST((CASE WHEN len(pos) > 0 AND pos[1] > 0 THEN [pos[1]] ELSE [] END)
  || list_transform(range(1, len(pos)), lambda k: pos[k + 1] - pos[k]) AS DOUBLE[]) AS gaps FROM cp),
cr AS (SELECT *, CASE WHEN len(sizes) = 0 THEN 0.0 ELSE
  list_reduce(sizes[2:], lambda v, x: 0.1::DOUBLE * x + 0.9::DOUBLE * v, list_avg(sizes))
  / CASE WHEN len(gaps) = 0 THEN CAST(len(t) AS DOUBLE)
         ELSE list_reduce(gaps[2:], lambda v, x: 0.1::DOUBLE * x + 0.9::DOUBLE * v, list_avg(gaps)) END END AS cr
  FROM cg),
hi AS (SELECT *, list_avg(t[1:52]) AS l0 FROM cr),
hs AS (SELECT *, (list_avg(t[53:104]) - l0) / 52.0 AS t0,
  list_transform(range(52), lambda j: list_avg(list_filter(t, lambda x, k: (k - 1) % 52 = j)) - l0) AS s0 FROM hi),
hf AS (SELECT *, CASE WHEN len(t) >= 104 THEN list_reduce(t[53:], lambda st, x: {{
    'L': {_A} * (x - st.S[1]) + 0.7::DOUBLE * (st.L + st.T),
    'T': 0.1::DOUBLE * (({_A} * (x - st.S[1]) + 0.7::DOUBLE * (st.L + st.T)) - st.L) + 0.9::DOUBLE * st.T,
    'S': list_concat(st.S[2:], [0.1::DOUBLE * (x - ({_A} * (x - st.S[1]) + 0.7::DOUBLE * (st.L + st.T)))
                                + 0.9::DOUBLE * st.S[1]])}}, {{'L': l0, 'T': t0, 'S': s0}}) END AS fin FROM hs),
pk AS (SELECT *, CASE WHEN len(t) >= 104 THEN list_transform(range(1, {TEST + 1}), lambda h:
  greatest(0.0, fin.L + h * fin.T + fin.S[((h - 1 - len(t) % 52) % 52 + 52) % 52 + 1])) END AS hw FROM hf)"""


_PACKED = model_state_ctes(_SERIES + f"""
tr AS (SELECT sku_forecast, y[1:len(y) - {TEST}] AS t, y[len(y) - {TEST - 1}:] AS act FROM packed
       WHERE len(y) > {TEST})""")


def _scores(fc: str) -> str:
    """mape, smape and rmse of forecast list ``fc`` against ``act``."""
    pairs = f"list_zip(act, {fc})"
    mape = (f"100 * list_avg(list_transform({pairs}, lambda p: CASE WHEN p[1] = 0 THEN abs(p[2]) "
            "ELSE abs((p[1] - p[2]) / p[1]) END))")
    smape = (f"100 * list_avg(list_transform({pairs}, lambda p: CASE WHEN abs(p[1]) + abs(p[2]) = 0 THEN 0.0 "
             "ELSE 2 * abs(p[1] - p[2]) / (abs(p[1]) + abs(p[2])) END))")
    rmse = f"sqrt(list_avg(list_transform({pairs}, lambda p: (p[1] - p[2]) * (p[1] - p[2]))))"
    return f"{mape} AS mape, {smape} AS smape, {rmse} AS rmse"


def _baseline_scores(model: str) -> str:
    """Scores of one baseline on the training part; +infinity where it needs more history."""
    need = MODEL_NEEDS[model]
    fc = MODEL_LISTS[model] if need <= 1 else f"CASE WHEN len(t) >= {need} THEN {MODEL_LISTS[model]} END"
    guarded = ", ".join(f"CASE WHEN len(t) >= {need} THEN {m} ELSE 'inf'::DOUBLE END AS {m}"
                        for m in ("mape", "smape", "rmse"))
    return f"SELECT sku_forecast, '{model}' AS model, {guarded} FROM (SELECT sku_forecast, t, {_scores(fc)} FROM pk)"


EVALUATE_BASELINES_SQL = _PACKED + " " + " UNION ALL ".join(_baseline_scores(m) for m in MODEL_LISTS)

BEST_MODEL_SQL = ("WITH e AS (" + EVALUATE_BASELINES_SQL + "), o AS (SELECT *, CASE model "
                  + " ".join(f"WHEN '{m}' THEN {i}" for i, m in enumerate(MODEL_LISTS))
                  + " END AS rank FROM e WHERE isfinite(mape)) "
                  "SELECT sku_forecast, arg_min(model, (mape, rank)) AS best_model, min(mape) AS mape FROM o GROUP BY 1")


def _pattern() -> str:
    mean = "list_avg(t)"
    cv = f"CASE WHEN {mean} > 0 THEN sqrt(list_var_pop(t)) / {mean} ELSE 0.0 END"
    inter = "CAST(len(list_filter(t, lambda x: x = 0)) AS DOUBLE) / len(t)"
    return (f"CASE WHEN len(t) = 0 THEN 'empty' WHEN {inter} > 0.5 THEN 'intermittent' WHEN {cv} > 1.0 THEN 'erratic' "
            f"WHEN {cv} < 0.2 THEN 'smooth' ELSE 'regular' END")


AUTO_FORECAST_CTES = f""",
pa AS (SELECT *, {_pattern()} AS pattern FROM pk),
ch AS (SELECT *, CASE WHEN pattern = 'intermittent' THEN 'croston' WHEN pattern = 'erratic' THEN 'moving_average'
  WHEN pattern = 'smooth' OR len(t) >= 52 THEN 'exponential_smoothing' ELSE 'naive' END AS model_used FROM pa),
fc AS (SELECT *, CASE model_used WHEN 'croston' THEN {MODEL_LISTS['croston']}
  WHEN 'moving_average' THEN {MODEL_LISTS['moving_average']}
  WHEN 'exponential_smoothing' THEN {MODEL_LISTS['exponential_smoothing']} ELSE {MODEL_LISTS['naive']} END AS f FROM ch)"""

HOLDOUT_METRICS_SQL = _PACKED + AUTO_FORECAST_CTES + f"""
SELECT sku_forecast, model_used, {_scores('f')} FROM fc"""

# Sliding windows: 52 training periods, 13 test periods, a new window every 4 periods.
_WINDOWS = model_state_ctes(_SERIES + """
tr AS (SELECT sku_forecast, first_period, start,
  row_number() OVER (PARTITION BY sku_forecast ORDER BY start) - 1 AS win,
  y[start + 1:start + 52] AS t, y[start + 53:start + 65] AS act
  FROM (SELECT *, unnest(range(0, len(y) - 65 + 1, 4)) AS start FROM packed WHERE len(y) >= 65))""")

ROLLING_BACKTEST_SQL = _WINDOWS + AUTO_FORECAST_CTES + """
SELECT sku_forecast, CAST(win AS INT) AS "window", CAST(step AS INT) AS step,
  CAST(first_period + CAST(7 * (start + 52 + step - 1) AS INTEGER) AS DATE) AS period,
  act[step] AS actual, f[step] AS forecast, model_used
FROM fc, range(1, 14) r(step)"""

_PAIRS = "list_zip(act, f)"
WINDOW_ERRORS_SQL = _WINDOWS + AUTO_FORECAST_CTES + f""",
m AS (SELECT sku_forecast, win, act, f,
  list_transform({_PAIRS}, lambda p: p[1] - p[2]) AS e, list_sum(act) AS total FROM fc)
SELECT sku_forecast, CAST(win AS INT) AS "window",
  100 * list_avg(list_transform({_PAIRS}, lambda p: abs(p[1] - p[2]) / greatest(p[1], 1e-8))) AS mape,
  100 * list_avg(list_transform({_PAIRS}, lambda p: 2 * abs(p[1] - p[2]) / (abs(p[1]) + abs(p[2]) + 1e-8))) AS smape,
  sqrt(list_avg(list_transform(e, lambda x: x * x))) AS rmse,
  list_avg(list_transform(e, lambda x: abs(x))) AS mae,
  CASE WHEN total > 0 THEN 100 * list_sum(list_transform({_PAIRS},
    lambda p: (p[1] / total) * abs(p[1] - p[2]) / greatest(p[1], 1e-8))) ELSE 0.0 END AS wmape,
  list_avg(e) AS bias,
  CASE WHEN len(act) = 1 THEN list_avg(list_transform(e, lambda x: abs(x)))
       WHEN list_avg(list_transform(range(1, len(act)), lambda k: abs(act[k + 1] - act[k]))) = 0 THEN 'inf'::DOUBLE
       ELSE list_avg(list_transform(e, lambda x: abs(x)))
            / list_avg(list_transform(range(1, len(act)), lambda k: abs(act[k + 1] - act[k]))) END AS theil_u,
  CAST(len(act) AS BIGINT) AS count
FROM m"""

METRICS = ["mape", "smape", "rmse", "mae", "wmape", "bias", "theil_u"]


def _finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


SERIES_ACCURACY_SQL = "WITH we AS (" + WINDOW_ERRORS_SQL + "), lg AS (" + " UNION ALL ".join(
    f"SELECT sku_forecast, \"window\", count, '{m}' AS metric, {m} AS value FROM we" for m in METRICS) + """),
st AS (SELECT sku_forecast, metric, avg(value) AS mean, stddev_pop(value) AS std, min(value) AS mn,
  max(value) AS mx, median(value) AS md FROM lg GROUP BY 1, 2),
ct AS (SELECT sku_forecast, count(*) AS successful_windows, sum(count) AS total_count FROM we GROUP BY 1),
lw AS (SELECT sku_forecast, count(*) AS total_windows FROM (""" + BACKTEST_WINDOWS_SQL + """) GROUP BY 1)
SELECT sku_forecast, metric, """ + ", ".join(
    [_finite("mean") + " AS mean", _finite("std") + " AS std", _finite("mn") + " AS min",
     _finite("mx") + " AS max", _finite("md") + " AS median"]) + """,
  total_windows, successful_windows, CAST(total_count AS BIGINT) AS total_count
FROM st JOIN ct USING (sku_forecast) JOIN lw USING (sku_forecast)"""

OVERALL_ACCURACY_SQL = "WITH sa AS (" + SERIES_ACCURACY_SQL + "), lg AS (" + " UNION ALL ".join(
    f"SELECT metric, metric || '_{s}' AS statistic, {s} AS value FROM sa"
    for s in ("mean", "std", "min", "max", "median")) + """),
st AS (SELECT metric, statistic, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS mn,
  max(value) AS mx, median(value) AS md FROM lg GROUP BY 1, 2)
SELECT metric, statistic, """ + ", ".join(
    [_finite("mean") + " AS mean", _finite("std") + " AS std", _finite("mn") + " AS min",
     _finite("mx") + " AS max", _finite("md") + " AS median"]) + " FROM st"

ACCURACY_BY_PATTERN_SQL = ("WITH sa AS (" + SERIES_ACCURACY_SQL + "), pt AS (" + DEMAND_PATTERN_SQL + """),
ps AS (SELECT sku_forecast, any_value(successful_windows) AS windows,
  max(CASE WHEN metric = 'wmape' THEN mean END) AS wmape, max(CASE WHEN metric = 'smape' THEN mean END) AS smape,
  max(CASE WHEN metric = 'bias' THEN mean END) AS bias FROM sa GROUP BY 1),
g AS (SELECT pattern, count(*) AS series, CAST(sum(windows) AS BIGINT) AS windows,
  avg(""" + _finite("wmape") + ") AS mw, median(" + _finite("wmape") + ") AS dw, avg(" + _finite("smape")
    + ") AS ms, avg(" + _finite("bias") + """) AS mb FROM ps JOIN pt USING (sku_forecast) GROUP BY 1)
SELECT pattern, series, windows, """ + _finite("mw") + " AS mean_wmape, " + _finite("dw") + " AS median_wmape, "
    + _finite("ms") + " AS mean_smape, " + _finite("mb") + " AS mean_bias FROM g")

SELECT_MODEL_SQL = ("WITH pt AS (" + DEMAND_PATTERN_SQL + "), len AS (SELECT sku_forecast, count(*) AS n FROM ("
                    + WEEKLY_SERIES_SQL + ") GROUP BY 1) "
                    "SELECT sku_forecast, CAST(n AS INT) AS n, pattern, CASE WHEN pattern = 'intermittent' THEN 'croston' "
                    "WHEN pattern = 'erratic' THEN 'moving_average' WHEN pattern = 'smooth' THEN 'exponential_smoothing' "
                    "WHEN n >= 52 THEN 'exponential_smoothing' ELSE 'naive' END AS model "
                    "FROM pt JOIN len USING (sku_forecast)")

CHANGE_UPLIFT_SQL = ("WITH fcst AS (" + FORECAST_CATALOG_SQL + "), cpt AS (" + CHANGE_POINTS_SQL + "), "
                     "hist AS (SELECT sku_forecast, list(units ORDER BY period) AS y FROM (" + WEEKLY_SERIES_SQL
                     + ") GROUP BY 1), "
                     "flag AS (SELECT sku_forecast, sku_forecast IN (SELECT sku_forecast FROM cpt) "
                     "AND coalesce(list_median(y[1:len(y) // 2]), 0) <> 0 AS uplifted FROM hist) "
                     "SELECT sku_forecast, step, CASE WHEN uplifted THEN greatest(0.0, 1.1 * forecast) ELSE forecast END "
                     "AS forecast, uplifted FROM fcst JOIN flag USING (sku_forecast)")

_ROLLUPS = "WITH s AS (" + WEEKLY_SERIES_SQL + """),
ps AS (SELECT split_part(sku_forecast, '-', 1) AS sku_parent,
  coalesce(string_split(sku_forecast, '-')[2], '') AS style_part, period, units FROM s),
lv AS (SELECT 'parent' AS level, sku_parent, NULL::VARCHAR AS sku_style, period, sum(units) AS units FROM ps GROUP BY 2, 4
  UNION ALL SELECT 'parent_style', sku_parent, style_part, period, sum(units) FROM ps GROUP BY 2, 3, 4),
tr AS (SELECT level, sku_parent, sku_style, list(units ORDER BY period) AS t, max(period) AS last_period
  FROM lv GROUP BY 1, 2, 3)"""

HIERARCHY_FORECAST_SQL = model_state_ctes(_ROLLUPS) + AUTO_FORECAST_CTES + """,
sg AS (SELECT *, sqrt(list_var_pop(f)) AS sigma FROM fc)
SELECT level, sku_parent, sku_style, CAST(step AS INT) AS step,
  CAST(last_period + CAST(7 * step AS INTEGER) AS DATE) AS period, f[step] AS forecast,
  greatest(0.0, f[step] - 1.96 * sigma) AS lower_bound, f[step] + 1.96 * sigma AS upper_bound, model_used
FROM sg, range(1, 14) q(step)"""
