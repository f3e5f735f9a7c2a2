"""Baseline forecasting models as expressions from a packed history to a forecast array.

A series is packed once as ``y array<double>`` (units in period order). Each
model maps ``y`` to ``array<double>`` of ``H`` steps, so holdouts and rolling
backtests reuse the same expressions on slices of ``y``. Recurrences (Croston,
exponential smoothing, Holt-Winters) are ``aggregate`` folds over the array,
which keeps the whole catalogue in one JVM stage with no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.arrays import (
    arr_mean,
    arr_pop_std,
    arr_sum,
    dlit,
    empty_doubles,
    head,
    let,
    non_null,
    repeat,
    smooth,
    tail,
)

# Baseline models in their tie-break order.
BASELINE_MODELS = ["naive", "seasonal_naive", "moving_average", "croston", "exponential_smoothing"]


@dataclass(frozen=True)
class ModelParams:
    season_length: int = 52
    window: int = 4
    croston_alpha: float = 0.1
    alpha: float = 0.3
    beta: float = 0.1
    gamma: float = 0.1


DEFAULTS = ModelParams()


def _hcol(h: Column | int) -> Column:
    return h if isinstance(h, Column) else F.lit(h)


def naive(y: Column, h: Column | int) -> Column:
    """Repeat the last non-null value, or 0 when every value is null."""
    last = F.coalesce(F.try_element_at(non_null(y), F.lit(-1)), dlit(0.0))
    return repeat(last, _hcol(h))


def seasonal_naive(y: Column, h: Column | int, m: int = 52) -> Column:
    """Cycle through the last ``m`` values: f[h] = y[n - m + (h - 1) mod m]."""
    n = F.size(y)
    steps = F.sequence(F.lit(1), F.greatest(_hcol(h), F.lit(1)))
    return F.slice(
        F.transform(steps, lambda k: F.get(y, n - F.lit(m) + F.pmod(k - 1, F.lit(m))).cast("double")),
        1, _hcol(h))


def moving_average(y: Column, h: Column | int, w: int = 4) -> Column:
    """Repeat the mean of the last ``w`` values."""
    return repeat(arr_mean(F.slice(y, -w, w)), _hcol(h))


def croston_level(y: Column, alpha: float = 0.1) -> Column:
    """Croston's smoothed demand size over smoothed gap between demands.

    Sizes are the positive values; gaps are the distances between their
    positions, preceded by the first position when it is not 0. Each is
    smoothed from its own mean; no gaps means a gap of ``n``; no demand gives 0.
    """
    n = F.size(y)
    positions = F.filter(
        F.transform(y, lambda x, i: F.when(x > 0, i).otherwise(F.lit(-1))), lambda i: i >= 0)
    sizes = F.filter(y, lambda x: x > 0)

    def from_positions(pos: Column) -> Column:
        k = F.size(pos)
        diffs = F.zip_with(tail(pos, 1), head(pos, k - 1), lambda a, b: (a - b).cast("double"))
        first = F.get(pos, 0)
        gaps = F.concat(F.when(first > 0, F.array(first.cast("double"))).otherwise(empty_doubles()), diffs)
        return let(gaps, lambda gp: F.when(F.size(gp) == 0, n.cast("double")).otherwise(
            smooth(arr_mean(gp), tail(gp, 1), alpha)))

    def from_sizes(sz: Column) -> Column:
        size_level = smooth(arr_mean(sz), tail(sz, 1), alpha)
        return F.when(F.size(sz) == 0, dlit(0.0)).otherwise(size_level / let(positions, from_positions))

    return let(sizes, from_sizes)


def croston(y: Column, h: Column | int, alpha: float = 0.1) -> Column:
    return repeat(croston_level(y, alpha), _hcol(h))


def ses_level(y: Column, alpha: float = 0.3) -> Column:
    """Simple exponential smoothing level started at the first value (nulls dropped)."""
    yy = non_null(y)
    return F.when(F.size(yy) == 0, dlit(0.0)).otherwise(smooth(F.get(yy, 0), tail(yy, 1), alpha))


def ses(y: Column, h: Column | int, alpha: float = 0.3) -> Column:
    """Flat simple-smoothing forecast floored at 0."""
    return repeat(F.greatest(dlit(0.0), ses_level(y, alpha)), _hcol(h))


def holt_winters(y: Column, h: Column | int, p: ModelParams = DEFAULTS) -> Column:
    """Additive Holt-Winters with level, trend and season of length ``m``.

    Falls back to :func:`ses` when fewer than two seasons are available.
    The seasonal state is kept as a ring so each step costs a slice and a
    concat rather than a rewrite through a lambda. The forecast reads season
    index ``(h - 1) mod m`` whatever the history length, as the model has
    always done.
    """
    m, a, b, g = p.season_length, p.alpha, p.beta, p.gamma
    hh = _hcol(h)

    def fit(yy: Column) -> Column:
        n = F.size(yy)

        def with_level(level0: Column) -> Column:
            trend0 = (arr_mean(F.slice(yy, m + 1, m)) - level0) / dlit(m)
            season0 = F.transform(
                F.sequence(F.lit(0), F.lit(m - 1)),
                lambda j: arr_mean(F.filter(yy, lambda x, i: F.pmod(i, F.lit(m)) == j)) - level0)
            init = F.struct(level0.alias("L"), trend0.alias("T"), season0.alias("S"))

            def step(st: Column, x: Column) -> Column:
                s_j = F.get(st["S"], 0)
                return let(dlit(a) * (x - s_j) + dlit(1 - a) * (st["L"] + st["T"]), lambda new_level: F.struct(
                    new_level.alias("L"),
                    (dlit(b) * (new_level - st["L"]) + dlit(1 - b) * st["T"]).alias("T"),
                    F.concat(F.slice(st["S"], 2, m - 1),
                             F.array(dlit(g) * (x - new_level) + dlit(1 - g) * s_j)).alias("S")))

            offset = F.pmod(n, F.lit(m))
            return let(F.aggregate(tail(yy, m), init, step), lambda fin: F.transform(
                F.sequence(F.lit(1), F.greatest(hh, F.lit(1))),
                lambda k: F.greatest(dlit(0.0), fin["L"] + k.cast("double") * fin["T"]
                                     + F.get(fin["S"], F.pmod(k - 1 - offset, F.lit(m))))))

        seasonal = F.slice(let(arr_mean(F.slice(yy, 1, m)), with_level), 1, hh)
        return F.when(n < 2 * m, ses(yy, hh, a)).otherwise(seasonal)

    return let(non_null(y), fit)


def model_forecast(name: str, y: Column, h: Column | int, p: ModelParams = DEFAULTS) -> tuple[Column, Column]:
    """(forecast array, error text) of one named baseline model on ``y``."""
    n = F.size(y)
    if name == "naive":
        return naive(y, h), F.when(n < 1, F.lit("naive needs at least 1 period"))
    if name == "seasonal_naive":
        m = p.season_length
        return seasonal_naive(y, h, m), F.when(n < m, F.lit(f"seasonal_naive needs at least {m} periods"))
    if name == "moving_average":
        w = p.window
        return moving_average(y, h, w), F.when(n < w, F.lit(f"moving_average needs at least {w} periods"))
    if name == "croston":
        return croston(y, h, p.croston_alpha), F.when(n < 1, F.lit("croston needs at least 1 period"))
    if name == "exponential_smoothing":
        return holt_winters(y, h, p), F.lit(None).cast("string")
    raise ValueError(f"unknown baseline model {name!r}")


def model_forecast_by_name(model: Column, y: Column, h: Column | int, p: ModelParams = DEFAULTS) -> Column:
    """Struct(forecast, error) for a model name held in a column; unknown names give an error."""
    out = None
    for name in BASELINE_MODELS:
        fc, err = model_forecast(name, y, h, p)
        value = F.struct(F.when(err.isNull(), fc).alias("forecast"), err.alias("error"))
        out = F.when(model == name, value) if out is None else out.when(model == name, value)
    unknown = F.struct(F.lit(None).cast("array<double>").alias("forecast"),
                       F.concat(F.lit("unknown model "), F.coalesce(model, F.lit("null"))).alias("error"))
    return out.otherwise(unknown)


# ---------------------------------------------------------------- patterns

def pattern_stats(y: Column) -> Column:
    """Struct(mean, std, cv, intermittency, pattern) of a history, nulls ignored.

    CV is population deviation over mean (0 unless the mean is positive).
    First match wins: empty, intermittent (zero share > 0.5), erratic
    (CV > 1.0), smooth (CV < 0.2), else regular.
    """
    yy = non_null(y)
    cnt = F.size(yy).cast("double")
    mean = arr_mean(yy)
    std = arr_pop_std(yy)
    return F.transform(F.array(F.struct(mean.alias("mean"), std.alias("std"))), lambda s: F.struct(
        s["mean"].alias("mean"),
        s["std"].alias("std"),
        F.when(s["mean"] > 0, s["std"] / s["mean"]).otherwise(dlit(0.0)).alias("cv"),
        F.try_divide(F.size(F.filter(yy, lambda x: x == 0)).cast("double"), cnt).alias("intermittency"),
    ))[0]


def classify(stats: Column, count: Column) -> Column:
    return (
        F.when(count == 0, F.lit("empty"))
        .when(stats["intermittency"] > 0.5, F.lit("intermittent"))
        .when(stats["cv"] > 1.0, F.lit("erratic"))
        .when(stats["cv"] < 0.2, F.lit("smooth"))
        .otherwise(F.lit("regular"))
    )


def pattern_of(y: Column) -> Column:
    """Struct(mean, std, cv, intermittency, pattern)."""
    st = pattern_stats(y)
    return F.transform(F.array(st), lambda s: F.struct(
        s["mean"].alias("mean"), s["std"].alias("std"), s["cv"].alias("cv"),
        s["intermittency"].alias("intermittency"),
        classify(s, F.size(non_null(y))).alias("pattern")))[0]


def select_model(pattern: Column, n: Column, min_periods_for_smoothing: int = 52) -> Column:
    """Baseline model for a demand pattern and history length."""
    return (
        F.when(pattern == "intermittent", F.lit("croston"))
        .when(pattern == "erratic", F.lit("moving_average"))
        .when(pattern == "smooth", F.lit("exponential_smoothing"))
        .when(n >= min_periods_for_smoothing, F.lit("exponential_smoothing"))
        .otherwise(F.lit("naive"))
    )


def auto_forecast(y: Column, h: Column | int, p: ModelParams = DEFAULTS) -> Column:
    """Struct(pattern, model_used, forecast, error): pattern-driven model choice and its run."""
    pat = pattern_of(y)["pattern"]
    return F.transform(F.array(pat), lambda pt: F.transform(
        F.array(select_model(pt, F.size(y))), lambda mdl: F.transform(
            F.array(model_forecast_by_name(mdl, y, h, p)), lambda r: F.struct(
                pt.alias("pattern"),
                mdl.alias("model_used"),
                r["forecast"].alias("forecast"),
                r["error"].alias("error"),
            ))[0])[0])[0]


# ---------------------------------------------------------------- intervals

def z_value(confidence_level: float) -> float:
    """1.96 at exactly 0.95, otherwise 2.58."""
    return 1.96 if confidence_level == 0.95 else 2.58


def interval_sigma(forecast: Column) -> Column:
    """Population deviation of the forecast steps, 1.0 for a single step."""
    return F.when(F.size(forecast) == 1, dlit(1.0)).otherwise(arr_pop_std(forecast))


def bounds(forecast: Column, confidence_level: float = 0.95) -> tuple[Column, Column]:
    """(lower array, upper array): forecast -/+ z sigma, the lower floored at 0."""
    z = dlit(z_value(confidence_level))
    return (
        F.transform(F.array(interval_sigma(forecast)), lambda s: F.transform(
            forecast, lambda f: F.greatest(dlit(0.0), f - z * s)))[0],
        F.transform(F.array(interval_sigma(forecast)), lambda s: F.transform(
            forecast, lambda f: f + z * s))[0],
    )


__all__ = [
    "BASELINE_MODELS", "ModelParams", "DEFAULTS", "naive", "seasonal_naive", "moving_average",
    "croston", "croston_level", "ses", "ses_level", "holt_winters", "model_forecast",
    "model_forecast_by_name", "pattern_of", "select_model", "auto_forecast", "bounds",
    "interval_sigma", "z_value", "arr_sum",
]
