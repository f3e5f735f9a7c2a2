"""Forecast tables for whole catalogues of packed series.

Input is a packed series table ``(keys, first_period, last_period, n, y)``.
Model choice, the model run, and the intervals are one projection over each
row; ``posexplode`` turns the forecast arrays into step rows. No shuffle is
added beyond the one that packed the series, and no Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import models as M
from shelfcast.functions.arrays import arr_mean, arr_pop_std, let
from shelfcast.operators.series import future_period, period_at


def _explode_steps(df: DataFrame, keys: list[str], arrays: dict[str, str], freq: str,
                   keep: list[str], horizon: Column | int) -> DataFrame:
    """One row per series and step from parallel forecast arrays (null arrays give null values)."""
    h = horizon if isinstance(horizon, Column) else F.lit(horizon)
    steps = F.sequence(F.lit(1), F.greatest(h, F.lit(1)))
    zipped = F.arrays_zip(steps.alias("step"), *[F.col(src).alias(dst) for dst, src in arrays.items()])
    out = df.select(*keys, "last_period", *keep, F.explode(zipped).alias("_z"))
    return out.select(
        *keys,
        F.col("_z.step").cast("int").alias("step"),
        future_period(F.col("last_period"), F.col("_z.step"), freq).alias("period"),
        *[F.col(f"_z.{dst}").alias(dst) for dst in arrays],
        *keep,
    )


def auto_forecast(packed: DataFrame, keys: list[str], horizon: int = 13, confidence_level: float = 0.95,
                  freq: str = "W", params: M.ModelParams = M.DEFAULTS) -> DataFrame:
    """Pattern-chosen baseline forecast with intervals for every series.

    A series whose chosen model cannot run keeps its rows with null values and
    an error text; other series are unaffected.
    """
    res = packed.withColumn("_a", M.auto_forecast(F.col("y"), horizon, params))
    res = res.withColumn("_f", F.col("_a.forecast"))
    lo, hi = M.bounds(F.col("_f"), confidence_level)
    res = res.select(*keys, "last_period", "_f", lo.alias("_lo"), hi.alias("_hi"),
                     F.col("_a.model_used").alias("model_used"), F.col("_a.pattern").alias("pattern"),
                     F.col("_a.error").alias("error"))
    out = _explode_steps(res, keys, {"forecast": "_f", "lower_bound": "_lo", "upper_bound": "_hi"}, freq,
                         ["model_used", "pattern", "error"], horizon)
    return out.withColumn("confidence_level", F.lit(float(confidence_level))).select(
        *keys, "step", "period", "forecast", "lower_bound", "upper_bound", "model_used", "pattern",
        "confidence_level", "error")


def named_forecast(packed: DataFrame, keys: list[str], model: str, horizon: int = 13, freq: str = "W",
                   params: M.ModelParams = M.DEFAULTS, drop_failed: bool = True) -> DataFrame:
    """One baseline model for every series; series it cannot run on give no rows."""
    fc, err = M.model_forecast(model, F.col("y"), horizon, params)
    res = packed.select(*keys, "last_period", fc.alias("_f"), err.alias("error"))
    if drop_failed:
        res = res.filter(F.col("error").isNull())
    out = _explode_steps(res, keys, {"forecast": "_f"}, freq, [], horizon)
    return out.select(*keys, "step", "period", "forecast")


def add_intervals(forecasts: DataFrame, keys: list[str], confidence_level: float = 0.95) -> DataFrame:
    """Bounds from the spread of each series' own forecast over its steps.

    Sigma is the population deviation over the steps (1.0 for a single step),
    computed with a window per series; lower bounds are floored at 0.
    """
    from pyspark.sql import Window
    w = Window.partitionBy(*keys)
    z = F.lit(M.z_value(confidence_level))
    sigma = F.when(F.count(F.lit(1)).over(w) == 1, F.lit(1.0)).otherwise(F.stddev_pop("forecast").over(w))
    return forecasts.withColumn("_s", sigma).withColumns({
        "lower_bound": F.greatest(F.lit(0.0), F.col("forecast") - z * F.col("_s")),
        "upper_bound": F.col("forecast") + z * F.col("_s"),
        "confidence_level": F.lit(float(confidence_level)),
    }).drop("_s")


def pattern_table(packed: DataFrame, keys: list[str]) -> DataFrame:
    p = M.pattern_of(F.col("y"))
    return packed.select(*keys, p.alias("_p")).select(
        *keys, "_p.mean", "_p.std", "_p.cv", "_p.intermittency", "_p.pattern")


def model_choice(packed: DataFrame, keys: list[str]) -> DataFrame:
    p = M.pattern_of(F.col("y"))["pattern"]
    return packed.select(*keys, F.col("n").cast("int").alias("n"), p.alias("pattern")).withColumn(
        "model", M.select_model(F.col("pattern"), F.col("n")))


def change_positions(y: Column, min_length: int = 20, max_window: int = 8, threshold: float = 2.0) -> Column:
    """Positions of a history whose trailing mean departs from the first-half level by more than ``threshold`` sigmas.

    The window is ``min(max_window, n div 4)`` values ending before position i;
    the level and sigma describe ``y[0 : n div 2]`` and are worked out once. Histories shorter than
    ``min_length`` have none.
    """
    n = F.size(y)
    half = F.slice(y, 1, F.greatest((n / 2).cast("int"), F.lit(0)))
    w = F.least(F.lit(max_window), (n / 4).cast("int"))
    found = let(F.struct(arr_mean(half).alias("level"), arr_pop_std(half).alias("sigma")), lambda s: F.filter(
        F.sequence(w, F.greatest(n - 1, w)),
        lambda i: (i < n) & (F.abs(arr_mean(F.slice(y, i - w + 1, w)) - s["level"]) > F.lit(threshold) * s["sigma"])))
    return F.when(n >= min_length, found).otherwise(F.array().cast("array<int>"))


def change_points(packed: DataFrame, keys: list[str], freq: str = "W", min_length: int = 20,
                  max_window: int = 8, threshold: float = 2.0) -> DataFrame:
    """One row per series and position of ``change_positions``; only these positions are spread into rows."""
    found = packed.select(*keys, "first_period", F.explode(change_positions(F.col("y"), min_length, max_window, threshold)).alias("position"))
    return found.select(*keys, F.col("position").cast("int").alias("position"),
                        period_at(F.col("first_period"), F.col("position"), freq).alias("period"))


def first_half_median(y: Column) -> Column:
    n = F.size(y)
    half = F.array_sort(F.slice(y, 1, F.greatest((n / 2).cast("int"), F.lit(0))))
    k = F.size(half)
    mid = (k / 2).cast("int")
    return (F.when(k == 0, F.lit(None).cast("double"))
            .when(k % 2 == 1, F.get(half, mid))
            .otherwise((F.get(half, mid - 1) + F.get(half, mid)) / 2.0))


def uplift_flag(y: Column) -> Column:
    """Uplift applies when a change point exists and the first-half median is not 0."""
    return (F.size(change_positions(y)) > 0) & F.coalesce(first_half_median(y) != 0, F.lit(False))


def change_uplift(packed: DataFrame, keys: list[str], forecast_col: str = "_f", factor: float = 1.1) -> DataFrame:
    """Adds ``uplifted`` and raises the ``forecast_col`` array by ``factor`` (floored at 0) where it applies."""
    flag = uplift_flag(F.col("y"))
    raised = F.transform(F.col(forecast_col), lambda f: F.greatest(F.lit(0.0), F.lit(factor) * f))
    return packed.withColumn("uplifted", flag).withColumn(
        forecast_col, F.when(F.col("uplifted"), raised).otherwise(F.col(forecast_col)))
