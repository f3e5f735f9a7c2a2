"""Planner tables: recent actuals followed by the forecast, with revenue and summaries.

Each series is one row of arrays (history kept, forecast, bounds), so the
table, the revenue projection and the summary statistics are projections
of that row; only the final explode creates per-period rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import models as M
from shelfcast.functions.arrays import arr_mean, arr_pop_std, arr_sum, dlit
from shelfcast.operators.series import period_at

PLANNING_COLUMNS = ["period", "data_type", "units", "net_sales", "avg_selling_price", "discount_rate",
                    "forecast_units", "forecast_sales", "lower_bound", "upper_bound", "confidence_interval",
                    "total_units", "total_sales", "period_number", "year", "month", "quarter"]


def plan_frames(packed: DataFrame, keys: list[str], history_periods: int = 52, horizon: int = 13,
                confidence_level: float = 0.95, freq: str = "W") -> DataFrame:
    """Per series: kept history arrays, forecast from those rows only, bounds and price."""
    n = F.size("y")
    k = F.least(n, F.lit(history_periods))
    start = n - k + 1
    df = packed.withColumns({
        "_hu": F.slice("y", start, k), "_hs": F.slice("net_sales", start, k),
        "_hd": F.slice("total_discount", start, k),
        "_first": period_at(F.col("first_period"), n - k, freq),
        "_k": k,
    })
    df = df.withColumn("_hp", F.zip_with("_hu", "_hs", lambda u, s: F.when(u > 0, s / u).otherwise(dlit(0.0))))
    df = df.withColumn("_hr", F.zip_with("_hs", "_hd", lambda s, d: F.when(s > 0, d / (s + d)).otherwise(dlit(0.0))))
    df = df.withColumn("_a", M.auto_forecast(F.col("_hu"), horizon))
    lo, hi = M.bounds(F.col("_a.forecast"), confidence_level)
    df = df.withColumns({"_f": F.col("_a.forecast"), "_lo": lo, "_hi": hi, "_price": arr_mean(F.col("_hp")),
                         "model_used": F.col("_a.model_used"), "pattern": F.col("_a.pattern"), "error": F.col("_a.error")})
    df = df.withColumn("_fs", F.transform("_f", lambda f: f * F.col("_price")))
    return df.select(*keys, "last_period", "_first", "_k", "_hu", "_hs", "_hp", "_hr", "_f", "_lo", "_hi", "_fs",
                     "_price", "model_used", "pattern", "error")


def _interval_label(lo: Column, hi: Column) -> Column:
    return F.format_string("%.1f - %.1f", F.round(lo, 1), F.round(hi, 1))


def revenue_projection(frames: DataFrame, keys: list[str], freq: str = "W") -> DataFrame:
    z = F.arrays_zip(F.col("_f").alias("f"), F.col("_lo").alias("lo"), F.col("_hi").alias("hi"), F.col("_fs").alias("fs"))
    rows = frames.select(*keys, "last_period", F.posexplode(z).alias("_i", "_z"))
    return rows.select(
        *keys, (F.col("_i") + 1).cast("int").alias("step"),
        period_at(F.col("last_period"), F.col("_i") + 1, freq).alias("period"),
        F.col("_z.f").alias("forecast_units"), F.col("_z.fs").alias("forecast_sales"),
        F.col("_z.lo").alias("lower_bound"), F.col("_z.hi").alias("upper_bound"),
        _interval_label(F.col("_z.lo"), F.col("_z.hi")).alias("confidence_interval"))


def planning_table(frames: DataFrame, keys: list[str], freq: str = "W") -> DataFrame:
    """History rows ('Historical') followed by forecast rows ('Forecast'), numbered in period order."""
    null_d = F.lit(None).cast("double")
    hz = F.arrays_zip(F.col("_hu").alias("u"), F.col("_hs").alias("s"), F.col("_hp").alias("p"), F.col("_hr").alias("r"))
    hist = frames.select(*keys, "_first", F.posexplode(hz).alias("_i", "_z")).select(
        *keys, period_at(F.col("_first"), F.col("_i"), freq).alias("period"), F.lit("Historical").alias("data_type"),
        F.col("_z.u").alias("units"), F.col("_z.s").alias("net_sales"), F.col("_z.p").alias("avg_selling_price"),
        F.col("_z.r").alias("discount_rate"), null_d.alias("forecast_units"), null_d.alias("forecast_sales"),
        null_d.alias("lower_bound"), null_d.alias("upper_bound"), F.lit(None).cast("string").alias("confidence_interval"),
        F.col("_z.u").alias("total_units"), F.col("_z.s").alias("total_sales"),
        (F.col("_i") + 1).cast("int").alias("period_number"))
    fz = F.arrays_zip(F.col("_f").alias("f"), F.col("_lo").alias("lo"), F.col("_hi").alias("hi"), F.col("_fs").alias("fs"))
    fut = frames.select(*keys, "last_period", "_k", F.posexplode(fz).alias("_i", "_z")).select(
        *keys, period_at(F.col("last_period"), F.col("_i") + 1, freq).alias("period"), F.lit("Forecast").alias("data_type"),
        null_d.alias("units"), null_d.alias("net_sales"), null_d.alias("avg_selling_price"), null_d.alias("discount_rate"),
        F.col("_z.f").alias("forecast_units"), F.col("_z.fs").alias("forecast_sales"),
        F.col("_z.lo").alias("lower_bound"), F.col("_z.hi").alias("upper_bound"),
        _interval_label(F.col("_z.lo"), F.col("_z.hi")).alias("confidence_interval"),
        F.col("_z.f").alias("total_units"), F.col("_z.fs").alias("total_sales"),
        (F.col("_k") + F.col("_i") + 1).cast("int").alias("period_number"))
    out = hist.unionByName(fut)
    return out.withColumns({"year": F.year("period"), "month": F.month("period"), "quarter": F.quarter("period")}).select(
        *keys, *PLANNING_COLUMNS)


def _growth(f: Column, h: Column) -> Column:
    return F.when(h > 0, (f - h) / h).otherwise(dlit(0.0))


def planning_summary(frames: DataFrame, keys: list[str]) -> DataFrame:
    hu, hs, fu, fs = F.col("_hu"), F.col("_hs"), F.coalesce(F.col("_f"), F.array().cast("array<double>")), \
        F.coalesce(F.col("_fs"), F.array().cast("array<double>"))
    cols = {
        "h_periods": F.size(hu).cast("long"),
        "h_total_units": arr_sum(hu), "h_mean_units": arr_mean(hu), "h_std_units": arr_pop_std(hu),
        "h_total_sales": arr_sum(hs), "h_mean_sales": arr_mean(hs), "h_std_sales": arr_pop_std(hs),
        "h_zero_periods": F.size(F.filter(hu, lambda x: x == 0)).cast("long"),
        "h_non_zero_periods": F.size(F.filter(hu, lambda x: x != 0)).cast("long"),
        "f_periods": F.size(fu).cast("long"),
        "f_total_units": arr_sum(fu), "f_mean_units": arr_mean(fu), "f_std_units": arr_pop_std(fu),
        "f_total_sales": arr_sum(fs), "f_mean_sales": arr_mean(fs), "f_std_sales": arr_pop_std(fs),
    }
    df = frames.select(*keys, *[v.alias(k) for k, v in cols.items()])
    df = df.withColumn("h_cv_units", F.when(F.col("h_mean_units") > 0, F.col("h_std_units") / F.col("h_mean_units")).otherwise(dlit(0.0)))
    df = df.withColumns({
        "units_growth_rate": _growth(F.col("f_mean_units"), F.col("h_mean_units")),
        "sales_growth_rate": _growth(F.col("f_mean_sales"), F.col("h_mean_sales")),
        "total_units_growth": _growth(F.col("f_total_units"), F.col("h_total_units")),
        "total_sales_growth": _growth(F.col("f_total_sales"), F.col("h_total_sales")),
    })
    return df.select(*keys, *SUMMARY_COLUMNS)


SUMMARY_COLUMNS = ["h_periods", "h_total_units", "h_mean_units", "h_std_units", "h_total_sales", "h_mean_sales",
                   "h_std_sales", "h_cv_units", "h_zero_periods", "h_non_zero_periods", "f_periods", "f_total_units",
                   "f_mean_units", "f_std_units", "f_total_sales", "f_mean_sales", "f_std_sales", "units_growth_rate",
                   "sales_growth_rate", "total_units_growth", "total_sales_growth"]
GROWTH_COLUMNS = ["units_growth_rate", "sales_growth_rate", "total_units_growth", "total_sales_growth"]


def planning_report(summary: DataFrame, keys: list[str]) -> DataFrame:
    """Long (category, metric, value) report with readable names and growth in percent."""
    entries = []
    for c in SUMMARY_COLUMNS:
        if c in GROWTH_COLUMNS:
            cat, name, value = "Growth", c, F.col(c).cast("double") * 100.0
        else:
            cat = "Historical" if c.startswith("h_") else "Forecast"
            name, value = c[2:], F.col(c).cast("double")
        entries.append(F.struct(F.lit(cat).alias("category"), F.lit(name.replace("_", " ").title()).alias("metric"),
                                value.alias("value")))
    return summary.select(*keys, F.inline(F.array(*entries)))


def planning_metadata(frames: DataFrame, keys: list[str], horizon: int, history_periods: int,
                      confidence_level: float) -> DataFrame:
    """(field, value) facts of each series' plan: model, pattern, horizon and history used."""
    fields = [("model_used", F.col("model_used")), ("pattern", F.col("pattern")), ("horizon", F.lit(str(horizon))),
              ("history_periods", F.col("_k").cast("string")), ("requested_history_periods", F.lit(str(history_periods))),
              ("confidence_level", F.lit(str(confidence_level))), ("last_history_period", F.col("last_period").cast("string")),
              ("average_price", F.col("_price").cast("string")), ("error", F.col("error"))]
    return frames.select(*keys, F.inline(F.array(*[F.struct(F.lit(k).alias("field"), v.alias("value")) for k, v in fields])))


def round_half_even(value: Column, decimals: int) -> Column:
    """The double product with a power of ten, taken to the nearest whole number (ties to the even one)."""
    return F.rint(value * F.lit(10.0**decimals)) / F.lit(10.0**decimals)


def export_planning_csv(table: DataFrame, keys: list[str]) -> DataFrame:
    """The whole planning table with ISO date text and rounded totals, for spreadsheet users."""
    return table.withColumns({
        "period": F.date_format("period", "yyyy-MM-dd"),
        "total_units": round_half_even(F.col("total_units"), 1),
        "total_sales": round_half_even(F.col("total_sales"), 2),
        "avg_selling_price": round_half_even(F.col("avg_selling_price"), 2),
    }).select(*keys, *PLANNING_COLUMNS)
