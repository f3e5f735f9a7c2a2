"""Model features of dense series rows.

All window features use one window spec per series ordered by period, so
they share a single shuffle and sort; the series table produced by
:mod:`shelfcast.operators.series` is already hash-partitioned by its keys,
which satisfies that spec without another exchange. Windows never cross
series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.catalog import attribute_flags

# Approximation of pi used by the cyclical features (kept as published).
PI_APPROX = 3.14159
ROLLING_WIDTHS = [4, 8, 13, 26, 52]
LAG_STEPS = [1, 2, 3, 4, 8, 13, 26, 52]


def _w(keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("period")


def calendar_columns() -> dict[str, Column]:
    p = F.col("period")
    return {
        "year": F.year(p), "month": F.month(p), "quarter": F.quarter(p), "weekofyear": F.weekofyear(p),
        "dayofweek": (F.weekday(p) + 1), "dayofyear": F.dayofyear(p),
    }


def cyclical_columns() -> dict[str, Column]:
    two_pi = F.lit(2.0) * F.lit(PI_APPROX)
    m, w = F.month("period").cast("double"), F.weekofyear("period").cast("double")
    return {
        "month_sin": F.sin(two_pi * m / 12.0), "month_cos": F.cos(two_pi * m / 12.0),
        "week_sin": F.sin(two_pi * w / 52.0), "week_cos": F.cos(two_pi * w / 52.0),
    }


def season_columns() -> dict[str, Column]:
    m = F.month("period")
    return {
        "is_winter": m.isin(12, 1, 2).cast("int"),
        "is_spring": m.between(3, 5).cast("int"),
        "is_summer": m.between(6, 8).cast("int"),
        "is_fall": m.between(9, 11).cast("int"),
        "is_holiday_season": (m == 12).cast("int"),
        "is_month_end": (F.dayofmonth("period") >= 25).cast("int"),
        "is_quarter_end": m.isin(3, 6, 9, 12).cast("int"),
        "is_year_end": (m == 12).cast("int"),
    }


def calendar_features(series: DataFrame) -> DataFrame:
    return series.withColumns(calendar_columns()).withColumns(cyclical_columns()).withColumns(season_columns())


def quantile_index(width: int, q: float) -> int:
    """0-based index of the nearest-rank quantile in a sorted frame of ``width``."""
    import math
    return int(math.floor((width - 1) * q + 0.5))


def rolling_columns(keys: list[str], value: str = "units", widths: list[int] = ROLLING_WIDTHS) -> dict[str, Column]:
    v = F.col(value)
    cols: dict[str, Column] = {}
    for w in widths:
        frame = _w(keys).rowsBetween(1 - w, 0)
        full = F.count(v).over(frame) == w
        ma = F.when(full, F.avg(v).over(frame))
        sorted_frame = F.array_sort(F.collect_list(v).over(frame))
        cols[f"{value}_ma_{w}"] = ma
        cols[f"{value}_std_{w}"] = F.when(full, F.stddev_samp(v).over(frame))
        cols[f"{value}_momentum_{w}"] = F.try_divide(v, F.when(ma != 0, ma)) - 1
        cols[f"{value}_min_{w}"] = F.when(full, F.min(v).over(frame))
        cols[f"{value}_max_{w}"] = F.when(full, F.max(v).over(frame))
        cols[f"{value}_q25_{w}"] = F.when(full, F.get(sorted_frame, quantile_index(w, 0.25)))
        cols[f"{value}_q75_{w}"] = F.when(full, F.get(sorted_frame, quantile_index(w, 0.75)))
    return cols


def rolling_features(series: DataFrame, keys: list[str], value: str = "units",
                     widths: list[int] = ROLLING_WIDTHS) -> DataFrame:
    return series.withColumns(rolling_columns(keys, value, widths))


def lag_features(series: DataFrame, keys: list[str], value: str = "units", lags: list[int] = LAG_STEPS) -> DataFrame:
    return series.withColumns({f"{value}_lag_{k}": F.lag(value, k).over(_w(keys)) for k in lags})


def promotion_flags(series: DataFrame) -> DataFrame:
    r = F.col("discount_rate")
    return series.withColumns({"has_discount": r > 0, "has_high_discount": r > 0.1, "has_heavy_discount": r > 0.2})


def volume_flags(series: DataFrame) -> DataFrame:
    """Transactions above the table-wide mean (a scalar subquery), or none at all."""
    mean = series.select(F.avg("transactions")).scalar()
    return series.withColumns({
        "high_transaction_volume": F.col("transactions") > mean,
        "no_transactions": F.col("transactions") == 0,
    })


CHANGE_FEATURES = ["week_of_year", "month", "quarter", "lag_1", "lag_2", "lag_4", "lag_52", "rolling_mean_4",
                   "rolling_mean_8", "rolling_mean_12", "rolling_std_4", "rolling_std_8", "change_from_baseline",
                   "rate_vs_baseline", "trend_4w", "yoy_change", "yoy_rate"]


def change_features(series: DataFrame, keys: list[str], value: str = "units") -> DataFrame:
    """Lag, rolling, trend and year-over-year inputs of the tree models; nulls and zero divisors give 0."""
    w = _w(keys)
    y = F.col(value)

    def rmean(n: int) -> Column:
        fr = w.rowsBetween(1 - n, 0)
        return F.when(F.count(y).over(fr) == n, F.avg(y).over(fr))

    def rstd(n: int) -> Column:
        fr = w.rowsBetween(1 - n, 0)
        return F.when(F.count(y).over(fr) == n, F.stddev_samp(y).over(fr))

    base = series.withColumns({
        "week_of_year": F.weekofyear("period"), "month": F.month("period"), "quarter": F.quarter("period"),
        "lag_1": F.lag(y, 1).over(w), "lag_2": F.lag(y, 2).over(w), "lag_4": F.lag(y, 4).over(w),
        "lag_52": F.lag(y, 52).over(w),
        "rolling_mean_4": rmean(4), "rolling_mean_8": rmean(8), "rolling_mean_12": rmean(12),
        "rolling_std_4": rstd(4), "rolling_std_8": rstd(8),
    })
    derived = base.withColumns({
        "change_from_baseline": y - F.col("rolling_mean_8"),
        "rate_vs_baseline": F.try_divide(y, F.when(F.col("rolling_mean_8") != 0, F.col("rolling_mean_8"))),
        "trend_4w": F.col("rolling_mean_4") - F.lag("rolling_mean_4", 4).over(w),
        "yoy_change": y - F.col("lag_52"),
        "yoy_rate": F.try_divide(y, F.when(F.col("lag_52") != 0, F.col("lag_52"))),
    })
    return derived.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if c not in ("week_of_year", "month", "quarter") else F.col(c)
                                for c in CHANGE_FEATURES})


def engineer_features(series: DataFrame, keys: list[str], value: str = "units") -> DataFrame:
    """Calendar, cyclical, season, rolling, lag, promotion and volume features in one pass of windows.

    Series that are kept by style, gender, range, colour, channel, category or market also get the flags of these attributes.
    """
    out = calendar_features(series)
    out = rolling_features(out, keys, value)
    out = lag_features(out, keys, value)
    out = promotion_flags(out)
    return attribute_flags(volume_flags(out))
