"""Feature jobs over the default weekly forecast-SKU series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import storage
from shelfcast.operators import features as FE
from shelfcast.operators.series import STANDARD_GRAINS, build_series
from shelfcast.plans.inputs import DEFAULT_GRAIN, clean_fact, default_series
from shelfcast.plans.series import WEEKLY_SERIES_SQL
from shelfcast.sources.stores import TableStore

KEYS = DEFAULT_GRAIN
CALENDAR_COLUMNS = ["sku_forecast", "period", "units", "year", "month", "quarter", "weekofyear", "dayofweek",
                    "dayofyear", "month_sin", "month_cos", "week_sin", "week_cos", "is_winter", "is_spring",
                    "is_summer", "is_fall", "is_holiday_season", "is_month_end", "is_quarter_end", "is_year_end"]


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.calendar_features(default_series(spark, data_dir)).select(*CALENDAR_COLUMNS)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = list(FE.rolling_columns(KEYS))
    return FE.rolling_features(default_series(spark, data_dir), KEYS).select("sku_forecast", "period", "units", *cols)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.lag_features(default_series(spark, data_dir), KEYS).select(
        "sku_forecast", "period", "units", *[f"units_lag_{k}" for k in FE.LAG_STEPS])


def promotion_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.promotion_flags(default_series(spark, data_dir)).select(
        "sku_forecast", "period", "discount_rate", "has_discount", "has_high_discount", "has_heavy_discount")


def volume_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.volume_flags(default_series(spark, data_dir)).select(
        "sku_forecast", "period", "transactions", "high_transaction_volume", "no_transactions")


def change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.change_features(default_series(spark, data_dir), KEYS).select(
        "sku_forecast", "period", "units", *FE.CHANGE_FEATURES)


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.engineer_features(default_series(spark, data_dir), KEYS)


def store_features(spark: SparkSession, clean: DataFrame, root: str, grains: tuple[str, ...] = tuple(STANDARD_GRAINS),
                   freqs: tuple[str, ...] = ("W",)) -> TableStore:
    """Store the full feature table of each standard grain and frequency; load one with ``TableStore.load``."""
    store = TableStore(spark, root)
    for grain in grains:
        for freq in freqs:
            keys = STANDARD_GRAINS[grain]
            features = FE.engineer_features(build_series(clean, keys, freq), keys)
            store.save(features.withColumns({"grain": F.lit(grain), "freq": F.lit(freq)}))
    return store


def style_colour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features with product flags of every weekly style, colour and gender series, loaded from the feature store."""
    root = storage.new_run_dir(spark, "feature_store", data_dir)
    store = store_features(spark, clean_fact(spark, data_dir), root, ("style_colour_gender",))
    return store.load("style_colour_gender", "W").drop("grain", "freq")


# Reference SQL (DuckDB dialect) over views named after the input tables.
LAG_FEATURES_SQL = "WITH s AS (" + WEEKLY_SERIES_SQL + ") SELECT sku_forecast, period, units, " + ", ".join(
    f"lag(units, {k}) OVER (PARTITION BY sku_forecast ORDER BY period) AS units_lag_{k}" for k in FE.LAG_STEPS
) + " FROM s"

PROMOTION_FLAGS_SQL = "WITH s AS (" + WEEKLY_SERIES_SQL + """)
SELECT sku_forecast, period, discount_rate, discount_rate > 0 AS has_discount,
  discount_rate > 0.1 AS has_high_discount, discount_rate > 0.2 AS has_heavy_discount FROM s"""

VOLUME_FLAGS_SQL = "WITH s AS (" + WEEKLY_SERIES_SQL + """)
SELECT sku_forecast, period, transactions, transactions > (SELECT avg(transactions) FROM s) AS high_transaction_volume,
  transactions = 0 AS no_transactions FROM s"""

CALENDAR_FEATURES_SQL = "WITH s AS (" + WEEKLY_SERIES_SQL + """),
c AS (SELECT sku_forecast, period, units, CAST(year(period) AS INT) AS year, CAST(month(period) AS INT) AS month,
  CAST(quarter(period) AS INT) AS quarter, CAST(weekofyear(period) AS INT) AS weekofyear,
  CAST(isodow(period) AS INT) AS dayofweek, CAST(dayofyear(period) AS INT) AS dayofyear,
  CAST(day(period) AS INT) AS dom FROM s)
SELECT sku_forecast, period, units, year, month, quarter, weekofyear, dayofweek, dayofyear,
  sin(2 * month * 3.14159 / 12) AS month_sin, cos(2 * month * 3.14159 / 12) AS month_cos,
  sin(2 * weekofyear * 3.14159 / 52) AS week_sin, cos(2 * weekofyear * 3.14159 / 52) AS week_cos,
  CAST(month IN (12, 1, 2) AS INT) AS is_winter, CAST(month IN (3, 4, 5) AS INT) AS is_spring,
  CAST(month IN (6, 7, 8) AS INT) AS is_summer, CAST(month IN (9, 10, 11) AS INT) AS is_fall,
  CAST(month = 12 AS INT) AS is_holiday_season, CAST(dom >= 25 AS INT) AS is_month_end,
  CAST(month IN (3, 6, 9, 12) AS INT) AS is_quarter_end, CAST(month = 12 AS INT) AS is_year_end
FROM c"""


def _rolling_sql() -> str:
    cols = []
    for w in FE.ROLLING_WIDTHS:
        fr = f"(PARTITION BY sku_forecast ORDER BY period ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW)"
        full = f"count(units) OVER {fr} = {w}"
        ma = f"CASE WHEN {full} THEN avg(units) OVER {fr} END"
        srt = f"list_sort(list(units) OVER {fr})"
        cols += [
            f"{ma} AS units_ma_{w}",
            f"CASE WHEN {full} THEN stddev_samp(units) OVER {fr} END AS units_std_{w}",
            f"units / nullif({ma}, 0) - 1 AS units_momentum_{w}",
            f"CASE WHEN {full} THEN min(units) OVER {fr} END AS units_min_{w}",
            f"CASE WHEN {full} THEN max(units) OVER {fr} END AS units_max_{w}",
            f"CASE WHEN {full} THEN {srt}[{FE.quantile_index(w, 0.25) + 1}] END AS units_q25_{w}",
            f"CASE WHEN {full} THEN {srt}[{FE.quantile_index(w, 0.75) + 1}] END AS units_q75_{w}",
        ]
    return "WITH s AS (" + WEEKLY_SERIES_SQL + ") SELECT sku_forecast, period, units, " + ", ".join(cols) + " FROM s"


ROLLING_FEATURES_SQL = _rolling_sql()


def _change_sql() -> str:
    w = "(PARTITION BY sku_forecast ORDER BY period)"

    def frame(n: int) -> str:
        return f"(PARTITION BY sku_forecast ORDER BY period ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"

    def rm(n: int) -> str:
        return f"CASE WHEN count(units) OVER {frame(n)} = {n} THEN avg(units) OVER {frame(n)} END"

    def rs(n: int) -> str:
        return f"CASE WHEN count(units) OVER {frame(n)} = {n} THEN stddev_samp(units) OVER {frame(n)} END"

    base = (f"SELECT sku_forecast, period, units, CAST(weekofyear(period) AS INT) AS week_of_year, "
            f"CAST(month(period) AS INT) AS month, CAST(quarter(period) AS INT) AS quarter, "
            f"lag(units, 1) OVER {w} AS lag_1, lag(units, 2) OVER {w} AS lag_2, lag(units, 4) OVER {w} AS lag_4, "
            f"lag(units, 52) OVER {w} AS lag_52, {rm(4)} AS rolling_mean_4, {rm(8)} AS rolling_mean_8, "
            f"{rm(12)} AS rolling_mean_12, {rs(4)} AS rolling_std_4, {rs(8)} AS rolling_std_8 FROM s")
    derived = (f"SELECT *, units - rolling_mean_8 AS change_from_baseline, units / nullif(rolling_mean_8, 0) "
               f"AS rate_vs_baseline, rolling_mean_4 - lag(rolling_mean_4, 4) OVER {w} AS trend_4w, "
               f"units - lag_52 AS yoy_change, units / nullif(lag_52, 0) AS yoy_rate FROM b")
    zeroed = ", ".join(f"coalesce({c}, 0.0) AS {c}" for c in FE.CHANGE_FEATURES
                       if c not in ("week_of_year", "month", "quarter"))
    return ("WITH s AS (" + WEEKLY_SERIES_SQL + "), b AS (" + base + "), d AS (" + derived + ") "
            "SELECT sku_forecast, period, units, week_of_year, month, quarter, " + zeroed + " FROM d")


CHANGE_FEATURES_SQL = _change_sql()

ENGINEER_FEATURES_SQL = (
    "WITH s AS (" + WEEKLY_SERIES_SQL + "), c AS (" + CALENDAR_FEATURES_SQL + "), r AS (" + ROLLING_FEATURES_SQL
    + "), l AS (" + LAG_FEATURES_SQL + "), p AS (" + PROMOTION_FLAGS_SQL + "), v AS (" + VOLUME_FLAGS_SQL + ") "
    "SELECT s.*, c.* EXCLUDE (sku_forecast, period, units, year, month), "
    "r.* EXCLUDE (sku_forecast, period, units), l.* EXCLUDE (sku_forecast, period, units), "
    "p.* EXCLUDE (sku_forecast, period, discount_rate), v.* EXCLUDE (sku_forecast, period, transactions) "
    "FROM s JOIN c USING (sku_forecast, period) JOIN r USING (sku_forecast, period) "
    "JOIN l USING (sku_forecast, period) JOIN p USING (sku_forecast, period) JOIN v USING (sku_forecast, period)"
)
