"""Series jobs: bucketed totals, gap-free series, stored grains and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import storage
from shelfcast.operators import series as S
from shelfcast.plans.inputs import DEFAULT_GRAIN, clean_fact, default_series
from shelfcast.plans.sales import CLEAN_FACT_SQL
from shelfcast.sources.stores import TableStore

ALL_GRAIN_COLUMNS = ["grain", "freq", *S.ALL_GRAIN_KEYS, "period", *S.SERIES_VALUE_COLUMNS]


def build_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return default_series(spark, data_dir)


def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.weekly_demand(clean_fact(spark, data_dir))


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.monthly_demand(clean_fact(spark, data_dir))


def store_all_grains(spark: SparkSession, clean: DataFrame, root: str) -> TableStore:
    """Sum the lines once into stored cells, and store every grain's series made from these."""
    cells = storage.write_and_read(spark, S.demand_cells(clean), storage.new_run_dir(spark, "demand_cells"))
    store = TableStore(spark, root)
    store.save(S.series_from_cells(cells))
    return store


def all_grain_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store weekly and monthly series at the six standard grains and return them."""
    root = storage.new_run_dir(spark, "series_store", data_dir)
    store = store_all_grains(spark, clean_fact(spark, data_dir), root)
    return store.latest().select(*ALL_GRAIN_COLUMNS)


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.series_stats(default_series(spark, data_dir))


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, date range, totals and stored size of every stored series table."""
    root = storage.new_run_dir(spark, "series_store", data_dir)
    store = store_all_grains(spark, clean_fact(spark, data_dir), root)
    latest = store.latest()
    stats = latest.groupBy("grain", "freq").agg(
        F.count(F.lit(1)).alias("rows"), F.min("period").alias("min_period"), F.max("period").alias("max_period"),
        F.sum("units").alias("total_units"), F.sum("net_sales").alias("total_sales"))
    sizes = latest.select("grain", "freq", "_file", "_file_size").distinct().groupBy("grain", "freq").agg(
        (F.sum("_file_size") / F.lit(1048576.0)).alias("size_mb"))
    return stats.join(sizes, ["grain", "freq"])


def parent_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.parent_rollup(default_series(spark, data_dir))


def parent_style_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.parent_style_rollup(default_series(spark, data_dir))


def weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.weighted_price(default_series(spark, data_dir))


def series_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = ["sku_forecast", "market_channel"]
    return S.series_overview(default_series(spark, data_dir, keys, "W"), keys)


def recent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.recent_periods(default_series(spark, data_dir), DEFAULT_GRAIN, 52).select(
        "sku_forecast", "period", "units", "net_sales", "position")


# Reference SQL (DuckDB dialect) over views named after the input tables.
WEEKLY_DEMAND_SQL = (
    "WITH clean AS (" + CLEAN_FACT_SQL + ") "
    "SELECT sku_forecast, market_channel, CAST(date_trunc('week', sale_date) AS DATE) AS period, "
    "sum(units) AS units, CAST(sum(CAST(amount_net AS DECIMAL(38,6))) AS DOUBLE) AS amount_net, CAST(sum(CAST(amount_discount AS DECIMAL(38,6))) AS DOUBLE) AS amount_discount, "
    "count(*) AS transactions FROM clean GROUP BY ALL"
)

MONTHLY_DEMAND_SQL = (
    "WITH clean AS (" + CLEAN_FACT_SQL + ") "
    "SELECT style, colour, gender, CAST(date_trunc('month', sale_date) AS DATE) AS period, "
    "sum(units) AS units, CAST(sum(CAST(amount_net AS DECIMAL(38,6))) AS DOUBLE) AS amount_net, CAST(sum(CAST(amount_discount AS DECIMAL(38,6))) AS DOUBLE) AS amount_discount, "
    "count(*) AS transactions FROM clean GROUP BY ALL"
)

def series_sql(keys: list[str], freq: str = "W") -> str:
    """Gap-free weekly or monthly series per ``keys`` on the calendar shared by all series."""
    unit, step = ("week", "INTERVAL 7 DAY") if freq == "W" else ("month", "INTERVAL 1 MONTH")
    k = ", ".join(keys)
    on = " AND ".join(f"a.{c} IS NOT DISTINCT FROM k.{c}" for c in keys)
    return "WITH clean AS (" + CLEAN_FACT_SQL + f"""),
agg AS (
  SELECT {k}, CAST(date_trunc('{unit}', sale_date) AS DATE) AS period, sum(units) AS units,
    CAST(sum(CAST(amount_net AS DECIMAL(38,6))) AS DOUBLE) AS net_sales, CAST(sum(CAST(amount_discount AS DECIMAL(38,6))) AS DOUBLE) AS total_discount, count(*) AS transactions
  FROM clean GROUP BY ALL),
cal AS (
  SELECT CAST(unnest(generate_series((SELECT min(period) FROM agg)::TIMESTAMP,
                                     (SELECT max(period) FROM agg)::TIMESTAMP, {step})) AS DATE) AS period),
keys AS (SELECT DISTINCT {k} FROM agg),
dense AS (
  SELECT {", ".join("k." + c for c in keys)}, c.period, coalesce(a.units, 0.0) AS units,
    coalesce(a.net_sales, 0.0) AS net_sales, coalesce(a.total_discount, 0.0) AS total_discount,
    coalesce(a.transactions, 0) AS transactions
  FROM keys k CROSS JOIN cal c
  LEFT JOIN agg a ON {on} AND a.period = c.period)
SELECT *, CASE WHEN units > 0 THEN net_sales / units ELSE 0.0 END AS avg_selling_price,
  CASE WHEN net_sales > 0 THEN total_discount / (net_sales + total_discount) ELSE 0.0 END AS discount_rate,
  CAST(year(period) AS INT) AS year, CAST(month(period) AS INT) AS month
FROM dense
"""


def weekly_series_sql(keys: list[str]) -> str:
    return series_sql(keys, "W")


WEEKLY_SERIES_SQL = weekly_series_sql(["sku_forecast"])

SERIES_STATS_SQL = "WITH s AS (" + WEEKLY_SERIES_SQL + """)
SELECT count(*) AS total_rows, min(period) AS min_period, max(period) AS max_period,
  sum(units) AS total_units, sum(net_sales) AS total_sales, avg(transactions) AS avg_transactions,
  count(*) FILTER (WHERE units = 0) AS zero_rows, count(*) FILTER (WHERE units > 0) AS positive_rows,
  count(DISTINCT sku_forecast) + max(CASE WHEN sku_forecast IS NULL THEN 1 ELSE 0 END) AS unique_keys
FROM s"""

PARENT_ROLLUP_SQL = "WITH s AS (" + WEEKLY_SERIES_SQL + """),
p AS (SELECT split_part(sku_forecast, '-', 1) AS sku_parent, * FROM s),
m AS (SELECT sku_parent, list_sort(list(DISTINCT sku_forecast)) AS members FROM p GROUP BY 1)
SELECT p.sku_parent, period, sum(units) AS units, sum(net_sales) AS net_sales,
  CAST(sum(transactions) AS BIGINT) AS transactions, any_value(m.members) AS members
FROM p JOIN m USING (sku_parent) GROUP BY p.sku_parent, period"""

WEIGHTED_PRICE_SQL = "WITH s AS (" + WEEKLY_SERIES_SQL + """)
SELECT split_part(sku_forecast, '-', 1) AS sku_parent, sum(units) AS total_units, sum(net_sales) AS total_sales,
  CASE WHEN sum(units) > 0 THEN sum(net_sales) / sum(units) ELSE 25.0 END AS price
FROM s GROUP BY 1"""

RECENT_PERIODS_SQL = "WITH s AS (" + WEEKLY_SERIES_SQL + """),
r AS (SELECT *, row_number() OVER (PARTITION BY sku_forecast ORDER BY period DESC) AS rn,
  count(*) OVER (PARTITION BY sku_forecast) AS cnt FROM s)
SELECT sku_forecast, period, units, net_sales,
  CAST(least(cnt, 52) - rn + 1 AS INT) AS position
FROM r WHERE rn <= 52"""

SERIES_OVERVIEW_SQL = "WITH s AS (" + weekly_series_sql(["sku_forecast", "market_channel"]) + """)
SELECT sku_forecast, market_channel, count(*) AS periods, sum(units) AS total_units, sum(net_sales) AS total_sales,
  avg(avg_selling_price) AS avg_price, avg(units) AS avg_units, min(period) AS first_period,
  max(period) AS last_period
FROM s GROUP BY ALL"""

PARENT_STYLE_ROLLUP_SQL = "WITH s AS (" + WEEKLY_SERIES_SQL + """)
SELECT coalesce(string_split(sku_forecast, '-')[1], '') AS sku_parent,
  coalesce(string_split(sku_forecast, '-')[2], '') AS sku_style, period,
  sum(units) AS units, sum(net_sales) AS net_sales, CAST(sum(transactions) AS BIGINT) AS transactions
FROM s GROUP BY ALL"""

ALL_GRAIN_SERIES_SQL = " UNION ALL ".join(
    "SELECT '" + grain + "' AS grain, '" + freq + "' AS freq, "
    + ", ".join(c if c in cols else f"CAST(NULL AS VARCHAR) AS {c}" for c in S.ALL_GRAIN_KEYS)
    + ", period, units, net_sales, total_discount, transactions, avg_selling_price, discount_rate, year, month "
    + "FROM (" + series_sql(cols, freq) + ")"
    for grain, cols in S.STANDARD_GRAINS.items() for freq in S.FREQS)
