"""Jobs over the raw export lines and the clean sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import storage
from shelfcast.operators import catalog, cleaning, completeness
from shelfcast.plans.inputs import clean_fact, publish_fact
from shelfcast.schema import RAW_SALES_COLUMNS
from shelfcast.sources.tables import read_sales


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean sales fact, store it partitioned by year and month, and publish it
    as the fact later jobs over the same export version read."""
    fact = cleaning.clean_sales(read_sales(spark, data_dir))
    return publish_fact(spark, data_dir, fact).select(*cleaning.CLEAN_SALES_COLUMNS)


def demand_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """What share of each week's final demand was known some weeks later."""
    return completeness.demand_completeness(read_sales(spark, data_dir))


def parse_sales_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a readable date; fails when no line has one."""
    parsed = cleaning.parse_sales_dates(read_sales(spark, data_dir))
    if parsed.select("parsed_date").limit(1).count() == 0:
        raise ValueError("no sale date could be parsed")
    return parsed


def split_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.split_skus(read_sales(spark, data_dir))


def normalize_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.normalize_sizes(read_sales(spark, data_dir))


def standardize_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.standardize_skus(read_sales(spark, data_dir))


def recover_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.recover_skus(read_sales(spark, data_dir))


def forecast_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.forecast_skus(read_sales(spark, data_dir))


def sku_aggregation_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.sku_aggregation_key(clean_fact(spark, data_dir), ["parent", "style"])


def sku_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.sku_hierarchy(clean_fact(spark, data_dir))


def filter_sku_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.filter_sku_level(clean_fact(spark, data_dir), "parent", "204518").select(
        "internal_id", "sku", "sale_date", "units")


def sku_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.sku_catalog(clean_fact(spark, data_dir)).select("sku_forecast", "rank", "total", "total_pages")


def channel_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.channel_catalog(clean_fact(spark, data_dir))


def parent_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.parent_catalog(clean_fact(spark, data_dir))


def product_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.product_flags(clean_fact(spark, data_dir))


def market_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.market_one_hot(clean_fact(spark, data_dir))


def channel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.channel_flags(clean_fact(spark, data_dir))


def approx_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.approx_sales_summary(clean_fact(spark, data_dir))


def validate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every line; store valid lines and quarantined lines with their violations."""
    checked = cleaning.validate_sales(read_sales(spark, data_dir))
    out = storage.new_run_dir(spark, "validate_sales", data_dir)
    stored = storage.write_and_read(spark, checked, out + "/checked")
    storage.write_parquet(stored.filter("is_valid").drop("violations", "is_valid"), out + "/valid")
    storage.write_parquet(stored.filter(~F.col("is_valid")).drop("is_valid"), out + "/quarantine")
    return stored.select("internal_id", "exported_at", "sku", "is_valid", "violations")


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.validation_report(read_sales(spark, data_dir))


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.sales_summary(read_sales(spark, data_dir))


# Reference SQL (DuckDB dialect) over views named after the input tables.
# ``CLEAN_FACT_SQL`` states the clean-sales rules for data whose export
# carries four-part SKUs (the usual case); SKU recovery has its own tests.
CLEAN_FACT_SQL = r"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY internal_id ORDER BY exported_at DESC, quantity DESC NULLS LAST,
        sku DESC NULLS LAST, sale_date DESC NULLS LAST, period_label DESC NULLS LAST,
        document_number DESC NULLS LAST, customer_name DESC NULLS LAST, order_type DESC NULLS LAST,
        customer_category DESC NULLS LAST, customer_subcategory DESC NULLS LAST, market DESC NULLS LAST,
        po_cheque_number DESC NULLS LAST, memo_main DESC NULLS LAST, description DESC NULLS LAST,
        account DESC NULLS LAST, amount_net DESC NULLS LAST, currency DESC NULLS LAST,
        amount_foreign_currency DESC NULLS LAST, product_class DESC NULLS LAST, style DESC NULLS LAST,
        style_colour_code DESC NULLS LAST, colour DESC NULLS LAST, gender DESC NULLS LAST,
        garment_style DESC NULLS LAST, is_staff_allowance DESC NULLS LAST, no_cash_payment DESC NULLS LAST,
        week_number DESC NULLS LAST, amount_discount DESC NULLS LAST, subsidiary DESC NULLS LAST,
        reporting_region DESC NULLS LAST, market_channel DESC NULLS LAST, range_segment DESC NULLS LAST,
        source_file DESC NULLS LAST) AS rn
    FROM sales_lines) WHERE rn = 1
), typed AS (
  SELECT *,
    upper(regexp_replace(sku, '^\s+|\s+$', '', 'g')) AS sku_clean,
    CASE WHEN regexp_matches(sale_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?$')
         THEN try_strptime(substr(sale_date, 1, 10), '%Y-%m-%d')::DATE END AS d,
    CASE WHEN regexp_matches(quantity, '^0-0[0-9]+$') THEN 0.0
         WHEN regexp_matches(quantity, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(quantity AS DOUBLE)
         ELSE 0.0 END AS units_v,
    coalesce(CASE WHEN regexp_matches(replace(replace(amount_net, '$', ''), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$')
                  THEN TRY_CAST(replace(replace(amount_net, '$', ''), ',', '') AS DOUBLE) END, 0.0) AS net_v,
    coalesce(CASE WHEN regexp_matches(replace(replace(amount_discount, '$', ''), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$')
                  THEN TRY_CAST(replace(replace(amount_discount, '$', ''), ',', '') AS DOUBLE) END, 0.0) AS disc_v
  FROM latest
), kept AS (
  SELECT *, string_split(sku_clean, '-') AS pieces FROM typed
  WHERE d BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
    AND sku_clean IS NOT NULL AND sku_clean <> '' AND units_v > 0
), parted AS (
  SELECT *,
    CASE WHEN sku_clean = '' THEN '' WHEN len(pieces) BETWEEN 2 AND 4 THEN pieces[1] ELSE sku_clean END AS sku_parent,
    CASE WHEN len(pieces) BETWEEN 2 AND 4 AND len(pieces) > 1 THEN pieces[2] ELSE '' END AS sku_style,
    CASE WHEN len(pieces) BETWEEN 2 AND 4 AND len(pieces) > 2 THEN pieces[3] ELSE '' END AS sku_colour,
    CASE WHEN len(pieces) BETWEEN 2 AND 4 AND len(pieces) > 3 THEN pieces[4] ELSE '' END AS sku_size
  FROM kept
)
SELECT internal_id, sku_clean AS sku, d AS sale_date, units_v AS units, net_v AS amount_net,
  disc_v AS amount_discount, net_v - disc_v AS net_sales, net_v / units_v AS avg_selling_price,
  CASE WHEN net_v = 0 THEN 0.0 ELSE disc_v / net_v END AS discount_rate,
  CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, CAST(weekofyear(d) AS INT) AS week,
  sku_parent, sku_style, sku_colour, sku_size,
  sku_parent || '-' || sku_style || '-' || sku_colour AS sku_forecast,
  order_type, customer_category, market, market_channel, style, colour, gender, range_segment,
  is_staff_allowance, exported_at
FROM parted
"""

SALES_SUMMARY_SQL = r"""
SELECT count(*) AS total_rows, 34 AS total_columns,
  count(DISTINCT sku) + max(CASE WHEN sku IS NULL THEN 1 ELSE 0 END) AS unique_skus,
  min(CASE WHEN regexp_matches(sale_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
      THEN try_strptime(sale_date, '%Y-%m-%d')::DATE END) AS min_date,
  max(CASE WHEN regexp_matches(sale_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
      THEN try_strptime(sale_date, '%Y-%m-%d')::DATE END) AS max_date,
  CASE WHEN count(*) > 0 THEN 1.0 - sum(
    (internal_id IS NULL)::INT + (sku IS NULL)::INT + (sale_date IS NULL)::INT + (period_label IS NULL)::INT
    + (document_number IS NULL)::INT + (customer_name IS NULL)::INT + (order_type IS NULL)::INT
    + (customer_category IS NULL)::INT + (customer_subcategory IS NULL)::INT + (market IS NULL)::INT
    + (po_cheque_number IS NULL)::INT + (memo_main IS NULL)::INT + (description IS NULL)::INT
    + (quantity IS NULL)::INT + (account IS NULL)::INT + (amount_net IS NULL)::INT + (currency IS NULL)::INT
    + (amount_foreign_currency IS NULL)::INT + (product_class IS NULL)::INT + (style IS NULL)::INT
    + (style_colour_code IS NULL)::INT + (colour IS NULL)::INT + (gender IS NULL)::INT
    + (garment_style IS NULL)::INT + (is_staff_allowance IS NULL)::INT + (no_cash_payment IS NULL)::INT
    + (week_number IS NULL)::INT + (amount_discount IS NULL)::INT + (subsidiary IS NULL)::INT
    + (reporting_region IS NULL)::INT + (market_channel IS NULL)::INT + (range_segment IS NULL)::INT
    + (source_file IS NULL)::INT + (exported_at IS NULL)::INT) / (count(*) * 34.0) ELSE 0.0 END
    AS data_quality_score,
  count(DISTINCT market) AS unique_markets
FROM sales_lines
"""

CHANNEL_CATALOG_SQL = (
    "WITH clean AS (" + CLEAN_FACT_SQL + "), ch AS (SELECT DISTINCT market_channel FROM clean) "
    "SELECT market_channel, count(*) OVER () AS total FROM ch"
)

PARENT_CATALOG_SQL = (
    "WITH clean AS (" + CLEAN_FACT_SQL + ") "
    "SELECT substr(sku, 1, 6) AS sku_input, count(*) AS lines, sum(units) AS units FROM clean GROUP BY 1"
)

SKU_HIERARCHY_SQL = "WITH clean AS (" + CLEAN_FACT_SQL + """),
lv AS (
  SELECT 'parent' AS level, sku_parent AS value FROM clean UNION ALL
  SELECT 'style', sku_style FROM clean UNION ALL
  SELECT 'colour', sku_colour FROM clean UNION ALL
  SELECT 'size', sku_size FROM clean UNION ALL
  SELECT 'forecast_sku', sku_forecast FROM clean)
SELECT level, value, count(*) AS lines FROM lv WHERE value IS NOT NULL AND value <> '' GROUP BY ALL"""


def trimmed(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _numeral(text: str) -> str:
    return f"CASE WHEN regexp_matches({text}, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST({text} AS DOUBLE) END"


def _optional(text: str, ok: str) -> str:
    return f"({text} IS NOT NULL AND {text} <> '' AND NOT coalesce({ok}, false))"


_NET = f"replace(replace({trimmed('amount_net')}, '$', ''), ',', '')"
_DISC = f"replace(replace({trimmed('amount_discount')}, '$', ''), ',', '')"
_DATE = (f"CASE WHEN regexp_matches({trimmed('sale_date')}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T.*)?$') "
         f"THEN try_strptime(substr({trimmed('sale_date')}, 1, 10), '%Y-%m-%d')::DATE END")
_WEEK = (f"CASE WHEN regexp_matches({trimmed('week_number')}, '^[+-]?[0-9]+$') "
         f"THEN TRY_CAST({trimmed('week_number')} AS BIGINT) END")

def validate_sales_sql(keep: tuple[str, ...] = ("internal_id", "exported_at")) -> str:
    """Every line with the rules it breaks, in rule order, keeping the ``keep`` columns."""
    k = ", ".join(keep)
    return f"""
WITH v AS (
  SELECT {k}, upper({trimmed('sku')}) AS sku, list_filter([
    CASE WHEN coalesce({trimmed('sku')}, '') = '' THEN 'sku' END,
    CASE WHEN coalesce({trimmed('sale_date')}, '') = ''
         OR NOT coalesce({_DATE} BETWEEN DATE '2022-01-01' AND DATE '2024-12-31', false) THEN 'sale_date' END,
    CASE WHEN coalesce({trimmed('quantity')}, '') = ''
         OR NOT coalesce({_numeral(trimmed('quantity'))} BETWEEN 0 AND 10000, false) THEN 'quantity' END,
    CASE WHEN {_optional(trimmed('amount_net'), f"{_numeral(_NET)} BETWEEN 0 AND 100000")} THEN 'amount_net' END,
    CASE WHEN {_optional(trimmed('amount_discount'), f"{_numeral(_DISC)} >= 0")} THEN 'amount_discount' END,
    CASE WHEN {_optional(trimmed('week_number'), f"{_WEEK} BETWEEN 1 AND 53")} THEN 'week_number' END,
    CASE WHEN {_optional(trimmed('order_type'),
                         trimmed('order_type') + " IN ('Sale', 'Return', 'Exchange', 'Refund')")}
         THEN 'order_type' END,
    CASE WHEN {_optional(trimmed('customer_category'),
                         trimmed('customer_category') + " IN ('Own Retail', 'Brand', 'Wholesale', 'Online')")}
         THEN 'customer_category' END,
    CASE WHEN {_optional(trimmed('market'), trimmed('market') + " IN ('NZL_New Zealand', 'AUS_Australia')")}
         THEN 'market' END,
    CASE WHEN {_optional(trimmed('currency'), trimmed('currency')
                         + " IN ('New Zealand Dollar', 'Australian Dollar', 'US Dollar', 'Euro')")}
         THEN 'currency' END
  ], lambda x: x IS NOT NULL) AS violations
  FROM sales_lines)
SELECT {k}, sku, len(violations) = 0 AS is_valid, violations FROM v
"""


# Reference SQL (DuckDB dialect) over views named after the input tables.
VALIDATE_SALES_SQL = validate_sales_sql()


PARSE_SALES_DATES_SQL = """
SELECT internal_id, exported_at, sale_date, try_strptime(substr(sale_date, 1, 10), '%Y-%m-%d')::DATE AS parsed_date
FROM sales_lines
WHERE length(sale_date) > 8 AND regexp_matches(sale_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(substr(sale_date, 1, 10), '%Y-%m-%d') IS NOT NULL"""

SKU_AGGREGATION_KEY_SQL = "WITH clean AS (" + CLEAN_FACT_SQL + """)
SELECT sku_parent || '-' || sku_style AS sku_key, count(*) AS lines, sum(units) AS units,
  CAST(sum(CAST(amount_net AS DECIMAL(38,6))) AS DOUBLE) AS amount_net, count(DISTINCT sku) AS skus
FROM clean GROUP BY 1"""

FILTER_SKU_LEVEL_SQL = "WITH clean AS (" + CLEAN_FACT_SQL + """)
SELECT internal_id, sku, sale_date, units FROM clean WHERE sku_parent = '204518'"""

PRODUCT_FLAGS_SQL = "WITH clean AS (" + CLEAN_FACT_SQL + """)
SELECT style, gender, range_segment, colour,
  style IN ('Atmos', 'Merino') AS is_premium_style, style IN ('Tech', 'Classic') AS is_standard_style,
  gender = 'Mens' AS is_mens, gender = 'Womens' AS is_womens, gender = 'Unisex' AS is_unisex,
  range_segment = 'Premium' AS is_premium_range, range_segment = 'Standard' AS is_standard_range,
  range_segment = 'Budget' AS is_budget_range, colour IN ('Black', 'White') AS is_neutral_color,
  colour IN ('Blue', 'Green', 'Red') AS is_colorful, count(*) AS lines
FROM clean GROUP BY style, gender, range_segment, colour"""

MARKET_ONE_HOT_SQL = "WITH clean AS (" + CLEAN_FACT_SQL + """)
SELECT market, market = 'NZL_New Zealand' AS market_NZL_New_Zealand, market = 'AUS_Australia' AS market_AUS_Australia,
  market = 'USA_United States' AS market_USA_United_States,
  market = 'GBR_United Kingdom' AS market_GBR_United_Kingdom, count(*) AS lines
FROM clean GROUP BY market"""

CHANNEL_FLAGS_SQL = "WITH clean AS (" + CLEAN_FACT_SQL + """)
SELECT market_channel, customer_category, contains(market_channel, 'Retail') AS is_retail_channel,
  contains(market_channel, 'Online') AS is_online_channel, contains(market_channel, 'Wholesale') AS is_wholesale_channel,
  customer_category = 'Own Retail' AS is_own_retail, customer_category = 'Brand' AS is_brand,
  customer_category = 'Wholesale' AS is_wholesale, count(*) AS lines
FROM clean GROUP BY market_channel, customer_category"""

STANDARD_SIZE_SQL = ("CASE WHEN upper({t}) IN ('XXL', 'XXXL') THEN 'XL' WHEN upper({t}) IN ('XS', 'XXS', 'XXXS', '') THEN 'S' "
         "ELSE upper({t}) END")

SPLIT_SKUS_SQL = f"""
WITH p AS (SELECT internal_id, exported_at, sku, {trimmed('sku')} AS t,
  string_split({trimmed('sku')}, '-') AS pc FROM sales_lines)
SELECT internal_id, exported_at, sku,
  CASE WHEN sku IS NULL THEN NULL WHEN sku IN ('', 'null') THEN ''
       WHEN len(pc) BETWEEN 2 AND 4 THEN pc[1] ELSE t END AS sku_parent,
  CASE WHEN sku IS NULL THEN NULL WHEN sku NOT IN ('', 'null') AND len(pc) BETWEEN 2 AND 4 THEN pc[2] ELSE '' END
    AS sku_style,
  CASE WHEN sku IS NULL THEN NULL WHEN sku NOT IN ('', 'null') AND len(pc) BETWEEN 3 AND 4 THEN pc[3] ELSE '' END
    AS sku_colour,
  CASE WHEN sku IS NULL THEN NULL WHEN sku NOT IN ('', 'null') AND len(pc) = 4 THEN pc[4] ELSE '' END AS sku_size
FROM p"""

FORECAST_SKU_SQL = ("WITH s AS (" + SPLIT_SKUS_SQL + ") SELECT DISTINCT sku, "
                    "sku_parent || '-' || sku_style || '-' || sku_colour AS sku_forecast FROM s WHERE sku IS NOT NULL")

NORMALIZE_SIZES_SQL = ("WITH s AS (" + SPLIT_SKUS_SQL + ") SELECT sku_size AS raw_size, "
                       + STANDARD_SIZE_SQL.format(t=trimmed("sku_size")) + " AS size, count(*) AS lines "
                       "FROM s WHERE sku IS NOT NULL GROUP BY sku_size")

_D = "regexp_matches(pc[{i}], '^[0-9]{{{w}}}$')"
_EXACT = " AND ".join(_D.format(i=i, w=w) for i, w in ((1, 6), (2, 4), (3, 3)))
STANDARDIZE_SKUS_SQL = f"""
WITH d AS (SELECT DISTINCT sku FROM sales_lines WHERE sku IS NOT NULL),
p AS (SELECT sku, string_split({trimmed('sku')}, '-') AS pc FROM d),
q AS (SELECT *, list_filter(pc, lambda x: regexp_matches(x, '^[0-9]+$')) AS dg FROM p),
r AS (SELECT sku, CASE
  WHEN len(pc) = 4 AND {_EXACT} AND length(pc[4]) <= 3
    THEN {{'base': pc[1] || '-' || pc[2] || '-' || pc[3], 'size': {STANDARD_SIZE_SQL.format(t=trimmed('pc[4]'))}}}
  WHEN len(pc) = 3 AND {_EXACT} THEN {{'base': pc[1] || '-' || pc[2] || '-' || pc[3], 'size': 'S'}}
  WHEN len(dg) >= 3 THEN {{'base': lpad(dg[1], 6, '0') || '-' || lpad(dg[2], 4, '0') || '-' || lpad(dg[3], 3, '0'),
                          'size': 'S'}}
  END AS st FROM q)
SELECT sku, st.base || '-' || st.size AS standard_sku, st.base AS standard_forecast_sku FROM r"""

SKU_CATALOG_SQL = "WITH clean AS (" + CLEAN_FACT_SQL + """),
d AS (SELECT DISTINCT sku_forecast FROM clean WHERE sku_forecast IS NOT NULL),
r AS (SELECT sku_forecast, row_number() OVER (ORDER BY sku_forecast COLLATE "C") AS rank,
  count(*) OVER () AS total FROM d)
SELECT sku_forecast, rank, total, CAST(ceil(total / 1000.0) AS BIGINT) AS total_pages FROM r WHERE rank <= 1000"""

_RULES = ["sku", "sale_date", "quantity", "amount_net", "amount_discount", "week_number", "order_type",
          "customer_category", "market", "currency"]

VALIDATION_REPORT_SQL = "WITH v AS (" + VALIDATE_SALES_SQL + "), s AS (SELECT * FROM sales_lines), " + """
n AS (SELECT count(*) AS rows, count(*) FILTER (WHERE is_valid) AS valid FROM v),
d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM sales_lines)),
f AS (""" + " UNION ALL ".join(
    f"SELECT 'rule_failures' AS metric, '{r}' AS column_name, CAST(count(*) AS DOUBLE) AS value "
    f"FROM v WHERE list_contains(violations, '{r}')" for r in _RULES) + """),
m AS (""" + " UNION ALL ".join(
    f"SELECT 'missing' AS metric, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL OR "
    f"{trimmed(f'CAST({c} AS VARCHAR)')} = '') AS DOUBLE) AS value FROM s" for c in RAW_SALES_COLUMNS) + """)
SELECT 'rows' AS metric, '' AS column_name, CAST(rows AS DOUBLE) AS value FROM n
UNION ALL SELECT 'valid_rows', '', CAST(valid AS DOUBLE) FROM n
UNION ALL SELECT 'invalid_rows', '', CAST(rows - valid AS DOUBLE) FROM n
UNION ALL SELECT * FROM f WHERE value > 0
UNION ALL SELECT * FROM m
UNION ALL SELECT 'duplicate_rows', '', CAST(rows - distinct_rows AS DOUBLE) FROM n, d
UNION ALL SELECT 'quality_score', '', CASE WHEN rows > 0 THEN valid / rows ELSE 0.0 END FROM n"""
