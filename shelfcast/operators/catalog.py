"""Product-key jobs and distinct catalogues over the sales fact.

Every catalogue is a grouped aggregate (partial aggregation before the
shuffle), so the result size is the number of distinct values, never the
number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import sku as K
from shelfcast.operators.series import money_sum

SKU_LEVEL_COLUMNS = {"parent": "sku_parent", "style": "sku_style", "colour": "sku_colour", "size": "sku_size"}


def split_skus(raw: DataFrame) -> DataFrame:
    return raw.select("internal_id", "exported_at", "sku", *[v.alias(k) for k, v in K.split_sku(F.col("sku")).items()])


def normalize_sizes(raw: DataFrame) -> DataFrame:
    """Each raw size text found in SKUs, its standard size and how many lines carry it."""
    size = K.split_sku(F.col("sku"))["sku_size"]
    return raw.filter(F.col("sku").isNotNull()).groupBy(size.alias("raw_size")).agg(
        F.count(F.lit(1)).alias("lines")).select("raw_size", K.normalize_size(F.col("raw_size")).alias("size"), "lines")


def standardize_skus(raw: DataFrame) -> DataFrame:
    distinct = raw.select("sku").filter(F.col("sku").isNotNull()).distinct()
    return distinct.select("sku", K.standard_sku(F.col("sku")).alias("standard_sku"),
                           K.standard_forecast_sku(F.col("sku")).alias("standard_forecast_sku"))


def recover_skus(raw: DataFrame) -> DataFrame:
    r = K.recover_sku(F.col("style"), F.col("colour"), F.col("internal_id"), F.col("style_colour_code"))
    return raw.select("internal_id", "exported_at", r["recovered_sku"].alias("recovered_sku"), r["rule"].alias("rule"))


def forecast_skus(raw: DataFrame) -> DataFrame:
    distinct = raw.select("sku").filter(F.col("sku").isNotNull()).distinct()
    parts = K.split_sku(F.col("sku"))
    return distinct.select("sku", K.forecast_sku(parts["sku_parent"], parts["sku_style"], parts["sku_colour"]).alias("sku_forecast"))


def sku_key(levels: list[str]) -> Column:
    """Join the chosen SKU levels in order with '-'; unknown levels are ignored; none gives the SKU."""
    cols = [F.col(SKU_LEVEL_COLUMNS[lv]) for lv in levels if lv in SKU_LEVEL_COLUMNS]
    if not cols:
        return F.col("sku")
    out = cols[0]
    for c in cols[1:]:
        out = F.concat(out, F.lit("-"), c)
    return out


def sku_aggregation_key(clean: DataFrame, levels: list[str] | None = None) -> DataFrame:
    levels = ["parent", "style"] if levels is None else levels
    return clean.groupBy(sku_key(levels).alias("sku_key")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("units").alias("units"),
        money_sum("amount_net").alias("amount_net"), F.count_distinct("sku").alias("skus"))


def sku_hierarchy(clean: DataFrame) -> DataFrame:
    """(level, value, lines) for every non-empty value of the five hierarchy levels."""
    levels = F.array(*[F.struct(F.lit(lv).alias("level"), F.col(c).alias("value")) for lv, c in
                       [("parent", "sku_parent"), ("style", "sku_style"), ("colour", "sku_colour"),
                        ("size", "sku_size"), ("forecast_sku", "sku_forecast")]])
    return clean.select(F.inline(levels)).filter(F.col("value").isNotNull() & (F.col("value") != "")).groupBy(
        "level", "value").agg(F.count(F.lit(1)).alias("lines"))


def filter_sku_level(clean: DataFrame, level: str = "parent", value: str = "204518") -> DataFrame:
    columns = dict(SKU_LEVEL_COLUMNS, sku="sku")
    if level not in columns:
        raise ValueError(f"level must be one of {sorted(columns)}, got {level!r}")
    return clean.filter(F.col(columns[level]) == F.lit(value))


def sku_catalog(clean: DataFrame, search: str | None = None, page: int = 1, page_size: int = 1000) -> DataFrame:
    """One page of the sorted forecast-SKU catalogue (code-point order), with total and page count."""
    from shelfcast.operators.ranking import global_rank
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be at least 1")
    skus = clean.select("sku_forecast").filter(F.col("sku_forecast").isNotNull()).distinct()
    if search is not None:
        skus = skus.filter(F.lower("sku_forecast").contains(search.lower()))
    ranked = global_rank(skus, F.col("sku_forecast").cast("binary"))
    total = skus.select(F.count(F.lit(1))).scalar()
    lo, hi = (page - 1) * page_size, page * page_size
    return ranked.filter((F.col("rank") > lo) & (F.col("rank") <= hi)).withColumn("total", total).withColumn(
        "total_pages", F.ceil(F.col("total") / F.lit(page_size)).cast("long"))


def channel_catalog(clean: DataFrame) -> DataFrame:
    ch = clean.select("market_channel").distinct()
    return ch.withColumn("total", ch.select(F.count(F.lit(1))).scalar())


def parent_catalog(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.substring("sku", 1, 6).alias("sku_input")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("units").alias("units"))


# Attribute lists of the product flags: premium and standard styles, neutral and colourful colours.
PREMIUM_STYLES = ["Atmos", "Merino"]
STANDARD_STYLES = ["Tech", "Classic"]
NEUTRAL_COLOURS = ["Black", "White"]
COLOURFUL_COLOURS = ["Blue", "Green", "Red"]


def product_flag_columns(premium_styles=PREMIUM_STYLES, standard_styles=STANDARD_STYLES,
                         neutral_colours=NEUTRAL_COLOURS, colourful_colours=COLOURFUL_COLOURS) -> dict[str, Column]:
    style, gender, rng, colour = F.col("style"), F.col("gender"), F.col("range_segment"), F.col("colour")
    return {
        "is_premium_style": style.isin(*premium_styles),
        "is_standard_style": style.isin(*standard_styles),
        "is_mens": gender == "Mens",
        "is_womens": gender == "Womens",
        "is_unisex": gender == "Unisex",
        "is_premium_range": rng == "Premium",
        "is_standard_range": rng == "Standard",
        "is_budget_range": rng == "Budget",
        "is_neutral_color": colour.isin(*neutral_colours),
        "is_colorful": colour.isin(*colourful_colours),
    }


def product_flags(clean: DataFrame, **lists) -> DataFrame:
    keys = ["style", "gender", "range_segment", "colour"]
    return clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines")).select(
        *keys, *[v.alias(k) for k, v in product_flag_columns(**lists).items()], "lines")


# Markets of the sales export, in the order their one-hot columns appear.
DEFAULT_MARKETS = ["NZL_New Zealand", "AUS_Australia", "USA_United States", "GBR_United Kingdom"]


def market_column_name(market: str) -> str:
    return "market_" + market.replace(" ", "_").replace("-", "_")


def market_one_hot(clean: DataFrame, markets: list[str] | None = None) -> DataFrame:
    """One Boolean column per listed market for each distinct market value.

    The market list is a parameter (default the known markets) so the
    output schema never depends on the data.
    """
    markets = markets or DEFAULT_MARKETS
    return clean.groupBy("market").agg(F.count(F.lit(1)).alias("lines")).select(
        "market", *[(F.col("market") == F.lit(m)).alias(market_column_name(m)) for m in markets], "lines")


def channel_flag_columns() -> dict[str, Column]:
    ch, cat = F.col("market_channel"), F.col("customer_category")
    return {
        "is_retail_channel": ch.contains("Retail"),
        "is_online_channel": ch.contains("Online"),
        "is_wholesale_channel": ch.contains("Wholesale"),
        "is_own_retail": cat == "Own Retail",
        "is_brand": cat == "Brand",
        "is_wholesale": cat == "Wholesale",
    }


def channel_flags(clean: DataFrame) -> DataFrame:
    keys = ["market_channel", "customer_category"]
    return clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines")).select(
        *keys, *[v.alias(k) for k, v in channel_flag_columns().items()], "lines")


# Flags by the attribute that they are read from.
ATTRIBUTE_FLAGS = {
    "style": ("is_premium_style", "is_standard_style"),
    "gender": ("is_mens", "is_womens", "is_unisex"),
    "range_segment": ("is_premium_range", "is_standard_range", "is_budget_range"),
    "colour": ("is_neutral_color", "is_colorful"),
    "market_channel": ("is_retail_channel", "is_online_channel", "is_wholesale_channel"),
    "customer_category": ("is_own_retail", "is_brand", "is_wholesale"),
    "market": tuple(map(market_column_name, DEFAULT_MARKETS)),
}


def attribute_flags(table: DataFrame) -> DataFrame:
    """``table`` with the product, channel and market flags of every attribute that it has as a column."""
    flags = product_flag_columns() | channel_flag_columns() | {market_column_name(m): F.col("market") == F.lit(m) for m in DEFAULT_MARKETS}
    return table.withColumns({flag: flags[flag] for attribute, own in ATTRIBUTE_FLAGS.items() if attribute in table.columns for flag in own})


def approx_sales_summary(clean: DataFrame, bits: int = 14) -> DataFrame:
    """Lines, units and approximate distinct counts per channel and month.

    Each group holds sketches of a fixed size of 2**``bits`` slots however many
    lines it covers. They are all but exact for small groups and off by about
    1% for large ones.
    """
    about = lambda c: F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, bits)), F.lit(0)).cast("double")
    return clean.groupBy("market_channel", "year", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("units").alias("units"),
        about("sku").alias("skus"),
        about("sku_forecast").alias("forecast_skus"),
        about("document_number").alias("documents"),
        about("customer_name").alias("customers"),
    )
