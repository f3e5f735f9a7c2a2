"""From raw export lines to the clean sales fact, plus data-quality checks.

The clean fact is the input of every series, forecast and planning job:
one row per ``internal_id`` (its latest export), typed, filtered to real
sales and enriched with SKU parts and calendar columns. All steps are
narrow column expressions except the collapsing of repeated lines.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import sku as K
from shelfcast.functions.text import (
    ISO_DATE_PREFIX,
    NUMERAL_PATTERN,
    iso_date_prefix,
    money,
    numeral,
    quantity_units,
    strict_sale_date,
    strip_ws,
)
from shelfcast.schema import CANONICAL_COLUMNS

# Columns of the clean fact as published to downstream jobs.
CLEAN_SALES_COLUMNS = [
    "internal_id", "sku", "sale_date", "units", "amount_net", "amount_discount", "net_sales",
    "avg_selling_price", "discount_rate", "year", "month", "week", "sku_parent", "sku_style",
    "sku_colour", "sku_size", "sku_forecast", "order_type", "customer_category", "market",
    "market_channel", "style", "colour", "gender", "range_segment", "is_staff_allowance",
    "exported_at",
]

# Other export columns the fact keeps for catalogue and quality jobs.
CLEAN_EXTRA_COLUMNS = [
    "period_label", "document_number", "customer_name", "customer_subcategory", "po_cheque_number",
    "memo_main", "description", "account", "currency", "amount_foreign_currency", "product_class",
    "style_colour_code", "garment_style", "no_cash_payment", "week_number", "subsidiary",
    "reporting_region", "source_file",
]

# Hashes that tell repeated ids apart, one bit each: 16 MB at most.
ID_SLOTS = 1 << 27


def split_repeats(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines whose ``internal_id`` occurs once, and the others: all lines of every id that comes back.

    Repeated ids are found on the id column alone and marked in a bitmap by their hash. It has a fixed size, so it is
    broadcast whatever the number of ids, and lines that occur once are neither sorted nor shuffled at full width. An
    id that shares its hash with a repeated one counts among the others, so these may hold single lines too.
    """
    slot = F.pmod(F.xxhash64("internal_id"), F.lit(ID_SLOTS))
    repeated = raw.groupBy("internal_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(slot.alias("_slot"))
    marks = repeated.groupBy(F.bitmap_bucket_number("_slot").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_marks"))
    bit = F.bitmap_bit_position(slot).cast("int")
    byte = F.conv(F.hex(F.substring(F.col("_marks"), F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    marked = raw.join(F.broadcast(marks), F.bitmap_bucket_number(slot) == F.col("_bucket"), "left")
    comes_back = F.coalesce(F.getbit(byte, bit % 8) == 1, F.lit(False))
    return marked.filter(~comes_back).select(*raw.columns), marked.filter(comes_back).select(*raw.columns)


def greatest_line(lines: DataFrame, keys: list[str]) -> DataFrame:
    """One line per ``keys``: the latest export, then the greatest quantity text.

    Remaining ties go to the greatest other columns in export order, where a
    null is least, so a copy with blanks never beats its complete twin and the
    choice never depends on row order.
    """
    others = [c for c in lines.columns if c not in (*keys, "exported_at", "quantity")]
    order = [c for c in ("exported_at", "quantity") if c not in keys]
    best = lines.groupBy(*keys).agg(F.max(F.struct(*order, *others)).alias("_best"))
    return best.select(*keys, "_best.*").select(*lines.columns)


def latest_lines(raw: DataFrame) -> DataFrame:
    """One row per ``internal_id``: its latest export (see ``greatest_line``). Only repeated lines are compared at full width."""
    once, repeated = split_repeats(raw)
    return once.unionByName(greatest_line(repeated, ["internal_id"]))


def has_four_part_skus(raw: DataFrame) -> bool:
    """Does any cleaned SKU of the input have four parts?

    A filtered ``limit(1)`` probe: the scan stops at the first match, so on a
    normal export it reads a single file split. Deciding here, before the
    plan is built, keeps the unused SKU branch out of the fact's plan.
    """
    cleaned = F.upper(strip_ws(F.col("sku")))
    probe = raw.select("sku").filter(F.size(F.split(cleaned, "-", -1)) == 4).limit(1)
    return len(probe.collect()) > 0


def sku_parts(df: DataFrame, sku_col: str = "sku") -> DataFrame:
    df = df.withColumn("_sku_pieces", K.sku_pieces(F.col(sku_col)))
    df = df.withColumns(K.split_sku(F.col(sku_col), F.col("_sku_pieces"))).drop("_sku_pieces")
    return df.withColumn("sku_forecast", K.forecast_sku(F.col("sku_parent"), F.col("sku_style"), F.col("sku_colour")))


@dataclass(frozen=True)
class CleaningRules:
    min_date: str = "2022-01-01"
    max_date: str = "2024-12-31"
    sku_recovery: str = "auto"  # auto: only when no SKU has four parts; never; always


def clean_sales(raw: DataFrame, rules: CleaningRules = CleaningRules(), collapse_repeats: bool = True) -> DataFrame:
    """Typed, filtered and enriched sales fact.

    Dates must be yyyy-MM-dd (optionally followed by 'T…') within the rule
    range; quantities and money that are not whole numerals count as 0; rows
    need a date, a non-empty SKU and positive units, so returns drop out.
    """
    df = latest_lines(raw) if collapse_repeats else raw
    cleaned_sku = F.upper(strip_ws(F.col("sku")))
    recovered = K.recover_sku(F.col("style"), F.col("colour"), F.col("internal_id"), F.col("style_colour_code"))["recovered_sku"]
    if rules.sku_recovery == "never":
        sku = cleaned_sku
    elif rules.sku_recovery == "always":
        sku = recovered
    else:
        sku = cleaned_sku if has_four_part_skus(raw) else recovered
    amount_net = money(F.col("amount_net"))
    amount_discount = money(F.col("amount_discount"))
    df = df.withColumns({
        "sku": sku,
        "sale_date": strict_sale_date(F.col("sale_date"), rules.min_date, rules.max_date),
        "units": quantity_units(F.col("quantity")),
        "amount_net": amount_net,
        "amount_discount": amount_discount,
    })
    df = df.filter(F.col("sale_date").isNotNull() & F.col("sku").isNotNull() & (F.col("sku") != "") & (F.col("units") > 0))
    df = df.withColumns({
        "net_sales": F.col("amount_net") - F.col("amount_discount"),
        "avg_selling_price": F.col("amount_net") / F.col("units"),
        "discount_rate": F.when(F.col("amount_net") == 0, F.lit(0.0)).otherwise(F.col("amount_discount") / F.col("amount_net")),
        "year": F.year("sale_date"),
        "month": F.month("sale_date"),
        "week": F.weekofyear("sale_date"),
    })
    df = sku_parts(df)
    rest = [c for c in df.columns if c not in CLEAN_SALES_COLUMNS and c != "quantity"]
    return df.select(*CLEAN_SALES_COLUMNS, *rest)


def parse_sales_dates(raw: DataFrame) -> DataFrame:
    """Lines whose date text is longer than 8 characters and starts with a valid yyyy-MM-dd date."""
    parsed = F.when(F.length("sale_date") > 8, iso_date_prefix(F.col("sale_date")))
    return raw.select("internal_id", "exported_at", "sale_date", parsed.alias("parsed_date")).filter(
        F.col("parsed_date").isNotNull())


# ---------------------------------------------------------------- validation

@dataclass(frozen=True)
class RowContract:
    """Bounds and allowed values of a valid export line."""
    min_date: str = "2022-01-01"
    max_date: str = "2024-12-31"
    min_quantity: float = 0.0
    max_quantity: float = 10000.0
    min_amount: float = 0.0
    max_amount: float = 100000.0
    min_discount: float = 0.0
    min_week: int = 1
    max_week: int = 53
    order_types: tuple[str, ...] = ("Sale", "Return", "Exchange", "Refund")
    customer_categories: tuple[str, ...] = ("Own Retail", "Brand", "Wholesale", "Online")
    markets: tuple[str, ...] = ("NZL_New Zealand", "AUS_Australia")
    currencies: tuple[str, ...] = ("New Zealand Dollar", "Australian Dollar", "US Dollar", "Euro")
    rule_order: tuple[str, ...] = field(default=(
        "sku", "sale_date", "quantity", "amount_net", "amount_discount", "week_number",
        "order_type", "customer_category", "market", "currency"))


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def rule_failures(contract: RowContract = RowContract()) -> dict[str, Column]:
    """Column name -> Boolean 'this rule fails' over trimmed text columns."""
    t = {c: strip_ws(F.col(c)) for c in ("sku", "sale_date", "quantity", "amount_net", "amount_discount",
                                         "week_number", "order_type", "customer_category", "market", "currency")}
    date = strict_sale_date(t["sale_date"], contract.min_date, contract.max_date)
    qty = numeral(t["quantity"])
    net = numeral(F.regexp_replace(t["amount_net"], r"[$,]", ""))
    disc = numeral(F.regexp_replace(t["amount_discount"], r"[$,]", ""))
    week = F.when(t["week_number"].rlike(r"^[+-]?[0-9]+$"), t["week_number"].try_cast("long"))

    def optional(col: str, ok: Column) -> Column:
        return ~_blank(t[col]) & ~F.coalesce(ok, F.lit(False))

    return {
        "sku": _blank(t["sku"]),
        "sale_date": _blank(t["sale_date"]) | date.isNull(),
        "quantity": _blank(t["quantity"]) | ~F.coalesce(qty.between(contract.min_quantity, contract.max_quantity), F.lit(False)),
        "amount_net": optional("amount_net", net.between(contract.min_amount, contract.max_amount)),
        "amount_discount": optional("amount_discount", disc >= contract.min_discount),
        "week_number": optional("week_number", week.between(contract.min_week, contract.max_week)),
        "order_type": optional("order_type", t["order_type"].isin(*contract.order_types)),
        "customer_category": optional("customer_category", t["customer_category"].isin(*contract.customer_categories)),
        "market": optional("market", t["market"].isin(*contract.markets)),
        "currency": optional("currency", t["currency"].isin(*contract.currencies)),
    }


def violations(contract: RowContract = RowContract()) -> Column:
    fails = rule_failures(contract)
    return F.array_compact(F.array(*[F.when(fails[c], F.lit(c)) for c in contract.rule_order]))


def validate_sales(raw: DataFrame, contract: RowContract = RowContract()) -> DataFrame:
    """Every line with its broken rules; ``is_valid`` when there are none."""
    v = violations(contract)
    return raw.select(
        "*", v.alias("violations")
    ).withColumns({
        "sku": F.upper(strip_ws(F.col("sku"))),
        "is_valid": F.size("violations") == 0,
    })


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """One row: how many lines equal an earlier one in all columns.

    Equal lines share their ``internal_id``, so only lines whose id comes back are compared, after they were dealt by
    it: a task then holds the different lines of its share, not those of all it reads.
    """
    _, repeated = split_repeats(raw)
    copies = repeated.repartition("internal_id").groupBy(*raw.columns).agg((F.count(F.lit(1)) - 1).alias("_more"))
    return copies.select(F.coalesce(F.sum("_more"), F.lit(0)).cast("double"))


def validation_report(raw: DataFrame, contract: RowContract = RowContract()) -> DataFrame:
    """Long (metric, column_name, value) quality report of raw lines."""
    fails = rule_failures(contract)
    cols = raw.columns
    any_fail = F.lit(False)
    for c in contract.rule_order:
        any_fail = any_fail | fails[c]
    aggs = [F.count(F.lit(1)).cast("double").alias("rows"),
            F.count_if(~any_fail).cast("double").alias("valid_rows")]
    aggs += [F.count_if(fails[c]).cast("double").alias(f"fail__{c}") for c in contract.rule_order]
    aggs += [F.count_if(F.col(c).isNull() | (strip_ws(F.col(c).cast("string")) == "")).cast("double").alias(f"miss__{c}") for c in cols]
    summary = raw.agg(*aggs).withColumn("duplicate_rows", duplicate_rows(raw).scalar())
    def entry(metric: str, column_name: str, value: Column) -> Column:
        return F.struct(F.lit(metric).alias("metric"), F.lit(column_name).alias("column_name"),
                        value.cast("double").alias("value"))

    entries = [
        entry("rows", "", F.col("rows")),
        entry("valid_rows", "", F.col("valid_rows")),
        entry("invalid_rows", "", F.col("rows") - F.col("valid_rows")),
    ]
    entries += [entry("rule_failures", c, F.col(f"fail__{c}")) for c in contract.rule_order]
    entries += [entry("missing", c, F.col(f"miss__{c}")) for c in cols]
    entries += [
        entry("duplicate_rows", "", F.col("duplicate_rows")),
        entry("quality_score", "",
              F.when(F.col("rows") > 0, F.col("valid_rows") / F.col("rows")).otherwise(F.lit(0.0))),
    ]
    out = summary.select(F.inline(F.array(*entries)))
    return out.filter((F.col("metric") != "rule_failures") | (F.col("value") > 0))


def sales_summary(raw: DataFrame) -> DataFrame:
    """Rows, columns, distinct SKUs (null counts once), date range, null-cell quality score, markets."""
    cols = raw.columns
    ncols = len(cols)
    valid_date = F.when(F.col("sale_date").rlike(ISO_DATE_PREFIX + "$"), iso_date_prefix(F.col("sale_date")))
    null_cells = sum((F.col(c).isNull().cast("long") for c in cols[1:]), F.col(cols[0]).isNull().cast("long"))
    agg = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        (F.count_distinct("sku") + F.max(F.col("sku").isNull().cast("int"))).alias("unique_skus"),
        F.min(valid_date).alias("min_date"),
        F.max(valid_date).alias("max_date"),
        F.sum(null_cells).alias("_nulls"),
        F.count_distinct("market").alias("unique_markets"),
    )
    return agg.select(
        "total_rows",
        F.lit(ncols).alias("total_columns"),
        F.coalesce(F.col("unique_skus"), F.lit(0)).cast("long").alias("unique_skus"),
        "min_date",
        "max_date",
        F.when(F.col("total_rows") > 0, F.lit(1.0) - F.col("_nulls") / (F.col("total_rows") * F.lit(ncols)))
        .otherwise(F.lit(0.0)).alias("data_quality_score"),
        "unique_markets",
    )


__all__ = ["CANONICAL_COLUMNS", "NUMERAL_PATTERN", "clean_sales", "latest_lines", "parse_sales_dates",
           "validate_sales", "validation_report", "sales_summary", "sku_parts", "CleaningRules", "RowContract"]
