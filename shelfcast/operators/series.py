"""Demand series: bucketed totals, gap-free series at any grain, rollups.

Plan shape, chosen for skew and scale: lines are first summed per
(keys, period) with a map-side partial aggregate, so a SKU carrying a third
of all lines is pre-aggregated before it is shuffled and is then spread over
partitions by period. A second, small shuffle packs each series into arrays
keyed by the global calendar; gaps are filled by looking periods up in a map,
so there is no spine table and no join. The calendar bounds are scalar
subqueries over the fact, shared by every series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ["units", "net_sales", "total_discount", "transactions"]
FREQS = ("W", "M")
# Money is summed as an exact decimal, so totals do not depend on the order
# in which partitions and lines are added up; they are doubles again after.
MONEY = "decimal(38,6)"


def money_sum(column: str) -> Column:
    return F.sum(F.col(column).cast(MONEY)).cast("double")


def check_freq(freq: str) -> str:
    if freq not in FREQS:
        raise ValueError(f"freq must be 'W' or 'M', got {freq!r}")
    return freq


def bucket(date: Column, freq: str) -> Column:
    """Monday of the week, or the first day of the month."""
    return F.trunc(date, "week" if check_freq(freq) == "W" else "month")


def step_interval(freq: str) -> Column:
    return F.expr("INTERVAL 7 DAYS") if check_freq(freq) == "W" else F.expr("INTERVAL 1 MONTH")


def period_at(first: Column, index: Column, freq: str) -> Column:
    """Period ``index`` steps after ``first`` (0-based)."""
    if check_freq(freq) == "W":
        return F.date_add(first, (index * 7).cast("int"))
    return F.add_months(first, index.cast("int"))


def future_period(last: Column, step: Column, freq: str) -> Column:
    return period_at(last, step, freq)


def calendar_bounds(clean: DataFrame, freq: str) -> tuple[Column, Column]:
    """(first, last) period of the whole fact, from one scalar subquery."""
    b = clean.select(F.struct(bucket(F.min("sale_date"), freq).alias("lo"),
                              bucket(F.max("sale_date"), freq).alias("hi"))).scalar()
    return b["lo"], b["hi"]


def totals_bounds(totals: DataFrame) -> tuple[Column, Column]:
    """(first, last) period of a sparse totals table, from one scalar subquery."""
    b = totals.select(F.struct(F.min("period").alias("lo"), F.max("period").alias("hi"))).scalar()
    return b["lo"], b["hi"]


def period_totals(clean: DataFrame, keys: list[str], freq: str) -> DataFrame:
    """Sparse totals per (keys, period): only periods with lines."""
    return clean.groupBy(*keys, bucket(F.col("sale_date"), freq).alias("period")).agg(
        F.sum("units").alias("units"),
        money_sum("amount_net").alias("amount_net"),
        money_sum("amount_discount").alias("amount_discount"),
        F.count(F.lit(1)).alias("transactions"),
    )


def weekly_demand(clean: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or ["sku_forecast", "market_channel"]
    return period_totals(clean, keys, "W")


def monthly_demand(clean: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or ["style", "colour", "gender"]
    return period_totals(clean, keys, "M")


def _dense(values: Column, periods: Column, lo: Column, hi: Column, freq: str, field: str, zero: Column) -> Column:
    lookup = F.map_from_arrays(periods, values)
    return F.transform(
        F.sequence(lo, hi, step_interval(freq)),
        lambda p: F.coalesce(F.try_element_at(lookup, p), zero))


def pack_series(totals: DataFrame, keys: list[str], freq: str, lo: Column, hi: Column,
                measures: bool = True) -> DataFrame:
    """One row per series: ``first_period``, ``last_period``, ``n`` and dense arrays.

    ``y`` holds units per period from ``lo`` to ``hi``; with ``measures`` the
    other sums come along as ``net_sales``, ``total_discount`` and
    ``transactions`` arrays. Periods without lines are 0.
    """
    aggs = [F.collect_list("period").alias("_p"), F.collect_list("units").alias("_u")]
    if measures:
        aggs += [F.collect_list("amount_net").alias("_s"), F.collect_list("amount_discount").alias("_d"),
                 F.collect_list("transactions").alias("_t")]
    # Bounds are projected first: subqueries may not appear inside lambdas.
    packed = totals.groupBy(*keys).agg(*aggs).withColumns({"first_period": lo, "last_period": hi})
    lo, hi = F.col("first_period"), F.col("last_period")
    cols = {
        "y": _dense(F.col("_u"), F.col("_p"), lo, hi, freq, "units", F.lit(0.0)),
    }
    if measures:
        cols.update({
            "net_sales": _dense(F.col("_s"), F.col("_p"), lo, hi, freq, "net_sales", F.lit(0.0)),
            "total_discount": _dense(F.col("_d"), F.col("_p"), lo, hi, freq, "total_discount", F.lit(0.0)),
            "transactions": _dense(F.col("_t"), F.col("_p"), lo, hi, freq, "transactions", F.lit(0).cast("long")),
        })
    out = packed.withColumns(cols).withColumn("n", F.size("y"))
    return out.select(*keys, "first_period", "last_period", "n", "y",
                      *(["net_sales", "total_discount", "transactions"] if measures else []))


def packed_units(clean: DataFrame, keys: list[str], freq: str = "W") -> DataFrame:
    """Packed histories ``(keys, first_period, last_period, n, y)`` for forecasting."""
    totals = period_totals(clean, keys, freq)
    lo, hi = totals_bounds(totals)
    return pack_series(totals, keys, freq, lo, hi, measures=False)


def packed_measures(clean: DataFrame, keys: list[str], freq: str = "W") -> DataFrame:
    """Packed histories with units (``y``), sales, discount and transaction arrays."""
    totals = period_totals(clean, keys, freq)
    lo, hi = totals_bounds(totals)
    return pack_series(totals, keys, freq, lo, hi, measures=True)


def derive_metrics(df: DataFrame) -> DataFrame:
    """Average price, discount rate, year and month of a series row."""
    return df.withColumns({
        "avg_selling_price": F.when(F.col("units") > 0, F.col("net_sales") / F.col("units")).otherwise(F.lit(0.0)),
        "discount_rate": F.when(F.col("net_sales") > 0,
                                F.col("total_discount") / (F.col("net_sales") + F.col("total_discount"))).otherwise(F.lit(0.0)),
        "year": F.year("period"),
        "month": F.month("period"),
    })


SERIES_VALUE_COLUMNS = ["units", "net_sales", "total_discount", "transactions", "avg_selling_price",
                        "discount_rate", "year", "month"]


def dense_rows(totals: DataFrame, keys: list[str], freq: str, lo: Column, hi: Column) -> DataFrame:
    """One row per series and period from ``lo`` to ``hi``; periods without lines are 0.

    Each series keeps its totals in one map, in which every period is looked up once for all measures.
    """
    sums = F.struct(F.col("units"), F.col("amount_net").alias("net_sales"), F.col("amount_discount").alias("total_discount"), F.col("transactions"))
    found = totals.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(F.col("period"), sums))).alias("_found"))
    rows = found.withColumns({"_lo": lo, "_hi": hi}).select(
        *keys, "_found", F.explode(F.sequence("_lo", "_hi", step_interval(freq))).alias("period"))
    rows = rows.select(*keys, "period", F.try_element_at("_found", "period").alias("_v")).select(
        *keys, "period", *[F.coalesce(F.col(f"_v.{m}"), F.lit(0).cast("long") if m == "transactions" else F.lit(0.0)).alias(m) for m in MEASURES])
    return derive_metrics(rows).select(*keys, "period", *SERIES_VALUE_COLUMNS)


def build_series(clean: DataFrame, grain: list[str] | None = None, freq: str = "W") -> DataFrame:
    """Gap-free series: every key with any line x every period of the shared calendar.

    Periods before a launch count as zero demand; null key values form a key
    of their own.
    """
    grain = list(grain or ["sku_forecast"])
    check_freq(freq)
    missing = [c for c in grain if c not in clean.columns]
    if missing:
        raise ValueError(f"grain columns not in the sales fact: {missing}")
    totals = period_totals(clean, grain, freq)
    lo, hi = totals_bounds(totals)
    return dense_rows(totals, grain, freq, lo, hi)


# Standard grains of the stored series catalogue.
STANDARD_GRAINS: dict[str, list[str]] = {
    "sku": ["sku_forecast"],
    "sku_channel": ["sku", "market_channel"],
    "style_colour_gender": ["style", "colour", "gender"],
    "channel": ["market_channel"],
    "style": ["style"],
    "range": ["range_segment"],
}
ALL_GRAIN_KEYS = ["sku_forecast", "sku", "market_channel", "style", "colour", "gender", "range_segment"]


def demand_cells(clean: DataFrame, freqs: tuple[str, ...] = FREQS) -> DataFrame:
    """The finest totals from which every standard grain and frequency can be summed; lines are read only here.

    A week may reach into two months, so cells are cut at both. Money stays an exact decimal.
    """
    periods = [bucket(F.col("sale_date"), f).alias(f"period_{f}") for f in freqs]
    return clean.groupBy(*ALL_GRAIN_KEYS, *periods).agg(
        F.sum("units").alias("units"), F.sum(F.col("amount_net").cast(MONEY)).alias("amount_net"),
        F.sum(F.col("amount_discount").cast(MONEY)).alias("amount_discount"), F.count(F.lit(1)).alias("transactions"))


def all_grain_series(clean: DataFrame, freqs: tuple[str, ...] = FREQS, grains: dict[str, list[str]] | None = None) -> DataFrame:
    """Series at every standard grain and frequency (see ``series_from_cells``, for cells that are stored first)."""
    return series_from_cells(demand_cells(clean, freqs), freqs, grains)


def series_from_cells(cells: DataFrame, freqs: tuple[str, ...] = FREQS, grains: dict[str, list[str]] | None = None) -> DataFrame:
    """Series at every standard grain and frequency, rolled up from ``demand_cells``.

    Each grain is summed from the coarsest finer grain that has its keys, and from the cells if there is none. So
    lines are never copied for each grain. Without cells there are no series.
    """
    grains = grains or STANDARD_GRAINS
    pieces = []
    for f in freqs:
        lo, hi = totals_bounds(cells.select(F.col(f"period_{f}").alias("period")))
        done: dict[str, DataFrame] = {}
        for grain in sorted(grains, key=lambda g: -len(grains[g])):
            keys = grains[grain]
            finer = [g for g in done if set(keys) < set(grains[g])]
            source = done[min(finer, key=lambda g: len(grains[g]))] if finer else cells.withColumn("period", F.col(f"period_{f}"))
            done[grain] = source.groupBy(*keys, "period").agg(*[F.sum(c).alias(c) for c in ("units", "amount_net", "amount_discount", "transactions")])
        totals = None
        for grain, table in done.items():
            own = table.select(F.lit(grain).alias("grain"), F.lit(f).alias("freq"),
                               *[F.col(c) if c in grains[grain] else F.lit(None).cast("string").alias(c) for c in ALL_GRAIN_KEYS], "period", "units",
                               F.col("amount_net").cast("double").alias("amount_net"), F.col("amount_discount").cast("double").alias("amount_discount"), "transactions")
            totals = own if totals is None else totals.unionByName(own)
        keys = ["grain", "freq", *ALL_GRAIN_KEYS]
        pieces.append(dense_rows(totals, keys, f, lo, hi))
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out


def series_stats(series: DataFrame, key: str = "sku_forecast") -> DataFrame:
    """Profile of a series table in one aggregate."""
    return series.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("period").alias("min_period"),
        F.max("period").alias("max_period"),
        F.sum("units").alias("total_units"),
        F.sum("net_sales").alias("total_sales"),
        F.avg("transactions").alias("avg_transactions"),
        F.count_if(F.col("units") == 0).alias("zero_rows"),
        F.count_if(F.col("units") > 0).alias("positive_rows"),
        (F.count_distinct(key) + F.coalesce(F.max(F.col(key).isNull().cast("long")), F.lit(0))).alias("unique_keys"),
    )


def parent_of(sku_forecast: Column) -> Column:
    return F.split(sku_forecast, "-", -1)[0]


def parent_rollup(series: DataFrame) -> DataFrame:
    """Dense series of every product parent with its sorted member list."""
    s = series.withColumn("sku_parent", parent_of(F.col("sku_forecast")))
    totals = s.groupBy("sku_parent", "period").agg(
        F.sum("units").alias("units"), F.sum("net_sales").alias("net_sales"),
        F.sum("transactions").alias("transactions"))
    members = s.groupBy("sku_parent").agg(F.array_sort(F.collect_set("sku_forecast")).alias("members"))
    return totals.join(members, "sku_parent", "left")


def parent_style_rollup(series: DataFrame) -> DataFrame:
    parts = F.split(F.col("sku_forecast"), "-", -1)
    s = series.withColumns({
        "sku_parent": F.coalesce(F.get(parts, 0), F.lit("")),
        "sku_style": F.coalesce(F.get(parts, 1), F.lit("")),
    })
    return s.groupBy("sku_parent", "sku_style", "period").agg(
        F.sum("units").alias("units"), F.sum("net_sales").alias("net_sales"),
        F.sum("transactions").alias("transactions"))


def weighted_price(series: DataFrame, fallback: float = 25.0) -> DataFrame:
    """Family price at total sales over total units, ``fallback`` without units."""
    s = series.withColumn("sku_parent", parent_of(F.col("sku_forecast")))
    return s.groupBy("sku_parent").agg(
        F.sum("units").alias("total_units"), F.sum("net_sales").alias("total_sales")
    ).withColumn("price", F.when(F.col("total_units") > 0, F.col("total_sales") / F.col("total_units"))
                 .otherwise(F.lit(fallback)))


def series_overview(series: DataFrame, keys: list[str]) -> DataFrame:
    return series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("periods"),
        F.sum("units").alias("total_units"),
        F.sum("net_sales").alias("total_sales"),
        F.avg("avg_selling_price").alias("avg_price"),
        F.avg("units").alias("avg_units"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )


def recent_periods(series: DataFrame, keys: list[str], n: int = 52) -> DataFrame:
    """The latest ``n`` periods of each series, numbered from the oldest kept."""
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy(F.col("period").desc())
    ranked = series.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
    cnt = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return ranked.withColumn("position", (cnt - F.col("_r") + 1).cast("int")).drop("_r")
