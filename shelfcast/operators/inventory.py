"""Replenishment rules for every series at once.

Parameters are columns, so each series can carry its own service level,
lead time and pack sizes. Statistics, levels, risk and the order schedule
are expressions over one row per series (history array ``y``, forecast
array ``f`` and parameter columns); the schedule is an ``aggregate`` fold
over the forecast. The only shuffles are the parameter lookups.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import arr_mean, arr_pop_std, arr_sum, dlit, let
from shelfcast.functions.sku import normalize_size
from shelfcast.functions.text import strip_ws

# Default stock policy for series without parameters.
PARAM_DEFAULTS: dict[str, float | int] = {
    "current_on_hand": 0.0,
    "on_order": 0.0,
    "target_service_level": 0.95,
    "safety_stock_multiplier": 1.0,
    "minimum_order_quantity": 0.0,
    "order_multiple": 1.0,
    "lead_time_periods": 4,
    "review_period": 1,
}
PARAM_COLUMNS = list(PARAM_DEFAULTS)

# Service levels and their normal z-scores; the nearest level applies, the lower one on a tie.
SERVICE_LEVEL_Z = [(0.80, 0.84), (0.85, 1.04), (0.90, 1.28), (0.95, 1.65), (0.99, 2.33), (0.999, 3.09)]


def _value(c: str) -> Column:
    col = F.col(c)
    if isinstance(PARAM_DEFAULTS[c], float):
        return F.when(~F.isnan(col), col)
    return col


def current_params(updates: DataFrame) -> DataFrame:
    """One current row per (sku_key, market_channel): latest ``updated_at``, ties to the larger id.

    ``max_by`` is a partial aggregate, so stacked updates collapse before the
    shuffle; the result does not depend on row order. Values stay as given
    (nulls mean "use the default").
    """
    keyed = updates.withColumn("sku_key", F.upper(strip_ws(F.col("sku"))))
    winner = F.max_by(F.struct("param_id", *PARAM_COLUMNS, "updated_at"), F.struct("updated_at", "param_id"))
    return keyed.groupBy("sku_key", "market_channel").agg(winner.alias("_w")).select(
        "sku_key", "market_channel", "_w.param_id", *[f"_w.{c}" for c in PARAM_COLUMNS], "_w.updated_at")


def with_defaults(params: DataFrame) -> DataFrame:
    """Fill null (or NaN) parameters with the policy defaults."""
    return params.withColumns({c: F.coalesce(_value(c), F.lit(v)) for c, v in PARAM_DEFAULTS.items()})


def resolve_params(series: DataFrame, params: DataFrame, sku_col: str = "sku_forecast",
                   channel_col: str = "market_channel") -> DataFrame:
    """Attach parameters: exact (sku, channel) row, else the SKU's all-channel row, else defaults.

    Both lookups are equi-joins on the series key, so they shuffle by key
    (or broadcast when the parameter table is small at run time).
    """
    exact = params.filter(F.col("market_channel").isNotNull()).select(
        F.col("sku_key").alias("_k1"), F.col("market_channel").alias("_c1"),
        *[F.col(c).alias(f"_e_{c}") for c in PARAM_COLUMNS], F.col("param_id").alias("_e_id"))
    generic = params.filter(F.col("market_channel").isNull()).select(
        F.col("sku_key").alias("_k2"), *[F.col(c).alias(f"_g_{c}") for c in PARAM_COLUMNS],
        F.col("param_id").alias("_g_id"))
    j = series.join(exact, (F.col(sku_col) == F.col("_k1")) & (F.col(channel_col) == F.col("_c1")), "left")
    j = j.join(generic, F.col(sku_col) == F.col("_k2"), "left")
    source = (F.when(F.col("_e_id").isNotNull(), F.lit("sku_channel"))
              .when(F.col("_g_id").isNotNull(), F.lit("sku")).otherwise(F.lit("default")))
    cols = {}
    for c, v in PARAM_DEFAULTS.items():
        e, g = F.col(f"_e_{c}"), F.col(f"_g_{c}")
        if isinstance(v, float):
            e, g = F.when(~F.isnan(e), e), F.when(~F.isnan(g), g)
        cols[c] = F.when(F.col("_e_id").isNotNull(), F.coalesce(e, F.lit(v))).when(
            F.col("_g_id").isNotNull(), F.coalesce(g, F.lit(v))).otherwise(F.lit(v))
    cols["param_id"] = F.coalesce(F.col("_e_id"), F.col("_g_id"))
    cols["param_source"] = source
    out = j.withColumns(cols)
    return out.drop(*[c for c in out.columns if c.startswith("_e_") or c.startswith("_g_") or c in ("_k1", "_c1", "_k2")])


def demand_statistics(y: Column, f: Column, lead_window: int = 4) -> Column:
    """Struct of history and forecast statistics (history values below 0 are ignored)."""
    def body(h: Column) -> Column:
        cnt = F.size(h)
        mean = F.coalesce(arr_mean(h), dlit(0.0))
        std = F.when(cnt > 1, arr_pop_std(h)).otherwise(dlit(0.0))
        return F.struct(
            mean.alias("mean_demand"), std.alias("std_demand"),
            F.when(mean > 0, std / mean).otherwise(dlit(0.0)).alias("cv_demand"),
            arr_sum(h).alias("total_historical_units"),
            F.size(F.filter(h, lambda x: x > 0)).cast("long").alias("periods_with_demand"),
            cnt.cast("long").alias("total_periods"),
            arr_mean(f).alias("forecast_mean"), arr_pop_std(f).alias("forecast_std"),
            arr_mean(F.slice(f, 1, lead_window)).alias("lead_time_demand"))
    return let(F.filter(y, lambda x: x >= 0), body)


def z_score(level: Column) -> Column:
    table = F.array(*[F.struct(dlit(lv).alias("level"), dlit(z).alias("z")) for lv, z in SERVICE_LEVEL_Z])
    nearest = F.array_min(F.transform(table, lambda t: F.struct(
        F.abs(level - t["level"]).alias("d"), t["level"].alias("level"), t["z"].alias("z"))))
    return nearest["z"]


def order_quantity(position: Column, reorder_point: Column, order_up_to: Column, minimum: Column,
                   multiple: Column) -> Column:
    """0 above the reorder point, else the gap to the up-to level (at least the minimum),
    rounded up to the pack multiple when it exceeds 1."""
    raw = F.greatest(order_up_to - position, minimum)
    packed = F.when(multiple > 1, F.ceil(raw / multiple) * multiple).otherwise(raw)
    return F.when(position > reorder_point, dlit(0.0)).otherwise(packed.cast("double"))


def normal_cdf(x: Column) -> Column:
    """Closed-form approximation 0.5 (1 + sign(x) sqrt(1 - exp(-2 x^2 / pi)))."""
    return dlit(0.5) * (dlit(1.0) + F.signum(x) * F.sqrt(dlit(1.0) - F.exp(dlit(-2.0) * x * x / dlit(math.pi))))


def signals(df: DataFrame, periods_per_year: int = 52) -> DataFrame:
    """Add statistics and every signal to rows holding ``y``, ``f`` and resolved parameters."""
    st = demand_statistics(F.col("y"), F.col("f"))
    df = df.withColumn("_st", st).withColumns({k: F.col(f"_st.{k}") for k in [
        "mean_demand", "std_demand", "cv_demand", "total_historical_units", "periods_with_demand",
        "total_periods", "forecast_mean", "forecast_std", "lead_time_demand"]}).drop("_st")
    lt = F.col("lead_time_periods").cast("double")
    df = df.withColumn("z", z_score(F.col("target_service_level")))
    df = df.withColumn("safety_stock", F.col("z") * F.col("std_demand") * F.sqrt(lt) * F.col("safety_stock_multiplier"))
    df = df.withColumn("reorder_point", F.col("lead_time_demand") * lt + F.col("safety_stock"))
    df = df.withColumn("order_up_to_level", F.col("reorder_point") + F.col("mean_demand") * F.col("review_period"))
    df = df.withColumn("position", F.col("current_on_hand") + F.col("on_order"))
    df = df.withColumn("suggested_order_quantity", order_quantity(
        F.col("position"), F.col("reorder_point"), F.col("order_up_to_level"),
        F.col("minimum_order_quantity"), F.col("order_multiple")))
    denom = F.col("std_demand") * F.sqrt(lt)
    lt_demand = F.col("lead_time_demand") * lt
    risk = F.when(denom == 0, F.when(F.col("position") < lt_demand, dlit(1.0)).otherwise(dlit(0.0))).otherwise(
        F.least(dlit(1.0), F.greatest(dlit(0.0), dlit(1.0) - normal_cdf((F.col("position") - lt_demand) / denom))))
    df = df.withColumn("_risk", risk)
    df = df.withColumns({
        "stockout_risk_percent": dlit(100.0) * F.col("_risk"),
        "service_level_achieved": dlit(1.0) - F.col("_risk"),
        "weeks_of_cover": F.when(F.col("mean_demand") > 0, F.col("position") / F.col("mean_demand")).otherwise(dlit(float("inf"))),
        "turnover_rate": F.when(F.col("position") > 0, dlit(float(periods_per_year)) * F.col("mean_demand") / (F.col("position") / 2.0)).otherwise(dlit(0.0)),
    })
    return df.drop("_risk")


def order_schedule(df: DataFrame, keys: list[str]) -> DataFrame:
    """Period-by-period plan: stock before, order, stock and on-order after, for each forecast step.

    Orders arrive at once and existing on-order stock is cleared without
    being received when an order fires, as the policy has always assumed.
    """
    row_type = ("struct<step:int,forecast_demand:double,inventory_before:double,on_order_before:double,"
                "order_quantity:double,inventory_after:double,on_order_after:double>")
    init = F.struct(F.col("current_on_hand").cast("double").alias("inv"), F.col("on_order").cast("double").alias("oo"),
                    F.array().cast(f"array<{row_type}>").alias("rows"))
    rop, out, mn, mult = (F.col("reorder_point"), F.col("order_up_to_level"), F.col("minimum_order_quantity"),
                          F.col("order_multiple"))

    def step(st: Column, x: Column) -> Column:
        pos = st["inv"] + st["oo"]
        q = order_quantity(pos, rop, out, mn, mult)
        fired = pos <= rop
        row = F.struct(x["step"].cast("int").alias("step"), x["f"].alias("forecast_demand"),
                       st["inv"].alias("inventory_before"), st["oo"].alias("on_order_before"), q.alias("order_quantity"),
                       (st["inv"] + q).alias("inventory_after"), (st["oo"] + q).alias("on_order_after"))
        inv = F.when(fired, st["inv"] + q).otherwise(st["inv"])
        return F.struct(F.greatest(dlit(0.0), inv - x["f"]).alias("inv"),
                        F.when(fired, dlit(0.0)).otherwise(st["oo"]).alias("oo"),
                        F.concat(st["rows"], F.array(row)).alias("rows"))

    steps = F.arrays_zip(F.sequence(F.lit(1), F.greatest(F.size("f"), F.lit(1))).alias("step"), F.col("f").alias("f"))
    plan = F.aggregate(F.filter(steps, lambda s: s["f"].isNotNull()), init, step)["rows"]
    return df.select(*keys, F.inline(plan))


def replenishment_exceptions(signals: DataFrame, keys: list[str], max_weeks_of_cover: float = 52.0) -> DataFrame:
    """Series whose stock position is below safety stock, or lasts longer than ``max_weeks_of_cover``.

    Values are compared at 6 decimals, so equal ones are no exception; NaN never is one. ``has_parameters``
    is false where the stock is only the default, not a known shortage.
    """
    def above(a: Column, b: Column) -> Column:
        return F.coalesce(~F.isnan(a) & ~F.isnan(b) & (F.round(a, 6) > F.round(b, 6)), F.lit(False))

    flagged = signals.select(
        *keys, "position", "safety_stock", "weeks_of_cover", "suggested_order_quantity",
        above(F.col("safety_stock"), F.col("position")).alias("below_safety_stock"),
        above(F.col("weeks_of_cover"), dlit(float(max_weeks_of_cover))).alias("excess_cover"),
        (F.col("param_source") != "default").alias("has_parameters"))
    return flagged.filter(F.col("below_safety_stock") | F.col("excess_cover"))


def size_order_plan(schedule: DataFrame, sales: DataFrame, keys: list[str]) -> DataFrame:
    """Every planned order split into whole units per size, in proportion to the units sold of each size.

    A size gets its exact part rounded down. Units left over go one each to the sizes with the largest remainders,
    of equal ones to the first in code-point order. So the sizes of an order always add up to it. Sold units
    are summed per series and size first; each series then has one row with its few sizes.
    """
    sold = sales.groupBy(*keys, normalize_size(F.col("sku_size")).alias("size")).agg(F.sum("units").alias("units"))
    sizes = sold.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.sum("units").alias("_all"), F.collect_list(F.struct("size", "units")).alias("_sizes"))
    orders = schedule.select(*keys, "step", F.ceil(F.round("order_quantity", 6)).cast("long").alias("total_units")).filter("total_units > 0")
    joined = orders.join(sizes, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]))

    def part(s: Column) -> Column:
        millionths = F.round(F.round(F.col("total_units") * s["units"] / F.col("_all"), 6) * 1e6).cast("long")
        return F.struct((-(millionths % 1_000_000)).alias("less"), s["size"].alias("size"), F.floor(millionths / 1_000_000).alias("whole"))

    parts = joined.withColumn("_parts", F.array_sort(F.transform("_sizes", part)))
    left = F.col("total_units") - F.aggregate("_parts", F.lit(0).cast("long"), lambda n, p: n + p["whole"])
    rows = parts.select(*keys, "step", "total_units", left.alias("_left"), F.posexplode("_parts").alias("_i", "_p"))
    units = F.col("_p.whole") + (F.col("_i") < F.col("_left")).cast("long")
    return rows.select(*keys, "step", F.col("_p.size").alias("size"), units.alias("units"), "total_units").filter("units > 0")
