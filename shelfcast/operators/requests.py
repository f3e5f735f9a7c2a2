"""Planner requests: resolve SKU inputs to product families and answer them.

Matching is an equi-join: each distinct SKU is expanded into its prefixes
(a SKU is a short code, so this multiplies the distinct-SKU table by its
length, never the line table), and a request joins on prefix or on the
exact SKU. Lines are summed per SKU (and per SKU and week) before the join,
so a family carrying a large share of all lines never travels as lines.

Many planners ask for the same families. Each distinct family is summed once, and each
distinct (family, model, horizon) is forecast once; requests pick up finished answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import models as M
from shelfcast.functions.arrays import arr_mean, arr_sum, let
from shelfcast.functions.text import strip_ws
from shelfcast.operators.series import MONEY, bucket, future_period, money_sum

# Model names a request may name for a baseline forecast ('auto' and null choose automatically).
REQUEST_MODELS = ["auto", *M.BASELINE_MODELS]
# Models with fitted parameters have their own catalogue jobs; requests for them are not answered here.
FITTED_MODELS = ["arima", "auto_arima", "sarimax", "random_forest", "gradient_boosting"]
# What decides which lines a request covers. Requests that agree in it share one family.
FAMILY = ["pattern", "exact", "include_prebook"]
DEFAULT_HORIZON, DEFAULT_HISTORY, FALLBACK_PRICE = 13, 52, 25.0


def request_patterns(requests: DataFrame) -> DataFrame:
    """(request_id, pattern, exact): prefix matching for 1-2 pieces or 3 with a numeric last piece."""
    s = strip_ws(F.col("sku_input"))
    pieces = F.split(s, "-", -1)
    n = F.size(pieces)
    prefix = (n <= 2) | ((n == 3) & F.get(pieces, 2).rlike("^[0-9]+$"))
    return requests.select("request_id", s.alias("pattern"), (~prefix).alias("exact"),
                           F.coalesce(F.col("include_prebook"), F.lit(True)).alias("include_prebook"))


def counted(order_type: Column) -> Column:
    """Lines that count when prebooks are excluded: order type present and not 'Prebook'."""
    return order_type.isNotNull() & (order_type != "Prebook")


def sku_prefixes(skus: DataFrame) -> DataFrame:
    """(sku, prefix) for every prefix of every distinct SKU, the empty prefix included."""
    lengths = skus.select("sku", F.explode(F.sequence(F.lit(0), F.length("sku"))).alias("_len"))
    return lengths.select("sku", F.expr("substring(sku, 1, _len)").alias("prefix"))


def baseline_requests(requests: DataFrame) -> DataFrame:
    """Requests for automatic or baseline models, and those whose model name is unknown."""
    return requests.filter(F.col("model").isNull() | ~F.col("model").isin(*FITTED_MODELS))


def family_skus(requests: DataFrame, clean: DataFrame) -> DataFrame:
    """(pattern, exact, include_prebook, sku) for every distinct clean SKU of every distinct family."""
    families = request_patterns(requests).select(*FAMILY).distinct()
    skus = clean.select("sku").filter(F.col("sku").isNotNull()).distinct()
    by_prefix = families.filter(~F.col("exact")).join(sku_prefixes(skus), F.col("pattern") == F.col("prefix")).select(*FAMILY, "sku")
    by_exact = families.filter(F.col("exact")).join(skus, F.col("pattern") == F.col("sku")).select(*FAMILY, "sku")
    return by_prefix.unionByName(by_exact)


def per_request(requests: DataFrame, by_family: DataFrame) -> DataFrame:
    """Give every request the rows of its family."""
    return request_patterns(requests).join(by_family, FAMILY).drop(*FAMILY)


def sku_totals(clean: DataFrame) -> DataFrame:
    """Per SKU: totals over all lines and over counted lines (prebooks and unknown types excluded)."""
    c = counted(F.col("order_type"))
    return clean.groupBy("sku").agg(
        F.count(F.lit(1)).alias("lines_all"), F.sum("units").alias("units_all"),
        money_sum("amount_net").alias("amount_all"), F.min("sale_date").alias("first_all"),
        F.max("sale_date").alias("last_all"),
        F.count_if(c).alias("lines_cnt"), F.sum(F.when(c, F.col("units"))).alias("units_cnt"),
        F.sum(F.when(c, F.col("amount_net").cast(MONEY))).cast("double").alias("amount_cnt"),
        F.min(F.when(c, F.col("sale_date"))).alias("first_cnt"), F.max(F.when(c, F.col("sale_date"))).alias("last_cnt"))


def _pick(all_col: str, cnt_col: str) -> Column:
    return F.when(F.col("include_prebook"), F.col(all_col)).otherwise(F.col(cnt_col))


def matched_sku_totals(requests: DataFrame, clean: DataFrame) -> DataFrame:
    """(request_id, sku, lines, units, amount_net, first_date, last_date) over counted lines; empty SKUs dropped."""
    return per_request(requests, family_sku_totals(requests, clean))


def family_sku_totals(requests: DataFrame, clean: DataFrame) -> DataFrame:
    """Totals over counted lines of every SKU of every distinct family; empty SKUs dropped."""
    m = family_skus(requests, clean).join(sku_totals(clean), "sku")
    out = m.select(*FAMILY, "sku", _pick("lines_all", "lines_cnt").alias("lines"),
                   _pick("units_all", "units_cnt").alias("units"), _pick("amount_all", "amount_cnt").alias("amount_net"),
                   _pick("first_all", "first_cnt").alias("first_date"), _pick("last_all", "last_cnt").alias("last_date"))
    return out.filter(F.col("lines") > 0)


def family_summary(requests: DataFrame, clean: DataFrame) -> DataFrame:
    agg = family_sku_totals(requests, clean).groupBy(*FAMILY).agg(
        F.count(F.lit(1)).alias("total_skus"), F.sum("units").alias("total_units"),
        F.sum("amount_net").alias("total_sales"), F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"))
    agg = agg.withColumn("avg_selling_price", F.when(F.col("total_units") != 0, F.col("total_sales") / F.col("total_units"))
                         .otherwise(F.lit(0.0)))
    return per_request(requests, agg).join(requests.select("request_id", "sku_input"), "request_id").select(
        "request_id", "sku_input", "total_skus", "total_units", "total_sales", "avg_selling_price", "first_date", "last_date")


def family_weeks(requests: DataFrame, clean: DataFrame) -> DataFrame:
    """Units, net sales and transactions of every distinct family in every week it sold."""
    c = counted(F.col("order_type"))
    weekly = clean.groupBy("sku", bucket(F.col("sale_date"), "W").alias("period")).agg(
        F.sum("units").alias("u_all"), money_sum("amount_net").alias("s_all"), F.count(F.lit(1)).alias("t_all"),
        F.sum(F.when(c, F.col("units"))).alias("u_cnt"),
        F.sum(F.when(c, F.col("amount_net").cast(MONEY))).cast("double").alias("s_cnt"),
        F.count_if(c).alias("t_cnt"))
    m = family_skus(requests, clean).join(weekly, "sku")
    m = m.select(*FAMILY, "period", _pick("u_all", "u_cnt").alias("units"), _pick("s_all", "s_cnt").alias("net_sales"),
                 _pick("t_all", "t_cnt").alias("transactions"))
    return m.filter(F.col("transactions") > 0).groupBy(*FAMILY, "period").agg(
        F.sum("units").alias("units"), F.sum("net_sales").alias("net_sales"),
        F.sum("transactions").cast("long").alias("transactions"))


def packed_families(requests: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per distinct family with sales: its ``weeks`` in time order, all-time totals and price."""
    packed = family_weeks(requests, clean).groupBy(*FAMILY).agg(
        F.array_sort(F.collect_list(F.struct("period", "units", "net_sales", "transactions"))).alias("weeks"),
        F.sum("units").alias("total_units"), F.sum("net_sales").alias("total_sales"))
    return packed.withColumn("price", F.when(F.col("total_units") > 0, F.col("total_sales") / F.col("total_units"))
                             .otherwise(F.lit(FALLBACK_PRICE)))


def _latest_weeks(default_periods: int) -> Column:
    """The last ``history_periods`` of a family's weeks; none if that is not positive."""
    keep = F.least(F.greatest(F.coalesce("history_periods", F.lit(default_periods)), F.lit(0)), F.size("weeks"))
    return F.slice("weeks", F.size("weeks") - keep + 1, keep)


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Equality of all ``columns``, in which null equals null."""
    same = left[columns[0]].eqNullSafe(right[columns[0]])
    for c in columns[1:]:
        same = same & left[c].eqNullSafe(right[c])
    return same


def family_history(requests: DataFrame, clean: DataFrame, default_periods: int = DEFAULT_HISTORY) -> DataFrame:
    """Latest ``history_periods`` weeks with sales of each requested family, oldest first."""
    asked = request_patterns(requests).join(requests.select("request_id", "history_periods"), "request_id")
    cuts = asked.select(*FAMILY, "history_periods").distinct().join(packed_families(requests, clean), FAMILY).select(
        *FAMILY, "history_periods", _latest_weeks(default_periods).alias("weeks"))
    rows = asked.join(cuts, _same(asked, cuts, [*FAMILY, "history_periods"])).select("request_id", F.posexplode("weeks").alias("i", "w"))
    price = F.try_divide(F.col("w.net_sales"), F.col("w.units"))
    return rows.select("request_id", "w.period", "w.units", "w.net_sales", "w.transactions",
                       F.when(price.isNull() | F.isnan(price), F.lit(0.0)).otherwise(price).alias("avg_selling_price"),
                       (F.col("i") + 1).cast("int").alias("position"))


def run_request_model(model: Column, y: Column, horizon: Column) -> Column:
    """Struct(model_used, forecast, error) for a request's model name: 'auto'/null choose automatically."""
    is_auto = model.isNull() | (model == "auto")
    auto = let(M.auto_forecast(y, horizon), lambda a: F.struct(
        a["model_used"].alias("model_used"), a["forecast"].alias("forecast"), a["error"].alias("error")))
    named = let(M.model_forecast_by_name(model, y, horizon), lambda r: F.struct(
        model.alias("model_used"), r["forecast"].alias("forecast"), r["error"].alias("error")))
    return F.when(is_auto, auto).otherwise(named)


def request_checks(horizon: Column, model: Column) -> Column:
    """Error text for a bad horizon or an unknown model name, else null."""
    return (F.when((horizon < 1) | (horizon > 52), F.concat(F.lit("horizon must be 1 to 52, got "), horizon.cast("string")))
            .when(model.isNotNull() & ~model.isin(*REQUEST_MODELS), F.concat(F.lit("unknown model "), model)))


def family_answers(requests: DataFrame, families: DataFrame, default_horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Every baseline request with its family's forecast: ``answer`` holds forecast, model_used and error.

    Each distinct (family, model, horizon) is forecast once, on the units of all the family's weeks with sales.
    """
    requests = baseline_requests(requests)
    asked = request_patterns(requests).join(
        requests.select("request_id", "model", "history_periods", F.coalesce("horizon", F.lit(default_horizon)).alias("H")), "request_id")
    key = [*FAMILY, "model", "H"]
    distinct = asked.select(*key).distinct()
    known = families.withColumn("y", F.transform("weeks", lambda w: w["units"]))
    j = distinct.join(known, _same(distinct, known, FAMILY), "left").select(*[distinct[c] for c in key], "y", "weeks", "price", "total_units", "total_sales")
    j = j.withColumn("_check", F.coalesce(request_checks(F.col("H"), F.col("model")),
                                          F.when(F.col("y").isNull(), F.lit("no sales lines match the request"))))
    j = j.withColumn("_r", F.when(F.col("_check").isNull(), run_request_model(F.col("model"), F.col("y"), F.col("H"))))
    error = F.coalesce(F.col("_check"), F.col("_r.error"))
    answers = j.select(*key, "weeks", "price", "total_units", "total_sales", F.struct(
        F.when(error.isNull(), F.col("_r.forecast")).alias("forecast"),
        F.when(error.isNull(), F.col("_r.model_used")).when(F.col("model") != "auto", F.col("model")).alias("model_used"),
        error.alias("error")).alias("answer"))
    return asked.join(answers, _same(asked, answers, key)).select(
        asked["request_id"], asked["history_periods"], "weeks", "price", "total_units", "total_sales", "answer")


def family_forecast(requests: DataFrame, clean: DataFrame, default_horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Forecast units and revenue of each requested family over its weeks with sales (gaps not filled)."""
    j = family_answers(requests, packed_families(requests, clean), default_horizon)
    last = F.get(F.col("weeks"), F.size("weeks") - 1)["period"]
    # Failed requests keep one row with a null step: explode_outer of a null array.
    rows = j.select("request_id", last.alias("last_period"), "price", "answer", F.posexplode_outer("answer.forecast").alias("_i", "forecast_units"))
    return rows.select(
        "request_id", (F.col("_i") + 1).cast("int").alias("step"),
        future_period(F.col("last_period"), F.col("_i") + 1, "W").alias("period"), "forecast_units",
        (F.col("forecast_units") * F.col("price")).alias("forecast_sales"), "answer.model_used", "answer.error")


def forecast_kpis(requests: DataFrame, clean: DataFrame) -> DataFrame:
    """Headline figures of every request that has a forecast, from one resolution of its family."""
    good = family_answers(requests, packed_families(requests, clean)).filter(F.col("answer.error").isNull())
    recent = good.select("request_id", "total_units", "total_sales", "price", F.col("answer.forecast").alias("forecast"),
                         _latest_weeks(DEFAULT_HISTORY).alias("recent"))
    none = F.size("recent") == 0
    kpis = recent.select(
        "request_id", "total_units", "total_sales",
        F.when(~none, arr_sum(F.transform("recent", lambda w: w["units"]))).alias("recent_units"),
        F.when(~none, arr_sum(F.transform("recent", lambda w: w["net_sales"]))).alias("recent_sales"),
        F.when(~none, arr_mean(F.transform("recent", lambda w: w["units"]))).alias("avg_history_units"),
        arr_mean(F.col("forecast")).alias("avg_forecast_units"), (arr_sum(F.col("forecast")) * F.col("price")).alias("forecast_revenue"))
    change = F.when(F.coalesce(F.col("avg_history_units"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(
        100.0 * (F.col("avg_forecast_units") - F.col("avg_history_units")) / F.col("avg_history_units"))
    return kpis.select("request_id", "total_units", "total_sales", "recent_units", "recent_sales", "avg_history_units",
                       "avg_forecast_units", change.alias("change_percent"), "forecast_revenue")


def request_series(requests: DataFrame, clean: DataFrame, default_horizon: int = 13) -> DataFrame:
    """Each request joined to the stored-series history it names, or an error text.

    A request names the weekly or monthly series (freq exactly 'W' or 'M')
    of its trimmed SKU input, within its channel when one is given. Calendar
    bounds come from the whole fact, so a series is identical to the one the
    catalogue jobs build; only requested keys are packed.
    """
    from shelfcast.operators.series import pack_series, period_totals, totals_bounds
    req = requests.select("request_id", strip_ws(F.col("sku_input")).alias("_sku"), "market_channel", "freq", "model",
                          F.coalesce("horizon", F.lit(default_horizon)).alias("H"))
    pieces = []
    for freq in ("W", "M"):
        for with_channel in (False, True):
            keys = ["sku_forecast", "market_channel"] if with_channel else ["sku_forecast"]
            totals = period_totals(clean, keys, freq)
            lo, hi = totals_bounds(totals)
            wanted = req.filter((F.col("freq") == freq) & (F.col("market_channel").isNotNull() == with_channel))
            wanted = wanted.select(F.col("_sku").alias("sku_forecast"), *(["market_channel"] if with_channel else [])).distinct()
            picked = totals.join(wanted, keys, "left_semi")
            packed = pack_series(picked, keys, freq, lo, hi, measures=False)
            if not with_channel:
                packed = packed.withColumn("market_channel", F.lit(None).cast("string"))
            pieces.append(packed.select(F.lit(freq).alias("_freq"), F.lit(with_channel).alias("_wc"),
                                        "sku_forecast", "market_channel", "first_period", "last_period", "y"))
    series = pieces[0]
    for p in pieces[1:]:
        series = series.unionByName(p)
    cond = ((req["freq"] == series["_freq"]) & (req["market_channel"].isNotNull() == series["_wc"])
            & (req["_sku"] == series["sku_forecast"]) & req["market_channel"].eqNullSafe(series["market_channel"]))
    j = req.join(series, cond, "left").select(req["*"], "first_period", "last_period", "y")
    err = (F.when(~F.coalesce(F.col("freq").isin("W", "M"), F.lit(False)),
                  F.concat(F.lit("freq must be 'W' or 'M', got "), F.coalesce(F.col("freq"), F.lit("null"))))
           .when(F.col("y").isNull(), F.concat(F.lit("unknown series "), F.col("_sku"),
                                               F.when(F.col("market_channel").isNotNull(), F.concat(F.lit(" in "), F.col("market_channel"))).otherwise(F.lit("")))))
    return j.withColumn("series_error", err)


def batch_forecast(requests: DataFrame, clean: DataFrame, confidence_level: float = 0.95) -> DataFrame:
    """Forecast the series each request names; failures give one row with a null step and the reason."""
    requests = baseline_requests(requests)
    j = request_series(requests, clean)
    check = F.coalesce(F.col("series_error"), request_checks(F.col("H"), F.col("model")))
    j = j.withColumn("_check", check)
    j = j.withColumn("_r", F.when(F.col("_check").isNull(), run_request_model(F.col("model"), F.col("y"), F.col("H"))))
    j = j.withColumn("error", F.coalesce(F.col("_check"), F.col("_r.error")))
    j = j.withColumn("_f", F.when(F.col("error").isNull(), F.col("_r.forecast")))
    lo, hi = M.bounds(F.col("_f"), confidence_level)
    j = j.withColumns({"_lo": lo, "_hi": hi})
    z = F.arrays_zip(F.col("_f").alias("f"), F.col("_lo").alias("lo"), F.col("_hi").alias("hi"))
    rows = j.select("request_id", "freq", "last_period", "model", "error", F.col("_r.model_used").alias("_used"),
                    F.posexplode_outer(z).alias("_i", "_z"))
    ok = F.col("error").isNull()
    period = F.when(F.col("freq") == "W", future_period(F.col("last_period"), F.col("_i") + 1, "W")).otherwise(
        future_period(F.col("last_period"), F.col("_i") + 1, "M"))
    return rows.select(
        "request_id", F.when(ok, F.col("_i") + 1).cast("int").alias("step"), F.when(ok, period).alias("period"),
        F.col("_z.f").alias("forecast"), F.col("_z.lo").alias("lower_bound"), F.col("_z.hi").alias("upper_bound"),
        F.when(ok, F.col("_used")).when(F.col("model") != "auto", F.col("model")).alias("model_used"), "error")
