"""Laws of the series and forecast jobs: totals kept, dense calendars, isolated series."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfcast.operators import forecast as FC
from shelfcast.operators import series as S
from shelfcast.plans.inputs import clean_fact


def test_gap_filling_keeps_totals_and_fills_every_period(spark, mid_dir):
    clean = clean_fact(spark, mid_dir)
    for freq in ("W", "M"):
        built = S.build_series(clean, ["sku_forecast", "market_channel"], freq)
        keys = clean.select("sku_forecast", "market_channel").distinct().count()
        periods = built.select("period").distinct().count()
        assert built.count() == keys * periods
        want = clean.agg(F.sum("units").alias("u"), F.count("*").alias("t")).first()
        got = built.agg(F.sum("units").alias("u"), F.sum("transactions").alias("t")).first()
        assert got["u"] == want["u"] and got["t"] == want["t"]


def test_every_grain_sums_to_the_same_total(spark, mid_dir):
    totals = S.all_grain_series(clean_fact(spark, mid_dir)).groupBy("grain", "freq").agg(
        F.sum("units").alias("u"), F.sum("transactions").alias("t")).collect()
    assert len(totals) == 12
    assert len({(r["u"], r["t"]) for r in totals}) == 1


def test_a_series_forecast_does_not_depend_on_other_series(spark, mid_dir):
    clean = clean_fact(spark, mid_dir)
    packed = S.packed_units(clean, ["sku_forecast"])
    one = packed.orderBy("sku_forecast").limit(1).first()["sku_forecast"]
    alone = FC.auto_forecast(packed.filter(F.col("sku_forecast") == one), ["sku_forecast"])
    together = FC.auto_forecast(packed, ["sku_forecast"]).filter(F.col("sku_forecast") == one)
    assert sorted(map(tuple, alone.collect())) == sorted(map(tuple, together.collect()))


def test_partition_count_does_not_change_results(spark, mid_dir):
    clean = clean_fact(spark, mid_dir)
    a = S.build_series(clean.repartition(1), ["sku_forecast"], "W")
    b = S.build_series(clean.repartition(13, "internal_id"), ["sku_forecast"], "W")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_periods_are_filled_without_functions_over_arrays(spark, small_dir):
    plan = S.build_series(clean_fact(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "lambdafunction" not in plan
