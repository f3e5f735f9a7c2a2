"""Planning table recomputed from the dense series with plain NumPy models."""

from __future__ import annotations

import datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from shelfcast.operators.planning import PLANNING_COLUMNS, export_planning_csv
from shelfcast.plans import planning, series
from tests.test_baselines import croston, holt_winters, pattern

H = 13


def _auto(y):
    p = pattern(y)
    if p == "intermittent":
        return croston(y)
    if p == "erratic":
        return [float(np.mean(y[-4:]))] * H
    if p == "smooth" or len(y) >= 52:
        return holt_winters(y)
    return [y[-1]] * H


def _half_up(x):
    return str(Decimal(repr(x)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def test_planning_table_matches_a_recomputation(spark, small_dir):
    table = planning.planning_table(spark, small_dir).toPandas()
    dense = series.build_series(spark, small_dir).toPandas().sort_values(["sku_forecast", "period"])
    for sku, grp in dense.groupby("sku_forecast"):
        hist = grp.tail(52)
        got = table[table.sku_forecast == sku].sort_values("period")
        got_hist = got[got.data_type == "Historical"]
        got_fc = got[got.data_type == "Forecast"]
        assert list(got_hist.period) == list(hist.period)
        np.testing.assert_allclose(got_hist.units.to_numpy(), hist.units.to_numpy())
        np.testing.assert_allclose(got_hist.total_sales.to_numpy(), hist.net_sales.to_numpy())
        f = np.array(_auto(list(hist.units)))
        sigma = f.std()
        price = hist.avg_selling_price.mean()
        np.testing.assert_allclose(got_fc.forecast_units.to_numpy(), f, rtol=1e-9, atol=1e-9)
        np.testing.assert_allclose(got_fc.upper_bound.to_numpy(), f + 1.96 * sigma, rtol=1e-9, atol=1e-9)
        np.testing.assert_allclose(got_fc.lower_bound.to_numpy(), np.maximum(0, f - 1.96 * sigma), atol=1e-9)
        np.testing.assert_allclose(got_fc.forecast_sales.to_numpy(), f * price, rtol=1e-9, atol=1e-9)
        last = hist.period.iloc[-1]
        assert list(got_fc.period) == [last + datetime.timedelta(days=7 * s) for s in range(1, H + 1)]
        labels = [f"{_half_up(lo)} - {_half_up(hi)}" for lo, hi in zip(got_fc.lower_bound, got_fc.upper_bound)]
        assert list(got_fc.confidence_interval) == labels
        assert list(got.period_number) == list(range(1, len(got) + 1))


def test_revenue_projection_prices_at_the_mean_history_price(spark, small_dir):
    rev = planning.revenue_projection(spark, small_dir).toPandas()
    table = planning.planning_table(spark, small_dir).toPandas()
    fc = table[table.data_type == "Forecast"].sort_values(["sku_forecast", "period"])
    rev = rev.sort_values(["sku_forecast", "step"])
    np.testing.assert_allclose(rev.forecast_sales.to_numpy(), fc.forecast_sales.to_numpy(), rtol=1e-9, atol=1e-9)
    assert rev.groupby("sku_forecast").step.apply(list).map(lambda s: s == list(range(1, H + 1))).all()
    assert pytest.approx(rev.forecast_units.sum()) == fc.forecast_units.sum()


def test_exported_plan_has_all_columns_and_rounds_exact_ties_to_even(spark):
    row = {"period": datetime.date(2024, 1, 1), "data_type": "Historical", "total_units": 0.25, "total_sales": 62.925000000000004, "avg_selling_price": 377.55 / 6}
    names = ["sku_forecast", *PLANNING_COLUMNS]
    kinds = {"period": "date", "data_type": "string", "sku_forecast": "string", "confidence_interval": "string"}
    table = spark.createDataFrame([tuple(row.get(c) for c in names)], ", ".join(f"{c} {kinds.get(c, 'double')}" for c in names))
    out = export_planning_csv(table, ["sku_forecast"])
    assert out.columns == names
    found = out.first()
    assert (found["period"], found["total_units"], found["total_sales"], found["avg_selling_price"], found["units"]) == ("2024-01-01", 0.2, 62.92, 62.92, None)
