"""Answers to planner requests, each worked out by hand."""

from __future__ import annotations

import datetime as dt

from shelfcast.operators import cleaning, requests
from tests.test_arrivals import lines

SCHEMA = "request_id long, sku_input string, market_channel string, freq string, horizon int, model string, include_prebook boolean, history_periods int"


def sales(spark):
    """Family 099319 sells 4, 2 and 6 units in weeks 1, 2 and 4 (2 of week 4 as prebook); another family sells once."""
    week = [dt.date(2023, 3, 6) + dt.timedelta(days=7 * i) for i in range(4)]
    sold = [("099319-5129-313-M", 0, "1", "Sale"), ("099319-5129-313-L", 0, "3", "Sale"), ("099319-5129-313-M", 1, "2", "Sale"),
            ("099319-5129-400-M", 3, "4", "Sale"), ("099319-5129-400-M", 3, "2", "Prebook"), ("200000-1000-001-M", 2, "7", "Sale")]
    return cleaning.clean_sales(lines(spark, *[
        {"internal_id": str(i), "sku": sku, "sale_date": str(week[w]), "quantity": q, "order_type": kind, "amount_net": f"{10 * int(q)}.00"}
        for i, (sku, w, q, kind) in enumerate(sold)]))


def table(spark, *rows: dict):
    base = {"sku_input": "099319", "horizon": 2, "model": "naive", "include_prebook": True}
    names = [c.split()[0] for c in SCHEMA.split(",")]
    return spark.createDataFrame([tuple({"request_id": i, **base, **r}.get(n) for n in names) for i, r in enumerate(rows)], SCHEMA)


def test_forecasts_of_shared_and_single_families(spark):
    asked = table(spark, {}, {"sku_input": " 099319-5129 "}, {}, {"include_prebook": False}, {"sku_input": "099319-5129-313-L", "model": None, "horizon": 1},
                  {"sku_input": "unknown"}, {"model": "AUTO"}, {"horizon": 53}, {"model": "moving_average"}, {"include_prebook": None})
    rows = {(r["request_id"], r["step"]): (r["period"], r["forecast_units"], r["forecast_sales"], r["model_used"]) for r in
            requests.family_forecast(asked, sales(spark)).collect()}
    after = [dt.date(2023, 4, 3), dt.date(2023, 4, 10)]
    for i, units in ((0, 6.0), (1, 6.0), (2, 6.0), (3, 4.0), (9, 6.0)):
        assert [rows[i, s] for s in (1, 2)] == [(day, units, 10 * units, "naive") for day in after]
    assert rows[4, 1][:2] == (dt.date(2023, 3, 13), 3.0) and (4, 2) not in rows
    assert all(rows[i, None][:3] == (None, None, None) for i in (5, 6, 7, 8))  # three weeks are too few for a moving average


def test_history_is_cut_to_the_latest_weeks_with_sales(spark):
    asked = table(spark, {"history_periods": 2}, {"history_periods": 0}, {}, {"history_periods": 2})
    rows = sorted((r["request_id"], r["position"], r["period"].isoformat(), r["units"], r["transactions"], r["avg_selling_price"])
                  for r in requests.family_history(asked, sales(spark)).collect())
    latest = [("2023-03-13", 2.0, 1, 10.0), ("2023-03-27", 6.0, 2, 10.0)]
    assert rows == [(0, i + 1, *x) for i, x in enumerate(latest)] + [(2, i + 1, *x) for i, x in enumerate([("2023-03-06", 4.0, 2, 10.0), *latest])] + [
        (3, i + 1, *x) for i, x in enumerate(latest)]


def test_headline_figures(spark):
    asked = table(spark, {"history_periods": 2}, {"history_periods": 0}, {"sku_input": "unknown"})
    rows = {r["request_id"]: tuple(r)[1:] for r in requests.forecast_kpis(asked, sales(spark)).collect()}
    assert rows == {0: (12.0, 120.0, 8.0, 80.0, 4.0, 6.0, 50.0, 120.0), 1: (12.0, 120.0, None, None, None, 6.0, 0.0, 120.0)}
