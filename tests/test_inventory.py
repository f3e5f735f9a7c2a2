"""Inventory signals against a plain-Python recomputation from each series' history and forecast."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shelfcast.plans import inventory

Z_TABLE = [(0.80, 0.84), (0.85, 1.04), (0.90, 1.28), (0.95, 1.65), (0.99, 2.33), (0.999, 3.09)]


def _z(level):
    return min(Z_TABLE, key=lambda lz: (abs(lz[0] - level), lz[0]))[1]


def _order(pos, rop, up_to, minimum, multiple):
    if pos > rop:
        return 0.0
    q = max(up_to - pos, minimum)
    return math.ceil(q / multiple) * multiple if multiple > 1 else q


def _phi(x):
    return 0.5 * (1 + math.copysign(1.0, x) * math.sqrt(1 - math.exp(-2 * x * x / math.pi))) if x != 0 else 0.5


def expected(r):
    h = np.array([v for v in r["y"] if v is not None and v >= 0])
    f = np.array(r["f"])
    mu = h.mean() if len(h) else 0.0
    sigma = h.std() if len(h) > 1 else 0.0
    lt = r["lead_time_periods"]
    ltd = f[:4].mean()
    ss = _z(r["target_service_level"]) * sigma * math.sqrt(lt) * r["safety_stock_multiplier"]
    rop = ltd * lt + ss
    up_to = rop + mu * r["review_period"]
    pos = r["current_on_hand"] + r["on_order"]
    div = sigma * math.sqrt(lt)
    if div > 0:
        risk = min(1.0, max(0.0, 1 - _phi((pos - ltd * lt) / div)))
    else:
        risk = 1.0 if pos < ltd * lt else 0.0
    return {
        "mean_demand": mu, "std_demand": sigma, "lead_time_demand": ltd, "safety_stock": ss,
        "reorder_point": rop, "order_up_to_level": up_to, "position": pos,
        "suggested_order_quantity": _order(pos, rop, up_to, r["minimum_order_quantity"], r["order_multiple"]),
        "stockout_risk_percent": 100 * risk, "service_level_achieved": 1 - risk,
        "weeks_of_cover": pos / mu if mu > 0 else math.inf,
        "turnover_rate": 52 * mu / (pos / 2) if pos > 0 else 0.0,
    }


def test_signals_match_the_policy_rules(spark, mid_dir):
    rows = inventory.signal_frame(spark, mid_dir).collect()
    assert rows
    for r in rows:
        for name, want in expected(r).items():
            got = r[name]
            if math.isinf(want):
                assert got is None or math.isinf(got), (r["sku_forecast"], name)
            else:
                assert got == pytest.approx(want, rel=1e-9, abs=1e-9), (r["sku_forecast"], r["market_channel"], name)
