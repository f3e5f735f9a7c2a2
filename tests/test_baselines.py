"""Baseline model expressions against plain NumPy versions of the same rules, on built series."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.functions import models as M

H = 13


def smooth(s, xs, a):
    for x in xs:
        s = a * x + (1 - a) * s
    return s


def croston(y, a=0.1):
    pos = [i for i, v in enumerate(y) if v > 0]
    if not pos:
        return [0.0] * H
    sizes = [y[i] for i in pos]
    gaps = ([pos[0]] if pos[0] > 0 else []) + [b - c for b, c in zip(pos[1:], pos[:-1])]
    size = smooth(np.mean(sizes), sizes[1:], a)
    gap = smooth(np.mean(gaps), gaps[1:], a) if gaps else float(len(y))
    return [size / gap] * H


def ses(y, a=0.3):
    return [max(0.0, smooth(y[0], y[1:], a)) if len(y) else 0.0] * H


def holt_winters(y, m=52, a=0.3, b=0.1, g=0.1):
    n = len(y)
    if n < 2 * m:
        return ses(y, a)
    level = np.mean(y[:m])
    trend = (np.mean(y[m:2 * m]) - level) / m
    season = [np.mean(y[j::m]) - level for j in range(m)]
    for i in range(m, n):
        j = i % m
        new = a * (y[i] - season[j]) + (1 - a) * (level + trend)
        trend = b * (new - level) + (1 - b) * trend
        season[j] = g * (y[i] - new) + (1 - g) * season[j]
        level = new
    return [max(0.0, level + h * trend + season[(h - 1) % m]) for h in range(1, H + 1)]


def pattern(y):
    y = np.asarray(y, dtype=float)
    if len(y) == 0:
        return "empty"
    mean, std = y.mean(), y.std()
    cv = std / mean if mean > 0 else 0.0
    if (y == 0).mean() > 0.5:
        return "intermittent"
    if cv > 1.0:
        return "erratic"
    if cv < 0.2:
        return "smooth"
    return "regular"


rng = np.random.default_rng(7)
SERIES = {
    "zeros": [0.0] * 30,
    "single": [4.0],
    "leading_zeros": [0.0, 0.0, 3.0, 0.0, 5.0, 0.0, 0.0, 2.0, 0.0, 0.0],
    "first_demand": [2.0, 0.0, 0.0, 1.0, 0.0, 4.0],
    "flat": [10.0] * 60,
    "noisy": list(rng.poisson(6, 80).astype(float)),
    "seasonal": list(20 + 8 * np.sin(np.arange(130) * 2 * np.pi / 52) + rng.normal(size=130)),
    "spiky": [0.0, 50.0, 1.0, 0.0, 0.0, 70.0, 2.0, 3.0, 1.0, 0.0, 1.0],
}


@pytest.fixture(scope="module")
def packed(spark):
    return spark.createDataFrame([(k, [float(x) for x in v]) for k, v in SERIES.items()], "name string, y array<double>")


def _arrays(df, expr):
    return {r["name"]: r["f"] for r in df.select("name", expr.alias("f")).collect()}


@pytest.mark.parametrize("model,reference", [
    ("croston", croston), ("exponential_smoothing", holt_winters),
])
def test_recurrences_match_numpy(packed, model, reference):
    fc, _ = M.model_forecast(model, F.col("y"), H)
    got = _arrays(packed, fc)
    for name, y in SERIES.items():
        np.testing.assert_allclose(got[name], reference(y), rtol=1e-9, atol=1e-9, err_msg=name)


def test_simple_models_match_numpy(packed):
    naive = _arrays(packed, M.naive(F.col("y"), H))
    ma = _arrays(packed, M.moving_average(F.col("y"), H, 4))
    sn = _arrays(packed, M.seasonal_naive(F.col("y"), H, 4))
    for name, y in SERIES.items():
        assert naive[name] == [y[-1]] * H
        if len(y) >= 4:
            np.testing.assert_allclose(ma[name], [np.mean(y[-4:])] * H)
            np.testing.assert_allclose(sn[name], [y[len(y) - 4 + (h - 1) % 4] for h in range(1, H + 1)])


def test_patterns_and_model_choice(packed):
    got = {r["name"]: (r["p"], r["m"]) for r in packed.select(
        "name", M.pattern_of(F.col("y"))["pattern"].alias("p"),
        M.auto_forecast(F.col("y"), H)["model_used"].alias("m")).collect()}
    choice = {"intermittent": "croston", "erratic": "moving_average", "smooth": "exponential_smoothing"}
    for name, y in SERIES.items():
        p = pattern(y)
        assert got[name][0] == p, name
        expected = choice.get(p, "exponential_smoothing" if len(y) >= 52 else "naive")
        assert got[name][1] == expected, name


def test_intervals_use_the_forecast_spread(packed):
    fc = M.holt_winters(F.col("y"), H)
    lo, hi = M.bounds(fc, 0.95)
    rows = packed.select("name", fc.alias("f"), lo.alias("lo"), hi.alias("hi")).collect()
    for r in rows:
        sigma = np.std(r["f"])
        np.testing.assert_allclose(r["hi"], np.array(r["f"]) + 1.96 * sigma, atol=1e-9)
        np.testing.assert_allclose(r["lo"], np.maximum(0.0, np.array(r["f"]) - 1.96 * sigma), atol=1e-9)
