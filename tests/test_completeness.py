"""Known shares of demand, against a replay of the export at every cutoff."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shelfcast.operators import cleaning
from shelfcast.operators.completeness import demand_completeness
from tests.test_arrivals import lines

AGES = (1, 2, 4, 8)


def units_by_week(spark, raw, recovery: str) -> dict[tuple, float]:
    found: dict[tuple, float] = {}
    for r in cleaning.clean_sales(raw, cleaning.CleaningRules(sku_recovery=recovery)).collect():
        key = r["market_channel"], r["sale_date"] - dt.timedelta(days=r["sale_date"].weekday())
        found[key] = found.get(key, 0.0) + r["units"]
    return found


@pytest.mark.parametrize("sku", ["099319-5129-313", "099319-5129-313-M"])
def test_known_units_equal_cleaning_only_what_was_exported(spark, sku):
    rng = random.Random(5)
    rows = []
    for i in range(60):
        sold = dt.date(2023, 3, 6) + dt.timedelta(days=rng.randrange(21))
        exported = dt.datetime.combine(sold, dt.time()) + dt.timedelta(days=7 * rng.randrange(1, 10) + rng.choice([0, 1]))
        row = {"internal_id": str(i), "sku": sku, "sale_date": str(sold), "quantity": str(rng.randint(-1, 5)), "exported_at": exported,
               "market_channel": rng.choice(["NZL_Retail", "AUS_Online", None])}
        rows.append(row)
        for _ in range(rng.choice([0, 0, 1, 2])):  # corrections that change units, week or channel, come in the same export, or repeat a line
            change = rng.choice([{"quantity": "9"}, {"quantity": "x"}, {"sale_date": "2023-03-14"}, {"market_channel": "NZL_Online"}, {}])
            rows.append({**row, **change, "exported_at": exported + dt.timedelta(days=rng.choice([0, 7, 21]) if change else 0)})
    raw = lines(spark, *rows).cache()
    recovery = "never" if sku.count("-") == 3 else "always"
    final, last = units_by_week(spark, raw, recovery), max(r["exported_at"] for r in rows)
    expected = {}
    cutoffs = {(week, age): dt.datetime.combine(week + dt.timedelta(days=7 * (age + 1)), dt.time()) for _, week in final for age in AGES}
    replay = {at: units_by_week(spark, raw.where(raw["exported_at"] < at), recovery) for at in set(cutoffs.values()) if at <= last}
    for (channel, week), units in final.items():
        for age in AGES:
            if (at := cutoffs[week, age]) in replay:
                known = replay[at].get((channel, week), 0.0)
                expected[channel, week, age] = (known, units, known / units)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in demand_completeness(raw, AGES).collect()}
    assert got == expected and any(share > 1 for _, _, share in got.values()) and any(share < 1 for _, _, share in got.values())


def test_no_lines_give_no_weeks(spark):
    assert demand_completeness(lines(spark, {}).limit(0)).collect() == []


def test_single_lines_are_never_shuffled_at_full_width(spark):
    """However many ids come back, so also where their list is too long to be broadcast."""
    rows = [(None if i % 50 == 0 else f"L{i % 900}", i, "wide") for i in range(1000)]
    raw = spark.createDataFrame(rows, "internal_id string, n int, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        once, others = cleaning.split_repeats(raw)
        plan = once._jdf.queryExecution().executedPlan().toString()
        single, rest = once.collect(), others.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan
    assert sorted(r["n"] for r in single + rest) == list(range(1000))
    ids = [r[0] for r in rows]
    assert all(ids.count(r["internal_id"]) == 1 for r in single)
    assert len(single) > 700
