"""The combined sales history: which record of a repeated id counts."""

from __future__ import annotations

import random

from shelfcast.operators import history
from shelfcast.plans import sales
from shelfcast.schema import CANONICAL_COLUMNS
from tests.test_arrivals import lines

FIELDS = [*history.RECORD_COLUMNS, *CANONICAL_COLUMNS]


def older(spark, rows: list[dict]):
    """Records made up for the test."""
    return spark.createDataFrame([tuple(r.get(c) for c in FIELDS) for r in rows],
                                 ", ".join(f"{c} {'long' if c == 'position' else 'string'}" for c in FIELDS))


def test_each_id_counts_once_by_source_file_and_position(spark):
    rng = random.Random(3)
    rows = [{"source": rng.choice(["workbook", "cells"]), "source_file": rng.choice("abc"), "position": i, "quantity": str(i),
             "internal_id": rng.choice([None, "", " 1", *map(str, range(40))])} for i in range(120)]
    records = older(spark, rows)
    newest = lines(spark, *[{"internal_id": i} for i in (None, "", "1", "2", "3", "3")])
    best, expected = {}, []
    for r in rows:
        if not r["internal_id"]:
            expected.append(r["position"])
        elif r["internal_id"] not in ("1", "2", "3"):
            best[r["internal_id"]] = max(best.get(r["internal_id"], ("",)), (r["source"], r["source_file"], r["position"]))
    got = [r["position"] for r in history.unrepeated_records(records, newest).collect()]
    assert sorted(got) == sorted([*expected, *[b[2] for b in best.values()]])


def test_all_records_of_a_source_decide_on_sku_recovery(spark):
    good = {"source": "cells", "source_file": "a", "sale_date": "2023-03-06", "quantity": "2"}
    records = older(spark, [{**good, "position": 1, "internal_id": "1", "sku": "099319-5129-313"},
                            {**good, "position": 2, "internal_id": "2", "sku": "099319-5129-313-M"}])
    kept = records.where("position = 1")
    assert [r["sku"] for r in history.clean_records(kept, records, "cells").collect()] == ["099319-5129-313"]
    assert history.clean_records(kept, records, "workbook").count() == 0
