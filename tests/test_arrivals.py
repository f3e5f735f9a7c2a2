"""Export lines that arrive in pieces: nothing is lost, and decisions follow all lines seen."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from shelfcast import storage
from shelfcast.operators import catalog, cleaning, requests
from shelfcast.schema import RAW_SALES_COLUMNS, RAW_SALES_SCHEMA
from shelfcast.sources.stores import TableStore
from shelfcast.sources.tables import read_sales


def lines(spark, *rows: dict):
    """Export lines with the given values; all other columns hold plain defaults."""
    base = {"internal_id": "1", "sku": "099319-5129-313", "sale_date": "2023-03-06", "quantity": "2", "amount_net": "10.00",
            "amount_discount": "0.00", "order_type": "Sale", "market_channel": "NZL_Retail", "source_file": "a.xml",
            "exported_at": dt.datetime(2023, 3, 13)}
    return spark.createDataFrame([tuple({**base, **r}.get(c) for c in RAW_SALES_COLUMNS) for r in rows], RAW_SALES_SCHEMA)


def test_the_newest_of_two_quick_saves_is_loaded(spark):
    tables = TableStore(spark, storage.new_run_dir(spark, "series_test"))
    with pytest.raises(FileNotFoundError):
        tables.load("sku", "W")
    for value in range(2):
        tables.save(spark.createDataFrame([("sku", "W", value)], "grain string, freq string, value int"))
    assert [r["value"] for r in tables.load("sku", "W").collect()] == [1]
    with pytest.raises(FileNotFoundError):
        tables.load("sku", "M")


def test_approximate_counts_stay_within_five_percent(spark, mid_dir):
    clean = cleaning.clean_sales(read_sales(spark, mid_dir))
    keys = ["market_channel", "year", "month"]
    exact = clean.groupBy(*keys).agg(*[F.countDistinct(c).alias(n) for c, n in
                                       (("sku", "skus"), ("sku_forecast", "forecast_skus"), ("document_number", "documents"), ("customer_name", "customers"))])
    order = lambda df: {tuple(r[k] for k in keys): r for r in df.collect()}
    about, exact = order(catalog.approx_sales_summary(clean)), order(exact)
    assert about.keys() == exact.keys()
    assert all(abs(about[k][n] - exact[k][n]) <= 0.05 * exact[k][n] for k in exact for n in ("skus", "forecast_skus", "documents", "customers"))


def test_requests_for_fitted_models_are_left_to_their_jobs(spark):
    clean = cleaning.clean_sales(lines(spark, *[{"internal_id": str(i), "sku": "099319-5129-313-M", "sale_date": f"2023-03-{6 + 7 * (i % 3):02d}"} for i in range(6)]))
    asked = [(1, "099319", None, "naive"), (2, "099319", None, "arima"), (3, "099319", None, "prophet"), (4, "099319", None, "AUTO"), (5, "099319", 2, None)]
    rows = [(i, sku, None, "W", h, model, True, None) for i, sku, h, model in asked]
    table = spark.createDataFrame(rows, "request_id long, sku_input string, market_channel string, freq string, horizon int, model string, "
                                        "include_prebook boolean, history_periods int")
    found = requests.family_forecast(table, clean).collect()
    assert {r["request_id"]: r["error"] is None for r in found} == {1: True, 3: False, 4: False, 5: True}
    assert [r["forecast_units"] for r in found if r["request_id"] == 1] == [4.0] * 13
    assert 2 not in {r["request_id"] for r in requests.batch_forecast(table, clean).collect()}
    kpis = {r["request_id"]: r for r in requests.forecast_kpis(table, clean).collect()}
    assert kpis[1]["total_units"] == 12.0 and kpis[1]["avg_forecast_units"] == 4.0 and kpis[1]["change_percent"] == 0.0


def test_empty_exports_give_empty_tables_with_their_columns(spark):
    empty = storage.write_and_read(spark, lines(spark).limit(0), storage.new_run_dir(spark, "empty_test"), ["source_file"])
    assert set(empty.columns) == set(RAW_SALES_COLUMNS) and empty.count() == 0


def test_only_lines_that_share_an_id_are_compared_for_the_report(spark):
    raw = lines(spark, {}, {}, {}, {"quantity": "3"}, {"internal_id": "2"})
    report = cleaning.validation_report(raw)
    assert {r["metric"]: r["value"] for r in report.filter("metric in ('rows', 'duplicate_rows')").collect()} == {"rows": 5.0, "duplicate_rows": 2.0}
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(internal_id#\d+, sku#", plan)
