"""Stored tables come back by grain, and stopped or empty writes do no harm."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from shelfcast import storage
from shelfcast.operators import cleaning
from shelfcast.plans.features import store_features
from shelfcast.plans.series import store_all_grains
from shelfcast.sources.stores import TableStore, VersionedTable
from tests.test_arrivals import lines


def test_an_empty_fact_gives_empty_series(spark):
    clean = cleaning.clean_sales(lines(spark, {}).limit(0))
    store = store_all_grains(spark, clean, storage.new_run_dir(spark, "series_test"))
    assert store.latest().collect() == []
    with pytest.raises(FileNotFoundError):
        store.load("sku", "W")


def test_a_stopped_first_write_counts_as_nothing_stored(spark):
    root = storage.new_run_dir(spark, "parameters_test")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root + "/version=1/_temporary")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    table = VersionedTable(spark, root)
    assert table.current() is None
    table.write(spark.createDataFrame([(1,)], "a int"))
    assert [r["a"] for r in table.current().collect()] == [1]


def test_features_load_by_grain_with_their_own_flags(spark):
    clean = cleaning.clean_sales(lines(spark, *[{"internal_id": str(i), "style": "Merino", "gender": "Mens", "colour": c, "sale_date": f"2023-03-{6 + 7 * i:02d}"}
                                                for i, c in enumerate(["Black", "Red", None])]))
    root = storage.new_run_dir(spark, "features_test")
    store_features(spark, clean, root, ("style_colour_gender", "channel"))
    styles, channels = TableStore(spark, root).load("style_colour_gender", "W"), TableStore(spark, root).load("channel", "W")
    assert {(r["colour"], r["is_premium_style"], r["is_mens"], r["is_neutral_color"], r["is_colorful"]) for r in styles.collect()} == {
        ("Black", True, True, True, False), ("Red", True, True, False, True), (None, True, True, None, None)}
    assert {r["is_retail_channel"] for r in channels.collect()} == {True} and "is_mens" not in channels.columns
    assert {"units_lag_52", "week_sin", "has_discount"} <= set(channels.columns) and channels.count() == 3


@pytest.fixture
def write_settings(spark, monkeypatch):
    """Values that the session has for some settings while it writes Parquet."""
    seen, write = [], DataFrameWriter.parquet

    def parquet(self, *args, **kwargs):
        seen.append({name: spark.conf.get(f"spark.sql.{name}") for name in ("files.maxPartitionBytes", "maxConcurrentOutputFileWriters")})
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    return seen


def test_partitioned_writes_sort_small_pieces(spark, write_settings):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    path = storage.write_parquet(spark.range(9).selectExpr("id", "id % 3 year"), storage.new_run_dir(spark, "pieces_test"), ["year"])
    assert write_settings[0]["files.maxPartitionBytes"] == str(storage.SORTED_BYTES)
    with pytest.raises(AnalysisException):
        storage.write_parquet(spark.range(9).selectExpr("id", "id % 3 year"), path, ["year"])
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(i, i % 3) for i in range(9)]


def test_series_are_not_sorted_by_table(spark, write_settings):
    store = TableStore(spark, storage.new_run_dir(spark, "series_test"))
    store.save(spark.range(12).selectExpr("id", "concat('g', id % 3) grain", "if(id % 2 = 0, 'W', 'M') freq"))
    assert int(write_settings[0]["maxConcurrentOutputFileWriters"]) >= 12
    assert sorted(r["id"] for r in store.load("g1", "W").collect()) == [4, 10]


def test_the_newest_tables_are_found_without_sorting_or_dealing_rows(spark):
    store = TableStore(spark, storage.new_run_dir(spark, "newest_test"))
    for units in (1, 2):
        store.save(spark.createDataFrame([("sku", "W", units)], "grain string, freq string, units int"))
    with storage.while_set(store.latest(), "spark.sql.autoBroadcastJoinThreshold", -1):
        latest = store.latest()
        plan = latest._jdf.queryExecution().executedPlan().toString()
        assert [r["units"] for r in latest.collect()] == [2]
    assert "Sort" not in plan
