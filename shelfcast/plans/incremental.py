"""Incremental loading of export files into the stored clean sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast import storage
from shelfcast.plans.sales import CLEAN_FACT_SQL
from shelfcast.sources.incremental import SalesFactStore

FACT_COLUMNS = ["internal_id", "sku", "sale_date", "units", "amount_net", "amount_discount", "net_sales",
                "sku_forecast", "market_channel", "exported_at"]


def sales_store(spark: SparkSession, name: str = "sales_fact") -> SalesFactStore:
    """The store of the session's shared output folder with the given name."""
    return SalesFactStore(spark, f"{storage.storage_root(spark)}/{name}")


def load_exports(store: SalesFactStore, batches: list[DataFrame]) -> DataFrame:
    """Apply batches of whole export files in order and return the current clean fact.

    Applying a batch again, or after a stop part-way, changes nothing that is
    already committed.
    """
    for batch in batches:
        store.apply(batch)
    return store.fact().select(*FACT_COLUMNS)


# Reference SQL (DuckDB dialect): after every batch is applied, the stored fact is the clean fact.
INCREMENTAL_FACT_SQL = "SELECT " + ", ".join(FACT_COLUMNS) + " FROM (" + CLEAN_FACT_SQL + ")"
