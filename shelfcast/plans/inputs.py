"""Shared inputs of the jobs: the clean fact and the default series of a data folder.

The clean fact is built once per version of the sales export and stored by
year and month under the shared output folder, keyed by a fingerprint of
the export's files. Every later job over the same export reads the stored
fact, pruned to the columns it needs, instead of collapsing and cleaning
the raw history again. A changed export gets a new fingerprint and a new
fact; earlier facts are left as they are.
"""

from __future__ import annotations

import hashlib
import inspect
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfcast import storage
from shelfcast.functions import sku as sku_rules
from shelfcast.functions import text as text_rules
from shelfcast.operators import cleaning, series
from shelfcast.sources.tables import read_sales, read_table, table_path

DEFAULT_GRAIN = ["sku_forecast"]


def _rules_fingerprint() -> str:
    """Hash of the source of the cleaning rules, so a changed rule never reuses an older fact."""
    digest = hashlib.sha1()
    for module in (cleaning, sku_rules, text_rules):
        digest.update(inspect.getsource(module).encode())
    return digest.hexdigest()[:12]


def _fact_home(spark: SparkSession, data_dir: str) -> str:
    fp = storage.input_fingerprint(spark, table_path(data_dir, "sales_lines"))
    return "/".join([storage.storage_root(spark), "clean_fact", storage.dataset_tag(data_dir),
                     f"{_rules_fingerprint()}-{fp}"])


def _ready(spark: SparkSession, home: str) -> tuple[str, str] | None:
    """(path, schema JSON) of the first published fact of an export version, if any."""
    if not storage.path_exists(spark, f"{home}/ready"):
        return None
    rows = spark.read.parquet(f"{home}/ready").select("path", "schema").orderBy("path").limit(1).collect()
    return (rows[0]["path"], rows[0]["schema"]) if rows else None


def publish_fact(spark: SparkSession, data_dir: str, fact: DataFrame) -> DataFrame:
    """Store ``fact`` as the clean fact of this export version and return the stored table."""
    home = _fact_home(spark, data_dir)
    path = f"{home}/attempt={uuid.uuid4().hex[:12]}"
    storage.write_parquet(fact, path, partition_by=["year", "month"])
    spark.createDataFrame([(path, fact.schema.json())], "path string, schema string").write.mode("errorifexists") \
        .parquet(f"{home}/ready/{path.rsplit('/', 1)[-1]}")
    return read_fact(spark, path, fact.schema.json())


def read_fact(spark: SparkSession, path: str, schema_json: str) -> DataFrame:
    """The stored fact with its declared schema (so an empty fact reads as well)."""
    schema = T.StructType.fromJson(json.loads(schema_json))
    stored = spark.read.schema(schema).parquet(path)
    return stored.select(*schema.fieldNames())


def clean_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean sales fact of ``data_dir``: the stored one for this export version, else built and stored."""
    ready = _ready(spark, _fact_home(spark, data_dir))
    if ready is not None:
        return read_fact(spark, *ready)
    return publish_fact(spark, data_dir, cleaning.clean_sales(read_sales(spark, data_dir)))


def default_series(spark: SparkSession, data_dir: str, grain: list[str] | None = None, freq: str = "W") -> DataFrame:
    return series.build_series(clean_fact(spark, data_dir), grain or DEFAULT_GRAIN, freq)


def default_packed(spark: SparkSession, data_dir: str, grain: list[str] | None = None, freq: str = "W") -> DataFrame:
    return series.packed_units(clean_fact(spark, data_dir), grain or DEFAULT_GRAIN, freq)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")
