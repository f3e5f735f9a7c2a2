"""Stored series and feature tables, by grain and frequency.

Layout: ``<root>/run=<run id>/grain=<g>/freq=<f>/part-*.parquet``. Each save
writes a new run folder; Spark's output commit makes a run visible only
when its job completes. Loading a (grain, freq) reads the newest run that
holds it, so a save replaces exactly the tables it wrote, and nothing is
ever deleted. A load opens no other table's files, so tables may differ in their columns.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shelfcast.storage import matching_paths, path_exists, while_set

#: Tables that one task writes to at once; with more, it sorts the remaining rows.
OPEN_TABLES = 24


def _run_id() -> str:
    """A name that sorts after those of earlier runs, down to the nanosecond."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def read_runs(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """Everything stored under ``root``; None where nothing was stored, or where only a stopped or empty write left its folder.

    With ``schema`` such a folder reads as an empty table.
    """
    if not path_exists(spark, root):
        return None
    reader = spark.read.option("basePath", root)
    if schema is not None:
        return reader.schema(schema).parquet(root)
    try:
        return reader.parquet(root)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


class TableStore:
    """Versioned Parquet tables keyed by (grain, freq)."""

    schema: StructType | None = None

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def save(self, df: DataFrame) -> str:
        """Store every (grain, freq) present in ``df`` as a new version."""
        run = _run_id()
        path = f"{self.root}/run={run}"
        # Few folders: a task keeps a file open for each, and need not sort (and spill) the rows of all series by folder.
        with while_set(df, "spark.sql.maxConcurrentOutputFileWriters", OPEN_TABLES):
            df.write.mode("errorifexists").partitionBy("grain", "freq").parquet(path)
        self.schema = StructType([*df.schema.fields]).add("run", StringType())
        return run

    def load(self, grain: str, freq: str) -> DataFrame:
        """The newest stored table of ``grain`` and ``freq``; a missing one is an error."""
        complete = {p.rsplit("/", 1)[0] for p in matching_paths(self.spark, f"{self.root}/run=*/_SUCCESS")}
        table = f"/grain={grain}/freq={freq}"
        runs = [p.removesuffix(table) for p in matching_paths(self.spark, f"{self.root}/run=*{table}")]
        newest = max((p for p in runs if p in complete), default=None)
        if newest is None:
            raise FileNotFoundError(f"no stored table for grain={grain!r}, freq={freq!r}")
        return self.spark.read.option("basePath", newest).parquet(newest + table)

    def latest(self) -> DataFrame:
        """Newest version of every stored (grain, freq), with ``_file`` and ``_file_size``; no rows if only empty tables were saved."""
        stored = read_runs(self.spark, self.root, self.schema)
        if stored is None:
            raise FileNotFoundError(f"no stored tables in {self.root}")
        df = stored.select("*", F.col("_metadata.file_path").alias("_file"),
                                F.col("_metadata.file_size").alias("_file_size"))
        # The set of a table's runs is small, while a maximum of texts would sort every stored row.
        newest = F.broadcast(df.groupBy("grain", "freq").agg(F.array_max(F.collect_set("run")).alias("_newest")))
        return df.join(newest, ["grain", "freq"]).filter(F.col("run") == F.col("_newest")).drop("_newest", "run")


class VersionedTable:
    """A table rewritten as numbered versions; readers see the newest complete one.

    Used for small current-state tables (such as stock parameters) that are
    merged with updates: each merge writes a whole new version, so a crash
    mid-write leaves the previous version in place and nothing is deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> DataFrame | None:
        df = read_runs(self.spark, self.root)
        if df is None:
            return None
        latest = df.select(F.max("version")).scalar()
        return df.filter(F.col("version") == latest).drop("version")

    def write(self, df: DataFrame) -> str:
        run = _run_id()
        df.write.mode("errorifexists").parquet(f"{self.root}/version={run}")
        return run
