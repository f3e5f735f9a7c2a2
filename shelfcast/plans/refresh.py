"""The scheduled weekly run: new exports in, refreshed planning outputs out.

One run merges the new export files into the stored sales fact, merges the
stock-parameter updates, and rebuilds series at every grain, the feature
table, the catalogue forecast, the planning table, the inventory signals
and the order schedule from the refreshed fact.

Restart and publication: a run has a fixed folder named by its label. Each
output is written to its own subfolder and marked done by a small row
count table written after it; a restarted run skips outputs already marked
and resumes with the next. Only when every output is done is the run added
to the published list, which is what readers follow, so the outputs of a
half-finished run never replace those of the last complete one.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions import models as M
from shelfcast.operators import features as FE
from shelfcast.operators import forecast as FC
from shelfcast.operators import inventory as INV
from shelfcast.operators import planning as PL
from shelfcast.operators import series as S
from shelfcast.plans.inventory import KEYS as CHANNEL_KEYS
from shelfcast.plans.inventory import PARAM_OUTPUT, SIGNAL_COLUMNS, upsert_params
from shelfcast.sources.incremental import SalesFactStore

SKU_KEYS = ["sku_forecast"]
HORIZON = 13
HISTORY_PERIODS = 52
OUTPUTS = ["incremental_sales_load", "inventory_params_current", "all_grain_series", "engineer_features",
           "forecast_catalog", "planning_table", "inventory_signals", "order_schedule"]


class WeeklyRefresh:
    """Stores of the refresh under ``root``: the sales fact, the parameters and the runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = SalesFactStore(spark, f"{self.root}/sales_fact")

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def _done(self, run: str, output: str) -> bool:
        return self._exists(f"{self.root}/runs/{run}/done/{output}/_SUCCESS")

    def _write(self, run: str, output: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write one output of a run unless already done; return the stored table.

        Every attempt writes to a fresh folder, and the done marker names the
        attempt that completed, so an attempt cut short is simply ignored.
        """
        marker = f"{self.root}/runs/{run}/done/{output}"
        if not self._done(run, output):
            path = f"{self.root}/runs/{run}/{output}/attempt={uuid.uuid4().hex[:12]}"
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
            rows = self.spark.read.schema(df.schema).parquet(path).count()
            self.spark.createDataFrame([(output, rows, path, df.schema.json())], "output string, rows bigint, path string, schema string") \
                .write.mode("errorifexists").parquet(marker)
        done = self.spark.read.parquet(marker).first()
        return self.spark.read.schema(StructType.fromJson(json.loads(done["schema"]))).parquet(done["path"])

    def run(self, label: str, exports: DataFrame, param_updates: DataFrame) -> DataFrame:
        """Run (or resume) the refresh named ``label``; returns (output, rows) of every output."""
        run = f"run={label}"
        if not self._done(run, "incremental_sales_load"):
            self.store.apply(exports)
        fact = self._write(run, "incremental_sales_load", self.store.fact().drop("part"))
        if not self._done(run, "inventory_params_current"):
            current = INV.with_defaults(upsert_params(self.spark, f"{self.root}/parameters", param_updates))
        else:
            current = None
        params = self._write(run, "inventory_params_current",
                             current.select(*PARAM_OUTPUT) if current is not None else None)
        cells = self._write(run, "demand_cells", S.demand_cells(fact))
        self._write(run, "all_grain_series", S.series_from_cells(cells), ["grain", "freq"])
        series = S.build_series(fact, SKU_KEYS, "W")
        self._write(run, "engineer_features", FE.engineer_features(series, SKU_KEYS))
        packed = S.packed_units(fact, SKU_KEYS, "W")
        self._write(run, "forecast_catalog", FC.auto_forecast(packed, SKU_KEYS, HORIZON))
        frames = PL.plan_frames(S.packed_measures(fact, SKU_KEYS, "W"), SKU_KEYS, HISTORY_PERIODS, HORIZON)
        self._write(run, "planning_table", PL.planning_table(frames, SKU_KEYS))
        channel_packed = S.packed_units(fact, CHANNEL_KEYS, "W")
        fc = channel_packed.withColumn("f", M.auto_forecast(F.col("y"), HORIZON)["forecast"])
        signal = INV.signals(INV.resolve_params(fc, params))
        signals = self._write(run, "inventory_signals_frame", signal)
        self._write(run, "inventory_signals", signals.select(*CHANNEL_KEYS, *SIGNAL_COLUMNS))
        self._write(run, "order_schedule", INV.order_schedule(signals, CHANNEL_KEYS))
        counts = self.spark.read.parquet(*[f"{self.root}/runs/{run}/done/{o}" for o in OUTPUTS])
        if not self._exists(f"{self.root}/published/{run}/_SUCCESS"):
            self.spark.createDataFrame([(label,)], "label string").write.mode("errorifexists") \
                .parquet(f"{self.root}/published/{run}")
        return counts.select("output", "rows")

    def published(self) -> list[str]:
        """Labels of the completed runs, oldest first."""
        if not self._exists(f"{self.root}/published"):
            return []
        rows = self.spark.read.schema("label string").parquet(f"{self.root}/published/run=*").select("label").collect()
        return sorted(r["label"] for r in rows)
