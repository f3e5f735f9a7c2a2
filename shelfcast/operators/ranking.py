"""Global ranks without funnelling rows through one task.

A window with ``orderBy`` and no partition sorts everything in one task.
Instead rows are range-partitioned and sorted, numbered within each
partition, and shifted by the row counts of the partitions before them.
The offset table has one row per partition, so its size is bounded by the
partition count and it is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.storage import ensure_checkpoint_dir


def global_rank(df: DataFrame, order: Column, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based dense row number in ``order`` across the whole DataFrame (ties broken arbitrarily)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Reliable checkpoint pins the range partitioning so both uses below see the same partitions.
    ordered = df.withColumn("_ord", order).repartitionByRange(n, "_ord").sortWithinPartitions("_ord") \
        .withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ordered.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy("_ord")))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid").withColumn(
        name, (F.col("_offset") + F.col("_local")).cast("long")).drop("_pid", "_ord", "_local", "_offset")
