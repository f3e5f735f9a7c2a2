"""Read the input tables of a data folder with declared schemas.

A folder holds one Parquet dataset per table (``<name>.parquet``). Reading
with the declared schema avoids inference and keeps every business column
of the sales export as text, exactly as exported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.schema import RAW_SALES_COLUMNS, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``, with its declared schema when known."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales export lines, all business columns as text."""
    return read_table(spark, data_dir, "sales_lines").select(*RAW_SALES_COLUMNS)
