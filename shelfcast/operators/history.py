"""One sales history from current export lines and the records of older export formats.

Older records carry no export time. A record whose ``internal_id`` also occurs in a better source, or later in its own, is
left out before any filter, so that no sale counts twice and a withdrawn line does not come back in an older form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import CLEAN_SALES_COLUMNS, CleaningRules, clean_sales, has_four_part_skus, split_repeats
from shelfcast.schema import CANONICAL_COLUMNS

RECORD_COLUMNS = ["source", "source_file", "position"]
HISTORY_COLUMNS = [*RECORD_COLUMNS, *[c for c in CLEAN_SALES_COLUMNS if c != "exported_at"]]


def source_records(records: DataFrame, source: str, position: str) -> DataFrame:
    """Records of an older format in common columns; ``position`` names the column that numbers them within a file."""
    return records.select(F.lit(source).alias("source"), "source_file", F.col(position).cast("long").alias("position"), *CANONICAL_COLUMNS)


def unrepeated_records(records: DataFrame, lines: DataFrame) -> DataFrame:
    """``records`` that count: each ``internal_id`` once, and none that ``lines`` has.

    The source whose name sorts last wins, then the greatest ``source_file`` and ``position``. Records with a null or
    empty id cannot be matched and all stay. Only records whose id comes back are compared at full width.
    """
    named = F.coalesce(F.col("internal_id") != "", F.lit(False))
    new = records.filter(named).join(lines.select("internal_id"), "internal_id", "left_anti").select(*records.columns)
    once, repeated = split_repeats(new)
    others = [c for c in CANONICAL_COLUMNS if c != "internal_id"]
    best = repeated.groupBy("internal_id").agg(F.max(F.struct(*RECORD_COLUMNS, *others)).alias("_best")).select("internal_id", "_best.*")
    return once.unionByName(best).unionByName(records.filter(~named))


def clean_records(kept: DataFrame, records: DataFrame, source: str) -> DataFrame:
    """The ``kept`` records of a source by the rules of the clean fact; all its ``records`` decide whether SKUs are recovered."""
    rules = CleaningRules(sku_recovery="never" if has_four_part_skus(records.filter(F.col("source") == source)) else "always")
    own = kept.filter(F.col("source") == source).withColumn("exported_at", F.lit(None).cast("timestamp_ntz"))
    return clean_sales(own, rules, collapse_repeats=False).select(*HISTORY_COLUMNS)
