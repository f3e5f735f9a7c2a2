"""How complete past weeks were at a given age, as lines and corrections arrive late.

Every version of a line holds from its export until the next export of the same line. A
version counts at a cutoff if that falls into its interval, so one grouped aggregate over
all versions answers every age, without replaying the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import CleaningRules, clean_sales, greatest_line, has_four_part_skus, split_repeats
from shelfcast.operators.series import bucket

AGES = (1, 2, 3, 4, 8, 13, 26, 52)


def line_versions(raw: DataFrame) -> DataFrame:
    """Every exported version of every line, with ``replaced_at``: when the next version was exported, null for the last.

    Of several versions in one export, the one that ``latest_lines`` would keep counts.
    """
    once, repeated = split_repeats(raw)
    versions = greatest_line(repeated, ["internal_id", "exported_at"])
    later = F.lead("exported_at").over(Window.partitionBy("internal_id").orderBy("exported_at"))
    return once.withColumn("replaced_at", F.lit(None).cast(raw.schema["exported_at"].dataType)).unionByName(versions.withColumn("replaced_at", later))


def demand_completeness(raw: DataFrame, ages: tuple[int, ...] = AGES) -> DataFrame:
    """Share of each channel's and week's final units that was known ``age_weeks`` after the week.

    An age is left out where its cutoff lies after the table's last export. The share may exceed 1, as corrections also take units away.
    """
    recovery = "never" if has_four_part_skus(raw) else "always"
    lines = clean_sales(line_versions(raw), CleaningRules(sku_recovery=recovery), collapse_repeats=False)
    lines = lines.select("market_channel", bucket(F.col("sale_date"), "W").alias("period"), "units", "exported_at", "replaced_at")
    cutoff = {age: F.date_add("period", 7 * (age + 1)).cast("timestamp") for age in ages}
    known = [F.sum(F.when((F.col("exported_at") < at) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= at)), F.col("units")).otherwise(0.0))
             .alias(f"known_{age}") for age, at in cutoff.items()]
    final = F.sum(F.when(F.col("replaced_at").isNull(), F.col("units"))).alias("units_final")
    weeks = lines.groupBy("market_channel", "period").agg(final, *known).filter(F.col("units_final").isNotNull())
    rows = weeks.withColumn("_last", raw.select(F.max("exported_at")).scalar()).select(
        "market_channel", "period", "units_final", "_last",
        F.inline(F.array(*[F.struct(F.lit(age).alias("age_weeks"), F.col(f"known_{age}").alias("units_known"), at.alias("_cutoff")) for age, at in cutoff.items()])))
    return rows.filter(F.col("_cutoff") <= F.col("_last")).select(
        "market_channel", "period", "age_weeks", "units_known", "units_final", (F.col("units_known") / F.col("units_final")).alias("completeness"))
