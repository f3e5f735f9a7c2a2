"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point neighbours at the smallest node around: larger ones (``large``) or smaller ones."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    if large:
        both = both.unionByName(edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    joined = both.join(least, "u")
    if large:
        out = joined.where("v > u").select(F.col("v").alias("hi"), F.col("least").alias("lo"))
    else:
        out = joined.select(F.explode(F.array(F.struct(F.col("v").alias("hi"), F.col("least").alias("lo")),
                                              F.struct(F.col("u").alias("hi"), F.col("least").alias("lo")))).alias("e")).select("e.*")
    return out.where("hi <> lo").distinct()


def components(pairs: DataFrame, name: str = "components") -> DataFrame:
    """``(node, component)`` for every node of ``pairs`` (columns ``a`` and ``b``, no nulls).

    The component is its smallest node. Each pass contracts every component
    towards a star, so the number of passes grows with the logarithm of the
    longest chain. A pass is written to shared storage: it survives lost
    executors and keeps the lineage short. Self-pairs and repeats are harmless.
    """
    edges = stored(pairs.select(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi")).where("hi <> lo").distinct(), name)
    mark = None
    while True:
        edges = stored(_star(_star(edges, True), False), name)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("lo", "hi").cast("decimal(38,0)"))).first()
        if now == mark or now[0] == 0:
            break
        mark = now
    return (edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .unionByName(edges.select(F.col("lo").alias("node"), F.col("lo").alias("component"))).distinct())
