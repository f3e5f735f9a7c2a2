"""Benchmark decontamination by greedy string tiling.

A document and a test item that share a run of words are compared by tiling:
the longest common run still uncovered on both sides is marked, again and
again, with Karp-Rabin hashes telling where runs agree. The share of the item
that tiles cover does not depend on their order, so reordered passages count.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from shelfcast.llm.text import blocks, map_texts, prefix_hashes, span_hashes, windows, words_of
from shelfcast.sources.tables import read_table

#: Words of the shortest tile; items with fewer words are too short to tell a leak and are not searched.
MIN_TILE = 5
#: Share of an item's words that tiles must cover.
MIN_COVERAGE = 0.5
#: Test items are held in tasks this many bytes at a time; a larger benchmark is searched in several such parts.
PART_BYTES = 16 << 20
LEAK = StructType([StructField("item_id", LongType()), StructField("n_words", IntegerType()), StructField("n_covered", IntegerType())])


def _runs(hashes: np.ndarray, taken: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the runs of ``size`` words without a taken word."""
    start = np.arange(len(taken) - size + 1)
    used = np.concatenate([[0], np.cumsum(taken)])
    start = start[used[start + size] == used[start]]
    return start, span_hashes(hashes, start, start + size)


def tiled_words(item: np.ndarray, text: np.ndarray, least: int = MIN_TILE) -> int:
    """How many words of ``item`` (word hashes) greedy tiles of ``least`` words or more cover in ``text``."""
    sides = [(prefix_hashes(x), np.zeros(len(x), bool)) for x in (item, text)]

    def common(size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
        found = [_runs(h, taken, size) for h, taken in sides]
        both = np.intersect1d(found[0][1], found[1][1])
        return [(s[k], h[k]) for s, h in found for k in [np.isin(h, both)]] if len(both) else None

    top = min(len(item), len(text))
    while top >= least and common(least):
        low, high = least, top
        while low < high:  # a common run has common parts of every shorter length
            middle = (low + high + 1) // 2
            low, high = (middle, high) if common(middle) else (low, middle - 1)
        places: dict[int, list[int]] = {}
        (starts, hashes), (there, those) = common(low)
        for at, value in zip(there.tolist(), those.tolist(), strict=True):
            places.setdefault(value, []).append(at)
        for at, value in zip(starts.tolist(), hashes.tolist(), strict=True):
            if sides[0][1][at : at + low].any():
                continue
            while places[value]:
                other = places[value].pop(0)
                if not sides[1][1][other : other + low].any():
                    sides[0][1][at : at + low] = sides[1][1][other : other + low] = True
                    break
        top = low
    return int(sides[0][1].sum())


def seeds_of(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Word hashes of each item, and every ``MIN_TILE``-word seed, sorted, with the item it is from."""
    items = []
    for block in blocks(pa.array(texts, pa.string())):
        words = words_of(block, lower=True)
        items += [words.hash[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    runs = [np.unique(windows(x, MIN_TILE)) for x in items]
    seed = np.concatenate([*runs, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(items)), [len(r) for r in runs])
    order = np.argsort(seed, kind="stable")
    return items, seed[order], owner[order]


def leaks_in(texts: pa.Array, items: list[np.ndarray], seed: np.ndarray, owner: np.ndarray, coverage: float) -> list[list[tuple[int, int, int]]]:
    """For each text, (item, words, covered words) of the items it covers far enough."""
    out: list[list[tuple[int, int, int]]] = []
    for block in blocks(texts):
        words = words_of(block, lower=True)
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(block))]
        runs = windows(words.hash, MIN_TILE)
        first, last = np.searchsorted(seed, runs, "left"), np.searchsorted(seed, runs, "right")
        hits = np.flatnonzero((last > first) & (words.text[: len(runs)] == words.text[MIN_TILE - 1 :][: len(runs)]))
        met: dict[tuple[int, int], list[int]] = {}
        for at, a, b in zip(hits.tolist(), first[hits].tolist(), last[hits].tolist(), strict=True):
            for k in owner[a:b].tolist():
                met.setdefault((int(words.text[at]), k), []).append(at)
        for (text, k), places in met.items():
            covered = np.unique(np.add.outer(places, np.arange(MIN_TILE)))
            gaps = np.flatnonzero(np.diff(covered) > 1) + 1
            part = np.insert(words.hash[covered], gaps, np.arange(1, len(gaps) + 1, dtype=np.uint64))
            n = tiled_words(items[k], part)
            if n >= coverage * len(items[k]):
                found[text].append((k, len(items[k]), n))
        out += found
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = MIN_COVERAGE) -> DataFrame:
    """``docs`` with ``leaks``: the items of ``benchmark`` (``item_id``, ``text``) that each ``text`` gives away.

    Words are compared with A-Z lower-cased. Null and empty texts have no leaks,
    and items that are null or shorter than ``MIN_TILE`` words leak nowhere.
    Repeated items count once. A ``leaks`` column in ``docs`` is replaced.
    """
    spark = docs.sparkSession
    benchmark = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    parts = math.ceil((benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PART_BYTES)
    kept = [c for c in docs.columns if c != "leaks"]
    docs = docs.select(*kept, F.array().cast(ArrayType(LEAK)).alias("leaks"))
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()  # PART_BYTES or so
        held = spark.sparkContext.broadcast(([r["item_id"] for r in rows], *seeds_of([r["text"] for r in rows])))

        def run(batch: pa.RecordBatch, held=held) -> dict:
            ids, items, seed, owner = held.value
            leaks = leaks_in(batch.column("text"), items, seed, owner, coverage)
            before = batch.column("leaks").to_pylist()
            now = [b + [{"item_id": ids[k], "n_words": n, "n_covered": c} for k, n, c in x] for b, x in zip(before, leaks, strict=True)]
            return {**{c: batch.column(c) for c in kept}, "leaks": pa.array(now, batch.schema.field("leaks").type)}

        docs = map_texts(docs, run, StructType([*[docs.schema[c] for c in kept], StructField("leaks", ArrayType(LEAK))]))
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that gives away a benchmark item, with the item and how much of it is covered."""
    found = find_leaks(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return (found.select("doc_id", F.explode("leaks").alias("leak"))
            .select("doc_id", "leak.*", (F.col("leak.n_covered") / F.col("leak.n_words")).alias("coverage")))
