"""Ranked lexical search: the best documents for every question, by exact inner products.

Documents become sparse vectors over the questions' terms, in packed rows of some thousands. Each packed
row is searched through a ball tree: a group of documents is known by its centre and radius,
which bound the score that any of them can reach. Groups are visited best bound first and
skipped once the bound is below what is already found. Bounds are rounded up, and documents
are scored in integers, so the result equals scoring every document.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.text import BYTE_VALUES, LOWER, Block, Words, blocks, mix, prefix_hashes, span_hashes, stored
from shelfcast.sources.tables import read_table

#: Questions are searched together up to this many different terms, which bounds what is sent to every task.
TERMS_AT_ONCE = 100_000
#: Text whose documents share a ball tree, and documents that are scored together at its leaves.
TREE_BYTES, LEAF = 16 << 20, 64
TOP = 20

IN_TERM = np.zeros(256, bool)
IN_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def terms_of(block: Block) -> Words:
    """Runs of letters, digits and characters beyond ASCII; A-Z counts as a-z."""
    solid = np.concatenate([[False], IN_TERM[block.data], [False]])
    change = solid[1:] != solid[:-1]
    edge = block.offsets[(block.offsets > 0) & (block.offsets < len(block.data))]
    touching = edge[solid[edge] & solid[edge + 1]]  # a term ends with its text
    at = np.sort(np.concatenate([np.flatnonzero(change), touching, touching]))
    start, end = at[::2], at[1::2]
    text = np.searchsorted(block.offsets, start, "right") - 1
    hashes = mix(span_hashes(prefix_hashes(BYTE_VALUES[LOWER[block.data]]), start, end))
    return Words(start, end, text, hashes, np.searchsorted(start, block.offsets))


@dataclass
class Vectors:
    """Documents as sparse rows: row i has value[first[i]:first[i + 1]] in the columns term[first[i]:first[i + 1]]; no row is empty."""

    first: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        size = np.diff(self.first)[rows]
        first = np.concatenate([[0], np.cumsum(size)])
        at = np.arange(first[-1]) + np.repeat(self.first[rows] - first[:-1], size)
        return Vectors(first, self.term[at], self.value[at])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Inner product of every row with one dense vector, exact if both hold integers."""
        return np.add.reduceat(dense[self.term] * self.value, self.first[:-1])


@dataclass
class Ball:
    """Documents rows[start:end] of a tree, with their centre (as its non-zero terms), their radius, and the two parts."""

    start: int
    end: int
    term: np.ndarray
    centre: np.ndarray
    radius: float
    parts: tuple[Ball, Ball] | None


def ball_tree(vectors: Vectors, width: int, leaf: int = LEAF) -> tuple[np.ndarray, Ball]:
    """Order of the rows in which every ball is a range, and the outermost ball."""
    order = np.arange(len(vectors.first) - 1)
    square = Vectors(vectors.first, vectors.term, vectors.value.astype(np.float64) ** 2).dot(np.ones(width))

    def build(start: int, end: int) -> Ball:
        own = vectors.take(order[start:end])
        mean = np.bincount(own.term, own.value, width) / (end - start)
        term = np.flatnonzero(mean)
        away = square[order[start:end]] - 2 * own.dot(mean) + mean @ mean
        # rounding errors are far below this share of the lengths involved
        radius = math.sqrt(max(0.0, float(away.max())) + 1e-9 * (float(square[order[start:end]].max()) + float(mean @ mean)))
        parts = None
        if end - start > leaf and away.max() > 1e-6 * (mean @ mean):
            def distance(i: int) -> np.ndarray:
                pole = np.zeros(width)
                pole[own.term[own.first[i] : own.first[i + 1]]] = own.value[own.first[i] : own.first[i + 1]]
                return square[order[start:end]] - 2 * own.dot(pole)

            one = distance(int(away.argmax()))
            other = distance(int(one.argmax()))
            side = np.argsort(one - other, kind="stable")
            near = min(max(int(((one - other) < 0).sum()), (end - start) // 8), end - start - (end - start) // 8)
            order[start:end] = order[start:end][side]
            parts = build(start, start + near), build(start + near, end)
        return Ball(start, end, term, mean[term], radius, parts)

    return order, build(0, len(order))


def search(vectors: Vectors, ids: np.ndarray, tree: Ball, weights: np.ndarray, best: list[tuple[int, int]], top: int = TOP) -> None:
    """Put the documents that beat the ``top`` in ``best`` there: a heap of (score, -id), for one question's dense integer ``weights``."""
    length = math.sqrt(float(weights.astype(np.float64) @ weights))

    def bound(ball: Ball) -> int:
        return math.floor((float(weights[ball.term] @ ball.centre) + ball.radius * length) * (1 + 1e-9)) + 1

    waiting = [(-bound(tree), 0, tree)]
    made = 0
    while waiting and (len(best) < top or -waiting[0][0] >= best[0][0]):
        _, _, ball = heapq.heappop(waiting)
        if ball.parts:
            for part in ball.parts:
                made += 1
                heapq.heappush(waiting, (-bound(part), made, part))
            continue
        first, last = vectors.first[ball.start], vectors.first[ball.end]
        own = Vectors(vectors.first[ball.start : ball.end + 1] - first, vectors.term[first:last], vectors.value[first:last])
        scores = own.dot(weights)
        hits = np.flatnonzero(scores > (0 if len(best) < top else best[0][0] - 1))
        for found in zip(scores[hits].tolist(), (-ids[ball.start : ball.end][hits]).tolist(), strict=True):
            if len(best) < top:
                heapq.heappush(best, found)
            elif found > best[0]:
                heapq.heapreplace(best, found)


def _vectors(known: np.ndarray):
    """Packed rows of documents with a term: ids, numbers of terms, and how often each has which of the ``known`` terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, ...]] = []
        size = 0

        def packed() -> pa.RecordBatch:
            ids, n, held, term, times = (np.concatenate(x) for x in zip(*kept, strict=True))
            frequency = np.bincount(term, minlength=len(known))
            seen = np.flatnonzero(frequency)
            columns = [ids, n, held, term.astype(np.int32), times.astype(np.int32), seen.astype(np.int32), frequency[seen]]
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns], ["ids", "n", "held", "term", "times", "seen", "frequency"])

        for batch in batches:
            names = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                words = terms_of(block)
                at = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
                hit = known[at] == words.hash
                pair, times = np.unique(words.text[hit] * len(known) + at[hit], return_counts=True)
                n = np.diff(words.first)
                some = n > 0
                held = np.bincount(pair // len(known), minlength=len(block))
                kept.append((names[block.first : block.first + len(block)][some], n[some], held[some], pair % len(known), times))
                size += len(block.data)
                if size >= TREE_BYTES:
                    yield packed()
                    kept, size = [], 0
        if kept:
            yield packed()
    return run


def _search(questions: list[tuple[int, np.ndarray, np.ndarray]], width: int, documents: int, terms: int, top: int):
    """The ``top`` documents of a partition for every question (its number, term columns and weights)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in questions]
        for batch in batches:
            for row in range(batch.num_rows):
                ids, n, held, term, times = (batch.column(c)[row].values.to_numpy().astype(np.int64) for c in ("ids", "n", "held", "term", "times"))
                if not len(term):
                    continue
                long = (75 + (25 * n * documents) // terms)[held > 0]
                ids, held = ids[held > 0], held[held > 0]
                value = (1_000_000_000 * times) // (1000 * times + 12 * np.repeat(long, held))
                vectors = Vectors(np.concatenate([[0], np.cumsum(held)]), term, value)
                order, tree = ball_tree(vectors, width)
                vectors, ids = vectors.take(order), ids[order]
                for found, (_, columns, weights) in zip(best, questions, strict=True):
                    dense = np.zeros(width, np.int64)
                    dense[columns] = weights
                    search(vectors, ids, tree, dense, found, top)
        rows = [(q[0], -i, score) for q, found in zip(questions, best, strict=True) for score, i in found]
        columns = list(zip(*rows, strict=True)) if rows else [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["question", "doc_id", "score"])
    return run


def _groups(questions: DataFrame) -> Iterator[list[tuple[int, Counter[int]]]]:
    """The questions' terms with repeats, some questions at a time."""
    group, known = [], set()
    for row in questions.toLocalIterator(prefetchPartitions=True):
        terms = Counter(h for block in blocks(pa.array([row["text"]], pa.string())) for h in terms_of(block).hash.tolist())
        if group and len(known | terms.keys()) > TERMS_AT_ONCE:
            yield group
            group, known = [], set()
        group.append((row["question"], terms))
        known |= terms.keys()
    if known:
        yield group


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of ``docs`` for every row of ``items`` (``item_id``, ``text``): ``item_id``, ``rank``, ``doc_id``, ``score``.

    A term weighs more the fewer documents have it, and counts less the more often a document repeats it and the
    longer the document is. Only scores above 0 are returned, equal ones by ascending ``doc_id``. Items that
    occur twice are searched once; null or empty texts, of items or documents, find nothing and are not found. All
    documents are read once for every ``TERMS_AT_ONCE`` different terms of the items.
    """
    spark = docs.sparkSession
    items = stored(items.select("item_id", "text").distinct().withColumn("question", F.monotonically_increasing_id()), "ranked_search/items")
    found = None
    for group in _groups(items.select("question", "text")):
        known = np.array(sorted({h for _, terms in group for h in terms}), np.uint64)
        vectors = stored(docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(
            _vectors(known), "ids array<long>, n array<long>, held array<long>, term array<int>, times array<int>, seen array<int>, frequency array<long>"), "ranked_search/vectors")
        count = vectors.agg(F.sum(F.size("ids")), F.sum(F.aggregate("n", F.lit(0).cast("long"), lambda a, b: a + b))).first()
        if not count[1]:
            continue
        frequency = np.zeros(len(known), np.int64)
        for term, n in vectors.select(F.explode(F.arrays_zip("seen", "frequency")).alias("x")).groupBy("x.seen").agg(F.sum("x.frequency")).collect():
            frequency[term] = n
        weight = np.array([math.floor(1000 * math.log((2 * count[0] + 2) / (2 * n + 1))) for n in frequency.tolist()], np.int64)
        asked = []
        for question, terms in group:
            columns = np.searchsorted(known, np.array(list(terms), np.uint64))
            asked.append((question, columns, weight[columns] * np.array(list(terms.values()), np.int64)))
        part = vectors.mapInArrow(_search(asked, len(known), *count, top), "question long, doc_id long, score long")
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = spark.createDataFrame([], "question long, doc_id long, score long")
    best_first = [F.desc("score"), "doc_id"]
    some = found.withColumn("share", F.col("doc_id") % 64)  # a question's hits from many partitions first meet in 64 groups
    some = some.withColumn("rank", F.row_number().over(Window.partitionBy("question", "share").orderBy(*best_first))).where(F.col("rank") <= top)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("question").orderBy(*best_first))).where(F.col("rank") <= top)
    return ranked.join(items, "question").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
