"""Toxicity scores from averaged character n-gram embeddings.

Each word is a bag of its character n-grams, so a misspelt or decorated insult
shares most of its vectors with the plain one. A text is the average of all its
n-gram vectors, scaled so that its n-gram counts have unit length (long texts
would else fade), and classified by a linear softmax. Vectors and softmax are trained
jointly with NumPy inside one task, on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from shelfcast.llm.text import IS_SPACE, LOWER, blocks, held_out, map_texts
from shelfcast.sources.tables import read_table

BUCKET_BITS = 21
SIZES = (4, 5, 6)
DIMENSIONS = 8
#: The model is fitted on at most this many labelled texts of each class.
SAMPLE_PER_CLASS = 4000
EPOCHS = 8
HELD_OUT = (5, 0)


def ngram_buckets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and buckets of the byte ``size``-grams inside words of a block.

    A word includes the white space before and after it, read as one blank;
    n-grams never span two words or two texts. A-Z count as a-z.
    """
    count = max(0, len(data) - size + 1)
    space = IS_SPACE[data]
    letters = np.where(space, np.uint8(32), LOWER[data])
    code = np.full(count, size, np.uint64)
    inside = np.ones(count, bool)
    for i in range(size):
        code = (code << np.uint64(8)) | letters[i : i + count]
        if 0 < i < size - 1:
            inside &= ~space[i : i + count]
    for edge in offsets[1:-1]:
        inside[max(0, edge - size + 1) : edge] = False
    at = np.flatnonzero(inside)
    return at, ((code[at] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def fit(texts: pa.Array, labels: np.ndarray, seed: int = 1) -> tuple[np.ndarray, float]:
    """Train vectors and softmax jointly by gradient descent; returns each bucket's logit and the bias.

    The softmax is linear in the average, so a trained model reduces to one
    logit per bucket. With a single class there is nothing to separate: all zero.
    """
    weight = np.zeros(1 << BUCKET_BITS, np.float32)
    if len(np.unique(labels)) < 2:
        return weight, 0.0
    bags = []
    for block in blocks(texts):
        found = [ngram_buckets(block.data, block.offsets, size) for size in SIZES]
        cuts = [np.searchsorted(at, block.offsets) for at, _ in found]
        for i in range(len(block)):
            ids, counts = np.unique(np.concatenate([b[c[i] : c[i + 1]] for (_, b), c in zip(found, cuts, strict=True)]), return_counts=True)
            bags.append((ids, (counts / max(1.0, np.sqrt(np.square(counts).sum()))).astype(np.float32)))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.01, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    softmax = np.stack([-np.ones(DIMENSIONS), np.ones(DIMENSIONS)]).astype(np.float32) / 2
    bias = np.zeros(2, np.float32)
    for epoch in range(EPOCHS):
        rate = 2 * (1 - epoch / EPOCHS)
        for i in rng.permutation(len(bags)):
            ids, share = bags[i]
            average = share @ vectors[ids]
            logits = softmax @ average + bias
            p = np.exp(logits - logits.max())
            error = p / p.sum()
            error[labels[i]] -= 1
            vectors[ids] -= rate * share[:, None] * (error @ softmax)
            softmax -= 0.01 * rate * np.outer(error, average)
            bias -= 0.01 * rate * error
    return vectors @ (softmax[1] - softmax[0]), float(bias[1] - bias[0])


def score(texts: pa.Array, weight: np.ndarray, bias: float) -> np.ndarray:
    """Probability of class 1 for each text; a text without n-grams has only the bias."""
    out = []
    for block in blocks(texts):
        found = [ngram_buckets(block.data, block.offsets, size) for size in SIZES]
        cuts = [np.searchsorted(at, block.offsets) for at, _ in found]
        for i in range(len(block)):
            ids = np.sort(np.concatenate([b[c[i] : c[i + 1]] for (_, b), c in zip(found, cuts, strict=True)]))
            counts = np.diff(np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1], [True]]))) if len(ids) else ids
            out.append(weight[ids].sum(dtype=np.float64) / max(1.0, np.sqrt(np.square(counts, dtype=np.float64).sum())) + bias)
    return 1 / (1 + np.exp(-np.clip(np.array(out, np.float64), -500, 500)))


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit on ``docs`` (``doc_id``, ``text``) joined to ``labels`` (``doc_id``, ``label`` 0 or 1).

    Uses at most ``SAMPLE_PER_CLASS`` documents of each class, chosen by a hash
    of their id, and corrects the bias to the classes' shares of all labels.
    Contradicting labels of an id count as 1; other values are ignored. The model
    does not depend on the order or the partitions of the rows.
    """
    labels = labels.where("label in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    share = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    chosen = [labels.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS) for c in (0, 1)]
    sample = docs.select("doc_id", "text").join(chosen[0].union(chosen[1]), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if rows:
            table = pa.Table.from_batches(rows)
            known = table.column("label").to_numpy()
            weight, bias = fit(table.column("text"), known)
            if len(share) == 2 and len(np.unique(known)) == 2:
                bias += np.log(share[1] / share[0]) - np.log(known.sum() / (len(known) - known.sum()))
            yield pa.RecordBatch.from_arrays([pa.array([weight.astype(np.float32).tobytes()]), pa.array([float(bias)])], ["weight", "bias"])

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
    model = ordered.select("text", "label").mapInArrow(run, "weight binary, bias double").first()
    return (np.frombuffer(model["weight"], np.float32), model["bias"]) if model else (np.zeros(1 << BUCKET_BITS, np.float32), 0.0)


def toxicity_scores(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5) for each whole ``text``.

    Null and empty texts get the score of the bias alone. Columns of ``docs``
    named ``score`` or ``predicted`` are replaced; all others are kept.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score", "predicted")

    def run(batch: pa.RecordBatch) -> dict:
        values = score(batch.column("text"), *held.value)
        return {**{n: batch.column(n) for n in batch.schema.names}, "score": values, "predicted": (values >= 0.5).astype(np.int32)}

    schema = StructType([*docs.schema.fields, StructField("score", DoubleType()), StructField("predicted", IntegerType())])
    return map_texts(docs, run, schema)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from labels outside a held-out fifth."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = train(docs, labels.where(~held_out("doc_id", *HELD_OUT)).select("doc_id", F.col("toxic").alias("label")))
    scored = toxicity_scores(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out("doc_id", *HELD_OUT).alias("held_out"), "score", "predicted")
