"""Language identification for texts that may mix languages.

Character n-gram counts of texts with a known language give every word a
likelihood in each language. Expectation-maximisation then estimates in which
proportions a document's words come from the languages. How many languages a
document has is chosen by penalised likelihood: another one must explain the
words better by more than its extra parameter costs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from shelfcast.llm.text import IS_SPACE, LOWER, Block, blocks, held_out, map_texts, words_of
from shelfcast.sources.tables import read_table

BUCKET_BITS = 16
SIZE = 3
STEPS = 12
#: Log-likelihood that each further language of a document must add, in units of log(words).
PENALTY = 3.0
#: Languages told apart; the model then takes 512 KB for each.
MAX_LANGUAGES = 256
HELD_OUT = (5, 0)
#: Letters and signs such as fractions; ``has_letter`` tells them apart.
LETTER_OR_SIGN = re.compile(r"[^\W\d_]")
UNKNOWN = "und"
SHARE = StructType([StructField("lang", StringType()), StructField("share", DoubleType())])


@dataclass
class Model:
    """Learnt languages and, for each n-gram bucket, its log-probability in every one of them."""

    languages: list[str]
    log_probability: np.ndarray


def has_letter(text: str | None) -> bool:
    """Whether some character of a text belongs to a Unicode letter category."""
    return any(m[0].isalpha() for m in LETTER_OR_SIGN.finditer(text or ""))


def ngram_buckets(block: Block) -> np.ndarray:
    """Bucket of the byte n-gram that starts at each byte of a block; white space counts as one blank, A-Z as a-z."""
    letters = np.append(np.where(IS_SPACE[block.data], np.uint8(32), LOWER[block.data]), np.full(SIZE - 1, 32, np.uint8)).astype(np.uint32)
    code = np.zeros(len(block.data), np.uint32)
    for i in range(SIZE):
        code = (code << np.uint32(8)) | letters[i : i + len(code)]
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def train(docs: DataFrame) -> Model:
    """Count n-grams of every ``text`` of ``docs`` by its ``lang``; rows with null in either are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for block in blocks(batch.column("text")):
                buckets = ngram_buckets(block)
                for i, (a, b) in enumerate(zip(block.offsets[:-1], block.offsets[1:], strict=True)):
                    total.setdefault(langs[block.first + i], np.zeros(1 << BUCKET_BITS, np.int64))
                    np.add.at(total[langs[block.first + i]], buckets[a:b], 1)
        for lang, counts in total.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(counts[used])], ["lang", "bucket", "n"])

    known = docs.where("text is not null and lang is not null").select("text", F.col("lang").cast("string").alias("lang"))
    counts = known.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = counts.groupBy("lang").agg(F.collect_list("bucket").alias("bucket"), F.collect_list("n").alias("n")).limit(MAX_LANGUAGES + 1).toPandas()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages; group rare ones first")
    rows = rows.sort_values("lang")
    table = np.full((1 << BUCKET_BITS, len(rows)), 0.5)
    for k, (buckets, n) in enumerate(zip(rows["bucket"], rows["n"], strict=True)):
        table[np.asarray(buckets, np.int64), k] += n
    return Model(rows["lang"].tolist(), np.log(table / table.sum(axis=0)).astype(np.float32))


def _proportions(word: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each text's proportions among its ``allowed`` languages; also the log-likelihood.

    ``word`` has the log-likelihood of every word in each language, ``first``
    where each text's words begin. Every text has a word.
    """
    size = np.diff(first)
    owner = np.repeat(np.arange(len(size)), size)
    top = np.where(allowed[owner], word, -np.inf).max(axis=1)
    likely = np.exp(np.minimum(word - top[:, None], 0)) * allowed[owner]
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(STEPS):
        part = likely * share[owner]
        part /= part.sum(axis=1, keepdims=True)
        share = np.add.reduceat(part, first[:-1], axis=0) / size[:, None]
    return share, np.add.reduceat(top + np.log((likely * share[owner]).sum(axis=1)), first[:-1])


def mixtures(texts: pa.Array, model: Model) -> np.ndarray:
    """Proportions of the chosen languages in each text; all zero for a text without a letter."""
    out = np.zeros((len(texts), len(model.languages)))
    lettered = np.array([has_letter(t) for t in texts.to_pylist()], bool)
    for block in blocks(texts, (8 << 20) // max(4, len(model.languages))):
        words = words_of(block)
        mine = np.flatnonzero(lettered[block.first : block.first + len(block)])
        if not len(mine) or not model.languages:
            continue
        prefix = np.concatenate([np.zeros((1, len(model.languages))), np.cumsum(model.log_probability[ngram_buckets(block)], axis=0, dtype=np.float64)])
        keep = np.isin(words.text, mine)
        word = (prefix[words.end] - prefix[words.start])[keep]
        first = np.concatenate([[0], np.cumsum(np.diff(words.first)[mine])])
        share, _ = _proportions(word, first, np.ones((len(mine), len(model.languages)), bool))
        rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
        best, score = _proportions(word, first, rank < 1)
        open_, size = np.arange(len(mine)), 2
        while len(open_) and size <= len(model.languages):  # add languages while the likelihood pays for them
            pick = np.concatenate([np.arange(first[i], first[i + 1]) for i in open_])
            now, value = _proportions(word[pick], np.concatenate([[0], np.cumsum(np.diff(first)[open_])]), rank[open_] < size)
            better = value - score[open_] > PENALTY * np.log(np.diff(first)[open_] + 1)
            open_, now, value = open_[better], now[better], value[better]
            best[open_], score[open_], size = now, value, size + 1
        out[block.first + mine] = best
    return out


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``languages``: the languages of each whole ``text`` and their shares, largest first.

    A null text or one without a letter has none. A ``languages`` column is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)  # bounded by MAX_LANGUAGES
    kept = [c for c in docs.columns if c != "languages"]

    def run(batch: pa.RecordBatch) -> dict:
        names = held.value.languages
        found = [[{"lang": names[k], "share": float(row[k])} for k in np.argsort(-row, kind="stable") if row[k] > 0] for row in mixtures(batch.column("text"), held.value)]
        return {**{c: batch.column(c) for c in kept}, "languages": found}

    return map_texts(docs, run, StructType([*[docs.schema[c] for c in kept], StructField("languages", ArrayType(SHARE))]))


def language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document with its share, learnt from the languages given outside a held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.where(~held_out("doc_id", *HELD_OUT)))
    found = identify_languages(docs.select("doc_id", "text"), model).withColumn("main", F.try_element_at("languages", F.lit(1)))
    return found.select("doc_id", held_out("doc_id", *HELD_OUT).alias("held_out"), F.coalesce("main.lang", F.lit(UNKNOWN)).alias("lang_pred"),
                        F.least(F.coalesce("main.share", F.lit(0.0)), F.lit(1.0)).alias("score"), "languages")
