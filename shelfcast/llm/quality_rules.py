"""Quality rules whose thresholds keep the risk of rejecting good documents in check.

Each rule measures something that good text has little of. The cutoffs of all
rules move together, in a fixed proportion. They are the strictest ones for which
labelled good documents prove, by an exact binomial test, that all rules together
reject no more than an allowed share of good text. Cutoffs are chosen for each
stratum (such as a language) by itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.llm.text import BYTE_VALUES, IS_SPACE, blocks, map_texts, mix, prefix_hashes, span_hashes, stored, windows, words_of
from shelfcast.sources.tables import read_table

WINDOW = 8
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
#: With this confidence, all cutoffs together reject at most this share of good documents in every stratum.
CONFIDENCE, MAX_FALSE_REJECTIONS = 0.95, 0.05
#: Joint cutoffs tried: every hundredth of the usual limits below ten times these, and none at all. They are fixed before labels are seen.
STEPS, LEVELS = 100, 1000
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, text_hash long"


def _duplicates(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each value occurs again in its text."""
    _, which, count = np.unique(mix(values + mix(text + 1)), return_inverse=True, return_counts=True)
    return count[which] > 1


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The columns of ``COUNTS`` for whole texts; null counts as empty."""
    out: dict[str, list[np.ndarray]] = {name.split()[0]: [] for name in COUNTS.split(", ")}
    for block in blocks(texts):
        n, words = len(block), words_of(block)
        letters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
        symbols = np.concatenate([[0], np.cumsum(SYMBOLS[block.data])])
        solid = np.concatenate([[0], np.cumsum(~IS_SPACE[block.data])])
        start = np.union1d(block.offsets[:-1][np.diff(block.offsets) > 0], np.flatnonzero(block.data == 10) + 1)
        start = start[start < len(block.data)]
        end = np.append(start[1:], len(block.data))
        broken = block.data[end - 1] == 10 if len(end) else end
        prefix = prefix_hashes(BYTE_VALUES[block.data])
        has_word = solid[end] > solid[start]
        line = span_hashes(prefix, start, end - broken)[has_word]
        owner = (np.searchsorted(block.offsets, start, "right") - 1)[has_word]
        runs = windows(words.hash, WINDOW)
        inside = words.text[: len(runs)] == words.text[WINDOW - 1 :][: len(runs)]
        at = np.flatnonzero(inside)
        again = at[_duplicates(runs[at], words.text[at])]
        covered = np.zeros(len(words.hash) + 1, np.int64)
        np.add.at(covered, again, 1)
        np.add.at(covered, again + WINDOW, -1)
        lines = np.bincount(owner, minlength=n)
        distinct = np.unique(np.stack([owner.astype(np.uint64), line]), axis=1)[0].astype(np.int64)
        values = [np.diff(words.first), np.bincount(words.text, letters[words.end] - letters[words.start], n), np.diff(symbols[block.offsets]),
                  lines - np.bincount(distinct, minlength=n), np.bincount(words.text, np.cumsum(covered[:-1]) > 0, n), lines,
                  span_hashes(prefix, block.offsets[:-1], block.offsets[1:]).view(np.int64)]
        for kept, value in zip(out.values(), values, strict=True):
            kept.append(value.astype(np.int64))
    return {name: np.concatenate(x) if x else np.zeros(0, np.int64) for name, x in out.items()}


def _rules() -> dict[str, Column]:
    """What each rule measures, as a multiple of a usual limit for web text: 10% symbols, 30% repeats, 10 letters a word."""
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return {"symbols": share("n_symbols", "word_chars") / 0.1, "duplicate_lines": share("n_dup_lines", "n_lines") / 0.3,
            "repeated_words": share("n_repeat_words", "n_words") / 0.3, "word_length": share("word_chars", "n_words") / 10}


def allowed_rejections(n: int, rate: float, risk: float) -> int:
    """The most rejections among ``n`` good documents that prove a rejection rate below ``rate``.

    If the true rate were ``rate`` or more, so few rejections would have a
    chance of at most ``risk``. -1 if even none would not prove it.
    """
    i = np.arange(1, int(n * rate) + 2)
    log = n * np.log1p(-rate) + np.concatenate([[0.0], np.cumsum(np.log((n - i + 1) / i) + np.log(rate / (1 - rate)))])
    return int(np.searchsorted(np.cumsum(np.exp(log)), risk, "right")) - 1


def select_cutoffs(counted: DataFrame, stratum: str = "stratum") -> DataFrame:
    """``(stratum, cutoff)`` from the counts of good documents; the cutoff is for all rules.

    Copies of a text prove nothing new and count once in a stratum. The risk is divided by the number of
    strata; the joint cutoffs are tested from the loosest on and need no further division. A stratum has no
    cutoff (or null) if it has too few documents to prove anything, or if too many good ones lie above all cutoffs.
    """
    level = F.least(F.ceil(F.greatest(*_rules().values()) * STEPS), F.lit(LEVELS)).cast("int")
    single = counted.groupBy(stratum, "text_hash").agg(F.max(level).alias("level"))
    tally = stored(single.groupBy(stratum, "level").count(), "quality/levels")
    risk = (1 - CONFIDENCE) / max(1, tally.select(stratum).distinct().count())

    @F.pandas_udf("long")
    def allowed(n: pd.Series) -> pd.Series:
        return n.map(lambda x: allowed_rejections(x, MAX_FALSE_REJECTIONS, risk))

    size = tally.groupBy(stratum).agg(F.sum("count").alias("n")).withColumn("allowed", allowed("n")).where("allowed >= 0")
    above = F.coalesce(F.sum("count").over(W.partitionBy(stratum).orderBy(F.desc("level")).rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    strictest = F.min("level")
    return (tally.withColumn("above", above).join(size, stratum).where("above <= allowed").groupBy(stratum)
            .agg(F.when(strictest < LEVELS, strictest / STEPS).alias("cutoff")))


def apply_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts of every document's ``text`` and ``rejected``: the rules whose cutoff it exceeds.

    ``labels`` has ``doc_id`` and ``good`` (true for good documents); ids with contradicting labels count as
    good. Null is a stratum of its own. Null and empty texts exceed no cutoff. Repeated rows each get a result.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"))
    schema = StructType([rows.schema["doc_id"], rows.schema["stratum"], *StructType.fromDDL(COUNTS).fields])
    counted = stored(map_texts(rows, lambda b: {"doc_id": b.column("doc_id"), "stratum": b.column("stratum"), **text_counts(b.column("text"))}, schema), "quality/counts")
    good = labels.where("good").select("doc_id").distinct()
    cutoffs = select_cutoffs(counted.where("n_words > 0").join(good, "doc_id"))
    failed = F.array_compact(F.array(*[F.when(v > F.col("cutoff"), F.lit(k)) for k, v in _rules().items()]))
    return counted.join(stored(cutoffs, "quality/cutoffs"), "stratum", "left").withColumn("rejected", failed).drop("cutoff")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass fixed minimum rules and the risk-controlled ones of their language."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    rows = apply_rules(read_table(spark, data_dir, "documents"), labels)
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
                       (~base_failed & (F.size("rejected") == 0)).alias("kept"), "rejected")
