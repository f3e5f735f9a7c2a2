"""Corpus preparation: from raw documents to tokens, in stages that build on each other.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. It is
written as Parquet before the next stage reads it, so a lost executor costs at
most one stage. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import decontamination, near_duplicates, personal_data, piece_sampling, toxicity
from shelfcast.llm.text import stored
from shelfcast.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from ``labels``, does not reject."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return toxicity.toxicity_scores(docs, toxicity.train(docs, labels)).where("predicted = 0").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group that shares 80% of its five-word shingles."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not give away an item of ``benchmark``."""
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return leaks.where("size(leaks) = 0").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    clean = personal_data.redact(personal_data.with_contexts(personal_data.find_personal_data(docs)).drop("base"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their sampled ``pieces`` instead of the text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], piece_sampling.MODEL_FILE)
    return piece_sampling.sample_pieces(docs, model).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus/{name}")
    return docs
