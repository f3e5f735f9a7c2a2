"""The corpus pipeline on small made-up tables, stage by stage and as a whole."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.llm import piece_sampling
from tests.llm.corpus import prose

INSULTS = ["grumblefink", "snotwobble", "dunderclod"]  # made up for the test


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Clean documents, and one or more for every stage to act on; columns have names that stages use themselves."""
    rng, folder = random.Random(21), str(tmp_path_factory.mktemp("tables"))
    insult = lambda: " ".join(x for w in prose(rng, 60).split() for x in (w, rng.choice(INSULTS)) if x == w or rng.random() < 0.15)
    texts = {i: insult() if i % 4 == 0 else prose(rng, 60) for i in range(200)}
    item = prose(rng, 40)
    texts |= {300: texts[1], 301: texts[2] + " end", 302: f"{prose(rng, 30)} {item}", 303: f"{texts[3]} write to jo.doe@example.org", 304: "", 305: None}  # a made-up address
    rows = [(i, t, None if t is None else len(t), "mine", i, -i, 0.5) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars int, row string, seed long, learnt long, more double").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_build_on_each_other(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = {r["doc_id"]: r for r in docs.collect()}
    out = corpus_pipeline.run(spark, tables)
    assert out.columns == [*(c for c in docs.columns if c != "text"), "pieces"]
    model = os.path.join(os.environ["TOKENIZER_DIR"], piece_sampling.MODEL_FILE)
    found = {r["doc_id"]: r for r in piece_sampling.decode_pieces(out, model).collect()}
    clean = {i for i in range(200) if i % 4}
    assert not [i for i in found if i < 200 and i % 4 == 0]  # insults
    assert len({1, 300} & set(found)) == len({2, 301} & set(found)) == len({3, 303} & set(found)) == 1  # near copies
    assert 302 not in found and {304, 305} <= set(found) and clean - {1, 2, 3} <= set(found)
    assert all(found[i]["decoded"] == before[i]["text"] for i in found if i != 303)
    assert all(found[i][c] == before[i][c] for i in found for c in ("row", "seed", "learnt", "more"))


def test_personal_data_is_redacted(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    clean = corpus_pipeline.redact_personal_data(spark, docs, tables)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    text = clean.where("doc_id = 303").first()
    assert text["text"].endswith("write to <EMAIL>") and text["n_chars"] == len(text["text"])


def test_empty_tables_pass_every_stage(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").where(F.lit(False)).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
