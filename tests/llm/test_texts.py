"""Operators that work text by text, against plain versions on small rows."""

from __future__ import annotations

import collections
import importlib
import itertools
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import decontamination, language_mixture, piece_sampling, quality_rules, text, toxicity
from tests.llm.corpus import documents, prose

ODD = ["", "\n\n", "a\na\n a\n\na", "\n", "x y\n", "x y", "a b c d e f g h " * 3, None, "é é\né é", "# $ <b> |\t\r\x0b x"]


def test_quality_counts_equal_plain_counts():
    def plain(text):
        text = text or ""
        w, seen, repeated = re.findall(r"[^\x20\x09-\x0D]+", text), set(), 0
        for line in text.split("\n"):
            if line.strip(" \t\n\r\v\f"):
                repeated += line in seen
                seen.add(line)
        runs = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        again = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
        return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), repeated, len(again)

    got = quality_rules.text_counts(pa.array(ODD))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert list(zip(*(got[c].tolist() for c in columns), strict=True)) == [plain(t) for t in ODD]


def test_allowed_rejections_are_exact():
    def tail(n, k, p):
        return sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))

    for n, rate, risk in itertools.product((5, 60, 400), (0.02, 0.1), (0.001, 0.05)):
        k = quality_rules.allowed_rejections(n, rate, risk)
        assert (k < 0 or tail(n, k, rate) <= risk) and tail(n, k + 1, rate) > risk


def test_cutoffs_reject_junk_and_spare_good_text(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 40) if i % 3 else re.sub(" ", "### ", prose(rng, 40)), "xx") for i in range(1500)] + [(None, None, None), (7000, "", "yy")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("stratum", F.lit(1))
    labels = spark.createDataFrame([(i, i % 3 > 0) for i in range(1500)] + [(None, None)], "doc_id long, good boolean")
    found = {r["doc_id"]: r["rejected"] for r in quality_rules.apply_rules(docs, labels).collect()}
    assert len(found) == len(rows) and found[7000] == [] and found[None] == []
    assert all("symbols" in found[i] for i in range(0, 1500, 3))
    assert sum(bool(found[i]) for i in range(1500) if i % 3) <= 50


def test_small_languages_get_cutoffs(spark):
    rng = random.Random(12)
    rows = [(i, prose(rng, 40) if i % 5 else re.sub(" ", "### ", prose(rng, 40)), f"l{i // 5 % 4}") for i in range(600)]  # 120 good texts in each of four languages
    labels = spark.createDataFrame([(i, i % 5 > 0) for i in range(600)], "doc_id long, good boolean")
    found = {r["doc_id"]: r["rejected"] for r in quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()}
    assert all("symbols" in found[i] for i in range(0, 600, 5)) and sum(bool(found[i]) for i in range(600) if i % 5) <= 24


def test_languages_of_long_words_keep_their_good_texts(spark):
    rng = random.Random(13)
    rows = [(i, prose(rng, 60).replace(" ", "" if i % 2 else " "), "long" if i % 2 else "short") for i in range(600)]  # half of them without blanks
    labels = spark.createDataFrame([(i, True) for i in range(600)], "doc_id long, good boolean")
    found = quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).groupBy("stratum").agg(F.sum((F.size("rejected") > 0).cast("int")))
    assert all(n <= 15 for _, n in found.collect())


def test_cutoffs_equal_trying_every_level(spark):
    rng = random.Random(14)
    rows = [(s, i, 100, int(rng.expovariate(1 / (400 * (1 + s)))), 0, 0, 0, 1) for s in range(4) for i in range(60 * (s + 1) ** 2)]
    counted = spark.createDataFrame(rows, "stratum int, text_hash long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long")
    want = {}
    for s in range(4):
        levels = [math.ceil(r[3] / 100 / 10 * 100) for r in rows if r[0] == s]
        for cutoff in range(quality_rules.LEVELS - 1, -1, -1):
            wrong, n = sum(x > cutoff for x in levels), len(levels)
            if sum(math.comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(wrong + 1)) > 0.05 / 4:
                break
            want[s] = max((x for x in levels if x <= cutoff), default=cutoff) / 100  # no text lies between the two
    assert {r["stratum"]: r["cutoff"] for r in quality_rules.select_cutoffs(counted).collect() if r["cutoff"] is not None} == want


def test_tiles_find_reordered_and_partial_passages(spark):
    rng = random.Random(3)
    item = prose(rng, 40).split()
    assert decontamination.tiled_words(np.arange(20, dtype=np.uint64), np.r_[10:20, 0:10].astype(np.uint64)) == 20
    rows = [(1, " ".join(["before", *item, "after"])), (2, " ".join(item[20:] + ["between"] + item[:20]).upper()), (3, " ".join(item[:12])),
            (4, prose(rng, 300)), (5, None), (6, ""), (1, " ".join(item))]
    docs = documents(spark, rows).withColumn("item_id", F.lit("mine")).withColumn("leaks", F.lit(0))
    benchmark = spark.createDataFrame([(9, " ".join(item)), (9, " ".join(item)), (8, "too short"), (7, None)], "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark)
    assert sorted((r["doc_id"], [x["item_id"] for x in r["leaks"]]) for r in found.collect()) == [(1, [9]), (1, [9]), (2, [9]), (3, []), (4, []), (5, []), (6, [])]
    assert all(r["leaks"] == [] for r in decontamination.find_leaks(docs, benchmark.limit(0)).collect())


def test_benchmark_in_parts_gives_the_same_leaks(spark, monkeypatch):
    rng = random.Random(4)
    items = [(i, prose(rng, 20)) for i in range(12)]
    docs = documents(spark, [(i, prose(rng, 30) + " " + t) for i, t in items])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(decontamination, "PART_BYTES", 300)
    assert all([x["item_id"] for x in r["leaks"]] == [r["doc_id"]] for r in decontamination.find_leaks(docs, benchmark).collect())


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], piece_sampling.MODEL_FILE)


def test_pieces_decode_to_the_same_text(spark, model_path):
    texts = [*ODD, " a", "▁a▁▁b", "\x00\x01漢字😀 ▁", "x" * 4000 + " y", "<0x41> <s> </s> <unk>", "  " * 900]
    docs = documents(spark, list(enumerate(texts))).withColumn("pieces", F.lit("old"))
    encoded = piece_sampling.sample_pieces(docs, model_path)
    again = piece_sampling.sample_pieces(docs.repartition(5), model_path)
    assert sorted(map(tuple, encoded.select("doc_id", "pieces").collect()), key=str) == sorted(map(tuple, again.select("doc_id", "pieces").collect()), key=str)
    assert {r["doc_id"]: r["decoded"] for r in piece_sampling.decode_pieces(encoded, model_path).collect()} == dict(enumerate(texts))


def test_pieces_are_drawn_by_their_probability(model_path):
    vocabulary, n = piece_sampling.vocabulary(model_path), 20_000
    drawn = piece_sampling.sample(pa.array(["her"] * n), np.random.default_rng(1).integers(0, 1 << 63, n).astype(np.uint64), vocabulary, 1.0)
    found = collections.Counter(tuple(vocabulary.spelling[i] for i in x) for x in drawn.to_pylist())
    weight = {vocabulary.spelling[i]: math.exp(w) for _, ids, ws in vocabulary.by_length.values() for i, w in zip(ids, ws, strict=True)}
    ways = {}
    for cuts in itertools.product((0, 1), repeat=3):
        ends = [i + 1 for i, c in enumerate(cuts) if c]
        way = tuple(b" her"[a:b] for a, b in zip([0, *ends], [*ends, 4], strict=True))
        if all(x in weight for x in way):
            ways[way] = math.prod(weight[x] for x in way)
    assert set(found) <= set(ways)
    assert all(abs(found[w] / n - p / sum(ways.values())) < 0.015 for w, p in ways.items())


def test_segmentation_weighs_only_pieces_that_fit(model_path, monkeypatch):
    words = piece_sampling.vocabulary(model_path)
    weighed, plain = [], np.exp
    monkeypatch.setattr(np, "exp", lambda x: weighed.append(x.size) or plain(x))
    data = np.frombuffer(b" the", np.uint8)
    upto, _ = piece_sampling.lattice(data, np.array([0]), np.array([4]), words, 1.0)
    assert weighed == [1, 2, 3, 4]
    assert (np.diff(upto, axis=1) >= 0).all() and (upto[:, -1] == 1).all()


def test_languages_and_mixtures(spark):
    rng = random.Random(6)
    sounds = {"aa": "ka to mi ru", "bb": "zwe schl ung ich", "cc": "eau oi ment que"}
    rows = [(i, prose(rng, 30, s), lang) for i, (lang, s) in enumerate(sorted(sounds.items()) * 40)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "text", None)], "doc_id long, text string, lang string")
    model = language_mixture.train(docs)
    assert model.languages == ["aa", "bb", "cc"]
    new = [(1, prose(rng, 30, sounds["bb"])), (2, prose(rng, 60, sounds["aa"]) + "\n" + prose(rng, 30, sounds["cc"])), (3, None), (4, " 12 !"), (5, ""), (6, "½ ² ①")]
    found = {r["doc_id"]: [(x["lang"], round(x["share"], 1)) for x in r["languages"]] for r in language_mixture.identify_languages(documents(spark, new), model).collect()}
    assert found == {1: [("bb", 1.0)], 2: [("aa", 0.7), ("cc", 0.3)], 3: [], 4: [], 5: [], 6: []}
    nothing = language_mixture.train(docs.limit(0))
    assert all(r["languages"] == [] for r in language_mixture.identify_languages(documents(spark, new), nothing).collect())


def test_toxicity_knows_misspelt_insults(spark):
    rng = random.Random(7)
    insults = ["grumblefink", "snotwobble", "dunderclod"]  # made up for the test
    text = lambda bad: " ".join(x for w in prose(rng, 60).split() for x in ([w, rng.choice(insults)] if bad and rng.random() < 0.1 else [w]))
    docs = documents(spark, [(i, text(i % 4 == 0)) for i in range(400)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, label int")
    model = toxicity.train(docs, labels)
    new = [(1, prose(rng, 30) + " grumblefiink dunderclodd!! snottwobble"), (2, prose(rng, 40)), (3, None), (4, "")]
    found = {r["doc_id"]: r["predicted"] for r in toxicity.toxicity_scores(documents(spark, new).withColumn("score", F.lit("old")), model).collect()}
    assert found == {1: 1, 2: 0, 3: 0, 4: 0}
    weight, bias = toxicity.train(docs.repartition(7, "text"), labels.repartition(3))
    assert bias == model[1] and (weight == model[0]).all()


def test_toxicity_without_labels_scores_every_text_alike(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert [r["score"] for r in toxicity.toxicity_scores(docs, model).collect()] == [0.5, 0.5]
