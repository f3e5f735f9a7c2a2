from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from shelfcast.llm.ranked_search import Vectors, ball_tree, rank_documents, search
from tests.llm.corpus import LOWER, documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    held = [(i, Counter(terms(t))) for i, t in docs]
    size = {k: c.total() for k, (_, c) in enumerate(held)}
    n, total = sum(s > 0 for s in size.values()), sum(size.values())
    frequency = Counter(t for _, c in held for t in c)
    out = []
    for item, text in dict.fromkeys(items):
        found = []
        for k, (i, count) in enumerate(held):
            score = 0
            for t in terms(text):
                if count[t]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1)))
                    score += weight * ((10**9 * count[t]) // (1000 * count[t] + 12 * (75 + (25 * size[k] * n) // total)))
            if score > 0:
                found.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:top], 1)]
    return sorted(out, key=str)


def test_ranks_equal_scoring_every_document(spark):
    rng = random.Random(8)
    texts = [prose(rng, rng.choice([1, 5, 80, 400])) for _ in range(400)]
    texts += [texts[0]] * 90 + [None, "", "...", "İstanbul½ x_y", "ÀÉ éà", "A1-b2 a1"] + ["common line"] * 40
    docs = [(1000 - i, t) for i, t in enumerate(texts)]
    items = [(i, " ".join(rng.sample(texts[i].split(), min(len(texts[i].split()), 12)))) for i in range(30)]
    items += [(40, None), (41, ""), (42, "unknown"), (43, "common Common line"), (43, "common Common line"), (44, "ÀÉ x b2 A1"), (None, "common")]
    got = rank_documents(documents(spark, docs), spark.createDataFrame(items, "item_id long, text string"), top=7)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(docs, items, 7)


def test_tree_search_equals_sorting_all_scores():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 9, 3000)
    topic = np.repeat(rng.integers(0, 20, 3000), sizes)
    vectors = Vectors(np.concatenate([[0], np.cumsum(sizes)]), topic * 10 + rng.integers(0, 10, sizes.sum()), rng.integers(1, 10**6, sizes.sum()))
    order, tree = ball_tree(vectors, 200)
    assert sorted(order) == list(range(3000))
    sorted_vectors, weights = vectors.take(order), np.zeros(200, np.int64)
    weights[30:36] = 20_000
    best, scores = [], vectors.dot(weights)
    search(sorted_vectors, order, tree, weights, best, 20)
    assert sorted(best, reverse=True) == sorted(zip(scores.tolist(), (-np.arange(3000)).tolist()), reverse=True)[:20]


def test_empty_tables(spark):
    nothing, one = documents(spark, []), documents(spark, [(1, "one text")])
    items = one.withColumnRenamed("doc_id", "item_id")
    assert rank_documents(nothing, items).collect() == []
    assert rank_documents(one, items.where("item_id = 2")).collect() == []
