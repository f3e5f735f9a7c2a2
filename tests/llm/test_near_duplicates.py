from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from shelfcast.llm.components import components
from shelfcast.llm.near_duplicates import keep_one_of_each, near_duplicate_groups
from tests.llm.corpus import documents, prose, words


def brute_force(rows: list[tuple], width: int) -> list[tuple]:
    sets = []
    for _, text in rows:
        w = words(text)
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    ids = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return sorted(((rows[i][0], len(sets[i]), ids[group[i]], rows[i][0] == ids[group[i]]) for i in range(len(rows))), key=str)


def edited(rng: random.Random, text: str, edits: int) -> str:
    w = text.split()
    for i in rng.sample(range(len(w)), edits):
        w[i] = prose(rng, 1) + "x"
    return " ".join(w)


def test_groups_equal_comparing_every_pair(spark):
    rng = random.Random(5)
    base = prose(rng, 120)
    near = [edited(rng, base, rng.randint(0, 14)) for _ in range(60)]  # a chain of more and less similar texts
    texts = [*near, near[3], near[3].upper(), None, "", " \n", "one", "ONE", "two words", *[prose(rng, 40) for _ in range(20)]]
    rows = [(i + 10, t) for i, t in enumerate(texts)] + [(13, texts[3]), (13, "the same id, another text"), (None, texts[0]), (None, "without id")]
    got = near_duplicate_groups(documents(spark, rows), width=2).select("doc_id", "n_shingles", "component_id", "kept")
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows, 2)


def test_one_of_each_group_stays_with_all_columns(spark):
    text = prose(random.Random(1), 50)
    rows = [(1, text), (1, text), (2, text + " end"), (3, "other words"), (4, None), (5, "")]
    docs = documents(spark, rows).withColumn("node", F.lit("mine")).withColumn("key", F.lit(7))
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = sorted(r["doc_id"] for r in kept.collect())
    assert ids in ([1, 3, 4, 5], [2, 3, 4, 5])


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_components_of_a_long_chain(spark):
    pairs = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (7, 6), (50, 60)], "a long, b long")
    found = dict(map(tuple, components(pairs).collect()))
    assert found == {**dict.fromkeys(range(41), 0), 50: 50, 60: 50}
