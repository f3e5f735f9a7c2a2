from __future__ import annotations

import random

from pyspark.sql import functions as F

from shelfcast.llm.spelling_variants import near_words, spelling_forms, spelling_variants
from tests.llm.corpus import documents, prose


def neighbours(word: str, known: set[str], letters: set[str]) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return (near & known) - {word}


def brute_force(counts: dict[str, int]) -> list[tuple]:
    letters, forms, rows = {c for w in counts for c in w}, {}, []
    near = {w: neighbours(w, set(counts), letters) for w in counts}
    for word, n in counts.items():
        best = min(near[word], key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        rows.append((word, form, root, n, len(near[word]), counts[form] if form else None))
    return sorted(rows)


def test_forms_equal_comparing_every_word(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices(["er", "an", "th", "é", "s", "ÿ"], k=rng.randint(3, 9))) for _ in range(3000)}
    words |= {"a" * n for n in range(5, 16)} | {"ab" * n for n in range(3, 9)} | {"é" * 7, "ababa", "babab", "x" * 300, "x" * 299 + "y"}
    counts = {w: 3 * 2 ** rng.randint(0, 12) + rng.randint(0, 1) for w in words if len(w) >= 5}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = spelling_forms(table).select("word", "form", "root", "n", "n_near", "form_n")
    assert sorted(map(tuple, got.collect())) == brute_force(counts)


def test_words_of_documents(spark):
    texts = ["Colour colour COLOUR colour colour colour color color color", None, "", "Ñandú ñandú ñandú ñandú, tiny tiny tiny", "color1colour"]
    rows = {r["word"]: (r["form"], r["root"], r["n"]) for r in spelling_variants(documents(spark, list(enumerate(texts)))).collect()}
    assert rows == {"colour": (None, "colour", 7), "color": (None, "color", 4), "ñandú": (None, "ñandú", 3)}


def test_no_words(spark):
    nothing = documents(spark, [(1, None)])
    assert spelling_variants(nothing).collect() == []
    assert near_words(nothing.select(F.col("text").alias("word"))).collect() == []


def test_pairs_are_returned_once(spark):
    text = prose(random.Random(1), 1, "abcdefg")
    pairs = near_words(spark.createDataFrame([(text + "hello",), (text + "hallo",), (text + "hellos",)], "word string"))
    assert sorted(map(tuple, pairs.collect())) == [(text + "hallo", text + "hello"), (text + "hello", text + "hellos")]
