"""Operators that compare or count over all texts, against plain versions on small rows."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm import ngram_trie, personal_data, repeated_spans
from shelfcast.llm.elias_fano import EliasFano
from tests.llm.corpus import documents, prose, words


def without_repeats(rows: list[tuple], length: int) -> list[tuple]:
    raw = [(t or "").encode() for _, t in rows]
    seen = collections.Counter(b[i : i + length] for b in raw for i in range(len(b) - length + 1))
    out = []
    for (key, _), b in zip(rows, raw, strict=True):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int((np.diff(np.concatenate([[0], gone])) == 1).sum())
        out.append((key, len(b), int(gone.sum()), runs, hashlib.sha256(bytes(np.frombuffer(b, np.uint8)[~gone])).hexdigest()))
    return sorted(out, key=str)


def test_repeated_strings_equal_comparing_all(spark, monkeypatch):
    rng = random.Random(3)
    p = "".join(rng.choice("abcdé ") for _ in range(900))
    rows = [(1, None), (2, ""), (3, "a" * 1000), (4, p), (5, "x" + p[:300] + "y"), (6, p[100:420] + "q" + p[150:360]), (7, p[:199]), (8, p[700:] + "z" * 250),
            (9, p[701:] + "z" * 250), (10, "short"), (10, "short"), (11, p[50:400] + "!"), (11, p[50:400] + "!"), (11, "another text"), (None, p[5:700] + "!")]
    for together in (repeated_spans.SORTED_TOGETHER, 1):
        monkeypatch.setattr(repeated_spans, "SORTED_TOGETHER", together)
        found = repeated_spans.find_repeated(documents(spark, rows)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.coalesce(F.sha2("left", 256), "sha256"))
        assert sorted(map(tuple, found.collect()), key=str) == without_repeats(rows, 200)


def test_suffixes_are_sorted():
    rng = np.random.default_rng(1)
    data = rng.integers(97, 99, 400).astype(np.uint8)
    suffix, group = np.arange(300), rng.integers(0, 5, 300)
    prefix = repeated_spans.prefix_hashes(repeated_spans.BYTE_VALUES[data])
    order = repeated_spans.sort_suffixes(data, prefix, suffix, group, 50)
    keys = [(group[i], data[i : i + 50].tobytes()) for i in order]
    assert keys == sorted(keys)


def test_known_formats_equal_the_patterns():
    def fits(kind, text):
        digits = re.sub("[^0-9]", "", text)
        if kind == 1:
            return all(int(x) <= 255 for x in text.split("."))
        if kind == 2:
            total = sum(v - 9 * (v > 9) for v in (int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))))
            return 14 <= len(digits) <= 19 and total % 10 == 0
        return kind == 0 or 10 <= len(digits) <= 15

    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    rng = random.Random(1)
    for _ in range(20_000):  # made-up strings, no real data
        text = "".join(rng.choice("a1@.+- 25(\n") for _ in range(rng.randint(1, 40)))
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if fits(k, m[0]))
        assert personal_data.known_formats(text) == want


def test_contexts_reveal_identifiers_without_a_known_format(spark):
    rng = random.Random(8)
    # made-up numbers
    rows = [(i, f"{prose(rng, 5)} please call +1 555 {rng.randint(10**6, 10**7 - 1)} today {prose(rng, 5)}") for i in range(40)]
    rows += [(100, "so please call 555/0199123 today"), (101, "order 555/0199777 left"), (102, None), (103, ""), (0, rows[0][1])]
    docs = documents(spark, rows).withColumn("spans", F.lit("old"))
    found = personal_data.with_contexts(personal_data.find_personal_data(docs))
    spans = {r["doc_id"]: [(s["kind"], rows[0][1] and r["text"][s["start"] : s["end"]]) for s in r["spans"]] for r in found.collect()}
    assert spans[100] == [(3, "555/0199123")] and spans[101] == spans[102] == spans[103] == []
    assert all(len(spans[i]) == 1 for i in range(40))
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(found).collect()}
    assert clean[100] == "so please call <PHONE> today" and clean[102] is None and clean[103] == ""


def test_identifiers_are_learnt_until_nothing_new_is_found(spark):
    # made-up names; each group shares a pattern with the one before it
    groups = [("seed", 40, 3, ["a"]), ("one", 20, None, ["a", "b"]), ("two", 10, None, ["b", "c"]), ("three", 7, None, ["c", "d"]), ("four", 3, None, ["d"])]
    rows = [(f"{name}{i}", kind, [f"{p} {side}" for p in patterns for side in "lr"]) for name, n, kind, patterns in groups for i in range(n)]
    learnt = personal_data.bootstrap(spark.createDataFrame([*rows, ("other", None, ["e l"])], "name string, kind int, patterns array<string>")).collect()
    assert sorted(map(tuple, learnt)) == sorted((f"{name}{i}", 3) for name, n, kind, _ in groups[1:] for i in range(n))


def test_grouped_digits_are_one_candidate():
    # made-up numbers
    for text, want in {"call 030 123 45 67 today": ["030 123 45 67"], "at (555) 123-4567.": ["(555) 123-4567"], "(030 123 45 67)": ["030 123 45 67"], "fax 555/019-9123": ["555/019-9123"],
                       "+1 555 0199777 or 030.123.45": ["030.123.45"], "on 12 34 5": [], "12 and 345678": ["345678"]}.items():
        assert [text[m["start"] : m["end"]] for m in personal_data.mentions(text, personal_data.known_formats(text)) if m["kind"] is None] == want


def test_pair_probabilities_keep_their_size():
    count = np.unique(np.geomspace(1, 1 << 40, 500).astype(np.int64))
    trie = ngram_trie.Trie(np.arange(len(count), dtype=np.uint64), count)
    kept = ngram_trie.MULTIPLES[trie.find(np.arange(len(count), dtype=np.uint64))]
    assert (kept[count <= 64] == count[count <= 64]).all() and (abs(kept / count - 1) < 0.07).all()


def test_elias_fano_reads_and_searches():
    rng = np.random.default_rng(1)
    for top in (1, 5, 1000, 1 << 40, 1 << 62):
        for n in (1, 7, 3000):
            values, wanted = np.sort(rng.integers(0, top, n)), rng.integers(0, top, 50)
            packed = EliasFano(values)
            assert (packed[np.arange(n)] == values).all()
            assert (packed.successor(wanted.astype(np.uint64), np.zeros(50, np.int64), np.full(50, n)) == np.searchsorted(values, wanted)).all()


def test_language_model_scores(spark, monkeypatch):
    rng = random.Random(9)
    rows = [(i, i % 5 == 0, prose(rng, 30).title()) for i in range(60)] + [(70, False, None), (71, True, ""), (None, False, "no id"), (1, False, "again")]
    monkeypatch.setattr(ngram_trie, "SHARD_BYTES", 2000)
    monkeypatch.setattr(ngram_trie, "PART_BYTES", 1500)
    found = ngram_trie.score_texts(spark.createDataFrame(rows, "doc_id long, held_out boolean, text string").withColumn("part", F.lit("mine"))).collect()
    tokens = [(k, held, [*words(t), "\n"]) for k, held, t in rows]
    count = collections.Counter(w for _, held, ws in tokens if not held for w in ws)
    total = sum(count.values())
    want = [(k, held, len(ws), sum(count[w] > 0 for w in ws), total, round(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in ws), 6)) for k, held, ws in tokens]
    got = [(r["doc_id"], r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)
    pairs = collections.Counter(p for _, held, ws in tokens if not held for p in zip(["\n", *ws[:-1]], ws, strict=True))

    def probability(before, word):
        single = (count[word] + 1) / (total + len(count) + 1)
        return (0.6 * pairs[before, word] + (0.4 * count[before] + 3) * single) / (count[before] + 3)

    known = [w for w in count if count[w]]
    assert all(abs(sum(probability(before, w) for w in [*known, "unseen"]) - 1) < 1e-9 for before in ["\n", known[5], "unseen"])
    want = [(k, held, round(sum(math.log10(probability(b, w)) for b, w in zip(["\n", *ws[:-1]], ws, strict=True)), 6)) for k, held, ws in tokens]
    assert sorted(((r["doc_id"], r["held_out"], round(r["score"], 6)) for r in found), key=str) == sorted(want, key=str)
    assert ngram_trie.score_texts(spark.createDataFrame([], "doc_id long, held_out boolean, text string")).collect() == []
