from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfcast.llm.sequence_packing import VOCABULARY_FILE, best_fit, fewest, local_search, pack, sequences, token_pieces
from tests.llm.corpus import documents, prose

SIZE = 64


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def test_pieces_hold_the_ids_of_whole_texts(spark, vocabulary):
    rng = random.Random(2)
    texts = [None, "", " ", "one", "日本語 ½ \n\n\n  end", "a" * 5000, *[prose(rng, n) for n in (10, 40, 300, 3000)], "x<|endoftext|>y"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "one")]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    found = defaultdict(list)
    for r in token_pieces(documents(spark, rows), vocabulary, SIZE).collect():
        found[r["doc_id"]].append((r["piece"], r["start"], r["length"], np.frombuffer(r["ids"], "<u4").tolist()))
    one = found.pop(3)
    assert one[0] == one[1] and len(one) == 2
    for i, pieces in found.items():
        pieces.sort()
        assert sum((p[3] for p in pieces), []) == [*plain.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert [p[:2] for p in pieces] == [(k, sum(p[2] for p in pieces[:k])) for k in range(len(pieces))]
        assert all(len(p[3]) == p[2] for p in pieces) and {p[2] for p in pieces[1:]} <= {SIZE} and pieces[0][2] <= SIZE


def test_packed_sequences_hold_every_piece_without_gaps(spark, vocabulary):
    rng = random.Random(4)
    docs = documents(spark, [(i % 90, prose(rng, rng.randint(0, 60))) for i in range(300)] + [(None, "no id")] * 5)
    pieces = token_pieces(docs, vocabulary, SIZE)
    packed = pack(pieces, SIZE)
    rows = packed.collect()
    assert Counter(tuple(r)[:5] for r in rows) == Counter(map(tuple, pieces.collect()))
    held = defaultdict(list)
    for r in rows:
        held[r["sequence_id"]].append((r["offset"], r["length"], bytes(r["ids"])))
    for parts in held.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(p[1] for p in parts[:k]) for k in range(len(parts))]
        assert sum(p[1] for p in parts) <= SIZE
    assert len(held) <= fewest(Counter(r["length"] for r in rows), SIZE) + 1
    whole = {r["sequence_id"]: zlib.crc32(r["ids"]) for r in sequences(packed).collect()}
    assert whole == {s: zlib.crc32(b"".join(p[2] for p in parts)) for s, parts in held.items()}


def test_empty_table_and_clashing_names(spark):
    table = spark.createDataFrame([(5, 1, 9), (5, 2, 9), (3, 3, 9)], "length int, _number int, offset int")
    assert pack(table.where("length > 9"), 8).collect() == []
    assert sorted(map(tuple, pack(table, 8).select("length", "_number", "offset").collect())) == [(3, 3, 5), (5, 1, 0), (5, 2, 0)]


def fewest_by_trying(lengths: list[int], size: int) -> int:
    def tried(rest: list[int], bins: tuple[int, ...]) -> int:
        if not rest:
            return len(bins)
        options = {tuple(sorted([*bins[:i], bins[i] + rest[0], *bins[i + 1 :]])) for i in range(len(bins)) if bins[i] + rest[0] <= size}
        return min(tried(rest[1:], b) for b in {*options, tuple(sorted([*bins, rest[0]]))})
    return tried(lengths, ())


def test_search_keeps_pieces_and_comes_near_the_fewest_sequences():
    rng = random.Random(6)
    for _ in range(60):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(1, 7))]
        first = best_fit(Counter(lengths), 20)
        found = local_search(first, 20)
        assert sorted(x for filling, n in found.items() for length, k in filling for x in [length] * k * n) == sorted(lengths)
        least = fewest_by_trying(lengths, 20)
        assert fewest(Counter(lengths), 20) <= least <= found.total() <= min(first.total(), least + 1)


def test_exchanges_empty_a_sequence_that_best_fit_leaves():
    first = Counter({((6, 1), (3, 1)): 1, ((5, 1), (4, 1)): 1, ((2, 1),): 1})
    assert local_search(first, 10).total() == 2
