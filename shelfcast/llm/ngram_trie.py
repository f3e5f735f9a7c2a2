"""Language-model scores from n-gram tries with Elias-Fano levels.

The corpus is cut into parts of some megabytes. Each part sends every different word
and word pair once, with its count in training texts, to the shard that owns it. A shard
adds the counts up, lays its pairs out as a trie (contexts, pointers to their successors,
successors, quantised smoothed probabilities) and answers what the parts asked. So
frequent words cost each part one entry, and no task holds the whole model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.elias_fano import EliasFano
from shelfcast.llm.text import Words, blocks, held_out, stored, stored_parts, words_of
from shelfcast.sources.tables import read_table

PART_BYTES = 4 << 20
#: Text for which one shard answers.
SHARD_BYTES = 8 << 20
#: Weight of what followed a word against single words, for words seen often; words seen less than some ``PRIOR`` times get less.
PAIR_WEIGHT, PRIOR = 0.6, 3
#: Probabilities of pairs are kept in one byte, as multiples of that of a pair seen once: exact up to 64, then in even ratios up to 2**40.
MULTIPLES = np.concatenate([np.arange(65), 2.0 ** (6 + np.arange(1, 192) * 34 / 191)])
END = np.uint64(0x5851F42D4C957F2D)
HELD_OUT = (7, 2)


class Trie:
    """Successors of every context word with quantised probabilities; a word is the low half of its hash."""

    def __init__(self, pairs: np.ndarray, count: np.ndarray) -> None:
        context, first = np.unique(pairs >> np.uint64(32), return_index=True)
        self.contexts, self.pointers = EliasFano(context), EliasFano(np.append(first, len(pairs)))
        rank = np.repeat(np.arange(len(context), dtype=np.uint64), np.diff(np.append(first, len(pairs))))
        # successors start anew in every context; counting contexts in the high half keeps the level monotone
        self.words = EliasFano((rank << np.uint64(32)) | (pairs & np.uint64(0xFFFFFFFF)))
        self.codes = np.searchsorted(np.sqrt(MULTIPLES[:-1] * MULTIPLES[1:]), count).astype(np.uint8)

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """Code of each pair; 0 if unseen."""
        out = np.zeros(len(pairs), np.uint8)
        if not len(self.codes) or not len(pairs):
            return out
        context, which = np.unique(pairs >> np.uint64(32), return_inverse=True)
        rank = self.contexts.successor(context, np.zeros(len(context), np.int64), np.full(len(context), self.contexts.size))
        known = rank < self.contexts.size
        known[known] = self.contexts[rank[known]] == context[known]
        ask = np.flatnonzero(known[which])
        rank = rank[which[ask]]
        wanted = (rank.astype(np.uint64) << np.uint64(32)) | (pairs[ask] & np.uint64(0xFFFFFFFF))
        last = self.pointers[rank + 1].astype(np.int64)
        at = self.words.successor(wanted, self.pointers[rank].astype(np.int64), last)
        hit = at < last
        hit[hit] = self.words[at[hit]] == wanted[hit]
        out[ask[hit]] = self.codes[at[hit]]
        return out


def _tokens(words: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens with an end after each text's words, the text of each, and each token's predecessor (an end at first)."""
    size = np.diff(words.first) + 1
    last = np.cumsum(size) - 1
    token = np.full(int(size.sum()), END)
    inner = np.ones(len(token), bool)
    inner[last] = False
    token[inner] = words.hash
    return token, np.repeat(np.arange(n), size), np.concatenate([[END], token[:-1]])


def _pairs(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return (before << np.uint64(32)) | (token & np.uint64(0xFFFFFFFF))


def _questions(texts: list[str | None]) -> tuple[np.ndarray, list[np.ndarray], list[tuple[np.ndarray, np.ndarray]]]:
    """Text of every token of a part; per level (words, pairs) the different keys, and which of them each token has."""
    tokens = [[], [], []]
    for block in blocks(pa.array(texts, pa.string())):
        token, text, before = _tokens(words_of(block, lower=True), len(block))
        for kept, x in zip(tokens, (token, text + block.first, before), strict=True):
            kept.append(x)
    token, text, before = (np.concatenate(x) for x in tokens)
    levels = [np.unique(x, return_inverse=True) for x in (token, _pairs(before, token))]
    context = np.searchsorted(levels[0][0], before)
    return text, [context], levels


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(shards)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that hold some megabytes of whole texts each."""
    for batch in batches:
        for block in blocks(batch.column("text"), PART_BYTES):
            own = batch.slice(block.first, len(block))
            ends = pa.array([0, len(block)], pa.int32())
            learn = ~np.array(own.column("held_out").to_pylist(), bool)
            tokens = sum(int((np.diff(words_of(small).first) + 1)[learn[small.first : small.first + len(small)]].sum()) for small in blocks(own.column("text")))
            yield pa.RecordBatch.from_arrays([*[pa.ListArray.from_arrays(ends, own.column(c)) for c in ("doc_id", "held_out", "text")],
                                              pa.array([tokens]), pa.array([len(block.data)])], ["doc_id", "held_out", "text", "train_tokens", "n_bytes"])


def _ask(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, held, texts in zip(*(batch.column(c) for c in ("part", "held_out", "text")), strict=True):
                text, _, levels = _questions(texts.as_py())
                learn = ~np.array(held.as_py(), bool)[text]
                for level, (keys, which) in enumerate(levels):
                    count, owner = np.bincount(which[learn], minlength=len(keys)), _shard(keys, shards)
                    order = np.argsort(owner, kind="stable")
                    cuts = np.searchsorted(owner[order], np.arange(shards + 1))
                    rows = [(int(s), order[a:b]) for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
                    yield pa.RecordBatch.from_arrays([pa.array([part.as_py()] * len(rows)), pa.array([level] * len(rows), pa.int32()), pa.array([s for s, _ in rows], pa.int32()),
                                                      pa.array([keys[x].tobytes() for _, x in rows]), pa.array([count[x].astype(np.uint32).tobytes() for _, x in rows])],
                                                     ["part", "level", "shard", "keys", "counts"])
    return run


def _answer(table: pa.Table) -> pa.Table:
    """What one shard knows of its keys: exact counts of words, codes of pairs. A row without part counts its learnt keys."""
    asked = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("keys")]
    counts = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table.column("counts")]).astype(np.int64)
    level = table.column("level")[0].as_py()
    keys, which = np.unique(np.concatenate(asked), return_inverse=True)
    count = np.bincount(which, counts, len(keys)).astype(np.int64)
    seen = count > 0
    if level:
        trie = Trie(keys[seen], count[seen])
        replies = [trie.find(x).tobytes() for x in asked]
    else:
        replies = [x.tobytes() for x in np.split(count[which], np.cumsum([len(x) for x in asked])[:-1])]
    n = len(replies)
    return pa.table({"part": pa.array([*table.column("part").to_pylist(), None], pa.int64()), "level": pa.array([level] * (n + 1), pa.int32()),
                     "shard": pa.array([table.column("shard")[0].as_py()] * (n + 1), pa.int32()), "reply": pa.array([*replies, None], pa.binary()),
                     "known": pa.array([None] * n + [int(seen.sum())], pa.int64())})


def smoothed(pair: np.ndarray, context: np.ndarray, single: np.ndarray) -> np.ndarray:
    """Probability of a word after another one, from the pair's count, the first word's and the word's own probability.

    What the pairs of a context do not take goes to single words, all of it after a word that was never
    seen. So the probabilities of all words after any context add up to one.
    """
    return (PAIR_WEIGHT * pair + ((1 - PAIR_WEIGHT) * context + PRIOR) * single) / (context + PRIOR)


def _score(shards: int, total: int, distinct: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, held, texts, replies in zip(*(batch.column(c) for c in ("doc_id", "held_out", "text", "replies")), strict=True):
                text, (context,), levels = _questions(texts.as_py())
                found = {(r["level"].as_py(), r["shard"].as_py()): r["reply"].as_buffer() for r in replies}
                values = []
                for level, (keys, _) in enumerate(levels):
                    owner = _shard(keys, shards)
                    order = np.argsort(owner, kind="stable")
                    value = np.empty(len(keys), np.int64)
                    value[order] = np.concatenate([np.frombuffer(found[level, s], np.uint8 if level else np.int64) for s in np.unique(owner).tolist()])
                    values.append(value)
                count, code, n = values[0], values[1][levels[1][1]], len(ids)
                own = count[levels[0][1]]
                single = (own + 1) / (total + distinct + 1)
                before = count[context]
                pair = smoothed(np.minimum(MULTIPLES[code], before), before, single)
                sums = [np.bincount(text, x, n) for x in (np.ones(len(text)), own > 0, np.log10(single), np.log10(pair))]
                yield pa.RecordBatch.from_arrays([ids.values, held.values, *[pa.array(x.astype(np.int64)) for x in sums[:2]], *map(pa.array, sums[2:])],
                                                 ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])
    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of every whole ``text`` of ``docs`` (``doc_id``, ``held_out``, ``text``).

    The model learns from rows that are not ``held_out``. Tokens are words, A-Z lower-cased, and one end per
    text; so null and empty texts have one token. ``n_known`` tokens occur in training, which has
    ``train_tokens``. ``base_score`` uses single words with one added to their counts, ``score`` also the word
    before. Repeated rows each get a score. Without training texts all tokens are equally unlikely.
    """
    packed = docs.select("doc_id", "held_out", "text").mapInArrow(
        _pack, "doc_id array<long>, held_out array<boolean>, text array<string>, train_tokens long, n_bytes long")
    parts = stored_parts(packed.withColumn("part", F.monotonically_increasing_id()), "ngram_trie/parts")
    total, size = (x or 0 for x in parts.agg(F.sum("train_tokens"), F.sum("n_bytes")).first())
    shards = max(1, math.ceil(size / SHARD_BYTES))
    asked = parts.select("part", "held_out", "text").mapInArrow(_ask(shards), "part long, level int, shard int, keys binary, counts binary")
    answers = stored(asked.groupBy("level", "shard").applyInArrow(_answer, "part long, level int, shard int, reply binary, known long"), "ngram_trie/answers")
    distinct = answers.where("part is null and level = 0").agg(F.sum("known")).first()[0] or 0
    replies = answers.where("part is not null").groupBy("part").agg(F.collect_list(F.struct("level", "shard", "reply")).alias("replies"))
    scored = parts.join(replies, "part").select("doc_id", "held_out", "text", "replies").mapInArrow(
        _score(shards, total, distinct), "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learnt from all but a held-out seventh."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out("doc_id", *HELD_OUT))
    return score_texts(docs).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
