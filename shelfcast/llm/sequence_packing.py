"""Packing of tokenised documents into as few training sequences as possible.

Where a piece goes depends on its length alone, and there are at most ``size`` lengths. So
the packing is worked out on counts of pieces by length: equal sequences form one row
with a count, and a local search moves or exchanges pieces between whole groups of equal
sequences. The pieces themselves never leave the cluster; each finds its place by its
number among all pieces of its length. The work of the search does not grow with the corpus.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfcast.llm.text import stored
from shelfcast.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 2
SEQUENCE_TOKENS = 1024
#: Kinds of sequences that the local search tries to empty.
TRIES = 1000

#: A kind of sequence: its pieces as (length, how many), longest first.
Filling = tuple[tuple[int, int], ...]


def tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary stored as one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_pieces(docs: DataFrame, vocabulary_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of every whole ``text`` and an end, cut where they exceed ``size`` (``doc_id``, ``piece``, ``start``, ``length``, ``ids``).

    ``ids`` holds little-endian unsigned 32-bit numbers. All pieces of a long text but the first are full.
    Null counts as empty: one piece with the end alone. Strings of special tokens are ordinary text. Repeated rows
    each get their pieces.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(vocabulary_path)
        for batch in batches:
            texts = batch.column("text").dictionary_encode()  # copies are encoded once
            known = [np.array([*encoding.encode_ordinary(t.as_py()), END_ID], "<u4") for t in texts.dictionary]
            rows = []
            for doc, which in zip(batch.column("doc_id").to_pylist(), texts.indices.to_pylist(), strict=True):
                ids = np.array([END_ID], "<u4") if which is None else known[which]
                cuts = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                rows += [(doc, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
            columns = list(zip(*rows, strict=True)) if rows else [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def _tokens(filling: Filling) -> int:
    return sum(length * n for length, n in filling)


def _changed(filling: Filling, out: tuple[int, ...], into: tuple[int, ...]) -> Filling:
    pieces = Counter(dict(filling))
    pieces.subtract(out)
    pieces.update(into)
    return tuple(sorted(((length, n) for length, n in pieces.items() if n), reverse=True))


def best_fit(lengths: dict[int, int], size: int) -> Counter[Filling]:
    """Longest pieces first, each into the fullest sequence with room; equal sequences are filled together."""
    room: dict[int, Counter[Filling]] = {}
    for length, left in sorted(lengths.items(), reverse=True):
        while left:
            free = min((f for f in room if f >= length), default=size)
            filling, equal = next(iter(room[free].items())) if free in room else ((), left)
            each = min(free // length, left)
            many = min(equal, left // each)
            if filling:
                room[free][filling] -= many
                if not room[free][filling]:
                    del room[free][filling]
                if not room[free]:
                    del room[free]
            room.setdefault(free - each * length, Counter())[(*filling, (length, each))] += many
            left -= each * many
    return sum(room.values(), Counter())


def _offers(filling: Filling) -> dict[int, tuple[int, ...]]:
    """What a sequence can give away, by tokens: nothing, one piece or two."""
    single = [length for length, _ in filling]
    pairs = [*combinations(single, 2), *((length, length) for length, n in filling if n > 1)]
    return {0: ()} | {sum(x): x for x in pairs} | {x: (x,) for x in single}


def fewest(lengths: dict[int, int], size: int) -> int:
    """A number of sequences that no packing can go below.

    For every limit up to half a sequence, pieces over ``size - limit`` stand alone, other pieces over half each need a
    sequence of their own, and those from ``limit`` to half fill what room these leave.
    """
    n = np.array([lengths.get(x, 0) for x in range(size + 1)], np.int64)
    count, tokens = np.append(0, n.cumsum()), np.append(0, (n * np.arange(size + 1)).cumsum())
    half, least = size // 2, 0
    for limit in range(half + 1):
        long, middle = count[-1] - count[half + 1], count[size - limit + 1] - count[half + 1]
        room = middle * size - (tokens[size - limit + 1] - tokens[half + 1])
        least = max(least, long - (-max(0, tokens[half + 1] - tokens[limit] - room) // size))
    return int(least)


def local_search(packed: Counter[Filling], size: int, least: int = 0, tries: int = TRIES) -> Counter[Filling]:
    """Empty the least filled sequences by moving or exchanging their pieces, until ``least`` sequences are left or nothing fits better.

    Kinds of sequences give pieces in order of their fill. After each exchange the emptiest that found no taker
    before tries again. The search also ends after ``tries`` kinds, which bounds its time at any corpus size.

    Another sequence, at least as full, takes one piece, or one or two for one or two of its own, if that fills it
    more; of all such exchanges the one that fills it most is made. So the sum of squared fills always grows.
    """
    packed = Counter(packed)
    kinds, offers = [], []  # underfull kinds, and (kind, fill, tokens, pieces) of all they could give away

    def add(filling: Filling) -> None:
        filled = _tokens(filling)
        if filled < size and filling not in given:
            given[filling] = _offers(filling)
            offers.append(np.array([(len(kinds), filled, tokens, len(x)) for tokens, x in given[filling].items()]))
            kinds.append(filling)
            heapq.heappush(waiting, (filled, filling))

    given: dict[Filling, dict[int, tuple[int, ...]]] = {}
    waiting: list[tuple[int, Filling]] = []
    for filling in packed:
        add(filling)
    stuck: list[tuple[int, Filling]] = []
    for _ in range(tries):
        if not waiting or packed.total() <= least:
            break
        filled, giver = waiting[0]
        if len(offers) > 1:
            offers[:] = [np.concatenate(offers)]
        kind, fill, tokens, pieces = offers[0].T
        alive = np.array([packed[f] - (f == giver) for f in kinds]) > 0 if packed[giver] else np.zeros(len(kinds), bool)
        usable, best = alive[kind] & (fill >= filled), (0, 0, 0)
        for own, x in given[giver].items():
            gain = np.where(usable & (pieces + len(x) < 4) & (own - tokens <= size - fill), own - tokens, 0)
            at = int(gain.argmax())
            best = max(best, (int(gain[at]), own, at))
        gain, own, at = best
        if not gain:
            heapq.heappush(stuck, heapq.heappop(waiting))
            continue
        taker = kinds[kind[at]]
        into, out = given[giver][own], given[taker][tokens[at]]
        many = packed[giver] // 2 if giver == taker else min(packed[giver], packed[taker])
        packed[giver] -= many
        packed[taker] -= many
        for new in (_changed(taker, out, into), _changed(giver, into, out)):
            if new:
                packed[new] += many
                add(new)
        while stuck and not packed[stuck[0][1]]:
            heapq.heappop(stuck)
        if stuck:
            heapq.heappush(waiting, heapq.heappop(stuck))
    return +packed


def places(packed: Counter[Filling]) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first number, end, pieces side by side, first sequence, offset)."""
    out, used, sequence = [], Counter(), 0
    for filling, equal in sorted(packed.items(), reverse=True):
        offset = 0
        for length, each in filling:
            out.append((length, used[length], used[length] + each * equal, each, sequence, offset))
            used[length] += each * equal
            offset += each * length
        sequence += equal
    return out


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[int] = Counter()
    for batch in batches:
        number = []
        for length in batch.column("_length").to_pylist():
            number.append(seen[length])
            seen[length] += 1
        yield batch.append_column("_number", pa.array(number, pa.int64()))


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, length: str = "length") -> DataFrame:
    """``pieces`` with the ``sequence_id`` and the ``offset`` of each in a sequence of at most ``size`` tokens.

    Every ``length`` is from 1 to ``size``. Sequences have no gaps. All other columns stay, also repeated rows; columns
    named like the two new ones are replaced. An empty table stays empty.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = pieces.select(F.struct(*kept).alias("_row"), F.col(length).cast("long").alias("_length"))
    numbered = rows.mapInArrow(_numbered, StructType([*rows.schema, StructField("_number", LongType())]))
    table = stored(numbered.withColumn("_task", F.spark_partition_id()), "sequence_packing/pieces")
    counts = stored(table.groupBy("_task", "_length").count(), "sequence_packing/counts")
    lengths = {r["_length"]: r["n"] for r in counts.groupBy("_length").agg(F.sum("count").alias("n")).collect()}  # at most ``size`` rows
    plan = places(local_search(best_fit(lengths, size), size, fewest(lengths, size)))
    slots = pieces.sparkSession.createDataFrame(plan, "_length long, _first long, _end long, _each long, _sequence long, _offset long")
    before = Window.partitionBy("_length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("_task", "_length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_earlier"))
    number = F.col("_earlier") + F.col("_number")
    within = number - F.col("_first")
    placed = table.join(earlier, ["_task", "_length"]).join(
        F.broadcast(slots.withColumnRenamed("_length", "_slot")), (F.col("_slot") == F.col("_length")) & (number >= F.col("_first")) & (number < F.col("_end")))
    return placed.select(
        "_row.*", (F.col("_sequence") + F.floor(within / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + F.col("_length") * (within % F.col("_each"))).alias("offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every packed sequence in order (``sequence_id``, ``ids``)."""
    return packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens, with a checksum of its ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
