"""Sampled segmentation of texts into vocabulary pieces, and lossless decoding.

A text's lattice holds every way to cut it into pieces. Forward filtering sums
the probability of all ways up to each position, backward sampling then draws
one way from the end. The draw is seeded by the row's key, so a row gets the
same segmentation on every run and every cluster, and another seed gives other
segmentations of the same corpus.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from shelfcast.llm.text import BYTE_VALUES, blocks, map_texts, mix, prefix_hashes, span_hashes, unused_name
from shelfcast.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Runs without a blank are cut after this many bytes, which bounds the lattice.
LONGEST_RUN = 512
#: Bytes of different runs whose lattice is built at once; it takes some hundred times as much memory.
LATTICE_BYTES = 64 << 10
#: Pieces that are turned into text at once.
DECODED_TOGETHER = 500_000
#: Log weight of a single byte, far below that of any piece, so bytes spell only what no piece covers.
BYTE_WEIGHT = -20.0


@dataclass
class Vocabulary:
    """Bytes of every piece by id and, by length in bytes, the sorted hashes, ids and log weights to look pieces up."""

    spelling: list[bytes]
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file with byte pieces.

    Models of merges rank their pieces without probabilities; each piece then
    gets one that falls with its rank as in Zipf's law. Pieces with a blank
    after their start are decoded but not sampled, so no piece reaches over a blank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    spelling, usable = [], {}
    ranked = min(map(model.get_score, range(model.get_piece_size()))) < -1000
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            spelling.append(bytes([int(piece[3:5], 16)]))
            usable.setdefault(spelling[-1], (i, BYTE_WEIGHT))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            spelling.append(b"")
        else:
            spelling.append(piece.replace(SPACE, " ").encode())
            if SPACE not in piece[1:]:
                usable[spelling[-1]] = (i, -np.log(i + 10) if ranked else model.get_score(i))
    by_length = {}
    for size in sorted({len(x) for x in usable}):
        own = [(x, *v) for x, v in usable.items() if len(x) == size]
        prefix = prefix_hashes(BYTE_VALUES[np.frombuffer(b"".join(x[0] for x in own), np.uint8)])
        start = np.arange(len(own)) * size
        hashes = span_hashes(prefix, start, start + size)
        order = np.argsort(hashes)
        by_length[size] = hashes[order], np.array([x[1] for x in own], np.int32)[order], np.array([x[2] for x in own], np.float64)[order]
    return Vocabulary(spelling, by_length)


def lattice(data: np.ndarray, start: np.ndarray, end: np.ndarray, words: Vocabulary, alpha: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward filtering over the runs data[start:end], laid end to end.

    Returns, for every byte of them and every piece length, the chance that the
    last piece of a segmentation up to and including that byte has at most that length, and its id.
    """
    size = end - start
    base = np.concatenate([[0], np.cumsum(size)])
    within = np.arange(base[-1]) - np.repeat(base[:-1], size)
    text = data[np.repeat(start, size) + within]
    prefix = prefix_hashes(BYTE_VALUES[text])
    lengths = np.array(list(words.by_length))
    ids = np.zeros((len(text), len(lengths)), np.int32)
    weight = np.full((len(text), len(lengths)), -np.inf)
    for k, (n, (hashes, own, value)) in enumerate(words.by_length.items()):
        last = np.flatnonzero(within >= n - 1)
        found = span_hashes(prefix, last + 1 - n, last + 1)
        at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
        hit = hashes[at] == found
        ids[last[hit], k], weight[last[hit], k] = own[at[hit]], alpha * value[at[hit]]
    total = np.zeros(len(text) + 1)  # log of the sum over all ways up to a byte; the last entry stands for a run's start
    upto = np.ones_like(weight)
    order = np.argsort(within, kind="stable")
    for now in np.split(order, np.flatnonzero(np.diff(within[order])) + 1) if len(order) else []:
        reach = within[now[0]] + 1  # bytes of each run so far; longer pieces do not fit
        fit = lengths[lengths <= reach]
        ways = weight[now, : len(fit)] + total[np.where(fit < reach, now[:, None] - fit, -1)]
        top = ways.max(axis=1)
        chance = np.cumsum(np.exp(ways - top[:, None]), axis=1)
        total[now] = top + np.log(chance[:, -1])
        upto[now, : len(fit)] = chance / chance[:, -1:]
    return upto, ids


def sample(texts: pa.Array, seeds: np.ndarray, words: Vocabulary, alpha: float) -> pa.Array:
    """Ids of one segmentation drawn for each text (read after an extra blank) and its seed; null stays null."""
    lengths, out, counts = np.array(list(words.by_length)), [], []
    for block in blocks(texts):
        full = np.diff(block.offsets) > 0
        data = np.insert(block.data, block.offsets[:-1][full], 32)
        offsets = block.offsets + np.concatenate([[0], np.cumsum(full)])
        cut = data == 32
        cut[offsets[:-1][full]] = True
        start = np.flatnonzero(cut)
        size = np.diff(np.append(start, len(data)))
        more = (size - 1) // LONGEST_RUN
        if more.any():
            start = np.repeat(start, more + 1) + LONGEST_RUN * (np.arange(len(start) + more.sum()) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1))
        end = np.append(start[1:], len(data)) if len(start) else start
        hashes = span_hashes(prefix_hashes(BYTE_VALUES[data]), start, end)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        text = np.searchsorted(offsets, start, "right") - 1
        size = end[first] - start[first]
        cuts = np.flatnonzero(np.diff(np.cumsum(size) // LATTICE_BYTES, prepend=-1)) if len(first) else first
        by_run = np.argsort(which, kind="stable")
        drawn = []
        for low, high in zip(cuts, np.append(cuts[1:], len(first)), strict=True):
            upto, ids = lattice(data, start[first[low:high]], end[first[low:high]], words, alpha)
            run = by_run[np.searchsorted(which, low, sorter=by_run) : np.searchsorted(which, high, sorter=by_run)]
            base = (np.cumsum(size[low:high]) - size[low:high])[which[run] - low]
            shift = start[run] - base  # from a place in the lattice to the place in the block
            at = base + end[run] - start[run] - 1
            while len(run):  # backward sampling, one piece of every run at a time
                place = at + shift
                draw = mix(seeds[block.first + text[run]] + (place - offsets[text[run]]).astype(np.uint64))
                pick = (upto[at] <= ((draw >> np.uint64(11)) * 2.0**-53)[:, None]).sum(axis=1)
                drawn.append((place, ids[at, pick]))
                at = at - lengths[pick]
                left = at >= base
                at, run, base, shift = at[left], run[left], base[left], shift[left]
        place, piece = (np.concatenate(x) for x in zip(*drawn, strict=True)) if drawn else (np.zeros(0, np.int64), np.zeros(0, np.int32))
        order = np.argsort(place)
        out.append(piece[order])
        counts.append(np.diff(np.searchsorted(place[order], offsets)))
    ends = np.concatenate([[0], np.cumsum(np.concatenate([*counts, np.zeros(0, np.int64)]))]).astype(np.int32)
    values = pa.array(np.concatenate([*out, np.zeros(0, np.int32)]), pa.int32())
    return pa.ListArray.from_arrays(pa.array(ends), values, mask=texts.is_null())


def sample_pieces(docs: DataFrame, model_path: str, key: str = "doc_id", seed: int = 0, alpha: float = 1.0) -> DataFrame:
    """``docs`` with ``pieces``: the ids of one segmentation of ``text`` drawn for the row's ``key``.

    ``alpha`` below 1 flattens the distribution, above 1 sharpens it. Null texts have null pieces, empty texts
    none. Rows with the same key and text get the same pieces; null is a key too. A ``pieces`` column is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(vocabulary(model_path))  # the size of a vocabulary file
    kept, drawn_by = [c for c in docs.columns if c != "pieces"], unused_name(docs, "seed")
    schema = StructType([*[docs.schema[c] for c in kept], StructField("pieces", ArrayType(IntegerType()))])

    def run(batch: pa.RecordBatch) -> dict:
        seeds = batch.column(drawn_by).to_numpy().view(np.uint64)
        return {**{c: batch.column(c) for c in kept}, "pieces": sample(batch.column("text"), seeds, held.value, alpha)}

    return map_texts(docs.select(*kept, F.xxhash64(F.lit(seed), key).alias(drawn_by)), run, schema)


def joined(pieces: pa.ListArray, spelling: list[bytes]) -> pa.Array:
    """The text of each row's piece ids without the extra blank at its start; null stays null."""
    size = np.array([len(x) for x in spelling])
    first, letters = np.cumsum(size) - size, np.frombuffer(b"".join(spelling), np.uint8)
    ends, out = pieces.offsets.to_numpy(), [pa.array([], pa.string())]
    ids = pieces.values.to_numpy(zero_copy_only=False)
    low = 0
    while low < len(pieces):  # some pieces at a time, so that places in the text stay small beside the text itself
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + DECODED_TOGETHER, "right")) - 1)
        high = min(high, len(pieces))
        own = ids[ends[low] : ends[high]]
        upto = np.concatenate([[0], np.cumsum(size[own])])
        data = letters[np.arange(upto[-1]) + np.repeat(first[own] - upto[:-1], size[own])]
        offsets = upto[ends[low : high + 1] - ends[low]]
        some = np.diff(offsets) > 0
        data = np.delete(data, offsets[:-1][some])
        offsets = offsets - np.concatenate([[0], np.cumsum(some)])
        out.append(pa.StringArray.from_buffers(high - low, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)))
        low = high
    texts = pa.concat_arrays(out)
    return pc.if_else(pieces.is_null(), pa.scalar(None, pa.string()), texts) if pieces.null_count else texts


def decode_pieces(encoded: DataFrame, model_path: str, column: str = "decoded") -> DataFrame:
    """``encoded`` with the text that ``pieces`` stand for, exactly as it was encoded, in ``column``."""
    held = encoded.sparkSession.sparkContext.broadcast(vocabulary(model_path).spelling)
    kept = [c for c in encoded.columns if c != column]

    def run(batch: pa.RecordBatch) -> dict:
        return {**{c: batch.column(c) for c in kept}, column: joined(batch.column("pieces"), held.value)}

    return map_texts(encoded, run, StructType([*[encoded.schema[c] for c in kept], StructField(column, StringType())]))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled pieces of every document, and whether decoding them gives the text back."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    encoded = sample_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"), model)
    return decode_pieces(encoded, model).select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"))
