"""Exact removal of byte strings that occur more than once in a corpus.

Comparing every suffix with every other is out of reach, so suffixes first meet
at anchors: the least hashed ``GRAM`` bytes of each ``length``-byte window. Equal
windows have equal anchors, so only suffixes around the same anchor are
sorted together. They are sorted by merging; two suffixes are compared by a binary
search for their longest common start over prefix hashes, and neighbours that
seem to share ``length`` bytes are verified byte by byte.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.text import BYTE_VALUES, blocks, map_texts, mix, prefix_hashes, span_hashes, stored
from shelfcast.sources.tables import read_table

GRAM = 32
#: Anchors with more different surroundings than this (some 6 MB) are not sorted in one
#: task; their windows are counted by hash across the cluster instead.
SORTED_TOGETHER = 20_000
#: Surroundings that a task sorts at a time when their anchors have fewer.
SORT_BATCH = 4000


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of one text: places, and the first and last start of the windows that each is the anchor of."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3
    start = np.arange(len(data) - GRAM + 1)
    hashes = mix(span_hashes(prefix_hashes(BYTE_VALUES[data]), start, start + GRAM))
    least, reach, width = start, 1, length - GRAM + 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = least[: len(least) - step], least[step:]
        least = np.where(hashes[right] < hashes[left], right, left)
        reach += step
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[first], first, np.append(first[1:], len(least)) - 1


def common_start(prefix: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """How many bytes, up to ``length``, the suffixes at ``a`` and ``b`` have in common."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), length)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = span_hashes(prefix, a, a + middle) == span_hashes(prefix, b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(data: np.ndarray, prefix: np.ndarray, suffix: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Order of ``suffix`` by group and then by the first ``length`` bytes: a bottom-up mergesort of all groups at once."""
    order = np.argsort(group, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], np.diff(group[order]) != 0])) if len(order) else order
    size = np.diff(np.append(first, len(order)))
    base, size = np.repeat(first, size), np.repeat(size, size)
    run = 1
    while (busy := np.flatnonzero(size > run)).size:
        at, start, end = busy - base[busy], base[busy], base[busy] + size[busy]
        own = at // run
        low = np.minimum(start + (own ^ 1) * run, end)
        high, begin = np.minimum(low + run, end), low.copy()
        mine = suffix[order[busy]]
        while (left := np.flatnonzero(low < high)).size:  # how many of the other run come before
            middle = (low[left] + high[left]) // 2
            a, b = mine[left], suffix[order[middle]]
            n = common_start(prefix, a, b, length)
            differ = n < length
            n = np.minimum(n, length - 1)
            before = np.where(differ, data[b + n] < data[a + n], own[left] % 2 == 1)
            low[left], high[left] = np.where(before, middle + 1, low[left]), np.where(before, high[left], middle)
        place = start + (own & ~1) * run + at % run + low - begin
        merged = order.copy()
        merged[place] = order[busy]
        order, run = merged, run * 2
    return order


def repeated_windows(contexts: list[bytes], group: np.ndarray, offset: np.ndarray, length: int) -> list[np.ndarray]:
    """For each context, the starts of windows that another context of its group has at the same place from the anchor."""
    data = np.frombuffer(b"".join(contexts), np.uint8)
    size = np.fromiter(map(len, contexts), np.int64, len(contexts))
    base, count = np.cumsum(size) - size, size - length + 1
    owner = np.repeat(np.arange(len(contexts)), count)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    suffix = base[owner] + within
    _, together = np.unique(np.stack([group[owner], within - offset[owner]]), axis=1, return_inverse=True)
    order = sort_suffixes(data, prefix := prefix_hashes(BYTE_VALUES[data]), suffix, together.ravel(), length)
    a, b = order[:-1], order[1:]
    near = np.flatnonzero(together.ravel()[a] == together.ravel()[b])
    near = near[common_start(prefix, suffix[a[near]], suffix[b[near]], length) == length]
    view = np.lib.stride_tricks.sliding_window_view(data, length) if len(data) >= length else None
    sure = [near[i : i + 4096][(view[suffix[a[near[i : i + 4096]]]] == view[suffix[b[near[i : i + 4096]]]]).all(axis=1)] for i in range(0, len(near), 4096)]
    again = np.zeros(len(owner), bool)
    for part in sure:
        again[a[part]] = again[b[part]] = True
    return np.split(within[again], np.searchsorted(owner[again], np.arange(1, len(contexts))))


def spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The maximal runs of bytes that windows at sorted ``starts`` cover."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.append(0, cut + 1)].tolist(), (starts[np.append(cut, len(starts) - 1)] + length).tolist(), strict=True))


def _profile(length: int):
    def run(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {k: [] for k in ("text_id", "n_bytes", "sha256", "anchors")}
        for block in blocks(batch.column("text")):
            for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True):
                data = block.data[a:b]
                raw = hashlib.sha256(data.tobytes())
                place = anchors(data, length)[0]
                hashes = span_hashes(prefix_hashes(BYTE_VALUES[data]), place, place + GRAM) if len(place) else np.zeros(0, np.uint64)
                for k, v in zip(out, (int.from_bytes(raw.digest()[:8], "little", signed=True), len(data), raw.hexdigest(), mix(hashes).view(np.int64)), strict=True):
                    out[k].append(v)
        return {"doc_id": batch.column("doc_id"), **out}
    return run


def _surroundings(length: int):
    """Places and contexts of a text's anchors that occur elsewhere; equal contexts of a text are listed once."""
    def run(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {k: [] for k in ("text_id", "text", "places", "contexts")}
        for text, want, shared in zip(*(batch.column(c).to_pylist() for c in ("text", "want", "shared")), strict=True):
            raw = (text or "").encode()
            if int.from_bytes(hashlib.sha256(raw).digest()[:8], "little", signed=True) != want:
                continue
            data = np.frombuffer(raw, np.uint8)
            place, first, last = anchors(data, length)
            prefix = prefix_hashes(BYTE_VALUES[data])
            anchor = mix(span_hashes(prefix, place, place + GRAM)).view(np.int64)
            keep = np.isin(anchor, np.array(shared, np.int64))
            anchor, place, first, end = anchor[keep], place[keep], first[keep], last[keep] + length
            context = mix(span_hashes(prefix, first, end) + (place - first).astype(np.uint64)).view(np.int64)
            _, once = np.unique(context, return_index=True)
            out["text_id"].append(want)
            out["text"].append(text)
            out["places"].append([{"context": c, "start": s} for c, s in zip(context.tolist(), first.tolist(), strict=True)])
            out["contexts"].append([{"anchor": int(anchor[i]), "context": int(context[i]), "offset": int(place[i] - first[i]), "bytes": raw[first[i] : end[i]]} for i in once])
        return out
    return run


def _sorted(length: int):
    def run(batch: pa.RecordBatch) -> dict:
        groups = batch.column("group")
        batches = np.cumsum(groups.value_lengths().to_numpy()) // SORT_BATCH
        each = []
        for part in np.split(np.arange(len(groups)), np.flatnonzero(np.diff(batches)) + 1):
            rows = [(k, r) for k in part.tolist() for r in groups[k].as_py()]
            found = repeated_windows([r["bytes"] for _, r in rows], np.array([k for k, _ in rows]), np.array([r["offset"] for _, r in rows]), length)
            each += [(r["context"], a, b) for (_, r), starts in zip(rows, found, strict=True) for a, b in spans(starts, length)]
        return {k: [x[i] for x in each] for i, k in enumerate(("context", "a", "b"))}
    return run


def _windows(length: int):
    def run(batch: pa.RecordBatch) -> dict:
        context, start, window = [], [], []
        for c, raw in zip(batch.column("context").to_pylist(), batch.column("bytes").to_pylist(), strict=True):
            at = np.arange(len(raw) - length + 1)
            context.append(np.full(len(at), c))
            start.append(at)
            window.append(mix(span_hashes(prefix_hashes(BYTE_VALUES[np.frombuffer(raw, np.uint8)]), at, at + length)).view(np.int64))
        return {"context": np.concatenate(context), "a": np.concatenate(start).astype(np.int32), "window": np.concatenate(window)}
    return run


def _cut(batch: pa.RecordBatch) -> dict:
    """What is left of each text without its spans."""
    out: dict[str, list] = {k: [] for k in ("text_id", "removed", "runs", "left")}
    for text_id, text, found in zip(*(batch.column(c).to_pylist() for c in ("text_id", "text", "found")), strict=True):
        raw, kept, at, runs, removed = text.encode(), [], 0, 0, 0
        for a, b in sorted((s["a"], s["b"]) for s in found):
            if a > at or not runs:
                kept.append(raw[at:a])
                runs, removed, at = runs + 1, removed + b - a, b
            elif b > at:
                removed, at = removed + b - at, b
        for k, v in zip(out, (text_id, removed, runs, b"".join([*kept, raw[at:]])), strict=True):
            out[k].append(v)
    return out


def find_repeated(docs: DataFrame, length: int = 200) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): what stays when repeated strings go.

    A byte of the UTF-8 text is removed if a string of ``length`` bytes over it
    starts anywhere else too, in the same text or another. Columns: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``sha256`` of the
    text as it was and ``left``, the remaining bytes (null: all of them). Null
    and empty texts lose nothing. Repeated rows are copies and lose everything from ``length`` bytes on.
    """
    rows = stored(map_texts(docs.select("doc_id", "text"), _profile(length), "doc_id long, text_id long, n_bytes long, sha256 string, anchors array<long>"), "repeated_spans/profiles")
    copies = stored(rows.groupBy("text_id").agg(F.count("*").alias("copies"), F.min("doc_id").alias("rep"), F.first("anchors").alias("anchors")), "repeated_spans/texts")
    each = copies.select("text_id", F.explode("anchors").alias("anchor"))
    often = each.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    shared = each.join(often, "anchor").groupBy("text_id").agg(F.collect_set("anchor").alias("shared"))
    wanted = shared.join(copies.select("text_id", "rep"), "text_id").select(F.col("text_id").alias("want"), "rep", "shared")
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("rep"))).select("text", "want", "shared")
    around = stored(map_texts(texts, _surroundings(length), "text_id long, text string, places array<struct<context: long, start: int>>, "
                              "contexts array<struct<anchor: long, context: long, offset: int, bytes: binary>>"), "repeated_spans/surroundings")
    places = around.select("text_id", F.explode("places").alias("p")).select("text_id", "p.*")

    often = places.groupBy("context").agg(F.count("*").alias("n"))
    single = around.select(F.explode("contexts").alias("c")).select("c.*").groupBy("anchor", "context", "offset", "bytes").agg(F.count("*").alias("texts"))
    single = stored(single.drop("texts").join(often, "context"), "repeated_spans/contexts")
    whole = single.where("n > 1").select("context", F.lit(0).alias("a"), F.octet_length("bytes").alias("b"))
    size = single.groupBy("anchor").agg(F.count("*").alias("parts")).where("parts > 1")
    groups = single.join(size, "anchor")
    small = groups.where(F.col("parts") <= SORTED_TOGETHER).groupBy("anchor").agg(F.collect_list(F.struct("context", "offset", "bytes")).alias("group")).select("group")
    found = map_texts(small, _sorted(length), "context long, a int, b int")
    windows = map_texts(groups.where(F.col("parts") > SORTED_TOGETHER).select("context", "bytes"), _windows(length), "context long, a int, window long")
    again = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    counted = windows.join(again, "window").select("context", "a", (F.col("a") + length).alias("b"))
    parts = stored(whole.union(found).union(counted), "repeated_spans/found")

    placed = (places.join(parts, "context").groupBy("text_id")
              .agg(F.collect_set(F.struct((F.col("start") + F.col("a")).alias("a"), (F.col("start") + F.col("b")).alias("b"))).alias("found")))
    cut = stored(map_texts(around.select("text_id", "text").join(placed, "text_id").dropDuplicates(["text_id"]), _cut, "text_id long, removed long, runs long, left binary"), "repeated_spans/cut")
    gone = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    return (rows.drop("anchors").join(copies.select("text_id", "copies"), "text_id").join(cut, "text_id", "left")
            .select("doc_id", "n_bytes", F.when(gone, F.col("n_bytes")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
                    F.when(gone, 1).otherwise(F.coalesce("runs", F.lit(0))).cast("long").alias("n_spans"), "sha256", F.when(gone, F.lit(b"")).otherwise(F.col("left")).alias("left")))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when strings of 200 bytes that occur elsewhere are removed."""
    found = find_repeated(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.coalesce(F.sha2("left", 256), "sha256").alias("kept_sha256"))
