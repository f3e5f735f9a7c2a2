"""Near-duplicate groups by a multi-index Hamming join of b-bit MinHash signatures.

Every distinct shingle set gets a signature of small hash symbols, cut into
chunks. Two signatures within the distance threshold have, by the pigeonhole
principle, a chunk with no more errors than a chunk is allowed, so they share a key made of
that chunk with one symbol left out. Candidates are then confirmed on the full
shingle sets, so signatures never decide a link.

Groups are never expanded into all their pairs. Each key first links its
members to the first of them. Members that are then still in different components
are searched exactly, by their rarest shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.components import components
from shelfcast.llm.text import blocks, map_texts, mix, stored, unused_name, windows, words_of
from shelfcast.sources.tables import read_table

CHUNKS = 10
SYMBOLS = 6
SEEDS = mix(np.arange(1, CHUNKS * SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)
#: With one error allowed in each chunk, signatures this close always share a key.
SURE_DISTANCE = 2 * CHUNKS - 1
#: Pairs that share a key but differ in more symbols than this are not compared. A pair at the lowest
#: similarity of 0.8 differs in 12 of 60 on average, and in more than 34 less than once in 10**9 times.
MAX_DISTANCE = 34
def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of every ``width``-word shingle of each text, A-Z lower-cased.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    out = []
    for block in blocks(texts):
        words = words_of(block, lower=True)
        runs = windows(words.hash, width)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if b - a >= width:
                out.append(np.unique(runs[a : b - width + 1]))
            else:
                out.append(windows(words.hash[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return out


def set_id(shingles: np.ndarray) -> int | None:
    """One 63-bit number for a shingle set; null for the empty set."""
    if not len(shingles):
        return None
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0] >> np.uint64(1))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low byte of the least hash under each seed."""
    least = np.full(len(SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        x = shingles[i : i + 4096, None] * SEEDS
        least = np.minimum(least, (x ^ (x >> np.uint64(32))).min(axis=0))
    return (mix(least) & np.uint64(255)).astype(np.uint8)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """Keys of each signature: every chunk with one symbol left out. The low four bits name the chunk."""
    out = []
    for chunk in range(CHUNKS):
        part = signatures[:, chunk * SYMBOLS : (chunk + 1) * SYMBOLS].astype(np.uint64)
        for gone in range(SYMBOLS):
            key = np.full(len(part), chunk * SYMBOLS + gone + 1, np.uint64)
            for i in range(SYMBOLS):
                if i != gone:
                    key = (key << np.uint64(8)) | part[:, i]
            out.append((mix(key) & ~np.uint64(15)) | np.uint64(chunk))
    return np.stack(out, axis=1).view(np.int64)


def _profile(width: int):
    def run(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch.column("text"), width)
        return {"doc_id": batch.column("doc_id"), "node": pa.array([set_id(s) for s in sets], pa.int64()),
                "n_shingles": np.fromiter(map(len, sets), np.int64, len(sets)),
                "signature": pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary())}
    return run


def _keys(batch: pa.RecordBatch) -> dict:
    signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, CHUNKS * SYMBOLS)
    keys = chunk_keys(signatures)
    return {"node": np.repeat(batch.column("node").to_numpy(), keys.shape[1]), "key": keys.ravel()}


def _sets(width: int):
    def run(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch.column("text"), width)
        keep = [i for i, (s, want) in enumerate(zip(sets, batch.column("want").to_pylist(), strict=True)) if set_id(s) == want]
        return {"node": pa.array([set_id(sets[i]) for i in keep], pa.int64()),
                "shingles": pa.array([sets[i].view(np.int64) for i in keep], pa.list_(pa.int64()))}
    return run


def _near(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs whose signatures differ in at most ``MAX_DISTANCE`` symbols and whose sizes allow a link."""
    def distance(batch: pa.RecordBatch) -> dict:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, CHUNKS * SYMBOLS) for c in ("sa", "sb"))
        keep = pa.array((a != b).sum(axis=1) <= MAX_DISTANCE)
        return {c: batch.column(c).filter(keep) for c in ("a", "b")}
    side = lambda c: nodes.select(F.col("node").alias(c), F.col("signature").alias(f"s{c}"), F.col("n_shingles").alias(f"n{c}"))
    return map_texts(pairs.join(side("a"), "a").join(side("b"), "b"), distance, "a long, b long")


def _read_sets(docs: DataFrame, nodes: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """Shingle sets of the ``wanted`` nodes, from one document of each."""
    reps = wanted.join(nodes.select("node", F.col("doc_id").alias("rep")), "node").select(F.col("node").alias("want"), "rep")
    texts = docs.select("doc_id", "text").join(reps, F.col("doc_id").eqNullSafe(F.col("rep"))).select("text", "want")
    return stored(map_texts(texts, _sets(width), "node long, shingles array<long>").dropDuplicates(["node"]), "near_duplicates/sets")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets are similar enough."""
    side = lambda c: sets.select(F.col("node").alias(c), F.col("shingles").alias(f"s{c}"))
    common = F.size(F.array_intersect("sa", "sb"))
    similar = 100 * common >= percent * (F.size("sa") + F.size("sb") - common)
    return stored(pairs.join(side("a"), "a").join(side("b"), "b").where(similar).select("a", "b"), "near_duplicates/links")


def _apart(placed: DataFrame, percent: int) -> DataFrame:
    """Every pair of different components that could still be similar enough.

    ``placed`` has ``node``, ``component`` and ``shingles``. Shingles are put in one
    order, rarest first. Sets that are similar enough share one of their first
    shingles, at places that leave room for the overlap they need. An edited copy's
    own shingles come first there, so it meets few of its group's other members.
    """
    tokens = placed.select("node", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("s")).withColumn("s", F.hash("s"))
    ordered = (tokens.join(tokens.groupBy("s").agg(F.count("*").alias("df")), "s").groupBy("node", "component", "n")
               .agg(F.sort_array(F.collect_list(F.struct("df", "s"))).alias("order")))
    first = F.expr(f"slice(order, 1, n - cast(ceil(n * {percent} / 100) as int) + 1)")
    heads = stored(ordered.select("node", "component", "n", F.posexplode(first).alias("place", "t")).select("node", "component", "n", "place", "t.s"), "near_duplicates/heads")
    main = (heads.groupBy("s", "component").count().groupBy("s")
            .agg(F.count("*").alias("parts"), F.max(F.struct("count", "component")).alias("most")).where("parts > 1").select("s", F.col("most.component").alias("main")))
    a = heads.join(main, "s").where("component <> main").select("s", *[F.col(c).alias(f"{c}_a") for c in ("node", "component", "n", "place")])
    room = F.least(F.col("n_a") - F.col("place_a"), F.col("n") - F.col("place"))
    met = ((a["s"] == heads["s"]) & (F.col("component_a") != F.col("component")) & (100 * F.least("n", "n_a") >= percent * F.greatest("n", "n_a"))
           & ((100 + percent) * room >= percent * (F.col("n") + F.col("n_a"))))
    return a.join(heads, met).select(F.least("node", "node_a").alias("a"), F.greatest("node", "node_a").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its near-duplicate group.

    Documents are linked when 100 * shared shingles >= ``percent`` * all
    shingles of the two (``percent`` of 80 or more: the signature is laid out
    for that). Columns: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` reachable over links), ``kept`` (whether that is the
    row's own) and ``node`` (a number for the shingle set, equal for copies).

    Null and empty texts have no shingles and are linked with nothing. Rows
    without ``doc_id`` take part, but never name a group that has an id. Repeated
    rows each get the same result. Rows that share a ``doc_id`` but not the text
    are separate documents. An empty table gives an empty result.
    """
    rows = stored(map_texts(docs.select("doc_id", "text"), _profile(width), "doc_id long, node long, n_shingles long, signature binary"), "near_duplicates/profiles")
    nodes = stored(rows.where("node is not null").groupBy("node")
                   .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")), "near_duplicates/nodes")
    keys = map_texts(nodes.select("node", "signature"), _keys, "node long, key long")
    shared = keys.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("head")).where("n > 1")
    members = stored(keys.join(shared, "key"), "near_duplicates/members")
    pairs = members.where("node <> head").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct()
    pairs = stored(_near(pairs, nodes), "near_duplicates/pairs")
    sets = _read_sets(docs, nodes, pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), width)
    links = _links(pairs, sets, percent)
    groups = stored(components(links, "near_duplicates/components"), "near_duplicates/groups")

    label = F.coalesce("component", "node").alias("component")
    placed = members.where("n > 2").join(groups, "node", "left").select("key", "node", label)
    mixed = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("key")
    apart = stored(placed.join(mixed, "key").select("node", "component").distinct(), "near_duplicates/apart")
    sets = sets.unionByName(_read_sets(docs, nodes, apart.select("node").join(sets.select("node"), "node", "left_anti"), width))
    more = stored(_apart(apart.join(sets, "node"), percent), "near_duplicates/pairs")
    groups = components(links.unionByName(_links(more, sets, percent)), "near_duplicates/components")

    named = nodes.select("node", "doc_id").join(groups, "node", "left").select("node", "doc_id", label)
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = named.select("node", "component").join(names, "component").select("node", "component_id")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (rows.join(found, "node", "left").select("doc_id", "n_shingles", component.alias("component_id"), "node")
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "node"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their two-word shingles, and the one to keep of each."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), width=2).drop("node")


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group, all columns kept.

    Which one stays depends only on the rows' contents. Rows that are equal in
    all columns count as one; documents without words are otherwise all kept.
    """
    row = unused_name(docs, "row")
    keyed = docs.withColumn(row, F.xxhash64(*docs.columns))
    groups = near_duplicate_groups(keyed.select(F.col(row).alias("doc_id"), "text"), width, percent)
    kept = groups.where("kept").select(F.col("doc_id").alias(row)).distinct()
    return keyed.join(kept, row).dropDuplicates([row]).drop(row)
