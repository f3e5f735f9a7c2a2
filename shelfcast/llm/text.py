"""Words and hashes of whole Arrow text columns, computed with NumPy inside tasks.

A word is a maximal run of characters other than space and ``\\t`` to ``\\r``.
Texts are handled as UTF-8 bytes in blocks of whole documents, so memory stays
bounded by the block size or the longest single text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfcast.storage import new_run_dir, write_and_read

BLOCK_BYTES = 2 << 20
#: Rows of one stored file where each row holds some megabytes of texts.
PARTS_PER_FILE = 4
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking 64-bit value per byte, and the same with A-Z read as a-z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Powers:
    """Powers of an odd base and of its inverse, modulo 2**64, grown on demand."""

    def __init__(self, base: int = 0xD6E8FEB86659FD93):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            size = max(n, BLOCK_BYTES)
            for name, b in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, b, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))


POWERS = Powers()


def prefix_hashes(values: np.ndarray, powers: Powers = POWERS) -> np.ndarray:
    """Polynomial hashes of all prefixes of some 64-bit values (length + 1 results)."""
    powers.reach(len(values) + 1)
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers.up[: len(values)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray, powers: Powers = POWERS) -> np.ndarray:
    """Hashes of values[start:end], equal for equal spans wherever they lie."""
    return (prefix[end] - prefix[start]) * powers.down[start]


@dataclass
class Block:
    """Some whole texts of a batch as one byte array; text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a block in order: byte spans, text number, hash, and where each text's words begin."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of whole texts of about ``size`` bytes; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(texts))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def words_of(block: Block, lower: bool = False) -> Words:
    """The words of a block; ``lower`` reads A-Z as a-z in their hashes."""
    n = len(block.data)
    solid = np.zeros(n + 2, bool)
    solid[1:-1] = ~IS_SPACE[block.data]
    begins, ends = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    inner = block.offsets[(block.offsets > 0) & (block.offsets < n)]
    begins[inner] = solid[1:-1][inner]
    ends[inner - 1] = solid[1:-1][inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    prefix = prefix_hashes(BYTE_VALUES[LOWER[block.data] if lower else block.data])
    text = np.searchsorted(block.offsets, start, "right") - 1
    first = np.searchsorted(start, block.offsets, "left")
    return Words(start, end, text, mix(span_hashes(prefix, start, end)), first)


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of ``n`` successive values (as many as there are values, minus n - 1)."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[i : i + count]
    return mix(out)


def per_text(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Sum of ``values`` for each of ``n`` texts."""
    return np.bincount(text, values, n)


def map_texts(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str | StructType) -> DataFrame:
    """Run ``function`` on Arrow batches of ``df``; it returns the columns of ``schema`` by name."""
    wanted = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    types = {f.name: to_arrow_type(f.dataType) for f in wanted}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = function(batch)
                arrays = [x if isinstance(x := columns[n], pa.Array) else pa.array(x, t) for n, t in types.items()]
                yield pa.RecordBatch.from_arrays(arrays, list(types))

    return df.mapInArrow(run, wanted)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def held_out(key: str, parts: int, rest: int) -> Column:
    """Whether crc32 of the key's text leaves ``rest`` when divided by ``parts``; null keys count as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts == rest


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the session's shared folder and read it back."""
    spark: SparkSession = df.sparkSession
    return write_and_read(spark, df, new_run_dir(spark, name))


def stored_parts(df: DataFrame, name: str) -> DataFrame:
    """Like ``stored``, for rows that hold some megabytes each.

    Parquet files are written and read in batches of many rows, so a task would hold all rows of a long file at once.
    With few rows in a file its memory does not grow with the input.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.mode("errorifexists").option("maxRecordsPerFile", PARTS_PER_FILE).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
