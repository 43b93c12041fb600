"""Split whole Arrow batches of texts into words, without a Python loop per word.

A word is a run of bytes other than space and the control characters 0x09-0x0D.
All functions take texts as an Arrow string array; null counts as empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACES = np.array([0x20, *range(0x09, 0x0E)], dtype=np.uint8)
#: Texts are split in slices of about this size, to bound memory.
SLICE_BYTES = 4 << 20
#: Size of the Arrow batches in which texts reach a worker.
BATCH_BYTES = 2 << 20
#: Size of the row groups in which texts are written; a task holds one until it is full.
ROW_GROUP_BYTES = 8 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[SPACES] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def bound_batches(spark: SparkSession) -> None:
    """Cut the session's Arrow batches and Parquet row groups by size.

    Thousands of long texts would fill a worker, or the executor that writes them.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    spark.conf.set("parquet.block.size", ROW_GROUP_BYTES)


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0, np.int64), *(_words_in(part) for _, part in slices(texts))]))

    return count(text.cast("string"))


def _words_in(texts: pa.Array) -> np.ndarray:
    offsets = _offsets(texts)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.empty(0, np.uint8)
    edges = offsets - offsets[0]
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = edges[:-1][np.diff(edges) > 0]
    begins[firsts] = inside[firsts]
    return np.diff(np.searchsorted(np.flatnonzero(begins), edges))


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of at most ``max_bytes`` (or one text), with their first row."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = _offsets(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, texts.slice(first, last - first)
        first = last
        pa.default_memory_pool().release_unused()  # a worker lives on, and would keep it


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]


def split_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words per text, each word's place in the vocabulary, and the vocabulary.

    ``texts`` is a slice from :func:`slices`. With ``lower``, A-Z become a-z.
    """
    offsets = _offsets(texts)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.empty(0, np.uint8)
    if not len(data):
        return np.zeros(len(texts), np.int64), np.empty(0, np.int32), pa.array([], pa.binary())
    inside = ~_IS_SPACE[data]
    edges = offsets - offsets[0]
    full = np.flatnonzero(np.diff(edges))
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    begins[edges[full]] = inside[edges[full]]
    ends[edges[full + 1] - 1] = inside[edges[full + 1] - 1]
    starts = np.flatnonzero(begins)
    lengths = np.flatnonzero(ends) + 1 - starts
    packed = data[inside]
    if lower:
        packed = _LOWER[packed]
    bounds = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                  [None, pa.py_buffer(bounds), pa.py_buffer(packed)])
    coded = words.dictionary_encode()
    counts = np.diff(np.searchsorted(starts, edges))
    return counts, coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64, len(vocabulary))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
