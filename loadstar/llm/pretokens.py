"""Encode texts by the white-space separated chunks that they consist of.

A tokenizer that drops white space and never joins text across it gives a text the
tokens of its chunks in order. Each distinct chunk is then encoded once for each
worker, not once for each occurrence. Chunks keep their case and their special
strings, so results equal those of the tokenizer on the whole text.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Bounds of each of a worker's two caches, and of a chunk that they take. When the newer
#: cache is full, it takes the older one's place, so that what is still in use stays.
CACHE_ENTRIES, CACHE_BYTES, CHUNK_BYTES = 400_000, 24 << 20, 256
#: A control character that stands between chunks which are encoded together.
MARK = "\x01"


def ship(spark: SparkSession, tokenizer_path: str) -> str:
    """Send the tokenizer's file to every executor; returns its name there."""
    name = tokenizer_path.rstrip("/").rsplit("/", 1)[-1]
    spark.sparkContext.addFile(tokenizer_path)
    return name


def sample_texts(docs: DataFrame, rows: int, most_bytes: int) -> list[str]:
    """About ``rows`` texts of at most ``most_bytes``, the same ones each time, for tuning."""
    share = rows / max(docs.count(), 1)
    chosen = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 40)) < share * (1 << 40)
    return [r.text for r in docs.where(chosen & (F.octet_length("text") <= most_bytes)).select("text").collect()]


@functools.lru_cache(maxsize=2)
def load(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class ChunkEncoder:
    """Token ids of chunks, kept for the life of a Python worker."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark keeps all cores busy already
        self.tokenizer = load(path)
        if self._ids(f"a {MARK}\n\tb ") != self._ids("a") + self._ids(MARK) + self._ids("b"):
            raise ValueError(f"{path} doesn't drop white space, so chunks can't be encoded one by one")
        marks = self._ids(MARK)
        self.mark = marks[0] if len(marks) == 1 else None
        self.newer: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.held = 0

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, chunks: list[bytes]) -> list[bytes]:
        """Ids of each chunk as little-endian unsigned 32-bit integers."""
        found = list(map(self.newer.get, chunks))
        older = [i for i, ids in enumerate(found) if ids is None]
        missing = []
        for i in older:
            ids = self.older.get(chunks[i])
            if ids is None:
                missing.append(i)
            else:
                found[i] = ids
                self._keep(chunks[i], ids)
        for first in range(0, len(missing), 20_000):
            part = missing[first:first + 20_000]
            for i, ids in zip(part, self._encode([chunks[i].decode("utf-8", "replace") for i in part])):
                found[i] = ids
                self._keep(chunks[i], ids)
        return found

    def _encode(self, chunks: list[str]) -> Iterator[bytes]:
        """Encode new chunks, many as one text: a call for each would cost more than its work."""
        whole = " ".join(chunks)
        if self.mark is None or MARK in whole:
            for encoding in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False):
                yield array("I", encoding.ids).tobytes()
            return
        texts = [f" {MARK} ".join(chunks[i:i + 1000]) for i in range(0, len(chunks), 1000)]
        for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            ids = np.array(encoding.ids, "<u4")
            ends = np.append(np.flatnonzero(ids == self.mark), len(ids)) * 4
            data, start = ids.tobytes(), 0
            for end in ends.tolist():
                yield data[start:end]
                start = end + 4

    def _keep(self, chunk: bytes, ids: bytes) -> None:
        if len(chunk) > CHUNK_BYTES:
            return
        self.held += len(chunk) + len(ids)
        if len(self.newer) >= CACHE_ENTRIES or self.held > CACHE_BYTES:
            self.newer, self.older, self.held = {}, self.newer, len(chunk) + len(ids)
        self.newer[chunk] = ids


@functools.lru_cache(maxsize=2)
def encoder(name: str) -> ChunkEncoder:
    """The encoder of this worker for a file sent by :func:`ship`."""
    return ChunkEncoder(SparkFiles.get(name))


def as_list(chunks: pa.Array) -> list[bytes]:
    """The values of a large binary array without nulls, faster than one by one."""
    if not len(chunks):
        return []
    offsets = np.frombuffer(chunks.buffers()[1], np.int64)[chunks.offset:chunks.offset + len(chunks) + 1].tolist()
    data = (chunks.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
    return [data[a:b] for a, b in zip(offsets, offsets[1:])]


def flat_ids(encoded: list[bytes], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a run of chunks, given by their places, and the ids per chunk."""
    values = np.frombuffer(b"".join(encoded), "<u4")
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
    begins = np.cumsum(sizes) - sizes
    each = sizes[codes]
    ends = np.cumsum(each)
    places = np.repeat(begins[codes] - (ends - each), each) + np.arange(ends[-1] if len(ends) else 0)
    return values[places], each


def per_text(counts: np.ndarray, each: np.ndarray) -> np.ndarray:
    """Sum ``each`` chunk's value over the chunks of each text."""
    total = np.concatenate([[0], np.cumsum(each)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
