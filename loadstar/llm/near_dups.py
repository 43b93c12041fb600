"""Near-duplicate documents by MinHash bands and odd sketches.

Each document becomes its set of distinct word shingles. Bands of MinHash values
propose candidates. The MinHash samples are also folded into a parity bitmap, the
odd sketch: the bits in which two bitmaps differ count the samples in which two
documents differ, precisely so at high similarity. Sketches decide which candidates
belong to a family that may hold duplicates, and full shingle sets decide inside
each family. Only links that join parts together are ever written, so a group of
n copies costs n rows, not n * n.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.groups import components, per_tile, stored, tiled
from loadstar.llm.words import bound_batches, hash_words, mix, slices, split_words

BANDS, ROWS = 25, 5
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
#: Standard errors by which a sketch may understate a similarity.
MARGIN = 4.5
#: Members of a band, and shingles of a family, that meet in one task.
TILE_MEMBERS, TILE_SHINGLES = 4000, 4_000_000

_RNG = np.random.default_rng(20240901)
_FLIPS = _RNG.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)
_FACTORS = _RNG.integers(0, 1 << 32, SAMPLES, dtype=np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text.

    A text with fewer words than ``width`` has its whole word sequence as its only
    shingle; one without words has none.
    """
    weights = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for _, part in slices(texts):
        counts, codes, vocabulary = split_words(part)
        words = hash_words(vocabulary)[codes]
        runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for j in range(width):
            runs += words[j:j + len(runs)] * weights[j]
        runs = mix(runs)
        ends = np.cumsum(counts)
        for end, n in zip(ends.tolist(), counts.tolist()):
            if n >= width:
                found = np.sort(runs[end - n:end - width + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif n:
                yield mix(np.array([(words[end - n:end] * weights[:n]).sum() + np.uint64(n)], np.uint64))
            else:
                yield np.empty(0, np.uint64)


def _sample(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values, one row for each set; no set is empty."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((SAMPLES, len(sets)), np.uint32)
    for k in range(SAMPLES):
        out[k] = np.minimum.reduceat((values ^ _FLIPS[k]) * _FACTORS[k], starts)
    return out.T


def _fold(samples: np.ndarray) -> np.ndarray:
    """Odd sketches: each sample flips one bit, so equal samples cancel in an XOR."""
    places = mix(samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)))
    bits = np.zeros((len(samples), SKETCH_BITS), np.uint8)
    rows = np.arange(len(samples))
    for k in range(SAMPLES):
        bits[rows, (places[:, k] % np.uint64(SKETCH_BITS)).astype(np.int64)] ^= 1
    return np.packbits(bits, axis=1)


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, part in slices(batch["text"]):
            sets = list(shingle_sets(part, width))
            full = [i for i, s in enumerate(sets) if len(s)]
            bands: list = [None] * len(sets)
            sketches: list = [None] * len(sets)
            if full:
                samples = _sample([sets[i] for i in full])
                keys = samples.reshape(len(full), BANDS, ROWS).astype(np.uint64)
                weights = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
                keys = mix((keys * weights).sum(axis=2) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                for i, key, sketch in zip(full, keys, _fold(samples)):
                    bands[i], sketches[i] = key, sketch.tobytes()
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(first, len(part)),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary()),
            ], ["doc_id", "n_shingles", "set_id", "bands", "sketch"])


def explore(n: int, near) -> np.ndarray:
    """Component (its first member) of each of ``n`` items.

    ``near(i, rest)`` says which items of ``rest`` are linked with ``i``. Items that
    are already in the component aren't compared again.
    """
    label, rest = np.full(n, -1), np.arange(n)
    while len(rest):
        root, queue, rest = rest[0], [rest[0]], rest[1:]
        label[root] = root
        while queue and len(rest):
            linked = near(queue.pop(), rest)
            found = rest[linked]
            label[found] = root
            queue.extend(found.tolist())
            rest = rest[~linked]
    return label


def _edges(ids: np.ndarray, label: np.ndarray) -> pa.Table | None:
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return pa.table({"a": ids[moved], "b": ids[label[moved]]}) if len(moved) else None


def _joined(sets: pa.ChunkedArray) -> np.ndarray:
    """The shingles of all sets, one set after the other."""
    parts = []
    for chunk in sets.cast(pa.large_binary()).chunks:
        edges = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        parts.append(np.frombuffer(chunk.buffers()[2], np.uint8)[edges[0]:edges[-1]].view(np.uint64))
    return np.concatenate(parts)


def _most_bits(similarity: float) -> int:
    """Differing sketch bits up to which a pair may have the similarity."""
    lowest = similarity - MARGIN * math.sqrt(similarity * (1 - similarity) / SAMPLES)
    differing = 2 * SAMPLES * (1 - max(lowest, 0))
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-2 * differing / SKETCH_BITS)))


def near_duplicates(docs: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """Component of each document under Jaccard similarity of ``percent`` or more.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id,
    n_shingles, component_id, kept``. Texts that are null or without words have no
    shingles and stand alone; equal texts always belong together. An input without
    rows gives none. A repeated ``doc_id`` gives one row for each of its rows, all
    in the component of any of them. A row without ``doc_id`` has no component and
    is kept.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(docs.mapInArrow(
        lambda batches: _signatures(batches, width),
        "doc_id long, n_shingles long, set_id binary, bands array<long>, sketch binary"), "signatures")

    # Equal sets collapse into the smallest doc_id; only that one is compared.
    firsts = signed.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    same = signed.select("doc_id", "set_id").join(firsts, "set_id").select(
        F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    single = signed.join(firsts.select("set_id", F.col("first_id").alias("doc_id")), ["set_id", "doc_id"]) \
        .dropDuplicates(["set_id"])

    # Bands propose; odd sketches keep what may be similar enough.
    banded = single.select("doc_id", F.explode("bands").alias("band"))
    met = tiled(banded, "band", "doc_id", F.lit(1), TILE_MEMBERS).select("tile", "doc_id")
    most = _most_bits(percent / 100)

    def alike(tile: pa.Table) -> pa.Table | None:
        ids = tile["doc_id"].to_numpy()
        sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
        return _edges(ids, explore(len(ids), lambda i, rest: np.bitwise_count(
            sketches[rest] ^ sketches[i]).sum(axis=1) <= most))

    maybe = per_tile(met.join(single.select("doc_id", "sketch"), "doc_id"), alike, "a long, b long")
    families = components(maybe)
    families = families.union(families.select("root", "root").distinct()).toDF("doc_id", "family").checkpoint()

    # Full sets confirm, family by family.
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch["text"]):
                sets = list(shingle_sets(part, width))
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].slice(first, len(part)) for c in ("doc_id", "family")),
                     pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["doc_id", "family", "n_shingles", "shingles"])

    def confirm(tile: pa.Table) -> pa.Table | None:
        ids, sizes = tile["doc_id"].to_numpy(), tile["n_shingles"].to_numpy()
        values = _joined(tile["shingles"])
        known = np.unique(values)
        codes = np.searchsorted(known, values).astype(np.int32)
        del values
        ends = np.cumsum(sizes)
        marked = np.zeros(len(known), bool)
        rows = {"of": None}

        def near(i: int, rest: np.ndarray) -> np.ndarray:
            if rows["of"] is None or len(rest) != len(rows["of"]):  # some have gone: pack the others
                rows["of"], rows["at"] = rest, np.cumsum(sizes[rest]) - sizes[rest]
                rows["codes"] = np.concatenate([codes[ends[r] - sizes[r]:ends[r]] for r in rest])
            own = codes[ends[i] - sizes[i]:ends[i]]
            marked[own] = True
            both = np.add.reduceat(marked[rows["codes"]], rows["at"], dtype=np.int64)
            marked[own] = False
            return 100 * both >= percent * (sizes[i] + sizes[rest] - both)

        return _edges(ids, explore(len(ids), near))

    sets = docs.join(families, "doc_id").mapInArrow(
        full_sets, "doc_id long, family long, n_shingles long, shingles binary").where("n_shingles > 0")
    sets = stored(sets, "shingles")
    links = per_tile(tiled(sets, "family", "doc_id", F.col("n_shingles"), TILE_SHINGLES)
                     .select("tile", "doc_id", "n_shingles", "shingles"), confirm, "a long, b long")

    roots = components(links.union(same))
    root = F.coalesce("root", "doc_id")
    return (signed.select("doc_id", "n_shingles").join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", root.alias("component_id"),
                    F.coalesce(root == F.col("doc_id"), F.lit(True)).alias("kept")))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
