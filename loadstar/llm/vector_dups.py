"""Near-duplicate vectors by binary codes of random rotations.

A rotated vector's signs are its code. The code and one stored correction factor give
an unbiased estimate of its inner product with any other vector, and a bound on the
error. Bits of the codes also serve as hash keys that bring near vectors together. Of
the pairs that meet, only those whose estimate might reach the threshold are computed
exactly. Pairs are counted where they meet and never written.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.groups import components, per_tile, stored, tiled
from loadstar.llm.top_k import finite
from loadstar.llm.words import mix

#: The chance that a pair exactly at the threshold never meets.
MISSED = 1e-6
#: Standard errors by which an estimate may fall short.
CONFIDENCE = 5.0
TILE_MEMBERS = 4000
_BLOCK = 512


@functools.lru_cache(maxsize=16)
def rotations(dims: int, count: int) -> np.ndarray:
    """Random rotations, as one matrix with a row for each bit of the code."""
    rng = np.random.default_rng(dims)
    return np.vstack([np.linalg.qr(rng.standard_normal((dims, dims)))[0] for _ in range(count)])


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes (signs of the first rotation) of unit vectors, with their correction factors."""
    turned = unit @ rotations(unit.shape[1], 1).T
    return turned > 0, np.abs(turned).sum(axis=1) / math.sqrt(unit.shape[1])


def estimate(codes: np.ndarray, factors: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of coded with rotated unit vectors, and the errors to allow for."""
    dims = codes.shape[1]
    signs = np.where(codes, 1, -1).astype(np.float32) / np.float32(math.sqrt(dims))
    spread = np.sqrt(np.maximum(1 - factors ** 2, 0)) / factors / math.sqrt(max(dims - 1, 1))
    return (signs @ turned.T) / factors[:, None], CONFIDENCE * spread[:, None]


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _units(values: np.ndarray) -> np.ndarray:
    values = values / np.abs(values).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of the same label with a cosine of ``threshold`` or more.

    Takes ``vec_id, embedding, label`` and ignores other columns. Returns a row for
    each vector: ``vec_id, n_links`` (others linked directly), ``component_id`` (the
    smallest id that links lead to) and ``kept``. Vectors that are null, empty, zero
    or not finite, or whose label is null, link with nothing; so do vectors of
    different lengths.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("embedding"), "label")
    fit = (finite(F.col("embedding")) & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
           & F.col("label").isNotNull())
    # -0.0 becomes 0.0, so that equal vectors are equal as keys.
    usable = rows.where(fit).withColumn("embedding", F.transform("embedding", lambda x: x + F.lit(0.0)))

    # Equal vectors collapse into the smallest id, which stands for all copies.
    keyed = stored(usable.withColumn("key", F.sha2(F.to_json(F.struct("label", "embedding")), 256)), "vectors")
    single = stored(keyed.groupBy("key").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"),
                                             F.first("label").alias("label"), F.first("embedding").alias("embedding")),
                    "distinct-vectors")

    # Longer keys for more vectors keep groups small; more tables make up for it.
    largest = single.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    bits = max(4, math.ceil(math.log2(largest)) + 1)
    same = 1 - math.acos(threshold) / math.pi
    tables = math.ceil(math.log(MISSED) / math.log(1 - same ** bits))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mix(np.arange(1, bits + 1, dtype=np.uint64))
        for batch in batches:
            sizes = np.diff(batch["embedding"].offsets.to_numpy())
            for dims in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == dims))
                turned = _units(_matrix(part["embedding"])) @ rotations(dims, -(-bits * tables // dims)).T
                signs = (turned[:, :bits * tables] > 0).reshape(len(turned), tables, bits)
                found = mix((signs * weights).sum(axis=2, dtype=np.uint64) + np.uint64(dims)).view(np.int64)
                yield pa.RecordBatch.from_arrays([part["id"], part["label"], pa.array(list(found), pa.list_(pa.int64()))],
                                                 ["id", "label", "keys"])

    kind = dict(single.dtypes)["label"]
    hashed = stored(single.select("id", "label", "embedding").mapInArrow(
        keys, f"id long, label {kind}, keys array<long>"), "vector-keys")
    met = hashed.select("id", "label", F.posexplode("keys").alias("table", "bits")) \
        .select("id", "table", F.xxhash64("label", "table", "bits").alias("bucket"))
    met = tiled(met, "bucket", "id", F.lit(1), TILE_MEMBERS).select("tile", "side", "table", "id")

    def link(tile: pa.Table) -> pa.Table | None:
        tile = tile.combine_chunks()
        ids, copies, side = (tile[c].to_numpy() for c in ("id", "copies", "side"))
        unit = _units(_matrix(tile["embedding"].chunk(0)))
        earlier = np.stack(tile["keys"].to_pylist())[:, :tile["table"][0].as_py()]
        codes, factors = encode(unit)
        turned = (unit @ rotations(unit.shape[1], 1).T).astype(np.float32)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for first in range(0, len(ids), _BLOCK):
            about, error = estimate(codes, factors, turned[first:first + _BLOCK])
            a, b = np.nonzero(about + error >= threshold)
            b += first
            fresh = (a < b) & ((side[a] != side[b]) | (side[a] == 0))
            a, b = a[fresh], b[fresh]
            for at in range(0, len(a), 1 << 16):
                x, y = a[at:at + (1 << 16)], b[at:at + (1 << 16)]
                exact = np.einsum("ij,ij->i", unit[x], unit[y]) >= threshold
                x, y = x[exact], y[exact]
                new = ~(earlier[x] == earlier[y]).any(axis=1)  # else they met in an earlier table
                x, y = x[new], y[new]
                np.add.at(links, x, copies[y])
                np.add.at(links, y, copies[x])
                apart = root[x] != root[y]
                for i, j in zip(x[apart].tolist(), y[apart].tolist()):
                    i, j = top(i), top(j)
                    root[max(i, j)] = min(i, j)
        some = np.flatnonzero(links)
        return pa.table({"a": ids[some], "b": ids[[top(i) for i in some]], "n": links[some]}) if len(some) else None

    found = stored(per_tile(met.join(single.drop("key", "label").join(hashed.drop("label"), "id"), "id"),
                            link, "a long, b long, n long"), "vector-links")
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    roots = components(found.select("a", "b")).toDF("id", "root")
    summed = (single.select("key", "id", "copies").join(links, "id", "left").join(roots, "id", "left")
              .select("key", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                      F.coalesce("root", "id").alias("component_id")))
    own = keyed.select("vec_id", "key").join(summed, "key").drop("key")
    alone = rows.where(~fit).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return own.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of the ``embeddings`` table."""
    return near_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
