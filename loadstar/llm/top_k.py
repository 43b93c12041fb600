"""Exact top-k search over integer vectors by MaxScore.

A vector's components are its terms; a component with the query's sign adds to the
score, so it stands in the posting list of that term and sign. Each term has a bound,
the most it can add. Terms whose bounds together cannot reach the k-th best score so
far are non-essential: only rows in the postings of the essential terms are looked at,
and the other terms are probed only for rows that can still make it into the top k.
Shards are searched on their own, and their results merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstar.llm.groups import per_tile, stored

#: Rows of a shard, and queries that are answered from it together.
SHARD_ROWS, QUERY_ROWS = 20_000, 2_000
#: Terms probed between two looks at who can still make it.
STEP = 8


class Shard:
    """Rows of integer terms, with the range of each term's values."""

    def __init__(self, ids: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.values = ids[order], np.ascontiguousarray(values[order].T)
        self.low, self.high = self.values.min(axis=1, initial=0), self.values.max(axis=1, initial=0)

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows other than ``own``; ties to the smaller id."""
        bounds = np.maximum(query * self.low, query * self.high)
        terms = np.argsort(-bounds, kind="stable")
        terms = terms[query[terms] != 0]
        rest = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)  # the most that terms from i on can add
        others = np.flatnonzero(self.ids != own)

        # A first threshold: full scores of the rows that the strongest terms favour.
        first = query[terms[:STEP]] @ self.values[terms[:STEP]][:, others]
        start = others[np.argpartition(-first, min(4 * k, len(others)) - 1)[:4 * k]] if len(others) else others
        full = np.sort(query[terms] @ self.values[np.ix_(terms, start)])
        least = full[-k] if len(full) >= k else None

        essential = len(terms) if least is None else int(np.searchsorted(-rest[:-1], -least, side="right"))
        if least is None or least <= 0:
            rows = others  # rows in no posting list at all may qualify
        else:
            posted = np.zeros(len(self.ids), bool)
            for t in terms[:essential]:
                posted |= self.values[t] > 0 if query[t] > 0 else self.values[t] < 0
            rows = others[posted[others]]
        scores = np.zeros(len(rows), np.int64)
        for at in range(0, len(terms), STEP):
            part = terms[at:at + STEP]
            scores += query[part] @ self.values[np.ix_(part, rows)]
            if least is not None:
                able = scores + rest[min(at + STEP, len(terms))] >= least
                rows, scores = rows[able], scores[able]
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[best]], scores[best]


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` best rows for each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``terms``, an array of integers; missing terms at
    its end count as 0. Each row for which ``is_query`` holds is compared with all
    rows but its own. Rows with null ``terms`` take no part. Other columns are ignored.
    """
    rows = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                                 F.col("terms").cast("array<long>").alias("terms"), is_query.alias("is_query"))
                  .where("vec_id is not null and terms is not null"), "vectors")
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    shards, blocks = -(-n // SHARD_ROWS) or 1, -(-asked // QUERY_ROWS) or 1

    def dealt(frame: DataFrame, own: str, parts: int, other: str, others: int, query: bool) -> DataFrame:
        """Each row meets all parts of the other side once."""
        return (frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))
                .select(F.xxhash64("shard", "block").alias("tile"), F.lit(query).alias("query"), "vec_id", "terms"))

    def search(tile: pa.Table) -> pa.Table | None:
        asking, ids = tile["query"].to_numpy(), tile["vec_id"].to_numpy()
        terms = tile["terms"].combine_chunks()
        sizes = np.diff(terms.offsets.to_numpy())
        values = np.zeros((len(ids), sizes.max(initial=0)), np.int64)
        values[np.arange(values.shape[1]) < sizes[:, None]] = terms.flatten().to_numpy()
        shard = Shard(ids[~asking], values[~asking])
        found = [(i, *shard.search(i, v, k)) for i, v in zip(ids[asking], values[asking])]
        return pa.table({
            "query_id": np.repeat(ids[asking], [len(f[1]) for f in found]),
            "vec_id": np.concatenate([f[1] for f in found]), "score": np.concatenate([f[2] for f in found]),
        }) if found else None

    tiles = dealt(rows, "shard", shards, "block", blocks, False).union(
        dealt(rows.where("is_query"), "block", blocks, "shard", shards, True))
    best = per_tile(tiles, search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
                      F.lit(False))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches in ``embeddings`` for every hundredth vector, in steps of 1/1024."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet").where(finite(F.col("embedding")))
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    return top_k(vectors.select("vec_id", terms.alias("terms")), F.col("vec_id") % 100 == 0)
