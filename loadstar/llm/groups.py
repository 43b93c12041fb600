"""Shared steps of the duplicate finders: stored results, tiles and components."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstar.llm.words import ROW_GROUP_BYTES
from loadstar.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage and saves a second computation; a lost executor loses
    nothing, because the folder is shared.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(name: str, taken: Sequence[str]) -> str:
    """``name``, made longer until no column of ``taken`` has it."""
    while name.lower() in map(str.lower, taken):
        name += "_"
    return name


def tiled(df: DataFrame, key: str, row_id: str, size: Column, limit: int) -> DataFrame:
    """Cut each group of ``key`` into tiles whose members can meet in one task.

    A group whose ``size`` adds up to more than ``limit`` is cut into chunks, and
    each pair of chunks becomes a tile, so that any two members share at least
    one. Groups of one row are left out. Adds ``tile`` (a hash of group and chunk
    pair) and ``side``: 0 in the tile of a chunk with itself, else 1 for rows of the
    lower and 2 for rows of the higher chunk.
    """
    sizes = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.sum(size).alias("_size"))
             .where("_n > 1").select(key, F.ceil(F.col("_size") / limit).alias("_chunks")))
    chunk = F.pmod(F.xxhash64(row_id, F.lit(7)), F.col("_chunks"))
    return (df.join(sizes, key)
            .withColumn("_chunk", chunk.cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), (F.col("_chunks") - 1).cast("int"))))
            .withColumn("tile", F.xxhash64(key, F.least("_chunk", "_other"), F.greatest("_chunk", "_other")))
            .withColumn("side", F.expr("CASE WHEN _chunk = _other THEN 0 WHEN _chunk < _other THEN 1 ELSE 2 END"))
            .drop("_chunks", "_chunk", "_other"))


def per_tile(df: DataFrame, work: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each tile; cheap for millions of small tiles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            tiles = batch["tile"].to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.diff(tiles)) + 1
            if held and held[-1]["tile"][0].as_py() != tiles[0]:
                yield from finish(held)
                held = []
            if len(edges):
                held.append(batch.slice(0, edges[0]))
                yield from finish(held)
                if edges[0] < edges[-1]:
                    yield from finish([batch.slice(edges[0], edges[-1] - edges[0])])
                held = []
            held.append(batch.slice(edges[-1] if len(edges) else 0))
        if held:
            yield from finish(held)

    def finish(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts).combine_chunks()
        tiles = table["tile"].to_numpy()
        edges = np.concatenate([[0], np.flatnonzero(np.diff(tiles)) + 1, [len(tiles)]])
        found = [out for a, b in zip(edges[:-1], edges[1:]) if b - a > 1
                 if (out := work(table.slice(a, b - a))) is not None and out.num_rows]
        if found:
            yield from pa.concat_tables(found).combine_chunks().to_batches()

    return df.repartition("tile").sortWithinPartitions("tile").mapInArrow(run, schema)


def components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Smallest node reachable from each node of ``edges(a, b)``: ``node, root``.

    Alternates the large-star and small-star steps until the edges form stars, that is,
    until each node with a lower neighbour has no other. The number of rounds grows with
    the logarithm of the longest path. Nodes that are lowest or have no edge to another
    node are absent.
    """

    def pairs(df: DataFrame, *two: tuple[str, str]) -> DataFrame:
        return df.select(F.inline(F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in two])))

    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .distinct().checkpoint()
    for _ in range(max_rounds):
        both = pairs(links, ("a", "b"), ("b", "a"))
        near = both.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))
        if not near.agg(F.count_if((F.col("m") < F.col("a")) & (F.col("n") > 1))).first()[0]:
            return links.toDF("node", "root")
        lowest = near.select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        links = pairs(large.join(lowest, "a"), ("a", "m"), ("b", "m")).where("a <> b").distinct().checkpoint()
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
