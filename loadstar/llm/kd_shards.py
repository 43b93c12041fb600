"""Shards of nearly equal bytes whose documents have similar metadata.

A k-d tree over metadata: all documents start in one node, and each node is cut at
the weighted median of the dimension in which it is widest, until every leaf holds
its share of the bytes. Medians come from histograms that Spark computes for all
nodes of a level at once; only the histograms reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstar.llm.groups import stored

#: Bins of a histogram, and the share of a node's bytes that a cut may be off by.
BINS, TOLERANCE = 2048, 1e-4
#: Positions: 31 bits for the place in the dimension, and 31 bits that part equal places.
_HALF = 1 << 31
#: Rows that are numbered in one task, about.
NUMBERED = 200_000


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text, and one for its end; null has none but the end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shard_documents(docs: DataFrame, dimensions: dict[str, Column], target_bytes: int | None = None,
                    shards: int = 8) -> DataFrame:
    """Put each row into a shard: ``doc_id, size, text_crc32, shard, slot``.

    ``dimensions`` are numeric metadata columns; null sorts below all values. Give
    ``target_bytes`` to have as many shards as the total needs, else ``shards``.
    ``slot`` numbers a shard's rows from 0 without gaps. Rows with equal metadata are
    parted by a hash of ``doc_id``, so no value is too frequent to be cut. An input
    without rows gives none.
    """
    names = [f"d{i}" for i in range(len(dimensions))]
    text = F.col("text").cast("string")
    rows = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        *(c.cast("double").alias(n) for n, c in zip(names, dimensions.values()))), "shard-metadata")

    whole = rows.agg(F.sum("size"), *(f(n) for n in names for f in (F.min, F.max))).first()
    if target_bytes:
        shards = max(1, -(-(whole[0] or 0) // target_bytes))
    tie = F.pmod(F.xxhash64("doc_id"), F.lit(_HALF))
    placed = rows.select("*", *(
        (F.coalesce(1 + F.floor((F.col(n) - low) / ((high - low) or 1) * (_HALF - 2)), F.lit(0)) * _HALF + tie)
        .cast("long").alias(f"p{i}") if low is not None else tie.alias(f"p{i}")
        for i, (n, low, high) in enumerate(zip(names, whole[1::2], whole[2::2]))))

    cuts: dict[int, tuple[int, int, int]] = {}  # first shard of a node: its dimension, its cut, first shard above
    open_nodes = {0: shards}
    node = F.lit(0)
    while any(n > 1 for n in open_nodes.values()):
        level = placed.withColumn("node", node)
        found, left = _cut_nodes(level, {k: n for k, n in open_nodes.items() if n > 1}, len(names)), {}
        for first, n in open_nodes.items():
            if first in found:
                cuts[first] = (*found[first], first + n // 2)
                left |= {first: n // 2, first + n // 2: n - n // 2}
            else:
                left[first] = n if n == 1 else 1  # a node without rows needs no cut
        step = F.lit(None)
        for first, (dim, cut, above) in cuts.items():
            step = F.when((node == first) & (F.col(f"p{dim}") >= cut), above).otherwise(step)
        node, open_nodes, cuts = F.coalesce(step, node), left, {}

    sharded = placed.select("doc_id", "size", "text_crc32", node.cast("int").alias("shard"))
    return _numbered(stored(sharded, "shards"))


def _cut_nodes(level: DataFrame, nodes: dict[int, int], dims: int) -> dict[int, tuple[int, int]]:
    """Dimension and position at which to cut each node; ``nodes`` has their shards."""
    level = level.where(F.col("node").isin(list(nodes)))
    bounds = level.groupBy("node").agg(F.sum("size").alias("size"), *(
        f(f"p{i}").alias(f"{f.__name__}{i}") for i in range(dims) for f in (F.min, F.max))).collect()
    search = {}
    for r in bounds:
        # Compare places only: equal places that differ in the parting bits have no width.
        dim = max(range(dims), key=lambda i: (r[f"max{i}"] // _HALF - r[f"min{i}"] // _HALF, -i))
        want = r["size"] * (nodes[r["node"]] // 2) / nodes[r["node"]]
        search[r["node"]] = [dim, r[f"min{dim}"], r[f"max{dim}"] + 1, want, r["size"] * TOLERANCE]
    found: dict[int, tuple[int, int]] = {}
    while search:
        at = F.lit(None)
        for node, (dim, low, high, *_) in search.items():
            inside = (F.col("node") == node) & (F.col(f"p{dim}") >= low) & (F.col(f"p{dim}") < high)
            at = F.when(inside, F.floor((F.col(f"p{dim}") - low) / F.lit(-(-(high - low) // BINS)))).otherwise(at)
        bins = level.withColumn("bin", at.cast("long")).where("bin is not null") \
            .groupBy("node", "bin").agg(F.sum("size").alias("size")).orderBy("node", "bin").collect()
        for node in list(search):
            dim, low, high, want, slack = search[node]
            width = -(-(high - low) // BINS)
            for b in (b for b in bins if b["node"] == node):
                if b["size"] > want:
                    low, high = low + b["bin"] * width, min(low + (b["bin"] + 1) * width, high)
                    break
                want -= b["size"]
            else:
                low, b = high, None
            if b is None or width == 1 or b["size"] <= slack:
                found[node] = (dim, low)
                del search[node]
            else:
                search[node] = [dim, low, high, want, slack]
    return found


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``slot``: rows are numbered in parts, each after all rows of the parts before it."""
    parts = max(1, rows.count() // NUMBERED)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    order = Window.partitionBy("shard").orderBy("part")
    before = (rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "part", (F.sum("n").over(order) - F.col("n")).alias("before")))
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return (rows.withColumn("own", own).join(before, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("own") - 1).alias("slot")))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight shards of ``documents`` by source, language and length, equal in bytes."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    sharded = shard_documents(docs, {
        "source": F.crc32(F.col("source").cast("binary")), "lang": F.crc32(F.col("lang").cast("binary")),
        "length": F.log(text_bytes(F.col("text")).cast("double"))}, shards=8)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                          "slot", F.lit(None).cast("int").alias("grown_shard"))
