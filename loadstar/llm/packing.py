"""Pack documents into training sequences of several permitted lengths.

Documents go into the open sequence that they fill best. If none has room, the
length that costs least for the text it will hold is opened. At the end each
sequence shrinks to the smallest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.groups import stored
from loadstar.llm.token_counts import count_tokens, default_tokenizer

CAPACITIES = (512, 1024, 2048, 4096, 8192)
#: Documents packed together in one task, about. More would hardly fill sequences better.
PACKED = 30_000


def cost(capacity: int) -> float:
    """Relative cost of a sequence: its tokens, attention between them, and a fixed part."""
    return 64 + capacity + capacity * capacity / 65_536


def best_fit(lengths: np.ndarray, capacities: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence, offset and final capacity for each length; none exceeds the largest capacity."""
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacities[-1] + 1)]
    rooms = 0  # bit r is set if some sequence has r tokens left
    filled: list[int] = []
    size: list[int] = []
    left = int(lengths.sum())
    for i, n in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> n
        if fitting:
            free = n + (fitting & -fitting).bit_length() - 1
            at = room[free].pop()
            if not room[free]:
                rooms ^= 1 << free
        else:
            at = len(filled)
            filled.append(0)
            size.append(min(capacities[bisect_left(capacities, n):], key=lambda c: cost(c) / min(c, left)))
            free = size[at]
        bins[i], offsets[i] = at, filled[at]
        filled[at] += n
        left -= n
        if free > n:
            room[free - n].append(at)
            rooms |= 1 << (free - n)
    final = np.array(capacities)[np.searchsorted(capacities, filled)] if filled else np.empty(0, np.int64)
    return bins, offsets, final[bins]


def pack(docs: DataFrame, length: Column, capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """Where each part of each document goes.

    Returns ``doc_id, start, length`` (the part of the document, in tokens),
    ``sequence, seq_offset`` (where it goes) and ``capacity`` (of that sequence). Only
    a document longer than the largest capacity is cut, into parts of that size and
    a rest. Documents of null length or without tokens take no room and are left
    out; repeated rows are packed each on their own.
    """
    capacities = sorted(capacities)
    most = capacities[-1]
    sizes = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), length.cast("long").alias("size"))
                   .where("size > 0"), "lengths")
    groups = max(1, round(sizes.count() / PACKED))

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["size"].to_numpy()
        parts = -(-sizes // most)
        of = np.repeat(np.arange(len(rows)), parts)
        start = (np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)) * most
        length = np.minimum(sizes[of] - start, most)
        bins, offsets, capacity = best_fit(length, capacities)
        return pd.DataFrame({
            "doc_id": rows["doc_id"].to_numpy()[of], "start": start, "length": length,
            "sequence": (int(key[0]) << 32) + bins, "seq_offset": offsets, "capacity": capacity})

    # Rows are dealt out by their place in the stored table, so that repeated ids spread too.
    dealt = sizes.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(
        pack_group, "doc_id long, start long, length long, sequence long, seq_offset long, capacity long")


def pack_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pack ``doc_id, text``, measured in tokens and an end token for each text."""
    return pack(count_tokens(docs, tokenizer_path), F.col("n_tokens") + 1)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack ``documents``, measured by the tokenizer in ``TOKENIZER_DIR``."""
    return pack_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), default_tokenizer())
