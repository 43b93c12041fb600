"""Token ids in files that give any short document back without its neighbours.

Documents are encoded, sorted by ``doc_id`` and packed into blocks. Each document's
ids are compressed on their own, with a zstandard dictionary trained on serialized
id arrays and shared by all files, because short arrays compress poorly alone.

The files are Parquet, so any store that Spark writes to can hold them. A row is a
block: ``part`` and ``start`` (its place in the order: ids before it in the same
part), ``n_ids``, ``first_id`` and ``last_id``, ``doc_ids``, ``sizes`` (ids of each
document), ``offsets`` (where each document's bytes begin in ``payload``, and the
end), ``dictionary`` (SHA-256 of the dictionary that it needs) and ``payload``.
``<path>/blocks`` holds them; ``<path>/dictionary`` holds the dictionary by its hash.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.pretokens import ChunkEncoder, as_list, encoder, flat_ids, load, per_text, sample_texts, ship
from loadstar.llm.words import slices, split_words
from loadstar.session import new_work_dir

#: The dictionary is trained on about this many documents, of this many bytes at most.
SAMPLE_DOCS, SAMPLE_BYTES, DICTIONARY_BYTES = 2_000, 20_000, 64 << 10
BLOCK_BYTES = 4 << 20
BLOCKS = ("part int, start long, n_ids long, first_id long, last_id long, doc_ids array<long>, "
          "sizes array<long>, offsets array<long>, dictionary string, payload binary")


def train_dictionary(docs: DataFrame, tokenizer_path: str, end_id: int, dtype: str) -> bytes:
    """A zstandard dictionary from a bounded sample; empty if there is too little text."""
    chunks = ChunkEncoder(tokenizer_path)
    arrays = [np.append(np.frombuffer(b"".join(chunks.encode(text.encode("utf-8", "replace").split())), "<u4"),
                        end_id).astype(dtype).tobytes() for text in sample_texts(docs, SAMPLE_DOCS, SAMPLE_BYTES)]
    size = min(DICTIONARY_BYTES, sum(map(len, arrays)) // 10)
    try:
        return zstandard.train_dictionary(size, arrays).as_bytes() if size >= 1024 else b""
    except zstandard.ZstdError:  # the sample is too uniform to learn from
        return b""


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=3)
    shared = zstandard.ZstdCompressionDict(dictionary)
    shared.precompute_compress(level=3)  # else each document would digest the dictionary anew
    return zstandard.ZstdCompressor(dict_data=shared)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1) -> None:
    """Encode ``text``, end each document with ``end_id``, and write the files to ``path``.

    Null counts as empty text: such a document holds the end id alone. Rows with
    the same ``doc_id`` are all kept, ordered by text; a null ``doc_id`` comes first.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    dtype = "<u2" if max(load(tokenizer_path).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    dictionary = train_dictionary(docs, tokenizer_path, end_id, dtype)
    mark = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(mark, dtype, bytearray(dictionary))], "hash string, dtype string, bytes binary") \
        .coalesce(1).write.parquet(f"{path}/dictionary")
    name = ship(spark, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        chunks, zstd = encoder(name), _compressor(dictionary)
        ids, sizes, frames, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)]).tolist()
            known = [i for i in ids if i is not None]
            return pa.RecordBatch.from_pylist([{
                "part": part, "start": start, "n_ids": sum(sizes), "first_id": known[0] if known else None,
                "last_id": known[-1] if known else None, "doc_ids": ids, "sizes": sizes, "offsets": offsets,
                "dictionary": mark, "payload": b"".join(frames)}], _BLOCK_SCHEMA)

        for batch in batches:
            for first, texts in slices(batch["text"], 4 << 20):
                counts, codes, vocabulary = split_words(texts, lower=False)
                values, each = flat_ids(chunks.encode(as_list(vocabulary)), codes)
                n = per_text(counts, each)
                values = memoryview(np.insert(values.astype(dtype), np.cumsum(n), end_id))
                ends = np.cumsum(n + 1)
                for i, a, b in zip(batch["doc_id"].slice(first, len(texts)).to_pylist(),
                                   (ends - n - 1).tolist(), ends.tolist()):
                    frames.append(zstd.compress(values[a:b]))
                    ids.append(i)
                    sizes.append(b - a)
                    held += len(frames[-1])
                    if held >= BLOCK_BYTES:
                        yield block()
                        start += sum(sizes)
                        ids, sizes, frames, held = [], [], [], 0
        if ids:
            yield block()

    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, BLOCKS).write.parquet(f"{path}/blocks"))


_BLOCK_SCHEMA = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("first_id", pa.int64()),
    ("last_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
    ("offsets", pa.list_(pa.int64())), ("dictionary", pa.string()), ("payload", pa.binary())])


def _reader(spark: SparkSession, path: str):
    """A function from a block to its documents: place, id, and a way to get the ids."""
    known = {r.hash: (r.dtype, bytes(r.bytes)) for r in spark.read.parquet(f"{path}/dictionary").collect()}

    def documents(block: dict, wanted: set[int] | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
        dtype, dictionary = known[block["dictionary"]]
        zstd = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary \
            else zstandard.ZstdDecompressor()
        payload, offsets = memoryview(block["payload"]), block["offsets"]
        for k, doc_id in enumerate(block["doc_ids"]):
            if wanted is None or doc_id in wanted:
                yield k, doc_id, np.frombuffer(zstd.decompress(payload[offsets[k]:offsets[k + 1]]), dtype)

    return documents


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id, ids`` of a few documents; only their blocks are read, only they are decompressed."""
    documents, wanted = _reader(spark, path), set(doc_ids)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                found = [(i, ids.tolist()) for _, i, ids in documents(block, wanted)]
                yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in found], pa.int64()),
                                                  pa.array([x for _, x in found], pa.list_(pa.int64()))],
                                                 ["doc_id", "ids"])

    near = F.lit(False)
    for i in sorted(wanted):
        near = near | ((F.col("first_id") <= i) & (F.col("last_id") >= i))
    return spark.read.parquet(f"{path}/blocks").where(near).mapInArrow(find, "doc_id long, ids array<long>")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from its decompressed ids.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is taken over
    the ids as little-endian unsigned 32-bit integers.
    """
    documents = _reader(spark, path)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                rows = [(i, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for _, i, ids in documents(block)]
                sizes = np.array([n for _, n, _ in rows], np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array([block["part"]] * len(rows), pa.int32()), pa.array([i for i, _, _ in rows], pa.int64()),
                    pa.array(block["start"] + np.cumsum(sizes) - sizes), pa.array(sizes),
                    pa.array([c for _, _, c in rows], pa.int64())],
                    ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    blocks = spark.read.parquet(f"{path}/blocks")
    # One row for each file written, so the running sum is small.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", F.expr("sum(n) OVER (ORDER BY part) - n").alias("before"))
    return (blocks.mapInArrow(check, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
            .join(F.broadcast(before), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ``documents`` table's token files below the checkpoint folder; return their index."""
    path = new_work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{base_dir}/documents.parquet"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_index(spark, path)
