"""Token counts of whole texts by a two-tier lookup inside the map tasks.

Tier one is a compact table with the token counts of frequent chunks, sent to every
executor. Chunks that it misses are encoded and kept in the worker's cache. Nothing
is shuffled, whatever the number of distinct chunks.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.pretokens import ChunkEncoder, as_list, encoder, per_text, sample_texts, ship
from loadstar.llm.words import bound_batches, slices, split_words

#: Bounds of the frequent-chunk table: entries, and about the documents it is made from.
#: They decide speed only; counts are the same without the table.
TABLE_ENTRIES, SAMPLE_DOCS, SAMPLE_BYTES = 50_000, 2_000, 20_000


def default_tokenizer() -> str:
    """Path of the tokenizer in ``TOKENIZER_DIR`` that ``documents`` are measured with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def frequent_chunks(docs: DataFrame, tokenizer_path: str) -> tuple[pa.Array, np.ndarray]:
    """Frequent chunks of a bounded sample, each with its number of tokens."""
    seen: Counter[bytes] = Counter()
    for text in sample_texts(docs, SAMPLE_DOCS, SAMPLE_BYTES):
        seen.update(text.encode("utf-8", "replace").split())
    chunks = [c for c, _ in seen.most_common(TABLE_ENTRIES)]
    sizes = np.array([len(x) // 4 for x in ChunkEncoder(tokenizer_path).encode(chunks)], np.int64)
    return pa.array(chunks, pa.large_binary()), sizes


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048, carry: Sequence[str] = (),
                 derive: dict[str, Callable[[pa.Array], pa.Array]] | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs``.

    ``over_limit`` says whether a text has more than ``limit`` tokens. Null counts
    as empty text with no tokens. No beginning, end or other special token is
    added; special strings inside a text count as the tokenizer takes them. String
    columns named in ``carry`` are returned too, others are ignored; ``derive`` adds string
    columns by functions of the texts. Repeated rows
    give repeated results, and an input without rows gives none.
    """
    derive = derive or {}
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *carry)
    name = ship(docs.sparkSession, tokenizer_path)
    table = docs.sparkSession.sparkContext.broadcast(frequent_chunks(docs, tokenizer_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, known = table.value
        rare = encoder(name)
        for batch in batches:
            for first, part in slices(batch["text"]):
                counts, codes, chunks = split_words(part, lower=False)
                places = pc.index_in(chunks, value_set=frequent).fill_null(-1).to_numpy(zero_copy_only=False)
                sizes = known[places] if len(known) else np.zeros(len(chunks), np.int64)
                missed = np.flatnonzero(places < 0)
                sizes[missed] = [len(x) // 4 for x in rare.encode(as_list(chunks.take(pa.array(missed))))]
                tokens = per_text(counts, sizes[codes])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(part)), pc.binary_length(part).cast(pa.int64()),
                     pa.array(tokens, pa.int64()), pa.array(tokens > limit),
                     *(batch[c].slice(first, len(part)) for c in carry),
                     *(work(part).cast(pa.string()) for work in derive.values())],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit", *carry, *derive])

    return docs.mapInArrow(count, ", ".join(["doc_id long, n_bytes long, n_tokens long, over_limit boolean",
                                             *(f"{c} string" for c in (*carry, *derive))]))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of the ``documents`` table, by the tokenizer in ``TOKENIZER_DIR``."""
    return count_tokens(spark.read.parquet(f"{base_dir}/documents.parquet"), default_tokenizer())
