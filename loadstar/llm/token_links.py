"""Link the tokens of two tokenizers that cover the same bytes of a text.

Both tokenizers split the same bytes, so the places where tokens of both end cut a text
into groups. Most groups are one token on each side. They are told by the first token
alone, because an array gives the second tokenizer's id with the same bytes; such links
are counted in one vector as long as the vocabulary. Only links of other groups are
counted as pairs of ids, which are shuffled.

Texts are encoded once. Each block of texts keeps its links and its distinct pairs; once
the counts are known, it asks for those of its own pairs.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.groups import stored
from loadstar.llm.pretokens import per_text, ship
from loadstar.llm.words import bound_batches, slices

#: Texts are aligned in blocks of about this size, to bound a worker's memory.
BLOCK_BYTES = 1 << 20
#: How byte-level vocabularies cut a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLOCK = ("block long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, "
         "n_links array<long>, groups_sha256 array<string>, links binary, pairs array<long>, counts array<long>, "
         "same array<int>, same_counts array<long>")


def printable_bytes() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes with.

    Printable bytes stand for themselves, the others for code points from 256 on.
    """
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


class ByteTokenizer:
    """A byte-level BPE tokenizer file; special strings in a text are plain text."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        byte_of = printable_bytes()
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        order = [*byte_of, *merged]
        self.ids = np.array([model["vocab"][token] for token in order], np.int64)
        ranks = {bytes(byte_of[c] for c in token): rank for rank, token in enumerate(order)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(model["vocab"].values()) + 1)
        for token, rank in ranks.items():
            self.bytes[self.ids[rank]] = token

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.ids[np.frombuffer(self.encoding.encode_to_numpy(text, disallowed_special=()), np.uint32)]
                for text in texts]


class PieceTokenizer:
    """A sentencepiece model file, which puts a space before each text."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.bytes = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                      for i, piece in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]


class Aligner:
    """Aligns the tokens of texts, many texts at a time."""

    def __init__(self, path_a: str, path_b: str) -> None:
        self.a, self.b = ByteTokenizer(path_a), PieceTokenizer(path_b)
        self.size_a = np.array([len(t) for t in self.a.bytes], np.int64)
        self.size_b = np.array([len(t) for t in self.b.bytes], np.int64)
        # Of several ids with the same bytes (a byte and a letter), texts use the one that
        # isn't a byte. Links of the other one are counted as pairs.
        with_bytes = {t: i for i, t in enumerate(self.b.bytes) if not self.b.model.is_byte(i)}
        self.same = np.array([with_bytes.get(t, -1) if t else -1 for t in self.a.bytes], np.int64)
        # Every token as it is written inside a group, at the end of its side, and at the group's end.
        texts = [f"{i}{mark}".encode() for vocabulary, marks in ((self.a.bytes, ",|"), (self.b.bytes, ",;"))
                 for mark in marks for i in range(len(vocabulary))]
        self.written = pa.array(texts, pa.large_binary())

    def _tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both tokenizers; none if a text is empty or their bytes aren't those of the text."""
        spaced = [" " + text for text in texts]
        none = np.empty(0, np.int64)
        left, right = self.a.encode(spaced), self.b.encode(texts)
        for i, text in enumerate(spaced):
            raw = text.encode()
            if (len(raw) == 1 or b"".join(map(self.a.bytes.__getitem__, left[i].tolist())) != raw
                    or b"".join(map(self.b.bytes.__getitem__, right[i].tolist())) != raw):
                left[i] = right[i] = none
        return left, right

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list[str]]:
        left, right = self._tokens(texts)
        n_a, n_b = (np.fromiter(map(len, side), np.int64, len(side)) for side in (left, right))
        a, b = np.concatenate(left), np.concatenate(right)
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        both_a = np.isin(ends_a, ends_b, assume_unique=True)
        both_b = np.isin(ends_b, ends_a, assume_unique=True)
        # Each stretch between two neighbouring ends belongs to one token of each side: a link.
        ends = np.union1d(ends_a, ends_b)
        in_a, in_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        group_a = np.cumsum(both_a) - both_a
        group_b = np.cumsum(both_b) - both_b
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        one = (size_a == 1) & (size_b == 1)
        link_a, link_b = a[in_a], b[in_b]
        plain = one[group_a[in_a]] & (self.same[link_a] == link_b)
        groups = np.concatenate([[0], np.cumsum(both_a)])[np.cumsum(n_a)]
        links = np.searchsorted(ends, np.concatenate([[0], ends_a])[np.cumsum(n_a)], side="right")
        return {"n_a": n_a, "n_b": n_b, "n_groups": np.diff(groups, prepend=0), "n_links": np.diff(links, prepend=0),
                "a": link_a, "b": link_b, "plain": plain,
                "groups_sha256": self._digests(a, b, both_a, both_b, group_a, group_b, size_a, size_b, n_a + n_b)}

    def _digests(self, a, b, both_a, both_b, group_a, group_b, size_a, size_b, n) -> list[str]:
        """Hash of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        before_a, before_b = np.cumsum(size_a), np.cumsum(size_b) - size_b
        tokens = np.empty(len(a) + len(b), np.int64)
        many_a, many_b = len(self.a.bytes), len(self.b.bytes)
        tokens[np.arange(len(a)) + before_b[group_a]] = a + many_a * both_a
        tokens[np.arange(len(b)) + before_a[group_b]] = b + 2 * many_a + many_b * both_b
        written = self.written.take(pa.array(tokens))
        offsets = np.frombuffer(written.buffers()[1], np.int64)
        text = memoryview(written.buffers()[2] or b"")
        ends = np.cumsum(n)
        return [hashlib.sha256(text[offsets[end - size]:offsets[end] - 1]).hexdigest() if size else ""
                for end, size in zip(ends.tolist(), n.tolist())]


@functools.lru_cache(maxsize=1)
def aligner(name_a: str, name_b: str) -> Aligner:
    """The aligner of this worker for files sent to the executors."""
    return Aligner(SparkFiles.get(name_a), SparkFiles.get(name_b))


def aligned_blocks(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """One row for each megabyte of text or so, see ``BLOCK``.

    ``links`` has a number for each link: the first tokenizer's id if the link is a group
    of its own, else the vocabulary's size plus a place in ``pairs``. ``counts`` says how
    often each pair occurs; ``same`` and ``same_counts`` do so for the former. They come
    once for each task, in its last row.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    bound_batches(docs.sparkSession)
    names = ship(docs.sparkSession, byte_tokenizer), ship(docs.sparkSession, piece_tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(*names)
        size = len(both.a.bytes)
        number = TaskContext.get().partitionId() << 32
        totals = np.zeros(size, np.int64)
        for batch in batches:
            for first, part in slices(batch["text"], BLOCK_BYTES):
                found = both.align(part.to_pylist())
                plain = found["plain"]
                totals += np.bincount(found["a"][plain], minlength=size)
                pairs, places, counts = np.unique(found["a"][~plain] << 32 | found["b"][~plain],
                                                  return_inverse=True, return_counts=True)
                links = found["a"].astype("<u4")
                links[~plain] = size + places
                yield row(number, batch["doc_id"].slice(first, len(part)).to_pylist(), found,
                          zlib.compress(links.tobytes(), 1), pairs, counts)
                number += 1
        some = np.flatnonzero(totals)
        yield row(number, [], {}, None, [], [], some, totals[some])

    def row(number, ids, found, links, pairs, counts, same=(), same_counts=()) -> pa.RecordBatch:
        lists = [ids, *(found.get(c, []) for c in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256"))]
        values = [number, *lists, links, pairs, counts, same, same_counts]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, _TYPES)], _NAMES)

    return docs.mapInArrow(encode, BLOCK)


_LONGS = pa.list_(pa.int64())
_TYPES = [pa.int64(), *[_LONGS] * 5, pa.list_(pa.string()), pa.binary(), _LONGS, _LONGS, pa.list_(pa.int32()), _LONGS]
_NAMES = [field.split()[0] for field in BLOCK.split(", ")]


def token_links(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of each row's text: the links of the whole corpus, and what each text has.

    The first tokenizer is a byte-level BPE file and gets a space before each text; the
    second is a sentencepiece model. The first result is ``a, b, n, best``: how many links
    hold the two ids linked, and whether no other id has more links with ``b``. The second
    is ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``: tokens,
    groups and links of a text, how many of its links are best ones, the sum of ``n`` over
    its links, and a hash of its groups. A text that is null or empty, or whose bytes one
    of the tokenizers changes, has no tokens. Repeated rows count repeatedly; other columns
    are ignored.
    """
    spark = docs.sparkSession
    blocks = stored(aligned_blocks(docs, byte_tokenizer, piece_tokenizer), "token-links")
    tokenizers = Aligner(byte_tokenizer, piece_tokenizer)
    same, size = tokenizers.same, len(tokenizers.a.bytes)
    # At most as many rows as the vocabulary.
    plain = (blocks.select(F.explode(F.arrays_zip("same", "same_counts")).alias("s"))
             .groupBy("s.same").agg(F.sum("s.same_counts").alias("n")).toPandas())
    vector = np.zeros(size, np.int64)
    vector[plain["same"]] = plain["n"]
    some = np.flatnonzero(vector)
    known = spark.createDataFrame(
        pa.table({"pair": some << 32 | same[some], "n": vector[some]}), "pair long, n long")
    mixed = (blocks.select(F.explode(F.arrays_zip("pairs", "counts")).alias("p"))
             .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.counts").alias("n")))
    totals = mixed.unionByName(known).groupBy("pair").agg(F.sum("n").alias("n"))
    b = F.col("pair").bitwiseAND(0xFFFFFFFF)
    most = totals.groupBy(b.alias("b")).agg(F.max("n").alias("most"))  # at most one row for each id
    pairs = stored(totals.withColumn("b", b).join(F.broadcast(most), "b")
                   .select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "token-pairs")

    # What the vector holds is sent to all tasks; for other pairs, each block asks.
    numbers = pairs.join(F.broadcast(known.select("pair")), "pair").toPandas()
    of_same = np.zeros((2, size), np.int64)
    of_same[:, numbers["pair"].to_numpy(np.int64) >> 32] = numbers["n"], numbers["best"]
    shared = spark.sparkContext.broadcast(of_same)
    asked = blocks.select("block", F.explode("pairs").alias("pair"))
    answers = (asked.join(pairs, "pair").groupBy("block")
               .agg(F.sort_array(F.collect_list(F.struct("pair", "n", "best"))).alias("answer"))
               .select("block", F.col("answer.n").alias("n"), F.col("answer.best").alias("best")))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                def column(name: str) -> np.ndarray:
                    values = batch[name][i].values
                    return np.empty(0, np.int64) if values is None else values.to_numpy(zero_copy_only=False)

                n, best = (np.concatenate([known, column(name)]) for known, name in zip(shared.value, ("n", "best")))
                links = np.frombuffer(zlib.decompress(batch["links"][i].as_py()), "<u4")
                each = column("n_links")
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][i].values, *(pa.array(column(c)) for c in ("n_a", "n_b", "n_groups", "n_links")),
                     pa.array(per_text(each, best[links])), pa.array(per_text(each, n[links])),
                     batch["groups_sha256"][i].values],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    kept = blocks.where("links IS NOT NULL").select(
        "block", "doc_ids", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links")
    per_doc = kept.join(answers, "block", "left").mapInArrow(
        finish, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                "groups_sha256 string")
    ids = pairs.select(F.shiftright("pair", 32).cast("int").alias("a"), b.cast("int").alias("b"), "n", "best")
    return ids, per_doc


def document_token_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token links of the ``documents`` table, for the tokenizers in ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_links(spark.read.parquet(f"{base_dir}/documents.parquet"),
                       os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))[1]
