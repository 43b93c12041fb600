"""Score texts with a Katz backoff language model learned from the same corpus.

A word that followed its predecessor in training gets its Good-Turing discounted
share of that pair's history. Any other word backs off to its own discounted
frequency, times the history's backoff weight, which makes the probabilities of all
words after that history add up to exactly one. Words never seen in training share
one class, which gets the mass that discounting takes from rare words. A thousandth
of each history is kept back, so that one with only frequent successors can back off.

Neither the words nor the pairs of a large corpus fit into one task, so the tables
of counts and weights are partitioned by a hash of the n-gram. Documents are cut
into blocks. Each block asks the partitions that hold its distinct n-grams, and they
answer in the same order, so tables and blocks only exchange packed arrays. The
partitions then sum up each history's mass, derive its backoff weight, and apply it to
the documents that ask for it. A very frequent word or pair costs one entry for each
block.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.groups import stored
from loadstar.llm.language import held_out
from loadstar.llm.words import hash_words, mix, slices, split_words

#: Text of a block. Larger blocks ask less often for the same n-grams.
BLOCK_BYTES = 8 << 20
#: Counts above this are taken as they are.
DISCOUNTED = 5
#: Tokens whose n-grams meet in one partition of the tables, about.
PARTITION_TOKENS = 3_000_000
#: Added to each word's count in the reference model without history.
ADDED = 0.1
#: Part of each history that is kept for words not seen after it.
RESERVED = 0.001
TEXTS, WORDS, PAIRS, HISTORIES = range(4)
MESSAGE = "to long, kind int, part long, payload binary"
_END = mix(np.array([1], np.uint64))


def _pack(*values) -> bytes:
    """Serialize; arrays go byte by byte position, as most have equal high bytes."""
    planes = [(v.dtype.str, len(v), v.view(np.uint8).reshape(len(v), v.itemsize).T.tobytes())
              if isinstance(v, np.ndarray) else v for v in values]
    return zstandard.ZstdCompressor(level=1).compress(pickle.dumps(planes, protocol=5))


def _unpack(payload: bytes) -> list:
    planes = pickle.loads(zstandard.ZstdDecompressor().decompress(payload))
    return [np.ascontiguousarray(np.frombuffer(v[2], np.uint8).reshape(np.dtype(v[0]).itemsize, v[1]).T)
            .view(v[0]).ravel() if isinstance(v, tuple) else v for v in planes]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens of about 8 MB of text each: places in the block's sorted vocabulary."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for first, part in slices(batch["text"], BLOCK_BYTES):
            counts, codes, vocabulary = split_words(part)
            hashes, places = np.unique(np.concatenate([_END, hash_words(vocabulary)]), return_inverse=True)
            ends = np.cumsum(counts)
            tokens = np.insert(places[1:][codes], ends, places[0]).astype(np.int32)
            learn = batch["learn"].slice(first, len(part)).to_numpy(zero_copy_only=False)
            ids = batch["doc_id"].slice(first, len(part)).to_pylist()
            yield pa.RecordBatch.from_pylist(
                [{"to": number, "kind": TEXTS, "part": len(tokens),
                  "payload": _pack(ids, learn, counts + 1, tokens, hashes)}], _SCHEMA)
            number += 1


_SCHEMA = pa.schema([("to", pa.int64()), ("kind", pa.int32()), ("part", pa.int64()), ("payload", pa.binary())])


class _Block:
    """A block's documents, and its distinct words and pairs in the order of their hashes."""

    def __init__(self, payload: bytes) -> None:
        self.ids, self.learn, self.sizes, self.words, self.hashes = _unpack(payload)
        self.ends = np.cumsum(self.sizes)
        last = self.words[-1]  # every text ends with the end token, which also stands before its first word
        self.before = np.concatenate([[last], self.words[:-1]])
        keys = mix(self.hashes[self.before] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[self.words])
        self.pairs, self.example, self.pair = np.unique(keys, return_index=True, return_inverse=True)

    def learned(self, kind: int) -> np.ndarray:
        """How often each distinct word or pair occurs in texts to learn from."""
        codes, n = (self.words, len(self.hashes)) if kind == WORDS else (self.pair, len(self.pairs))
        return np.bincount(codes[np.repeat(self.learn, self.sizes)], minlength=n).astype(np.uint32)


def _ranges(keys: np.ndarray, bits: int) -> Iterator[tuple[int, int, int]]:
    """Partition, first and end of each run of sorted keys; a partition holds a range of hashes."""
    edges = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).tolist()
    for to, (a, b) in enumerate(zip([0, *edges], [*edges, len(keys)])):
        if b > a:
            yield to, a, b


def _receiver(number: int, bits: int) -> int:
    """Partition that a block's results go to, by a hash: first blocks differ in high bits only."""
    return int(mix(np.array([number], np.uint64))[0]) >> (64 - bits)


def _steps(keys: np.ndarray) -> np.ndarray:
    """Sorted keys as differences, which take fewer bytes; a cumulative sum undoes it."""
    return np.diff(keys, prepend=np.uint64(0))


def _exchange(messages: DataFrame, work: Callable[[int, list[dict]], Iterator[dict]], schema: str,
              arrow_schema: pa.Schema) -> DataFrame:
    """Call ``work`` with each receiver and its messages, in the order of kind and sender."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in range(batch.num_rows):  # not all at once: payloads are large
                message = batch.slice(row, 1).to_pylist()[0]
                if held and message["to"] != held[0]["to"]:
                    yield from answer(held)
                    held = []
                held.append(message)
        if held:
            yield from answer(held)

    def answer(held: list[dict]) -> Iterator[pa.RecordBatch]:
        for row in work(held[0]["to"], held):
            yield pa.RecordBatch.from_pylist(row if isinstance(row, list) else [row], arrow_schema)

    return messages.repartition("to").sortWithinPartitions("to", "kind", "part").mapInArrow(run, schema)


def _totals(bucket: int, held: list[dict]) -> Iterator[dict]:
    """Add up the counts of each n-gram; one asker of each is told to account for it."""
    for kind in (WORDS, PAIRS):
        own = [m for m in held if m["kind"] == kind]
        if not own:
            continue
        asked = [_unpack(m["payload"]) for m in own]
        keys = np.concatenate([np.cumsum(k) for k, _ in asked])
        _, example, places = np.unique(keys, return_index=True, return_inverse=True)
        totals = np.bincount(places, np.concatenate([n for _, n in asked])).astype(np.int64)
        replies = totals[places] << 1
        replies[example] |= 1
        seen = np.bincount(np.minimum(totals, DISCOUNTED + 2), minlength=DISCOUNTED + 3).tolist()
        ends = np.cumsum([len(k) for k, _ in asked])
        for m, a, b in zip(own, [0, *ends[:-1]], ends):
            yield {"to": m["part"], "kind": kind, "part": bucket, "payload": _pack(replies[a:b]),
                   "seen": seen, "total": int(totals.sum())}
            seen = None  # told once for each partition


def _discounts(seen: list[int]) -> np.ndarray:
    """Good-Turing factor for counts from 0 to ``DISCOUNTED + 1`` (and more).

    ``seen[r]`` is the number of n-grams that occur r times. Where these numbers are
    too few for an estimate between 0 and 1, half an occurrence is taken off.
    """
    out = np.ones(DISCOUNTED + 2)
    tail = (DISCOUNTED + 1) * seen[DISCOUNTED + 1] / max(seen[1], 1)
    for r in range(1, DISCOUNTED + 1):
        good = (r + 1) * seen[r + 1] / (r * seen[r]) if seen[r] else 0
        out[r] = (good - tail) / (1 - tail) if tail < 1 else 0
        if not 0 < out[r] < 1:
            out[r] = 1 - 0.5 / r
    return out


class _Model:
    """Counts of counts of words and pairs, and what follows from them."""

    def __init__(self, words: tuple[list[int], int], pairs: tuple[list[int], int]) -> None:
        (seen, self.tokens), (seen_pairs, _) = words, pairs
        self.distinct = sum(seen[1:])
        self.word_factor, self.pair_factor = _discounts(seen), _discounts(seen_pairs)
        taken = sum(r * seen[r] * (1 - self.word_factor[r]) for r in range(1, DISCOUNTED + 1))
        self.over = max(self.tokens, 1) if taken else self.tokens + 1
        self.unseen = (taken or 1) / self.over

    def word(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words without regard to history."""
        known = self.word_factor[np.minimum(counts, DISCOUNTED + 1)] * counts / self.over
        return np.where(counts > 0, known, self.unseen)

    def pair(self, counts: np.ndarray, history: np.ndarray) -> np.ndarray:
        """Discounted share of a pair in its history."""
        factor = self.pair_factor[np.minimum(counts, DISCOUNTED + 1)] * (1 - RESERVED)
        return factor * counts / np.maximum(history, 1)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of each text, learned from those for which ``learn`` holds.

    Takes ``doc_id`` and ``text`` and ignores other columns. Tokens are lower-cased
    words (A-Z only) and one end token for each text, so a null or empty text is a
    lone end token. Returns a row for each row: ``doc_id, held_out, n_tokens,
    n_known`` (tokens seen in training), ``train_tokens, base_score`` (of word
    frequencies with a little added to each) and ``score``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(learn, F.lit(True)).alias("learn"))
    blocks = stored(docs.mapInArrow(_blocks, MESSAGE), "texts")
    tokens = blocks.agg(F.sum("part")).first()[0] or 0
    bits = max(4, math.ceil(math.log2(max(tokens / PARTITION_TOKENS, 1))))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row["payload"])
                for kind, keys in ((WORDS, block.hashes), (PAIRS, block.pairs)):
                    learned = block.learned(kind)
                    for to, a, b in _ranges(keys, bits):
                        yield pa.RecordBatch.from_pylist([{
                            "to": to, "kind": kind, "part": row["to"],
                            "payload": _pack(_steps(keys[a:b]), learned[a:b])}], _SCHEMA)

    counted = stored(_exchange(
        blocks.mapInArrow(ask, MESSAGE), _totals, MESSAGE + ", seen array<long>, total long",
        _SCHEMA.append(pa.field("seen", pa.list_(pa.int64()))).append(pa.field("total", pa.int64()))), "counts")
    told = counted.where("seen is not null").groupBy("kind").agg(
        F.array(*(F.sum(F.col("seen")[r]) for r in range(DISCOUNTED + 3))).alias("seen"), F.sum("total").alias("total"))
    found = {r.kind: (r.seen, r.total) for r in told.collect()}
    none = ([0] * (DISCOUNTED + 3), 0)
    model = _Model(found.get(WORDS, none), found.get(PAIRS, none))
    counted = counted.select("to", "kind", "part", "payload")

    def replies(held: list[dict], kind: int) -> np.ndarray:
        return np.concatenate([_unpack(m["payload"])[0] for m in held if m["kind"] == kind])

    def account(number: int, held: list[dict]) -> Iterator[dict]:
        """Score what is known of each text; tell and ask the partitions about its histories."""
        block, words, pairs = _Block(held[0]["payload"]), replies(held, WORDS) >> 1, replies(held, PAIRS)
        history, word = block.before[block.example], block.words[block.example]
        alone, counts = model.word(words[word]), pairs >> 1
        shares = model.pair(counts, words[history])
        chance = np.log10(np.where(counts > 0, shares, alone))
        base = np.log10((words + ADDED) / (model.tokens + ADDED * (model.distinct + 1)))
        known, low, high = (np.add.reduceat(v, block.ends - block.sizes) for v in (
            (words > 0)[block.words].astype(np.int64), base[block.words], chance[block.pair]))
        yield {"to": _receiver(number, bits), "kind": TEXTS, "part": number,
               "payload": _pack(block.ids, block.learn, block.sizes, known, low, high)}

        own = (pairs & 1 > 0) & (counts > 0)  # each pair counts once, whatever the number of blocks that have it
        mass, others = (np.bincount(history[own], v[own], len(words)) for v in (shares, alone))
        backed = np.flatnonzero(counts[block.pair] == 0)
        text = np.repeat(np.arange(len(block.sizes)), block.sizes)[backed]
        asked, times = np.unique(block.before[backed].astype(np.int64) * len(block.sizes) + text, return_counts=True)
        of, text = np.divmod(asked, len(block.sizes))
        for to, a, b in _ranges(block.hashes, bits):
            i, j = np.searchsorted(of, [a, b])
            yield {"to": to, "kind": HISTORIES, "part": number, "payload": _pack(
                _steps(block.hashes[a:b]), mass[a:b], others[a:b], of[i:j] - a, text[i:j], times[i:j])}

    def weigh(_: int, held: list[dict]) -> Iterator[list[dict]]:
        """Apply the backoff weight of each history to the texts that back off from it."""
        for m in held:
            if m["kind"] == TEXTS:
                ids, learned, *columns = _unpack(m["payload"])
                yield [{"block": m["part"], "place": i, "doc_id": doc, "held_out": not known_text, "n_tokens": n,
                        "n_known": known, "base_score": low, "score": high}
                       for i, (doc, known_text, n, known, low, high) in enumerate(
                           zip(ids, learned.tolist(), *(c.tolist() for c in columns)))]
        told = [(m["part"], _unpack(m["payload"])) for m in held if m["kind"] == HISTORIES]
        if not told:
            return
        _, places = np.unique(np.concatenate([np.cumsum(t[0]) for _, t in told]), return_inverse=True)
        mass, others = (np.bincount(places, np.concatenate([t[k] for _, t in told])) for k in (1, 2))
        weights = np.log10((1 - mass) / np.maximum(1 - others, model.unseen))[places]
        first = 0
        for number, (keys, _, _, of, text, times) in told:
            sums = np.bincount(text, weights[first + of] * times)
            yield [{"block": number, "place": i, "score": sums[i]} for i in np.unique(text).tolist()]
            first += len(keys)

    scored = _exchange(
        _exchange(blocks.union(counted), account, MESSAGE, _SCHEMA), weigh,
        "block long, place long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
        "score double",
        pa.schema([("block", pa.int64()), ("place", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()),
                   ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()),
                   ("score", pa.float64())]))
    whole = [F.max(c).alias(c) for c in ("doc_id", "held_out", "n_tokens", "n_known")]
    return scored.groupBy("block", "place").agg(
        *whole, F.lit(model.tokens).cast("long").alias("train_tokens"), F.max("base_score").alias("base_score"),
        F.sum("score").alias("score")).drop("block", "place")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all of ``documents``; a tenth of them, by a checksum of ``doc_id``, is held out."""
    return score_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), ~held_out(10, 0))
