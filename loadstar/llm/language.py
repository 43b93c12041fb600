"""Language identification by rank-order n-gram profiles.

A profile lists a language's most frequent character n-grams, most frequent first.
A text gets the language whose profile is closest to its own list: for each of the
text's n-grams, the distance grows by the number of places it is out of place, or by
the most possible if the profile lacks it.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.groups import free_name, stored
from loadstar.llm.words import bound_batches

#: Places in a profile, and the longest n-gram.
PLACES, LONGEST = 400, 3
#: About so many documents of each language are learned from, whatever the input's size.
SAMPLE_DOCS = 4_000
#: Characters counted at a time, to bound memory for very long texts.
CHUNK = 1 << 20
UNKNOWN = "und"


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of each letter or mark; 0 for all other characters."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if unicodedata.category(char)[0] in "LM":
            table[code] = ord(char.lower()[0])
    return table


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text as packed code points, with their counts.

    Case is ignored; whatever isn't a letter separates words, and a separator counts
    as a character of the n-grams around it.
    """
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint64)
    codes = codes[np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)])]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for first in range(0, max(len(codes) - 1, 1), CHUNK):
        part = codes[first:first + CHUNK + LONGEST - 1]
        packed = []
        run = np.zeros(len(part), np.uint64)
        for n in range(1, LONGEST + 1):
            run = (run[:len(part) - n + 1] << np.uint64(21)) | part[n - 1:]
            own = run[:CHUNK]
            if n == 1:
                own = own[own > 0]
            elif n == LONGEST:
                own = own[part[1:1 + len(own)] > 0]  # not the end of one word and the start of the next
            packed.append(own)
        found.append(np.unique(np.concatenate(packed), return_counts=True))
    if len(found) == 1:
        return found[0]
    keys, places = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
    return keys, np.bincount(places, np.concatenate([n for _, n in found])).astype(np.int64)


def _ranked(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams first; ties in the order of their code points."""
    return keys[np.argsort(-counts, kind="stable")[:PLACES]]


@dataclass(frozen=True)
class Profiles:
    """Known n-grams, and each language's place for each of them."""

    languages: tuple[str, ...]
    keys: np.ndarray
    places: np.ndarray

    def classify(self, text: str | None) -> tuple[str, float]:
        """The closest language, and a score from 0 (nothing in common) to 1 (same order)."""
        keys, counts = grams(text or "")
        if not len(self.keys) or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        own = _ranked(keys, counts)
        at = np.minimum(np.searchsorted(self.keys, own), len(self.keys) - 1)
        places = np.where(self.keys[at] == own, self.places[:, at], PLACES)
        away = np.where(places < PLACES, np.abs(places - np.arange(len(own))), PLACES).sum(axis=1)
        best = int(away.argmin())
        return self.languages[best], float(1 - away[best] / (PLACES * len(own)))


def learn_profiles(labelled: DataFrame) -> Profiles:
    """Profiles from ``doc_id, text, lang``, rows with null text or language left out.

    Learns from all rows up to about :data:`SAMPLE_DOCS` for each language, and from
    an even sample of about that size beyond it, chosen by a hash of ``doc_id``.
    """
    bound_batches(labelled.sparkSession)
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Profiles((), np.empty(0, np.uint64), np.empty((0, 0)))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_DOCS / n))))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list] = {}
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                by_lang.setdefault(lang, []).append(grams(text))
            for lang, found in by_lang.items():
                keys, places = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
                counts = np.bincount(places, np.concatenate([n for _, n in found])).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)],
                    ["lang", "gram", "n"])

    counted = stored(sample.mapInArrow(count, "lang string, gram long, n long")
                     .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language-grams")
    languages = tuple(sorted(sizes))
    lists = []
    for lang in languages:
        top = counted.where(F.col("lang") == lang).orderBy(F.desc("n"), "gram").limit(PLACES).collect()
        lists.append(np.array([r.gram for r in top], np.int64).view(np.uint64))
    keys = np.unique(np.concatenate(lists))
    places = np.full((len(languages), len(keys)), PLACES)
    for row, own in zip(places, lists):
        row[np.searchsorted(keys, own)] = np.arange(len(own))
    return Profiles(languages, keys, places)


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score``, from ``text`` alone.

    A text that is null or has no letter gets ``und`` and score 0, and so does every
    text if nothing was learned. The closest languages tie in favour of the first by
    name. Columns of the same names are replaced.
    """
    bound_batches(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.classify(t) for t in texts], columns=["lang_pred", "score"])

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    found = free_name("_found", kept)
    return (docs.select(*kept, classify(F.col("text").cast("string")).alias(found))
            .select(*kept, f"{found}.lang_pred", f"{found}.score"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every text in ``documents``, learned from two thirds of them.

    ``held_out`` marks the third that nothing was learned from, by a checksum of
    ``doc_id``.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    profiles = learn_profiles(docs.where(~held_out(3, 1)))
    return identify(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of several equal folds by ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
