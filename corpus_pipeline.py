"""Turn a table of raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. The result of one is written as
Parquet and read again as the next one's ``docs``. All but the last return the columns
that they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.groups import stored
from loadstar.llm.language import UNKNOWN, identify, learn_profiles
from loadstar.llm.mixing import mix
from loadstar.llm.near_dups import near_duplicates
from loadstar.llm.packing import pack_texts
from loadstar.llm.token_counts import default_tokenizer

#: A text that has less in common with every learned language is rejected. Prose in a
#: learned language scores 0.4 and more.
LEAST_SCORE = 0.2
#: Documents that share at least this percentage of their shingles count as copies.
ALIKE = 80


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents without letters, or unlike any language that the labels name.

    If no label names a language, only documents without letters are rejected.
    """
    profiles = learn_profiles(docs)
    if not len(profiles.keys):
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(docs, profiles)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Where ids are null or repeat, they can't tell texts apart, so rows are numbered first.
    """
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        copies = near_duplicates(docs, ALIKE).where(~F.col("kept")).select("doc_id")
        return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "corpus")
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), ALIKE)
    first = (found.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc.doc_id"), "row")
             .groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def balanced(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that frequent sources, languages and topics weigh less."""
    return mix(docs).select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document goes in the training sequences, measured in tokens."""
    return pack_texts(docs, default_tokenizer())


STAGES = [
    ("known languages", known_languages),
    ("one of each", one_of_each),
    ("balanced", balanced),
    ("sequences", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
