"""Token counts and files, shards, packing, mixing, and the whole pipeline."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from loadstar.llm import kd_shards, mixing, packing, pretokens, token_counts, token_files, words
from loadstar.session import new_work_dir
from tests.llm.conftest import prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoded(odd_rows):
    tokenizer = Tokenizer.from_file(PATH)
    return [(r[0], r[1] or "", tokenizer.encode(r[1] or "", add_special_tokens=False).ids) for r in odd_rows]


def test_token_counts_match_the_tokenizer(odd_docs, no_docs, encoded):
    got = token_counts.count_tokens(odd_docs, PATH).collect()
    assert sorted(tuple(r) for r in got) == sorted(
        (i, len(t.encode()), len(ids), len(ids) > 2048) for i, t, ids in encoded)
    assert token_counts.count_tokens(no_docs, PATH).count() == 0


def test_a_small_cache_changes_nothing(monkeypatch):
    monkeypatch.setattr(pretokens, "CACHE_ENTRIES", 3)
    chunks = [b"one", b"two", b"three", b"four", b"one", b"five"]
    small = pretokens.ChunkEncoder(PATH)
    assert [small.encode(chunks) for _ in range(3)] == [[small.encode([c])[0] for c in chunks]] * 3


def test_token_files_give_the_ids_back(spark, odd_docs, no_docs, encoded):
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(odd_docs, path, PATH)
    start, want = 0, []
    for i, _, ids in sorted(encoded):
        want.append((i, start, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4").tobytes())))
        start += len(ids) + 1
    assert sorted(tuple(r) for r in token_files.read_index(spark, path).collect()) == want
    some = {r.doc_id: r.ids for r in token_files.read_documents(spark, path, [3, 62]).collect()}
    assert some == {i: [*ids, 1] for i, _, ids in encoded if i in (3, 62)}
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(no_docs, path, PATH)
    assert token_files.read_index(spark, path).count() == 0


def test_shards_are_even_and_numbered(odd_docs, no_docs, odd_rows, monkeypatch):
    monkeypatch.setattr(kd_shards, "NUMBERED", 20)
    docs = odd_docs.where("length(text) < 10000 or text is null")
    dims = {"source": F.crc32(F.col("source").cast("binary")), "length": F.length("text")}
    rows = kd_shards.shard_documents(docs, dims, shards=5).collect()
    assert len(rows) == docs.count()
    total, most = sum(r.size for r in rows), max(r.size for r in rows)
    for shard in range(5):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - total / 5) <= 3 * most
    assert kd_shards.shard_documents(no_docs, dims).count() == 0
    by_size = kd_shards.shard_documents(docs, dims, target_bytes=total // 3 + 1)
    assert by_size.select("shard").distinct().count() == 3


def test_equal_metadata_can_be_cut(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("same text").alias("text"), F.lit(1).alias("d"))
    sizes = [r["count"] for r in kd_shards.shard_documents(docs, {"d": F.col("d")}).groupBy("shard").count().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 2


def test_packing_covers_each_document_once(odd_docs, no_docs):
    length = words.word_count(F.col("text"))
    parts = packing.pack(odd_docs, length, [64, 128, 256]).collect()
    lengths = sorted((r.doc_id, r.n) for r in odd_docs.select("doc_id", length.alias("n")).collect() if r.n)
    covered = {}
    for r in parts:
        covered[r.doc_id] = covered.get(r.doc_id, 0) + r.length
    want = {}
    for i, n in lengths:
        want[i] = want.get(i, 0) + n
    assert covered == want
    bins = {}
    for r in parts:
        bins.setdefault((r.sequence, r.capacity), []).append((r.seq_offset, r.length))
    assert len({s for s, _ in bins}) == len(bins)
    for (_, capacity), inside in bins.items():
        end = 0
        for offset, n in sorted(inside):
            assert offset == end
            end += n
        assert end <= capacity and (capacity == 64 or end > capacity // 2)
    assert packing.pack(no_docs, length).count() == 0


def test_raking_meets_all_targets():
    mass = np.array([40.0, 10, 20, 30])
    codes = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])
    kept = mixing.rake(mass, codes, [np.array([20.0, 20]), np.array([24.0, 16])])
    assert ((kept >= 0) & (kept <= 1)).all()
    assert np.allclose(np.bincount(codes[0], kept * mass), [20, 20], atol=1e-4)
    assert np.allclose(np.bincount(codes[1], kept * mass), [24, 16], atol=1e-4)


def test_mixing_flattens_sources(spark, odd_docs, no_docs):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit("five words in each text").alias("text"), F.lit("en").alias("lang"),
        F.when(F.col("id") % 10 < 8, "large").otherwise("small").alias("source"))
    targets = {"source": {"large": 0.5, "small": 0.5}}
    found = {r["source"]: r["count"] for r in mixing.mix(docs, targets, keep=0.3).groupBy("source").count().collect()}
    assert all(abs(n - 600) < 90 for n in found.values()) and len(found) == 2
    mixed = mixing.mix(odd_docs)
    assert mixed.columns == [*odd_docs.columns, "keep_share"]
    assert 0 < mixed.count() <= odd_docs.count()
    clashing = odd_docs.withColumnsRenamed({"score": "Score", "label": "_source", "n_chars": "_topic"})
    assert sorted(mixing.mix(clashing).collect(), key=str) == sorted(mixed.collect(), key=str)
    assert mixing.mix(no_docs).count() == 0


def test_pipeline_stages(spark, odd_docs, no_docs):
    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        docs = kept.checkpoint()
        if stage is corpus_pipeline.known_languages:
            assert {62, 63, 64, 65}.isdisjoint(r.doc_id for r in docs.collect())
        if stage is corpus_pipeline.one_of_each:
            ids = [r.doc_id for r in docs.collect()]
            assert {60, 61}.isdisjoint(ids) and {0, 1, 2} <= set(ids) and len(ids) == len(set(ids))
    assert corpus_pipeline.sequences(spark, docs, "").count() > 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, "").count() == 0


def test_copies_with_four_fifths_in_common_go(spark):
    text = [f"w{i}" for i in range(400)]
    near = [*text[:360], *(f"v{i}" for i in range(40))]  # 356 of 436 shingles in common: 0.82
    far = [*text[:340], *(f"u{i}" for i in range(60))]  # 336 of 456: 0.74
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([text, near, far])], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()) == [0, 2]


def test_a_text_stays_if_its_id_is_also_on_a_copy(spark):
    a, b = prose(1, 50), prose(2, 50)
    docs = spark.createDataFrame([(3, a), (7, a), (7, b), (None, a)], "doc_id long, text string").coalesce(1)
    kept = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted([a, b])


def test_sequences_are_measured_in_tokens(spark, odd_docs, encoded):
    covered, want = {}, {}
    for r in corpus_pipeline.sequences(spark, odd_docs, "").collect():
        covered[r.doc_id] = covered.get(r.doc_id, 0) + r.length
    for i, _, ids in encoded:
        want[i] = want.get(i, 0) + len(ids) + 1
    assert covered == want


@pytest.mark.parametrize("local_cells", [mixing.LOCAL_CELLS, 1])
def test_each_of_many_sources_keeps_its_target(spark, monkeypatch, local_cells):
    monkeypatch.setattr(mixing, "LOCAL_CELLS", local_cells)
    docs = spark.range(10_000).select(
        F.col("id").alias("doc_id"), F.lit("five words in each text").alias("text"), F.lit("en").alias("lang"),
        (F.col("id") % 100).cast("string").alias("source"))
    targets = {"source": {str(i): (1 + i % 2) / 150 for i in range(100)}}
    shares = {int(r.source): r.keep_share for r in mixing.mix(docs, targets, keep=0.3).collect()}
    assert len(shares) == 100
    assert all(abs(share - 0.2 * (1 + i % 2)) < 1e-6 for i, share in shares.items())


def test_mixing_weighs_tokens(spark):
    texts = {"en": "the house and the water", "zh": "我们今天在这里学习新的语言和文化"}
    docs = spark.createDataFrame([(i, texts[lang], lang, "s") for i, lang in enumerate(["en", "zh"] * 200)],
                                 "doc_id long, text string, lang string, source string")
    tokenizer = Tokenizer.from_file(PATH)
    sizes = {lang: len(tokenizer.encode(text, add_special_tokens=False).ids) + 1 for lang, text in texts.items()}
    assert sizes["zh"] > 1.5 * sizes["en"]
    shares = {r.lang: r.keep_share for r in mixing.mix(docs, {"lang": {"en": 0.5, "zh": 0.5}}, keep=0.2).collect()}
    assert all(abs(share - 0.1 * sum(sizes.values()) / sizes[lang]) < 1e-6 for lang, share in shares.items())
    assert len(shares) == 2


def test_topics(spark):
    # Made-up texts.
    texts = {"Under this licence": "legal", "no WARRANTY given": "legal", "CopyRight 2020": "legal",
             "licensee": "prose", "meet @ noon": "prose", "write to someone@example.org": "contact",
             "a | b": "prose", "x | y | z": "table", "HTTPS://example.org": "web", "<br>": "web",
             "http is a protocol": "prose", "": "prose", None: "prose"}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.topic for r in docs.select("text", mixing.topic(F.col("text")).alias("topic")).collect()} == texts


def test_documents_without_language_labels_stay(spark):
    texts = ["plain words", "これは文です", "12 34 ...", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_languages(spark, docs, "").collect()) == [0, 1]
