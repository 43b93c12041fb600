"""Language identification and language-model scores."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from loadstar.llm import backoff_lm, language
from tests.llm.conftest import SCHEMA, prose


def test_language_of_unseen_texts(spark, odd_docs):
    profiles = language.learn_profiles(odd_docs)
    new = [(i, prose(1000 + i, 30, lang), None, None, None, None, None) for i, lang in enumerate(["en", "de"] * 20)]
    found = language.identify(spark.createDataFrame(new, SCHEMA), profiles).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "de"] * 20
    assert all(0 < r.score <= 1 for r in found)


def test_language_of_odd_texts(odd_docs, no_docs, odd_rows):
    profiles = language.learn_profiles(odd_docs)
    found = language.identify(odd_docs, profiles)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "label", "lang_pred", "score"]
    rows = found.collect()
    assert len(rows) == len(odd_rows)
    for r in rows:
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, r.text or "")))
    assert language.identify(no_docs, profiles).count() == 0
    unlearned = language.identify(odd_docs, language.learn_profiles(no_docs))
    assert {(r.lang_pred, r.score) for r in unlearned.collect()} == {("und", 0.0)}


def test_long_texts_are_counted_whole(monkeypatch):
    text = prose(3, 400)
    whole = language.grams(text)
    monkeypatch.setattr(language, "CHUNK", 100)
    for a, b in zip(whole, language.grams(text)):
        assert a.tolist() == b.tolist()


def test_scores_match_plain_katz(spark, odd_docs, odd_rows):
    got = {r.doc_id: r for r in backoff_lm.score_texts(odd_docs, F.col("doc_id") % 4 != 0).collect()}
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None])
             for i, t, *_ in odd_rows]
    learned = [t for i, t in texts if i % 4]
    words = Counter(w for t in learned for w in t)
    pairs = Counter(p for t in learned for p in zip([None, *t], t))
    total = words.total()

    def seen(counts):
        by_count = Counter(min(n, backoff_lm.DISCOUNTED + 2) for n in counts.values())
        return [by_count[r] for r in range(backoff_lm.DISCOUNTED + 3)]

    model = backoff_lm._Model((seen(words), total), (seen(pairs), total))
    alone = lambda w: float(model.word(np.array([words[w]]))[0])
    share = lambda h, w: float(model.pair(np.array([pairs[h, w]]), np.array([words[h]]))[0])
    mass, others = defaultdict(float), defaultdict(float)
    for h, w in pairs:
        mass[h] += share(h, w)
        others[h] += alone(w)

    def chance(h, w):
        return share(h, w) if pairs[h, w] else (1 - mass[h]) / (1 - others[h]) * alone(w)

    for h in [*list(words)[:20], "never seen"]:
        assert math.isclose(sum(chance(h, w) for w in words) + chance(h, "never seen"), 1, abs_tol=1e-9)
    for i, t in texts:
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            i % 4 == 0, len(t), sum(w in words for w in t), total)
        assert math.isclose(r.score, sum(math.log10(chance(h, w)) for h, w in zip([None, *t], t)), abs_tol=1e-6)
        assert math.isclose(r.base_score, sum(
            math.log10((words[w] + 0.1) / (total + 0.1 * (len(words) + 1))) for w in t), abs_tol=1e-6)


def test_scores_without_texts_to_learn_from(odd_docs, no_docs, odd_rows):
    assert backoff_lm.score_texts(no_docs, F.lit(True)).count() == 0
    rows = backoff_lm.score_texts(odd_docs, F.lit(False)).collect()
    assert len(rows) == len(odd_rows)
    assert all(r.n_known == 0 and r.train_tokens == 0 and math.isfinite(r.score) for r in rows)


def test_first_blocks_of_partitions_spread_over_receivers():
    receivers = [backoff_lm._receiver(partition << 32, 4) for partition in range(1600)]
    assert set(receivers) == set(range(16)) and max(map(receivers.count, range(16))) < 200
