"""Near-duplicate documents and vectors, and top-k search, against brute force."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadstar.llm import groups, near_dups, top_k, vector_dups
from tests.llm.conftest import SCHEMA, prose


def roots(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


@pytest.mark.parametrize("limits,percent", [((4000, 4_000_000), 85), ((10, 2_000), 85), ((4000, 4_000_000), 80)])
def test_near_duplicates_match_brute_force(spark, odd_rows, monkeypatch, limits, percent):
    """Also when groups are so large that they are cut into tiles."""
    monkeypatch.setattr(near_dups, "TILE_MEMBERS", limits[0])
    monkeypatch.setattr(near_dups, "TILE_SHINGLES", limits[1])
    rng, base = random.Random(5), prose(500, 150).split()
    rows = list(odd_rows)
    for i in range(60):  # variants of one text, alike to very different degrees
        words = list(base)
        for _ in range(rng.randrange(8)):
            words[rng.randrange(len(words))] = f"other{rng.randrange(9)}"
        rows.append((1000 + i, " ".join(words), *rows[0][2:]))
    got = {r.doc_id: r for r in near_dups.near_duplicates(spark.createDataFrame(rows, SCHEMA), percent).collect()}
    sets = {r[0]: shingles(r[1]) for r in rows}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = roots(ids, links)
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in ids}


def test_near_duplicates_of_nothing(no_docs):
    assert near_dups.near_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in groups.components(edges).collect()}
    assert found == {i: 0 for i in range(1, 101)} | {201: 200}


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    centre = rng.standard_normal((6, 16))
    rows = [(i, [float(x) for x in centre[i % 6] + rng.standard_normal(16) * 0.12 * (i % 4)], i % 2) for i in range(120)]
    rows += [(200 + i, rows[8][1], 0) for i in range(5)]
    return rows + [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, [None] * 16, 0),
                   (304, rows[8][1], None), (305, [1.0, 2.0], 0), (306, [], 0), (307, [-x for x in rows[8][1]], 0)]


@pytest.mark.parametrize("members", [4000, 8])
def test_near_vectors_match_brute_force(spark, vectors, monkeypatch, members):
    monkeypatch.setattr(vector_dups, "TILE_MEMBERS", members)
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int").withColumn("id", F.lit(1))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dups.near_vectors(frame).collect()}
    whole = {i: np.array(v) / np.linalg.norm(v) for i, v, label in vectors
             if v and None not in v and np.isfinite(v).all() and any(v) and label is not None}
    label = {i: x for i, _, x in vectors}
    links = [(a, b) for a in whole for b in whole
             if a != b and label[a] == label[b] and len(whole[a]) == len(whole[b]) and whole[a] @ whole[b] >= 0.98]
    assert len(links) > 50
    want = roots(label, links)
    assert got == {i: (sum(a == i for a, _ in links), want[i], want[i] == i) for i in label}
    assert vector_dups.near_vectors(frame.limit(0)).count() == 0


@pytest.mark.parametrize("rows", [20_000, 30])
def test_top_k_matches_brute_force(spark, monkeypatch, rows):
    monkeypatch.setattr(top_k, "SHARD_ROWS", rows)
    monkeypatch.setattr(top_k, "QUERY_ROWS", rows // 5)
    rng = np.random.default_rng(4)
    values = rng.integers(-3, 4, (150, 12))  # few values, so that scores tie
    data = [(i, v.tolist()) for i, v in enumerate(values)] + [(500, None), (510, [0] * 12), (520, [1, 2])]
    got = top_k.top_k(spark.createDataFrame(data, "vec_id long, terms array<long>"), F.col("vec_id") % 10 == 0, k=7)
    full = {i: np.array(v + [0] * (12 - len(v))) for i, v in data if v is not None}
    want = [(q, n + 1, i, -low) for q in full if q % 10 == 0
            for n, (low, i) in enumerate(sorted((-int(full[q] @ v), i) for i, v in full.items() if i != q)[:7])]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert top_k.top_k(spark.createDataFrame([], "vec_id long, terms array<long>"), F.lit(True)).count() == 0
