"""Lines that documents share, against brute force on made-up texts."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from loadstar.llm import line_dups
from tests.llm.conftest import SCHEMA


def clean(rows, min_docs, min_chars, keep_first):
    """``doc_id, text`` to kept text, number of lines and number of dropped lines."""
    docs = {(r[0], r[1] or "") for r in rows}
    places = defaultdict(list)
    for doc in docs:
        for n, line in enumerate(doc[1].split("\n")):
            key = re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c"))
            if len(key) >= min_chars:
                places[key].append((*doc, n))
    gone = set()
    for found in places.values():
        if len({p[:2] for p in found}) >= min_docs:
            found.sort(key=lambda p: (p[0], p[2]))
            gone.update(found[keep_first:])
    out = {}
    for doc in docs:
        lines = doc[1].split("\n")
        kept = [x for n, x in enumerate(lines) if (*doc, n) not in gone]
        out[doc] = "\n".join(kept), len(lines), len(lines) - len(kept)
    return out


@pytest.fixture(scope="module")
def lined_rows(odd_rows):
    rng = random.Random(4)
    common = [f"Made-up notice {i}" for i in range(12)] + ["é", "ÉA", ""]
    rows = list(odd_rows)
    for i in range(300):
        lines = [rng.choice(["", "  ", "\t"]) + rng.choice([str.upper, str])(common[min(rng.randrange(40), 14)])
                 + rng.choice(["", "\r"]) for _ in range(rng.randrange(1, 12))]
        lines += ["In every text "] + [f"only {i}"] * rng.randrange(3)
        rows.append((1000 + i, "\n".join(lines), *odd_rows[0][2:]))
    return rows


@pytest.mark.parametrize("min_docs,min_chars,keep_first", [(10, 1, False), (2, 3, True), (1, 1, True)])
@pytest.mark.parametrize("ranges", ["3", "40"])
def test_kept_lines_match_brute_force(spark, lined_rows, min_docs, min_chars, keep_first, ranges):
    """Also if a frequent line goes over several ranges."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs = spark.createDataFrame(lined_rows, SCHEMA)
        got = line_dups.without_repeated_lines(docs, min_docs, min_chars, keep_first).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = clean(lined_rows, min_docs, min_chars, keep_first)
    assert sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got) == \
        sorted((r[0], *want[r[0], r[1] or ""]) for r in lined_rows)


def test_lines_of_nothing(no_docs):
    assert line_dups.without_repeated_lines(no_docs).count() == 0


def test_table_digests(spark, sf0001):
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256)
           for r in line_dups.shared_lines_removed(spark, sf0001).collect()}
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    want = {doc[0]: (n, gone, hashlib.sha256(text.encode()).hexdigest())
            for doc, (text, n, gone) in clean(rows, 10, 1, False).items()}
    assert got == want and any(gone for _, gone, _ in want.values())
