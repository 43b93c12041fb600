"""Links between the tokens of two tokenizers, against a plain comparison of byte ranges."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from loadstar.llm import token_links


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def spans(tokens):
    end, out = 0, []
    for i, raw in tokens:
        out.append((end, end + len(raw), i, raw))
        end += len(raw)
    return out


def plain_links(rows, paths):
    first = Tokenizer.from_file(paths[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    byte_of = token_links.printable_bytes()
    texts = []
    for _, text, *_ in rows:
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i)))
             for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = []
        for i in second.encode(text or ""):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = (" " + text).encode() if text else None
        if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            texts.append((0, 0, [], []))
            continue
        a, b = spans(a), spans(b)
        links, j = [], 0
        for start, end, i, _ in a:
            while b[j][1] <= start:
                j += 1
            k = j
            while k < len(b) and b[k][0] < end:
                links.append((i, b[k][2]))
                k += 1
        ends = sorted({x[1] for x in a} & {x[1] for x in b})
        groups, p, q = [], 0, 0
        for end in ends:
            left, right = [], []
            while p < len(a) and a[p][1] <= end:
                left.append(str(a[p][2]))
                p += 1
            while q < len(b) and b[q][1] <= end:
                right.append(str(b[q][2]))
                q += 1
            groups.append(f"{','.join(left)}|{','.join(right)}")
        texts.append((len(a), len(b), groups, links))
    counts = Counter(link for *_, links in texts for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return counts, sorted(
        (row[0], n_a, n_b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links),
         sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for row, (n_a, n_b, groups, links) in zip(rows, texts))


def test_links_match_byte_ranges(spark, odd_rows, odd_docs, paths):
    extra = [(500, "\x00 a ▁b  <s></s> \t", *odd_rows[0][2:]), (501, "aaaaaaaaaaaa\n\n\n", *odd_rows[0][2:]),
             (502, "中文 — ＡＢ ﬁ ", *odd_rows[0][2:])]
    rows = [*odd_rows, *extra]
    ids, per_doc = token_links.token_links(spark.createDataFrame(rows, odd_docs.schema), *paths)
    counts, want = plain_links(rows, paths)
    assert sorted(map(tuple, per_doc.collect())) == want
    assert {(r.a, r.b): r.n for r in ids.collect()} == counts


def test_links_of_the_documents_table(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    folder = os.environ["TOKENIZER_DIR"]
    want = plain_links(rows, [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")])[1]
    assert sorted(map(tuple, token_links.document_token_links(spark, sf0001).collect())) == want


def test_links_of_nothing(no_docs, paths):
    ids, per_doc = token_links.token_links(no_docs, *paths)
    assert ids.count() == per_doc.count() == 0
