import math
import re
from collections import Counter

import pytest

from blockframes.llm import search

from .rows import documents, odd_rows, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return Counter(WORD.findall((text or "").translate(CAPITALS)))


def by_scoring_all(docs, items, k):
    docs = [(i, words(t)) for i, t in docs if i is not None and words(t)]
    n, total = len(docs), sum(c.total() for _, c in docs)
    having = Counter(w for _, c in docs for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in docs:
            norm = 75 + 25 * c.total() * n // total
            scores.append((-sum(q * math.floor(1000 * math.log((2 * n + 2) / (2 * having[w] + 1)))
                                * (1_000_000_000 * c[w] // (1000 * c[w] + 12 * norm)) for w, q in words(text).items() if c[w]), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return sorted(out)


def queries(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "item_id int, text string, doc_id string")


@pytest.mark.parametrize("short, step, index, block", [(1 / 16, 4096, 4_000_000, 8 << 20), (0.3, 16, 900, 400), (0, 50, 5000, 8 << 20), (9, 8, 100, 1000)])
def test_matches_scoring_every_document(spark, monkeypatch, short, step, index, block):
    for name, value in dict(SHORT=short, STEP=step, INDEX_WORDS=index, BLOCK_BYTES=block, PIECE=50).items():
        monkeypatch.setattr(search, name, value)
    rows = [(k + 100, prose(k, 1 + k * 7 % 60) + (" rare" if k % 50 == 0 else "")) for k in range(400)]
    rows += [(k + 1000, prose(5, 30)) for k in range(30)] + odd_rows()
    items = [(k, prose(k * 3, 1 + k % 12)) for k in range(12)] + [(50, "RARE, rare: ba"), (51, prose(5, 30)), (52, "É ñ 한국어"), (53, "unknown"), (54, ""), (55, None)]
    found = search.search(documents(spark, rows).repartition(5), queries(spark, items + [(None, "word"), (1, prose(3, 2))]), k=7)
    assert sorted(map(tuple, found.collect())) == by_scoring_all(rows, items, 7)


def test_empty_tables(spark):
    assert search.search(documents(spark, []), queries(spark, [(1, "ba")])).count() == 0
    assert search.search(documents(spark, odd_rows()), queries(spark, [])).count() == 0
    assert search.search(documents(spark, [(1, None)]), queries(spark, [(1, "")])).count() == 0
