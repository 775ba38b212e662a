import random
from collections import Counter

import numpy as np
import pytest

from blockframes.llm import near_duplicates as nd

from .rows import documents, odd_rows, prose


def shingles(text, words):
    found = (text or "").encode().lower().split()
    return {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()


def groups(rows, words, percent):
    """The smallest id of each row's group, from all pairs."""
    sets = [shingles(text, words) for _, text in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                label = [label[i] if x == label[j] else x for x in label]
    ids = [min((rows[k][0] for k in range(len(rows)) if label[k] == x and rows[k][0] is not None), default=None) for x in label]
    return [(row[0], len(s), head) for row, s, head in zip(rows, sets, ids)]


def edited(text, changes, seed):
    words, draw = text.split(), random.Random(seed)
    for _ in range(changes):
        words[draw.randrange(len(words))] = "changed"
    return " ".join(words)


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_groups_match_all_pairs(spark, words, percent):
    base = prose(10, 150)
    rows = odd_rows() + [(100 + k, edited(base, k % 9, k)) for k in range(60)] + [(200 + k, base) for k in range(5)]
    found = nd.near_duplicate_groups(documents(spark, rows), words, percent).collect()
    key = lambda x: tuple((v is not None, v) for v in x)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=key) == sorted(groups(rows, words, percent), key=key)


def test_one_document_of_each_group_stays_with_all_columns(spark):
    rows = [(3, prose(1, 50)), (1, prose(1, 50)), (1, prose(1, 50)), (2, prose(2, 50)), (4, ""), (5, None), (None, prose(3, 50)), (None, prose(1, 50))]
    kept = nd.drop_near_duplicates(documents(spark, rows))
    assert kept.columns == documents(spark, rows).columns
    assert {(r.doc_id, r.row, r.chosen) for r in kept.collect()} == {(k, f"row {k}", 7) for k in (1, 2, 4, 5, None)}


def test_every_row_without_words_stays(spark):
    rows = [(None, None)] * 3 + [(1, " \n")] * 2 + [(None, "")] * 2 + [(2, prose(1, 50))] * 2
    kept = [(r.doc_id, r.text) for r in nd.drop_near_duplicates(documents(spark, rows)).collect()]
    assert Counter(kept) == Counter(rows[:-1])


def test_empty_table(spark):
    assert nd.near_duplicate_groups(documents(spark, [])).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    draw = np.random.default_rng(0)
    for n in (24, 96, 168):
        matches = draw.binomial(n, 0.85, 100_000)
        assert (matches < nd.least_matches(n, 85, 1e-5)).mean() < 1e-3
    assert nd.least_matches(168, 85, 1e-5) > 168 * 0.65
