from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from blockframes.llm import mixing

from .rows import documents, odd_rows, prose


def filled(sizes, weights, share, most):
    """Targets by repeated sharing: cap whoever is above, share the rest again."""
    names = sorted(sizes, key=lambda x: (x is None, x))
    weight = {n: weights[k % len(weights)] for k, n in enumerate(names)}
    capped = set()
    while True:
        rest = share * sum(sizes.values()) - sum(most * sizes[n] for n in capped)
        total = sum(weight[n] for n in names if n not in capped)
        target = {n: most * sizes[n] if n in capped else rest * weight[n] / total for n in names}
        above = {n for n in names if target[n] > most * sizes[n] * (1 + 1e-12)}
        if not above:
            return target
        capped |= above


def test_targets_are_met_within_one_document(spark):
    rows = [(k, prose(k, 1 + k * 7 % 90), source) for source, n in (("b", 400), ("a", 60), (None, 150), ("c", 9), ("d", 80))
            for k in range(n)]
    rows += [(7, "same words here", "b")] * 200
    found = mixing.copies(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 2
    expected = filled(sizes, (5, 2, 1), 1.5, 2)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    for source, words in taken.items():
        assert abs(words - expected[source]) <= 91


def test_copies_follow_their_probability(spark):
    # Long and short documents alike: over many documents each kind is taken 0.75 times on average.
    rows = [(k, prose(k, 40 if k % 2 else 4), "ab"[k % 4 // 2]) for k in range(4000)]
    found = mixing.copies(documents(spark, rows), weights=(1,), share=0.75).collect()
    for size in (4, 40):
        of_size = [r.copies for r in found if r.size == size]
        assert sum(of_size) / len(of_size) == pytest.approx(0.75, abs=0.03)


def test_rows_are_repeated_whole_and_reruns_agree(spark):
    docs = documents(spark, [(*r, "x") for r in odd_rows()])
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    first = Counter(map(tuple, mixed.collect()))
    assert first == Counter(map(tuple, mixing.mix_sources(docs.repartition(3)).collect()))
    assert set(first) <= set(map(tuple, docs.collect())) and max(first.values()) <= 4


def test_equal_texts_keep_their_other_columns(spark):
    docs = documents(spark, [(1, "same words here")] * 5 + [(None, None)] * 4).withColumn("lang", F.monotonically_increasing_id().cast("string"))
    docs = spark.createDataFrame(docs.collect(), docs.schema)
    assert Counter(mixing.mix_sources(docs, weights=(1,), share=1).collect()) == Counter(docs.collect())
    taken = Counter(r.lang for r in mixing.mix_sources(docs.where("doc_id = 1"), weights=(1,), share=1.4).collect())
    assert len(taken) == 5 and max(taken.values()) == 2 and 6 <= sum(taken.values()) <= 8


def test_empty_table(spark):
    assert mixing.mix_sources(documents(spark, [])).count() == 0
    assert mixing.copies(documents(spark, [(1, ""), (2, None)])).count() == 2
