import numpy as np
import pytest

from blockframes.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in vectors], SCHEMA)


def by_comparison(vectors, asks, k):
    out = []
    for i in asks:
        gaps = sorted((float(np.sqrt(((np.float64(v) - vectors[i]) ** 2).sum())), j) for j, v in vectors.items() if j != i)
        out += [(i, rank, j, gap) for rank, (gap, j) in enumerate(gaps[:k], 1)]
    return out


def test_exact_search_matches_comparison_with_all(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 400)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 30)
    draw = np.random.default_rng(0)
    vectors = {k: np.float32(draw.normal(k % 5, 1, 6)) for k in range(1200)}
    vectors |= {2000 + k: np.float32([1, 2, 3, 4, 5, 6]) for k in range(300)}
    rows = [(k, v) for k, v in vectors.items()] + [(5, vectors[5])]
    rows += [(3000, None), (3020, [0] * 6), (3040, [float("nan")] + [1] * 5), (3060, [None] + [1] * 5), (3080, [float("inf")] * 6),
             (None, [1] * 6), (3100, [])]
    both = frame(spark, rows)
    found = neighbours.nearest(both, both.where("vec_id % 20 = 0"), k=7).orderBy("query_id", "rank").collect()
    expected = by_comparison(vectors, [k for k in sorted(vectors) if k % 20 == 0], 7)
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [x[:3] for x in expected]
    assert [r.score for r in found] == pytest.approx([x[3] for x in expected], abs=1e-12)


def test_relaxed_search_finds_most(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(0, 4, (40, 8))
    vectors = {k: np.float32(centres[k % 40] + draw.normal(0, 1, 8)) for k in range(4000)}
    both = frame(spark, vectors.items())
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(both, both.where("vec_id % 100 = 0"), relax=1.5).collect()}
    expected = {(x[0], x[2]) for x in by_comparison(vectors, range(0, 4000, 100), 10)}
    assert len(found & expected) / len(expected) > 0.9


def test_few_or_no_vectors(spark):
    two = frame(spark, [(1, [1, 2]), (2, [1, 3]), (3, [1, 2, 3])])
    assert sorted((r.query_id, r.vec_id, r.score) for r in neighbours.nearest(two, two).collect()) == [(1, 2, 1.0), (2, 1, 1.0)]
    assert neighbours.nearest(frame(spark, []), frame(spark, [])).count() == 0
