import numpy as np
import pytest

from blockframes.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, v string, n int"


def frame(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x", 1) for i, v in rows], SCHEMA)


@pytest.mark.parametrize("size, rank", [(1, 1), (2, 2), (9, 4), (40, 40)])
def test_eigenvectors_of_a_scatter_matrix(size, rank):
    draw = np.random.default_rng(size)
    x = draw.normal(size=(200, rank)) @ (draw.normal(size=(rank, size)) * np.logspace(0, -4, size))
    scatter = x.T @ x
    values, vectors = whitening.principal(scatter)
    assert len(values) == rank
    assert values == pytest.approx(np.linalg.eigvalsh(scatter)[::-1][:rank], rel=1e-6)
    assert np.abs(vectors.T @ vectors - np.eye(rank)).max() < 1e-10
    assert np.abs(scatter @ vectors - vectors * values).max() < 1e-10 * values[0]


def test_components_match_a_direct_decomposition(spark):
    draw = np.random.default_rng(3)
    vectors = np.float32(draw.normal(size=(700, 12)) @ draw.normal(size=(12, 12)))
    rows = [*enumerate(vectors), (0, vectors[0])]
    odd = [(900, None), (901, []), (902, [None] * 12), (903, [float("nan")] * 12), (904, [float("inf")] * 12), (905, [1, 2])]
    found = whitening.whiten(frame(spark, rows + odd).repartition(7)).toPandas()
    x = np.floor(1024 * np.float64([v for _, v in rows])).astype(int) + 100_000
    n, total = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    expected = (x - total / n) @ directions[:, :8] / np.sqrt(values[:8])
    assert len(found) == 8 * n and set(found.n) == {n} and found.identity_error.max() < 1e-9
    first = found.drop_duplicates(["vec_id", "component"]).sort_values(["vec_id", "component"])
    got = first.whitened.to_numpy().reshape(-1, 8)
    assert np.abs(got * np.sign((got * expected[:-1]).sum(axis=0)) - expected[:-1]).max() < 1e-8
    assert first.deviation.tolist() == np.repeat(((n * x - total) ** 2).sum(axis=1)[:-1], 8).tolist()
    assert first.explained.to_numpy()[:8] == pytest.approx(values[:8] / values.sum(), rel=1e-9)


def test_tables_without_variation(spark):
    assert whitening.whiten(frame(spark, [])).count() == 0
    assert whitening.whiten(frame(spark, [(1, [1, 2]), (2, [1, 2])])).count() == 0
    line = whitening.whiten(frame(spark, [(1, [1, 2]), (2, [1, 4]), (3, [1, 6])])).orderBy("vec_id").collect()
    assert [r.component for r in line] == [1, 1, 1]
    assert abs(line[0].whitened) == pytest.approx(1.5 ** 0.5) and line[1].whitened == pytest.approx(0)


def test_deviations_beyond_64_bits_are_null(spark):
    wide = whitening.whiten(frame(spark, [(1, [2.0 ** 30, 0]), (2, [-2.0 ** 30, 1]), (3, [0, 2])])).collect()
    assert {r.deviation is None for r in wide if r.vec_id < 3} == {True}
    assert max(abs(r.whitened) for r in wide) < 2
