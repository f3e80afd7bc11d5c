"""Whitened vectors against a plain eigenvalue decomposition of all rows."""

import numpy as np
import pytest

from dukkan.llm import whitening


def fixed(vectors):
    return np.floor(64 * np.asarray(vectors, float)).astype(np.int64) + 1_000_000


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(12)
    found = rng.standard_normal((300, 9)) * np.geomspace(3, 0.2, 9) + 5
    found[10] = found[11]
    return found


def test_components_match_a_plain_decomposition(spark, vectors):
    odd = [None, [], [1.0, None, *[0.0] * 7], [float("nan")] * 9, [float("inf")] * 9, [1.0] * 4]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [
        (None if i == 0 else 900, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, whitened string").repartition(4)
    model = whitening.learn_whitening(table, 5)
    found = whitening.whiten(table, model)
    got = {r.vec_id: r for r in found.collect()}
    x = fixed(vectors)
    apart = len(x) * x - x.sum(axis=0)
    covariance = (apart / len(x)).T @ (apart / len(x)) / len(x)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    axes = axes * np.sign((axes * model.axes).sum(axis=0))
    want = apart / len(x) @ axes / np.sqrt(values)
    assert set(got) == set(range(300))
    assert np.allclose([got[i].whitened for i in range(300)], want, atol=1e-9)
    assert [got[i].deviation for i in range(300)] == (apart ** 2).sum(axis=1).tolist()
    assert np.allclose(model.values / model.trace, values / np.trace(covariance), rtol=1e-10)
    assert whitening.identity_error(found) < 1e-9


@pytest.mark.parametrize("values", [
    [5.0] * 20 + [1.0] * 20 + [0.0] * 5,  # many equal ones, more than are searched together
    np.geomspace(1, 1e-9, 40), [3.0], [0.0, 0.0]])
def test_no_eigenvalue_is_missed(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))
    matrix = turn * np.asarray(values) @ turn.T
    found, axes = whitening.largest_components((matrix + matrix.T) / 2, 32)
    want = [v for v in sorted(values, reverse=True) if v > 0][:32]
    assert np.allclose(found, want, rtol=1e-5, atol=1e-14)
    assert np.allclose(axes.T @ axes, np.eye(len(want)))


def test_tables_without_usable_or_different_vectors(spark):
    table = spark.createDataFrame([(1, None), (2, [float("nan")])], "vec_id int, embedding array<float>")
    assert whitening.learn_whitening(table) is None
    assert whitening.learn_whitening(table.limit(0)) is None
    same = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "vec_id int, embedding array<float>")
    found = whitening.whiten(same, whitening.learn_whitening(same))
    assert [(list(r.whitened), r.deviation) for r in found.collect()] == [([], 0)] * 2
    assert whitening.identity_error(found) == 0
