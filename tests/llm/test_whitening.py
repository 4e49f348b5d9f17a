import math

import numpy as np
import pytest

from foodlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, deviation string"


def rows(n=300, size=7, seed=3):
    """Invented vectors: some repeated, some broken, one dimension that never changes."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.2, (n, size)) @ rng.normal(0, 1, (size, size))
    vectors[:, 2] = 0.25
    vectors[n // 2:n // 2 + 90] = vectors[0]
    found = [(k, [float(c) for c in v], "mine") for k, v in enumerate(vectors)]
    return found + [(n, None, None), (n + 1, [None] + [0.1] * (size - 1), None), (n + 2, [math.nan] * size, None),
                    (n + 3, [math.inf] * size, None), (None, [0.5] * size, None), (n + 4, [0.25, 0.5], None)]


def integer(vector, size=7):
    return np.pad(np.floor(256 * np.array(vector, np.float32).astype(float)).astype(int), (0, size - len(vector)))


def test_equal_to_a_plain_decomposition(spark):
    given = rows()
    whole = [(k, v) for k, v, _ in given if v and None not in v and all(map(math.isfinite, v))]
    x = np.array([integer(v) for _, v in whole])
    distinct = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    frame = spark.createDataFrame(given, SCHEMA).repartition(5)
    fitted = whitening.fit(frame, components=4)
    assert (fitted.n, list(fitted.sums)) == (len(distinct), list(distinct.sum(0)))
    np.testing.assert_allclose(fitted.variances, values[::-1][:4])
    np.testing.assert_allclose(fitted.explained, values[::-1][:4] / values.sum())
    assert fitted.identity_error < 1e-9
    got = {r["vec_id"]: r for r in whitening.whiten(frame, fitted).collect()}
    expected = (x - distinct.mean(0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    signs = np.sign((fitted.directions * directions[:, ::-1][:, :4]).sum(0))
    assert got.keys() == {k for k, _ in whole}
    for (k, _), coordinates, deviation in zip(whole, expected, ((len(distinct) * x - distinct.sum(0)) ** 2).sum(1)):
        np.testing.assert_allclose(got[k]["whitened"], coordinates * signs, atol=1e-9)
        assert got[k]["deviation"] == int(deviation)


@pytest.mark.parametrize("spread", [1, 300, 2 ** 40, 2 ** 62])
def test_bit_planes_give_exact_products(spread):
    x = np.random.default_rng(1).integers(-spread, spread, (131, 4), dtype=np.int64)
    longer = np.column_stack([np.ones(len(x), int), x]).astype(object)
    assert (whitening.cross_products(x) == longer.T.dot(longer)).all()


def test_large_entries_stay_exact(spark):
    given = [(1, [1e16, 1.0]), (2, [-1e16, 2.0]), (3, [3e16, 3.0])]
    frame = spark.createDataFrame(given, "vec_id long, embedding array<double>")
    x = [[int(256 * a) for a in v] for _, v in given]
    sums = [sum(c) for c in zip(*x)]
    whole = [sum((3 * a - s) ** 2 for a, s in zip(v, sums)) for v in x]
    got = {r["vec_id"]: r["deviation"] for r in whitening.whiten(frame, whitening.fit(frame)).collect()}
    assert [got[k] for k in (1, 2, 3)] == [w if w < 10 ** 38 else None for w in whole]


def test_nothing_to_fit(spark):
    none = spark.createDataFrame([(1, None), (2, [None])], "vec_id long, embedding array<float>")
    for frame in (none, none.limit(0)):
        assert whitening.fit(frame) is None
        assert whitening.whiten(frame, None).collect() == []
    one = spark.createDataFrame([(1, [0.5, 1.0])] * 3, "vec_id long, embedding array<float>")
    fitted = whitening.fit(one)
    assert (fitted.n, fitted.identity_error) == (1, None)
    assert [r["whitened"] for r in whitening.whiten(one, fitted).collect()] == [[None, None]] * 3
