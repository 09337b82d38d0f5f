"""Whitened components against NumPy's own eigenvectors of the covariance."""

import os

import numpy as np
import pytest

from shoplake.llm.whitening import fit_whitening, identity_error, usable, whiten, whitening_job


def rows_of(spark, vectors):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")


def expected(x, components):
    gaps = x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(gaps.T @ gaps / len(x))
    order = np.argsort(-variances)[:components]
    return gaps @ directions[:, order] / np.sqrt(variances[order]), variances[order] / variances.sum()


@pytest.mark.parametrize("small", [1.0, 1e-4])
def test_components_equal_the_eigenvectors(spark, small):
    rng = np.random.default_rng(2)
    # The last column varies little, far from zero, and nearly repeats the first.
    x = rng.normal(size=(900, 6)) * [9, 7, 5, 3, 2, small] + 1000
    x[:, 5] += x[:, 0]
    rows = usable(rows_of(spark, x.tolist()), "vec_id", "embedding").repartition(70)  # more tasks than one adds up
    model = fit_whitening(rows, 6)
    found = {r["id"]: r["whitened"] for r in whiten(rows, model).collect()}
    whitened, shares = expected(x, 6)
    assert np.abs(np.abs([found[i] for i in range(900)]) - np.abs(whitened)).max() < 1e-4
    assert np.allclose(model.variances / model.total_variance, shares, rtol=1e-4)
    assert identity_error(rows, model) < 1e-9


def test_vectors_that_vary_in_few_directions(spark):
    line = [[float(i), 2.0 * i, 5.0] for i in range(20)]
    rows = usable(rows_of(spark, line), "vec_id", "embedding")
    model = fit_whitening(rows, 3)
    assert len(model.variances) == 1 and identity_error(rows, model) < 1e-9
    same = usable(rows_of(spark, [[1.0, 2.0]] * 5), "vec_id", "embedding")
    assert [r["whitened"] for r in whiten(same, fit_whitening(same)).collect()] == [[]] * 5


def test_unusable_vectors_take_no_part(spark):
    odd = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1.0], [1.0, 2.0], [2.0, 1.0], [2.0, 1.0]]
    rows = usable(rows_of(spark, odd), "vec_id", "embedding")
    assert sorted(r["id"] for r in rows.collect()) == [6, 7, 8]
    assert fit_whitening(rows.limit(0)) is None


def test_exact_deviations_of_all_embeddings(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    stored = [r["embedding"] for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    usual = [v for v in stored if v and all(c is not None and np.isfinite(c) for c in v)]
    x = np.floor(1024 * np.array(usual, np.float64)).astype(np.int64) + 100_000
    exact = sorted(int(d) for d in ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1))
    found = whitening_job(spark, root).collect()
    assert sorted(r["deviation"] for r in found if r["component"] == 1) == exact
    assert {r["component"] for r in found} == set(range(1, 9)) and len(found) == 8 * len(x)
    assert found[0]["n"] == len(x) and found[0]["identity_error"] < 1e-9
    _, shares = expected(x, 8)
    assert np.allclose(sorted({r["explained"] for r in found}, reverse=True), shares, rtol=1e-9)
