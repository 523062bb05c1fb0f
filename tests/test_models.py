"""Linear models against direct NumPy computations on the same rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from screenwise.operators import linear, svm
from screenwise.operators.svm import fit_linear_svms, hinge_objective


def _frame(spark, x, y, model=None):
    rows = [((model,) if model is not None else ()) + ([float(v) for v in x[i]], float(y[i])) for i in range(len(y))]
    schema = ("model int, " if model is not None else "") + "features array<double>, label double"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(11)
    n, d = 240, 6
    x = rng.normal(size=(n, d)) * np.array([1, 10, 0.1, 3, 1, 1]) + np.array([0, 100, 5, -2, 0, 7])
    x[:, 5] = 7.0  # a constant slot
    y = (x[:, 0] + 0.1 * x[:, 1] + rng.normal(size=n) > 10).astype(float)
    return x, y


def _standardized(x):
    mean = x.mean(axis=0)
    sd = x.std(axis=0)
    sd[sd == 0] = 1.0
    return (x - mean) / sd


def test_moments_give_the_population_scaler(spark, data):
    x, y = data
    m = linear.moment_sums(_frame(spark, x, y).repartition(3), [])[()]
    scaler = linear.scaler_from_moments(m)
    assert np.allclose(scaler.mean, x.mean(axis=0))
    assert np.allclose(scaler.sd[:5], x.std(axis=0)[:5])
    assert scaler.sd[5] == 0.0 and scaler.scale[5] == 1.0 and scaler.mean[5] == 7.0


def test_fifty_step_regression_matches_numpy(spark, data):
    x, y = data
    m = linear.moment_sums(_frame(spark, x, y).repartition(4), [])[()]
    scaler = linear.scaler_from_moments(m)
    gram, rhs, n = linear.standardized_system(m, scaler)
    w = linear.fixed_step_regression(gram, rhs, n)
    xs = np.hstack([np.ones((len(y), 1)), _standardized(x)])
    ref = np.zeros(xs.shape[1])
    for t in range(1, 51):
        ref = ref - (0.05 / np.sqrt(t)) * xs.T @ (xs @ ref - y) / len(y)
    assert np.allclose(w, ref, atol=1e-10)
    exact = linear.least_squares(gram, rhs)
    assert np.allclose(exact, np.linalg.lstsq(xs, y, rcond=None)[0], atol=1e-8)


def _exact_svm(x, label, lam, sweeps=4000):
    n, d = x.shape
    s = 2 * label - 1
    c = 1.0 / (lam * n)
    a = np.zeros(n)
    w = np.zeros(d)
    q = (x * x).sum(axis=1)
    rng = np.random.default_rng(0)
    for _ in range(sweeps):
        worst = 0.0
        for i in rng.permutation(n):
            g = s[i] * (w @ x[i]) - 1
            pg = min(g, 0) if a[i] == 0 else (max(g, 0) if a[i] == c else g)
            worst = max(worst, abs(pg))
            if pg != 0 and q[i] > 0:
                old = a[i]
                a[i] = min(max(a[i] - g / q[i], 0), c)
                w += (a[i] - old) * s[i] * x[i]
        if worst < 1e-12:
            break
    return w


@pytest.mark.parametrize("lam", [1.0, 10.0])
def test_svm_reaches_the_optimum(spark, data, lam):
    x, y = data
    xs = _standardized(x)
    rows = _frame(spark, xs, y, model=0).repartition(3)
    w = fit_linear_svms(rows, {0: lam}, xs.shape[1])[0]
    best = _exact_svm(xs, y, lam)
    got, want = hinge_objective(xs, y, w, lam), hinge_objective(xs, y, best, lam)
    assert got <= want * 1.001
    assert np.abs(xs @ w - xs @ best).max() <= 0.01 + 0.01 * np.abs(xs @ best).max()


def test_svm_separates_separable_data(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 3))
    y = (x[:, 0] > 0).astype(float)
    x[:, 0] += np.where(y == 1, 2.0, -2.0)
    w = fit_linear_svms(_frame(spark, x, y, model=0), {0: 0.01}, 3)[0]
    assert ((x @ w > 0) == (y == 1)).all()


def test_many_svms_at_once_equal_separate_fits(spark, data):
    x, y = data
    xs = _standardized(x)[:, :5]
    half = len(y) // 2
    rows = _frame(spark, xs[:half], y[:half], model=0).unionByName(_frame(spark, xs[half:], y[half:], model=1))
    both = fit_linear_svms(rows, {0: 1.0, 1: 10.0}, 5)
    alone = fit_linear_svms(_frame(spark, xs[half:], y[half:], model=0), {0: 10.0}, 5)[0]
    assert np.allclose(both[1], alone, atol=1e-6)


def test_a_task_sends_one_curvature_matrix_per_svm():
    rng = np.random.default_rng(4)
    rows = pd.DataFrame({"model": 0, "features": list(rng.normal(size=(50, 6))), "label": rng.integers(0, 2, 50).astype(float)})
    evaluate = svm._evaluate(np.zeros((1, 6)), np.zeros((1, 6)), 2.0, 6, None, np.array([True]))
    (sums,) = evaluate(iter([rows]))
    x = np.stack(rows["features"])
    assert np.allclose(sums["curv"][0], (x.T @ x)[np.triu_indices(6)])


def test_svms_of_one_training_set_share_its_rows():
    mean, scale, folds = np.ones(2), np.full(2, 2.0), np.array([[1], [2], [0], [2]])
    rows = pd.DataFrame({"features": list(np.arange(8.0).reshape(4, 2)), "label": [0.0, 1.0, 1.0, 0.0], "folds": list(folds)})
    trainings = [svm.FoldTraining(0, held_out, mean, scale) for held_out in (1, 1, 2)]
    (_, a, signs), (_, b, _), (_, c, _) = svm._training_rows(rows, 2, trainings, np.ones(3, dtype=bool))
    assert a is b and np.allclose(a, [[0.5, 1.0], [2.5, 3.0]]) and signs.tolist() == [1.0, -1.0]
    assert np.allclose(c, [[-0.5, 0.0]])
