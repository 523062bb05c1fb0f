"""Holdout model jobs on real tables against a direct NumPy computation."""

from __future__ import annotations

import numpy as np
import pytest

from screenwise.operators.svm import hinge_objective
from screenwise.plans import jobs
from tests.test_models import _exact_svm


@pytest.fixture(scope="module")
def holdout(spark, small_dir):
    return _holdout_arrays(spark, small_dir)


def _holdout_arrays(spark, small_dir):
    vectors = {r["sample_file"]: (np.array(r["features"]), r["label"]) for r in jobs.build_feature_vectors(spark, small_dir).collect()}
    split = {r["sample_file"]: r["split"] for r in jobs.holdout_split(spark, small_dir).collect()}
    train = sorted(f for f, s in split.items() if s == "train")
    test = sorted(f for f, s in split.items() if s == "test")
    x_train = np.stack([vectors[f][0] for f in train])
    y_train = np.array([vectors[f][1] for f in train])
    mean = x_train.mean(axis=0)
    sd = x_train.std(axis=0)
    constant = x_train.min(axis=0) == x_train.max(axis=0)
    mean[constant] = x_train[0, constant]
    scale = np.where(constant | (sd == 0), 1.0, sd)

    def standardize(files):
        return np.stack([(vectors[f][0] - mean) / scale for f in files])

    return {
        "train": standardize(train),
        "y_train": y_train,
        "test_files": test,
        "test": standardize(test),
        "y_test": {f: vectors[f][1] for f in test},
    }


def test_fifty_step_weights_and_predictions(spark, small_dir, holdout):
    xt = np.hstack([np.ones((len(holdout["y_train"]), 1)), holdout["train"]])
    w = np.zeros(xt.shape[1])
    for t in range(1, 51):
        w = w - (0.05 / np.sqrt(t)) * xt.T @ (xt @ w - holdout["y_train"]) / len(holdout["y_train"])
    got = {r["position"]: r["weight"] for r in jobs.mlr_weights(spark, small_dir).collect()}
    assert np.allclose([got[i] for i in range(len(w))], w, atol=1e-9)
    scores = {r["sample_file"]: (r["label"], r["score"]) for r in jobs.holdout_mlr_predictions(spark, small_dir).collect()}
    assert sorted(scores) == holdout["test_files"]
    for f, row in zip(holdout["test_files"], holdout["test"]):
        assert scores[f][0] == holdout["y_test"][f]
        assert scores[f][1] == pytest.approx(w[0] + row @ w[1:], abs=1e-9)


def test_converged_predictions_are_least_squares(spark, small_dir, holdout):
    xt = np.hstack([np.ones((len(holdout["y_train"]), 1)), holdout["train"]])
    w = np.linalg.pinv(xt) @ holdout["y_train"]
    scores = {r["sample_file"]: r["score"] for r in jobs.mlr_converged_predictions(spark, small_dir).collect()}
    for f, row in zip(holdout["test_files"], holdout["test"]):
        assert scores[f] == pytest.approx(w[0] + row @ w[1:], abs=1e-6)


def test_converged_fit_is_minimum_norm_when_underdetermined(spark, odd_dir):
    # The odd tables leave fewer training vectors than weights.
    arrays = _holdout_arrays(spark, odd_dir)
    xt = np.hstack([np.ones((len(arrays["y_train"]), 1)), arrays["train"]])
    assert xt.shape[0] < xt.shape[1]
    w = np.linalg.pinv(xt) @ arrays["y_train"]
    scores = {r["sample_file"]: r["score"] for r in jobs.mlr_converged_predictions(spark, odd_dir).collect()}
    for f, row in zip(arrays["test_files"], arrays["test"]):
        assert scores[f] == pytest.approx(w[0] + row @ w[1:], abs=1e-8)


def test_svm_weights_reach_the_optimum(spark, small_dir, holdout):
    x, y = holdout["train"], holdout["y_train"]
    got = {r["slot"]: r["weight"] for r in jobs.svm_weights(spark, small_dir).collect()}
    w = np.array([got[i] for i in range(x.shape[1])])
    best = _exact_svm(x, y, 1.0)
    assert hinge_objective(x, y, w, 1.0) <= hinge_objective(x, y, best, 1.0) * 1.001
    scores = {r["sample_file"]: r["score"] for r in jobs.holdout_svm_predictions(spark, small_dir).collect()}
    for f, row in zip(holdout["test_files"], holdout["test"]):
        want = row @ best
        assert abs(scores[f] - want) <= max(0.01, 0.01 * abs(want))


def test_cross_validated_svm_margins_match_exact_models(spark, tiny_dir):
    import hashlib

    from screenwise.plans.validation import SVM_SETTINGS, cross_validated_predictions_svm

    vectors = {r["sample_file"]: (np.array(r["features"]), r["label"]) for r in jobs.build_feature_vectors(spark, tiny_dir).collect()}
    names = sorted(vectors)
    got = {(r["regularization"], r["run"], r["sample_file"]): (r["fold"], r["score"])
           for r in cross_validated_predictions_svm(spark, tiny_dir).collect()}
    assert len(got) == sum(SVM_SETTINGS.values()) * len(names)
    n = len(names)
    cuts = [n * j // 5 for j in range(1, 5)]
    for lam, runs in SVM_SETTINGS.items():
        for run in range(1, runs + 1):
            order = sorted(names, key=lambda s: (hashlib.md5((str(run) + s).encode()).hexdigest(), s))
            fold_of = {s: 1 + sum(c < i + 1 for c in cuts) for i, s in enumerate(order)}
            for held in range(1, 6):
                train = [s for s in names if fold_of[s] != held]
                x = np.stack([vectors[s][0] for s in train])
                y = np.array([vectors[s][1] for s in train])
                mean, sd = x.mean(axis=0), x.std(axis=0)
                constant = x.min(axis=0) == x.max(axis=0)
                mean[constant] = x[0, constant]
                scale = np.where(constant | (sd == 0), 1.0, sd)
                best = _exact_svm((x - mean) / scale, y, lam)
                for s in names:
                    if fold_of[s] == held:
                        fold, score = got[(lam, run, s)]
                        want = ((vectors[s][0] - mean) / scale) @ best
                        assert fold == held
                        assert abs(score - want) <= max(0.01, 0.01 * abs(want)), (lam, run, s)
