"""Intervals over patients against direct resampling in NumPy."""

from __future__ import annotations

import numpy as np

from screenwise.operators import bootstrap
from screenwise.plans import jobs
from tests.compare import rows_of


def auc(score: np.ndarray, label: np.ndarray, weight: np.ndarray) -> float:
    up, down = label == 1, label != 1
    total = weight[up].sum() * weight[down].sum()
    wins = (score[up][:, None] > score[down][None, :]) + 0.5 * (score[up][:, None] == score[down][None, :])
    return float(weight[up] @ wins @ weight[down] / total) if total else np.nan


def test_intervals_of_made_up_scores(spark):
    rng = np.random.default_rng(5)
    patients, rows = 60, []
    label = rng.integers(0, 2, patients)
    skill = rng.normal(size=patients)  # shared by a patient's files and runs
    for run in (1, 2):
        for file in range(90):
            p = file % patients
            rows.append(("svm", None, run, f"p{p}", float(label[p]), float(np.round(label[p] + skill[p] + 0.3 * rng.normal(), 1))))
    rows += [("few", 1.0, 1, f"p{i}", float(i < 9), float(i)) for i in range(40)] + [("svm", None, 1, "p0", 1.0, None), ("one", 2.0, 1, "p", 1.0, 0.5)]
    frame = spark.createDataFrame(rows, "model string, regularization double, run int, patient string, label double, score double")
    got = {r["model"]: r for r in bootstrap.auc_intervals(frame, ["model", "regularization"], "run", "patient").collect()}
    scored = [r for r in rows if r[0] == "svm" and r[5] is not None]
    run, who, y, s = (np.array([r[i] for r in scored]) for i in (2, 3, 4, 5))
    number = np.array([int(w[1:]) for w in who])
    means = []
    for _ in range(3_000):
        weight = np.bincount(rng.integers(0, patients, patients), minlength=patients)[number].astype(float)
        means.append(np.nanmean([auc(s[run == r], y[run == r], weight[run == r]) for r in (1, 2)]))
    lo, hi = np.quantile(means, [0.025, 0.975])
    own = got["svm"]
    assert (own["patients"], own["runs"]) == (60, 2)
    assert abs(own["mean"] - np.mean([auc(s[run == r], y[run == r], np.ones((run == r).sum())) for r in (1, 2)])) < 1e-9
    assert abs(own["lo"] - lo) < 0.1 * (hi - lo) and abs(own["hi"] - hi) < 0.1 * (hi - lo)
    assert (got["few"]["patients"], got["few"]["runs"], got["few"]["lo"], got["few"]["hi"]) == (40, 1, None, None)
    assert (got["one"]["patients"], got["one"]["runs"], got["one"]["mean"]) == (1, 0, None)


def test_weights_are_poisson():
    weights = bootstrap.draw_weights(np.arange(2_000) * 7)
    assert abs(weights.mean() - 1) < 0.01 and abs(weights.var() - 1) < 0.02
    assert abs(np.corrcoef(weights[:50])[np.triu_indices(50, 1)]).max() < 0.15


def test_every_setting_has_an_interval(spark, small_dir):
    got = jobs.auc_interval_by_patient(spark, small_dir).toPandas()
    summary = jobs.run_auc_summary(spark, small_dir).toPandas()
    assert rows_of(got.round(9), ["model", "regularization", "runs", "mean"]) == rows_of(summary.rename(columns={"n": "runs"}).round(9), ["model", "regularization", "runs", "mean"])
    assert (got["lo"] < got["mean"]).all() and (got["mean"] < got["hi"]).all()
