"""Calibrated risks against a brute-force fit, and the report of a whole run."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from screenwise.operators.calibration import calibrate_scores
from screenwise.plans import jobs, run, validation


def brute_force(rows: list[tuple[float, float]]) -> dict[float, float]:
    """The monotone least-squares fit at each score, by its min-max formula."""
    totals: dict[float, list[int]] = defaultdict(lambda: [0, 0])
    for score, label in rows:
        totals[score][0] += label == 1
        totals[score][1] += 1
    scores = sorted(totals)
    up_to = [(0, 0)]
    for s in scores:
        up_to.append((up_to[-1][0] + totals[s][0], up_to[-1][1] + totals[s][1]))

    def share(i: int, j: int) -> float:
        return (up_to[j + 1][0] - up_to[i][0]) / (up_to[j + 1][1] - up_to[i][1])

    return {s: max(min(share(i, j) for j in range(k, len(scores))) for i in range(k + 1)) for k, s in enumerate(scores)}


def test_calibration_equals_the_monotone_least_squares_fit(spark):
    draw = random.Random(5)
    rows = []
    for model, regularization, n in [("a", None, 150), ("a", 1.0, 120), ("b", None, 1), ("c", None, 40)]:
        for _ in range(n):
            score = round(draw.gauss(0, 1), draw.choice([1, 3]))
            rows.append((model, regularization, score, 1.0 if model == "c" or draw.random() < 0.5 + score / 5 else 0.0))
    unscored = [("a", None, None, 1.0), ("d", None, None, 1.0)]
    df = spark.createDataFrame(rows + unscored, "model string, regularization double, score double, label double")
    found = calibrate_scores(df, ["model", "regularization"]).collect()
    assert {r["model"] for r in found} == {"a", "b", "c"}
    for group in {r[:2] for r in rows}:
        own = [r[2:] for r in rows if r[:2] == group]
        ranges = sorted((r for r in found if (r["model"], r["regularization"]) == group), key=lambda r: r["min_score"])
        assert sum(r["n"] for r in ranges) == len(own)
        assert all(x["max_score"] < y["min_score"] and x["probability"] < y["probability"] for x, y in zip(ranges, ranges[1:]))
        for score, risk in brute_force(own).items():
            (of,) = [r for r in ranges if r["min_score"] <= score <= r["max_score"]]
            assert of["probability"] == pytest.approx(risk)


def test_report_of_a_whole_run_agrees_with_its_parts(spark, small_dir):
    report = {r["output"]: r for r in run.run_and_report(spark, small_dir).collect()}
    networks = {r["network"]: r["nodes"] + r["edges"] + 2 for r in jobs.network_counts(spark, small_dir).collect()}
    assert {n: report[f"{n}_network"]["lines"] for n in networks} == networks
    assert report["positive_network"]["auc"] is None and report["positive_network"]["positives"] is None
    (mlr,) = validation.cross_validate_mlr(spark, small_dir).where("run = 1").collect()
    written = report["mlr_predictions"]
    assert (written["lines"], written["positives"], written["auc"]) == (mlr["n"], mlr["positives"], pytest.approx(mlr["auc"]))
    assert report["svm_predictions"]["lines"] == mlr["n"]
