"""Row numbering, splits, scaling and ROC analysis against hand and brute-force results."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenwise.operators import comparison, evaluation, features, linear

# Published AUCs of twelve repeated SVM runs and their normal 95% interval.
PUBLISHED_RUNS = [0.7141, 0.7373, 0.7093, 0.6888, 0.682, 0.7083, 0.6905, 0.7043, 0.6923, 0.7146, 0.6924, 0.7138]


def test_index_is_md5_order_and_survives_repartitioning(spark):
    names = [f"file-{i}" for i in range(500)]
    df = spark.createDataFrame([(n,) for n in names], "sample_file string")
    expected = {n: i + 1 for i, n in enumerate(sorted(names, key=lambda n: (hashlib.md5(("7" + n).encode()).hexdigest(), n)))}
    for parts in (1, 7):
        got = features.index_rows(df.repartition(parts), salt="7").collect()
        assert {r["sample_file"]: r["row_index"] for r in got} == expected
        assert {r["n"] for r in got} == {500}


def test_condition_for_the_test_set_equals_the_split(spark):
    for n in (0, 1, 4, 9, 10, 203):
        keys = spark.createDataFrame([(f"file-{i}",) for i in range(n)], "sample_file string")
        expected = {r["sample_file"] for r in features.holdout_split(features.index_rows(keys)).where("split = 'test'").collect()}
        assert {r["sample_file"] for r in keys.where(features.held_out(keys)).collect()} == expected


def test_splits_for_23_rows(spark):
    df = spark.createDataFrame([(f"f{i}", i, 23) for i in range(1, 24)], "sample_file string, row_index bigint, n bigint")
    cuts = {round(r["fraction"], 1): r["cut"] for r in features.split_boundaries(df).collect()}
    assert [cuts[f] for f in (0.2, 0.4, 0.6, 0.8)] == [4, 9, 13, 18]
    test_rows = sorted(r["row_index"] for r in features.holdout_split(df).filter(F.col("split") == "test").collect())
    assert test_rows == [1, 2, 3]
    folds = {r["row_index"]: r["fold"] for r in features.kfold_split(df).collect()}
    bounds = {f: (min(i for i in folds if folds[i] == f), max(i for i in folds if folds[i] == f)) for f in range(1, 6)}
    assert bounds == {1: (1, 4), 2: (5, 9), 3: (10, 13), 4: (14, 18), 5: (19, 23)}


def test_standardizing_with_training_statistics(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    stats = {r["slot"]: r for r in linear.slot_statistics(df).collect()}
    assert (stats[0]["mean"], stats[0]["sd"], stats[0]["scale"]) == (2.0, 1.0, 1.0)
    assert (stats[1]["sd"], stats[1]["scale"]) == (0.0, 1.0)
    scaler = linear.Scaler(np.array([2.0, 5.0]), np.array([1.0, 0.0]), np.array([1.0, 1.0]), np.array([False, True]))
    out = [r["features"] for r in linear.standardize(df, scaler).collect()]
    assert sorted(out) == [[-1.0, 0.0], [1.0, 0.0]]


def test_auc_worked_case(spark):
    df = spark.createDataFrame([(0.0, 0.1), (0.0, 0.4), (1.0, 0.4), (1.0, 0.8)], "label double, score double")
    row = evaluation.roc_auc(df.withColumn("g", F.lit(1)), ["g"]).collect()[0]
    assert (row["n"], row["positives"], row["auc"]) == (4, 2, 0.875)


def _brute_auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l != 1]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_roc_and_binned_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for group in range(4):
        for _ in range(300):
            label = float(rng.random() < 0.3)
            score = None if rng.random() < 0.02 else round(rng.gauss(label * 0.5, 1.0), 1)
            rows.append((group, None if group == 0 else float(group), label, score))
    rows.append((9, 9.0, 1.0, 0.5))
    df = spark.createDataFrame(rows, "g int, reg double, label double, score double")
    exact = {(r["g"], r["reg"]): r for r in evaluation.roc_auc(df, ["g", "reg"]).collect()}
    binned = {(r["g"], r["reg"]): r for r in evaluation.binned_roc_auc(df, ["g", "reg"]).collect()}
    curve = evaluation.roc_curve(df, ["g", "reg"]).collect()
    for (g, reg), row in exact.items():
        mine = [(l, s) for gg, rr, l, s in rows if gg == g and s is not None]
        labels, scores = [l for l, _ in mine], [s for _, s in mine]
        want = _brute_auc(labels, scores)
        assert row["n"] == len(mine)
        if want is None:
            assert row["auc"] is None and binned[(g, reg)]["auc"] is None
            continue
        assert row["auc"] == pytest.approx(want, abs=1e-12)
        assert abs(binned[(g, reg)]["auc"] - want) <= 0.002
        points = [(r["threshold"], r["fpr"], r["tpr"]) for r in curve if r["g"] == g]
        for t, fpr, tpr in points:
            n_neg = sum(1 for l in labels if l != 1)
            n_pos = len(labels) - n_neg
            assert fpr == pytest.approx(sum(1 for l, s in mine if l != 1 and s >= t) / n_neg)
            assert tpr == pytest.approx(sum(1 for l, s in mine if l == 1 and s >= t) / n_pos)
        assert len(points) == len(set(scores))
    assert not [r for r in curve if r["g"] == 9]


def test_auc_is_unchanged_by_monotone_rescaling(spark):
    rng = random.Random(5)
    rows = [(float(rng.random() < 0.5), rng.random()) for _ in range(200)]
    df = spark.createDataFrame(rows, "label double, score double").withColumn("g", F.lit(1))
    a = evaluation.roc_auc(df, ["g"]).collect()[0]["auc"]
    b = evaluation.roc_auc(df.withColumn("score", F.exp(F.col("score") * 3) + 1), ["g"]).collect()[0]["auc"]
    assert a == pytest.approx(b, abs=1e-12)


def test_interval_reproduces_published_summary(spark):
    df = spark.createDataFrame([(1, v) for v in PUBLISHED_RUNS], "g int, auc double")
    row = evaluation.mean_confidence_interval(df, ["g"]).collect()[0]
    assert row["n"] == 12
    assert (round(row["mean"], 6), round(row["sd"], 6), round(row["lo"], 6), round(row["hi"], 6)) == (
        0.703975, 0.015476, 0.695219, 0.712731)
    single = evaluation.mean_confidence_interval(df.limit(1), ["g"]).collect()[0]
    assert single["sd"] is None and single["lo"] is None


def test_binned_auc_with_few_positives_beside_a_repeated_score(spark):
    rows = [("m", 0.5, 0.0)] * 3000 + [("m", 0.4999 - i / 1e6, 0.0) for i in range(1500)] + [("m", 0.49995, 1.0), ("m", 0.5, 1.0), ("m", 0.9, 1.0)]
    scores = spark.createDataFrame(rows, "model string, score double, label double")
    exact = evaluation.roc_auc(scores, ["model"]).first()["auc"]
    assert evaluation.binned_roc_auc(scores, ["model"]).first()["auc"] == pytest.approx(exact, abs=0.002)


def test_paired_scores_are_made_once(spark):
    """The ranks under both settings read the stored pairs."""
    rows = [("a", None, 1, f"f{i}", float(i % 2), i / 8) for i in range(8)] + [("b", 1.0, 1, f"f{i}", float(i % 2), i % 3 / 8) for i in range(8)]
    scores = spark.createDataFrame(rows, "model string, regularization double, run int, sample_file string, label double, score double")
    compared = comparison.compare_settings(scores)
    assert "collect_list" not in compared._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r)[:8] for r in compared.collect()] == [(1, "a", None, "b", 1.0, 8, 0.625, 0.59375)]
