"""The regression on all genes against the one on selected genes and NumPy."""

from __future__ import annotations

import numpy as np

from screenwise.operators import features, wide
from screenwise.plans import jobs
from screenwise.plans.study import Study
from tests.compare import assert_same


def test_equals_the_regression_on_selected_genes(spark, tiny_dir):
    study = Study(spark, tiny_dir)
    complete = study.vectors.select("sample_file")
    facts = features.restrict_to_selected(study.facts, study.selected).join(complete, "sample_file", "left_semi")
    rows = wide.long_rows(facts, features.VECTOR_COVARIATES)
    train = rows.join(study.train.select("sample_file"), "sample_file", "left_semi")
    model = wide.fit_wide_regression(train, wide.feature_scales(train))
    test = rows.join(study.test.select("sample_file"), "sample_file", "left_semi")
    assert_same(wide.score_wide(test, model), study.predictions(study.mlr_model).toPandas(), rel=1e-7)


def test_missing_and_constant_features(spark):
    rng = np.random.default_rng(4)
    x, label = rng.random((40, 6)), (rng.random(40) < 0.5).astype(float)
    x[:, 2] = 0.1
    there = rng.random(x.shape) < 0.8
    there[0] = False  # a sample without features
    there[0, 2] = True
    rows = [(f"f{i}", float(label[i]), str(j), float(x[i, j])) for i, j in zip(*np.nonzero(there), strict=True)]
    frame = spark.createDataFrame(rows, "sample_file string, label double, feature string, value double").repartition(5)
    model = wide.fit_wide_regression(frame, wide.feature_scales(frame))
    z = np.where(there, x, np.nan)
    unit = np.nan_to_num((z - np.nanmean(z, axis=0)) / np.where(np.nanstd(z, axis=0) > 1e-12, np.nanstd(z, axis=0), np.inf))
    unit, w = np.column_stack([np.ones(40), unit]), np.zeros(7)
    for t in range(1, 51):
        w -= 0.05 / np.sqrt(t) * unit.T @ (unit @ w - label) / 40
    got = {r["sample_file"]: r["score"] for r in wide.score_wide(frame, model).collect()}
    assert np.allclose([got[f"f{i}"] for i in range(40)], unit @ w)
    assert wide.score_wide(frame.limit(0), wide.fit_wide_regression(frame.limit(0), wide.feature_scales(frame.limit(0)))).count() == 0


def test_every_file_outside_training_is_scored(spark, tiny_dir):
    files = Study(spark, tiny_dir).facts.select("sample_file").distinct().count()
    scored = jobs.all_gene_predictions(spark, tiny_dir).toPandas()
    assert len(scored) == scored["sample_file"].nunique() == files // 5 - 1
    assert scored["score"].notna().all()
