"""Stored models and predictions for patients without a known stage, against NumPy."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.ml import PipelineModel

import screenwise
from screenwise.operators.estimators import FixedStepRegression, FixedStepRegressionModel
from screenwise.operators.linear import fixed_step_regression
from screenwise.plans import risk
from screenwise.plans import reference_sql as sql
from screenwise.plans.study import Study
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def study(spark, small_dir) -> Study:
    return Study(spark, small_dir)


@pytest.fixture(scope="module")
def stored(study, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("models") / "metastasis")
    risk.store_model(study, path)
    return path


def test_saved_regression_gives_the_holdout_predictions(spark, study, tmp_path):
    FixedStepRegression().fit(study.train).save(str(tmp_path / "regression"))
    loaded = FixedStepRegressionModel.load(str(tmp_path / "regression"))
    got = loaded.transform(study.test).select("sample_file", "label", "score")
    assert_same(got, study.predictions(study.mlr_model).toPandas(), rel=1e-9)


def test_stored_model_equals_numpy(study, stored):
    vectors = study.vectors.toPandas()
    x, y = np.stack(vectors["features"]), vectors["label"].to_numpy()
    deviation = x.std(axis=0)
    unit = np.column_stack([np.ones(len(x)), (x - x.mean(axis=0)) / np.where(deviation > 0, deviation, 1)])
    weights = fixed_step_regression(unit.T @ unit, unit.T @ y, len(y))
    got = PipelineModel.load(stored).transform(study.facts).toPandas().set_index("sample_file")["score"]
    assert np.allclose(got.loc[vectors["sample_file"]], unit @ weights, rtol=1e-8, atol=1e-10)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_vectors_of_unstaged_patients(spark, data_root, tmp_path, scale):
    """Files, patients and features against SQL; the weights are tested above."""
    tables_dir = f"{data_root}/{scale}"
    own = Study(spark, tables_dir)
    risk.store_model(own, str(tmp_path / "model"))
    got = PipelineModel.load(str(tmp_path / "model")).transform(risk.unstaged_facts(own)).select("sample_file", "patient_barcode", "features")
    want = duck(tables_dir, sql.UNSTAGED_VECTORS)
    assert len(want)
    assert_same(got, want)


def test_another_session_scores_from_the_stored_model(study, stored, tmp_path):
    facts = str(tmp_path / "facts")
    risk.unstaged_facts(study).write.parquet(facts)
    script = f"""
from pyspark.ml import PipelineModel
from screenwise.session import local_session
spark = local_session(cores=2)
scored = PipelineModel.load({stored!r}).transform(spark.read.parquet({facts!r}))
scored.select("sample_file", "score").write.parquet({str(tmp_path / "scores")!r})
"""
    subprocess.run([sys.executable, "-c", script], check=True, timeout=300, capture_output=True, cwd=os.path.dirname(os.path.dirname(screenwise.__file__)))
    want = PipelineModel.load(stored).transform(study.spark.read.parquet(facts)).select("sample_file", "score").toPandas()
    assert len(want)
    assert_same(study.spark.read.parquet(str(tmp_path / "scores")), want, rel=1e-12)


def test_risk_report_adds_up(spark, tiny_dir):
    rows = risk.patient_risk_report(spark, tiny_dir).toPandas()
    scores = risk.predict_unstaged_patients(spark, tiny_dir).toPandas().set_index("sample_file")["score"]
    assert set(rows["sample_file"]) == set(scores.index)
    per_file = rows.groupby("sample_file").agg(parts=("contribution", "sum"), score=("score", "first"), likelihood=("likelihood", "first"), factors=("factor", "nunique"))
    assert np.allclose(per_file["score"], scores[per_file.index])
    assert np.ptp(per_file["score"] - per_file["parts"]) < 1e-9  # what is left is the intercept
    assert (per_file["factors"] == 105).all() and per_file["likelihood"].between(0, 1).all()
    assert (np.diff(per_file.sort_values("score")["likelihood"]) >= 0).all()
