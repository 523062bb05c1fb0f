"""Cross-validations that share their passes, against the same ones run alone."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenwise.operators import evaluation, features
from screenwise.plans.study import FOLDS, Study
from screenwise.plans.validation import Validation
from tests.compare import assert_same


@pytest.fixture(scope="module")
def validation(spark, tiny_dir) -> Validation:
    return Validation(Study(spark, tiny_dir))


def test_one_run_equals_the_fold_selected_one(validation):
    files = validation.fact_folds.withColumn("cv", F.lit(0))
    models = validation.nested_models(files, 1)
    for got, kind, tolerance in ((models.regression_scores(), "mlr", 1e-7), (models.svm_scores([1.0]), "svm", 1e-5)):
        want = validation.fold_selected_predictions(kind).select("fold", "sample_file", "label", "score").toPandas()
        assert_same(got.select("fold", "sample_file", "label", "score"), want, rel=tolerance, abs_tol=1e-7)


def test_inner_choice_equals_a_study_without_the_fold(validation):
    """For one run and fold, the inner AUC from a study that only has the other files."""
    rows = validation.choice_of_regularization(runs=1).toPandas()
    assert len(rows) == 2 * FOLDS and rows.groupby("fold")["chosen"].sum().eq(1).all()
    outer = features.kfold_split(features.index_rows(validation.study.facts.select("sample_file").distinct(), "1"), FOLDS)
    rest = outer.where("fold != 2").select("sample_file")
    alone = Study.from_frames(validation.study.records, validation.study.sample_files, validation.study.expression_rows)
    alone.__dict__["facts"] = validation.study.facts.join(rest, "sample_file", "left_semi")
    inner = features.kfold_split(features.index_rows(rest, "1"), FOLDS).select("sample_file", "fold", F.lit(0).alias("cv"))
    scores = Validation(alone).nested_models(inner, 1).svm_scores([1.0, 10.0])
    want = {r["regularization"]: r["auc"] for r in evaluation.roc_auc(scores, ["regularization"]).collect()}
    own = rows[rows["fold"] == 2].set_index("regularization")
    assert np.allclose([own["inner_auc"][lam] for lam in want], list(want.values()), atol=1e-3)
    best = min(want, key=lambda lam: (-want[lam], lam))
    assert own["chosen"][best]
    chosen = rows[rows["chosen"]]
    assert np.allclose(rows["run_auc"], chosen["auc"].mean())
