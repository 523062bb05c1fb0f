"""Prediction for patients whose lymph-node stage is unknown.

The regression is trained on all patients with a known stage and stored with its
genes and scaling.  Scoring reads the stored model, so it can run in a later
session and without the training data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.operators import calibration, cohort
from screenwise.operators import clinical as clin
from screenwise.operators.estimators import FixedStepRegression, GeneSelection
from screenwise.operators.features import VECTOR_COVARIATES
from screenwise.plans.study import DEFAULT_K, Study
from screenwise.plans.validation import Validation
from screenwise.session import new_folder, written


def store_model(study: Study, path: str, k: int = DEFAULT_K) -> None:
    """Select genes and train the regression on all facts of a study, and save both to a new folder."""
    Pipeline(stages=[GeneSelection(k=k), FixedStepRegression()]).fit(study.facts).save(path)


def unstaged_facts(study: Study) -> DataFrame:
    """Facts of the files of patients without a known stage."""
    return cohort.patient_facts(study.measurements, clin.unstaged_patients(study.records), study.sample_files)


def _stored_and_loaded(study: Study) -> PipelineModel:
    path = new_folder(study.spark, "models/metastasis")
    store_model(study, path)
    return PipelineModel.load(path)


def predict_unstaged_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all files of patients without a known stage; model and scores are stored."""
    study = Study(spark, tables_dir)
    scored = _stored_and_loaded(study).transform(unstaged_facts(study))
    return written(scored.select("sample_file", "patient_barcode", "score"), "unstaged-patients")


def patient_risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each file of a patient without a known stage, its score, the likelihood of
    metastasis, and what each clinical factor and gene adds to the score.

    The likelihood is the share of positives among patients with similar scores in
    cross-validation, where genes, scaling and weights never saw the scored patient.
    """
    study = Study(spark, tables_dir)
    model = _stored_and_loaded(study)
    genes, regression = model.stages[0].getOrDefault("genes"), model.stages[1]
    held_out = Validation(study).fold_selected_predictions("mlr").withColumn("all", F.lit(1))
    ranges = calibration.calibrate_scores(held_out, ["all"])
    factors = F.array(*[F.lit(f) for f in [*VECTOR_COVARIATES, *map(str, genes)]])
    scored = written(model.transform(unstaged_facts(study)), "unstaged-vectors")
    parts = F.arrays_zip(factors.alias("factor"), regression.contributions().alias("contribution"))
    return scored.withColumn("likelihood", calibration.likelihood(ranges, F.col("score"))).select(
        "sample_file", "patient_barcode", "score", "likelihood", F.inline(parts).alias("factor", "contribution")
    )
