"""Study jobs: each takes a session and the folder of study tables.

Every job returns a DataFrame; jobs whose output is a file format as well
(fact table, prediction files, graph files) also write it under the shared
work folder.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.functions.parsing import patient_of_barcode
from screenwise.operators import clinical as clin
from screenwise.operators import activity, association, bootstrap, calibration, cohort, comparison, evaluation, features, linear, network, screening, wide
from screenwise.plans.study import Study
from screenwise.session import kept, new_folder, written
from screenwise.sources import tables, text

# ---------------------------------------------------------------- cleaning and linking


def prepare_clinical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded covariates and label of every clinical record that passes all checks."""
    return Study(spark, tables_dir, materialize=False).clinical


def clinical_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined clinical records with the first check they fail; also written."""
    rejects = clin.clinical_rejects(tables.read_clinical_records(spark, tables_dir))
    return written(rejects, "clinical-rejects")


def clinical_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each raw code occurs in the coded clinical fields."""
    return clin.clinical_value_profile(tables.read_clinical_records(spark, tables_dir))


def link_clinical_to_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded clinical rows re-keyed to expression files."""
    return Study(spark, tables_dir, materialize=False).links


def load_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gene-level expression rows with integer gene ids and scaled values."""
    return Study(spark, tables_dir, materialize=False).measurements


def expression_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined expression rows with the first check they fail; also written."""
    rejects = cohort.expression_rejects(tables.read_expression_counts(spark, tables_dir))
    return written(rejects, "expression-rejects")


def build_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table, one row per file and gene, written to the work folder."""
    return written(Study(spark, tables_dir, materialize=False).facts, "facts")


def duplicate_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file, gene) pairs delivered more than once, with the spread of their values."""
    return cohort.duplicate_measurements(Study(spark, tables_dir, materialize=False).measurements)


def file_delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per expression file: rows, genes, delivery span, missing counts, whether listed."""
    return cohort.file_delivery_summary(
        tables.read_expression_counts(spark, tables_dir), tables.read_sample_files(spark, tables_dir)
    )


def unlinked_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients, map entries and expression files that fail to link."""
    study = Study(spark, tables_dir, materialize=False)
    return cohort.unlinked_records(study.clinical, study.sample_files, study.expression_rows)


# ---------------------------------------------------------------- screening


def grouped_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gene: n and the five sums behind its label correlation."""
    return screening.grouped_moments(Study(spark, tables_dir, materialize=False).facts)


def label_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of every gene with the label (defined values only)."""
    return Study(spark, tables_dir, materialize=False).correlations


def screen_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 genes most correlated with the label (persisted for the vector and network steps)."""
    return Study(spark, tables_dir).selected


def feature_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vector slot of every selected gene."""
    return screening.feature_positions(Study(spark, tables_dir).selected)


def sign_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected genes split into positive and negative networks."""
    return screening.sign_groups(Study(spark, tables_dir).selected)


def gene_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gene's correlation with the label beyond the clinical factors, tested and corrected for their number."""
    return association.feature_associations(Study(spark, tables_dir, materialize=False).facts)


# ---------------------------------------------------------------- vectors and splits


def build_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelled vector per complete file: covariates then selected genes."""
    return Study(spark, tables_dir).vectors


def incomplete_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files left out of the vectors because they lack selected genes."""
    study = Study(spark, tables_dir)
    return features.incomplete_samples(study.facts, study.selected, len(study.selected_ids))


def index_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free row numbers of the vectors in MD5 order."""
    return Study(spark, tables_dir).indexed("").select("sample_file", "row_index", "n")


def split_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and cut points floor(n * f) for f = 0.1 .. 0.9."""
    return features.split_boundaries(Study(spark, tables_dir).vectors)


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test (first fifth of the order) or train for every vector."""
    return Study(spark, tables_dir).holdout.select("sample_file", "row_index", "split")


def kfold_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold 1-5 of every vector, contiguous in the MD5 order."""
    return Study(spark, tables_dir).folds.select("sample_file", "row_index", "fold")


def kfold_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and positives per fold of the five-fold split."""
    study = Study(spark, tables_dir)
    wanted = spark.createDataFrame([(f,) for f in range(1, 6)], "fold int")
    counted = evaluation.class_balance(study.folds, ["fold"], with_negative_rate=False)
    return wanted.join(counted, "fold", "left").select(
        "fold",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        "pos_rate",
    )


def cohort_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and label balance of the whole cohort and its holdout parts."""
    study = Study(spark, tables_dir)
    parts = study.holdout.select(
        F.explode(F.array(F.lit("all"), F.col("split"))).alias("part"), "label"
    )
    wanted = spark.createDataFrame([("all",), ("train",), ("test",)], "part string")
    counted = evaluation.class_balance(parts, ["part"])
    return wanted.join(counted, "part", "left").select(
        "part",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        "pos_rate",
        "neg_rate",
    )


# ---------------------------------------------------------------- scaling and holdout models


def scaler_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-slot mean, deviation and scale of the training vectors."""
    return Study(spark, tables_dir).scaler_table


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors standardized with the training statistics."""
    return Study(spark, tables_dir).standardized


def _weights_frame(spark: SparkSession, values: np.ndarray, name: str) -> DataFrame:
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], f"{name} int, weight double")


def mlr_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and weights of the fifty-step regression on the training vectors."""
    model = Study(spark, tables_dir).mlr_model
    return _weights_frame(spark, np.concatenate([[model.intercept], model.weights]), "position")


def _write_and_return(predictions: DataFrame, name: str) -> DataFrame:
    stored = written(predictions, name)
    text.write_predictions(stored, new_folder(stored.sparkSession, f"predictions-{name}"))
    return stored


def holdout_mlr_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifty-step regression scores of the holdout test files; also written as text."""
    study = Study(spark, tables_dir)
    return _write_and_return(study.predictions(study.mlr_model), "holdout-mlr")


def mlr_converged_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the test files under the exact least-squares fit."""
    study = Study(spark, tables_dir)
    return study.predictions(study.converged_model)


def holdout_auc_mlr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of the fifty-step regression on the holdout test files."""
    study = Study(spark, tables_dir)
    return _single_auc(study.predictions(study.mlr_model))


def all_gene_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of held-out files by the fifty-step regression on the clinical factors and every gene.

    All files of the fact table take part, also those that lack some genes; the
    first fifth in the order of ``index_rows`` is held out.
    """
    facts = Study(spark, tables_dir).facts
    held_out = features.held_out(facts.select("sample_file").distinct())
    train, test = (wide.long_rows(facts.where(part), features.VECTOR_COVARIATES) for part in (~held_out, held_out))
    model = kept(wide.fit_wide_regression(train, kept(wide.feature_scales(train))))
    return wide.score_wide(test, model)


def svm_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the linear SVM (lambda 1) on the standardized training vectors."""
    return _weights_frame(spark, Study(spark, tables_dir).svm_model.weights, "slot")


def holdout_svm_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SVM margins of the holdout test files; also written as text."""
    study = Study(spark, tables_dir)
    return _write_and_return(study.predictions(study.svm_model), "holdout-svm")


def holdout_auc_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of the linear SVM on the holdout test files."""
    study = Study(spark, tables_dir)
    return _single_auc(study.predictions(study.svm_model))


def _single_auc(predictions: DataFrame) -> DataFrame:
    spark = predictions.sparkSession
    auc = evaluation.roc_auc(predictions.withColumn("_all", F.lit(1)), ["_all"])
    one = spark.createDataFrame([(1,)], "_all int")
    return one.join(auc, "_all", "left").select(
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        "auc",
    )


# ---------------------------------------------------------------- networks


def pairwise_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of every pair of selected genes over all complete vectors."""
    study = Study(spark, tables_dir)
    return network.vector_pair_correlation(spark, study.vectors, study.selected_ids, len(features.VECTOR_COVARIATES))


def pairwise_correlation_all_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise-complete Pearson r of every pair of genes in the fact table."""
    return network.all_pairs_correlation(Study(spark, tables_dir).facts)


def study_networks(study: Study) -> DataFrame:
    """Node and edge rows of both networks of a study."""
    groups = screening.sign_groups(study.selected)
    pairs = network.vector_pair_correlation(study.spark, study.vectors, study.selected_ids, len(features.VECTOR_COVARIATES))
    return network.gene_networks(groups, pairs)


def export_gene_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node and edge rows of both networks; also written as one GDF file each."""
    networks = written(study_networks(Study(spark, tables_dir)), "networks")
    network.write_gdf(networks, new_folder(spark, "networks"))
    return networks


def gene_modules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of genes linked directly or through others by strong correlation."""
    return _modules_of(Study(spark, tables_dir).facts)


def _modules_of(facts: DataFrame) -> DataFrame:
    return network.gene_modules(network.all_pairs_correlation(facts, above=network.EDGE_THRESHOLD))


def module_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gene module's common activity tested for association with the label beyond the clinical factors."""
    facts = Study(spark, tables_dir).facts
    return activity.module_associations(facts, kept(_modules_of(facts)))


def network_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges and summed absolute edge weight of every node of both networks."""
    return network.network_degree(study_networks(Study(spark, tables_dir)))


def network_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node and edge counts of the positive and negative networks."""
    return network.network_counts(study_networks(Study(spark, tables_dir)))


# ---------------------------------------------------------------- prediction files

SETTING = ["model", "regularization", "run"]


def evaluate_prediction_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled AUC of the held-out scores per model setting and run."""
    return evaluation.roc_auc(tables.read_fold_scores(spark, tables_dir), SETTING)


def fold_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of every fold's held-out scores on its own."""
    return evaluation.roc_auc(tables.read_fold_scores(spark, tables_dir), SETTING + ["fold"])


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empirical ROC curve of the pooled scores per model setting and run."""
    return evaluation.roc_curve(tables.read_fold_scores(spark, tables_dir), SETTING)


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class shares of the pooled predictions per model setting and run."""
    return evaluation.class_balance(tables.read_fold_scores(spark, tables_dir), SETTING)


def fold_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positives per held-out fold per model setting and run."""
    return evaluation.class_balance(tables.read_fold_scores(spark, tables_dir), SETTING + ["fold"], with_negative_rate=False)


def run_auc_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean pooled AUC over runs with a normal 95% interval, per model setting."""
    aucs = evaluate_prediction_files(spark, tables_dir)
    return evaluation.mean_confidence_interval(aucs, ["model", "regularization"])


def binned_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate pooled AUC from value buckets, without sorting scores."""
    return evaluation.binned_roc_auc(tables.read_fold_scores(spark, tables_dir), SETTING)


def calibrate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed risk per range of scores, rising with the score, per model setting."""
    return calibration.calibrate_scores(tables.read_fold_scores(spark, tables_dir), ["model", "regularization"])


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired AUC difference of every two model settings per run, with a 95% interval."""
    return comparison.compare_settings(tables.read_fold_scores(spark, tables_dir))


def auc_interval_by_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean AUC per model setting with a 95% interval over other patients, who bring all their files and runs."""
    scores = bootstrap.with_patient(tables.read_fold_scores(spark, tables_dir), tables.read_sample_files(spark, tables_dir), patient_of_barcode)
    return bootstrap.auc_intervals(scores, ["model", "regularization"], "run", "patient")
