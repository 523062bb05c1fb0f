"""Every job with a SQL definition gives the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from screenwise.plans import jobs, validation
from screenwise.plans import reference_sql as sql
from screenwise.streaming import streams
from tests.compare import assert_same, duck

CASES = {
    "prepare_clinical": (jobs.prepare_clinical, sql.PREPARE_CLINICAL),
    "clinical_rejects": (jobs.clinical_rejects, sql.CLINICAL_REJECTS),
    "clinical_value_profile": (jobs.clinical_value_profile, sql.CLINICAL_VALUE_PROFILE),
    "link_clinical_to_files": (jobs.link_clinical_to_files, sql.LINK_CLINICAL_TO_FILES),
    "load_expression": (jobs.load_expression, sql.LOAD_EXPRESSION),
    "expression_rejects": (jobs.expression_rejects, sql.EXPRESSION_REJECTS),
    "build_fact_table": (jobs.build_fact_table, sql.BUILD_FACT_TABLE),
    "duplicate_measurements": (jobs.duplicate_measurements, sql.DUPLICATE_MEASUREMENTS),
    "file_delivery_summary": (jobs.file_delivery_summary, sql.FILE_DELIVERY_SUMMARY),
    "unlinked_records": (jobs.unlinked_records, sql.UNLINKED_RECORDS),
    "grouped_moments": (jobs.grouped_moments, sql.GROUPED_MOMENTS),
    "label_correlation": (jobs.label_correlation, sql.LABEL_CORRELATION),
    "screen_features": (jobs.screen_features, sql.SCREEN_FEATURES),
    "feature_positions": (jobs.feature_positions, sql.FEATURE_POSITIONS),
    "sign_groups": (jobs.sign_groups, sql.SIGN_GROUPS),
    "build_feature_vectors": (jobs.build_feature_vectors, sql.BUILD_FEATURE_VECTORS),
    "incomplete_samples": (jobs.incomplete_samples, sql.INCOMPLETE_SAMPLES),
    "index_rows": (jobs.index_rows, sql.INDEX_ROWS),
    "split_boundaries": (jobs.split_boundaries, sql.SPLIT_BOUNDARIES),
    "holdout_split": (jobs.holdout_split, sql.HOLDOUT_SPLIT),
    "kfold_split": (jobs.kfold_split, sql.KFOLD_SPLIT),
    "kfold_class_balance": (jobs.kfold_class_balance, sql.KFOLD_CLASS_BALANCE),
    "cohort_class_balance": (jobs.cohort_class_balance, sql.COHORT_CLASS_BALANCE),
    "scaler_statistics": (jobs.scaler_statistics, sql.SCALER_STATISTICS),
    "pairwise_correlation": (jobs.pairwise_correlation, sql.PAIRWISE_CORRELATION),
    "pairwise_correlation_all_features": (jobs.pairwise_correlation_all_features, sql.PAIRWISE_CORRELATION_ALL_FEATURES),
    "export_gene_networks": (jobs.export_gene_networks, sql.EXPORT_GENE_NETWORKS),
    "network_counts": (jobs.network_counts, sql.NETWORK_COUNTS),
    "gene_modules": (jobs.gene_modules, sql.GENE_MODULES),
    "compare_models": (jobs.compare_models, sql.COMPARE_MODELS),
    "network_degree": (jobs.network_degree, sql.NETWORK_DEGREE),
    "evaluate_prediction_files": (jobs.evaluate_prediction_files, sql.EVALUATE_PREDICTION_FILES),
    "fold_auc": (jobs.fold_auc, sql.FOLD_AUC),
    "roc_curve": (jobs.roc_curve, sql.ROC_CURVE),
    "class_balance": (jobs.class_balance, sql.CLASS_BALANCE),
    "fold_class_balance": (jobs.fold_class_balance, sql.FOLD_CLASS_BALANCE),
    "run_auc_summary": (jobs.run_auc_summary, sql.RUN_AUC_SUMMARY),
    "fold_selected_screening": (validation.fold_selected_screening, sql.FOLD_SELECTED_SCREENING),
    "stream_prediction_auc": (streams.stream_prediction_auc, sql.EVALUATE_PREDICTION_FILES),
    "stream_fact_table": (streams.stream_fact_table, sql.BUILD_FACT_TABLE),
    "stream_label_correlation": (streams.stream_label_correlation, sql.LABEL_CORRELATION),
}

LOOSER = {"pairwise_correlation_all_features": 1e-5}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    job, query = CASES[name]
    tables_dir = f"{data_root}/{scale}"
    assert_same(job(spark, tables_dir), duck(tables_dir, query), rel=LOOSER.get(name, 1e-6))
