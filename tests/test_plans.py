"""Physical plans: built-in expressions only, pruned scans, partial aggregation."""

from __future__ import annotations

import re

import pytest

from screenwise.operators import screening
from screenwise.plans import jobs
from screenwise.plans.study import Study


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["prepare_clinical", "load_expression", "label_correlation", "screen_features", "build_feature_vectors",
     "evaluate_prediction_files", "roc_curve", "file_delivery_summary", "duplicate_measurements"],
)
def test_no_python_in_sql_expressible_jobs(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_expression_scan_is_pruned_and_filtered(spark, small_dir):
    plan = _plan(jobs.load_expression(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and "delivered_at" not in scan[0]
    assert "DataFilters: [" in scan[0] and "EndsWith" in scan[0]


def test_correlation_aggregates_partially_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs.label_correlation(spark, small_dir))
    assert "partial_stddev_pop" in plan and "partial_covar_pop" in plan
    assert "partial_min" in plan


def test_top_k_is_take_ordered(spark, small_dir):
    study = Study(spark, small_dir, materialize=False)
    assert "TakeOrderedAndProject" in _plan(screening.top_k_features(study.correlations, 100))


def test_auc_windows_are_partitioned(spark, small_dir):
    plan = _plan(jobs.evaluate_prediction_files(spark, small_dir))
    windows = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
    assert windows
    for spec in windows:
        assert spec.split(",")[0].strip().startswith("model"), spec
