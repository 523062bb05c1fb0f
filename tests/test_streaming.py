"""Streaming jobs equal their batch versions, also across a stop and restart."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pyarrow.parquet as pq

from screenwise.operators import clinical, cohort, evaluation, running_moments, screening
from screenwise.session import newest_complete
from screenwise.sources import tables
from screenwise.streaming import streams
from tests.compare import assert_same


def _split_table(source_dir: str, target_dir: str, name: str, parts: int, reverse: bool = True) -> list[str]:
    """Copy a table into ``parts`` files (in reverse row order, so late rows come first)."""
    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
    staging = os.path.join(target_dir, f"_{name}_parts")
    os.makedirs(staging)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    order = range(parts - 1, -1, -1) if reverse else range(parts)
    for k, i in enumerate(order):
        path = os.path.join(staging, f"part-{k:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    os.makedirs(os.path.join(target_dir, f"{name}.parquet"))
    return paths


def _arrive(paths: list[str], target_dir: str, name: str) -> None:
    for path in paths:
        shutil.copy(path, os.path.join(target_dir, f"{name}.parquet", os.path.basename(path)))


def test_fact_table_and_correlations_resume(spark, odd_dir, tmp_path):
    work = str(tmp_path)
    for name in ("clinical_records", "sample_files"):
        shutil.copy(os.path.join(odd_dir, f"{name}.parquet"), work)
    parts = _split_table(odd_dir, work, "expression_counts", 6)
    output = streams.new_output(spark, "test-facts")
    _arrive(parts[:2], work, "expression_counts")
    streams.fact_table_stream(spark, work, output, max_files=1, with_correlations=True, compact_every=2)
    _arrive(parts[2:], work, "expression_counts")
    streamed = streams.fact_table_stream(spark, work, output, max_files=1, with_correlations=True, compact_every=2)
    assert newest_complete(spark, f"{output}/base")[0] == 5

    # Stopped in the middle of a compaction: files without the mark of a complete write.
    torn = os.path.join(output, "base", "batch_id=7", "torn")
    os.makedirs(torn)
    with open(os.path.join(torn, "part-00000.parquet"), "wb") as f:
        f.write(b"PAR1")
    streamed = streams.current_facts(spark, output, streams._static_covariates(spark, work))
    # Stopped after a compaction but before its batch was committed: it runs again.
    covariates = streams._static_covariates(spark, work)
    streams.update_correlations(spark, output, 5, covariates)
    streams.compact(spark, output, 5)

    records = tables.read_clinical_records(spark, odd_dir)
    links = cohort.link_clinical_to_files(clinical.prepare_clinical(records), tables.read_sample_files(spark, odd_dir))
    batch = cohort.build_fact_table(cohort.load_expression(tables.read_expression_counts(spark, odd_dir)), links)
    assert_same(streamed, batch.toPandas())
    assert_same(streams.current_correlations(spark, output), screening.label_correlation(batch).toPandas())
    rejects = streams.current_rejects(spark, output)
    assert rejects.count() == cohort.expression_rejects(tables.read_expression_counts(spark, odd_dir)).count()


def test_prediction_auc_resume_counts_rows_once(spark, small_dir, tmp_path):
    work = str(tmp_path)
    parts = _split_table(small_dir, work, "fold_scores", 5, reverse=False)
    output = streams.new_output(spark, "test-auc")
    _arrive(parts[:3], work, "fold_scores")
    streams.prediction_auc_stream(spark, work, output, max_files=1)
    streams.prediction_auc_stream(spark, work, output, max_files=1)
    _arrive(parts[3:], work, "fold_scores")
    streamed = streams.prediction_auc_stream(spark, work, output, max_files=2)
    expected = evaluation.roc_auc(tables.read_fold_scores(spark, small_dir), streams.PREDICTION_GROUPS)
    assert_same(streamed.select(*expected.columns), expected.toPandas())


def test_replaced_values_leave_the_sums(spark):
    """Made-up changes to few genes; some become constant again, which sums alone cannot tell."""
    rng = np.random.default_rng(8)
    current: dict[tuple, float] = {}
    state = spark.createDataFrame([], running_moments.STATE)
    labels = {f: float(f % 3 == 0) for f in range(20)}
    for turn in range(4):
        changes = []
        for gene in range(8):
            for file in rng.permutation(20)[: rng.integers(0, 21)].tolist():
                value = 0.1 if gene < 3 and turn >= 2 - gene else 1e4 + round(float(rng.random()), 8)
                if gene < 3 and turn == 3:
                    value = 0.05
                old = current.get((gene, file))
                if old is None or value < old:
                    changes.append((gene, labels[file], value, old))
                    current[gene, file] = value
        if turn == 3:  # every file of gene 0 gets the same value in the end
            for file in range(20):
                changes += [(0, labels[file], 0.01, current.get((0, file)))]
                current[0, file] = 0.01
        rows = spark.createDataFrame(changes, "feature_id int, label double, value double, old double")
        state = running_moments.apply_changes(state, rows)
    got = {r["feature_id"]: r["r"] for r in running_moments.correlations(state).collect()}
    want = {}
    for gene in range(8):
        files = [f for f in range(20) if (gene, f) in current]
        x, y = np.array([current[gene, f] for f in files]), np.array([labels[f] for f in files])
        if len(set(x)) > 1 and len(set(y)) > 1:
            want[gene] = np.corrcoef(x, y)[0, 1]
    assert 0 not in want and set(got) == set(want)
    assert all(abs(got[g] - r) < 1e-9 for g, r in want.items())
