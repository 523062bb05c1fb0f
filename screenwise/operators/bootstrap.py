"""Intervals for a mean AUC that hold for other patients, not just other files.

Patients are drawn anew ``DRAWS`` times, each with all rows of all runs.  How often
a draw takes a patient is a number hashed from the patient and the draw (Poisson
with mean 1), so every task knows it without a table, and one pass over the scores
serves all draws.  Scores are ranked within buckets of values; what a bucket adds
to a run's AUC follows from the weights in it and below it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.operators.evaluation import bucketed_counts, join_null_safe, roc_auc, score_counts
from screenwise.session import kept, ship_library

DRAWS = 1_000
LEAST_PATIENTS = 10  # with a positive, and with a negative row
RUN_BUCKETS = 4  # values that each run is cut into; each bucket costs a row of sums per draw
_ROWS_AT_ONCE = 2_000
_POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


def draw_weights(patients: np.ndarray) -> np.ndarray:
    """How often each draw (column) takes each patient (row, by 64-bit hash)."""
    x = patients.astype(np.int64).view(np.uint64)[:, None] + np.arange(1, DRAWS + 1, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_POISSON, ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / 2.0**53, side="right").astype(float)


def _bucket_sums(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per draw: weight of positives, of negatives, and of the pairs in rising order, for rows of one bucket."""
    pdf = pdf.sort_values("score")
    positive, negative, wins = np.zeros((3, DRAWS))
    tied_positive, tied_negative, last = np.zeros(DRAWS), np.zeros(DRAWS), None
    for at in range(0, len(pdf), _ROWS_AT_ONCE):
        part = pdf.iloc[at : at + _ROWS_AT_ONCE]
        weights, label, score = draw_weights(part["patient"].to_numpy()), part["label"].to_numpy() == 1, part["score"].to_numpy()
        starts = np.flatnonzero(np.append(True, score[1:] != score[:-1]))
        up, down = (np.add.reduceat(weights * side[:, None], starts, axis=0) for side in (label, ~label))
        for value, p, n in zip(score[starts], up, down, strict=True):
            if value != last:
                wins += tied_positive * (negative + 0.5 * tied_negative)
                positive, negative = positive + tied_positive, negative + tied_negative
                tied_positive, tied_negative, last = np.zeros(DRAWS), np.zeros(DRAWS), value
            tied_positive, tied_negative = tied_positive + p, tied_negative + n
    wins += tied_positive * (negative + 0.5 * tied_negative)
    return positive + tied_positive, negative + tied_negative, wins


def _run_aucs(pdf: pd.DataFrame) -> np.ndarray:
    """The AUC of every draw from the sums of a run's buckets; NaN where a class is missing."""
    up, down, wins = (np.stack(pdf.sort_values("_bucket")[c]) for c in ("up", "down", "wins"))
    below = np.cumsum(down, axis=0) - down
    with np.errstate(invalid="ignore", divide="ignore"):
        return (wins + up * below).sum(axis=0) / (up.sum(axis=0) * down.sum(axis=0))


def auc_intervals(scores: DataFrame, groups: list[str], run: str, patient: str) -> DataFrame:
    """Per group: ``patients``, ``runs``, the ``mean`` AUC over runs and the 95% interval ``lo`` to ``hi``.

    Rows without a score drop.  A run that a draw leaves with one class does not
    count in that draw.  With few patients of either label there is no interval.
    """
    ship_library(scores.sparkSession)
    keys = [*groups, run]
    rows = kept(scores.where("score IS NOT NULL").select(*keys, "label", "score", F.xxhash64(patient).alias("patient")))
    buckets = bucketed_counts(rows, score_counts(rows, keys), keys, buckets=RUN_BUCKETS).select(*keys, "score", "_bucket")
    placed = join_null_safe(rows, buckets, [*keys, "score"])
    key_fields = ", ".join(f"{k} {dict(rows.dtypes)[k]}" for k in keys)

    def sums(pdf: pd.DataFrame) -> pd.DataFrame:
        up, down, wins = _bucket_sums(pdf)
        return pdf[[*keys, "_bucket"]].head(1).assign(up=[up], down=[down], wins=[wins])

    def aucs(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf[keys].head(1).assign(aucs=[_run_aucs(pdf)])

    def interval(pdf: pd.DataFrame) -> pd.DataFrame:
        drawn = np.stack(pdf["aucs"])
        counted = ~np.isnan(drawn)
        means = np.where(counted, drawn, 0).sum(axis=0)[counted.any(axis=0)] / counted.sum(axis=0)[counted.any(axis=0)]
        lo, hi = np.quantile(means, [0.025, 0.975]) if len(means) else (None, None)
        return pdf[groups].head(1).assign(lo=[lo], hi=[hi])

    arrays = "up array<double>, down array<double>, wins array<double>"
    per_bucket = placed.groupBy(*keys, "_bucket").applyInPandas(sums, f"{key_fields}, _bucket int, {arrays}")
    per_run = per_bucket.groupBy(*keys).applyInPandas(aucs, f"{key_fields}, aucs array<double>")
    group_fields = ", ".join(f"{k} {dict(rows.dtypes)[k]}" for k in groups)
    intervals = per_run.groupBy(*groups).applyInPandas(interval, f"{group_fields}, lo double, hi double")

    means = roc_auc(rows, keys).groupBy(*groups).agg(F.count("auc").alias("runs"), F.avg("auc").alias("mean"))
    per_patient = rows.groupBy(*groups, "patient").agg(F.max((F.col("label") == 1).cast("int")).alias("up"), F.max((F.col("label") != 1).cast("int")).alias("down"))
    counts = per_patient.groupBy(*groups).agg(F.count("*").alias("patients"), F.least(F.sum("up"), F.sum("down")).alias("least"))
    out = join_null_safe(join_null_safe(counts, means, groups), intervals, groups)
    enough = F.col("least") >= LEAST_PATIENTS
    return out.select(*groups, "patients", "runs", "mean", F.when(enough, F.col("lo")).alias("lo"), F.when(enough, F.col("hi")).alias("hi"))


def with_patient(scores: DataFrame, sample_files: DataFrame, patient_of) -> DataFrame:
    """``scores`` with the ``patient`` of each file; a file without one is its own patient."""
    files = sample_files.groupBy("sample_file").agg(F.min(patient_of(F.col("sample_barcode"))).alias("known"))
    joined = scores.join(files, "sample_file", "left")
    return joined.withColumn("patient", F.coalesce(F.concat(F.lit("patient "), "known"), F.concat(F.lit("file "), "sample_file"))).drop("known")
