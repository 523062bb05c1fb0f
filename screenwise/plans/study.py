"""The cohort study as one chain of DataFrame steps.

``Study`` wires the operators together over the three study tables:
clinical records -> coded covariates -> linked files -> fact table ->
label correlations -> selected genes -> feature vectors -> splits -> models.
Every step is lazy; the steps that several later steps read (the fact
table, the selected genes and the feature vectors) are persisted once, so
they are computed once per job; lost blocks are recomputed from lineage.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.operators import clinical as clin
from screenwise.operators import cohort, features, linear, screening
from screenwise.operators.svm import fit_linear_svms
from screenwise.session import collect_frame, kept
from screenwise.sources import tables

DEFAULT_K = 100
HOLDOUT_FRACTION = 0.2
FOLDS = 5


class Study:
    """Lazily built tables of one study, read from ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str | None, k: int = DEFAULT_K, materialize: bool = True, strict: bool = False):
        self.spark = spark
        self.tables_dir = tables_dir
        self.k = k
        self.materialize = materialize
        self.strict = strict  # bad input rows stop the job instead of being left out

    @classmethod
    def from_frames(
        cls, records: DataFrame, sample_files: DataFrame, expression_rows: DataFrame, k: int = DEFAULT_K
    ) -> "Study":
        """A study over already loaded inputs (for example the delimited-text scans)."""
        study = cls(records.sparkSession, None, k)
        study.__dict__.update(records=records, sample_files=sample_files, expression_rows=expression_rows)
        return study

    def _keep(self, df: DataFrame) -> DataFrame:
        return kept(df) if self.materialize else df

    # ------------------------------------------------------------ inputs

    @cached_property
    def records(self) -> DataFrame:
        return tables.read_clinical_records(self.spark, self.tables_dir)

    @cached_property
    def sample_files(self) -> DataFrame:
        return tables.read_sample_files(self.spark, self.tables_dir)

    @cached_property
    def expression_rows(self) -> DataFrame:
        return tables.read_expression_counts(self.spark, self.tables_dir)

    # ------------------------------------------------------------ cohort

    @cached_property
    def clinical(self) -> DataFrame:
        return clin.prepare_clinical(self.records, self.strict)

    @cached_property
    def links(self) -> DataFrame:
        files = cohort.check_links(self.sample_files) if self.strict else self.sample_files
        return cohort.link_clinical_to_files(self.clinical, files)

    @cached_property
    def measurements(self) -> DataFrame:
        return cohort.load_expression(self.expression_rows, self.strict)

    @cached_property
    def facts(self) -> DataFrame:
        return self._keep(cohort.build_fact_table(self.measurements, self.links))

    # ------------------------------------------------------------ screening

    @cached_property
    def correlations(self) -> DataFrame:
        return screening.label_correlation(self.facts)

    @cached_property
    def selected(self) -> DataFrame:
        return self._keep(screening.top_k_features(self.correlations, self.k))

    @cached_property
    def selected_ids(self) -> list[int]:
        """Selected feature ids in ascending order (k values at most)."""
        return sorted(int(r["feature_id"]) for r in self.selected.select("feature_id").collect())

    @cached_property
    def vectors(self) -> DataFrame:
        built = features.build_feature_vectors(self.facts, self.selected, len(self.selected_ids))
        return self._keep(built)

    @property
    def width(self) -> int:
        return len(features.VECTOR_COVARIATES) + len(self.selected_ids)

    # ------------------------------------------------------------ splits

    def indexed(self, salt: str = "") -> DataFrame:
        return features.index_rows(self.vectors, salt)

    @cached_property
    def holdout(self) -> DataFrame:
        return self._keep(features.holdout_split(self.indexed(""), HOLDOUT_FRACTION))

    @cached_property
    def folds(self) -> DataFrame:
        return features.kfold_split(self.indexed(""), FOLDS)

    @cached_property
    def train(self) -> DataFrame:
        return self.holdout.filter(F.col("split") == "train")

    @cached_property
    def test(self) -> DataFrame:
        return self.holdout.filter(F.col("split") == "test")

    # ------------------------------------------------------------ holdout models

    @cached_property
    def scaler_table(self) -> DataFrame:
        return linear.slot_statistics(self.train)

    @cached_property
    def scaler(self) -> linear.Scaler:
        pdf = collect_frame(self.scaler_table.orderBy("slot"))
        d = self.width
        mean = np.zeros(d)
        sd = np.zeros(d)
        scale = np.ones(d)
        slots = pdf["slot"].to_numpy()
        mean[slots] = pdf["mean"].to_numpy(dtype=float)
        sd[slots] = pdf["sd"].to_numpy(dtype=float)
        scale[slots] = pdf["scale"].to_numpy(dtype=float)
        return linear.Scaler(mean=mean, sd=sd, scale=scale, constant=sd == 0)

    @cached_property
    def standardized(self) -> DataFrame:
        rows = self.holdout.select("sample_file", "split", "features", "label")
        return linear.standardize(rows, self.scaler)

    @cached_property
    def train_system(self) -> tuple[np.ndarray, np.ndarray, float]:
        moments = linear.moment_sums(self.train, [], shift=self.scaler.mean, width=self.width)
        if not moments:
            d = self.width
            return np.zeros((d + 1, d + 1)), np.zeros(d + 1), 0.0
        return linear.standardized_system(moments[()], self.scaler)

    @cached_property
    def mlr_model(self) -> linear.LinearModel:
        gram, rhs, n = self.train_system
        w = linear.fixed_step_regression(gram, rhs, n) if n > 0 else np.zeros(len(rhs))
        return linear.LinearModel(self.scaler, w[1:], float(w[0]))

    @cached_property
    def converged_model(self) -> linear.LinearModel:
        gram, rhs, _ = self.train_system
        w = linear.least_squares(gram, rhs)
        return linear.LinearModel(self.scaler, w[1:], float(w[0]))

    @cached_property
    def svm_model(self) -> linear.LinearModel:
        rows = self.standardized.filter(F.col("split") == "train").select(F.lit(0).alias("model"), "features", "label")
        weights = fit_linear_svms(self._keep(rows), {0: 1.0}, self.width)[0]
        return linear.LinearModel(self.scaler, weights, 0.0)

    def predictions(self, model: linear.LinearModel) -> DataFrame:
        """Raw scores of the holdout test rows."""
        return self.test.select("sample_file", "label", linear.score_with(self.test, model).alias("score"))
