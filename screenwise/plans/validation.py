"""Cross-validation jobs of the study.

Repeated five-fold cross-validation: run r orders the feature vectors by the
MD5 of the run number's text followed by the file name, cuts five contiguous
folds, and fits one model per fold on the other four (standardized with their
statistics).  The held-out scores of the five folds are pooled into one ROC
analysis per run.  All runs share one numbering job, one moment pass and one
scoring join; the SVMs of all runs and settings are fitted together.

Gene selection on all files before splitting lets the test labels leak into
the features.  The fold-selected variants screen genes again inside every
training fold to measure that effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenwise.operators import crossval, evaluation, features, nested, screening
from screenwise.plans.study import FOLDS, Study
from screenwise.session import kept, new_folder, written
from screenwise.sources import text

MLR_RUNS = 8
# Repeated runs of the choice of regularization, and what it chooses from.
CHOICE_RUNS = 5
CHOICES = [1.0, 10.0]
# Regularization -> number of repeated runs.
SVM_SETTINGS = {1.0: 12, 10.0: 5}


def with_run_folds(vectors: DataFrame, runs: list[int], folds: int = FOLDS) -> DataFrame:
    """Vectors with ``folds``, their fold in each of the runs (salt = run
    number).  Only the file names are repeated and numbered."""
    files = vectors.select("sample_file", F.explode(F.array(*[F.lit(r) for r in runs])).alias("run"))
    indexed = features.index_rows(files, key="sample_file", groups=["run"], salt_col="run")
    assigned = features.kfold_split(indexed, folds).groupBy("sample_file").agg(
        F.map_from_entries(F.collect_list(F.struct("run", "fold"))).alias("_fold")
    )
    in_order = F.array(*[F.col("_fold")[r] for r in runs])
    return vectors.join(assigned, "sample_file").withColumn("folds", in_order).drop("_fold")


def per_run(vectors: DataFrame, runs: list[int]) -> DataFrame:
    """One row per run and vector, with the run's fold, from ``with_run_folds``."""
    pairs = F.arrays_zip(F.array(*[F.lit(r) for r in runs]).alias("run"), F.col("folds").alias("fold"))
    return vectors.select(*[c for c in vectors.columns if c != "folds"], F.inline(pairs).alias("run", "fold"))


def run_folds(vectors: DataFrame, runs: list[int], folds: int = FOLDS) -> DataFrame:
    """Vectors repeated once per run, with the run's fold."""
    return per_run(with_run_folds(vectors, runs, folds), runs)


def pooled_and_per_fold_auc(predictions: DataFrame) -> DataFrame:
    """AUC of every fold's scores and of all folds pooled (fold null)."""
    per_fold = evaluation.roc_auc(predictions, ["fold"])
    pooled = evaluation.roc_auc(predictions.withColumn("_all", F.lit(1)), ["_all"]).select(
        F.lit(None).cast("int").alias("fold"), "n", "positives", "auc"
    )
    return per_fold.select(F.col("fold").cast("int"), "n", "positives", "auc").unionByName(pooled)


class Validation:
    """Cross-validated predictions of one study."""

    def __init__(self, study: Study):
        self.study = study
        self.spark = study.spark

    def mlr_predictions(self, runs: int = MLR_RUNS, converged: bool = False) -> DataFrame:
        numbers = list(range(1, runs + 1))
        rows = per_run(kept(with_run_folds(self.study.vectors, numbers)), numbers)
        models = crossval.fit_fold_regressions(rows, ["run"], self.study.width, converged=converged)
        scored = crossval.score_fold_models(rows, models, ["run"])
        return scored.select(F.col("run").cast("int"), "sample_file", F.col("fold").cast("int"), "label", "score")

    def svm_predictions(self, settings: dict[float, int] | None = None) -> DataFrame:
        settings = SVM_SETTINGS if settings is None else settings
        numbers = list(range(1, max(settings.values()) + 1))
        vectors = kept(with_run_folds(self.study.vectors, numbers))
        rows = per_run(vectors, numbers)
        of_run = {(r,): [lam for lam, runs in settings.items() if r <= runs] for r in numbers}
        models = crossval.fit_fold_svms(rows, vectors, ["run"], self.study.width, of_run)
        scored = crossval.score_fold_models(rows, models, ["run"], with_regularization=True)
        return scored.select(
            "regularization", F.col("run").cast("int"), "sample_file", F.col("fold").cast("int"), "label", "score"
        )

    # ------------------------------------------------------------ in-fold selection

    @property
    def fact_folds(self) -> DataFrame:
        """Fold of every file of the fact table (salt empty)."""
        files = self.study.facts.select("sample_file").distinct()
        return features.kfold_split(features.index_rows(files), FOLDS).select("sample_file", "fold")

    def fold_selected_genes(self, k: int | None = None) -> DataFrame:
        """Top-k genes per held-out fold, screened on the other folds' files.

        One aggregation by own fold and gene serves all five screens.
        """
        k = self.study.k if k is None else k
        scores = screening.correlation_without_fold(self.study.facts.join(self.fact_folds, "sample_file"), FOLDS)
        top = screening.top_k_per_group(scores, "fold", k)
        return top.select(F.col("fold").cast("int"), F.col("feature_id").cast("int"), "r")

    def selection_stability(self, runs: int = MLR_RUNS) -> DataFrame:
        """Per gene selected at least once, the number of (run, held-out fold)
        pairs and of runs that select it.  Facts are repeated per run only as
        input of a partial aggregation, not shuffled as such."""
        numbers = list(range(1, runs + 1))
        files = with_run_folds(self.study.facts.select("sample_file").distinct(), numbers)
        facts = per_run(self.study.facts.join(files, "sample_file"), numbers)
        facts = facts.select(F.struct("run", "feature_id").alias("gene"), "fold", "value", "label")
        scores = screening.correlation_without_fold(facts, FOLDS, key="gene").select(
            F.struct("gene.run", "fold").alias("screen"), "gene.feature_id", "r"
        )
        top = screening.top_k_per_group(scores, "screen", self.study.k)
        return top.groupBy(F.col("feature_id").cast("int")).agg(
            F.count("*").alias("folds"), F.count_distinct("screen.run").alias("runs")
        ).toDF("feature_id", "folds", "runs")

    def fold_selected_rows(self) -> tuple[DataFrame, int]:
        """Per held-out fold g, vectors of that fold's genes for files that have
        all of them, with each file's own fold.  Where a fold has fewer genes than
        another, zeros fill its vectors: a constant slot has no weight.  The gene
        table has at most folds x k rows and is broadcast."""
        genes = kept(self.fold_selected_genes())
        sizes = {int(r["fold"]): int(r["k"]) for r in genes.groupBy("fold").agg(F.count(F.lit(1)).alias("k")).collect()}
        width = max(sizes.values()) if sizes else 0
        chosen = F.broadcast(genes.select(F.col("fold").alias("gene_fold"), "feature_id"))
        need = F.broadcast(self.spark.createDataFrame(list(sizes.items()), "gene_fold int, _k int"))
        gene_facts = self.study.facts.join(chosen, "feature_id").join(need, "gene_fold")
        grouped = gene_facts.groupBy("gene_fold", "_k", "sample_file", "label", *features.VECTOR_COVARIATES).agg(
            F.array_sort(F.collect_list(F.struct("feature_id", "value"))).alias("genes")
        )
        vectors = grouped.filter(F.size("genes") == F.col("_k")).select(
            "gene_fold",
            "sample_file",
            F.concat(
                F.array(*[F.col(c) for c in features.VECTOR_COVARIATES]), F.transform("genes", lambda g: g["value"]),
                F.array_repeat(F.lit(0.0), (F.lit(width) - F.col("_k")).cast("int")),
            ).alias("features"),
            "label",
        )
        rows = vectors.join(self.fact_folds, "sample_file")
        return kept(rows), len(features.VECTOR_COVARIATES) + width

    def fold_selected_predictions(self, model: str = "mlr") -> DataFrame:
        rows, d = self.fold_selected_rows()

        def own(key: tuple) -> bool:
            return key[0] == key[1]

        if model == "mlr":
            models = crossval.fit_fold_regressions(rows, ["gene_fold"], d, keep=own)
        else:
            own_fold = [F.when(F.col("gene_fold") == g, F.col("fold")).otherwise(0) for g in range(1, FOLDS + 1)]
            settings = {(g,): [1.0] for g in range(1, FOLDS + 1)}
            models = crossval.fit_fold_svms(rows, rows.withColumn("folds", F.array(*own_fold)), ["gene_fold"], d, settings, keep=own)
        scored = crossval.score_fold_models(rows, models, ["gene_fold"])
        return scored.filter(F.col("gene_fold") == F.col("fold"))


    # ------------------------------------------------------------ repeated and nested

    def repeated_folds(self, runs: int) -> DataFrame:
        """Fold of every file of the fact table in each run (salt = run number)."""
        files = self.study.facts.select("sample_file").distinct()
        numbered = files.select("sample_file", F.explode(F.sequence(F.lit(1), F.lit(runs))).alias("run"))
        return features.kfold_split(features.index_rows(numbered, groups=["run"], salt_col="run"), FOLDS).select("run", "sample_file", "fold")

    def nested_models(self, files: DataFrame, cvs: int) -> nested.NestedModels:
        """Models with genes reselected in every training set of ``cvs`` cross-validations."""
        return nested.NestedModels(self.study.facts, files, features.VECTOR_COVARIATES, cvs, FOLDS, self.study.k)

    def choice_of_regularization(self, runs: int = CHOICE_RUNS, choices: list[float] | None = None) -> DataFrame:
        """Per run, held-out fold and regularization: the AUC that a cross-validation
        within the other folds gives it, whether it is the best there, and its AUC on
        the held-out fold.

        Cross-validation 0 of a run splits all files.  Number f splits those outside
        fold f anew, as if no others existed, so the choice never sees the fold.
        """
        choices = CHOICES if choices is None else choices
        outer = kept(self.repeated_folds(runs))
        others = F.explode(F.filter(F.sequence(F.lit(1), F.lit(FOLDS)), lambda f: f != F.col("fold"))).alias("outer")
        inner = features.kfold_split(features.index_rows(outer.select("run", "sample_file", others), groups=["run", "outer"], salt_col="run"), FOLDS)
        every = outer.select("run", F.lit(0).alias("outer"), "sample_file", "fold").unionByName(inner.select("run", "outer", "sample_file", "fold"))
        number = ((F.col("run") - 1) * (FOLDS + 1) + F.col("outer")).cast("int")
        files = kept(every.select("sample_file", number.alias("cv"), "fold"))
        scores = kept(self.nested_models(files, runs * (FOLDS + 1)).svm_scores(choices))
        scores = scores.withColumn("run", F.floor(F.col("cv") / (FOLDS + 1)).cast("int") + 1).withColumn("outer", F.col("cv") % (FOLDS + 1))
        held_out = evaluation.roc_auc(scores.where("outer = 0"), ["run", "fold", "regularization"]).select("run", "fold", "regularization", "auc")
        within = evaluation.roc_auc(scores.where("outer > 0"), ["run", "outer", "regularization"]).select(
            "run", F.col("outer").alias("fold"), "regularization", F.col("auc").alias("inner_auc")
        )
        settings = self.spark.createDataFrame([(r, f, c) for r in range(1, runs + 1) for f in range(1, FOLDS + 1) for c in choices], "run int, fold int, regularization double")
        keys = ["run", "fold", "regularization"]
        rows = settings.join(within, keys, "left").join(held_out, keys, "left")
        best = Window.partitionBy("run", "fold").orderBy(F.col("inner_auc").desc_nulls_last(), "regularization")
        rows = rows.withColumn("chosen", F.row_number().over(best) == 1)
        mean = F.avg(F.when(F.col("chosen"), F.col("auc"))).over(Window.partitionBy("run"))
        return rows.select(*keys, "inner_auc", "chosen", "auc", mean.alias("run_auc"))


def _written_with_files(predictions: DataFrame, name: str, groups: list[str]) -> DataFrame:
    stored = written(predictions, name)
    text.write_fold_predictions(stored, new_folder(stored.sparkSession, f"predictions-{name}"), groups)
    return stored


def cross_validated_predictions_mlr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out scores of the fifty-step regression in eight repeated five-fold runs."""
    preds = Validation(Study(spark, tables_dir)).mlr_predictions()
    return _written_with_files(preds, "cv-mlr", ["run", "fold"])


def cross_validate_mlr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled cross-validated AUC of the fifty-step regression per run."""
    preds = Validation(Study(spark, tables_dir)).mlr_predictions()
    return evaluation.roc_auc(preds, ["run"])


def cross_validate_mlr_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled cross-validated AUC per run of the exact least-squares fit, to
    compare with the fifty-step regression of cross_validate_mlr."""
    preds = Validation(Study(spark, tables_dir)).mlr_predictions(converged=True)
    return evaluation.roc_auc(preds, ["run"])


def cross_validated_roc_curve_mlr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC curve of the pooled cross-validated regression scores per run."""
    preds = Validation(Study(spark, tables_dir)).mlr_predictions()
    return evaluation.roc_curve(preds, ["run"])


def cross_validated_predictions_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out SVM margins: regularization 1 over 12 runs and 10 over 5 runs."""
    preds = Validation(Study(spark, tables_dir)).svm_predictions()
    return _written_with_files(preds, "cv-svm", ["regularization", "run", "fold"])


def cross_validate_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled cross-validated SVM AUC per regularization and run."""
    preds = Validation(Study(spark, tables_dir)).svm_predictions()
    return evaluation.roc_auc(preds, ["regularization", "run"])


def repeated_cv_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cross-validated AUC over runs with a normal 95% interval per model."""
    validation = Validation(Study(spark, tables_dir))
    mlr = evaluation.roc_auc(validation.mlr_predictions(), ["run"]).select(
        F.lit("mlr").alias("model"), F.lit(None).cast("double").alias("regularization"), "run", "auc"
    )
    svm = evaluation.roc_auc(validation.svm_predictions(), ["regularization", "run"]).select(
        F.lit("svm").alias("model"), "regularization", "run", "auc"
    )
    return evaluation.mean_confidence_interval(mlr.unionByName(svm), ["model", "regularization"])


def fold_selected_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 100 genes per fold chosen from the other folds' files only."""
    return Validation(Study(spark, tables_dir)).fold_selected_genes()


def fold_selected_cross_validation_mlr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated regression AUC with genes reselected inside each training fold."""
    preds = Validation(Study(spark, tables_dir)).fold_selected_predictions("mlr")
    return pooled_and_per_fold_auc(preds)


def fold_selected_cross_validation_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated SVM AUC with genes reselected inside each training fold."""
    preds = Validation(Study(spark, tables_dir)).fold_selected_predictions("svm")
    return pooled_and_per_fold_auc(preds)


def gene_selection_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each gene is among the top 100 of the training files, over eight
    repeated five-fold splits."""
    return Validation(Study(spark, tables_dir)).selection_stability()


def fold_selected_cross_validation_repeated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean AUC of the regression over eight runs with a normal 95% interval, with genes
    reselected inside every training fold."""
    validation = Validation(Study(spark, tables_dir))
    files = kept(validation.repeated_folds(MLR_RUNS).select("sample_file", (F.col("run") - 1).alias("cv"), "fold"))
    aucs = evaluation.roc_auc(kept(validation.nested_models(files, MLR_RUNS).regression_scores()), ["cv"])
    summary = evaluation.mean_confidence_interval(aucs.withColumn("all", F.lit(1)), ["all"])
    one = spark.range(1).select(F.lit(1).alias("all"))
    return one.join(summary, "all", "left").select(F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean", "sd", "lo", "hi")


def choose_regularization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SVM's regularization chosen inside the training files of every fold, and the
    AUC that this way of choosing reaches on the held-out files."""
    return Validation(Study(spark, tables_dir)).choice_of_regularization()
