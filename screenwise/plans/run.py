"""The whole study from its original delimited-text inputs.

Reads the clinical export, the file map and a directory of per-sample
expression files; writes the holdout predictions of the fifty-step
regression and of the linear SVM as headerless (label, score) text, and the
positive and negative gene networks as GDF graph files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.operators import evaluation, features, network, screening
from screenwise.plans.jobs import study_networks
from screenwise.plans.study import DEFAULT_K, Study
from screenwise.plans.validation import Validation
from screenwise.session import new_folder
from screenwise.sources import text


@dataclass
class StudyOutputs:
    mlr_predictions: str
    svm_predictions: str
    networks: str


def run_study(
    spark: SparkSession,
    clinical_path: str,
    sample_map_path: str,
    expression_dir: str,
    output_dir: str,
    k: int = DEFAULT_K,
) -> StudyOutputs:
    """Run screening, both holdout models and the networks; ``output_dir`` must not hold earlier output."""
    study = Study.from_frames(
        text.scan_clinical(spark, clinical_path),
        text.scan_sample_map(spark, sample_map_path),
        text.scan_expression_dir(spark, expression_dir),
        k,
    )
    out = StudyOutputs(f"{output_dir}/mlr", f"{output_dir}/svm", f"{output_dir}/networks")
    text.write_predictions(study.predictions(study.mlr_model), out.mlr_predictions)
    text.write_predictions(study.predictions(study.svm_model), out.svm_predictions)
    pairs = network.vector_pair_correlation(spark, study.vectors, study.selected_ids, len(features.VECTOR_COVARIATES))
    network.write_gdf(network.gene_networks(screening.sign_groups(study.selected), pairs), out.networks)
    return out


def run_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole study from stored tables, and a report of the files it wrote.

    Genes are ranked once for the vectors, both cross-validated models and both
    networks.  Every run writes to a folder of its own: one file per model and
    fold, and one graph file per network.  The report has a row for each of the
    four outputs: its text lines and, for predictions, positives and pooled AUC.
    """
    study, out = Study(spark, tables_dir), new_folder(spark, "study")
    validation = Validation(study)
    text.write_fold_predictions(validation.mlr_predictions(runs=1), f"{out}/mlr_predictions", ["fold"])
    text.write_fold_predictions(validation.svm_predictions({1.0: 1}), f"{out}/svm_predictions", ["fold"])
    network.write_gdf(study_networks(study), f"{out}/networks")

    models = ["mlr_predictions", "svm_predictions"]
    mlr, svm = (text.scan_fold_predictions(spark, f"{out}/{m}", ["fold"]).withColumn("output", F.lit(m)) for m in models)
    scored = mlr.unionByName(svm)
    graphs = spark.read.text(f"{out}/networks").select(F.concat("network", F.lit("_network")).alias("output"))
    lines = scored.select("output").union(graphs).groupBy("output").agg(F.count("*").alias("lines"))
    wanted = spark.createDataFrame([(m,) for m in [*models, "positive_network", "negative_network"]], "output string")
    report = wanted.join(lines, "output", "left").join(evaluation.roc_auc(scored, ["output"]).drop("n"), "output", "left")
    positives = F.when(F.col("output").isin(models), F.coalesce("positives", F.lit(0))).cast("bigint")
    return report.select("output", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), positives.alias("positives"), "auc")
