"""Delimited-text inputs and outputs in the layout of the original study files.

The clinical export, the file map and the per-sample expression files are
tab-separated text.  Fields are bound by position to a fixed all-text schema
(nothing is inferred), and every expression file of a directory is read in one
scan, each row tagged with the name of the file it came from.

Predictions are written as headerless tab-separated (label, score) lines,
one file per fold, replacing earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Zero-based columns of the clinical export that hold the fields we use, in
# the order patient, gender, T stage, N stage, smoking category, smoking
# amount, days to birth, age at diagnosis.
CLINICAL_COLUMNS = [1, 6, 20, 21, 41, 45, 55, 58]
CLINICAL_NAMES = [
    "patient_barcode",
    "gender",
    "t_stage",
    "n_stage",
    "smoking_category",
    "smoking_amount",
    "days_to_birth",
    "age_at_diagnosis",
]


def _text_schema(width: int) -> T.StructType:
    return T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)])


def _read_tsv(spark: SparkSession, path: str, width: int, header: bool, **options) -> DataFrame:
    return (
        spark.read.schema(_text_schema(width))
        .option("sep", "\t")
        .option("header", str(header).lower())
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .options(**options)
        .csv(path)
    )


def scan_clinical(spark: SparkSession, path: str, width: int = 59) -> DataFrame:
    """Clinical export: one header line, fields taken by position as text."""
    raw = _read_tsv(spark, path, width, header=True)
    return raw.select(*[F.col(f"c{i}").alias(name) for i, name in zip(CLINICAL_COLUMNS, CLINICAL_NAMES)]).withColumn(
        "form_completed_at", F.lit(None).cast("timestamp_ntz")
    )


def scan_sample_map(spark: SparkSession, path: str) -> DataFrame:
    """File map: (file name, barcode) per line, no header handling."""
    raw = _read_tsv(spark, path, 2, header=False)
    return raw.select(F.col("c0").alias("sample_file"), F.col("c1").alias("sample_barcode"))


def scan_expression_dir(spark: SparkSession, directory: str, suffix: str = "genes.normalized_results") -> DataFrame:
    """All expression files of ``directory`` ending in ``suffix``, in one scan.

    Each file has one header line and (gene key, count) columns; rows carry
    the base name of their file.  Listing is done by the file source, not by
    a loop on the driver.
    """
    raw = _read_tsv(spark, directory, 2, header=True, pathGlobFilter=f"*{suffix}")
    return raw.select(
        F.col("_metadata.file_name").alias("sample_file"),
        F.col("c0").alias("gene_key"),
        F.col("c1").try_cast("double").alias("normalized_count"),
        F.lit(None).cast("timestamp_ntz").alias("delivered_at"),
    )


GROUP_TYPES = {"run": "int", "fold": "int", "regularization": "double"}


def write_predictions(predictions: DataFrame, path: str, label: str = "label", score: str = "score") -> None:
    """Headerless tab-separated (label, score) lines in a new folder."""
    predictions.select(label, score).write.mode("errorifexists").option("sep", "\t").option("header", "false").csv(path)


def write_fold_predictions(predictions: DataFrame, path: str, groups: list[str], label: str = "label", score: str = "score") -> None:
    """One headerless (label, score) file per group (e.g. run and fold) under
    ``path/<group>=<value>/``; ``path`` must be new."""
    (
        predictions.select(*groups, label, score)
        .repartition(*groups)
        .write.mode("errorifexists")
        .option("sep", "\t")
        .option("header", "false")
        .partitionBy(*groups)
        .csv(path)
    )


def scan_fold_predictions(spark: SparkSession, path: str, groups: list[str]) -> DataFrame:
    """Read prediction files written by ``write_fold_predictions``; every line
    is a row (no header is assumed).  Group values come from the folders: run and
    fold as integers, regularization as a number or null."""
    schema = T.StructType(
        [T.StructField("label", T.DoubleType()), T.StructField("score", T.DoubleType())]
    )
    df = spark.read.schema(schema).option("sep", "\t").option("header", "false").csv(path)
    for name in groups:
        value = F.regexp_extract(F.col("_metadata.file_path"), f"{name}=([^/]*)", 1)
        value = F.when(value != "__HIVE_DEFAULT_PARTITION__", value)
        df = df.withColumn(name, value.cast(GROUP_TYPES.get(name, "string")))
    return df
