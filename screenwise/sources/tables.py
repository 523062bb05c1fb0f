"""Readers for the study's Parquet tables.

Each reader binds the stored columns to a fixed schema by position, so a
renamed column in a delivery does not silently change what a job reads, and
selects only the columns the jobs use so that the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Clinical record fields in stored order; all but the timestamp are text.
CLINICAL_FIELDS = [
    "patient_barcode",
    "gender",
    "t_stage",
    "n_stage",
    "smoking_category",
    "smoking_amount",
    "days_to_birth",
    "age_at_diagnosis",
]

SAMPLE_FILE_FIELDS = ["sample_file", "sample_barcode"]

EXPRESSION_FIELDS = [
    ("sample_file", "string"),
    ("gene_key", "string"),
    ("normalized_count", "double"),
    ("delivered_at", "timestamp_ntz"),
]

FOLD_SCORE_FIELDS = [
    ("model", "string"),
    ("regularization", "double"),
    ("run", "int"),
    ("fold", "int"),
    ("sample_file", "string"),
    ("label", "double"),
    ("score", "double"),
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def bind_by_position(df: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Rename and cast the first ``len(fields)`` columns of ``df`` by position."""
    stored = df.columns
    if len(stored) < len(fields):
        raise ValueError(f"expected at least {len(fields)} columns, found {len(stored)}")
    return df.select(*[df[stored[i]].cast(kind).alias(name) for i, (name, kind) in enumerate(fields)])


def read_clinical_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clinical records as eight text fields plus the form timestamp."""
    df = spark.read.parquet(table_path(tables_dir, "clinical_records"))
    fields = [(name, "string") for name in CLINICAL_FIELDS] + [("form_completed_at", "timestamp_ntz")]
    return bind_by_position(df, fields)


def read_sample_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file-to-barcode map as two text columns, header row and all."""
    df = spark.read.parquet(table_path(tables_dir, "sample_files"))
    return bind_by_position(df, [(name, "string") for name in SAMPLE_FILE_FIELDS])


def read_expression_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form expression rows: file, gene key, count and delivery time."""
    df = spark.read.parquet(table_path(tables_dir, "expression_counts"))
    return bind_by_position(df, EXPRESSION_FIELDS)


def read_fold_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out prediction scores of cross-validation runs."""
    df = spark.read.parquet(table_path(tables_dir, "fold_scores"))
    return bind_by_position(df, FOLD_SCORE_FIELDS)
