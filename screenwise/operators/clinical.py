"""Cleaning and coding of raw clinical records.

Every record is checked field by field.  A record that passes every check
becomes one row of numeric covariates plus the binary lymph-node label; a
record that fails is routed to a quarantine table together with the first
check it failed.  Kept and quarantined rows together hold every input row once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.functions.checks import accept_rows
from screenwise.functions.parsing import N_STAGE_CODES, T_STAGE_CODES, code_lookup, parse_decimal

# The smoking category that means "never smoked", whatever amount is recorded.
NON_SMOKER = "Lifelong Non-smoker"
# The gender value coded 0; every other value, null included, is coded 1.
MALE = "Male"

DAYS_PER_CENTURY = 36525.0
DAYS_PER_YEAR = 365.25
PACK_YEAR_SCALE = 100.0
# Smoking amounts must lie above this; single-digit negative ones are kept as entered.
LEAST_AMOUNT = -10.0

COVARIATES = ["gender", "tumor_size", "label", "smoking", "age", "tumor_age"]

# Checks in the order they are reported for a rejected record.
REJECT_ORDER = ["smoking_amount", "days_to_birth", "age_at_diagnosis", "n_stage", "t_stage"]


def _coded_columns(df: DataFrame) -> dict[str, Column]:
    amount = parse_decimal(F.col("smoking_amount"))
    amount = F.when(amount > LEAST_AMOUNT, amount)
    days = parse_decimal(F.col("days_to_birth"))
    diagnosis_age = parse_decimal(F.col("age_at_diagnosis"))
    non_smoker = F.coalesce(F.col("smoking_category") == NON_SMOKER, F.lit(False))
    return {
        "gender": F.when(F.col("gender") == MALE, F.lit(0.0)).otherwise(F.lit(1.0)),
        "tumor_size": code_lookup(F.col("t_stage"), T_STAGE_CODES),
        "label": code_lookup(F.col("n_stage"), N_STAGE_CODES),
        "smoking": F.when(non_smoker, F.lit(0.0)).otherwise(amount / PACK_YEAR_SCALE),
        "age": -days / DAYS_PER_CENTURY,
        "tumor_age": -days / DAYS_PER_YEAR - diagnosis_age,
        "_days": days,
        "_diagnosis_age": diagnosis_age,
    }


def _reject_reason(coded: dict[str, Column]) -> Column:
    failures = {
        "smoking_amount": coded["smoking"].isNull(),
        "days_to_birth": coded["_days"].isNull(),
        "age_at_diagnosis": coded["_diagnosis_age"].isNull(),
        "n_stage": coded["label"].isNull(),
        "t_stage": coded["tumor_size"].isNull(),
    }
    reason = None
    for name in REJECT_ORDER:
        reason = F.when(failures[name], F.lit(name)) if reason is None else reason.when(failures[name], F.lit(name))
    return reason


def with_checks(records: DataFrame) -> DataFrame:
    """Records with their coded covariates (prefixed ``coded_``) and a
    ``reason`` that is null when the record is kept."""
    coded = _coded_columns(records)
    return records.select(
        "*",
        *[coded[name].alias(f"coded_{name}") for name in COVARIATES],
        _reject_reason(coded).alias("reason"),
    )


def prepare_clinical(records: DataFrame, strict: bool = False) -> DataFrame:
    """One covariate row per record that passes every check; repeats kept.

    With ``strict``, a record that fails stops the job with an error that names
    its patient and the check, instead of being left out.
    """
    checked = with_checks(records)
    accepted = accept_rows(F.col("reason"), strict, clinical_record=F.col("patient_barcode"))
    return checked.filter(accepted).select("patient_barcode", *[F.col(f"coded_{name}").alias(name) for name in COVARIATES])


def unstaged_patients(records: DataFrame) -> DataFrame:
    """Coded covariates of records whose lymph-node stage is unknown but which pass
    every other check, of patients without any record that passes all."""
    checked = with_checks(records)
    staged = checked.filter(F.col("reason").isNull()).select("patient_barcode")
    unknown = checked.filter((F.col("reason") == "n_stage") & F.col("coded_tumor_size").isNotNull())
    coded = [F.col(f"coded_{name}").alias(name) for name in COVARIATES if name != "label"]
    return unknown.join(staged, "patient_barcode", "left_anti").select("patient_barcode", *coded)


def clinical_rejects(records: DataFrame) -> DataFrame:
    """Records that cleaning drops, unchanged, with the first failing check."""
    original = records.columns
    return with_checks(records).filter(F.col("reason").isNotNull()).select(*original, "reason")


def clinical_value_profile(records: DataFrame, fields: tuple[str, ...] = ("gender", "t_stage", "n_stage", "smoking_category")) -> DataFrame:
    """Frequency of each raw value of the coded fields, nulls included.

    One pass: the fields are unpivoted into (field, value) pairs and counted,
    so the scan is read once whatever the number of fields.
    """
    pairs = records.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).cast("string").alias("value")) for name in fields])
        ).alias("pair")
    )
    return pairs.groupBy("pair.field", "pair.value").agg(F.count(F.lit(1)).alias("rows"))
