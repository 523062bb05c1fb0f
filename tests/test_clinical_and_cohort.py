"""Worked cases for clinical coding, linking and the fact table."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from screenwise.operators import clinical, cohort

RECORD = "patient_barcode string, gender string, t_stage string, n_stage string, smoking_category string, " \
         "smoking_amount string, days_to_birth string, age_at_diagnosis string, form_completed_at timestamp_ntz"

# Made-up clinical rows covering every coding branch and every reject reason.
ROWS = [
    ("P1", "Male", "T1a", "N0", "Lifelong Non-smoker", "n/a", "-21915", "59"),
    ("P2", "Female", "T3", "N2", "Smoker", "40", "-29220", "78"),
    ("P3", "MALE", "T4", "N1", "Lifelong Non-smoker", "25", "-14610", "40"),
    ("P4", "Male", "TX", "N0", "Smoker", "10", "-21915", "59"),
    ("P5", "Male", "T2", "NX", "Smoker", "10", "-21915", "59"),
    ("P6", "Male", "T2", "N0", "Smoker", "n/a", "-21915", "59"),
    ("P7", "Male", "T2", "N0", "Smoker", "NaN", "-21915", "59"),
    ("P8", "Male", "T2", "N0", "Smoker", "10", "n/a", "59"),
    ("P9", "Male", "T2", "N0", "Smoker", "10", "-21915", "n/a"),
    ("P10", None, " T2", "N1 ", None, None, "NaN", None),
    ("P2", "Female", "T3", "N2", "Smoker", "40", "-29220", "78"),
]


@pytest.fixture(scope="module")
def records(spark):
    stamp = datetime.datetime(2015, 1, 1)
    return spark.createDataFrame([r + (stamp,) for r in ROWS], RECORD)


def test_coded_values(records):
    got = {r["patient_barcode"]: r for r in clinical.prepare_clinical(records).collect()}
    expected = {
        "P1": (0.0, 0.25, 0.0, 0.0, 0.6, 1.0),
        "P2": (1.0, 0.75, 1.0, 0.4, 0.8, 2.0),
        "P3": (1.0, 1.0, 1.0, 0.0, 0.4, 0.0),
    }
    assert set(got) == set(expected)
    for patient, values in expected.items():
        row = got[patient]
        coded = tuple(row[c] for c in clinical.COVARIATES)
        assert coded == pytest.approx(values, abs=1e-12)
    assert clinical.prepare_clinical(records).filter(F.col("patient_barcode") == "P2").count() == 2


def test_rejects_name_the_first_failing_check(records):
    reasons = {r["patient_barcode"]: r["reason"] for r in clinical.clinical_rejects(records).collect()}
    assert reasons == {
        "P4": "t_stage",
        "P5": "n_stage",
        "P6": "smoking_amount",
        "P7": "smoking_amount",
        "P8": "days_to_birth",
        "P9": "age_at_diagnosis",
        "P10": "smoking_amount",
    }


def test_negative_smoking_amounts(spark):
    made_up = [("A", "Smoker", "-10"), ("B", "Smoker", "-9"), ("C", "Lifelong Non-smoker", "-20"), ("D", None, " -1e1 "), ("E", "Smoker", "-9.99")]
    rows = [(p, "Male", "T1", "N0", category, amount, "-21915", "59", None) for p, category, amount in made_up]
    records = spark.createDataFrame(rows, RECORD)
    assert {r["patient_barcode"]: r["smoking"] for r in clinical.prepare_clinical(records).collect()} == {"B": -0.09, "C": 0.0, "E": -0.0999}
    assert {(r["patient_barcode"], r["reason"]) for r in clinical.clinical_rejects(records).collect()} == {("A", "smoking_amount"), ("D", "smoking_amount")}


@pytest.mark.parametrize("patient,reason", [("P4", "t_stage"), ("P5", "n_stage"), ("P6", "smoking_amount"), ("P8", "days_to_birth"), ("P9", "age_at_diagnosis")])
def test_strict_mode_names_the_failing_record(records, patient, reason):
    good = clinical.prepare_clinical(records.where("patient_barcode IN ('P1', 'P2', 'P3')"), strict=True)
    assert good.count() == 4
    with pytest.raises(Exception, match=f"check of {reason}, clinical_record {patient}"):
        clinical.prepare_clinical(records.where(F.col("patient_barcode").isin("P1", patient)), strict=True).collect()


def test_strict_mode_for_files_and_expression(spark):
    schema = "sample_file string, gene_key string, normalized_count double"
    good = ("a.genes.normalized_results", "G|1", 2.0)
    assert cohort.load_expression(spark.createDataFrame([good], schema), strict=True).count() == 1
    for bad, reason in ((("b.txt", "G|1", 1.0), "suffix"), (good[:1] + ("G", 1.0), "gene_key"), (good[:2] + (None,), "count")):
        with pytest.raises(Exception, match=f"check of {reason}, file {bad[0]}, gene"):
            cohort.load_expression(spark.createDataFrame([good, bad], schema), strict=True).collect()
    files = spark.createDataFrame([("a", "PATIENT00001-01A"), ("b", "short")], "sample_file string, sample_barcode string")
    with pytest.raises(Exception, match="check of sample_barcode, file b, barcode short"):
        cohort.check_links(files).collect()


def test_strict_checks_share_the_scan(records):
    plan = clinical.prepare_clinical(records, strict=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan") == 1


def test_kept_and_rejected_partition_the_input(records):
    kept = clinical.prepare_clinical(records).count()
    rejected = clinical.clinical_rejects(records).count()
    assert kept + rejected == records.count()


def test_linking_and_fact_table(spark):
    # Made-up cohort: a patient with two files, a patient with none, a file
    # without a patient, a repeated map row, a repeated gene with two counts
    # and a file of another kind.
    coded = spark.createDataFrame(
        [("PATIENT00001", 0.0, 0.5, 1.0, 0.1, 0.6, 1.0), ("PATIENT00002", 1.0, 0.25, 0.0, 0.0, 0.5, 2.0)],
        "patient_barcode string, gender double, tumor_size double, label double, smoking double, age double, tumor_age double",
    )
    files = spark.createDataFrame(
        [
            ("a.genes.normalized_results", "PATIENT00001-01A"),
            ("b.genes.normalized_results", "PATIENT00001-11A"),
            ("b.genes.normalized_results", "PATIENT00001-11A"),
            ("c.genes.normalized_results", "STRANGER0001-01A"),
            ("d.isoforms.normalized_results", "PATIENT00001-01A"),
            ("file_name", "barcode"),
            ("e.genes.normalized_results", None),
        ],
        "sample_file string, sample_barcode string",
    )
    links = cohort.link_clinical_to_files(coded, files)
    assert sorted(r["sample_file"] for r in links.collect()) == [
        "a.genes.normalized_results",
        "b.genes.normalized_results",
        "b.genes.normalized_results",
        "d.isoforms.normalized_results",
    ]
    stamp = datetime.datetime(2014, 1, 1)
    expression = spark.createDataFrame(
        [
            ("a.genes.normalized_results", "G|1", 20000.0, stamp),
            ("a.genes.normalized_results", "G|1", 10000.0, stamp),
            ("a.genes.normalized_results", "G|1", 10000.0, stamp),
            ("a.genes.normalized_results", "H|2", None, stamp),
            ("b.genes.normalized_results", "G|1", 5000.0, stamp),
            ("c.genes.normalized_results", "G|1", 5000.0, stamp),
            ("d.isoforms.normalized_results", "uc001", 1.0, stamp),
            ("a.genes.normalized_results", "ZNF|12a", 1.0, stamp),
        ],
        "sample_file string, gene_key string, normalized_count double, delivered_at timestamp_ntz",
    )
    facts = cohort.build_fact_table(cohort.load_expression(expression), links)
    got = sorted((r["sample_file"], r["feature_id"], r["value"]) for r in facts.collect())
    assert got == [("a.genes.normalized_results", 1, 1.0), ("b.genes.normalized_results", 1, 0.5)]
    reasons = sorted(r["reason"] for r in cohort.expression_rejects(expression).collect())
    assert reasons == ["count", "gene_key", "suffix"]


def _deliveries(spark):
    """Made-up values: a control file delivered by every task, and files whose rows are scattered."""
    rows = spark.range(0, 6000, 1, 6).select(F.when(F.col("id") % 3 == 0, "control").otherwise(F.concat(F.lit("f"), F.col("id") % 7)).alias("sample_file"), (F.col("id") % 50).cast("int").alias("feature_id"), F.pmod(F.xxhash64("id"), F.lit(5)).cast("double").alias("value"))
    return rows, rows.toPandas()


def test_facts_are_shuffled_per_file(spark):
    rows, pdf = _deliveries(spark)
    lists = cohort.value_lists(rows)
    assert lists.count() == 6 * 8  # one row per task and file, not one per gene
    least = pdf.groupby(["sample_file", "feature_id"])["value"].min()
    found = cohort.list_rows(cohort.merge_lists(lists)).toPandas()
    assert len(found) == len(least)
    assert found.set_index(["sample_file", "feature_id"])["value"].sort_index().equals(least)


def test_changed_values_name_what_they_replace(spark):
    lists = spark.createDataFrame(
        [("a", [1, 2, 3], [5.0, 5.0, 5.0], 1.0, True), ("a", [3], [2.0], 1.0, True), ("a", [2, 3, 4], [4.0, 3.0, 1.0], 1.0, False), ("b", [1], [1.0], 0.0, False)],
        f"{cohort.LISTS}, label double, new boolean",
    )
    changed = {tuple(r) for r in cohort.changed_values(lists).collect()}
    assert changed == {(1, 1.0, 5.0, None), (3, 1.0, 2.0, 3.0)}


def test_duplicates_across_tasks(spark):
    rows, pdf = _deliveries(spark)
    once = spark.createDataFrame([("once", 1, 1.0), ("zero", 1, 0.0), ("zero", 1, -0.0)], rows.schema)
    found = cohort.duplicate_measurements(rows.union(once))
    assert "feature_id" not in "".join(line for line in found._jdf.queryExecution().toString().splitlines() if "hashpartitioning" in line)
    found = found.toPandas().set_index(["sample_file", "feature_id"]).sort_index()
    assert found.loc[("zero", 1)].tolist() == [2, 1, 0.0, 0.0]
    assert "once" not in found.index.get_level_values(0)
    wanted = pdf.groupby(["sample_file", "feature_id"])["value"].agg(["size", "nunique", "min", "max"])
    wanted = wanted[wanted["size"] > 1]
    assert (found.drop("zero").to_numpy() == wanted.to_numpy()).all()
