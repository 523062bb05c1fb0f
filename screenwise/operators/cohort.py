"""Linking clinical rows to expression files and building the fact table.

The fact table holds one row per (expression file, gene): the scaled value and
the covariates of the file's patient.  It is the input of every screening,
vector and network job.

Scale notes.  The expression table is the only large input.  One control file
is re-delivered with every batch and holds about a tenth of all rows, so no
step groups or joins raw expression rows by file alone:

* each task first collapses the repeats among many rows at once and lists what is
  left per file, so a file's long name and its covariates are shuffled once for
  all its genes, and the control file is no larger than others by then;
* the lists are joined with the covariates and merged per file in the same
  shuffle, and only then become rows again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.functions.checks import accept_rows
from screenwise.functions.parsing import gene_id, patient_of_barcode
from screenwise.operators.clinical import COVARIATES
from screenwise.session import ship_library

GENE_FILE_SUFFIX = "genes.normalized_results"
COUNT_SCALE = 10000.0
# Rows among which a task collapses repeats before anything is shuffled.
ROWS_AT_ONCE = 500_000


# ---------------------------------------------------------------- linking


def check_links(sample_files: DataFrame) -> DataFrame:
    """The file map, stopping the job at the first entry whose barcode is null or too
    short to name a patient."""
    reason = F.when(patient_of_barcode(F.col("sample_barcode")).isNull(), F.lit("sample_barcode"))
    return sample_files.filter(accept_rows(reason, True, file=F.col("sample_file"), barcode=F.col("sample_barcode")))


def link_clinical_to_files(clinical: DataFrame, sample_files: DataFrame) -> DataFrame:
    """Re-key coded clinical rows from patient to expression file.

    Inner join on the 12-character patient prefix of the sample barcode; a
    barcode that is null or too short has no prefix and matches nothing.
    Repeated rows on either side repeat their matches.
    """
    files = sample_files.select("sample_file", patient_of_barcode(F.col("sample_barcode")).alias("patient_barcode"))
    return clinical.join(files, "patient_barcode", "inner").select("sample_file", *COVARIATES)


def file_covariates(links: DataFrame) -> DataFrame:
    """One covariate row per file: the smallest combination when a file maps to several."""
    return links.groupBy("sample_file").agg(F.min(F.struct(*COVARIATES)).alias("c")).select("sample_file", "c.*")


# ---------------------------------------------------------------- expression


def _expression_checks(rows: DataFrame) -> tuple[Column, Column]:
    feature = gene_id(F.col("gene_key"))
    count = F.col("normalized_count")
    gene_file = F.coalesce(F.col("sample_file").endswith(GENE_FILE_SUFFIX), F.lit(False))
    count_ok = count.isNotNull() & ~F.isnan(count)
    reason = (
        F.when(~gene_file, F.lit("suffix"))
        .when(feature.isNull(), F.lit("gene_key"))
        .when(~count_ok, F.lit("count"))
    )
    return feature, reason


def load_expression(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Gene-level rows with an integer gene id and the count scaled down.

    Keeps rows of files ending in the gene-level suffix whose key carries an
    integer id after the first pipe and whose count is a number.  With ``strict``,
    any other row stops the job with an error that names its file and gene key.
    """
    feature, reason = _expression_checks(rows)
    return rows.filter(accept_rows(reason, strict, file=F.col("sample_file"), gene=F.col("gene_key"))).select(
        "sample_file",
        feature.alias("feature_id"),
        (F.col("normalized_count") / COUNT_SCALE).alias("value"),
    )


def expression_rejects(rows: DataFrame) -> DataFrame:
    """Rows that loading drops, unchanged, with the first failing check."""
    _, reason = _expression_checks(rows)
    return rows.select(*rows.columns, reason.alias("reason")).filter(F.col("reason").isNotNull())


# ---------------------------------------------------------------- facts


LISTS = "sample_file string, feature_id array<int>, value array<double>"


def _smallest(rows: pa.Table) -> pa.Table:
    """The smallest value of each file and gene."""
    least = rows.group_by(["file", "feature_id"], use_threads=False).aggregate([("value", "min")])
    return least.select(["file", "feature_id", "value_min"]).rename_columns(["file", "feature_id", "value"])


def _counted(rows: pa.Table) -> pa.Table:
    """How often each file and gene has each value."""
    counts = rows.group_by(["file", "feature_id", "value"], use_threads=False).aggregate([("times", "sum")])
    return counts.select(["file", "feature_id", "value", "times_sum"]).rename_columns(["file", "feature_id", "value", "times"])


def _listed(reduce):
    """One row per file with lists of its values, after ``reduce`` over many rows at a time."""

    def lists(files: list[pa.DictionaryArray], values: list[pa.RecordBatch]) -> pa.RecordBatch:
        name = pa.chunked_array(files).combine_chunks()
        rows = reduce(pa.Table.from_batches(values).append_column("file", name.indices))
        names = [c for c in rows.column_names if c != "file"]
        found = rows.group_by("file", use_threads=False).aggregate([(c, "list") for c in names]).combine_chunks()
        columns = [name.dictionary.take(found["file"].chunk(0)), *[found[f"{c}_list"].chunk(0) for c in names]]
        return pa.RecordBatch.from_arrays(columns, ["sample_file", *names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, values, rows = [], [], 0
        for batch in batches:
            if batch.num_rows:
                # Copies without the long name of each row, which would fill the memory.
                files.append(batch.column("sample_file").dictionary_encode())
                values.append(pa.concat_batches([batch.select(batch.schema.names[1:])]))
                rows += batch.num_rows
            if rows >= ROWS_AT_ONCE:
                yield lists(files, values)
                files, values, rows = [], [], 0
        if rows:
            yield lists(files, values)

    return run


def _values_of(lists: pa.Table, names: list[str]) -> pa.Table:
    """The values in the lists of one file."""
    values = pa.table({name: pc.list_flatten(lists[name]) for name in names})
    return values.append_column("file", pa.array([0] * len(values), pa.int32()))


def _merged(lists: pa.Table) -> pa.Table:
    """The lists of one file as a single one."""
    if lists.num_rows == 1:
        return lists
    least, merged = _smallest(_values_of(lists, ["feature_id", "value"])), lists.slice(0, 1)
    for name in ("feature_id", "value"):
        whole = pa.ListArray.from_arrays(pa.array([0, len(least)], pa.int32()), least[name].combine_chunks())
        merged = merged.set_column(merged.column_names.index(name), name, whole)
    return merged


def value_lists(measurements: DataFrame) -> DataFrame:
    """Genes and values as lists, in one or more rows per file.  The smallest value of a
    gene in all rows of its file counts."""
    ship_library(measurements.sparkSession)
    rows = measurements.select("sample_file", F.col("feature_id").cast("int").alias("feature_id"), "value")
    return rows.mapInArrow(_listed(_smallest), LISTS)


def merge_lists(lists: DataFrame) -> DataFrame:
    """One row per file from ``value_lists``.  Further columns are the same in all rows of a file."""
    return lists.groupBy("sample_file").applyInArrow(_merged, lists.schema)


def list_rows(merged: DataFrame) -> DataFrame:
    """One row per file and gene from ``merge_lists``."""
    others = [c for c in merged.columns if c not in ("sample_file", "feature_id", "value")]
    values = F.inline(F.arrays_zip("feature_id", "value")).alias("feature_id", "value")
    return merged.select("sample_file", *others, values).select("sample_file", "feature_id", "value", *others)


def _changed(lists: pa.Table) -> pa.Table:
    """New values of one file that are its first of a gene or smaller than the earlier one."""
    new, earlier = (
        _smallest(_values_of(lists.filter(part), ["feature_id", "value"])).sort_by("feature_id") for part in (lists["new"], pc.invert(lists["new"]))
    )
    at = pc.index_in(new["feature_id"], earlier["feature_id"].combine_chunks())
    changed = pa.table({"feature_id": new["feature_id"], "label": pa.repeat(lists["label"][0], len(new)), "value": new["value"], "old": earlier["value"].take(at)})
    return changed.filter(pc.fill_null(pc.less(changed["value"], changed["old"]), True))


def changed_values(lists: DataFrame) -> DataFrame:
    """feature_id, label, value and the ``old`` value that it replaces (null: none), from
    lists of values that are ``new`` or not, with the label of their file."""
    return lists.groupBy("sample_file").applyInArrow(_changed, "feature_id int, label double, value double, old double")


def build_fact_table(measurements: DataFrame, links: DataFrame) -> DataFrame:
    """One fact per (file, gene) of files with a linked clinical row.

    Among all joined (measurement, clinical) rows of a key the smallest by
    (value, covariates...) is kept.  Because the join pairs every measurement
    of a file with every clinical row of that file, that row is the smallest
    value together with the file's smallest covariate combination, so both
    sides are reduced before the join.
    """
    return list_rows(merge_lists(value_lists(measurements).join(file_covariates(links), "sample_file")))


def patient_facts(measurements: DataFrame, patients: DataFrame, sample_files: DataFrame) -> DataFrame:
    """Facts of files linked to ``patients``, who have covariates but no label.

    As in the fact table, the smallest of repeated measurements and of repeated
    covariate rows counts.  ``patient_barcode`` is kept.
    """
    covariates = [c for c in patients.columns if c != "patient_barcode"]
    files = sample_files.select("sample_file", patient_of_barcode(F.col("sample_barcode")).alias("patient_barcode"))
    linked = patients.join(files, "patient_barcode").groupBy("sample_file").agg(F.min(F.struct(*covariates, "patient_barcode")).alias("c"))
    return list_rows(merge_lists(value_lists(measurements).join(linked.select("sample_file", "c.*"), "sample_file")))


# ---------------------------------------------------------------- audits


def _repeated(lists: pa.Table) -> pa.Table:
    """The genes that one file has more than once."""
    counts = _counted(_values_of(lists, ["feature_id", "value", "times"]))
    genes = counts.group_by("feature_id", use_threads=False).aggregate([("times", "sum"), ("value", "count"), ("value", "min"), ("value", "max")])
    genes = genes.filter(pc.greater_equal(genes["times_sum"], 2))
    names = pa.repeat(lists["sample_file"][0], len(genes))
    columns = [names, *[genes[c] for c in ("feature_id", "times_sum", "value_count", "value_min", "value_max")]]
    return pa.table(columns, names=["sample_file", "feature_id", "n", "distinct_values", "min_value", "max_value"])


def duplicate_measurements(measurements: DataFrame) -> DataFrame:
    """(file, gene) pairs delivered more than once, with the spread of values.

    Each task first counts exact repeats among many rows at once, which collapses the
    re-delivered control file, and lists them per file.
    """
    ship_library(measurements.sparkSession)
    # Adding 0 makes -0 and 0 the same value.
    rows = measurements.select("sample_file", F.col("feature_id").cast("int").alias("feature_id"), (F.col("value") + 0.0).alias("value"), F.lit(1).cast("long").alias("times"))
    lists = rows.mapInArrow(_listed(_counted), f"{LISTS}, times array<long>")
    found = "sample_file string, feature_id int, n long, distinct_values long, min_value double, max_value double"
    return lists.groupBy("sample_file").applyInArrow(_repeated, found)


def file_delivery_summary(rows: DataFrame, sample_files: DataFrame) -> DataFrame:
    """Per expression file: rows, distinct gene keys, delivery span, null counts, listing."""
    per_key = rows.groupBy("sample_file", "gene_key").agg(
        F.count(F.lit(1)).alias("k"),
        F.min("delivered_at").alias("first_delivered"),
        F.max("delivered_at").alias("last_delivered"),
        F.count_if(F.col("normalized_count").isNull()).alias("nulls"),
    )
    per_file = per_key.groupBy("sample_file").agg(
        F.sum("k").alias("rows"),
        F.count(F.lit(1)).alias("gene_keys"),
        F.min("first_delivered").alias("first_delivered"),
        F.max("last_delivered").alias("last_delivered"),
        F.sum("nulls").alias("null_counts"),
    )
    listed = sample_files.select("sample_file").distinct().withColumn("listed", F.lit(True))
    return per_file.join(listed, "sample_file", "left").select(
        "sample_file",
        "rows",
        "gene_keys",
        "first_delivered",
        "last_delivered",
        "null_counts",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
    )


def unlinked_records(clinical: DataFrame, sample_files: DataFrame, rows: DataFrame) -> DataFrame:
    """Patients, map entries and expression files that fail to link.

    Each kind is an anti join between two small key sets; the expression side
    is first reduced to its distinct file names with partial aggregation.
    """
    patients = clinical.select("patient_barcode").distinct()
    mapped = sample_files.select("sample_file", patient_of_barcode(F.col("sample_barcode")).alias("patient_barcode"))
    map_patients = mapped.select("patient_barcode").filter(F.col("patient_barcode").isNotNull()).distinct()
    map_files = sample_files.select("sample_file").distinct()
    expression_files = rows.select("sample_file").distinct()

    patient_without_file = patients.join(map_patients, "patient_barcode", "left_anti").select(
        F.lit("patient_without_file").alias("kind"), F.col("patient_barcode").alias("id")
    )
    file_without_patient = mapped.join(patients, "patient_barcode", "left_anti").select(
        F.lit("file_without_patient").alias("kind"), F.col("sample_file").alias("id")
    )
    file_without_map = expression_files.join(map_files, "sample_file", "left_anti").select(
        F.lit("file_without_map").alias("kind"), F.col("sample_file").alias("id")
    )
    file_without_expression = map_files.join(expression_files, "sample_file", "left_anti").select(
        F.lit("file_without_expression").alias("kind"), F.col("sample_file").alias("id")
    )
    return (
        patient_without_file.unionByName(file_without_patient)
        .unionByName(file_without_map)
        .unionByName(file_without_expression)
        .distinct()
    )
