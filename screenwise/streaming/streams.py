"""Structured Streaming versions of the fact table, the gene correlations and
the prediction AUC.

Input tables are read as file streams, so new files are picked up as they
arrive and batch sizes follow ``maxFilesPerTrigger``.  Progress lives in a
checkpoint folder under the shared work folder; a stopped query restarted
with the same output folder resumes from its last committed batch.

Every sink is a ``foreachBatch`` function whose writes are keyed by the batch
id.  Each write goes to a new folder, and readers take one complete table per
batch, so a batch replayed after a failure counts once:

* the prediction AUC keeps per-score class counts in a streaming
  aggregation (Spark's state store) and recomputes the exact AUC of every
  run from those counts after each batch;
* the fact table keeps, per batch, the smallest values of each (file, gene)
  key seen in that batch, as lists per file.  Because the kept fact is a minimum, the table is
  the minimum over the batch tables (merge on read), and a late row can only
  lower it.  Every ``COMPACT_EVERY`` batches the tables are folded into a new
  base version, so reads do not grow with the stream's age;
* gene correlations come from one row of sums per gene.  A batch looks up the
  earlier values of its own keys, in the buckets of its own files only, and takes
  the replaced ones out of the sums.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.operators import clinical as clin
from screenwise.operators import cohort, evaluation, running_moments
from screenwise.session import complete_batches, newest_complete, path_kind, work_root
from screenwise.sources import tables

PREDICTION_GROUPS = ["model", "regularization", "run"]
# Batches between compactions of the streamed fact table.
COMPACT_EVERY = 16
# Folders over which stored values are spread by file, so that a batch reads few of them.
FILE_BUCKETS = 64


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over a table: a directory of Parquet files, or a single
    ``<name>.parquet`` file inside ``tables_dir``."""
    path = tables.table_path(tables_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if path_kind(spark, path) == "dir":
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _bind(stream: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Bind stream columns by position to a fixed schema, as the batch readers do."""
    return stream.select(*[stream[c].cast(kind).alias(name) for c, (name, kind) in zip(stream.columns, fields)])


def _new_table(root: str, part: str, batch_id: int) -> str:
    return f"{root}/{part}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------- prediction AUC


def prediction_auc_stream(spark: SparkSession, tables_dir: str, output: str, max_files: int | None = None) -> DataFrame:
    """Run (or resume) the streaming AUC job writing into ``output``; return
    the current AUC table."""
    schema = spark.read.parquet(tables.table_path(tables_dir, "fold_scores")).schema
    stream = stream_table(spark, tables_dir, "fold_scores", schema, max_files)
    rows = _bind(stream, tables.FOLD_SCORE_FIELDS)
    counts = evaluation.score_counts(rows, PREDICTION_GROUPS)

    def publish(batch: DataFrame, batch_id: int) -> None:
        result = evaluation.auc_from_counts(batch, PREDICTION_GROUPS)
        result.write.parquet(_new_table(output, "auc", batch_id))

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), f"{output}/checkpoint")
    return current_prediction_auc(spark, output)


def current_prediction_auc(spark: SparkSession, output: str) -> DataFrame:
    """The AUC table of the newest batch."""
    _, path = newest_complete(spark, f"{output}/auc")
    return spark.read.parquet(path)


# ---------------------------------------------------------------- facts and correlations


def _static_covariates(spark: SparkSession, tables_dir: str) -> DataFrame:
    clinical = clin.prepare_clinical(tables.read_clinical_records(spark, tables_dir))
    links = cohort.link_clinical_to_files(clinical, tables.read_sample_files(spark, tables_dir))
    return cohort.file_covariates(links)


def current_lists(spark: SparkSession, output: str, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
    """Lists of values per file, of which the smallest per gene counts: the latest compacted base and
    the batch tables written after it, up to the batch ``before`` and in some file buckets if given."""
    base = newest_complete(spark, f"{output}/base", before)
    since, parts = base or (-1, None)
    updates = [p for i, p in complete_batches(spark, f"{output}/updates").items() if i > since and (before is None or i < before)]
    chosen = spark.createDataFrame([], cohort.LISTS)
    for path in [*([parts] if parts else []), *updates]:
        table = spark.read.parquet(path)
        if buckets is not None and "bucket" in table.columns:
            table = table.where(F.col("bucket").isin(buckets))
        chosen = chosen.unionByName(table.select("sample_file", "feature_id", "value"))
    return chosen


def _write_lists(lists: DataFrame, path: str) -> None:
    """Lists of values in one folder per bucket of files."""
    bucket = F.pmod(F.xxhash64("sample_file"), F.lit(FILE_BUCKETS)).cast("int")
    lists.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(path)


def compact(spark: SparkSession, output: str, batch_id: int) -> None:
    """Fold the base and all batch tables up to ``batch_id`` into a new base.

    The new base gets a folder of its own.  Until it is complete, the older base
    and the batch tables give the same minima; a repeated compaction adds
    another base with the same content.
    """
    _write_lists(cohort.merge_lists(current_lists(spark, output, batch_id + 1)), _new_table(output, "base", batch_id))


def update_correlations(spark: SparkSession, output: str, batch_id: int, covariates: DataFrame) -> None:
    """The sums behind the correlations after a batch, from those before it, the
    batch's own values and the values that they replace."""
    own = spark.read.parquet(complete_batches(spark, f"{output}/updates")[batch_id])
    buckets = [r["bucket"] for r in own.select("bucket").distinct().collect()]
    earlier = current_lists(spark, output, batch_id, buckets)
    both = own.select(*earlier.columns, F.lit(True).alias("new")).unionByName(earlier.withColumn("new", F.lit(False)))
    labelled = cohort.changed_values(both.join(covariates.select("sample_file", "label"), "sample_file"))
    before = newest_complete(spark, f"{output}/moments", batch_id)
    state = spark.read.parquet(before[1]) if before else spark.createDataFrame([], running_moments.STATE)
    running_moments.apply_changes(state, labelled).write.parquet(_new_table(output, "moments", batch_id))


def current_facts(spark: SparkSession, output: str, covariates: DataFrame) -> DataFrame:
    """The fact table as of the last committed batch, with the file's covariates."""
    lists = current_lists(spark, output).join(covariates, "sample_file")
    return cohort.list_rows(cohort.merge_lists(lists)).select("sample_file", "feature_id", "value", *clin.COVARIATES)


def fact_table_stream(
    spark: SparkSession,
    tables_dir: str,
    output: str,
    max_files: int | None = None,
    with_correlations: bool = False,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Run (or resume) the streaming fact table job writing into ``output``.

    Each batch quarantines its rejected rows, writes the smallest value of
    each (file, gene) key it holds, and optionally updates the sums behind the
    label correlations.  Returns the current fact table.
    """
    schema = spark.read.parquet(tables.table_path(tables_dir, "expression_counts")).schema
    stream = _bind(stream_table(spark, tables_dir, "expression_counts", schema, max_files), tables.EXPRESSION_FIELDS)
    covariates = _static_covariates(spark, tables_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        cohort.expression_rejects(batch).write.parquet(_new_table(output, "rejects", batch_id))
        _write_lists(cohort.value_lists(cohort.load_expression(batch)), _new_table(output, "updates", batch_id))
        if with_correlations:
            update_correlations(batch.sparkSession, output, batch_id, covariates)
        if (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, output, batch_id)

    _run(stream.writeStream.foreachBatch(merge), f"{output}/checkpoint")
    return current_facts(spark, output, covariates)


def current_rejects(spark: SparkSession, output: str) -> DataFrame:
    """All rows that were quarantined, each batch once."""
    return spark.read.parquet(*complete_batches(spark, f"{output}/rejects").values())


def current_correlations(spark: SparkSession, output: str) -> DataFrame:
    """Each gene's correlation as of the newest batch; undefined ones have no row."""
    newest = newest_complete(spark, f"{output}/moments")
    state = spark.read.parquet(newest[1]) if newest else spark.createDataFrame([], running_moments.STATE)
    return running_moments.correlations(state)


def new_output(spark: SparkSession, name: str) -> str:
    """A fresh output folder under the shared work folder."""
    return f"{work_root(spark)}/streams/{name}-{uuid.uuid4().hex}"


def stream_prediction_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled AUC per model setting and run, maintained while scores stream in."""
    return prediction_auc_stream(spark, tables_dir, new_output(spark, "prediction-auc"))


def stream_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table built incrementally from streamed expression rows."""
    return fact_table_stream(spark, tables_dir, new_output(spark, "facts"))


def stream_label_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gene label correlations kept current while expression rows stream in."""
    output = new_output(spark, "correlations")
    fact_table_stream(spark, tables_dir, output, with_correlations=True)
    return current_correlations(spark, output)
