"""Linear regression on every feature there is, however many.

The regression on selected features works on the matrix of all their products,
which grows with the square of their number.  Here each gradient step is a pass
over the samples: tasks add up the gradient of their rows, Spark adds up the tasks,
and the driver moves the weights.  Memory grows with the number of features only.

Samples need not have all features.  A feature is standardized over the training
samples that have it, and counts as average in a sample that lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenwise.functions.arrays import in_few_tasks, reduce_partials
from screenwise.operators.linear import MLR_STEP_SIZE, MLR_STEPS
from screenwise.session import collect_frame, kept, ship_library


def long_rows(facts: DataFrame, covariates: list[str], key: str = "sample_file") -> DataFrame:
    """Facts as ``key``, label, ``feature`` and ``value``, with a row per sample and
    covariate too.  Features are named by text."""
    genes = facts.select(key, "label", F.col("feature_id").cast("string").alias("feature"), "value")
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in covariates])
    return genes.unionByName(facts.select(key, "label", *covariates).distinct().select(key, "label", F.inline(pairs)))


def feature_scales(rows: DataFrame) -> DataFrame:
    """Per feature, its ``place`` from 1, mean and deviation; constant features have no row.

    The places are one sort of one row per feature.
    """
    stats = rows.groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("scale"), (F.min("value") < F.max("value")).alias("varies"))
    place = F.row_number().over(Window.orderBy("feature"))
    return stats.where("varies AND scale > 0").select("feature", place.alias("place"), "mean", "scale")


def _gradient(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(weights))
        for batch in batches:
            label, places, values = batch.column(0).to_numpy(), batch.column(1), batch.column(2)
            sizes = np.diff(places.offsets.to_numpy())
            row = np.repeat(np.arange(len(sizes)), sizes)
            place, value = places.flatten().to_numpy(), values.flatten().to_numpy()
            error = weights[0] + np.bincount(row, value * weights[place], len(sizes)) - label
            total[0] += error.sum()
            total += np.bincount(place, value * error[row], len(weights))
        yield pa.RecordBatch.from_arrays([pa.array([1]), pa.array([total])], ["all", "gradient"])

    return run


def fit_wide_regression(rows: DataFrame, scales: DataFrame, key: str = "sample_file", steps: int = MLR_STEPS, step: float = MLR_STEP_SIZE) -> DataFrame:
    """``scales`` with the ``weight`` of each feature after ``steps`` gradient steps
    from zero, and a row for the intercept (null feature, place 0, mean 0, scale 1)."""
    spark = rows.sparkSession
    ship_library(spark)
    unit = rows.join(scales, "feature", "left").select(key, "label", F.struct("place", ((F.col("value") - F.col("mean")) / F.col("scale")).alias("value")).alias("entry"))
    entries = F.collect_list(F.when(F.col("entry.place").isNotNull(), F.col("entry")))
    vectors = kept(unit.groupBy(key, "label").agg(entries.alias("entries")).select("label", F.col("entries.place").alias("place"), F.col("entries.value").alias("value")))
    n, weights = vectors.count(), np.zeros(scales.count() + 1)
    for t in range(1, steps + 1 if n else 1):
        partial = in_few_tasks(vectors).mapInArrow(_gradient(weights), "all long, gradient array<double>")
        total = np.sum(np.stack(collect_frame(reduce_partials(partial, ["all"], array_sums=["gradient"]))["gradient"]), axis=0)
        weights = weights - step / np.sqrt(t) * total / n
    fitted = spark.createDataFrame([(i, float(w)) for i, w in enumerate(weights)], "place int, weight double")
    intercept = spark.range(1).select(F.lit(None).cast("string").alias("feature"), F.lit(0).alias("place"), F.lit(0.0).alias("mean"), F.lit(1.0).alias("scale"))
    return scales.unionByName(intercept).join(fitted, "place").select("feature", "place", "mean", "scale", "weight")


def score_wide(rows: DataFrame, model: DataFrame, key: str = "sample_file") -> DataFrame:
    """``key``, label and ``score`` of each sample, as a sum over its features."""
    weighted = rows.join(model.where("feature IS NOT NULL"), "feature", "left")
    part = F.coalesce(F.col("weight") * (F.col("value") - F.col("mean")) / F.col("scale"), F.lit(0.0))
    intercept = model.where("feature IS NULL").first()["weight"]
    return weighted.groupBy(key, "label").agg((F.sum(part) + intercept).alias("score"))
