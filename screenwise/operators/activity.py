"""Common activity of modules of features, as one number per sample and module.

Each feature is standardized over the samples that have it and counts as average
in the others.  A module's activity is the weighted sum of its features that varies
most: their first principal component.

The matrix of all products within a module is never built, as a module may hold most
features.  Instead a few directions per module are multiplied with the samples
in each pass over them, and the best combination of all directions so far is
kept until another pass would not change it.  All modules share the passes; one with
no more features than directions needs a single one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenwise.functions.arrays import in_few_tasks, reduce_partials
from screenwise.operators.association import COVARIATES, adjust_p_values, partial_correlations
from screenwise.session import collect_frame, kept, ship_library, written

#: Directions per module and pass, and how many a module gathers before only the best go on.
DIRECTIONS, MOST_DIRECTIONS = 8, 96
#: Error of the component, as a share of its variance, at which it counts as found.
FOUND = 1e-10
ROWS_AT_ONCE = 256


def _entries(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Row, place and value of each entry, for some rows at a time, and their number.
    The batch ends with the columns of places and values."""
    for at in range(0, batch.num_rows, ROWS_AT_ONCE):
        part = batch.slice(at, ROWS_AT_ONCE)
        places, values = part.column(part.num_columns - 2), part.column(part.num_columns - 1)
        sizes = np.diff(places.offsets.to_numpy())
        yield np.repeat(np.arange(len(sizes)), sizes), places.flatten().to_numpy(), values.flatten().to_numpy(), len(sizes)


def _products(directions: np.ndarray, module: np.ndarray):
    """Sums over the samples of each feature's value times its module's activity along each direction."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(directions.shape)
        for batch in batches:
            for row, place, value, _ in _entries(batch):
                if not len(row):
                    continue
                # Places ascend within a row and those of a module are neighbours.
                new = np.r_[True, (np.diff(row) != 0) | (np.diff(module[place]) != 0)]
                activity = np.add.reduceat(value[:, None] * directions[place], np.flatnonzero(new))[np.cumsum(new) - 1]
                for k in range(directions.shape[1]):
                    total[:, k] += np.bincount(place, value * activity[:, k], len(total))
        yield pa.RecordBatch.from_arrays([pa.array([1]), pa.array([total.ravel()])], ["all", "total"])

    return run


class _Component:
    """Search for the first principal component of one module."""

    def __init__(self, size: int, random: np.random.Generator):
        self.basis = self.image = np.zeros((size, 0))
        self.next = np.eye(size) if size <= DIRECTIONS else np.linalg.qr(random.standard_normal((size, DIRECTIONS)))[0]
        self.weights = np.zeros(size)

    def add(self, image: np.ndarray) -> None:
        """Take in the products of the directions ``next`` and choose new ones, none if the component is found."""
        self.basis, self.image = np.hstack([self.basis, self.next]), np.hstack([self.image, image])
        inner = self.basis.T @ self.image
        variance, mix = np.linalg.eigh((inner + inner.T) / 2)
        variance, mix = variance[::-1][:DIRECTIONS], mix[:, ::-1][:, :DIRECTIONS]
        best = self.basis @ mix
        self.weights = best[:, 0] / np.linalg.norm(best[:, 0])
        error = self.image @ mix - best * variance
        if self.basis.shape[1] >= MOST_DIRECTIONS:
            self.basis, self.image = best, self.image @ mix
        sizes = np.linalg.norm(error, axis=0)
        if sizes[0] <= FOUND * variance[0]:
            self.next = np.zeros((len(error), 0))
            return
        new = error[:, sizes > FOUND * variance[0]]
        new = new / np.linalg.norm(new, axis=0)
        for _ in range(2):  # the second time removes what rounding left
            new = new - self.basis @ (self.basis.T @ new)
            left, spread, _ = np.linalg.svd(new, full_matrices=False)
            new = left[:, spread > 1e-8]
        self.next = new


def component_weights(samples: DataFrame, module: np.ndarray) -> np.ndarray:
    """Weight of every feature in its module's first principal component.

    ``samples`` has the columns ``place`` and ``value`` with each sample's features,
    and ``module`` the number of the module at each place, ascending.  Squared
    weights add up to 1 in a module, and its first feature has a positive one.
    """
    bounds = np.flatnonzero(np.r_[True, np.diff(module) != 0, True]) if len(module) else np.zeros(1, int)
    random = np.random.default_rng(0)
    parts = [(slice(a, b), _Component(b - a, random)) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    searched = parts
    while searched:
        directions = np.zeros((len(module), max(c.next.shape[1] for _, c in searched)))
        for at, component in searched:
            directions[at, : component.next.shape[1]] = component.next
        partial = in_few_tasks(samples.select("place", "value")).mapInArrow(_products(directions, module), "all long, total array<double>")
        total = np.sum(np.stack(collect_frame(reduce_partials(partial, ["all"], array_sums=["total"]))["total"]), axis=0).reshape(directions.shape)
        for at, component in searched:
            component.add(total[at, : component.next.shape[1]])
        searched = [(at, c) for at, c in searched if c.next.shape[1]]
    weights = np.zeros(len(module))
    for at, component in parts:
        weights[at] = component.weights if component.weights[0] >= 0 else -component.weights
    return weights


def module_activities(facts: DataFrame, modules: DataFrame, key: str = "sample_file", covariates: list[str] | None = None) -> DataFrame:
    """One row per sample of ``facts`` and module: ``key``, label, covariates, ``module``, ``activity``.

    ``modules`` gives each ``feature_id`` in a module its ``module``.  A sample without
    any feature of a module has activity 0 there.  Features that never vary have no weight.
    """
    spark = facts.sparkSession
    ship_library(spark)
    covariates = COVARIATES if covariates is None else covariates
    scales = facts.join(modules.select("feature_id", "module"), "feature_id").groupBy("module", "feature_id").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("scale"), (F.min("value") < F.max("value")).alias("varies")
    )
    place = F.row_number().over(Window.orderBy("module", "feature_id")) - 1  # over one row per feature
    scales = kept(scales.where("varies AND scale > 0").select("module", "feature_id", place.alias("place"), "mean", "scale"))
    module = collect_frame(scales.select("place", "module").orderBy("place"))["module"].to_numpy(dtype=np.int64)
    unit = facts.join(scales, "feature_id", "left").withColumn(
        "entry", F.when(F.col("place").isNotNull(), F.struct("place", ((F.col("value") - F.col("mean")) / F.col("scale")).alias("value")))
    )
    entries = unit.groupBy(key, "label", *covariates).agg(F.array_sort(F.collect_list("entry")).alias("entries"))
    samples = kept(entries.select(key, "label", *covariates, F.col("entries.place").alias("place"), F.col("entries.value").alias("value")))
    weights = component_weights(samples, module)
    names, number = np.unique(module, return_inverse=True)

    def activities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for row, place, value, n in _entries(batch):
                sums = np.bincount(row * len(names) + number[place], value * weights[place], n * len(names)) if len(names) else np.zeros(0)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * len(names), pa.int32()), pa.array(sums, pa.float64()))
                own = batch.slice(at, n)
                at += n
                yield pa.RecordBatch.from_arrays([*own.columns[:-2], lists], [*own.schema.names[:-2], "activities"])

    own = samples.drop("place", "value")
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in own.dtypes)
    found = samples.mapInArrow(activities, f"{kinds}, activities array<double>")
    numbered = found.select(*own.columns, F.posexplode("activities").alias("number", "activity"))
    table = spark.createDataFrame([(i, int(m)) for i, m in enumerate(names)], "number int, module int")
    return numbered.join(F.broadcast(table), "number").select(*own.columns, "module", "activity")


def module_associations(facts: DataFrame, modules: DataFrame) -> DataFrame:
    """Per module: its ``size`` and its activity's correlation with the label beyond the
    covariates, with p-values corrected for the number of modules."""
    tests = adjust_p_values(written(partial_correlations(module_activities(facts, modules), "module", "activity"), "module-associations"))
    sizes = modules.groupBy("module").agg(F.count("*").alias("size"))
    return tests.join(sizes, "module").select("module", "size", "n", "r", "p", "q")
