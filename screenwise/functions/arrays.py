"""Reduction of per-task partial sums held in array columns.

Map tasks that fold their rows into partial sums (moment matrices, SVM
gradients and curvature) emit one row per task and group, with the sums in
array columns.  ``reduce_partials`` adds those rows inside Spark, so the driver
receives one row per group however many tasks there were.  With many tasks it
adds in two levels, each over about the square root of their number.  The additions
are NumPy sums over the group's Arrow batch.  ``in_few_tasks`` keeps the number of
partial rows from growing with the input.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Tasks whose partial rows are added at once.
ADDED_AT_ONCE = 16


def in_few_tasks(rows: DataFrame) -> DataFrame:
    """``rows`` in no more partitions than the cluster has cores.  More tasks would
    not end sooner, but each would send sums of its own."""
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def _stack(values) -> np.ndarray | None:
    arrays = [np.asarray(v, dtype=float) for v in values if v is not None and len(v) > 0]
    return np.stack(arrays) if arrays else None


def _combiner(keys, sums, array_sums, array_mins, array_maxs, concats, columns):
    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        out = {k: [pdf[k].iloc[0]] for k in keys}
        for c in sums:
            out[c] = [pdf[c].sum()]
        for names, reducer in ((array_sums, np.sum), (array_mins, np.min), (array_maxs, np.max)):
            for c in names:
                stacked = _stack(pdf[c])
                out[c] = [None if stacked is None else reducer(stacked, axis=0)]
        for c in concats:
            parts = [np.asarray(v, dtype=float) for v in pdf[c] if v is not None]
            out[c] = [np.concatenate(parts) if parts else np.zeros(0)]
        return pd.DataFrame(out)[columns]

    return combine


def reduce_partials(
    partials: DataFrame,
    keys: list[str],
    sums: list[str] = (),
    array_sums: list[str] = (),
    array_mins: list[str] = (),
    array_maxs: list[str] = (),
    concats: list[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """One row per key from per-task partial rows.

    Scalars in ``sums`` are added; arrays in ``array_sums`` are added
    element-wise (empty arrays count as absent, a key with none gets null);
    ``array_mins`` and ``array_maxs`` take element-wise extremes; arrays in
    ``concats`` are concatenated.  ``tasks`` is the task count of the producing
    stage when the caller already knows it; each task has at most one row per
    key, so the rows of a single task need no adding.
    """
    columns = [*keys, *sums, *array_sums, *array_mins, *array_maxs, *concats]
    rows = partials.select(*columns)
    tasks = partials.rdd.getNumPartitions() if tasks is None else tasks
    if tasks <= 1:
        return rows
    kinds = [list(c) for c in (sums, array_sums, array_mins, array_maxs, concats)]
    if tasks > ADDED_AT_ONCE:
        groups = math.isqrt(tasks)
        spread = rows.select(*keys, F.pmod(F.spark_partition_id(), F.lit(groups)).alias("_part"), *columns[len(keys):])
        inner = _combiner([*keys, "_part"], *kinds, spread.columns)
        rows = spread.groupBy(*keys, "_part").applyInPandas(inner, spread.schema).drop("_part")
    return rows.groupBy(*keys).applyInPandas(_combiner(list(keys), *kinds, columns), partials.select(*columns).schema)
