"""Turning raw model scores into observed risks that never fall with the score.

The result is the monotone least-squares fit: neighbouring scores are pooled as
long as a higher score has no higher share of positives.  Pooling works on any
pools of neighbours in the same way, so it first runs within value buckets and
then over what the buckets leave.  A task keeps its open pools only; their
shares rise strictly, so n rows have in the order of n ** (2 / 3) pools at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.operators.evaluation import bucketed_counts, score_counts
from screenwise.session import collect_frame, ship_library

RANGE = ["min_score", "max_score", "n", "positives"]


def _pooled(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Neighbouring ranges of each key, pooled until their shares rise strictly."""
    ranges = ranges.select(*keys, *RANGE).repartition(*keys).sortWithinPartitions(*keys, "min_score")
    names = ranges.columns

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, pools = None, []
        for batch in batches:
            done: list[tuple] = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[: len(keys)] != key:
                    done += [(*key, *p) for p in pools] if pools else []
                    key, pools = row[: len(keys)], []
                low, high, n, positives = row[len(keys) :]
                while pools and pools[-1][3] * n >= positives * pools[-1][2]:
                    low, _, more, more_positives = pools.pop()
                    n, positives = n + more, positives + more_positives
                pools.append((low, high, n, positives))
            if done:
                yield _batch(done, batch.schema)
            schema = batch.schema
        if pools:
            yield _batch([(*key, *p) for p in pools], schema)

    return ranges.mapInArrow(pool, ranges.schema).select(*names)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def calibrate_scores(df: DataFrame, groups: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Score ranges per group with rising observed probability of label 1.

    Rows without a score are left out; equal scores share a range.
    """
    ship_library(df.sparkSession)
    counts = bucketed_counts(df, score_counts(df, groups, score, label), groups, score)
    each = counts.select(
        *groups, "_bucket", F.col(score).alias("min_score"), F.col(score).alias("max_score"),
        (F.col("pos") + F.col("neg")).cast("bigint").alias("n"), F.col("pos").cast("bigint").alias("positives"),
    )
    pooled = _pooled(_pooled(each, [*groups, "_bucket"]), groups)
    return pooled.withColumn("probability", F.col("positives") / F.col("n"))


def likelihood(ranges: DataFrame, score: Column) -> Column:
    """The probability of the highest of ``ranges`` that starts at ``score`` or below,
    or of the lowest one; null without any.  ``ranges`` is one group's calibration,
    in the order of n ** (2 / 3) rows for n scores, and becomes part of the plan."""
    table = collect_frame(ranges.select("min_score", "probability").orderBy("min_score"))
    starts, probabilities = table["min_score"].to_numpy(float), table["probability"].to_numpy(float)

    @F.pandas_udf("double")
    def look_up(values: pd.Series) -> pd.Series:
        places = np.searchsorted(starts, values.to_numpy(float), side="right") - 1
        return pd.Series(probabilities[np.maximum(places, 0)])

    return look_up(score) if len(starts) else F.lit(None).cast("double")
