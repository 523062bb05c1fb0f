"""Groups of rows for NumPy code in tasks, with large groups cut into blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(rows: DataFrame, key: str, item: str, weight: str, limit: int) -> DataFrame:
    """``rows`` with ``pair``, ``block`` and ``first_pair``, so that items of a key meet in small groups.

    A key whose items weigh at most ``limit`` together is one group.  A heavier
    one is cut into blocks of about that weight by a hash of ``item``, and a row
    appears once for every other block: every two items of the key share a
    value of ``pair``, and no group holds more than two blocks.  ``first_pair``
    marks one of the groups in which two items of the same block meet.
    """
    heavy = rows.groupBy(key).agg(F.ceil(F.sum(weight) / limit).cast("int").alias("blocks")).where("blocks > 1")
    rows = rows.join(heavy, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("block", F.pmod(F.xxhash64(item, F.lit(7)), F.col("blocks")).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != F.col("block")) | (F.col("blocks") == 1))
    rows = rows.withColumn("other", F.explode(others))
    first = F.when(F.col("block") == 0, F.lit(1)).otherwise(0)
    rows = rows.withColumn("first_pair", (F.col("blocks") == 1) | (F.col("other") == first))
    return rows.withColumn("pair", F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other"))).drop("blocks", "other")


def by_group(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` dealt out and sorted so that each group's rows follow each other."""
    return rows.repartition(key).sortWithinPartitions(key)


def groups(batches: Iterator[pa.RecordBatch], key: int = 0) -> Iterator[pa.Table]:
    """The groups of sorted rows, each as one table."""
    open_parts: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if open_parts and values[a] != last:
                yield pa.Table.from_batches(open_parts)
                open_parts = []
            open_parts.append(batch.slice(a, b - a))
            last = values[a]
    if open_parts:
        yield pa.Table.from_batches(open_parts)
