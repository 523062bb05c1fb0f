"""Near-duplicate embeddings by cross-polytope hashing.

Vectors of one label are linked when their cosine is at least 0.98.  A hash
function rotates a vector at random (three rounds of sign flips and a fast
Hadamard transform) and takes the closest signed axis.  Two functions together
name a bucket of a table.  Each vector also enters the buckets that its
second-closest axes name, so near pairs that a boundary separates still meet.
Every pair that shares a bucket is compared in double precision.

Equal vectors of a label form one class first.  A vector that is null, zero or
holds a null or non-finite component is linked with nothing, and neither is one
without a label or id.  Vectors of different lengths are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.llm.groups import block_pairs, by_group, groups
from screenwise.llm.shingles import mix
from screenwise.operators.components import connected_components
from screenwise.session import ship_library, written

MIN_COSINE = 0.98
TABLES = 8
ROTATIONS = 3
BUCKET_ROWS = 2_000
SEED = 20_177


def _hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(n, width // (2 * step), 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return rows


def _axes(rows: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The closest and the second-closest signed axis after a random rotation."""
    rng = np.random.default_rng(seed)
    for _ in range(ROTATIONS):
        rows = _hadamard(rows * rng.choice([-1.0, 1.0], rows.shape[1])) / np.sqrt(rows.shape[1])
    size = np.abs(rows)
    at = np.arange(len(rows))
    first = size.argmax(axis=1)
    size[at, first] = -1
    second = size.argmax(axis=1)
    return first * 2 + (rows[at, first] < 0), second * 2 + (rows[at, second] < 0)


def buckets(vectors: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Bucket keys of each vector, three for each table; ``salts`` keeps labels apart."""
    width = max(2, 1 << (vectors.shape[1] - 1).bit_length())
    rows = np.zeros((len(vectors), width))
    rows[:, : vectors.shape[1]] = vectors
    keys = []
    for table in range(TABLES):
        (a, a2), (b, b2) = _axes(rows, SEED + 2 * table), _axes(rows, SEED + 2 * table + 1)
        for x, y in ((a, b), (a2, b), (a, b2)):
            keys.append(mix(mix((x * (2 * width) + y).astype(np.uint64) * np.uint64(TABLES) + np.uint64(table)) ^ salts))
    return np.stack(keys, axis=1).view(np.int64)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("embedding")
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            part = batch.filter(pa.array(lengths == length))
            vectors = part.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
            salts = mix(part.column("salt").to_numpy().view(np.uint64) + np.uint64(length))
            keys = pa.ListArray.from_arrays(pa.array(np.arange(0, 3 * TABLES * part.num_rows + 1, 3 * TABLES, dtype=np.int32)), pa.array(buckets(vectors, salts).ravel()))
            yield pa.RecordBatch.from_arrays([part.column("item"), keys], ["item", "buckets"])


def _join_groups(group: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of ``i`` and ``j`` in place; a group is named by its first member."""
    while True:
        a, b = group[i], group[j]
        apart = a != b
        if not apart.any():
            return
        i, j = i[apart], j[apart]
        np.minimum.at(group, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (group != (above := group[group])).any():
            group[:] = above


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector of a group: copies in the classes linked to it here, and
    the first vector of the group that it reaches over links, itself if it comes first.

    A pair that shares several buckets counts in the smallest of them only.
    """
    for group in groups(batches):
        n = group.num_rows
        vectors = group.column("embedding").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(n, -1)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        copies, block = group.column("copies").to_numpy(), group.column("block").to_numpy()
        bucket = group.column("bucket")[0].as_py()
        own = group.column("own").to_pylist()
        keys = np.full((n, 3 * TABLES), 0, dtype=np.int64)
        for i, k in enumerate(own):
            keys[i, : len(k)] = k
        filled = np.arange(3 * TABLES)[None, :] < np.array([len(k) for k in own])[:, None]
        smaller = filled & (keys < bucket)
        split = block.min() != block.max()
        first_pair = group.column("first_pair").to_numpy(zero_copy_only=False)
        links, first = np.zeros(n, dtype=np.int64), np.arange(n)
        for a in range(0, n, 256):
            i, j = np.nonzero(vectors[a : a + 256] @ vectors.T >= MIN_COSINE)
            i += a
            i, j = i[i != j], j[i != j]
            _join_groups(first, i, j)
            if split:  # pairs within a block meet in several groups and count in one
                here = (block[i] != block[j]) | first_pair[i]
                i, j = i[here], j[here]
            for b in range(0, len(i), 100_000):
                x, y = i[b : b + 100_000], j[b : b + 100_000]
                again = np.zeros(len(x), dtype=bool)
                for k in range(3 * TABLES):
                    again |= smaller[x, k] & ((keys[y] == keys[x, k][:, None]) & filled[y]).any(axis=1)
                np.add.at(links, x[~again], copies[y[~again]])
        hit = (first != np.arange(n)) | (links > 0)
        if hit.any():
            items = group.column("item").combine_chunks()
            yield pa.RecordBatch.from_arrays([items.filter(pa.array(hit)), items.take(pa.array(first[hit])), pa.array(links[hit])], ["a", "b", "links"])


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest one reachable) and ``kept``."""
    ship_library(vectors.sparkSession)
    kinds = dict(vectors.dtypes)
    rows = vectors.select("vec_id", "label", "embedding")
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    classes = written(
        rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("item"), F.count("*").alias("copies")), "vector-classes"
    )
    hashed = classes.select("item", F.xxhash64("label").alias("salt"), "embedding").mapInArrow(_hashed, f"item {kinds['vec_id']}, buckets array<long>")
    hashed = written(hashed, "vector-buckets").select("item", F.explode(F.array_distinct("buckets")).alias("bucket"))
    members = [F.count("*").alias("n"), F.min("item").alias("least"), F.bit_xor(F.xxhash64("item")).alias("members")]
    shared = hashed.groupBy("bucket").agg(*members).where("n > 1").groupBy("n", "least", "members").agg(F.min("bucket").alias("bucket"))
    shared = hashed.join(shared.select("bucket"), "bucket")
    own = shared.groupBy("item").agg(F.collect_list("bucket").alias("own"))  # a fixed number at most
    met = block_pairs(shared.withColumn("one", F.lit(1)), "bucket", "item", "one", BUCKET_ROWS)
    met = met.join(own, "item").join(classes.select("item", "copies", "embedding"), "item")
    met = by_group(met.select("pair", "bucket", "item", "copies", "block", "first_pair", "own", "embedding"), "pair")
    found = written(met.mapInArrow(_matched, f"a {kinds['vec_id']}, b {kinds['vec_id']}, links long"), "vector-links")
    named = (
        classes.join(found.groupBy(F.col("a").alias("item")).agg(F.sum("links").alias("links")), "item", "left")
        .join(connected_components(found).withColumnRenamed("node", "item"), "item", "left")
        .select("label", "embedding", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "item").alias("component"), F.lit(True).alias("usable"))
    )
    out = rows.join(named, ["usable", "label", "embedding"], "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.col("links"), F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
