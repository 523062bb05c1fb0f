"""Near-duplicate documents by compressed MinHash registers (HyperMinHash).

Documents are linked when the Jaccard similarity of their word shingles is at
least 0.75.  The steps:

1. Each distinct shingle set becomes one class, named by its smallest document.
2. Each of 128 registers keeps the minimum of its own hash of all shingles,
   stored in 16 bits as the number of leading zeros and ten mantissa bits.
3. Classes that agree in a band of four registers share a bucket.  Within a
   bucket, those whose estimated similarity, corrected for registers that agree
   by chance, comes near the threshold are joined into candidate clusters.
4. Within a cluster the similarities of all pairs are computed on the full
   shingle sets, and connected components of the true links name the groups.

Two documents at the threshold share no bucket with a probability of 0.000005.
Buckets and clusters of any size are cut into blocks that meet in pairs, and a
task returns only edges that connect, at most one for each row it read.

A text that is null or has no words is linked with nothing.  A row with a null
``doc_id`` is linked with nothing either: its component is null and it is kept.
Rows with equal ``doc_id`` count as one document with several texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.llm.groups import block_pairs, by_group, groups
from screenwise.llm.shingles import mix, shingle_sets
from screenwise.operators.components import connected_components
from screenwise.session import ship_library, written

SHINGLE_WORDS = 5
MIN_PERCENT = 75

BANDS, BAND_REGISTERS = 32, 4
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
#: Share of registers that agree by chance: equal leading zeros (about a third) and equal mantissas.
CHANCE = 0.35 / 2**MANTISSA_BITS
#: Five standard deviations of the estimate below the threshold.
MIN_ESTIMATE = MIN_PERCENT / 100 - 5 * (0.75 * 0.25 / REGISTERS) ** 0.5

_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
_OFFSETS = mix(np.arange(1001, REGISTERS + 1001, dtype=np.uint64))

BUCKET_ROWS = 4_000  # classes compared at once in a bucket: twice this many
CLUSTER_SHINGLES = 1_000_000  # shingles of a block of full sets; a set counts as 500 at least
_BATCH_CHARS = 1_000_000


def registers(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compressed registers of each non-empty set, as rows of 16-bit numbers."""
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    lowest = np.empty((len(sizes), REGISTERS), dtype=np.uint64)
    for k in range(REGISTERS):
        lowest[:, k] = np.minimum.reduceat(shingles * _FACTORS[k] + _OFFSETS[k], starts)
    mantissa, exponent = np.frexp(lowest.astype(np.float64))
    fraction = ((2 * mantissa - 1) * 2**MANTISSA_BITS).astype(np.uint16)
    return (np.minimum(64 - exponent, 63).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | fraction


def _text_slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of bounded length together; one long text is a range of its own."""
    start = chars = 0
    for i, text in enumerate(texts):
        chars += len(text or "")
        if chars >= _BATCH_CHARS:
            yield start, i + 1
            start, chars = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for a, b in _text_slices(texts):
            shingles, sizes = shingle_sets(texts[a:b], SHINGLE_WORDS)
            full = sizes > 0
            keys = np.zeros((len(sizes), 2), dtype=np.int64)
            signatures: list[bytes | None] = [None] * len(sizes)
            if full.any():
                starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                keys[full, 0] = np.add.reduceat(shingles, starts).view(np.int64)
                keys[full, 1] = np.bitwise_xor.reduceat(mix(shingles), starts).view(np.int64)
                for i, row in zip(np.flatnonzero(full), registers(shingles, sizes[full]), strict=True):
                    signatures[i] = row.astype("<u2").tobytes()
            columns = [batch.column(0).slice(a, b - a), pa.array(sizes), pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key_a", "key_b", "signature"])


def _linked(near, n: int) -> tuple[list[int], list[int]]:
    """Edges from each reached item to the smallest one it is connected to.

    ``near(i, rest)`` tells which of the items ``rest`` are linked with ``i``.
    Items once reached are not compared again.
    """
    left, heads, tails = np.arange(n), [], []
    while len(left) > 1:
        head, left = left[0], left[1:]
        queue = [head]
        while queue and len(left):
            hit = near(queue.pop(), left)
            new = left[hit]
            left = left[~hit]
            queue.extend(new.tolist())
            heads.extend([head] * len(new))
            tails.extend(new.tolist())
    return heads, tails


def _edges(ids: pa.ChunkedArray, heads: list[int], tails: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids.take(heads).combine_chunks(), ids.take(tails).combine_chunks()], ["a", "b"])


def _plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges between classes of a bucket whose estimated similarity may do."""
    enough = (MIN_ESTIMATE * (1 - CHANCE) + CHANCE) * REGISTERS
    for group in groups(batches):
        rows = np.frombuffer(b"".join(group.column("signature").to_pylist()), dtype="<u2").reshape(-1, REGISTERS)
        heads, tails = _linked(lambda i, rest, rows=rows: (rows[rest] == rows[i]).sum(axis=1) >= enough, len(rows))
        if heads:
            yield _edges(group.column("item"), heads, tails)


def _shared(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, in columns of bounded width."""
    order = np.argsort(shingles, kind="stable")
    ordered, owner = shingles[order], np.repeat(np.arange(len(sizes)), sizes)[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    column = np.cumsum(new) - 1
    repeated = np.bincount(column)[column] > 1
    owner, column = owner[repeated], np.cumsum(new & repeated)[repeated] - 1
    total = np.zeros((len(sizes), len(sizes)), dtype=np.float32)
    width = 4096
    cuts = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + width + 1, width))
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        part = np.zeros((len(sizes), min(width, column[b - 1] - k * width + 1)), dtype=np.float32)
        part[owner[a:b], column[a:b] - k * width] = 1
        total += part @ part.T
    return total


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges between classes of a cluster that are truly similar, on full sets."""
    for group in groups(batches):
        texts, found, counts = group.column("text").to_pylist(), [], []
        for a, b in _text_slices(texts):
            shingles, sizes = shingle_sets(texts[a:b], SHINGLE_WORDS)
            found.append(shingles)
            counts.append(sizes)
        sizes = np.concatenate(counts)
        both = _shared(np.concatenate(found), sizes)
        links = 100 * both >= MIN_PERCENT * (sizes[:, None] + sizes[None, :] - both)
        heads, tails = _linked(lambda i, rest, links=links: links[i, rest], len(sizes))
        if heads:
            yield _edges(group.column("item"), heads, tails)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest document reachable over links) and ``kept`` (it is that document)."""
    spark = docs.sparkSession
    ship_library(spark)
    kind = dict(docs.dtypes)["doc_id"]
    edge = f"a {kind}, b {kind}"
    signed = written(
        docs.select("doc_id", "text").mapInArrow(_signed, f"doc_id {kind}, n_shingles long, key_a long, key_b long, signature binary"),
        "signatures",
    )
    keys = ["key_a", "key_b", "n_shingles"]
    classes = written(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*keys)
        .agg(F.min("doc_id").alias("item"), F.first("signature").alias("signature")),
        "classes",
    )

    size = 2 * BAND_REGISTERS
    bands = F.array(*[F.xxhash64(F.substring("signature", size * k + 1, size), F.lit(k)) for k in range(BANDS)])
    banded = classes.select("item", F.explode(bands).alias("bucket"))
    # Most buckets of a group have the same members; each set of members is looked at once.
    members = [F.count("*").alias("n"), F.min("item").alias("least"), F.bit_xor(F.xxhash64("item")).alias("members")]
    buckets = banded.groupBy("bucket").agg(*members).where("n > 1").groupBy("n", "least", "members").agg(F.min("bucket").alias("bucket"))
    shared = banded.join(buckets.select("bucket"), "bucket").withColumn("one", F.lit(1))
    shared = block_pairs(shared, "bucket", "item", "one", BUCKET_ROWS).select("pair", "item")
    shared = by_group(shared.join(classes.select("item", "signature"), "item").select("pair", "item", "signature"), "pair")
    clusters = connected_components(shared.mapInArrow(_plausible, edge)).withColumnRenamed("node", "item")

    texts = clusters.join(classes.select("item", F.greatest("n_shingles", F.lit(500)).alias("weight")), "item")
    texts = block_pairs(texts, "component", "item", "weight", CLUSTER_SHINGLES).select("pair", "item")
    texts = texts.join(docs.select(F.col("doc_id").alias("item"), "text"), "item").select("pair", "item", "text")
    linked = connected_components(by_group(texts, "pair").mapInArrow(_verified, edge)).withColumnRenamed("node", "item")

    named = classes.join(linked, "item", "left").select(*keys, F.coalesce("component", "item").alias("component_id"))
    out = signed.drop("signature").join(named, keys, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    out = out.select("doc_id", "n_shingles", component.alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
