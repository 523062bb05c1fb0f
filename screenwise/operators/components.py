"""Connected components of very large graphs, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.session import work_root


def _saved(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges in the shared checkpoint folder, and a fingerprint of the set."""
    edges = edges.checkpoint()
    return edges, tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (columns ``a`` and ``b``).

    A component is named by its smallest node.  In turns, every node's larger
    neighbours, then its smaller ones, are linked to the smallest neighbour; the
    number of edges never grows, and after few rounds each component is a star.
    Each node only needs the minimum of its neighbours, so a node with very many
    of them is aggregated before the shuffle and no group is ever gathered.
    """
    work_root(edges.sparkSession)
    edges, before = _saved(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    )
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = large.where("a > b")
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(lowest, "a")
        small = joined.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest.select("a", F.col("m").alias("b")))
        edges, now = _saved(small.distinct())
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select(F.col("b"), F.col("b")).distinct())
