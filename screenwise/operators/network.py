"""Gene correlation networks.

Pairwise Pearson correlations are computed from co-moment sums rather than
by joining every sample's values with themselves, which would emit all
feature pairs of every sample as rows.  For all pairs, the features are cut into
blocks.  One task takes a pair of blocks, streams the samples through it as
NumPy matrix products, and emits each of its feature pairs once.

Two networks are built from the selected features: the features positively
correlated with the label and those negatively correlated.  A node's size is
(abs(r) - 0.16) * 200, not clamped; an edge joins two features of the same
network whose own correlation exceeds 0.5 in absolute value.
"""

from __future__ import annotations

import copy
import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenwise.operators.components import connected_components
from screenwise.operators.linear import moment_sums
from screenwise.session import collect_frame, kept, ship_library

# Node size: (abs(r) - NODE_OFFSET) * NODE_SCALE.
NODE_OFFSET = 0.16
NODE_SCALE = 200.0
# Edges need abs(r) strictly above this.
EDGE_THRESHOLD = 0.5

# Section headers of the GDF graph format, as graph viewers expect them.
GDF_NODE_HEADER = "nodedef>name Int,pearsCorCoef DOUBLE,signum INT"
GDF_EDGE_HEADER = "edgedef>node1 Int,node2 Int,weight DOUBLE"

# Features per block and samples per matrix product of the all-pairs sums.  A task
# holds about ten matrices of a block by a block, whatever the number of features or samples.
BLOCK = 512
SAMPLES_AT_ONCE = 256
# Samples that a task takes of a pair of blocks, about; more are spread over several
# tasks.  Their sums are added up in bands of this many features.
SLICE_SAMPLES, BAND = 20_000, 64


def vector_pair_correlation(spark: SparkSession, vectors: DataFrame, ids: list[int], offset: int = 5) -> DataFrame:
    """Pearson r of every pair of vector slots ``offset + i`` (feature ``ids[i]``).

    One distributed pass gives the co-moment sums of the gene slots; the k x k
    result is model-sized.  A slot whose minimum equals its maximum is
    constant and its pairs are undefined.
    """
    k = len(ids)
    genes = vectors.select(F.slice("features", offset + 1, k).alias("features"), F.lit(0.0).alias("label"))
    if k == 0:
        return spark.createDataFrame([], "src int, dst int, r double")
    stats = moment_sums(genes, [], width=k)
    if not stats:
        return spark.createDataFrame([], "src int, dst int, r double")
    m = stats[()]
    mean = m.sx / m.n
    cov = m.sxx / m.n - np.outer(mean, mean)
    constant = m.mn == m.mx
    sd = np.sqrt(np.maximum(np.diag(cov), 0.0))
    rows = []
    order = np.argsort(ids)
    for a in range(k):
        for b in range(a + 1, k):
            i, j = order[a], order[b]
            if constant[i] or constant[j] or sd[i] == 0 or sd[j] == 0:
                continue
            r = float(np.clip(cov[i, j] / (sd[i] * sd[j]), -1.0, 1.0))
            rows.append((int(ids[i]), int(ids[j]), r))
    return spark.createDataFrame(rows, "src int, dst int, r double")


class _BlockSums:
    """Sums over the samples that have both features, for every feature of one
    block with every feature of another."""

    def __init__(self, size: int, typical: list[np.ndarray]):
        self.start, self.ids = 0, np.zeros((2, size), dtype=np.int64)
        # Sums are taken about a typical value of each feature, which keeps them free of cancellation.
        self.shift = [np.append(t, np.zeros(size - len(t))) for t in typical]
        self.n, self.sx, self.sy, self.sxx, self.syy, self.sxy = np.zeros((6, size, size))
        self.low = np.full((2, size, size), np.inf)
        self.high = np.full((2, size, size), -np.inf)

    def add(self, samples: pd.DataFrame) -> None:
        x, there = [], []
        for side, name in enumerate("ab"):
            values = np.full((len(samples), self.ids.shape[1]), np.nan)
            for row, block in enumerate(samples[name]):
                place = np.asarray(block["place"])
                values[row, place] = block["value"]
                self.ids[side][place] = block["id"]
            x.append(values)
            there.append(~np.isnan(values))
        for side in range(2):
            low, high = _shared_extremes(x[side], there[side], there[1 - side])
            self.low[side] = np.minimum(self.low[side], low if side == 0 else low.T)
            self.high[side] = np.maximum(self.high[side], high if side == 0 else high.T)
        (a, b), (in_a, in_b) = (np.nan_to_num(v - shift) for v, shift in zip(x, self.shift, strict=True)), (m.astype(float) for m in there)
        self.n += in_a.T @ in_b
        self.sx += a.T @ in_b
        self.sy += in_a.T @ b
        self.sxx += (a * a).T @ in_b
        self.syy += in_a.T @ (b * b)
        self.sxy += a.T @ b

    def band(self, start: int) -> _BlockSums:
        """The sums of a few features of the first block, from place ``start`` on."""
        part, rows = copy.copy(self), slice(start, start + BAND)
        part.start, part.ids = start, [self.ids[0][rows], self.ids[1]]
        for name in ("n", "sx", "sy", "sxx", "syy", "sxy"):
            setattr(part, name, getattr(self, name)[rows])
        part.low, part.high, part.shift = self.low[:, rows], self.high[:, rows], None
        return part

    def merge(self, other: _BlockSums) -> None:
        """Add the sums of other samples."""
        self.ids = [np.maximum(mine, own) for mine, own in zip(self.ids, other.ids, strict=True)]
        for name in ("n", "sx", "sy", "sxx", "syy", "sxy"):
            setattr(self, name, getattr(self, name) + getattr(other, name))
        self.low, self.high = np.minimum(self.low, other.low), np.maximum(self.high, other.high)

    def correlations(self, same_block: bool, above: float | None = None) -> pd.DataFrame:
        defined = (self.n >= 2) & (self.low < self.high).all(axis=0)
        i, j = np.nonzero(np.triu(defined, 1 + self.start) if same_block else defined)
        n, sx, sy = self.n[i, j], self.sx[i, j], self.sy[i, j]
        # A spread of s has a sum of squares of at least s^2 / 2, whatever is lost in rounding.
        least = (self.high[:, i, j] - self.low[:, i, j]) ** 2 / 2
        var_x = np.maximum(self.sxx[i, j] - sx * sx / n, least[0])
        var_y = np.maximum(self.syy[i, j] - sy * sy / n, least[1])
        r = np.clip((self.sxy[i, j] - sx * sy / n) / np.sqrt(var_x) / np.sqrt(var_y), -1.0, 1.0)
        pairs = pd.DataFrame({"src": self.ids[0][i], "dst": self.ids[1][j], "n": n.astype(np.int64), "r": r})
        return pairs if above is None else pairs[np.abs(r) > above]


def _shared_extremes(x: np.ndarray, there: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest value of each column of ``x`` over the rows that each
    column of ``others`` has too.  Columns present in the same rows share the work."""
    patterns, which = np.unique(others, axis=1, return_inverse=True)
    low, high = np.where(there, x, np.inf), np.where(there, x, -np.inf)
    lows = np.stack([low[rows].min(axis=0, initial=np.inf) for rows in patterns.T], axis=1)
    highs = np.stack([high[rows].max(axis=0, initial=-np.inf) for rows in patterns.T], axis=1)
    return lows[:, which.reshape(-1)], highs[:, which.reshape(-1)]


def _block_sums(size: int, typical: np.ndarray, result):
    """``result`` of each pair of blocks and slice of samples and their sums, from rows
    in their order.  ``typical`` has a value for each feature."""

    def run(batches):
        group, sums = None, None
        for pdf in batches:
            for key, samples in pdf.groupby(["block_a", "block_b", "slice"]):
                if key != group:
                    if sums is not None:
                        yield result(group, sums)
                    group, sums = key, _BlockSums(size, [typical[b * size : (b + 1) * size] for b in key[:2]])
                for at in range(0, len(samples), SAMPLES_AT_ONCE):
                    sums.add(samples.iloc[at : at + SAMPLES_AT_ONCE])
        if sums is not None:
            yield result(group, sums)

    return run


def _packed(group: tuple, sums: _BlockSums) -> pd.DataFrame:
    starts = range(0, len(sums.n), BAND)
    return pd.DataFrame({"block_a": group[0], "block_b": group[1], "band": starts, "sums": [pickle.dumps(sums.band(s)) for s in starts]})


def _merged_correlations(pdf: pd.DataFrame, above: float | None) -> pd.DataFrame:
    """Correlations of a band of a pair of blocks from the sums of all its slices."""
    total = pickle.loads(pdf["sums"].iloc[0])
    for part in pdf["sums"].iloc[1:]:
        total.merge(pickle.loads(part))
    return total.correlations(pdf["block_a"].iloc[0] == pdf["block_b"].iloc[0], above)


def all_pairs_correlation(facts: DataFrame, key: str = "sample_file", feature: str = "feature_id", value: str = "value",
                          block: int = BLOCK, above: float | None = None) -> DataFrame:
    """Pairwise-complete Pearson r for every pair of features src < dst, or for those
    with abs(r) over ``above`` only: the others then never leave their task.

    For each pair, r is taken over the samples that have both features; n is
    their number, and pairs with fewer than two such samples or a side whose
    smallest value there equals its largest have no row.  ``facts`` has at most
    one value per sample and feature, none of them null.

    Each pair of blocks has tasks of its own.  Several tasks share the samples of a
    pair if these are many, and their sums are added up.
    """
    spark = facts.sparkSession
    ship_library(spark)
    place = F.row_number().over(Window.orderBy(feature)) - 1  # over one row per feature
    numbered = kept(facts.groupBy(feature).agg(F.percentile_approx(value, 0.5).alias("typical"), F.count("*").alias("n")).withColumn("_place", place))
    features = collect_frame(numbered.select("_place", "typical", "n").orderBy("_place"))
    typical, n_blocks = features["typical"].to_numpy(dtype=float), -(-len(features) // block)
    slices = -(-int(features["n"].max()) // SLICE_SAMPLES) if len(features) else 1
    blocks = (
        facts.join(F.broadcast(numbered.drop("typical", "n")), feature)  # one row per feature
        .groupBy(key, F.floor(F.col("_place") / block).cast("int").alias("block"))
        .agg(
            F.collect_list((F.col("_place") % block).cast("int")).alias("place"),
            F.collect_list(F.col(feature).cast("int")).alias("id"),
            F.collect_list(F.col(value).cast("double")).alias("value"),
        )
    )
    samples = blocks.groupBy(key).agg(F.collect_list(F.struct("block", "place", "id", "value")).alias("blocks"))
    pairs = (
        samples.select("blocks", F.pmod(F.xxhash64(key), F.lit(slices)).alias("slice"), F.explode("blocks").alias("a"))
        .select("slice", "a", F.explode(F.filter("blocks", lambda b: b["block"] >= F.col("a.block"))).alias("b"))
        .select(F.col("a.block").alias("block_a"), F.col("b.block").alias("block_b"), "slice", "a", "b")
    )
    order = ["block_a", "block_b", "slice"]
    # Numbered without gaps, so that no task gets two slices by chance while another has none.
    task = ((F.col("block_b") * (F.col("block_b") + 1) / 2 + F.col("block_a")) * slices + F.col("slice")).cast("int")
    tasks = max(1, slices * n_blocks * (n_blocks + 1) // 2)
    dealt, out = pairs.repartitionById(tasks, task).sortWithinPartitions(*order), "src int, dst int, n bigint, r double"
    if slices == 1:
        return dealt.mapInPandas(_block_sums(block, typical, lambda group, sums: sums.correlations(group[0] == group[1], above)), out)
    sums = dealt.mapInPandas(_block_sums(block, typical, _packed), "block_a int, block_b int, band int, sums binary")
    return sums.groupBy("block_a", "block_b", "band").applyInPandas(lambda pdf: _merged_correlations(pdf, above), out)


def network_nodes(groups: DataFrame, offset: float = NODE_OFFSET, scale: float = NODE_SCALE) -> DataFrame:
    """Node rows: size (abs(r) - offset) * scale and the sign of r."""
    return groups.select(
        "network",
        F.lit("node").alias("element"),
        F.col("feature_id").cast("int").alias("node1"),
        F.lit(None).cast("int").alias("node2"),
        ((F.abs("r") - offset) * scale).alias("weight"),
        F.signum("r").cast("int").alias("signum"),
    )


def network_edges(groups: DataFrame, pairs: DataFrame, threshold: float = EDGE_THRESHOLD) -> DataFrame:
    """Edge rows: pairs above the threshold whose ends share a network.

    The group table has one row per selected feature (bounded by k), so both
    lookups are broadcast.
    """
    strong = pairs.filter(~F.isnan("r") & (F.abs("r") > threshold))
    src_groups = F.broadcast(groups.select(F.col("feature_id").alias("src"), "network"))
    dst_groups = F.broadcast(groups.select(F.col("feature_id").alias("dst"), "network"))
    return (
        strong.join(src_groups, "src")
        .join(dst_groups, ["dst", "network"], "left_semi")
        .select(
            "network",
            F.lit("edge").alias("element"),
            F.col("src").cast("int").alias("node1"),
            F.col("dst").cast("int").alias("node2"),
            F.col("r").alias("weight"),
            F.lit(None).cast("int").alias("signum"),
        )
    )


def gene_networks(groups: DataFrame, pairs: DataFrame, threshold: float = EDGE_THRESHOLD) -> DataFrame:
    """Node and edge rows of the positive and negative networks."""
    return network_nodes(groups).unionByName(network_edges(groups, pairs, threshold))


def network_counts(networks: DataFrame, names: tuple[str, ...] = ("positive", "negative")) -> DataFrame:
    """Node and edge counts per network; every named network appears."""
    spark = networks.sparkSession
    counted = networks.groupBy("network").agg(
        F.count_if(F.col("element") == "node").alias("nodes"), F.count_if(F.col("element") == "edge").alias("edges")
    )
    wanted = spark.createDataFrame([(name,) for name in names], "network string")
    return wanted.join(counted, "network", "left").select(
        "network",
        F.coalesce("nodes", F.lit(0)).cast("bigint").alias("nodes"),
        F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges"),
    )


def network_degree(networks: DataFrame) -> DataFrame:
    """Per network and node: number of edges and the sum of absolute edge
    weights, zero for nodes without edges.  Edges are counted at both ends."""
    nodes = networks.filter(F.col("element") == "node").select("network", F.col("node1").alias("feature_id"))
    edges = networks.filter(F.col("element") == "edge")
    ends = edges.select("network", F.col("node1").alias("feature_id"), "weight").unionByName(
        edges.select("network", F.col("node2").alias("feature_id"), "weight")
    )
    per_node = ends.groupBy("network", "feature_id").agg(
        F.count(F.lit(1)).alias("degree"), F.sum(F.abs("weight")).alias("strength")
    )
    return nodes.join(per_node, ["network", "feature_id"], "left").select(
        "network",
        F.col("feature_id").cast("int"),
        F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
        F.coalesce("strength", F.lit(0.0)).alias("strength"),
    )


def gene_modules(pairs: DataFrame, threshold: float = EDGE_THRESHOLD) -> DataFrame:
    """Connected groups of genes over all pairs with abs(r) above ``threshold``,
    named by their lowest gene; genes without such a pair have no row."""
    links = pairs.where(F.abs("r") > threshold).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    modules = connected_components(links).toDF("feature_id", "module")
    return modules.join(modules.groupBy("module").agg(F.count("*").alias("size")), "module").select("feature_id", "module", "size")


def write_gdf(networks: DataFrame, path: str) -> None:
    """Write one GDF graph per network under ``path/network=<name>/``;
    ``path`` must be new.  Lines are ordered by section (node header, nodes, edge
    header, edges) and node id; each network is one file.  Both the positive and
    the negative network get one, even without nodes."""
    always = networks.sparkSession.sql("SELECT explode(array('positive', 'negative')) AS network")
    names = networks.select("network").union(always).distinct()
    headers = names.select(
        "network", F.lit(0).alias("_section"), F.lit(None).cast("int").alias("_a"), F.lit(None).cast("int").alias("_b"),
        F.lit(GDF_NODE_HEADER).alias("value"),
    ).unionByName(
        names.select(
            "network", F.lit(2).alias("_section"), F.lit(None).cast("int").alias("_a"), F.lit(None).cast("int").alias("_b"),
            F.lit(GDF_EDGE_HEADER).alias("value"),
        )
    )
    nodes = networks.filter(F.col("element") == "node").select(
        "network", F.lit(1).alias("_section"), F.col("node1").alias("_a"), F.lit(None).cast("int").alias("_b"),
        F.concat_ws(",", F.col("node1").cast("string"), F.col("weight").cast("string"), F.col("signum").cast("string")).alias("value"),
    )
    edges = networks.filter(F.col("element") == "edge").select(
        "network", F.lit(3).alias("_section"), F.col("node1").alias("_a"), F.col("node2").alias("_b"),
        F.concat_ws(",", F.col("node1").cast("string"), F.col("node2").cast("string"), F.col("weight").cast("string")).alias("value"),
    )
    lines = headers.unionByName(nodes).unionByName(edges)
    (
        lines.repartition("network")
        .sortWithinPartitions("network", "_section", "_a", "_b")
        .select("network", "value")
        .write.mode("errorifexists")
        .partitionBy("network")
        .text(path)
    )
