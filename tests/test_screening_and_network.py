"""Worked case for correlation screening and the two networks."""

from __future__ import annotations

import numpy as np
import pytest

from screenwise.operators import features, network, screening

# Four made-up samples with labels 0, 0, 1, 1 and five features.
VALUES = {2: [1, 2, 3, 4], 10: [1, 1, 3, 3], 30: [4, 3, 2, 1], 40: [7, 7, 7, 7], 50: [1, 2, 2, 1]}
LABELS = [0.0, 0.0, 1.0, 1.0]


@pytest.fixture(scope="module")
def facts(spark):
    rows = []
    for feature, values in VALUES.items():
        for sample, (v, y) in enumerate(zip(values, LABELS)):
            rows.append((f"s{sample}", feature, float(v), 0.0, 0.5, y, 0.1, 0.6, 1.0))
    schema = "sample_file string, feature_id int, value double, gender double, tumor_size double, label double, " \
             "smoking double, age double, tumor_age double"
    return spark.createDataFrame(rows, schema)


def test_correlations(facts):
    r = {row["feature_id"]: row["r"] for row in screening.label_correlation(facts).collect()}
    assert set(r) == {2, 10, 30, 50}
    assert r[2] == pytest.approx(0.894427, abs=1e-6)
    assert r[10] == pytest.approx(1.0)
    assert r[30] == pytest.approx(-0.894427, abs=1e-6)
    assert r[50] == pytest.approx(0.0, abs=1e-12)


def test_top_two_breaks_the_tie_by_lower_id(facts):
    top = screening.top_k_features(screening.label_correlation(facts), 2)
    assert sorted(row["feature_id"] for row in top.collect()) == [2, 10]


def test_grouped_moments_match_hand_sums(facts):
    row = [r for r in screening.grouped_moments(facts).collect() if r["feature_id"] == 2][0]
    assert (row["n"], row["sx"], row["sy"], row["sxy"], row["sxx"], row["syy"]) == (4, 10.0, 2.0, 7.0, 30.0, 2.0)


def test_networks(spark, facts):
    selected = screening.top_k_features(screening.label_correlation(facts), 3)
    ids = sorted(r["feature_id"] for r in selected.collect())
    assert ids == [2, 10, 30]
    vectors = features.build_feature_vectors(facts, selected, len(ids))
    assert all(len(r["features"]) == 8 for r in vectors.collect())
    pairs = network.vector_pair_correlation(spark, vectors, ids)
    pair_r = {(r["src"], r["dst"]): r["r"] for r in pairs.collect()}
    assert pair_r[(2, 30)] == pytest.approx(-1.0)
    nets = network.gene_networks(screening.sign_groups(selected), pairs).collect()
    nodes = {(r["network"], r["node1"]): (r["weight"], r["signum"]) for r in nets if r["element"] == "node"}
    assert nodes[("positive", 2)][0] == pytest.approx(146.885438, abs=1e-6)
    assert nodes[("positive", 10)] == (pytest.approx(168.0), 1)
    assert nodes[("negative", 30)][1] == -1
    edges = [(r["network"], r["node1"], r["node2"], r["weight"]) for r in nets if r["element"] == "edge"]
    assert len(edges) == 1
    assert edges[0][:3] == ("positive", 2, 10)
    assert edges[0][3] == pytest.approx(0.894427, abs=1e-6)
    counts = {r["network"]: (r["nodes"], r["edges"]) for r in network.network_counts(spark.createDataFrame(nets)).collect()}
    assert counts == {"positive": (2, 1), "negative": (1, 0)}


def test_all_pairs_is_pairwise_complete(spark):
    # Made-up sparse facts: feature 3 is missing in one sample.
    rows = [("a", 1, 1.0), ("b", 1, 2.0), ("c", 1, 3.0), ("a", 3, 2.0), ("b", 3, 4.5), ("c", 4, 1.0), ("a", 4, 1.0)]
    facts = spark.createDataFrame(rows, "sample_file string, feature_id int, value double")
    got = {(r["src"], r["dst"]): (r["n"], r["r"]) for r in network.all_pairs_correlation(facts).collect()}
    assert got[(1, 3)][0] == 2 and got[(1, 3)][1] == pytest.approx(1.0)
    assert (1, 4) not in got and (3, 4) not in got


def test_constant_sides_have_no_correlation(spark):
    rows = [(1, 1.1, float(i % 3 == 0)) for i in range(1000)] + [(2, i / 7, 1.0) for i in range(1000)] + [(3, float(i), float(i % 2)) for i in range(1000)]
    facts = spark.createDataFrame(rows, "feature_id int, value double, label double").repartition(13)
    assert [r["feature_id"] for r in screening.label_correlation(facts).collect()] == [3]


def test_pairs_are_constant_only_over_their_shared_samples(spark):
    # Made-up facts: feature 1 has one huge value in a sample without feature 2, and is constant where feature 3 is.
    first = {"a": 0.001, "b": 0.002, "c": 0.004, "d": 1e9, "e": 0.001, "f": 0.001}
    second = {"a": 5.0, "b": 7.0, "c": 6.0}
    third = {"a": 1.0, "e": 2.0, "f": 3.0}
    rows = [(k, i, v) for i, values in ((1, first), (2, second), (3, third)) for k, v in values.items()]
    facts = spark.createDataFrame(rows, "sample_file string, feature_id int, value double")
    got = {(r["src"], r["dst"]): r["r"] for r in network.all_pairs_correlation(facts).collect()}
    assert set(got) == {(1, 2)}
    assert got[(1, 2)] == pytest.approx(np.corrcoef([0.001, 0.002, 0.004], [5.0, 7.0, 6.0])[0, 1])


@pytest.mark.parametrize("block,slice_samples", [(5, 10_000), (512, 10_000), (512, 10), (5, 10)])
def test_all_pairs_match_numpy(spark, monkeypatch, block, slice_samples):
    monkeypatch.setattr(network, "SLICE_SAMPLES", slice_samples)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 12)) * 10.0 ** rng.integers(-3, 6, size=12)
    x[rng.random(x.shape) < 0.2] = np.nan
    rows = [(f"s{i}", 10 * j, float(x[i, j])) for i in range(40) for j in range(12) if not np.isnan(x[i, j])]
    facts = spark.createDataFrame(rows, "sample_file string, feature_id int, value double")
    got = network.all_pairs_correlation(facts, block=block).toPandas().set_index(["src", "dst"])["r"]
    assert len(got) == 66
    for (i, j), r in got.items():
        both = ~np.isnan(x[:, i // 10]) & ~np.isnan(x[:, j // 10])
        assert r == pytest.approx(np.corrcoef(x[both, i // 10], x[both, j // 10])[0, 1], abs=1e-9)


def test_many_samples_of_a_pair_are_spread_over_tasks(spark, monkeypatch):
    """However many pairs of blocks there are: here six, more than cores."""
    monkeypatch.setattr(network, "SLICE_SAMPLES", 10)
    results = []
    block_sums = network._block_sums
    monkeypatch.setattr(network, "_block_sums", lambda size, typical, result: results.append(result) or block_sums(size, typical, result))
    x = np.random.default_rng(5).normal(size=(40, 210))
    facts = spark.createDataFrame([(f"s{i}", j, float(x[i, j])) for i in range(40) for j in range(210)], "sample_file string, feature_id int, value double")
    got = network.all_pairs_correlation(facts, block=70).toPandas()
    assert results == [network._packed]
    assert len(got) == len(got[["src", "dst"]].drop_duplicates()) == 210 * 209 // 2
    assert set(got["n"]) == {40}
    assert got["r"].to_numpy() == pytest.approx(np.corrcoef(x.T)[got["src"], got["dst"]], abs=1e-9)
