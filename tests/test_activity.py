"""Common activity of gene modules against a singular value decomposition."""

from __future__ import annotations

import numpy as np
import pytest
from test_association import direct, same

from screenwise.operators import activity, association, network
from screenwise.plans import jobs


def components(facts, modules: dict[int, list[int]]) -> dict[int, np.ndarray]:
    """Activity of each module in the samples of ``facts``, in order of their names."""
    out = {}
    for module, genes in modules.items():
        values = facts.pivot(index="sample_file", columns="feature_id", values="value").sort_index()[sorted(genes)].to_numpy()
        unit = np.nan_to_num((values - np.nanmean(values, axis=0)) / np.nanstd(values, axis=0))
        weights = np.linalg.svd(unit, full_matrices=False)[2][0]
        out[module] = unit @ weights * np.sign(weights[0])
    return out


def expected(facts, modules: dict[int, list[int]]) -> dict[int, tuple]:
    clinical = facts.drop_duplicates("sample_file").sort_values("sample_file")[["label", *association.COVARIATES]].to_numpy()
    rows = {m: [(a, *c) for a, c in zip(values, clinical, strict=True)] for m, values in components(facts, modules).items()}
    return {m: (len(modules[m]), *values) for m, values in direct(rows).items()}


def made_up_facts(spark, sizes: list[int], n: int = 90):
    """Values that follow one hidden factor per module, some of them missing."""
    rng = np.random.default_rng(5)
    clinical = rng.random((n, 6))
    clinical[:, 0] = rng.random(n) < 0.4
    rows, modules, gene = [], {}, 10
    for size in sizes:
        factor = rng.standard_normal(n) + clinical[:, 0]
        modules[gene] = list(range(gene, gene + size))
        for g in modules[gene]:
            values = 50 + factor * rng.choice([-1, 1]) * (1 + rng.random()) + 0.7 * rng.standard_normal(n)
            rows += [(f"f{i:03}", g, float(values[i]), *map(float, clinical[i])) for i in range(n) if g % 7 or rng.random() < 0.6]
        gene += size + 3
    rows += [(f"f{i:03}", 1, float(i), *map(float, clinical[i])) for i in range(n)]  # in no module
    names = ", ".join(f"{c} double" for c in ["value", "label", *association.COVARIATES])
    table = spark.createDataFrame([(g, m) for m, genes in modules.items() for g in genes], "feature_id int, module int")
    return spark.createDataFrame(rows, f"sample_file string, feature_id int, {names}"), table, modules


def test_modules_smaller_and_larger_than_a_pass(spark, monkeypatch):
    monkeypatch.setattr(activity, "MOST_DIRECTIONS", 24)  # so that the largest one starts anew from its best directions
    facts, table, modules = made_up_facts(spark, [2, 8, 9, 150])
    frame = facts.toPandas()
    got = {r["module"]: tuple(r)[1:] for r in activity.module_associations(facts.repartition(3), table).collect()}
    same(got, expected(frame, modules))
    rows = activity.module_activities(facts, table).toPandas()
    for module, values in components(frame, modules).items():
        own = rows[rows["module"] == module].sort_values("sample_file")
        assert own["activity"].to_numpy() == pytest.approx(values, rel=1e-7, abs=1e-7)


def test_without_modules_or_facts(spark):
    facts, table, _ = made_up_facts(spark, [2])
    assert activity.module_associations(facts, table.limit(0)).count() == 0
    assert activity.module_associations(facts.limit(0), table).count() == 0


def test_only_strong_pairs_leave_their_task(spark):
    facts, _, _ = made_up_facts(spark, [3, 12])
    every = {(r["src"], r["dst"]): r["r"] for r in network.all_pairs_correlation(facts).collect()}
    strong = {(r["src"], r["dst"]): r["r"] for r in network.all_pairs_correlation(facts, block=4, above=0.5).collect()}
    assert strong == pytest.approx({pair: r for pair, r in every.items() if abs(r) > 0.5})
    assert 0 < len(strong) < len(every)


def test_module_associations_of_the_study(spark, small_dir):
    modules: dict[int, list[int]] = {}
    for r in jobs.gene_modules(spark, small_dir).collect():
        modules.setdefault(r["module"], []).append(r["feature_id"])
    got = {r["module"]: tuple(r)[1:] for r in jobs.module_associations(spark, small_dir).collect()}
    assert got
    same(got, expected(jobs.build_fact_table(spark, small_dir).toPandas(), modules))
