"""Cross-validated predictions against a direct NumPy re-computation."""

from __future__ import annotations

import hashlib
from types import SimpleNamespace

import numpy as np
import pytest

from screenwise.functions.arrays import reduce_partials
from screenwise.operators import crossval, linear, screening, svm
from screenwise.operators.features import VECTOR_COVARIATES
from screenwise.plans import jobs
from screenwise.plans.validation import Validation, gene_selection_stability, run_folds
from tests.test_models import _exact_svm


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    n, d = 57, 4
    x = rng.normal(size=(n, d)) + np.array([0.0, 3.0, -1.0, 10.0])
    y = (x[:, 0] + 0.3 * rng.normal(size=n) > 0).astype(float)
    # Made-up file names for the test.
    names = [f"sample-{i:03d}.genes.normalized_results" for i in range(n)]
    rows = [(names[i], [float(v) for v in x[i]], float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "sample_file string, features array<double>, label double"), names, x, y


def _folds(names, run, folds=5):
    order = sorted(names, key=lambda s: (hashlib.md5((str(run) + s).encode()).hexdigest(), s))
    n = len(order)
    cuts = [n * j // folds for j in range(1, folds)]
    return {name: 1 + sum(c < i + 1 for c in cuts) for i, name in enumerate(order)}


def test_sums_of_tasks_do_not_grow_with_the_partitions(spark, vectors, monkeypatch):
    tasks = []

    def counted(partials, *args, **kwargs):
        tasks.append(partials.rdd.getNumPartitions())
        return reduce_partials(partials, *args, **kwargs)

    for module in (linear, svm):
        monkeypatch.setattr(module, "reduce_partials", counted)
    df, _, x, _ = vectors
    rows = df.selectExpr("0 AS model", "features", "label").repartition(23)
    linear.moment_sums(rows, ["model"])
    svm.fit_linear_svms(rows, {0: 1.0}, x.shape[1])
    assert len(tasks) > 2 and max(tasks) <= spark.sparkContext.defaultParallelism
    facts = rows.selectExpr("1 AS feature_id", "1 AS fold", "features[0] AS value", "label")
    assert "Coalesce" in screening.correlation_without_fold(facts, 5)._jdf.queryExecution().executedPlan().toString()


def test_run_folds_and_fifty_step_predictions(spark, vectors):
    df, names, x, y = vectors
    rows = run_folds(df, [1, 2, 3])
    assigned = {(r["run"], r["sample_file"]): r["fold"] for r in rows.collect()}
    for run in (1, 2, 3):
        assert {name: assigned[(run, name)] for name in names} == _folds(names, run)

    models = crossval.fit_fold_regressions(rows, ["run"], x.shape[1])
    scored = {(r["run"], r["sample_file"]): r["score"] for r in crossval.score_fold_models(rows, models, ["run"]).collect()}
    index = {name: i for i, name in enumerate(names)}
    for run in (1, 2, 3):
        fold_of = _folds(names, run)
        for held in range(1, 6):
            train = np.array([index[s] for s in names if fold_of[s] != held])
            test = [s for s in names if fold_of[s] == held]
            mean, sd = x[train].mean(axis=0), x[train].std(axis=0)
            sd[sd == 0] = 1.0
            xt = np.hstack([np.ones((len(train), 1)), (x[train] - mean) / sd])
            w = np.zeros(xt.shape[1])
            for t in range(1, 51):
                w = w - (0.05 / np.sqrt(t)) * xt.T @ (xt @ w - y[train]) / len(train)
            for s in test:
                want = w[0] + ((x[index[s]] - mean) / sd) @ w[1:]
                assert scored[(run, s)] == pytest.approx(want, abs=1e-9)


def test_converged_fit_is_least_squares(spark, vectors):
    df, names, x, y = vectors
    rows = run_folds(df, [1])
    models = crossval.fit_fold_regressions(rows, ["run"], x.shape[1], converged=True)
    scored = {r["sample_file"]: r["score"] for r in crossval.score_fold_models(rows, models, ["run"]).collect()}
    index = {name: i for i, name in enumerate(names)}
    fold_of = _folds(names, 1)
    for held in range(1, 6):
        train = np.array([index[s] for s in names if fold_of[s] != held])
        mean, sd = x[train].mean(axis=0), x[train].std(axis=0)
        xt = np.hstack([np.ones((len(train), 1)), (x[train] - mean) / sd])
        w = np.linalg.lstsq(xt, y[train], rcond=None)[0]
        for s in names:
            if fold_of[s] == held:
                assert scored[s] == pytest.approx(w[0] + ((x[index[s]] - mean) / sd) @ w[1:], abs=1e-8)


@pytest.mark.parametrize("model", ["mlr", "svm"])
def test_folds_may_select_different_numbers_of_genes(spark, vectors, model):
    _, names, x, y = vectors
    fold_of = _folds(names, "")
    # Gene 4 varies within fold 2 only, so it is undefined when that fold is held out.
    x = np.column_stack([x[:, :3], [x[i, 3] if fold_of[n] == 2 else 1.0 for i, n in enumerate(names)]])
    covariates = [float(c) for c in range(len(VECTOR_COVARIATES))]
    rows = [(n, g + 1, float(x[i, g]), float(y[i]), *covariates) for i, n in enumerate(names) for g in range(4)]
    columns = ", ".join(f"{c} double" for c in VECTOR_COVARIATES)
    facts = spark.createDataFrame(rows, f"sample_file string, feature_id int, value double, label double, {columns}")
    validation = Validation(SimpleNamespace(spark=spark, facts=facts, k=4))

    genes = {(r["fold"], r["feature_id"]): r["r"] for r in validation.fold_selected_genes().collect()}
    assert {f: sum(k[0] == f for k in genes) for f in range(1, 6)} == {1: 4, 2: 3, 3: 4, 4: 4, 5: 4}
    for (fold, gene), r in genes.items():
        train = [i for i, n in enumerate(names) if fold_of[n] != fold]
        assert r == pytest.approx(np.corrcoef(x[train, gene - 1], y[train])[0, 1], abs=1e-9)

    scored = {r["sample_file"]: r["score"] for r in validation.fold_selected_predictions(model).collect()}
    assert set(scored) == set(names)
    for held in range(1, 6):
        own = [g for g in range(4) if (held, g + 1) in genes]
        train = np.array([i for i, n in enumerate(names) if fold_of[n] != held])
        mean, sd = x[train][:, own].mean(axis=0), x[train][:, own].std(axis=0)
        z = (x[:, own] - mean) / sd
        if model == "mlr":
            xt = np.hstack([np.ones((len(train), 1)), z[train]])
            w = np.zeros(xt.shape[1])
            for t in range(1, 51):
                w = w - (0.05 / np.sqrt(t)) * xt.T @ (xt @ w - y[train]) / len(train)
            want = w[0] + z @ w[1:]
        else:
            want = z @ _exact_svm(z[train], y[train], 1.0)
        for i, n in enumerate(names):
            if fold_of[n] == held:
                assert scored[n] == pytest.approx(want[i], abs=1e-6)


def test_selection_stability_counts_folds_and_runs(spark, tiny_dir):
    facts = jobs.build_fact_table(spark, tiny_dir).select("sample_file", "feature_id", "value", "label").toPandas()
    label = facts.groupby("sample_file")["label"].first()
    values = facts.pivot(index="sample_file", columns="feature_id", values="value")
    folds, runs = {}, {}
    for run in range(1, 9):
        fold = values.index.map(_folds(list(values.index), run))
        for held in range(1, 6):
            train, y = values[fold != held], label[values.index][fold != held]
            found = []
            for gene in train:
                x = train[gene].dropna()
                if x.nunique() > 1 and y[x.index].nunique() > 1:
                    found.append((-round(abs(np.corrcoef(x, y[x.index])[0, 1]), 12), gene))
            for _, gene in sorted(found)[:100]:
                folds[gene] = folds.get(gene, 0) + 1
                runs.setdefault(gene, set()).add(run)
    got = {r["feature_id"]: (r["folds"], r["runs"]) for r in gene_selection_stability(spark, tiny_dir).collect()}
    assert got == {gene: (n, len(runs[gene])) for gene, n in folds.items()}
