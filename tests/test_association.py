"""Associations beyond covariates against direct least squares, and p-values against closed forms."""

from __future__ import annotations

import math

import numpy as np
import pytest

from screenwise.functions.distributions import correlation_p_value
from screenwise.operators import association
from screenwise.plans import jobs


def student_tail(t: float, df: int) -> float:
    """Two-sided tail for integer degrees of freedom, as a finite sum."""
    theta = math.atan(abs(t) / math.sqrt(df))
    if df % 2:
        total = term = math.cos(theta) if df > 1 else 0.0
        for k in range(3, df - 1, 2):
            term *= (k - 1) / k * math.cos(theta) ** 2
            total += term
        return 1 - 2 / math.pi * (theta + math.sin(theta) * total)
    total = term = 1.0
    for k in range(2, df - 1, 2):
        term *= (k - 1) / k * math.cos(theta) ** 2
        total += term
    return 1 - math.sin(theta) * total


@pytest.mark.parametrize("df", [1, 2, 3, 4, 7, 30, 101, 400, 3001])
def test_p_values(df):
    r = np.array([0.0, 1e-6, 0.01, -0.1, 0.2, 0.5, -0.9])
    want = [student_tail(v * math.sqrt(df / (1 - v * v)), df) for v in r]
    assert np.allclose(correlation_p_value(r, np.full(len(r), df)), want, rtol=1e-8, atol=1e-13)


def test_small_p_values_keep_their_precision():
    # With two degrees of freedom the tail is 1 - |r|; with four, (1 - r)^2 (2 + r) / 2.
    r = 1 - 10.0 ** -np.arange(1, 15)
    assert np.allclose(correlation_p_value(r, np.full(len(r), 2)), 1 - r, rtol=1e-9)
    assert np.allclose(correlation_p_value(r, np.full(len(r), 4)), (1 - r) ** 2 * (2 + r) / 2, rtol=1e-9)
    assert correlation_p_value(np.array([1.0]), np.array([5]))[0] == 0.0


def direct(rows: dict[int, list[tuple]]) -> dict[int, tuple]:
    """Residual correlations by least squares on the rows, and adjusted p-values by sorting."""
    out = {}
    for gene, own in rows.items():
        data = np.array(own, float)
        n, value, label = len(data), data[:, 0], data[:, 1]
        if n < 8 or np.ptp(value) == 0 or np.ptp(label) == 0:
            continue
        x = np.column_stack([np.ones(n), data[:, 2:]])
        scale = np.linalg.norm(x, axis=0)
        x /= np.where(scale > 0, scale, 1)
        left = [c - x @ np.linalg.lstsq(x, c, rcond=1e-7)[0] for c in (value, label)]
        if any(e @ e < 1e-9 * np.sum((c - c.mean()) ** 2) for e, c in zip(left, (value, label), strict=True)):
            continue
        r = left[0] @ left[1] / math.sqrt((left[0] @ left[0]) * (left[1] @ left[1]))
        out[gene] = (n, r, student_tail(r * math.sqrt((n - 7) / (1 - r * r)), n - 7))
    p = np.array([v[2] for v in out.values()])
    ratio = {v: len(p) * v / (p <= v).sum() for v in p}
    return {g: (*v, min(q for w, q in ratio.items() if w >= v[2])) for g, v in out.items()}


def same(got: dict[int, tuple], want: dict[int, tuple]) -> None:
    assert set(got) == set(want)
    for gene, values in want.items():
        assert got[gene] == pytest.approx(values, rel=1e-6, abs=1e-10), gene


def test_associations_on_made_up_genes(spark):
    rng = np.random.default_rng(2)
    n = 60
    clinical = np.column_stack([rng.integers(0, 2, n), rng.choice([0, 0.25, 0.5], n), rng.random(n), rng.random(n), np.full(n, 3.0)])
    clinical[:, 3] = clinical[:, 2] * 2 + 1  # collinear
    label = (rng.random(n) < 0.4).astype(float)
    rows: dict[int, list[tuple]] = {}
    for gene in range(40):
        kept = rng.permutation(n)[: [7, 8, 20, n][gene % 4]]
        value = 1e3 + label * (gene % 5) + clinical @ rng.random(5) + rng.random(n)
        value = {5: clinical @ np.arange(5), 9: label + 0.01 * rng.random(n), 13: np.full(n, 0.1), 17: label + clinical[:, 0] + 0.01 * rng.random(n)}.get(gene, value)
        rows[gene] = [(value[i], label[i], *clinical[i]) for i in kept]
    rows[50] = rows[3]
    names = ["value", "label", *association.COVARIATES]
    frame = spark.createDataFrame([(g, *map(float, r)) for g, own in rows.items() for r in own], f"feature_id int, {', '.join(f'{c} double' for c in names)}")
    got = {r["feature_id"]: tuple(r)[1:] for r in association.feature_associations(frame.repartition(5)).collect()}
    same(got, direct(rows))
    assert association.feature_associations(frame.limit(0)).count() == 0


def test_adjusted_p_values_with_ties(spark):
    p = [0.0, 0.0, 1e-320, 0.01, 0.01, 0.02, 0.5, 0.5, 1.0, None] + [i / 1000 for i in range(500)]
    got = [tuple(r) for r in association.adjust_p_values(spark.createDataFrame([(i, v) for i, v in enumerate(p)], "i int, p double")).collect()]
    known = np.array([v for v in p if v is not None])
    assert len(got) == len(p)
    for _, v, q in got:
        if v is None:
            assert q is None
        else:
            assert q == pytest.approx(min(len(known) * w / (known <= w).sum() for w in known if w >= v), rel=1e-12, abs=1e-300)


def test_gene_associations_of_the_study(spark, small_dir):
    rows: dict[int, list[tuple]] = {}
    for r in jobs.build_fact_table(spark, small_dir).toPandas().itertuples():
        rows.setdefault(r.feature_id, []).append((r.value, r.label, r.gender, r.tumor_size, r.smoking, r.age, r.tumor_age))
    got = {r["feature_id"]: tuple(r)[1:] for r in jobs.gene_associations(spark, small_dir).collect()}
    assert len(got) > 100
    same(got, direct(rows))
