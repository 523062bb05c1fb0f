"""L2-regularized linear support-vector machines, many fitted at once.

Each model m minimizes

    (lambda_m / 2) ||w||^2 + (1 / n_m) sum_i max(0, 1 - s_i w . x_i)

over its own training rows, with s = 2 label - 1 and no intercept.  The
objective is strictly convex, so the optimum is unique.

Each row is stored once, however many models it trains: a row carries its fold
in every cross-validation run, and a model's description says which folds it
learns from and how it scales them.  Every Spark pass visits the
rows once and returns, per open model, the losses at a few step lengths along the
current Newton direction, and the gradient and curvature of a smoothed hinge
at the longest of those steps.  Map tasks compute these with NumPy on their
Arrow batches and Spark adds them per model, so only sums of model size come
back.  The driver then takes damped Newton steps for all models together; when one of the
measured steps is accepted, the same pass already holds the next gradient,
so a Newton iteration usually costs one pass.

Once few rows are left in it, the margin band names the candidate support
vectors of the exact (unsmoothed) problem; solving the small system they
define and checking the optimality conditions in one more pass finishes a
model exactly, usually after the second or third level.

The hinge is smoothed quadratically over a margin band of width mu
(Huber-style), which changes the objective by at most mu / 2.  mu shrinks
tenfold per level, each level starting from the previous solution, down to
``FINAL_SMOOTHING``, where the objective is within 5e-8 of the hinge optimum
and the weights within sqrt(mu / lambda).  A model that has not converged there
raises an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.functions.arrays import in_few_tasks, reduce_partials
from screenwise.session import collect_frame, ship_library

SMOOTHING_LEVELS = [1e-1, 1e-2, 1e-3, 1e-4, 1e-5, 1e-6, 1e-7]
FINAL_SMOOTHING = SMOOTHING_LEVELS[-1]
STEP_LENGTHS = [1.0, 0.5, 0.25, 0.125, 0.0625, 0.03125, 0.015625, 0.0078125, 0.00390625]
# Step lengths (the first ones of STEP_LENGTHS) at which each pass also
# measures the gradient and curvature.  Each costs a matrix per model and task, while
# few steps are shortened, so an extra pass for those moves less.
MEASURED_STEPS = 1
NEWTON_PASSES_PER_LEVEL = 40
# Newton passes between attempts to finish a model exactly within a level.
FINISH_EVERY = 3
ARMIJO = 1e-4
DECREMENT_TOLERANCE = 1e-13
# Largest Newton decrement, relative to the objective, of a finished model whose
# last steps were lost in rounding.
CONVERGED = 1e-8


@dataclass(frozen=True)
class FoldTraining:
    """The training rows of one model: those with a fold other than
    ``held_out`` at place ``group`` of their ``folds`` (0: not in that group),
    scaled as (x - mean) / scale.  With ``places``, the model uses these places of
    the features only, and rows with NaN at one of them do not train it."""

    group: int
    held_out: int
    mean: np.ndarray
    scale: np.ndarray
    places: np.ndarray | None = None


def _training_rows(
    pdf: pd.DataFrame, d: int, trainings: list[FoldTraining] | None, wanted: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per wanted model: its id, its rows of the batch and their signs."""
    if pdf.empty:
        return
    x = np.stack(pdf["features"].to_numpy()).astype(float).reshape(len(pdf), -1 if trainings and trainings[0].places is not None else d)
    s = 2.0 * pdf["label"].to_numpy(dtype=float) - 1.0
    if trainings is None:
        for model, idx in pdf.groupby("model", sort=False).indices.items():
            if wanted[model]:
                yield model, x[idx], s[idx]
        return
    folds = np.stack(pdf["folds"].to_numpy())
    last = None
    for model in np.flatnonzero(wanted).tolist():
        t = trainings[model]
        # Models of one training set follow each other and share its rows.
        if last is None or any(getattr(t, part) is not getattr(last, part) for part in ("mean", "scale", "places")) or (t.group, t.held_out) != (last.group, last.held_out):
            own, last = folds[:, t.group], t
            idx = np.flatnonzero((own > 0) & (own != t.held_out))
            rows = x[idx] if t.places is None else x[np.ix_(idx, t.places)]
            if t.places is not None:
                complete = ~np.isnan(rows).any(axis=1)
                idx, rows = idx[complete], rows[complete]
            rows, signs = (rows - t.mean) / t.scale, s[idx]
        if len(signs):
            yield model, rows, signs


def _smoothed_hinge(z: np.ndarray, mu: float) -> np.ndarray:
    return np.where(z <= 0, 0.0, np.where(z < mu, z * z / (2 * mu), z - mu / 2))


def _evaluate(weights: np.ndarray, directions: np.ndarray, mu: float, d: int, trainings, wanted: np.ndarray):
    steps = np.asarray(STEP_LENGTHS)
    triangle = np.triu_indices(d)

    def run(batches):
        acc: dict[int, list] = {}
        for pdf in batches:
            for model, xm, sm in _training_rows(pdf, d, trainings, wanted):
                margin = sm * (xm @ weights[model])
                change = sm * (xm @ directions[model])
                losses = _smoothed_hinge(1.0 - margin[None, :] - steps[:, None] * change[None, :], mu).sum(axis=1)
                part = acc.setdefault(model, [0.0, np.zeros(len(steps)), np.zeros((MEASURED_STEPS, d)),
                                              np.zeros((MEASURED_STEPS, d, d)), np.zeros(MEASURED_STEPS)])
                part[0] += len(xm)
                part[1] += losses
                for k in range(MEASURED_STEPS):
                    z = 1.0 - margin - steps[k] * change
                    slope = np.where(z <= 0, 0.0, np.where(z < mu, z / mu, 1.0))
                    part[2][k] -= xm.T @ (sm * slope)
                    band = xm[(z > 0) & (z < mu)]
                    part[3][k] += band.T @ band
                    part[4][k] += np.count_nonzero(np.abs(z) < mu)
        if acc:
            models = sorted(acc)
            yield pd.DataFrame(
                {
                    "model": np.asarray(models, dtype=np.int32),
                    "n": [acc[m][0] for m in models],
                    "losses": [acc[m][1] for m in models],
                    "grad": [acc[m][2].reshape(-1) for m in models],
                    "curv": [np.concatenate([c[triangle] for c in acc[m][3]]) for m in models],
                    "near": [acc[m][4] for m in models],
                }
            )

    return run


def _pass(rows: DataFrame, weights, directions, mu, d, trainings, wanted, tasks=None):
    """Sums over the training rows of every wanted model: their count, the losses
    per step length and, per measured step, the gradient, the curvature and the
    number of rows within mu of the margin."""
    schema = "model int, n double, losses array<double>, grad array<double>, curv array<double>, near array<double>"
    ship_library(rows.sparkSession)
    partials = rows.mapInPandas(_evaluate(weights, directions, mu, d, trainings, wanted), schema)
    parts = collect_frame(reduce_partials(
        partials, ["model"], sums=["n"], array_sums=["losses", "grad", "curv", "near"], tasks=tasks,
    ))
    models = len(weights)
    count = np.zeros(models)
    losses = np.zeros((models, len(STEP_LENGTHS)))
    grad = np.zeros((models, MEASURED_STEPS, d))
    curv = np.zeros((models, MEASURED_STEPS, d, d))
    near = np.zeros((models, MEASURED_STEPS))
    upper = np.triu_indices(d)
    for rec in parts.to_dict("records"):
        m = rec["model"]
        count[m] = rec["n"]
        losses[m] = rec["losses"]
        grad[m] = np.asarray(rec["grad"]).reshape(MEASURED_STEPS, d)
        near[m] = rec["near"]
        for k, half in enumerate(np.asarray(rec["curv"]).reshape(MEASURED_STEPS, -1)):
            curv[m, k][upper] = half
            curv[m, k].T[upper] = half
    return count, losses, grad, curv / mu, near


def _partition(weights: np.ndarray, mu: float, d: int, trainings, wanted: np.ndarray):
    """Per model at the given weights: the sum of s x over rows with
    z = 1 - s w.x >= mu (hinge active), and the rows with |z| < mu (candidate
    margin support vectors)."""

    def run(batches):
        acc: dict[int, list] = {}
        for pdf in batches:
            for model, xm, sm in _training_rows(pdf, d, trainings, wanted):
                z = 1.0 - sm * (xm @ weights[model])
                part = acc.setdefault(model, [0.0, np.zeros(d), []])
                part[0] += len(xm)
                active = z >= mu
                part[1] += xm[active].T @ sm[active]
                band = np.abs(z) < mu
                part[2].append(sm[band][:, None] * xm[band])
        if acc:
            models = sorted(acc)
            yield pd.DataFrame(
                {
                    "model": np.asarray(models, dtype=np.int32),
                    "n": [acc[m][0] for m in models],
                    "active_sum": [acc[m][1] for m in models],
                    "band": [np.concatenate(acc[m][2]).reshape(-1) for m in models],
                }
            )

    return run


def _verify(weights: np.ndarray, candidates: np.ndarray, mu: float, d: int, tolerance: float, trainings, wanted: np.ndarray):
    """Per model: the number of rows whose side of the margin differs between
    the smoothed solution and the candidate (KKT violations)."""

    def run(batches):
        violations: dict[int, int] = {}
        for pdf in batches:
            for model, xm, sm in _training_rows(pdf, d, trainings, wanted):
                z = 1.0 - sm * (xm @ weights[model])
                zc = 1.0 - sm * (xm @ candidates[model])
                bad = ((z >= mu) & (zc < -tolerance)) | ((z <= -mu) & (zc > tolerance))
                violations[model] = violations.get(model, 0) + int(bad.sum())
        if violations:
            models = sorted(violations)
            yield pd.DataFrame({"model": np.asarray(models, dtype=np.int32), "violations": [violations[m] for m in models]})

    return run


KKT_TOLERANCE = 1e-9
# At the optimum, d rows in general position lie on the margin.  A model is tried
# for the exact finish once at most this many times d rows are near it; until
# then the band goes on narrowing.  All of these rows are used.
NEAR_ROWS = 4
# Rounds of partition refinement on the driver.
REFINE_ROUNDS = 25


def _solve_partition(band_rows: np.ndarray, active_sum: np.ndarray, scale: float) -> np.ndarray | None:
    """Weights of the hinge optimum for a partition of the rows, or None.

    ``band_rows`` (rows s x) start on the margin, every other row stays where
    the pass put it.  Band rows whose multiplier leaves [0, 1] are moved off
    the margin (below 0 to the inactive side, above 1 to the active side),
    and moved rows that end on the wrong side return to the margin, for at
    most ``REFINE_ROUNDS`` rounds.
    """
    k = len(band_rows)
    side = np.zeros(k, dtype=int)  # 0 margin, 1 active, -1 inactive
    for _ in range(REFINE_ROUNDS):
        on_margin = side == 0
        margin = band_rows[on_margin]
        g = active_sum + band_rows[side == 1].sum(axis=0)
        if len(margin):
            gram = margin @ margin.T
            gram[np.diag_indices_from(gram)] += 1e-12 * max(1.0, float(np.trace(gram)) / len(margin))
            alpha = np.linalg.solve(gram, scale - margin @ g)
            w = (g + margin.T @ alpha) / scale
        else:
            alpha = np.zeros(0)
            w = g / scale
        z = 1.0 - band_rows @ w
        wrong = ((side == 1) & (z < -KKT_TOLERANCE)) | ((side == -1) & (z > KKT_TOLERANCE))
        low = alpha < -1e-9
        high = alpha > 1.0 + 1e-9
        if not (low.any() or high.any() or wrong.any()):
            return w
        positions = np.flatnonzero(on_margin)
        side[positions[low]] = -1
        side[positions[high]] = 1
        side[wrong] = 0
    return None


def _exact_finish(rows: DataFrame, w: np.ndarray, lam: np.ndarray, ready: np.ndarray, mu: float, d: int, trainings, tasks=None):
    """Try to finish the ``ready`` models exactly; returns the models that finished.

    With A the rows past the band and E the band rows at the current
    weights, the hinge optimum (if the partition is right) is
    w = (sum_A s x + sum_E alpha_i s_i x_i) / (lambda n) with every E row
    exactly on the margin, a linear system in alpha_E; the driver refines
    the partition of the band rows it holds, at most ``NEAR_ROWS`` * d for each
    model.  A candidate is accepted only
    when every alpha lies in [0, 1] and one more pass finds no other row on
    the wrong side, which are the optimality conditions.
    """
    finished = np.zeros(len(w), dtype=bool)
    if not ready.any():
        return finished
    parts = collect_frame(reduce_partials(
        rows.mapInPandas(_partition(w, mu, d, trainings, ready), "model int, n double, active_sum array<double>, band array<double>"),
        ["model"], sums=["n"], array_sums=["active_sum"], concats=["band"], tasks=tasks,
    ))
    candidates = w.copy()
    tried = np.zeros(len(w), dtype=bool)
    for rec in parts.to_dict("records"):
        m = rec["model"]
        band = np.asarray(rec["band"], dtype=float).reshape(-1, d)
        found = _solve_partition(band, np.asarray(rec["active_sum"]), lam[m] * rec["n"])
        if found is not None:
            candidates[m] = found
            tried[m] = True
    if not tried.any():
        return finished
    checked = collect_frame(reduce_partials(
        rows.mapInPandas(_verify(w, candidates, mu, d, KKT_TOLERANCE, trainings, tried), "model int, violations long"),
        ["model"], sums=["violations"], tasks=tasks,
    ))
    for rec in checked.to_dict("records"):
        finished[rec["model"]] = rec["violations"] == 0
    w[finished] = candidates[finished]
    return finished


def fit_linear_svms(
    rows: DataFrame, lambdas: dict[int, float], d: int, trainings: list[FoldTraining] | None = None
) -> dict[int, np.ndarray]:
    """Weights of every model id in ``lambdas``.

    ``rows`` has columns features array<double> of width d (or wider, if the
    trainings name their places) and label double (0 or 1).  With ``trainings``, one for each model id from 0, it also has folds
    array<int>, and a row trains every model whose description it meets.
    Without, column model int names the one model that a row trains, and the
    features are already standardized.  The caller should pass a written
    table, since it is read a few dozen times.  A model without rows gets zero
    weights.
    """
    member = F.col("model").cast("int") if trainings is None else F.col("folds")
    rows = in_few_tasks(rows.select(member.alias("model" if trainings is None else "folds"), "features", "label"))
    tasks = rows.rdd.getNumPartitions()
    models = max(lambdas) + 1 if lambdas else 0
    lam = np.zeros(models)
    for m, v in lambdas.items():
        lam[m] = v
    # Models still being fitted.
    fitted = np.zeros(models, dtype=bool)
    fitted[list(lambdas)] = True
    w = np.zeros((models, d))
    for mu in SMOOTHING_LEVELS:
        if not fitted.any():
            break
        active = fitted.copy()
        direction = np.zeros((models, d))
        # State at the current weights: known only after a pass with a zero direction.
        known = np.zeros(models, dtype=bool)
        objective = np.zeros(models)
        decrement = np.full(models, np.inf)
        near = np.zeros(models)
        for attempt in range(NEWTON_PASSES_PER_LEVEL):
            if not active.any():
                break
            if attempt and attempt % FINISH_EVERY == 0:
                done = _exact_finish(rows, w, lam, active & known & (near <= NEAR_ROWS * d), mu, d, trainings, tasks)
                fitted &= ~done
                active &= ~done
                if not active.any():
                    break
            count, losses, grad_sum, curv, near_rows = _pass(rows, w, direction, mu, d, trainings, active, tasks)
            safe = np.where(count > 0, count, 1.0)
            for m in np.nonzero(active)[0]:
                if known[m]:
                    chosen = None
                    for j, t in enumerate(STEP_LENGTHS):
                        wt = w[m] + t * direction[m]
                        value = 0.5 * lam[m] * wt @ wt + losses[m, j] / safe[m]
                        if value <= objective[m] - ARMIJO * t * decrement[m]:
                            chosen = (j, t, value)
                            break
                    if chosen is None:
                        active[m] = False
                        continue
                    j, t, value = chosen
                    w[m] = w[m] + t * direction[m]
                    objective[m] = value
                    if j >= MEASURED_STEPS:
                        # The pass measured gradients at the longest steps only.
                        known[m] = False
                        direction[m] = 0.0
                        continue
                else:
                    j = 0
                    objective[m] = 0.5 * lam[m] * w[m] @ w[m] + losses[m, 0] / safe[m]
                    known[m] = True
                near[m] = near_rows[m, j]
                grad = lam[m] * w[m] + grad_sum[m, j] / safe[m]
                hess = lam[m] * np.eye(d) + curv[m, j] / safe[m]
                step = -np.linalg.solve(hess, grad)
                decrement[m] = -grad @ step
                direction[m] = step
                if decrement[m] <= DECREMENT_TOLERANCE * max(1.0, abs(objective[m])):
                    active[m] = False
        fitted &= ~_exact_finish(rows, w, lam, fitted & known & (near <= NEAR_ROWS * d), mu, d, trainings, tasks)
    # What is left has the smoothed optimum of the last level.
    lost = fitted & (decrement > CONVERGED * np.maximum(1.0, np.abs(objective))) if fitted.any() else fitted
    if lost.any():
        raise RuntimeError(f"{int(lost.sum())} of {len(lambdas)} support-vector machines did not converge")
    return {m: w[m] for m in lambdas}


def hinge_objective(x: np.ndarray, label: np.ndarray, w: np.ndarray, lam: float) -> float:
    """The exact SVM objective of weights ``w`` on in-memory rows."""
    s = 2.0 * label - 1.0
    return float(0.5 * lam * w @ w + np.maximum(0.0, 1.0 - s * (x @ w)).mean())
