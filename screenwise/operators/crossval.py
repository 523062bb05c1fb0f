"""Cross-validation of linear models over many runs and folds at once.

Rows carry group columns (for example the run), a ``fold`` and a feature
vector.  For every group and fold f, a model is fitted on the group's rows
outside fold f, after standardizing with those rows' statistics, and scores
the rows of fold f.

All models of all groups come from the same distributed passes: one pass
gives moment sums per (group, fold), from which every training set's scaler
and, for the regression, its Gram matrix follow by adding the other folds'
sums.  SVMs need their rows: these are stored once, with their fold in every
group, and all SVMs are fitted together in passes over them.  Scoring joins the
rows with a broadcast table of at most groups x folds x settings models.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.operators import linear
from screenwise.operators.evaluation import join_null_safe
from screenwise.operators.svm import FoldTraining, fit_linear_svms


@dataclass
class FoldModel:
    group: tuple
    fold: int
    model: linear.LinearModel
    regularization: float | None = None


def fold_scalers(rows: DataFrame, groups: list[str], d: int, fold: str = "fold") -> dict[tuple, tuple[linear.Scaler, linear.Moments]]:
    """Training statistics for every (group, held-out fold)."""
    shift = linear.slot_means(rows) if d > 0 else np.zeros(0)
    per_fold = linear.moment_sums(rows, groups + [fold], shift=shift, width=d)
    by_group: dict[tuple, dict[int, linear.Moments]] = {}
    for key, m in per_fold.items():
        by_group.setdefault(tuple(key[:-1]), {})[int(key[-1])] = m
    out = {}
    for group, folds in by_group.items():
        for held_out in folds:
            parts = [m for f, m in folds.items() if f != held_out]
            if not parts:
                continue
            train = parts[0]
            for m in parts[1:]:
                train = train + m
            out[group + (held_out,)] = (linear.scaler_from_moments(train), train)
    return out


def fit_fold_regressions(rows: DataFrame, groups: list[str], d: int, converged: bool = False, keep=None) -> list[FoldModel]:
    """Fifty-step (or exact least-squares) regressions for every group and
    fold, or for the (group..., fold) keys accepted by ``keep``."""
    models = []
    for key, (scaler, train) in fold_scalers(rows, groups, d).items():
        if keep is not None and not keep(key):
            continue
        gram, rhs, n = linear.standardized_system(train, scaler)
        w = linear.least_squares(gram, rhs) if converged else linear.fixed_step_regression(gram, rhs, n)
        models.append(FoldModel(key[:-1], key[-1], linear.LinearModel(scaler, w[1:], float(w[0]))))
    return models


def fit_fold_svms(rows: DataFrame, vectors: DataFrame, groups: list[str], d: int, settings: dict[tuple, list[float]],
                  keep=None) -> list[FoldModel]:
    """Linear SVMs for every group, held-out fold and regularization.

    ``settings`` maps each group to its regularizations.  ``vectors`` is a
    written table of the same rows, each with ``folds``: its fold in every group, in the
    order of ``settings``, 0 where it is not in the group.  ``keep`` limits the
    (group..., fold) keys.
    """
    places = {group: i for i, group in enumerate(settings)}
    entries = [
        (key, lam, scaler)
        for key, (scaler, _) in fold_scalers(rows, groups, d).items()
        if keep is None or keep(key)
        for lam in settings.get(key[:-1], [])
    ]
    if not entries:
        return []
    trainings = [FoldTraining(places[key[:-1]], int(key[-1]), sc.mean, sc.scale) for key, _, sc in entries]
    weights = fit_linear_svms(vectors, {i: lam for i, (_, lam, _) in enumerate(entries)}, d, trainings)
    return [
        FoldModel(key[:-1], key[-1], linear.LinearModel(scaler, weights[i], 0.0), lam)
        for i, (key, lam, scaler) in enumerate(entries)
    ]


def score_fold_models(rows: DataFrame, models: list[FoldModel], groups: list[str], with_regularization: bool = False) -> DataFrame:
    """Score every row with the model that held its fold out.

    The model table holds one row per model (groups x folds x settings), a
    bound set by the parameters, and is broadcast.
    """
    spark = rows.sparkSession
    fields = [f"`{g}` {rows.schema[g].dataType.simpleString()}" for g in groups]
    table_rows = []
    for fm in models:
        v = np.where(fm.model.scaler.constant, 0.0, fm.model.weights)
        table_rows.append(
            (*fm.group, int(fm.fold), fm.regularization, [float(x) for x in fm.model.scaler.mean],
             [float(x) for x in fm.model.scaler.scale], [float(x) for x in v], float(fm.model.intercept))
        )
    schema = ", ".join([*fields, "fold int", "regularization double", "_mean array<double>", "_scale array<double>",
                        "_weights array<double>", "_intercept double"])
    table = F.broadcast(spark.createDataFrame(table_rows, schema))
    scored = join_null_safe(rows, table, groups + ["fold"])
    score = linear.standardized_score(F.col("features"), F.col("_mean"), F.col("_scale"), F.col("_weights"), F.col("_intercept"))
    cols = (["regularization"] if with_regularization else []) + [*groups, "fold"]
    return scored.select(*cols, *[c for c in rows.columns if c not in groups + ["fold", "features"]], score.alias("score"))
