"""Standardization and linear models fitted from distributed moment sums.

Fitting follows the usual Spark ML split: the data stay distributed and only
model-sized numbers reach the driver.  One pass computes, per group (a
training set, or a fold of a cross-validation run), the count, the sums of
x, x x^T, x y, y and y^2 and the per-slot minimum and maximum.  Each map task
computes these with NumPy over its Arrow batches and returns one row of
partial sums per group; Spark adds those rows, one per group reaches the driver.

Standardization is affine, so the Gram matrix of standardized training rows
follows exactly from the raw sums of the same rows; a training set made of
several folds is the sum of those folds' statistics.  Values are shifted by
their global mean before the sums are formed, which keeps the centred
moments free of cancellation.

Scoring never collects rows: fitted means, scales and weights are small
arrays that enter the plan as literals, or as a broadcast table bounded by
the number of models times the vector width.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.functions.arrays import in_few_tasks, reduce_partials
from screenwise.session import collect_frame, ship_library

MLR_STEPS = 50
MLR_STEP_SIZE = 0.05


# ---------------------------------------------------------------- statistics


@dataclass
class Moments:
    """Sums over a set of rows of width d (features) with a label y."""

    n: float
    sx: np.ndarray
    sxx: np.ndarray
    sxy: np.ndarray
    sy: float
    syy: float
    mn: np.ndarray
    mx: np.ndarray
    shift: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(
            self.n + other.n,
            self.sx + other.sx,
            self.sxx + other.sxx,
            self.sxy + other.sxy,
            self.sy + other.sy,
            self.syy + other.syy,
            np.minimum(self.mn, other.mn),
            np.maximum(self.mx, other.mx),
            self.shift,
        )


def slot_means(df: DataFrame, features: str = "features") -> np.ndarray:
    """Mean of every vector slot over all rows (one aggregation)."""
    rows = collect_frame(
        df.select(F.posexplode(features).alias("slot", "x"))
        .groupBy("slot")
        .agg(F.avg("x").alias("mean"))
        .orderBy("slot")
    )
    return rows["mean"].to_numpy(dtype=float)


def _partial_moments(keys: list[str], features: str, label: str, shift: np.ndarray):
    d = len(shift)

    def run(batches):
        acc: dict[tuple, list] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf[features].to_numpy()).astype(float).reshape(len(pdf), d)
            y = pdf[label].to_numpy(dtype=float)
            z = x - shift
            groups = pdf.groupby(keys, dropna=False, sort=False).indices if keys else {(): np.arange(len(pdf))}
            for key, idx in groups.items():
                key = key if isinstance(key, tuple) else (key,)
                zi, yi, xi = z[idx], y[idx], x[idx]
                part = [float(len(idx)), float(yi.sum()), float(yi @ yi), zi.sum(axis=0), zi.T @ yi,
                        xi.min(axis=0), xi.max(axis=0), zi.T @ zi]
                if key in acc:
                    old = acc[key]
                    acc[key] = [old[0] + part[0], old[1] + part[1], old[2] + part[2], old[3] + part[3],
                                old[4] + part[4], np.minimum(old[5], part[5]), np.maximum(old[6], part[6]),
                                old[7] + part[7]]
                else:
                    acc[key] = part
        if not acc:
            return
        out = {name: [] for name in keys}
        columns = {name: [] for name in ["n", "sy", "syy", "sx", "sxy", "mn", "mx", "sxx"]}
        for key, part in acc.items():
            for i, name in enumerate(keys):
                out[name].append(key[i])
            for name, value in zip(columns, part):
                columns[name].append(np.asarray(value, dtype=float).reshape(-1) if isinstance(value, np.ndarray) else value)
        out.update(columns)
        yield pd.DataFrame(out)

    return run


def _native(value):
    """A pandas group key as a plain Python value (NaN becomes None)."""
    value = value.item() if hasattr(value, "item") else value
    return None if isinstance(value, float) and value != value else value


def moment_sums(
    df: DataFrame,
    keys: list[str],
    features: str = "features",
    label: str = "label",
    shift: np.ndarray | None = None,
    width: int | None = None,
) -> dict[tuple, Moments]:
    """Moments of ``features`` and ``label`` per key group.

    Each map task folds its Arrow batches into one set of partial sums per
    group (a combiner); Spark adds the partial rows in two levels, and the
    driver receives one row of model-sized sums per group.
    """
    if shift is None:
        shift = slot_means(df, features)
    shift = np.asarray(shift, dtype=float)
    d = len(shift) if width is None else width
    key_fields = [f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys]
    sums = ["n double", "sy double", "syy double", "sx array<double>", "sxy array<double>", "mn array<double>",
            "mx array<double>", "sxx array<double>"]
    ship_library(df.sparkSession)
    partials = in_few_tasks(df.select(*keys, features, label)).mapInPandas(
        _partial_moments(keys, features, label, shift), ", ".join(key_fields + sums)
    )
    pdf = collect_frame(reduce_partials(
        partials, keys, sums=["n", "sy", "syy"], array_sums=["sx", "sxy", "sxx"], array_mins=["mn"], array_maxs=["mx"]
    ))
    out: dict[tuple, Moments] = {}
    for values in pdf.to_dict("records"):
        key = tuple(_native(values[k]) for k in keys)
        part = Moments(
            n=float(values["n"]),
            sx=np.asarray(values["sx"], dtype=float),
            sxx=np.asarray(values["sxx"], dtype=float).reshape(d, d),
            sxy=np.asarray(values["sxy"], dtype=float),
            sy=float(values["sy"]),
            syy=float(values["syy"]),
            mn=np.asarray(values["mn"], dtype=float),
            mx=np.asarray(values["mx"], dtype=float),
            shift=shift,
        )
        out[key] = out[key] + part if key in out else part
    return out


# ---------------------------------------------------------------- scaling


@dataclass
class Scaler:
    """Per-slot mean and scale; a slot constant on the training rows has scale 1."""

    mean: np.ndarray
    sd: np.ndarray
    scale: np.ndarray
    constant: np.ndarray


def scaler_from_moments(m: Moments) -> Scaler:
    """Population mean and deviation of each slot.  A slot whose minimum equals
    its maximum is constant: its mean is that value and its deviation 0."""
    constant = m.mn == m.mx
    centred = m.sx / m.n
    var = np.maximum(np.diag(m.sxx) / m.n - centred**2, 0.0)
    mean = np.where(constant, m.mn, m.shift + centred)
    sd = np.where(constant, 0.0, np.sqrt(var))
    scale = np.where(sd > 0, sd, 1.0)
    return Scaler(mean=mean, sd=sd, scale=scale, constant=constant)


def slot_statistics(df: DataFrame, features: str = "features") -> DataFrame:
    """Per slot: mean, population deviation and scale (deviation, or 1 when 0).

    The mean of a constant slot is its value itself, so standardizing that
    slot gives exactly 0.
    """
    x = F.col("x")
    stats = (
        df.select(F.posexplode(features).alias("slot", "x"))
        .groupBy("slot")
        .agg(F.avg(x).alias("avg"), F.min(x).alias("low"), F.max(x).alias("high"), F.stddev_pop(x).alias("sd"))
    )
    constant = F.col("low") == F.col("high")
    return stats.select(
        F.col("slot").cast("int"),
        F.when(constant, F.col("low")).otherwise(F.col("avg")).alias("mean"),
        F.when(constant, F.lit(0.0)).otherwise(F.col("sd")).alias("sd"),
        F.when(constant | (F.col("sd") == 0), F.lit(1.0)).otherwise(F.col("sd")).alias("scale"),
    )


def _double_array(values) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def standardize(df: DataFrame, scaler: Scaler, features: str = "features") -> DataFrame:
    """Replace each slot by (x - mean) / scale, using the given training statistics."""
    mean = _double_array(scaler.mean)
    scale = _double_array(scaler.scale)
    shifted = F.zip_with(F.col(features), mean, lambda x, m: x - m)
    return df.withColumn(features, F.zip_with(shifted, scale, lambda x, s: x / s))


def standardized_system(m: Moments, scaler: Scaler) -> tuple[np.ndarray, np.ndarray, float]:
    """Gram matrix and X^T y of [1, standardized x] over the rows of ``m``.

    Derived from the raw sums: with u = (x - mean) / scale and z = x - shift,
    sum u u^T = S^-1 (Szz - n c c^T) S^-1 and sum u y = S^-1 (Szy - c Sy),
    where c = mean - shift.  Constant slots standardize to 0 and contribute
    nothing.
    """
    d = len(m.sx)
    c = scaler.mean - m.shift
    inv = 1.0 / scaler.scale
    live = (~scaler.constant).astype(float)
    su = (m.sx - m.n * c) * inv * live
    suu = (m.sxx - np.outer(m.sx, c) - np.outer(c, m.sx) + m.n * np.outer(c, c)) * np.outer(inv, inv)
    suu *= np.outer(live, live)
    suy = (m.sxy - c * m.sy) * inv * live
    gram = np.empty((d + 1, d + 1))
    gram[0, 0] = m.n
    gram[0, 1:] = su
    gram[1:, 0] = su
    gram[1:, 1:] = suu
    rhs = np.concatenate([[m.sy], suy])
    return gram, rhs, m.n


# ---------------------------------------------------------------- models


def fixed_step_regression(gram: np.ndarray, rhs: np.ndarray, n: float, steps: int = MLR_STEPS, step: float = MLR_STEP_SIZE) -> np.ndarray:
    """Least squares by full-batch gradient descent from zero, stopped after
    ``steps`` updates w <- w - (step / sqrt(t)) X^T (X w - y) / n.

    The gradient X^T (X w - y) equals gram @ w - rhs, so every step runs on
    the (d+1) x (d+1) system instead of the rows.
    """
    w = np.zeros(len(rhs))
    for t in range(1, steps + 1):
        w = w - (step / np.sqrt(t)) * (gram @ w - rhs) / n
    return w


def least_squares(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """The least-squares weights of smallest norm (pseudo-inverse of the Gram matrix)."""
    return np.linalg.pinv(gram, rcond=1e-12, hermitian=True) @ rhs


@dataclass
class LinearModel:
    """Weights on standardized slots, with an intercept (0 for none)."""

    scaler: Scaler
    weights: np.ndarray
    intercept: float = 0.0

    def raw_weights(self) -> tuple[np.ndarray, float]:
        """Equivalent weights and intercept on unstandardized slots."""
        v = self.weights / self.scaler.scale
        v = np.where(self.scaler.constant, 0.0, v)
        return v, float(self.intercept - v @ self.scaler.mean)


def linear_score(features: Column, weights: Column, intercept: Column) -> Column:
    """intercept + features . weights, as a JVM expression."""
    products = F.zip_with(features, weights, lambda x, w: x * w)
    return F.aggregate(products, intercept.cast("double"), lambda acc, v: acc + v)


def standardized_score(features: Column, mean: Column, scale: Column, weights: Column, intercept: Column) -> Column:
    """intercept + sum_i weights_i * (features_i - mean_i) / scale_i."""
    shifted = F.zip_with(features, mean, lambda x, m: x - m)
    unit = F.zip_with(shifted, scale, lambda x, s: x / s)
    return linear_score(unit, weights, intercept)


def score_with(df: DataFrame, model: LinearModel, features: str = "features") -> Column:
    """The model's raw score of each row, computed on standardized features."""
    return standardized_score(
        F.col(features),
        _double_array(model.scaler.mean),
        _double_array(model.scaler.scale),
        _double_array(np.where(model.scaler.constant, 0.0, model.weights)),
        F.lit(float(model.intercept)),
    )
