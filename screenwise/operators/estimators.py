"""Gene selection and the fixed-step regression as stages of a Spark ML pipeline.

``Pipeline(stages=[GeneSelection(), FixedStepRegression()]).fit(facts)`` gives a
model that scores facts of other samples.  It can be saved and loaded in another
session; what it needs (genes, scaling, weights) is stored with it.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.operators import linear, screening
from screenwise.operators.features import VECTOR_COVARIATES
from screenwise.session import kept


class GeneSelection(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Picks the ``k`` genes most correlated with the label, from one fact per sample and gene."""

    k = Param(Params._dummy(), "k", "number of genes", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, k: int = 100):
        super().__init__()
        self._setDefault(k=100)
        self._set(**self._input_kwargs)

    def _fit(self, facts: DataFrame) -> GeneSelectionModel:
        top = screening.top_k_features(screening.label_correlation(facts), self.getOrDefault(self.k))
        return GeneSelectionModel(genes=sorted(int(r["feature_id"]) for r in top.select("feature_id").collect()))


class GeneSelectionModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Turns facts into one vector per sample: five covariates, then the selected genes in order of id.

    Samples that lack a gene have no row.  Columns of the facts other than gene,
    value and covariates describe the sample and are kept.
    """

    genes = Param(Params._dummy(), "genes", "ids of the selected genes, ascending", TypeConverters.toListInt)

    @keyword_only
    def __init__(self, *, genes: list[int] | None = None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, facts: DataFrame) -> DataFrame:
        genes = self.getOrDefault(self.genes)
        describing = [c for c in facts.columns if c not in ("feature_id", "value", *VECTOR_COVARIATES)]
        values = F.array_sort(F.collect_list(F.struct("feature_id", "value")))
        grouped = facts.where(F.col("feature_id").isin(genes)).groupBy(*describing, *VECTOR_COVARIATES).agg(values.alias("genes"))
        vector = F.concat(F.array(*VECTOR_COVARIATES), F.col("genes.value"))
        return grouped.where(F.size("genes") == len(genes)).select(*describing, vector.alias("features"))


class FixedStepRegression(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Linear regression on standardized vectors by a fixed number of gradient steps."""

    steps = Param(Params._dummy(), "steps", "number of gradient steps", TypeConverters.toInt)
    stepSize = Param(Params._dummy(), "stepSize", "first step, later divided by the root of the step's number", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, steps: int = linear.MLR_STEPS, stepSize: float = linear.MLR_STEP_SIZE):
        super().__init__()
        self._setDefault(steps=linear.MLR_STEPS, stepSize=linear.MLR_STEP_SIZE)
        self._set(**self._input_kwargs)

    def _fit(self, vectors: DataFrame) -> FixedStepRegressionModel:
        moments = linear.moment_sums(kept(vectors.select("features", "label")), [])
        if not moments:
            return FixedStepRegressionModel(mean=[], scale=[], weights=[], intercept=0.0)
        scaler = linear.scaler_from_moments(moments[()])
        gram, rhs, n = linear.standardized_system(moments[()], scaler)
        weights = linear.fixed_step_regression(gram, rhs, n, self.getOrDefault(self.steps), self.getOrDefault(self.stepSize))
        live = np.where(scaler.constant, 0.0, weights[1:])
        return FixedStepRegressionModel(mean=scaler.mean.tolist(), scale=scaler.scale.tolist(), weights=live.tolist(), intercept=float(weights[0]))


class FixedStepRegressionModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``score``: the intercept plus the weighted standardized features."""

    mean = Param(Params._dummy(), "mean", "mean of each slot in training", TypeConverters.toListFloat)
    scale = Param(Params._dummy(), "scale", "deviation of each slot in training, 1 for a constant one", TypeConverters.toListFloat)
    weights = Param(Params._dummy(), "weights", "weight of each standardized slot", TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "score of an average vector", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, mean=None, scale=None, weights=None, intercept=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def contributions(self, features: str = "features"):
        """What each slot adds to the score, as an array."""
        mean, scale, weights = (F.lit(self.getOrDefault(p)) if self.getOrDefault(p) else F.array().cast("array<double>") for p in (self.mean, self.scale, self.weights))
        unit = F.zip_with(F.zip_with(F.col(features), mean, lambda x, m: x - m), scale, lambda x, s: x / s)
        return F.zip_with(unit, weights, lambda x, w: x * w)

    def _transform(self, vectors: DataFrame) -> DataFrame:
        score = F.aggregate(self.contributions(), F.lit(self.getOrDefault(self.intercept)), lambda total, part: total + part)
        return vectors.withColumn("score", score)
