"""Association of many features with a label, beyond what covariates explain.

For every feature, its values and the label are each fitted by least squares on
the covariates, and the correlation of the two residuals is tested.  One grouped
aggregation gives the covariances of value, label and covariates per feature, over
just the samples that have the feature; the fits follow from these few numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenwise.functions.distributions import correlation_p_value
from screenwise.operators.evaluation import bucketed_counts
from screenwise.session import ship_library, written

COVARIATES = ["gender", "tumor_size", "smoking", "age", "tumor_age"]
# A residual below this share of a column's own sum of squares counts as fully explained.
LEAST_RESIDUAL = 1e-9
# Directions of the scaled covariates with less variance than this count as collinear.
COLLINEAR = 1e-12
LEAST_P = 1e-300


def _partial_correlations(covariates: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width = covariates + 2
        upper = np.triu_indices(width)
        for pdf in batches:
            if pdf.empty:
                continue
            c = np.zeros((len(pdf), width, width))
            c[:, upper[0], upper[1]] = c[:, upper[1], upper[0]] = np.stack(pdf["moments"].to_numpy())
            own = np.sqrt(np.einsum("kii->ki", c))
            scale = np.where(own > 0, own, 1.0)
            c /= scale[:, :, None] * scale[:, None, :]
            among, with_both = c[:, :covariates, :covariates], c[:, :covariates, covariates:]
            left = c[:, covariates:, covariates:] - with_both.transpose(0, 2, 1) @ np.linalg.pinv(among, rcond=COLLINEAR, hermitian=True) @ with_both
            n = pdf["n"].to_numpy()
            defined = (left[:, 0, 0] >= LEAST_RESIDUAL) & (left[:, 1, 1] >= LEAST_RESIDUAL) & (own[:, covariates:] > 0).all(axis=1)
            left, n = left[defined], n[defined]
            r = np.clip(left[:, 0, 1] / np.sqrt(left[:, 0, 0] * left[:, 1, 1]), -1.0, 1.0)
            p = correlation_p_value(r, n - covariates - 2)
            yield pd.DataFrame({"feature": pdf["feature"][defined], "n": n, "r": r, "p": np.where(p < LEAST_P, 0.0, p)})

    return run


def partial_correlations(facts: DataFrame, key: str = "feature_id", value: str = "value", label: str = "label", covariates: list[str] | None = None) -> DataFrame:
    """Per ``key``: the rows ``n``, the correlation ``r`` of value and label beyond the
    covariates, and its two-sided p-value.

    A key has no row if it has too few rows (three more than there are covariates),
    if its value or label is constant, or if the covariates explain one of them fully.
    Collinear covariates count once.  Columns must not be null.
    """
    covariates = COVARIATES if covariates is None else covariates
    columns = [*covariates, value, label]
    pairs = [F.covar_pop(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    varies = [F.min(c) < F.max(c) for c in (value, label)]
    moments = facts.groupBy(F.col(key).alias("feature")).agg(F.count("*").alias("n"), F.array(*pairs).alias("moments"), (varies[0] & varies[1]).alias("varies"))
    usable = moments.where(f"varies AND n >= {len(covariates) + 3}").drop("varies")
    ship_library(facts.sparkSession)
    tested = usable.mapInPandas(_partial_correlations(len(covariates)), f"feature {dict(facts.dtypes)[key]}, n long, r double, p double")
    return tested.withColumnRenamed("feature", key)


def adjust_p_values(tests: DataFrame, p: str = "p", into: str = "q") -> DataFrame:
    """``tests`` with Benjamini-Hochberg adjusted p-values.

    q is the least m p' / k over all p' from the row's own p upwards, with k the
    number of tests whose p-value is p' at most and m that of all tests.  P-values
    are ranked within buckets of values, whose totals give the ranks before them and
    the least ratio after them, so no task sorts all tests.  Rows without p get none.
    """
    rows = tests.select(F.lit(1).alias("all"), F.col(p).alias("_p")).where("_p IS NOT NULL")
    counts = rows.groupBy("all", "_p").agg(F.lit(0).cast("long").alias("pos"), F.count("*").alias("neg"))
    placed = bucketed_counts(rows, counts, ["all"], "_p")
    bucket = Window.partitionBy("_bucket").orderBy("_p")
    rank = F.col("_neg_before") + F.sum("neg").over(bucket)
    ratios = placed.select("_bucket", "_p", (F.col("N") * F.col("_p") / rank).alias("ratio"))
    least = ratios.withColumn("least", F.min("ratio").over(bucket.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    later = Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)  # over one row per bucket
    after = ratios.groupBy("_bucket").agg(F.min("ratio").alias("ratio")).select("_bucket", F.min("ratio").over(later).alias("after"))
    adjusted = least.join(F.broadcast(after), "_bucket").select("_p", F.least("least", "after", F.lit(1.0)).alias("_q"))
    joined = tests.join(adjusted, tests[p] == adjusted["_p"], "left")
    return joined.select(*tests.columns, F.when(F.col("_q") < LEAST_P, 0.0).otherwise(F.col("_q")).alias(into))


def feature_associations(facts: DataFrame, key: str = "feature_id") -> DataFrame:
    """Partial correlations of all features with corrected p-values."""
    return adjust_p_values(written(partial_correlations(facts, key), "associations"))
