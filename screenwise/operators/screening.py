"""Ranking features by their Pearson correlation with a binary label.

All statistics are built-in grouped aggregates, so Spark computes partial
aggregates on the map side and shuffles one small row per feature and map
task, however many samples there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenwise.functions.arrays import in_few_tasks

# Ranking compares abs(r) rounded to this many decimals, so two features whose
# correlations differ only by summation-order noise count as tied and the
# lower feature id wins.
RANK_DECIMALS = 12


def pearson(x: Column, y: Column) -> Column:
    """Pearson r with population moments; null when either side is constant.

    A side is constant when its minimum equals its maximum.  Its deviation does
    not tell: merging partial aggregates can leave rounding noise in it.  The
    result is clamped to [-1, 1].
    """
    both = x.isNotNull() & y.isNotNull()
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(F.when(both, x)) * F.stddev_pop(F.when(both, y)))
    varies = [F.min(F.when(both, side)) < F.max(F.when(both, side)) for side in (x, y)]
    defined = varies[0] & varies[1]
    return F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def grouped_moments(df: DataFrame, key: str = "feature_id", x: str = "value", y: str = "label") -> DataFrame:
    """Per key: n and the five raw sums that define Pearson r."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(F.col(x) * F.col(y)).alias("sxy"),
        F.sum(F.col(x) * F.col(x)).alias("sxx"),
        F.sum(F.col(y) * F.col(y)).alias("syy"),
    )


def label_correlation(df: DataFrame, key: str = "feature_id", x: str = "value", y: str = "label") -> DataFrame:
    """Pearson r of ``x`` with ``y`` per key; keys with an undefined r have no row."""
    return df.groupBy(key).agg(pearson(F.col(x), F.col(y)).alias("r")).filter(F.col("r").isNotNull())


def correlation_without_fold(df: DataFrame, folds: int, fold: str = "fold", key: str = "feature_id", x: str = "value", y: str = "label") -> DataFrame:
    """Per fold and key, Pearson r of ``x`` with ``y`` over the rows of all other folds.

    The rows are aggregated once, per key and own fold; each held-out fold then
    combines the moments of the others.  An undefined r has no row.  A task sends
    moments for nearly every key and fold, so the rows are read in few tasks.
    """
    a, b = F.col(x), F.col(y)
    per_fold = in_few_tasks(df.where(a.isNotNull() & b.isNotNull())).groupBy(key, F.col(fold).alias("own")).agg(
        F.count("*").cast("double").alias("n"), F.avg(a).alias("x"), F.avg(b).alias("y"),
        F.var_pop(a).alias("xx"), F.var_pop(b).alias("yy"), F.covar_pop(a, b).alias("xy"),
        F.min(a).alias("x0"), F.max(a).alias("x1"), F.min(b).alias("y0"), F.max(b).alias("y1"),
    )
    by_key = per_fold.groupBy(key).agg(F.collect_list(F.struct(*per_fold.columns[1:])).alias("parts"))
    held_out = by_key.select(key, "parts", F.explode(F.sequence(F.lit(1), F.lit(folds))).alias("fold"))
    rest = held_out.select("fold", key, F.filter("parts", lambda p: p["own"] != F.col("fold")).alias("parts"))

    def total(term) -> Column:
        return F.aggregate("parts", F.lit(0.0), lambda so_far, p: so_far + p["n"] * term(p))

    n = total(lambda p: F.lit(1.0))
    centred = rest.withColumn("mx", F.try_divide(total(lambda p: p["x"]), n)).withColumn("my", F.try_divide(total(lambda p: p["y"]), n))
    dx, dy = (lambda p: p["x"] - F.col("mx")), (lambda p: p["y"] - F.col("my"))
    xx, yy = total(lambda p: p["xx"] + dx(p) * dx(p)), total(lambda p: p["yy"] + dy(p) * dy(p))
    xy = total(lambda p: p["xy"] + dx(p) * dy(p))
    varies = [F.array_min(F.col(f"parts.{c}0")) < F.array_max(F.col(f"parts.{c}1")) for c in "xy"]
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(xy, F.sqrt(xx) * F.sqrt(yy))))
    return centred.select("fold", key, F.when(varies[0] & varies[1], r).alias("r")).where("r IS NOT NULL")


def top_k_features(scores: DataFrame, k: int = 100, key: str = "feature_id") -> DataFrame:
    """The k rows with the largest abs(r); ties go to the lower key.

    Planned as TakeOrderedAndProject: each map task keeps its own top k and a
    single task merges k rows per task, so the sort never sees all features.
    """
    strength = F.round(F.abs(F.col("r")), RANK_DECIMALS)
    return scores.orderBy(strength.desc(), F.col(key).asc()).limit(k).select(key, "r")


def top_k_per_group(scores: DataFrame, group: str, k: int = 100, key: str = "feature_id") -> DataFrame:
    """Top k by abs(r) within each group, ties to the lower key."""
    strength = F.round(F.abs(F.col("r")), RANK_DECIMALS)
    w = Window.partitionBy(group).orderBy(strength.desc(), F.col(key).asc())
    return scores.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")


def feature_positions(selected: DataFrame, key: str = "feature_id", covariates: int = 5) -> DataFrame:
    """Zero-based rank of each selected id in ascending order, and its vector slot.

    The window has no partition key but runs over the k selected rows only.
    """
    w = Window.orderBy(key)
    position = (F.row_number().over(w) - 1).cast("int")
    return selected.select(key, position.alias("position")).withColumn(
        "slot", (F.col("position") + covariates).cast("int")
    )


def sign_groups(selected: DataFrame) -> DataFrame:
    """Positive and negative groups by the sign of r; r = 0 belongs to neither."""
    return selected.filter(F.col("r") != 0).select(
        "feature_id", "r", F.when(F.col("r") > 0, F.lit("positive")).otherwise(F.lit("negative")).alias("network")
    )
