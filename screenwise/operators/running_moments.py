"""Correlations with a binary label that follow changes of single values.

The state has one row per feature: the count and sums behind its correlation.  A
value that is replaced is taken back out of the sums, so a change costs in
proportion to the changed values, not to all values of the feature.

The sums are whole numbers, in units of ``1 / UNITS`` about the feature's first
value.  So taking a value back leaves no rounding noise, and a feature is constant
exactly if n times its sum of squares equals its squared sum.  Measured counts
have four decimals and are scaled by 1/10,000, which makes them whole units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNITS = 1e8
SUMS = {"n": "long", "sy": "long", "sx": "decimal(38,0)", "sxx": "decimal(38,0)", "sxy": "decimal(38,0)"}
STATE = f"feature_id int, shift double, {', '.join(f'{c} {kind}' for c, kind in SUMS.items())}"


def apply_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """The state after ``changes``: feature_id, label (0 or 1), the new ``value`` and
    the ``old`` one that it replaces, or null where there was none."""
    known = state.select("feature_id", F.col("shift").alias("known"))
    shifts = changes.groupBy("feature_id").agg(F.min("value").alias("first")).join(known, "feature_id", "left")
    shifts = F.broadcast(shifts.select("feature_id", F.coalesce("known", "first").alias("shift")))  # one row per feature
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("value").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("v")))
    terms = changes.select("feature_id", F.col("label").cast("int").alias("y"), F.inline(signed)).where("v IS NOT NULL").join(shifts, "feature_id")
    x = (F.round(F.col("v") * UNITS) - F.round(F.col("shift") * UNITS)).cast("decimal(18,0)")
    parts = {"n": F.lit(1), "sy": F.col("y"), "sx": x, "sxx": x * x, "sxy": x * F.col("y")}
    delta = terms.groupBy("feature_id", "shift").agg(
        *[F.sum(F.when(F.col("sign") > 0, part).otherwise(-part)).cast(SUMS[c]).alias(c) for c, part in parts.items()]
    )
    both = state.select("feature_id", "shift", *SUMS).unionByName(delta)
    return both.groupBy("feature_id").agg(F.first("shift").alias("shift"), *[F.sum(c).cast(kind).alias(c) for c, kind in SUMS.items()])


def _n_times(column: str, a: Column, b: Column) -> Column:
    """n times a sum less the product of two others, exact up to 38 digits."""
    exact = F.try_subtract(F.try_multiply(F.col(column), F.col("n").cast("decimal(20,0)")), F.try_multiply(a, b))
    return F.coalesce(exact.cast("double"), F.col(column).cast("double") * F.col("n") - a.cast("double") * b.cast("double"))


def correlations(state: DataFrame) -> DataFrame:
    """Pearson r per feature; one whose value or label is constant has no row."""
    sx, sy = F.col("sx"), F.col("sy").cast("decimal(20,0)")
    spread = F.greatest(_n_times("sxx", sx, sx), F.lit(0.0))
    classes = F.col("sy").cast("double") * (F.col("n") - F.col("sy"))
    r = F.try_divide(_n_times("sxy", sx, sy), F.sqrt(spread) * F.sqrt(classes))
    defined = state.where((F.col("sy") > 0) & (F.col("sy") < F.col("n")) & (spread > 0))
    return defined.select("feature_id", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)).alias("r"))
