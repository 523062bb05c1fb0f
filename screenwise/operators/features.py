"""Feature vectors, row numbering and train/test splits.

A feature vector is one row per expression file: the five clinical
covariates followed by the values of the selected genes in ascending id
order.  Rows are numbered in a pseudo-random but reproducible order (MD5 of a
salt and the file name) and cut into a holdout set and contiguous folds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Covariates in the order they lead every feature vector.
VECTOR_COVARIATES = ["gender", "age", "smoking", "tumor_size", "tumor_age"]

# Fractions reported by split_boundaries, written as decimal literals so each
# is the double nearest to the decimal value.
BOUNDARY_FRACTIONS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]

# Hex digits of the MD5 key used to cut rows into buckets for numbering.
BUCKET_DIGITS = 3


def restrict_to_selected(facts: DataFrame, selected: DataFrame, key: str = "feature_id") -> DataFrame:
    """Facts of selected features only.  The selected side has k rows, a bound
    fixed by the screening parameter, so it is broadcast."""
    return facts.join(F.broadcast(selected.select(key)), key, "left_semi")


def build_feature_vectors(
    facts: DataFrame, selected: DataFrame, k: int, covariates: list[str] | None = None, key: str = "sample_file"
) -> DataFrame:
    """One labelled vector per file that has a fact for every selected feature.

    Gene values are gathered per file; the group holds at most k values,
    because facts are already one per (file, gene) and only selected genes
    remain.  Covariates are functionally dependent on the file, so they are
    grouping columns rather than aggregates.
    """
    covariates = VECTOR_COVARIATES if covariates is None else covariates
    kept = restrict_to_selected(facts, selected)
    grouped = kept.groupBy(key, "label", *covariates).agg(
        F.array_sort(F.collect_list(F.struct("feature_id", "value"))).alias("genes")
    )
    leading = [F.array(*[F.col(c) for c in covariates])] if covariates else []
    features = F.concat(*leading, F.transform("genes", lambda g: g["value"])) if leading else F.transform("genes", lambda g: g["value"])
    return grouped.filter(F.size("genes") == k).select(key, features.alias("features"), "label")


def incomplete_samples(facts: DataFrame, selected: DataFrame, k: int) -> DataFrame:
    """Files of the fact table that lack at least one selected feature."""
    flags = F.broadcast(selected.select("feature_id", F.lit(1).alias("_selected")))
    present = facts.join(flags, "feature_id", "left").groupBy("sample_file").agg(F.count("_selected").alias("present"))
    return present.select(
        "sample_file", (F.lit(k) - F.col("present")).cast("int").alias("missing"), F.col("present").cast("int")
    ).filter(F.col("missing") > 0)


def index_rows(df: DataFrame, salt: str = "", key: str = "sample_file", groups: list[str] | None = None, salt_col: str | None = None) -> DataFrame:
    """Gap-free 1-based ``row_index`` in MD5(salt + key) order, plus the row count ``n``.

    The MD5 digest is lower-case hex of the UTF-8 text; ties go to the key.
    With ``groups`` (for example a run number), rows are numbered within
    each group and the salt may come from a column (``salt_col``).

    A global row_number would sort every row in one task.  Instead rows are
    bucketed by the leading hex digits of their digest, which are uniform;
    bucket sizes (at most 16^BUCKET_DIGITS rows per group) give each bucket's
    offset, and rows are numbered within their bucket only.  The result
    depends only on the salt and the set of keys.
    """
    groups = groups or []
    salt_expr = F.col(salt_col).cast("string") if salt_col else F.lit(salt)
    digest = F.md5(F.concat(salt_expr, F.col(key).cast("string")))
    keyed = df.withColumn("_digest", digest).withColumn("_bucket", F.substring("_digest", 1, BUCKET_DIGITS))
    sizes = keyed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    ordered = Window.partitionBy(*groups).orderBy("_bucket")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    everything = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sizes.select(
        *groups,
        "_bucket",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(everything).alias("n"),
    )
    within = Window.partitionBy(*groups, "_bucket").orderBy("_digest", key)
    return (
        keyed.join(F.broadcast(offsets), [*groups, "_bucket"])
        .withColumn("row_index", (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_digest", "_bucket", "_offset")
        .withColumn("n", F.col("n").cast("bigint"))
    )


def split_boundaries(df: DataFrame, fractions: list[float] | None = None) -> DataFrame:
    """Row count and floor(n * f) for each fraction f."""
    fractions = BOUNDARY_FRACTIONS if fractions is None else fractions
    counted = df.agg(F.count(F.lit(1)).alias("n"))
    return counted.select(F.explode(F.array(*[F.lit(float(f)) for f in fractions])).alias("fraction"), "n").select(
        "fraction", "n", F.floor(F.col("n") * F.col("fraction")).cast("bigint").alias("cut")
    )


def holdout_split(indexed: DataFrame, fraction: float = 0.2) -> DataFrame:
    """'test' for rows with row_index < floor(n * fraction), else 'train'."""
    cut = F.floor(F.col("n") * F.lit(float(fraction)))
    return indexed.withColumn("split", F.when(F.col("row_index") < cut, F.lit("test")).otherwise(F.lit("train")))


def held_out(keys: DataFrame, fraction: float = 0.2, key: str = "sample_file") -> Column:
    """The condition for rows whose ``key`` is in the test set of ``holdout_split``
    over the distinct ``keys``.

    The test set is what comes before the first training key in the order of
    ``index_rows``, so a table with many rows per key is split without a join.
    """
    first = holdout_split(index_rows(keys, key=key), fraction).where("split = 'train'").orderBy("row_index").select(key).first()
    if first is None:
        return F.lit(False)
    place = [F.struct(F.md5(name.cast("string")).alias("digest"), name.alias("key")) for name in (F.col(key), F.lit(first[0]))]
    return place[0] < place[1]


def fold_of(row_index, n, folds: int = 5):
    """1 + the number of cuts floor(n * j / folds), j = 1..folds-1, below row_index."""
    below = [F.when(F.expr(f"({n} * {j}) div {folds}") < row_index, 1).otherwise(0) for j in range(1, folds)]
    total = F.lit(1)
    for term in below:
        total = total + term
    return total.cast("int")


def kfold_split(indexed: DataFrame, folds: int = 5) -> DataFrame:
    """Contiguous, unstratified folds over row_index."""
    return indexed.withColumn("fold", fold_of(F.col("row_index"), "n", folds))
