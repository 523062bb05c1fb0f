"""ROC curves, AUC and run summaries of held-out prediction scores.

AUC here is the Mann-Whitney statistic: the share of (positive, negative)
pairs in which the positive scores higher, ties counting one half.  It needs
the number of negatives below every score of a group, a running sum in score
order.

A single window per group would sort a whole group (one run may hold a third
of all predictions) in one task.  Instead every group's score range is cut
into value buckets at approximate quantiles; bucket totals (at most groups x
buckets rows, broadcast) give the negatives below each bucket, and the exact
running sums are taken within buckets only.  Equal scores always share a
bucket, so ties are exact.  The binned AUC stops at the bucket level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Two-sided 95% quantile of the standard normal distribution.
Z_95 = 1.959963984540054

# Value buckets per group.  Exact statistics need buckets only to bound the
# rows one window task sorts (about rows / SCORE_BUCKETS per group); the
# binned AUC's error is at most about half the largest share of one bucket,
# about 1 / (2 * BINNED_BUCKETS) for balanced classes.
SCORE_BUCKETS = 64
BINNED_BUCKETS = 1024
ACCURACY_PER_BUCKET = 10  # rank error of a cut point: a tenth of a bucket


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how) if keys else left.join(renamed, how=how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def _positive(label: str) -> Column:
    return F.when(F.col(label) == 1, 1).otherwise(0)


def score_counts(df: DataFrame, groups: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Per group and distinct score: number of positive and negative rows."""
    return (
        df.filter(F.col(score).isNotNull())
        .groupBy(*groups, score)
        .agg(F.sum(_positive(label)).alias("pos"), F.sum(1 - _positive(label)).alias("neg"))
    )


def _bucket_cuts(rows: DataFrame, groups: list[str], score: str, buckets: int) -> DataFrame:
    fractions = [j / buckets for j in range(1, buckets)]
    return rows.filter(F.col(score).isNotNull()).groupBy(*groups).agg(
        F.percentile_approx(score, F.array(*[F.lit(f) for f in fractions]), ACCURACY_PER_BUCKET * buckets).alias("_cuts")
    )


def bucketed_counts(
    rows: DataFrame, counts: DataFrame, groups: list[str], score: str = "score", buckets: int = SCORE_BUCKETS
) -> DataFrame:
    """Distinct-score counts tagged with a value bucket and the class totals
    below that bucket and in the whole group.

    The bucket of a score follows from the number of cut points below it, so
    buckets preserve score order and equal scores share one.  A score that is
    itself a cut point has a bucket of its own, as it may be repeated very
    often.  Cut points are approximate quantiles of the rows' scores, so no
    other bucket holds more than about 1/buckets of the rows.  The per-bucket
    table has at most 2 x groups x buckets rows and is broadcast.
    """
    cuts = _bucket_cuts(rows, groups, score, buckets)
    # The number of cuts below the score is the score's first position in the
    # sorted cuts-plus-score array, minus one; both steps are native array
    # expressions, so this costs no per-cut lambda call.
    placed = F.array_position(F.sort_array(F.concat("_cuts", F.array(F.col(score)))), F.col(score)) - 1
    placed = 2 * placed + F.array_contains("_cuts", F.col(score)).cast("int")
    tagged = join_null_safe(counts, F.broadcast(cuts), groups).withColumn("_bucket", placed.cast("int")).drop("_cuts")
    per_bucket = tagged.groupBy(*groups, "_bucket").agg(F.sum("pos").alias("_bpos"), F.sum("neg").alias("_bneg"))
    order = Window.partitionBy(*groups).orderBy("_bucket")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = per_bucket.select(
        *groups,
        "_bucket",
        "_bpos",
        "_bneg",
        F.coalesce(F.sum("_bpos").over(before), F.lit(0)).alias("_pos_before"),
        F.coalesce(F.sum("_bneg").over(before), F.lit(0)).alias("_neg_before"),
        F.sum("_bpos").over(whole).alias("P"),
        F.sum("_bneg").over(whole).alias("N"),
    )
    return join_null_safe(tagged, F.broadcast(offsets), groups + ["_bucket"])


def score_ranks(df: DataFrame, groups: list[str], score: str = "score", label: str = "label", buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Per group and distinct score: pos, neg, positives and negatives strictly
    below the score, and the group totals P and N (null scores dropped)."""
    tagged = bucketed_counts(df, score_counts(df, groups, score, label), groups, score, buckets)
    return _ranks_within_buckets(tagged, groups, score)


def _ranks_within_buckets(tagged: DataFrame, groups: list[str], score: str) -> DataFrame:
    within = Window.partitionBy(*groups, "_bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    return tagged.select(
        *groups,
        score,
        "pos",
        "neg",
        (F.col("_pos_before") + F.coalesce(F.sum("pos").over(within), F.lit(0))).alias("pos_below"),
        (F.col("_neg_before") + F.coalesce(F.sum("neg").over(within), F.lit(0))).alias("neg_below"),
        "P",
        "N",
    )


def roc_auc(df: DataFrame, groups: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Exact pooled AUC per group with n and positives; null without both classes."""
    return auc_from_ranks(score_ranks(df, groups, score, label), groups)


def auc_from_counts(counts: DataFrame, groups: list[str], score: str = "score") -> DataFrame:
    """Exact AUC per group from per-score class counts (columns pos, neg)."""
    tagged = bucketed_counts(counts, counts, groups, score)
    return auc_from_ranks(_ranks_within_buckets(tagged, groups, score), groups)


def auc_from_ranks(ranks: DataFrame, groups: list[str]) -> DataFrame:
    wins = F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))
    summed = ranks.groupBy(*groups).agg(
        F.sum(wins.cast("double")).alias("_wins"), F.first("P").alias("P"), F.first("N").alias("N")
    )
    return summed.select(
        *groups,
        (F.col("P") + F.col("N")).cast("bigint").alias("n"),
        F.col("P").cast("bigint").alias("positives"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_wins") / (F.col("P").cast("double") * F.col("N"))).alias("auc"),
    )


def binned_roc_auc(df: DataFrame, groups: list[str], score: str = "score", label: str = "label", buckets: int = BINNED_BUCKETS) -> DataFrame:
    """Approximate pooled AUC from value buckets: pairs in different buckets
    are ranked exactly, pairs sharing a bucket count one half.  No sort of
    individual scores is needed."""
    tagged = bucketed_counts(df, score_counts(df, groups, score, label), groups, score, buckets)
    per_bucket = tagged.select(*groups, "_bucket", "_bpos", "_bneg", "_neg_before", "P", "N").distinct()
    wins = F.col("_bpos") * (F.col("_neg_before") + 0.5 * F.col("_bneg"))
    summed = per_bucket.groupBy(*groups).agg(
        F.sum(wins.cast("double")).alias("_wins"), F.first("P").alias("P"), F.first("N").alias("N")
    )
    return summed.select(
        *groups,
        (F.col("P") + F.col("N")).cast("bigint").alias("n"),
        F.col("P").cast("bigint").alias("positives"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_wins") / (F.col("P").cast("double") * F.col("N"))).alias("auc"),
    )


def roc_curve(df: DataFrame, groups: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Empirical ROC points per group and distinct threshold t: the shares of
    negatives and positives scoring at least t.  Groups lacking a class have
    no rows."""
    ranks = score_ranks(df, groups, score, label)
    return ranks.filter((F.col("P") > 0) & (F.col("N") > 0)).select(
        *groups,
        F.col(score).alias("threshold"),
        ((F.col("N") - F.col("neg_below")) / F.col("N")).alias("fpr"),
        ((F.col("P") - F.col("pos_below")) / F.col("P")).alias("tpr"),
    )


def class_balance(df: DataFrame, groups: list[str], label: str = "label", with_negative_rate: bool = True) -> DataFrame:
    """Rows, positives and class shares per group (every row counts)."""
    counted = df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.sum(_positive(label)).cast("bigint").alias("positives")
    )
    rate = F.when(F.col("n") > 0, F.col("positives") / F.col("n"))
    cols = [*groups, "n", "positives", rate.alias("pos_rate")]
    if with_negative_rate:
        cols.append(F.when(F.col("n") > 0, (F.col("n") - F.col("positives")) / F.col("n")).alias("neg_rate"))
    return counted.select(*cols)


def mean_confidence_interval(df: DataFrame, groups: list[str], value: str = "auc", z: float = Z_95) -> DataFrame:
    """n, mean, sample deviation and the normal interval mean -/+ z sd / sqrt(n)
    of the non-null values per group; sd and the interval need n >= 2."""
    stats = df.filter(F.col(value).isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("_sd")
    )
    sd = F.when(F.col("n") >= 2, F.col("_sd"))
    half = F.lit(z) * sd / F.sqrt(F.col("n"))
    return stats.select(
        *groups,
        F.col("n").cast("bigint"),
        "mean",
        sd.alias("sd"),
        (F.col("mean") - half).alias("lo"),
        (F.col("mean") + half).alias("hi"),
    )
