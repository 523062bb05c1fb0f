"""Paired comparison of two model settings by their AUC on the same files.

Two settings scored the same files, so their AUCs are not independent.  Each
file's rank share (the share of files of the other class that it is ranked
rightly against) is taken under both settings, and the spread of the differences
gives the standard error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.operators.evaluation import Z_95, join_null_safe, score_ranks
from screenwise.session import kept


def paired_scores(df: DataFrame) -> DataFrame:
    """One row per run, pair of settings and file that both score exactly once.

    A file's settings are few, so they are paired within one row instead of by
    a join of the score table with itself.
    """
    single = df.where("score IS NOT NULL").groupBy("run", "sample_file", "model", "regularization").agg(
        F.count("*").alias("times"), F.min("label").alias("label"), F.min("score").alias("score")
    ).where("times = 1")
    setting = F.struct("model", "regularization")
    of_file = single.groupBy("run", "sample_file").agg(F.collect_list(F.struct(setting.alias("setting"), "label", "score")).alias("all"))
    first = of_file.select("run", "sample_file", "all", F.explode("all").alias("a"))
    later = F.filter("all", lambda b: (b["setting"] > F.col("a.setting")) & (b["label"] == F.col("a.label")))
    pairs = first.select("run", "sample_file", "a", F.explode(later).alias("b"))
    return pairs.select(
        "run", F.struct(F.col("a.setting").alias("a"), F.col("b.setting").alias("b")).alias("pair"), "sample_file",
        F.col("a.label").alias("label"), F.col("a.score").alias("score_a"), F.col("b.score").alias("score_b"),
    )


def _with_share(shares: DataFrame, pairs: DataFrame, side: str) -> DataFrame:
    """``shares`` with ``share_<side>``, each file's rank share among ``pairs`` under that setting."""
    groups, score = ["run", "pair"], f"score_{side}"
    ranks = score_ranks(pairs, groups, score).select(
        *groups, score,
        F.try_divide(F.col("neg_below") + 0.5 * F.col("neg"), F.col("N")).alias("_as_positive"),
        F.try_divide(F.col("P") - F.col("pos_below") - 0.5 * F.col("pos"), F.col("P")).alias("_as_negative"),
    )
    share = F.when(F.col("label") == 1, F.col("_as_positive")).otherwise(F.col("_as_negative"))
    return join_null_safe(shares, ranks, [*groups, score]).withColumn(f"share_{side}", share).drop("_as_positive", "_as_negative")


def compare_settings(df: DataFrame) -> DataFrame:
    """AUC difference of every two settings per run, with a 95% interval.

    The AUCs are null without both classes, the interval with fewer than two
    files of either class.  The paired scores are written once, as the ranks
    under both settings read them several times.
    """
    pairs = kept(paired_scores(df))
    shares = _with_share(_with_share(pairs, pairs, "a"), pairs, "b")
    positive = F.col("label") == 1
    d = F.col("share_a") - F.col("share_b")
    found = shares.groupBy("run", "pair").agg(
        F.count("*").alias("n"), F.count_if(positive).alias("n_positive"), F.count_if(~positive).alias("n_negative"),
        F.avg(F.when(positive, F.col("share_a"))).alias("auc_a"), F.avg(F.when(positive, F.col("share_b"))).alias("auc_b"),
        F.var_samp(F.when(positive, d)).alias("var_p"), F.var_samp(F.when(~positive, d)).alias("var_n"),
    )
    difference = F.col("auc_a") - F.col("auc_b")
    error = F.sqrt(F.try_divide("var_p", "n_positive") + F.try_divide("var_n", "n_negative"))
    half = F.when((F.col("n_positive") >= 2) & (F.col("n_negative") >= 2), Z_95 * error)
    return found.select(
        "run",
        F.col("pair.a.model").alias("model_a"), F.col("pair.a.regularization").alias("regularization_a"),
        F.col("pair.b.model").alias("model_b"), F.col("pair.b.regularization").alias("regularization_b"),
        "n", "auc_a", "auc_b", difference.alias("difference"), (difference - half).alias("lo"), (difference + half).alias("hi"),
    )
