"""Quality rules on whole texts, with DataFrame functions only.

Two kinds of rules reject a document.  The base rules reject texts that are
very short or repeat themselves.  The likelihood rule compares two multinomial
models of hashed word unigrams and bigrams: one of a trusted set, one of the
whole corpus.  A document's score is the mean log-likelihood ratio of its
n-grams, so length does not matter, and a fixed threshold decides.

Null texts count as empty; a document without words scores 0 and fails the base
rules.  Other columns of the input, whatever their names, are not read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 5

#: Size of the hashed n-gram vocabulary; it bounds the model that goes through the driver.
BUCKETS = 2**16
#: Added to observed and expected counts alike, so that rare n-grams say little.
PSEUDO_COUNT = 10.0
#: Documents whose mean log-likelihood ratio is below this are rejected.
MIN_SCORE = -0.18
#: The trusted model is fitted on at most this many labelled documents, chosen by hash.
TRUSTED_DOCUMENTS = 50_000

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept"]

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _ngrams(words: Column) -> Column:
    """Hash buckets of all unigrams and bigrams of an array of word hashes."""
    pairs = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
        lambda w, i: F.pmod(F.xxhash64(w, F.get(words, i + 1)), F.lit(BUCKETS)).cast("int"),
    )
    return F.concat(F.transform(words, lambda w: F.pmod(w, F.lit(BUCKETS)).cast("int")), pairs)


def trusted_sample(labels: DataFrame, size: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Ids of up to ``size`` documents labelled good, spread evenly by hash."""
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def fit_likelihood_ratio(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log-likelihood ratio of each n-gram bucket, trusted set against whole corpus.

    ``trusted`` holds distinct ids, at most ``TRUSTED_DOCUMENTS`` of them.
    Counts cover every document; only one row per bucket reaches the driver.
    """
    marked = docs.select("doc_id", "text").join(F.broadcast(trusted.withColumn("is_trusted", F.lit(1))), "doc_id", "left")
    counts = (
        marked.select(_hashes(_words(F.col("text"))).alias("words"), F.coalesce("is_trusted", F.lit(0)).alias("is_trusted"))
        .select("is_trusted", F.explode(_ngrams(F.col("words"))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("n"), F.sum("is_trusted").alias("n_trusted"))
        .collect()
    )
    total = sum(r["n"] for r in counts)
    total_trusted = sum(r["n_trusted"] for r in counts)
    ratios = [0.0] * BUCKETS
    for r in counts:
        expected = r["n"] * total_trusted / total
        ratios[r["bucket"]] = math.log((r["n_trusted"] + PSEUDO_COUNT) / (expected + PSEUDO_COUNT))
    return ratios


def _repeated_windows(placed: Column) -> Column:
    """Places of the windows that occur twice or more, in order, from all
    windows as (hash, place) in order of hash."""
    same = F.filter(
        F.transform(placed, lambda p, k: F.when((F.get(placed, k - 1)["h"] == p["h"]) | (F.get(placed, k + 1)["h"] == p["h"]), p["i"])),
        lambda i: i.isNotNull(),
    )
    return F.sort_array(same)


def _judged(docs: DataFrame, columns: list[str], ratios: list[float]) -> DataFrame:
    """The given columns as struct ``row``, the measures, ``score`` and ``kept``."""
    text = F.coalesce("text", F.lit(""))
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    row = docs.select(F.struct(*columns).alias("row"), text.alias("text"))
    row = row.select("row", "text", _words(F.col("text")).alias("plain"))
    row = row.select("row", "text", F.length(F.array_join("plain", "")).cast("long").alias("word_chars"), _hashes(F.col("plain")).alias("words"))
    words = F.col("words")
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)]),
    )
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD))
    row = row.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        windows.alias("windows"),
        F.aggregate(_ngrams(words), F.lit(0.0), lambda total, b: total + F.get(table, b)).alias("ratio"),
    )
    # Each array that a lambda looks into is a column of its own, or every element would compute it again.
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    row = row.select(
        "row", "n_words", "word_chars", "n_symbols", "ratio",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed).alias("placed"),
    )
    row = row.withColumn("again", F.coalesce(_repeated_windows(F.col("placed")), F.expr("array()").cast("array<int>")))
    covered = F.aggregate(
        F.transform("again", lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get("again", k + 1) - at, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n,
    )
    row = row.withColumn("n_repeat_words", covered.cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    row = row.withColumn("base_failed", failed)
    score = F.col("ratio") / F.greatest(2 * F.col("n_words") - 1, F.lit(1))
    row = row.withColumn("score", score)
    return row.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= MIN_SCORE))


def good_documents(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    # A filter would be pushed below the columns that the verdict needs and compute them anew for each use.
    kept = _judged(docs, docs.columns, ratios).select(F.explode(F.when(F.col("kept"), F.array("row"))).alias("row"))
    return kept.select("row.*")


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the measures, ``score`` and ``kept``."""
    ratios = fit_likelihood_ratio(docs, trusted_sample(labels))
    judged = _judged(docs, ["doc_id"], ratios)
    return judged.select("row.doc_id", *MEASURES)
