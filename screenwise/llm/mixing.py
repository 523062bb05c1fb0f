"""Mixing a corpus to target weights of sources, languages and topics.

The tokens of each cell (source, language, topic) are raked by iterative
proportional fitting: cell weights are scaled to meet the target shares of each
dimension in turn until all hold.  Scarce cells repeat their documents, up to
``MAX_COPIES`` times: a cell that is full is held there while the others are raked
on, so a few scarce documents never decide how large the mix is.  A cell's share
in the mix, as a part of its tokens, is the number of copies expected of each of its
documents.  A hash of the id decides about the fraction, so the same corpus always
gives the same sample.

Topics come from spherical k-means over the hashed words of all documents.  The
vectors have whole numbers, so sums are exact and do not depend on the order of
rows.  Tokens are those of a tokenizer file, as words say little about the length
of code or of languages without spaces; without a file, words are counted.  Null
sources and languages are values of their own; a null or empty text has no tokens,
and a text without words has topic -1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.functions.arrays import reduce_partials
from screenwise.llm.shingles import word_hashes
from screenwise.llm.tokens import process_encoder
from screenwise.session import collect_frame, ship_library, written

DIMENSIONS = ("source", "lang", "topic")
#: Exponent that flattens the observed shares of cells into target shares.
TEMPER = 0.7
#: Size of the mix, as a share of all tokens, and how often a document can be in it.
KEEP_SHARE, MAX_COPIES = 0.8, 4
TOPICS, FEATURES = 8, 512
#: Length of the vectors of documents and topics, in whole numbers of 16 bits.
LENGTH = 32_767
#: Most passes over all documents to fit the topics, and the cosine between old and new centres at which they end.
TOPIC_PASSES, SETTLED = 20, 0.9999
MAX_CELLS = 200_000
ROUNDS, TOLERANCE = 1_000, 1e-9


def _profiles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of hashed words, and the number of words."""
    words, counts = word_hashes(texts)
    row = np.repeat(np.arange(len(texts)), counts)
    flat = np.bincount(row * FEATURES + (words % np.uint64(FEATURES)).astype(np.int64), minlength=len(texts) * FEATURES)
    return _scaled(np.sqrt(flat.reshape(len(texts), FEATURES))).astype("<i2"), counts


def _scaled(vectors: np.ndarray) -> np.ndarray:
    return np.rint(vectors * (LENGTH / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)))


def _unpacked(vectors: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype="<i2").reshape(-1, FEATURES).astype(float)


def fit_topics(vectors: DataFrame) -> np.ndarray:
    """Centres of up to ``TOPICS`` groups of documents with like words.

    ``vectors`` has one column of packed vectors, null for documents without
    words.  Every pass reads all of them; one sum for each topic reaches the driver.
    """
    vectors = vectors.toDF("vector").where("vector IS NOT NULL")
    turns = vectors.select(F.xxhash64("vector").alias("turn")).distinct().orderBy("turn").limit(TOPICS)
    turns = [row["turn"] for row in turns.collect()]
    if not turns:
        return np.zeros((1, FEATURES))
    first = vectors.withColumn("turn", F.xxhash64("vector")).where(F.col("turn").isin(turns))
    first = first.groupBy("turn").agg(F.min("vector").alias("vector")).orderBy("turn")
    centres = _unpacked([bytes(row["vector"]) for row in first.collect()])
    tasks = vectors.rdd.getNumPartitions()
    for _ in range(TOPIC_PASSES):

        def add(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(centres.shape)
            for batch in batches:
                for at in range(0, batch.num_rows, 2_000):
                    part = _unpacked(batch.column(0).slice(at, 2_000).to_pylist())
                    nearest = (part @ centres.T).argmax(axis=1)
                    sums += (nearest == np.arange(len(centres))[:, None]).astype(float) @ part
            used = np.flatnonzero(sums.any(axis=1))
            columns = [pa.array(used, pa.int32()), pa.array(sums[used].tolist(), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["topic", "total"])

        partials = vectors.mapInArrow(add, "topic int, total array<double>")
        sums = collect_frame(reduce_partials(partials, ["topic"], array_sums=["total"], tasks=tasks))
        moved = centres.copy()
        moved[sums["topic"].to_numpy()] = _scaled(np.stack(sums["total"]))
        settled = (moved * centres).sum(axis=1).min() >= SETTLED * LENGTH**2
        centres = moved
        if settled:
            break
    return centres


def tempered_targets(cells: pd.DataFrame, temper: float = TEMPER) -> dict[str, pd.Series]:
    """Target shares of each dimension: those of the cells with flattened weights.

    They can always be met, as the flattened cells meet all of them at once.
    """
    flat = cells["n_tokens"].astype(float) ** temper * (cells["n_tokens"] > 0)
    flat /= max(flat.sum(), 1e-300)
    return {d: flat.groupby(cells[d], dropna=False).sum() for d in DIMENSIONS}


def given_targets(cells: pd.DataFrame, given: dict[str, dict], keep_share: float = KEEP_SHARE, copies: int = MAX_COPIES) -> dict[str, pd.Series]:
    """Target shares of each dimension: the ``given`` weights of its values, or flattened ones without any.

    Values that ``given`` does not list get no share; None stands for null.  A value
    that cannot fill its share with ``copies`` of all its tokens gets what it can
    fill, and the others of its dimension share the rest.
    """
    if unknown := set(given) - set(DIMENSIONS):
        raise ValueError(f"no such dimensions to mix by: {sorted(unknown)}")
    targets, total = tempered_targets(cells), max(float(cells["n_tokens"].sum()), 1e-300)
    for dimension, target in targets.items():
        there = cells["n_tokens"].groupby(cells[dimension], dropna=False).sum().reindex(target.index).to_numpy(float)
        weights = given.get(dimension)
        wanted = target.to_numpy(float) if weights is None else np.array([weights.get(None if pd.isna(v) else v, 0.0) for v in target.index], float)
        wanted = np.where(there > 0, wanted, 0.0)
        if len(wanted) and there.any() and not wanted.any():
            raise ValueError(f"none of the values to mix by {dimension} has tokens")
        most, full = there / total * copies / keep_share, np.zeros(len(wanted), dtype=bool)
        while True:
            free = wanted[~full].sum()
            share = np.where(full, most, wanted * (1 - most[full].sum()) / max(free, 1e-300))
            if not (more := ~full & (share > most)).any():
                break
            full |= more
        targets[dimension] = pd.Series(share, index=target.index)
    return targets


def _marginals(cells: pd.DataFrame, targets: dict[str, pd.Series]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each dimension, the number of each cell's value and the target share of each value."""
    codes = [(targets[d], *pd.factorize(cells[d], use_na_sentinel=False)) for d in targets]
    return [(code, target.reindex(values, fill_value=0.0).to_numpy(float)) for target, code, values in codes]


def rake(cells: pd.DataFrame, targets: dict[str, pd.Series], keep_share: float = 0.0) -> np.ndarray:
    """Shares of the cells that meet the target shares of every dimension.

    No share is larger than the cell can fill, without repeats, in a mix of
    ``keep_share`` of all tokens.  If the targets cannot be met so, the shares come near them only.
    """
    weight = cells["n_tokens"].to_numpy(float)
    weight = weight / max(weight.sum(), 1e-300)
    most = weight / keep_share if keep_share else np.full(len(weight), np.inf)
    marginals = _marginals(cells, targets)
    wish = weight  # what a cell would get if it could not be full
    for _ in range(ROUNDS):
        worst = 0.0
        for code, wanted in marginals:
            now = np.bincount(code, weights=np.minimum(wish, most), minlength=len(wanted))
            worst = max(worst, float(np.abs(now - wanted).max(initial=0)))
            full = np.zeros(len(wish), dtype=bool)
            while True:
                free = np.bincount(code, weights=np.where(full, 0.0, wish), minlength=len(wanted))
                left = np.maximum(wanted - np.bincount(code, weights=np.where(full, most, 0.0), minlength=len(wanted)), 0.0)
                factor = np.divide(left, free, out=np.ones(len(free)), where=free > 0)
                more = ~full & (wish * factor[code] > most)
                if not more.any():
                    break
                full |= more
            wish = np.where(full, np.maximum(wish * factor[code], most), wish * factor[code])
        if worst < TOLERANCE:
            break
    return np.minimum(wish, most)


def expected_copies(cells: pd.DataFrame, weight: np.ndarray, keep_share: float = KEEP_SHARE, copies: int = MAX_COPIES) -> np.ndarray:
    """Copies expected of each cell's documents, ``copies`` at most, so that the mix
    has ``keep_share`` of all tokens, or as many as the cells with a weight can fill."""
    tokens = cells["n_tokens"].to_numpy(float)
    ratio = np.divide(weight * tokens.sum(), tokens, out=np.zeros(len(weight)), where=tokens > 0)
    low, high = 0.0, copies / max(ratio[ratio > 0].min(initial=1.0), 1e-12)
    for _ in range(100):
        scale = (low + high) / 2
        if (np.minimum(copies, scale * ratio) * tokens).sum() < keep_share * tokens.sum():
            low = scale
        else:
            high = scale
    return np.where(tokens > 0, np.minimum(copies, high * ratio), 0.0)


def with_mix(docs: DataFrame, keep_share: float = KEEP_SHARE, into: str = "mix", tokenizer: str | None = None,
             targets: dict[str, dict] | None = None, copies: int = MAX_COPIES) -> DataFrame:
    """``docs`` with a struct column ``into``: ``topic``, ``n_tokens``, ``expected_copies``, ``copies``, ``kept``.

    ``targets`` gives weights to the values of some dimensions, as in
    ``{"lang": {"en": 3, "de": 1}}``; the others have their flattened shares.
    An existing column named ``into`` is replaced.  One row for each cell passes
    through the driver, ``MAX_CELLS`` at most.
    """
    spark = docs.sparkSession
    ship_library(spark)
    columns = [c for c in docs.columns if c != into]

    @F.pandas_udf("vector binary, n_tokens long")
    def profile(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = process_encoder(tokenizer) if tokenizer else None
        for texts in batches:
            packed, tokens = [], []
            values = texts.tolist()
            for at in range(0, len(values), 500):
                part = values[at : at + 500]
                vectors, counts = _profiles(part)
                packed += [v.tobytes() if n else None for v, n in zip(vectors, counts, strict=True)]
                tokens += [len(ids) // 4 for ids in encoder.encode(part)] if encoder else counts.tolist()
            yield pd.DataFrame({"vector": pd.Series(packed, dtype=object), "n_tokens": pd.Series(tokens, dtype="int64")})

    # Written, as every pass for the topics reads the vectors again.
    profiled = written(docs.select(F.struct(*columns).alias("row"), profile("text").alias("profile")), "profiles")
    centres = fit_topics(profiled.select("profile.vector"))

    @F.pandas_udf("int")
    def nearest(vectors: pd.Series) -> pd.Series:
        topic = np.full(len(vectors), -1)
        there = vectors.notna().to_numpy()
        topic[there] = (_unpacked(vectors[there].tolist()) @ centres.T).argmax(axis=1)
        return pd.Series(topic)

    rows = profiled.select("row", "row.source", "row.lang", nearest("profile.vector").alias("topic"), "profile.n_tokens")
    cells = rows.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("n_tokens")).limit(MAX_CELLS + 1).toPandas()
    if len(cells) > MAX_CELLS:
        raise ValueError(f"more than {MAX_CELLS} combinations of source, language and topic")
    cells = cells.sort_values(list(DIMENSIONS), ignore_index=True)
    weight = rake(cells, given_targets(cells, targets or {}, keep_share, copies), keep_share / copies)
    expected = expected_copies(cells, weight, keep_share, copies)
    table = [(None if pd.isna(s) else s, None if pd.isna(g) else g, int(t), float(p)) for s, g, t, p in zip(cells["source"], cells["lang"], cells["topic"], expected, strict=True)]
    kinds = dict(rows.dtypes)
    drawn = spark.createDataFrame(table, f"s {kinds['source']}, g {kinds['lang']}, t int, expected double")
    match = F.col("source").eqNullSafe(F.col("s")) & F.col("lang").eqNullSafe(F.col("g")) & (F.col("topic") == F.col("t"))
    rows = rows.join(F.broadcast(drawn), match, "left")
    turn = (F.pmod(F.xxhash64(F.col("row.doc_id"), F.lit(5)), F.lit(2**53)) / F.lit(float(2**53)))
    number = F.ceil(F.coalesce("expected", F.lit(0.0)) - F.col("turn")).cast("int")
    rows = rows.withColumn("turn", turn).withColumn("copies", number)
    mix = F.struct("topic", "n_tokens", F.coalesce("expected", F.lit(0.0)).alias("expected_copies"), "copies", (F.col("copies") > 0).alias("kept"))
    return rows.select(*[F.col("row")[c].alias(c) for c in columns], mix.alias(into))
