"""Benchmark passages in a corpus, found through a positional inverted index.

The index is a table of segments.  A segment covers whole documents of about
``SEGMENT_CHARS`` together: its distinct terms in order, and for each term the
positions at which it stands.  Every word of every text is indexed, and any number
of searches can use the stored table.

A search takes the words of test items and looks for their windows: ``window``
consecutive words, or the whole item if it is shorter.  In each segment

1. windows with a term that the segment lacks drop out;
2. the positions of a window's rarest term in the segment are its candidates;
3. from the next rarest term to the most common one, only those candidates stay
   that its list holds at the offset between the two words.

With ``slop``, each word may stand up to that many places away from where it
would be next to the rarest one, which finds altered copies of a passage too.
All windows of a segment are intersected at once, in NumPy.

Words are runs of ASCII letters, digits and characters beyond ASCII; A to Z count
as a to z.  Terms are 64-bit hashes of words.  Items are searched in blocks of
``BLOCK_WORDS``, so a task never holds more of them, whatever their number.

A null or empty text has no words and no matches.  Rows with equal or null ids
are documents of their own.  Items without words match nothing; items with equal
ids count as one item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenwise.llm.shingles import word_hashes
from screenwise.session import ship_library, written

WINDOW_WORDS = 10
SEGMENT_CHARS = 4_000_000
# A segment is a row of some megabytes.  Tasks hold a row group at a time, and by default
# Parquet first looks at its size after a hundred rows.
ROW_GROUP_BYTES = 16 << 20
BLOCK_WORDS = 250_000
CANDIDATES_AT_ONCE = 1_000_000
GAP = 128  # free places between documents, so that no match reaches into the next one

_IS_GAP = np.zeros(256, dtype=bool)
_IS_GAP[:128] = True
_IS_GAP[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False

_SEGMENT = ["segment", "ids", "counts", "terms", "firsts", "places"]


def _segment(number: int, ids: list[pa.Array], texts: list[str | None]) -> pa.RecordBatch:
    """One row: the documents of a segment, its terms, and their positions in term order."""
    words, counts = word_hashes(texts, _IS_GAP)
    places = np.arange(len(words)) + np.repeat(np.arange(1, len(counts) + 1) * GAP, counts)
    order = np.argsort(words, kind="stable")
    terms, firsts = np.unique(words[order], return_index=True)
    lists = [pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), v) for v in (pa.concat_arrays(ids), pa.array(counts, pa.int64()))]
    data = [pa.array([v.tobytes()], pa.binary()) for v in (terms, firsts.astype("<u4"), places[order].astype("<u4"))]
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *lists, *data], _SEGMENT)


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    ids, texts, chars = [], [], 0
    for batch in batches:
        done = 0
        for i, text in enumerate(batch.column(1).to_pylist()):
            texts.append(text)
            chars += len(text or "") + GAP
            if chars >= SEGMENT_CHARS:
                yield _segment(number, [*ids, batch.column(0).slice(done, i + 1 - done)], texts)
                ids, texts, chars, done, number = [], [], 0, i + 1, number + 1
        if done < batch.num_rows:
            ids.append(batch.column(0).slice(done))
    if texts:
        yield _segment(number, ids, texts)


def build_index(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The stored index of all documents, one row per segment."""
    ship_library(docs.sparkSession)
    rows = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    schema = f"segment long, ids array<{dict(rows.dtypes)['id']}>, counts array<long>, terms binary, firsts binary, places binary"
    sizes = {"parquet.block.size": ROW_GROUP_BYTES, "parquet.page.size.row.check.min": 1, "parquet.enable.dictionary": "false"}
    return written(rows.mapInArrow(_indexed, schema), "phrase-index", **sizes)


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = word_hashes(batch.column(1).to_pylist(), _IS_GAP)
        own = [w.tobytes() for w in np.split(words, np.cumsum(counts)[:-1])] if len(counts) else []
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(own, pa.binary())], ["item", "n", "words"])


class _Windows:
    """The windows of a block of items, as rows of places in the block's sorted terms."""

    def __init__(self, items: pa.Table, window: int):
        rows, lengths, owners = [], [], []
        for i, words in enumerate(items.column("words").to_pylist()):
            words = np.frombuffer(words, dtype="<u8")
            length = min(window, len(words))
            cut = np.zeros((len(words) - length + 1, window), dtype=np.uint64)
            cut[:, :length] = np.lib.stride_tricks.sliding_window_view(words, length)
            rows.append(cut)
            lengths.append(np.full(len(cut), length))
            owners.append(np.full(len(cut), i))
        self.items = items.column("item").combine_chunks()
        self.length, self.owner = np.concatenate(lengths), np.concatenate(owners)
        self.used = np.arange(window) < self.length[:, None]
        self.terms, places = np.unique(np.concatenate(rows), return_inverse=True)
        self.places = places.reshape(-1, window)


def _occurrences(windows: _Windows, terms: np.ndarray, firsts: np.ndarray, places: np.ndarray, slop: int):
    """Window, first and last position of every match in a segment."""
    if not len(terms):
        return
    at = np.minimum(np.searchsorted(terms, windows.terms), len(terms) - 1)
    found = terms[at] == windows.terms
    sizes = np.diff(firsts, append=len(places))
    known = np.full(len(terms), -1)
    known[at[found]] = np.flatnonzero(found)
    owner = np.repeat(known, sizes)
    lists = (owner[owner >= 0] << 32) | places[owner >= 0]  # sorted by term, then position
    starts = np.searchsorted(lists, np.arange(len(windows.terms) + 1) << 32)
    counts = np.where(windows.used, np.diff(starts)[windows.places], len(places) + 1)
    alive = np.flatnonzero((counts > 0).all(axis=1))
    rarest_first = np.argsort(counts[alive], axis=1, kind="stable")
    total = np.cumsum(counts[alive].min(axis=1)) if len(alive) else np.zeros(0, np.int64)
    cuts = np.unique(np.searchsorted(total, np.arange(0, total[-1] + CANDIDATES_AT_ONCE, CANDIDATES_AT_ONCE))) if len(alive) else [0]
    for low, high in zip(cuts[:-1], [*cuts[1:-1], len(alive)], strict=True):
        own, order = alive[low:high], rarest_first[low:high]
        term = windows.places[own, order[:, 0]]
        size = starts[term + 1] - starts[term]
        row = np.repeat(np.arange(len(own)), size)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        seed = lists[starts[term][row] + inside] & 0xFFFFFFFF
        first, last = seed.copy(), seed.copy()
        for step in range(1, order.shape[1]):
            word = order[row, step]
            needed = step < windows.length[own[row]]
            wanted = (windows.places[own[row], word] << 32) + seed + word - order[row, 0]
            near = np.minimum(np.searchsorted(lists, wanted - slop), len(lists) - 1)
            hit = ~needed | ((lists[near] >= wanted - slop) & (lists[near] <= wanted + slop))
            place = np.where(needed, lists[near] & 0xFFFFFFFF, seed)[hit]
            row, seed = row[hit], seed[hit]
            first, last = np.minimum(first[hit], place), np.maximum(last[hit], place)
        yield own[row], first, last


def _passages(doc: np.ndarray, item: np.ndarray, first: np.ndarray, last: np.ndarray):
    """Matches of an item in a document that overlap or touch, as one passage each."""
    order = np.lexsort((last, first, item, doc))
    doc, item, first, last = doc[order], item[order], first[order], last[order]
    group = np.cumsum(np.concatenate([[0], (np.diff(doc) != 0) | (np.diff(item) != 0)]))
    reach = np.maximum.accumulate((group << 33) + last)
    new = np.concatenate([[True], (group[1:] << 33) + first[1:] > reach[:-1] + 1])
    ends = np.append(np.flatnonzero(new)[1:], len(doc)) - 1
    return doc[new], item[new], first[new], (reach - (group << 33))[ends]


def _searched(windows: Broadcast, slop: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                terms, firsts, places = (np.frombuffer(batch.column(c)[i].as_buffer(), dtype=kind) for c, kind in ((3, "<u8"), (4, "<u4"), (5, "<u4")))
                found = list(_occurrences(windows.value, terms, firsts.astype(np.int64), places.astype(np.int64), slop))
                if not sum(len(f[0]) for f in found):
                    continue
                window, first, last = (np.concatenate(c) for c in zip(*found, strict=True))
                counts = batch.column(2)[i].values.to_numpy()
                starts = np.cumsum(counts) - counts + np.arange(1, len(counts) + 1) * GAP
                doc = np.searchsorted(starts, first, side="right") - 1
                doc, item, first, last = _passages(doc, windows.value.owner[window], first - starts[doc], last - starts[doc])
                number = pa.array(np.full(len(doc), batch.column(0)[i].as_py()), pa.int64())
                columns = [number, pa.array(doc, pa.int64()), batch.column(1)[i].values.take(pa.array(doc)), windows.value.items.take(pa.array(item))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(first, pa.int64()), pa.array(last, pa.int64())], _MATCH)

    return run


_MATCH = ["segment", "row", "id", "item", "first_word", "last_word"]


def find_passages(index: DataFrame, items: DataFrame, id: str = "item_id", text: str = "text", window: int = WINDOW_WORDS, slop: int = 0) -> DataFrame:
    """Passages of documents that match windows of items.

    ``segment`` and ``row`` name the document's row, ``id`` is its id, ``item`` that
    of the matching item; ``first_word`` and ``last_word`` count from 0.
    """
    if window < 1 or slop < 0 or window + slop > GAP:
        raise ValueError(f"window and slop must add up to {GAP} at most")
    spark = index.sparkSession
    ship_library(spark)
    rows = items.select(F.col(f"`{id}`").alias("item"), F.col(f"`{text}`").alias("text"))
    kind = dict(rows.dtypes)["item"]
    words = written(rows.mapInArrow(_item_words, f"item {kind}, n long, words binary").where("n > 0"), "item-words")
    blocks = -(-(words.agg(F.sum("n")).first()[0] or 0) // BLOCK_WORDS)
    schema = f"segment long, row long, id {dict(index.dtypes)['ids'][6:-1]}, item {kind}, first_word long, last_word long"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        own = words.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).toArrow()
        if own.num_rows:
            windows = spark.sparkContext.broadcast(_Windows(own, window))
            found = found.union(index.select(*_SEGMENT).mapInArrow(_searched(windows, slop), schema))
    return found


def count_hits(index: DataFrame, passages: DataFrame) -> DataFrame:
    """Per document row: ``id``, ``n_words``, ``n_hit`` (words inside any passage) and
    ``items``, the sorted ids of the matching items as text; items without id are not among them."""
    before = Window.partitionBy("segment", "row").orderBy("first_word", "last_word").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest(F.col("first_word") - 1, F.coalesce(F.max("last_word").over(before), F.lit(-1)))
    hits = passages.withColumn("new", F.greatest(F.lit(0), F.col("last_word") - reached)).groupBy("segment", "row").agg(
        F.sum("new").alias("n_hit"), F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items")
    )
    docs = index.select("segment", F.posexplode(F.arrays_zip("ids", "counts")).alias("row", "doc"))
    none = F.array().cast("array<string>")
    return docs.join(hits, ["segment", "row"], "left").select(
        F.col("doc.ids").alias("id"), F.col("doc.counts").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items")
    )
