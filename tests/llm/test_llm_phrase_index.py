"""Passages found through the positional index against a search word by word."""

from __future__ import annotations

import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from screenwise.llm import phrase_index

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def tables() -> tuple[list[tuple], list[tuple]]:
    """Made-up texts over few words, so that all lists are long, with planted passages."""
    rng = np.random.default_rng(3)
    vocabulary = ["the", "of", "a", "né", "x1", "и", "zeta", "omega"]
    prose = lambda n: " ".join(rng.choice(vocabulary, n))
    items = [(i, prose(int(rng.integers(8, 40)))) for i in range(12)]
    items += [(100, "of the"), (101, ""), (102, None), (103, "absent words only"), (5, prose(15)), (None, "zeta-omega zeta")]
    docs = [(i, prose(int(rng.integers(0, 60)))) for i in range(40)]
    docs += [(200 + i, f"{prose(5)}. {items[i][1].upper()}, {prose(5)}") for i in range(12)]
    docs += [(300, None), (301, ""), (302, " ... \x7f"), (303, prose(20_000) + " " + items[3][1]), (200, "of"), (None, items[2][1]), (304, "the"), (305, "of|THE!a")]
    return docs, items


def brute_force(docs: list[tuple], items: list[tuple], window: int) -> list[tuple]:
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, passage in items:
            wanted = words(passage)
            length = min(window, len(wanted))
            for at in range(len(wanted) - length + 1) if wanted else []:
                for start in range(len(own) - length + 1):
                    if own[start : start + length] == wanted[at : at + length]:
                        hit |= set(range(start, start + length))
                        found |= {item_id}
        out.append((doc_id, len(own), len(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(out, key=str)


@pytest.mark.parametrize("small", [False, True])
def test_equals_brute_force(spark, monkeypatch, tables, small):
    docs, items = tables
    if small:  # many segments, blocks of items and slices of candidates
        monkeypatch.setattr(phrase_index, "BLOCK_WORDS", 60)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(7 if small else 2)
    index = phrase_index.build_index(frame)
    passages = phrase_index.find_passages(index, spark.createDataFrame(items, "item_id long, text string"), window=4)
    got = sorted((tuple(r) for r in phrase_index.count_hits(index, passages).collect()), key=str)
    assert got == brute_force(docs, items, 4)


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "one two very three four"), (2, "one two three four"), (3, "one two"), (4, "three four"), (5, "four three two one")], "doc_id long, text string")
    index = phrase_index.build_index(docs.coalesce(1))
    items = spark.createDataFrame([("a", "one two three four")], "item_id string, text string")
    exact, near, loose = ({tuple(r)[2:] for r in phrase_index.find_passages(index, items, slop=slop).collect()} for slop in (0, 1, 6))
    assert exact == {(2, "a", 0, 3)}
    assert near == exact | {(1, "a", 0, 4)}
    assert loose == near | {(5, "a", 0, 3)}
    with pytest.raises(ValueError):
        phrase_index.find_passages(index, items, slop=phrase_index.GAP)


def test_slices_of_candidates(monkeypatch):
    monkeypatch.setattr(phrase_index, "CANDIDATES_AT_ONCE", 3)
    import pyarrow as pa

    texts = ["a b a b a b c", "b a b"]
    segment = phrase_index._segment(0, [pa.array([1, 2])], texts)
    terms, firsts, places = (np.frombuffer(segment.column(c)[0].as_buffer(), dtype=kind) for c, kind in ((3, "<u8"), (4, "<u4"), (5, "<u4")))
    item = phrase_index.word_hashes(["a b a"])[0].tobytes()
    windows = phrase_index._Windows(pa.table({"item": [1, 2], "words": [item, phrase_index.word_hashes(["b"])[0].tobytes()]}), 2)
    found = [r for part in phrase_index._occurrences(windows, terms, firsts.astype(np.int64), places.astype(np.int64), 0) for r in zip(*part, strict=True)]
    starts = lambda w: sorted(int(a) for i, a, _ in found if i == w)
    assert (starts(0), starts(1)) == ([128, 130, 132, 264], [129, 131, 263])
    assert len(starts(2)) == 5


def test_row_groups_stay_small(spark):
    """Tasks hold a row group at a time, so it must not take in all segments of a partition."""
    docs = spark.range(0, 600, 1, 1).selectExpr("id AS doc_id", "array_join(transform(sequence(1, 2000), i -> id * 2000 + i), ' ') AS text")
    index = phrase_index.build_index(docs)
    files = [pq.ParquetFile(path.removeprefix("file://")).metadata for path in index.inputFiles()]
    sizes = [meta.row_group(i).total_byte_size for meta in files for i in range(meta.num_row_groups)]
    assert index.count() == len(sizes) > 1
    assert max(sizes) < 16 << 20
    assert index.selectExpr("sum(size(ids))").first()[0] == 600


def test_empty_tables_and_other_columns(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    docs = spark.createDataFrame([(1, "a b", 5, "x")], "doc_id long, text string, segment int, ids string")
    items = spark.createDataFrame([(1, "A B", "x")], "item_id long, text string, words string")
    index = phrase_index.build_index(docs)
    assert [tuple(r) for r in phrase_index.count_hits(index, phrase_index.find_passages(index, items)).collect()] == [(1, 2, 2, ["1"])]
    no_items = phrase_index.find_passages(index, items.limit(0))
    assert [tuple(r) for r in phrase_index.count_hits(index, no_items).collect()] == [(1, 2, 0, [])]
    empty = phrase_index.build_index(none)
    assert phrase_index.count_hits(empty, phrase_index.find_passages(empty, items)).count() == 0
