"""The manifest's trees and proofs against a plain Python version."""

from __future__ import annotations

from hashlib import sha256

import pytest

from screenwise.llm import manifest

COLUMNS = ["doc_id", "lang", "text"]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The top of a tree, and each node's siblings from below to the top."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % fanout
            siblings[i] += nodes[first:place] + nodes[place + 1 : first + fanout]
            at[i] = place // fanout
        nodes = [digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], siblings


def expected(rows: list[tuple], fanout: int) -> dict:
    groups: dict = {}
    for row in rows:
        own = groups.setdefault(row[1], {})
        own[row[0]] = min(leaf(row), own.get(row[0], "g"))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for g in order:
        ids = sorted(groups[g], key=lambda i: (i is not None, i or 0))
        trees.append((g, ids, *tree([groups[g][i] for i in ids], fanout)))
    root, upper = tree([t[2] for t in trees], fanout)
    return {
        (g, i): (groups[g][i], subroot, root, digest(*below, *above))
        for (g, ids, subroot, siblings), above in zip(trees, upper, strict=True)
        for i, below in zip(ids, siblings, strict=True)
    }


ROWS = [(i * i - 400, [None, "de", "en", "é", ""][min(i % 7, 4)], f"text {i}", "extra") for i in range(90)]
ROWS += [(None, "en", "no id", "x"), (2**62, "en", None, "x"), (-(2**62), "en", "x" * 50_000, None), (63, "en", "last bit", "x"), (7, "lone", "", "x"), ROWS[5]]


@pytest.mark.parametrize("fanout,slots", [(2, 1024), (3, 9)])
def test_every_row_is_proven(spark, monkeypatch, fanout, slots):
    monkeypatch.setattr(manifest, "SLOTS", slots)
    monkeypatch.setattr(manifest, "DIRECTORY_BITS", 5 if slots < 100 else 14)
    rows = spark.createDataFrame(ROWS, "doc_id long, lang string, text string, tree string").repartition(3)
    built = manifest.build_manifest(rows, "doc_id", "lang", COLUMNS, fanout)
    got = manifest.verify_rows(rows, built, "doc_id", "lang", COLUMNS).collect()
    want = expected(ROWS, fanout)
    assert len(got) == len(ROWS)
    assert {(r["leaf"], r["subroot"], r["root"], r["proof"]) for r in got} == set(want.values())
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in got)


def test_changed_and_unknown_rows_fail(spark):
    schema = "doc_id long, lang string, text string"
    stored = spark.createDataFrame([(1, "en", "a"), (2, "en", "b"), (2, "en", "c"), (3, None, "d")], schema)
    built = manifest.build_manifest(stored, "doc_id", "lang", COLUMNS)
    later = spark.createDataFrame([(1, "en", "A"), (3, None, "d"), (9, "en", "new"), (2, "en", "b"), (2, "en", "c")], schema)
    got = {(r["id"], r["verified"], r["root"] is None) for r in manifest.verify_rows(later, built, "doc_id", "lang", COLUMNS).collect()}
    assert got == {(1, False, False), (3, True, False), (9, False, True), (2, True, False), (2, False, False)}


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, lang string, text string")
    built = manifest.build_manifest(rows, "doc_id", "lang", COLUMNS)
    assert manifest.verify_rows(rows, built, "doc_id", "lang", COLUMNS).count() == 0
