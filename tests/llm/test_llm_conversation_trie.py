"""The prefix trie against a plain Python one.  All turns are made up for the test."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from screenwise.llm import conversation_trie


def plain_trie(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children: dict[tuple, list[tuple]] = {p: [] for p in members}
    for p in members:
        if p:
            children[p[:-1]].append(p)

    def below(p: tuple) -> list[tuple]:
        return [p, *[q for child in children[p] for q in below(child)]]

    out = set()
    for p, own in members.items():
        subtree = below(p)
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in subtree if q)
        ended = sorted(c for c in own if len(conversations[c]) == len(p))
        out.add((min(own), len(p), min(members[p[:-1]]) if p else None, len(own), len(children[p]), sum(not children[q] for q in subtree), saved,
                 sha256(",".join(map(str, ended)).encode()).hexdigest()))
    return out


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple]]:
    rng = np.random.default_rng(1)
    turn = lambda: (["user", "bot", ""][rng.integers(3)], ["", "hello", "ça va", "x" * 3_000][rng.integers(4)])
    out: dict[int, list[tuple]] = {900: [], 901: [], 7: [("user", "only one")]}
    for c in range(60):
        head = list(out.get(int(rng.integers(60)), []))[: rng.integers(12)]
        out[int(rng.permutation(800)[0]) if c % 3 else c] = head + [turn() for _ in range(rng.integers(0, 12))]
    long = [turn() for _ in range(70)]
    return out | {850: long, 851: long, 3_000_000_000: long[:40], 852: long[:64], 853: long[:65] + [("user", "other")]}


def rows(conversations: dict[int, list[tuple]]) -> list[tuple]:
    return [(c, None if i == 0 else i, r or None, t or None, "extra") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]


def found(nodes, ends) -> set[tuple]:
    digests = {r["key"]: r["digest"] for r in conversation_trie.digest_of_ends(ends).collect()}
    listed = [(*tuple(r)[2:3], r["depth"], *tuple(r)[3:], digests.get(r["key"], sha256(b"").hexdigest())) for r in nodes.collect()]
    assert len(set(listed)) == len(listed)
    return set(listed)


@pytest.mark.parametrize("size", [8, 3])
def test_equals_plain_trie(spark, monkeypatch, conversations, size):
    monkeypatch.setattr(conversation_trie, "_PIECE_CHARS", 40)
    turns = spark.createDataFrame(rows(conversations), "conv_id long, turn int, role string, text string, key string").repartition(5)
    turns = turns.union(turns.limit(1).selectExpr("CAST(NULL AS long)", "turn", "role", "text", "key"))
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found(*conversation_trie.prefix_trie(turns, every, size)) == plain_trie(conversations)


def test_equal_and_empty(spark):
    same = {c: [("user", "hi"), ("bot", "hi")] for c in range(30)}
    schema = "conv_id long, turn int, role string, text string"
    turns = spark.createDataFrame([r[:4] for r in rows(same)], schema)
    assert found(*conversation_trie.prefix_trie(turns)) == plain_trie(same)
    nodes, ends = conversation_trie.prefix_trie(turns.limit(0))
    assert nodes.count() == 0 and conversation_trie.digest_of_ends(ends).count() == 0
