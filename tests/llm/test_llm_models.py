"""Embedding duplicates, page extraction and the byte network."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenwise.llm import embedding_dedup, html_extraction, quality_classifier


@pytest.mark.parametrize("rows_in_block", [2_000, 15])
def test_vectors_equal_brute_force(spark, monkeypatch, rows_in_block):
    monkeypatch.setattr(embedding_dedup, "BUCKET_ROWS", rows_in_block)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(25, 64))
    vectors = [(base[i % 25] + rng.normal(scale=0.09, size=64)).astype(np.float32).tolist() for i in range(300)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(400 + i, vectors[3], 1) for i in range(6)]
    odd = [(500, None, 1), (501, [0.0] * 64, 1), (502, [float("nan")] * 64, 1), (503, vectors[3], None), (504, [1.0, None], 1), (505, [], 1)]
    got = {r["vec_id"]: tuple(r)[1:] for r in embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([r[1] for r in rows], dtype=float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label, ids = np.array([r[2] for r in rows]), np.array([r[0] for r in rows])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    group = ids.copy()
    for _ in range(len(ids)):
        group = np.where(near, group[None, :], 10**9).min(axis=1)
    links = near.sum(axis=1) - 1
    assert links.sum() > 100
    assert got == {int(i): (int(n), int(g), bool(i == g)) for i, n, g in zip(ids, links, group, strict=True)} | {r[0]: (0, r[0], True) for r in odd}


@pytest.mark.parametrize("rows_in_block", [2_000, 5])
def test_clusters_joined_by_one_pair_are_one_group(spark, monkeypatch, rows_in_block):
    """Two bundles of vectors, of which only one pair is near enough, for each of 40 labels."""
    monkeypatch.setattr(embedding_dedup, "BUCKET_ROWS", rows_in_block)
    rng = np.random.default_rng(6)
    degrees = np.array([0, 0.5, 1, 2, 12.9, 13.6, 13.8, 14.2])
    rows = []
    for label in range(40):
        plane = np.linalg.qr(rng.normal(size=(32, 2)))[0]
        order = rng.permutation(8)
        for i, angle in zip(order, np.radians(degrees), strict=True):
            rows.append((int(label * 8 + i), (plane @ [np.cos(angle), np.sin(angle)]).tolist(), label))
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = embedding_dedup.near_duplicate_vectors(vectors).collect()
    assert {r["vec_id"]: r["component_id"] for r in got} == {i: i - i % 8 for i in range(320)}
    assert sum(r["n_links"] for r in got) == 40 * 2 * (6 + 6 + 1)


def test_article_without_the_rest(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Home</ul></nav><div class='ad'>Buy <p>now</div>"
        "<article><h1>A &amp; B</h1><p>one\n  <b>two</b><br>three<p>four<script>var x='</p>';</script> five<form>mail</form><aside>see</aside>"
        "<section class='comments'><p>me too</section></article><footer>&copy;</footer></body></html>"
    )
    rows = [(1, "http://a/x", page), (2, None, None), (3, "no url", "plain  text"), (4, "http://a/y", "<p>open <b"), (None, "http://a/z", "")]
    got = {r["page_id"]: r["text"] for r in html_extraction.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & B\none two three\nfour five", 2: "", 3: "plain text", 4: "open <b", None: ""}


def test_wrapper_learns_constant_nodes():
    page = "<body><div>Daily news</div><div><h2>Title {0}</h2><p>Text {0}</p></div><div>All rights</div></body>"
    pages = [page.format(i) for i in range(6)]
    wrapper = frozenset(html_extraction.induce_wrapper(pages))
    assert html_extraction.main_text(pages[2], wrapper) == "Title 2\nText 2"


def test_wrapper_decides_inside_and_outside_articles():
    notice = "<body><article><h1>Title {0}</h1><p>Text number {0} of this site</p><p>All rights reserved</p></article><div>More: story {0}</div></body>"
    pages = [notice.format(i) for i in range(6)]
    wrapper = frozenset(html_extraction.induce_wrapper(pages))
    assert html_extraction.main_text(pages[2], wrapper) == "Title 2\nText number 2 of this site\nMore: story 2"
    teasers = "<body><div><p>The long main text of page {0}, outside of any article</p></div><article>Next {0}</article><div>Imprint</div></body>"
    pages = [teasers.format(i) for i in range(6)]
    wrapper = frozenset(html_extraction.induce_wrapper(pages))
    assert html_extraction.main_text(pages[2], wrapper) == "The long main text of page 2, outside of any article\nNext 2"


def test_copies_of_an_article_are_no_template():
    page = "<body><article><h1>Story</h1><p>The same long text on every page</p><p>Printed {0}</p></article></body>"
    pages = [page.format(i) for i in range(6)]
    wrapper = frozenset(html_extraction.induce_wrapper(pages))
    assert html_extraction.main_text(pages[2], wrapper) == "Story\nThe same long text on every page\nPrinted 2"


def test_network_on_held_out_texts(spark):
    rng = np.random.default_rng(0)
    words = ["".join(rng.choice(list("aeinrst"), rng.integers(2, 8))) for _ in range(500)]
    rows = []
    for i in range(500):
        chosen = rng.choice(words, rng.integers(20, 200))
        rows.append((i, " ".join(chosen) if i % 3 else "!! ".join(chosen).upper(), int(i % 3 > 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, ""), (902, "x" * 300_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality_classifier.score_documents(docs, labels).collect()}
    held_out = [i for i in range(500) if got[i]["held_out"]]
    assert len(held_out) > 50 and np.mean([got[i]["predicted"] == rows[i][2] for i in held_out]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in got.values()) and got[900]["score"] == got[901]["score"]


def test_long_documents_alone_are_told_apart(spark):
    """Good and bad texts of 60,000 characters and more, whose difference shows in their second half only."""
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("aeinrst"), rng.integers(2, 8))) for _ in range(300)]
    start = " ".join(rng.choice(words, 6_000))
    rows = [(i, start + (" " if i % 2 else "!! ").join(rng.choice(words, 6_000 + 10 * i)), i % 2) for i in range(80)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    assert min(len(r[1]) for r in rows) > quality_classifier.SAMPLE_CHARS
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int")
    got = [r for r in quality_classifier.score_documents(docs, labels).collect() if r["held_out"]]
    assert len(got) > 8 and np.mean([r["predicted"] == r["doc_id"] % 2 for r in got]) > 0.9


def test_excerpts_cover_a_long_text(spark):
    text = "".join(chr(97 + i * 26 // 200_000) for i in range(200_000))
    row = spark.createDataFrame([(text,), ("short",), (None,)], "text string").select(quality_classifier.excerpts(F.col("text")).alias("e")).collect()
    assert len(row[0]["e"]) == quality_classifier.SAMPLE_CHARS and row[0]["e"][-1] == "z" and len(set(row[0]["e"])) >= 20
    assert [r["e"] for r in row[1:]] == ["short", None]
