"""Main text of small made-up pages, one case for each kind of markup."""

from __future__ import annotations

import time

import pytest

from screenwise.llm import html_extraction
from screenwise.llm.html_extraction import main_text

CASES = {
    '<p>First part <span class="ad">Buy</span> second part.</p>': "First part second part.",
    '<p>First.</p><a class="share">Share</a><p>Second.</p><p>Third.</p>': "First.\nSecond.\nThird.",
    '<p>A <span class="ad">x <span>y</span> z</span> b</p>c': "A b\nc",
    '<p>A <span class="ad">never closed</p><p>b</p>': "A\nb",
    '<a class="share"><div>Share</div></a><p>b</p>': "b",
    '<h2 id="search">Search</h2><p>How it works</p>': "Search\nHow it works",
    '<div class="article-header"><h1>Heading</h1></div><p>b</p>': "Heading\nb",
    '<div class="site-footer">f</div><div class="post-comments">c</div><p>b</p>': "b",
    '<div id="sidebar">s</div><div class="Big  AD">s</div><p>b</p>': "b",
    "<article>in</article><p>out</p>": "in\nout",
    '<p title="a > b">x</p><p title="never closed>y</p>': "x\ny",
    "1 < 2 &amp; 3 <4": "1 < 2 & 3 <4",
    "<!-- <p>no</p> --><p>yes</p><!-- open": "yes",
    "<script>var a = '</p><p>no';</script>x<br>y<!DOCTYPE z>": "x y",
    "": "",
    "<p>a&nbsp;\n b</p>\n<ul><li>1<li>2</ul>": "a b\n1\n2",
}


@pytest.mark.parametrize("page", CASES)
def test_markup(page):
    assert main_text(page) == CASES[page]


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<p>x", '<a href="', "<b '\"", "</div>", "<!--", '<i class="ad">', "<div></span>"])
def test_time_in_proportion_to_the_page(piece):
    start = time.perf_counter()
    main_text(piece * 20_000)
    assert time.perf_counter() - start < 5


def test_deeply_nested_pages(spark):
    rows = [(i, f"http://deep.example/{i}", "<div>" * 1_200 + f"<p>menu</p><p>text {i}</p>") for i in range(4)] + [(9, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_extraction.extract_pages(pages).collect()}
    assert got == {**{i: f"text {i}" for i in range(4)}, 9: ""}


def test_wrapper_alone_finds_the_main_text(spark):
    """Pages without telling tags: what all pages of the host share is left out."""
    page = "<div><div>Home News Contact</div><div>Our best offers</div><div>{}</div><div>All rights reserved</div></div>"
    rows = [(i, f"https://plain.example/{i}", page.format(f"Story number {i}.")) for i in range(12)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    assert {r["page_id"]: r["text"] for r in html_extraction.extract_pages(pages).collect()} == {i: f"Story number {i}." for i in range(12)}
    assert html_extraction.extract_pages(pages.limit(0)).count() == 0


def test_every_page_counts_for_the_wrapper(spark):
    """Made-up host of 200 pages, all long: a line on 110 of them is no template, one on 190 is."""
    line = lambda i, n, text: f"<div>{text if i % 20 < n else f'{text} {i}'}</div>"
    rows = [(i, f"https://long.example/{i}", line(i, 11, "Half") + line(i, 19, "Most") + f"<div>{i} {'long ' * 50_000}</div>") for i in range(200)]
    got = html_extraction.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(8)).selectExpr("page_id", "substring(text, 1, 20) AS text")
    heads = {r["page_id"]: r["text"].split("\n")[0] for r in got.collect()}
    assert heads == {i: "Half" if i % 20 < 11 else f"Half {i}" for i in range(200)}
    most = got.where("text LIKE '%Most%'").count()
    assert most == 10


def test_long_lists_are_aligned():
    """Pages with thousands of entries, in time and memory for each pair of them."""
    pages = ["<ul>" + "".join(f"<li>{i} of {k}</li>" for i in range(4_000 + k)) + "</ul><div>Imprint</div>" for k in range(4)]
    start = time.perf_counter()
    wrapper = frozenset(html_extraction.induce_wrapper(pages))
    assert "Imprint" not in main_text(pages[0], wrapper)
    assert main_text(pages[0], wrapper).count("\n") == 3_999
    assert time.perf_counter() - start < 20
