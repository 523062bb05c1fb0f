"""Main text of web pages by wrapper induction.

Pages of one host share a template.  All its different pages are parsed into trees
of blocks and aligned pairwise by simple tree matching, each with the next one in a
ring of about ``RING_PAGES``.
A node whose text is the same on both pages of a pair is template; a slot whose
text varies is content.  The votes of all pairs give the host's wrapper: the
constant nodes, each known by its path and text.  Each page is then read with the wrapper of
its host.  Elements whose role is known from their tag or class (menus,
headers, footers, sidebars, notices, adverts, forms, comments) never hold
content.

An article element is a hint, no more: two articles that agree for the most
part are copies of one text, so their common nodes are no votes for a template.
All varying text counts, inside articles and outside them.

The whole page is read, whatever its length or nesting.  A null page counts as
empty and has an empty text.  A page without a usable url is its own host.
Repeated pages have the same text each.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.llm.groups import groups
from screenwise.session import ship_library, written

#: Pages of a host that one task aligns in a ring, about; larger hosts have several rings, whose votes are added up.
RING_PAGES = 64
#: Share of the aligned pairs in which a node has to be constant to count as template, and the fewest such pairs.
CONSTANT_SHARE, MIN_VOTES = 0.6, 2

_TAG = re.compile(r"(/?)([a-zA-Z][^\s/>]*)")
_TAG_END = re.compile(r"""[>"']""")
_ROLE = re.compile(r"""\b(class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_SPACE = re.compile(r"\s+")

RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hgroup", "hr", "html",
    "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
SKIPPED = {"aside", "button", "dialog", "footer", "form", "head", "header", "menu", "nav", "select", "svg", "canvas", "object", "video", "audio"}
ROLES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "menu", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "related", "replies", "search", "share", "sharing", "sidebar", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget",
}
#: Roles that also name parts of a text, and the words that tell so: an article-header holds its heading.
PARTS_OF_TEXT = {"header", "banner", "notice", "search", "related"}
TEXT = {"article", "content", "entry", "main", "post", "story"}
#: An id on these is an anchor to link to, not a role.
ANCHORED = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "li", "dt", "dd", "a", "span", "figure", "blockquote", "pre", "table"}
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}


def _is_boilerplate(tag: str, attributes: str) -> bool:
    if tag in SKIPPED:
        return True
    if tag in {"html", "body", "article", "main"} or not attributes:
        return False
    for kind, *values in _ROLE.findall(attributes):
        if kind.lower() == "id" and tag in ANCHORED:
            continue
        for name in "".join(values).lower().split():
            parts = set(re.split(r"[^a-z]+", name))
            telling = parts & ROLES
            if telling and not (telling <= PARTS_OF_TEXT and parts & TEXT):
                return True
    return False


def _tags(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Tags and comments of a page: start, end, slash, name (empty for a comment) and attributes.

    A quote that is never closed is an ordinary character, and so is a ``<`` after
    which no tag ends.  Both are looked for once, so the time stays in proportion to the page.
    """
    at, last_end, unclosed = 0, page.rfind(">"), set()
    while (start := page.find("<", at)) >= 0:
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = len(page) if end < 0 else end + 3
            yield start, at, "", "", ""
            continue
        tag = _TAG.match(page, start + 1)
        if start > last_end or not (tag or page.startswith(("<!", "<?"), start)):
            at = start + 1
            continue
        end = body = tag.end() if tag else start + 2
        while (mark := _TAG_END.search(page, end)) and mark[0] != ">":
            closing = -1 if mark[0] in unclosed or not tag else page.find(mark[0], mark.end())
            if closing < 0:
                unclosed.add(mark[0])
            end = mark.end() if closing < 0 else closing + 1
        if mark is None:  # the last tag ends within its quotes
            mark = re.compile(">").search(page, body)
        at = mark.end()
        yield start, at, tag[1] if tag else "", tag[2].lower() if tag else "", page[body : mark.start()]


class _Aside:
    """An inline element without content, such as a share link within a paragraph.
    It ends with its own closing tag, or with that of the block around it."""

    def __init__(self, tag: str, parts: int):
        self.tag, self.parts, self.inner = tag, parts, Counter({tag: 1})

    def ends(self, slash: str, tag: str) -> bool:
        self.inner[tag] += -1 if slash else 0 if tag in VOID else 1
        return self.inner[tag] < 0 or self.inner[self.tag] == 0


def blocks(page: str | None) -> list[tuple[str, str, bool, bool]]:
    """Blocks of text in page order: path, text, in an article, in boilerplate."""
    found: list[tuple[str, str, bool, bool]] = []
    open_tags: list[tuple[str, str, bool, bool]] = [("", "", False, False)]  # tag, path, article, boilerplate
    opened: Counter[str] = Counter()
    parts: list[str] = []
    aside: _Aside | None = None
    page, at = page or "", 0

    def finish() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            _, path, article, skipped = open_tags[-1]
            found.append((path, text, article, skipped))

    def close(depth: int) -> None:
        opened.subtract(t[0] for t in open_tags[depth:])
        del open_tags[depth:]

    for start, end, slash, tag, attributes in _tags(page):
        if start < at:  # within a script
            continue
        parts.append(page[at:start])
        at = end
        if not tag:
            continue
        if tag in RAW and not slash:
            closing = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = closing.end() if closing else len(page)
            continue
        if aside:
            if not aside.ends(slash, tag):
                continue
            del parts[aside.parts :]
            own, aside = aside.tag == tag, None
            if own:
                continue
        block = tag in BLOCKS or tag in SKIPPED
        if slash:
            if block:
                finish()
                if opened[tag]:
                    close(next(k for k in range(len(open_tags) - 1, 0, -1) if open_tags[k][0] == tag))
            continue
        if tag == "br":
            parts.append(" ")
        skipped = tag not in VOID and _is_boilerplate(tag, attributes)
        if not block:
            aside = _Aside(tag, len(parts)) if skipped else None
            continue
        finish()
        if tag in VOID:
            continue
        if tag in BLOCKS and open_tags[-1][0] == "p":
            close(-1)
        while open_tags[-1][0] in CLOSED_BY.get(tag, ()):
            close(-1)
        _, path, article, above = open_tags[-1]
        open_tags.append((tag, f"{path}/{tag}", article or tag == "article", above or skipped))
        opened[tag] += 1
    if aside:
        del parts[aside.parts :]
    parts.append(page[at:] if not aside else "")
    finish()
    return found


def _node_key(path: str, text: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{path} {text}".encode(), digest_size=8).digest(), "little", signed=True)


def _outline(page: str) -> dict[str, list]:
    """The tree of a page's blocks without its texts: depth, tag and key of each node from
    the top down, and key and length of each text in an article."""
    nodes: list[list] = [[0, "", None, None]]  # depth, tag, key, last child
    articles: dict[int, int] = {}
    for path, text, article, skipped in blocks(page):
        node, key = nodes[0], _node_key(path, text)
        for depth, tag in enumerate(path.split("/")[1:], 1):
            last = node[3]
            if last is None or last[1] != tag or last[2] is not None:
                last = node[3] = [depth, tag, None, None]
                nodes.append(last)
            node = last
        if node[3] is not None:
            node[3] = [node[0] + 1, "#text", key, None]
            nodes.append(node[3])
        else:
            node[2] = key
        if article and not skipped:
            articles[key] = len(text)
    depths, tags, keys, _ = zip(*nodes, strict=True)
    return {"depths": list(depths), "tags": list(tags), "keys": list(keys), "articles": list(articles), "lengths": list(articles.values())}


class _Shapes:
    """Numbers for the shapes of trees, which are their tags without the texts.

    How two trees match depends on their shapes only, and most parts of the pages of a
    host have one of a few shapes, so each pair of shapes is matched once.
    """

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.tags: list[str] = []
        self.parts: list[tuple[int, ...]] = []
        self.sizes: list[int] = []
        self.matches: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

    def tree(self, outline: dict[str, list]) -> tuple:
        """A page as nested nodes: shape, key and children."""
        waiting: list[list[tuple]] = [[] for _ in range(max(outline["depths"]) + 2)]  # finished nodes of each depth, last first
        for depth, tag, key in zip(*(reversed(outline[c]) for c in ("depths", "tags", "keys")), strict=True):
            children = waiting[depth + 1][::-1]
            waiting[depth + 1].clear()
            parts = tuple(child[0] for child in children)
            number = self.numbers.setdefault((tag, parts), len(self.tags))
            if number == len(self.tags):
                self.tags.append(tag)
                self.parts.append(parts)
                self.sizes.append(1 + sum(self.sizes[p] for p in parts))
            waiting[depth].append((number, key, children))
        return waiting[0][0]

    def match(self, a: int, b: int) -> list[tuple[int, int]]:
        """The matched children of two shapes with equal tags.

        Pairs of shapes wait on a stack of their own, so trees may be of any depth.
        """
        waiting = [] if (a, b) in self.matches else [((a, b), self._match(a, b))]
        while waiting:
            pair, steps = waiting[-1]
            try:
                needed = next(steps)
                waiting.append((needed, self._match(*needed)))
            except StopIteration as done:
                self.matches[pair] = done.value
                waiting.pop()
        return self.matches[a, b][1]

    def _match(self, a: int, b: int) -> Generator[tuple[int, int], None, tuple[int, list[tuple[int, int]]]]:
        """Number of matched nodes and the matched children; asks for pairs of shapes not matched yet."""
        left, right = self.parts[a], self.parts[b]
        if a == b:
            return self.sizes[a], [(i, i) for i in range(len(left))]
        if not left or not right:
            return 1, []
        (rows, row), (columns, column) = (np.unique(side, return_inverse=True) for side in (left, right))
        gains = np.zeros((len(rows), len(columns)), dtype=np.int64)
        for i, x in enumerate(rows.tolist()):
            for j, y in enumerate(columns.tolist()):
                if self.tags[x] == self.tags[y]:
                    if (x, y) not in self.matches:
                        yield x, y
                    gains[i, j] = self.matches[x, y][0]
        # For each pair of children, whether they match at best, and else whether the left one is left out; eight to a byte.
        together, above = [], []
        best = np.zeros(len(right) + 1, dtype=np.int64)
        for i in row:
            gain = gains[i][column]
            both, last = best[:-1] + gain, best
            best = np.concatenate([[0], np.maximum.accumulate(np.maximum(best[1:], both))])
            together.append(np.packbits((gain > 0) & (best[1:] == both)))
            above.append(np.packbits(best[1:] == last[1:]))
        found, i, j = [], len(left), len(right)
        while i and j:
            byte, bit = (j - 1) >> 3, 128 >> ((j - 1) & 7)
            if together[i - 1][byte] & bit:
                i, j = i - 1, j - 1
                found.append((i, j))
            elif above[i - 1][byte] & bit:
                i -= 1
            else:
                j -= 1
        return int(best[-1]) + 1, found

    def constant(self, a: tuple, b: tuple) -> set[int]:
        """Keys of the matched nodes of two trees whose text is the same."""
        same, waiting = set(), [(a, b)]
        while waiting:
            (x, key, left), (y, other, right) = waiting.pop()
            if key is not None and key == other:
                same.add(key)
            if left and right:
                waiting += zip(left, right, strict=True) if x == y else [(left[i], right[j]) for i, j in self.match(x, y)]
        return same


def _votes(outlines: list[dict[str, list]]) -> tuple[int, Counter[int], Counter[int]]:
    """Aligned pairs of a ring of pages, and for each node the pairs in which it is
    constant and those that say nothing about it."""
    shapes = _Shapes()
    trees = [shapes.tree(page) for page in outlines]
    articles = [dict(zip(page["articles"], page["lengths"], strict=True)) for page in outlines]
    votes: Counter[int] = Counter()
    copies: Counter[int] = Counter()
    n = len(outlines) if len(outlines) > 2 else 0
    for k in range(n):
        same = shapes.constant(trees[k], trees[(k + 1) % n])
        common = same & articles[k].keys()
        shorter = min(sum(articles[k].values()), sum(articles[(k + 1) % n].values()))
        if 2 * sum(articles[k][key] for key in common) > shorter:
            copies.update(common)
            same -= common
        votes.update(same)
    return n, votes, copies


def induce_wrapper(pages: list[str]) -> list[int]:
    """Keys of the nodes that stay the same over the given pages of one host."""
    n, votes, copies = _votes([_outline(page) for page in dict.fromkeys(pages)])
    return sorted(key for key, count in votes.items() if count >= max(MIN_VOTES, CONSTANT_SHARE * (n - copies[key])))


def main_text(page: str | None, template: frozenset[int] = frozenset()) -> str:
    """The content blocks of a page, joined by line feeds."""
    return "\n".join(text for path, text, _, skipped in blocks(page) if not skipped and (not template or _node_key(path, text) not in template))


_OUTLINE = pa.struct([
    ("depths", pa.list_(pa.int32())), ("tags", pa.list_(pa.string())), ("keys", pa.list_(pa.int64())),
    ("articles", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
])
_OUTLINE_SQL = "struct<depths: array<int>, tags: array<string>, keys: array<long>, articles: array<long>, lengths: array<int>>"


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and ``n_chars``."""
    ship_library(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    kinds = dict(rows.dtypes)

    def outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([_outline(page) for page in batch.column(2).to_pylist()], _OUTLINE)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], ["host", "page", "outline"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ring in groups(batches):
            n, votes, copies = _votes(ring.column("outline").to_pylist())
            keys = [None, *(votes.keys() | copies.keys())]  # the row without a key has the number of pairs
            counts = [n, *(votes[key] for key in keys[1:])], [0, *(copies[key] for key in keys[1:])]
            host = pa.array([ring.column("host")[0].as_py()] * len(keys), pa.string())
            yield pa.RecordBatch.from_arrays([host, *(pa.array(c, pa.int64()) for c in (keys, *counts))], ["host", "key", "votes", "copies"])

    # Copies of a page count once.  Only outlines are moved, not whole pages.
    usable = rows.where((F.col("host") != "") & F.col("html").isNotNull()).select("host", F.xxhash64("html").alias("page"), "html")
    rings = usable.select("host", "page").distinct().groupBy("host").agg(F.ceil(F.count("*") / RING_PAGES).alias("rings"))
    outlines = usable.mapInArrow(outlined, f"host string, page long, outline {_OUTLINE_SQL}").dropDuplicates(["host", "page"])
    ring = F.xxhash64("host", F.pmod("page", F.col("rings")))
    dealt = outlines.join(written(rings, "rings"), "host").select(ring.alias("ring"), "host", "page", "outline").repartition("ring").sortWithinPartitions("ring", "page")
    votes = dealt.mapInArrow(learn, "host string, key long, votes long, copies long").groupBy("host", "key").agg(F.sum("votes").alias("votes"), F.sum("copies").alias("copies"))
    node = F.when(F.col("key").isNotNull(), F.struct("key", "votes", "copies"))
    hosts = votes.where(F.col("key").isNull() | (F.col("votes") >= MIN_VOTES)).groupBy("host").agg(
        F.max(F.when(F.col("key").isNull(), F.col("votes"))).alias("n"), F.collect_list(node).alias("nodes")
    )
    constant = F.filter("nodes", lambda x: x["votes"] >= CONSTANT_SHARE * (F.col("n") - x["copies"]))
    # Written, so that its size is known and Spark broadcasts it only if it is small.
    wrappers = written(hosts.select("host", constant["key"].alias("template")), "wrappers")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page_id, url, page, template = batch.columns
            texts = [main_text(p, frozenset(t or ())) for p, t in zip(page.to_pylist(), template.to_pylist(), strict=True)]
            columns = [page_id, url, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    joined = rows.join(wrappers, "host", "left").select("page_id", "url", "html", "template")
    return joined.mapInArrow(read, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
