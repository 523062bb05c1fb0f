"""Secrets in whole texts: fixed formats, and literals assigned to telling names.

Three patterns find secrets by their form alone.  A small lexer adds what only
the context shows: it reads assignments of source code and configuration files
as pairs of a name and a literal, follows constants (``a = "..."`` and later
``password = a``), and scores each literal by the names it ends up in.

A null text counts as empty and has no spans.  Spans are in code points, the
end exclusive, and the same text always gives the same spans.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.session import ship_library

KINDS = ("assign", "access", "hex", "named")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

_QUOTED = r"""(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)')"""
_PREFIX = r"""(?:[A-Za-z@$]{1,2}(?=["']))?+"""
# name, type between a colon and an equals sign, operator, and a quoted value or
# the place of a bare one; each name is tried from its first character only
_PAIR = re.compile(
    r"""(?<![\w.-])["']?([A-Za-z_][\w.-]*+)["']?[\x20\t]*+"""
    r"""(?::[\x20\t]*+((?:[\w.|?&*'\x20\t]|<[^=:\n]*>|\[[^=:\n]*\])++)(?==(?![=>])))?+(?:=>|:=|[:=])[\x20\t]*+"""
    rf"""(?:{_PREFIX}(?:\"""((?:[^"]|"(?!""))*+)\"""|'''((?:[^']|'(?!''))*+)'''|{_QUOTED})|(?=[^\s,;"'#()\[\]{{}}])())""",
    re.ASCII,
)
_TRIPLE, _BARE_VALUE = (3, 4), 7
#: A literal joined to the one before it.
_JOINED = re.compile(rf"\s*+(?:\+|\.\.?|&)\s*+{_PREFIX}{_QUOTED}", re.ASCII)
#: A literal that takes the place of a missing value: ``x or "..."``, ``env("X") || "..."``.
_FALLBACK = re.compile(rf"(?:\([^()\n]*+\))?+[\x20\t]*+(?:or\b|\|\||\?\?|\?:)[\x20\t]*+{_PREFIX}{_QUOTED}", re.ASCII)
#: Name and value as the first two arguments of a call: ``define("X", "...")``.
_ARGUMENTS = re.compile(rf"""(?<=\w\()["']([A-Za-z_][\w.-]*+)["'][\x20\t]*+,[\x20\t]*+{_PREFIX}{_QUOTED}""", re.ASCII)
_BARE = re.compile(r"""[^\s,;"'#()\[\]{}]*+""")
_BARE_PART = re.compile(r"""[^\s,;"'#()\[\]{}&]*+""")
#: Words after a colon that name the type of a value, never a constant.
TYPE_NAMES = {"any", "byte", "bytes", "char", "charsequence", "object", "str", "string", "text", "varchar"}
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
_IDENTIFIER = re.compile(r"[A-Za-z_][\w.]*", re.ASCII)
_PLACEHOLDER = re.compile(r"^(?:\$|<|\{|%)|^(?:changeme|example|placeholder|undefined|redacted)$|^(.)\1*$", re.IGNORECASE)

#: How much each part of a name says that its value is secret.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 0.9, "credentials": 0.9,
    "token": 0.9, "apikey": 1.0, "private": 0.6, "auth": 0.6, "access": 0.4, "api": 0.4, "key": 0.5, "signing": 0.4,
    "encryption": 0.4, "bearer": 0.8, "pass": 0.7,
}
#: Names that end in one of these hold what people choose: plain words, or several with spaces.
CHOSEN = {"password", "passwd", "pwd", "passphrase"}
MIN_SCORE = 0.6
#: A value within another one is judged by its beginning, as thousands of them can share one end.
JUDGED_CHARS = 200


def _name_weight(name: str) -> float:
    return min(1.0, sum(NAME_WEIGHTS.get(part.lower(), 0.0) for part in set(_NAME_PART.findall(name))))


def _literal_weight(literal: str, chosen: bool = False) -> float:
    """0 for words, placeholders and short values, up to 1 for random ones.

    Where people have ``chosen`` the value, a single word counts too, and so do
    several if they mix small and capital letters or signs with digits.
    """
    if len(literal) < 8 or _PLACEHOLDER.search(literal):
        return 0.0
    kinds = [bool(re.search(kind, literal)) for kind in ("[a-z]", "[A-Z]", "[0-9]", r"[^A-Za-z0-9\s]")]
    if any(c.isspace() for c in literal) and not (chosen and kinds[2] and sum(kinds) > 2):
        return 0.0
    if chosen and literal.isalpha():
        return 1.0
    n = len(literal)
    bits = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    return min(1.0, bits / 3.0) if sum(kinds) > 1 and bits >= 2.5 else 0.0


def _is_secret(name: str, literal: str, quoted: bool) -> bool:
    weight = _name_weight(name)
    if weight < MIN_SCORE:
        return False
    words = [part.lower() for part in _NAME_PART.findall(name) if part.isalpha()]
    return weight * _literal_weight(literal, quoted and words[-1] in CHOSEN) >= MIN_SCORE


def _with_joined(text: str, first: tuple[int, int], end: int) -> tuple[list[tuple[int, int]], int]:
    """The literal ``first`` and those joined to it, and where the last one's quotes end."""
    spans = [first]
    while more := _JOINED.match(text, end):
        spans.append(more.span(more.lastindex))
        end = more.end()
    return spans, end


def _named_literals(text: str) -> Iterator[tuple[int, int]]:
    constants: dict[str, tuple[list[tuple[int, int]], bool]] = {}
    at = bare_start = bare_end = part_end = 0
    while pair := _PAIR.search(text, at):
        name, group = pair[1], pair.lastindex
        start, end = pair.span(group)
        spans, quoted, past = [(start, end)], group != _BARE_VALUE, pair.end()
        if group in _TRIPLE:
            past = start  # long texts can hold assignments of their own
        elif quoted:
            spans, past = _with_joined(text, (start, end), past)
        else:
            # A bare value may itself be a name with a value, which then ends at "&" as in a query string.
            if start >= bare_end:
                bare_start, bare_end = start, _BARE.match(text, start).end()
            if start == bare_start:
                end = bare_end
            else:
                if start >= part_end:
                    part_end = _BARE_PART.match(text, start).end()
                end = part_end
            spans = [(start, end)]
            word = _IDENTIFIER.match(text, start, end)
            if word and word.end() == end:
                if other := _FALLBACK.match(text, end):
                    spans, quoted = _with_joined(text, other.span(other.lastindex), other.end())[0], True
                elif word[0] in constants:
                    spans, quoted = constants[word[0]]
                elif not any(c.isdigit() for c in word[0]):
                    at = pair.start(2) if pair[2] else past
                    continue
        at = pair.start(2) if pair[2] else past  # the type may be the name, and the name a label
        if name.lower() not in TYPE_NAMES:
            constants[name] = (spans, quoted)
        judged = "".join(text[a:b] for a, b in spans)
        if bare_start < start < bare_end:
            judged = judged[:JUDGED_CHARS]
        if _is_secret(name, judged, quoted):
            at = max(at, end) if group == _BARE_VALUE else at
            yield from (span for span in spans if span[0] < span[1])
    for pair in _ARGUMENTS.finditer(text):
        spans, _ = _with_joined(text, pair.span(pair.lastindex), pair.end())
        if _is_secret(pair[1], "".join(text[a:b] for a, b in spans), True):
            yield from (span for span in spans if span[0] < span[1])


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets in order; ``kind`` counts in ``KINDS``."""
    if not text:
        return []
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text or "(" in text:
        known = list(found)
        found += [(a, 3, b) for a, b in dict.fromkeys(_named_literals(text)) if not any(s <= a and b <= e for s, _, e in known)]
    return sorted(found)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def redact(text: str | None, mark: str = "[SECRET]") -> str | None:
    """``text`` with each secret, or run of overlapping ones, replaced by ``mark``."""
    spans = find_secrets(text)
    if not spans:
        return text
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, counts per kind, the digest of the
    pattern spans, and all spans as ``kind:start:end`` joined by commas."""
    ship_library(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [find_secrets(t) for t in batch.column(1).to_pylist()]
            counts = [[sum(kind == k for _, kind, _ in spans) for spans in rows] for k in range(4)]
            base = [hashlib.sha256(_joined([s for s in spans if s[1] < 3]).encode()).hexdigest() for spans in rows]
            columns = [batch.column(0), *(pa.array(c, pa.int64()) for c in counts), pa.array(base, pa.string()), pa.array(map(_joined, rows), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_assign", "n_access", "n_hex", "n_named", "base_sha256", "spans"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, n_named long, base_sha256 string, spans string"
    )


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; ``n_chars``, if there, follows."""
    ship_library(docs.sparkSession)

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(redact)

    out = docs.withColumn("text", redacted("text"))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
