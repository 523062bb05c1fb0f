"""Token counts of the sections of documents, from one encoding of each text.

Every text is encoded once as a whole.  The character at which each token
starts is then joined with the sections' intervals.  A token that crosses a
boundary belongs to the section in which it starts, and a token that starts in
no section to the section ``other``.  So the counts of a document add up to all
its tokens.

Null and empty texts have no tokens and no rows.  Rows with equal ``doc_id``
are counted one by one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from screenwise.llm.tokens import Encoder
from screenwise.session import ship_library

#: Name, start and end (exclusive) of a section; sections are in order and do not overlap.
Section = tuple[str, int, int]
OTHER = "other"


def line_sections(text: str) -> Iterator[Section]:
    """The first line as ``heading``, lines of cells between bars as ``table``,
    others as ``body``; line feeds belong to the line that they end."""
    for k, line in enumerate(re.finditer(r"[^\n]*\n|[^\n]+\Z", text)):
        yield ("table" if " | " in line[0] else "body" if k else "heading"), line.start(), line.end()


def attribute(token_starts: np.ndarray, sections: list[Section]) -> dict[str, int]:
    """Number of tokens that start in each named section."""
    found: dict[str, int] = {}
    at = np.searchsorted(token_starts, np.array([edge for _, a, b in sections for edge in (a, b)], dtype=np.int64))
    inside = (at[1::2] - at[0::2]).tolist()
    for (name, _, _), n in zip(sections, inside, strict=True):
        found[name] = found.get(name, 0) + n
    if rest := len(token_starts) - sum(inside):
        found[OTHER] = found.get(OTHER, 0) + rest
    return found


def count_by_section(docs: DataFrame, tokenizer: str, sections: Callable[[str], Iterator[Section]] = line_sections) -> DataFrame:
    """One row per document and section: ``doc_id``, ``section``, ``n_tokens``."""
    ship_library(docs.sparkSession)
    kind = dict(docs.dtypes)["doc_id"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer, places=True)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = part.column(1).to_pylist()
                row, names, counts = [], [], []
                for i, (text, places) in enumerate(zip(texts, encoder.encode(texts), strict=True)):
                    for name, n in attribute(np.frombuffer(places, dtype="<u4"), list(sections(text or ""))).items():
                        row.append(i)
                        names.append(name)
                        counts.append(n)
                columns = [part.column(0).take(pa.array(row, pa.int64())), pa.array(names, pa.string()), pa.array(counts, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "section", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, section string, n_tokens long")
