"""Word shingles of many texts at once, as 64-bit hashes in NumPy arrays.

Words are runs of characters other than space and the control characters tab
to carriage return; A to Z count as a to z.  All work is done on the UTF-8
bytes of a whole batch, so a text of any length costs time in proportion to
its bytes and no Python loop touches a word.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_POSITION = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB],
                     dtype=np.uint64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[str | None], is_space: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text.
    ``is_space`` tells for each byte whether it separates words; a line feed must."""
    parts = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join([*parts, b""]), dtype=np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    space = is_space[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts = edge if space[0] else np.concatenate([[0], edge])
    starts, ends = starts[0::2], starts[1::2]  # every text ends with a line feed
    starts = starts[: len(ends)]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[_LOWER[data]] * _powers(_BASE, len(data)), out=sums[1:])
    words = (sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data))[starts]
    text_ends = np.cumsum([len(p) + 1 for p in parts])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return mix(words + (ends - starts).astype(np.uint64)), counts


def shingle_sets(texts: list[str | None], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, and how many each text has.

    A text with fewer than ``width`` words has one shingle, its whole word
    sequence; a text without words has none.  Shingles of a text are sorted.
    """
    words, counts = word_hashes(texts)
    doc = np.repeat(np.arange(len(texts)), counts)
    first = np.concatenate([[0], np.cumsum(counts)[:-1]]) if len(texts) else counts
    rank = np.arange(len(words)) - first[doc]
    left = counts[doc] - rank  # words from here to the end of the text
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    for k in range(width):
        salt = _POSITION[k % 5] + np.uint64(2 * (k // 5))
        total += np.where(left > k, padded[k : k + len(words)], np.uint64(0)) * salt
    keep = (left >= width) | ((rank == 0) & (counts[doc] < width))
    doc, total = doc[keep], mix(total[keep] + np.minimum(left[keep], width).astype(np.uint64))
    out, sizes, at = [], np.zeros(len(texts), np.int64), 0
    for i, n in enumerate(np.bincount(doc, minlength=len(texts))):
        own = np.unique(total[at : at + n])
        at += n
        sizes[i] = len(own)
        out.append(own)
    return (np.concatenate(out) if out else total), sizes
