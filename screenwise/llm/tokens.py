"""Encoding whole texts with a public tokenizer, one distinct word at a time.

Byte-pair encoders merge only within the pieces that their pre-tokenizer cuts
out, and a space between two other characters always starts a new piece.  So a
text can be cut there, each distinct word encoded once by the library, and the
ids put together again; the result equals encoding the text in one go.
Corpora repeat their words, which saves most of the work.

Most new words differ from known ones only in the punctuation after them, and most
of the others are plain letters.  So words are also cut where letters end, if the
pre-tokenizer does the same, and words of letters go to the library many at a time.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CACHE_LIMIT = 600_000  # words kept per process; beyond it only those of the present texts stay
_LEARNED_TOGETHER = 200
# Where a word is cut: between a Latin letter and punctuation or a line feed, and after
# a single line feed.  Not at apostrophes, which can belong to the letters around them,
# nor at a dotted capital I, which ends with a mark and no letter in lower case.
_LETTERS_END = re.compile(r"(?<=[A-Za-zÀ-ÖØ-öø-įı-ʯ])(?=[!-&(-/:-@\[-`{-~\n])|(?<=[!-~]\n)(?=[A-Za-zÀ-ÖØ-öø-įı-ʯ])")


class Encoder:
    """Token ids of texts, as little-endian unsigned 32-bit integers in bytes.

    ``path`` names a file of the tokenizers library whose pre-tokenizer cuts
    before a space, as byte-level and word-end vocabularies do.  A special token
    written out in a text becomes its id, as the library does by default; with
    ``specials_as_text``, it is encoded as ordinary text, which is safer where
    texts come from strangers.  With ``places``, it gives the character at which
    each token starts instead of its id.
    """

    def __init__(self, path: str, places: bool = False, specials_as_text: bool = False):
        self._places = places
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = specials_as_text
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._specials = [] if specials_as_text else [t.content for t in added if t.special]
        self._words: dict[str, bytes | None] = {}
        self._inner: dict[str, bytes] = {}  # parts of words that have no space before them
        pieces = self._tokenizer.pre_tokenizer.pre_tokenize_str("a.\nb") if self._tokenizer.pre_tokenizer else []
        self._cut_at_letters = {1, 3} <= {start for _, (start, _) in pieces}
        vocabulary, suffix = self._tokenizer.get_vocab(), getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_marked = bool(suffix)
        self._marked = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)  # tokens that end a word, else those that start with a space
        self._marked[[i for token, i in vocabulary.items() if (token.endswith(suffix) if suffix else token.startswith("Ġ"))]] = True

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text counts as an empty one."""
        if not texts:
            return []
        cut = pc.split_pattern(pa.array([t or "" for t in texts], pa.large_string()), " ")
        coded, bounds = cut.flatten().dictionary_encode(), cut.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        firsts, words = bounds[:-1], coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = self._lookup(words)
        # The first word of a text has no space before it, so it gets an entry of its own.
        heads = [words[i] for i in coded.indices.to_numpy()[firsts].tolist()]
        known += self._whole(heads)
        place = coded.indices.to_numpy().astype(np.int64)
        place[firsts] = np.arange(len(words), len(known))
        joined = np.logical_or.reduceat(np.array([ids is None for ids in known])[place], firsts)

        sizes = np.array([len(ids or b"") // 4 for ids in known])
        starts, counts = np.cumsum(sizes) - sizes, sizes[place]
        ends = np.cumsum(counts)
        ids = np.frombuffer(b"".join(filter(None, known)), dtype="<u4")
        ids = ids[np.repeat(starts[place] - ends + counts, counts) + np.arange(counts.sum())]
        if self._places:
            lengths = np.array([len(word) + 1 for word in [*words, *heads]])[place]
            spaces = np.cumsum(lengths) - lengths
            spaces -= np.repeat(spaces[firsts], np.diff(bounds)) + 1
            spaces[firsts] = 0
            ids = (ids + np.repeat(spaces, counts)).astype("<u4")
        data, stops = ids.tobytes(), (4 * ends[bounds[1:] - 1]).tolist()
        out = [data[a:b] for a, b in zip([0, *stops], stops, strict=False)]
        for i, (text, head) in enumerate(zip(texts, heads, strict=True)):
            if joined[i] or head[-1:].isspace() or any(special in (text or "") for special in self._specials):
                out[i] = self._whole([text or ""])[0]
        return out

    def _lookup(self, words: list[str]) -> list[bytes | None]:
        """The ids of distinct words, each with the space before it.  None: its texts are encoded whole."""
        found = list(map(self._words.get, words))
        if len(self._words) > _CACHE_LIMIT:
            self._words = {word: ids for word, ids in zip(words, found, strict=True) if ids is not None}
            self._inner.clear()
        missing = [i for i, ids in enumerate(found) if ids is None]
        self._learn({words[i] for i in missing}.difference(self._words))
        for i in missing:
            found[i] = self._words[words[i]]
        return found

    def _whole(self, texts: list[str]) -> list[bytes]:
        if self._places:
            encoded = self._tokenizer.encode_batch(texts, add_special_tokens=False)
            return [np.array([a for a, _ in e.offsets], dtype="<u4").tobytes() for e in encoded]
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _learn(self, words: set[str]) -> None:
        """Encode each word with the space before it.  A word that is empty or has
        white space at an end could share a piece with its neighbours: its texts
        are encoded whole.  Where tokens start is only known within a text, so for
        ``places`` the words are joined, with a line feed after each.
        """
        plain = []
        for word in words:
            if not word or word[0].isspace() or word[-1].isspace():
                self._words[word] = None
            else:
                plain.append(word)
        if not self._places:
            self._learn_parts(plain)
            return
        for at in range(0, len(plain), _LEARNED_TOGETHER):
            part = plain[at : at + _LEARNED_TOGETHER]
            encoded = self._tokenizer.encode(" " + "\n ".join(part) + "\n", add_special_tokens=False)
            ids = np.array(encoded.ids, dtype="<u4")
            token_starts = np.fromiter(chain.from_iterable(encoded.offsets), dtype=np.int64, count=2 * len(ids))[::2]
            ends = np.cumsum([len(word) + 2 for word in part]) - 1  # where the line feeds are
            stops = np.searchsorted(token_starts, ends)
            starts = np.searchsorted(token_starts, np.concatenate([[0], ends[:-1] + 1]))
            ids = (token_starts - np.repeat(np.concatenate([[0], ends[:-1] + 1]), np.diff(starts, append=len(ids)))).astype("<u4")
            data = ids.tobytes()
            for word, a, b in zip(part, (4 * starts).tolist(), (4 * stops).tolist(), strict=True):
                self._words[word] = data[a:b]

    def _learn_parts(self, words: list[str]) -> None:
        """Encode the parts of the words that are still unknown, and put the words together."""
        cut = {word: _LETTERS_END.split(word) for word in words if not word.isalpha()} if self._cut_at_letters else {}
        cut = {word: parts if parts[0][-1] != "\n" else [word] for word, parts in cut.items()}
        new = {parts[0] for parts in cut.values()}.difference(self._words)
        new.update(word for word in words if word not in cut)
        letters = [word for word in new if word.isalpha()]
        for at in range(0, len(letters), _LEARNED_TOGETHER):
            self._learn_letters(letters[at : at + _LEARNED_TOGETHER])
        self._learn_alone([word for word in new if not word.isalpha()], " ", self._words)
        self._learn_alone(list(set(chain.from_iterable(parts[1:] for parts in cut.values())).difference(self._inner)), "", self._inner)
        for word, parts in cut.items():
            if len(parts) > 1:
                self._words[word] = self._words[parts[0]] + b"".join(map(self._inner.__getitem__, parts[1:]))

    def _learn_alone(self, parts: list[str], before: str, known: dict[str, bytes | None]) -> None:
        for at in range(0, len(parts), 10_000):
            some = parts[at : at + 10_000]
            known.update(zip(some, self._whole([before + part for part in some]), strict=True))

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words of letters in one text.  The marks in the vocabulary tell where
        each begins; should there be more or fewer than words, each is encoded alone."""
        data = self._whole([" " + " ".join(words)])[0]
        marks = np.flatnonzero(self._marked[np.frombuffer(data, dtype="<u4")])
        if len(marks) != len(words):
            self._learn_alone(words, " ", self._words)
            return
        bounds = [0, *(4 * marks + 4).tolist()] if self._ends_marked else [*(4 * marks).tolist(), len(data)]
        for word, a, b in zip(words, bounds, bounds[1:], strict=False):
            self._words[word] = data[a:b]


def process_encoder(path: str) -> Encoder:
    """An encoder that the tasks of a process share one after the other, with the words it knows."""
    return _encoder_of(path, os.path.getmtime(path))


@lru_cache(maxsize=1)
def _encoder_of(path: str, changed: float) -> Encoder:
    return Encoder(path)
