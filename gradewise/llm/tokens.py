"""Token ids of whole texts with a word-level BPE vocabulary of the ``tokenizers`` library.

The vocabulary treats every word on its own and drops white space.  Words repeat, so each
distinct word is encoded once per Python worker and texts are put together from a table.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
WORD_TABLE_BYTES = 32 << 20  # at most, per Python worker
SLICE_ROWS, SLICE_BYTES = 1000, 2 << 20
_WORD_BYTES = 150  # of Python and its table for each word, besides its letters


def read_vocabulary(tokenizer_dir: str | None = None, name: str = VOCABULARY) -> str:
    """The vocabulary file's content; the folder defaults to the one in ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Starts and numbers of rows of slices that hold up to two megabytes, or one longer text."""
    ends = pc.binary_length(texts).fill_null(0).to_numpy().cumsum(dtype=np.int64)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        n = min(max(1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")) - at), SLICE_ROWS)
        yield at, min(n, len(texts) - at)
        at += n


class WordTokenizer:
    """Encodes batches of texts exactly as the library does, one distinct word at a time."""

    def __init__(self, vocabulary: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.letters = 0
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.ends = np.zeros(1 << 16, dtype=np.int64)

    def _ids(self, words: list[str]) -> Iterator[list[int]]:
        """Token ids per lower-case word.

        The vocabulary's normaliser and pattern leave words of a to z as they are, so these go straight to its merges.
        """
        plain = [w.isascii() and w.isalpha() for w in words]
        others = iter(self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        for word, is_plain in zip(words, plain):
            yield [token.id for token in self.model.tokenize(word)] if is_plain else next(others).ids

    def _learn(self, words: list[str]) -> None:
        at, used = len(self.known), int(self.ends[len(self.known)])
        found, lengths = [], []
        for new in self._ids(words):
            found += new
            lengths.append(len(new))
        stop, last = used + len(found), at + len(words)
        if stop > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(stop, dtype=np.uint32)])
        if last >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros(last + 1, dtype=np.int64)])
        self.ids[used:stop] = found
        self.ends[at + 1:last + 1] = used + np.cumsum(lengths)
        self.known.update(zip(words, range(at, last)))

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # The vocabulary's own pattern cuts between a letter or digit and punctuation, so a blank changes nothing.
        # Only behind a dotted capital I it doesn't cut, as its lower case ends in a combining dot.
        spaced = pc.replace_substring_regex(pc.ascii_lower(texts), r"([^\PL\x{130}]|\pN)([!-/:-@\[-`{-~])", r"\1 \2")
        words = pc.ascii_split_whitespace(spaced)
        found = words.flatten().dictionary_encode()
        distinct = found.dictionary.to_pylist()
        if len(self.known) * _WORD_BYTES + self.letters > WORD_TABLE_BYTES:
            self._clear()
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new)
            self.letters += sum(map(len, new))
        at = np.fromiter((self.known[w] for w in distinct), np.int64, len(distinct))
        at = at[found.indices.to_numpy()] if len(distinct) else at
        starts = self.ends[at]
        lengths = self.ends[at + 1] - starts
        ends = lengths.cumsum()
        ids = self.ids[np.repeat(starts - ends + lengths, lengths) + np.arange(int(ends[-1]) if len(ends) else 0)]
        word_ends = np.concatenate([[0], ends])
        per_text = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])
        return ids, np.diff(word_ends[per_text])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids per text; a null text has none."""
        texts = pc.fill_null(texts, "")
        apart = np.zeros(len(texts), dtype=bool)
        for content in self.special:  # the library finds these before it cuts words
            apart |= pc.match_substring(texts, content).to_numpy(zero_copy_only=False)
        out: list[np.ndarray] = []
        for at, n in _slices(texts):
            ids, counts = self._encode(texts.slice(at, n))
            out += np.split(ids, counts.cumsum()[:-1])
        for i in np.flatnonzero(apart):
            out[i] = np.array(self.tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, np.uint32)
        return out


@cache
def word_tokenizer(vocabulary: str) -> WordTokenizer:
    """One tokenizer per Python worker, which keeps the words that it has met."""
    return WordTokenizer(vocabulary)


def encoded(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Small slices of ``batches``, each with the token ids of its column ``text``.

    At the end of a task, memory that Arrow holds without use goes back to the machine, as
    idle workers would keep it.
    """
    tokenizer = word_tokenizer(vocabulary)
    for batch in batches:
        for at, n in _slices(batch.column("text")):
            part = batch.slice(at, n)
            yield part, tokenizer.encode(part.column("text"))
    pa.default_memory_pool().release_unused()
