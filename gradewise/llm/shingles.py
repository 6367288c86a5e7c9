"""Hashed word shingles of whole texts, in numpy."""

from __future__ import annotations

from functools import cache

import numpy as np

WORDS = 5
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 17  # bytes at a time; also bounds the tables of powers that a worker keeps


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    for factor in _MIX:
        x = (x ^ (x >> np.uint64(33))) * factor
    return x ^ (x >> np.uint64(33))


@cache
def _byte_values() -> np.ndarray:
    """A random 64-bit value per byte; A-Z share those of a-z, white space has 0."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    values[65:91] = values[97:123]
    values[[32, *range(9, 14)]] = 0
    return values


@cache
def _powers(n: int) -> np.ndarray:
    """Powers 0..n-1 of an odd base, and the base's inverse, modulo 2**64."""
    return np.concatenate([[np.uint64(1)], np.full(n - 1, _BASE)]).cumprod(dtype=np.uint64)


_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


@cache
def _inverse_powers(n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(n - 1, _INVERSE)]).cumprod(dtype=np.uint64)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash per word of a UTF-8 text, A-Z in lower case, split at ASCII white space."""
    found = []
    at = 0
    while at < len(text):
        end = min(len(text), at + _BLOCK)
        block = np.frombuffer(text, dtype=np.uint8, count=end - at, offset=at)
        if end < len(text):  # cut behind the last white space, or read on to the end of a very long word
            gaps = np.flatnonzero(_byte_values()[block] == 0)
            while not len(gaps) and end < len(text):
                end = min(len(text), end + (end - at))
                block = np.frombuffer(text, dtype=np.uint8, count=end - at, offset=at)
                gaps = np.flatnonzero(_byte_values()[block] == 0)
            if end < len(text):
                end = at + int(gaps[-1]) + 1
                block = block[: end - at]
        at = end
        values = _byte_values()[block]
        inside = np.concatenate([[False], values != 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if len(starts):
            size = 1 << (len(values) + 1).bit_length()
            sums = np.concatenate([[np.uint64(0)], (values * _powers(size)[: len(values)]).cumsum(dtype=np.uint64)])
            found.append(mix((sums[ends] - sums[starts]) * _inverse_powers(size)[starts]
                             + (ends - starts).astype(np.uint64)))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def shingle_set(text: str | bytes | None, words: int = WORDS) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words.

    A text with fewer words is one shingle as a whole; one without words has none.
    """
    if not text:
        return np.zeros(0, dtype=np.uint64)
    h = word_hashes(text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text)
    if not len(h):
        return h
    n = min(words, len(h))
    run = np.full(len(h) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        run = run * _BASE + h[i: len(h) - n + 1 + i]
    return np.unique(mix(run))
