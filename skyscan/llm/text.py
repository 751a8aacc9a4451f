"""Words and word shingles of whole texts as NumPy arrays of 64-bit hashes.

A word is a run of letters, marks and digits of the lower-cased text.  All steps
work on the text's code points at once, so a text of any length costs a few
array passes and no Python object per word.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


@lru_cache(maxsize=1)
def _word_characters() -> np.ndarray:
    return np.fromiter((unicodedata.category(chr(c))[0] in "LMN" for c in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=1)
def _character_values() -> np.ndarray:
    return mix(np.arange(1, 0x110001, dtype=np.uint64))


_powers = {int(_BASE): np.ones(1, np.uint64), int(_INVERSE): np.ones(1, np.uint64)}


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[int(base)]) < n:
        with np.errstate(over="ignore"):
            factors = np.full(1 << max(12, (n - 1).bit_length()), base, np.uint64)
            factors[0] = 1
            _powers[int(base)] = np.multiply.accumulate(factors)
    return _powers[int(base)][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def word_hashes(text: str | None, *prefixes: int) -> np.ndarray:
    """One hash per word, in text order; equal words have equal hashes.

    With ``prefixes``, the hashes of each word's first so many characters follow,
    for the words that are longer than that.
    """
    if not text:
        return np.empty(0, np.uint64)
    points = code_points(text.lower())
    inside = np.zeros(len(points) + 2, np.int8)
    inside[1:-1] = _word_characters()[points]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.empty(0, np.uint64)
    # A prefix sum of character * base^position; dividing by base^start makes a word's value independent
    # of where it stands (the base is odd, so it has an inverse modulo 2^64).
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(_character_values()[points] * _powers_of(_BASE, len(points)), out=sums[1:])
    unplace = _powers_of(_INVERSE, len(points))
    parts = [mix((sums[ends] - sums[starts]) * unplace[starts])]
    for n in prefixes:
        longer = starts[ends - starts > n]
        parts.append(mix((sums[longer + n] - sums[longer]) * unplace[longer] + np.uint64(n)))
    return np.concatenate(parts) if prefixes else parts[0]


def shingle_hashes(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash per run of ``width`` words, in text order; a shorter text with words has one shingle of them all."""
    return shingles_of(word_hashes(text), width)


def shingles_of(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    out = np.full(n, np.uint64(width))
    for k in range(width):
        out = out * _BASE + words[k:k + n]
    return mix(out)
