"""Words of many texts at once, found and hashed with numpy.

Texts arrive as Arrow string arrays. ``slices`` hands their UTF-8 bytes out in
runs of a few MB, so memory stays bounded by the run (or by one text, if it is
longer), and ``find_words`` returns every word of a run with a 64-bit hash of
its bytes. Words never cross the end of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; the arrays made from them take about 40 times as much.
SLICE_BYTES = 1 << 20

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
_LETTERS = np.zeros(256, np.uint8)
_LETTERS[list(range(0x30, 0x3A)) + list(range(0x41, 0x5B)) + list(range(0x61, 0x7B)) + list(range(0x80, 0x100))] = 1

# Kinds of bytes: runs of one kind above zero form a word.
SPACED = np.ones(256, np.uint8)
SPACED[list(SPACES)] = 0
LETTERS = _LETTERS
# Letters and digits as one kind of word, runs of other visible characters as another.
LETTERS_AND_SIGNS = np.where(_LETTERS > 0, 1, np.where(SPACED > 0, 2, 0)).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """The 64-bit finalizer of SplitMix, which spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FOLDED = _CODES.copy()
_FOLDED[0x41:0x5B] = _CODES[0x61:0x7B]
_STEP = 0x2545F4914F6CDD1D
_STEP_BACK = pow(_STEP, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the step and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, step in enumerate((_STEP, _STEP_BACK)):
            steps = np.full(n, step, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1]


class Slice(NamedTuple):
    """UTF-8 bytes of texts ``first`` to ``last`` (exclusive) of an array;
    text i of the slice is ``data[bounds[i]:bounds[i + 1]]``."""
    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words in text order: the text's number in its slice, the byte range
    and a hash; ``firsts[i]`` is the number of the first word of text i."""
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    firsts: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts in order, null as empty, in runs of about ``size`` bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        last = min(last, n)
        yield Slice(first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def find_words(part: Slice, kinds: np.ndarray, fold: bool = False) -> Words:
    """All words of a slice: maximal runs of bytes of one kind above zero.

    With ``fold``, A-Z hash as a-z. Equal words always share a hash; two
    different ones do with a chance of about 2**-64."""
    kind = kinds[part.data]
    n = len(kind)
    begins = np.ones(n + 1, bool)
    begins[1:n] = kind[1:] != kind[:-1]
    begins[part.bounds] = True
    edges = np.flatnonzero(begins)
    start, end = edges[:-1], edges[1:]
    inside = kind[start] > 0 if n else np.zeros(0, bool)
    start, end = start[inside], end[inside]
    key = hash_ranges(part.data, start, end, fold)
    firsts = np.searchsorted(start, part.bounds)
    text = np.repeat(np.arange(len(part.bounds) - 1), np.diff(firsts))
    return Words(text, start, end, key, firsts)


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = False) -> np.ndarray:
    """A hash of ``data[start:end]`` for every range, from one running sum."""
    ahead, back = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _CODES)[data] * ahead[:-1], out=sums[1:])
    return mix((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))


def hash_windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of the first word and a hash of each run of n words of one text."""
    count = len(words.key) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(words.text[:count] == words.text[n - 1:])
    key = np.zeros(len(first), np.uint64)
    for i in range(n):
        key = key * np.uint64(_STEP) + words.key[first + i]
    return first, mix(key)


def per_text(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sums of word values by text."""
    sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return sums[firsts[1:]] - sums[firsts[:-1]]


def covered(first: np.ndarray, n: int | np.ndarray, size: int) -> np.ndarray:
    """True for every word inside a run of ``n`` words that starts at ``first``."""
    steps = np.bincount(first, minlength=size + 1) - np.bincount(first + n, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0
