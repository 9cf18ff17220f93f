"""Vectorised text helpers for functions that run on Arrow batches.

Words are maximal runs of bytes that are not ASCII white space. Each word gets
a 64-bit hash that depends only on its bytes, computed for a whole batch at
once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; bounds the working memory of a task.
SLICE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: equal inputs give equal outputs, all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Words(NamedTuple):
    """The words of a batch of texts, in order."""

    hash: np.ndarray  # uint64
    doc: np.ndarray  # index of the text that holds the word
    start: np.ndarray  # byte range in data
    end: np.ndarray
    data: np.ndarray  # the texts' bytes
    n_docs: int


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch so that each part holds about ``max_bytes`` of text, or one longer text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets between them; a null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * SLICE_BYTES)
        for name, factor in (("_powers", _BASE), ("_inverses", _INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)


def words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Split texts into words; with ``fold_case``, A-Z and a-z hash alike."""
    data, bounds = text_bytes(texts)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, none, data, len(texts))
    inside = ~_SPACE[data]
    first = np.zeros(n + 1, bool)
    first[bounds] = True  # a text's first byte starts a word even after another text's last word
    before = np.concatenate(([False], inside[:-1]))
    start = np.flatnonzero(inside & (~before | first[:-1]))
    after = np.concatenate((inside[1:], [False]))
    end = np.flatnonzero(inside & (~after | first[1:])) + 1
    _grow(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[data] * _powers[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * _inverses[start])
    doc = np.searchsorted(bounds, start, side="right") - 1
    return Words(hashes, doc, start, end, data, len(texts))


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words, and the text each lies in.

    A text of fewer words has one shingle, made of all its words; a text
    without words has none.
    """
    n = len(found.hash)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rolled = np.zeros(n, np.uint64)
    place = np.arange(n)
    for k in range(width):
        at = np.minimum(place + k, n - 1)
        same = (place + k < n) & (found.doc[at] == found.doc)
        rolled = mix(rolled * _ODD + np.where(same, found.hash[at], np.uint64(0)) + np.uint64(k + 1))
    last = np.minimum(place + width - 1, n - 1)
    whole = (place + width - 1 < n) & (found.doc[last] == found.doc)
    opens = np.concatenate(([True], found.doc[1:] != found.doc[:-1]))
    keep = whole | opens
    return rolled[keep], found.doc[keep]
