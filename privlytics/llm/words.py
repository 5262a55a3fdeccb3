"""Hashes of words and word runs, computed for a whole Arrow array of texts at once.

A word is a run of bytes other than ASCII white space.  Its hash is a polynomial
over its bytes, read off the running sum of the array, so the cost per byte is a
few vector operations whatever the words are.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
SPACES = (0x20, *range(0x09, 0x0E))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over all positions; one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    code = np.arange(256, dtype=np.uint64)
    if fold_case:
        code[ord("A"):ord("Z") + 1] += 32
    return mix(code + np.uint64(0x51ED270B0A1F39C1))


_powers = np.empty(0, np.uint64), np.empty(0, np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for positions up to ``n``."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, 1 << 20)
        _powers = tuple(
            np.cumprod(np.append(np.uint64(1), np.full(size - 1, x, np.uint64)))
            for x in (np.uint64(BASE), np.uint64(pow(BASE, -1, 1 << 64))))
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each text starts, then the end.  Nulls are empty."""
    texts = pa.array(texts.fill_null("")) if texts.null_count else texts
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, offsets - offsets[0]


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in reading order, and the number of the first word of each text, then of all words."""
    raw, offsets = text_bytes(texts)
    solid = np.ones(256, bool)
    solid[list(SPACES)] = False
    solid = np.concatenate([solid[raw], [False]])
    breaks = np.zeros(len(raw) + 1, bool)
    breaks[offsets] = True
    before = np.concatenate([[False], solid[:-1]])
    starts = np.flatnonzero(solid & (~before | breaks))
    ends = np.flatnonzero(before & (~solid | breaks))
    power, inverse = _powers_to(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_byte_values(fold_case)[raw] * power[:len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words, A-Z in lower case.

    A text with fewer words has one, of all its words; one without words has none.
    """
    words, first = word_hashes(texts, fold_case=True)
    factor = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        runs += words[i:i + len(runs)] * factor[i]
    runs = mix(runs)
    found = []
    for start, stop in zip(first[:-1], first[1:]):
        if stop - start >= size:
            own = np.sort(runs[start:stop - size + 1])
            found.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            short = (words[start:stop] * factor[:stop - start]).sum(keepdims=True) + np.uint64(stop - start)
            found.append(mix(short) if stop > start else short[:0])
    return found
