"""Hashes over the bytes of many texts at once, in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2^64
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of unsigned 64-bit numbers; different ones stay different."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of non-null texts in a row, and the bounds of each text."""
    raw = texts.cast(pa.large_binary())
    bounds = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data = raw.buffers()[2]
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


class PrefixHashes:
    """Polynomial hashes of all prefixes of ``data``, from which the hash of any
    stretch follows in constant time."""

    def __init__(self, data: np.ndarray, ignore_case: bool = False):
        codes = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
        if ignore_case:
            codes[65:91] = codes[97:123]
        powers = np.full(len(data) + 1, _BASE, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        self._inverse = np.full(len(data) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        self._inverse[0] = 1
        self._inverse = np.multiply.accumulate(self._inverse)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * powers[:-1], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``words``-word shingles,
    A-Z in lower case; a text with fewer words has its whole sequence as one,
    and a text without words has none."""
    data, bounds = joined_bytes(texts)
    if not len(data):
        return [np.zeros(0, np.uint64)] * len(texts)
    inside = np.concatenate([~WHITE[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    hashes = PrefixHashes(data, ignore_case=True).of(starts, ends)
    first = np.searchsorted(starts, bounds)
    weights = mixed(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    shingles = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        shingles += hashes[k:k + len(shingles)] * weights[k]
    shingles = mixed(shingles)
    found = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            found.append(distinct(shingles[a:b - words + 1]))
        else:
            found.append(mixed((hashes[a:b] * weights[:b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a
                         else np.zeros(0, np.uint64))
    return found
