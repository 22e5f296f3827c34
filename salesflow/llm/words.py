"""Words of many texts as arrays, with a 64-bit hash for each.

A word is a run of ASCII letters or digits and of characters beyond ASCII;
A to Z count as a to z.  Work arrays hold one block of bytes at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from salesflow.llm.batches import buffers

BLOCK = 1 << 20
STEP = 0x9E3779B97F4A7C15
LOWER = np.array(
    [b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)],
    np.uint8,
)
VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` (or more) powers of ``base`` modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK + 1), base, np.uint64)
        have[0] = 1
        have = _powers[base] = np.multiply.accumulate(have)
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span ``data[start:end]``; equal bytes have equal hashes.
    Spans are in order of their starts."""
    out = np.empty(len(starts), np.uint64)
    inverse = pow(STEP, -1, 1 << 64)
    at = 0
    while at < len(starts):
        low = starts[at]
        end = max(at + 1, int(np.searchsorted(starts, low + BLOCK)))
        high = int(ends[at:end].max())
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(VALUES[data[low:high]] * powers(STEP, high - low)[: high - low], out=sums[1:])
        s = starts[at:end] - low
        out[at:end] = (sums[ends[at:end] - low] - sums[s]) * powers(inverse, high - low + 1)[s]
        at = end
    return mix(out)


@dataclass
class Words:
    """Words of texts in order; ``first[i]`` is the first word of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def joined(self, start: int, end: int) -> bytes:
        """The words ``start`` to ``end`` with single spaces between."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[start:end], self.ends[start:end]))


def words_of(texts: pa.Array) -> Words:
    """The words of ``texts`` (a large_binary array without nulls)."""
    data, offsets = buffers(texts)
    data = LOWER[data]
    inside = data > 0
    begin, finish = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    finish[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    begin[offsets[:-1][filled]] = inside[offsets[:-1][filled]]
    finish[offsets[1:][filled] - 1] = inside[offsets[1:][filled] - 1]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(finish) + 1
    return Words(data, starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def combine(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of ``n`` consecutive words."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        out = out * np.uint64(STEP) + hashes[k : len(hashes) - n + 1 + k]
    return mix(out)
