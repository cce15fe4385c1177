"""Word shingles of texts as sorted arrays of 64-bit hashes, computed on whole byte arrays.

A text comes as UTF-8 bytes.  Words are runs of anything but ASCII white space
and compare with A-Z in lower case, both of which bytes can tell, so no word is
ever built as an object: running sums over the bytes give the polynomial hash of
every word at once.  Different shingles share a hash with a chance of 2^-64 a pair.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

#: Multiplier of the polynomial, odd so that it has an inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: A random number for each byte, the same for a letter in either case.
_VALUE = np.random.default_rng(3).integers(0, 1 << 64, 256, dtype=np.uint64)
_VALUE[ord("A"):ord("Z") + 1] = _VALUE[ord("a"):ord("z") + 1]


_NEXT_SPACE = re.compile(rb"[\x20\x09-\x0D]|\Z")
#: Bytes hashed at once; a longer text is cut at white space, so that memory stays small.
_PART = 1 << 18


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with its bits well spread."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=64)
def _powers(base: int, bits: int) -> np.ndarray:
    """``base`` to the powers 0 to ``2**bits - 1``."""
    return np.concatenate([[np.uint64(1)], np.full((1 << bits) - 1, base, np.uint64)]).cumprod(dtype=np.uint64)


def words(text: bytes) -> np.ndarray:
    """A hash of every word, in order."""
    if len(text) <= _PART:
        return _words(text)
    parts, at = [], 0
    while at < len(text):
        end = _NEXT_SPACE.search(text, min(at + _PART, len(text))).start()
        parts.append(_words(text[at:end]))
        at = end
    return np.concatenate(parts)


def _words(text: bytes) -> np.ndarray:
    raw = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[raw], [True]])))
    starts, ends = edges[::2], edges[1::2]
    bits = len(raw).bit_length()
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_VALUE[raw] * _powers(_BASE, bits)[:len(raw)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, bits)[starts] + (ends - starts).astype(np.uint64))


def shingles(text: bytes, size: int = 3) -> np.ndarray:
    """Distinct hashes of all runs of ``size`` words, sorted.

    A text with fewer words is one shingle as a whole; one without words has none.
    """
    w = words(text)
    size = min(size, len(w))
    if not size:
        return w
    total = np.zeros(len(w) - size + 1, np.uint64)
    for i in range(size):
        total = mixed(total + np.uint64(i + 1)) + w[i:len(w) - size + 1 + i]
    return np.unique(mixed(total))
