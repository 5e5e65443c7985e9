"""Word shingles of a text as 64-bit hashes, computed on whole byte arrays."""

from __future__ import annotations

import numpy as np

WORDS = 5

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits of each depend on all of its bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of an odd number modulo 2**64, extended as longer texts come."""

    def __init__(self, base: int):
        self.base = np.uint64(base)
        self.values = np.ones(1, np.uint64)

    def up_to(self, size: int) -> np.ndarray:
        while len(self.values) < size:
            last = self.values[-1:] * self.base
            self.values = np.concatenate([self.values, self.values * last])
        return self.values[:size]


_forward, _backward = _Powers(_STEP), _Powers(_BACK)


def shingle_hashes(text: bytes, words: int = WORDS) -> np.ndarray:
    """The distinct shingles of UTF-8 ``text``, as sorted hashes.

    A-Z is lower-cased and words are what ASCII white space separates.  With
    fewer than ``words`` words the whole sequence is one shingle; without any
    there is none.  A shingle's hash is a polynomial over its bytes, taken as
    the difference of two running sums.
    """
    parts = text.lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    body = np.frombuffer(b" ".join(parts), np.uint8)
    size = len(body)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[body] * _forward.up_to(size), out=sums[1:])
    gaps = np.flatnonzero(body == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [size]])
    last = max(1, len(starts) - words + 1)
    starts, ends = starts[:last], ends[min(words, len(ends)) - 1:]
    return np.unique(mix((sums[ends] - sums[starts]) * _backward.up_to(size)[starts]))
