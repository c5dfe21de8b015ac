"""Word shingles of a text as 64-bit hashes, and their compressed minimum sketches."""

from __future__ import annotations

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15  # odd, with evenly mixed bits
MANTISSA_BITS = 10
SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True


class Powers:
    """Powers of the multiplier modulo 2**64, as many as the longest text needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, count: int) -> None:
        if len(self.up) < count:
            size = max(count, 1 << 16)
            steps = np.full(size, MULTIPLIER, np.uint64)
            steps[0] = 1
            self.up = np.multiply.accumulate(steps)
            steps[1:] = pow(MULTIPLIER, -1, 1 << 64)
            self.down = np.multiply.accumulate(steps)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums of a polynomial over the data, of which ``between`` takes differences."""
        self.reach(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)], out=sums[1:])
        return sums

    def between(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each slice. Its polynomial is the difference of two running
        sums, moved to the start, so no slice is looped over."""
        return mixed((sums[ends] - sums[starts]) * self.down[starts])

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each slice of the data."""
        return self.between(self.sums(data), starts, ends)


def word_hashes(text: str | None, powers: Powers) -> np.ndarray:
    """A 64-bit hash of each word (between ASCII white space, A-Z lower-cased)."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], SPACES[data], [True]))))
    return powers.hashes(data, edges[::2], edges[1::2])


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(MULTIPLIER)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, size: int, powers: Powers) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a text with fewer
    words gives its whole word sequence as one run, one without words none."""
    each = word_hashes(text, powers)
    if not len(each):
        return each
    run = min(size, len(each))
    out = mixed(each[: len(each) - run + 1] + np.uint64(run))
    for k in range(1, run):
        out = mixed(out ^ each[k : len(each) - run + 1 + k])
    return np.unique(out)


def registers(shingles: np.ndarray, count: int) -> np.ndarray:
    """One 16-bit register per hash function: the number of leading zeros of the
    smallest hash (6 bits) and the ten bits after its first one."""
    steps = mixed(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(count, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1024):
        block = mixed_by(shingles[at : at + 1024], steps)
        np.minimum(least, block.min(axis=1), out=least)
    part, exponent = np.frexp(least.astype(np.float64))
    zeros = np.clip(64 - exponent, 0, 63)
    return (zeros.astype(np.uint16) << MANTISSA_BITS) | ((part * 2 - 1) * 2**MANTISSA_BITS).astype(np.uint16)


def mixed_by(values: np.ndarray, steps: np.ndarray) -> np.ndarray:
    return values[None, :] * steps[:, None]
