"""Bloom filters of bounded size, filled by Spark tasks and merged pairwise.

Two filters are filled together: one with every value and one with the values
seen at least twice, within a task or across tasks.  A filter never misses a
value that belongs in it.  What it lets through beyond that only costs its user
some needless rows, so its size may stay bounded however large the data is.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame

from carepath.llm.text import mixed

MAX_BITS = 1 << 25
BITS_PER_VALUE = 16
PROBES = 3


def bits_for(n_values: int, most: int = MAX_BITS) -> int:
    """Filter size for that many values: a power of two, at most ``most`` (by default 4 MB)."""
    return min(most, 1 << max(16, int(n_values * BITS_PER_VALUE - 1).bit_length()))


def _probes(values: np.ndarray, n_bits: int) -> Iterator[np.ndarray]:
    step, shift = mixed(values) | np.uint64(1), np.uint64(65 - n_bits.bit_length())
    for k in range(PROBES):
        yield (values + np.uint64(k) * step) >> shift


class SeenFilters:
    """Bits of the values seen once or more, and of those seen twice or more."""

    def __init__(self, n_bits: int):
        self.n_bits = n_bits
        self.once, self.twice = np.zeros(n_bits // 8, np.uint8), np.zeros(n_bits // 8, np.uint8)

    def fill(self, parts: Iterable[np.ndarray]) -> "SeenFilters":
        """Add arrays of values; a value in two arrays, or twice in one, counts as seen twice."""
        once, twice = np.zeros(self.n_bits, bool), np.zeros(self.n_bits, bool)
        for values in parts:
            distinct, counts = np.unique(values, return_counts=True)
            hit = np.ones(len(distinct), bool)
            for at in _probes(distinct, self.n_bits):
                hit &= once[at]
            for at in _probes(distinct[hit | (counts > 1)], self.n_bits):
                twice[at] = True
            for at in _probes(distinct, self.n_bits):
                once[at] = True
        self.once, self.twice = np.packbits(once, bitorder="little"), np.packbits(twice, bitorder="little")
        return self

    def merged(self, other: "SeenFilters") -> "SeenFilters":
        out = SeenFilters(self.n_bits)
        out.once = self.once | other.once
        out.twice = self.twice | other.twice | (self.once & other.once)
        return out

    def __getstate__(self) -> tuple:
        return self.n_bits, zlib.compress(self.once, 1), zlib.compress(self.twice, 1)

    def __setstate__(self, state: tuple) -> None:
        self.n_bits = state[0]
        self.once, self.twice = (np.frombuffer(zlib.decompress(x), np.uint8) for x in state[1:])


def may_contain(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value may be in a filter; false is certain."""
    found = np.ones(len(values), bool)
    for at in _probes(values, len(bits) * 8):
        found &= (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found


def seen_filters(df: DataFrame, hashes: Callable[[Iterator], Iterator[np.ndarray]], n_bits: int) -> SeenFilters:
    """Filters over all rows of ``df``; ``hashes`` turns a task's Arrow batches into arrays of values."""
    import pyarrow as pa
    from pyspark.serializers import CPickleSerializer

    def fill(batches):
        filters = SeenFilters(n_bits).fill(hashes(batches))
        yield pa.record_batch({"filters": pa.array([CPickleSerializer().dumps(filters)], pa.binary())})

    filled = df.mapInArrow(fill, "filters binary").rdd.map(lambda row: CPickleSerializer().loads(bytes(row.filters)))
    return filled.treeReduce(SeenFilters.merged) if not filled.isEmpty() else SeenFilters(n_bits)
