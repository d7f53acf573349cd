"""Counting the n-grams of a whole corpus by 64-bit fingerprints.

Tasks add up their own n-grams in numpy before the shuffle. A bitmap of fixed size
then tells later scans which n-grams are worth another look: it lets through all
members of a set and, the fuller it is, a few others, which the next exact count
drops.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.text import _BASE, _BASE_INVERSE, mix

#: Bits of the bitmap, as a power of two: 16 MB, however many n-grams there are.
MEMBER_BITS = 27
#: N-grams that a task holds before it adds them up.
HELD = 4_000_000


class Polynomials:
    """Rabin-Karp fingerprints of all runs of words, from one running sum over the
    hashes of the words."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        powers = np.full(n + 1, _BASE)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * powers[:n], out=self._sums[1:])
        powers[:] = _BASE_INVERSE
        powers[0] = 1
        self._inverse = np.cumprod(powers, out=powers)

    def of(self, starts: np.ndarray, n: int) -> np.ndarray:
        """Fingerprints of the ``n`` words from each of ``starts`` on."""
        return mix((self._sums[starts + n] - self._sums[starts]) * self._inverse[starts] + np.uint64(n))


class Tally:
    """Adds up numbers by fingerprint and hands them on in large batches."""

    def __init__(self, *counts: str):
        self.names = ["fingerprint", *counts]
        self._parts: list[tuple[np.ndarray, ...]] = []
        self._held = 0

    def add(self, fingerprints: np.ndarray, *counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        self._parts.append((fingerprints, *counts))
        self._held += len(fingerprints)
        if self._held >= HELD:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        """What is still held."""
        if self._held:
            fingerprints, *counts = (np.concatenate(c) for c in zip(*self._parts, strict=True))
            order = np.argsort(fingerprints)
            fingerprints = fingerprints[order]
            first = np.flatnonzero(np.r_[True, fingerprints[1:] != fingerprints[:-1]])
            sums = [np.add.reduceat(c[order], first) for c in counts]
            yield pa.RecordBatch.from_arrays([pa.array(fingerprints[first].view(np.int64)), *map(pa.array, sums)], names=self.names)
        self._parts, self._held = [], 0


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers without much room for small ones: their first bytes lie together,
    then their second bytes, and so on, which compresses well."""
    by_place = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(by_place, "zstd", asbytes=True)


def unpacked(data: pa.Scalar) -> np.ndarray:
    """The numbers behind ``packed``."""
    data = data.as_buffer()
    n = int.from_bytes(data[:8], "little")
    by_place = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(by_place.T).view(np.int64).reshape(n)


def members(fingerprints: DataFrame, bits: int = MEMBER_BITS) -> np.ndarray:
    """A bitmap of the column ``fingerprint``. At most ``2 ** (bits - 6)`` pairs of
    numbers reach the driver."""
    place = fingerprints.select(F.shiftrightunsigned("fingerprint", 64 - bits).alias("place"))
    words = place.select(F.shiftright("place", 6).cast("int").alias("word"), F.expr("shiftleft(1L, CAST(place & 63 AS INT))").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def is_member(table: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Which fingerprints may be in the set behind a bitmap; false for none of its members."""
    place = fingerprints >> np.uint64(64 - 6 - (len(table).bit_length() - 1))
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
