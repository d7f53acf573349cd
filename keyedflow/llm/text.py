"""Words, word hashes and n-gram hashes of whole texts, computed in numpy.

Functions work on a slice of an Arrow string column at a time: the bytes of all
its texts lie in one buffer, so words are found and hashed without a Python
loop over texts or words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def with_fields(docs: DataFrame, added: str) -> StructType:
    """The schema of ``docs`` followed by the fields of a DDL string."""
    return StructType([*docs.schema.fields, *StructType.fromDDL(added).fields])


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each; a
    longer text is a slice of its own."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    total = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + limit, "right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each begins (with
    the end as last item). A null text has no bytes."""
    column = pa.concat_arrays([pc.fill_null(column.cast(pa.large_string()), "")])
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class SpanHashes:
    """Hashes of any spans of a buffer, from one running sum over it."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        powers = np.full(n + 1, _BASE)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers[:n], out=self._sums[1:])
        powers[:] = _BASE_INVERSE
        powers[0] = 1
        self._inverse = np.cumprod(powers, out=powers)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


@dataclass
class Words:
    """Words of several texts: where they begin and end, and the text of each."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray
    per_text: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words are runs of bytes other than space and the controls 9 to 13."""
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    begins[edges] = inside[edges + 1]
    closes[edges - 1] = inside[edges]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(closes) + 1
    text = np.searchsorted(offsets, starts, "right") - 1
    hashes = SpanHashes(data).of(starts, ends)
    return Words(starts, ends, text, hashes, np.bincount(text, minlength=len(offsets) - 1))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive word hashes, also across texts."""
    total = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n):
        total *= _BASE
        total += hashes[k : k + len(total)]
    return mix(total)
