"""Packing tokenised documents into training sequences of a fixed length.

Only the number of pieces of each length matters for a good packing. Patterns of
up to three lengths that fill a sequence exactly are enumerated, non-negative
least squares finds how often each should be used to match the counts, and after
rounding the pieces left over are packed best-fit. The plan names lengths, not
documents; each piece finds its place in it by its rank among those of its length.
"""

from __future__ import annotations

import math
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.llm.tables import stored
from keyedflow.llm.tokens import Vocabulary, byte_bpe_path

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
_FIT_STEPS = 300

Pattern = tuple[int, ...]


def _full_patterns(present: np.ndarray, size: int) -> np.ndarray:
    """Rows of up to three present lengths, rising, that add up to ``size``; 0 fills up."""
    lengths = np.flatnonzero(present)
    a, b = np.meshgrid(np.concatenate([[0], lengths]), np.concatenate([[0], lengths]), indexing="ij")
    c = size - a - b
    keep = (a <= b) & (b <= c)
    a, b, c = a[keep], b[keep], c[keep]
    keep = present[c]
    return np.stack([a[keep], b[keep], c[keep]], axis=1)


def _fit(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Repeats of each pattern, not negative, whose lengths come closest to ``counts``
    in least squares, by projected gradient steps with momentum."""
    size = len(counts)

    def lengths_of(x: np.ndarray) -> np.ndarray:
        found = sum(np.bincount(patterns[:, k], x, size) for k in range(3))
        found[0] = 0
        return found

    bound = np.ones(len(patterns))
    for _ in range(20):  # the largest eigenvalue gives the longest safe step
        grown = lengths_of(bound)[patterns].sum(axis=1)
        norm = np.linalg.norm(grown)
        bound = grown / max(norm, 1e-12)
    step = 1 / max(norm, 1e-12) / 1.05
    x = y = np.zeros(len(patterns))
    speed = 1.0
    for _ in range(_FIT_STEPS):
        off = lengths_of(y) - counts
        off[0] = 0
        new = np.maximum(0, y - step * off[patterns].sum(axis=1))
        faster = (1 + math.sqrt(1 + 4 * speed * speed)) / 2
        y = new + (speed - 1) / faster * (new - x)
        x, speed = new, faster
    return x


def _best_fit(counts: np.ndarray, size: int) -> dict[Pattern, int]:
    """Longest pieces first, each into the sequence with the least room for it;
    pieces and sequences that are alike are handled together."""
    room: dict[int, dict[Pattern, int]] = {size: {(): int(counts.sum())}}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            space = min(s for s, patterns in room.items() if s >= length and patterns)
            pattern, n = next(iter(room[space].items()))
            used = min(left, n)
            if used == n:
                del room[space][pattern]
            else:
                room[space][pattern] = n - used
            grown = room.setdefault(space - length, {})
            key = (*pattern, length)
            grown[key] = grown.get(key, 0) + used
            left -= used
    packed: dict[Pattern, int] = {}
    for patterns in room.values():
        for pattern, n in patterns.items():
            if pattern:
                packed[pattern] = packed.get(pattern, 0) + n
    return packed


def plan_sequences(counts: np.ndarray, size: int = SEQUENCE_LENGTH) -> dict[Pattern, int]:
    """How often to use each pattern of lengths, so that every piece has a place.

    ``counts[n]`` is the number of pieces of length ``n``, from 0 to ``size``."""
    left = counts.astype(np.int64).copy()
    plan: dict[Pattern, int] = {}
    if left[size]:
        plan[(size,)] = int(left[size])
        left[size] = 0
    patterns = _full_patterns(left > 0, size)
    if len(patterns):
        repeats = _fit(patterns, left.astype(float))
        for i in np.argsort(-repeats, kind="stable"):
            if repeats[i] <= 0:
                break
            pattern = tuple(int(n) for n in patterns[i] if n)
            fits = min(left[n] // pattern.count(n) for n in pattern)
            used = int(min(math.ceil(repeats[i]), fits))
            if used:
                plan[pattern] = used
                for n in pattern:
                    left[n] -= used
    for pattern, used in _best_fit(left, size).items():
        plan[pattern] = plan.get(pattern, 0) + used
    return plan


def cut_documents(
    docs: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", text_column: str = "text", size: int = SEQUENCE_LENGTH
) -> DataFrame:
    """One row for each piece of each document: its number, where it begins among the
    document's ids, its length and the CRC-32 of its ids.

    A document's ids end with END_OF_DOCUMENT; a null text has only that one. A
    longer document is cut into full pieces from its end, so its first piece may be shorter."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in batches:
            of, found = [], []
            for row, text in enumerate(batch.column("text")):
                ids = array("I", vocabulary.encode(text.as_py() or ""))
                ids.append(END_OF_DOCUMENT)
                data = memoryview(ids.tobytes())
                borders = [0, *range(len(ids) % size or size, len(ids) + 1, size)] if len(ids) > size else [0, len(ids)]
                for piece, (start, end) in enumerate(zip(borders, borders[1:], strict=False)):
                    of.append(row)
                    found.append((piece, start, end - start, zlib.crc32(data[4 * start : 4 * end])))
            columns = zip(*found, strict=True) if found else [[]] * len(fields)
            arrays = [pa.array(values, kind) for values, (_, kind) in zip(columns, fields, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(of, pa.int64())), *arrays], names=[id_column, *(n for n, _ in fields)])

    schema = f"`{id_column}` {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return rows.mapInArrow(run, schema)


def pack(pieces: DataFrame, id_column: str = "doc_id", size: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` (a stored table with ``piece`` and ``length``) with the sequence of
    each piece and its place there. Repeated rows are pieces of their own.

    Pieces of one length are ranked in chunks of about the square root of all, so
    that a frequent length is no single task's work."""
    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    plan = plan_sequences(counts, size)

    # For each length: from which rank on its pieces go to which sequences, and to which place there.
    slots: list[tuple[int, int, int, int]] = []
    taken = np.zeros(size + 1, np.int64)
    sequence = 0
    for pattern, used in plan.items():
        offset = 0
        for length in pattern:
            slots.append((length, int(taken[length]), sequence, offset))
            taken[length] += used
            offset += length
        sequence += used
    slots.sort()
    lengths, ranks, sequences, offsets = (np.array(x, np.int64) for x in zip(*slots, strict=True)) if slots else [np.zeros(0, np.int64)] * 4
    first_rank = lengths * (1 << 48) + ranks

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy(zero_copy_only=False)
            at = np.searchsorted(first_rank, batch.column("length").to_numpy(zero_copy_only=False) * (1 << 48) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequences[at] + rank - ranks[at]), pa.array(offsets[at])],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    in_chunk = max(1, math.isqrt(int(counts.sum())))
    chunks = F.lit([max(1, -(-int(n) // in_chunk)) for n in counts])
    columns = pieces.columns
    pieces = pieces.withColumn("chunk", F.pmod(F.xxhash64(id_column, "piece"), F.element_at(chunks, (F.col("length") + 1).cast("int"))))
    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.groupBy("length", "chunk").agg(F.count("*").alias("n"))
    starts = starts.select("length", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "chunk").orderBy(id_column, "piece", "start"))
    ranked = pieces.withColumn("within", within).join(starts, ["length", "chunk"])
    ranked = ranked.select(*columns, (F.col("before") + F.col("within") - 1).alias("rank"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name in columns)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Cut and pack whole documents; every piece of every document is in the result."""
    return pack(stored(cut_documents(docs, vocabulary), "pieces"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), Vocabulary.read(byte_bpe_path()))
