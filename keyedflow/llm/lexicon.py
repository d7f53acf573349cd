"""BPE encoding and decoding with a lexicon of frequent words.

The most frequent words of a corpus are compiled with their ids into a minimal
acyclic transducer: an automaton in which words share beginnings and endings,
and where numbers on the way add up to a word's place in the table of ids. Every
Python worker maps the file into memory and looks up all distinct words of a
slice of texts at once. Words that the lexicon lacks are merged exactly.

A word here is a piece of text that begins at a space before another character;
a byte-level BPE never merges across such a border.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
import tempfile
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.tables import stored
from keyedflow.llm.text import slices
from keyedflow.llm.tokens import Vocabulary, byte_bpe_path

LEXICON_WORDS = 65_536
#: Distinct words that a task counts before it passes them on.
_COUNTED_WORDS = 200_000
_LONGEST_WORD = 64
#: Steps in which counts of words are told apart, for each doubling.
_LEVELS = 16

_WIDE_SPACE = re.compile(r" (?:\s|$)")


def split_words(text: str) -> tuple[str, list[str]]:
    """The beginning of a text, and the words after it without their leading space."""
    if _WIDE_SPACE.search(text):
        head, *rest = re.split(r" (?=\S)", text)
    else:
        head, *rest = text.split(" ")
    return head, rest


def _minimal_automaton(words: list[bytes]) -> tuple[list[tuple[bool, tuple[tuple[int, int], ...]]], int]:
    """States (final, transitions) of the smallest automaton for sorted distinct
    words, and its first state. A state's transitions lead to earlier states."""
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    known: dict[tuple, int] = {}
    path: list[tuple[list[bool], list[tuple[int, int]]]] = [([False], [])]  # open states along the last word
    last = b""

    def close(down_to: int) -> None:
        while len(path) > down_to + 1:
            final, edges = path.pop()
            key = (final[0], tuple(edges))
            if key not in known:
                known[key] = len(states)
                states.append(key)
            path[-1][1].append((last[len(path) - 1], known[key]))

    for word in words:
        common = len(os.path.commonprefix([last, word]))
        close(common)
        path.extend(([False], []) for _ in word[common:])
        path[-1][0][0] = True
        last = word
    close(0)
    states.append((path[0][0][0], tuple(path[0][1])))
    return states, len(states) - 1


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """Words and their ids as one run of unsigned 32-bit integers."""
    words = sorted(entries)
    states, first = _minimal_automaton(words)
    below = np.zeros(len(states), np.int64)  # words that can be completed from a state
    keys, targets, skips = [], [], []
    for i, (final, edges) in enumerate(states):
        passed = int(final)
        for byte, target in edges:
            keys.append(i * 256 + byte)
            targets.append(target)
            skips.append(passed)
            passed += int(below[target])
        below[i] = passed
    ids = [entries[w] for w in words]
    ends = np.cumsum([0, *map(len, ids)])
    final = [int(f) for f, _ in states]
    parts = [keys, targets, skips, final, ends, [x for row in ids for x in row]]
    return b"".join(np.array(part, "<u4").tobytes() for part in ([first, *map(len, parts)], *parts))


class Lexicon:
    """A compiled lexicon, mapped into memory from a file of this process."""

    def __init__(self, compiled: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(compiled)
            file.flush()
            data = np.memmap(file, "<u4", "r")
        self.first = int(data[0])
        ends = 7 + np.cumsum(data[1:7].astype(np.int64))
        self.keys, self.targets, self.skips, self.final, self.ends, self.ids = (
            data[a:b] for a, b in zip([7, *ends[:-1]], ends, strict=True)
        )

    def find(self, words: list[bytes]) -> np.ndarray:
        """The place of each word in the table of ids, or -1."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        start = np.cumsum(size) - size
        data = np.frombuffer(b"".join(words), np.uint8)
        state = np.full(len(words), self.first, np.int64)
        place = np.zeros(len(words), np.int64)
        active = np.flatnonzero(size <= _LONGEST_WORD) if len(self.keys) else np.zeros(0, np.int64)
        state[size > _LONGEST_WORD] = -1
        for at in range(_LONGEST_WORD):
            active = active[size[active] > at]
            if not len(active):
                break
            key = state[active] * 256 + data[start[active] + at]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[edge] == key
            state[active[~found]] = -1
            active, edge = active[found], edge[found]
            state[active] = self.targets[edge]
            place[active] += self.skips[edge]
        known = state >= 0
        known[known] = self.final[state[known]] > 0
        return np.where(known, place, -1)

    def __getitem__(self, place: int) -> bytes:
        return self.ids[self.ends[place] : self.ends[place + 1]].tobytes()


class Codec:
    """Encodes and decodes texts with a lexicon; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self._merge = vocabulary.merger()
        self._bytes = vocabulary.token_bytes()
        self._special = re.compile("|".join(map(re.escape, vocabulary.special))) if vocabulary.special else None

    def _ids(self, words: list[str]) -> dict[str, bytes]:
        places = self.lexicon.find([w.encode() for w in words])
        found = {}
        for word, place in zip(words, places.tolist(), strict=True):
            if place < 0:
                ids = self._merge(word)
                found[word] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                found[word] = self.lexicon[place]
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as the tokenizer gives them for the whole text."""
        parts, heads, words = [], set(), set()
        for text in texts:
            if self._special and self._special.search(text):
                parts.append(None)
                continue
            head, rest = split_words(text)
            parts.append((head, rest))
            heads.add(head)
            words.update(rest)
        words = list(words)
        head_ids = self._ids(list(heads))
        spaced = self._ids([f" {w}" for w in words])
        ids = dict(zip(words, spaced.values(), strict=True))
        out = []
        for text, part in zip(texts, parts, strict=True):
            if part is None:
                found = self.vocabulary.encode(text)
                out.append(struct.pack(f"<{len(found)}I", *found))
            else:
                out.append(head_ids[part[0]] + b"".join(map(ids.__getitem__, part[1])))
        return out

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self._bytes.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


def frequent_words(docs: DataFrame, text_column: str = "text", limit: int = LEXICON_WORDS) -> list[str]:
    """The ``limit`` most frequent words of all texts, each with its leading space."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(split_words(text.as_py() or "")[1])
                if len(counts) > _COUNTED_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})

    counts = docs.select(text_column).mapInArrow(count, "word string, n long").where(f"octet_length(word) < {_LONGEST_WORD}")
    counts = stored(counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    # Words at least as frequent as the last one listed, so that few others reach the driver.
    level = F.floor(F.log2("n") * _LEVELS)
    least, words = 0, 0
    for row in counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        least, words = row["level"], words + row["words"]
        if words >= limit:
            break
    rows = counts.where(level >= least).orderBy(F.desc("n"), "word").limit(limit)
    return [f" {row['word']}" for row in rows.collect()]


def build_lexicon(docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text", limit: int = LEXICON_WORDS) -> bytes:
    """Compile the frequent words of ``docs``; a lexicon takes a few megabytes."""
    merge = vocabulary.merger()
    return compile_lexicon({word.encode(): merge(word) for word in frequent_words(docs, text_column, limit)})


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, lexicon: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id, ``ids`` (array of int) and ``decoded``,
    the text that those ids stand for. A null text is encoded as an empty one."""
    return _encode(docs, vocabulary, lexicon, id_column, text_column, "ids array<int>, decoded string", _whole)


def token_digests(docs: DataFrame, vocabulary: Vocabulary, lexicon: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """As :func:`encode_texts`, with the number of ids and SHA-256 digests of the ids
    (little-endian unsigned 32-bit integers) and of the decoded text in their place."""
    columns = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _encode(docs, vocabulary, lexicon, id_column, text_column, columns, _digests)


def _whole(ids: bytes, decoded: str) -> tuple:
    return memoryview(ids).cast("I").tolist(), decoded


def _digests(ids: bytes, decoded: str) -> tuple:
    return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()


def _encode(docs, vocabulary, lexicon, id_column, text_column, columns, result) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, lexicon))
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kinds = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    names, types = zip(*(c.split() for c in columns.split(", ")), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, lexicon = shared.value
        codec = Codec(vocabulary, Lexicon(lexicon))
        for batch in batches:
            for part in slices(batch, "text"):
                found = [result(ids, codec.decode(ids)) for ids in codec.encode([t or "" for t in part.column("text").to_pylist()])]
                arrays = [pa.array(values, kinds[t]) for values, t in zip(zip(*found, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("id"), *arrays], names=[id_column, *names])

    return rows.mapInArrow(run, f"`{id_column}` {rows.schema['id'].dataType.simpleString()}, {columns}")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length and digests of the ids and of the decoded text of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    vocabulary = Vocabulary.read(byte_bpe_path())
    return token_digests(docs, vocabulary, build_lexicon(docs, vocabulary))
