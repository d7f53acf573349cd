"""Quality rules on repetition: how much of a text lies in repeated passages.

Rolling hashes over word n-grams of several lengths find passages that occur
more than once in the same text. A text is rejected when the characters in
repeats (occurrences after the first) make up more than a given share of it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keyedflow.llm.text import SpanHashes, find_words, mix, ngram_hashes, slices, text_bytes

#: Largest share of a text's characters inside repeated n-grams, by n.
MAX_REPEATED_SHARE = {5: 0.20, 6: 0.20, 7: 0.20, 8: 0.20, 9: 0.20, 10: 0.20}
#: Largest share of a text's characters inside repeated lines.
MAX_REPEATED_LINES = 0.20
MIN_WORDS = 20
#: Words in repeated windows of this many words, first occurrence included, may be at most 30 in 100.
WINDOW = 8
MAX_WINDOW_PERCENT = 30

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

_COLUMNS = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "repeated_line_share": pa.float64(),
    "repeated_ngram_share": pa.float64(),
    "base_failed": pa.bool_(),
    "kept": pa.bool_(),
}


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which of those aren't the first."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]] if len(keys) else False
    repeated = np.zeros(len(keys), bool)
    later = np.zeros(len(keys), bool)
    repeated[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return repeated, later


def _cover(at: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` items lie in a window of ``width`` that begins at one of ``at``."""
    change = np.zeros(size + 1, np.int32)
    change[at] += 1
    np.subtract.at(change, np.minimum(at + width, size), 1)
    return np.cumsum(change[:-1]) > 0


def measure(texts: pa.Array, max_share: Mapping[int, float] = MAX_REPEATED_SHARE) -> dict[str, np.ndarray]:
    """The columns of :func:`repetition_quality` for each text."""
    data, offsets = text_bytes(texts)
    n = len(offsets) - 1
    words = find_words(data, offsets)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    lengths = characters[words.ends] - characters[words.starts]
    word_chars = np.bincount(words.text, lengths, n).astype(np.int64)
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])

    # Lines: a text ends its last one, so each text's spans are cut at line feeds and text borders.
    feeds = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([feeds + 1, offsets[:-1]]))
    line_starts = line_starts[line_starts < len(data)]
    line_of_word = np.searchsorted(line_starts, words.starts, "right") - 1
    line_chars = np.bincount(line_of_word, lengths, len(line_starts)).astype(np.int64)
    filled = np.flatnonzero(np.bincount(line_of_word, minlength=len(line_starts)))
    line_ends = np.concatenate([line_starts[1:], [len(data)]])[filled]
    line_starts = line_starts[filled]
    line_ends = line_ends - (data[line_ends - 1] == 10) if len(filled) else line_ends
    line_text = np.searchsorted(offsets, line_starts, "right") - 1
    keys = SpanHashes(data).of(line_starts, line_ends) ^ mix(line_text.astype(np.uint64) + np.uint64(1))
    _, again = _repeats(keys)
    dup_lines = np.bincount(line_text[again], minlength=n)
    in_lines = np.bincount(line_text[again], line_chars[filled][again], n)

    total = np.maximum(word_chars, 1)
    repeat_words = np.zeros(n, np.int64)
    excess = np.zeros(n, bool)
    share = np.zeros(n)
    at = np.arange(len(words.text))
    for size in range(min(max_share), max(WINDOW, *max_share) + 1):
        # A repeated run of words begins with a repeated shorter run.
        at = at[at + size <= len(words.text)]
        at = at[words.text[at] == words.text[at + size - 1]]
        keys = ngram_hashes(words.hashes, size)[at] ^ mix(words.text[at].astype(np.uint64) + np.uint64(1))
        repeated, later = _repeats(keys)
        if size == WINDOW:
            repeat_words = np.bincount(words.text[_cover(at[repeated], size, len(words.text))], minlength=n)
        if size in max_share:
            inside = _cover(at[later], size, len(words.text))
            found = np.bincount(words.text[inside], lengths[inside], n) / total
            excess |= found > max_share[size]
            share = np.maximum(share, found)
        at = at[repeated]

    failed = (words.per_text < MIN_WORDS) | (100 * repeat_words > MAX_WINDOW_PERCENT * words.per_text)
    return {
        "n_words": words.per_text,
        "word_chars": word_chars,
        "n_symbols": symbols[offsets[1:]] - symbols[offsets[:-1]],
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeat_words,
        "repeated_line_share": in_lines / total,
        "repeated_ngram_share": share,
        "base_failed": failed,
        "kept": ~(failed | excess | (in_lines / total > MAX_REPEATED_LINES)),
    }


def repetition_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id, counts of words, symbols and
    repeated lines and words, shares of repeated characters, and ``kept``.

    A null or empty text has no words and isn't kept. Repeated rows each get
    their own result, and other columns of ``docs`` aren't read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = measure(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *(pa.array(found[k], kind) for k, kind in _COLUMNS.items())],
                    names=[id_column, *_COLUMNS],
                )

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    kinds = {pa.int64(): "bigint", pa.float64(): "double", pa.bool_(): "boolean"}
    schema = ", ".join([f"`{id_column}` {id_type}", *(f"{k} {kinds[v]}" for k, v in _COLUMNS.items())])
    return rows.mapInArrow(run, schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition quality of every document."""
    return repetition_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
