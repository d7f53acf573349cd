"""Phrases whose words occur together far more often than by chance.

Every run of up to five words gets a Rabin-Karp fingerprint from prefix polynomials
over its text. The shuffle adds up fingerprints only. A longer phrase is counted only
where all its word pairs are frequent. Frequent fingerprints are then looked up in the
texts again: each task keeps a pointer to where a phrase first occurs, compares the
bytes of the other occurrences with it, so that phrases with equal fingerprints stay
apart, and writes the words out once.

A null text has no words, and a null language counts as ``und``. Repeated rows count
as often as they occur. Empty tables give no phrases. Texts of any length are read
whole; a phrase never reaches over punctuation or a line end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.llm.ngrams import Polynomials, Tally, is_member, members
from keyedflow.llm.tables import stored
from keyedflow.llm.text import SpanHashes, mix, slices, text_bytes

#: Words of the longest phrase.
LONGEST = 5
#: Occurrences that a phrase needs within its language.
LEAST_COUNT = 100
#: Phrases listed for each language.
LISTED = 2000
#: Parts in which the phrases of a language are ranked first.
RANKED_PARTS = 64

_GAP, _BREAK = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _GAP
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class PhraseWords:
    """The words of several texts in lower case; ``left`` words follow in the same
    piece of text from each word on, itself included."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    left: np.ndarray
    hashes: np.ndarray


def phrase_words(texts: pa.Array) -> PhraseWords:
    """Words between spaces and tabs, in pieces between punctuation and line ends."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    kind = _KIND[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind == 0
    begins, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    begins[edges] = inside[edges + 1]
    closes[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    piece = np.cumsum(kind == _BREAK)[starts]
    text = np.searchsorted(offsets, starts, "right") - 1
    last = np.flatnonzero(np.r_[(piece[1:] != piece[:-1]) | (text[1:] != text[:-1]), np.full(min(1, len(starts)), True)])
    left = np.repeat(last, np.diff(np.r_[-1, last])) - np.arange(len(starts)) + 1
    return PhraseWords(data, starts, ends, text, left, SpanHashes(data).of(starts, ends))


def _bytes_of(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Places of all bytes of several spans, one span after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def exact_words(words: PhraseWords) -> np.ndarray:
    """A number for each word. Words with equal numbers have equal bytes."""
    if not len(words.starts):
        return words.starts
    order = np.argsort(words.hashes, kind="stable")
    starts, lengths = words.starts[order], (words.ends - words.starts)[order]
    same = (words.hashes[order][1:] == words.hashes[order][:-1]) & (lengths[1:] == lengths[:-1])
    pairs = np.flatnonzero(same)
    if len(pairs):
        n = lengths[pairs]
        differ = words.data[_bytes_of(starts[pairs], n)] != words.data[_bytes_of(starts[pairs + 1], n)]
        same[pairs] = ~np.logical_or.reduceat(differ, np.cumsum(n) - n)
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.cumsum(np.r_[0, ~same])
    return numbers


def _written(words: PhraseWords, first: np.ndarray, n: int) -> pa.Array:
    """The ``n`` words from each of ``first`` on, with a space between them."""
    at = first[:, None] + np.arange(n)
    lengths = words.ends[at] - words.starts[at]
    sizes = lengths.sum(axis=1) + n - 1
    offsets = np.r_[0, np.cumsum(sizes)]
    out = np.full(offsets[-1], 0x20, np.uint8)
    to = offsets[:-1, None] + np.cumsum(lengths + 1, axis=1) - lengths - 1
    out[_bytes_of(to.ravel(), lengths.ravel())] = words.data[_bytes_of(words.starts[at].ravel(), lengths.ravel())]
    return pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)]).cast(pa.string())


def _fingerprints(words: PhraseWords, languages: np.ndarray, sums: Polynomials, starts: np.ndarray, n: int) -> np.ndarray:
    return mix(sums.of(starts, n) ^ languages[words.text[starts]])


def _language_codes(part: pa.RecordBatch) -> np.ndarray:
    return part.column("code").to_numpy(zero_copy_only=False).view(np.uint64)


def _count_fingerprints(docs: DataFrame, lengths: range, least_count: int, pairs: np.ndarray | None = None) -> DataFrame:
    """Fingerprints of frequent phrases of some lengths. With ``pairs``, only phrases
    made of its word pairs are counted."""
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally("count")
        for batch in batches:
            for part in slices(batch, "text"):
                words, codes = phrase_words(part.column("text")), _language_codes(part)
                sums = Polynomials(words.hashes)
                room = words.left
                if shared.value is not None:
                    two = np.flatnonzero(words.left >= 2)
                    linked = np.zeros(len(room) + 1, bool)
                    linked[two] = is_member(shared.value, _fingerprints(words, codes, sums, two, 2))
                    # Words up to the first pair that isn't frequent.
                    stops = np.flatnonzero(~linked)
                    room = np.repeat(stops, np.diff(np.r_[-1, stops]))[: len(room)] - np.arange(len(room)) + 1
                for n in lengths:
                    found = _fingerprints(words, codes, sums, np.flatnonzero(room >= n), n)
                    yield from tally.add(found, np.ones(len(found), np.int64))
        yield from tally.rest()

    counted = docs.select("text", "code").mapInArrow(run, "fingerprint long, count long")
    return counted.groupBy("fingerprint").agg(F.sum("count").alias("count")).where(F.col("count") >= least_count).select("fingerprint")


def _phrase_counts(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """lang, phrase, its number of words and how often it occurs, by the texts
    themselves, of all phrases in the bitmap ``frequent``. A row with a null phrase
    and no words has the number of all words of a language."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    names = ["lang", "words", "phrase", "count"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, codes = phrase_words(part.column("text")), _language_codes(part)
                sums, numbers, lang = Polynomials(words.hashes), exact_words(words), part.column("lang")
                per_text = np.bincount(words.text, minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays([lang, pa.array(np.zeros(part.num_rows, np.int32)), pa.nulls(part.num_rows, pa.string()), pa.array(per_text)], names=names)
                for n in range(1, LONGEST + 1):
                    at = np.flatnonzero(words.left >= n)
                    found = _fingerprints(words, codes, sums, at, n)
                    kept = is_member(shared.value, found)
                    at, found = at[kept], found[kept]
                    if not len(at):
                        continue
                    order = np.argsort(found, kind="stable")
                    at, found = at[order], found[order]
                    new = found[1:] != found[:-1]
                    for k in range(n):
                        new |= numbers[at + k][1:] != numbers[at + k][:-1]
                    first = np.flatnonzero(np.r_[True, new])
                    counts = np.diff(np.r_[first, len(at)])
                    here = lang.take(pa.array(words.text[at[first]]))
                    yield pa.RecordBatch.from_arrays([here, pa.array(np.full(len(first), n, np.int32)), _written(words, at[first], n), pa.array(counts)], names=names)

    counted = docs.select("text", "lang", "code").mapInArrow(run, "lang string, words int, phrase string, count long")
    return counted.groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count"))


def frequent_phrases(docs: DataFrame, least_count: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Two tables from ``text`` and ``lang`` of ``docs``: lang, words, phrase and count
    of every phrase of up to five words that occurs often enough; and lang and n, the
    number of all its words."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    docs = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("code"))
    short = stored(_count_fingerprints(docs, range(1, 3), least_count), "short-phrases")
    long = stored(_count_fingerprints(docs, range(3, LONGEST + 1), least_count, members(short)), "long-phrases")
    counts = stored(_phrase_counts(docs, members(short.union(long))).where((F.col("words") == 0) | (F.col("count") >= least_count)), "phrases")
    return counts.where("words > 0"), counts.where("words = 0 AND count > 0").select("lang", F.col("count").alias("n"))


def collocations(phrases: DataFrame, totals: DataFrame, listed: int = LISTED) -> DataFrame:
    """The phrases of each language that stand out most, from the tables of
    ``frequent_phrases``.

    A phrase of ``a`` occurrences is cut in two parts that occur ``l`` and ``r`` times;
    ``1000 * a * n / (l * r)`` at its weakest cut is its score. A phrase that always
    occurs within the same longer phrase is left out in favour of that one."""
    several = phrases.where("words > 1")
    cut = several.select("lang", "phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cut = cut.withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
    cut = cut.withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    part = phrases.select("lang", "phrase", "count")
    cut = cut.join(part.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
    cut = cut.join(part.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"])
    cut = cut.join(totals, "lang")
    # Products pass 64 bits: counts of up to 16 digits stay exact in decimals of 38.
    big = "CAST({} AS DECIMAL(16, 0))".format
    cut = cut.withColumn("score", F.expr(f"(1000BD * {big('a')} * {big('n')}) div ({big('l')} * {big('r')})"))
    weakest = cut.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")

    longer = phrases.where("words > 2")
    ends = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    within = longer.select("lang", F.explode(ends).alias("phrase"), "count").groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    apart = weakest.join(within, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")
    # A language's phrases are first ranked in parts, so that no task sorts all of them.
    best = apart.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))
    for group in (["lang", "part"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase"))
        best = best.withColumn("rank", rank).where(F.col("rank") <= listed)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The most telling phrases of each language of the documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return collocations(*frequent_phrases(docs))
