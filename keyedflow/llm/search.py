"""Ranked lexical search for many query texts at once, without an index.

The terms of all items form one Aho-Corasick automaton, in which every term stands
between two guards. One pass over a document, with all that isn't part of a term turned
into guards, finds how often it holds each term. The pass leaves term counts only. Those
give the weights of terms and the usual length; then every document is scored against
all items in integers, and the best documents of each item are kept.

A task can't know which scores suffice. The best scores within a fixed share of all
documents are a lower bound for each item, so tasks send on only documents that reach
it. The result doesn't depend on that share.

Items are searched for in blocks with a limited number of terms, which bounds what
reaches each executor. Null and empty texts have no terms and match nothing, and so do
items without terms. A document that is listed twice is ranked twice; items with equal
ids are each other's repetition and count once, with the terms of all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.llm.tables import stored
from keyedflow.llm.text import slices, text_bytes

#: Documents listed for each item.
LISTED = 50
#: Pairs of item and term that are searched for in one pass.
BLOCK_TERMS = 1_000_000
#: One document in so many gives the first bound for the scores of an item.
BOUND_SHARE = 32
#: Scores, and pairs of a document's term and an item, that are held at once.
HELD_SCORES = 4_000_000

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_GUARD = 0x20
_TERM_BYTES = np.arange(256, dtype=np.uint8)
_TERM_BYTES[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = _GUARD
_TERM_BYTES[0x41:0x5B] += 32


def item_terms(items: DataFrame) -> DataFrame:
    """item_id and term, for each different term of each item."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = F.explode(F.regexp_extract_all(lower, F.lit(TERM_PATTERN), F.lit(0)))
    return items.where("item_id IS NOT NULL").select("item_id", terms.alias("term")).distinct()


def term_counts(docs: DataFrame, terms: list[str]) -> DataFrame:
    """doc_id, the number of all terms in the text, and which of ``terms`` it holds how
    often, of each document with a term."""
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(f" {term.encode().decode('latin-1')} ", number)
    automaton.make_automaton()
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found_in = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                data = _TERM_BYTES[data]
                rows, lengths, numbers, counts = [], [], [], []
                for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                    guarded = np.full(end - start + 2, _GUARD, np.uint8)
                    guarded[1:-1] = data[start:end]
                    length = int(np.count_nonzero((guarded[1:] != _GUARD) & (guarded[:-1] == _GUARD)))
                    if length:
                        # One byte is one character here, whatever the script.
                        held = Counter(map(itemgetter(1), found_in.iter(guarded.tobytes().decode("latin-1")))) if len(found_in) else {}
                        rows.append(row)
                        lengths.append(length)
                        numbers.append(list(held.keys()))
                        counts.append(list(held.values()))
                doc_ids = part.column("doc_id").take(pa.array(rows, pa.int64()))
                columns = [doc_ids, pa.array(lengths, pa.int64()), pa.array(numbers, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "length", "terms", "tf"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, length long, terms array<int>, tf array<long>")


def weights(counted: DataFrame, terms: int) -> tuple[np.ndarray, int, int]:
    """The weight of each term, the number of documents and the number of all their terms."""
    n, total = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    # At most one row for each term searched for.
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).toArrow()
    df = np.zeros(terms, np.int64)
    df[held["term"].to_numpy()] = held["df"].to_numpy()
    return np.floor(1000 * np.log((2 * n + 2) / (2 * df + 1))).astype(np.int64), n, total


class Items:
    """Scores of documents for a block of items: the items of each term, by number."""

    def __init__(self, term_items: list[np.ndarray], items: int, weight: np.ndarray, documents: int, total: int):
        self.items, self.weight, self.documents, self.total = items, weight, documents, total
        self.sizes = np.array([len(i) for i in term_items], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.concatenate(term_items) if term_items else np.zeros(0, np.int64)

    def parts(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Runs of documents whose scores fit the limit; a document beyond it is a run of its own."""
        document = pc.list_parent_indices(batch.column("terms")).to_numpy()
        pairs = np.zeros(batch.num_rows, np.int64)
        np.add.at(pairs, document, self.sizes[batch.column("terms").flatten().to_numpy()])
        total = np.cumsum(pairs + self.items)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + HELD_SCORES, "right")))
            yield batch.slice(start, end - start)
            start = end

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        """A row for each document, with its score for each item."""
        length = batch.column("length").to_numpy()
        m = 50 + (50 * length * self.documents) // self.total
        document = pc.list_parent_indices(batch.column("terms")).to_numpy()
        term, tf = batch.column("terms").flatten().to_numpy(), batch.column("tf").flatten().to_numpy()
        points = self.weight[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * m[document]))
        sizes = self.sizes[term]
        items = self.flat[np.arange(sizes.sum()) + np.repeat(self.starts[term] - np.cumsum(sizes) + sizes, sizes)]
        scores = np.zeros(batch.num_rows * self.items, np.int64)
        np.add.at(scores, np.repeat(document * self.items, sizes) + items, np.repeat(points, sizes))
        return scores.reshape(batch.num_rows, self.items)


def _best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, listed: int) -> np.ndarray:
    """Places of the best documents of each item."""
    order = np.lexsort((doc, -score, item))
    first = np.flatnonzero(np.r_[True, item[order][1:] != item[order][:-1]])
    place = np.arange(len(order)) - np.repeat(first, np.diff(np.r_[first, len(order)]))
    return order[place < listed]


def _scored(counted: DataFrame, items: Items, listed: int, bounds: np.ndarray | None = None) -> DataFrame:
    """item (its number), doc_id and score of all documents that may be among the best
    of their item; ``bounds`` are scores that these reach."""
    shared = counted.sparkSession.sparkContext.broadcast((items, np.ones(items.items, np.int64) if bounds is None else bounds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, least = shared.value
        held = tuple(np.zeros(0, np.int64) for _ in range(3))
        for batch in batches:
            for part in items.parts(batch):
                scores = items.scores(part)
                row, item = np.nonzero(scores >= least)
                doc = part.column("doc_id").to_numpy()[row]
                held = tuple(np.concatenate(x) for x in zip(held, (item, doc, scores[row, item]), strict=True))
                if len(held[0]):
                    best = _best(*held, listed)
                    held = tuple(x[best] for x in held)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], names=["item", "doc_id", "score"])

    return counted.mapInArrow(run, "item long, doc_id long, score long")


def _ranked(scored: DataFrame, listed: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= listed)


def _search_block(docs: DataFrame, pairs: pa.Table, listed: int) -> DataFrame:
    """The best documents for the items of one table of item_id and term."""
    item_ids, terms = pc.unique(pairs["item_id"]), pc.unique(pairs["term"])
    item, term = (pc.index_in(pairs[c], values).to_numpy().astype(np.int64) for c, values in (("item_id", item_ids), ("term", terms)))
    order = np.argsort(term, kind="stable")
    counted = stored(term_counts(docs, terms.to_pylist()).where("doc_id IS NOT NULL"), "term-counts")
    weight, documents, total = weights(counted, len(terms))
    per_term = np.split(item[order], np.cumsum(np.bincount(term, minlength=len(terms)))[:-1]) if len(terms) else []
    items = Items(per_term, len(item_ids), weight, documents, max(1, total))
    held = counted.where(F.size("terms") > 0)

    # At most one row for each item reaches the driver.
    some = _ranked(_scored(held.where(F.pmod(F.xxhash64("doc_id"), F.lit(BOUND_SHARE)) == 0), items, listed), listed)
    lowest = some.where(F.col("rank") == listed).select("item", "score").toArrow()
    bounds = np.ones(len(item_ids), np.int64)
    bounds[lowest["item"].to_numpy()] = lowest["score"].to_numpy()
    best = _ranked(_scored(held, items, listed, bounds), listed)

    names = docs.sparkSession.createDataFrame(pa.table({"item": pa.array(range(len(item_ids)), pa.int64()), "item_id": item_ids}))
    return best.join(names, "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, listed: int = LISTED, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """item_id, rank, doc_id and score of the best documents (doc_id, text) for each of
    ``items`` (item_id, text). Documents without an id are left out."""
    pairs = stored(item_terms(items), "item-terms")
    blocks = max(1, -(-(pairs.count()) // block_terms))
    found = None
    for block in range(blocks):
        # A hash deals the items evenly, so that a block has about ``block_terms`` rows.
        part = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        best = _search_block(docs, part, listed)
        found = best if found is None else found.unionByName(best)
    return found


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share most with each item of the benchmark."""
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return search(docs, items)
