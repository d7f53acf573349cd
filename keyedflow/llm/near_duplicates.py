"""Near-duplicate documents by word shingles, found through MinHash signatures.

Documents are posted under each pair of signature coordinate and value. Similar
documents agree in many coordinates, so a document whose rarest postings are all
its own has no partner and leaves the search early (the prefix rule for a minimum
number of matches). Large groups are first tied to a typical member of each
posting list. Documents that are still apart are then compared in blocks. Every
link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.llm.components import connected_components
from keyedflow.llm.tables import stored
from keyedflow.llm.text import find_words, mix, ngram_hashes, slices, text_bytes

SHINGLE_WORDS = 5
#: Least share of common shingles, in percent of all shingles of both documents.
SIMILARITY = 80
COORDINATES = 48
#: Coordinates in which a pair must agree. At a similarity of 0.8, one pair in a million agrees in fewer.
MATCHES = 24
#: Documents, and shingles in them, that are compared with another such block at once.
BLOCK_DOCUMENTS = 100
BLOCK_SHINGLES = 1_000_000

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Hashes of the distinct shingles of each text, with A-Z in lower case. A text of
    fewer words is one shingle; one without words has none."""
    found = find_words(*text_bytes(texts), lower=True)
    shingles = ngram_hashes(found.hashes, words)
    ends = np.cumsum(found.per_text)
    for end, count in zip(ends.tolist(), found.per_text.tolist(), strict=True):
        if count >= words:
            yield np.unique(shingles[end - count : end - words + 1])
        else:
            yield ngram_hashes(found.hashes[end - count : end], count) if count else np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each coordinate, 32 bits of the shingle that comes first in its order."""
    least = [(_FACTORS[:, None] * shingles[i : i + 50_000]).min(axis=1) for i in range(0, len(shingles), 50_000)]
    return (mix(reduce(np.minimum, least)) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, number of shingles, digest of the set and signature of each text."""
    names = ["doc_id", "n_shingles", "digest", "signature"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(shingle_sets(part.column("text"), words))
                digests = [int(mix(np.bitwise_xor.reduce(mix(s ^ np.uint64(5)))[None] + s.sum())[0].view(np.int64)) if len(s) else 0 for s in sets]
                signatures = pa.array([signature(s) if len(s) else None for s in sets], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.int64()), signatures], names=names)

    return docs.mapInArrow(run, "doc_id long, n_shingles long, digest long, signature array<int>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and the shingles of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = pa.array([s.view(np.int64) for s in shingle_sets(part.column("text"), words)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), sets], names=["doc_id", "shingles"])

    return docs.mapInArrow(run, "doc_id long, shingles array<long>")


def _prefix_postings(signatures: DataFrame) -> DataFrame:
    """The postings under which partners can meet: ``posting``, which holds coordinate and value, and doc_id.

    A pair agrees in at least MATCHES coordinates. If each document leaves out its
    MATCHES - 1 most frequent values, the pair still meets under one of the others;
    values that no other document has need no posting. ``weight`` is high for
    documents whose values are frequent: the typical members of a large group."""
    listed = signatures.select("doc_id", F.posexplode("signature").alias("coordinate", "value"))
    posting = F.shiftleft(F.col("coordinate").cast("long"), 32).bitwiseOR(F.col("value").cast("long").bitwiseAND(0xFFFFFFFF))
    # Counting the lists and joining the counts use one shuffle, as both read the same columns.
    postings = listed.select(posting.alias("posting"), "doc_id").repartition("posting")
    lists = postings.groupBy("posting").agg(F.count("doc_id").alias("frequency")).where("frequency > 1")
    shared = postings.join(lists, "posting")
    own = Window.partitionBy("doc_id")
    ranked = shared.select(
        "*",
        F.count("*").over(own).alias("shared"),
        F.sum("frequency").over(own).alias("weight"),
        F.row_number().over(own.orderBy("frequency", "posting")).alias("place"),
    )
    return ranked.where(F.col("place") <= F.col("shared") - (MATCHES - 1)).select("posting", "doc_id", "weight")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) whose full sets are alike enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - both
    return pairs.join(left, "a").join(right, "b").where(100 * both >= similarity * union).select("a", "b")


def similar_sets(docs: DataFrame, signatures: DataFrame, words: int, similarity: int) -> DataFrame:
    """Links (a, b) between documents of ``signatures``, which all have different sets.

    The links join all documents that belong together; pairs that others already
    connect may be missing."""
    postings = stored(_prefix_postings(signatures), "prefixes")
    alive = postings.select("doc_id").distinct()
    sets = stored(_sets(docs.join(alive, "doc_id", "left_semi"), words), "sets")

    # Shingles that only one document has can't be common to a pair. This bounds the size of a partner.
    single = sets.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    single = single.where("n = 1").groupBy("doc_id").agg(F.count("*").alias("single"))
    size, common = F.size("shingles"), F.size("shingles") - F.coalesce("single", F.lit(0))
    largest = F.floor(common * (100 + similarity) / similarity - size)
    bounds = sets.join(single, "doc_id", "left").select("doc_id", size.alias("size"), largest.alias("largest"))
    bounds = bounds.where(100 * F.col("largest") >= similarity * F.col("size"))
    postings = stored(postings.join(bounds, "doc_id"), "bounded")

    # Documents that meet in a posting list also meet at its hub, so the pairs left to compare lie around hubs.
    hubs = postings.groupBy("posting").agg(F.max(F.struct("weight", "doc_id"))["doc_id"].alias("hub"))
    around = stored(postings.join(hubs, "posting").select("doc_id", "hub", "size").distinct(), "around-hubs")
    near = around.where("doc_id <> hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    links = stored(_confirmed(near, sets, similarity), "hub-links")
    return links.union(_remaining_links(around, sets, links, similarity))


def _remaining_links(around: DataFrame, sets: DataFrame, links: DataFrame, similarity: int) -> DataFrame:
    """Links between documents around the same hub that ``links`` leave apart.

    Documents around a hub are dealt into blocks, and each pair of blocks is compared
    as a whole; only links that join groups come out."""
    groups = connected_components(links).withColumnRenamed("id", "doc_id")
    around = around.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    around = stored(around, "grouped")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    apart = around.groupBy("hub").agg(F.min("component").alias("low"), F.max("component").alias("high"), blocks.alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    members = around.join(apart.where("low < high"), "hub").select("doc_id", "component", "hub", own.alias("own"), "blocks")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (other != F.col("own")) | (F.col("blocks") == 1))
    members = members.select("doc_id", "component", "hub", "own", F.explode(others).alias("other"))
    members = members.select("doc_id", "component", "hub", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        return _joining_links(table, similarity)

    return members.join(sets, "doc_id").groupBy("hub", "low", "high").applyInArrow(compare, "a long, b long")


def _joining_links(table: pa.Table, similarity: int) -> pa.Table:
    """Links (a, b) that join documents of different components in ``table``."""
    ids, components = table["doc_id"].to_numpy(), table["component"].to_numpy()
    sets = table["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    _, column, counts = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    common = counts > 1
    column, row = (np.cumsum(common) - 1)[column][common[column]], np.repeat(np.arange(len(ids)), sizes)[common[column]]
    both = np.zeros((len(ids), len(ids)))
    shared = int(common.sum())
    width = min(shared, max(1, 4_000_000 // len(ids)))
    for start in range(0, shared, max(1, width)):
        here = (column >= start) & (column < start + width)
        holds = np.zeros((len(ids), width), np.float32)
        holds[row[here], column[here] - start] = 1
        both += holds @ holds.T
    union = sizes[:, None] + sizes[None, :] - both
    alike = (100 * both >= similarity * union) & (components[:, None] < components[None, :])
    parent = {c: c for c in components.tolist()}

    def top(c: int) -> int:
        while parent[c] != c:
            c = parent[c]
        return c

    found = []
    for i, j in np.argwhere(alike).tolist():
        a, b = top(int(components[i])), top(int(components[j]))
        if a != b:
            parent[max(a, b)] = min(a, b)
            found.append((int(ids[i]), int(ids[j])))
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """n_shingles, component_id and kept for each document of ``docs`` (doc_id, text).

    A component holds all documents that links connect; it is named for its smallest
    doc_id, and only that document is kept. A text without words, or null, has no
    shingles and stands alone. Rows with the same doc_id must be equal; they stay as
    they are. Other columns aren't read."""
    docs = docs.select("doc_id", "text")
    found = stored(_signatures(docs, words), "signatures")
    same = found.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"), F.first("signature").alias("signature"))
    firsts = stored(same, "distinct-sets")
    links = similar_sets(docs, firsts.select(F.col("first").alias("doc_id"), "signature"), words, similarity)
    groups = connected_components(links).withColumnRenamed("id", "first")
    named = firsts.select("digest", "first").join(groups, "first", "left").select("digest", F.coalesce("component", "first").alias("component_id"))
    alone = F.col("n_shingles") == 0
    joined = found.drop("signature").join(named, "digest", "left").withColumn("component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")))
    return joined.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, by shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=4)
