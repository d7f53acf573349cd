"""SimHash fingerprints of whole texts, and search within a Hamming radius.

Each run of five words votes on 128 bits with the bits of its hash, once for each
time that it occurs. All work is done by built-in functions: votes are counted in
two halves of a long, so one sum serves two bits.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.llm.tables import stored
from keyedflow.operators.ordered import SEG, SegmentPlan

SHINGLE_WORDS = 5
BITS = 128
#: Fingerprints that differ in at most this many bits are near.
RADIUS = 6
_BLOCK_BITS = 16
_SEPARATOR = r"[\x20\x09-\x0D]+"
#: Documents that are put in order together.
_GROUP_ROWS = 128
_ONE_TASK_ROWS = 10_000


def fingerprints(texts: DataFrame, keys: list[str], text_column: str = "text") -> DataFrame:
    """``keys`` with the fingerprint of each text, as the longs ``high`` and ``low``.

    ``keys`` tell texts apart; rows that agree in all of them must hold the same
    text and give one row. A text of fewer than five words is one run, also an
    empty or null one, so equal texts always have equal fingerprints."""
    words = F.split(F.trim(F.coalesce(text_column, F.lit(""))), _SEPARATOR)
    runs = F.greatest(F.size("words") - (SHINGLE_WORDS - 1), F.lit(1))
    shingles = F.arrays_zip(*(F.slice("words", k + 1, runs) for k in range(SHINGLE_WORDS)))
    votes = texts.select(*keys, words.alias("words")).select(*keys, F.explode(shingles).alias("shingle"))
    votes = votes.select(*keys, F.xxhash64("shingle").alias("h0")).withColumn("h1", F.xxhash64("h0", F.lit(1)))
    pair = F.lit((1 << 32) + 1)
    sums = [F.sum(F.shiftrightunsigned(f"h{h}", bit).bitwiseAND(pair)).alias(f"v{h}_{bit}") for h in (0, 1) for bit in range(32)]
    counted = votes.groupBy(*keys).agg(F.count("*").alias("n"), *sums)

    def majority(h: int) -> Column:
        half = F.lit(1 << 32)
        bits = []
        for bit in range(32):
            votes = F.col(f"v{h}_{bit}")
            bits.append(F.when(2 * (votes % half) > F.col("n"), F.lit(1 << bit)).otherwise(F.lit(0)))
            top = (1 << (bit + 32)) - (1 << 64 if bit == 31 else 0)
            bits.append(F.when(2 * F.shiftright(votes, 32) > F.col("n"), F.lit(top)).otherwise(F.lit(0)))
        return reduce(lambda a, b: a.bitwiseOR(b), bits)

    return counted.select(*keys, majority(0).alias("high"), majority(1).alias("low"))


def as_text(high: Column, low: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def distance(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """In how many bits two fingerprints differ."""
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def near_fingerprints(queries: DataFrame, stock: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs of a fingerprint of ``queries`` (high, low) and one of ``stock`` that
    differ in at most ``radius`` bits, as query_high, query_low, high and low.

    Both are taken as sets. Of eight blocks of 16 bits, at least two are equal when
    six bits differ, so one table for each pair of blocks finds all of them."""
    blocks = BITS // _BLOCK_BITS
    if radius > blocks - 2:
        raise ValueError(f"radius must be at most {blocks - 2}")
    block = [F.shiftrightunsigned(half, i * _BLOCK_BITS).bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1)) for half in ("high", "low") for i in range(blocks // 2)]
    tables = F.array(*(F.lit(i * blocks + j).cast("long") * (1 << 32) + block[i] * (1 << _BLOCK_BITS) + block[j] for i, j in combinations(range(blocks), 2)))
    posted = stock.select("high", "low").distinct().select("high", "low", F.explode(tables).alias("place"))
    asked = queries.select("high", "low").distinct().select(F.col("high").alias("query_high"), F.col("low").alias("query_low"), F.explode(tables).alias("place"))
    near = distance((F.col("query_high"), F.col("query_low")), (F.col("high"), F.col("low"))) <= radius
    return asked.join(posted, "place").where(near).drop("place").distinct()


def _next_lower(keys: DataFrame) -> DataFrame:
    """Each distinct ``key`` with the next lower one as ``lower``; null for the lowest."""
    least, most, n = keys.agg(F.min("key"), F.max("key"), F.count("*")).first()
    if n <= _ONE_TASK_ROWS:
        return keys.select("key", F.lead("key").over(Window.orderBy(F.desc("key"))).alias("lower"))
    width = max(1, (most - least + 1) * 1000 // n)
    keys = keys.select("key", F.expr(f"(key - {least}) div {width}").alias("part"))
    inner = keys.select("key", "part", F.lead("key").over(Window.partitionBy("part").orderBy(F.desc("key"))).alias("inner"))
    tops = keys.groupBy("part").agg(F.max("key").alias("top"))
    parts = _next_lower(tops.select(F.col("part").alias("key")))
    tops = parts.join(tops.withColumnRenamed("part", "lower"), "lower").select(F.col("key").alias("part"), "top")
    return inner.join(tops, "part", "left").select("key", F.coalesce("inner", "top").alias("lower"))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with next_id and next_text: the document that follows in
    descending order of doc_id; the last is followed by the first. ``part`` and
    ``place`` number the rows: which lie together, and in what order.

    Documents are put in order within ranges of ids, so the whole text moves once. The
    ranges follow the quantiles of the ids. Each row of a repeated id counts as a
    document, and rows without an id come last."""
    plan = SegmentPlan.of(docs.select("doc_id"), "doc_id", _GROUP_ROWS)
    part = F.lit(0) if plan.single else F.when(F.col("doc_id").isNull(), 0).otherwise(F.col(SEG))
    docs = (docs if plan.single else plan.assign(docs)).select("doc_id", "text", part.cast("long").alias("part"))
    tops = stored(docs.groupBy("part").agg(F.max("doc_id").alias("top")), "id-ranges")
    last = tops.agg(F.max("part")).first()[0]
    after = _next_lower(tops.select(F.col("part").alias("key"))).select(F.col("key").alias("before"), F.coalesce("lower", F.lit(last)).alias("part"))
    # Stored, so that its size is known and the texts need not move for a short list of ids.
    firsts = stored(after.join(tops, "part").select("before", F.col("top").alias("doc_id")), "first-ids")
    firsts = docs.select("doc_id", "text").join(firsts, "doc_id").select("before", F.col("doc_id").alias("first_id"), F.col("text").alias("first_text"))
    order = Window.partitionBy("part").orderBy(F.desc_nulls_last("doc_id"))
    inner = docs.select("*", F.row_number().over(order).alias("place"), F.count("*").over(Window.partitionBy("part")).alias("rows"), F.lead("doc_id").over(order).alias("next_id"), F.lead("text").over(order).alias("next_text"))
    is_last = F.col("place") == F.col("rows")
    found = inner.join(firsts.dropDuplicates(["before"]), (F.col("part") == F.col("before")) & is_last, "left")
    return found.select(
        "part", "place", "doc_id", "text", F.when(is_last, F.col("first_id")).otherwise(F.col("next_id")).alias("next_id"), F.when(is_last, F.col("first_text")).otherwise(F.col("next_text")).alias("next_text")
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, whose second half
    is replaced by the beginning of the next document, and how alike they are.

    For every hundredth id, ``near_documents`` counts the documents whose
    fingerprints lie within RADIUS, itself included."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next_text(docs)
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - half), F.substring(F.col("next_text"), F.lit(1), half))
    rows = rows.select("part", "place", "doc_id", "next_id", size.cast("long").alias("n_chars"), "text", edited.alias("edited"))
    versions = F.array(F.struct(F.lit(0).alias("edit"), F.lit("").alias("sha256"), "text"), F.struct(F.lit(1).alias("edit"), F.sha2("edited", 256).alias("sha256"), F.col("edited").alias("text")))
    texts = rows.select("part", "place", "doc_id", "next_id", "n_chars", F.explode(versions).alias("v")).select("part", "place", "doc_id", "next_id", "n_chars", "v.*")
    found = fingerprints(texts, ["part", "place", "doc_id", "next_id", "n_chars", "edit", "sha256"])

    def of(edit: int, column: str) -> Column:
        return F.max(F.when(F.col("edit") == edit, F.col(column))).alias(f"{column}{edit}")

    both = found.groupBy("part", "place", "doc_id", "next_id", "n_chars").agg(of(0, "high"), of(0, "low"), of(1, "high"), of(1, "low"), of(1, "sha256"))
    both = stored(both, "fingerprints")

    own = both.select("doc_id", F.col("high0").alias("high"), F.col("low0").alias("low"))
    copies = own.groupBy("high", "low").agg(F.count("*").alias("copies"))
    near = near_fingerprints(own.where("doc_id % 100 = 0"), own).join(copies, ["high", "low"])
    near = near.groupBy(F.col("query_high").alias("high0"), F.col("query_low").alias("low0")).agg(F.sum("copies").alias("near_documents"))
    following = own.select(F.col("doc_id").alias("next_id"), F.col("high").alias("next_high"), F.col("low").alias("next_low")).dropDuplicates(["next_id"])

    def likeness(high: str, low: str) -> Column:
        return 1 - distance((F.col("high0"), F.col("low0")), (F.col(high), F.col(low))) / BITS

    return both.join(following, "next_id", "left").join(near, ["high0", "low0"], "left").select(
        "doc_id",
        "n_chars",
        F.col("sha2561").alias("edited_sha256"),
        as_text(F.col("high0"), F.col("low0")).alias("fingerprint"),
        as_text(F.col("high1"), F.col("low1")).alias("edited_fingerprint"),
        likeness("high1", "low1").alias("near_edited"),
        likeness("next_high", "next_low").alias("near_next"),
        F.when(F.col("doc_id") % 100 == 0, F.col("near_documents")).alias("near_documents"),
    )
