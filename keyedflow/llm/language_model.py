"""Log probabilities of texts under a bigram model with deleted interpolation.

The probability of a word after another one mixes three estimates: how often the pair
occurs among the pairs of its first word, how often the word occurs at all, and a share
for words never seen. How far pairs are trusted depends on how often their first word
leads one: each power of two is a bucket with a weight of its own. Expectation-
maximisation finds the weights from counts in documents that are held out from the
others for this purpose; the final counts take in both.

Counts of frequent words are broadcast: a word is frequent if it makes up a millionth of
all tokens, so there are at most a million. Texts look up the counts of other words and
of pairs. Many texts do so together, in a block: each different word or pair of a block is
sent once to the part of all counts that it belongs to, and its count comes back in the
same order. A pair of frequent words is a small number, and sorted numbers take little
room, so this shuffles much less than a row for each pair. Every pair counts, however
rare it or its words are.

Null and empty texts consist of their end only. Without texts to learn from, every token
has the probability 1 of the unseen word. Rows with equal id and text each keep their
row, and ids may be null. Texts of any length are read whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.ngrams import Tally, packed, unpacked
from keyedflow.llm.tables import stored
from keyedflow.llm.text import find_words, mix, slices, text_bytes

#: A word is frequent if it makes up at least one in so many tokens.
FREQUENT_SHARE = 1_000_000
#: One text in so many sets the weights.
WEIGHING_SHARE = 10
#: Steps for each doubling of the ratio between two estimates, in expectation-maximisation.
RATIO_STEPS = 16
#: Added to every count in the plain estimate that comes with each score.
BASE_ADDED = 0.1
#: Tokens of texts that look up counts together.
BLOCK_TOKENS = 2_000_000
#: Bytes of text for each part of the counts; a task holds one part at a time.
PART_BYTES = 16 << 20
#: The least number of parts.
LEAST_PARTS = 32

_END = np.uint64(0xE3D5_17C8_0F2A_9B61)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_RARE = np.uint64(1 << 63)
_STATE = "struct<doc_ids: array<long>, lengths: binary, tokens: binary, rare: binary>"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the tokens of several texts, and the text of each: the words in
    lower case, then the end of the text."""
    words = find_words(*text_bytes(texts), lower=True)
    per_text = words.per_text + 1
    found = np.full(per_text.sum(), _END)
    is_word = np.ones(len(found), bool)
    is_word[np.cumsum(per_text) - 1] = False
    found[is_word] = words.hashes
    return found, np.repeat(np.arange(len(per_text)), per_text)


def codes_of(found: np.ndarray, frequent: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The ``codes`` of tokens among the sorted ``frequent`` ones; their number for others."""
    if not len(frequent):
        return np.zeros(len(found), np.int64)
    place = np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)
    return np.where(frequent[place] == found, codes[place], len(frequent))


@dataclass
class Asked:
    """What a block of texts looks up: its different pairs and ``rare`` tokens as ``keys``,
    ordered by the part of the counts that they belong to. ``starts`` says where each part
    begins, and ``place`` where the pair of each token is, and then each rare token."""

    keys: np.ndarray
    starts: np.ndarray
    place: np.ndarray


def asked(codes: np.ndarray, rare: np.ndarray, frequent: int, parts: int) -> Asked:
    """``codes`` of tokens from ``frequent`` on are places in ``rare``. The last token is
    the end of a text, which also leads the first word."""
    numbers = codes.view(np.uint64)
    if len(rare):
        numbers = np.where(codes < frequent, numbers, rare[np.maximum(codes - frequent, 0)])
    both = (codes < frequent) & (np.roll(codes, 1) < frequent)
    lead = np.roll(numbers, 1)
    pairs = np.where(both, lead * np.uint64(frequent) + numbers, mix(lead * _SPREAD + numbers) | _RARE)
    keys, place = np.unique(np.r_[pairs, rare | _RARE], return_inverse=True)
    # Neighbours stay together, as small gaps take less room, but not all pairs of a word.
    part = (mix(keys >> np.uint64(12)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    moved = np.empty(len(keys), np.int64)
    moved[order] = np.arange(len(keys))
    return Asked(keys[order], np.r_[0, np.cumsum(np.bincount(part, minlength=parts))], moved[place])


class _Block:
    """Texts that look up counts together, or only add to them."""

    def __init__(self, asks: bool):
        self.asks, self.held, self.texts = asks, 0, []

    def add(self, rows: pa.RecordBatch) -> None:
        found, text = tokens(rows.column("text"))
        learns = rows.column("learns").to_numpy(zero_copy_only=False)
        self.texts.append((found, learns[text], np.bincount(text, minlength=rows.num_rows), rows.column("doc_id")))
        self.held += len(found)

    def rows(self, number: int, frequent: np.ndarray, codes: np.ndarray, parts: int) -> pa.RecordBatch:
        """A row for each part of the counts; one of them also has the texts' tokens."""
        found, learns, lengths, doc_ids = zip(*self.texts, strict=True)
        found, learns, lengths = np.concatenate(found), np.concatenate(learns), np.concatenate(lengths)
        code = codes_of(found, frequent, codes)
        is_rare = code == len(frequent)
        rare, at = np.unique(found[is_rare], return_inverse=True)
        code[is_rare] += at
        own = asked(code, rare, len(frequent), parts)
        count = np.bincount(own.place[: len(code)], learns, len(own.keys)).astype(np.int64)
        count[own.place[len(code) :]] = np.bincount(at, learns[is_rare], len(rare))
        filled = np.flatnonzero(np.diff(own.starts))
        spans = [slice(own.starts[p], own.starts[p + 1]) for p in filled]
        keys = [packed(np.diff(own.keys[s], prepend=np.uint64(0))) for s in spans]
        counts = [packed(count[s]) for s in spans]
        state_type = pa.struct([("doc_ids", pa.list_(pa.int64())), ("lengths", pa.binary()), ("tokens", pa.binary()), ("rare", pa.binary())])
        state = pa.nulls(len(filled), state_type)
        if self.asks:
            ids = pa.ListArray.from_arrays(pa.array([0, len(lengths)], pa.int32()), pa.concat_arrays(doc_ids))
            blobs = [pa.array([packed(x)], pa.binary()) for x in (lengths, code, np.diff(rare, prepend=np.uint64(0)))]
            # Blocks are numbered from a multiple of 2 ** 32 on in each task.
            row = (number + (number >> 32)) % len(filled)
            state = pa.concat_arrays([state[:row], pa.StructArray.from_arrays([ids, *blobs], fields=list(state_type)), state[row + 1 :]])
        return pa.RecordBatch.from_arrays(
            [pa.array(filled, pa.int32()), pa.array(np.full(len(filled), number)), pa.array([self.asks] * len(filled)), pa.array(keys, pa.binary()), pa.array(counts, pa.binary()), state],
            names=["part", "block", "asks", "keys", "counts", "state"],
        )


def _answers(rows: pa.Table) -> pa.Table:
    """Add up one part of the counts, and give each block those it asks for."""
    keys = [np.cumsum(unpacked(k).view(np.uint64)) for k in rows["keys"]]
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, np.concatenate([unpacked(c) for c in rows["counts"]])).astype(np.int64)
    asks = rows["asks"].to_numpy()
    ends = np.cumsum([len(k) for k in keys])
    found = [packed(total[place[end - len(k) : end]]) for k, end, a in zip(keys, ends, asks, strict=True) if a]
    return rows.filter(rows["asks"]).select(["part", "block", "state"]).append_column("counts", pa.array(found, pa.binary()))


#: Takes ids of texts, the text of each token, and how often the token and the pair that
#: it ends were learned. The token before is the first word of that pair.
Use = Callable[[pa.Array, np.ndarray, np.ndarray, np.ndarray], pa.Table]


def _looked_up(texts: DataFrame, frequent: np.ndarray, codes: np.ndarray, often: np.ndarray, use: Use, schema: str) -> DataFrame:
    """Count words and pairs in the rows of ``texts`` (doc_id, text, learns, asks) that
    have ``learns``, and hand the counts to ``use`` for those that have ``asks``. Frequent
    words have counts already: ``often``, by their code. A task that is repeated must find
    its rows in the same order, as it does in a table."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(LEAST_PARTS, size // PART_BYTES)
    shared = texts.sparkSession.sparkContext.broadcast((frequent, codes))
    known = texts.sparkSession.sparkContext.broadcast(often)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        blocks = {asks: _Block(asks) for asks in (True, False)}
        for batch in batches:
            for asks in blocks:
                own = batch.column("asks") if asks else pc.invert(batch.column("asks"))
                for rows in slices(batch.filter(own), "text"):
                    blocks[asks].add(rows)
                    if blocks[asks].held >= BLOCK_TOKENS:
                        yield blocks[asks].rows(number, *shared.value, parts)
                        blocks[asks], number = _Block(asks), number + 1
        for block in blocks.values():
            if block.held:
                yield block.rows(number, *shared.value, parts)
                number += 1

    def answered(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("part")
        state = rows["state"].drop_null()[0]
        lengths, code, rare = (unpacked(state[c]) for c in ("lengths", "tokens", "rare"))
        own = asked(code, np.cumsum(rare.view(np.uint64)), len(known.value), parts)
        found = np.concatenate([unpacked(c) for c in rows["counts"]])[own.place]
        word = np.r_[known.value, found[len(code) :]][code]
        return use(state["doc_ids"].values, np.repeat(np.arange(len(lengths)), lengths), word, found[: len(code)])

    rows = texts.mapInArrow(ask, f"part int, block long, asks boolean, keys binary, counts binary, state {_STATE}")
    answers = rows.groupBy("part").applyInArrow(_answers, f"part int, block long, state {_STATE}, counts binary")
    return answers.groupBy("block").applyInArrow(answered, schema)


def _counted(texts: DataFrame) -> DataFrame:
    """How often each token occurs in the texts that set the weights (``weighing``) and
    in the others (``count``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally("count", "weighing")
        for batch in batches:
            for part in slices(batch, "text"):
                found, text = tokens(part.column("text"))
                weighs = part.column("weighs").to_numpy(zero_copy_only=False).astype(np.int64)[text]
                yield from tally.add(found, 1 - weighs, weighs)
        yield from tally.rest()

    tallied = texts.select("text", "weighs").mapInArrow(run, "fingerprint long, count long, weighing long")
    return tallied.groupBy("fingerprint").agg(F.sum("count").alias("count"), F.sum("weighing").alias("weighing"))


def best_weight(ratios: np.ndarray, held_out: np.ndarray, total: int) -> float:
    """The weight of the first of two estimates that makes held-out tokens likeliest, by
    expectation-maximisation. ``ratios`` of the first to the second estimate occur
    ``held_out`` times; to all other tokens of ``total`` the first gives nothing."""
    weight = 0.5
    for _ in range(100 if total else 0):
        weight = min(0.999, float((held_out * weight * ratios / (weight * ratios + 1 - weight)).sum()) / total)
    return weight if total else 0.0


def _ratio_step(ratio: Column) -> Column:
    return F.floor(F.log2(ratio) * RATIO_STEPS).cast("int")


def _ratio(steps: np.ndarray) -> np.ndarray:
    return 2.0 ** ((steps + 0.5) / RATIO_STEPS)


def _bucket(count: np.ndarray) -> np.ndarray:
    """The number of binary digits."""
    return np.frexp(count.astype(np.float64))[1]


@dataclass
class Model:
    """What texts need to look up their probability. The texts to learn from are read
    again when others are scored, as the counts of pairs take more room than they do.

    ``codes`` and ``often`` belong to the ``frequent`` tokens: places by falling count, and
    the counts in that order. ``numbers`` has the log probability and the plain log
    probability of an unseen token, and ``growth`` how they grow with a token's count.
    ``weights`` says how far pairs are trusted, by the bucket of their first word.
    """

    texts: DataFrame
    train_tokens: int
    frequent: np.ndarray
    codes: np.ndarray
    often: np.ndarray
    numbers: np.ndarray
    growth: np.ndarray
    weights: np.ndarray


def _pair_weights(texts: DataFrame, frequent: np.ndarray, codes: np.ndarray, count: np.ndarray, probability: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The weight of pairs for each bucket of their first word. ``probability`` gives that
    of a word from its ``count`` without the weighing texts."""

    def steps_of(doc_ids: pa.Array, text: np.ndarray, word: np.ndarray, pair: np.ndarray) -> pa.Table:
        lead = np.roll(word, 1)
        seen = np.flatnonzero(pair)
        step = np.floor(np.log2(pair[seen] / lead[seen] / probability(word[seen])) * RATIO_STEPS).astype(np.int32)
        new = np.delete(_bucket(lead), seen)
        rows = pa.table({"bucket": np.r_[_bucket(lead[seen]), new], "step": pa.concat_arrays([pa.array(step), pa.nulls(len(new), pa.int32())])})
        return rows.group_by(["bucket", "step"]).aggregate([([], "count_all")]).rename_columns(["bucket", "step", "weighing"])

    asking = texts.select(F.lit(None).cast("long").alias("doc_id"), "text", (~F.col("weighs")).alias("learns"), F.col("weighs").alias("asks"))
    steps = _looked_up(asking, frequent, codes, count, steps_of, "bucket int, step int, weighing long")
    steps = steps.groupBy("bucket", "step").agg(F.sum("weighing").alias("weighing")).toPandas()
    weights = np.zeros(65)
    for number, rows in steps.groupby("bucket"):
        seen = rows.dropna()
        weights[number] = best_weight(_ratio(seen["step"].to_numpy(np.float64)), seen["weighing"].to_numpy(), rows["weighing"].sum())
    return weights


def train(texts: DataFrame, frequent_share: int = FREQUENT_SHARE) -> Model:
    """Learn from all rows of ``texts`` (text)."""
    # Copies of a text are on the same side, or they would make pairs look too certain.
    texts = texts.select("text", F.coalesce(F.pmod(F.xxhash64("text"), F.lit(WEIGHING_SHARE)) == 0, F.lit(False)).alias("weighs"))
    singles = stored(_counted(texts), "token-counts")
    counted = F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.sum("weighing"), F.lit(0)), F.count("*")
    learned, weighed, vocabulary = singles.agg(*counted).first()
    n = learned + weighed

    # The weight of words against the share of unseen ones.
    ratio = F.col("count") / F.lit(max(1, learned)) * F.lit(vocabulary + 1)
    steps = singles.where("count > 0 AND weighing > 0").groupBy(_ratio_step(ratio).alias("step")).agg(F.sum("weighing").alias("weighing")).toPandas()
    seen = best_weight(_ratio(steps["step"].to_numpy(np.float64)), steps["weighing"].to_numpy(np.int64), weighed) if weighed else (0.9 if n else 0.0)
    unseen = (1 - seen) / (vocabulary + 1)

    # At most ``frequent_share`` rows.
    top = singles.where(F.col("count") + F.col("weighing") >= max(1, -(-n // frequent_share))).toArrow()
    fingerprint, count, weighing = (top[c].to_numpy() for c in ("fingerprint", "count", "weighing"))
    by_count = np.argsort(-(count + weighing), kind="stable")
    fingerprint, count, weighing = fingerprint[by_count].view(np.uint64), count[by_count], weighing[by_count]
    codes = np.argsort(fingerprint)
    frequent = fingerprint[codes]

    weights = _pair_weights(texts, frequent, codes, count, lambda often: seen * often / max(1, learned) + unseen)
    numbers = np.log10([[unseen], [BASE_ADDED / (n + BASE_ADDED * (vocabulary + 1))]])
    growth = np.array([[seen / max(1, n) / unseen], [1 / BASE_ADDED]])
    return Model(texts.select("text"), n, frequent, codes, count + weighing, numbers, growth, weights)


def score_texts(docs: DataFrame, model: Model, learned: Column | None = None) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of each row of ``docs`` (doc_id, text).
    If the texts that the model learned from are among them, ``learned`` may say which rows
    these are; they are then read once for both."""
    numbers, growth, weights = model.numbers, model.growth, model.weights

    def scores(doc_ids: pa.Array, text: np.ndarray, word: np.ndarray, pair: np.ndarray) -> pa.Table:
        single, base = numbers + np.log10(1 + growth * word)
        lead = np.roll(word, 1)
        trust = weights[_bucket(lead)]
        score = single + np.log10(1 - trust + trust * pair / np.maximum(1, lead) / 10**single)
        n_known, base, score = (np.bincount(text, x, len(doc_ids)) for x in (word > 0, base, score))
        # Equal texts get equal numbers, wherever they are in a block.
        return pa.table({"doc_id": doc_ids, "n_tokens": np.bincount(text, minlength=len(doc_ids)), "n_known": n_known.astype(np.int64), "base_score": base.round(9), "score": score.round(9)})

    learns = F.lit(False) if learned is None else F.coalesce(learned, F.lit(False))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", learns.alias("learns"), F.lit(True).alias("asks"))
    if learned is None:
        texts = texts.unionByName(model.texts.select(F.lit(None).cast("long").alias("doc_id"), "text", F.lit(True).alias("learns"), F.lit(False).alias("asks")))
    return _looked_up(texts, model.frequent, model.codes, model.often, scores, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of nine tenths of all documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = train(docs.where(~held_out))
    scored = score_texts(docs, model, ~held_out).withColumn("held_out", held_out).withColumn("train_tokens", F.lit(model.train_tokens).cast("long"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
