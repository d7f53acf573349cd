"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled texts is kept as TF-IDF vectors over terms that are
tied to the label (whole words and word beginnings). For each text, a block-max
inverted index finds the examples with the highest cosine exactly. Their votes,
weighted by similarity, are turned into a probability by an isotonic fit on the
examples themselves, each judged without its own copy. A text without any such
term gets the share of toxic examples among those without one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.sampling import hashed_sample
from keyedflow.llm.tables import stored
from keyedflow.llm.text import slices, with_fields

#: Examples of each label, and characters in them, at most.
EXAMPLES = 4000
EXAMPLE_CHARACTERS = 10_000_000
NEIGHBOURS = 15
REJECT_AT = 0.7
#: By how much toxic texts must prevail among those with a term (the squared excess over
#: its variance), and the least number of examples that hold the term.
MIN_ASSOCIATION = 20.0
MIN_EXAMPLES = 3
BLOCK = 64
#: Terms by which examples are dealt to blocks.
MAIN_TERMS = 4
#: Blocks that a search reads before any is ruled out.
FIRST_BLOCKS = 4
_STEMS = (4, 5, 6)
#: All words without a term count as this one, so that the density of terms matters.
_OTHER = ""
_CACHED_WORDS = 200_000
_LONGEST_CACHED = 100

_WORD = re.compile(r"[^\W\d_]+")


def _terms_of(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in _STEMS if len(word) >= n)]


class _Words(dict):
    """The terms of each piece of text between spaces, worked out when it is first seen.
    Words without a term stand as _OTHER."""

    def __init__(self, terms: dict[str, int]):
        super().__init__()
        self._terms = terms
        self._stems = [(n, {t[:-1]: i for t, i in terms.items() if len(t) == n + 1 and t[-1] == "*"}) for n in _STEMS]
        self._starts = {t[: min(_STEMS)] for t in terms}
        self._none = (terms.get(_OTHER, 0),)

    def _of(self, word: str) -> tuple[int, ...]:
        if word[: min(_STEMS)] not in self._starts:
            return self._none
        found = [self._terms[word]] if word in self._terms else []
        found += [stems[word[:n]] for n, stems in self._stems if word[:n] in stems]
        return tuple(found) or self._none

    def __missing__(self, piece: str) -> tuple[int, ...]:
        lowered = piece.lower()
        found = self._of(lowered) if lowered.isalpha() else tuple(chain.from_iterable(map(self._of, _WORD.findall(lowered))))
        if len(piece) <= _LONGEST_CACHED:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[piece] = found
        return found


class BlockMaxIndex:
    """For each term, the blocks of examples that hold it, with the weights in the block and
    the largest of them.

    Examples with the same main terms share a block, so that blocks that can't hold a
    near one are passed over."""

    def __init__(self, vectors: list[dict[int, float]], n_terms: int):
        main = [sorted(v, key=lambda t: (-v[t], t))[:MAIN_TERMS] for v in vectors]
        order = sorted(range(len(vectors)), key=main.__getitem__)
        self.n_blocks = -(-len(vectors) // BLOCK)
        self.numbers = np.full((self.n_blocks, BLOCK), -1)
        self.numbers.ravel()[: len(order)] = order
        sizes = [len(vectors[i]) for i in order]
        places = np.repeat(np.arange(len(order)), sizes)
        terms = np.fromiter(chain.from_iterable(vectors[i] for i in order), np.int64, sum(sizes))
        weights = np.fromiter(chain.from_iterable(vectors[i].values() for i in order), float, sum(sizes))
        held, rows = np.unique(terms * self.n_blocks + places // BLOCK, return_inverse=True)
        #: Weights of a term in a block; the first row stands for all blocks without the term.
        self.postings = np.zeros((len(held) + 1, BLOCK))
        self.postings[rows + 1, places % BLOCK] = weights
        self.rows = np.zeros((n_terms, self.n_blocks), np.int32)
        self.rows.ravel()[held] = np.arange(1, len(held) + 1)
        self.largest = self.postings.max(axis=1)[self.rows]

    def similarities(self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """The cosine of a query with each example of ``blocks``."""
        return weights @ self.postings[self.rows[terms[:, None], blocks]].reshape(len(terms), -1)

    def nearest(self, queries: list[dict[int, float]], k: int, without: np.ndarray | None = None) -> list[list[tuple[int, float]]]:
        """For each query the ``k`` examples with the highest positive cosine; ties go to
        the lower number. ``without`` names an example for each query that doesn't count.

        The blocks that promise most are read first, then those whose bound still
        reaches the k-th similarity found."""
        apart = [-1] * len(queries) if without is None else without
        return [self._nearest(query, k, own) for query, own in zip(queries, apart, strict=True)]

    def _nearest(self, query: dict[int, float], k: int, without: int) -> list[tuple[int, float]]:
        terms, weights = np.fromiter(query, np.int64, len(query)), np.fromiter(query.values(), float, len(query))
        bounds = weights @ self.largest[terms]
        blocks = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]
        numbers, scores = np.zeros(0, np.int64), np.zeros(0)
        least = 0.0
        for part in (blocks[:FIRST_BLOCKS], blocks[FIRST_BLOCKS:]):
            part = part[bounds[part] >= least - 1e-9]
            own, new = self.numbers[part].ravel(), np.round(self.similarities(terms, weights, part), 9)
            near = np.flatnonzero((new > 0) & (new >= least - 1e-9) & (own != without))
            numbers, scores = np.concatenate([numbers, own[near]]), np.concatenate([scores, new[near]])
            if len(scores) > k:
                least = np.partition(scores, -k)[-k]
                numbers, scores = numbers[scores >= least], scores[scores >= least]
        best = np.lexsort((numbers, -scores))[:k]
        return list(zip(numbers[best].tolist(), scores[best].tolist(), strict=True))


@dataclass
class ToxicityModel:
    terms: dict[str, int]
    idf: list[float]
    index: BlockMaxIndex
    ids: list
    labels: np.ndarray
    base: float  # share of toxic examples among those without a term
    steps: np.ndarray  # votes at which the calibrated score changes
    levels: np.ndarray

    def __post_init__(self) -> None:
        self._words = _Words(self.terms)
        self._scores: dict[frozenset, tuple[float, list]] = {}

    def vector(self, text: str | None) -> dict[int, float]:
        """Square roots of term counts, weighted by rarity, at unit length; empty
        for a text without terms."""
        counts = Counter(chain.from_iterable(map(self._words.__getitem__, (text or "").split())))
        if counts.keys() <= {self.terms[_OTHER]}:
            return {}
        return _unit({t: math.sqrt(n) * self.idf[t] for t, n in counts.items()})

    def score(self, texts: list[str | None]) -> list[tuple[float, list[tuple[int, float]]]]:
        """The calibrated score of each text, and the examples it rests on with their similarity."""
        vectors = [self.vector(t) for t in texts]
        keys = [frozenset(v.items()) for v in vectors]
        if len(self._scores) > 20_000:
            self._scores.clear()
        new = {key: vector for key, vector in zip(keys, vectors, strict=True) if vector and key not in self._scores}
        for key, near in zip(new, self.index.nearest(list(new.values()), NEIGHBOURS), strict=True):
            self._scores[key] = (self._calibrated(_vote(near, self.labels)) if near else self.base, near)
        return [self._scores[key] if key else (self.base, []) for key in keys]

    def _calibrated(self, vote: float) -> float:
        return float(self.levels[max(0, np.searchsorted(self.steps, vote, "right") - 1)])


def _unit(vector: dict[int, float]) -> dict[int, float]:
    norm = math.sqrt(sum(w * w for w in vector.values()))
    return {t: float(w) / norm for t, w in vector.items()}


def _vote(near: list[tuple[int, float]], labels: np.ndarray) -> float:
    weights = np.array([s for _, s in near])
    return round(float(weights @ labels[[i for i, _ in near]] / weights.sum()), 9)


def _isotonic(votes: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of label 1 that never fall as the vote rises, with half an example of
    either label in each level so that none is entirely certain."""
    levels: list[list[float]] = []  # first vote, examples, toxic ones
    for vote in np.unique(votes):
        here = votes == vote
        levels.append([float(vote), float(weights[here].sum()), float(weights[here] @ labels[here])])
        while len(levels) > 1 and levels[-2][2] / levels[-2][1] >= levels[-1][2] / levels[-1][1]:
            _, n, toxic = levels.pop()
            levels[-1][1] += n
            levels[-1][2] += toxic
    shares = np.array([(toxic + 0.5) / (n + 1) for _, n, toxic in levels])
    return np.array([v for v, _, _ in levels]), np.maximum.accumulate(shares)


def fit(ids: list, texts: list[str | None], labels: list[int], weights: tuple[float, float] = (1.0, 1.0)) -> ToxicityModel:
    """Choose the terms, index the examples and calibrate their votes. A text
    that occurs again with the same label is one example.

    ``weights`` tells how many labelled texts an example with label 0 and one with
    label 1 stand for, so scores follow the mix of the whole table."""
    first = {(text, label): i for i, text, label in zip(reversed(range(len(texts))), reversed(texts), reversed(labels), strict=True)}
    chosen = sorted(first.values())
    ids, texts, labels = ([x[i] for i in chosen] for x in (ids, texts, labels))
    y = np.array(labels, float)
    n, stands_for = len(y), np.where(y == 1, weights[1], weights[0])
    clean_weight = weights[0] / weights[1]
    share = float(stands_for @ y / stands_for.sum()) if n else 0.0
    held, toxic = Counter(), Counter()
    terms_of = cache(_terms_of)
    for text, label in zip(texts, labels, strict=True):
        found = set(chain.from_iterable(map(terms_of, set(_WORD.findall((text or "").lower())))))
        held.update(found)
        if label:
            toxic.update(found)
    terms: dict[str, int] = {_OTHER: 0}
    for term in sorted(t for t, c in held.items() if c >= MIN_EXAMPLES):
        # Counted in toxic examples; neither the number of examples nor their mix matters.
        among = toxic[term] + (held[term] - toxic[term]) * clean_weight
        excess, spread = toxic[term] - among * share, among * share * (1 - share)
        if excess > 0 and excess**2 >= MIN_ASSOCIATION * spread:
            terms[term] = len(terms)
    idf = [math.log((1 + n) / (1 + held[t])) + 1 if t else 1.0 for t in terms]
    model = ToxicityModel(terms, idf, BlockMaxIndex([], len(terms)), [], np.zeros(0), 0.0, np.zeros(1), np.zeros(1))
    vectors = [model.vector(t) for t in texts]
    inside = [i for i, v in enumerate(vectors) if v]
    outside = np.array([not v for v in vectors], bool)
    model.base = float((stands_for[outside] @ y[outside] + 0.5) / (stands_for[outside].sum() + 1)) if n else 0.0
    model.ids, model.labels = [ids[i] for i in inside], y[inside]
    model.index = BlockMaxIndex([vectors[i] for i in inside], len(terms))
    near = model.index.nearest([vectors[i] for i in inside], NEIGHBOURS, np.arange(len(inside)))
    judged = [k for k, x in enumerate(near) if x]
    if judged:
        votes = np.array([_vote(near[k], model.labels) for k in judged])
        model.steps, model.levels = _isotonic(votes, model.labels[judged], stands_for[inside][judged])
    return model


def fit_on(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """A model from a bounded sample of either label; rows without a label or text don't
    count. Each row stands for ``stands_for`` labelled texts if there is such a column,
    otherwise for itself."""
    share = F.col("stands_for") if "stands_for" in labelled.columns else F.lit(1.0)
    known = labelled.where(F.col(text_column).isNotNull()).select(id_column, text_column, label_column, share.alias("stands_for"))
    totals = dict(known.where(F.col(label_column).isin(0, 1)).groupBy(label_column).agg(F.sum("stands_for")).collect())
    parts = [
        hashed_sample(known.where(F.col(label_column) == label), id_column, text_column, EXAMPLES, EXAMPLE_CHARACTERS)
        for label in (0, 1)
    ]
    clean, toxic = (totals[label] / part.num_rows if part.num_rows else 1.0 for label, part in enumerate(parts))
    sample = pa.concat_tables(parts)
    return fit(sample[id_column].to_pylist(), sample[text_column].to_pylist(), sample[label_column].to_pylist(), (clean, toxic))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` (1 from REJECT_AT on) and
    ``evidence``: the examples behind the score, with similarity and label.

    A null or empty text has no terms and gets the base share. Columns of
    ``docs`` that bear the new names are replaced.
    """
    docs = docs.drop("score", "predicted", "evidence")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    item = pa.struct([("example", pa.string()), ("similarity", pa.float64()), ("label", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [x for part in slices(batch, text_column) for x in model.score(part.column(text_column).to_pylist())]
            scores = np.array([s for s, _ in found], float)
            evidence = [[{"example": str(model.ids[i]), "similarity": s, "label": int(model.labels[i])} for i, s in near] for _, near in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= REJECT_AT).astype(np.int32)), pa.array(evidence, pa.list_(item))],
                names=[*batch.schema.names, "score", "predicted", "evidence"],
            )

    return docs.mapInArrow(run, with_fields(docs, "score double, predicted int, evidence array<struct<example:string,similarity:double,label:int>>"))


def examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of at most EXAMPLES labelled documents of either label, in the order of a
    hash of their ids. The labels are chosen first, so only their texts are moved.

    ``stands_for`` tells how many labelled documents each one represents."""
    labels = labels.select("doc_id", "toxic").where("toxic IN (0, 1)")
    counts = dict(labels.groupBy("toxic").count().collect())
    parts = [
        labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)
        .withColumn("stands_for", F.lit(max(1.0, counts.get(label, 0) / EXAMPLES)))
        for label in (0, 1)
    ]
    chosen = stored(parts[0].union(parts[1]), "chosen-labels")
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "examples")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_on(examples(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)))
    found = score_toxicity(docs.withColumn("held_out", held_out), model)
    return found.select("doc_id", "held_out", "score", "predicted", "evidence")
