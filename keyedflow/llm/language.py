"""Language identification from character n-grams.

A sparse multinomial logistic regression on TF-IDF character n-grams is trained
with follow-the-regularised-leader (per-coordinate steps, elastic-net penalty)
on a bounded sample of labelled texts, calibrated with a temperature on texts
kept out of training, and applied to whole texts.

N-grams are taken over lower-cased characters, with every character that isn't
a letter read as a space, and hashed into a fixed number of features. Term
frequency is the count divided by all n-grams of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.sampling import hashed_sample
from keyedflow.llm.text import slices, with_fields

UNKNOWN = "und"
FEATURE_BITS = 18
#: Texts used for training at most; a sixth of them calibrate the temperature.
TRAINING_TEXTS = 6000
#: Characters in the training texts at most, so that the sample fits in memory.
TRAINING_CHARACTERS = 12_000_000
_FOLD = 1 << 16


def _fold_table() -> np.ndarray:
    """Code of each character of the basic plane: lower case letters, else a space."""
    table = np.zeros(_FOLD, np.uint32)
    for i in range(_FOLD):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


_TABLE: list[np.ndarray] = []


def ngram_features(texts: list[str], bits: int = FEATURE_BITS) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Feature numbers of all 1-, 2- and 3-grams of the joined texts, the start of
    each text in each list, and whether a text has a letter."""
    if not _TABLE:
        _TABLE.append(_fold_table())
    points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    codes = _TABLE[0][np.minimum(points, _FOLD - 1)]
    for i in np.flatnonzero(points >= _FOLD):
        codes[i] = points[i] if chr(points[i]).isalpha() else 0
    letters = np.add.reduceat((codes > 0).astype(np.int64), starts) > 0 if len(texts) else np.zeros(0, bool)
    # Runs of spaces count once: they carry no language.
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] > 0) | (codes[:-1] > 0)
    keep[starts] = True
    position = np.concatenate([[0], np.cumsum(keep)])
    codes, starts = codes[keep], position[starts]
    shift = np.uint32(32 - bits)
    grams, key = [], np.zeros(len(codes), np.uint32)
    for n in range(3):
        key = key[: len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(n + 1)
        grams.append((key * np.uint32(0x9E3779B1)) >> shift)
    return grams, starts, letters


def _sum_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of rows from each start to the next; every text has at least one row,
    but the last may begin at the end of the shorter lists."""
    out = np.zeros((len(starts), *values.shape[1:]))
    inside = starts < len(values)
    if inside.any():
        out[inside] = np.add.reduceat(values, starts[inside], axis=0)
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # feature x language, inverse document frequency included
    bias: np.ndarray
    temperature: float
    bits: int = FEATURE_BITS

    def logits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        grams, starts, letters = ngram_features(texts, self.bits)
        total = np.zeros((len(texts), len(self.languages)))
        count = np.zeros(len(texts))
        for g in grams:
            total += _sum_by_text(self.weights[g], starts)
            count += _sum_by_text(np.ones(len(g)), starts)
        return total / np.maximum(count, 1)[:, None] + self.bias, letters

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language and its probability; ``und`` and 0 for texts without letters."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        if not texts:
            return [], np.zeros(0)
        logits, letters = self.logits([t or "" for t in texts])
        p = softmax(logits / self.temperature)
        best = p.argmax(axis=1)
        names = [self.languages[i] if ok else UNKNOWN for i, ok in zip(best, letters, strict=True)]
        return names, np.where(letters, p[np.arange(len(p)), best], 0.0)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(
    texts: list[str],
    languages: list[str],
    bits: int = FEATURE_BITS,
    rounds: int = 3,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 1e-4,
    l2: float = 1e-4,
) -> LanguageModel:
    """Fit the model; every sixth text is held back to find the temperature."""
    names = sorted(set(languages))
    if len(names) < 2:
        return LanguageModel(names, np.zeros((1 << bits, len(names)), np.float32), np.zeros(len(names)), 1.0, bits)
    target = np.searchsorted(names, languages)
    rows = []
    frequency = np.zeros(1 << bits)
    for text in texts:
        found, counts = np.unique(np.concatenate(ngram_features([text], bits)[0]), return_counts=True)
        frequency[found] += 1
        rows.append((found, counts / counts.sum()))
    idf = np.log((1 + len(texts)) / (1 + frequency)) + 1
    rows = [(found, share * idf[found]) for found, share in rows]
    held = np.arange(len(rows)) % 6 == 5 if len(rows) >= 60 else np.zeros(len(rows), bool)

    # Follow the regularised leader: w has a closed form in z and n, and stays 0 while |z| is within l1.
    z, n = np.zeros((1 << bits, len(names))), np.zeros((1 << bits, len(names)))
    bias = np.zeros(len(names))

    def weights(at: np.ndarray) -> np.ndarray:
        zi = z[at]
        w = (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(zi) <= l1, 0.0, w)

    scale = 100.0  # term frequencies are small; this brings the steps to the size of ordinary features
    order = np.flatnonzero(~held)
    shuffle = np.random.default_rng(7)
    for _ in range(rounds):
        for i in shuffle.permutation(order):
            at, x = rows[i]
            w = weights(at)
            error = softmax(scale * x @ w + bias)
            error[target[i]] -= 1
            g = scale * x[:, None] * error
            sigma = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - sigma * w
            n[at] += g * g
            bias -= 0.01 * error
    w = weights(np.arange(1 << bits))
    checked = np.flatnonzero(held) if held.any() else order
    logits = np.array([scale * rows[i][1] @ w[rows[i][0]] + bias for i in checked])
    losses = {}
    for t in np.geomspace(0.05, 20, 60):
        p = softmax(logits / t)[np.arange(len(checked)), target[checked]]
        losses[float(t)] = -np.log(np.maximum(p, 1e-12)).mean() + 1e-4 * abs(np.log(t))
    return LanguageModel(names, (scale * w * idf[:, None]).astype(np.float32), bias, min(losses, key=losses.get), bits)


def train_on(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """A model from a bounded sample of the rows that have a text and a language."""
    known = labelled.where(F.col(language_column).isNotNull()).select(id_column, text_column, language_column)
    sample = hashed_sample(known, id_column, text_column, TRAINING_TEXTS, TRAINING_CHARACTERS)
    return train(sample[text_column].to_pylist(), sample[language_column].to_pylist())


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text", language_column: str = "lang_pred", score_column: str = "score"
) -> DataFrame:
    """``docs`` with the predicted language of each text and its probability.

    A text that is null, empty or without letters gets ``und`` and 0. Columns of
    ``docs`` that bear the names of the two new ones are replaced.
    """
    docs = docs.drop(language_column, score_column)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column, 1 << 20):
                names, scores = shared.value.predict(part.column(text_column).to_pylist())
                columns = [*part.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, language_column, score_column])

    return docs.mapInArrow(run, with_fields(docs, f"`{language_column}` string, `{score_column}` double"))


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a known one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_on(docs.where(~held_out))
    found = identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")
