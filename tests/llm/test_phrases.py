"""Phrase mining against plain counts of the same texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from keyedflow.llm import ngrams, phrases

ODD = [None, "", " \t ", ",;!", "One", "one  two\tthree", "a.b:c", "\x00 x y Ünï Ünï", "z" * 100_000, "one two three"]


def made_up_rows() -> list[tuple]:
    draw = random.Random(4)
    gaps = [" "] * 12 + ["  ", "\t", ", ", ". ", "\n", " !"]
    texts = ["".join(draw.choice(["a", "B", "be", "é", "cé", "on"]) + draw.choice(gaps) for _ in range(draw.randrange(80))) for _ in range(120)]
    texts += ["fixed words stay together always, then not"] * 9
    return [(i, t, draw.choice(["en", "fr", None, "und"])) for i, t in enumerate(texts + ODD)] + [(None, "a b a b", "en")] * 3


def plain_counts(rows) -> tuple[dict, Counter]:
    found, totals = Counter(), Counter()
    for _, text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 6):
                found.update((lang or "und", " ".join(words[i : i + n])) for i in range(len(words) - n + 1))
    return found, totals


def plain_collocations(rows, least: int, listed: int) -> list[tuple]:
    found, totals = plain_counts(rows)
    result = []
    candidates = {k: a for k, a in found.items() if a >= least and " " in k[1]}
    for (lang, phrase), a in candidates.items():
        if any(other == lang and f" {phrase} " in f" {text} " and text != phrase and f >= a for (other, text), f in candidates.items()):
            continue
        words = phrase.split(" ")
        cuts = [(found[lang, " ".join(words[:k])], found[lang, " ".join(words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        result.append((lang, phrase, a, left, right, totals[lang], score))
    result.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranked, place = [], Counter()
    for lang, *rest in result:
        place[lang] += 1
        if place[lang] <= listed:
            ranked.append((lang, place[lang], *rest))
    return ranked


@pytest.mark.parametrize("bits", [ngrams.MEMBER_BITS, 7])
def test_collocations_match_plain_counts(spark, monkeypatch, bits):
    """A bitmap of 128 bits lets through nearly everything; the result stays the same."""
    monkeypatch.setattr(ngrams.members, "__defaults__", (bits,))
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    got = phrases.collocations(*phrases.frequent_phrases(docs, 8), 40).orderBy("lang", "rank").collect()
    expected = plain_collocations(rows, 8, 40)
    assert len(expected) > 60 and [tuple(r) for r in got] == expected


def test_equal_fingerprints_do_not_merge_words():
    words = phrases.phrase_words(pa.array(["ab cd ab", "cd xyz", None, "ab"]))
    words.hashes[:] = np.uint64(7)
    numbers = phrases.exact_words(words)
    texts = [words.data[s:e].tobytes() for s, e in zip(words.starts, words.ends, strict=True)]
    assert len(texts) == 6
    assert all(a == b for a, x in zip(texts, numbers, strict=True) for b, y in zip(texts, numbers, strict=True) if x == y)


def test_scores_beyond_64_bits_are_exact(spark):
    many = 3 * 10**12
    table = spark.createDataFrame([("en", 1, "a", many), ("en", 1, "b", many + 1), ("en", 2, "a b", many - 7)], "lang string, words int, phrase string, count long")
    total = spark.createDataFrame([("en", 9 * 10**15)], "lang string, n long")
    row = phrases.collocations(table, total).first()
    assert row["score"] == 1000 * (many - 7) * 9 * 10**15 // (many * (many + 1))


def test_no_rows_give_no_phrases(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, code string, count int")
    assert phrases.collocations(*phrases.frequent_phrases(docs)).collect() == []
