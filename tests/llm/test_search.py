"""Ranked search against a plain score of every pair of item and document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from keyedflow.llm import search

ODD = [None, "", " .,; ", "\x00", "ka", "KA ka\x00ka-ka", "É é ß", "ka" * 50_000, "ka " * 50_000]


def made_up_texts(seed: int, n: int, longest: int) -> list[str]:
    draw = random.Random(seed)
    words = ["ka", "Ko", "kako", "é", "éa", "ß9", "9", "中", "zu"] + [f"w{i}" for i in range(30)]
    return ["".join(draw.choice(words) + draw.choice([" ", "-", "_", "\n", "."]) for _ in range(draw.randrange(longest))) for _ in range(n)]


def terms_of(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def plain_search(docs, items, listed: int) -> list[tuple]:
    held = [(i, Counter(terms_of(t))) for i, t in docs if terms_of(t)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    result = []
    for item, text in items:
        scored = []
        for doc, c in held:
            m = 100 - 50 + (50 * sum(c.values()) * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms_of(text)) if c[t])
            if score > 0:
                scored.append((-score, doc))
        result += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:listed], 1)]
    return sorted(result)


def test_ranks_match_a_plain_search(spark):
    docs = list(enumerate(made_up_texts(1, 400, 60) + ODD + ["same w1 w2 here"] * 9))
    items = list(enumerate(made_up_texts(2, 25, 12) + [None, "", "unheard", "w1 w2"]))
    expected = plain_search(docs, items, 5)
    frames = spark.createDataFrame(docs, "doc_id long, text string").repartition(7), spark.createDataFrame(items, "item_id long, text string")
    for block_terms in (search.BLOCK_TERMS, 40):
        got = search.search(*frames, listed=5, block_terms=block_terms).collect()
        assert sorted(map(tuple, got)) == expected


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "ka", 0), (1, "ka", 0), (None, "ka", 0), (2, "zu", 0)], "doc_id long, text string, score int")
    items = spark.createDataFrame([(5, "ka", "x"), (5, "ka", "x"), (None, "ka", "x")], "item_id long, text string, term string")
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in search.search(docs, items).orderBy("rank").collect()] == [(5, 1, 1), (5, 2, 1)]
    assert search.search(docs.limit(0), items).collect() == []
    assert search.search(docs, items.limit(0)).collect() == []
