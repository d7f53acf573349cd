"""The language model against plain counts and sums over the same tokens."""

from __future__ import annotations

import json
import math
import os
import random
import re
import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyedflow.llm import language_model as lm

ODD = [None, "", "  \n", "a", "A a\x00 É", "zz " * 3000, "q" * 100_000, "never seen words here"]


def made_up_texts(seed: int, n: int) -> list[str]:
    """Words that mostly follow a fixed cycle, so that the word before tells something."""
    draw = random.Random(seed)
    words = [f"{a}{i}" for a in "aBé" for i in range(12)]
    texts = []
    for _ in range(n):
        at, text = draw.randrange(len(words)), []
        for _ in range(draw.randrange(1, 40)):
            at = (at + 1) % len(words) if draw.random() < 0.7 else draw.randrange(len(words))
            text.append(words[at])
        texts.append(" ".join(text))
    return texts


def plain_tokens(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), ""]



@pytest.mark.parametrize("share", [lm.FREQUENT_SHARE, 60])
def test_scores_match_a_plain_sum(spark, share):
    """Whether numbers are broadcast or joined makes no difference: with a share of one
    in 60, most words and pairs are joined."""
    learned, scored = made_up_texts(1, 400) + ODD[:6], made_up_texts(2, 60) + ODD
    frame = spark.createDataFrame([(t,) for t in learned], "text string").repartition(4)
    model = lm.train(frame, share)
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(scored)], "doc_id long, text string, score double").repartition(3)
    got = {r["doc_id"]: r for r in lm.score_texts(docs, model).collect()}

    words = Counter(w for t in learned for w in plain_tokens(t))
    n, v = sum(words.values()), len(words)
    assert model.train_tokens == n and len(got) == len(scored)
    for i, text in enumerate(scored):
        known = plain_tokens(text)
        base = sum(math.log10((words[w] + 0.1) / (n + 0.1 * (v + 1))) for w in known)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(known), sum(words[w] > 0 for w in known))
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9)

    # The model's own weights, in a plain sum over tokens.
    pairs = Counter(p for t in learned for k in [plain_tokens(t)] for p in zip(["", *k], k))
    leads = Counter()
    for (a, _), c in pairs.items():
        leads[a] += c
    unseen = 10 ** model.numbers[0][-1]
    seen = 1 - unseen * (v + 1)
    single = {w: seen * c / n + unseen for w, c in words.items()}
    trust = {w: model.weights[c.bit_length()] for w, c in words.items()}
    assert any(x > 0.3 for x in trust.values())
    for i, text in enumerate(scored):
        known = plain_tokens(text)
        total = 0.0
        for a, b in zip(["", *known], known):
            x = trust.get(a, 0.0)
            total += math.log10(x * pairs.get((a, b), 0) / max(1, leads[a]) + (1 - x) * single.get(b, unseen))
        assert math.isclose(got[i]["score"], total, rel_tol=1e-6, abs_tol=1e-6), text
    for a in list(words)[:5]:
        after = sum(trust[a] * pairs.get((a, b), 0) / max(1, leads[a]) + (1 - trust[a]) * single[b] for b in words)
        assert math.isclose(after + (1 - trust[a]) * unseen, 1, rel_tol=1e-6) or not leads[a]


def test_the_word_before_makes_held_out_texts_likelier(spark):
    model = lm.train(spark.createDataFrame([(t,) for t in made_up_texts(3, 600)], "text string"))
    new = spark.createDataFrame(list(enumerate(made_up_texts(4, 50))), "doc_id long, text string")
    better = lm.score_texts(new, model).agg(F.sum("score"), F.sum("base_score")).first()
    assert better[0] > 0.75 * better[1]


def test_repeated_rows_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "a"), (None, "a b"), (None, None)], "doc_id long, text string")
    got = lm.score_texts(docs, lm.train(docs)).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"], r["n_known"]) for r in got) == [(0, 1, 1), (0, 3, 3), (1, 2, 2), (1, 3, 3), (1, 3, 3)]
    assert len({r["score"] for r in got if r["n_tokens"] == 3}) == 1
    nothing = lm.train(docs.limit(0))
    assert {(r["n_known"], r["base_score"], r["score"]) for r in lm.score_texts(docs, nothing).collect()} == {(0, 0.0, 0.0)}
    assert lm.score_texts(docs.limit(0), nothing).collect() == []


def test_weights_follow_held_out_tokens():
    ratios = np.array([10.0, 0.1])
    assert lm.best_weight(ratios, np.array([90, 10]), 100) > 0.8 > 0.2 > lm.best_weight(ratios, np.array([10, 40]), 100)
    assert lm.best_weight(ratios, np.array([0, 0]), 0) == 0


def test_a_pair_seen_once_makes_its_text_likelier(spark):
    """Also if one of its words, or both, are rare."""
    # Other rare words, with followers that are the same in a second text, show that such pairs tell something.
    others = [f"x{i} y{i}{end}" for i in range(200) for end in ("", " aB0")]
    learned = made_up_texts(5, 600) + others + ["aB0 rare0", "rare1 rare2"]
    for share in (lm.FREQUENT_SHARE, 60):
        model = lm.train(spark.createDataFrame([(t,) for t in learned], "text string"), share)
        docs = spark.createDataFrame([(1, "aB0 rare0"), (2, "aB0 rare1"), (3, "rare1 rare2"), (4, "rare2 rare1")], "doc_id long, text string")
        score = {r["doc_id"]: r["score"] for r in lm.score_texts(docs, model).collect()}
        assert score[1] > score[2] and score[3] > score[4]


SHUFFLING = """
import sys
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from keyedflow.llm import language_model as lm

builder = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
log = {"enabled": "true", "dir": sys.argv[2], "compress": "false", "rolling.enabled": "false"}
for name, value in log.items():
    builder = builder.config(f"spark.eventLog.{name}", value)
spark = builder.getOrCreate()
texts = [" ".join(f"word{x}" for x in row) for row in np.random.default_rng(7).zipf(1.2, (10_000, 200)) % 50_000]
pq.write_table(pa.table({"doc_id": range(len(texts)), "text": texts}), f"{sys.argv[1]}/documents.parquet")
assert lm.document_likelihood(spark, sys.argv[1]).where("score < 0").count() == len(texts)
spark.stop()
"""


def test_shuffled_data_stay_small(tmp_path):
    """Though most pairs of words occur once, and all of them are counted and looked up."""
    data, logs = tmp_path / "data", tmp_path / "logs"
    data.mkdir()
    logs.mkdir()
    subprocess.run([sys.executable, "-c", SHUFFLING, data, logs], check=True, env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)})
    (log,) = (f for f in logs.iterdir() if not f.name.startswith("."))
    ends = [e for e in map(json.loads, log.read_text().splitlines()) if e["Event"] == "SparkListenerTaskEnd"]
    written = sum(e["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Bytes Written"] for e in ends)
    assert 0 < written < 6 * 10_000 * 200
