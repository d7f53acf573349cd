"""Corpus operators against plain versions of what they compute, on small invented texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from keyedflow.llm import language, lexicon, near_duplicates, packing, repetition, sampling, secrets, simhash, toxicity, urls, warc
from keyedflow.llm.sampling import hashed_sample
from keyedflow.llm.text import with_fields
from keyedflow.llm.tokens import Vocabulary, byte_bpe_path

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "é", "ß") for b in ("n", "ra", "st", "vo", "x")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def docs_of(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


ODD = [None, "", "   ", "a", "one two", "\n\n\t", "né \U0001f600 x", "z" * 200_000, "same text here", "same text here"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(byte_bpe_path())


def test_repetition_counts_match_a_plain_count():
    texts = [*ODD, prose(1, 60), f"{prose(2, 12)}\n{prose(3, 9)}\n{prose(2, 12)}\n|#|", " ".join(["go on"] * 40)]
    found = repetition.measure(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        inside = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))
        assert tuple(int(found[c][i]) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
    assert found["kept"][len(ODD)] and not found["kept"][-1]


@pytest.mark.parametrize("space", [" ", "\n", "\t", " \n"])
def test_two_million_spaces_are_encoded_like_any_text(vocabulary, space):
    reference = Tokenizer.from_file(byte_bpe_path())
    run = space * (2_000_000 // len(space))
    codec = lexicon.Codec(vocabulary, lexicon.Lexicon(lexicon.compile_lexicon({b" a": vocabulary.merger()(" a")})))
    for text in (run, f"a{run}", f"{run}<|endoftext|>{run}b", f"a b{run}c{run}\u00e9 a"):
        expected = reference.encode(text, add_special_tokens=False).ids
        assert vocabulary.encode(text) == expected
        assert np.frombuffer(codec.encode([text])[0], "<u4").tolist() == expected


def test_lexicon_round_trip_equals_the_tokenizer(vocabulary):
    reference = Tokenizer.from_file(byte_bpe_path())
    pieces = [" ", "  ", "\n", "a", "'s", "the", "é", "1", ".", "\x1c", "\xa0", "<|endoftext|>", "中", "　"]
    texts = ["".join(random.Random(i).choices(pieces, k=i % 12)) for i in range(3000)] + [t or "" for t in ODD]
    merge = vocabulary.merger()
    words = [" the", " a", " é1.", " then"]
    for known in (words, []):
        codec = lexicon.Codec(vocabulary, lexicon.Lexicon(lexicon.compile_lexicon({w.encode(): merge(w) for w in known})))
        for text, ids in zip(texts, codec.encode(texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids
            assert codec.decode(ids) == text


def test_packing_places_every_piece_without_gaps(spark, vocabulary):
    texts = [*ODD, *(prose(i, 5 + 37 * i % 900) for i in range(60))]
    rows = packing.pack_documents(docs_of(spark, texts), vocabulary).toPandas()
    assert rows.groupby("doc_id").length.sum().to_dict() == {i: len(vocabulary.encode(t or "")) + 1 for i, t in enumerate(texts)}
    rows = rows.sort_values(["sequence_id", "offset"])
    ends = rows.offset + rows.length
    assert (ends.groupby(rows.sequence_id).shift(fill_value=0) == rows.offset).all() and ends.max() <= 1024
    assert rows.sequence_id.nunique() <= 1.05 * -(-rows.length.sum() // 1024) + 1
    assert packing.pack_documents(docs_of(spark, texts).limit(0), vocabulary).count() == 0


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicates_match_all_pairs(spark, words):
    base = prose(5, 150).split()
    edited = []
    for i in range(250):  # edits of one text, some too far from it
        copy = list(base)
        for _ in range(i % 9):
            copy[random.Random(i * 31 + _).randrange(150)] = f"w{i}x{_}"
        edited.append(" ".join(copy))
    texts = [*ODD, *edited, *(prose(i, 80) for i in range(100, 120)), "SAME text here"]
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[k : k + words]) for k in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    parent = list(range(len(texts)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = top(i), top(j)
                parent[max(x, y)] = min(x, y)
    found = near_duplicates.near_duplicates(docs_of(spark, texts), words).toPandas().set_index("doc_id")
    assert found.component_id.to_dict() == {i: top(i) for i in range(len(texts))}
    assert found.n_shingles.to_dict() == {i: len(s) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicates(docs_of(spark, texts).limit(0), words).count() == 0


def test_a_document_landed_twice_is_kept_once(spark):
    rows = [(1, prose(1, 80)), (1, prose(1, 80)), (2, prose(2, 80)), (None, prose(3, 80)), (None, prose(4, 80))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, source string")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0) for r in found) == [0, 0, 1, 2]


def test_fingerprints_and_search(spark):
    texts = [*ODD, *(prose(i, 100) for i in range(30)), prose(1, 100) + " end"]
    found = simhash.fingerprints(docs_of(spark, texts), ["doc_id"]).cache()
    by_id = {r["doc_id"]: (r["high"] % 2**64, r["low"] % 2**64) for r in found.collect()}
    assert len(by_id) == len(texts) and by_id[0] == by_id[1] == by_id[2] and by_id[8] == by_id[9]
    prints = set(by_id.values())
    near = {(a, b) for a in prints for b in prints if bin(a[0] ^ b[0]).count("1") + bin(a[1] ^ b[1]).count("1") <= 6}
    pairs = simhash.near_fingerprints(found, found).collect()
    assert {((r[0] % 2**64, r[1] % 2**64), (r[2] % 2**64, r[3] % 2**64)) for r in pairs} == near


def test_next_document_wraps_around(spark):
    ids = [3, 900, 901, 70_000, 12_000_000]
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    found = {r["doc_id"]: (r["next_id"], r["next_text"]) for r in simhash.with_next_text(docs).collect()}
    assert found == {i: (n, f"t{n}") for i, n in zip(ids, [ids[-1], *ids[:-1]], strict=True)}


def test_documents_are_ordered_whatever_their_ids(spark):
    ids = [-(9 * 10**18), 9 * 10**18, *range(0, 900, 3), 6, 6]
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    found = sorted((r["doc_id"], r["next_id"], r["next_text"]) for r in simhash.with_next_text(docs).collect())
    ids.sort(reverse=True)
    assert found == sorted((i, n, f"t{n}") for i, n in zip(ids, [*ids[1:], ids[0]], strict=True))


def test_each_row_of_a_repeated_document_is_fingerprinted(spark, tmp_path):
    rows = [(1, prose(1, 20)), (2, prose(2, 20)), (2, prose(2, 20)), (2, prose(2, 20)), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = simhash.document_fingerprints(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in found) == [1, 2, 2, 2, 3]
    assert len({r["fingerprint"] for r in found}) == 3


def test_secret_spans_match_the_expressions(spark):
    # All secrets here are made up for the test.
    texts = [*ODD, "x password = 'abcdef12' é token: ab secret=token : abcdefgh", "AKIA" + "A1" * 8 + " AKIASHORT " + "0af" * 9, "ghp_" + "a" * 36]
    found = {r["doc_id"]: [(s["start"], s["end"], s["kind"]) for s in r["secrets"]] for r in secrets.find_secrets(docs_of(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        expected = []
        for rank, rule in enumerate(secrets.RULES):
            expected += [(m.start(), rank, m.end(), rule.kind) for m in re.finditer(rule.pattern, text or "") if len(m[rule.group]) >= rule.least]
        assert found[i] == [(a, b, kind) for a, _, b, kind in sorted(expected)]
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(docs_of(spark, texts)).collect()}
    assert masked[10].startswith("x [assign]' é token: ab secret=token") and masked[0] is None


def test_thousands_of_secrets_in_one_text(spark):
    # The digests are made up for the test.
    text = "é " + " ".join(hashlib.md5(str(i).encode()).hexdigest() for i in range(20_000)) + " end"
    docs = spark.createDataFrame([(1, text, "a", 7), (1, "none", "b", None)], "doc_id long, text string, kinds string, secrets int")
    found = {r["kinds"]: [(s["start"], s["end"]) for s in r["secrets"]] for r in secrets.find_secrets(docs).collect()}
    assert found == {"a": [m.span() for m in re.finditer("[0-9a-f]{24,}", text)], "b": []}
    masked = secrets.mask_secrets(docs)
    assert masked.columns == docs.columns
    assert {tuple(r) for r in masked.collect()} == {(1, re.sub("[0-9a-f]{24,}", "[hex]", text), "a", 7), (1, "none", "b", None)}


def test_overlapping_secrets_are_masked_once(spark):
    # The secrets are made up for the test.
    pieces = [f"token={i:032x} x AKIA{'A' * 16} " for i in range(300)]
    found = secrets.mask_secrets(docs_of(spark, ["".join(pieces)])).first()["text"]
    assert found == "[assign] x [access] " * 300


def test_stages_keep_columns_whatever_their_names(spark):
    names = ["score", "predicted", "evidence", "found", "certainty", "secrets", "kinds", "row"]
    rows = [(i, prose(i, 30), "aa", 9, *(f"{n}{i}" for n in names)) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    model = toxicity.fit([], [], [])
    scored = corpus_pipeline._together(toxicity.score_toxicity(corpus_pipeline._apart(docs), model), docs.columns)
    assert sorted(map(tuple, scored.collect())) == rows
    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert known.columns == docs.columns and sorted(map(tuple, known.collect())) == rows
    assert sorted(map(tuple, secrets.mask_secrets(docs).collect())) == rows


def test_frequent_words_are_those_of_a_plain_count(spark):
    texts = [prose(i, 50) + f" w{i % 40} w{i % 7}" for i in range(60)]
    counts = Counter(w for t in texts for w in t.split(" ")[1:])
    ranked = [f" {w}" for w, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0].encode()))]
    for limit in (5, 33, 10_000):
        assert lexicon.frequent_words(docs_of(spark, texts), limit=limit) == ranked[:limit]
    assert lexicon.frequent_words(docs_of(spark, texts).limit(0)) == []


def test_a_very_long_text_costs_one_example(spark):
    first = spark.range(50).orderBy(F.xxhash64("id")).first()[0]
    docs = docs_of(spark, ["x" * 10_000 if i == first else "short" for i in range(50)])
    found = hashed_sample(docs, "doc_id", "text", 40, 1000)
    assert found.num_rows == 39 and set(found["text"].to_pylist()) == {"short"}


def test_languages_are_told_apart():
    syllables = {"aa": ("ka", "lo", "mi"), "bb": ("ße", "tü", "wr")}
    texts = [(" ".join("".join(random.Random(i * 7 + k).choices(syllables[name], k=3)) for k in range(30)), name) for i in range(90) for name in syllables]
    model = language.train([t for t, _ in texts[:120]], [name for _, name in texts[:120]])
    names, scores = model.predict([t for t, _ in texts[120:]])
    assert names == [name for _, name in texts[120:]] and (scores > 0.5).all()
    assert model.predict([None, "", "12 !"])[0] == ["und"] * 3
    assert language.train([], []).predict(["a"])[0] == ["und"]


def test_toxic_examples_raise_the_score(spark):
    texts = [prose(i, 40) + (" qqword zzword" if i % 4 == 0 else "") for i in range(200)]  # invented marks of the label
    model = toxicity.fit(list(range(200)), texts, [int(i % 4 == 0) for i in range(200)])
    (marked, _), (plain, _), missing, empty = model.score([prose(900, 40) + " zzword", prose(901, 40), None, ""])
    assert marked >= toxicity.REJECT_AT > 0.1 > plain
    assert missing == empty == (model.base, [])
    scored = toxicity.score_toxicity(docs_of(spark, ODD), model)
    assert scored.count() == len(ODD) and scored.where("predicted = 1").count() == 0
    assert toxicity.fit([], [], []).score(["a"])[0][1] == []


def test_toxicity_scores_keep_the_mix_of_the_table(spark, monkeypatch):
    rows = [(i, prose(i, 20), int(i % 10 == 0)) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    monkeypatch.setattr(toxicity, "EXAMPLES", 50)
    model = toxicity.fit_on(toxicity.examples(docs.drop("toxic"), docs.drop("text")))
    assert 0.05 < model.score([""])[0][0] < 0.2
    assert 0.05 < toxicity.fit_on(docs).score([""])[0][0] < 0.2


def test_few_examples_are_enough_for_toxic_words():
    texts = [prose(i, 40) + (" qqword" if i % 10 == 0 else "") for i in range(50)]  # an invented mark of the label
    model = toxicity.fit(list(range(50)), texts, [int(i % 10 == 0) for i in range(50)])
    marked, plain = model.score([prose(900, 40) + " qqword", prose(901, 40)])
    assert marked[0] >= toxicity.REJECT_AT > plain[0]


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(2)
    vectors = [toxicity._unit({int(t): float(w) for t, w in zip(rng.choice(30, 4, False), rng.random(4) + 0.1, strict=True)}) for _ in range(400)]
    index = toxicity.BlockMaxIndex(vectors, 30)
    for k, (query, near) in enumerate(zip(vectors[:50], index.nearest(vectors[:50], 7, np.arange(50)), strict=True)):
        scores = [(-round(sum(w * v.get(t, 0) for t, w in query.items()), 9), i) for i, v in enumerate(vectors) if i != k]
        assert [i for i, _ in near] == [i for s, i in sorted(scores)[:7] if s < 0]


def test_most_blocks_of_examples_are_passed_over(monkeypatch):
    rng = np.random.default_rng(5)
    vectors = []
    for i in range(6400):
        theme = i % 100 * 10  # examples of one theme share their terms; one term is common to all
        vectors.append(toxicity._unit({0: 0.3, **{int(theme + 1 + t): float(w) for t, w in zip(rng.choice(9, 4, False), rng.random(4) + 0.5, strict=True)}}))
    index = toxicity.BlockMaxIndex(vectors, 1001)
    read = []
    compare = index.similarities
    monkeypatch.setattr(index, "similarities", lambda terms, weights, blocks: read.extend(blocks) or compare(terms, weights, blocks))
    index.nearest(vectors[:1], 7)
    assert 0 < len(read) < 20 and index.n_blocks == 100


def test_url_rules_and_learned_verdicts(spark):
    links = [None, "no host", "http://A.Example.NET/en/x", "http://b.example.net/de/", "https://example.com/de/1", "http://notnet/", "ftp://x.org/fr/?a#b", "http://x.net"]
    pages = spark.createDataFrame(list(enumerate(links)), "page_id long, url string")
    found = {r["page_id"]: r for r in urls.filter_urls(pages).collect()}
    assert [found[i]["rule"] for i in range(8)] == [None, None, "example.net/en/", "net/", "example.com/de/", None, "org/fr/", None]
    assert (found[2]["host"], found[2]["path"], found[0]["host"]) == ("a.example.net", "/en/x", "")
    assert all(r["verdict"] in ("allow", "block") for r in found.values())


def test_learned_verdicts_follow_the_pages_and_not_the_suffix(spark):
    # Hosts and pages are made up for the test. Every fourth page is missing, so its URL is held out.
    hosts = [f"{name}.example.{suffix}" for suffix in ("com", "org") for name in ("casino-one", "news", "garden", "books", "maps")]
    rows = [(i, f"http://{hosts[i % 10]}/en/{i}", None if i % 4 == 0 else f"<p class='ads'>{prose(i, 20)}</p>{hosts[i % 10]}") for i in range(400)]
    found = urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).where("rule IS NULL").collect()
    assert len(found) == 400
    assert all(r["verdict"] == ("block" if "casino" in r["host"] else "allow") for r in found)


def test_words_of_a_url_do_not_decide(spark):
    # Made-up hosts: the pages of one that is named after a casino are clean, those of a plain one are not.
    rows = [(i, f"http://{('casino', 'garden')[i % 2]}.example.com/{i + 100}", f"<p>{prose(i, 20)} {('', 'poker')[i % 2]}</p>") for i in range(200)]
    found = urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r["verdict"] == ("block" if "garden" in r["host"] else "allow") for r in found)


def test_hosts_without_pages_are_judged_by_their_site(spark):
    # Made-up hosts: one in ten is to be blocked, and those from 40 on have no page.
    rows = [(i, f"http://h{i % 50 + 10}.example.com/{i + 1000}", None if i % 50 >= 40 else "<p>poker</p>" if i % 10 == 0 else "<p>news</p>") for i in range(1000)]
    found = urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).where("page_id % 50 >= 40").collect()
    assert len(found) == 200 and all(r["verdict"] == "allow" for r in found)


def test_first_rows_by_hash_are_those_of_the_whole_table(spark):
    rows = spark.range(5000).select(F.col("id").cast("string").alias("url"))
    whole = rows.orderBy(F.xxhash64("url"), "url").limit(100).collect()
    assert sampling.first_by_hash(rows, "url", 100).collect() == whole
    assert sampling.first_by_hash(rows.limit(0), "url", 100).count() == 0


def test_hosts_count_beyond_the_training_urls(spark, monkeypatch):
    # Hosts and pages are made up for the test; most hosts have no URL among those used for training.
    monkeypatch.setattr(urls, "TRAINING_URLS", 40)
    rows = [(i, f"http://h{i % 60 + 10}.example.com/{i + 1000}", "<p>poker</p>" if i % 60 % 2 else "<p>news</p>") for i in range(600)]
    found = urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r["verdict"] == ("block" if r["page_id"] % 60 % 2 else "allow") for r in found)


def test_archives_hold_each_payload_once(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\n" * 100
    pages = [(1, "http://a/", long), (2, None, long), (5, "http://b/ c", long), (3, "u", "short"), (4, "u", "short"), (6, "u", None)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archives"))
    records = warc.read_archives(spark, str(tmp_path / "archives"))
    assert {r["page_id"]: r["html"] for r in records.collect()} == {1: None, 2: None, 5: long, 3: "short", 4: "short", 6: ""}
    found = {r["page_id"]: tuple(r)[1:] for r in warc.payload_headers(records).collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        kind = ("revisit", 5) if page in (1, 2) else ("response", None)
        assert found[page] == (len(data), hashlib.sha1(data).hexdigest(), *kind)


def test_pages_archived_twice_keep_their_number(spark, tmp_path):
    long, other = "a" * 1200, "b" * 1200
    pages = [(1, "u", long), (1, "u", long), (9, "u", long), (9, "u", long), (9, "u", other)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archives"))
    found = warc.payload_headers(warc.read_archives(spark, str(tmp_path / "archives"))).collect()
    digests = {t: hashlib.sha1(t.encode()).hexdigest() for t in (long, other)}
    assert sorted((r["page_id"], r["payload_digest"]) for r in found) == sorted((p, digests[t]) for p, _, t in pages)


def test_added_fields_follow_the_table(spark):
    assert with_fields(docs_of(spark, ["a"]), "score double").names == ["doc_id", "text", "source", "score"]
