"""Secret scans over whole texts, with a trigram index to find the texts worth scanning.

Each rule is a regular expression. The literal text that it demands is turned into
a Boolean query over trigrams. The index posts documents under the trigrams that
any rule asks for; postings are intersected for each rule, and the expression
itself is applied to the documents that remain. A rule that demands no trigram is
applied to all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.tables import stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Of the matches, those count whose ``group`` has at least
    ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Listed in the order in which spans with the same start are given.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Formats of well-known providers.
PROVIDER_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[0-9A-Za-z-]{10,}"),
    Rule("google", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)
RULES = BASE_RULES + PROVIDER_RULES

#: Strings that a part of an expression may stand for, at most, to be told apart in a query.
_MOST_STRINGS = 32
#: Matches that are put in their places together.
_GROUP = 200

#: All of these groups must hold; a group holds if one of its sets of trigrams occurs in full.
Query = list[list[frozenset[str]]]


def trigram_query(pattern: str) -> Query:
    """What trigrams a text (in lower case) must have to match ``pattern``."""
    groups: Query = []

    def close(strings: set[str]) -> None:
        # Every third trigram and the last one cover a string; the others would seldom rule out more.
        sets = [frozenset(s[i : i + 3].lower() for i in {*range(0, len(s) - 2, 3), len(s) - 3} if i >= 0) for s in strings]
        if all(sets):  # a set that holds another one adds nothing
            groups.append(sorted((a for a in set(sets) if not any(b < a for b in sets)), key=sorted))

    def walk(items: Sequence, strings: set[str]) -> set[str]:
        """Extend the strings that may stand here; where they become unknown, those so far are demanded."""
        for kind, value in items:
            found = exact([(kind, value)])
            if found and len(found) * len(strings) <= _MOST_STRINGS:
                strings = {a + b for a, b in product(strings, found)}
                continue
            close(strings)
            strings = {""}
            if str(kind) == "SUBPATTERN":
                strings = walk(value[-1], strings)
            elif str(kind) == "MAX_REPEAT" and value[0]:
                close(walk(value[2], {""}))
                strings = {""}
        return strings

    def exact(items: Sequence) -> set[str] | None:
        """All strings that the items match, or None if they are too many."""
        strings = {""}
        for kind, value in items:
            name = str(kind)
            found: set[str] | None = None
            if name == "LITERAL":
                found = {chr(value)}
            elif name == "SUBPATTERN":
                found = exact(value[-1])
            elif name == "BRANCH":
                branches = [exact(b) for b in value[1]]
                found = set().union(*branches) if all(branches) else None
            elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
                found = {chr(c) for _, c in value}
            elif name == "MAX_REPEAT" and value[1] == 1:
                once = exact(value[2])
                found = once and (once | {""} if value[0] == 0 else once)
            if not found or len(found) * len(strings) > _MOST_STRINGS:
                return None
            strings = {a + b for a, b in product(strings, found)}
        return strings

    close(walk(_parser.parse(pattern), {""}))
    return groups


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Postings (trigram, doc_id): in which texts each of ``trigrams`` occurs, in any case."""
    text = F.lower("text")
    held = F.array_compact(F.array(*(F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams)))
    return docs.select("doc_id", text.alias("lowered")).select(F.explode(held).alias("trigram"), "doc_id")


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Documents that satisfy the query of at least one kind, with those kinds."""
    held = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))

    def all_of(trigrams: frozenset[str]) -> Column:
        return F.size(F.array_except(F.array(*map(F.lit, sorted(trigrams))), "held")) == 0

    kinds = []
    for kind, groups in queries.items():
        fits = reduce(lambda a, b: a & b, (reduce(lambda a, b: a | b, map(all_of, group)) for group in groups))
        kinds.append(F.when(fits, F.lit(kind)))
    found = held.select("doc_id", F.array_compact(F.array(*kinds)).alias("kinds"))
    return found.where(F.size("kinds") > 0)


def _in_groups(items: Column, start: Column, fold: Callable[[Column, Column], Column]) -> Column:
    """``start`` and the results of ``fold(last result, next items)`` over groups of items.
    Arrays and texts that grow by each item are copied each time, so they are kept short."""

    def run(items: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_GROUP))
        return F.aggregate(firsts, F.array(start), lambda done, first: F.array_append(done, fold(F.element_at(done, -1), F.slice(items, first, _GROUP))))

    return F.transform(F.array(items), run)[0]  # so that the items are worked out once


def _spans(rule: Rule, order: int) -> Column:
    """Places of the rule's matches in ``text``, from left to right without overlap."""
    hits = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    between = F.split("text", rule.pattern, -1)
    sized = F.zip_with(
        F.slice(between, 1, F.size(hits)), hits, lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("size"), (F.length(F.regexp_extract(hit, rule.pattern, rule.group)) >= rule.least).alias("kept"))
    )
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,kept:boolean>>").alias("spans")

    def add(done: Column, hit: Column) -> Column:
        start = done["at"] + hit["gap"]
        new = F.struct(start.alias("start"), F.lit(order).alias("rank"), (start + hit["size"]).alias("end"), F.lit(rule.kind).alias("kind"), hit["kept"].alias("kept"))
        return F.struct((start + hit["size"]).alias("at"), F.array_append(done["spans"], new).alias("spans"))

    groups = _in_groups(sized, F.struct(F.lit(0).alias("at"), none), lambda last, part: F.aggregate(part, F.struct(last["at"].alias("at"), none), add))
    found = F.flatten(F.transform(groups, lambda group: group["spans"]))
    return F.transform(F.filter(found, lambda s: s["kept"]), lambda s: s.dropFields("kept"))


def _scan(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """doc_id, text, ``row`` (all columns of ``docs`` but the text) and secrets."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    demanding = {kind: query for kind, query in queries.items() if query}
    scanned = docs.select("doc_id", "text", F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("row"))
    if demanding:
        trigrams = sorted({t for query in demanding.values() for group in query for s in group for t in s})
        found = stored(candidates(trigram_index(docs, trigrams), demanding), "candidates").withColumnRenamed("doc_id", "candidate_id")
        scanned = scanned.join(found, F.col("doc_id").eqNullSafe(F.col("candidate_id")), "left")
    else:
        scanned = scanned.withColumn("kinds", F.lit(None).cast("array<string>"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    spans = []
    for order, rule in enumerate(rules):
        worth = F.array_contains("kinds", rule.kind) if rule.kind in demanding else F.col("text").rlike(rule.pattern)
        spans.append(F.when(worth, _spans(rule, order)).otherwise(none))
    return scanned.select("text", "row", F.array_sort(F.concat(*spans)).alias("secrets"))


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` (doc_id, text and more) with ``secrets``: start, rank (place of the rule
    in the list), end (exclusive) and kind of each match, by start and rank.

    Places are counted in code points. Null and empty texts have no secrets, an empty table
    gives an empty one, and a text may have any length and number of secrets. Rows with the
    same doc_id share candidates and are scanned each by itself. A column of ``docs``
    named ``secrets`` is replaced."""
    docs = docs.drop("secrets")
    return _scan(docs, rules).select(*_columns(docs), "secrets")


def mask_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with each secret in the text replaced by its kind in brackets. Where
    secrets overlap, the first one names the whole stretch. Columns stay as they are."""

    def masked(last: Column, part: Column) -> Column:
        """The text from the end of the last group to that of the last secret in this one."""
        start, end = last["at"], F.array_max(F.transform(part, lambda s: s["end"]))
        section = F.struct(start.alias("start"), F.substring(F.col("text"), start + 1, F.greatest(end - start, F.lit(0))).alias("text"))

        def run(section: Column) -> Column:
            def add(done: Column, s: Column) -> Column:
                gap = F.substring(section["text"], done["at"] - section["start"] + 1, s["start"] - done["at"])
                text = F.when(s["start"] >= done["at"], F.concat(done["text"], gap, F.lit("["), s["kind"], F.lit("]"))).otherwise(done["text"])
                return F.struct(F.greatest(done["at"], s["end"]).alias("at"), text.alias("text"))

            return F.aggregate(part, F.struct(section["start"].alias("at"), F.lit("").alias("text")), add)

        return F.transform(F.array(section), run)[0]

    groups = _in_groups(F.col("secrets"), F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), masked)

    def joined(groups: Column) -> Column:
        rest = F.substring(F.col("text"), F.element_at(groups, -1)["at"] + 1, F.length("text"))
        return F.concat(F.array_join(F.transform(groups, lambda g: g["text"]), ""), rest)

    text = F.when(F.size("secrets") > 0, F.transform(F.array(groups), joined)[0]).otherwise(F.col("text"))
    return _scan(docs, rules).withColumn("text", text).select(*_columns(docs))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest for the base rules, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs).select("doc_id", "secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(rule.kind) for rule in BASE_RULES]
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
