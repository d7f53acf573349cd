"""URL filters: rules for hosts and paths, and boosted trees for all other URLs.

The pages' own text labels their URLs: pages that name an unwanted topic, such as
gambling, are to be blocked. Gradient-boosted trees learn from lexical features of
the URLs and from the shares of such pages on their host, site and suffix, and give
a verdict on the URLs that no rule fits. The words themselves are no feature: what a
host is called doesn't count, only what its pages say. A page that only mentions a
topic in passing is outweighed by the other pages of its host.

An empty table gives an empty result. Repeated rows each get a row, and very long URLs
are judged like others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.sampling import first_by_hash
from keyedflow.llm.tables import stored

#: (verdict, host followed by the beginning of the path)
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Words of gambling, adult, spam and advertising pages.
UNWANTED = (
    *("casino", "casinos", "bets", "betting", "gambling", "jackpot", "poker"),
    *("adult", "escorts", "porn", "porno", "xxx"),
    *("spam", "viagra", "cialis", "ads", "adserver", "clickbait"),
)
#: Labelled URLs used for fitting the trees at most.
TRAINING_URLS = 20_000
TREES = 20
TREE_DEPTH = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FEATURES = ["url_length", "host_length", "host_depth", "path_depth", "digit_ratio", "entropy", "parameters"]
_PLACES = ("host", "site", "suffix")
_FEATURES += [f"{place}_{kind}" for place in _PLACES for kind in ("blocked", "weight")]
#: Parts of the labelled URLs; the trees see shares without the URL's own part.
_FOLDS = 5
_UNSEEN = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<[^>]*>"
_UNWANTED_WORD = rf"(?i)(?<![\p{{L}}\p{{N}}])({'|'.join(UNWANTED)})(?![\p{{L}}\p{{N}}])"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path; both are empty for a null or a text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits the host or a parent domain and the path, and its verdict."""
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        name, _, rest = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        rule = F.when(fits, text).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def names_unwanted(html: Column) -> Column:
    """Whether the visible text of a page holds a word of UNWANTED; null without a page."""
    return F.regexp_replace(html, _UNSEEN, " ").rlike(_UNWANTED_WORD)


def _lexical(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with the features that need only the URL itself."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    counts = F.transform(F.array_distinct(F.split(url, "")), lambda c: F.length(url) - F.length(F.replace(url, c, F.lit(""))))
    entropy = F.aggregate(counts, F.lit(0.0), lambda total, n: total - F.when(n > 0, n / size * F.log2(n / size)).otherwise(0.0))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return _places(urls).withColumns(
        {
            "url_length": F.length(url),
            "host_length": F.length("host"),
            "host_depth": F.size(F.split("host", r"\.")),
            "path_depth": F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit(""))),
            "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / size,
            "entropy": entropy,
            "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))),
        }
    )


def _places(urls: DataFrame) -> DataFrame:
    """``urls`` with the last label of the host as ``suffix`` and the last two as ``site``."""
    return urls.withColumns({"suffix": F.substring_index("host", ".", -1), "site": F.substring_index("host", ".", -2)})


class UrlFilter:
    """Boosted trees and the shares of blocked URLs by host, site and suffix, both
    learned from labelled URLs."""

    def __init__(self, labelled: DataFrame):
        """``labelled`` has url, host, path and blocked (true or false; null doesn't
        count). The shares rest on all of them, the trees on at most TRAINING_URLS, in
        the order of a hash of the URL. A URL that occurs again counts once, as blocked
        if half of its rows are."""
        known = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").groupBy("url", "host", "path")
        known = known.agg((F.avg(F.col("blocked").cast("double")) >= 0.5).cast("double").alias("blocked"))
        known = stored(known.withColumn("fold", F.pmod(F.xxhash64("url", F.lit(1)), F.lit(_FOLDS))), "labelled-urls")
        sums = [F.sum("blocked").alias("blocked"), F.count("*").alias("urls")]
        self._counts = {}
        for place in _PLACES:
            folds = stored(_places(known).groupBy(place, "fold").agg(*sums), f"{place}-folds")
            total = folds.groupBy(place).agg(F.sum("blocked").alias("blocked"), F.sum("urls").alias("urls"))
            self._counts[place] = (stored(total, f"{place}-counts"), folds)
        self._share = known.agg(F.avg("blocked")).first()[0] or 0.0
        self._only = {0.0: "allow", 1.0: "block"}.get(self._share)
        if self._only is None:
            sample = stored(first_by_hash(known, "url", TRAINING_URLS), "training-urls")
            trees = GBTClassifier(labelCol="label", maxIter=TREES, maxDepth=TREE_DEPTH, seed=3)
            self._model = trees.fit(self._vectors(_lexical(sample.withColumnRenamed("blocked", "label")), held_out=True))

    def _vectors(self, urls: DataFrame, held_out: bool = False) -> DataFrame:
        """``urls`` with features; if ``held_out``, shares leave out the URLs of the same fold."""
        wider = F.lit(self._share)
        for place in reversed(_PLACES):
            total, folds = self._counts[place]
            urls = urls.join(total, place, "left")
            blocked, n = F.coalesce("blocked", F.lit(0.0)), F.coalesce("urls", F.lit(0))
            if held_out:
                urls = urls.join(folds.select(place, "fold", F.col("blocked").alias("own_blocked"), F.col("urls").alias("own_urls")), [place, "fold"], "left")
                blocked, n = blocked - F.col("own_blocked"), n - F.col("own_urls")
            # One URL like those of the wider place: a new host is judged by its site, a new site by its suffix.
            urls = urls.withColumns({f"{place}_blocked": (blocked + wider) / (n + 1), f"{place}_weight": F.log1p(n)})
            wider = F.col(f"{place}_blocked")
            urls = urls.drop("blocked", "urls", "own_blocked", "own_urls")
        return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(urls)

    def judge(self, urls: DataFrame) -> DataFrame:
        """``urls`` (url, host, path and more) with ``learned``: allow or block."""
        if self._only is not None:
            return urls.withColumn("learned", F.lit(self._only))
        judged = self._model.transform(self._vectors(_lexical(urls)))
        return judged.select(*urls.columns, F.when(F.col("prediction") == 1, "block").otherwise("allow").alias("learned"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row for each row of ``pages``: id, host, path, the rule that decides (or
    null) and the verdict. A null URL has no host, so the trees judge it as an empty one.

    URLs are labelled by the pages in ``html_column``; without any page, those that no
    rule fits are allowed."""
    host, path = split_url(F.col("url"))
    urls = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url")).withColumns({"host": host, "path": path})
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    urls = urls.withColumns({"rule": rule, "verdict": verdict})
    blocked = names_unwanted(F.col(html_column)) if html_column in pages.columns else F.lit(None).cast("boolean")
    labelled = pages.select(F.col(url_column).alias("url"), blocked.alias("blocked")).withColumns({"host": host, "path": path})
    found = UrlFilter(labelled).judge(urls)
    return found.select(F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("verdict", "learned").alias("verdict"))


def page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
