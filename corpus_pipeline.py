"""From raw documents to packed training sequences, in five stages.

Every stage but the last returns the columns of ``documents``. ``run`` stores the
result of each stage in the shared folder before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import language, near_duplicates, packing, secrets, toxicity
from keyedflow.llm.tables import stored
from keyedflow.llm.tokens import Vocabulary, byte_bpe_path

#: Texts whose language is less certain than this are left out.
MIN_LANGUAGE_SCORE = 0.4


def _apart(docs: DataFrame) -> DataFrame:
    """The text, and ``row`` with all other columns, whose names can't clash with new ones there."""
    return docs.select("text", F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("row"))


def _together(found: DataFrame, columns: list[str]) -> DataFrame:
    return found.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are close to examples labelled toxic."""
    model = toxicity.fit_on(toxicity.examples(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return _together(toxicity.score_toxicity(_apart(docs), model).where("predicted = 0"), docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents without a recognisable language; name the others' where it is missing."""
    found = language.identify_language(_apart(docs), language.train_on(docs), "text", "found", "certainty")
    kept = found.where((F.col("found") != language.UNKNOWN) & (F.col("certainty") >= MIN_LANGUAGE_SCORE))
    named = kept.withColumn("row", F.col("row").withField("lang", F.coalesce("row.lang", "found")))
    return _together(named, docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of each id. Rows
    without an id stay as they are."""
    copies = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = stored(docs.groupBy("doc_id").count().where("doc_id IS NOT NULL AND count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return packing.pack_documents(docs, Vocabulary.read(byte_bpe_path()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
