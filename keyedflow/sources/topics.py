"""Reading topic logs.

A topic log row is one record as a consumer lands it::

    key STRING, value STRING, topic STRING, partition INT, offset BIGINT, ts TIMESTAMP

A record is identified by ``(partition, offset)`` within its topic.  A
redelivered record lands as an identical second row, so exact-once
processing starts by dropping those copies.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

RECORD_ID = ("partition", "offset")


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed topic log (parquet) with its declared schema."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def read_topic_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Read landed topic files as a stream, oldest file first.

    ``files_per_batch`` bounds the size of one micro-batch; ``latestFirst`` is
    off so files are consumed in arrival order, from the earliest record.
    """
    reader = (
        spark.readStream.schema(TOPIC_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("latestFirst", "false")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy parsing when the scan
    yields fewer splits than the cluster has cores (a few large, unsplittable
    files).  A large log already scans in many splits and is left as is.

    Rows are spread by their record id, so copies of a record land together
    and the later de-duplication needs no second shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    ids = [c for c in RECORD_ID if c in df.columns]
    return df.repartition(cores, *ids) if len(ids) == len(RECORD_ID) else df.repartition(cores)


def distinct_records(df: DataFrame, id_cols: Iterable[str] = RECORD_ID) -> DataFrame:
    """Drop redelivered copies: one row per record id.

    A redelivered copy is equal to its record in every column, and so is any
    deterministic projection of it; de-duplicating on all (projected)
    columns therefore keeps exactly one row per record id.  Grouping on the
    columns themselves runs as a hash aggregate with map-side combining, and
    the shuffle hash includes the record id, so hot keys cannot skew it.
    Project the columns you need first so the shuffle stays narrow.
    """
    missing = [c for c in id_cols if c not in df.columns]
    if missing:
        raise ValueError(f"record id columns {missing} must be kept to drop copies")
    return df.distinct()


def scan_topics(logs: Iterable[DataFrame]) -> DataFrame:
    """Read several topic logs as one, one row per (topic, partition, offset).

    Records of different topics never merge: the topic is part of the id.
    """
    dfs = [d.select(*TOPIC_SCHEMA.fieldNames()) for d in logs]
    union = dfs[0]
    for other in dfs[1:]:
        union = union.unionByName(other)
    return distinct_records(union, ("topic", "partition", "offset")).select(
        "topic", "partition", "offset", "key", "value", "ts"
    )


def redelivered_records(logs: Iterable[DataFrame]) -> DataFrame:
    """Record ids landed more than once, with the number of copies.

    A producer retry lands under a new offset and so is a different record;
    only true redeliveries (same topic, partition and offset) are reported.
    """
    dfs = [d.select("topic", "partition", "offset") for d in logs]
    union = dfs[0]
    for other in dfs[1:]:
        union = union.unionByName(other)
    return (
        union.groupBy("topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Map rows of Spark's Kafka source (``key``/``value`` as binary,
    ``topic``, ``partition``, ``offset``, ``timestamp``) to the topic-log
    layout used throughout keyedflow, so every job runs on a live topic too."""
    return kafka_df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("timestamp").alias("ts"),
    )


def read_kafka_topic(spark: SparkSession, servers: str, topics: str, streaming: bool = True) -> DataFrame:
    """Read Kafka topics (comma-separated) from the earliest offset as topic-log rows.

    Needs the Spark Kafka connector package on the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", "earliest")
        .load()
    )
    return kafka_records(raw)


def to_kafka_rows(df: DataFrame) -> DataFrame:
    """Shape keyed records (``key``, ``value``, optional ``partition``) for
    Spark's Kafka sink."""
    cols = [F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")]
    if "partition" in df.columns:
        cols.append(F.col("partition").cast("int").alias("partition"))
    return df.select(*cols)
