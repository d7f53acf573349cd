"""Writing records out: typed copies, quarantine, text lines, keyed topics,
snapshots.

Writers are idempotent: a rerun replaces the output it owns (``overwrite``)
instead of appending a second copy, so a retried job never duplicates
records.  Streaming jobs write through ``keyedflow.streaming`` instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> str:
    """Write a DataFrame as parquet, replacing any previous run's output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_text_lines(df: DataFrame, line_col: str, path: str) -> str:
    """Write one text line per row (a text sink, such as a log)."""
    df.select(F.col(line_col).cast("string").alias("value")).write.mode("overwrite").text(path)
    return path


def write_json_lines(df: DataFrame, json_col: str, path: str) -> str:
    """Write already-serialized JSON documents, one per line."""
    return write_text_lines(df, json_col, path)


def write_keyed_topic(df: DataFrame, path: str) -> str:
    """Write keyed records (``key, value, partition``) as one folder per
    topic partition (``partition=0``, ``partition=1`` ...).

    Tasks write ranges of the partition number, so each folder gets few files
    and a large topic partition is shared by several tasks.
    """
    return write_table(df.repartitionByRange("partition", F.xxhash64(*df.columns)), path, ["partition"])
