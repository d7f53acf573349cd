"""Tumbling windows, grace for late records, retention, and sessions.

Windows are epoch-aligned ``[window_start, window_end)`` buckets of event
time.  Lateness follows the per-partition *stream time* rule of keyed stream
processors: the stream time at a record is the largest event time its source
partition has shown up to and including that record (in offset order), and
a record is accepted only while ``window_end + grace > stream time``.  This
is exact and independent of how input is split into batches, unlike a
global watermark.

Stream time is a running maximum over a partition's whole history, computed
with the segmented scan of ``keyedflow.operators.ordered`` so that a topic
with few partitions still spreads over the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.functions.time import window_start_ms
from keyedflow.operators.ordered import SegmentPlan, running_max


def with_tumbling_window(df: DataFrame, ts_col: str, size_ms: int) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the window holding ``ts_col``."""
    start_ms = window_start_ms(F.col(ts_col), size_ms)
    return df.withColumn("window_start", F.timestamp_millis(start_ms)).withColumn(
        "window_end", F.timestamp_millis(start_ms + F.lit(size_ms))
    )


def with_stream_time(
    df: DataFrame,
    scope: Sequence[str],
    order: Sequence[str],
    plan: SegmentPlan,
    ts_col: str = "ts",
    out: str = "stream_time",
) -> DataFrame:
    """Add the stream time at every record: the running maximum of ``ts_col``
    within ``scope`` (usually the source partition) in ``order``."""
    return running_max(df, scope, order, ts_col, out, plan)


def _us(col: Column) -> Column:
    return F.unix_micros(col)


def on_time(
    df: DataFrame,
    scope: Sequence[str],
    order: Sequence[str],
    grace_ms: int,
    plan: SegmentPlan,
    ts_col: str = "ts",
) -> DataFrame:
    """Add ``stream_time`` and ``on_time``: whether the record's window was
    still open (``window_end + grace > stream_time``) when it arrived.

    Needs ``window_end`` (see ``with_tumbling_window``).
    """
    timed = with_stream_time(df, scope, order, plan, ts_col)
    return timed.withColumn(
        "on_time", _us(F.col("window_end")) + F.lit(grace_ms * 1000) > _us(F.col("stream_time"))
    )


def within_retention(windows: DataFrame, latest_ts: Column, retention_ms: int) -> DataFrame:
    """Windows a store still keeps: ``window_start > latest - retention``."""
    return windows.filter(_us(F.col("window_start")) > _us(latest_ts) - F.lit(retention_ms * 1000))


def sessions(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, gap_ms: int) -> DataFrame:
    """Per group, stretches of activity without a pause of more than ``gap_ms``:
    ``session_start``, ``session_end``, ``count``, and the first and last non-null
    ``value`` as ``first_value`` and ``last_value``.

    ``order`` begins with the event time and tells apart rows of the same time.  Rows
    that lie within one gap's width always share a session, so they are merged
    before the shuffle, and a group brings at most one row for each such width."""
    width = max(1, gap_ms * 1000)
    at = F.unix_micros(order[0])
    place = F.when(F.col(value).isNotNull(), F.struct(*order))
    stretches = df.groupBy(*group, F.floor(at / F.lit(width)).alias("_stretch")).agg(
        F.min(at).alias("_from"),
        F.max(at).alias("_to"),
        F.count(F.lit(1)).alias("_rows"),
        F.min_by(value, place).alias("_first"),
        F.max_by(value, place).alias("_last"),
    )
    by_time = Window.partitionBy(*group).orderBy("_from")
    begins = F.coalesce(F.col("_from") - F.lag("_to").over(by_time) > gap_ms * 1000, F.lit(True))
    numbered = stretches.withColumn("_begins", begins.cast("int")).withColumn("_session", F.sum("_begins").over(by_time))
    return numbered.groupBy(*group, "_session").agg(
        F.timestamp_micros(F.min("_from")).alias("session_start"),
        F.timestamp_micros(F.max("_to")).alias("session_end"),
        F.sum("_rows").alias("count"),
        F.min_by("_first", F.when(F.col("_first").isNotNull(), F.col("_from"))).alias("first_value"),
        F.max_by("_last", F.when(F.col("_last").isNotNull(), F.col("_from"))).alias("last_value"),
    ).drop("_session")
