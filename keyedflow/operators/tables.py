"""Tables derived from keyed logs: latest value per key, top record per
group, and materialized (named, queryable) stores.

A table is a log read as "the latest value per key": the record with the
highest position wins, and a tombstone (null value) deletes the key.
Latest-per-key is a plain aggregation (``max_by``), so map-side partial
aggregation collapses a hot key before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.session import fresh_location


def _order_struct(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def latest_by_key(
    df: DataFrame,
    key: Sequence[str] | str,
    order: Sequence[str],
    deleted: Column | None = None,
) -> DataFrame:
    """The latest row per key, in ``order``; keys whose latest row is
    ``deleted`` (a tombstone) are absent.

    Rows with a null key are skipped.  Deletes are applied only after the
    winner is chosen: dropping tombstones first would bring back an older
    value of a deleted key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rows = df
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    if deleted is not None:
        rows = rows.withColumn("_deleted", deleted)
    payload = [c for c in rows.columns if c not in keys]
    winners = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), _order_struct(order)).alias("_win")
    )
    out = winners.select(*keys, *[F.col(f"_win.{c}").alias(c) for c in payload])
    if deleted is not None:
        out = out.filter(~F.col("_deleted")).drop("_deleted")
    return out


def top_by(df: DataFrame, group: Sequence[str], rank: Sequence[Column], payload: Sequence[str]) -> DataFrame:
    """Per group, the row that comes first in ``rank`` (ascending), with its
    ``payload`` columns.  ``rank`` must be unique within a group.

    Runs as one aggregation (``min_by``) with map-side partial aggregation,
    so a hot group is reduced before the shuffle.
    """
    winners = df.groupBy(*group).agg(
        F.min_by(F.struct(*[F.col(c) for c in payload]), F.struct(*rank)).alias("_win")
    )
    return winners.select(*group, *[F.col(f"_win.{c}").alias(c) for c in payload])


def materialize(df: DataFrame, name: str, path: str | None = None, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Publish ``df`` as a named store: write it under the shared folder (or
    ``path``), register it as the temporary view ``name`` and return the
    stored table, which readers query instead of recomputing it."""
    spark = df.sparkSession
    target = path or fresh_location(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    stored = spark.read.parquet(target)
    stored.createOrReplaceTempView(name)
    return stored


def read_store(spark: SparkSession, name: str) -> DataFrame:
    """A full listing of a named store."""
    return spark.table(name)
