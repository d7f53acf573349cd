"""Joins of keyed streams: time-bounded (interval) joins and lookup joins.

Interval join: equal keys whose event times are at most ``within`` apart.
Joining on the key alone would send every record of a hot key to one task
and compare all its pairs there.  Instead both sides also carry a time
bucket of width ``within``; a left record at bucket ``b`` can only match
right records of buckets ``b-1``, ``b`` and ``b+1``, so the right side is
emitted once per neighbouring bucket and the equi-join runs on
``(key, bucket)``.  Each matching pair meets in exactly one bucket, and a
hot key is spread over its time range.

Lookup join: a stream enriched from a table by key.  The table is broadcast
only after its size is checked; a larger table falls back to a shuffled
join (with adaptive skew handling for hot stream keys).

As-of join: a record enriched from a table as it was at the record's time.  Both
sides are merged in time order, and the last known table row is carried forward
from segment to segment, so a hot key is spread over its time range.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.operators.ordered import SegmentPlan, last_known
from keyedflow.session import fresh_location


def _bucket(ts: Column, width_ms: int) -> Column:
    return F.floor(F.unix_millis(ts) / F.lit(width_ms)).cast("bigint")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    within_ms: int,
    key: str = "key",
    left_ts: str = "ts",
    right_ts: str = "ts",
    bucket_ms: int | None = None,
) -> DataFrame:
    """Inner join of rows with equal ``key`` whose times differ by at most
    ``within_ms`` (both ends included).

    ``bucket_ms`` (default ``within_ms``) sets the time bucket; a smaller
    bucket spreads a hot key over more join tasks at the price of emitting
    each right row into ``2 * ceil(within / bucket) + 1`` buckets.  Column
    names of the two sides must not collide except for ``key``; rename
    first.  Null keys never match.
    """
    width = bucket_ms or within_ms
    reach = -(-within_ms // width)
    l = left.filter(F.col(key).isNotNull()).withColumn("_bucket", _bucket(F.col(left_ts), width))
    rb = _bucket(F.col(right_ts), width)
    r = right.filter(F.col(key).isNotNull()).withColumn(
        "_bucket", F.explode(F.sequence(rb - F.lit(reach), rb + F.lit(reach)))
    )
    diff_us = F.abs(F.unix_micros(l[left_ts]) - F.unix_micros(r[right_ts]))
    joined = l.join(r, (l[key] == r[key]) & (l["_bucket"] == r["_bucket"]) & (diff_us <= F.lit(within_ms * 1000)))
    return joined.drop(r[key]).drop(l["_bucket"]).drop(r["_bucket"])


def stored_side(table: DataFrame) -> DataFrame:
    """Store ``table`` in the shared folder and read it back.

    The size of its files then tells Spark whether to broadcast it, whatever
    the width of its rows, and it is computed once.
    """
    path = fresh_location(table.sparkSession, "lookup")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def lookup_join(stream: DataFrame, table: DataFrame, key: str = "key") -> DataFrame:
    """Inner join of every stream row with the table row of the same key.

    Only stream rows produce output; table rows without a stream match
    produce nothing.  The table side is broadcast when it is small enough.
    """
    return stream.join(stored_side(table), on=key, how="inner")


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_order: Sequence[str],
    right_order: Sequence[str],
    joiner: Callable[[Column, Column], Sequence[Column]],
    plan: SegmentPlan,
) -> DataFrame:
    """Every left row with the latest right row of its key at or before its time.

    Both orders begin with the time column and are unique within a key; the
    last right row of equal times counts.  ``joiner`` gets the two rows as
    structs, the right one null without a match, and returns the columns of the
    result.  Null keys never match.  ``plan`` cuts the times of both sides.
    """

    def side(rows: DataFrame, number: int, order: Sequence[str]) -> DataFrame:
        row = F.struct(*rows.columns)
        place = F.struct(*order)
        return rows.select(
            F.col(key).alias("_key"),
            F.col(order[0]).alias("_time"),
            F.lit(number).alias("_side"),
            *[(value if own == number else F.lit(None)).alias(name) for own, name, value in (
                (0, "_right_place", place), (1, "_left_place", place), (0, "_right", row), (1, "_left", row)
            )],
        )

    known = right.filter(F.col(key).isNotNull() & F.col(right_order[0]).isNotNull())
    both = side(left, 1, left_order).unionByName(side(known, 0, right_order))
    order = ["_time", "_side", "_right_place", "_left_place"]
    matched = last_known(both, ["_key"], order, "_right", "_match", replace(plan, lead="_time"))
    return matched.filter("_side = 1").select(*joiner(F.col("_left"), F.col("_match")))
