"""Landing of live topics: every record once, typed, with rejects set aside.

A topic delivers some records more than once, and a copy can come long after its
record.  Spark's keyed state has the offsets seen so far, for each topic partition and
span of time, as compressed gaps between them.  Offsets mostly follow each other, so a
record costs a small part of a byte instead of its whole id, and records are spread by
time, whatever their keys.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyedflow.functions.json_codec import CUSTOMER_COLUMNS, REJECT, decode_account, decode_customer
from keyedflow.streaming.runs import run_to_end
from keyedflow.streaming.store import BatchStore

# Records of a topic partition whose times fall into one such span share a state.
SPAN = "15 minutes"

ACCOUNT_TOPICS = ("account-details-input",)


def distinct_arrivals(stream: DataFrame, span: str = SPAN) -> DataFrame:
    """The records of a streaming DataFrame in the topic-log layout, each topic,
    partition and offset once, however late a copy comes and in whatever order.

    A copy has the time of its record, so both meet in the same span.
    """
    schema, columns = stream.schema, stream.columns

    def unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = np.cumsum(np.frombuffer(zlib.decompress(state.get[0]), np.int64)) if state.exists else np.zeros(0, np.int64)
        for rows in batches:
            offsets = rows["offset"].to_numpy()
            new = ~np.isin(offsets, seen) & ~rows["offset"].duplicated().to_numpy()
            seen = np.union1d(seen, offsets[new])
            yield rows[columns][new]
        state.update((zlib.compress(np.diff(seen, prepend=0).tobytes(), 1),))

    spans = stream.withColumn("_span", F.window("ts", span)["start"]).groupBy("topic", "partition", "_span")
    return spans.applyInPandasWithState(unseen, schema, "gaps binary", "append", GroupStateTimeout.NoTimeout)


RECORD = [
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("status", T.StringType()),
]
ACCOUNT_FIELDS = [
    T.StructField("customerId", T.StringType()),
    T.StructField("accountNumber", T.LongType()),
    T.StructField("lastBankBalance", T.DoubleType()),
    T.StructField("accountCreationTime", T.TimestampType()),
    T.StructField("accountLastUsed", T.TimestampType()),
]
PERSON_FIELDS = [T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType())]
LANDED_COLUMNS = [f.name for f in RECORD] + CUSTOMER_COLUMNS


@dataclass(frozen=True)
class LandedTopics:
    """Typed customers and accounts (tombstones included), and rejects with their raw value."""

    customers: BatchStore
    accounts: BatchStore
    quarantine: BatchStore

    def records(self) -> DataFrame:
        """Every landed record once, with its status and typed fields."""
        tables = [self.customers.read(), self.accounts.read(), self.quarantine.read().drop("value")]
        both = tables[0].unionByName(tables[1], allowMissingColumns=True).unionByName(tables[2], allowMissingColumns=True)
        return both.select(*LANDED_COLUMNS)


def land_topics(stream: DataFrame, work: str, account_topics: Sequence[str] = ACCOUNT_TOPICS) -> LandedTopics:
    """Land all records that ``stream`` has now under the folder ``work``.

    ``stream`` is any streaming DataFrame in the topic-log layout, over one or more
    topics, from files or a live source.  Records of ``account_topics`` are accounts,
    all others customers.  Started again, it goes on where it stopped.
    """
    spark = stream.sparkSession
    landed = LandedTopics(
        BatchStore(spark, f"{work}/customers", T.StructType([*RECORD, *ACCOUNT_FIELDS, *PERSON_FIELDS])),
        BatchStore(spark, f"{work}/accounts", T.StructType([*RECORD, *ACCOUNT_FIELDS])),
        BatchStore(spark, f"{work}/quarantine", T.StructType([*RECORD, T.StructField("value", T.StringType())])),
    )
    is_account = F.col("topic").isin(*account_topics)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sides = decode_customer(batch.filter(~is_account)).persist(), decode_account(batch.filter(is_account)).persist()
        try:
            for store, rows in zip((landed.customers, landed.accounts), sides, strict=True):
                store.write(rows.filter(F.col("status") != REJECT), batch_id)
            rejects = [rows.filter(F.col("status") == REJECT).select(*landed.quarantine.schema.fieldNames()) for rows in sides]
            landed.quarantine.write(rejects[0].unionByName(rejects[1]), batch_id)
        finally:
            for rows in sides:
                rows.unpersist()

    run_to_end(distinct_arrivals(stream), handle, f"{work}/checkpoint", "landing")
    return landed
