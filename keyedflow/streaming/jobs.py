"""Continuous versions of the keyed jobs, on Structured Streaming.

Every job reads a topic as a stream from its earliest record, drops
redelivered copies with streaming de-duplication on the record id, and
hands each micro-batch to the same batch operators the batch jobs use
(``foreachBatch``).  State that must survive across batches (fold states,
per-partition stream times, counts, snapshots) lives in ``BatchStore``s
next to the query's checkpoint, written under the batch id, so a replayed
batch overwrites its own output and a restart resumes from the checkpoint
without loss or duplicates.

Order: a stream time carried across batches assumes that each source
partition is read in offset order, which a log source guarantees (and the
file source does when files are landed in offset order).  Partitions may
advance at different speeds; folds and joins give the same results then.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.functions.json_codec import CUSTOMER_COLUMNS, OK, REJECT, TOMBSTONE, decode_account, decode_customer
from keyedflow.functions.keys import upper_key
from keyedflow.operators.joins import interval_join, stored_side
from keyedflow.operators.ordered import SEG, SegmentPlan, combine_segments, continue_fold, running_max, segment_folds
from keyedflow.operators.tables import latest_by_key
from keyedflow.operators.transforms import fan_out_case, keep_adults, route
from keyedflow.operators.windows import with_tumbling_window
from keyedflow.plans.joins import JOIN_RETENTION_MS, JOIN_WINDOW_MS
from keyedflow.plans.windowed import fetch_windows
from keyedflow.sources.topics import read_topic_stream
from keyedflow.streaming.landing import distinct_arrivals
from keyedflow.streaming.runs import run_to_end
from keyedflow.streaming.store import BatchStore

MOVEMENTS = ["previousBalance", "amountWithdrawn", "amountDeposited"]
ARRIVAL = ["offset", "partition"]


# Batches between snapshots of a store's view (latest state per key, or
# totals), so continuing a state never rereads the whole history.
CONSOLIDATE_EVERY = 16

# Offsets in one segment of a continued fold.
FOLD_OFFSETS = 1_000_000


def topic_stream(spark: SparkSession, folder: str, topic: str, files_per_batch: int = 1) -> DataFrame:
    """The landed files of ``topic`` (``<topic>*.parquet`` in ``folder``) as
    a stream, oldest first, without redelivered copies.

    A copy landing in a later batch is still dropped, and a record that lands
    late is never taken for one.
    """
    return distinct_arrivals(read_topic_stream(spark, folder, f"{topic}*.parquet", files_per_batch))


def _struct(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in columns])


CUSTOMER_RECORD_SCHEMA = _struct(
    [
        ("key", T.StringType()),
        ("partition", T.IntegerType()),
        ("offset", T.LongType()),
        ("ts", T.TimestampType()),
        ("customerId", T.StringType()),
        ("name", T.StringType()),
        ("age", T.IntegerType()),
        ("accountNumber", T.LongType()),
        ("lastBankBalance", T.DoubleType()),
        ("accountCreationTime", T.TimestampType()),
        ("accountLastUsed", T.TimestampType()),
    ]
)
RAW_SCHEMA = _struct(
    [
        ("key", T.StringType()),
        ("value", T.StringType()),
        ("partition", T.IntegerType()),
        ("offset", T.LongType()),
        ("ts", T.TimestampType()),
    ]
)


# ---------------------------------------------------------------- copies


def copy_topic_stream(spark: SparkSession, source: str, work: str, files_per_batch: int = 1) -> tuple[BatchStore, BatchStore]:
    """Continuously copy the customer topic as typed records (ok and
    tombstones) and quarantine rejected payloads."""
    copies = BatchStore(spark, f"{work}/copy", CUSTOMER_RECORD_SCHEMA)
    rejects = BatchStore(spark, f"{work}/quarantine", RAW_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_customer(batch)
        copies.write(decoded.filter(F.col("status").isin(OK, TOMBSTONE)), batch_id)
        rejects.write(decoded.filter(F.col("status") == F.lit(REJECT)), batch_id)

    run_to_end(topic_stream(spark, source, "customer_input", files_per_batch), handle, f"{work}/checkpoint", "copy")
    return copies, rejects


ROUTED_SCHEMA = _struct([("out_topic", T.StringType())] + [(f.name, f.dataType) for f in RAW_SCHEMA.fields])


def route_topic_stream(spark: SparkSession, source: str, work: str, files_per_batch: int = 1) -> BatchStore:
    """Continuously route keyed customer records to their branch topic; each
    batch writes one folder per output topic (``out_topic=k-output`` ...)."""
    routed = BatchStore(spark, f"{work}/routed", ROUTED_SCHEMA, partition_by=["out_topic"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed.write(route(batch), batch_id)

    run_to_end(topic_stream(spark, source, "customer_input", files_per_batch), handle, f"{work}/checkpoint", "route")
    return routed


# ---------------------------------------------------------------- tables


CHANGE_SCHEMA = _struct([*[(f.name, f.dataType) for f in CUSTOMER_RECORD_SCHEMA.fields], ("deleted", T.BooleanType())])


def latest_table_stream(spark: SparkSession, source: str, work: str, files_per_batch: int = 1) -> BatchStore:
    """Continuously keep the latest live customer value per key.

    Each batch emits its upserts and deletes (tombstones, ``deleted``) to
    the compacted output; the view ``latest_live`` converges to one live
    record per key whatever the batch split.
    """
    changes = BatchStore(spark, f"{work}/changes", CHANGE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_customer(batch).filter(F.col("key").isNotNull() & (F.col("status") != F.lit(REJECT)))
        flagged = decoded.withColumn("deleted", F.col("status") == F.lit(TOMBSTONE))
        changes.write(latest_by_key(flagged.select(*CHANGE_SCHEMA.fieldNames()), "key", ARRIVAL), batch_id)

    run_to_end(topic_stream(spark, source, "customer_input", files_per_batch), handle, f"{work}/checkpoint", "latest")
    return changes


def latest_live(changes: BatchStore) -> DataFrame:
    """Live rows of a change store: latest per key by arrival, deletes removed."""
    rows = changes.read().drop("batch_id")
    latest = latest_by_key(rows, "key", ARRIVAL)
    return latest.filter(~F.col("deleted")).drop("deleted")


SNAPSHOT_SCHEMA = _struct([*[(f.name, f.dataType) for f in RAW_SCHEMA.fields], ("deleted", T.BooleanType())])


@dataclass(frozen=True)
class CompactedLog:
    """A compacted log kept as periodic snapshots plus the changes since."""

    snapshots: BatchStore
    changes: BatchStore


def _merged(log: CompactedLog, upto: int) -> DataFrame:
    """Latest row per key (tombstones included) over the newest snapshot
    taken at or before batch ``upto`` and the changes after it."""
    taken = [b for b in log.snapshots.committed(before=upto + 1)]
    base_id = taken[-1] if taken else -1
    rows = log.changes.read(before=upto + 1).filter(F.col("batch_id") > F.lit(base_id)).drop("batch_id")
    if taken:
        base = log.snapshots.read(before=upto + 1).filter(F.col("batch_id") == F.lit(base_id)).drop("batch_id")
        rows = base.unionByName(rows)
    return latest_by_key(rows, "key", ARRIVAL)


def compact_stream(
    spark: SparkSession,
    source: str,
    work: str,
    topic: str = "customer_intermediate",
    files_per_batch: int = 1,
    snapshot_every: int = 8,
) -> CompactedLog:
    """Continuously maintain the compacted snapshot of a staged log.

    Every batch writes its own changes (latest record per key, tombstones
    flagged ``deleted``); every ``snapshot_every`` batches a compaction
    writes a new snapshot folder from the previous snapshot and the changes
    since, never over the snapshot it reads.  Tombstones stay in snapshots so
    an older record arriving later cannot revive a key.
    """
    log = CompactedLog(
        BatchStore(spark, f"{work}/snapshots", SNAPSHOT_SCHEMA), BatchStore(spark, f"{work}/changes", SNAPSHOT_SCHEMA)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_customer(batch).filter(F.col("key").isNotNull() & (F.col("status") != F.lit(REJECT)))
        fresh = decoded.withColumn("deleted", F.col("status") == F.lit(TOMBSTONE)).select(*SNAPSHOT_SCHEMA.fieldNames())
        log.changes.write(latest_by_key(fresh, "key", ARRIVAL), batch_id)
        if (batch_id + 1) % snapshot_every == 0:
            log.snapshots.write(_merged(log, batch_id), batch_id)

    run_to_end(topic_stream(spark, source, topic, files_per_batch), handle, f"{work}/checkpoint", "compact")
    return log


def current_snapshot(log: CompactedLog) -> DataFrame:
    """The compacted log as of the last committed batch: live rows only."""
    done = log.changes.committed()
    if not done:
        return log.changes.read().drop("batch_id", "deleted")
    return _merged(log, done[-1]).filter(~F.col("deleted")).drop("deleted")


# ---------------------------------------------------------------- counts and folds


COUNT_SCHEMA = _struct([("key", T.StringType()), ("count", T.LongType())])


def count_store_stream(spark: SparkSession, source: str, work: str, files_per_batch: int = 1) -> BatchStore:
    """Continuously count eligible fanned records per key.

    Each batch writes its count deltas; the listing is their sum over
    committed batches, so readers only ever see whole batches.
    """
    deltas = BatchStore(
        spark, f"{work}/counts", COUNT_SCHEMA, view=("totals", ["key"], "count"), consolidate_every=CONSOLIDATE_EVERY
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = decode_customer(batch).filter(F.col("key").isNotNull() & (F.col("status") == F.lit(OK)))
        fanned = rows.transform(keep_adults).transform(fan_out_case)
        deltas.write(fanned.groupBy("key").agg(F.count(F.lit(1)).alias("count")), batch_id)

    run_to_end(topic_stream(spark, source, "customer_input", files_per_batch), handle, f"{work}/checkpoint", "counts")
    return deltas


class MovementFold:
    """Movements per group, exact however records are split into batches.

    A group mixes source partitions, so a batch can bring records that belong
    before earlier ones.  Balances are therefore stored with their place in
    the log.  A batch folds only those segments (ranges of offsets) of a group
    again that it adds to, and combines them with the stored folds of the
    group's other segments.  ``movements`` holds the resulting state of every
    group that a batch touched.
    """

    def __init__(self, spark: SparkSession, work: str, group: list[tuple[str, T.DataType]]):
        self.group = [name for name, _ in group]
        self.plan = SegmentPlan("offset", 0, FOLD_OFFSETS, segments=2)
        place = [("partition", T.IntegerType()), ("offset", T.LongType()), ("lastBankBalance", T.DoubleType())]
        folds = [(name, T.DoubleType()) for name in ("_first", "_last", "_dep_in", "_wd_in")]
        self.balances = BatchStore(spark, f"{work}/balances", _struct([*group, *place]))
        self.segments = BatchStore(
            spark,
            f"{work}/segments",
            _struct([*group, (SEG, T.LongType()), *folds]),
            view=("latest", [*self.group, SEG]),
            consolidate_every=CONSOLIDATE_EVERY,
        )
        self.movements = BatchStore(
            spark,
            f"{work}/movements",
            _struct([*group, *[(m, T.DoubleType()) for m in MOVEMENTS]]),
            view=("latest", self.group),
            consolidate_every=CONSOLIDATE_EVERY,
        )

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Fold the balances of one batch into the movements."""
        self.balances.write(rows, batch_id)
        new = self.plan.assign(self.balances.read(after=batch_id - 1, before=batch_id + 1))
        touched = new.select(*self.group, SEG).distinct()
        low, high = new.agg(F.min(SEG), F.max(SEG)).first()
        start, end = (low or 0) * FOLD_OFFSETS, ((high or 0) + 1) * FOLD_OFFSETS
        landed = self.balances.read(before=batch_id + 1).filter((F.col("offset") >= start) & (F.col("offset") < end))
        again = self.plan.assign(landed).join(touched, on=[*self.group, SEG], how="left_semi")
        self.segments.write(segment_folds(again, self.group, ARRIVAL, "lastBankBalance", self.plan), batch_id)

        folds = self.segments.latest([*self.group, SEG], before=batch_id + 1)
        folds = folds.join(touched.select(*self.group).distinct(), on=self.group, how="left_semi")
        zero = F.lit(0.0)
        self.movements.write(continue_fold(combine_segments(folds, self.group), zero, zero, zero), batch_id)


def balance_store_stream(spark: SparkSession, source: str, work: str, files_per_batch: int = 1) -> BatchStore:
    """Continuously maintain deposits and withdrawals per eligible fanned key.

    After each batch the changed keys' states are upserted under the batch
    id; ``store.latest(["key"])`` is the named view of the table.
    """
    fold = MovementFold(spark, work, [("key", T.StringType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = decode_customer(batch).filter(F.col("key").isNotNull() & (F.col("status") == F.lit(OK)))
        fanned = rows.transform(keep_adults).filter(F.col("lastBankBalance").isNotNull()).transform(fan_out_case)
        fold.add(fanned, batch_id)

    run_to_end(topic_stream(spark, source, "customer_input", files_per_batch), handle, f"{work}/checkpoint", "movements")
    return fold.movements


# ---------------------------------------------------------------- windows


STREAM_TIME_SCHEMA = _struct([("partition", T.IntegerType()), ("stream_time", T.TimestampType())])
WINDOW_INSTANT = ["key", "window_start", "window_end", "ts"]


def _stream_times(spark: SparkSession, work: str) -> BatchStore:
    """Per source partition, the stream time after each batch (it never
    decreases, so the latest row is the maximum)."""
    return BatchStore(
        spark,
        f"{work}/stream_times",
        STREAM_TIME_SCHEMA,
        view=("latest", ["partition"]),
        consolidate_every=CONSOLIDATE_EVERY,
    )


def _with_stream_time(rows: DataFrame, times: BatchStore, batch_id: int) -> DataFrame:
    """Add ``stream_time`` at every row of this batch, continuing each source
    partition's stream time from the previous batches; record the new ones."""
    timed = running_max(rows, ["partition"], ["offset"], "ts", "_batch_time", SegmentPlan.of(rows, "offset"))
    before = times.latest(["partition"], before=batch_id).withColumnRenamed("stream_time", "_before")
    timed = timed.join(before, on="partition", how="left").withColumn(
        "stream_time", F.greatest(F.col("_batch_time"), F.col("_before"))
    )
    times.write(timed.groupBy("partition").agg(F.max("stream_time").alias("stream_time")), batch_id)
    return timed.drop("_batch_time", "_before")


def _accepted(rows: DataFrame, times: BatchStore, batch_id: int, window_ms: int, grace_ms: int) -> DataFrame:
    """Rows of this batch, with their window, that the grace rule accepts."""
    timed = _with_stream_time(with_tumbling_window(rows, "ts", window_ms), times, batch_id)
    keep = F.unix_micros(F.col("window_end")) + F.lit(grace_ms * 1000) > F.unix_micros(F.col("stream_time"))
    return timed.filter(keep).drop("stream_time")


WINDOW_COUNT_SCHEMA = _struct(
    [("key", T.StringType()), ("window_start", T.TimestampType()), ("window_end", T.TimestampType()), ("ts", T.TimestampType()), ("count", T.LongType())]
)


def windowed_count_stream(
    spark: SparkSession, source: str, work: str, window_ms: int, grace_ms: int, files_per_batch: int = 1
) -> BatchStore:
    """Continuously count eligible fanned records per key and window, with
    the exact per-partition grace rule.

    Deltas are stored per (key, window, event time), so the store can also
    answer what it held at any moment.  Only per-partition stream times are
    carried as state, and windows never wait in memory for closing.
    """
    counts = BatchStore(
        spark,
        f"{work}/window_counts",
        WINDOW_COUNT_SCHEMA,
        view=("totals", WINDOW_INSTANT, "count"),
        consolidate_every=CONSOLIDATE_EVERY,
    )
    times = _stream_times(spark, work)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = decode_customer(batch).filter(F.col("key").isNotNull() & (F.col("status") == F.lit(OK)))
        eligible = rows.transform(keep_adults).select("key", "partition", "offset", "ts")
        accepted = _accepted(eligible, times, batch_id, window_ms, grace_ms).transform(fan_out_case)
        counts.write(
            accepted.groupBy("key", "window_start", "window_end", "ts").agg(F.count(F.lit(1)).alias("count")), batch_id
        )

    run_to_end(topic_stream(spark, source, "customer_input", files_per_batch), handle, f"{work}/checkpoint", "windows")
    return counts


def window_totals(counts: BatchStore) -> DataFrame:
    """Per key and window, the count over all committed batches."""
    per_instant = counts.totals(WINDOW_INSTANT, "count")
    return per_instant.groupBy("key", "window_start", "window_end").agg(F.sum("count").cast("bigint").alias("count"))


def windowed_movements_stream(
    spark: SparkSession, source: str, work: str, window_ms: int, grace_ms: int, files_per_batch: int = 1
) -> BatchStore:
    """Continuously fold deposits and withdrawals per eligible fanned key and window."""
    window = [("key", T.StringType()), ("window_start", T.TimestampType()), ("window_end", T.TimestampType())]
    fold = MovementFold(spark, work, window)
    times = _stream_times(spark, work)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = decode_customer(batch).filter(F.col("key").isNotNull() & (F.col("status") == F.lit(OK)))
        eligible = (
            rows.transform(keep_adults)
            .filter(F.col("lastBankBalance").isNotNull())
            .select("key", "partition", "offset", "ts", "lastBankBalance")
        )
        fold.add(_accepted(eligible, times, batch_id, window_ms, grace_ms).transform(fan_out_case), batch_id)

    run_to_end(topic_stream(spark, source, "customer_input", files_per_batch), handle, f"{work}/checkpoint", "window-folds")
    return fold.movements


# ---------------------------------------------------------------- joins


JOIN_SCHEMA = _struct(
    [
        ("key", T.StringType()),
        ("partition", T.IntegerType()),
        ("offset", T.LongType()),
        ("account_partition", T.IntegerType()),
        ("account_offset", T.LongType()),
        ("ts", T.TimestampType()),
        ("customerId", T.StringType()),
        ("name", T.StringType()),
        ("age", T.IntegerType()),
        ("accountNumber", T.LongType()),
        ("lastBankBalance", T.DoubleType()),
        ("accountCreationTime", T.TimestampType()),
        ("accountLastUsed", T.TimestampType()),
    ]
)


CUSTOMER_SIDE = ["key", "partition", "offset", "customer_ts", "customerId", "name", "age"]
ACCOUNT_SIDE = [
    "key",
    "account_partition",
    "account_offset",
    "account_ts",
    "accountNumber",
    "lastBankBalance",
    "accountCreationTime",
    "accountLastUsed",
]
_JOIN_TYPES = {f.name: f.dataType for f in JOIN_SCHEMA.fields} | {"customer_ts": T.TimestampType(), "account_ts": T.TimestampType()}


class _JoinSide:
    """One input of a continuous join: its accepted records so far, and the
    stream times that decide which records come too late."""

    def __init__(self, spark: SparkSession, work: str, columns: list[str], prefix: str, ts: str, retention_ms: int):
        self.rows = BatchStore(spark, f"{work}/rows", _struct([(c, _JOIN_TYPES[c]) for c in columns]))
        self.times = _stream_times(spark, work)
        self.prefix, self.ts, self.retention_ms = prefix, ts, retention_ms

    def add(self, decoded: DataFrame, batch_id: int) -> DataFrame:
        """Store the records of this batch that aren't expired, and return them."""
        rows = decoded.filter(F.col("key").isNotNull() & (F.col("status") == F.lit(OK)))
        timed = _with_stream_time(rows, self.times, batch_id)
        open_ = F.unix_micros(F.col("ts")) >= F.unix_micros(F.col("stream_time")) - F.lit(self.retention_ms * 1000)
        names = {"partition": f"{self.prefix}partition", "offset": f"{self.prefix}offset", "ts": self.ts}
        self.rows.write(timed.filter(open_).withColumnsRenamed(names), batch_id)
        return self.rows.read(after=batch_id - 1, before=batch_id + 1).drop("batch_id")

    def near(self, others: DataFrame, other_ts: str, within_ms: int, before: int) -> DataFrame:
        """Stored records of batches before ``before`` whose times can match ``others``."""
        time = F.unix_micros(F.col(other_ts))
        low, high = others.agg(F.min(time) - F.lit(within_ms * 1000), F.max(time) + F.lit(within_ms * 1000)).first()
        low, high = (F.timestamp_micros(F.lit(t).cast("long")) for t in (low, high))
        return self.rows.read(before=before).drop("batch_id").filter(F.col(self.ts).between(low, high))


def customer_account_join_stream(
    spark: SparkSession,
    source: str,
    work: str,
    within_ms: int = JOIN_WINDOW_MS,
    retention_ms: int = JOIN_RETENTION_MS,
    files_per_batch: int = 1,
) -> BatchStore:
    """Join customer and account records on key within ``within_ms``, as they arrive.

    New records of either side meet the stored records of the other, so each
    pair comes out once, in the batch of its later record.  As in the batch
    job, a record expires when it is more than ``retention_ms`` behind the
    stream time of its own topic partition; a slow partition loses nothing.
    """
    pairs = BatchStore(spark, f"{work}/pairs", JOIN_SCHEMA)
    customers = _JoinSide(spark, f"{work}/customers", CUSTOMER_SIDE, "", "customer_ts", retention_ms)
    accounts = _JoinSide(spark, f"{work}/accounts", ACCOUNT_SIDE, "account_", "account_ts", retention_ms)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_customers = customers.add(decode_customer(batch.filter("side = 'customers'")), batch_id)
        new_accounts = accounts.add(decode_account(batch.filter("side = 'accounts'")), batch_id)
        all_accounts = accounts.near(new_customers, "customer_ts", within_ms, batch_id + 1)
        earlier_customers = customers.near(new_accounts, "account_ts", within_ms, batch_id)
        joined = interval_join(new_customers, all_accounts, within_ms, "key", "customer_ts", "account_ts").unionByName(
            interval_join(earlier_customers, new_accounts, within_ms, "key", "customer_ts", "account_ts")
        )
        pairs.write(joined.withColumn("ts", F.greatest("customer_ts", "account_ts")), batch_id)

    sides = {"customers": "customer_input", "accounts": "account_details_input"}
    streams = [read_topic_stream(spark, source, f"{t}*.parquet", files_per_batch).withColumn("side", F.lit(side)) for side, t in sides.items()]
    both = distinct_arrivals(streams[0].unionByName(streams[1]))
    run_to_end(both, handle, f"{work}/checkpoint", "join")
    return pairs


LOOKUP_SCHEMA = CUSTOMER_RECORD_SCHEMA


def lookup_join_stream(spark: SparkSession, source: str, work: str, snapshots: CompactedLog, files_per_batch: int = 1) -> BatchStore:
    """Enrich the customer stream from the staged-customer table as it is
    when each batch runs: the newest committed snapshot is re-read for every
    batch and broadcast after a size check."""
    enriched = BatchStore(spark, f"{work}/enriched", LOOKUP_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = decode_customer(batch).filter(F.col("key").isNotNull() & (F.col("status") == F.lit(OK)))
        table = decode_customer(current_snapshot(snapshots)).filter(F.col("status") == F.lit(OK))
        side = stored_side(table.select("key", F.col("age").alias("_table_age")))
        joined = rows.join(side, on="key", how="inner").select(
            "key",
            "partition",
            "offset",
            "ts",
            "customerId",
            upper_key(F.col("name")).alias("name"),
            F.col("_table_age").alias("age"),
            *CUSTOMER_COLUMNS[3:],
        )
        enriched.write(joined, batch_id)

    run_to_end(topic_stream(spark, source, "customer_input", files_per_batch), handle, f"{work}/checkpoint", "lookup")
    return enriched


FETCH_ANSWER_SCHEMA = _struct(
    [("fetch_id", T.LongType()), ("key", T.StringType()), ("window_start", T.TimestampType()), ("count", T.LongType())]
)
FETCH_SCHEMA = _struct(
    [
        ("fetch_id", T.LongType()),
        ("key", T.StringType()),
        ("from_ts", T.TimestampType()),
        ("to_ts", T.TimestampType()),
        ("requested_at", T.TimestampType()),
    ]
)


def window_fetch_stream(
    spark: SparkSession, source: str, work: str, counts: BatchStore, window_ms: int, retention_ms: int, files_per_batch: int = 1
) -> BatchStore:
    """Answer a stream of window fetch requests against the live window
    count store: each batch of requests reads the store's committed batches
    as they are at that moment."""
    answers = BatchStore(spark, f"{work}/answers", FETCH_ANSWER_SCHEMA)
    requests = (
        spark.readStream.schema(FETCH_SCHEMA)
        .option("pathGlobFilter", "store_fetches*.parquet")
        .option("maxFilesPerTrigger", str(files_per_batch))
        .parquet(source)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        store = counts.totals(WINDOW_INSTANT, "count").drop("window_end")
        found = fetch_windows(store, batch, window_ms, retention_ms)
        answers.write(found.select("fetch_id", "key", "window_start", F.col("count").cast("bigint")), batch_id)

    run_to_end(requests, handle, f"{work}/checkpoint", "fetches")
    return answers
