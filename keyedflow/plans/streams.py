"""Streaming jobs over the landed topic files, run until caught up.

Each function starts its streaming job(s) from the earliest record with a
fresh checkpoint and store under the shared folder, processes everything
available (``availableNow``), and returns the job's final output read from
its store, the same rows a reader of the store sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.plans.inputs import ACCOUNT_TOPIC, CUSTOMER_RECORD_COLUMNS, CUSTOMER_TOPIC, INTERMEDIATE_TOPIC
from keyedflow.plans.reference_ctes import DECODED_ACCOUNTS_CTE, DECODED_CUSTOMERS_CTE, decoded_customers_cte
from keyedflow.plans.windowed import QUERIED_RETENTION_MS, QUERIED_WINDOW_MS, SHORT_GRACE_MS, SHORT_WINDOW_MS
from keyedflow.session import fresh_location
from keyedflow.sources.topics import read_topic_stream
from keyedflow.streaming import jobs
from keyedflow.streaming.landing import land_topics

BALANCE_STORE_VIEW = "balance_movements_store"


def stream_land_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Continuously land all three topics as typed records, each record once, with
    rejects set aside, as the base of every later job."""
    names = ",".join((CUSTOMER_TOPIC, ACCOUNT_TOPIC, INTERMEDIATE_TOPIC))
    stream = read_topic_stream(spark, folder, f"{{{names}}}*.parquet", 1)
    return land_topics(stream, fresh_location(spark, "landed-topics")).records()


STREAM_LAND_TOPICS_SQL = f"""WITH {DECODED_CUSTOMERS_CTE}, {DECODED_ACCOUNTS_CTE}, {decoded_customers_cte("customer_intermediate", "decoded_staged")},
logs AS (
  SELECT 'customer_input' AS log, customerId, name, age, * EXCLUDE (customerId, name, age, value) FROM decoded_customers
  UNION ALL SELECT 'customer_intermediate', customerId, name, age, * EXCLUDE (customerId, name, age, value) FROM decoded_staged
  UNION ALL SELECT 'account_details_input', customerId, NULL, NULL, * EXCLUDE (customerId, value) FROM decoded_accounts),
topics AS (
  SELECT 'customer_input' AS log, min(topic) AS topic FROM customer_input
  UNION ALL SELECT 'customer_intermediate', min(topic) FROM customer_intermediate
  UNION ALL SELECT 'account_details_input', min(topic) FROM account_details_input)
SELECT topic, "partition", "offset", key, ts, status, customerId, name, age, accountNumber, lastBankBalance,
       accountCreationTime, accountLastUsed
FROM logs JOIN topics USING (log)"""


def stream_copy_customer_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Continuously copy the customer topic as typed records; rejects are quarantined."""
    copies, _ = jobs.copy_topic_stream(spark, folder, fresh_location(spark, "stream-copy"))
    return copies.read().select(*CUSTOMER_RECORD_COLUMNS)


def stream_route_by_key_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Continuously route keyed customer records to their branch topics."""
    routed = jobs.route_topic_stream(spark, folder, fresh_location(spark, "stream-route"))
    return routed.read().drop("batch_id")


def stream_latest_table(spark: SparkSession, folder: str) -> DataFrame:
    """Continuously maintained latest live customer value per key."""
    changes = jobs.latest_table_stream(spark, folder, fresh_location(spark, "stream-latest"))
    return jobs.latest_live(changes).select(*CUSTOMER_RECORD_COLUMNS)


def stream_compact_intermediate(spark: SparkSession, folder: str) -> DataFrame:
    """Continuously maintained compacted snapshot of the staged customer log."""
    snapshots = jobs.compact_stream(spark, folder, fresh_location(spark, "stream-compact"))
    return jobs.current_snapshot(snapshots).select("key", "value", "partition", "offset", "ts")


def stream_count_store(spark: SparkSession, folder: str) -> DataFrame:
    """Full listing of the continuously updated per-key count store."""
    deltas = jobs.count_store_stream(spark, folder, fresh_location(spark, "stream-counts"))
    return deltas.totals(["key"], "count").select("key", F.col("count").cast("bigint"))


def stream_balance_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Deposits and withdrawals per eligible fanned key, maintained continuously."""
    store = jobs.balance_store_stream(spark, folder, fresh_location(spark, "stream-movements"))
    return store.latest(["key"]).select("key", *jobs.MOVEMENTS)


def materialize_balance_store(spark: SparkSession, folder: str, view: str = BALANCE_STORE_VIEW) -> DataFrame:
    """The upserted movement store, published as the named view ``view``
    (latest row per key over completed batches) and read through it."""
    store = jobs.balance_store_stream(spark, folder, fresh_location(spark, "movement-store"))
    store.latest(["key"]).createOrReplaceTempView(view)
    return spark.table(view).select("key", *jobs.MOVEMENTS)


def stream_windowed_count_500ms(spark: SparkSession, folder: str) -> DataFrame:
    """500 ms windowed counts per eligible fanned key, maintained continuously."""
    counts = jobs.windowed_count_stream(spark, folder, fresh_location(spark, "stream-window-counts"), SHORT_WINDOW_MS, SHORT_GRACE_MS)
    return jobs.window_totals(counts)


def stream_windowed_movements_500ms(spark: SparkSession, folder: str) -> DataFrame:
    """500 ms windowed movements per eligible fanned key, maintained continuously."""
    store = jobs.windowed_movements_stream(
        spark, folder, fresh_location(spark, "stream-window-movements"), SHORT_WINDOW_MS, SHORT_GRACE_MS
    )
    return store.latest(["key", "window_start", "window_end"]).select(
        "key", "window_start", "window_end", *jobs.MOVEMENTS
    )


def stream_customer_account_join(spark: SparkSession, folder: str) -> DataFrame:
    """Customer and account streams joined on key within five minutes."""
    pairs = jobs.customer_account_join_stream(spark, folder, fresh_location(spark, "stream-join"))
    return pairs.read().drop("batch_id")


def stream_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """The customer stream enriched from the continuously compacted staged table."""
    work = fresh_location(spark, "stream-lookup")
    snapshots = jobs.compact_stream(spark, folder, f"{work}/table")
    enriched = jobs.lookup_join_stream(spark, folder, f"{work}/stream", snapshots)
    return enriched.read().drop("batch_id")


def stream_window_store_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch requests answered against the live 5-minute window count store."""
    work = fresh_location(spark, "stream-fetch")
    counts = jobs.windowed_count_stream(spark, folder, f"{work}/store", QUERIED_WINDOW_MS, SHORT_GRACE_MS)
    answers = jobs.window_fetch_stream(spark, folder, f"{work}/fetches", counts, QUERIED_WINDOW_MS, QUERIED_RETENTION_MS)
    return answers.read().drop("batch_id")
