"""Logs read as tables: compaction, latest values, snapshots, staging and lookups.

A compacted log keeps the latest record per key (highest offset); a
tombstone deletes its key.  Rejected payloads are skipped, so a bad record
never deletes a key.  Snapshots are written to the shared folder and lookups
broadcast them only after checking their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.json_codec import ACCOUNT_COLUMNS, CUSTOMER_COLUMNS, REJECT, TOMBSTONE
from keyedflow.functions.keys import upper_key
from keyedflow.operators.joins import lookup_join
from keyedflow.operators.tables import latest_by_key
from keyedflow.plans.inputs import (
    ACCOUNT_TOPIC,
    CUSTOMER_RECORD_COLUMNS,
    CUSTOMER_TOPIC,
    INTERMEDIATE_TOPIC,
    decoded_accounts,
    decoded_customers,
    ok_customers,
    topic_log,
)
from keyedflow.plans.reference_ctes import DECODED_ACCOUNTS_CTE, OK_CUSTOMERS_CTE, decoded_customers_cte
from keyedflow.session import fresh_location
from keyedflow.sources.sinks import write_table

ARRIVAL = ["offset", "partition"]


def _latest_live(decoded: DataFrame) -> DataFrame:
    """Latest non-reject record per key; keys whose latest record is a tombstone are dropped."""
    kept = decoded.filter(F.col("key").isNotNull() & (F.col("status") != F.lit(REJECT)))
    return latest_by_key(kept, "key", ARRIVAL, deleted=F.col("status") == F.lit(TOMBSTONE))


def compact_intermediate_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot of the staged customer log: the latest live raw record per key."""
    decoded = decoded_customers(
        topic_log(spark, folder, INTERMEDIATE_TOPIC), ["key", "value", "partition", "offset", "ts", "status"]
    )
    return _latest_live(decoded).select("key", "value", "partition", "offset", "ts")


def _latest_live_sql(source: str) -> str:
    return f"""live AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS rn
    FROM {source} WHERE key IS NOT NULL AND status <> 'reject')
  WHERE rn = 1 AND status = 'ok')"""


INTERMEDIATE_CTE = decoded_customers_cte("customer_intermediate", "decoded_intermediate")

COMPACT_INTERMEDIATE_TOPIC_SQL = f"""WITH {INTERMEDIATE_CTE}, {_latest_live_sql('decoded_intermediate')}
SELECT key, value, "partition", "offset", ts FROM live"""


def compact_intermediate_job(spark: SparkSession, folder: str, snapshot_dir: str) -> str:
    """Write a new snapshot of the compacted log to ``snapshot_dir`` (never
    the log being read)."""
    return write_table(compact_intermediate_topic(spark, folder), snapshot_dir)


def customer_table_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The customer topic read as a table: latest live decoded record per key."""
    decoded = decoded_customers(topic_log(spark, folder, CUSTOMER_TOPIC))
    return _latest_live(decoded).select(*CUSTOMER_RECORD_COLUMNS)


CUSTOMER_TABLE_CHANGELOG_SQL = f"""WITH {decoded_customers_cte()}, {_latest_live_sql('decoded_customers')}
SELECT key, "partition", "offset", ts, customerId, name, age, accountNumber, lastBankBalance,
       accountCreationTime, accountLastUsed
FROM live"""


def table_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of the customer table in arrival order: upserts carry the
    decoded record, deletes are tombstones (payload columns null)."""
    decoded = decoded_customers(topic_log(spark, folder, CUSTOMER_TOPIC))
    return decoded.filter(F.col("key").isNotNull() & (F.col("status") != F.lit(REJECT))).select(
        *CUSTOMER_RECORD_COLUMNS, (F.col("status") == F.lit(TOMBSTONE)).alias("deleted")
    )


def customer_table_changelog_job(spark: SparkSession, folder: str, compacted_dir: str) -> DataFrame:
    """Write every change, deletes as tombstones, to the compacted output and
    return its converged state (one live record per key)."""
    write_table(table_changes(spark, folder), compacted_dir)
    changes = spark.read.parquet(compacted_dir)
    return latest_by_key(changes, "key", ARRIVAL, deleted=F.col("deleted")).select(*CUSTOMER_RECORD_COLUMNS)


def account_latest_table(spark: SparkSession, folder: str) -> DataFrame:
    """The account topic read as a table: latest live account details per key."""
    decoded = decoded_accounts(topic_log(spark, folder, ACCOUNT_TOPIC))
    return _latest_live(decoded).select("key", "partition", "offset", "ts", *ACCOUNT_COLUMNS)


ACCOUNT_LATEST_TABLE_SQL = f"""WITH {DECODED_ACCOUNTS_CTE}, {_latest_live_sql('decoded_accounts')}
SELECT key, "partition", "offset", ts, customerId, accountNumber, lastBankBalance, accountCreationTime, accountLastUsed
FROM live"""


def staged_table(spark: SparkSession, folder: str) -> DataFrame:
    """The compacted staged-customer table, decoded."""
    decoded = decoded_customers(topic_log(spark, folder, INTERMEDIATE_TOPIC))
    return _latest_live(decoded).select(*CUSTOMER_RECORD_COLUMNS)


def global_table_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staged-customer table as one complete snapshot in the
    shared folder, readable in full by every worker, and return it."""
    path = write_table(staged_table(spark, folder), fresh_location(spark, "staged-customer-snapshot"))
    return spark.read.parquet(path)


GLOBAL_TABLE_SNAPSHOT_SQL = f"""WITH {INTERMEDIATE_CTE}, {_latest_live_sql('decoded_intermediate')}
SELECT key, "partition", "offset", ts, customerId, name, age, accountNumber, lastBankBalance,
       accountCreationTime, accountLastUsed
FROM live"""


def _enrich(stream: DataFrame, table: DataFrame) -> DataFrame:
    """Left id, upper-cased left name, right age, left account."""
    right = table.select("key", F.col("age").alias("_table_age"))
    joined = lookup_join(stream, right, "key")
    return joined.select(
        "key",
        "partition",
        "offset",
        "ts",
        "customerId",
        upper_key(F.col("name")).alias("name"),
        F.col("_table_age").alias("age"),
        *CUSTOMER_COLUMNS[3:],
    )


def lookup_join_intermediate(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich every keyed ok customer record from the staged-customer snapshot."""
    stream = ok_customers(topic_log(spark, folder, CUSTOMER_TOPIC))
    return _enrich(stream, global_table_snapshot(spark, folder))


LOOKUP_JOIN_INTERMEDIATE_SQL = f"""WITH {OK_CUSTOMERS_CTE}, {INTERMEDIATE_CTE}, {_latest_live_sql('decoded_intermediate')}
SELECT c.key, c."partition", c."offset", c.ts, c.customerId, upper(c.name) AS name, t.age,
       c.accountNumber, c.lastBankBalance, c.accountCreationTime, c.accountLastUsed
FROM ok_customers c JOIN live t ON c.key = t.key"""


STAGE_FRAGMENT = "mira7"


def stage_customers(spark: SparkSession, folder: str, id_fragment: str, staging_dir: str, age: int = 20) -> DataFrame:
    """Write keyed ok customer records whose key contains ``id_fragment``,
    with age set to ``age``, to ``staging_dir``; return what was written,
    read back.  A rerun replaces the staged records, so nothing repeats."""
    rows = ok_customers(topic_log(spark, folder, CUSTOMER_TOPIC)).filter(F.col("key").contains(id_fragment))
    staged = rows.withColumn("age", F.lit(age).cast("int")).select(*CUSTOMER_RECORD_COLUMNS)
    write_table(staged, staging_dir)
    return spark.read.parquet(staging_dir)


def stage_through_topic(spark: SparkSession, folder: str, id_fragment: str = STAGE_FRAGMENT) -> DataFrame:
    """Persist the filtered, age-adjusted customer stream and read it back."""
    return stage_customers(spark, folder, id_fragment, fresh_location(spark, "staged-customers"))


def _staged_sql(fragment: str) -> str:
    return f"""WITH {OK_CUSTOMERS_CTE},
staged AS (SELECT key, "partition", "offset", ts, customerId, name, CAST(20 AS INTEGER) AS age, accountNumber,
                  lastBankBalance, accountCreationTime, accountLastUsed
           FROM ok_customers WHERE contains(key, '{fragment}'))"""


STAGE_THROUGH_TOPIC_SQL = f"""{_staged_sql(STAGE_FRAGMENT)}
SELECT * FROM staged"""


def stage_and_lookup_customers(spark: SparkSession, folder: str, id_fragment: str = STAGE_FRAGMENT) -> DataFrame:
    """Stage chosen customers (age 20), read them back as a table (latest per
    key), and enrich the staged stream from that table."""
    staged = stage_customers(spark, folder, id_fragment, fresh_location(spark, "staged-customers"))
    table = latest_by_key(staged, "key", ARRIVAL)
    return _enrich(staged, table)


STAGE_AND_LOOKUP_CUSTOMERS_SQL = f"""{_staged_sql(STAGE_FRAGMENT)},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS rn
                          FROM staged) WHERE rn = 1)
SELECT s.key, s."partition", s."offset", s.ts, s.customerId, upper(s.name) AS name, t.age,
       s.accountNumber, s.lastBankBalance, s.accountCreationTime, s.accountLastUsed
FROM staged s JOIN latest t ON s.key = t.key"""
