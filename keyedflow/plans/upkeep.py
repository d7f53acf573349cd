"""Topics kept in order: facts once and under the right key, deleted customers erased,
and a staged topic brought in line with the latest export.

Each job returns what it found.  Its ``*_job`` variant writes the corrected topics to a
new place and never changes the logs that it reads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.json_codec import CUSTOMER_COLUMNS, OK, REJECT, TOMBSTONE, customer_json, decode_account, decode_customer
from keyedflow.functions.keys import key_partition
from keyedflow.plans.inputs import ACCOUNT_TOPIC, CUSTOMER_TOPIC, INTERMEDIATE_TOPIC, PROFILES, table_path, topic_log
from keyedflow.plans.reference_ctes import DECODED_ACCOUNTS_CTE, DECODED_CUSTOMERS_CTE, decoded_customers_cte
from keyedflow.plans.tables import GLOBAL_TABLE_SNAPSHOT_SQL, staged_table
from keyedflow.session import fresh_location
from keyedflow.sources.sinks import write_keyed_topic, write_table
from keyedflow.sources.topics import spread_for_parsing

TOPIC_PARTITIONS = 3
TOPICS = (CUSTOMER_TOPIC, ACCOUNT_TOPIC, INTERMEDIATE_TOPIC)
RECORD = ["topic", "partition", "offset", "ts"]


def clean_customer_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The customer topic with each fact once, under the customer's own id.

    Records of the same id, payload text and time are one fact sent again; the first
    to arrive stays.  Rejects are left out.  Tombstones and payloads without an id keep
    their key.  Cleaning the result again changes nothing.
    """
    decoded = decode_customer(spread_for_parsing(topic_log(spark, folder, CUSTOMER_TOPIC))).filter(F.col("status") != REJECT)
    renamed = decoded.select(
        F.coalesce("customerId", "key").alias("key"), "value", "ts", F.struct("offset", "partition", F.col("key").alias("old_key")).alias("sent")
    )
    # Redelivered copies fall into the same group, so they need no step of their own.
    first = renamed.groupBy("key", "value", "ts").agg(F.min("sent").alias("sent"))
    return first.select("sent.partition", "sent.offset", "key", "sent.old_key", "value", "ts")


CLEAN_CUSTOMER_TOPIC_SQL = f"""WITH {DECODED_CUSTOMERS_CTE}
SELECT "partition", "offset", coalesce(customerId, key) AS key, key AS old_key, value, ts
FROM decoded_customers WHERE status <> 'reject'
QUALIFY row_number() OVER (PARTITION BY coalesce(customerId, decoded_customers.key), value, ts ORDER BY "offset", "partition") = 1"""


def clean_customer_topic_job(spark: SparkSession, folder: str, topic_dir: str) -> str:
    """Write the clean topic with equal keys in one partition, one folder for each.
    ``source_partition`` and ``offset`` say where a record came from."""
    clean = clean_customer_topic(spark, folder).withColumnRenamed("partition", "source_partition")
    return write_keyed_topic(clean.withColumn("partition", key_partition(F.col("key"), TOPIC_PARTITIONS)), topic_dir)


def _named_customers(raw: DataFrame, accounts: bool) -> DataFrame:
    """Every row of a log, tombstones aside, once for each customer that it names."""
    decoded = (decode_account if accounts else decode_customer)(spread_for_parsing(raw)).filter(F.col("status") != TOMBSTONE)
    names = ["key", "customerId"]
    if not accounts:
        holder = F.get_json_object("value", "$.accountDetails.customerId")
        decoded, names = decoded.withColumn("holder", F.when(F.col("status") == OK, holder)), [*names, "holder"]
    named = decoded.select(*RECORD, F.explode(F.array_distinct(F.array(*names))).alias("customer"))
    return named.filter(F.col("customer").isNotNull())


def deleted_customers(decoded: DataFrame) -> DataFrame:
    """Keys of a decoded log whose last record, rejects aside, is a tombstone."""
    kept = decoded.filter(F.col("key").isNotNull() & (F.col("status") != REJECT))
    last = kept.groupBy("key").agg(F.max(F.struct("offset", "partition", (F.col("status") == TOMBSTONE).alias("deleted"))).alias("last"))
    return last.filter("last.deleted").select(F.col("key").alias("customer"))


def erase_deleted_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all three topics that name a customer deleted from the customer
    topic, with the number of ``copies`` landed of each.

    A record names a customer by its key or, if its payload is well formed, by an id in
    it.  Tombstones aren't listed: later readers need them to see the delete.
    """
    deleted = deleted_customers(decode_customer(spread_for_parsing(topic_log(spark, folder, CUSTOMER_TOPIC))))
    named = reduce(DataFrame.unionByName, [_named_customers(topic_log(spark, folder, t), t == ACCOUNT_TOPIC) for t in TOPICS])
    hits = named.join(deleted, "customer", "left_semi").groupBy(*RECORD, "customer").agg(F.count(F.lit(1)).alias("copies"))
    return hits.groupBy(*RECORD).agg(F.max("copies").alias("copies"))


def _erased_sql(table: str, decoded: str, holder: str) -> str:
    gone = "(SELECT key FROM deleted)"
    return f"""SELECT l.topic, l."partition", l."offset", l.ts, count(*) AS copies
FROM {table} l JOIN {decoded} d ON l."partition" = d."partition" AND l."offset" = d."offset"
WHERE d.status <> 'tombstone' AND (d.key IN {gone} OR d.customerId IN {gone} OR {holder} IN {gone})
GROUP BY ALL"""


_HOLDER_SQL = "CASE WHEN d.status = 'ok' THEN json_extract_string(d.value, '$.accountDetails.customerId') END"

ERASE_DELETED_CUSTOMERS_SQL = f"""WITH {DECODED_CUSTOMERS_CTE}, {DECODED_ACCOUNTS_CTE}, {decoded_customers_cte("customer_intermediate", "decoded_staged")},
latest AS (
  SELECT key, status FROM decoded_customers WHERE key IS NOT NULL AND status <> 'reject'
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) = 1),
deleted AS (SELECT key FROM latest WHERE status = 'tombstone')
{_erased_sql("customer_input", "decoded_customers", _HOLDER_SQL)}
UNION ALL {_erased_sql("account_details_input", "decoded_accounts", "d.customerId")}
UNION ALL {_erased_sql("customer_intermediate", "decoded_staged", _HOLDER_SQL)}"""


def erase_deleted_customers_job(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write the three logs anew under ``output``, without the erased rows, and return
    what was erased.  A log that already exists there is an error, so none is ever
    written over, least of all one being read."""
    erased = spark.read.parquet(write_table(erase_deleted_customers(spark, folder), fresh_location(spark, "erased-records")))
    for topic in TOPICS:
        kept = topic_log(spark, folder, topic).join(erased, ["topic", "partition", "offset"], "left_anti")
        kept.write.mode("errorifexists").parquet(table_path(output, topic))
    return erased


def _to_millis(payload: DataFrame) -> DataFrame:
    """Payload columns with instants cut to the millisecond, as JSON carries them."""
    return payload.withColumns({c: F.timestamp_millis(F.unix_millis(c)) for c in ("accountCreationTime", "accountLastUsed")})


def _exported(spark: SparkSession, folder: str) -> DataFrame:
    profiles = spark.read.parquet(table_path(folder, PROFILES)).filter(F.col("customerId").isNotNull())
    return _to_millis(profiles.select(*CUSTOMER_COLUMNS[:3], *[f"accountDetails.{c}" for c in CUSTOMER_COLUMNS[3:]]))


def _wanted(exported: DataFrame) -> DataFrame:
    """One row per exported customer: its ``payload``, and whether its rows ``agree``."""
    payload = F.struct(*CUSTOMER_COLUMNS)
    ends = exported.groupBy(F.col("customerId").alias("key")).agg(F.min(payload).alias("payload"), F.max(payload).alias("other"))
    return ends.select("key", "payload", F.col("payload").eqNullSafe(F.col("other")).alias("agree"))


def publish_profile_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What must change in the staged customer topic to match the latest export: one row
    per customer to insert, update or delete.

    Customers whose exported rows contradict each other are left as they are.
    """
    staged = _to_millis(staged_table(spark, folder)).select("key", F.struct(*CUSTOMER_COLUMNS).alias("staged"))
    both = staged.join(_wanted(_exported(spark, folder)), "key", "full_outer")
    change = (
        F.when(F.col("payload").isNull(), "delete")
        .when(~F.col("agree"), None)
        .when(F.col("staged").isNull(), "insert")
        .when(~F.col("payload").eqNullSafe(F.col("staged")), "update")
    )
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select("key", "change", "payload.*")


_PAYLOAD_SQL = ", ".join(f"{{0}}.{c}" for c in CUSTOMER_COLUMNS)

PUBLISH_PROFILE_CHANGES_SQL = f"""WITH staged AS ({GLOBAL_TABLE_SNAPSHOT_SQL}),
exported AS (
  SELECT DISTINCT customerId, name, age, accountDetails.accountNumber AS accountNumber, accountDetails.lastBankBalance AS lastBankBalance,
         date_trunc('millisecond', accountDetails.accountCreationTime) AS accountCreationTime,
         date_trunc('millisecond', accountDetails.accountLastUsed) AS accountLastUsed
  FROM customer_profiles WHERE customerId IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY customerId) AS versions FROM exported)
SELECT coalesce(w.customerId, s.key) AS key,
       CASE WHEN w.customerId IS NULL THEN 'delete' WHEN s.key IS NULL THEN 'insert' ELSE 'update' END AS change, {_PAYLOAD_SQL.format("w")}
FROM counted w FULL JOIN staged s ON s.key = w.customerId
WHERE coalesce(w.versions, 1) = 1 AND (w.customerId IS NULL OR s.key IS NULL OR row({_PAYLOAD_SQL.format("w")}) IS DISTINCT FROM row({_PAYLOAD_SQL.format("s")}))"""


def _json_value() -> Column:
    """The payload columns as a customer's JSON; without any account column, no account."""
    columns = [F.col(c) for c in CUSTOMER_COLUMNS[3:]]
    account = F.when(F.coalesce(*[c.cast("string") for c in columns]).isNotNull(), F.struct("customerId", *columns))
    return customer_json(F.col("customerId"), F.col("name"), F.col("age"), account)


def publish_profile_changes_job(spark: SparkSession, folder: str, topic_dir: str, review: str) -> tuple[str, str]:
    """Write the changes to ``topic_dir`` as keyed JSON records, deletes as tombstones,
    and the exported rows that contradict each other to ``review``."""
    changes = publish_profile_changes(spark, folder)
    records = changes.select(
        "key", F.when(F.col("change") != "delete", _json_value()).alias("value"), key_partition(F.col("key"), TOPIC_PARTITIONS).alias("partition")
    )
    exported = _exported(spark, folder)
    conflicts = _wanted(exported).filter(~F.col("agree")).select(F.col("key").alias("customerId"))
    return write_keyed_topic(records, topic_dir), write_table(exported.distinct().join(conflicts, "customerId", "left_semi"), review)
