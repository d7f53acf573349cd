"""Record-level jobs over the topic logs: decoding, quarantine, scans,
copies, text rendering, value mapping, and publishing typed profiles.

Each ``*(spark, folder)`` function returns the job's result as a DataFrame;
the ``*_job`` functions also perform the job's writes (copy, quarantine,
text sink, keyed topic) and are what a scheduler runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.json_codec import CUSTOMER_COLUMNS, OK, REJECT, TOMBSTONE, customer_json
from keyedflow.functions.keys import key_partition
from keyedflow.operators.transforms import adult_predicate, for_each, peek
from keyedflow.plans.inputs import (
    ACCOUNT_TOPIC,
    CUSTOMER_RECORD_COLUMNS,
    CUSTOMER_TOPIC,
    INTERMEDIATE_TOPIC,
    PROFILES,
    RECORD_COLUMNS,
    decoded_accounts,
    decoded_customers,
    ok_customers,
    table_path,
    topic_log,
)
from keyedflow.session import fresh_location
from keyedflow.plans.reference_ctes import DECODED_ACCOUNTS_CTE, DECODED_CUSTOMERS_CTE, OK_CUSTOMERS_CTE, decoded_customers_cte
from keyedflow.sources.sinks import write_json_lines, write_keyed_topic, write_table, write_text_lines
from keyedflow.sources.topics import redelivered_records, scan_topics

def decode_customer_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct customer record, classified ok / tombstone / reject, with typed fields."""
    return decoded_customers(topic_log(spark, folder, CUSTOMER_TOPIC))


DECODE_CUSTOMER_RECORDS_SQL = f"""WITH {DECODED_CUSTOMERS_CTE}
SELECT key, "partition", "offset", ts, status, customerId, name, age, accountNumber, lastBankBalance,
       accountCreationTime, accountLastUsed
FROM decoded_customers"""


def customer_payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records whose payload is rejected, unchanged, for inspection and replay."""
    raw = topic_log(spark, folder, CUSTOMER_TOPIC)
    cols = ["key", "value", "partition", "offset", "ts", "status"]
    return decoded_customers(raw, cols).filter(F.col("status") == F.lit(REJECT)).drop("status")


CUSTOMER_PAYLOAD_REJECTS_SQL = f"""WITH {DECODED_CUSTOMERS_CTE}
SELECT key, value, "partition", "offset", ts FROM decoded_customers WHERE status = 'reject'"""


def quarantine_customer_rejects_job(spark: SparkSession, folder: str, quarantine: str) -> str:
    """Write rejected customer payloads to a quarantine folder."""
    return write_table(customer_payload_rejects(spark, folder), quarantine)


def decode_account_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct account record, classified ok / tombstone / reject, with typed fields."""
    return decoded_accounts(topic_log(spark, folder, ACCOUNT_TOPIC))


def quarantine_account_rejects_job(spark: SparkSession, folder: str, quarantine: str) -> str:
    """Write rejected account payloads, unchanged, to a quarantine folder."""
    raw = topic_log(spark, folder, ACCOUNT_TOPIC)
    decoded = decoded_accounts(raw, ["key", "value", "partition", "offset", "ts", "status"])
    return write_table(decoded.filter(F.col("status") == F.lit(REJECT)).drop("status"), quarantine)


DECODE_ACCOUNT_RECORDS_SQL = f"""WITH {DECODED_ACCOUNTS_CTE}
SELECT key, "partition", "offset", ts, status, customerId, accountNumber, lastBankBalance,
       accountCreationTime, accountLastUsed
FROM decoded_accounts"""


def scan_all_topics(spark: SparkSession, folder: str) -> DataFrame:
    """The three topic logs read as one, one row per (topic, partition, offset)."""
    logs = [topic_log(spark, folder, t) for t in (CUSTOMER_TOPIC, ACCOUNT_TOPIC, INTERMEDIATE_TOPIC)]
    return scan_topics(logs)


SCAN_ALL_TOPICS_SQL = """SELECT DISTINCT topic, "partition", "offset", key, value, ts FROM (
  SELECT * FROM customer_input UNION ALL SELECT * FROM account_details_input
  UNION ALL SELECT * FROM customer_intermediate)"""


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Record ids landed more than once, with their number of copies."""
    logs = [topic_log(spark, folder, t) for t in (CUSTOMER_TOPIC, ACCOUNT_TOPIC, INTERMEDIATE_TOPIC)]
    return redelivered_records(logs)


REDELIVERY_REPORT_SQL = """SELECT topic, "partition", "offset", count(*) AS copies FROM (
  SELECT topic, "partition", "offset" FROM customer_input UNION ALL
  SELECT topic, "partition", "offset" FROM account_details_input UNION ALL
  SELECT topic, "partition", "offset" FROM customer_intermediate)
GROUP BY topic, "partition", "offset" HAVING count(*) > 1"""


def copy_customer_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Typed copy of the customer topic: ok records and tombstones, rejects left out."""
    decoded = decoded_customers(topic_log(spark, folder, CUSTOMER_TOPIC))
    return decoded.filter(F.col("status").isin(OK, TOMBSTONE)).select(*CUSTOMER_RECORD_COLUMNS)


COPY_CUSTOMER_TOPIC_SQL = f"""WITH {DECODED_CUSTOMERS_CTE}
SELECT key, "partition", "offset", ts, customerId, name, age, accountNumber, lastBankBalance,
       accountCreationTime, accountLastUsed
FROM decoded_customers WHERE status IN ('ok', 'tombstone')"""


def copy_customer_topic_job(spark: SparkSession, folder: str, output: str, quarantine: str) -> tuple[str, str]:
    """Copy the customer topic to ``output`` as typed records and its rejects
    to ``quarantine``, from one decode of the log.

    The log is decoded once: rows carry their destination and one write
    splits them into a staging table under the shared folder
    (``destination=copy`` / ``destination=quarantine``), from which each side
    is published.
    """
    raw = topic_log(spark, folder, CUSTOMER_TOPIC)
    decoded = decoded_customers(raw, ["key", "value", "partition", "offset", "ts", "status", *CUSTOMER_COLUMNS])
    staged = decoded.withColumn(
        "destination", F.when(F.col("status") == F.lit(REJECT), F.lit("quarantine")).otherwise(F.lit("copy"))
    )
    staging = write_table(staged, fresh_location(spark, "customer-copy-staging"), ["destination"])
    stored = spark.read.parquet(staging)
    copy = stored.filter(F.col("destination") == "copy").select(*CUSTOMER_RECORD_COLUMNS)
    rejects = stored.filter(F.col("destination") == "quarantine").select("key", "value", "partition", "offset", "ts")
    return write_table(copy, output), write_table(rejects, quarantine)


def peek_and_copy_customers(spark: SparkSession, folder: str, observation: Observation | None = None) -> DataFrame:
    """The typed copy of the customer topic, observed in passing.

    The observation counts the records that flow through (and those per
    status) without changing, dropping or repeating any row; its values are
    available after the job's first action.
    """
    obs = observation or Observation("peek_customers")
    decoded = decoded_customers(topic_log(spark, folder, CUSTOMER_TOPIC))
    observed = decoded.filter(F.col("status").isin(OK, TOMBSTONE)).observe(
        obs,
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("status") == F.lit(TOMBSTONE)).alias("tombstones"),
    )
    return observed.select(*CUSTOMER_RECORD_COLUMNS)


PEEK_AND_COPY_CUSTOMERS_SQL = COPY_CUSTOMER_TOPIC_SQL


def peek_and_copy_job(spark: SparkSession, folder: str, output: str) -> dict:
    """Copy the typed customer topic to ``output`` and report how many
    records were observed in this run."""
    obs = Observation("peek_customers")
    write_table(peek_and_copy_customers(spark, folder, obs), output)
    return obs.get


def print_customer_records(spark: SparkSession, folder: str, label: str = "customer-input") -> DataFrame:
    """Each customer record as a text line ``[label]: key, value`` (null written as ``null``)."""
    raw = topic_log(spark, folder, CUSTOMER_TOPIC).select("key", "value", "partition", "offset", "ts").distinct()
    line = F.concat(
        F.lit(f"[{label}]: "),
        F.coalesce(F.col("key"), F.lit("null")),
        F.lit(", "),
        F.coalesce(F.col("value"), F.lit("null")),
    )
    return raw.select("partition", "offset", line.alias("line"))


PRINT_CUSTOMER_RECORDS_SQL = """SELECT DISTINCT "partition", "offset",
       '[customer-input]: ' || coalesce(key, 'null') || ', ' || coalesce(value, 'null') AS line
FROM (SELECT DISTINCT * FROM customer_input)"""


def print_customer_records_job(spark: SparkSession, folder: str, sink: str, label: str = "customer-input") -> str:
    """Write the rendered lines to a text sink."""
    return write_text_lines(print_customer_records(spark, folder, label), "line", sink)


def map_customer_values(spark: SparkSession, folder: str, new_age: int = 20) -> DataFrame:
    """Every keyed ok customer record with its age replaced, key unchanged."""
    rows = ok_customers(topic_log(spark, folder, CUSTOMER_TOPIC))
    return rows.withColumn("age", F.lit(new_age).cast("int")).select(*CUSTOMER_RECORD_COLUMNS)


MAP_CUSTOMER_VALUES_SQL = f"""WITH {OK_CUSTOMERS_CTE}
SELECT key, "partition", "offset", ts, customerId, name, CAST(20 AS INTEGER) AS age, accountNumber, lastBankBalance,
       accountCreationTime, accountLastUsed
FROM ok_customers"""


def filter_complement_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every keyed ok customer record with ``eligible``: the filter and its
    exact complement, so the two sides partition the input."""
    rows = ok_customers(topic_log(spark, folder, CUSTOMER_TOPIC), ["key", "partition", "offset", "age"])
    return rows.select("partition", "offset", "key", adult_predicate().alias("eligible"))


FILTER_COMPLEMENT_SPLIT_SQL = f"""WITH {OK_CUSTOMERS_CTE}
SELECT "partition", "offset", key, coalesce(age >= 25 AND NOT starts_with(key, 'u'), false) AS eligible
FROM ok_customers"""


def filter_complement_split_job(spark: SparkSession, folder: str, output: str) -> str:
    """Write eligible and ineligible records to ``eligible=true`` and
    ``eligible=false`` under ``output``, in one pass."""
    return write_table(filter_complement_split(spark, folder), output, ["eligible"])


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, PROFILES))


def encode_customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed customer profile serialized to its JSON wire form."""
    p = _profiles(spark, folder)
    return p.select(
        "customerId",
        customer_json(F.col("customerId"), F.col("name"), F.col("age"), F.col("accountDetails")).alias("json"),
    )


def encode_customer_profiles_job(spark: SparkSession, folder: str, output: str) -> str:
    """Write the profiles as JSON lines."""
    return write_json_lines(encode_customer_profiles(spark, folder), "json", output)


TOPIC_PARTITIONS = 3


def publish_customer_profiles(spark: SparkSession, folder: str, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Profiles as keyed topic records: key customerId, JSON value, and a
    partition that depends on the key alone."""
    p = _profiles(spark, folder)
    return p.select(
        F.col("customerId").alias("key"),
        customer_json(F.col("customerId"), F.col("name"), F.col("age"), F.col("accountDetails")).alias("value"),
        key_partition(F.col("customerId"), partitions).alias("partition"),
    )


def publish_customer_profiles_job(spark: SparkSession, folder: str, topic_dir: str) -> str:
    """Write the keyed records as one folder per partition, replacing a previous run."""
    return write_keyed_topic(publish_customer_profiles(spark, folder), topic_dir)


def for_each_record(spark: SparkSession, folder: str, action=None) -> DataFrame:
    """Every distinct customer record, each handed to ``action`` as it flows
    through (a call to an outside system, for example).

    The returned rows are the records the action saw.  Use
    ``for_each_record_job`` to run the action as a terminal step.
    """
    raw = topic_log(spark, folder, CUSTOMER_TOPIC).select("key", "value", "partition", "offset", "ts").distinct()
    return peek(raw, action or (lambda record: None))


def for_each_record_job(spark: SparkSession, folder: str, action) -> None:
    """Run ``action`` once per distinct customer record, on the executors."""
    raw = topic_log(spark, folder, CUSTOMER_TOPIC).select("key", "value", "partition", "offset", "ts").distinct()
    for_each(raw, action)


def decode_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Decode outcomes per topic, source partition and UTC hour of the three
    logs: how many distinct records were ok, tombstones or rejects, to watch
    producer health before processing."""
    from keyedflow.functions.time import HOUR_MS, window_start_ms
    from keyedflow.plans.inputs import decoded_accounts

    cols = ["topic", "partition", "offset", "ts", "status"]
    customers = decoded_customers(topic_log(spark, folder, CUSTOMER_TOPIC).withColumn("topic", F.lit("customer-input")), cols)
    staged = decoded_customers(
        topic_log(spark, folder, INTERMEDIATE_TOPIC).withColumn("topic", F.lit("customer-intermediate")), cols
    )
    accounts = decoded_accounts(
        topic_log(spark, folder, ACCOUNT_TOPIC).withColumn("topic", F.lit("account-details-input")), cols
    )
    rows = customers.unionByName(staged).unionByName(accounts)
    hour = F.timestamp_millis(window_start_ms(F.col("ts"), HOUR_MS)).alias("hour")
    return rows.groupBy("topic", "partition", hour).agg(
        F.count_if(F.col("status") == F.lit(OK)).alias("ok"),
        F.count_if(F.col("status") == F.lit(TOMBSTONE)).alias("tombstones"),
        F.count_if(F.col("status") == F.lit(REJECT)).alias("rejects"),
    )


DECODE_QUALITY_REPORT_SQL = f"""WITH {DECODED_CUSTOMERS_CTE}, {DECODED_ACCOUNTS_CTE},
{decoded_customers_cte("customer_intermediate", "decoded_intermediate")},
rows AS (
  SELECT 'customer-input' AS topic, "partition", ts, status FROM decoded_customers
  UNION ALL SELECT 'customer-intermediate', "partition", ts, status FROM decoded_intermediate
  UNION ALL SELECT 'account-details-input', "partition", ts, status FROM decoded_accounts)
SELECT topic, "partition", (to_timestamp(0) + to_milliseconds((epoch_ms(ts) // 3600000) * 3600000)) AS hour,
       count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'tombstone') AS tombstones,
       count(*) FILTER (WHERE status = 'reject') AS rejects
FROM rows GROUP BY 1, 2, 3"""


def key_case_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Exact customer keys that share a lower-cased form with another exact
    key, with their record counts: fan-out merges such keys' records, so they
    are worth reviewing before relying on per-key folds."""
    keyed = topic_log(spark, folder, CUSTOMER_TOPIC).select("key", "partition", "offset").distinct()
    keyed = keyed.filter(F.col("key").isNotNull())
    per_key = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    lowered = per_key.withColumn("folded", F.lower(F.col("key")))
    spread = lowered.groupBy("folded").agg(F.count(F.lit(1)).alias("variants"))
    return (
        lowered.join(spread, "folded")
        .filter(F.col("variants") > 1)
        .select(F.col("folded").alias("folded_key"), "key", "records")
    )


KEY_CASE_COLLISIONS_SQL = """WITH keyed AS (
  SELECT DISTINCT key, "partition", "offset" FROM customer_input WHERE key IS NOT NULL),
per_key AS (SELECT key, lower(key) AS folded, count(*) AS records FROM keyed GROUP BY key),
spread AS (SELECT folded, count(*) AS variants FROM per_key GROUP BY folded)
SELECT p.folded AS folded_key, p.key, p.records FROM per_key p JOIN spread s USING (folded) WHERE s.variants > 1"""
