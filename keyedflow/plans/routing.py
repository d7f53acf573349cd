"""Eligibility, fan-out, re-keying and routing of customer records.

*Eligible* customers are aged 25 or more and have a key that does not start
with lower-case 'u'.  Fan-out emits every eligible record under its lower-
and upper-cased key; the placeholder copy adds a dummy account.  Routing
labels each record with the first of K, V, B, P, U its upper-cased key
starts with (else "other") and writes each branch to its own topic from a
single scan of the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.keys import branch_of, upper_key
from keyedflow.functions.time import HOUR_MS, window_start_ms
from keyedflow.operators.transforms import (
    add_placeholder_copy,
    fan_out_case,
    keep_adults,
    repartition_by_key,
    route,
)
from keyedflow.plans.inputs import CUSTOMER_RECORD_COLUMNS, CUSTOMER_TOPIC, ok_customers, topic_log
from keyedflow.plans.reference_ctes import ELIGIBLE_CUSTOMERS_CTE
from keyedflow.session import shared_dir
from keyedflow.sources.sinks import write_table
from keyedflow.sources.topics import distinct_records

RAW_COLUMNS = ["key", "value", "partition", "offset", "ts"]

# Routing branch in SQL: the first initial of K, V, B, P, U that the
# upper-cased key starts with, else 'other'.
BRANCH_SQL = """CASE WHEN starts_with(upper(key), 'K') THEN 'K' WHEN starts_with(upper(key), 'V') THEN 'V'
     WHEN starts_with(upper(key), 'B') THEN 'B' WHEN starts_with(upper(key), 'P') THEN 'P'
     WHEN starts_with(upper(key), 'U') THEN 'U' ELSE 'other' END"""


def eligible_customers(spark: SparkSession, folder: str) -> DataFrame:
    return ok_customers(topic_log(spark, folder, CUSTOMER_TOPIC)).transform(keep_adults)


def adult_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible customer records, unchanged."""
    return eligible_customers(spark, folder).select(*CUSTOMER_RECORD_COLUMNS)


ADULT_CUSTOMERS_SQL = f"""WITH {ELIGIBLE_CUSTOMERS_CTE}
SELECT key, "partition", "offset", ts, customerId, name, age, accountNumber, lastBankBalance,
       accountCreationTime, accountLastUsed
FROM eligible"""


def adult_upper_keys_without_account(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible records re-keyed by the upper-cased key, account removed."""
    rows = eligible_customers(spark, folder)
    return rows.select(
        upper_key(F.col("key")).alias("key"), "partition", "offset", "ts", "customerId", "name", "age"
    )


ADULT_UPPER_KEYS_WITHOUT_ACCOUNT_SQL = f"""WITH {ELIGIBLE_CUSTOMERS_CTE}
SELECT upper(key) AS key, "partition", "offset", ts, customerId, name, age FROM eligible"""


FAN_OUT_COLUMNS = [
    "key",
    "partition",
    "offset",
    "ts",
    "variant",
    "copy",
    "customerId",
    "name",
    "age",
    "accountNumber",
    "lastBankBalance",
    "accountCreationTime",
    "accountLastUsed",
]


def adult_fan_out(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """Four rows per eligible record: lower/upper key, each unchanged and
    with the placeholder account (account times set to ``now``)."""
    rows = eligible_customers(spark, folder)
    return rows.transform(fan_out_case).transform(lambda d: add_placeholder_copy(d, now)).select(*FAN_OUT_COLUMNS)


def adult_fan_out_log(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """One log line per fanned record: its key and the record as JSON."""
    record = F.to_json(F.struct(*FAN_OUT_COLUMNS[6:]), {"ignoreNullFields": "false"})
    line = F.concat("key", F.lit("=>"), record).alias("line")
    return adult_fan_out(spark, folder, now).select("key", "partition", "offset", "variant", "copy", line)


def adult_keyed_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible records with an account, re-keyed by account number."""
    rows = eligible_customers(spark, folder).filter(F.col("accountNumber").isNotNull())
    return rows.select(
        F.col("accountNumber").alias("account_key"),
        F.col("key").alias("customer_key"),
        "partition",
        "offset",
        "ts",
        "customerId",
        "name",
        "age",
        "lastBankBalance",
    )


ADULT_KEYED_BY_ACCOUNT_SQL = f"""WITH {ELIGIBLE_CUSTOMERS_CTE}
SELECT accountNumber AS account_key, key AS customer_key, "partition", "offset", ts, customerId, name, age, lastBankBalance
FROM eligible WHERE accountNumber IS NOT NULL"""


def _distinct_raw(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_records(topic_log(spark, folder, CUSTOMER_TOPIC).select(*RAW_COLUMNS))


def _distinct_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Ids, keys and times of the keyed records, without payloads: all that counting needs."""
    rows = topic_log(spark, folder, CUSTOMER_TOPIC).filter(F.col("key").isNotNull())
    return distinct_records(rows.select("key", "partition", "offset", "ts"))


def route_by_key_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Every keyed customer record with the output topic of its branch."""
    routed = route(_distinct_raw(spark, folder))
    return routed.select("out_topic", *RAW_COLUMNS)


ROUTE_BY_KEY_INITIAL_SQL = f"""SELECT lower({BRANCH_SQL}) || '-output' AS out_topic, key, value, "partition", "offset", ts
FROM (SELECT DISTINCT key, value, "partition", "offset", ts FROM customer_input) WHERE key IS NOT NULL"""


def route_by_key_initial_job(spark: SparkSession, folder: str, output: str) -> str:
    """Write each branch to its own folder (``out_topic=k-output`` ...),
    all from one scan of the log."""
    return write_table(route_by_key_initial(spark, folder), output, ["out_topic"])


def merge_k_and_b_branches(spark: SparkSession, folder: str) -> DataFrame:
    """The K and B branches merged back into one stream (a bag union).

    Both branches are slices of one labelled stream, so their union is a
    single filter on the label: the log is read and de-duplicated once.
    (``transforms.merge`` unions streams that come from different sources.)
    """
    labelled = _distinct_raw(spark, folder).filter(F.col("key").isNotNull()).withColumn("branch", branch_of(F.col("key")))
    return labelled.filter(F.col("branch").isin("K", "B")).select("branch", *RAW_COLUMNS)


MERGE_K_AND_B_BRANCHES_SQL = f"""SELECT * FROM (
  SELECT {BRANCH_SQL} AS branch, key, value, "partition", "offset", ts
  FROM (SELECT DISTINCT key, value, "partition", "offset", ts FROM customer_input) WHERE key IS NOT NULL)
WHERE branch IN ('K', 'B')"""


def repartition_by_customer(spark: SparkSession, folder: str, partitions: int = 10) -> DataFrame:
    """Keyed records spread over ``partitions`` by key; null keys dropped."""
    return repartition_by_key(_distinct_raw(spark, folder), partitions).select(*RAW_COLUMNS, "new_partition")


def repartition_by_customer_job(spark: SparkSession, folder: str, output: str, partitions: int = 10) -> str:
    """Write the records partitioned by ``new_partition``."""
    return write_table(repartition_by_customer(spark, folder, partitions), output, ["new_partition"])


def branch_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct keys and records per routing branch."""
    keyed = _distinct_keyed(spark, folder)
    return keyed.groupBy(branch_of(F.col("key")).alias("branch")).agg(
        F.count_distinct("key").alias("keys"), F.count(F.lit(1)).alias("records")
    )


BRANCH_KEY_COUNTS_SQL = f"""SELECT {BRANCH_SQL} AS branch, count(DISTINCT key) AS keys, count(*) AS records
FROM (SELECT DISTINCT key, value, "partition", "offset", ts FROM customer_input) WHERE key IS NOT NULL
GROUP BY 1"""


def hourly_count_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Records per routing branch and UTC hour, to size the output topics."""
    keyed = _distinct_keyed(spark, folder)
    return keyed.groupBy(
        branch_of(F.col("key")).alias("branch"),
        F.timestamp_millis(window_start_ms(F.col("ts"), HOUR_MS)).alias("window_start"),
    ).agg(F.count(F.lit(1)).alias("count"))


HOURLY_COUNT_BY_BRANCH_SQL = f"""SELECT {BRANCH_SQL} AS branch,
       to_timestamp(0) + to_milliseconds((epoch_ms(ts) // 3600000) * 3600000) AS window_start, count(*) AS count
FROM (SELECT DISTINCT key, value, "partition", "offset", ts FROM customer_input) WHERE key IS NOT NULL
GROUP BY 1, 2"""


def heavy_key_detection(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of the keyed customer records, with their exact counts.

    Counting is one aggregation with map-side combining, so the hot keys
    themselves cost nothing extra; the per-key counts are checkpointed and
    the total is summed from them.
    """
    keyed = _distinct_keyed(spark, folder)
    shared_dir(spark)
    per_key = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("est_count")).checkpoint(eager=True)
    total = per_key.agg(F.sum("est_count")).first()[0] or 0
    return per_key.filter(F.col("est_count") >= F.lit(share * total))


HEAVY_KEY_DETECTION_SQL = """WITH keyed AS (
  SELECT key FROM (SELECT DISTINCT key, value, "partition", "offset", ts FROM customer_input) WHERE key IS NOT NULL),
per_key AS (SELECT key, count(*) AS est_count FROM keyed GROUP BY key)
SELECT key, est_count FROM per_key WHERE est_count >= 0.01 * (SELECT count(*) FROM keyed)"""
