"""Counts, running counts and top records per key.

Counts are plain aggregations: map-side partial aggregation collapses a hot
key to one row per task before the shuffle, so skew costs nothing.  Running
counts (the changelog of a count table) use the segmented scan of
``keyedflow.operators.ordered``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.ordered import SegmentPlan, running_count
from keyedflow.operators.tables import latest_by_key, materialize, read_store, top_by
from keyedflow.operators.transforms import add_placeholder_copy, fan_out_case, keep_adults
from keyedflow.plans.inputs import ACCOUNT_TOPIC, CUSTOMER_RECORD_COLUMNS, CUSTOMER_TOPIC, ok_accounts, ok_customers, topic_log
from keyedflow.plans.reference_ctes import DECODED_ACCOUNTS_CTE, FANNED_CUSTOMERS_CTE, OK_CUSTOMERS_CTE

COUNT_STORE = "fanned_counts"


def _count(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def adult_count_by_account_number(spark: SparkSession, folder: str) -> DataFrame:
    """Records of customers aged 25 or more, per account number."""
    rows = ok_customers(topic_log(spark, folder, CUSTOMER_TOPIC), ["partition", "offset", "age", "accountNumber"])
    kept = rows.filter((F.col("age") >= 25) & F.col("accountNumber").isNotNull())
    return _count(kept, "accountNumber")


ADULT_COUNT_BY_ACCOUNT_NUMBER_SQL = f"""WITH {OK_CUSTOMERS_CTE}
SELECT accountNumber, count(*) AS count FROM ok_customers
WHERE age >= 25 AND accountNumber IS NOT NULL GROUP BY accountNumber"""


def adult_count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Records of customers aged 25 or more, per key as it is."""
    rows = ok_customers(topic_log(spark, folder, CUSTOMER_TOPIC), ["key", "partition", "offset", "age"])
    return _count(rows.filter(F.col("age") >= 25), "key")


ADULT_COUNT_BY_KEY_SQL = f"""WITH {OK_CUSTOMERS_CTE}
SELECT key, count(*) AS count FROM ok_customers WHERE age >= 25 GROUP BY key"""


def _fanned(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    rows = ok_customers(topic_log(spark, folder, CUSTOMER_TOPIC), columns)
    return rows.transform(keep_adults).transform(fan_out_case)


def fanned_count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible records per lower- and upper-cased key."""
    return _count(_fanned(spark, folder, ["key", "partition", "offset", "age"]), "key")


FANNED_COUNT_BY_KEY_SQL = f"""WITH {FANNED_CUSTOMERS_CTE}
SELECT fkey AS key, count(*) AS count FROM fanned GROUP BY fkey"""


def fanned_copies_count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per fanned key after adding each record's placeholder copy."""
    cols = ["key", "partition", "offset", "age", "accountNumber", "lastBankBalance", "accountCreationTime", "accountLastUsed"]
    copies = _fanned(spark, folder, cols).transform(add_placeholder_copy)
    return _count(copies, "key")


FANNED_COPIES_COUNT_BY_KEY_SQL = f"""WITH {FANNED_CUSTOMERS_CTE}
SELECT fkey AS key, 2 * count(*) AS count FROM fanned GROUP BY fkey"""


def count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The running count of every fanned key after each of its records."""
    raw = topic_log(spark, folder, CUSTOMER_TOPIC)
    plan = SegmentPlan.of(raw, "offset")
    rows = ok_customers(raw, ["key", "partition", "offset", "age"]).transform(keep_adults).transform(fan_out_case)
    return running_count(rows, ["key"], ["offset", "partition"], "count", plan).select(
        "key", "partition", "offset", "count"
    )


COUNT_CHANGELOG_SQL = f"""WITH {FANNED_CUSTOMERS_CTE}
SELECT fkey AS key, "partition", "offset",
       count(*) OVER (PARTITION BY fkey ORDER BY "offset", "partition" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM fanned"""


def count_store_listing(spark: SparkSession, folder: str, store: str = COUNT_STORE) -> DataFrame:
    """Materialize the fanned counts as the named store ``store`` and list it.

    The listing reads the stored table, not a recomputation.
    """
    materialize(fanned_count_by_key(spark, folder), store)
    return read_store(spark, store).select("key", "count")


COUNT_STORE_LISTING_SQL = FANNED_COUNT_BY_KEY_SQL


def fanned_highest_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per fanned key, the whole record with the highest balance; the
    earliest record (by offset, then partition) wins a tie."""
    rows = _fanned(spark, folder, CUSTOMER_RECORD_COLUMNS).filter(F.col("lastBankBalance").isNotNull())
    payload = [c for c in CUSTOMER_RECORD_COLUMNS if c != "key"]
    rank = [-F.col("lastBankBalance"), F.col("offset"), F.col("partition")]
    return top_by(rows, ["key"], rank, payload).select(*CUSTOMER_RECORD_COLUMNS)


FANNED_HIGHEST_BALANCE_SQL = f"""WITH {FANNED_CUSTOMERS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fkey ORDER BY lastBankBalance DESC, "offset", "partition") AS rn
  FROM fanned WHERE lastBankBalance IS NOT NULL)
SELECT fkey AS key, "partition", "offset", ts, customerId, name, age, accountNumber, lastBankBalance,
       accountCreationTime, accountLastUsed
FROM ranked WHERE rn = 1"""


def latest_balance_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Current balance of every account number, from its latest customer record."""
    rows = ok_customers(
        topic_log(spark, folder, CUSTOMER_TOPIC),
        ["partition", "offset", "ts", "customerId", "accountNumber", "lastBankBalance"],
    )
    latest = latest_by_key(rows, "accountNumber", ["offset", "partition"])
    return latest.select("accountNumber", "customerId", "lastBankBalance", "ts", "partition", "offset")


LATEST_BALANCE_PER_ACCOUNT_SQL = f"""WITH {OK_CUSTOMERS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY accountNumber ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM ok_customers WHERE accountNumber IS NOT NULL)
SELECT accountNumber, customerId, lastBankBalance, ts, "partition", "offset" FROM ranked WHERE rn = 1"""


def account_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's latest balance in the customer topic beside that in the
    account topic, including accounts that only one of them knows."""
    accounts = ok_accounts(topic_log(spark, folder, ACCOUNT_TOPIC), ["partition", "offset", "ts", "accountNumber", "lastBankBalance"])
    side = latest_by_key(accounts, "accountNumber", ["offset", "partition"])
    side = side.select("accountNumber", F.col("lastBankBalance").alias("account_balance"), F.col("ts").alias("account_ts"))
    customers = latest_balance_per_account(spark, folder)
    customers = customers.select("accountNumber", F.col("lastBankBalance").alias("customer_balance"), F.col("ts").alias("customer_ts"))
    status = (
        F.when(F.col("account_ts").isNull(), "customer_only")
        .when(F.col("customer_ts").isNull(), "account_only")
        .when(F.col("customer_balance").isNull() | F.col("account_balance").isNull(), "unknown")
        .when(F.col("customer_balance") == F.col("account_balance"), "equal")
        .otherwise("different")
    )
    difference = F.col("customer_balance") - F.col("account_balance")
    return customers.join(side, "accountNumber", "full").select(
        "accountNumber", status.alias("status"), "customer_balance", "account_balance", difference.alias("difference"), "customer_ts", "account_ts"
    )


ACCOUNT_RECONCILIATION_SQL = f"""WITH {OK_CUSTOMERS_CTE}, {DECODED_ACCOUNTS_CTE},
c AS (SELECT accountNumber, last(ts ORDER BY "offset", "partition") AS customer_ts,
             last(struct_pack(b := lastBankBalance) ORDER BY "offset", "partition").b AS customer_balance
      FROM ok_customers WHERE accountNumber IS NOT NULL GROUP BY accountNumber),
a AS (SELECT accountNumber, last(ts ORDER BY "offset", "partition") AS account_ts,
             last(struct_pack(b := lastBankBalance) ORDER BY "offset", "partition").b AS account_balance
      FROM decoded_accounts WHERE key IS NOT NULL AND status = 'ok' AND accountNumber IS NOT NULL GROUP BY accountNumber)
SELECT accountNumber,
       CASE WHEN account_ts IS NULL THEN 'customer_only' WHEN customer_ts IS NULL THEN 'account_only'
            WHEN customer_balance IS NULL OR account_balance IS NULL THEN 'unknown'
            WHEN customer_balance = account_balance THEN 'equal' ELSE 'different' END AS status,
       customer_balance, account_balance, customer_balance - account_balance AS difference, customer_ts, account_ts
FROM c FULL JOIN a USING (accountNumber)"""


def joint_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Account numbers carried by more than one customer id, with how many
    customers share each and how many records name it, for reconciling
    shared accounts."""
    rows = ok_customers(
        topic_log(spark, folder, CUSTOMER_TOPIC), ["partition", "offset", "customerId", "accountNumber"]
    ).filter(F.col("accountNumber").isNotNull() & F.col("customerId").isNotNull())
    per_pair = rows.groupBy("accountNumber", "customerId").agg(F.count(F.lit(1)).alias("records"))
    return (
        per_pair.groupBy("accountNumber")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("records").alias("records"))
        .filter(F.col("customers") > 1)
    )


JOINT_ACCOUNTS_SQL = f"""WITH {OK_CUSTOMERS_CTE}
SELECT accountNumber, count(DISTINCT customerId) AS customers, count(*) AS records
FROM ok_customers WHERE accountNumber IS NOT NULL AND customerId IS NOT NULL
GROUP BY accountNumber HAVING count(DISTINCT customerId) > 1"""
