"""Customer records joined with account records of the same key within five minutes.

Each side first drops records that arrive more than a day behind the stream
time of their own topic partition (such records would find the other side's
join window already expired), then the interval join pairs records whose
event times are at most five minutes apart.  The joined record takes the
customer's identity and the account's details, at the later of the two times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.time import MINUTE_MS
from keyedflow.operators.joins import interval_join
from keyedflow.operators.ordered import SegmentPlan, balance_fold
from keyedflow.operators.windows import with_stream_time
from keyedflow.plans.inputs import ACCOUNT_TOPIC, CUSTOMER_TOPIC, ok_accounts, ok_customers, topic_log
from keyedflow.plans.reference_ctes import DECODED_ACCOUNTS_CTE, OK_CUSTOMERS_CTE

JOIN_WINDOW_MS = 5 * MINUTE_MS
JOIN_RETENTION_MS = 24 * 60 * MINUTE_MS

JOIN_COLUMNS = [
    "key",
    "partition",
    "offset",
    "account_partition",
    "account_offset",
    "ts",
    "customerId",
    "name",
    "age",
    "accountNumber",
    "lastBankBalance",
    "accountCreationTime",
    "accountLastUsed",
]


def _not_expired(df: DataFrame, plan: SegmentPlan, ts: str = "ts") -> DataFrame:
    """Drop records more than a day behind their topic partition's stream time."""
    timed = with_stream_time(df, ["partition"], ["offset"], plan, ts)
    keep = F.unix_micros(F.col(ts)) >= F.unix_micros(F.col("stream_time")) - F.lit(JOIN_RETENTION_MS * 1000)
    return timed.filter(keep).drop("stream_time")


def customer_account_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every (customer record, account record) pair of one key within five minutes."""
    customers_raw = topic_log(spark, folder, CUSTOMER_TOPIC)
    accounts_raw = topic_log(spark, folder, ACCOUNT_TOPIC)
    left = ok_customers(customers_raw, ["key", "partition", "offset", "ts", "customerId", "name", "age"])
    right = ok_accounts(
        accounts_raw,
        ["key", "partition", "offset", "ts", "accountNumber", "lastBankBalance", "accountCreationTime", "accountLastUsed"],
    )
    left = _not_expired(left, SegmentPlan.of(customers_raw, "offset")).withColumnRenamed("ts", "customer_ts")
    right = (
        _not_expired(right, SegmentPlan.of(accounts_raw, "offset"))
        .withColumnRenamed("partition", "account_partition")
        .withColumnRenamed("offset", "account_offset")
        .withColumnRenamed("ts", "account_ts")
    )
    joined = interval_join(left, right, JOIN_WINDOW_MS, "key", "customer_ts", "account_ts")
    return joined.withColumn("ts", F.greatest("customer_ts", "account_ts")).select(*JOIN_COLUMNS)


CUSTOMER_ACCOUNT_JOIN_SQL = f"""WITH {OK_CUSTOMERS_CTE}, {DECODED_ACCOUNTS_CTE},
l AS (SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st
      FROM ok_customers),
r AS (SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st
      FROM decoded_accounts WHERE key IS NOT NULL AND status = 'ok')
SELECT l.key, l."partition", l."offset", r."partition" AS account_partition, r."offset" AS account_offset,
       greatest(l.ts, r.ts) AS ts, l.customerId, l.name, l.age, r.accountNumber, r.lastBankBalance,
       r.accountCreationTime, r.accountLastUsed
FROM l JOIN r ON l.key = r.key AND abs(epoch_us(l.ts) - epoch_us(r.ts)) <= 300000000
WHERE l.ts >= l.st - INTERVAL 24 HOUR AND r.ts >= r.st - INTERVAL 24 HOUR"""


def joined_balance_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Movements per key from the account balances matched to customer records.

    Pairs are folded in order of (ts, offset, account_offset, account_partition).
    """
    pairs = customer_account_join(spark, folder).filter(F.col("lastBankBalance").isNotNull())
    customers_raw = topic_log(spark, folder, CUSTOMER_TOPIC)
    plan = SegmentPlan.of(customers_raw, "ts")
    order = ["ts", "offset", "account_offset", "account_partition"]
    return balance_fold(pairs, ["key"], order, "lastBankBalance", plan).select(
        "key", "previousBalance", "amountWithdrawn", "amountDeposited"
    )


JOINED_BALANCE_MOVEMENTS_SQL = f"""WITH pairs AS ({CUSTOMER_ACCOUNT_JOIN_SQL}),
steps AS (
  SELECT *, lastBankBalance - coalesce(lag(lastBankBalance) OVER (
      PARTITION BY key ORDER BY ts, "offset", account_offset, account_partition), 0) AS d
  FROM pairs WHERE lastBankBalance IS NOT NULL)
SELECT key, last(lastBankBalance ORDER BY ts, "offset", account_offset, account_partition) AS previousBalance,
       sum(greatest(-d, 0)) AS amountWithdrawn, sum(greatest(d, 0)) AS amountDeposited
FROM steps GROUP BY key"""
