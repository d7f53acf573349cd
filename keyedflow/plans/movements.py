"""Deposits and withdrawals derived from successive balances.

A customer record carries the account's balance after some activity.  Folding
a key's balances in arrival order from a zero state gives the money that came
in (every rise) and went out (every fall); the last balance is kept as
``previousBalance``.  All jobs here use the skew-safe two-level fold of
``keyedflow.operators.ordered``, so a key holding a large share of the log is
still folded by many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.keys import branch_of
from keyedflow.functions.time import DAY_MS, HOUR_MS
from keyedflow.operators.ordered import BEGINS, SEG, SegmentPlan, balance_changelog, balance_fold, last_known, ordered_fold
from keyedflow.operators.transforms import fan_out_case, keep_adults
from keyedflow.operators.windows import on_time, with_tumbling_window
from keyedflow.plans.inputs import ACCOUNT_TOPIC, CUSTOMER_TOPIC, ok_accounts, ok_customers, topic_log
from keyedflow.plans.reference_ctes import DECODED_ACCOUNTS_CTE, FANNED_CUSTOMERS_CTE, OK_CUSTOMERS_CTE

MOVEMENT_COLUMNS = ["previousBalance", "amountWithdrawn", "amountDeposited"]
ARRIVAL = ["offset", "partition"]


def fanned_balances(spark: SparkSession, folder: str) -> tuple[DataFrame, SegmentPlan]:
    """Eligible customer records with a balance, under both fanned keys."""
    raw = topic_log(spark, folder, CUSTOMER_TOPIC)
    plan = SegmentPlan.of(raw, "offset")
    rows = (
        ok_customers(raw, ["key", "partition", "offset", "age", "lastBankBalance"])
        .filter(F.col("lastBankBalance").isNotNull())
        .transform(keep_adults)
        .transform(fan_out_case)
    )
    return rows, plan


def balance_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Total deposited and withdrawn per eligible fanned customer key."""
    rows, plan = fanned_balances(spark, folder)
    return balance_fold(rows, ["key"], ARRIVAL, "lastBankBalance", plan).select("key", *MOVEMENT_COLUMNS)


BALANCE_MOVEMENTS_SQL = f"""WITH {FANNED_CUSTOMERS_CTE},
steps AS (
  SELECT fkey AS key, "offset", "partition", lastBankBalance AS b,
         lastBankBalance - coalesce(lag(lastBankBalance) OVER (PARTITION BY fkey ORDER BY "offset", "partition"), 0) AS d
  FROM fanned WHERE lastBankBalance IS NOT NULL)
SELECT key, last(b ORDER BY "offset", "partition") AS previousBalance,
       sum(greatest(-d, 0)) AS amountWithdrawn, sum(greatest(d, 0)) AS amountDeposited
FROM steps GROUP BY key"""


def balance_changelog_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The movement state of every eligible fanned key after each record."""
    rows, plan = fanned_balances(spark, folder)
    return balance_changelog(rows, ["key"], ARRIVAL, "lastBankBalance", plan).select(
        "key", "partition", "offset", *MOVEMENT_COLUMNS
    )


BALANCE_CHANGELOG_SQL = f"""WITH {FANNED_CUSTOMERS_CTE},
steps AS (
  SELECT fkey AS key, "offset", "partition", lastBankBalance AS b,
         lastBankBalance - coalesce(lag(lastBankBalance) OVER (PARTITION BY fkey ORDER BY "offset", "partition"), 0) AS d
  FROM fanned WHERE lastBankBalance IS NOT NULL)
SELECT key, "partition", "offset", b AS previousBalance,
       sum(greatest(-d, 0)) OVER w AS amountWithdrawn, sum(greatest(d, 0)) OVER w AS amountDeposited
FROM steps
WINDOW w AS (PARTITION BY key ORDER BY "offset", "partition" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def cogroup_k_b_movements(spark: SparkSession, folder: str) -> DataFrame:
    """One shared movement state per key for the K and B routing branches.

    Cogrouping two branches into one state is a union followed by one fold;
    the branch label is computed once, so the log is scanned once.
    """
    raw = topic_log(spark, folder, CUSTOMER_TOPIC)
    plan = SegmentPlan.of(raw, "offset")
    rows = (
        ok_customers(raw, ["key", "partition", "offset", "lastBankBalance"])
        .filter(F.col("lastBankBalance").isNotNull())
        .filter(branch_of(F.col("key")).isin("K", "B"))
    )
    return balance_fold(rows, ["key"], ARRIVAL, "lastBankBalance", plan).select("key", *MOVEMENT_COLUMNS)


COGROUP_K_B_MOVEMENTS_SQL = f"""WITH {OK_CUSTOMERS_CTE},
kb AS (
  SELECT * FROM ok_customers
  WHERE lastBankBalance IS NOT NULL
    AND (starts_with(upper(key), 'K') OR (NOT starts_with(upper(key), 'V') AND starts_with(upper(key), 'B')))),
steps AS (
  SELECT key, "offset", "partition", lastBankBalance AS b,
         lastBankBalance - coalesce(lag(lastBankBalance) OVER (PARTITION BY key ORDER BY "offset", "partition"), 0) AS d
  FROM kb)
SELECT key, last(b ORDER BY "offset", "partition") AS previousBalance,
       sum(greatest(-d, 0)) AS amountWithdrawn, sum(greatest(d, 0)) AS amountDeposited
FROM steps GROUP BY key"""


def account_balance_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Movements per account number, from balances in customer records.

    Joint accounts interleave the records of their customers.
    """
    raw = topic_log(spark, folder, CUSTOMER_TOPIC)
    plan = SegmentPlan.of(raw, "offset")
    rows = ok_customers(raw, ["partition", "offset", "accountNumber", "lastBankBalance"]).filter(
        F.col("accountNumber").isNotNull() & F.col("lastBankBalance").isNotNull()
    )
    return balance_fold(rows, ["accountNumber"], ARRIVAL, "lastBankBalance", plan).select(
        "accountNumber", *MOVEMENT_COLUMNS
    )


ACCOUNT_BALANCE_MOVEMENTS_SQL = f"""WITH {OK_CUSTOMERS_CTE},
steps AS (
  SELECT accountNumber, "offset", "partition", lastBankBalance AS b,
         lastBankBalance - coalesce(lag(lastBankBalance) OVER (PARTITION BY accountNumber ORDER BY "offset", "partition"), 0) AS d
  FROM ok_customers WHERE accountNumber IS NOT NULL AND lastBankBalance IS NOT NULL)
SELECT accountNumber, last(b ORDER BY "offset", "partition") AS previousBalance,
       sum(greatest(-d, 0)) AS amountWithdrawn, sum(greatest(d, 0)) AS amountDeposited
FROM steps GROUP BY accountNumber"""


def joint_account_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Movements of each account that several customers share, split by the
    customer who reported each balance.

    Every balance is compared with the account's previous one, whoever reported
    that, so the shares of an account add up to its row in
    ``account_balance_movements``.
    """
    raw = topic_log(spark, folder, CUSTOMER_TOPIC)
    rows = ok_customers(raw, ["partition", "offset", "customerId", "accountNumber", "lastBankBalance"]).filter(
        F.col("accountNumber").isNotNull()
    )
    joint = rows.groupBy("accountNumber").agg(F.min("customerId").alias("one"), F.max("customerId").alias("other"))
    shared = rows.join(joint.filter("one <> other"), "accountNumber", "left_semi").filter(F.col("lastBankBalance").isNotNull())
    reported = last_known(shared, ["accountNumber"], ARRIVAL, "lastBankBalance", "before", SegmentPlan.of(raw, "offset"), own=False)
    step = F.col("lastBankBalance") - F.coalesce("before", F.lit(0.0))
    return reported.groupBy("accountNumber", "customerId").agg(
        F.sum(F.greatest(-step, F.lit(0.0))).alias("amountWithdrawn"), F.sum(F.greatest(step, F.lit(0.0))).alias("amountDeposited")
    )


JOINT_ACCOUNT_MOVEMENTS_SQL = f"""WITH {OK_CUSTOMERS_CTE},
joint AS (
  SELECT accountNumber FROM ok_customers WHERE accountNumber IS NOT NULL
  GROUP BY accountNumber HAVING count(DISTINCT customerId) > 1),
steps AS (
  SELECT accountNumber, customerId,
         lastBankBalance - coalesce(lag(lastBankBalance) OVER (PARTITION BY accountNumber ORDER BY "offset", "partition"), 0) AS d
  FROM ok_customers JOIN joint USING (accountNumber) WHERE lastBankBalance IS NOT NULL)
SELECT accountNumber, customerId, sum(greatest(-d, 0)) AS amountWithdrawn, sum(greatest(d, 0)) AS amountDeposited
FROM steps GROUP BY accountNumber, customerId"""


def account_topic_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Movements per customer key from the account topic's balances."""
    raw = topic_log(spark, folder, ACCOUNT_TOPIC)
    plan = SegmentPlan.of(raw, "offset")
    rows = ok_accounts(raw, ["key", "partition", "offset", "lastBankBalance"]).filter(
        F.col("lastBankBalance").isNotNull()
    )
    return balance_fold(rows, ["key"], ARRIVAL, "lastBankBalance", plan).select("key", *MOVEMENT_COLUMNS)


ACCOUNT_TOPIC_MOVEMENTS_SQL = f"""WITH {DECODED_ACCOUNTS_CTE},
steps AS (
  SELECT key, "offset", "partition", lastBankBalance AS b,
         lastBankBalance - coalesce(lag(lastBankBalance) OVER (PARTITION BY key ORDER BY "offset", "partition"), 0) AS d
  FROM decoded_accounts WHERE key IS NOT NULL AND status = 'ok' AND lastBankBalance IS NOT NULL)
SELECT key, last(b ORDER BY "offset", "partition") AS previousBalance,
       sum(greatest(-d, 0)) AS amountWithdrawn, sum(greatest(d, 0)) AS amountDeposited
FROM steps GROUP BY key"""


def cogroup_customer_account_movements(spark: SparkSession, folder: str) -> DataFrame:
    """One movement state per customer key, fed by both topics.

    Offsets of different topics are not comparable, so rows are ordered by
    event time, then by input (customer before account), offset, partition.
    """
    customers_raw = topic_log(spark, folder, CUSTOMER_TOPIC)
    accounts_raw = topic_log(spark, folder, ACCOUNT_TOPIC)
    plan = SegmentPlan.of(customers_raw.select("ts").unionByName(accounts_raw.select("ts")), "ts")
    cols = ["key", "partition", "offset", "ts", "lastBankBalance"]
    rows = (
        ok_customers(customers_raw, cols)
        .withColumn("input", F.lit(0))
        .unionByName(ok_accounts(accounts_raw, cols).withColumn("input", F.lit(1)))
        .filter(F.col("lastBankBalance").isNotNull())
    )
    return balance_fold(rows, ["key"], ["ts", "input", "offset", "partition"], "lastBankBalance", plan).select(
        "key", *MOVEMENT_COLUMNS
    )


COGROUP_CUSTOMER_ACCOUNT_MOVEMENTS_SQL = f"""WITH {OK_CUSTOMERS_CTE}, {DECODED_ACCOUNTS_CTE},
both_inputs AS (
  SELECT key, ts, 0 AS input, "offset", "partition", lastBankBalance FROM ok_customers WHERE lastBankBalance IS NOT NULL
  UNION ALL
  SELECT key, ts, 1 AS input, "offset", "partition", lastBankBalance FROM decoded_accounts
  WHERE key IS NOT NULL AND status = 'ok' AND lastBankBalance IS NOT NULL),
steps AS (
  SELECT *, lastBankBalance AS b,
         lastBankBalance - coalesce(lag(lastBankBalance) OVER (PARTITION BY key ORDER BY ts, input, "offset", "partition"), 0) AS d
  FROM both_inputs)
SELECT key, last(b ORDER BY ts, input, "offset", "partition") AS previousBalance,
       sum(greatest(-d, 0)) AS amountWithdrawn, sum(greatest(d, 0)) AS amountDeposited
FROM steps GROUP BY key"""


def daily_balance_movements(spark: SparkSession, folder: str, grace_ms: int = HOUR_MS) -> DataFrame:
    """Movements per customer key and UTC day, accepting records up to an hour late.

    A record counts only while its day is open: ``day_end + grace`` must be
    after the stream time of its source partition when it arrives.
    """
    raw = topic_log(spark, folder, CUSTOMER_TOPIC)
    plan = SegmentPlan.of(raw, "offset")
    rows = ok_customers(raw, ["key", "partition", "offset", "ts", "lastBankBalance"]).filter(
        F.col("lastBankBalance").isNotNull()
    )
    windowed = with_tumbling_window(rows, "ts", DAY_MS)
    accepted = on_time(windowed, ["partition"], ["offset"], grace_ms, plan).filter("on_time")
    folded = balance_fold(accepted, ["key", "window_start", "window_end"], ARRIVAL, "lastBankBalance", plan)
    return folded.select("key", "window_start", "window_end", *MOVEMENT_COLUMNS)


DAILY_BALANCE_MOVEMENTS_SQL = f"""WITH {OK_CUSTOMERS_CTE},
rows AS (
  SELECT *, (to_timestamp(0) + to_milliseconds((epoch_ms(ts) // 86400000) * 86400000)) AS window_start,
         max(ts) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
  FROM ok_customers WHERE lastBankBalance IS NOT NULL),
counted AS (SELECT * FROM rows WHERE window_start + INTERVAL 1 DAY + INTERVAL 1 HOUR > stream_time),
steps AS (
  SELECT *, lastBankBalance AS b,
         lastBankBalance - coalesce(lag(lastBankBalance) OVER (PARTITION BY key, window_start ORDER BY "offset", "partition"), 0) AS d
  FROM counted)
SELECT key, window_start, window_start + INTERVAL 1 DAY AS window_end,
       last(b ORDER BY "offset", "partition") AS previousBalance,
       sum(greatest(-d, 0)) AS amountWithdrawn, sum(greatest(d, 0)) AS amountDeposited
FROM steps GROUP BY key, window_start"""


def _falls_in_segments(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs of falling balances in stretches of customers' records: the run each
    stretch begins with, the one it ends with and the longest."""
    balances, begins = rows["lastBankBalance"].to_numpy(), np.flatnonzero(rows[BEGINS])
    falls = np.r_[False, balances[1:] < balances[:-1]]
    falls[begins] = False
    place, ends = np.arange(len(falls)), np.r_[begins[1:], len(falls)]
    run = place - np.maximum.accumulate(np.where(falls, 0, place))
    breaks = np.flatnonzero(~falls)
    head_ends = np.r_[breaks, len(falls)][np.searchsorted(breaks, begins) + 1]
    return pd.DataFrame(
        {
            "key": rows["key"].to_numpy()[begins],
            SEG: rows[SEG].to_numpy()[begins],
            "first": balances[begins],
            "last": balances[ends - 1],
            "unbroken": head_ends == ends,
            "head": head_ends - begins - 1,
            "tail": run[ends - 1],
            "longest": np.maximum.reduceat(run, begins),
        }
    )


def _longest_falls(segments: pd.DataFrame) -> pd.DataFrame:
    """The longest run of each customer, also across the ends of segments."""
    begins, first, last = (segments[c].to_numpy() for c in (BEGINS, "first", "last"))
    unbroken, head, tail = (segments[c].to_numpy() for c in ("unbroken", "head", "tail"))
    goes_on = np.r_[False, first[1:] < last[:-1]] & ~begins
    # A run grows by every segment that it passes through as a whole.
    through = goes_on & unbroken
    grown = np.cumsum(np.where(through, head + 1, 0))
    since = np.maximum.accumulate(np.where(through, 0, np.arange(len(head))))
    run = np.where(unbroken, head, tail)[since] + grown - grown[since]
    joined = head + np.where(goes_on, np.r_[0, run[:-1]] + 1, 0)
    longest = np.maximum.reduceat(np.maximum(joined, segments["longest"].to_numpy()), np.flatnonzero(begins))
    return pd.DataFrame({"key": segments["key"].to_numpy()[begins], "falls": longest})


def longest_balance_decline(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer key, how many times in a row the balance fell at most, to
    find customers who are drawing down their account."""
    raw = topic_log(spark, folder, CUSTOMER_TOPIC)
    rows = ok_customers(raw, ["key", "partition", "offset", "lastBankBalance"]).filter(F.col("lastBankBalance").isNotNull())
    summary = f"key string, {SEG} long, first double, last double, unbroken boolean, head long, tail long, longest long"
    plan = SegmentPlan.of(raw, "offset")
    return ordered_fold(rows, ["key"], ARRIVAL, plan, _falls_in_segments, summary, _longest_falls, "key string, falls long", together=True)


LONGEST_BALANCE_DECLINE_SQL = f"""WITH {OK_CUSTOMERS_CTE},
steps AS (
  SELECT key, lastBankBalance < lag(lastBankBalance) OVER arrival AS falls, row_number() OVER arrival AS n
  FROM ok_customers WHERE lastBankBalance IS NOT NULL
  WINDOW arrival AS (PARTITION BY key ORDER BY "offset", "partition")),
runs AS (
  SELECT key, count(*) AS length
  FROM (SELECT key, n - row_number() OVER (PARTITION BY key ORDER BY n) AS run FROM steps WHERE falls) GROUP BY key, run)
SELECT key, coalesce(max(length), 0) AS falls
FROM (SELECT DISTINCT key FROM steps) LEFT JOIN runs USING (key) GROUP BY key"""
