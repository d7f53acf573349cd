"""What customers and accounts looked like over time.

The jobs read a topic as a history rather than as its latest state: how long each
balance was held, what was known of a customer when an account record came in, and
which record changed which detail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.json_codec import OK, REJECT
from keyedflow.operators.joins import as_of_join
from keyedflow.operators.ordered import SegmentPlan, flat_map_changes, ordered_aggregate, steady_states
from keyedflow.operators.tables import latest_by_key
from keyedflow.operators.windows import sessions
from keyedflow.plans.inputs import (
    ACCOUNT_TOPIC,
    CUSTOMER_TOPIC,
    INTERMEDIATE_TOPIC,
    decoded_customers,
    ok_accounts,
    ok_customers,
    topic_log,
)
from keyedflow.plans.reference_ctes import DECODED_ACCOUNTS_CTE, DECODED_CUSTOMERS_CTE, OK_CUSTOMERS_CTE, decoded_customers_cte

HELD = "since long, until long, balance double, held double, low double, high double"


def _hold(state: tuple, record: tuple) -> tuple:
    """The balance so far was held until this record, whose balance takes over."""
    since, until, balance, held, low, high = state
    at, new = record
    if since is None:
        return at, at, new, 0.0, new, new
    return since, at, new, held + balance * (at - until), min(low, new), max(high, new)


def _hold_on(earlier: tuple, later: tuple) -> tuple:
    """The last balance of one stretch of records was held until the next begins."""
    since, until, balance, held, low, high = earlier
    return since, later[1], later[2], held + balance * (later[0] - until) + later[3], min(low, later[4]), max(high, later[5])


def average_balance_held(spark: SparkSession, folder: str) -> DataFrame:
    """The average balance of every account, weighted by how long each balance was
    held, as a base for interest.  The last balance is held to the latest record of
    any account."""
    raw = topic_log(spark, folder, CUSTOMER_TOPIC)
    rows = ok_customers(raw, ["partition", "offset", "ts", "accountNumber", "lastBankBalance"]).filter(
        F.col("accountNumber").isNotNull() & F.col("lastBankBalance").isNotNull()
    )
    rows = rows.withColumn("at", F.unix_micros("ts"))
    held = ordered_aggregate(
        rows,
        ["accountNumber"],
        ["ts", "offset", "partition"],
        ["at", "lastBankBalance"],
        HELD,
        (None,) * 6,
        _hold,
        _hold_on,
        SegmentPlan.of(raw, "ts"),
    )
    end = held.agg(F.max("until").alias("end"))
    total = (F.col("held") + F.col("balance") * (F.col("end") - F.col("until"))) / (F.col("end") - F.col("since"))
    # Rounding must not carry an average beyond the balances themselves.
    average = F.greatest("low", F.least("high", total))
    return held.join(F.broadcast(end)).select(
        "accountNumber",
        F.timestamp_micros("since").alias("held_from"),
        F.when(F.col("end") == F.col("since"), F.col("balance")).otherwise(average).alias("average_balance"),
    )


AVERAGE_BALANCE_HELD_SQL = f"""WITH {OK_CUSTOMERS_CTE},
held AS (
  SELECT accountNumber, epoch_us(ts) AS since, lastBankBalance AS b,
         coalesce(epoch_us(lead(ts) OVER (PARTITION BY accountNumber ORDER BY ts, "offset", "partition")), epoch_us(max(ts) OVER ())) AS until,
         row_number() OVER (PARTITION BY accountNumber ORDER BY ts DESC, "offset" DESC, "partition" DESC) AS from_last, ts
  FROM ok_customers WHERE accountNumber IS NOT NULL AND lastBankBalance IS NOT NULL)
SELECT accountNumber, min(ts) AS held_from,
       CASE WHEN sum(until - since) = 0 THEN max(b) FILTER (from_last = 1)
            ELSE sum(b * (until - since)) / sum(until - since) END AS average_balance
FROM held GROUP BY accountNumber"""


def _as_staged(account: Column, customer: Column) -> list[Column]:
    """The account record with the details of the customer as staged before it."""
    kept = [account[c].alias(c) for c in ("key", "partition", "offset", "ts", "accountNumber", "lastBankBalance")]
    return [*kept, customer["name"].alias("name"), customer["age"].alias("age"), customer["staged_ts"].alias("staged_ts")]


def account_customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every account record with its customer as known at the record's time, so that
    later changes don't rewrite the past.  A customer deleted by then is unknown."""
    accounts, customers = topic_log(spark, folder, ACCOUNT_TOPIC), topic_log(spark, folder, INTERMEDIATE_TOPIC)
    left = ok_accounts(accounts, ["key", "partition", "offset", "ts", "accountNumber", "lastBankBalance"])
    right = decoded_customers(customers, ["key", "partition", "offset", "ts", "status", "name", "age"]).filter(F.col("status") != REJECT)
    right = right.withColumn("staged_ts", F.when(F.col("status") == "ok", F.col("ts"))).drop("status")
    plan = SegmentPlan.of(accounts.select("ts").unionByName(customers.select("ts")), "ts")
    return as_of_join(left, right, "key", ["ts", "offset", "partition"], ["ts", "offset", "partition"], _as_staged, plan)


ACCOUNT_CUSTOMER_AS_OF_SQL = f"""WITH {DECODED_ACCOUNTS_CTE}, {decoded_customers_cte("customer_intermediate", "staged")},
pairs AS (
  SELECT a.key, a."partition", a."offset", a.ts, a.accountNumber, a.lastBankBalance,
         s.name, s.age, CASE WHEN s.status = 'ok' THEN s.ts END AS staged_ts,
         row_number() OVER (PARTITION BY a."partition", a."offset" ORDER BY s.ts DESC NULLS LAST, s."offset" DESC, s."partition" DESC) AS n
  FROM decoded_accounts a LEFT JOIN staged s ON s.key = a.key AND s.ts <= a.ts AND s.status <> 'reject'
  WHERE a.key IS NOT NULL AND a.status = 'ok')
SELECT * EXCLUDE n FROM pairs WHERE n = 1"""

AUDITED_FIELDS = ("customerId", "name", "age", "accountNumber")


def changed_fields(record: Column, previous: Column) -> Column:
    """A row for each audited field that differs from the previous record."""
    fields = [
        F.struct(F.lit(f).alias("field"), previous[f].cast("string").alias("old_value"), record[f].cast("string").alias("new_value"))
        for f in AUDITED_FIELDS
    ]
    return F.filter(F.array(*fields), lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))


def customer_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One row for every field that a customer record changed, with the old and the
    new value.  A deleted customer's fields change to null."""
    raw = topic_log(spark, folder, CUSTOMER_TOPIC)
    rows = decoded_customers(raw.filter(F.col("key").isNotNull()), ["key", "partition", "offset", "ts", "status", *AUDITED_FIELDS])
    rows = rows.filter(F.col("status") != REJECT).drop("status")
    kept = ["key", "partition", "offset", "ts"]
    return flat_map_changes(rows, ["key"], ["offset", "partition"], changed_fields, SegmentPlan.of(raw, "offset"), kept)


CUSTOMER_CHANGE_AUDIT_SQL = f"""WITH {DECODED_CUSTOMERS_CTE},
fields AS (
  SELECT key, "partition", "offset", ts, unnest(['customerId', 'name', 'age', 'accountNumber']) AS field,
         unnest([customerId, name, age::VARCHAR, accountNumber::VARCHAR]) AS new_value
  FROM decoded_customers WHERE key IS NOT NULL AND status <> 'reject'),
steps AS (
  SELECT key, "partition", "offset", ts, field,
         lag(new_value) OVER (PARTITION BY key, field ORDER BY "offset", "partition") AS old_value, new_value
  FROM fields)
SELECT * FROM steps WHERE old_value IS DISTINCT FROM new_value"""


def customer_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of a customer's details with the time it was valid, so that a report
    can be repeated as of any moment.

    Records count in the order of their times, so a late one may split a version; of
    equal times the last to arrive counts.  A balance alone makes no new version, and a
    deleted customer has none until the next record.
    """
    raw = topic_log(spark, folder, CUSTOMER_TOPIC)
    rows = decoded_customers(raw.filter(F.col("key").isNotNull()), ["key", "partition", "offset", "ts", "status", *AUDITED_FIELDS])
    states = latest_by_key(rows.filter(F.col("status") != REJECT), ["key", "ts"], ["offset", "partition"])
    found = steady_states(states, ["key"], "ts", ["status", *AUDITED_FIELDS], SegmentPlan.of(raw, "ts"))
    return found.filter(F.col("status") == OK).select("key", F.col("since").alias("valid_from"), F.col("until").alias("valid_to"), *AUDITED_FIELDS)


CUSTOMER_VERSION_HISTORY_SQL = f"""WITH {DECODED_CUSTOMERS_CTE},
states AS (
  SELECT key, ts, row(status, customerId, name, age, accountNumber) AS state, status, customerId, name, age, accountNumber
  FROM decoded_customers WHERE key IS NOT NULL AND status <> 'reject'
  QUALIFY row_number() OVER (PARTITION BY key, ts ORDER BY "offset" DESC, "partition" DESC) = 1),
compared AS (SELECT *, lag(state) OVER (PARTITION BY key ORDER BY ts) AS before FROM states),
starts AS (
  SELECT *, lead(ts) OVER (PARTITION BY key ORDER BY ts) AS valid_to FROM compared WHERE state IS DISTINCT FROM before)
SELECT key, ts AS valid_from, valid_to, customerId, name, age, accountNumber FROM starts WHERE status = 'ok'"""


SESSION_GAP_MS = 5 * 60 * 1000


def customer_sessions(spark: SparkSession, folder: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Every customer's visits: records with no longer pause than the gap between them,
    with the balance at the start and end of each visit.  A late record takes its place
    by time and may join two visits."""
    rows = ok_customers(topic_log(spark, folder, CUSTOMER_TOPIC), ["key", "partition", "offset", "ts", "lastBankBalance"])
    found = sessions(rows, ["key"], ["ts", "offset", "partition"], "lastBankBalance", gap_ms)
    return found.withColumnsRenamed({"first_value": "first_balance", "last_value": "last_balance"})


CUSTOMER_SESSIONS_SQL = f"""WITH {OK_CUSTOMERS_CTE},
marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER one > INTERVAL 5 MINUTE, true) AS begins FROM ok_customers
  WINDOW one AS (PARTITION BY key ORDER BY ts, "offset", "partition")),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY key ORDER BY ts, "offset", "partition") AS session FROM marked)
SELECT key, min(ts) AS session_start, max(ts) AS session_end, count(*) AS count,
       first(lastBankBalance ORDER BY ts, "offset", "partition") FILTER (lastBankBalance IS NOT NULL) AS first_balance,
       last(lastBankBalance ORDER BY ts, "offset", "partition") FILTER (lastBankBalance IS NOT NULL) AS last_balance
FROM numbered GROUP BY key, session"""
