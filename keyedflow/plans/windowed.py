"""Tumbling-window jobs with per-partition lateness, retention and window fetches.

Lateness follows the stream-time rule (see ``keyedflow.operators.windows``):
per source partition, in offset order, the stream time is the largest event
time seen so far, and a record counts only while
``window_end + grace > stream time``.  Stream time is computed over the
records the job keeps *before* fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.time import DAY_MS, MINUTE_MS, SECOND_MS
from keyedflow.operators.ordered import SegmentPlan, balance_fold
from keyedflow.operators.tables import materialize, top_by
from keyedflow.operators.transforms import fan_out_case, keep_adults
from keyedflow.operators.windows import on_time, with_tumbling_window, within_retention
from keyedflow.plans.inputs import CUSTOMER_RECORD_COLUMNS, CUSTOMER_TOPIC, STORE_FETCHES, ok_customers, table_path, topic_log
from keyedflow.plans.reference_ctes import ELIGIBLE_CUSTOMERS_CTE, OK_CUSTOMERS_CTE
from keyedflow.session import fresh_location
from keyedflow.sources.sinks import write_table

SHORT_WINDOW_MS = 500
SHORT_GRACE_MS = 10
SHORT_RETENTION_MS = SECOND_MS
QUERIED_WINDOW_MS = 5 * MINUTE_MS
QUERIED_RETENTION_MS = 6 * MINUTE_MS
# An unset grace is a day less the window size.
REDUCE_GRACE_MS = 24 * 60 * MINUTE_MS - 5 * MINUTE_MS

WINDOW_STORE = "windowed_counts_5min"


def bucket_sql(ts: str, size_ms: int) -> str:
    """Reference SQL: start of the epoch-aligned window of ``size_ms`` holding ``ts``."""
    return f"(to_timestamp(0) + to_milliseconds((epoch_ms({ts}) // {size_ms}) * {size_ms}))"


def _late_input(spark: SparkSession, folder: str, window_ms: int, grace_ms: int) -> DataFrame:
    raw = topic_log(spark, folder, CUSTOMER_TOPIC)
    plan = SegmentPlan.of(raw, "offset")
    rows = ok_customers(raw, ["key", "partition", "offset", "ts"])
    return on_time(with_tumbling_window(rows, "ts", window_ms), ["partition"], ["offset"], grace_ms, plan)


def late_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records a 500 ms window with 10 ms grace drops as late, with
    the stream time that had already closed their window."""
    timed = _late_input(spark, folder, SHORT_WINDOW_MS, SHORT_GRACE_MS)
    return timed.filter(~F.col("on_time")).select("key", "partition", "offset", "ts", "window_end", "stream_time")


LATE_RECORD_REPORT_SQL = f"""WITH {OK_CUSTOMERS_CTE},
timed AS (
  SELECT *, {bucket_sql('ts', 500)} + INTERVAL 500 MILLISECOND AS window_end,
         max(ts) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
  FROM ok_customers)
SELECT key, "partition", "offset", ts, window_end, stream_time FROM timed
WHERE window_end + INTERVAL 10 MILLISECOND <= stream_time"""


def daily_late_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Late records per source partition and UTC day of their event time."""
    late = late_record_report(spark, folder)
    utc_day = F.date_from_unix_date(F.floor(F.unix_millis(F.col("ts")) / F.lit(DAY_MS)).cast("int"))
    return late.groupBy("partition", utc_day.alias("day")).agg(F.count(F.lit(1)).alias("late"))


DAILY_LATE_COUNTS_SQL = f"""WITH late AS ({LATE_RECORD_REPORT_SQL})
SELECT "partition", DATE '1970-01-01' + CAST(epoch_ms(ts) // 86400000 AS INTEGER) AS day,
       count(*) AS late
FROM late GROUP BY 1, 2"""


def counted_fanned_rows(
    spark: SparkSession,
    folder: str,
    window_ms: int,
    grace_ms: int,
    extra: list[str],
    need_balance: bool = False,
    plan: SegmentPlan | None = None,
) -> DataFrame:
    """Eligible records accepted by the window grace rule, fanned out, with
    ``window_start`` and ``window_end``.  A caller that has a segment plan of
    the customer log can pass it on."""
    raw = topic_log(spark, folder, CUSTOMER_TOPIC)
    plan = plan or SegmentPlan.of(raw, "offset")
    cols = list(dict.fromkeys(["key", "partition", "offset", "ts", "age", *extra]))
    rows = ok_customers(raw, cols).transform(keep_adults)
    if need_balance:
        rows = rows.filter(F.col("lastBankBalance").isNotNull())
    timed = on_time(with_tumbling_window(rows, "ts", window_ms), ["partition"], ["offset"], grace_ms, plan)
    return timed.filter("on_time").drop("on_time", "stream_time").transform(fan_out_case)


def _window_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key", "window_start", "window_end").agg(F.count(F.lit(1)).alias("count"))


def windowed_count_500ms(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible fanned records per key in 500 ms windows, 10 ms grace."""
    return _window_counts(counted_fanned_rows(spark, folder, SHORT_WINDOW_MS, SHORT_GRACE_MS, []))


def _windowed_count_sql(window_ms: int, grace_ms: int) -> str:
    return f"""WITH {ELIGIBLE_CUSTOMERS_CTE},
timed AS (
  SELECT *, {bucket_sql('ts', window_ms)} AS window_start,
         max(ts) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
  FROM eligible),
counted AS (SELECT * FROM timed WHERE window_start + INTERVAL {window_ms + grace_ms} MILLISECOND > stream_time),
fanned AS (SELECT lower(key) AS key, window_start, ts FROM counted UNION ALL SELECT upper(key), window_start, ts FROM counted)"""


WINDOWED_COUNT_500MS_SQL = f"""{_windowed_count_sql(500, 10)}
SELECT key, window_start, window_start + INTERVAL 500 MILLISECOND AS window_end, count(*) AS count
FROM fanned GROUP BY key, window_start"""


def windowed_count_5min(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible fanned records per key in 5-minute windows, 10 ms grace."""
    return _window_counts(counted_fanned_rows(spark, folder, QUERIED_WINDOW_MS, SHORT_GRACE_MS, []))


WINDOWED_COUNT_5MIN_SQL = f"""{_windowed_count_sql(300000, 10)}
SELECT key, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS count
FROM fanned GROUP BY key, window_start"""


def windowed_highest_balance_5min(spark: SparkSession, folder: str) -> DataFrame:
    """Per fanned key and 5-minute window, the record with the highest
    balance (earliest wins a tie), with a day's grace less the window."""
    payload = [c for c in CUSTOMER_RECORD_COLUMNS if c != "key"]
    rows = counted_fanned_rows(spark, folder, QUERIED_WINDOW_MS, REDUCE_GRACE_MS, payload, need_balance=True)
    rank = [-F.col("lastBankBalance"), F.col("offset"), F.col("partition")]
    top = top_by(rows, ["key", "window_start", "window_end"], rank, payload)
    return top.select("key", "window_start", "window_end", *payload)


WINDOWED_HIGHEST_BALANCE_5MIN_SQL = f"""WITH {ELIGIBLE_CUSTOMERS_CTE},
timed AS (
  SELECT *, {bucket_sql('ts', 300000)} AS window_start,
         max(ts) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
  FROM eligible WHERE lastBankBalance IS NOT NULL),
counted AS (SELECT * FROM timed WHERE window_start + INTERVAL 5 MINUTE + INTERVAL {REDUCE_GRACE_MS} MILLISECOND > stream_time),
fanned AS (SELECT lower(key) AS fkey, * FROM counted UNION ALL SELECT upper(key) AS fkey, * FROM counted),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fkey, window_start ORDER BY lastBankBalance DESC, "offset", "partition") AS rn
  FROM fanned)
SELECT fkey AS key, window_start, window_start + INTERVAL 5 MINUTE AS window_end, "partition", "offset", ts,
       customerId, name, age, accountNumber, lastBankBalance, accountCreationTime, accountLastUsed
FROM ranked WHERE rn = 1"""


def windowed_movements_500ms(spark: SparkSession, folder: str) -> DataFrame:
    """Deposits and withdrawals per fanned key and 500 ms window, the fold
    restarting from zero in every window."""
    plan = SegmentPlan.of(topic_log(spark, folder, CUSTOMER_TOPIC), "offset")
    rows = counted_fanned_rows(spark, folder, SHORT_WINDOW_MS, SHORT_GRACE_MS, ["lastBankBalance"], need_balance=True, plan=plan)
    folded = balance_fold(rows, ["key", "window_start", "window_end"], ["offset", "partition"], "lastBankBalance", plan)
    return folded.select("key", "window_start", "window_end", "previousBalance", "amountWithdrawn", "amountDeposited")


WINDOWED_MOVEMENTS_500MS_SQL = f"""WITH {ELIGIBLE_CUSTOMERS_CTE},
timed AS (
  SELECT *, {bucket_sql('ts', 500)} AS window_start,
         max(ts) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
  FROM eligible WHERE lastBankBalance IS NOT NULL),
counted AS (SELECT * FROM timed WHERE window_start + INTERVAL 510 MILLISECOND > stream_time),
fanned AS (SELECT lower(key) AS fkey, * FROM counted UNION ALL SELECT upper(key) AS fkey, * FROM counted),
steps AS (
  SELECT *, lastBankBalance - coalesce(lag(lastBankBalance) OVER (PARTITION BY fkey, window_start ORDER BY "offset", "partition"), 0) AS d
  FROM fanned)
SELECT fkey AS key, window_start, window_start + INTERVAL 500 MILLISECOND AS window_end,
       last(lastBankBalance ORDER BY "offset", "partition") AS previousBalance,
       sum(greatest(-d, 0)) AS amountWithdrawn, sum(greatest(d, 0)) AS amountDeposited
FROM steps GROUP BY fkey, window_start"""


def window_retention_view(spark: SparkSession, folder: str) -> DataFrame:
    """The 500 ms windowed counts a 1-second retention still keeps at the end of input.

    The named store holds only those: windows that start at or before
    ``T - retention`` are expired from it, ``T`` being the latest event time
    counted.
    """
    rows = counted_fanned_rows(spark, folder, SHORT_WINDOW_MS, SHORT_GRACE_MS, [])
    counts = rows.groupBy("key", "window_start", "window_end").agg(F.count(F.lit(1)).alias("count"), F.max("ts").alias("latest_ts"))
    counts = spark.read.parquet(write_table(counts, fresh_location(spark, "windowed-counts")))
    latest = F.lit(counts.agg(F.max("latest_ts")).first()[0]).cast("timestamp")
    return materialize(within_retention(counts, latest, SHORT_RETENTION_MS).drop("latest_ts"), "windowed_counts_500ms")


WINDOW_RETENTION_VIEW_SQL = f"""WITH counts AS ({_windowed_count_sql(500, 10)}
SELECT key, window_start, window_start + INTERVAL 500 MILLISECOND AS window_end, count(*) AS count, max(ts) AS latest_ts
FROM fanned GROUP BY key, window_start)
SELECT key, window_start, window_end, count FROM counts
WHERE window_start > (SELECT max(latest_ts) FROM counts) - INTERVAL 1 SECOND"""


def materialize_window_store(spark: SparkSession, folder: str, name: str = WINDOW_STORE) -> DataFrame:
    """Materialize the 5-minute window store at event-time resolution:
    ``(key, window_start, ts) -> count``, so it can answer what it held at
    any moment (only rows with ``ts`` up to that moment)."""
    rows = counted_fanned_rows(spark, folder, QUERIED_WINDOW_MS, SHORT_GRACE_MS, [])
    per_instant = rows.groupBy("key", "window_start", "ts").agg(F.count(F.lit(1)).alias("count"))
    return materialize(per_instant, name)


def fetch_windows(store: DataFrame, fetches: DataFrame, window_ms: int, retention_ms: int) -> DataFrame:
    """Answer window fetches ``(fetch_id, key, from_ts, to_ts, requested_at)``
    from a stored window table ``(key, window_start, ts, count)``: one row per
    readable window of the key that starts within ``[from_ts, to_ts]`` and
    has a positive count as of ``requested_at``.

    A window is readable while ``window_start > requested_at - retention``,
    and it can only hold rows as of the request if it starts by then, so
    every fetch names at most ``retention / window + 1`` candidate windows.
    The count as of the request is read in two bounded parts: whole seconds
    before the request from a per-second rollup (at most window/1 s rows per
    candidate), and the request's own second at full resolution.  No request
    ever scans a whole busy window.
    """
    req_us = F.unix_micros(F.col("requested_at"))
    lo_us = F.greatest(F.unix_micros(F.col("from_ts")), req_us - F.lit(retention_ms * 1000) + F.lit(1))
    hi_us = F.least(F.unix_micros(F.col("to_ts")), req_us)
    w_us = window_ms * 1000
    first = F.ceil(lo_us / F.lit(w_us)).cast("bigint") * F.lit(w_us)
    last = F.floor(hi_us / F.lit(w_us)).cast("bigint") * F.lit(w_us)
    candidates = (
        fetches.filter(F.col("key").isNotNull() & (F.col("from_ts") <= F.col("to_ts")))
        .withColumn("_first", first)
        .withColumn("_last", last)
        .filter(F.col("_first") <= F.col("_last"))
        .select(
            "fetch_id",
            "key",
            "requested_at",
            F.explode(F.sequence(F.col("_first"), F.col("_last"), F.lit(w_us))).alias("_start_us"),
        )
        .withColumn("window_start", F.timestamp_micros(F.col("_start_us")))
        .withColumn("_req_second", F.floor(req_us / F.lit(1_000_000)).cast("bigint"))
        .drop("_start_us")
    )
    # Only windows that some request names are aggregated.
    wanted = candidates.select("key", "window_start").distinct()
    instants = store.join(wanted, on=["key", "window_start"], how="left_semi").select(
        "key", "window_start", "ts", "count", F.floor(F.unix_micros(F.col("ts")) / F.lit(1_000_000)).cast("bigint").alias("_second")
    )
    seconds = instants.groupBy("key", "window_start", "_second").agg(F.sum("count").alias("count"))
    whole = (
        candidates.join(seconds, on=["key", "window_start"], how="inner")
        .filter(F.col("_second") < F.col("_req_second"))
        .select("fetch_id", "key", "window_start", "count")
    )
    partial = (
        candidates.join(
            instants.withColumnRenamed("_second", "_req_second"), on=["key", "window_start", "_req_second"], how="inner"
        )
        .filter(F.col("ts") <= F.col("requested_at"))
        .select("fetch_id", "key", "window_start", "count")
    )
    return (
        whole.unionByName(partial)
        .groupBy("fetch_id", "key", "window_start")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") > 0)
    )


def window_store_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Answer the recorded fetch requests against the materialized 5-minute count store."""
    store = materialize_window_store(spark, folder)
    fetches = spark.read.parquet(table_path(folder, STORE_FETCHES))
    answers = fetch_windows(store, fetches, QUERIED_WINDOW_MS, QUERIED_RETENTION_MS)
    return answers.select("fetch_id", "key", "window_start", F.col("count").cast("bigint").alias("count")).orderBy(
        "fetch_id", "window_start"
    )


WINDOW_STORE_FETCH_SQL = f"""{_windowed_count_sql(300000, 10)}
SELECT f.fetch_id, f.key, c.window_start, count(*) AS count
FROM store_fetches f JOIN fanned c
  ON c.key = f.key AND c.window_start BETWEEN f.from_ts AND f.to_ts
 AND c.window_start > f.requested_at - INTERVAL 6 MINUTE AND c.ts <= f.requested_at
GROUP BY f.fetch_id, f.key, c.window_start"""
