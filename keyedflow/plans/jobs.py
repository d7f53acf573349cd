"""Scheduled jobs that publish the aggregate queries' side outputs.

Each job computes its query once, then writes what a downstream reader
needs:

- a **named table** (``operators.tables.materialize``): the final state per
  key or per (key, window), registered under a view name;
- a **changelog**: the state after every input record, in arrival order,
  so a consumer can replay how the table evolved;
- **log lines**: one human-readable line per update.

All outputs are derived with the same skew-safe operators as the queries
(segmented running counts and folds, aggregations with map-side combining).
Writers overwrite their own folders, so a rerun replaces its output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.ordered import SegmentPlan, balance_changelog, running_count, running_max
from keyedflow.operators.tables import materialize
from keyedflow.operators.transforms import fan_out_case, keep_adults
from keyedflow.operators.windows import within_retention
from keyedflow.plans import counts, joins, movements, windowed
from keyedflow.plans.inputs import CUSTOMER_RECORD_COLUMNS, CUSTOMER_TOPIC, ok_customers, topic_log
from keyedflow.sources.sinks import write_table, write_text_lines

ARRIVAL = ["offset", "partition"]


def _epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts).cast("string")


def count_updates(rows: DataFrame, key: str, plan: SegmentPlan) -> DataFrame:
    """Every update of a per-key count: the running count after each record
    (``key, partition, offset, count``) and its log line ``key => count``."""
    updates = running_count(rows, [key], ARRIVAL, "count", plan)
    return updates.select(
        key, "partition", "offset", "count", F.format_string("%s => %d", F.col(key).cast("string"), F.col("count")).alias("line")
    )


def _adult_rows(spark: SparkSession, folder: str, columns: list[str]) -> tuple[DataFrame, SegmentPlan]:
    raw = topic_log(spark, folder, CUSTOMER_TOPIC)
    return ok_customers(raw, columns), SegmentPlan.of(raw, "offset")


def count_job(spark: SparkSession, folder: str, which: str, log_dir: str, name: str | None = None) -> DataFrame:
    """Publish one of the count tables and log each of its updates.

    ``which`` is ``by_key`` (age >= 25, key as it is), ``by_account_number``
    (age >= 25, per account), ``fanned`` (eligible fanned keys) or
    ``fanned_copies`` (fanned keys with placeholder copies, two rows per
    record).  Returns the named table.
    """
    if which == "by_key":
        rows, plan = _adult_rows(spark, folder, ["key", "partition", "offset", "age"])
        rows, key, final = rows.filter(F.col("age") >= 25), "key", counts.adult_count_by_key(spark, folder)
    elif which == "by_account_number":
        rows, plan = _adult_rows(spark, folder, ["partition", "offset", "age", "accountNumber"])
        rows = rows.filter((F.col("age") >= 25) & F.col("accountNumber").isNotNull())
        key, final = "accountNumber", counts.adult_count_by_account_number(spark, folder)
    elif which in ("fanned", "fanned_copies"):
        rows, plan = _adult_rows(spark, folder, ["key", "partition", "offset", "age"])
        rows, key = rows.transform(keep_adults).transform(fan_out_case), "key"
        final = counts.fanned_count_by_key(spark, folder) if which == "fanned" else counts.fanned_copies_count_by_key(spark, folder)
    else:
        raise ValueError(f"unknown count table {which!r}")
    updates = count_updates(rows, key, plan)
    if which == "fanned_copies":
        # Each record adds its original and then its placeholder copy: two updates.
        updates = updates.withColumn(
            "count", F.explode(F.array(F.col("count") * 2 - 1, F.col("count") * 2))
        ).withColumn("line", F.format_string("%s => %d", F.col(key), F.col("count")))
    write_text_lines(updates, "line", log_dir)
    return materialize(final, name or f"{which}_counts")


def movements_job(spark: SparkSession, folder: str, changelog_dir: str, name: str = "balance_movements") -> DataFrame:
    """Publish the per-key movement table and its changelog (state after
    every folded record)."""
    write_table(movements.balance_changelog_rows(spark, folder), changelog_dir)
    return materialize(movements.balance_movements(spark, folder), name)


def cogroup_job(spark: SparkSession, folder: str, changelog_dir: str, name: str = "kb_movements") -> DataFrame:
    """Publish the shared K/B movement table and its changelog."""
    from keyedflow.functions.keys import branch_of

    raw = topic_log(spark, folder, CUSTOMER_TOPIC)
    plan = SegmentPlan.of(raw, "offset")
    rows = (
        ok_customers(raw, ["key", "partition", "offset", "lastBankBalance"])
        .filter(F.col("lastBankBalance").isNotNull())
        .filter(branch_of(F.col("key")).isin("K", "B"))
    )
    log = balance_changelog(rows, ["key"], ARRIVAL, "lastBankBalance", plan)
    write_table(log.select("key", "partition", "offset", *movements.MOVEMENT_COLUMNS), changelog_dir)
    return materialize(movements.cogroup_k_b_movements(spark, folder), name)


def windowed_count_job(
    spark: SparkSession,
    folder: str,
    changelog_dir: str,
    log_dir: str,
    window_ms: int = windowed.SHORT_WINDOW_MS,
    grace_ms: int = windowed.SHORT_GRACE_MS,
    retention_ms: int | None = windowed.SHORT_RETENTION_MS,
    name: str = "windowed_counts",
) -> DataFrame:
    """Publish windowed counts as a named window store, their changelog (the
    count of a key's window after each counted record) and log lines
    ``[key@start-end] => count`` (window bounds in epoch milliseconds).

    With ``retention_ms`` the store view keeps only windows starting after
    the latest counted event time minus the retention.
    """
    rows = windowed.counted_fanned_rows(spark, folder, window_ms, grace_ms, [])
    raw = topic_log(spark, folder, CUSTOMER_TOPIC)
    plan = SegmentPlan.of(raw, "offset")
    updates = running_count(rows, ["key", "window_start", "window_end"], ARRIVAL, "count", plan)
    line = F.format_string(
        "[%s@%s-%s] => %d", F.col("key"), _epoch_ms(F.col("window_start")), _epoch_ms(F.col("window_end")), F.col("count")
    )
    updates = updates.select("key", "window_start", "window_end", "partition", "offset", "count", line.alias("line"))
    write_table(updates.drop("line"), changelog_dir)
    write_text_lines(updates, "line", log_dir)
    totals = rows.groupBy("key", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("count"), F.max("ts").alias("latest_ts")
    )
    stored = materialize(totals, f"{name}_all")
    if retention_ms is None:
        view = stored.drop("latest_ts")
    else:
        latest = stored.agg(F.max("latest_ts")).first()[0]
        view = stored.drop("latest_ts") if latest is None else within_retention(stored, F.lit(latest), retention_ms).drop("latest_ts")
    view.createOrReplaceTempView(name)
    return spark.table(name)


def windowed_movements_job(spark: SparkSession, folder: str, changelog_dir: str, name: str = "windowed_movements") -> DataFrame:
    """Publish 500 ms windowed movements as a window store with 1-second
    retention, and the changelog of every window's state after each record."""
    rows = windowed.counted_fanned_rows(
        spark, folder, windowed.SHORT_WINDOW_MS, windowed.SHORT_GRACE_MS, ["lastBankBalance"], need_balance=True
    )
    plan = SegmentPlan.of(topic_log(spark, folder, CUSTOMER_TOPIC), "offset")
    log = balance_changelog(rows, ["key", "window_start", "window_end"], ARRIVAL, "lastBankBalance", plan)
    write_table(log.select("key", "window_start", "window_end", "partition", "offset", *movements.MOVEMENT_COLUMNS), changelog_dir)
    final = windowed.windowed_movements_500ms(spark, folder)
    latest = rows.agg(F.max("ts")).first()[0]
    stored = materialize(final, f"{name}_all")
    view = stored if latest is None else within_retention(stored, F.lit(latest), windowed.SHORT_RETENTION_MS)
    view.createOrReplaceTempView(name)
    return spark.table(name)


def running_winner(rows: DataFrame, group: list[str], payload: list[str], plan: SegmentPlan) -> DataFrame:
    """After every record, the group's highest-balance record so far (the
    earliest wins a tie): the changelog of a highest-balance table."""
    rank = F.struct(
        F.col("lastBankBalance").alias("b"),
        (-F.col("offset")).alias("o"),
        (-F.col("partition")).alias("p"),
        F.struct(*[F.col(c) for c in payload]).alias("w"),
    )
    ranked = rows.withColumn("_rank", rank)
    best = running_max(ranked, group, ARRIVAL, "_rank", "_best", plan)
    return best.select(
        *group,
        F.col("partition").alias("at_partition"),
        F.col("offset").alias("at_offset"),
        *[F.col(f"_best.w.{c}").alias(c) for c in payload],
    )


def highest_balance_job(spark: SparkSession, folder: str, changelog_dir: str, log_dir: str, name: str = "highest_balance") -> DataFrame:
    """Publish the per-key highest-balance table, its changelog (the winner
    after every record) and one log line per update."""
    raw = topic_log(spark, folder, CUSTOMER_TOPIC)
    plan = SegmentPlan.of(raw, "offset")
    rows = (
        ok_customers(raw, CUSTOMER_RECORD_COLUMNS)
        .filter(F.col("lastBankBalance").isNotNull())
        .transform(keep_adults)
        .transform(fan_out_case)
    )
    payload = [c for c in CUSTOMER_RECORD_COLUMNS if c != "key"]
    log = running_winner(rows, ["key"], payload, plan)
    write_table(log, changelog_dir)
    line = F.format_string("%s => %s@%s/%s", F.col("key"), F.col("lastBankBalance"), F.col("partition"), F.col("offset"))
    write_text_lines(log.select(line.alias("line")), "line", log_dir)
    return materialize(counts.fanned_highest_balance(spark, folder), name)


def windowed_highest_balance_job(
    spark: SparkSession, folder: str, changelog_dir: str, name: str = "windowed_highest_balance"
) -> DataFrame:
    """Publish the 5-minute highest-balance window store and its changelog."""
    payload = [c for c in CUSTOMER_RECORD_COLUMNS if c != "key"]
    rows = windowed.counted_fanned_rows(
        spark, folder, windowed.QUERIED_WINDOW_MS, windowed.REDUCE_GRACE_MS, payload, need_balance=True
    )
    plan = SegmentPlan.of(topic_log(spark, folder, CUSTOMER_TOPIC), "offset")
    write_table(running_winner(rows, ["key", "window_start", "window_end"], payload, plan), changelog_dir)
    return materialize(windowed.windowed_highest_balance_5min(spark, folder), name)


def joined_records_log_job(spark: SparkSession, folder: str, log_dir: str) -> str:
    """Log one line per customer/account pair joined within five minutes."""
    pairs = joins.customer_account_join(spark, folder)
    line = F.format_string(
        "%s => customer %s/%s joined account %s/%s: %s %s",
        F.col("key"),
        F.col("partition"),
        F.col("offset"),
        F.col("account_partition"),
        F.col("account_offset"),
        F.col("accountNumber").cast("string"),
        F.col("lastBankBalance").cast("string"),
    )
    return write_text_lines(pairs.select(line.alias("line")), "line", log_dir)
