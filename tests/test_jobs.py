"""The writing jobs: what they write reads back as the query's rows, and a
rerun replaces instead of appending."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from keyedflow.plans import records, routing, tables
from tests.compare import assert_same
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "odd")


def _out(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="keyedflow-out-"), name)


def test_copy_job_splits_copies_and_quarantine(spark, folder):
    out, quarantine = _out("copy"), _out("quarantine")
    records.copy_customer_topic_job(spark, folder, out, quarantine)
    assert_same(spark.read.parquet(out), records.copy_customer_topic(spark, folder).toPandas())
    assert_same(spark.read.parquet(quarantine), records.customer_payload_rejects(spark, folder).toPandas())


def test_rejected_account_payloads_are_quarantined_unchanged(spark, folder):
    out = _out("account-quarantine")
    records.quarantine_account_rejects_job(spark, folder, out)
    rejected = records.decode_account_records(spark, folder).filter("status = 'reject'")
    kept = spark.read.parquet(out)
    assert kept.columns == ["key", "value", "partition", "offset", "ts"]
    assert {(r["partition"], r["offset"]) for r in kept.collect()} == {(r["partition"], r["offset"]) for r in rejected.collect()}
    assert kept.filter("value IS NULL").count() == 0


def test_route_job_writes_one_folder_per_topic(spark, folder):
    out = _out("routed")
    routing.route_by_key_initial_job(spark, folder, out)
    topics = sorted(d for d in os.listdir(out) if d.startswith("out_topic="))
    assert topics == [f"out_topic={t}-output" for t in ["b", "k", "other", "p", "u", "v"]]
    back = spark.read.parquet(out).select("out_topic", "key", "value", "partition", "offset", "ts")
    assert_same(back, routing.route_by_key_initial(spark, folder).toPandas())


def test_publish_job_is_keyed_and_replaces_on_rerun(spark, folder):
    out = _out("topic")
    records.publish_customer_profiles_job(spark, folder, out)
    records.publish_customer_profiles_job(spark, folder, out)
    back = spark.read.parquet(out)
    profiles = spark.read.parquet(os.path.join(folder, "customer_profiles.parquet"))
    assert back.count() == profiles.count()
    per_key = back.groupBy("key").agg(F.countDistinct("partition").alias("n"))
    assert per_key.filter("n > 1").count() == 0
    sample = back.filter(F.col("key").isNotNull()).first()
    assert json.loads(sample["value"])["customerId"] == sample["key"]


def test_repartition_job_layout_matches_column(spark, folder):
    out = _out("repartitioned")
    routing.repartition_by_customer_job(spark, folder, out)
    back = spark.read.parquet(out)
    assert back.filter(F.col("key").isNull()).count() == 0
    assert back.groupBy("key").agg(F.countDistinct("new_partition").alias("n")).filter("n > 1").count() == 0
    assert {r[0] for r in back.select("new_partition").distinct().collect()} <= set(range(10))


def test_split_job_partitions_the_input(spark, folder):
    out = _out("split")
    records.filter_complement_split_job(spark, folder, out)
    back = spark.read.parquet(out)
    assert back.count() == records.filter_complement_split(spark, folder).count()
    assert set(os.listdir(out)) >= {"eligible=true", "eligible=false"}


def test_compaction_and_changelog_jobs(spark, folder):
    snap = _out("snapshot")
    tables.compact_intermediate_job(spark, folder, snap)
    assert_same(spark.read.parquet(snap), tables.compact_intermediate_topic(spark, folder).toPandas())
    log = _out("changelog")
    converged = tables.customer_table_changelog_job(spark, folder, log)
    assert_same(converged, tables.customer_table_changelog(spark, folder).toPandas())
    assert spark.read.parquet(log).filter("deleted").count() > 0


def test_text_sinks(spark, folder):
    out = _out("lines")
    records.print_customer_records_job(spark, folder, out, label="audit")
    lines = spark.read.text(out)
    assert lines.count() == records.print_customer_records(spark, folder).count()
    assert lines.filter(~F.col("value").startswith("[audit]: ")).count() == 0
    encoded = _out("json")
    records.encode_customer_profiles_job(spark, folder, encoded)
    first = spark.read.text(encoded).first()["value"]
    assert set(json.loads(first)) == {"customerId", "name", "age", "accountDetails"}


def test_peek_reports_counts_without_changing_rows(spark, folder):
    out = _out("peeked")
    metrics = records.peek_and_copy_job(spark, folder, out)
    copied = spark.read.parquet(out)
    assert metrics["records"] == copied.count()
    assert metrics["tombstones"] == copied.filter(F.col("customerId").isNull()).count()


def test_for_each_visits_every_record(spark, folder):
    seen = spark.sparkContext.accumulator(0)

    def action(record):
        seen.add(1)

    records.for_each_record_job(spark, folder, action)
    distinct = spark.read.parquet(os.path.join(folder, "customer_input.parquet")).distinct().count()
    assert seen.value == distinct


def _last_per(df, group, order=("offset", "partition")):
    from pyspark.sql import Window

    w = Window.partitionBy(*group).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


@pytest.mark.parametrize("which", ["by_key", "by_account_number", "fanned", "fanned_copies"])
def test_count_jobs_publish_table_and_log_updates(spark, folder, which):
    from keyedflow.plans import jobs

    log = _out("count-log")
    table = jobs.count_job(spark, folder, which, log, name=f"t_{which}")
    total = table.agg(F.sum("count")).first()[0]
    assert spark.read.text(log).count() == total
    assert spark.table(f"t_{which}").count() == table.count()


def test_movement_and_window_jobs_changelogs_end_in_the_tables(spark, folder):
    from keyedflow.plans import jobs

    log = _out("movement-log")
    table = jobs.movements_job(spark, folder, log, name="t_movements")
    last = _last_per(spark.read.parquet(log), ["key"]).select("key", "previousBalance", "amountWithdrawn", "amountDeposited")
    assert_same(last, table.toPandas())

    cl, lines = _out("window-log"), _out("window-lines")
    view = jobs.windowed_count_job(spark, folder, cl, lines, retention_ms=None, name="t_windows")
    last = _last_per(spark.read.parquet(cl), ["key", "window_start"]).select("key", "window_start", "window_end", "count")
    assert_same(last, view.toPandas())
    first_line = spark.read.text(lines).first()["value"]
    assert first_line.startswith("[") and "] => " in first_line

    kept = jobs.windowed_count_job(spark, folder, _out("w2"), _out("w3"), name="t_windows_kept")
    assert 0 < kept.count() < view.count()


def test_highest_balance_jobs_changelog_ends_in_the_winner(spark, folder):
    from keyedflow.plans import jobs

    cl, lines = _out("best-log"), _out("best-lines")
    table = jobs.highest_balance_job(spark, folder, cl, lines, name="t_best")
    log = spark.read.parquet(cl)
    last = _last_per(log, ["key"], ("at_offset", "at_partition")).drop("at_offset", "at_partition")
    assert_same(last.select(*table.columns), table.toPandas())
    wcl = _out("wbest-log")
    wtable = jobs.windowed_highest_balance_job(spark, folder, wcl, name="t_wbest")
    wlast = _last_per(spark.read.parquet(wcl), ["key", "window_start"], ("at_offset", "at_partition"))
    assert_same(wlast.select(*wtable.columns), wtable.toPandas())


def test_cogroup_and_join_log_jobs(spark, folder):
    from keyedflow.plans import joins, jobs

    cl = _out("kb-log")
    table = jobs.cogroup_job(spark, folder, cl, name="t_kb")
    last = _last_per(spark.read.parquet(cl), ["key"]).select("key", "previousBalance", "amountWithdrawn", "amountDeposited")
    assert_same(last, table.toPandas())
    wl = _out("wm-log")
    jobs.windowed_movements_job(spark, folder, wl, name="t_wm")
    lines = _out("join-lines")
    jobs.joined_records_log_job(spark, folder, lines)
    assert spark.read.text(lines).count() == joins.customer_account_join(spark, folder).count()


def test_command_line_lists_and_runs_jobs(spark, folder, capsys):
    from keyedflow.__main__ import main

    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "balance_movements" in listed and "stage_customers" not in listed
    out = _out("cli")
    assert main(["run", "fanned_count_by_key", folder, "--out", out]) == 0
    from keyedflow.plans import counts

    assert_same(spark.read.parquet(out), counts.fanned_count_by_key(spark, folder).toPandas())
    assert main(["run", "no_such_job", folder]) == 2
