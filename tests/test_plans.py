"""Physical-plan checks and properties that must hold whatever the data."""

from __future__ import annotations

import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyedflow.operators.ordered import SegmentPlan, balance_fold
from keyedflow.plans import counts, joins, movements, records, routing, tables, windowed
from tests.compare import assert_same
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

BUILT_IN = [
    records.decode_customer_records,
    records.copy_customer_topic,
    routing.route_by_key_initial,
    counts.fanned_count_by_key,
    counts.fanned_highest_balance,
    movements.balance_movements,
    movements.cogroup_customer_account_movements,
    windowed.windowed_count_500ms,
    windowed.windowed_movements_500ms,
    tables.compact_intermediate_topic,
]


def _plan(df) -> str:
    df.count()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("job", BUILT_IN, ids=lambda j: j.__name__)
def test_built_in_jobs_run_without_python(spark, small, job):
    plan = _plan(job(spark, small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_lookup_join_broadcasts_the_checked_table(spark, small):
    plan = _plan(tables.lookup_join_intermediate(spark, small))
    assert "BroadcastHashJoin" in plan


def test_routing_and_merging_scan_the_log_once(spark, small):
    for job in (routing.route_by_key_initial, routing.merge_k_and_b_branches):
        df = job(spark, small)
        df.count()
        plan = df._jdf.queryExecution().executedPlan()
        if plan.nodeName() == "AdaptiveSparkPlan":
            plan = plan.executedPlan()
        leaves = plan.collectLeaves()
        scans = [leaves.apply(i).nodeName() for i in range(leaves.size())]
        assert len([s for s in scans if "Scan" in s]) == 1, scans


@pytest.mark.parametrize("job", [joins.customer_account_join, movements.daily_balance_movements], ids=lambda j: j.__name__)
def test_stream_time_over_many_segments_parses_each_log_once(spark, small, monkeypatch, job):
    planned = SegmentPlan.of
    monkeypatch.setattr(SegmentPlan, "of", staticmethod(lambda df, lead: planned(df, lead, 400)))
    # A large log is read in more splits than there are cores.
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        result = job(spark, small)
        assert result.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    parsed = re.findall(r"CollectMetrics (decode-[\w-]+)", plan)
    assert parsed and len(parsed) == len(set(parsed)), plan


def test_results_do_not_depend_on_partition_count(spark, small):
    want = movements.balance_movements(spark, small).toPandas()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "3", "32"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            assert_same(movements.balance_movements(spark, small), want)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


balances = st.lists(
    st.one_of(st.none(), st.floats(min_value=0, max_value=1e6, allow_nan=False).map(lambda x: round(x, 2))),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(seq=balances, width=st.integers(min_value=1, max_value=50))
def test_fold_identity_holds(spark, seq, width):
    rows = [("k", 0, i, b) for i, b in enumerate(seq)]
    df = spark.createDataFrame(rows, "key string, partition int, offset long, balance double")
    got = balance_fold(df, ["key"], ["offset", "partition"], "balance", SegmentPlan("offset", 0, width, segments=1000))
    out = got.collect()
    present = [b for b in seq if b is not None]
    if not present:
        assert out == []
        return
    (r,) = out
    assert r["previousBalance"] == present[-1]
    assert r["amountDeposited"] - r["amountWithdrawn"] == pytest.approx(present[-1], abs=1e-6)
