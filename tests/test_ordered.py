"""The segmented (skew-safe) ordered scans against plain sequential loops.

Segments are forced to be tiny so every group spans many of them, and a hot
group holds most rows.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from keyedflow.operators import ordered
from keyedflow.operators.ordered import (
    SegmentPlan,
    balance_changelog,
    balance_fold,
    continue_fold,
    fold_summaries,
    ordered_fold,
    running_count,
    running_max,
)


def _rows(seed: int = 7, n: int = 600):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", "d"])
        offset = i * 3 + rnd.randint(0, 2)
        partition = rnd.randint(0, 2)
        balance = rnd.choice([None, 0.0, 100.0, 100.0, round(rnd.uniform(0, 5000), 2)])
        rows.append((key, partition, offset, balance, rnd.randint(0, 10_000)))
    return rows


def _sequential_fold(rows):
    state = {}
    for key, partition, offset, balance, _ in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        if balance is None:
            continue
        prev, wd, dep = state.get(key, (0.0, 0.0, 0.0))
        if balance > prev:
            dep += balance - prev
        elif balance < prev:
            wd += prev - balance
        state[key] = (balance, wd, dep)
    return state


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(_rows(), "key string, partition int, offset long, balance double, t long")


@pytest.mark.parametrize("width", [5, 40, 1 << 40])
def test_balance_fold_matches_sequential(frame, width):
    plan = SegmentPlan("offset", 0, width, segments=1 if width > 1 << 30 else 2000 // width + 1)
    got = {r["key"]: r for r in balance_fold(frame, ["key"], ["offset", "partition"], "balance", plan).collect()}
    want = _sequential_fold(_rows())
    assert set(got) == set(want)
    for key, (prev, wd, dep) in want.items():
        assert got[key]["previousBalance"] == pytest.approx(prev)
        assert got[key]["amountWithdrawn"] == pytest.approx(wd)
        assert got[key]["amountDeposited"] == pytest.approx(dep)
        assert got[key]["amountDeposited"] - got[key]["amountWithdrawn"] == pytest.approx(prev, abs=1e-6)


def test_fold_continues_from_earlier_state(frame):
    plan = SegmentPlan("offset", 0, 17, segments=120)
    first = frame.filter(F.col("offset") < 900)
    second = frame.filter(F.col("offset") >= 900)
    start = {r["key"]: r for r in balance_fold(first, ["key"], ["offset", "partition"], "balance", plan).collect()}
    prior = first.sparkSession.createDataFrame(
        [(k, r["previousBalance"], r["amountWithdrawn"], r["amountDeposited"]) for k, r in start.items()],
        "key string, p double, w double, d double",
    )
    summaries = fold_summaries(second, ["key"], ["offset", "partition"], "balance", plan).join(prior, "key", "left")
    zero = F.lit(0.0)
    folded = continue_fold(summaries, F.coalesce("p", zero), F.coalesce("w", zero), F.coalesce("d", zero))
    got = {r["key"]: r for r in folded.collect()}
    want = _sequential_fold(_rows())
    for key, r in got.items():
        assert r["previousBalance"] == pytest.approx(want[key][0])
        assert r["amountWithdrawn"] == pytest.approx(want[key][1])
        assert r["amountDeposited"] == pytest.approx(want[key][2])


@pytest.mark.parametrize("segments", [1, 200])
def test_changelog_ends_in_fold_and_is_per_row(frame, segments):
    plan = SegmentPlan("offset", 0, 11 if segments > 1 else 1 << 40, segments)
    log = balance_changelog(frame, ["key"], ["offset", "partition"], "balance", plan).collect()
    assert len(log) == sum(1 for r in _rows() if r[3] is not None)
    last = {}
    for r in sorted(log, key=lambda r: (r["key"], r["offset"], r["partition"])):
        last[r["key"]] = r
    want = _sequential_fold(_rows())
    for key, r in last.items():
        assert r["amountDeposited"] == pytest.approx(want[key][2])
        assert r["amountWithdrawn"] == pytest.approx(want[key][1])


@pytest.mark.parametrize("segments", [1, 150])
def test_running_max_and_count(frame, segments):
    plan = SegmentPlan("offset", 0, 13 if segments > 1 else 1 << 40, segments)
    maxes = running_max(frame, ["partition"], ["offset"], "t", "tmax", plan).collect()
    counts = running_count(frame, ["key"], ["offset", "partition"], "n", plan).collect()
    rows = _rows()
    best, seen = {}, {}
    want_max, want_n = {}, {}
    for key, partition, offset, _, t in sorted(rows, key=lambda r: (r[2], r[1])):
        best[partition] = max(best.get(partition, t), t)
        want_max[(partition, offset)] = best[partition]
        seen[key] = seen.get(key, 0) + 1
        want_n[(partition, offset)] = seen[key]
    assert {(r["partition"], r["offset"]): r["tmax"] for r in maxes} == want_max
    assert {(r["partition"], r["offset"]): r["n"] for r in counts} == want_n


def test_running_max_computes_its_input_once(spark, scratch):
    rows = [(p, i, None if i % 7 == 0 else i * 37 % 101) for i in range(60) for p in (None, 0, 1)]
    spark.createDataFrame(rows + rows[:9], "partition int, offset long, t long").write.parquet(f"{scratch}/log")
    log = spark.read.parquet(f"{scratch}/log").distinct()
    whole = running_max(log, ["partition"], ["offset"], "t", "tmax", SegmentPlan("offset"))
    cut = running_max(log, ["partition"], ["offset"], "t", "tmax", SegmentPlan.of(log, "offset", 40))
    assert cut.columns == whole.columns
    assert sorted(map(str, cut.collect())) == sorted(map(str, whole.collect()))
    # Both readers of the distinct rows share one shuffle.
    assert "ReusedExchange" in cut._jdf.queryExecution().executedPlan().toString()


def test_segment_plan_sizes_from_data(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "offset")
    plan = SegmentPlan.of(df, "offset", rows_per_segment=100)
    assert plan.origin == 0
    segments = plan.assign(df).select("_segment").distinct().count()
    assert 9 <= segments <= 11


def test_segments_hold_even_row_counts_on_uneven_offsets(spark):
    """Nine tenths of the offsets crowd into a sliver of the range; every
    segment still holds about the requested number of rows."""
    dense = spark.range(0, 9000).selectExpr("id + 1000000 AS offset")
    sparse = spark.range(0, 1000).selectExpr("id * 1000000000 AS offset")
    df = dense.unionByName(sparse)
    plan = SegmentPlan.of(df, "offset", rows_per_segment=500)
    sizes = [r["count"] for r in plan.assign(df).groupBy("_segment").count().collect()]
    assert sum(sizes) == 10000
    assert max(sizes) <= 750


def test_planning_takes_few_quantiles_however_many_segments(spark, monkeypatch):
    """Ranges between a fixed number of quantiles are cut further by arithmetic:
    segments stay small, in order, and hold a hot key's rows in many pieces."""
    monkeypatch.setattr(ordered, "MAX_RANGES", 8)
    dense = spark.range(0, 9000).selectExpr("id + 1000000 AS offset")
    df = dense.unionByName(spark.range(0, 1000).selectExpr("id * 1000000000 AS offset")).selectExpr("offset", "'hot' AS key")
    plan = SegmentPlan.of(df, "offset", rows_per_segment=100)
    assert len(plan.edges) <= 9
    parts = plan.assign(df).groupBy("_segment").agg(F.min("offset").alias("low"), F.max("offset").alias("high"), F.count("*").alias("n"))
    parts = sorted(parts.collect(), key=lambda r: r["_segment"])
    assert sum(r["n"] for r in parts) == 10000 and len(parts) > 50
    assert all(a["high"] < b["low"] for a, b in zip(parts, parts[1:]))
    counted = running_count(df.distinct(), ["key"], ["offset"], "n", plan).orderBy("offset").collect()
    assert [r["n"] for r in counted] == list(range(1, len(counted) + 1))


def test_user_defined_fold_matches_built_in(frame):
    """The balance fold written as pandas summaries equals the built-in one."""
    import pandas as pd

    def summarize(rows):
        b = rows["balance"].dropna()
        if b.empty:
            return pd.DataFrame(columns=["key", "_segment", "first", "last", "dep", "wd"])
        steps = b.diff().dropna()
        return pd.DataFrame(
            {
                "key": [rows["key"].iloc[0]],
                "_segment": [rows["_segment"].iloc[0]],
                "first": [b.iloc[0]],
                "last": [b.iloc[-1]],
                "dep": [steps.clip(lower=0).sum()],
                "wd": [(-steps).clip(lower=0).sum()],
            }
        )

    def combine(parts):
        prev = parts["last"].shift(1).fillna(0.0)
        step = parts["first"] - prev
        return pd.DataFrame(
            {
                "key": [parts["key"].iloc[0]],
                "previousBalance": [parts["last"].iloc[-1]],
                "amountWithdrawn": [parts["wd"].sum() + (-step).clip(lower=0).sum()],
                "amountDeposited": [parts["dep"].sum() + step.clip(lower=0).sum()],
            }
        )

    plan = SegmentPlan("offset", 0, 23, segments=90)
    got = ordered_fold(
        frame,
        ["key"],
        ["offset", "partition"],
        plan,
        summarize,
        "key string, _segment long, first double, last double, dep double, wd double",
        combine,
        "key string, previousBalance double, amountWithdrawn double, amountDeposited double",
    )
    got = {r["key"]: r for r in got.collect()}
    want = {r["key"]: r for r in balance_fold(frame, ["key"], ["offset", "partition"], "balance", plan).collect()}
    assert set(got) == set(want)
    for key, r in want.items():
        for c in ("previousBalance", "amountWithdrawn", "amountDeposited"):
            assert got[key][c] == pytest.approx(r[c])


def test_user_defined_fold_takes_many_groups_in_one_call(spark):
    """Groups stay whole and in order across batches, and small ones share calls."""
    import numpy as np
    import pandas as pd

    calls = spark.sparkContext.accumulator(0)

    def summarize(rows):
        calls.add(1)
        begins = np.flatnonzero(rows["_begins"])
        joined = [",".join(map(str, part)) for part in np.split(rows["at"].to_numpy(), begins[1:])]
        return pd.DataFrame({"key": rows["key"].to_numpy()[begins], "_segment": rows["_segment"].to_numpy()[begins], "seen": joined})

    def combine(parts):
        begins = np.flatnonzero(parts["_begins"])
        joined = [",".join(part) for part in np.split(parts["seen"].to_numpy(), begins[1:])]
        return pd.DataFrame({"key": parts["key"].to_numpy()[begins], "seen": joined})

    # One group of 25,000 rows is longer than a batch; 2,000 have five rows each, one of them no key.
    key = F.when(F.col("id") < 25_000, "long").when(F.col("id") % 2000 > 0, (F.col("id") % 2000).cast("string"))
    rows = spark.range(35_000).select(key.alias("key"), F.col("id").alias("at")).repartition(5)
    plan = SegmentPlan("at", 0, 20_000, segments=2)
    got = ordered_fold(rows, ["key"], ["at"], plan, summarize, "key string, _segment long, seen string", combine, "key string, seen string", together=True)
    got = {r["key"]: r["seen"] for r in got.collect()}
    want = {}
    for i in range(35_000):
        want.setdefault("long" if i < 25_000 else str(i % 2000) if i % 2000 else None, []).append(str(i))
    assert got == {k: ",".join(v) for k, v in want.items()}
    assert 0 < calls.value < 100
