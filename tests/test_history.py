"""Caller-defined aggregates, as-of joins, change rows and repairs on small invented logs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from keyedflow.functions.json_codec import JSON_INTEGER, JSON_NUMBER, decode_customer, edit_fields, unquoted
from keyedflow.operators.joins import as_of_join
from keyedflow.operators.ordered import SegmentPlan, flat_map_changes, last_known, ordered_aggregate
from keyedflow.operators.windows import sessions

PLANS = [SegmentPlan("at"), SegmentPlan("at", 0, 7, segments=9)]


def made_up_log(n: int = 300) -> list[tuple]:
    """Most rows have the key ``hot``; some values are missing."""
    draw = random.Random(6)
    return [(draw.choice(["hot"] * 8 + ["a", "b"]), at, draw.choice([None, *range(9)])) for at in range(n)]


@pytest.mark.parametrize("plan", PLANS, ids=["whole", "segments"])
def test_callers_fold_records_with_their_own_rule(spark, plan):
    """The digits seen so far as text: the result depends on every record and its place."""
    rows = made_up_log()
    log = spark.createDataFrame(rows, "key string, at long, value long").repartition(5)
    folded = ordered_aggregate(
        log, ["key"], ["at"], ["value"], "seen string, records long", ("", 0),
        lambda state, record: (state[0] + ("-" if record[0] is None else str(record[0])), state[1] + 1),
        lambda earlier, later: (earlier[0] + later[0], earlier[1] + later[1]), plan,
    )
    expected = {k: "".join("-" if v is None else str(v) for key, _, v in rows if key == k) for k in ("hot", "a", "b")}
    assert {r["key"]: (r["seen"], r["records"]) for r in folded.collect()} == {k: (t, len(t)) for k, t in expected.items()}


def test_null_groups_and_empty_logs_are_folded(spark):
    log = spark.createDataFrame([(None, 2, 5), (None, 1, 4)], "key string, at long, value long")

    def fold(rows):
        return ordered_aggregate(rows, ["key"], ["at"], ["value"], "last long", (0,), lambda state, record: record).collect()

    assert [tuple(r) for r in fold(log)] == [(None, 5)]
    assert fold(log.limit(0)) == []


@pytest.mark.parametrize("plan", PLANS, ids=["whole", "segments"])
@pytest.mark.parametrize("own", [True, False])
def test_last_known_value_crosses_segments(spark, plan, own):
    rows = made_up_log()
    log = spark.createDataFrame(rows, "key string, at long, value long")
    known, expected = {}, {}
    for key, at, value in rows:
        before = known.get(key)
        known[key] = before if value is None else value
        expected[at] = known[key] if own else before
    assert {r["at"]: r["known"] for r in last_known(log, ["key"], ["at"], "value", "known", plan, own).collect()} == expected


@pytest.mark.parametrize("plan", PLANS, ids=["whole", "segments"])
def test_a_rule_turns_a_record_into_any_number_of_rows(spark, plan):
    """One row for each step up since the previous record, none for a fall."""
    rows = [(k, at, v or 0) for k, at, v in made_up_log()]
    log = spark.createDataFrame(rows, "key string, at long, value long")

    def steps(record, previous):
        start = F.coalesce(previous["value"], F.lit(0))
        up = F.when(record["value"] > start, F.sequence(start + 1, record["value"])).otherwise(F.array().cast("array<long>"))
        return F.transform(up, lambda x: F.struct(x.alias("step")))

    previous, expected = {}, []
    for key, at, value in rows:
        expected += [(at, step) for step in range(previous.get(key, 0) + 1, value + 1)]
        previous[key] = value
    got = flat_map_changes(log, ["key"], ["at"], steps, plan, ["at"]).collect()
    assert sorted(map(tuple, got)) == expected


@pytest.mark.parametrize("plan", PLANS, ids=["whole", "segments"])
def test_as_of_join_takes_what_was_known_at_the_time(spark, plan):
    left = [(k, at, i) for i, (k, at, _) in enumerate(made_up_log(90))] + [(None, 5, 90)]
    right = [(k, at + at % 3, v, i) for i, (k, at, v) in enumerate(made_up_log(200)) if i % 4 == 0] + [(None, 1, 1, 999)]
    frames = spark.createDataFrame(left, "key string, at long, n long"), spark.createDataFrame(right, "key string, at long, value long, m long")
    got = as_of_join(*frames, "key", ["at", "n"], ["at", "m"], lambda a, b: [a["n"].alias("n"), b["m"].alias("m"), b["value"].alias("value")], plan)
    expected = []
    for key, at, n in left:
        matches = [(t, m, v) for k, t, v, m in right if k == key and key is not None and t <= at]
        expected.append((n, *(max(matches, key=lambda x: x[:2])[1:] if matches else (None, None))))
    assert sorted(map(tuple, got.collect())) == expected


def test_edited_fields_keep_the_rest_of_the_payload(spark):
    payloads = ['{"age":"25","x":"7","in":{"n":"1e2","m":[1]}}', '{"age":"025"}', '{"age":25.5}', '{"in":"3"}', '{"age":"1"} more', "[1]", "", None]
    rules = {"age": unquoted(JSON_INTEGER), "in.n": unquoted(JSON_NUMBER)}
    frame = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, value string")
    got = [r[0] for r in frame.select(edit_fields(F.col("value"), rules).alias("edited"), "i").orderBy("i").collect()]
    assert got[0] in ('{"age":25,"in":{"m":[1],"n":100.0},"x":"7"}', '{"age":25,"in":{"m":[1],"n":1.0E2},"x":"7"}', '{"age":25,"in":{"m":[1],"n":100},"x":"7"}')
    assert got[1:] == ['{"age":"025"}', '{"age":25.5}', '{"in":"3"}', None, None, None, None]


def test_text_behind_a_payload_never_passes_for_its_end(spark):
    payloads = ['{"name":"a","age":30},"end of record"', '{"name":"a","age":30},"1"', '{"name":"a","age":30}']
    frame = spark.createDataFrame([(p,) for p in payloads], "value string")
    assert [r["status"] for r in decode_customer(frame).collect()] == ["reject", "reject", "ok"]


def test_sessions_end_after_a_longer_pause_than_the_gap(spark):
    """Pauses of exactly the gap, ties and missing values, against a plain walk over the records."""
    draw = random.Random(4)
    times = {"hot": [0], "a": [0]}
    for key, n in (("hot", 400), ("a", 20)):
        for _ in range(n):
            times[key].append(times[key][-1] + draw.choice([0, 1, 999, 1000, 1001, 5000]))
    rows = [(k, dt.datetime(2026, 1, 1) + dt.timedelta(milliseconds=t), i, draw.choice([None, 1.0, 2.0, 3.0])) for k in times for i, t in enumerate(times[k])]
    expected = []
    for i, (key, at, _, value) in enumerate(rows):
        if i == 0 or rows[i - 1][0] != key or at - rows[i - 1][1] > dt.timedelta(seconds=1):
            expected.append([key, at, at, 0, None, None])
        last = expected[-1]
        last[2], last[3] = at, last[3] + 1
        if value is not None:
            last[4], last[5] = last[4] or value, value
    log = spark.createDataFrame(rows, "key string, ts timestamp, offset long, value double").repartition(5)
    found = sessions(log, ["key"], ["ts", "offset"], "value", 1000)
    assert sorted(map(list, found.collect()), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])
    assert sessions(log.limit(0), ["key"], ["ts", "offset"], "value", 1000).count() == 0
