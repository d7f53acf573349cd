"""Per-record operators on small hand-built rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from keyedflow.functions.keys import branch_of, key_partition
from keyedflow.operators.transforms import (
    add_placeholder_copy,
    fan_out_case,
    keep,
    keep_not,
    map_records,
    merge,
    peek,
    rekey,
    repartition_by_key,
    route,
    with_values,
)
from keyedflow.sources.sinks import write_keyed_topic, write_table

ROWS = [
    ("kai1", 30, 0),
    ("uma2", 40, 1),
    ("Uma3", None, 2),
    ("123", 50, 3),
    (None, 25, 4),
    ("straße", 26, 5),
]
SCHEMA = "key string, age int, offset long"


def test_keep_and_keep_not_partition_rows_with_null_predicates(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    pred = F.col("age") >= 30
    kept = {r["offset"] for r in keep(df, pred).collect()}
    dropped = {r["offset"] for r in keep_not(df, pred).collect()}
    assert kept == {0, 1, 3}
    assert kept | dropped == set(range(6)) and not kept & dropped


def test_fan_out_keeps_both_rows_even_when_keys_are_equal(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).filter(F.col("key").isNotNull())
    fanned = fan_out_case(df).collect()
    assert len(fanned) == 10
    by_offset = {}
    for r in fanned:
        by_offset.setdefault(r["offset"], []).append((r["variant"], r["key"]))
    assert sorted(by_offset[3]) == [(0, "123"), (1, "123")]
    assert sorted(by_offset[5]) == [(0, "straße"), (1, "STRASSE")]


def test_placeholder_copy_uses_the_given_time(spark):
    now = dt.datetime(2026, 11, 2, 12, 0, 0)
    df = spark.createDataFrame(
        [("kai1", 7, 1001000000001, 5.5, now, now)],
        "key string, offset long, accountNumber long, lastBankBalance double, "
        "accountCreationTime timestamp, accountLastUsed timestamp",
    )
    rows = sorted(add_placeholder_copy(df, now).collect(), key=lambda r: r["copy"])
    assert [(r["copy"], r["accountNumber"], r["lastBankBalance"]) for r in rows] == [
        (0, 1001000000001, 5.5),
        (1, 11111111111, 0.0),
    ]
    assert rows[1]["accountCreationTime"] == now and rows[1]["accountLastUsed"] == now


def test_value_and_key_mappers(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    aged = with_values(df, age=20).collect()
    assert {r["age"] for r in aged} == {20}
    rekeyed = rekey(df, F.upper("key")).filter("offset = 0").first()
    assert rekeyed["key"] == "KAI1"


def test_routing_labels_and_drops_null_keys(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    routed = {r["offset"]: r["out_topic"] for r in route(df).collect()}
    assert routed == {0: "k-output", 1: "u-output", 2: "u-output", 3: "other-output", 5: "other-output"}
    labels = {r["key"]: r["b"] for r in df.select("key", branch_of(F.col("key")).alias("b")).collect()}
    assert labels["Uma3"] == "U"


def test_merge_is_a_bag_union(spark):
    a = spark.createDataFrame([("k", 1), ("k", 1)], "key string, offset long")
    b = spark.createDataFrame([("k", 1)], "key string, offset long")
    assert merge(a, b).count() == 3


def test_repartition_by_key_places_equal_keys_together(spark):
    rows = [(f"key{i % 7}", i) for i in range(200)] + [(None, 999)]
    df = spark.createDataFrame(rows, "key string, offset long")
    out = repartition_by_key(df, 10)
    assert out.filter(F.col("key").isNull()).count() == 0
    placed = out.select("key", "new_partition").distinct().collect()
    assert len(placed) == 7
    again = df.select(key_partition(F.col("key"), 10).alias("p")).filter(F.col("p").isNotNull())
    assert {r["p"] for r in again.collect()} <= set(range(10))


def test_a_hot_key_is_written_by_several_tasks(spark, scratch):
    """One folder for each partition number, and several files where one key fills it."""
    df = spark.createDataFrame([("hot" if i % 4 else f"key{i}", i) for i in range(4000)], "key string, offset long")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # the rows are too few to need several tasks
    spark.conf.set(setting, "false")
    try:
        placed = repartition_by_key(df, 10)
        write_table(placed, f"{scratch}/log", ["new_partition"])
        write_keyed_topic(placed.withColumnRenamed("new_partition", "partition"), f"{scratch}/topic")
    finally:
        spark.conf.unset(setting)
    hot = df.filter("key = 'hot'").select(key_partition(F.col("key"), 10)).first()[0]
    for folder, column in (("log", "new_partition"), ("topic", "partition")):
        files = [f.parent.name for f in Path(scratch, folder).rglob("*.parquet")]
        assert set(files) == {f"{column}={i}" for i in range(10)}
        assert files.count(f"{column}={hot}") >= 4 and len(files) <= 10 + 8
        assert spark.read.parquet(f"{scratch}/{folder}").count() == 4000


def test_peek_sees_every_row_once_and_changes_nothing(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    seen = spark.sparkContext.accumulator(0)

    def count(record):
        seen.add(1)

    out = peek(df, count).collect()
    assert sorted(r["offset"] for r in out) == list(range(6))
    assert seen.value == 6


def test_map_records_sees_the_old_record(spark):
    df = spark.createDataFrame([("kai1", "kai", 30)], "key string, name string, age int")
    out = map_records(df, F.upper("name"), name=F.col("key"), age=20, flag=True).first()
    assert (out["key"], out["name"], out["age"], out["flag"]) == ("KAI", "kai1", 20, True)
