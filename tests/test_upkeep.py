"""Clean topics, erased customers, published differences and versions on small invented logs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from keyedflow.operators.ordered import SegmentPlan, steady_states
from keyedflow.plans import upkeep
from keyedflow.plans.inputs import table_path

LOG = "key string, value string, topic string, partition int, offset long, ts timestamp"
PROFILE = """customerId string, name string, age int, accountDetails struct<customerId string, accountNumber bigint,
lastBankBalance double, accountCreationTime timestamp, accountLastUsed timestamp>"""
START = dt.datetime(2026, 1, 1)


def write_log(spark, folder: str, name: str, records: list[tuple]) -> None:
    """Records (key, value) or (key, value, seconds), in arrival order."""
    rows = [(r[0], r[1], name, i % 2, i, START + dt.timedelta(seconds=r[2] if len(r) > 2 else i)) for i, r in enumerate(records)]
    spark.createDataFrame(rows, LOG).write.mode("append").parquet(table_path(folder, name))


def test_a_fact_sent_again_stays_once_and_cleaning_twice_changes_nothing(spark, scratch):
    known = '{"customerId":"ann1"}'
    records = [("ANN1", known, 5), ("ann1", known, 5), ("ann1", known, 6), ("ann1", None, 7), ("ann1", None, 7), (None, "{}", 8), ("x", "{", 9)]
    write_log(spark, scratch, upkeep.CUSTOMER_TOPIC, records)
    clean = upkeep.clean_customer_topic(spark, scratch)
    rows = {(r["offset"], r["key"], r["old_key"]) for r in clean.collect()}
    assert rows == {(0, "ann1", "ANN1"), (2, "ann1", "ann1"), (3, "ann1", "ann1"), (5, None, None)}

    again = f"{scratch}/again"
    clean.drop("old_key").withColumn("topic", F.lit("customers")).write.parquet(table_path(again, upkeep.CUSTOMER_TOPIC))
    second = upkeep.clean_customer_topic(spark, again)
    assert second.drop("old_key").exceptAll(clean.drop("old_key")).count() == 0
    assert second.count() == clean.count()

    written = spark.read.parquet(upkeep.clean_customer_topic_job(spark, scratch, f"{scratch}/topic"))
    assert written.count() == 4
    assert written.groupBy("key").agg(F.count_distinct("partition").alias("n")).filter("n > 1").count() == 0


def test_no_written_log_names_a_deleted_customer(spark, scratch):
    customers = [
        ("gone1", '{"customerId":"gone1"}'), ("gone1", "{broken"), ("back2", None), ("back2", '{"customerId":"back2"}'),
        ("kept3", '{"customerId":"kept3","accountDetails":{"customerId":"gone1"}}'), ("kept3", '{"customerId":"kept3"}'), ("gone1", None), ("gone1", "{late"),
    ]
    write_log(spark, scratch, upkeep.CUSTOMER_TOPIC, customers)
    write_log(spark, scratch, upkeep.CUSTOMER_TOPIC, customers[:1])  # lands a second time
    write_log(spark, scratch, upkeep.ACCOUNT_TOPIC, [("kept3", '{"customerId":"gone1"}'), ("kept3", '{"customerId":"kept3"}')])
    write_log(spark, scratch, upkeep.INTERMEDIATE_TOPIC, [("back2", "{}")])
    output = f"{scratch}/kept"
    erased = upkeep.erase_deleted_customers_job(spark, scratch, output)
    found = {(r["topic"], r["offset"]): r["copies"] for r in erased.collect()}
    assert found == {("customer_input", 0): 2, ("customer_input", 1): 1, ("customer_input", 4): 1, ("customer_input", 7): 1, ("account_details_input", 0): 1}

    kept = {t: spark.read.parquet(table_path(output, t)).collect() for t in upkeep.TOPICS}
    assert sorted(r["offset"] for r in kept[upkeep.CUSTOMER_TOPIC]) == [2, 3, 5, 6]
    assert sum(map(len, kept.values())) + sum(found.values()) == 12
    with pytest.raises(Exception, match="(?i)already exists"):
        upkeep.erase_deleted_customers_job(spark, scratch, scratch)


def test_published_differences_leave_nothing_to_publish(spark, scratch):
    used = dt.datetime(2026, 1, 1, 10, 0, 0, 123456)
    account = ("new1", 7, 1.5, None, used)
    profiles = [
        ("new1", "New", 30, account), ("new1", "New", 30, account), ("same2", None, 5, None), ("aged3", "A", 31, None),
        ("torn4", "T", 1, None), ("torn4", "T", 2, None), ("empty6", None, None, (None,) * 5),
    ]
    spark.createDataFrame(profiles, PROFILE).write.parquet(table_path(scratch, upkeep.PROFILES))
    staged = [("same2", '{"customerId":"same2","age":5}'), ("aged3", '{"customerId":"aged3","name":"A","age":30}'), ("torn4", "{}"), ("left5", "{}")]
    write_log(spark, scratch, upkeep.INTERMEDIATE_TOPIC, staged)
    found = {r["key"]: (r["change"], r["age"]) for r in upkeep.publish_profile_changes(spark, scratch).collect()}
    assert found == {"new1": ("insert", 30), "aged3": ("update", 31), "left5": ("delete", None), "empty6": ("insert", None)}

    topic, review = upkeep.publish_profile_changes_job(spark, scratch, f"{scratch}/changes", f"{scratch}/review")
    assert sorted(r["age"] for r in spark.read.parquet(review).collect()) == [1, 2]
    changes = [(r["key"], r["value"]) for r in spark.read.parquet(topic).collect()]
    rows = [(k, v, "staged", 0, 100 + i, START) for i, (k, v) in enumerate(changes)]
    spark.createDataFrame(rows, LOG).write.mode("append").parquet(table_path(scratch, upkeep.INTERMEDIATE_TOPIC))
    assert upkeep.publish_profile_changes(spark, scratch).collect() == []


@pytest.mark.parametrize("plan", [SegmentPlan("at"), SegmentPlan("at", 0, 7000, segments=9), SegmentPlan("at", segments=3, edges=(0.0, 1.7672544e12, 1.7672545e12, 2e12))])
def test_states_last_until_the_next_one_begins(spark, plan):
    draw = random.Random(3)
    rows = [(draw.choice(["hot"] * 8 + ["a"]), START + dt.timedelta(seconds=i), draw.choice([None, 1, 1, 1]), "x") for i in range(400)]
    expected, open_runs = [], {}
    for key, at, value, _ in rows:
        run = open_runs.get(key)
        if run is None or run[3] != value:
            if run is not None:
                run[2] = at
            open_runs[key] = run = [key, at, None, value]
            expected.append(run)
    log = spark.createDataFrame(rows, "key string, at timestamp, value int, same string").repartition(5)
    found = steady_states(log, ["key"], "at", ["value", "same"], plan).drop("same")
    assert sorted(map(list, found.collect()), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])
    assert steady_states(log.limit(0), ["key"], "at", ["value"], plan).count() == 0
