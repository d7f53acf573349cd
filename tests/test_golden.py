"""Small hand-built logs with known answers: order, ties, grace, join
bounds, tombstones, shared state, decoding, routing and window fetches.

All records and payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from keyedflow.functions.json_codec import decode_account, decode_customer
from keyedflow.plans import counts, joins, movements, records, routing, tables, windowed
from keyedflow.sources.topics import TOPIC_SCHEMA

BASE = dt.datetime(2026, 11, 2, 0, 0, 0)  # a 5-minute (and 500 ms) window boundary, UTC


def at(ms: int) -> dt.datetime:
    return BASE + dt.timedelta(milliseconds=ms)


def customer(cid, name="ren", age=30, balance=None, account=True, number=1001000000001):
    acct = None
    if account:
        acct = {
            "customerId": cid,
            "accountNumber": number,
            "lastBankBalance": balance,
            "accountCreationTime": "2018-10-01T10:30:01Z",
            "accountLastUsed": "2026-11-02T00:00:00.100Z",
        }
    return json.dumps({"customerId": cid, "name": name, "age": age, "accountDetails": acct})


def account(cid, balance, number=1001000000001):
    return json.dumps(
        {
            "customerId": cid,
            "accountNumber": number,
            "lastBankBalance": balance,
            "accountCreationTime": "2018-10-01T10:30:01Z",
            "accountLastUsed": "2026-11-02T00:00:00Z",
        }
    )


def land(spark, folder, name, rows, topic):
    """rows: (key, value, partition, offset, ts)."""
    data = [(k, v, topic, p, o, t) for k, v, p, o, t in rows]
    spark.createDataFrame(data, TOPIC_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"{name}.parquet")
    )


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="keyedflow-golden-")


BALANCES = [(0, 100.0), (100, 150.0), (200, 150.0), (600, 120.0), (700, 150.0), (800, 40.0)]


def _fold_log(spark, folder):
    rows = [("ren1", customer("ren1", balance=b), 0, seq, at(t)) for seq, (t, b) in enumerate(BALANCES)]
    land(spark, folder, "customer_input", rows, "customer-input")


def test_ordered_fold_and_windows(spark, folder):
    _fold_log(spark, folder)
    got = {r["key"]: r for r in movements.balance_movements(spark, folder).collect()}
    assert set(got) == {"ren1", "REN1"}
    assert (got["ren1"]["previousBalance"], got["ren1"]["amountWithdrawn"], got["ren1"]["amountDeposited"]) == (
        40.0,
        140.0,
        180.0,
    )
    win = {
        (r["key"], r["window_start"]): (r["previousBalance"], r["amountWithdrawn"], r["amountDeposited"])
        for r in windowed.windowed_movements_500ms(spark, folder).collect()
    }
    assert win[("ren1", at(0))] == (150.0, 0.0, 150.0)
    assert win[("ren1", at(500))] == (40.0, 110.0, 150.0)
    balance_log = movements.balance_changelog_rows(spark, folder).filter("key = 'ren1'").orderBy("offset").collect()
    assert [(r["previousBalance"], r["amountWithdrawn"], r["amountDeposited"]) for r in balance_log] == [
        (100.0, 0.0, 100.0),
        (150.0, 0.0, 150.0),
        (150.0, 0.0, 150.0),
        (120.0, 30.0, 150.0),
        (150.0, 30.0, 180.0),
        (40.0, 140.0, 180.0),
    ]
    assert len(balance_log) == 6


def test_ties_go_to_the_earliest_record(spark, folder):
    _fold_log(spark, folder)
    top = {r["key"]: r["offset"] for r in counts.fanned_highest_balance(spark, folder).collect()}
    assert top == {"ren1": 1, "REN1": 1}


def test_grace_uses_partition_stream_time(spark, folder):
    times = [100, 499, 500, 509, 200, 510, 300, 301, 302]
    rows = [("ren1", customer("ren1", balance=1.0), 0, i, at(t)) for i, t in enumerate(times)]
    land(spark, folder, "customer_input", rows, "customer-input")
    got = {(r["key"], r["window_start"]): r["count"] for r in windowed.windowed_count_500ms(spark, folder).collect()}
    assert got[("ren1", at(0))] == 3
    assert got[("ren1", at(500))] == 3
    late = sorted(r["offset"] for r in windowed.late_record_report(spark, folder).collect())
    assert late == [6, 7, 8]


def test_join_bounds_are_inclusive(spark, folder):
    land(spark, folder, "customer_input", [("ren1", customer("ren1", balance=5.0), 0, 0, at(600000)),
                                           (None, customer("x", balance=5.0), 1, 0, at(600000))], "customer-input")
    rights = [299999, 300000, 600000, 900000, 900001]
    land(
        spark,
        folder,
        "account_details_input",
        [("ren1", account("ren1", 1.0), 0, i, at(t)) for i, t in enumerate(rights)] + [(None, account("x", 1.0), 1, 9, at(600000))],
        "account-details-input",
    )
    got = sorted(r["account_offset"] for r in joins.customer_account_join(spark, folder).collect())
    assert got == [1, 2, 3]


def test_tombstones_delete_after_choosing_the_latest(spark, folder):
    def v(n):
        return None if n is None else customer("c", balance=float(n))

    rows = [("a", v(1), 0, 0), ("b", v(2), 0, 1), ("a", v(3), 0, 2), (None, v(4), 0, 3), ("b", None, 0, 4), ("c", None, 0, 5), ("c", v(5), 0, 6)]
    land(spark, folder, "customer_intermediate", [(k, val, p, o, at(o)) for k, val, p, o in rows], "customer-intermediate")
    got = {r["key"]: r["offset"] for r in tables.compact_intermediate_topic(spark, folder).collect()}
    assert got == {"a": 2, "c": 6}


def test_rejects_never_delete(spark, folder):
    rows = [("a", customer("a", balance=1.0), 0, 0), ("a", '{"customerId":"a","age":"25"}', 0, 1), ("a", "{bad", 0, 2)]
    land(spark, folder, "customer_intermediate", [(k, val, p, o, at(o)) for k, val, p, o in rows], "customer-intermediate")
    got = {r["key"]: r["offset"] for r in tables.compact_intermediate_topic(spark, folder).collect()}
    assert got == {"a": 0}


def test_cogroup_shares_one_state(spark, folder):
    land(spark, folder, "customer_input", [("kai1", customer("kai1", balance=100.0), 0, 0, at(0)),
                                           ("kai1", customer("kai1", balance=80.0), 0, 2, at(2))], "customer-input")
    land(spark, folder, "account_details_input", [("kai1", account("kai1", 130.0), 0, 1, at(1))], "account-details-input")
    got = movements.cogroup_customer_account_movements(spark, folder).collect()
    assert [(r["key"], r["previousBalance"], r["amountWithdrawn"], r["amountDeposited"]) for r in got] == [
        ("kai1", 80.0, 50.0, 130.0)
    ]


DECODE_CASES = [
    ("{bad", "reject", None),
    ('{"name":"a","age":"zz"}', "reject", None),
    ('{"name":"a","age":"25"}', "reject", None),
    ('{"name":"a","x":1}', "ok", None),
    ('{"name":"a"}', "ok", None),
    ('{"name":"a","age":25}', "ok", 25),
    ('{"name":"a","age":25.5}', "reject", None),
    ('{"name":"a","age":3000000000}', "reject", None),
    ('{"name":7}', "reject", None),
    ('{"name":"a","accountDetails":null}', "ok", None),
    ('{"name":"a","accountDetails":{"accountNumber":"1001"}}', "reject", None),
    ('{"name":"a","accountDetails":{"accountCreationTime":12}}', "reject", None),
    ('{"name":"a","accountDetails":{"accountCreationTime":"2018-10-01"}}', "reject", None),
    ('{"name":"a","accountDetails":[1]}', "reject", None),
    ("[1,2]", "reject", None),
    ('"text"', "reject", None),
    ("null", "tombstone", None),
    (" null ", "tombstone", None),
    (None, "tombstone", None),
    ("", "reject", None),
    ('{"name":"a","accountDetails":{"lastBankBalance":"NaN"}}', "reject", None),
    ('{"name":"a","accountDetails":{"lastBankBalance":"12"}}', "reject", None),
    ('{"name":"a","accountDetails":{"accountNumber":1.5}}', "reject", None),
    ('{"name":"a","accountDetails":5}', "reject", None),
    ('{"name":"a","accountDetails":{"customerId":9}}', "reject", None),
    ('{"name":"a","age":30} trailing', "reject", None),
    ('{"name":"a","age":30}] trailing', "reject", None),
    ('{"name":"a"},{"name":"b"}', "reject", None),
    ('  {"name":"a","age":30}  ', "ok", 30),
    ('{"name":"a","age":30,"age":31}', "ok", 31),
    ('{"name":"a","age":null,"accountDetails":{"lastBankBalance":12}}', "ok", None),
]


def test_decoding_is_strict_about_json_types(spark):
    rows = [(i, v) for i, (v, _, _) in enumerate(DECODE_CASES)]
    df = spark.createDataFrame(rows, "id int, value string")
    got = {r["id"]: (r["status"], r["age"]) for r in decode_customer(df).collect()}
    for i, (payload, status, age) in enumerate(DECODE_CASES):
        assert got[i] == (status, age), payload


def test_decoded_values_keep_text_and_instants(spark):
    payload = customer("ülkü2433", name="  Ülkü ", age=25, balance=1594.62)
    got = decode_customer(spark.createDataFrame([(payload,)], "value string")).collect()[0]
    assert got["status"] == "ok" and got["name"] == "  Ülkü " and got["lastBankBalance"] == 1594.62
    assert got["accountLastUsed"] == dt.datetime(2026, 11, 2, 0, 0, 0, 100000)
    acct = decode_account(spark.createDataFrame([(account("a", 7),)], "value string")).collect()[0]
    assert acct["status"] == "ok" and acct["lastBankBalance"] == 7.0


def test_routing_and_merge(spark, folder):
    keys = ["kai1", "Vera2", "bea3", "pat4", "uma5", "ren6", "Üla7", " kai8", "KAI9"]
    rows = [(k, customer(k.strip()), 0, i, at(i)) for i, k in enumerate(keys)] + [(None, customer("x"), 0, 99, at(99))]
    land(spark, folder, "customer_input", rows, "customer-input")
    routed = {r["key"]: r["out_topic"] for r in routing.route_by_key_initial(spark, folder).collect()}
    assert routed == {
        "kai1": "k-output", "Vera2": "v-output", "bea3": "b-output", "pat4": "p-output", "uma5": "u-output",
        "ren6": "other-output", "Üla7": "other-output", " kai8": "other-output", "KAI9": "k-output",
    }
    merged = sorted(r["key"] for r in routing.merge_k_and_b_branches(spark, folder).collect())
    assert merged == ["KAI9", "bea3", "kai1"]


def test_eligibility_partitions_the_input(spark, folder):
    rows = [
        ("ren1", customer("ren1", age=25), 0, 0, at(0)),
        ("uma2", customer("uma2", age=40), 0, 1, at(1)),
        ("Uma3", customer("Uma3", age=40), 0, 2, at(2)),
        ("kai4", customer("kai4", age=24), 0, 3, at(3)),
        ("pat5", customer("pat5", age=None), 0, 4, at(4)),
    ]
    land(spark, folder, "customer_input", rows, "customer-input")
    split = {r["key"]: r["eligible"] for r in records.filter_complement_split(spark, folder).collect()}
    assert split == {"ren1": True, "uma2": False, "Uma3": True, "kai4": False, "pat5": False}
    fan = routing.adult_fan_out(spark, folder).collect()
    assert len(fan) == 8
    assert {r["key"] for r in fan} == {"ren1", "REN1", "uma3", "UMA3"}
    placeholder = [r for r in fan if r["copy"] == 1]
    assert all(r["accountNumber"] == 11111111111 and r["lastBankBalance"] == 0.0 for r in placeholder)


def test_window_fetch_bounds_and_retention(spark, folder):
    rows = [("ren1", customer("ren1", balance=1.0), 0, i, at(t)) for i, t in enumerate([1000, 301000, 601000])]
    land(spark, folder, "customer_input", rows, "customer-input")
    fetches = [
        (1, "ren1", at(300000), at(600000), at(610000)),
        (2, "ren1", at(300001), at(600000), at(610000)),
        (3, "ren1", at(0), at(600000), at(610000)),
        (4, "REN1", at(600000), at(300000), at(610000)),
        (5, None, at(0), at(600000), at(610000)),
        (6, "nobody", at(0), at(600000), at(610000)),
    ]
    spark.createDataFrame(fetches, "fetch_id long, key string, from_ts timestamp, to_ts timestamp, requested_at timestamp").write.parquet(
        os.path.join(folder, "store_fetches.parquet")
    )
    got = sorted((r["fetch_id"], r["window_start"]) for r in windowed.window_store_fetch(spark, folder).collect())
    assert got == [(1, at(300000)), (1, at(600000)), (2, at(600000)), (3, at(300000)), (3, at(600000))]


def test_encode_round_trips_profiles(spark, folder):
    profiles = [
        ("ren1", "Ren \"the\" one", 30, ("ren1", 1001000000001, 150.0, at(0), at(100))),
        ("kai2", None, None, None),
    ]
    spark.createDataFrame(
        profiles,
        "customerId string, name string, age int, accountDetails struct<customerId string, accountNumber bigint, "
        "lastBankBalance double, accountCreationTime timestamp, accountLastUsed timestamp>",
    ).write.parquet(os.path.join(folder, "customer_profiles.parquet"))
    got = {r["customerId"]: json.loads(r["json"]) for r in records.encode_customer_profiles(spark, folder).collect()}
    assert got["ren1"] == {
        "customerId": "ren1",
        "name": 'Ren "the" one',
        "age": 30,
        "accountDetails": {
            "customerId": "ren1",
            "accountNumber": 1001000000001,
            "lastBankBalance": 150.0,
            "accountCreationTime": "2026-11-02T00:00:00Z",
            "accountLastUsed": "2026-11-02T00:00:00.100Z",
        },
    }
    assert got["kai2"] == {"customerId": "kai2", "name": None, "age": None, "accountDetails": None}
    published = records.publish_customer_profiles(spark, folder).collect()
    assert {r["partition"] for r in published} <= {0, 1, 2}
    # Decoding the published value gives back the profile.
    back = decode_customer(spark.createDataFrame([(r["value"],) for r in published], "value string"))
    assert {r["status"] for r in back.collect()} == {"ok"}


@pytest.mark.parametrize("bucket_ms", [None, 1000, 70000])
def test_interval_join_bucket_width_does_not_change_pairs(spark, bucket_ms):
    from keyedflow.operators.joins import interval_join

    lefts = [("k", at(t)) for t in [0, 250000, 600000, 601000, 1200000]] + [("j", at(600000)), (None, at(0))]
    rights = [("k", at(t)) for t in [299999, 300000, 600000, 900000, 900001, 1499999]] + [("j", at(300001)), (None, at(0))]
    left = spark.createDataFrame(lefts, "key string, lt timestamp")
    right = spark.createDataFrame(rights, "key string, rt timestamp")
    got = sorted((r["key"], r["lt"], r["rt"]) for r in interval_join(left, right, 300000, "key", "lt", "rt", bucket_ms).collect())
    want = sorted(
        (lk, lt, rt)
        for lk, lt in lefts
        for rk, rt in rights
        if lk is not None and lk == rk and abs((lt - rt).total_seconds()) <= 300
    )
    assert got == want


def test_window_fetch_counts_only_rows_up_to_the_request(spark, folder):
    times = [600100, 600500, 600900, 601200, 599000]
    rows = [("ren1", customer("ren1", balance=1.0), 0, i, at(t)) for i, t in enumerate(times)]
    land(spark, folder, "customer_input", rows, "customer-input")
    fetches = [
        (1, "ren1", at(0), at(900000), at(600500)),
        (2, "ren1", at(0), at(900000), at(600499)),
        (3, "ren1", at(0), at(900000), at(601300)),
    ]
    spark.createDataFrame(fetches, "fetch_id long, key string, from_ts timestamp, to_ts timestamp, requested_at timestamp").write.parquet(
        os.path.join(folder, "store_fetches.parquet")
    )
    got = {(r["fetch_id"], r["window_start"]): r["count"] for r in windowed.window_store_fetch(spark, folder).collect()}
    # 599000 is late (its window closed before it arrived) and never counts.
    assert got == {(1, at(600000)): 2, (2, at(600000)): 1, (3, at(600000)): 4}


def test_heavy_keys_are_reported_by_share(spark, folder):
    """Keys with 30%, 2% and 1.2% of the records are reported with exact
    counts; keys below half a percent are not."""
    shares = {"hot": 3000, "warm": 200, "mild": 120, "cool": 40}
    rows, offset = [], 0
    for key, n in shares.items():
        for _ in range(n):
            rows.append((key, customer(key), offset % 3, offset, at(offset)))
            offset += 1
    for i in range(6640):
        rows.append((f"cold{i}", customer(f"cold{i}"), offset % 3, offset, at(offset)))
        offset += 1
    rows.append((None, customer("x"), 0, offset, at(offset)))
    rows.append(rows[0])  # a redelivered copy counts once
    land(spark, folder, "customer_input", rows, "customer-input")
    got = {r["key"]: r["est_count"] for r in routing.heavy_key_detection(spark, folder).collect()}
    assert got == {"hot": 3000, "warm": 200, "mild": 120}


def test_fan_out_log_names_each_record(spark, folder):
    rows = [("Kai1", customer("Kai1", name="Kai", age=30), 0, 1, at(1))]
    land(spark, folder, "customer_input", rows, "customer-input")
    lines = {(r["variant"], r["copy"]): r["line"] for r in routing.adult_fan_out_log(spark, folder).collect()}
    assert len(lines) == 4
    assert lines[0, 0].startswith('kai1=>{"customerId":"Kai1","name":"Kai","age":30,') and lines[1, 1].startswith("KAI1=>{")
