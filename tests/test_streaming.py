"""Streaming jobs equal their batch jobs across micro-batches and a restart.

The dirty tables are split by offset into several files, landed one at a
time (one file per micro-batch).  A copy of an early record is landed again
in a later file, as a redelivery would.  Each job runs on the first files,
stops, and resumes from its checkpoint once the rest have landed.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from keyedflow.plans import counts, joins, movements, tables, windowed
from keyedflow.sources.topics import read_topic_stream
from keyedflow.streaming import jobs
from keyedflow.streaming.landing import land_topics
from tests.compare import assert_same
from tests.conftest import data_root

PARTS = 4


def _land(table_name: str, source: str, target: str, parts: int, upto: int, redeliver: bool) -> None:
    """Write files ``upto`` of ``parts`` offset ranges of a table into ``target``."""
    table = pq.read_table(os.path.join(source, f"{table_name}.parquet"))
    table = table.sort_by([("offset", "ascending"), ("partition", "ascending")])
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in range(upto):
        path = os.path.join(target, f"{table_name}-{i:03d}.parquet")
        if os.path.exists(path):
            continue
        piece = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        if redeliver and i == parts - 1:
            # A redelivered copy of the first record lands again at the end.
            piece = piece.__class__.from_batches([*piece.to_batches(), *table.slice(0, 1).to_batches()])
        pq.write_table(piece, path)
        stamp = 1_700_000_000 + 10 * i
        os.utime(path, (stamp, stamp))


@pytest.fixture()
def landing():
    return tempfile.mkdtemp(prefix="keyedflow-landing-")


def _run_in_two_steps(landing, run, topics=("customer_input",)):
    odd = os.path.join(data_root(), "odd")
    for t in topics:
        _land(t, odd, landing, PARTS, 2, redeliver=False)
    run()
    for t in topics:
        _land(t, odd, landing, PARTS, PARTS, redeliver=True)
    return run()


def test_balance_store_resumes_exactly(spark, landing):
    work = tempfile.mkdtemp(prefix="keyedflow-work-")
    store = _run_in_two_steps(landing, lambda: jobs.balance_store_stream(spark, landing, work))
    assert len(store.committed()) == PARTS
    got = store.latest(["key"]).select("key", *jobs.MOVEMENTS)
    assert_same(got, movements.balance_movements(spark, os.path.join(data_root(), "odd")).toPandas())


def test_windowed_counts_resume_exactly(spark, landing):
    work = tempfile.mkdtemp(prefix="keyedflow-work-")
    store = _run_in_two_steps(landing, lambda: jobs.windowed_count_stream(spark, landing, work, 500, 10))
    want = windowed.windowed_count_500ms(spark, os.path.join(data_root(), "odd"))
    assert_same(jobs.window_totals(store), want.toPandas())


def test_windowed_movements_resume_exactly(spark, landing):
    work = tempfile.mkdtemp(prefix="keyedflow-work-")
    store = _run_in_two_steps(landing, lambda: jobs.windowed_movements_stream(spark, landing, work, 500, 10))
    got = store.latest(["key", "window_start", "window_end"]).select("key", "window_start", "window_end", *jobs.MOVEMENTS)
    want = windowed.windowed_movements_500ms(spark, os.path.join(data_root(), "odd"))
    assert_same(got, want.toPandas())


def test_latest_table_and_counts_resume_exactly(spark, landing):
    work = tempfile.mkdtemp(prefix="keyedflow-work-")
    changes = _run_in_two_steps(landing, lambda: jobs.latest_table_stream(spark, landing, work + "/t"))
    odd = os.path.join(data_root(), "odd")
    assert_same(jobs.latest_live(changes), tables.customer_table_changelog(spark, odd).toPandas())
    deltas = jobs.count_store_stream(spark, landing, work + "/c")
    got = deltas.totals(["key"], "count").selectExpr("key", "cast(count as bigint) as count")
    assert_same(got, counts.fanned_count_by_key(spark, odd).toPandas())


@pytest.mark.parametrize("every", [1, 2, 3])
def test_compaction_resumes_exactly(spark, landing, every):
    work = tempfile.mkdtemp(prefix="keyedflow-work-")
    log = _run_in_two_steps(
        landing,
        lambda: jobs.compact_stream(spark, landing, work, snapshot_every=every),
        topics=("customer_intermediate",),
    )
    assert len(log.snapshots.committed()) == PARTS // every
    got = jobs.current_snapshot(log).select("key", "value", "partition", "offset", "ts")
    assert_same(got, tables.compact_intermediate_topic(spark, os.path.join(data_root(), "odd")).toPandas())


def test_copy_keeps_each_record_once(spark, landing):
    work = tempfile.mkdtemp(prefix="keyedflow-work-")
    copies, rejects = _run_in_two_steps(landing, lambda: jobs.copy_topic_stream(spark, landing, work))
    got = copies.read().drop("batch_id")
    assert got.count() == got.select("partition", "offset").distinct().count()
    from keyedflow.plans import records

    odd = os.path.join(data_root(), "odd")
    assert_same(got, records.copy_customer_topic(spark, odd).toPandas())
    assert rejects.read().count() == records.customer_payload_rejects(spark, odd).count()


def test_stream_join_resumes_exactly(spark, landing):
    work = tempfile.mkdtemp(prefix="keyedflow-work-")
    pairs = _run_in_two_steps(
        landing,
        lambda: jobs.customer_account_join_stream(spark, landing, work),
        topics=("customer_input", "account_details_input"),
    )
    got = pairs.read().drop("batch_id")
    assert_same(got, joins.customer_account_join(spark, os.path.join(data_root(), "odd")).toPandas())


def test_replayed_batch_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="keyedflow-store-")
    from keyedflow.streaming.store import BatchStore

    store = BatchStore(spark, root, jobs.COUNT_SCHEMA)
    first = spark.createDataFrame([("a", 1), ("b", 2)], "key string, count long")
    store.write(first, 0)
    store.write(spark.createDataFrame([("a", 5)], "key string, count long"), 1)
    store.write(spark.createDataFrame([("a", 5)], "key string, count long"), 1)
    totals = {r["key"]: r["count"] for r in store.totals(["key"], "count").collect()}
    assert totals == {"a": 6, "b": 2}
    assert store.committed() == [0, 1]
    assert {r["key"]: r["count"] for r in store.latest(["key"]).collect()} == {"a": 5, "b": 2}


def test_redelivered_record_counted_once_across_batches(spark, landing):
    odd = os.path.join(data_root(), "odd")
    _land("customer_input", odd, landing, PARTS, PARTS, redeliver=True)
    t = pq.read_table(os.path.join(landing, f"customer_input-{PARTS - 1:03d}.parquet"))
    first = pq.read_table(os.path.join(landing, "customer_input-000.parquet"))
    assert pc.any(pc.equal(t["offset"], first["offset"][0])).as_py()
    work = tempfile.mkdtemp(prefix="keyedflow-work-")
    copies, _ = jobs.copy_topic_stream(spark, landing, work)
    got = copies.read()
    assert got.count() == got.select("partition", "offset").distinct().count()


def test_stream_lookup_and_fetch_agree_with_batch_once_inputs_are_complete(spark):
    """With the staged table (and the count store) fully built before the
    stream runs, the continuously answered lookups and fetches equal the
    batch answers."""
    from keyedflow.plans import streams

    odd = os.path.join(data_root(), "odd")
    assert_same(streams.stream_lookup_join(spark, odd), tables.lookup_join_intermediate(spark, odd).toPandas())
    assert_same(streams.stream_window_store_fetch(spark, odd), windowed.window_store_fetch(spark, odd).toPandas())


@pytest.mark.parametrize("every", [1, 3])
def test_consolidated_stores_give_the_same_results(spark, landing, monkeypatch, every):
    """Snapshots of the stores' views every few batches change no result."""
    monkeypatch.setattr(jobs, "CONSOLIDATE_EVERY", every)
    odd = os.path.join(data_root(), "odd")
    work = tempfile.mkdtemp(prefix="keyedflow-work-")

    def run():
        return (
            jobs.balance_store_stream(spark, landing, work + "/m"),
            jobs.windowed_count_stream(spark, landing, work + "/w", 500, 10),
            jobs.count_store_stream(spark, landing, work + "/c"),
        )

    moves, windows, deltas = _run_in_two_steps(landing, run)
    assert len(moves._ids(f"{moves.snapshot_dir}_commits", None)) == PARTS // every
    assert_same(moves.latest(["key"]).select("key", *jobs.MOVEMENTS), movements.balance_movements(spark, odd).toPandas())
    assert_same(jobs.window_totals(windows), windowed.windowed_count_500ms(spark, odd).toPandas())
    got = deltas.totals(["key"], "count").selectExpr("key", "cast(count as bigint) as count")
    assert_same(got, counts.fanned_count_by_key(spark, odd).toPandas())


def test_replayed_batch_rewrites_the_same_snapshot(spark):
    from keyedflow.streaming.store import BatchStore

    root = tempfile.mkdtemp(prefix="keyedflow-store-")
    store = BatchStore(spark, root, jobs.COUNT_SCHEMA, view=("totals", ["key"], "count"), consolidate_every=2)
    batches = [[("a", 1), ("b", 2)], [("a", 5)], [("c", 1)], [("a", 1)]]
    for i, rows in enumerate(batches):
        store.write(spark.createDataFrame(rows, "key string, count long"), i)
    store.write(spark.createDataFrame(batches[3], "key string, count long"), 3)
    totals = {r["key"]: r["count"] for r in store.totals(["key"], "count").collect()}
    assert totals == {"a": 7, "b": 2, "c": 1}
    assert {r["key"]: r["count"] for r in store.totals(["key"], "count", before=2).collect()} == {"a": 6, "b": 2}


#: Share of each source partition's records that lands in the first file.
FIRST_SHARE = {0: 0.9, 1: 0.3, 2: 0.6}


def _uneven_parts(table: pa.Table) -> list[pa.Table]:
    """Two parts of a log; each has every partition's records in offset order,
    but the partitions are cut at different points."""
    table = table.sort_by([("offset", "ascending"), ("partition", "ascending")])
    partition = table["partition"].to_pandas()
    place = partition.groupby(partition).cumcount() / partition.groupby(partition).transform("size")
    first = pa.array(place < partition.map(FIRST_SHARE))
    return [table.filter(first), table.filter(pc.invert(first))]


def _land_part(part: pa.Table, landing: str, topic: str, number: int) -> None:
    path = os.path.join(landing, f"{topic}-{number:03d}.parquet")
    pq.write_table(part, path)
    os.utime(path, (1_700_000_000 + 10 * number,) * 2)


@pytest.mark.parametrize("offsets", [50, 1_000_000])
def test_folds_are_exact_when_partitions_land_unevenly(spark, landing, monkeypatch, offsets):
    monkeypatch.setattr(jobs, "FOLD_OFFSETS", offsets)
    odd = os.path.join(data_root(), "odd")
    work = tempfile.mkdtemp(prefix="keyedflow-work-")
    for number, part in enumerate(_uneven_parts(pq.read_table(os.path.join(odd, "customer_input.parquet")))):
        _land_part(part, landing, "customer_input", number)
        moves = jobs.balance_store_stream(spark, landing, work + "/m")
        windows = jobs.windowed_movements_stream(spark, landing, work + "/w", 500, 10)
    assert_same(moves.latest(["key"]).select("key", *jobs.MOVEMENTS), movements.balance_movements(spark, odd).toPandas())
    window = ["key", "window_start", "window_end"]
    assert_same(windows.latest(window).select(*window, *jobs.MOVEMENTS), windowed.windowed_movements_500ms(spark, odd).toPandas())


def test_stream_join_keeps_slow_partitions_and_drops_expired_records(spark, landing):
    """Partition 1 runs three days behind the others, and one record of partition 0
    comes three days late. The times are made up for this test."""
    odd, whole = os.path.join(data_root(), "odd"), tempfile.mkdtemp(prefix="keyedflow-whole-")
    parts = {}
    for topic in ("customer_input", "account_details_input"):
        table = pq.read_table(os.path.join(odd, f"{topic}.parquet"))
        late = pc.max(pc.if_else(pc.equal(table["partition"], 0), table["offset"], None))
        behind = pc.or_(pc.equal(table["partition"], 1), pc.and_(pc.equal(table["partition"], 0), pc.equal(table["offset"], late)))
        kind = table["ts"].type
        days = pa.scalar(3 * 86400, pa.duration("s")).cast(pa.duration(kind.unit))
        ts = pc.if_else(behind, pc.subtract(table["ts"], days), table["ts"]).cast(kind)
        table = table.set_column(table.schema.get_field_index("ts"), "ts", ts)
        pq.write_table(table, os.path.join(whole, f"{topic}.parquet"))
        parts[topic] = _uneven_parts(table)
    work = tempfile.mkdtemp(prefix="keyedflow-work-")
    for number in range(2):
        for topic, tables_ in parts.items():
            _land_part(tables_[number], landing, topic, number)
        pairs = jobs.customer_account_join_stream(spark, landing, work)
    got = pairs.read().drop("batch_id")
    assert got.filter("partition = 1").count() > 0
    assert_same(got, joins.customer_account_join(spark, whole).toPandas())


def test_landed_topics_hold_each_record_once_in_any_order(spark, landing):
    """Files land out of order over three runs, with copies of records from the first."""
    work = tempfile.mkdtemp(prefix="keyedflow-work-")
    table = pq.read_table(os.path.join(data_root(), "odd", "customer_input.parquet"))
    table = table.take(pc.sort_indices(table, [("offset", "descending"), ("partition", "ascending")]))
    half = table.num_rows // 2
    for i, piece in enumerate([table.slice(half), table.slice(0, half), pa.concat_tables([table.slice(half), table.slice(0, 9)])]):
        pq.write_table(piece, os.path.join(landing, f"customer_input-{i}.parquet"))
        landed = land_topics(read_topic_stream(spark, landing), work)
    ids = landed.records().select("topic", "partition", "offset")
    assert ids.count() == ids.distinct().count() == len({(r["partition"], r["offset"]) for r in table.to_pylist()})
    rejected = landed.quarantine.read()
    assert 0 < rejected.count() == landed.records().where("status = 'reject'").count()
    assert rejected.where("value IS NULL").count() == 0
