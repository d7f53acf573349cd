"""Every job with reference SQL, compared with DuckDB over the same tables.

Runs on the small scale and on the dirty copy of the tables (nulls,
repeated rows, repeated keys, bad payloads).
"""

from __future__ import annotations

import os

import pytest

from keyedflow.plans import counts, history, joins, movements, records, routing, streams, tables, windowed
from tests.compare import assert_same, duck
from tests.conftest import data_root

STREAM_CASES = [
    (streams.stream_land_topics, streams.STREAM_LAND_TOPICS_SQL),
    (streams.stream_copy_customer_topic, records.COPY_CUSTOMER_TOPIC_SQL),
    (streams.stream_route_by_key_initial, routing.ROUTE_BY_KEY_INITIAL_SQL),
    (streams.stream_latest_table, tables.CUSTOMER_TABLE_CHANGELOG_SQL),
    (streams.stream_compact_intermediate, tables.COMPACT_INTERMEDIATE_TOPIC_SQL),
    (streams.stream_count_store, counts.FANNED_COUNT_BY_KEY_SQL),
    (streams.stream_balance_movements, movements.BALANCE_MOVEMENTS_SQL),
    (streams.materialize_balance_store, movements.BALANCE_MOVEMENTS_SQL),
    (streams.stream_windowed_count_500ms, windowed.WINDOWED_COUNT_500MS_SQL),
    (streams.stream_windowed_movements_500ms, windowed.WINDOWED_MOVEMENTS_500MS_SQL),
    (streams.stream_customer_account_join, joins.CUSTOMER_ACCOUNT_JOIN_SQL),
]


def _id(case) -> str:
    return case[0].__name__


@pytest.mark.parametrize("case", STREAM_CASES, ids=_id)
def test_stream_job_matches_sql(spark, case):
    job, sql = case
    path = os.path.join(data_root(), "odd")
    assert_same(job(spark, path), duck(path, sql))


ORDERED = [
    (history.average_balance_held, history.AVERAGE_BALANCE_HELD_SQL),
    (history.account_customer_as_of, history.ACCOUNT_CUSTOMER_AS_OF_SQL),
    (history.customer_change_audit, history.CUSTOMER_CHANGE_AUDIT_SQL),
    (history.customer_version_history, history.CUSTOMER_VERSION_HISTORY_SQL),
    (movements.joint_account_movements, movements.JOINT_ACCOUNT_MOVEMENTS_SQL),
    (movements.balance_movements, movements.BALANCE_MOVEMENTS_SQL),
    (movements.balance_changelog_rows, movements.BALANCE_CHANGELOG_SQL),
    (movements.cogroup_customer_account_movements, movements.COGROUP_CUSTOMER_ACCOUNT_MOVEMENTS_SQL),
    (movements.daily_balance_movements, movements.DAILY_BALANCE_MOVEMENTS_SQL),
    (movements.longest_balance_decline, movements.LONGEST_BALANCE_DECLINE_SQL),
    (counts.count_changelog, counts.COUNT_CHANGELOG_SQL),
    (windowed.late_record_report, windowed.LATE_RECORD_REPORT_SQL),
    (windowed.windowed_movements_500ms, windowed.WINDOWED_MOVEMENTS_500MS_SQL),
    (joins.customer_account_join, joins.CUSTOMER_ACCOUNT_JOIN_SQL),
]


@pytest.mark.parametrize("case", ORDERED, ids=_id)
def test_ordered_jobs_match_sql_with_many_segments(spark, case, monkeypatch):
    """The same answers when every group is cut into several equal-frequency
    segments (a small segment size forces the two-level path)."""
    from keyedflow.operators.ordered import SegmentPlan

    plain = SegmentPlan.of

    def small_segments(df, lead, rows_per_segment=None):
        return plain(df, lead, 2000)

    monkeypatch.setattr(SegmentPlan, "of", staticmethod(small_segments))
    job, sql = case
    path = os.path.join(data_root(), "sf0.01")
    assert_same(job(spark, path), duck(path, sql))
