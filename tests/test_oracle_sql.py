"""Queries that SQL can state exactly agree with their DuckDB statement."""

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from tablefeed.plans import ack_reports, feed_reports, other_sources, retry_jobs

PAIRS = {
    "reconcile_acks": (ack_reports.reconcile_acks, ack_reports.RECONCILE_ACKS_SQL),
    "orphan_acks": (ack_reports.orphan_acks, ack_reports.ORPHAN_ACKS_SQL),
    "failed_sends_by_error": (ack_reports.failed_sends_by_error, ack_reports.FAILED_SENDS_BY_ERROR_SQL),
    "open_error_per_lane": (ack_reports.open_error_per_lane, ack_reports.OPEN_ERROR_PER_LANE_SQL),
    "committed_duplicates": (retry_jobs.committed_duplicates, retry_jobs.COMMITTED_DUPLICATES_SQL),
    "retry_backlog_summary": (retry_jobs.retry_backlog_summary, retry_jobs.RETRY_BACKLOG_SUMMARY_SQL),
    "redrive": (retry_jobs.redrive, retry_jobs.REDRIVE_SQL),
    "size_guard": (feed_reports.size_guard, feed_reports.SIZE_GUARD_SQL),
    "dedup_feed": (feed_reports.dedup_feed, feed_reports.DEDUP_FEED_SQL),
    "duplicate_deliveries": (feed_reports.duplicate_deliveries, feed_reports.DUPLICATE_DELIVERIES_SQL),
    "hot_keys_top10": (feed_reports.hot_keys_top10, feed_reports.HOT_KEYS_TOP10_SQL),
    "lane_offset_check": (feed_reports.lane_offset_check, feed_reports.LANE_OFFSET_CHECK_SQL),
    "read_messages": (feed_reports.read_feed_messages, feed_reports.READ_MESSAGES_SQL),
    "lane_skew": (feed_reports.lane_skew, feed_reports.LANE_SKEW_SQL),
    "resend_outcomes": (ack_reports.resend_outcomes, ack_reports.RESEND_OUTCOMES_SQL),
    "ack_latency_percentiles": (ack_reports.ack_latency_percentiles, ack_reports.ACK_LATENCY_PERCENTILES_SQL),
    "read_message_files": (other_sources.read_message_files, other_sources.READ_MESSAGE_FILES_SQL),
    "assign_batches": (other_sources.assign_batches, other_sources.ASSIGN_BATCHES_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def _duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, medium, name):
    fn, sql = PAIRS[name]
    got = Counter(tuple(_norm(x) for x in r) for r in fn(spark, medium).collect())
    want = Counter(tuple(_norm(x) for x in r) for r in _duck(medium).sql(sql).fetchall())
    assert got == want
