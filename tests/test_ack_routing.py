"""Routing by confirmations and the reports built on it, against plain Python."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

import bruteforce as bf
from test_acks import _bruteforce_reconcile
from tablefeed.plans import ack_reports, other_sources


@pytest.fixture(scope="module")
def world(spark, medium):
    sends = spark.read.parquet(f"{medium}/send_log.parquet").collect()
    acks = spark.read.parquet(f"{medium}/ack_log.parquet").collect()
    feed = spark.read.parquet(f"{medium}/feed_messages.parquet").collect()
    rec = _bruteforce_reconcile(sends, acks)
    deciding = {}
    n_sends = Counter()
    for s in sends:
        key = (s.lane, s.batch_no)
        n_sends[key] += 1
        if key not in deciding or (s.attempt, s.send_id) > (deciding[key].attempt, deciding[key].send_id):
            deciding[key] = s
    status = {k: rec[s.send_id] for k, s in deciding.items()}
    batches = defaultdict(list)
    for r in feed:
        batches[(r.lane, r.lane_offset // 100)].append((r, bf.screen(r.size, r.content)))
    routed = []
    for key, rows in batches.items():
        has_survivor = any(x == "ok" for _, x in rows)
        st = status.get(key)
        for r, screen in rows:
            if st is None and has_survivor:
                routed.append((r, "retry", "unavailable", False))
            elif screen != "ok":
                routed.append((r, "failure", screen, False))
            else:
                s, late, _ = st
                route, reason = {
                    "acked": ("success", "ok"),
                    "rejected": ("failure", "batch_rejected"),
                    "transient": ("retry", "transient"),
                    "timeout": ("retry", "ack_timeout"),
                }[s]
                routed.append((r, route, reason, s == "timeout" and late))
    return sends, rec, deciding, n_sends, status, batches, routed


def test_routed_by_acks(spark, medium, world):
    routed = world[6]
    want = Counter((r.record_id, r.lane, r.lane_offset, r.lane_offset // 100, route, reason, late) for r, route, reason, late in routed)
    got = Counter(tuple(r) for r in ack_reports.ingest_routed_by_acks(spark, medium).collect())
    assert got == want


def test_late_landing_and_retry_export(spark, medium, world):
    routed = world[6]
    lanes = defaultdict(lambda: [0, 0, 0, 0])
    export = Counter()
    for r, route, reason, late in routed:
        if route != "retry":
            continue
        w = lanes[r.lane]
        w[0] += 1
        w[1] += reason == "ack_timeout"
        w[2] += late
        w[3] += (r.size or 0) if late else 0
        export[(r.record_id, r.lane, r.lane_offset, 1, reason, late, r.size, bytes(r.content) if r.content is not None else None)] += 1
    got = {r.lane: list(r)[1:] for r in ack_reports.late_landing_risk(spark, medium).collect()}
    assert got == dict(lanes)
    got = Counter(
        (r.record_id, r.lane, r.lane_offset, r.attempt, r.reason, r.landed_late, r.size, bytes(r.content) if r.content is not None else None)
        for r in ack_reports.retry_export(spark, medium).collect()
    )
    assert got == export


def test_ledger_with_acks(spark, medium, world):
    _, _, deciding, n_sends, status, batches, _ = world
    want = {}
    for key, rows in batches.items():
        ok = [r for r, x in rows if x == "ok"]
        if ok and key in deciding:
            want[key] = (len(ok), sum(r.size or 0 for r in ok), max(r.lane_offset for r in ok), status[key][0], n_sends[key])
    got = {(r.lane, r.batch_no): tuple(r)[2:] for r in ack_reports.commit_ledger_with_acks(spark, medium).collect()}
    assert got == want


def test_time_to_visible(spark, medium, world):
    _, _, _, _, status, _, routed = world
    vals = sorted(
        (status[(r.lane, r.lane_offset // 100)][2] - r.arrived_at).total_seconds()
        for r, route, _, _ in routed
        if route == "success" and status[(r.lane, r.lane_offset // 100)][2] is not None
    )
    row = ack_reports.time_to_visible(spark, medium).first()
    pick = lambda q: vals[max(math.ceil(q * len(vals)), 1) - 1]
    assert row.n_messages == len(vals)
    assert abs(row.p50_s - pick(0.5)) < 1e-6 and abs(row.p95_s - pick(0.95)) < 1e-6 and abs(row.max_s - vals[-1]) < 1e-6


def test_resends_and_status_by_hour(spark, medium, world):
    sends, rec = world[0], world[1]
    groups = defaultdict(list)
    hours = defaultdict(lambda: [0, 0, 0])
    for s in sends:
        groups[(s.lane, s.batch_no)].append(s)
        st, late, _ = rec[s.send_id]
        h = hours[(s.lane, s.sent_at.replace(minute=0, second=0, microsecond=0), st)]
        h[0] += 1
        h[1] += late
        h[2] += s.n_records
    want = {}
    for key, ss in groups.items():
        if len(ss) > 1:
            ss.sort(key=lambda s: (s.attempt, s.send_id))
            want[key] = (len(ss), rec[ss[0].send_id][0], rec[ss[-1].send_id][0], any(rec[s.send_id][1] for s in ss))
    got = {(r.lane, r.batch_no): tuple(r)[2:] for r in ack_reports.resend_outcomes(spark, medium).collect()}
    assert got == want
    got = {(r.lane, r.hour, r.status): [r.n_sends, r.n_late, r.n_records] for r in ack_reports.send_status_by_lane_hour(spark, medium).collect()}
    assert got == dict(hours)


SYSLOG = re.compile(r"<(0|[1-9][0-9]{0,2})>1 (\S+) ([!-~]+) ([!-~]+) ([!-~]+) ([!-~]+) (-|(?:\[(?:[^\]\\]|\\.)*\])+)( .*)?", re.S)


def _parse(line):
    if line is None:
        return None
    m = SYSLOG.fullmatch(line)
    if not m or int(m.group(1)) > 191:
        return None
    pri, ts, host, _, _, msgid, _, rest = m.groups()
    if ts == "-":
        when = None
    else:
        when = bf.parse_instant(ts)
        if when is None:
            return None
    msg = (rest or "")[1:].rstrip(" \r\n") or None
    level = int(pri) % 8
    sev = "high" if level <= 3 else "medium" if level <= 5 else "low"
    return (host, None if msgid == "-" else msgid, sev, msg, when)


def test_syslog_matches_bruteforce(spark, medium, odd):
    for folder in (medium, odd):
        lines = {r.line_id: r.line for r in spark.read.parquet(f"{folder}/syslog_lines.parquet").collect()}
        for r in other_sources.syslog_to_messages(spark, folder).collect():
            want = _parse(lines[r.line_id])
            assert r.parsed is (want is not None), lines[r.line_id]
            if want is not None:
                assert (r.asset_id, r.event_type, r.severity, r.payload, r.event_time) == want, lines[r.line_id]
