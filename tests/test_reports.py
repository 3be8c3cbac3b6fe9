"""Reports over routes and accepted rows agree with plain-Python versions."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest

import bruteforce as bf
from tablefeed.plans import ack_reports, feed_reports, other_sources

HOUR = dt.timedelta(hours=1)


def _hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


@pytest.fixture(scope="module")
def feed_rows(spark, medium, odd):
    out = {}
    for folder in (medium, odd):
        rows = []
        for r in spark.read.parquet(f"{folder}/feed_messages.parquet").collect():
            reason = bf.reason(r.size, r.content)
            rows.append((r, reason))
        out[folder] = rows
    return out


def _route(reason):
    return "success" if reason == "ok" else "failure"


def test_ingest_report(spark, medium, odd, feed_rows):
    for folder in (medium, odd):
        want = Counter()
        size = Counter()
        for r, reason in feed_rows[folder]:
            want[(_route(reason), reason)] += 1
            size[(_route(reason), reason)] += r.size or 0
        got = {(r.route, r.reason): (r.n_messages, r.n_bytes) for r in feed_reports.ingest_report(spark, folder).collect()}
        assert got == {k: (v, size[k]) for k, v in want.items()}


def test_batch_outcomes_and_lane_rates(spark, medium, feed_rows):
    want = defaultdict(lambda: [0, 0, 0, 0, 0, None, None])
    lanes = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r, reason in feed_rows[medium]:
        b = want[(r.lane, r.lane_offset // 100)]
        b[0] += 1
        b[1] += reason == "oversized"
        b[2] += reason == "not_json"
        b[3] += reason not in ("ok", "oversized", "not_json")
        b[4] += reason == "ok"
        b[5] = r.lane_offset if b[5] is None else min(b[5], r.lane_offset)
        b[6] = r.lane_offset if b[6] is None else max(b[6], r.lane_offset)
        lane = lanes[r.lane]
        lane[0] += 1
        lane[1] += reason != "ok"
        lane[2] += reason == "oversized"
        lane[3] += reason == "not_json"
        lane[4] += reason not in ("ok", "oversized", "not_json")
    got = {(r.lane, r.batch_no): list(r)[2:] for r in feed_reports.batch_outcomes(spark, medium).collect()}
    assert got == {k: v for k, v in want.items()}
    got = {r.lane: list(r)[1:] for r in feed_reports.reject_rates_by_lane(spark, medium).collect()}
    assert got == {k: v + [v[1] / v[0]] for k, v in lanes.items()}
    acc = {r.lane: (r.n_input, r.n_success, r.n_failure, r.n_retry, r.balanced) for r in feed_reports.route_accounting(spark, medium).collect()}
    assert acc == {k: (v[0], v[0] - v[1], v[1], 0, True) for k, v in lanes.items()}


def test_rejects_by_source_hour_and_sizes(spark, medium, feed_rows):
    want = Counter()
    nbytes = Counter()
    hist = defaultdict(lambda: [0, 0, 0])
    for r, reason in feed_rows[medium]:
        if reason != "ok":
            k = (r.source, _hour(r.arrived_at), reason)
            want[k] += 1
            nbytes[k] += r.size or 0
        b = -1 if not r.size else int(math.floor(math.log2(r.size)))
        h = hist[(_route(reason), b)]
        h[0] += 1
        h[1] += r.size or 0
        h[2] = max(h[2], r.size or 0)
    got = {(r.source, r.hour, r.reason): (r.n_messages, r.n_bytes) for r in feed_reports.rejects_by_source_hour(spark, medium).collect()}
    assert got == {k: (v, nbytes[k]) for k, v in want.items()}
    got = {(r.route, r.bucket): [r.n_messages, r.n_bytes, r.max_size] for r in feed_reports.message_size_histogram(spark, medium).collect()}
    assert got == dict(hist)


def test_atomic_mode_impact(spark, medium, feed_rows):
    batches = defaultdict(list)
    for r, reason in feed_rows[medium]:
        batches[(r.lane, r.lane_offset // 100)].append(reason)
    schema = lambda x: x not in ("ok", "oversized", "not_json")
    rejected = {k for k, v in batches.items() if any(schema(x) for x in v)}
    row = feed_reports.atomic_mode_impact(spark, medium).first()
    assert row.n_batches == len(batches)
    assert row.n_batches_rejected == len(rejected)
    assert row.n_culprits == sum(schema(x) for v in batches.values() for x in v)
    assert row.n_collateral == sum(x == "ok" for k in rejected for x in batches[k])
    assert row.n_success_per_record == sum(x == "ok" for v in batches.values() for x in v)
    assert row.n_success_atomic == sum(x == "ok" for k, v in batches.items() if k not in rejected for x in v)


def _accepted(feed_rows, folder):
    for r, reason in feed_rows[folder]:
        if reason == "ok":
            yield r, bf.project(bf.decode(r.content))


def test_accepted_row_reports(spark, medium, feed_rows):
    sev = Counter(p["severity"] for _, p in _accepted(feed_rows, medium))
    assert {r.severity: r.n_events for r in feed_reports.accepted_by_severity(spark, medium).collect()} == dict(sev)

    lag = defaultdict(list)
    far = Counter()
    for r, p in _accepted(feed_rows, medium):
        if p["event_time"] is None:
            continue
        s = (r.arrived_at - p["event_time"]).total_seconds()
        lag[_hour(r.arrived_at)].append(s)
        if s > 86400 or s < -60:
            far[(r.record_id, r.lane, r.lane_offset)] += 1
    got = {r.hour: (r.n_events, r.p50_lag, r.max_lag, r.n_late, r.n_ahead) for r in feed_reports.event_lag_by_hour(spark, medium).collect()}
    want = {}
    for h, v in lag.items():
        v.sort()
        want[h] = (len(v), v[max(math.ceil(0.5 * len(v)), 1) - 1], v[-1], sum(x > 600 for x in v), sum(x < 0 for x in v))
    assert got.keys() == want.keys()
    for h in want:
        assert got[h][0] == want[h][0] and got[h][3:] == want[h][3:]
        assert abs(got[h][1] - want[h][1]) < 1e-6 and abs(got[h][2] - want[h][2]) < 1e-6
    got = Counter((r.record_id, r.lane, r.lane_offset) for r in feed_reports.implausible_event_times(spark, medium).collect())
    assert got == far


def test_payload_and_unknown_keys(spark, medium, feed_rows):
    n, keys = 0, Counter()
    unknown, first = Counter(), {}
    for r, reason in feed_rows[medium]:
        if reason == "unknown_field":
            v = bf.strict_load(bf.decode(r.content))
            for k in set(v) - set(bf.TARGET):
                unknown[k] += 1
                first[k] = min(first.get(k, r.arrived_at), r.arrived_at)
        if reason != "ok":
            continue
        payload = bf.project(bf.decode(r.content))["payload"]
        try:
            v = bf.strict_load(payload) if payload is not None else None
        except ValueError:
            continue
        if isinstance(v, dict):
            n += 1
            keys.update(set(v))
    got = {r.key_name: (r.n_rows, r.share) for r in feed_reports.payload_key_frequency(spark, medium).collect()}
    assert got == {k: (c, c / n) for k, c in keys.items()}
    got = {r.field: (r.n_messages, r.first_arrival) for r in feed_reports.unknown_field_report(spark, medium).collect()}
    assert got == {k: (c, first[k]) for k, c in unknown.items()}


def test_events_by_asset_type_and_duplicates(spark, medium, feed_rows):
    groups = defaultdict(list)
    copies = Counter()
    for _, p in _accepted(feed_rows, medium):
        groups[(p["asset_id"], p["event_type"])].append(p["event_time"])
        copies[tuple(p[k] for k in bf.TARGET)] += 1
    got = {(r.asset_id, r.event_type): (r.n_events, r.first_event_time, r.last_event_time) for r in feed_reports.events_by_asset_type(spark, medium).collect()}
    want = {}
    for k, ts in groups.items():
        t = [x for x in ts if x is not None]
        want[k] = (len(ts), min(t) if t else None, max(t) if t else None)
    assert got == want
    dup = feed_reports.target_duplicate_rows(spark, medium).collect()
    assert sum(r.n_copies for r in dup) == sum(c for c in copies.values() if c > 1)


def test_lane_and_key_reports(spark, medium, feed_rows):
    rows = [r for r, _ in feed_rows[medium]]
    n = len(rows)
    lanes = defaultdict(list)
    for r in rows:
        lanes[r.lane].append(r)
    got = {r.lane: r for r in feed_reports.lane_skew(spark, medium).collect()}
    for lane, rs in lanes.items():
        keys = Counter(r.msg_key for r in rs if r.msg_key is not None)
        top = min(keys.items(), key=lambda kv: (-kv[1], kv[0]))[0] if keys else None
        g = got[lane]
        assert (g.n_messages, g.n_bytes, g.top_key) == (len(rs), sum(r.size or 0 for r in rs), top)
        assert abs(g.row_share - len(rs) / n) < 1e-12 and abs(g.ratio_to_mean - len(rs) / (n / len(lanes))) < 1e-12
    keys = Counter(r.msg_key for r in rows if r.msg_key is not None)
    heavy = {r.msg_key: r.approx_count for r in feed_reports.heavy_hitter_keys(spark, medium).collect()}
    assert {k for k, c in keys.items() if c >= 0.01 * n} <= set(heavy)
    assert all(keys[k] >= 0.009 * n and abs(c - keys[k]) <= 0.001 * n for k, c in heavy.items())
    days = defaultdict(set)
    per_day = Counter()
    for r in rows:
        d = r.arrived_at.replace(hour=0, minute=0, second=0, microsecond=0)
        per_day[d] += 1
        if r.msg_key is not None:
            days[d].add(r.msg_key)
    for r in feed_reports.distinct_assets_per_day_approx(spark, medium).collect():
        assert r.n_messages == per_day[r.day]
        assert abs(r.approx_keys - len(days[r.day])) <= 0.05 * len(days[r.day])


def _within_rank(values, q, got):
    v = sorted(values)
    n = len(v)
    k = max(math.ceil(q * n), 1)
    tol = max(1, math.floor(0.01 * n))
    return got in v[max(0, k - 1 - tol) : min(n, k + tol)]


def test_approximate_quantiles(spark, medium, feed_rows):
    sizes = defaultdict(list)
    for r, _ in feed_rows[medium]:
        if r.size is not None:
            sizes[r.source].append(r.size)
    for r in feed_reports.size_quantiles_approx(spark, medium).collect():
        assert r.n_messages == len(sizes[r.source])
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank(sizes[r.source], q, got)


def test_syslog_reports(spark, medium):
    rows = other_sources.syslog_to_messages(spark, medium).collect()
    lines = {r.line_id: r for r in spark.read.parquet(f"{medium}/syslog_lines.parquet").collect()}
    texts = Counter(r.line for r in lines.values() if r.line is not None)
    want = defaultdict(lambda: [0, 0, 0, 0])
    parsed = {r.line_id: r.parsed for r in rows}
    for lid, l in lines.items():
        w = want[l.relay]
        w[0] += 1
        w[1] += parsed[lid]
        w[2] += not parsed[lid]
        w[3] += l.line is not None and texts[l.line] > 1
    got = {r.relay: [r.n_lines, r.n_parsed, r.n_unparsed, r.n_repeated_text] for r in other_sources.syslog_parse_report(spark, medium).collect()}
    assert got == dict(want)
    ingested = {r.line_id: r for r in other_sources.syslog_ingest(spark, medium).collect()}
    for r in rows:
        if r.line_id in ingested:
            assert tuple(ingested[r.line_id])[1:] == tuple(r)[2:]
    assert set(ingested) <= {r.line_id for r in rows if r.parsed}


def test_all_sources_accounting(spark, medium, feed_rows):
    rows = other_sources.ingest_all_sources(spark, medium).collect()
    by_origin = Counter(r.origin for r in rows)
    assert by_origin["feed"] == len(feed_rows[medium])
    assert by_origin["file"] == spark.read.parquet(f"{medium}/message_files.parquet").count()
    assert by_origin["syslog"] == spark.read.parquet(f"{medium}/syslog_lines.parquet").count()
    files = {r.path: (r.route, r.reason) for r in other_sources.ingest_files(spark, medium).collect()}
    assert {r.id: (r.route, r.reason) for r in rows if r.origin == "file"} == files
    unparsed = sum(1 for r in rows if r.reason == "unparsed")
    assert unparsed == other_sources.syslog_to_messages(spark, medium).where("not parsed").count()


def test_file_reasons(spark, medium):
    files = spark.read.parquet(f"{medium}/message_files.parquet").collect()
    got = {r.path: (r.batch_no, r.reason) for r in other_sources.ingest_files(spark, medium).collect()}
    order = sorted(f.path for f in files)
    for f in files:
        assert got[f.path] == (order.index(f.path) // 100, bf.reason(f.length, f.content))


def test_shape_and_decode_queries(spark, medium, feed_rows):
    import re as _re

    shaped = Counter((r.lane, r.lane_offset, r.json_shaped) for r in feed_reports.json_shape(spark, medium).collect())
    want = Counter((r.lane, r.lane_offset, bf.json_shaped(bf.decode(r.content))) for r, _ in feed_rows[medium])
    assert shaped == want
    collapse = lambda t: None if t is None else _re.sub("�+", "�", t)
    bodies = Counter((r.lane, r.lane_offset, collapse(r.body)) for r in feed_reports.decode_utf8(spark, medium).collect())
    want = Counter((r.lane, r.lane_offset, collapse(bf.decode(r.content))) for r, _ in feed_rows[medium])
    assert bodies == want


def test_approximate_lag_and_latency(spark, medium, feed_rows):
    lags = defaultdict(list)
    for r, p in _accepted(feed_rows, medium):
        if p["event_time"] is not None:
            lags[r.source].append((r.arrived_at - p["event_time"]).total_seconds())
    for r in feed_reports.event_lag_quantiles_approx(spark, medium).collect():
        assert r.n_events == len(lags[r.source])
        assert _within_rank(lags[r.source], 0.5, r.p50_lag) and _within_rank(lags[r.source], 0.99, r.p99_lag)
    exact = ack_reports._latencies(spark, medium).select("latency_ms").collect()
    values = [x.latency_ms for x in exact]
    row = ack_reports.ack_latency_approx(spark, medium).first()
    assert row.n_sends == len(values)
    assert _within_rank(values, 0.5, row.p50_ms) and _within_rank(values, 0.95, row.p95_ms)
