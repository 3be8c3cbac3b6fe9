"""Send reconciliation against the confirmation log."""

import datetime as dt


from tablefeed.operators.acks import open_errors, reconcile_acks
from tablefeed.plans import ack_reports

T0 = dt.datetime(2024, 1, 1)


def _t(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_status_rules(spark):
    # A made-up send log and confirmation log covering each rule.
    sends = spark.createDataFrame(
        [
            (1, 0, 1, 1, T0, 10),  # no report
            (2, 0, 2, 1, T0, 20),  # confirmation at +45 s
            (3, 0, 3, 1, T0, 30),  # transient at +1 s
            (4, 0, 4, 1, T0, 40),  # non-retriable at +1 s
            (5, 0, 5, 1, T0, 50),  # confirmation exactly at +30 s
            (6, 0, 6, 1, T0, None),  # nothing to wait for
            (7, 0, 7, 1, T0, 70),  # transient and confirmation at the same time
            (8, 0, 8, 1, T0, 80),  # report slightly before the send (clock skew)
            (9, 0, 9, 1, T0, 90),  # error, then confirmation
        ],
        "send_id long, lane int, batch_no long, attempt int, sent_at timestamp, last_offset long",
    )
    acks = spark.createDataFrame(
        [
            (1, 2, _t(45), None, None),
            (2, 3, _t(1), "transient", "e 1"),
            (3, 4, _t(1), "non_retriable", "e 2"),
            (4, 5, _t(30), None, None),
            (5, 6, _t(1), None, None),
            (6, 7, _t(2), None, None),
            (7, 7, _t(2), "transient", "e 3"),
            (8, 8, _t(-0.003), None, None),
            (9, 9, _t(1), "transient", "e 4"),
            (10, 9, _t(2), None, None),
            (11, 999, _t(1), None, None),
        ],
        "ack_id long, send_id long, acked_at timestamp, error_kind string, error string",
    )
    got = {r.send_id: (r.status, r.late, r.first_report_at) for r in reconcile_acks(sends, acks).collect()}
    assert got == {
        1: ("timeout", False, None),
        2: ("timeout", True, None),
        3: ("transient", False, _t(1)),
        4: ("rejected", False, _t(1)),
        5: ("acked", False, _t(30)),
        6: ("acked", False, None),
        7: ("transient", False, _t(2)),
        8: ("acked", False, _t(-0.003)),
        9: ("transient", False, _t(1)),
    }
    errs = {r.lane: r.ack_id for r in open_errors(sends, acks).collect()}
    assert errs == {}


def _bruteforce_reconcile(sends, acks, timeout=30):
    prio = {"non_retriable": 0, "transient": 1, None: 2}
    by_send = {}
    for a in acks:
        by_send.setdefault(a.send_id, []).append(a)
    out = {}
    for s in sends:
        if s.last_offset is None:
            out[s.send_id] = ("acked", False, None)
            continue
        bound = s.sent_at + dt.timedelta(seconds=timeout)
        inside = sorted((a.acked_at, prio.get(a.error_kind, 1), a) for a in by_send.get(s.send_id, []) if a.acked_at <= bound)
        late = any(a.acked_at > bound and a.error_kind is None for a in by_send.get(s.send_id, []))
        if not inside:
            out[s.send_id] = ("timeout", late, None)
        else:
            p = inside[0][1]
            out[s.send_id] = ({0: "rejected", 1: "transient", 2: "acked"}[p], False, inside[0][0])
    return out


def test_reconcile_matches_bruteforce(spark, medium, odd):
    for folder in (medium, odd):
        sends = spark.read.parquet(f"{folder}/send_log.parquet").collect()
        acks = spark.read.parquet(f"{folder}/ack_log.parquet").collect()
        got = {r.send_id: (r.status, r.late, r.first_report_at) for r in ack_reports.reconcile_acks(spark, folder).collect()}
        assert got == _bruteforce_reconcile(sends, acks)


def test_open_error_matches_bruteforce(spark, medium, odd):
    for folder in (medium, odd):
        sends = {s.send_id: s.lane for s in spark.read.parquet(f"{folder}/send_log.parquet").collect()}
        acks = [a for a in spark.read.parquet(f"{folder}/ack_log.parquet").collect() if a.send_id in sends]
        want = {}
        for lane in set(sends.values()):
            rows = [a for a in acks if sends[a.send_id] == lane]
            errors = [a for a in rows if a.error_kind is not None]
            if not errors:
                continue
            last = max(errors, key=lambda a: (a.acked_at, a.ack_id))
            if not any(a.error_kind is None and a.acked_at > last.acked_at for a in rows):
                want[lane] = last.ack_id
        got = {r.lane: r.ack_id for r in ack_reports.open_error_per_lane(spark, folder).collect()}
        assert got == want
