"""Re-drive of the retry backlog."""

from collections import Counter

from pyspark.sql import functions as F

from tablefeed.operators.redrive import redrive
from tablefeed.plans import retry_jobs


def test_redrive_rules(spark):
    # A made-up retry backlog and set of landed ids.
    backlog = spark.createDataFrame(
        [
            (1, 0, 10, 1, "transient", None, 2, bytearray(b"{}")),
            (1, 0, 10, 2, "transient", None, 2, bytearray(b"{}")),
            (1, 0, 10, 2, "transient", None, 2, bytearray(b"{}")),
            (2, 0, 11, 5, "ack_timeout", None, 2, bytearray(b"{}")),
            (3, 0, 12, 1, "ack_timeout", None, 2, bytearray(b"{}")),
        ],
        "record_id long, lane int, source_offset long, attempt int, reason string, routed_at timestamp, size long, content binary",
    )
    committed = spark.createDataFrame([(3, 0, 0, None), (3, 0, 1, None)], "record_id long, lane int, epoch long, landed_at timestamp")
    got = {r.record_id: (r.next_attempt, r.outcome) for r in redrive(backlog, committed, 5).collect()}
    assert got == {1: (3, "requeued"), 2: (6, "retries_exhausted"), 3: (2, "already_committed")}


def test_redrive_until_settled_accounts_for_every_record(spark, small):
    import bruteforce as bf

    read = lambda name: spark.read.parquet(f"{small}/{name}.parquet").collect()
    landed = {r.record_id for r in read("committed_records")}
    sends = {(r.record_id, r.attempt): r for r in read("redrive_sends")}
    latest = {}
    for r in read("retry_backlog"):
        if r.record_id not in latest or r.attempt > latest[r.record_id].attempt:
            latest[r.record_id] = r
    want = set()
    for rid, r in latest.items():
        attempt, rounds, reason = r.attempt, 0, r.reason
        state = "already_committed" if rid in landed else "retries_exhausted" if attempt >= 5 else None
        while state is None:
            attempt, rounds, reason = attempt + 1, rounds + 1, bf.reason(r.size, r.content)
            if reason != "ok":
                state = "failed"
                break
            send = sends.get((rid, attempt))
            waited = (send.answered_at - send.sent_at).total_seconds() if send and send.answered_at else None
            if waited is None or waited > 30:
                reason = "ack_timeout"
                state = "already_committed" if waited and send.error_kind is None else None
            elif send.error_kind is None:
                state = "landed"
            elif send.error_kind == "non_retriable":
                state, reason = "failed", "batch_rejected"
            else:
                reason = "transient"
            if state is None and attempt >= 5:
                state = "retries_exhausted"
        want.add((rid, state, reason, attempt, rounds))
    out = [tuple(r) for r in retry_jobs.redrive_until_settled(spark, small).collect()]
    assert len(out) == len(want) and set(out) == want


def test_ingest_with_redrive_skips_landed(spark, small):
    out = retry_jobs.ingest_with_redrive(spark, small)
    committed = spark.read.parquet(f"{small}/committed_records.parquet").select("record_id")
    redriven = out.where(F.col("attempt") > 0)
    assert redriven.join(committed, "record_id", "left_semi").count() == 0
    feed = spark.read.parquet(f"{small}/feed_messages.parquet").count()
    assert out.where(F.col("attempt") == 0).count() == feed


def test_ingest_with_redrive_matches_bruteforce(spark, medium):
    import bruteforce as bf

    backlog = spark.read.parquet(f"{medium}/retry_backlog.parquet").collect()
    landed = {r.record_id for r in spark.read.parquet(f"{medium}/committed_records.parquet").collect()}
    latest = {}
    for r in backlog:
        if r.record_id not in latest or r.attempt > latest[r.record_id].attempt:
            latest[r.record_id] = r
    want = Counter()
    for rid, r in latest.items():
        if rid in landed:
            continue
        nxt = r.attempt + 1
        if nxt > 5:
            want[(rid, nxt, "failure", "retries_exhausted")] += 1
        else:
            reason = bf.reason(r.size, r.content)
            want[(rid, nxt, "success" if reason == "ok" else "failure", reason)] += 1
    for r in spark.read.parquet(f"{medium}/feed_messages.parquet").collect():
        reason = bf.reason(r.size, r.content)
        want[(r.record_id, 0, "success" if reason == "ok" else "failure", reason)] += 1
    got = Counter(tuple(r) for r in retry_jobs.ingest_with_redrive(spark, medium).collect())
    assert got == want
