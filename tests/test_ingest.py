"""Batching, routing and the writes of an ingest epoch."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from tablefeed.operators.batches import assign_batches, dense_positions
from tablefeed.operators.routing import with_batch_no
from tablefeed.plans import inputs
from tablefeed.plans.ingest import IngestTables, ingest_epoch
from tablefeed.sinks.tables import create_target_table
from tablefeed.workspace import Workspace


def test_dense_positions_spread_over_partitions(spark):
    rows = [(lane, f"k{i:05d}") for lane in (0, 1, 2) for i in range(0, 700 if lane == 0 else 37, 1)]
    df = spark.createDataFrame(rows, "lane int, key string").repartition(7)
    got = dense_positions(df, ["key"], lane="lane").collect()
    for lane in (0, 1, 2):
        keys = sorted(r.key for r in got if r.lane == lane)
        seqs = {r.key: r.seq for r in got if r.lane == lane}
        assert [seqs[k] for k in keys] == list(range(len(keys)))


def test_assign_batches_keeps_short_last_batch(spark):
    df = spark.createDataFrame([(f"/p/{i:04d}",) for i in range(250)], "record_id string")
    got = assign_batches(df, 100, order_by=["record_id"]).collect()
    assert Counter(r.batch_no for r in got) == {0: 100, 1: 100, 2: 50}
    assert {r.lane for r in got} == {0}


def test_atomic_batches(spark, small):
    # Made-up bodies: two batches, the first holding a schema reject.
    bodies = ['{"asset_id":"a"}', '{"asset_id":"b"}', "[1]", "<x/>", '{"asset_id":"c"}']
    rows = [(i, i // 3, bytearray(b.encode()), len(b)) for i, b in enumerate(bodies)]
    msgs = spark.createDataFrame(rows, "record_id long, batch_no long, content binary, size long").withColumn("lane", F.lit(0))
    from tablefeed.operators.routing import classify, route_outcomes

    tgt = inputs.target(spark, small)
    got = {r.record_id: (r.route, r.reason) for r in route_outcomes(classify(msgs, tgt, typed=False), atomic="batch").collect()}
    assert got == {
        0: ("failure", "batch_rejected"),
        1: ("failure", "batch_rejected"),
        2: ("failure", "not_object"),
        3: ("failure", "not_json"),
        4: ("success", "ok"),
    }


def test_ingest_epoch_replay_and_accounting(spark, small):
    ws = Workspace(spark, "test_ingest")
    tables = IngestTables.in_workspace(ws)
    tgt = inputs.target(spark, small)
    create_target_table(spark, tables.target, tgt, ws.path("security_events"))
    msgs = with_batch_no(inputs.feed(spark, small), "lane_offset")
    first = ingest_epoch(msgs.where("lane < 4"), tables, 0).collect()
    ingest_epoch(msgs.where("lane >= 4"), tables, 1)
    again = ingest_epoch(msgs.where("lane >= 4"), tables, 1).collect()

    feed = spark.read.parquet(f"{small}/feed_messages.parquet").collect()
    want = Counter(bf.reason(r.size, r.content) for r in feed)
    target = spark.table(tables.target)
    assert target.count() == want["ok"]
    assert target.where("epoch = 0").count() == sum(1 for r in first if r.route == "success")
    assert target.where("epoch = 1").count() == sum(1 for r in again if r.route == "success")
    dead = spark.table(tables.dead_letters).collect()
    assert len(dead) == sum(v for k, v in want.items() if k != "ok")
    by_pos = {(r.lane, r.lane_offset): r.content for r in feed}
    assert all(d.content == by_pos[(d.lane, d.lane_offset)] for d in dead)
    ledger = spark.table(tables.ledger).agg(F.sum("n_sent")).first()[0]
    assert ledger == want["ok"]
    assert spark.table(tables.retries).count() == 0


def test_transient_write_failure_routes_to_retry(spark, small, monkeypatch):
    import tablefeed.plans.ingest as ingest_module

    ws = Workspace(spark, "test_transient")
    tables = IngestTables.in_workspace(ws)
    create_target_table(spark, tables.target, inputs.target(spark, small), ws.path("security_events"))
    msgs = with_batch_no(inputs.feed(spark, small), "lane_offset")
    real = ingest_module.write_epoch

    def flaky(df, table, *run):
        if table == tables.target:
            raise RuntimeError("connection reset while writing")
        return real(df, table, *run)

    monkeypatch.setattr(ingest_module, "write_epoch", flaky)
    routed = ingest_epoch(msgs, tables, 0).collect()
    monkeypatch.setattr(ingest_module, "write_epoch", real)

    feed = spark.read.parquet(f"{small}/feed_messages.parquet").collect()
    ok = sum(1 for r in feed if bf.reason(r.size, r.content) == "ok")
    assert Counter((r.route, r.reason) for r in routed if r.route == "retry") == {("retry", "transient"): ok}
    retries = spark.table(tables.retries).collect()
    assert len(retries) == ok and all(r.content is not None and r.attempt == 1 for r in retries)
    assert spark.table(tables.ledger).count() == 0

    again = ingest_epoch(msgs, tables, 0).collect()
    assert sum(1 for r in again if r.route == "success") == ok
    assert spark.table(tables.retries).count() == 0
    assert spark.table(tables.target).count() == ok


def test_missing_target_stops_the_job(spark, small):
    import pytest
    from pyspark.errors import AnalysisException

    ws = Workspace(spark, "test_missing")
    tables = IngestTables.in_workspace(ws)
    msgs = with_batch_no(inputs.feed(spark, small), "lane_offset")
    with pytest.raises(AnalysisException):
        ingest_epoch(msgs, tables, 0)


def test_append_and_dead_letter_sinks(spark, small):
    from tablefeed.operators.routing import classify, route_outcomes
    from tablefeed.sinks import append_table, dead_letter

    ws = Workspace(spark, "test_sinks")
    tgt = inputs.target(spark, small)
    table = ws.table("security_events")
    create_target_table(spark, table, tgt, ws.path("security_events"))
    routed = route_outcomes(classify(with_batch_no(inputs.feed(spark, small)), tgt))
    ok = routed.where("route = 'success'").select(*tgt.columns)
    append_table(ok, table, epoch=3)
    append_table(ok, table, epoch=3)
    n_ok = ok.count()
    assert spark.table(table).count() == n_ok
    written = dead_letter(routed.drop(*tgt.columns), ws.table("dead"), 3, ws.path("dead")).count()
    assert spark.table(ws.table("dead")).count() == written == routed.count() - n_ok


def _feed_run(spark, small, label):
    ws = Workspace(spark, label)
    tables = IngestTables.in_workspace(ws)
    return ws, tables, with_batch_no(inputs.feed(spark, small), "lane_offset")


def test_runs_with_their_own_ids_keep_each_others_rows(spark, small):
    from dataclasses import replace

    ws, tables, msgs = _feed_run(spark, small, "test_pipelines")
    create_target_table(spark, tables.target, inputs.target(spark, small), ws.path("security_events"))
    first, second = (replace(tables, pipeline_id=f"day-{n}") for n in (1, 2))
    ok = sum(r.route == "success" for r in ingest_epoch(msgs, first, 0).collect())
    ingest_epoch(msgs, second, 0)
    assert spark.table(tables.target).count() == spark.table(tables.ledger).agg(F.sum("n_sent")).first()[0] == 2 * ok
    ingest_epoch(msgs, second, 0)
    held = {r.pipeline_id: r["count"] for r in spark.table(tables.target).groupBy("pipeline_id").count().collect()}
    assert held == {"day-1": ok, "day-2": ok}
    with pytest.raises(ValueError):
        ingest_epoch(msgs, replace(tables, pipeline_id="2026-03-01"), 0)


def test_target_without_partitions_is_appended_to(spark, small):
    ws, tables, msgs = _feed_run(spark, small, "test_plain_target")
    spark.sql(
        f"CREATE TABLE {tables.target} (asset_id STRING, event_type STRING, severity STRING, payload STRING, "
        f"event_time TIMESTAMP) USING parquet LOCATION '{ws.path('plain')}'"
    )
    ok = sum(r.route == "success" for r in ingest_epoch(msgs, tables, 0).collect())
    ingest_epoch(msgs, tables, 1)
    assert ok > 0 and spark.table(tables.target).count() == 2 * ok
