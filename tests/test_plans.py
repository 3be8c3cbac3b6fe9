"""Physical plans: no Python in the hot path, no needless shuffles."""

import tempfile

import pytest

from tablefeed.operators.routing import classify, route_outcomes, with_batch_no
from tablefeed.plans import ack_reports, feed_reports, inputs, other_sources, retry_jobs
from tablefeed.sources.messages import read_messages

REPORTS = [
    feed_reports.route_outcomes,
    feed_reports.project_rows,
    feed_reports.ingest_report,
    feed_reports.check_schema_feed,
    feed_reports.batch_outcomes,
    feed_reports.payload_key_frequency,
    feed_reports.dedup_feed,
    feed_reports.lane_skew,
    ack_reports.reconcile_acks,
    ack_reports.open_error_per_lane,
    other_sources.syslog_to_messages,
    other_sources.events_to_messages,
    retry_jobs.redrive,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", REPORTS, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, small, query):
    plan = _plan(query(spark, small))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_per_record_routing_adds_no_shuffle(spark, medium):
    folder = tempfile.mkdtemp(prefix="feed-")
    spark.read.parquet(f"{medium}/feed_messages.parquet").repartition(16).write.mode("overwrite").parquet(folder)
    feed = spark.read.parquet(folder)
    assert feed.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    msgs = with_batch_no(read_messages(feed, keep=["lane", "lane_offset"], size_col="size"))
    routed = route_outcomes(classify(msgs, inputs.target(spark, medium)))
    plan = _plan(routed)
    assert "Exchange" not in plan
    assert plan.count("parseJson") == 1


def test_atomic_routing_has_no_window(spark, medium):
    folder = tempfile.mkdtemp(prefix="feed-")
    spark.read.parquet(f"{medium}/feed_messages.parquet").repartition(16).write.mode("overwrite").parquet(folder)
    msgs = with_batch_no(read_messages(spark.read.parquet(folder), keep=["lane", "lane_offset"], size_col="size"))
    plan = _plan(route_outcomes(classify(msgs, inputs.target(spark, medium)), atomic="batch"))
    # One shuffle of partial per-batch aggregates; the join back either
    # broadcasts them or shuffles both sides on the batch key.
    assert "Window" not in plan


def test_filters_and_columns_reach_the_scan(spark, medium):
    plan = _plan(feed_reports.size_guard(spark, medium))
    scan = [line for line in plan.split("\n") if "ReadSchema" in line or "FileScan" in line]
    assert scan and all("content" not in line for line in scan)


def test_results_do_not_depend_on_session_time_zone(spark, small):
    from collections import Counter

    queries = [feed_reports.rejects_by_source_hour, feed_reports.distinct_assets_per_day_approx, other_sources.syslog_to_messages]
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for tz in ("UTC", "America/St_Johns"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append([Counter(tuple(r) for r in q(spark, small).collect()) for q in queries])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]
