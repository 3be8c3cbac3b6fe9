"""Targets without partitions, and targets that several pipelines write to."""

from collections import Counter

from tablefeed.plans import feed_reports, other_sources, target_jobs


def test_plain_target_holds_every_accepted_delivery(spark, small):
    want = Counter(tuple(r)[3:] for r in feed_reports.project_rows(spark, small).collect())
    table = target_jobs.ingest_plain_target(spark, small, intake_rows=200)
    assert table.columns == ["asset_id", "event_type", "severity", "payload", "event_time"]
    assert Counter(tuple(r) for r in table.collect()) == want


def test_replays_leave_other_pipelines_alone(spark, small):
    rows = target_jobs.ingest_shared_target(spark, small).collect()
    found = Counter(r.pipeline for r in rows)
    accepted = other_sources.ingest_all_sources(spark, small).where("route = 'success'").collect()
    want = Counter("files" if r.origin == "file" else r.origin for r in accepted)
    assert found == want
    feed = Counter(tuple(r)[3:] for r in feed_reports.project_rows(spark, small).collect())
    assert Counter(tuple(r)[1:] for r in rows if r.pipeline == "feed") == feed
