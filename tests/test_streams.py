"""Streams give the same results as the batch jobs."""

import os
from datetime import timedelta
from glob import glob

import pytest


def test_oversized_files_never_select_content(spark, small):
    from tablefeed.sources.messages import files_as_messages

    files = spark.read.parquet(f"{small}/message_files.parquet")
    msgs = files_as_messages(files, max_bytes=1024)
    plan = msgs._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan" in line or "Scan parquet" in line]
    assert any("content" not in s.split("ReadSchema")[-1] for s in scans)
    got = {r.record_id: (r.size, r.content) for r in msgs.collect()}
    assert all(c is None for size, c in got.values() if size > 1024)
    assert all(c is not None for size, c in got.values() if size <= 1024)
