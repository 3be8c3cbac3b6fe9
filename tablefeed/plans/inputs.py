"""The input tables of a deployment folder, read the way the jobs need them.

``folder`` holds one Parquet table per name (``<folder>/<name>.parquet``):
the message feed, landing-folder files, syslog lines, the retry backlog,
committed ids, the send and confirmation logs and the target's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablefeed.config import BATCH_SIZE, MAX_BYTES
from tablefeed.operators.routing import classify, route_outcomes, with_batch_no
from tablefeed.sources.messages import read_messages
from tablefeed.sources.tables import TargetSchema, read_table, target_schema

FEED_COLUMNS = ["lane", "lane_offset", "msg_key", "source", "mime_type", "attributes", "arrived_at"]


def target(spark: SparkSession, folder: str, table: str = "security_events") -> TargetSchema:
    """The target table's columns as listed in the folder's column catalog."""
    return target_schema(read_table(spark, folder, "target_columns"), table)


def feed(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """The feed as messages, with its recorded size and chosen columns."""
    df = read_table(spark, folder, "feed_messages")
    return read_messages(df, keep=FEED_COLUMNS if keep is None else keep, size_col="size")


def feed_routes(
    spark: SparkSession,
    folder: str,
    atomic: str = "record",
    max_bytes: int = MAX_BYTES,
    typed: bool = False,
    keep: list[str] | None = None,
    allow_unknown: bool = False,
    required: list[str] | None = None,
) -> DataFrame:
    """Every feed row with ``batch_no``, ``reason`` and ``route`` (no writes)."""
    msgs = with_batch_no(feed(spark, folder, keep), "lane_offset", BATCH_SIZE)
    classified = classify(msgs, target(spark, folder), max_bytes, allow_unknown, required, typed=typed)
    return route_outcomes(classified, atomic=atomic)


def accepted_rows(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """project_rows of the feed: accepted messages as typed target rows.

    Returns ``record_id``, the ``keep`` columns and the target columns.
    """
    tgt = target(spark, folder)
    keep = ["lane", "lane_offset"] if keep is None else keep
    read = list(dict.fromkeys(["lane", "lane_offset", *keep]))
    routed = feed_routes(spark, folder, typed=True, keep=read)
    return routed.where(routed.reason == "ok").select("record_id", *keep, *tgt.columns)
