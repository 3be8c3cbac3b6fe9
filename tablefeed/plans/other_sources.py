"""Ingest jobs for the landing folder, syslog relays and all sources at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.config import BATCH_SIZE, MAX_BYTES, Reason, Route
from tablefeed.operators.batches import assign_batches as _assign_batches
from tablefeed.operators.convert import events_to_messages as _events_to_messages
from tablefeed.operators.routing import with_batch_no
from tablefeed.operators.syslog import syslog_messages, syslog_to_rows
from tablefeed.plans import inputs
from tablefeed.plans.ingest import IngestTables, final_routes, ingest_epoch
from tablefeed.sinks.tables import create_target_table
from tablefeed.sources.messages import files_as_messages
from tablefeed.sources.tables import read_table
from tablefeed.workspace import Workspace


def _prepare(spark: SparkSession, folder: str, label: str) -> IngestTables:
    ws = Workspace(spark, label)
    tables = IngestTables.in_workspace(ws)
    create_target_table(spark, tables.target, inputs.target(spark, folder), ws.path("security_events"))
    return tables


# -- landing folder -------------------------------------------------------------------


def read_message_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landing folder's files as messages, zero-byte files included."""
    return files_as_messages(read_table(spark, folder, "message_files"))


def file_messages(spark: SparkSession, folder: str, max_bytes: int | None = MAX_BYTES) -> DataFrame:
    """Files as messages in one lane, batched by path order.

    Files above ``max_bytes`` keep a null content: they are rejected by their
    length and their bytes are never carried along.
    """
    msgs = files_as_messages(read_table(spark, folder, "message_files"), max_bytes=max_bytes)
    return _assign_batches(msgs, BATCH_SIZE, order_by=["record_id"])


def assign_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Files in path order, numbered and cut into batches of 100."""
    return file_messages(spark, folder, max_bytes=None).select(
        F.col("record_id").alias("path"), F.col("lane").cast("int"), "seq", "batch_no"
    )


def ingest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landing folder; every file's batch, route and reason."""
    tables = _prepare(spark, folder, "ingest_files")
    routed = ingest_epoch(file_messages(spark, folder), tables, 0, position="seq")
    return routed.select(F.col("record_id").alias("path"), "batch_no", "route", "reason")


# -- syslog ----------------------------------------------------------------------------


def syslog_to_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each syslog line parsed into the target's fields (or marked unparsed)."""
    rows = syslog_to_rows(read_table(spark, folder, "syslog_lines"))
    return rows.select("line_id", "parsed", "asset_id", "event_type", "severity", "payload", "event_time")


def syslog_parse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per relay: lines parsed, not parsed, and lines repeating another's text."""
    rows = syslog_to_rows(read_table(spark, folder, "syslog_lines"))
    # Texts are compared through their SHA-256 and length: the shuffle moves
    # 40 bytes per line, not lines that may be very long.
    rows = rows.withColumn("_text", F.when(F.col("line").isNotNull(), F.struct(F.sha2("line", 256).alias("h"), F.octet_length("line").alias("n"))))
    text_counts = rows.where(F.col("_text").isNotNull()).groupBy("_text").agg(F.count(F.lit(1)).alias("_copies"))
    j = rows.join(text_counts, "_text", "left")
    return j.groupBy("relay").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("parsed"), 1)).alias("n_parsed"),
        F.count(F.when(~F.col("parsed"), 1)).alias("n_unparsed"),
        F.count(F.when(F.col("_copies") > 1, 1)).alias("n_repeated_text"),
    )


def syslog_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(messages of parsed lines, unparsed lines as rejects with their raw bytes)."""
    rows = syslog_to_rows(read_table(spark, folder, "syslog_lines"))
    pos = [F.lit(0).alias("lane"), F.col("line_id").alias("lane_offset")]
    msgs = with_batch_no(syslog_messages(rows, keep=pos), "lane_offset")
    unparsed = rows.where(~F.col("parsed")).select(
        F.col("line_id").alias("record_id"),
        *pos,
        F.encode(F.col("line"), "UTF-8").alias("content"),
        F.octet_length(F.encode(F.col("line"), "UTF-8")).cast("bigint").alias("size"),
        F.lit(Reason.UNPARSED).alias("reason"),
    )
    return msgs, with_batch_no(unparsed, "lane_offset")


def syslog_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest syslog lines; unparsed lines are dead-lettered with their raw text."""
    tables = _prepare(spark, folder, "syslog_ingest")
    msgs, unparsed = syslog_inputs(spark, folder)
    ingest_epoch(msgs, tables, 0, upstream_rejects=unparsed)
    ok = final_routes(spark, tables).where(F.col("route") == Route.SUCCESS)
    return ok.select(F.col("record_id").alias("line_id"), "row.*")


def source_messages(spark: SparkSession, folder: str) -> dict[str, tuple[DataFrame, DataFrame | None]]:
    """Per source, its messages and what was rejected before the ingest, all in the same columns."""
    common = [F.col("record_id").cast("string").alias("record_id"), "lane", "lane_offset", "batch_no", "content", "size"]
    feed = with_batch_no(inputs.feed(spark, folder, keep=["lane", "lane_offset"]), "lane_offset")
    files = file_messages(spark, folder).withColumnRenamed("seq", "lane_offset")
    syslog, unparsed = syslog_inputs(spark, folder)
    return {
        "feed": (feed.select(*common), None),
        "file": (files.select(*common), None),
        "syslog": (syslog.select(*common), unparsed.select(*common, "reason")),
    }


def ingest_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Feed, landing folder and syslog in one run, into one set of outputs."""
    tables = _prepare(spark, folder, "ingest_all_sources")
    sources = source_messages(spark, folder)
    marked = [msgs.withColumn("origin", F.lit(origin)) for origin, (msgs, _) in sources.items()]
    unparsed = sources["syslog"][1].withColumn("origin", F.lit("syslog"))
    msgs = reduce(DataFrame.unionByName, marked)
    routed = ingest_epoch(msgs, tables, 0, upstream_rejects=unparsed, batch_key=("origin", "lane", "batch_no"))
    return routed.select("origin", F.col("record_id").alias("id"), "route", "reason")


# -- other tables ------------------------------------------------------------------------


def events_to_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON message with exactly defined bytes per ``events`` row."""
    return _events_to_messages(read_table(spark, folder, "events"))


# DuckDB SQL stating what some of these jobs return, over the tables as views.
READ_MESSAGE_FILES_SQL = """
SELECT path AS record_id, modification_time, content, length AS size FROM message_files
"""

ASSIGN_BATCHES_SQL = """
SELECT path, 0 AS lane, row_number() OVER (ORDER BY path) - 1 AS seq,
       (row_number() OVER (ORDER BY path) - 1) // 100 AS batch_no
FROM message_files
"""
