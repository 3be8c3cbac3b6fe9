"""Syslog lines to security-event messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.jsontext import json_instant, json_string
from tablefeed.functions.syslog import parse_syslog
from tablefeed.operators.convert import to_json_messages

FIELDS = ["asset_id", "event_type", "severity", "payload", "event_time"]


def syslog_to_rows(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``parsed`` and the five target fields parsed from each line."""
    return lines.withColumn("_p", parse_syslog(line_col)).select("*", "_p.*").drop("_p")


def utc_wall_time(ts):
    """A ``timestamp`` as UTC wall time (``timestamp_ntz``), whatever the session zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def syslog_messages(parsed: DataFrame, id_col: str = "line_id", keep: list[str] | None = None) -> DataFrame:
    """One JSON message per parsed line; null fields are written as JSON null."""
    fields = [(c, json_string(c)) for c in FIELDS[:4]]
    fields.append(("event_time", json_instant(utc_wall_time(F.col("event_time")))))
    return to_json_messages(parsed.where(F.col("parsed")), id_col, fields, keep=keep)
