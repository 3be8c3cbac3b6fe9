"""Screening: size first, then the JSON shape; each message judged alone.

All four steps are projections, so they add no shuffle and work unchanged
on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.config import MAX_BYTES, Reason
from tablefeed.functions.text import decode_utf8 as _decode
from tablefeed.functions.text import json_shaped, oversized


def size_guard(msgs: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Add ``oversized``: the raw size is strictly above ``max_bytes``.

    Decided from ``size`` alone; ``content`` is never touched, so Catalyst
    prunes it from the scan when the caller does not select it.
    """
    return msgs.withColumn("oversized", oversized("size", max_bytes))


def decode_utf8(msgs: DataFrame) -> DataFrame:
    """Add ``body``: the content decoded as UTF-8 with U+FFFD replacement."""
    return msgs.withColumn("body", _decode("content"))


def json_shape(msgs: DataFrame) -> DataFrame:
    """Add ``json_shaped``: the trimmed text looks like a JSON object or array."""
    return msgs.withColumn("json_shaped", json_shaped(_decode("content")))


def screen_reason_of(size, body, max_bytes: int = MAX_BYTES):
    """The screening verdict from a size and an already decoded body."""
    return (
        F.when(oversized(size, max_bytes), F.lit(Reason.OVERSIZED))
        .when(~json_shaped(body), F.lit(Reason.NOT_JSON))
        .otherwise(F.lit(Reason.OK))
    )


def screen_reason(size_col: str = "size", content_col: str = "content", max_bytes: int = MAX_BYTES):
    """The screening verdict as one ``CASE WHEN``: oversized, not_json or ok.

    ``CASE`` evaluates in order, so an oversized message is never decoded.
    """
    return (
        F.when(oversized(size_col, max_bytes), F.lit(Reason.OVERSIZED))
        .when(~json_shaped(_decode(content_col)), F.lit(Reason.NOT_JSON))
        .otherwise(F.lit(Reason.OK))
    )


def screen_messages(msgs: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Add ``reason`` (oversized, not_json or ok) and ``body`` for survivors.

    ``body`` is the decoded, untrimmed text for ``ok`` rows and null for
    rejects. A reject never changes another message's verdict.
    """
    reason = screen_reason("size", "content", max_bytes)
    return msgs.withColumn("reason", reason).withColumn(
        "body", F.when(F.col("reason") == Reason.OK, _decode("content"))
    )
