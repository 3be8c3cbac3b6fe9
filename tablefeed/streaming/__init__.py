"""Structured Streaming: the same per-epoch ingest and reports on streams.

The streaming ingest itself is ``tablefeed.streaming.ingest_stream.ingest_stream``;
it is not re-exported here, where it would hide its module.
"""

from tablefeed.streaming.dedup import dedup_stream
from tablefeed.streaming.reconcile import StreamingReconciler, reconcile_stream, send_events

__all__ = [
    "StreamingReconciler",
    "dedup_stream",
    "reconcile_stream",
    "send_events",
]
