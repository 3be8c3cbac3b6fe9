"""tablefeed: validated JSON message ingestion into tables with Spark.

Messages (one JSON record each) are read from a table, a stream or a landing
folder, screened for size and shape, checked against the target table's
schema, appended as typed rows, and every message is routed to exactly one of
``success``, ``failure`` or ``retry``. Dead letters, a retry table, a commit
ledger and reports account for every input. Everything is expressed with
DataFrame operations so Catalyst plans it and the work runs on executors.
"""

from tablefeed.config import (
    ACK_TIMEOUT_SECONDS,
    BATCH_SIZE,
    MAX_BYTES,
    MAX_INFLIGHT,
    Reason,
    Route,
)

__all__ = [
    "ACK_TIMEOUT_SECONDS",
    "BATCH_SIZE",
    "MAX_BYTES",
    "MAX_INFLIGHT",
    "Reason",
    "Route",
]
