"""Defaults and the fixed vocabulary of routes and reasons."""

from __future__ import annotations

# Defaults of the ingest settings.
BATCH_SIZE = 100
MAX_INFLIGHT = 10_000
ACK_TIMEOUT_SECONDS = 30
MAX_BYTES = 1_048_576  # 1 MiB


class Route:
    """The three outputs every message is routed to."""

    SUCCESS = "success"
    FAILURE = "failure"
    RETRY = "retry"


class Reason:
    """Why a message took its route."""

    OK = "ok"
    OVERSIZED = "oversized"
    NOT_JSON = "not_json"
    MALFORMED_JSON = "malformed_json"
    NOT_OBJECT = "not_object"
    UNKNOWN_FIELD = "unknown_field"
    TYPE_MISMATCH = "type_mismatch"
    MISSING_REQUIRED = "missing_required"
    BATCH_REJECTED = "batch_rejected"
    TRANSIENT = "transient"
    ACK_TIMEOUT = "ack_timeout"
    UNAVAILABLE = "unavailable"
    RETRIES_EXHAUSTED = "retries_exhausted"
    UNPARSED = "unparsed"

    SCREEN = (OVERSIZED, NOT_JSON)
    SCHEMA = (MALFORMED_JSON, NOT_OBJECT, UNKNOWN_FIELD, TYPE_MISMATCH, MISSING_REQUIRED)


class AckStatus:
    """Outcome of one send as read from the confirmation log."""

    ACKED = "acked"
    REJECTED = "rejected"
    TRANSIENT = "transient"
    TIMEOUT = "timeout"
