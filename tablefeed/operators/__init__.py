"""DataFrame-to-DataFrame steps of the ingest, batch and streaming alike.

Names that equal a submodule (``redrive``) are not re-exported here, so the
submodule stays importable under its own name.
"""

from tablefeed.operators.acks import deciding_sends, open_errors, reconcile_acks
from tablefeed.operators.batches import assign_batches, dense_positions
from tablefeed.operators.convert import events_to_messages, to_json_messages
from tablefeed.operators.ledger import commit_ledger, ingest_report
from tablefeed.operators.quantiles import approx_quantile, exact_quantiles
from tablefeed.operators.redrive import latest_attempts
from tablefeed.operators.routing import classify, route_by_status, route_outcomes, spread, with_batch_no
from tablefeed.operators.schema_check import SchemaRules, check_schema, project_rows
from tablefeed.operators.screen import decode_utf8, json_shape, screen_messages, size_guard
from tablefeed.operators.syslog import syslog_messages, syslog_to_rows

__all__ = [
    "SchemaRules",
    "approx_quantile",
    "assign_batches",
    "check_schema",
    "classify",
    "deciding_sends",
    "decode_utf8",
    "dense_positions",
    "events_to_messages",
    "exact_quantiles",
    "ingest_report",
    "json_shape",
    "latest_attempts",
    "open_errors",
    "project_rows",
    "reconcile_acks",
    "route_by_status",
    "route_outcomes",
    "screen_messages",
    "size_guard",
    "spread",
    "syslog_messages",
    "syslog_to_rows",
    "to_json_messages",
    "with_batch_no",
]
