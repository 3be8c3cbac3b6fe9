"""Writers: the target table, dead letters, retries and the commit ledger."""

from tablefeed.sinks.tables import (
    append_table,
    create_table,
    dead_letter,
    create_target_table,
    overwrite_partition,
    read_target_schema,
    is_retriable,
)

__all__ = [
    "create_table",
    "dead_letter",
    "create_target_table",
    "is_retriable",
    "overwrite_partition",
    "read_target_schema",
]
