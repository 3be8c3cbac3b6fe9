"""Readers: message tables and streams, landing folders, the target schema."""

from tablefeed.sources.tables import read_table, target_schema, TargetSchema
from tablefeed.sources.messages import (
    MESSAGE_COLUMNS,
    read_messages,
    read_message_files,
    files_as_messages,
)

__all__ = [
    "MESSAGE_COLUMNS",
    "TargetSchema",
    "files_as_messages",
    "read_message_files",
    "read_messages",
    "read_table",
    "target_schema",
]
