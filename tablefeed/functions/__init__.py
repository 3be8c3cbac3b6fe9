"""Column expressions built only from Spark's built-in functions.

They stay inside whole-stage code generation: no Python runs per row.
"""

from tablefeed.functions.text import decode_utf8, json_shaped, oversized, byte_size
from tablefeed.functions.jsonstrict import StrictJson
from tablefeed.functions.timestamps import iso_instant, utc_floor, seconds_between

__all__ = [
    "StrictJson",
    "byte_size",
    "decode_utf8",
    "iso_instant",
    "json_shaped",
    "oversized",
    "seconds_between",
    "utc_floor",
]
