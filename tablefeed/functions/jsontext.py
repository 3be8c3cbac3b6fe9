"""Build JSON text with exactly defined bytes from columns.

Spark's ``to_json`` is close but not byte-exact for this purpose (it drops
null fields by default, cuts timestamps to milliseconds and writes
upper-case hex escapes), so messages are assembled by concatenation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Escapes of a JSON string: quote, backslash and the short control forms.
SHORT_ESCAPES = [("\\", "\\\\"), ('"', '\\"'), ("\b", "\\b"), ("\f", "\\f"), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")]
# The other characters U+0000..U+001F, written as \u00xx in lower case.
OTHER_CONTROLS = [chr(c) for c in range(0x20) if chr(c) not in "\b\f\n\r\t"]
_ANY_OTHER_CONTROL = "[" + "".join(f"\\x{ord(c):02x}" for c in OTHER_CONTROLS) + "]"

MICRO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_string(text: Column | str) -> Column:
    """A JSON string literal for ``text``, or ``null`` when it is null.

    Escapes only the quote, the backslash and U+0000..U+001F; everything
    else stays raw UTF-8.
    """
    t = _col(text)
    for raw, esc in SHORT_ESCAPES:
        t = F.replace(t, F.lit(raw), F.lit(esc))
    rare = t
    for c in OTHER_CONTROLS:
        rare = F.replace(rare, F.lit(c), F.lit(f"\\u{ord(c):04x}"))
    t = F.when(t.rlike(_ANY_OTHER_CONTROL), rare).otherwise(t)
    return F.coalesce(F.concat(F.lit('"'), t, F.lit('"')), F.lit("null"))


def json_instant(ts: Column | str) -> Column:
    """A timestamp as ``"yyyy-MM-ddTHH:mm:ss.SSSSSSZ"`` (UTC), or ``null``.

    Pass a ``timestamp_ntz`` holding UTC wall time, or a ``timestamp``
    already shifted to UTC wall time.
    """
    text = F.concat(F.date_format(_col(ts), MICRO_UTC_FORMAT), F.lit("Z"))
    return F.coalesce(F.concat(F.lit('"'), text, F.lit('"')), F.lit("null"))


def json_value(value: Column, kind: T.DataType) -> Column:
    """A column's value as JSON text that its own type reads back unchanged.

    Numbers and booleans are written as such, but NaN and infinities, which JSON
    numbers cannot hold, as strings. Times are taken as UTC. A type without a
    form of its own gives what Spark writes for it.
    """
    if isinstance(kind, T.StringType):
        return json_string(value)
    if isinstance(kind, T.TimestampNTZType):
        return json_instant(value)
    if isinstance(kind, T.TimestampType):
        return json_instant(F.convert_timezone(F.current_timezone(), F.lit("UTC"), value.cast("timestamp_ntz")))
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        text, size = value.cast("string"), F.abs(value)
        special = F.isnan(value) | (size == float("inf"))
        return F.coalesce(F.when(special, json_string(text)).otherwise(text), F.lit("null"))
    if isinstance(kind, (T.NumericType, T.BooleanType)):
        return F.coalesce(value.cast("string"), F.lit("null"))
    if isinstance(kind, T.DateType):
        return json_string(value.cast("string"))
    return F.coalesce(F.to_json(value, {"ignoreNullFields": "false"}), F.lit("null"))


def json_object(pairs: list[tuple[str, Column]]) -> Column:
    """``{"k1":v1,"k2":v2}`` from JSON-valued columns, keys in the given order."""
    parts: list[Column] = [F.lit("{")]
    for i, (key, value) in enumerate(pairs):
        parts.append(F.lit(("," if i else "") + '"' + key + '":'))
        parts.append(value)
    parts.append(F.lit("}"))
    return F.concat(*parts)
