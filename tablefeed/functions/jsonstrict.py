"""Strict JSON checks on text, built on Spark's variant parser.

Spark's JSON readers are lenient about content after the first value, so
the body is parsed inside a two-element array whose second element is a
hash of the body. The parse is accepted only when that element reads back
as the same hash: any trailing content, a second value or a stray bracket
shifts or breaks the array. The variant parser itself rejects bad syntax,
single quotes, unquoted keys, trailing commas, raw control characters in
strings, duplicate keys at any depth, and anything around the value other
than space, tab, LF and CR.

The parser holds long numbers and numbers with an exponent as doubles. The
third element tells whether a body has such numbers. If so, a fourth one is the
body again, with every number as a marked string that keeps its digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablefeed.functions.timestamps import iso_instant

JSON_WHITESPACE = " \t\n\r"
# A number that the parsed value holds as a double: more than 38 digits, or an exponent.
ROUNDED_NUMBER = r"[:,\[\s]-?[0-9](?:[0-9.]{38}|[0-9.]*[eE])"
# From the end of the last number on: strings and other text, then the next number.
NEXT_NUMBER = r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_path(key: str, element: int = 0) -> str:
    """The path of a top-level key in the parsed value."""
    quote = '"' if "'" in key else "'"
    return f"$[{element}][{quote}{key}{quote}]"


def _number_mark(body: Column) -> Column:
    """What a number's string starts with; no body holds its own hash."""
    return F.concat(F.lit("#"), F.xxhash64(body).cast("string"), F.lit("#"))


class StrictJson:
    """Expressions over one text column parsed as exactly one JSON value."""

    def __init__(self, body: Column | str, parsed: Column | str | None = None):
        self.body = _col(body)
        self.parsed = _col(parsed) if parsed is not None else self.parse(self.body)

    @staticmethod
    def parse(body: Column | str) -> Column:
        """The variant of ``[body, fingerprint, rounded, ...]``; null when that is not JSON.

        Materialize it once as a column and pass it back as ``parsed`` so the
        text is parsed a single time per row.
        """
        body = _col(body)
        fingerprint = F.xxhash64(body).cast("string")
        marked = F.regexp_replace(body, F.lit(NEXT_NUMBER), F.concat(F.lit('$1"'), _number_mark(body), F.lit('$2"')))
        again = F.when(body.rlike(ROUNDED_NUMBER), F.concat(F.lit(",true,"), marked)).otherwise(",false")
        return F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), fingerprint, again, F.lit("]")))

    @property
    def valid(self) -> Column:
        """True when the text is exactly one RFC 8259 JSON text."""
        echoed = F.try_variant_get(self.parsed, "$[1]", "bigint")
        return F.coalesce(echoed == F.xxhash64(self.body), F.lit(False))

    @property
    def is_object(self) -> Column:
        """For valid text: the value is an object (first non-blank char is ``{``)."""
        return F.ltrim(self.body, F.lit(JSON_WHITESPACE)).startswith("{")

    @property
    def top_level_keys(self) -> Column:
        """Top-level keys of an object, unescaped, in document order."""
        return F.json_object_keys(self.body)

    def field(self, key: str) -> Column:
        """The value under a top-level key as a variant; SQL null when absent."""
        return F.variant_get(self.parsed, json_path(key), "variant")

    def field_is_null(self, key: str) -> Column:
        """True when the key is absent or holds JSON null."""
        v = self.field(key)
        return v.isNull() | F.is_variant_null(v)

    def field_as_text(self, key: str) -> Column:
        """A string's unescaped text, or the JSON text of any other value.

        Numbers keep the digits they have in the body, at any depth.
        """
        # Looking up a path that is not there is slow, so the flag is asked first.
        rounded = F.try_variant_get(self.parsed, "$[2]", "boolean")
        marked = F.variant_get(self.parsed, json_path(key, 3), "string")
        number = F.concat(F.lit('"?'), _number_mark(self.body), F.lit('([0-9.eE+-]+)"?'))
        exact = F.when(rounded, F.regexp_replace(marked, number, F.lit("$1")))
        return F.coalesce(exact, self._text(key))

    def _text(self, key: str) -> Column:
        return F.variant_get(self.parsed, json_path(key), "string")

    def field_type(self, key: str) -> Column:
        """Spark's name for the JSON type under a key (STRING, BIGINT, OBJECT<...>)."""
        return F.schema_of_variant(self.field(key))

    def field_as_instant(self, key: str) -> Column:
        """A JSON string holding an ISO instant with offset, as a timestamp.

        No type lookup is needed: only a string's text can match the instant
        pattern (a number has no ``T`` or ``:``, an object or array starts
        with a bracket, and true, false and null are words).
        """
        return iso_instant(self._text(key))
