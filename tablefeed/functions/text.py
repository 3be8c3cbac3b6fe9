"""Byte-level and text-level checks on raw message content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what the shape check trims from both ends.
# Nothing above U+0020 (BOM, no-break space, U+2028, DEL) is trimmed.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def byte_size(content: Column | str) -> Column:
    """Byte length of binary content; null when the content is null."""
    return F.octet_length(_col(content)).cast("bigint")


def oversized(size: Column | str, max_bytes: int) -> Column:
    """True when the raw byte size is strictly above ``max_bytes``.

    Uses only the size, never the content, so a scan can skip the payload
    column entirely. A null size (null content) counts as zero.
    """
    return F.coalesce(_col(size), F.lit(0)) > F.lit(max_bytes)


def decode_utf8(content: Column | str) -> Column:
    """Decode bytes as UTF-8; invalid sequences become U+FFFD, never an error.

    Valid text is returned unchanged (no trimming, a leading BOM stays).
    """
    return F.make_valid_utf8(_col(content).cast("string"))


def json_shaped(body: Column | str) -> Column:
    """True when the text, trimmed of U+0000..U+0020, starts and ends like JSON.

    ``{`` ... ``}`` or ``[`` ... ``]``. Not a parse: ``{oops}`` passes and the
    valid JSON ``42`` fails. Null, empty and blank text give false.
    """
    text, blank = _col(body), F.lit(CONTROL_AND_SPACE)
    # Most messages have nothing to trim. Trimming and taking the last character
    # read the whole text, so that is left to the others.
    bare = (text.startswith("{") & text.endswith("}")) | (text.startswith("[") & text.endswith("]"))
    ends = F.concat(F.substring(F.ltrim(text, blank), 1, 1), F.substring(F.rtrim(text, blank), -1, 1))
    return F.coalesce(bare | ends.isin("{}", "[]"), F.lit(False))
