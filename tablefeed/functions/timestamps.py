"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An instant as the ingest accepts it: date 'T' time, an optional fraction of
# 1 to 6 digits, then 'Z' or a +HH:MM / -HH:MM offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
# The same layout as a Spark datetime pattern; the fraction takes 1 to 6 digits.
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant(text: Column | str) -> Column:
    """Parse an ISO-8601 instant with an explicit offset; null when invalid.

    The text must match the layout exactly and name a real date and time
    (no 24:00, no Feb 30, no leap second). Offsets are applied, so the
    result is the same whatever the session time zone.
    """
    t = _col(text)
    parsed = F.try_to_timestamp(t, F.lit(ISO_INSTANT_FORMAT))
    return F.when(t.rlike(ISO_INSTANT_PATTERN), parsed)


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double, microseconds kept."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(
        float(MICROS_PER_SECOND)
    )


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in milliseconds as a double, microseconds kept."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1000.0)
