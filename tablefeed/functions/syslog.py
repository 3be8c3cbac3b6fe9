"""Parse RFC 5424 syslog lines into security-event fields, in expressions.

A line parses when it is ``<PRI>1 TS HOST APP PROCID MSGID SD`` optionally
followed by `` MSG``, fields separated by single spaces: PRI an integer
0..191 without leading zeros, TS ``-`` or an ISO instant with offset, HOST,
APP, PROCID and MSGID printable non-space ASCII tokens, SD ``-`` or one or
more bracketed elements. BSD-style lines, lines cut short, bad priorities
or times do not parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablefeed.functions.timestamps import iso_instant

HEADER = r"\A<(0|[1-9][0-9]{0,2})>1\z"
TOKEN = r"\A[!-~]+\z"
# Structured data: '-' or bracketed elements (a backslash escapes ']'). The loops
# never give back what they matched, so long data needs no deep recursion.
SD = r"(?s)\A(-|(?:\[(?:[^\]\\]|\\.)*+\])++)"
REST = SD + r"( .*)?\z"
TRAILING = " \r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_syslog(line: Column | str) -> Column:
    """``struct(parsed, asset_id, event_type, severity, payload, event_time)``.

    Unparsed lines (null, empty, BSD-style, cut short, bad PRI or time)
    give ``parsed = false`` and null fields.
    """

    def fields(parts: Column) -> Column:
        p = [F.try_element_at(parts, F.lit(i + 1)) for i in range(7)]
        pri = F.regexp_extract(p[0], HEADER, 1)
        ts_text = p[1]
        instant = iso_instant(ts_text)
        rest = p[6]
        sd = F.regexp_extract(rest, SD, 1)
        msg = F.rtrim(F.substring(rest, F.length(sd) + 2, 1 << 30), F.lit(TRAILING))
        ok = (
            (F.size(parts) == 7)
            & p[0].rlike(HEADER)
            & (pri.try_cast("int") <= 191)
            & ((ts_text == "-") | instant.isNotNull())
            & p[2].rlike(TOKEN)
            & p[3].rlike(TOKEN)
            & p[4].rlike(TOKEN)
            & p[5].rlike(TOKEN)
            & rest.rlike(REST)
        )
        ok = F.coalesce(ok, F.lit(False))
        # Severity from PRI mod 8: 0-3 high, 4-5 medium, 6-7 low.
        level = F.pmod(pri.try_cast("int"), F.lit(8))
        severity = F.when(level <= 3, "high").when(level <= 5, "medium").otherwise("low")
        return F.struct(
            ok.alias("parsed"),
            F.when(ok, p[2]).alias("asset_id"),
            F.when(ok & (p[5] != "-"), p[5]).alias("event_type"),
            F.when(ok, severity).alias("severity"),
            F.when(ok & (msg != ""), msg).alias("payload"),
            F.when(ok & (ts_text != "-"), instant).alias("event_time"),
        )

    # The split is bound once; every rule reads the same tokens.
    return F.transform(F.array(F.split(F.coalesce(_col(line), F.lit("")), " ", 7)), fields)[0]
