"""Plain-Python restatements of the ingest rules, used as test oracles.

They run row by row on the driver over small test tables only; the library
itself never does this.
"""

from __future__ import annotations

import datetime as dt
import json
import re

MAX_BYTES = 1_048_576
TARGET = ("asset_id", "event_type", "severity", "payload", "event_time")
ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})")


def decode(content: bytes | None) -> str | None:
    if content is None:
        return None
    return bytes(content).decode("utf-8", errors="replace")


def json_shaped(body: str | None) -> bool:
    if body is None:
        return False
    t = body.strip("".join(chr(c) for c in range(0x21)))
    return bool(t) and ((t[0] == "{" and t[-1] == "}") or (t[0] == "[" and t[-1] == "]"))


def screen(size, content, max_bytes=MAX_BYTES) -> str:
    if (size or 0) > max_bytes:
        return "oversized"
    if not json_shaped(decode(content) if content is not None else ""):
        return "not_json"
    return "ok"


class _Dup(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def _bad_constant(name):
    raise ValueError(name)


def strict_load(text: str):
    """Parse exactly one RFC 8259 JSON text or raise ValueError."""
    try:
        return json.loads(text, object_pairs_hook=_no_dups, parse_constant=_bad_constant)
    except (ValueError, _Dup, RecursionError) as e:
        raise ValueError(str(e)) from None


def parse_instant(s: str):
    if not isinstance(s, str) or not ISO.fullmatch(s):
        return None
    text = s[:-1] + "+00:00" if s.endswith("Z") else s
    try:
        d = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if not (-18 * 3600 <= d.utcoffset().total_seconds() <= 18 * 3600):
        return None
    return d.astimezone(dt.timezone.utc).replace(tzinfo=None)


def schema_reason(body: str, allow_unknown=False, required=()) -> str:
    try:
        v = strict_load(body)
    except ValueError:
        return "malformed_json"
    if not isinstance(v, dict):
        return "not_object"
    if not allow_unknown and any(k not in TARGET for k in v):
        return "unknown_field"
    t = v.get("event_time")
    if t is not None and parse_instant(t) is None:
        return "type_mismatch"
    if any(v.get(k) is None for k in required):
        return "missing_required"
    return "ok"


def reason(size, content, **kw) -> str:
    r = screen(size, content)
    return r if r != "ok" else schema_reason(decode(content), **kw)


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def project(body: str) -> dict:
    v = strict_load(body)
    out = {k: as_text(v.get(k)) for k in TARGET[:4]}
    out["event_time"] = parse_instant(v["event_time"]) if v.get("event_time") is not None else None
    return out
