"""Syslog parsing, JSON message building and landing-folder reading."""

import datetime as dt
from collections import Counter
import json
import os
import tempfile

from pyspark.sql import functions as F

from tablefeed.operators.convert import events_to_messages
from tablefeed.operators.syslog import syslog_messages, syslog_to_rows
from tablefeed.sources.messages import read_message_files

# Syslog lines (made up for the test) and whether each must parse.
LINES = [
    ('<34>1 2026-03-01T00:00:00Z asset-1 sshd 12 login - failed password \r', True),
    ('<191>1 2026-03-01T00:00:00.5+02:00 asset-2 app - - [a@1 k="v"][b@2] msg', True),
    ("<0>1 - host app 1 id -", True),
    ("<192>1 2026-03-01T00:00:00Z h a 1 m - x", False),
    ("<034>1 2026-03-01T00:00:00Z h a 1 m - x", False),
    ("<34>Mar  7 20:53:43 asset-3 sudo: denied", False),
    ("<34>1 2026-03-01 00:00:00Z h a 1 m - x", False),
    ("<34>1 2026-03-01T00:00:00Z h", False),
    ("2026-03-02T15:21:44Z asset-f1 login ok", False),
    ("", False),
    (None, False),
    ("<34>1 2026-03-01T00:00:00Z h  a 1 m - x", False),
]


def test_syslog_parse_cases(spark):
    df = spark.createDataFrame([(i, l) for i, (l, _) in enumerate(LINES)], "line_id long, line string")
    rows = {r.line_id: r for r in syslog_to_rows(df).collect()}
    for i, (line, ok) in enumerate(LINES):
        assert rows[i].parsed is ok, line
    r = rows[0]
    assert (r.asset_id, r.event_type, r.severity, r.payload) == ("asset-1", "login", "high", "failed password")
    assert r.event_time == dt.datetime(2026, 3, 1)
    r = rows[1]
    assert (r.event_type, r.severity, r.payload) == (None, "low", "msg")
    assert r.event_time == dt.datetime(2026, 2, 28, 22, 0, 0, 500000)
    r = rows[2]
    assert (r.asset_id, r.event_time, r.payload, r.severity) == ("host", None, None, "high")


def test_syslog_messages_round_trip(spark):
    df = spark.createDataFrame([(1, LINES[0][0]), (2, LINES[2][0])], "line_id long, line string")
    msgs = {r.record_id: json.loads(bytes(r.content)) for r in syslog_messages(syslog_to_rows(df)).collect()}
    assert msgs[1] == {
        "asset_id": "asset-1",
        "event_type": "login",
        "severity": "high",
        "payload": "failed password",
        "event_time": "2026-03-01T00:00:00.000000Z",
    }
    assert msgs[2]["event_time"] is None and msgs[2]["payload"] is None


def _expected_text(r):
    def s(v):
        if v is None:
            return "null"
        out = []
        for ch in v:
            if ch in '"\\':
                out.append("\\" + ch)
            elif ch in "\b\f\n\r\t":
                out.append({"\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}[ch])
            elif ord(ch) < 0x20:
                out.append(f"\\u{ord(ch):04x}")
            else:
                out.append(ch)
        return '"' + "".join(out) + '"'

    sev = None if r.value is None else "high" if r.value >= 200 else "medium" if r.value >= 50 else "low"
    t = "null" if r.ts is None else '"' + r.ts.strftime("%Y-%m-%dT%H:%M:%S.%f") + 'Z"'
    asset = None if r.user_id is None else f"asset-{r.user_id}"
    return (
        f'{{"asset_id":{s(asset)},"event_type":{s(r.event_type)},"severity":{s(sev)},'
        f'"payload":{s(r.props)},"event_time":{t}}}'
    )


def test_events_to_messages_bytes(spark, small, odd):
    for folder in (small, odd):
        events = spark.read.parquet(f"{folder}/events.parquet")
        got = Counter((r.record_id, bytes(r.content), r.size) for r in events_to_messages(events).collect())
        want = Counter()
        for r in events.collect():
            text = _expected_text(r).encode("utf-8")
            want[(r.event_id, text, len(text))] += 1
        assert got == want


def test_odd_characters_are_escaped(spark):
    # Made-up rows with control characters and non-ASCII text.
    events = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, 0, 0, 7, 179575), 8, 'a"b\\c\x01\n', 69.0, "é ☃ \x1f")],
        "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string",
    )
    r = events_to_messages(events).first()
    assert bytes(r.content).decode() == (
        '{"asset_id":"asset-8","event_type":"a\\"b\\\\c\\u0001\\n","severity":"medium",'
        '"payload":"é ☃ \\u001f","event_time":"2024-01-01T00:00:07.179575Z"}'
    )


def test_landing_folder_keeps_zero_byte_files(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    files = {"a.json": b'{"asset_id":"a"}', "b.txt": b"", "c.json": b"x" * 50, "sub/d.json": b"[1]"}
    for name, data in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
    got = {os.path.relpath(r.record_id.replace("file:", ""), folder): (r.size, r.content) for r in read_message_files(spark, folder, max_bytes=20).collect()}
    assert set(got) == set(files)
    assert got["b.txt"] == (0, bytearray())
    assert got["c.json"] == (50, None)
    assert got["a.json"] == (16, bytearray(files["a.json"]))


def test_syslog_takes_long_structured_data_and_whole_tokens_only(spark):
    from tablefeed.functions.syslog import parse_syslog

    head = "<13>1 2026-03-01T00:00:00Z {} app 1 LOGIN "
    data = '[id value="' + "x" * 500_000 + "\\]" * 150_000 + '"][b c="d"]'
    # Made-up lines: very long data with many escapes, and a line break inside the host.
    lines = [head.format("host") + data + " done", head.format("host\n") + "- done", head.format("host") + "-"]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "n int, line string")
    long, broken, short = [r.p for r in rows.select("n", parse_syslog("line").alias("p")).orderBy("n").collect()]
    assert long.parsed and long.payload == "done"
    assert not broken.parsed
    assert short.parsed and short.payload is None
