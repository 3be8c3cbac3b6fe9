"""Jobs that convert records to messages, against plain-Python rules."""

import csv
import datetime as dt
import json
import math
import re
from collections import Counter
from xml.etree import ElementTree

import pytest

import bruteforce as bf
from tablefeed.functions.jsontext import json_value
from tablefeed.operators.convert import csv_records, rows_to_messages, xml_record
from tablefeed.plans import conversion_jobs as jobs
from tablefeed.plans import feed_reports

TARGET = list(bf.TARGET)


@pytest.mark.parametrize(
    ("text", "want"),
    [
        ('asset_id,payload\r\n"a, ""b""\nc",x\n,', [{"asset_id": 'a, "b"\nc', "payload": "x"}, {"asset_id": "", "payload": ""}]),
        ("asset_id\n1\n2", [{"asset_id": "1"}, {"asset_id": "2"}]),
        ("asset_id", None),  # no record
        ("Asset_id\n1", None),
        ("asset_id,asset_id\n1,2", None),
        ("asset_id,payload\n1", None),
        ('asset_id\n"1"2', None),
        ('asset_id\n1"2', None),
        ('asset_id\n"1', None),
        ("", None),
    ],
)
def test_csv_records(text, want):
    assert csv_records(text, TARGET) == want


@pytest.mark.parametrize(
    ("text", "want"),
    [
        ("<event><asset> a &amp; b</asset><asset>c</asset><type/></event>", {"asset_id": " a & b", "event_type": ""}),
        ('<?xml version="1.0" encoding="utf-8"?><event><x><asset>n</asset></x></event>', {}),
        ("<event><asset>a</event>", None),
        ("<events><asset>a</asset></events>", None),
        ("<event/><event/>", None),
    ],
)
def test_xml_record(text, want):
    assert xml_record(text, "event", {"asset_id": "asset", "event_type": "type"}) == want


def plain_records(text):
    """Records of a letter by other means: the csv module and a walk over the elements."""
    if text.startswith("<"):
        try:
            event = ElementTree.fromstring(text)
        except ElementTree.ParseError:
            return "xml", []
        pick = {c: next((e for e in event if e.tag == t), None) for c, t in (("asset_id", "asset"), ("event_type", "type"))}
        return "xml", [{c: e.text for c, e in pick.items() if e is not None}] if event.tag == "event" else []
    header, *rows = list(csv.reader(text.split("\n"))) or [[]]
    sound = set(header) <= set(TARGET) and len(set(header)) == len(header) and all(len(r) == len(header) for r in rows)
    return "csv", [dict(zip(header, r, strict=True)) for r in rows] if sound else []


def test_orders_come_back_unchanged(spark, odd, tmp_path):
    orders = spark.read.parquet(f"{odd}/orders.parquet").where("o_orderkey is not null").dropDuplicates(["o_orderkey"])
    kinds = orders.schema
    day = dt.datetime(1969, 12, 31, 23, 59, 59, 999999)
    # Made-up rows with values that are easily changed on their way through JSON.
    rows = [
        (-(2**63), 2**63 - 1, "", float("nan"), day, ' "\\\t\x01é 😀 '),
        (2**63 - 1, None, None, float("-inf"), None, "null"),
        (-1, 0, "NaN", float("inf"), dt.datetime(9999, 12, 31), "1e5"),
        (-2, 7, "{}", 0.1 + 0.2, dt.datetime(1600, 1, 1, 0, 0, 0, 1), " "),
        (-3, 8, "x", 5e-324, day, "y"),
        (-4, 9, "x", 1.7976931348623157e308, day, "y"),
        (-5, 9, "x", 123456789012345.67, day, "y"),
    ]
    source = orders.union(spark.createDataFrame(rows, kinds))
    source.write.parquet(str(tmp_path / "orders.parquet"))
    plain = lambda r: tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
    got = sorted(map(plain, jobs.ingest_table_rows(spark, str(tmp_path)).collect()), key=lambda r: r[0])
    assert got == sorted(map(plain, source.collect()), key=lambda r: r[0])


def test_other_types_are_written_as_spark_writes_them(spark):
    df = spark.sql("select 1 as id, true as b, date'2026-01-02' as d, array(1, null) as a, cast(1.50 as decimal(5, 2)) as n")
    body = rows_to_messages(df, "id").head().content.decode()
    assert json.loads(body) == {"id": 1, "b": True, "d": "2026-01-02", "a": [1, None], "n": 1.5}
    assert json_value.__doc__


def plain_payload(text):
    """The typed columns of a payload, "bad" for a mismatch and None for no object."""
    try:
        value = bf.strict_load(text)
    except ValueError:
        return None
    if not isinstance(value, dict):
        return None
    out = []
    for name, kind in (f.split() for f in "src_ip s,dst_port 31,user s,sha256 s,trace_id s,bytes 63,tags l,note s".split(",")):
        v = value.get(name)
        if kind == "s":
            fits = isinstance(v, str)
        elif kind == "l":
            fits = isinstance(v, list) and all(x is None or isinstance(x, str) for x in v)
        else:
            fits = type(v) is int and -(2 ** int(kind)) <= v < 2 ** int(kind)
        if v is not None and not fits:
            return "bad"
        out.append(tuple(v) if isinstance(v, list) else v)
    return out


@pytest.mark.parametrize("data", ["small", "odd"])
def test_payloads_of_the_feed_are_typed(spark, data, request):
    folder = request.getfixturevalue(data)
    want = Counter()
    for r in feed_reports.project_rows(spark, folder).collect():
        found = plain_payload(r.payload) if r.payload is not None else None
        if found and found != "bad":
            want[(r.record_id, r.lane, r.lane_offset, r.asset_id, r.event_time, *found)] += 1
    rows = jobs.ingest_typed_payload(spark, folder).collect()
    assert Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows) == want and want


def test_payload_values_of_other_types_reject_the_object(spark):
    # Made-up payloads.
    texts = ['{"dst_port": 80.0}', '{"dst_port": 2147483648}', '{"dst_port": 8e1}', '{"bytes": 9223372036854775807}', '{"tags": []}']
    texts += ['{"tags": [null, "a"]}', '{"tags": ["a", 1]}', '{"tags": "a"}', '{"user": 1}', '{"user": null, "x": 1}', "[1]", '{"a":1} x', "{}"]
    texts += [' {"note": "\\u0041 "}', '{"dst_port": "80"}', '{"dst_port": true}', '{"tags": [["a"]]}', '{"tags": [null]}', '{"user": {}}']
    rows = spark.createDataFrame([(t,) for t in texts], "payload string")
    got = {r.payload: r for r in jobs.typed_payloads(rows, rows.payload, jobs.PAYLOAD).collect()}
    for text in texts:
        want = plain_payload(re.sub(r"80\.0|8e1", "0.5", text))
        assert (text in got) == (want is not None), text
        if want is not None:
            assert got[text].reason == ("type_mismatch" if want == "bad" else "ok"), text
            if want != "bad":
                assert [tuple(v) if isinstance(v, list) else v for v in got[text][2:]] == want, text
