"""Turn records of other shapes into one JSON message each."""

from __future__ import annotations

import re
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.jsontext import json_instant, json_object, json_string, json_value
from tablefeed.functions.text import CONTROL_AND_SPACE, byte_size, decode_utf8

# One cell and what follows it: a comma, a line end or the end of the text.
CSV_CELL = re.compile(r'(?:"((?:[^"]|"")*)"|([^",\r\n]*))(,|\r?\n|\Z)')
RECORDS = "array<struct<format:string,fields:map<string,string>>>"


def to_json_messages(df: DataFrame, id_col: str, fields: list[tuple[str, Column]], keep: list[str] | None = None) -> DataFrame:
    """One message per row: ``record_id``, UTF-8 ``content`` and ``size``.

    ``fields`` pairs each JSON key with a column already rendered as JSON
    (see ``json_string`` / ``json_instant``); keys keep the given order and
    nothing but the separators is added.
    """
    text = json_object(fields)
    out = df.select(F.col(id_col).alias("record_id"), *(keep or []), F.encode(text, "UTF-8").alias("content"))
    return out.withColumn("size", byte_size("content"))


def severity_from_value(value: Column | str) -> Column:
    """``high`` at 200 and above, ``medium`` at 50 and above, else ``low``."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v >= 200, "high").when(v >= 50, "medium").when(v.isNotNull(), "low")


def event_fields(events: DataFrame) -> list[tuple[str, Column]]:
    """The security_events fields of an ``events`` row, rendered as JSON."""
    asset = F.concat(F.lit("asset-"), F.col("user_id").cast("string"))
    return [
        ("asset_id", json_string(asset)),
        ("event_type", json_string("event_type")),
        ("severity", json_string(severity_from_value("value"))),
        ("payload", json_string("props")),
        ("event_time", json_instant("ts")),
    ]


def events_to_messages(events: DataFrame) -> DataFrame:
    """One security-event message per ``events`` row, ``record_id = event_id``.

    ``ts`` is taken as UTC wall time.
    """
    return to_json_messages(events, "event_id", event_fields(events))


def rows_to_messages(df: DataFrame, id_col: str, keep: list[str] | None = None) -> DataFrame:
    """One message per row with all its columns, each written by its type; see ``json_value``."""
    return to_json_messages(df, id_col, [(f.name, json_value(F.col(f"`{f.name}`"), f.dataType)) for f in df.schema.fields], keep)


def csv_records(text: str, columns: list[str]) -> list[dict[str, str]] | None:
    """The records of a comma-separated text; None unless its header and every record are sound.

    The header names some of ``columns``, none twice. Quoted cells may hold
    commas, line ends and doubled quotes.
    """
    rows, at, end = [[]], 0, ","
    while cell := CSV_CELL.match(text, at):
        quoted, plain, end = cell.groups()
        rows[-1].append(plain if quoted is None else quoted.replace('""', '"'))
        at = cell.end()
        if not end:
            break
        if end != ",":
            rows.append([])
    header, *records = rows
    known = set(header) <= set(columns) and len(set(header)) == len(header)
    if end or not known or not records or any(len(r) != len(header) for r in records):
        return None
    return [dict(zip(header, r, strict=True)) for r in records]


def xml_record(text: str, root: str, fields: dict[str, str]) -> dict[str, str] | None:
    """The texts of the first children that ``fields`` names; None unless ``text`` is a document with this root."""
    try:
        event = ElementTree.fromstring(text)
    except (ElementTree.ParseError, ValueError):
        return None
    if event.tag != root:
        return None
    found = {column: event.find(child) for column, child in fields.items()}
    return {column: "".join(child.itertext()) for column, child in found.items() if child is not None}


def split_records(letters: DataFrame, columns: list[str], root: str, fields: dict[str, str]) -> DataFrame:
    """One row per record of the letters whose ``content`` is CSV or XML; others give none.

    Adds ``format``, ``record_no`` from 1 on, and ``fields``, a map from column
    to text. Missing and empty fields are left out of it.
    """

    def split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = []
            for text in texts.to_pylist():
                record = xml_record(text, root, fields) if text and text.startswith("<") else None
                kind, records = ("xml", [record]) if record is not None else ("csv", csv_records(text, columns) if text else None)
                found.append([{"format": kind, "fields": [(k, v) for k, v in r.items() if v]} for r in records or []])
            entry = pa.struct([("format", pa.string()), ("fields", pa.map_(pa.string(), pa.string()))])
            yield pa.array(found, pa.list_(entry))

    text = F.btrim(decode_utf8("content"), F.lit(CONTROL_AND_SPACE))
    records = letters.withColumn("_records", F.arrow_udf(split, RECORDS)(text))
    records = records.select(*letters.columns, F.posexplode("_records").alias("_place", "_record"))
    return records.select(*letters.columns, "_record.format", (F.col("_place") + 1).alias("record_no"), "_record.fields")
