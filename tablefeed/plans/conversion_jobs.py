"""Jobs that turn other records into JSON messages and ingest those."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed.config import Reason, Route
from tablefeed.functions.jsonstrict import JSON_WHITESPACE
from tablefeed.functions.jsontext import json_string
from tablefeed.operators.convert import rows_to_messages, split_records, to_json_messages
from tablefeed.operators.schema_check import SchemaRules, judge
from tablefeed.plans import inputs
from tablefeed.plans.feed_ingest import run_feed_ingest
from tablefeed.plans.ingest import IngestTables, final_routes, ingest_epoch
from tablefeed.sinks.tables import RUN_KEYS, create_table, overwrite_partition, write_epoch
from tablefeed.sources.tables import TargetSchema, read_table
from tablefeed.workspace import Workspace

NO_LIMIT = (1 << 63) - 1
XML_ROOT, XML_FIELDS = "event", {"asset_id": "asset", "event_type": "type"}
ORDERS = TargetSchema(
    "orders",
    T.StructType()
    .add("o_orderkey", T.LongType(), False)
    .add("o_custkey", T.LongType())
    .add("o_orderstatus", T.StringType())
    .add("o_totalprice", T.DoubleType())
    .add("o_orderdate", T.TimestampType())
    .add("o_orderpriority", T.StringType()),
)
PAYLOAD = TargetSchema(
    "security_payloads",
    T.StructType()
    .add("src_ip", T.StringType())
    .add("dst_port", T.IntegerType())
    .add("user", T.StringType())
    .add("sha256", T.StringType())
    .add("trace_id", T.StringType())
    .add("bytes", T.LongType())
    .add("tags", T.ArrayType(T.StringType()))
    .add("note", T.StringType()),
)


def convert_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the feed's dead letters that are CSV or XML and ingest their records; returns the accepted ones.

    Every record becomes one message of its own and passes the checks of the
    ingest or becomes a dead letter with its reason, as part of epoch 1. The
    table ``converted_letters`` marks the letters that were converted. Letters of
    other shapes stay as they are.
    """
    tables, _ = run_feed_ingest(spark, folder, "convert_dead_letters")
    target = inputs.target(spark, folder)
    letters = spark.table(tables.dead_letters).where(F.col("reason") == Reason.NOT_JSON)
    letters = letters.drop("size", "reason", *RUN_KEYS)
    records = split_records(letters, target.columns, XML_ROOT, XML_FIELDS)

    keep = [c for c in records.columns if c not in ("record_id", "content", "fields")]
    fields = [(c, json_string(F.col("fields")[c])) for c in target.columns]
    routed = ingest_epoch(to_json_messages(records, "record_id", fields, keep), tables, 1)

    marks = routed.select("record_id", "lane", "lane_offset", "format", "record_no", "route", "reason")
    location = f"{tables.staging.rsplit('/', 1)[0]}/converted_letters"
    database = tables.dead_letters.rsplit(".", 1)[0]
    table = create_table(spark, f"{database}.`converted_letters`", marks.schema, location, RUN_KEYS)
    overwrite_partition(marks, table, 1, tables.pipeline_id)
    accepted = final_routes(spark, tables, 1).where(F.col("route") == Route.SUCCESS)
    return accepted.select("record_id", "lane", "lane_offset", "format", "record_no", "row.*")


def ingest_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rows of ``orders`` as JSON messages and ingest them into a table of the same types; returns the table."""
    ws = Workspace(spark, "ingest_table_rows")
    tables = IngestTables.in_workspace(ws)
    create_table(spark, tables.target, ORDERS.schema, ws.path("orders"), RUN_KEYS, tuple(ORDERS.non_nullable))
    messages = rows_to_messages(read_table(spark, folder, "orders").select(*ORDERS.columns), "o_orderkey")
    # Rows of a table have no lanes: a batch is a slice of the keys.
    messages = messages.select("*", F.lit(0).alias("lane"), F.expr("record_id div 100").alias("batch_no"))
    ingest_epoch(messages, tables, 0, max_bytes=NO_LIMIT, position="record_id")
    return spark.table(tables.target).select(*ORDERS.columns)


def typed_payloads(rows: DataFrame, payload: Column, target: TargetSchema) -> DataFrame:
    """Check the JSON objects in ``payload`` against ``target`` and add its columns and ``reason``.

    Rows whose payload is not exactly one JSON object are left out. Text columns
    take only strings here, and keys that the target lacks are ignored.
    """
    rules = SchemaRules(target, allow_unknown=True, strict_text=True)
    is_object = F.ltrim(payload, F.lit(JSON_WHITESPACE)).startswith("{")
    bodies = rows.where(is_object).select("*", payload.alias("_body"), F.lit(Reason.OK).alias("_screen"))
    judged = judge(bodies, rules, "_screen", "_body", typed=True).drop("_body", "_screen")
    return judged.where(F.col("reason") != Reason.MALFORMED_JSON)


def ingest_typed_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Append the objects in accepted payloads to a table with typed columns; returns the table.

    An object with a value of another type becomes a dead letter, whole and with
    its reason.
    """
    ws = Workspace(spark, "ingest_typed_payload")
    own = ["record_id", "lane", "lane_offset", "asset_id", "event_time"]
    accepted = inputs.accepted_rows(spark, folder).select(*own, "payload")
    typed_payloads(accepted, F.col("payload"), PAYLOAD).write.parquet(ws.path("typed"))
    typed = spark.read.parquet(ws.path("typed"))
    ok = F.col("reason") == Reason.OK
    good, bad = typed.where(ok).select(*own, *PAYLOAD.columns), typed.where(~ok).select(*own, "payload", "reason")
    for name, rows in ((PAYLOAD.name, good), ("payload_dead_letters", bad)):
        write_epoch(rows, create_table(spark, ws.table(name), rows.schema, ws.path(name), RUN_KEYS), 0, ws.run_id)
    return spark.table(ws.table(PAYLOAD.name)).select(*own, *PAYLOAD.columns)
