"""Ingest jobs about the target table: an ordinary one, and one that pipelines share."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.operators.routing import with_batch_no
from tablefeed.plans import inputs
from tablefeed.plans.ingest import IngestTables, ingest_epoch
from tablefeed.plans.other_sources import source_messages
from tablefeed.sinks.tables import PIPELINE, create_table, create_target_table
from tablefeed.sources.messages import read_messages
from tablefeed.sources.tables import read_table
from tablefeed.streaming.ingest_stream import ingest_stream
from tablefeed.streaming.sources import INTAKE_ROWS, replay_table
from tablefeed.workspace import Workspace

STREAM_FROM = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
EPOCHS = 2


def ingest_plain_target(
    spark: SparkSession, folder: str, stream_from: dt.datetime = STREAM_FROM, intake_rows: int = INTAKE_ROWS
) -> DataFrame:
    """Append the feed to a table that has only its own columns; returns the table.

    A batch run takes what arrived before ``stream_from`` and a stream takes the
    rest. Such a table cannot tell a replay from new rows, so delivery is
    at-least-once.
    """
    ws = Workspace(spark, "ingest_plain_target")
    tables = IngestTables.in_workspace(ws)
    create_table(spark, tables.target, inputs.target(spark, folder).schema, ws.path("security_events"), partition_by=())

    def messages(rows: DataFrame) -> DataFrame:
        return with_batch_no(read_messages(rows, keep=inputs.FEED_COLUMNS, size_col="size"))

    feed = read_table(spark, folder, "feed_messages")
    early = F.col("arrived_at") < F.lit(stream_from)
    ingest_epoch(messages(feed.where(early)), tables, 0)
    stream = replay_table(feed.where(~early), ws.path("landing"), ["arrived_at", "lane", "lane_offset"], intake_rows)
    ingest_stream(messages(stream), tables, ws.path("checkpoint")).awaitTermination()
    return spark.table(tables.target)


def ingest_shared_target(spark: SparkSession, folder: str) -> DataFrame:
    """Three pipelines write to one table, and each replays its last epoch; returns the table.

    Feed, files and syslog count their epochs from 0, each under a pipeline id
    of its own. A replay therefore replaces what its own pipeline wrote in that
    epoch and nothing else, in the target, the dead letters and the ledger.
    """
    ws = Workspace(spark, "ingest_shared_target")
    shared = IngestTables.in_workspace(ws)
    target = inputs.target(spark, folder)
    create_target_table(spark, shared.target, target, ws.path("security_events"))
    names = {"feed": "feed", "file": "files", "syslog": "syslog"}
    for source, (msgs, rejects) in source_messages(spark, folder).items():
        tables = replace(shared, pipeline_id=names[source])
        for epoch in [*range(EPOCHS), EPOCHS - 1]:
            own = F.pmod(F.xxhash64("record_id"), F.lit(EPOCHS)) == epoch
            ingest_epoch(msgs.where(own), tables, epoch, upstream_rejects=None if rejects is None else rejects.where(own))
    return spark.table(shared.target).select(F.col(PIPELINE).alias("pipeline"), *target.columns)
