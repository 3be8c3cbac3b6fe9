"""Ingest through outages of the target: hold everything, then catch up.

While the target cannot be reached, nothing is screened. Every message goes to
the retry table as it came. The next epoch that reaches the target takes the
held messages back along with its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.config import Reason, Route
from tablefeed.operators.routing import with_batch_no
from tablefeed.plans import inputs
from tablefeed.plans.ingest import IngestTables, ensure_outputs, final_routes, ingest_epoch
from tablefeed.sinks.tables import EPOCH, PIPELINE, create_target_table, is_retriable, overwrite_partition, read_target_schema
from tablefeed.workspace import Workspace

RUNS_FROM = (dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 6, tzinfo=dt.timezone.utc))
BATCH_KEY = ("attempt", "lane", "batch_no")


def reach_target(spark: SparkSession, table: str) -> None:
    """Raise an error unless the catalog knows the target and its storage answers."""
    read_target_schema(spark, table)
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(rows[0].data_type)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def take_back(spark: SparkSession, tables: IngestTables, epoch: int) -> DataFrame | None:
    """The messages that earlier epochs hold for retry because of an outage, one attempt on; None without any.

    They are copied for this epoch first. If the epoch is run again after its
    messages have left the retry table, it finds them there.
    """
    if not spark.catalog.tableExists(tables.retries.replace("`", "")):
        return None
    copy = f"{tables.staging}-taken/{PIPELINE}={tables.pipeline_id}/{EPOCH}={int(epoch)}"
    if not _exists(spark, copy):
        held = spark.table(tables.retries).where(
            (F.col(PIPELINE) == tables.pipeline_id) & (F.col(EPOCH) < epoch) & (F.col("reason") == Reason.UNAVAILABLE)
        )
        held = held.withColumn("attempt", F.col("attempt") + 1).withColumn("held_epoch", F.col(EPOCH))
        held.drop(PIPELINE, EPOCH, "reason").write.mode("overwrite").parquet(copy)
    return spark.read.parquet(copy)


def ingest_or_hold(
    msgs: DataFrame,
    tables: IngestTables,
    epoch: int,
    reach: Callable[[SparkSession, str], None] = reach_target,
    **options,
) -> DataFrame:
    """Ingest an epoch and what earlier ones hold, or hold it all while the target is out of reach.

    ``msgs`` is like that of ``ingest_epoch``, which also takes the ``options``.
    ``reach`` raises an error when the target does not answer. One that a retry
    cannot mend, such as a missing table or permission, stops the job. Returns
    every message's route, with ``attempt`` from 1 on.
    """
    spark = msgs.sparkSession
    msgs = msgs.withColumn("attempt", F.lit(1))
    try:
        reach(spark, tables.target)
    except Exception as error:
        if not is_retriable(error):
            raise
        held = msgs.withColumn("reason", F.lit(Reason.UNAVAILABLE))
        ensure_outputs(spark, tables, retries=held)
        overwrite_partition(held, tables.retries, epoch, tables.pipeline_id)
        return held.drop("content").withColumn("route", F.lit(Route.RETRY))

    held = take_back(spark, tables, epoch)
    if held is not None:
        msgs = msgs.unionByName(held.drop("held_epoch"))
    routed = ingest_epoch(msgs, tables, epoch, batch_key=BATCH_KEY, **options)
    if held is not None:
        # All outputs are written: the messages need not wait any longer. One row per epoch of the outage.
        for row in held.select("held_epoch").distinct().collect():
            none = held.where(F.lit(False)).withColumn("reason", F.lit(Reason.UNAVAILABLE))
            overwrite_partition(none, tables.retries, row.held_epoch, tables.pipeline_id)
    return routed


def ingest_target_outage(
    spark: SparkSession, folder: str, runs_from: tuple[dt.datetime, ...] = RUNS_FROM, out_of_reach: tuple[int, ...] = (1,)
) -> DataFrame:
    """Ingest the feed in runs cut at ``runs_from``, some of them while the target is out of reach.

    Returns every message with the route it took in the end and the number of
    runs that tried it.
    """
    ws = Workspace(spark, "ingest_target_outage")
    tables = IngestTables.in_workspace(ws)
    create_target_table(spark, tables.target, inputs.target(spark, folder), ws.path("security_events"))
    feed = with_batch_no(inputs.feed(spark, folder))
    for run in range(len(runs_from) + 1):

        def reach(spark: SparkSession, table: str, run: int = run) -> None:
            if run in out_of_reach:
                raise ConnectionError(f"{table} does not answer")
            reach_target(spark, table)

        own = F.lit(True)
        if run:
            own &= F.col("arrived_at") >= F.lit(runs_from[run - 1])
        if run < len(runs_from):
            own &= F.col("arrived_at") < F.lit(runs_from[run])
        ingest_or_hold(feed.where(own), tables, run, reach)
    return final_routes(spark, tables).select(
        "record_id", "lane", "lane_offset", F.col("attempt").alias("n_tries"), "route", "reason"
    )
