"""Classify sends continuously as sends and confirmations stream in.

Both logs arrive as one stream of events. Each micro-batch appends its new
sends and reports to two state tables (partitioned by epoch) and decides
again only the sends it touched: those it brought, and those its reports
refer to. A report may come at any time after its send, so their state is
read back without a time bound; only the touched ids leave the state tables.
Every decision is written to a decisions table under the micro-batch's
epoch, and the latest decision per send is
the current status. Every write replaces its own epoch partition, so a
replayed micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablefeed.config import ACK_TIMEOUT_SECONDS
from tablefeed.operators.acks import reconcile_acks
from tablefeed.sinks.tables import create_table, overwrite_partition

SEND_COLUMNS = ["send_id", "lane", "batch_no", "attempt", "sent_at", "last_offset"]
REPORT_COLUMNS = ["ack_id", "send_id", "acked_at", "error_kind", "error"]
DECISION_COLUMNS = ["send_id", "lane", "batch_no", "attempt", "sent_at", "status", "late", "first_report_at"]


def send_events(sends: DataFrame, reports: DataFrame) -> DataFrame:
    """Both logs as one stream: a send row or a report row per event."""
    def pad(df, cols, other):
        return df.select(
            *[F.col(c) if c in df.columns else F.lit(None).cast(other.schema[c].dataType).alias(c) for c in cols]
        )

    cols = list(dict.fromkeys([*SEND_COLUMNS, *REPORT_COLUMNS]))
    s = pad(sends, cols, reports).withColumn("_is_send", F.lit(True))
    r = pad(reports, cols, sends).withColumn("_is_send", F.lit(False))
    return s.unionByName(r)


class StreamingReconciler:
    """State tables and the per-micro-batch decision step."""

    def __init__(self, spark: SparkSession, folder: str, database: str, like_sends: DataFrame, like_reports: DataFrame, ack_timeout: int = ACK_TIMEOUT_SECONDS):
        self.spark = spark
        self.ack_timeout = ack_timeout
        self.sends = f"`{database}`.`send_state`"
        self.reports = f"`{database}`.`report_state`"
        self.decisions = f"`{database}`.`send_decisions`"
        self.folder = folder
        create_table(spark, self.sends, like_sends.select(*SEND_COLUMNS).schema, f"{folder}/send_state")
        create_table(spark, self.reports, like_reports.select(*REPORT_COLUMNS).schema, f"{folder}/report_state")
        sample = reconcile_acks(like_sends.where(F.lit(False)), like_reports.where(F.lit(False)), ack_timeout).select(*DECISION_COLUMNS)
        create_table(spark, self.decisions, sample.schema, f"{folder}/send_decisions")

    def run(self, batch: DataFrame, epoch: int) -> None:
        new_sends = batch.where(F.col("_is_send")).select(*SEND_COLUMNS)
        new_reports = batch.where(~F.col("_is_send")).select(*REPORT_COLUMNS)
        overwrite_partition(new_sends, self.sends, epoch)
        overwrite_partition(new_reports, self.reports, epoch)
        touched = batch.select("send_id").where(F.col("send_id").isNotNull()).distinct()
        sends = self.spark.table(self.sends).where(F.col("epoch") <= epoch)
        reports = self.spark.table(self.reports).where(F.col("epoch") <= epoch)
        sends = sends.join(touched, "send_id", "left_semi")
        reports = reports.join(touched, "send_id", "left_semi")
        decided = reconcile_acks(sends, reports, self.ack_timeout).select(*DECISION_COLUMNS)
        overwrite_partition(decided, self.decisions, epoch)

    def current(self) -> DataFrame:
        """The latest decision per send."""
        cols = [c for c in DECISION_COLUMNS if c != "send_id"]
        latest = self.spark.table(self.decisions).groupBy("send_id").agg(
            F.max_by(F.struct(*cols), F.col("epoch")).alias("_d")
        )
        return latest.select("send_id", "_d.*")


def reconcile_stream(events: DataFrame, reconciler: StreamingReconciler, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the streaming reconciliation over ``send_events(...)``."""
    writer = events.writeStream.foreachBatch(reconciler.run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
