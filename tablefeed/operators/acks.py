"""Reading a sink's confirmation log: send status, errors, latency.

A send waits for its confirmation for ``ack_timeout`` seconds. The first
report inside that window decides the send: a confirmation means acked, an
error means transient or rejected; none means timed out, and a confirmation
after the window marks the timed-out send as having landed anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.config import ACK_TIMEOUT_SECONDS, AckStatus

NON_RETRIABLE = "non_retriable"
TRANSIENT = "transient"


def _priority():
    # At equal report times a non-retriable error beats a transient one,
    # which beats a confirmation.
    kind = F.col("error_kind")
    return F.when(kind == NON_RETRIABLE, 0).when(kind == TRANSIENT, 1).when(kind.isNull(), 2).otherwise(3)


def reconcile_acks(sends: DataFrame, acks: DataFrame, ack_timeout: int = ACK_TIMEOUT_SECONDS) -> DataFrame:
    """One row per send: ``status``, ``late`` and ``first_report_at``.

    A send without an offset (``last_offset`` null) had nothing to wait for
    and is acked. Reports for unknown sends are ignored; duplicate
    confirmations change nothing. The join and the aggregate share the
    ``send_id`` partitioning, so the logs are shuffled once.
    """
    s = sends.select("send_id", "lane", "batch_no", "attempt", "sent_at", "last_offset")
    a = acks.select(
        "send_id",
        "acked_at",
        F.col("error_kind"),
        _priority().alias("_prio"),
    )
    j = s.join(a, "send_id", "left")
    bound = F.col("sent_at") + F.make_dt_interval(secs=F.lit(ack_timeout))
    in_window = F.col("acked_at").isNotNull() & (F.col("acked_at") <= bound)
    # The deciding report is the earliest, then the most severe: one BIGINT,
    # time in microseconds times four plus the priority, so the aggregate
    # stays a hash aggregate (a struct minimum would need a sort).
    code = F.unix_micros("acked_at") * F.lit(4) + F.col("_prio")
    decider = F.min(F.when(in_window, code))
    late_ack = F.max((F.col("acked_at").isNotNull() & (F.col("acked_at") > bound) & F.col("error_kind").isNull()).cast("int"))
    per_send = j.groupBy("send_id", "lane", "batch_no", "attempt", "sent_at", "last_offset").agg(
        decider.alias("_code"), late_ack.alias("_late")
    )
    per_send = per_send.withColumn(
        "_d",
        F.when(
            F.col("_code").isNotNull(),
            F.struct(
                F.timestamp_micros(F.shiftright(F.col("_code"), 2)).alias("acked_at"),
                F.col("_code").bitwiseAND(F.lit(3)).alias("_prio"),
            ),
        ),
    )
    prio = F.col("_d._prio")
    status = (
        F.when(F.col("last_offset").isNull(), F.lit(AckStatus.ACKED))
        .when(F.col("_d").isNull(), F.lit(AckStatus.TIMEOUT))
        .when(prio == 2, F.lit(AckStatus.ACKED))
        .when(prio == 1, F.lit(AckStatus.TRANSIENT))
        .when(prio == 0, F.lit(AckStatus.REJECTED))
        .otherwise(F.lit(AckStatus.TRANSIENT))
    )
    first_report = F.when(F.col("last_offset").isNotNull(), F.col("_d.acked_at"))
    out = per_send.select(
        "send_id", "lane", "batch_no", "attempt", "sent_at", status.alias("status"), first_report.alias("first_report_at"), "_late"
    )
    late = (F.col("status") == AckStatus.TIMEOUT) & (F.col("_late") == 1)
    return out.withColumn("late", F.coalesce(late, F.lit(False))).drop("_late")


def deciding_sends(reconciled: DataFrame) -> DataFrame:
    """Per batch, the send with the highest attempt, plus the number of sends."""
    row = F.struct("send_id", "status", "late", "first_report_at", "sent_at")
    per_batch = reconciled.groupBy("lane", "batch_no").agg(
        F.max_by(row, F.struct("attempt", "send_id")).alias("_s"), F.count(F.lit(1)).alias("n_attempts")
    )
    return per_batch.select("lane", "batch_no", "_s.*", "n_attempts")


def open_errors(sends: DataFrame, acks: DataFrame) -> DataFrame:
    """Per lane, the latest error that no later confirmation has cleared.

    Latest by ``acked_at``, ties to the larger ``ack_id``; cleared only by a
    confirmation of the same lane with a strictly later time.
    """
    j = acks.join(sends.select("send_id", "lane"), "send_id")
    is_error = F.col("error_kind").isNotNull()
    err = F.struct("acked_at", "ack_id", "error_kind", "error")
    per_lane = j.groupBy("lane").agg(
        F.max(F.when(is_error, err)).alias("_e"),
        F.max(F.when(~is_error, F.col("acked_at"))).alias("_last_ok"),
    )
    open_ = F.col("_e").isNotNull() & (F.col("_last_ok").isNull() | (F.col("_last_ok") <= F.col("_e.acked_at")))
    return per_lane.where(open_).select(
        "lane", "_e.ack_id", "_e.error_kind", "_e.error", F.col("_e.acked_at").alias("reported_at")
    )
