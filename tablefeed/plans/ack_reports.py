"""Jobs and reports over the send log and the sink's confirmation log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.config import Reason, Route
from tablefeed.functions.timestamps import millis_between, seconds_between, utc_floor
from tablefeed.operators import acks as ack_ops
from tablefeed.operators.quantiles import approx_quantile, exact_quantiles
from tablefeed.operators.routing import route_by_status, with_batch_no
from tablefeed.operators.screen import screen_messages
from tablefeed.plans import inputs
from tablefeed.sinks.tables import create_table, overwrite_partition
from tablefeed.sources.tables import read_table
from tablefeed.workspace import Workspace

HOUR = 3600


def _logs(spark, folder) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "send_log"), read_table(spark, folder, "ack_log")


def reconcile_acks(spark: SparkSession, folder: str) -> DataFrame:
    """Each send classified as acked, rejected, transient or timed out."""
    sends, acks = _logs(spark, folder)
    return ack_ops.reconcile_acks(sends, acks).select(
        "send_id", "lane", "batch_no", "attempt", "status", "late", "first_report_at"
    )


def open_error_per_lane(spark: SparkSession, folder: str) -> DataFrame:
    """Per lane, the latest send error not cleared by a later confirmation."""
    sends, acks = _logs(spark, folder)
    return ack_ops.open_errors(sends, acks)


def orphan_acks(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmation-log rows that refer to no known send."""
    sends, acks = _logs(spark, folder)
    known = sends.select("send_id").where(F.col("send_id").isNotNull())
    return acks.join(known, "send_id", "left_anti").select("ack_id", "send_id", "acked_at", "error_kind", "error")


def failed_sends_by_error(spark: SparkSession, folder: str) -> DataFrame:
    """Send errors grouped by kind and text with digit runs masked."""
    sends, acks = _logs(spark, folder)
    errors = acks.where(F.col("error_kind").isNotNull()).join(sends.select("send_id"), "send_id", "left_semi")
    pattern = F.regexp_replace(F.col("error"), r"[0-9]+", "#")
    return errors.groupBy("error_kind", pattern.alias("pattern")).agg(
        F.count(F.lit(1)).alias("n_errors"),
        F.count_distinct("send_id").alias("n_sends"),
        F.min("acked_at").alias("first_at"),
        F.max("acked_at").alias("last_at"),
    )


def _latencies(spark, folder) -> DataFrame:
    sends, acks = _logs(spark, folder)
    rec = ack_ops.reconcile_acks(sends, acks)
    acked = rec.where((F.col("status") == "acked") & F.col("first_report_at").isNotNull())
    return acked.withColumn("latency_ms", millis_between("first_report_at", "sent_at"))


def ack_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per lane, exact P50 and P95 of send-to-confirmation time."""
    lat = _latencies(spark, folder)
    extra = {"max_ms": F.max("latency_ms")}
    q = exact_quantiles(lat, ["lane"], "latency_ms", {"p50_ms": 0.5, "p95_ms": 0.95}, extra)
    return q.select("lane", F.col("n").alias("n_sends"), "p50_ms", "p95_ms", "max_ms")


def ack_latency_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate P50 and P95 of confirmation latency over all sends."""
    lat = _latencies(spark, folder)
    return lat.agg(
        F.count(F.lit(1)).alias("n_sends"),
        approx_quantile("latency_ms", 0.5).alias("p50_ms"),
        approx_quantile("latency_ms", 0.95).alias("p95_ms"),
    )


def resend_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """For batches sent more than once: first and final attempt's status."""
    sends, acks = _logs(spark, folder)
    rec = ack_ops.reconcile_acks(sends, acks)
    order = F.struct("attempt", "send_id")
    per_batch = rec.groupBy("lane", "batch_no").agg(
        F.count(F.lit(1)).alias("n_sends"),
        F.min_by("status", order).alias("first_status"),
        F.max_by("status", order).alias("final_status"),
        F.max(F.col("late").cast("int")).alias("_late"),
    )
    return per_batch.where(F.col("n_sends") > 1).select(
        "lane", "batch_no", "n_sends", "first_status", "final_status", (F.col("_late") == 1).alias("any_late")
    )


def send_status_by_lane_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Sends per lane, hour and status, with late ones and records sent."""
    sends, acks = _logs(spark, folder)
    rec = ack_ops.reconcile_acks(sends, acks).join(sends.select("send_id", "n_records"), "send_id")
    return rec.groupBy("lane", utc_floor("sent_at", HOUR).alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("n_sends"),
        F.count(F.when(F.col("late"), 1)).alias("n_late"),
        F.coalesce(F.sum("n_records"), F.lit(0)).cast("bigint").alias("n_records"),
    )


# -- routing the feed by confirmations ---------------------------------------------


def _screened_feed(spark, folder) -> DataFrame:
    msgs = with_batch_no(inputs.feed(spark, folder), "lane_offset")
    return screen_messages(msgs).drop("body")


def feed_routed_by_acks(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows routed by the status of their batch's deciding send."""
    sends, acks = _logs(spark, folder)
    deciding = ack_ops.deciding_sends(ack_ops.reconcile_acks(sends, acks))
    return route_by_status(_screened_feed(spark, folder), deciding)


def _stage(df: DataFrame, ws: Workspace, name: str) -> DataFrame:
    path = ws.path(name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _write_table(ws: Workspace, name: str, df: DataFrame, epoch: int = 0) -> str:
    table = ws.table(name)
    create_table(df.sparkSession, table, df.schema, ws.path(name))
    overwrite_partition(df, table, epoch)
    return table


def ingest_routed_by_acks(spark: SparkSession, folder: str) -> DataFrame:
    """Route by confirmations; write retries and dead letters as tables."""
    ws = Workspace(spark, "routed_by_acks")
    routed = feed_routed_by_acks(spark, folder)
    kept_bytes = F.when(F.col("route") != Route.SUCCESS, F.col("content"))
    routed = _stage(routed.withColumn("content", kept_bytes), ws, "routed")
    keep = ["record_id", "lane", "lane_offset", "batch_no", "reason", "size", "content", "attributes"]
    _write_table(ws, "dead_letters", routed.where(F.col("route") == Route.FAILURE).select(*keep))
    _write_table(
        ws, "retries", routed.where(F.col("route") == Route.RETRY).select(*keep, "landed_late", F.lit(1).alias("attempt"))
    )
    return routed.select("record_id", "lane", "lane_offset", "batch_no", "route", "reason", "landed_late")


def retry_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write every retry message with its bytes, attempt and reason."""
    ws = Workspace(spark, "retry_export")
    routed = feed_routed_by_acks(spark, folder)
    retries = routed.where(F.col("route") == Route.RETRY).select(
        "record_id", "lane", "lane_offset", F.lit(1).alias("attempt"), "reason", "landed_late", "size", "content"
    )
    table = _write_table(ws, "retries", retries)
    return spark.table(table).drop("epoch")


def late_landing_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Per lane: retried messages that already landed late."""
    routed = feed_routed_by_acks(spark, folder).where(F.col("route") == Route.RETRY)
    late = F.col("landed_late")
    return routed.groupBy("lane").agg(
        F.count(F.lit(1)).alias("n_retry"),
        F.count(F.when(F.col("reason") == Reason.ACK_TIMEOUT, 1)).alias("n_ack_timeout"),
        F.count(F.when(late, 1)).alias("n_landed_late"),
        F.coalesce(F.sum(F.when(late, F.coalesce(F.col("size"), F.lit(0)))), F.lit(0)).cast("bigint").alias("n_bytes_late"),
    )


def time_to_visible(spark: SparkSession, folder: str) -> DataFrame:
    """P50 and P95 of arrival-to-confirmation time of accepted messages."""
    sends, acks = _logs(spark, folder)
    deciding = ack_ops.deciding_sends(ack_ops.reconcile_acks(sends, acks))
    routed = route_by_status(_screened_feed(spark, folder), deciding, carry=("first_report_at",))
    ok = routed.where((F.col("route") == Route.SUCCESS) & F.col("first_report_at").isNotNull())
    vis = ok.withColumn("visible_s", seconds_between("first_report_at", "arrived_at"))
    q = exact_quantiles(vis, [], "visible_s", {"p50_s": 0.5, "p95_s": 0.95}, {"max_s": F.max("visible_s")})
    return q.select(F.col("n").alias("n_messages"), "p50_s", "p95_s", "max_s")


def commit_ledger_with_acks(spark: SparkSession, folder: str) -> DataFrame:
    """Per sent batch with survivors: count, bytes, last position and status.

    Written as a table after the other outputs of the run.
    """
    ws = Workspace(spark, "ledger_with_acks")
    sends, acks = _logs(spark, folder)
    deciding = ack_ops.deciding_sends(ack_ops.reconcile_acks(sends, acks))
    survivors = _screened_feed(spark, folder).where(F.col("reason") == Reason.OK)
    per_batch = survivors.groupBy("lane", "batch_no").agg(
        F.count(F.lit(1)).alias("n_sent"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.max("lane_offset").cast("bigint").alias("last_seq"),
    )
    ledger = per_batch.join(deciding.select("lane", "batch_no", "status", "n_attempts"), ["lane", "batch_no"])
    table = _write_table(ws, "ledger", ledger.select("lane", "batch_no", "n_sent", "n_bytes", "last_seq", "status", "n_attempts"))
    return spark.table(table).drop("epoch")


# DuckDB SQL stating what some of these reports return, over the tables as views.
RECONCILE_ACKS_SQL = """
WITH j AS (
  SELECT s.send_id, s.lane, s.batch_no, s.attempt, s.sent_at, s.last_offset, a.acked_at, a.error_kind,
         CASE WHEN a.error_kind = 'non_retriable' THEN 0 WHEN a.error_kind = 'transient' THEN 1
              WHEN a.error_kind IS NULL THEN 2 ELSE 3 END AS prio,
         a.acked_at IS NOT NULL AND a.acked_at <= s.sent_at + INTERVAL 30 SECOND AS inside
  FROM send_log s LEFT JOIN ack_log a ON a.send_id = s.send_id
), d AS (
  SELECT send_id, lane, batch_no, attempt, last_offset,
         arg_min(prio, (acked_at, prio)) FILTER (WHERE inside) AS prio,
         min(acked_at) FILTER (WHERE inside) AS first_at,
         bool_or(acked_at > sent_at + INTERVAL 30 SECOND AND error_kind IS NULL AND acked_at IS NOT NULL) AS late_ack
  FROM j GROUP BY ALL
)
SELECT send_id, lane, batch_no, attempt,
       CASE WHEN last_offset IS NULL THEN 'acked' WHEN first_at IS NULL THEN 'timeout'
            WHEN prio = 2 THEN 'acked' WHEN prio = 0 THEN 'rejected' ELSE 'transient' END AS status,
       coalesce(last_offset IS NOT NULL AND first_at IS NULL AND late_ack, false) AS late,
       CASE WHEN last_offset IS NOT NULL THEN first_at END AS first_report_at
FROM d
"""

ORPHAN_ACKS_SQL = """
SELECT ack_id, send_id, acked_at, error_kind, error FROM ack_log a
WHERE NOT EXISTS (SELECT 1 FROM send_log s WHERE s.send_id = a.send_id)
"""

FAILED_SENDS_BY_ERROR_SQL = """
SELECT a.error_kind, regexp_replace(a.error, '[0-9]+', '#', 'g') AS pattern, count(*) AS n_errors,
       count(DISTINCT a.send_id) AS n_sends, min(a.acked_at) AS first_at, max(a.acked_at) AS last_at
FROM ack_log a WHERE a.error_kind IS NOT NULL AND a.send_id IN (SELECT send_id FROM send_log)
GROUP BY ALL
"""

OPEN_ERROR_PER_LANE_SQL = """
WITH j AS (SELECT a.*, s.lane FROM ack_log a JOIN send_log s USING (send_id)),
last_error AS (
  SELECT lane, arg_max(ack_id, (acked_at, ack_id)) AS ack_id FROM j WHERE error_kind IS NOT NULL GROUP BY lane
)
SELECT j.lane, j.ack_id, j.error_kind, j.error, j.acked_at AS reported_at
FROM last_error e JOIN j USING (ack_id)
WHERE NOT EXISTS (SELECT 1 FROM j c WHERE c.lane = j.lane AND c.error_kind IS NULL AND c.acked_at > j.acked_at)
"""

RESEND_OUTCOMES_SQL = """
WITH r AS (""" + RECONCILE_ACKS_SQL + """)
SELECT lane, batch_no, count(*) AS n_sends,
       arg_min(status, (attempt, send_id)) AS first_status,
       arg_max(status, (attempt, send_id)) AS final_status,
       bool_or(late) AS any_late
FROM r GROUP BY lane, batch_no HAVING count(*) > 1
"""

ACK_LATENCY_PERCENTILES_SQL = """
WITH r AS (""" + RECONCILE_ACKS_SQL + """),
l AS (
  SELECT r.lane, (epoch_us(r.first_report_at) - epoch_us(s.sent_at)) / 1000.0 AS latency_ms
  FROM r JOIN send_log s USING (send_id)
  WHERE r.status = 'acked' AND r.first_report_at IS NOT NULL
), o AS (
  SELECT lane, latency_ms, row_number() OVER (PARTITION BY lane ORDER BY latency_ms) AS pos,
         count(*) OVER (PARTITION BY lane) AS n
  FROM l
)
SELECT lane, max(n) AS n_sends,
       max(latency_ms) FILTER (WHERE pos = greatest(ceil(0.5 * n), 1)) AS p50_ms,
       max(latency_ms) FILTER (WHERE pos = greatest(ceil(0.95 * n), 1)) AS p95_ms,
       max(latency_ms) AS max_ms
FROM o GROUP BY lane
"""
