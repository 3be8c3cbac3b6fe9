"""Jobs over the retry backlog and the ids the target already holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.config import ACK_TIMEOUT_SECONDS, Reason
from tablefeed.operators import redrive as rd
from tablefeed.operators.routing import classify, with_batch_no
from tablefeed.plans import inputs
from tablefeed.plans.ingest import IngestTables, ingest_epoch
from tablefeed.sinks.tables import RUN_KEYS, create_table, create_target_table, write_epoch
from tablefeed.sources.tables import read_table
from tablefeed.workspace import Workspace

MAX_ATTEMPTS = 5
# States of a record that is fed back, besides the outcomes of a re-drive.
OPEN, LANDED, FAILED = "open", "landed", "failed"


def redrive(spark: SparkSession, folder: str, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """One row per retry record: next attempt and whether it is requeued."""
    backlog = read_table(spark, folder, "retry_backlog")
    committed = read_table(spark, folder, "committed_records")
    out = rd.redrive(backlog, committed, max_attempts)
    return out.select("record_id", "next_attempt", "outcome", "size", "content")


def retry_backlog_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Backlog size and age per reason and current attempt."""
    backlog = read_table(spark, folder, "retry_backlog").select("record_id", "attempt", "reason", "routed_at", "size")
    latest = rd.latest_attempts(backlog)
    return latest.groupBy("reason", "attempt").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.coalesce(F.sum(F.coalesce(F.col("size"), F.lit(0))), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.min("routed_at").alias("oldest_routed_at"),
    )


def committed_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Message ids that landed in the target more than once."""
    c = read_table(spark, folder, "committed_records")
    out = c.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("n_landings"),
        F.count_distinct("epoch").alias("n_epochs"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return out.where(F.col("n_landings") > 1)


def ingest_with_redrive(spark: SparkSession, folder: str, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """New feed messages and re-driven retries in one ingest, with attempts.

    Records already in the target are skipped; exhausted ones fail with
    ``retries_exhausted``. Re-driven records keep their earlier lane and
    position, and their batches are told apart by ``attempt``.
    """
    ws = Workspace(spark, "ingest_with_redrive")
    tables = IngestTables.in_workspace(ws)
    create_target_table(spark, tables.target, inputs.target(spark, folder), ws.path("security_events"))
    cols = ["record_id", "attempt", "lane", "lane_offset", "batch_no", "content", "size"]
    feed = with_batch_no(inputs.feed(spark, folder, keep=["lane", "lane_offset"]), "lane_offset")
    feed = feed.withColumn("attempt", F.lit(0)).select(*cols)
    decided = rd.redrive(read_table(spark, folder, "retry_backlog"), read_table(spark, folder, "committed_records"), max_attempts)
    decided = with_batch_no(decided.withColumn("lane_offset", F.col("source_offset")), "lane_offset")
    decided = decided.withColumn("attempt", F.col("next_attempt"))
    requeued = decided.where(F.col("outcome") == rd.REQUEUED).select(*cols)
    exhausted = decided.where(F.col("outcome") == rd.RETRIES_EXHAUSTED).select(
        *cols, F.lit(Reason.RETRIES_EXHAUSTED).alias("reason")
    )
    routed = ingest_epoch(
        feed.unionByName(requeued), tables, 0, upstream_rejects=exhausted, batch_key=("attempt", "lane", "batch_no")
    )
    return routed.select("record_id", F.col("attempt").cast("int"), "route", "reason")


def sink_answers(sends: DataFrame, timeout_seconds: int = ACK_TIMEOUT_SECONDS) -> DataFrame:
    """``record_id, attempt, state, reason``: what each logged send of a single message came to.

    An answer counts until ``timeout_seconds`` after the send. Later, or
    without one, the message stays ``open`` for a retry, except that a late
    confirmation shows it to be in the target already. Repeated rows count once.
    """
    in_time = F.coalesce(F.col("answered_at") <= F.col("sent_at") + F.make_dt_interval(secs=F.lit(timeout_seconds)), F.lit(False))
    confirmed = F.col("error_kind").isNull() & F.col("answered_at").isNotNull()
    rejected = F.col("error_kind") == "non_retriable"
    state = (
        F.when(in_time & confirmed, LANDED)
        .when(in_time & rejected, FAILED)
        .when(confirmed, rd.ALREADY_COMMITTED)
        .otherwise(OPEN)
    )
    reason = (
        F.when(~in_time, Reason.ACK_TIMEOUT)
        .when(confirmed, Reason.OK)
        .when(rejected, Reason.BATCH_REJECTED)
        .otherwise(Reason.TRANSIENT)
    )
    return sends.select("record_id", "attempt", state.alias("state"), reason.alias("reason")).distinct()


def redrive_until_settled(spark: SparkSession, folder: str, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Feed retry messages back, round after round, until each one settles.

    Records that already landed or have used up their attempts are settled at
    once. Every round then tries each open record at its next attempt: a body
    that fails the ingest's checks fails for good, and the sink's answer in
    ``redrive_sends`` decides on the others. A record that is to be retried
    after ``max_attempts`` is exhausted.

    Landed records are appended to the target. Failed and exhausted ones go to
    the dead letters with their bytes. Returns one row per record: ``record_id,
    state, reason, last_attempt, rounds``.

    Bodies are checked once, before the first round; the rounds only carry ids.
    """
    ws = Workspace(spark, "redrive_until_settled")
    target = inputs.target(spark, folder)

    def staged(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(ws.path(name))
        return spark.read.schema(df.schema).parquet(ws.path(name))

    backlog, committed = read_table(spark, folder, "retry_backlog"), read_table(spark, folder, "committed_records")
    decided = rd.redrive(backlog, committed, max_attempts).withColumnRenamed("reason", "backlog_reason")
    columns = ["record_id", "attempt", "next_attempt", "outcome", "backlog_reason", "size", "content"]
    records = staged(classify(decided.select(*columns), target), "records")
    answers = staged(sink_answers(read_table(spark, folder, "redrive_sends")), "answers")

    held_out = records.where(F.col("outcome") != rd.REQUEUED)
    settled = held_out.select(
        "record_id", F.col("outcome").alias("state"), F.col("backlog_reason").alias("reason"), "attempt", F.lit(0).alias("rounds")
    )
    waiting = records.where(F.col("outcome") == rd.REQUEUED).select(
        "record_id", F.col("next_attempt").alias("attempt"), F.col("reason").alias("checked")
    )
    rounds = 0
    while not waiting.isEmpty():
        rounds += 1
        passed = F.col("checked") == Reason.OK
        answered = F.coalesce("state", F.lit(OPEN))
        exhausted = (answered == OPEN) & (F.col("attempt") >= max_attempts)
        tried = waiting.join(answers, ["record_id", "attempt"], "left").select(
            "record_id",
            F.when(~passed, FAILED).when(exhausted, rd.RETRIES_EXHAUSTED).otherwise(answered).alias("state"),
            F.when(~passed, F.col("checked")).otherwise(F.coalesce("reason", F.lit(Reason.ACK_TIMEOUT))).alias("reason"),
            "attempt",
            F.lit(rounds).alias("rounds"),
        )
        tried = staged(tried, f"round_{rounds}")
        settled = settled.unionByName(tried.where(F.col("state") != OPEN))
        waiting = tried.where(F.col("state") == OPEN).select(
            "record_id", (F.col("attempt") + 1).alias("attempt"), F.lit(Reason.OK).alias("checked")
        )

    settled = staged(settled.withColumn("attempt", F.col("attempt").cast("int")), "settled")
    events = create_target_table(spark, ws.table("security_events"), target, ws.path("security_events"))
    landed = records.join(settled.where(F.col("state") == LANDED), "record_id", "left_semi")
    write_epoch(landed.select(*target.columns), events, 0, ws.run_id)
    lost = settled.where(F.col("state").isin(FAILED, rd.RETRIES_EXHAUSTED)).select("record_id", "state", "reason", "attempt")
    letters = records.select("record_id", "size", "content").join(lost, "record_id")
    dead_letters = create_table(spark, ws.table("dead_letters"), letters.schema, ws.path("dead_letters"), RUN_KEYS)
    write_epoch(letters, dead_letters, 0, ws.run_id)
    return settled.select("record_id", "state", "reason", F.col("attempt").alias("last_attempt"), "rounds")


# DuckDB SQL stating what some of these jobs return, over the tables as views.
COMMITTED_DUPLICATES_SQL = """
SELECT record_id, count(*) AS n_landings, count(DISTINCT epoch) AS n_epochs,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM committed_records GROUP BY record_id HAVING count(*) > 1
"""

RETRY_BACKLOG_SUMMARY_SQL = """
WITH latest AS (
  SELECT r.* FROM (
    SELECT arg_max({'reason': reason, 'attempt': attempt, 'routed_at': routed_at, 'size': size}, attempt) AS r
    FROM retry_backlog GROUP BY record_id
  )
)
SELECT reason, attempt, count(*) AS n_records, coalesce(sum(coalesce(size, 0)), 0) AS n_bytes,
       min(routed_at) AS oldest_routed_at
FROM latest GROUP BY ALL
"""

REDRIVE_SQL = """
WITH latest AS (
  SELECT record_id, r.* FROM (
    SELECT record_id, arg_max({'attempt': attempt, 'size': size, 'content': content}, attempt) AS r
    FROM retry_backlog GROUP BY record_id
  )
)
SELECT record_id, CAST(attempt + 1 AS INTEGER) AS next_attempt,
       CASE WHEN record_id IN (SELECT record_id FROM committed_records) THEN 'already_committed'
            WHEN attempt + 1 > 5 THEN 'retries_exhausted' ELSE 'requeued' END AS outcome,
       size, content
FROM latest
"""
