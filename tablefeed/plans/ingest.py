"""One ingest epoch: classify, stage, append, dead-letter, retry, ledger.

The same function serves a batch run (one epoch) and every micro-batch of a
stream (``foreachBatch``). Order of work, chosen so a crash at any point is
repaired by running the epoch again:

1. Read the target's schema from the catalog (a missing table stops here).
2. Classify every message in one projection and stage the result under the
   run's folder: this parses each body once and cuts the lineage, so the
   outputs below read compact columns instead of re-parsing.
3. Replace the epoch's partition of the target with the accepted rows.
4. Replace the epoch's partitions of the dead-letter and retry tables.
5. Write the epoch's ledger rows last.

Each write names its pipeline and epoch, so a replayed epoch overwrites its
own earlier rows and nothing else. Only a target without these partitions is
appended to.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.config import MAX_BYTES, Reason, Route
from tablefeed.operators.ledger import commit_ledger
from tablefeed.operators.routing import classify, route_outcomes, tainted_batches
from tablefeed.sinks.tables import (
    EPOCH,
    PIPELINE,
    RUN_KEYS,
    create_table,
    is_retriable,
    overwrite_partition,
    partition_clause,
    read_target_schema,
    write_epoch,
)
from tablefeed.sources.tables import TargetSchema
from tablefeed.workspace import Workspace

ROW = "row"


@dataclass(frozen=True)
class IngestTables:
    """Where one ingest pipeline writes.

    ``target`` must exist before the first run, with or without the partitions
    ``pipeline_id, epoch``. ``pipeline_id`` names this stream or batch run among
    all that write to the same tables: runs with different ids never replace
    each other's rows. The dead-letter, retry and
    ledger tables are created on first use with the columns of what is
    written; ``staging`` is a folder holding each epoch's classification.
    """

    target: str
    dead_letters: str
    retries: str
    ledger: str
    staging: str
    pipeline_id: str

    @classmethod
    def in_workspace(cls, ws: Workspace, prefix: str = "") -> "IngestTables":
        return cls(
            target=ws.table("security_events"),
            dead_letters=ws.table(f"{prefix}dead_letters"),
            retries=ws.table(f"{prefix}retries"),
            ledger=ws.table(f"{prefix}ledger"),
            staging=ws.path(f"{prefix}staging"),
            pipeline_id=ws.run_id,
        )


def _ensure(spark: SparkSession, table: str, df: DataFrame, location: str) -> None:
    if not spark.catalog.tableExists(table.replace("`", "")):
        create_table(spark, table, df.drop(*RUN_KEYS).schema, location, RUN_KEYS)


def _location(tables: IngestTables, name: str) -> str:
    return f"{tables.staging.rsplit('/', 1)[0]}/{name}"


def ensure_outputs(spark: SparkSession, tables: IngestTables, **outputs: DataFrame) -> None:
    """Create the named output tables that do not exist yet, each with the columns of what is written to it."""
    for name, df in outputs.items():
        _ensure(spark, getattr(tables, name), df, _location(tables, name))


def _has_partition(spark: SparkSession, table: str, epoch: int, pipeline: str) -> bool:
    """Whether the catalog lists the pipeline's ``epoch`` in ``table`` (no Spark job)."""
    try:
        return bool(spark.sql(f"SHOW PARTITIONS {table} {partition_clause(list(RUN_KEYS), epoch, pipeline)}").collect())
    except Exception:
        return True


def classify_epoch(
    msgs: DataFrame,
    target: TargetSchema,
    max_bytes: int = MAX_BYTES,
    atomic: str = "record",
    allow_unknown: bool = False,
    required: list[str] | None = None,
) -> DataFrame:
    """Route every message and pack its typed target row into ``row``."""
    classified = classify(msgs, target, max_bytes, allow_unknown, required, typed=True)
    cols = target.columns
    packed = classified.select(
        *[c for c in classified.columns if c not in cols],
        F.struct(*[F.col(c) for c in cols]).alias(ROW),
    )
    return route_outcomes(packed, atomic=atomic)


def ingest_epoch(
    msgs: DataFrame,
    tables: IngestTables,
    epoch: int,
    *,
    max_bytes: int = MAX_BYTES,
    atomic: str = "record",
    allow_unknown: bool = False,
    required: list[str] | None = None,
    position: str = "lane_offset",
    batch_key: tuple[str, ...] = ("lane", "batch_no"),
    on_step: Callable[[str, int], None] | None = None,
    upstream_rejects: DataFrame | None = None,
) -> DataFrame:
    """Ingest one epoch of messages and return every message's route.

    ``msgs`` has ``record_id``, ``content``, ``size``, the batch key and the
    ``position`` column; other columns (attributes, arrival time, ...) are
    carried into the dead letters untouched. The result is read back from
    the staged classification: the message columns without ``content``,
    plus ``reason`` and ``route``.

    ``upstream_rejects`` holds messages an earlier step already rejected
    (with their ``reason``, such as unparsed lines or exhausted retries):
    they are routed to failure and dead-lettered with the rest.

    ``on_step(step, epoch)`` is called after each write (``"target"``,
    ``"dead_letters"``, ``"retries"``, ``"ledger"``); recovery drills use it
    to stop a run midway.
    """
    spark = msgs.sparkSession
    target = read_target_schema(spark, tables.target)
    routed = classify_epoch(msgs, target, max_bytes, "record", allow_unknown, required)
    if upstream_rejects is not None:
        rejects = upstream_rejects.withColumn("route", F.lit(Route.FAILURE))
        routed = routed.unionByName(rejects, allowMissingColumns=True)

    # Stage: accepted rows keep their typed row, rejects keep their bytes
    # (in atomic mode every row keeps them: a batch may still fail).
    accepted = F.col("route") == Route.SUCCESS
    keep_bytes = F.lit(True) if atomic == "batch" else ~accepted
    staged_cols = [
        F.when(keep_bytes, F.col("content")).alias("content") if c == "content" else F.col(c)
        for c in routed.columns
        if c != ROW
    ]
    pipeline = tables.pipeline_id
    stage_path = f"{tables.staging}/{PIPELINE}={pipeline}/{EPOCH}={int(epoch)}"
    routed.select(*staged_cols, F.when(accepted, F.col(ROW)).alias(ROW)).write.mode("overwrite").parquet(stage_path)
    staged = spark.read.parquet(stage_path)
    if atomic == "batch":
        # The batch fate reads only the staged reasons, never parses again. It is
        # decided once, for all outputs.
        tainted_path = f"{tables.staging}-tainted/{PIPELINE}={pipeline}/{EPOCH}={int(epoch)}"
        tainted_batches(staged, batch_key).write.mode("overwrite").parquet(tainted_path)
        tainted = spark.read.parquet(tainted_path)
        staged = route_outcomes(staged.drop("route"), atomic="batch", batch_key=batch_key, tainted=tainted)
        staged = staged.withColumn(ROW, F.when(F.col("route") == Route.SUCCESS, F.col(ROW)))

    message_cols = [c for c in staged.columns if c not in (ROW, "route", "reason")]
    failures = staged.where(F.col("route") == Route.FAILURE).select(*message_cols, "reason")
    ensure_outputs(spark, tables, dead_letters=failures)

    # The target and the dead letters are independent outputs: write both at
    # once. A failed target write either stops the job or, when a retry can
    # fix it, sends the survivors to retry.
    write_failed = False
    with ThreadPoolExecutor(max_workers=2) as pool:
        target_job = pool.submit(write_epoch, staged.where(accepted).select(f"{ROW}.*"), tables.target, epoch, pipeline)
        dead_job = pool.submit(overwrite_partition, failures, tables.dead_letters, epoch, pipeline)
        try:
            target_job.result()
        except Exception as e:
            if not is_retriable(e):
                raise
            write_failed = True
        dead_job.result()
    if on_step:
        on_step("target", epoch)
        on_step("dead_letters", epoch)

    if write_failed:
        # The accepted rows go to retry with their original bytes: staged in
        # atomic mode, else taken again from the source (classification is
        # deterministic).
        source = staged.drop(ROW) if atomic == "batch" else routed
        retry = source.where(accepted).select(
            *message_cols, F.lit(Reason.TRANSIENT).alias("reason"), F.lit(Route.RETRY).alias("route")
        )
        final = staged.where(~accepted).drop(ROW).unionByName(retry.withColumn("content", F.lit(None).cast("binary")))
    else:
        retry = staged.where(F.lit(False)).select(*message_cols, "reason", "route")
        final = staged.drop(ROW)

    # attempt counts the attempts made so far, this one included.
    if "attempt" in message_cols:
        retries = retry.withColumn("attempt", F.greatest(F.col("attempt"), F.lit(1))).select(*message_cols, "reason")
    else:
        retries = retry.select(*message_cols, "reason", F.lit(1).alias("attempt"))
    ensure_outputs(spark, tables, retries=retries)
    if write_failed or _has_partition(spark, tables.retries, epoch, pipeline):
        # Written, or emptied when an earlier run of this epoch left retries.
        overwrite_partition(retries, tables.retries, epoch, pipeline)
    if on_step:
        on_step("retries", epoch)

    ledger = commit_ledger(final, batch_key=batch_key, position=position)
    ensure_outputs(spark, tables, ledger=ledger)
    overwrite_partition(ledger, tables.ledger, epoch, pipeline)
    if on_step:
        on_step("ledger", epoch)
    return final.drop("content")


def final_routes(spark: SparkSession, tables: IngestTables, epoch: int | None = None) -> DataFrame:
    """Every message of all epochs ingested so far, or of one, with the route it took in the end.

    Messages are staged before the target is written. Where that write failed,
    the accepted messages of the epoch went to retry instead. Holds for
    per-record routing; has the columns of the staged messages, ``pipeline_id``
    and ``epoch``.
    """
    one = "" if epoch is None else f"/{PIPELINE}={tables.pipeline_id}/{EPOCH}={int(epoch)}"
    staged = spark.read.option("basePath", tables.staging).parquet(tables.staging + one)
    failed = spark.table(tables.retries).where(F.col("reason") == Reason.TRANSIENT)
    failed = failed.select(*RUN_KEYS).distinct().withColumn("_failed", F.lit(True))
    retried = (F.col("route") == Route.SUCCESS) & F.coalesce("_failed", F.lit(False))
    return (
        staged.join(failed, list(RUN_KEYS), "left")
        .withColumns(
            {
                "reason": F.when(retried, Reason.TRANSIENT).otherwise(F.col("reason")),
                "route": F.when(retried, Route.RETRY).otherwise(F.col("route")),
            }
        )
        .drop("_failed")
    )
