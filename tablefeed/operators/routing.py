"""Give every message exactly one route (success, failure, retry) and a reason.

Per-record mode (the default) is a pure projection: a message's fate
depends on nothing but itself, so it needs no shuffle and runs unchanged
on a stream. ``atomic="batch"`` reproduces the all-or-nothing fate of a
sink that rejects a whole send when one record is bad: one shuffle on the
batch key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.config import BATCH_SIZE, MAX_BYTES, AckStatus, Reason, Route
from tablefeed.functions.text import decode_utf8, oversized
from tablefeed.operators.schema_check import SchemaRules, judge
from tablefeed.operators.screen import screen_reason_of
from tablefeed.sources.tables import TargetSchema


PARSE_PARTITIONS = "spark.tablefeed.parsePartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal a batch DataFrame out to ``spark.tablefeed.parsePartitions`` tasks, if that is set.

    Parsing JSON is CPU-bound, and a file with a single row group is parsed by
    one task while the other cores idle. The setting helps such inputs, at the
    price of shuffling the messages. It is off by default: tables of many files
    have splits enough.
    """
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df if df.isStreaming or not partitions else df.repartition(int(partitions))


def classify(
    msgs: DataFrame,
    target: TargetSchema,
    max_bytes: int = MAX_BYTES,
    allow_unknown: bool = False,
    required: list[str] | None = None,
    typed: bool = True,
) -> DataFrame:
    """Screen and schema-check messages in one pass.

    Adds ``reason`` and, with ``typed``, the target columns (null unless the
    reason is ``ok``). An oversized message is never decoded, and each
    survivor's text is decoded and parsed exactly once.
    """
    rules = SchemaRules(target, allow_unknown, required)
    body = F.when(~oversized("size", max_bytes), decode_utf8("content"))
    # One projection: generated code evaluates the shared decode once.
    screen = screen_reason_of(F.col("size"), body, max_bytes)
    screened = spread(msgs).select("*", body.alias("_body"), screen.alias("_screen"))
    return judge(screened, rules, "_screen", "_body", typed).drop("_body", "_screen")


def with_batch_no(msgs: DataFrame, position: str = "lane_offset", batch_size: int = BATCH_SIZE) -> DataFrame:
    """``batch_no = position div batch_size`` for sources with dense positions."""
    return msgs.withColumn("batch_no", F.expr(f"`{position}` div {int(batch_size)}"))


def tainted_batches(classified: DataFrame, batch_key: tuple[str, ...] = ("lane", "batch_no")) -> DataFrame:
    """The keys of batches in which a survivor has a schema reason; only reasons and keys are shuffled."""
    return classified.where(F.col("reason").isin(*Reason.SCHEMA)).select(*batch_key).distinct()


def route_outcomes(
    classified: DataFrame,
    atomic: str = "record",
    batch_key: tuple[str, ...] = ("lane", "batch_no"),
    tainted: DataFrame | None = None,
) -> DataFrame:
    """Add ``route`` from ``reason``; in atomic mode a bad record fails its batch.

    Per record: ``ok`` is success, anything else failure. Atomic: when any
    survivor of a batch has a schema reason, every survivor of that batch is
    a failure; the culprits keep their reason and the others get
    ``batch_rejected``. Screening rejects always keep their own reason.

    The tainted batches are joined back on the batch key, so a batch that
    holds a great many repeated deliveries is split across tasks by the
    adaptive skew-join handling instead of landing in one window partition.
    Pass them as ``tainted`` where they were written before: Spark then knows
    their size, and a small set is broadcast instead of shuffling the messages.
    """
    if atomic == "record":
        out = classified
    elif atomic == "batch":
        key = list(batch_key)
        if tainted is None:
            tainted = tainted_batches(classified, batch_key)
        tainted = tainted.select(*[F.col(c).alias(f"_b_{c}") for c in key], F.lit(True).alias("_tainted"))
        on = [classified[c].eqNullSafe(tainted[f"_b_{c}"]) for c in key]
        joined = classified.join(tainted, on, "left")
        reason = F.when((F.col("reason") == Reason.OK) & F.col("_tainted"), F.lit(Reason.BATCH_REJECTED)).otherwise(
            F.col("reason")
        )
        out = joined.withColumn("reason", reason).drop("_tainted", *[f"_b_{c}" for c in key])
    else:
        raise ValueError("atomic must be 'record' or 'batch'")
    route = F.when(F.col("reason") == Reason.OK, F.lit(Route.SUCCESS)).otherwise(F.lit(Route.FAILURE))
    return out.withColumn("route", route)


def route_by_status(screened: DataFrame, batch_status: DataFrame, batch_key: tuple[str, ...] = ("lane", "batch_no"), carry: tuple[str, ...] = ()) -> DataFrame:
    """Route screened messages by their batch's send status.

    ``batch_status`` has the batch key, ``status`` (acked, rejected,
    transient, timeout) and ``late``; it is one row per batch, an aggregate
    of the send log. A batch with survivors but no status was never sent:
    all its messages, rejects included, are ``retry``/``unavailable``.
    Otherwise rejects fail with their screening reason and survivors
    follow the status. ``landed_late`` marks survivors of a timed-out batch
    whose confirmation came after the bound.

    Whether a batch has survivors is a partial aggregate per batch; the
    per-batch facts are joined to the messages once. Columns of
    ``batch_status`` named in ``carry`` come along.
    """
    key = list(batch_key)
    per_batch = screened.groupBy(*key).agg(F.max((F.col("reason") == Reason.OK).cast("int")).alias("_has_survivor"))
    facts = per_batch.join(batch_status.select(*key, "status", "late", *carry), key, "left")
    facts = facts.select(*[F.col(c).alias(f"_b_{c}") for c in key], "_has_survivor", "status", "late", *carry)
    on = [screened[c].eqNullSafe(facts[f"_b_{c}"]) for c in key]
    j = screened.join(facts, on, "left").drop(*[f"_b_{c}" for c in key])
    survivor = F.col("reason") == Reason.OK
    unsent = F.col("status").isNull() & (F.col("_has_survivor") == 1)
    status = F.col("status")
    route = (
        F.when(unsent, F.lit(Route.RETRY))
        .when(~survivor, F.lit(Route.FAILURE))
        .when(status == AckStatus.ACKED, F.lit(Route.SUCCESS))
        .when(status == AckStatus.REJECTED, F.lit(Route.FAILURE))
        .otherwise(F.lit(Route.RETRY))
    )
    reason = (
        F.when(unsent, F.lit(Reason.UNAVAILABLE))
        .when(~survivor, F.col("reason"))
        .when(status == AckStatus.ACKED, F.lit(Reason.OK))
        .when(status == AckStatus.REJECTED, F.lit(Reason.BATCH_REJECTED))
        .when(status == AckStatus.TRANSIENT, F.lit(Reason.TRANSIENT))
        .otherwise(F.lit(Reason.ACK_TIMEOUT))
    )
    landed_late = F.coalesce(survivor & (status == AckStatus.TIMEOUT) & F.col("late") & ~unsent, F.lit(False))
    return (
        j.withColumn("route", route)
        .withColumn("landed_late", landed_late)
        .withColumn("reason", reason)
        .drop("status", "late", "_has_survivor")
    )
