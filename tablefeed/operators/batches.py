"""Number messages within their lane and cut them into batches of N.

A plain ``row_number()`` over a lane sends the whole lane to one task. Here
the rows are range-partitioned by ``(lane, order)`` instead, so a hot lane
spreads over many tasks; each task numbers its own rows, and a small table
of per-partition counts (one row per partition and lane) gives every
partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablefeed.config import BATCH_SIZE
from tablefeed.workspace import checkpoint_root

# Offsets of monotonically_increasing_id(): the partition id sits above bit 33.
_PARTITION_SHIFT = 33


def dense_positions(
    df: DataFrame,
    order_by: list[str],
    lane: str | list[str] | None = None,
    out: str = "seq",
) -> DataFrame:
    """Add ``out``: the 0-based position of each row in its group's order.

    ``lane`` names the grouping column(s); without it the whole input is one
    group. ``order_by`` must make the order total within a group for the
    result to be deterministic (ties get consecutive positions in an
    arbitrary order). The sorted rows are checkpointed to the shared
    checkpoint folder so that partition ids stay fixed between the counting
    pass and the numbering pass, and a lost executor recomputes nothing.
    """
    checkpoint_root(df.sparkSession)
    lane_cols = [lane] if isinstance(lane, str) else list(lane or [])
    sort_cols = [*lane_cols, *order_by]
    sorted_ = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    tagged = sorted_.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _PARTITION_SHIFT)
    )
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid", *lane_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    # One row per (partition, group) that holds rows: bounded by partitions x groups, not by rows.
    w = Window.partitionBy(*lane_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_start", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    starts = starts.select("_pid", *[F.col(c).alias(f"_g_{c}") for c in lane_cols], "_start", "_first")
    cond = [tagged["_pid"] == starts["_pid"]] + [tagged[c].eqNullSafe(starts[f"_g_{c}"]) for c in lane_cols]
    numbered = tagged.join(starts, cond).drop(starts["_pid"])
    return numbered.withColumn(out, F.col("_start") + F.col("_local") - F.col("_first")).drop(
        "_pid", "_local", "_start", "_first", *[f"_g_{c}" for c in lane_cols]
    )


def assign_batches(
    msgs: DataFrame,
    batch_size: int = BATCH_SIZE,
    order_by: list[str] | None = None,
    lane: str | None = None,
) -> DataFrame:
    """Add ``lane``, ``seq`` and ``batch_no = seq div batch_size``.

    Batching happens before screening, so rejects use up slots. Every batch
    but a lane's last holds exactly ``batch_size`` messages; a short last
    batch is kept. Without ``lane`` everything is lane 0.
    """
    if batch_size <= 0:
        raise ValueError("batch_size must be a positive integer")
    order_by = order_by or ["record_id"]
    if lane is None:
        msgs = msgs.withColumn("lane", F.lit(0))
    elif lane != "lane":
        msgs = msgs.withColumn("lane", F.col(lane))
    numbered = dense_positions(msgs, order_by, lane="lane")
    return numbered.withColumn("batch_no", F.expr(f"seq div {int(batch_size)}"))
