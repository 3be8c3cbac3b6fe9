"""The commit ledger and the ingest report: what was committed, rejected, retried."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.config import Route

COMMITTED = "committed"


def commit_ledger(
    routed: DataFrame,
    batch_key: tuple[str, ...] = ("lane", "batch_no"),
    position: str = "lane_offset",
) -> DataFrame:
    """One row per batch holding at least one ``success`` message.

    ``n_sent`` counts its success rows (repeats counted), ``n_bytes`` sums
    their size and ``last_seq`` is their largest position. The aggregate is
    computed map-side first, so only one small row per batch and task is
    shuffled.
    """
    ok = routed.where(F.col("route") == Route.SUCCESS)
    return ok.groupBy(*batch_key).agg(
        F.count(F.lit(1)).alias("n_sent"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.max(position).cast("bigint").alias("last_seq"),
        F.lit(COMMITTED).alias("status"),
    )


def ingest_report(routed: DataFrame) -> DataFrame:
    """Messages and bytes per ``(route, reason)``; a null size counts as 0.

    A partial aggregate: one small row per pair and task is shuffled.
    """
    return routed.groupBy("route", "reason").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.coalesce(F.sum(F.coalesce(F.col("size"), F.lit(0))), F.lit(0)).cast("bigint").alias("n_bytes"),
    )
