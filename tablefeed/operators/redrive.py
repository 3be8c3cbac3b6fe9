"""Feed retry messages back: one per record, attempt raised, duplicates held out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUEUED = "requeued"
ALREADY_COMMITTED = "already_committed"
RETRIES_EXHAUSTED = "retries_exhausted"


def latest_attempts(backlog: DataFrame) -> DataFrame:
    """One row per ``record_id``: its row with the highest attempt.

    Rows with the highest attempt are identical, so any of them will do;
    exact repeats collapse. A map-side partial aggregate keeps the shuffle
    to one row per record and task.
    """
    cols = [c for c in backlog.columns if c != "record_id"]
    latest = backlog.groupBy("record_id").agg(F.max_by(F.struct(*cols), F.col("attempt")).alias("_r"))
    return latest.select("record_id", "_r.*")


def redrive(backlog: DataFrame, committed: DataFrame | None = None, max_attempts: int | None = None) -> DataFrame:
    """Decide each retry record's next step.

    ``outcome`` is ``already_committed`` when the record already landed in
    the target (feeding it again would duplicate it), else
    ``retries_exhausted`` when ``next_attempt`` passes ``max_attempts``,
    else ``requeued``. Both checks are opt-in.
    """
    latest = latest_attempts(backlog).withColumn("next_attempt", (F.col("attempt") + 1).cast("int"))
    outcome = F.lit(REQUEUED)
    if max_attempts is not None:
        outcome = F.when(F.col("next_attempt") > max_attempts, F.lit(RETRIES_EXHAUSTED)).otherwise(outcome)
    if committed is not None:
        landed = committed.select("record_id").distinct().withColumn("_landed", F.lit(True))
        latest = latest.join(landed, "record_id", "left")
        outcome = F.when(F.col("_landed"), F.lit(ALREADY_COMMITTED)).otherwise(outcome)
        return latest.withColumn("outcome", outcome).drop("_landed")
    return latest.withColumn("outcome", outcome)
