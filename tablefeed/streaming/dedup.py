"""Keep the first delivery of each message id on a stream.

Each micro-batch first keeps, per id, its earliest delivery in the batch
(a map-side partial aggregate), then drops ids already emitted within the
de-duplication window before the batch's earliest arrival, reading them
back from the output table itself (an insert-only merge). The output is
partitioned by epoch and each micro-batch replaces its own partition, so a
replay after a crash neither loses nor repeats rows. With input that
arrives in event-time order across micro-batches (Kafka partitions, or a
landing folder taken oldest first), the row kept for an id is its earliest
delivery; deliveries more than the window after it may appear again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablefeed.sinks.tables import create_table, overwrite_partition


def first_deliveries(batch: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """Per ``key``, the row that comes first by ``order`` (ties by the next column)."""
    row = F.struct(*[F.col(c) for c in columns if c != key])
    first = batch.groupBy(key).agg(F.min_by(row, F.struct(*[F.col(c) for c in order])).alias("_r"))
    return first.select(key, "_r.*")


def dedup_stream(
    stream: DataFrame,
    table: str,
    location: str,
    checkpoint: str,
    key: str,
    order: list[str],
    event_time: str,
    window_minutes: int,
    columns: list[str],
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that appends each id's first delivery to ``table``."""
    spark = stream.sparkSession
    schema = stream.select(*columns).schema
    create_table(spark, table, schema, location)

    def run(batch: DataFrame, epoch: int) -> None:
        firsts = first_deliveries(batch.select(*columns), key, order, columns)
        earliest = firsts.agg(F.min(event_time)).first()[0]
        if earliest is None:
            overwrite_partition(firsts, table, epoch)
            return
        horizon = F.lit(earliest) - F.make_dt_interval(mins=F.lit(window_minutes))
        seen = spark.table(table).where((F.col("epoch") < epoch) & (F.col(event_time) >= horizon)).select(key)
        # Stage the new rows: a table cannot be overwritten by a query reading it.
        staged = f"{location}_staging/epoch={int(epoch)}"
        firsts.join(seen, key, "left_anti").write.mode("overwrite").parquet(staged)
        overwrite_partition(spark.read.parquet(staged), table, epoch)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
