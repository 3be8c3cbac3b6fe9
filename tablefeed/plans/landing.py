"""Ingest a folder in which message files land, each file once.

A run lists the folder and takes the files that no earlier run took. Listing
gives empty files too, which Spark's file sources skip. The bytes of a file are
read only if it is new and not too large. The table of files taken is written
last, under the run's epoch, so a run that was cut off is done again as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.config import MAX_BYTES
from tablefeed.plans.ingest import IngestTables, final_routes, ingest_epoch
from tablefeed.sinks.tables import EPOCH, PIPELINE, RUN_KEYS, create_table, overwrite_partition
from tablefeed.sources.messages import files_as_messages
from tablefeed.streaming.ingest_stream import ingest_stream, stream_tables
from tablefeed.streaming.sources import message_file_stream

MOST_FILES = 10_000


# What Spark counts for opening a file when it packs files into tasks. Its default of
# 4 MB gives a task no more than 32 files, which is far too few of one message each.
OPEN_COST = ("spark.sql.files.openCostInBytes", 64 << 10)


@contextmanager
def small_files(spark: SparkSession) -> Iterator[None]:
    """Let a task read some thousand small files instead of 32."""
    name, cost = OPEN_COST
    before = spark.conf.get(name, None)
    spark.conf.set(name, cost)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)


def _plain(path: str) -> Column:
    """A scan writes file:/x where the listing writes file:///x."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, modificationTime, length`` of every file under ``folder``; no file is opened.

    Spark lists the folder once. Files that its scan leaves out are empty; they
    have no modification time here.
    """
    files = _files(spark, folder)
    # The names go from Spark's listing into a table as a whole, not one by one through Python.
    jvm = spark.sparkContext._jvm
    names = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(files._jdf.inputFiles())
    listed = DataFrame(spark._jsparkSession.createDataset(names, jvm.org.apache.spark.sql.Encoders.STRING()).toDF(), spark)
    # In a path, unlike in a form, a plus sign stands for itself.
    paths = listed.select(F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B"))).alias("path"))
    found = files.select(_plain("path").alias("path"), "modificationTime", "length")
    return paths.select(_plain("path").alias("path")).join(found, "path", "left").withColumn("length", F.coalesce("length", F.lit(0)))


class TakenFiles:
    """The files that a pipeline took from a folder, by epoch."""

    def __init__(self, spark: SparkSession, table: str, location: str, pipeline: str):
        self.spark, self.table, self.location, self.pipeline = spark, table, location, pipeline
        schema = spark.createDataFrame([], "path string, size bigint").schema
        create_table(spark, table, schema, location, RUN_KEYS)

    def _own(self) -> DataFrame:
        return self.spark.table(self.table).where(F.col(PIPELINE) == self.pipeline)

    def next_epoch(self) -> int:
        return (self._own().agg(F.max(EPOCH)).head()[0] or 0) + 1

    def not_in(self, files: DataFrame, epoch: int) -> DataFrame:
        """The files that no other epoch took."""
        return files.join(self._own().where(F.col(EPOCH) != epoch).select("path"), "path", "left_anti")

    def staged(self, files: DataFrame, epoch: int, name: str) -> DataFrame:
        """``files`` written next to the table and read back, so that the folder is not listed again."""
        path = f"{self.location}-{name}/{PIPELINE}={self.pipeline}/{EPOCH}={int(epoch)}"
        files.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(files.schema).parquet(path)

    def add(self, files: DataFrame, epoch: int) -> None:
        # ``files`` may come from this very table, which cannot be read while it is written.
        overwrite_partition(self.staged(files, epoch, "added"), self.table, epoch, self.pipeline)


def _contents(spark: SparkSession, folder: str, new: DataFrame, max_bytes: int) -> DataFrame:
    """The files ``new`` of ``folder`` with their bytes; without them if empty or oversized.

    Sizes and times are checked before a file is opened, so files of earlier runs stay closed.
    """
    readable = F.col("length").between(1, max_bytes)
    no_bytes = F.when(F.col("length") == 0, F.lit(b""))
    rest = new.where(~readable).select("path", "modificationTime", "length", no_bytes.alias("content"))
    oldest, latest = new.where(readable).agg(F.min("modificationTime"), F.max("modificationTime")).head()
    if oldest is None:
        return rest
    files = _files(spark, folder).where(readable & F.col("modificationTime").between(oldest, latest))
    names = new.where(readable).select("path")
    return files.withColumn("path", _plain("path")).join(names, "path", "left_semi").unionByName(rest)


def ingest_new_files(
    spark: SparkSession, folder: str, tables: IngestTables, taken: TakenFiles, max_bytes: int = MAX_BYTES, most_files: int = MOST_FILES
) -> int:
    """Ingest all files of ``folder`` that are not in ``taken``; returns how many there were.

    Epochs of at most ``most_files`` follow each other until none is left, the
    oldest files first. Oversized files become dead letters by their path alone.
    """
    total = 0
    with small_files(spark):
        while True:
            epoch = taken.next_epoch()
            new = taken.staged(taken.not_in(list_files(spark, folder), epoch), epoch, "listed")
            found = new.count()
            if not found:
                return total
            if found > most_files:
                new = taken.staged(new.orderBy(F.col("modificationTime").asc_nulls_first(), "path").limit(most_files), epoch, "next")
            files = _contents(spark, folder, new, max_bytes)
            msgs = files_as_messages(files).select("*", F.lit(0).alias("lane"), F.lit(epoch).cast("bigint").alias("batch_no"))
            routed = ingest_epoch(msgs, tables, epoch, max_bytes=max_bytes, position="batch_no")
            taken.add(routed.select(F.col("record_id").alias("path"), "size"), epoch)
            total += min(found, most_files)
            if found <= most_files:
                return total


def stream_new_files(
    spark: SparkSession, folder: str, tables: IngestTables, taken: TakenFiles, checkpoint: str, max_bytes: int = MAX_BYTES
) -> IngestTables:
    """Ingest ``folder`` as a stream until nothing is left; returns the tables under the stream's own pipeline id.

    Spark's checkpoint keeps count of the files it reads. Every micro-batch adds
    the empty files that no other one took.
    """

    def with_empty_files(batch: DataFrame, epoch: int) -> DataFrame:
        session = batch.sparkSession
        empty = taken.not_in(list_files(session, folder).where("length = 0"), epoch).select("path", F.col("length").alias("size"))
        taken.add(empty, epoch)
        empty = session.table(taken.table).where((F.col(PIPELINE) == taken.pipeline) & (F.col(EPOCH) == epoch))
        messages = empty.select(
            F.col("path").alias("record_id"), F.lit(None).cast("timestamp").alias("modification_time"),
            F.lit(b"").alias("content"), "size",
        )
        return batch.unionByName(messages).select("*", F.lit(0).alias("lane"), F.lit(epoch).cast("bigint").alias("batch_no"))

    files = message_file_stream(spark, folder, max_bytes=max_bytes)
    with small_files(spark):
        query = ingest_stream(files, tables, checkpoint, prepare=with_empty_files, max_bytes=max_bytes, position="batch_no")
        query.awaitTermination()
    return stream_tables(tables, checkpoint)


def file_routes(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """``path, epoch, size, route, reason`` of every file ingested so far."""
    routes = final_routes(spark, tables)
    return routes.select(F.regexp_replace("record_id", "^file:/+", "file:/").alias("path"), EPOCH, "size", "route", "reason")
