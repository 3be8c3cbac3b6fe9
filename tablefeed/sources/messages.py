"""Message sources: payload columns of tables or streams, and landing folders.

A message is one whole payload: it is never split on newlines, and its byte
size is measured before anything decodes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.functions.text import byte_size

MESSAGE_COLUMNS = ["record_id", "content", "size"]
# What Spark's binaryFile source gives.
FILES = "path string, modificationTime timestamp, length bigint, content binary"


def read_messages(
    df: DataFrame,
    id_col: str = "record_id",
    content_col: str = "content",
    keep: list[str] | None = None,
    size_col: str | None = None,
) -> DataFrame:
    """Turn any table or stream with a payload column into messages.

    Works the same on a batch or streaming DataFrame (a Kafka ``value``, a
    Parquet feed, ...). ``size`` is the byte length of the content, null when
    the content is null; a source that already records it (``size_col``)
    lets size checks run without reading the payload column at all.
    Columns in ``keep`` are passed through untouched.
    """
    keep = [c for c in (keep or []) if c not in (id_col, content_col, size_col)]
    size = F.col(size_col).cast("bigint") if size_col else byte_size(content_col)
    return df.select(
        F.col(id_col).alias("record_id"),
        *keep,
        F.col(content_col).alias("content"),
        size.alias("size"),
    )


def files_as_messages(files: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Messages from a file listing with contents, one message per file.

    ``files`` has the columns Spark's ``binaryFile`` source gives
    (``path, modificationTime, length, content``) or their snake-case form
    (``modification_time``). The record id is the path, the size is the file
    length. With ``max_bytes`` set, files above it come from a second scan
    that never selects ``content`` (the length filter reaches the scan), so
    a caller can dead-letter them without their bytes being read.
    """
    mtime = "modificationTime" if "modificationTime" in files.columns else "modification_time"

    def shape(df: DataFrame, content) -> DataFrame:
        return df.select(
            F.col("path").alias("record_id"),
            F.col(mtime).alias("modification_time"),
            content.alias("content"),
            F.col("length").cast("bigint").alias("size"),
        )

    if max_bytes is None:
        return shape(files, F.col("content"))
    small = shape(files.where(F.col("length") <= F.lit(max_bytes)), F.col("content"))
    big = shape(files.where(F.col("length") > F.lit(max_bytes)), F.lit(None).cast("binary"))
    return small.unionByName(big)


def _zero_byte_files(spark: SparkSession, folder: str, glob: str | None) -> DataFrame:
    """Zero-byte files under ``folder``, listed through the Hadoop file system.

    Spark's file sources produce no rows for an empty file, yet an empty file
    is still a message (it is rejected as not JSON). Only file metadata is
    listed here; no content is read.
    """
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(hconf)
    pattern = None
    if glob:
        pattern = jvm.org.apache.hadoop.fs.GlobPattern(glob)
    rows = []
    it = fs.listFiles(path, True)
    while it.hasNext():
        st = it.next()
        if st.getLen() != 0:
            continue
        name = st.getPath().getName()
        if name.startswith((".", "_")):
            continue
        if pattern is not None and not pattern.matches(name):
            continue
        rows.append((st.getPath().toString(), st.getModificationTime(), 0, bytearray()))
    schema = "path string, mtime_ms bigint, length bigint, content binary"
    return spark.createDataFrame(rows, schema).select(
        "path",
        F.timestamp_millis("mtime_ms").alias("modificationTime"),
        "length",
        "content",
    )


def read_message_files(
    spark: SparkSession,
    folder: str,
    max_bytes: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Read a landing folder, one message per file, zero-byte files kept.

    Returns ``record_id`` (the path), ``modification_time``, ``content`` and
    ``size`` (the file length). Files are never split and are not filtered
    by extension unless ``glob`` is given. With ``max_bytes`` set, files
    above it are listed by a second scan that never selects ``content``, so
    their bytes are not loaded; their ``content`` is null.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(folder)
    if max_bytes is None:
        loaded = files
    else:
        small = files.where(F.col("length") <= F.lit(max_bytes))
        big = files.where(F.col("length") > F.lit(max_bytes)).select(
            "path", "modificationTime", "length", F.lit(None).cast("binary").alias("content")
        )
        loaded = small.unionByName(big)
    # The scan yields no zero-byte file and the listing only those: no overlap.
    loaded = loaded.unionByName(_zero_byte_files(spark, folder, glob))
    return files_as_messages(loaded)
