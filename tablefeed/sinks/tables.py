"""Catalog tables written per epoch, so that replaying an epoch is harmless.

Every output is partitioned by ``epoch``, and those that several pipelines
share by ``pipeline_id`` first, since each pipeline counts its own epochs. A
write names its partition in
``INSERT OVERWRITE ... PARTITION (epoch = n)``: writing an epoch again
replaces only that epoch's rows and never touches the others (a plain
``insertInto(overwrite=True)`` on a catalog table would drop every other
epoch).
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablefeed.sources.tables import TargetSchema

EPOCH = "epoch"
PIPELINE = "pipeline_id"
RUN_KEYS = (PIPELINE, EPOCH)
REQUIRED = "tablefeed.required"
PARTITIONS_BELOW = "# Partition Information"
# Starts with a letter, so that no reader takes it for a number or a date.
PIPELINE_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_.-]*")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    partition_by: tuple[str, ...] = (EPOCH,),
    required: tuple[str, ...] = (),
) -> str:
    """Create a Parquet table at ``location`` if it does not exist yet.

    Spark's catalog does not keep NOT NULL for Parquet tables, so ``required``
    columns are listed in a table property, which ``read_target_schema`` reads.
    """
    fields = list(schema.fields)
    names = {f.name for f in fields}
    for p in partition_by:
        if p not in names:
            fields.append(T.StructField(p, T.StringType() if p == PIPELINE else T.LongType()))
    parts = f"PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(T.StructType(fields))}) "
        f"USING parquet {parts} LOCATION '{location}' TBLPROPERTIES ('{REQUIRED}' = '{','.join(required)}')"
    )
    return name


def create_target_table(spark: SparkSession, name: str, target: TargetSchema, location: str) -> str:
    """Create the target table with its columns plus the partitions of ``RUN_KEYS``."""
    return create_table(spark, name, target.schema, location, RUN_KEYS, tuple(target.non_nullable))


def read_target_schema(spark: SparkSession, table: str) -> TargetSchema:
    """The target's columns, read from the catalog before any write.

    Raises ``AnalysisException`` when the table does not exist: that stops
    the job, since retrying cannot create it.
    """
    runs = partition_keys(spark, table)
    properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    required = properties.get(REQUIRED, "").split(",")
    fields = [
        T.StructField(f.name, f.dataType, f.nullable and f.name not in required)
        for f in spark.table(table).schema.fields
        if f.name not in runs
    ]
    return TargetSchema(table, T.StructType(fields))


def partition_keys(spark: SparkSession, table: str) -> list[str]:
    """Which of ``RUN_KEYS`` the table is partitioned by."""
    # The description names every column, then the partition columns once more below a heading.
    names = [r.col_name for r in spark.sql(f"DESCRIBE TABLE {table}").collect()]
    below = names[names.index(PARTITIONS_BELOW) :] if PARTITIONS_BELOW in names else []
    return [name for name in below if name in RUN_KEYS]


def partition_clause(keys: list[str], epoch: int, pipeline: str) -> str:
    """``PARTITION (...)`` naming one epoch of one pipeline."""
    if not PIPELINE_NAME.fullmatch(pipeline):
        raise ValueError(f"a pipeline id needs a letter, then letters, digits, '_', '.' or '-': {pipeline!r}")
    values = {PIPELINE: f"'{pipeline}'", EPOCH: str(int(epoch))}
    return f"PARTITION ({', '.join(f'`{k}` = {values[k]}' for k in keys)})"


def write_epoch(df: DataFrame, table: str, epoch: int, pipeline: str) -> None:
    """Write one epoch's rows to a target of either kind.

    A table partitioned by ``epoch`` has that epoch replaced, so a replay leaves
    no duplicates. Any other table is appended to, at-least-once: a replayed
    epoch adds its rows again.
    """
    if EPOCH in partition_keys(df.sparkSession, table):
        overwrite_partition(df, table, epoch, pipeline)
    else:
        append_table(df, table)


def overwrite_partition(df: DataFrame, table: str, epoch: int, pipeline: str = "default") -> None:
    """Replace one epoch of ``table`` with the rows of ``df``.

    Where the table is partitioned by ``pipeline_id`` too, only that pipeline's
    epoch is replaced.

    Columns are matched by name against the table's non-partition columns.
    An empty ``df`` still clears the partition, so a replay never leaves
    stale rows behind.
    """
    spark = df.sparkSession
    keys = partition_keys(spark, table)
    cols = [c for c in spark.table(table).columns if c not in keys]
    view = f"tf_epoch_{uuid.uuid4().hex}"
    df.select(*cols).createOrReplaceTempView(view)
    try:
        select = ", ".join(f"`{c}`" for c in cols)
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} {partition_clause(keys, epoch, pipeline)} "
            f"SELECT {select} FROM `{view}`"
        )
    finally:
        spark.catalog.dropTempView(view)


def append_table(rows: DataFrame, table: str, epoch: int | None = None) -> None:
    """Append typed rows to an existing table; never creates, updates or deletes.

    With ``epoch`` the rows replace partition ``epoch`` (a replay-safe
    append: writing an epoch again replaces only its own rows). Without it
    the rows are appended by column name, at-least-once.
    """
    spark = rows.sparkSession
    if epoch is not None:
        overwrite_partition(rows, table, epoch)
        return
    cols = [f.name for f in spark.table(table).schema.fields]
    rows.select(*cols).write.insertInto(table)


def dead_letter(routed: DataFrame, table: str, epoch: int, location: str | None = None) -> DataFrame:
    """Write every ``failure`` message, bytes untouched, with its ``reason``.

    ``routed`` carries the message columns, ``route`` and ``reason``. The
    table is created on first use (at ``location``) with the columns of what
    is written. Returns the rows written.
    """
    spark = routed.sparkSession
    failures = routed.where(routed["route"] == "failure").drop("route")
    if not spark.catalog.tableExists(table.replace("`", "")):
        if location is None:
            raise ValueError(f"{table} does not exist; give a location to create it")
        create_table(spark, table, failures.drop(EPOCH).schema, location)
    overwrite_partition(failures, table, epoch)
    return failures


def is_retriable(error: BaseException) -> bool:
    """Whether a failed write may succeed when tried again.

    Analysis errors (missing table, wrong columns) and permission errors
    cannot be fixed by a retry; anything else (lost executors, I/O blips)
    is treated as transient.
    """
    if isinstance(error, AnalysisException):
        return False
    # A stopped stream reports the error of its micro-batch as text.
    text = str(error)
    lasting = ("AnalysisException", "AccessControlException", "Permission denied", "PERMISSION_DENIED")
    return not any(s in text for s in lasting)
