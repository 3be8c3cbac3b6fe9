"""Named input tables and the target table's columns."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


_TYPE_NAMES = {
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "bigint": T.LongType(),
    "long": T.LongType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "date": T.DateType(),
}


@dataclass(frozen=True)
class TargetSchema:
    """The target table's columns, in table order."""

    name: str
    schema: T.StructType

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def non_nullable(self) -> list[str]:
        return [f.name for f in self.schema.fields if not f.nullable]

    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


def target_schema(columns: DataFrame, table: str = "security_events") -> TargetSchema:
    """Build the target schema from a column catalog.

    ``columns`` has ``table_name, ordinal, column_name, data_type, nullable``,
    a handful of rows per table; it is tiny by construction, so it is
    collected. Repeated rows (same table and ordinal) count once.
    """
    rows = (
        columns.where(F.col("table_name") == table)
        .select("ordinal", "column_name", "data_type", "nullable")
        .distinct()
        .orderBy("ordinal")
        .collect()
    )
    if not rows:
        raise ValueError(f"no columns known for table {table!r}")
    fields = []
    for r in rows:
        dt = _TYPE_NAMES.get(r.data_type.strip().lower())
        if dt is None:
            dt = T._parse_datatype_string(r.data_type)
        fields.append(T.StructField(r.column_name, dt, bool(r.nullable)))
    return TargetSchema(table, T.StructType(fields))
