"""Check survivors against the target table's schema and project typed rows.

Rules, first match wins:

1. ``malformed_json``: not exactly one strict JSON text.
2. ``not_object``: the value is not an object (an array cannot be one row).
3. ``unknown_field``: a top-level key is not a column name (exact case);
   off with ``allow_unknown=True``.
4. ``type_mismatch``: a present, non-null value does not fit its column's
   type. String columns take any JSON value as text; timestamp columns take
   a JSON string ``YYYY-MM-DDTHH:MM:SS[.f{1,6}](Z|±HH:MM)`` naming a real
   instant.
5. ``missing_required``: a non-nullable or ``required`` column is absent or
   JSON null.

Everything is one projection over the screened rows: no shuffle, no UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed.config import Reason
from tablefeed.functions.jsonstrict import StrictJson, json_path
from tablefeed.sources.tables import TargetSchema

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Numbers that JSON cannot hold. Columns of doubles take them as text.
NOT_NUMBERS = ("NaN", "Infinity", "-Infinity")

PARSED = "_parsed"


def _fitted_value(doc: StrictJson, name: str, dt: T.DataType, strict_text: bool = False) -> Column:
    """The target value of the JSON value under ``name``, or null when the
    value is absent, JSON null, or does not fit ``dt``.

    String columns take any JSON value (a string's text, or the JSON text
    of anything else), but only strings with ``strict_text``; timestamp columns
    take an ISO instant string, and string arrays an array of strings and nulls.
    """
    kind = doc.field_type(name)
    path = json_path(name)
    if isinstance(dt, T.StringType):
        if strict_text:
            return F.when(kind == "STRING", F.variant_get(doc.parsed, path, "string"))
        return doc.field_as_text(name)
    if isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.StringType):
        return F.when(kind.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.try_variant_get(doc.parsed, path, "array<string>"))
    if isinstance(dt, T.TimestampType):
        return doc.field_as_instant(name)
    if isinstance(dt, T.TimestampNTZType):
        return F.convert_timezone(F.current_timezone(), F.lit("UTC"), doc.field_as_instant(name)).cast("timestamp_ntz")
    if isinstance(dt, T.BooleanType):
        return F.when(kind == "BOOLEAN", F.try_variant_get(doc.parsed, path, "boolean"))
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.when(kind.isin(*_INTEGRAL), F.try_variant_get(doc.parsed, path, dt.simpleString()))
    if isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
        numeric = kind.isin(*_INTEGRAL) | kind.startswith("DECIMAL") | (kind == "DOUBLE")
        value = F.when(numeric, F.try_variant_get(doc.parsed, path, dt.simpleString()))
        if isinstance(dt, T.DecimalType):
            return value
        text = F.when(kind == "STRING", F.variant_get(doc.parsed, path, "string"))
        return F.when(text.isin(*NOT_NUMBERS), text.try_cast(dt)).otherwise(value)
    if isinstance(dt, T.DateType):
        text = doc.field_as_text(name)
        ok = (kind == "STRING") & text.rlike(r"^\d{4}-\d{2}-\d{2}$")
        return F.when(ok, F.try_to_date(text, F.lit("yyyy-MM-dd")))
    return F.try_variant_get(doc.parsed, path, dt.simpleString())


class SchemaRules:
    """The schema check and typed projection for one target table."""

    def __init__(
        self,
        target: TargetSchema,
        allow_unknown: bool = False,
        required: list[str] | tuple[str, ...] | None = None,
        strict_text: bool = False,
    ):
        self.target = target
        self.allow_unknown = allow_unknown
        self.strict_text = strict_text
        names = set(target.columns)
        missing = [c for c in (required or []) if c not in names]
        if missing:
            raise ValueError(f"required columns not in {target.name}: {missing}")
        self.required = list(dict.fromkeys([*target.non_nullable, *(required or [])]))

    @staticmethod
    def _value(name: str) -> str:
        return f"_value_{name}"

    @staticmethod
    def _present(name: str) -> str:
        return f"_present_{name}"

    def field_columns(self, parsed: Column, body: Column) -> list[Column]:
        """Per target column: its fitted value and whether the key holds a
        non-null value. Computed once per row, in a projection."""
        doc = StrictJson(body, parsed)
        cols = []
        for f in self.target.schema.fields:
            cols.append(_fitted_value(doc, f.name, f.dataType, self.strict_text).alias(self._value(f.name)))
            cols.append((~doc.field_is_null(f.name)).alias(self._present(f.name)))
        return cols

    def reason(self, body: Column, parsed: Column) -> Column:
        """The first rule broken, or ``ok``; reads the ``field_columns``."""
        doc = StrictJson(body, parsed)
        rules = F.when(~doc.valid, F.lit(Reason.MALFORMED_JSON)).when(~doc.is_object, F.lit(Reason.NOT_OBJECT))
        if not self.allow_unknown:
            known = F.array(*[F.lit(c) for c in self.target.columns])
            unknown = F.size(F.array_except(doc.top_level_keys, known)) > 0
            rules = rules.when(unknown, F.lit(Reason.UNKNOWN_FIELD))
        mismatch = F.lit(False)
        for f in self.target.schema.fields:
            if self.strict_text or not isinstance(f.dataType, T.StringType):
                mismatch = mismatch | (F.col(self._present(f.name)) & F.col(self._value(f.name)).isNull())
        rules = rules.when(mismatch, F.lit(Reason.TYPE_MISMATCH))
        if self.required:
            absent = F.lit(False)
            for c in self.required:
                absent = absent | ~F.col(self._present(c))
            rules = rules.when(absent, F.lit(Reason.MISSING_REQUIRED))
        return rules.otherwise(F.lit(Reason.OK))


def judge(df: DataFrame, rules: SchemaRules, screen: str, body: str, typed: bool) -> DataFrame:
    """Add ``reason`` and, with ``typed``, the target columns (null unless
    the reason is ``ok``) from a screening reason and a decoded body.

    Three steps keep every expensive expression to one evaluation per row:
    a projection parses the survivor's text; a second reads each target
    field once from the parsed value; the rules then only compare those
    columns. They run inside ``inline`` of a one-element array, a
    ``Generate`` node: filters on the reason stay above it instead of being
    pushed down with the parse copied into them.
    """
    survivor = F.col(screen) == Reason.OK
    parsed = df.select("*", F.when(survivor, StrictJson.parse(body)).alias(PARSED))
    fields = parsed.select("*", *rules.field_columns(F.col(PARSED), F.col(body)))
    reason = F.when(survivor, rules.reason(F.col(body), F.col(PARSED))).otherwise(F.col(screen))
    values = [rules._value(f.name) for f in rules.target.schema.fields]
    judged = fields.select(*df.columns, *values, F.inline(F.array(F.struct(reason.alias("reason")))))
    ok = F.col("reason") == Reason.OK
    out = [F.when(ok, F.col(rules._value(f.name))).alias(f.name) for f in rules.target.schema.fields] if typed else []
    return judged.select(*df.columns, "reason", *out)


def check_schema(
    screened: DataFrame,
    target: TargetSchema,
    allow_unknown: bool = False,
    required: list[str] | None = None,
    typed: bool = False,
) -> DataFrame:
    """Refine ``reason`` of screened rows with the schema rules.

    ``screened`` carries ``reason`` and ``body`` from ``screen_messages``.
    Rows already rejected keep their reason; survivors get a schema reason
    or ``ok``. With ``typed`` the target columns are added too (null unless
    the reason is ``ok``).
    """
    rules = SchemaRules(target, allow_unknown, required)
    src = screened.withColumnRenamed("reason", "_screen")
    return judge(src, rules, "_screen", "body", typed).drop("_screen")


def project_rows(checked: DataFrame, target: TargetSchema, keep: list[str] | None = None) -> DataFrame:
    """Typed target rows for the ``ok`` messages of ``checked``.

    ``checked`` has ``reason`` and ``body``; ``keep`` lists columns to carry
    along before the target columns (ids, positions, arrival times).
    """
    rules = SchemaRules(target, allow_unknown=True)
    src = checked.where(F.col("reason") == Reason.OK).select(*(keep or []), "body", F.lit(Reason.OK).alias("_screen"))
    return judge(src, rules, "_screen", "body", typed=True).drop("reason", "body", "_screen")
