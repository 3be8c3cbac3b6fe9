"""Audits a chain of filters: what each one removes, in every order they could run in.

Every document fails some of the filters and passes the others. Counting the
documents of a part by these outcomes gives a 2x2x2x2x2 table, whatever the
size of the corpus. Every figure is a contraction of that table: along the axis
of each filter it takes those that pass, those that fail, or all. No order is
ever run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm.common import pieces, run_folder, staged
from tablefeed.sources.tables import read_table

FILTERS = "ABCDE"
FEWEST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
MARKS = b"#$%&*|"
CAPITALS = bytes(range(65, 91))
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))  # of UTF-8; all other bytes begin a character

PASS, FAIL, ALL = np.array([1, 0]), np.array([0, 1]), np.array([1, 1])
PARTS_AT_ONCE = 256
REPORT = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)


def text_failures(text: bytes | None) -> int:
    """Which of the filters A to D a text fails, as bits from A = 1 on; null counts as empty.

    A: too few words; B: too few different ones; C: too many capitals; D: holds a mark.
    """
    text = text or b""
    words, distinct = 0, set()
    for piece in pieces(text):
        found = piece.split()
        words += len(found)
        distinct.update(found)
    characters = len(text.translate(None, CONTINUATION_BYTES))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return (
        (words < FEWEST_WORDS)
        | (100 * len(distinct) < LEAST_DISTINCT_PERCENT * words) << 1
        | (100 * capitals > MOST_CAPITALS_PERCENT * characters) << 2
        | (len(text.translate(None, MARKS)) < len(text)) << 3
    )


def _failures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([text_failures(t.as_py()) for t in texts], pa.int32())


def failed_filters(docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, part, failures`` per row of ``docs`` (``doc_id, text, source``).

    Filter E fails a text that a smaller ``doc_id`` has too. Rows that repeat
    the smallest id all pass it, and so do rows without an id. Texts meet as
    digests, and only ids and digests are shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    judged = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.md5(text)).alias("digest"),
        F.arrow_udf(_failures, "int")(text).alias("failures"),
    )
    judged = staged(judged, folder, "judged")
    first = judged.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    # Both keys together spread even the copies of one text over all tasks.
    joined = judged.join(first.withColumn("first", F.lit(True)), ["digest", "doc_id"], "left")
    repeated = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return joined.select("doc_id", "part", (F.col("failures") + F.when(repeated, 16).otherwise(0)).alias("failures"))


def filter_orders(tables: np.ndarray, filters: str = FILTERS) -> Iterator[tuple[str, int, list[np.ndarray]]]:
    """Every order and step with its seven counts, for many parts at once.

    ``tables`` has one axis for parts, one for the three weights (all documents,
    good ones, toxic ones), then one of length 2 per filter: passed, failed.
    """
    axes = list(range(2, 2 + len(filters)))

    def counted(chosen: dict[str, np.ndarray]) -> np.ndarray:
        picks = [x for axis, f in zip(axes, filters, strict=True) for x in (chosen.get(f, ALL), [axis])]
        return np.einsum(tables, [0, 1, *axes], *picks, [0, 1])

    known: dict[tuple[frozenset, str], tuple[np.ndarray, np.ndarray]] = {}
    orders = ["".join(order) for order in permutations(filters)]
    shapley = dict.fromkeys(filters, 0)
    for order in orders:
        for step, f in enumerate(order):
            key = frozenset(order[:step]), f
            if key not in known:
                before = dict.fromkeys(key[0], PASS)
                known[key] = counted(before | {f: PASS}), counted(before | {f: FAIL})
            shapley[f] = shapley[f] + known[key][1][:, 0]
    fails = {f: counted({f: FAIL})[:, 0] for f in filters}
    only = {f: counted(dict.fromkeys(filters, PASS) | {f: FAIL})[:, 0] for f in filters}
    for order in orders:
        for step, f in enumerate(order):
            kept, removed = known[frozenset(order[:step]), f]
            lost = removed[:, 0]
            yield order, step + 1, [kept[:, 0], lost, fails[f] - lost, only[f], removed[:, 1], removed[:, 2], shapley[f]]


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in REPORT.split(", ")]
    for whole in batches:
        for at in range(0, whole.num_rows, PARTS_AT_ONCE):
            batch = whole.slice(at, PARTS_AT_ONCE)
            tables = np.zeros((batch.num_rows, 3, 1 << len(FILTERS)), np.int64)
            for row, cells in enumerate(batch.column(1).to_pylist()):
                for cell in cells:
                    tables[row, :, cell["failures"]] = cell["documents"], cell["good"], cell["toxic"]
            # The lowest bit is the last axis, so the axes come in reverse.
            tables = tables.reshape(-1, 3, *[2] * len(FILTERS)).transpose(0, 1, *range(1 + len(FILTERS), 1, -1))
            for order, step, counts in filter_orders(tables):
                labels = [batch.column(0), pa.repeat(order, batch.num_rows), pa.repeat(pa.scalar(step, pa.int32()), batch.num_rows)]
                yield pa.RecordBatch.from_arrays([*labels, *[pa.array(c, pa.int64()) for c in counts]], names)


def order_report(outcomes: DataFrame, good: Column, toxic: Column) -> DataFrame:
    """What every filter does at every step of every order, per part.

    ``outcomes`` has one row per document with ``part`` and ``failures``; null
    for ``good`` or ``toxic`` counts as no. The rows have the columns of
    ``REPORT``, with zeros where a filter removes nothing. No documents, no rows.
    """
    one = F.lit(1).cast("bigint")
    cells = outcomes.groupBy("part", "failures").agg(
        F.count(one).alias("documents"), F.count_if(good.cast("boolean")).alias("good"), F.count_if(toxic.cast("boolean")).alias("toxic")
    )
    # At most 32 cells a part.
    tables = cells.groupBy("part").agg(F.collect_list(F.struct("failures", "documents", "good", "toxic")).alias("cells"))
    return tables.mapInArrow(_report, REPORT)


def audit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the five filters over all ``documents``, per source, against ``labels``.

    Documents without a label count as neither good nor toxic. Repeated labels
    of a document count once.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    failed = failed_filters(docs, run_folder(spark, "filter-audit"))
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("bad")
    )
    return order_report(failed.join(labels, "doc_id", "left"), F.col("good"), F.col("bad"))
