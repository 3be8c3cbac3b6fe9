"""Packs documents into as few token sequences of a fixed size as it can.

Only documents longer than a sequence are cut. How many pieces there are of
each length says all about the instance, and no length exceeds the sequence
size, so the plan is made on a table of at most that many counts, however large
the corpus. First, Martello and Toth's dominance reduction fixes small sets of
pieces that some best packing must contain, such as two pieces that fill a
sequence exactly. Best fit, longest pieces first, then packs what is left.

The plan deals with equal pieces in bulk: "the next 10,000 pieces of this length
go to these 10,000 sequences, at this offset". Each piece finds its own place by
its number among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefeed.llm.common import run_folder, staged
from tablefeed.llm.tokens import encoder, read_vocabulary
from tablefeed.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
MOST_PIECES = 1 << 50  # of one length
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary, task int, nth bigint"


@dataclass
class Plan:
    """Where the pieces of each length go.

    A placement ``length, first, copies, sequence, offset`` says that from the
    ``first`` piece of this length on, every ``copies`` pieces share a sequence,
    from ``sequence`` and, within it, ``offset`` on. It holds until the next one
    of that length. ``spare`` maps free space to the sequences that have it.
    """

    size: int
    sequences: int = 0
    placed: dict[int, int] = field(default_factory=dict)
    placements: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    spare: dict[int, list[tuple[int, int]]] = field(default_factory=dict)

    def put(self, length: int, copies: int, sequences: int, at: int, offset: int) -> None:
        first = self.placed.get(length, 0)
        self.placements.append((length, first, copies, at, offset))
        self.placed[length] = first + copies * sequences

    def close(self, lengths: list[int], times: int) -> None:
        """Give these pieces ``times`` sequences of their own, which take nothing else."""
        offset = 0
        for length in lengths:
            self.put(length, 1, times, self.sequences, offset)
            offset += length
        self.sequences += times


def dominating(length: int, counts: dict[int, int], lengths: list[int], size: int) -> list[int] | None:
    """The pieces that can share a sequence with one of ``length`` in some best packing; None if unsure.

    ``counts`` and the ascending ``lengths`` are of the other pieces. One set
    dominates another when its pieces can take the place of the other's, alone
    or several for one. At most two companions are considered.
    """
    room = size - length
    fitting = bisect_right(lengths, room)
    if not fitting:
        return []
    best = lengths[fitting - 1]
    # Whatever else fits beside it could move to where this piece was.
    if best == room:
        return [best]
    smallest = [x for x in lengths[:3] for _ in range(min(counts[x], 3))][:3]
    if len(smallest) < 2 or sum(smallest[:2]) > room:
        return [best]
    if len(smallest) == 3 and sum(smallest) <= room:
        return None
    # Exactly two more may fit. ``second`` is the best one beside ``best``.
    second = next((x for x in reversed(lengths[: bisect_right(lengths, room - best)]) if x != best or counts[x] > 1), 0)
    for low in lengths[bisect_right(lengths, second) : bisect_right(lengths, room // 2)]:
        high = lengths[bisect_right(lengths, room - low) - 1]
        if (high > low or counts[low] > 1) and low + high > best:
            return None
    return [best, second] if second else [best]


def reduce_by_dominance(counts: dict[int, int], plan: Plan) -> dict[int, int]:
    """Fix every set that provably belongs to a best packing; returns the counts left."""
    left = {length: n for length, n in counts.items() if n}
    lengths = sorted(left)
    changed = True
    while changed:
        changed = False
        for length in reversed(lengths.copy()):
            while left.get(length):
                left[length] -= 1
                others = [x for x in lengths if left[x]] if left[length] == 0 else lengths
                companions = dominating(length, left, others, plan.size)
                left[length] += 1
                if companions is None:
                    break
                together = [length, *companions]
                times = min(left[x] // together.count(x) for x in together)
                # The last of a length may change what fits, so it is looked at by itself.
                times = max(times - 1, 1) if len(together) > 2 else times
                plan.close(together, times)
                for x in together:
                    left[x] -= times
                lengths = [x for x in lengths if left[x]]
                changed = True
    return {x: left[x] for x in lengths}


def best_fit(counts: dict[int, int], plan: Plan) -> None:
    """Put the longest pieces first, each where the least space is left."""
    spaces = sorted(plan.spare)
    for length in sorted(counts, reverse=True):
        rest = counts[length]
        while rest:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                start, free = plan.spare[space].pop()
            else:
                space, start, free = plan.size, plan.sequences, rest
            copies = space // length
            used = min(free, rest // copies)
            if not used:
                copies, used = rest, 1
            plan.put(length, copies, used, start, plan.size - space)
            rest -= copies * used
            if space == plan.size:
                plan.sequences += used
            elif used < free:
                plan.spare[space].append((start + used, free - used))
            if at < len(spaces) and not plan.spare[space]:
                del plan.spare[space], spaces[at]
            if over := space - copies * length:
                if over not in plan.spare:
                    plan.spare[over] = []
                    spaces.insert(bisect_left(spaces, over), over)
                plan.spare[over].append((start, used))


def pack(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> Plan:
    """Plan the packing of ``counts[length]`` pieces of each length, from 1 to ``size``.

    Each space is less than half of what it was once a length has used it up, so
    no sequence appears in more than a dozen placements, and their number depends
    on ``size`` alone.
    """
    plan = Plan(size)
    best_fit(reduce_by_dominance(counts, plan), plan)
    return plan


def with_places(pieces: DataFrame, folder: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces and drop ``task`` and ``nth``.

    ``pieces`` is a written table with ``length``, ``task`` and ``nth``: the
    piece's number, from 0, among those of its length in its task.
    """
    spark = pieces.sparkSession
    # One row per task and length: the pieces themselves are never sorted.
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = staged(by_task.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))), folder, "counts")
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``size``
    placements = np.array(sorted(pack(counts, size).placements) or [(size + 1, 0, 1, 0, 0)], np.int64).T
    shared = spark.sparkContext.broadcast(placements)
    own = [c for c in pieces.columns if c not in ("task", "nth")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, copies, sequences, offsets = shared.value
        keys = lengths * MOST_PIECES + firsts
        for batch in batches:
            length, number = (batch.column(name).to_numpy() for name in ("length", "number"))
            at = np.searchsorted(keys, length * MOST_PIECES + number, "right") - 1
            sequence, slot = np.divmod(number - firsts[at], copies[at])
            found = [pa.array(sequences[at] + sequence), pa.array(offsets[at] + slot * length)]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in own], *found], [*own, "sequence_id", "offset"])

    numbered = pieces.join(by_task.select("task", "length", "first"), ["task", "length"])
    numbered = numbered.select(*own, (F.col("first") + F.col("nth")).alias("number"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name in own)
    return numbered.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def document_pieces(
    docs: DataFrame, folder: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, vocabulary: str | None = None, keep_ids: bool = True
) -> DataFrame:
    """Encode every document and cut those longer than ``size``; one row per piece, with the columns of ``PIECES``.

    Each document ends with ``end_id``; null and empty texts hold only that.
    Repeated rows are packed each. ``ids`` are little-endian unsigned 32-bit
    integers, null without ``keep_ids``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    end, step = np.array([end_id], "<u4").tobytes(), 4 * size

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(shared.value).encode, TaskContext.get().partitionId()
        seen = [0] * (size + 1)
        for batch in batches:
            rows = []
            texts = batch.column(1)
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(t.as_py() for t in texts), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), part if keep_ids else None, task, seen[length]))
                    seen[length] += 1
            names = [c.split()[0] for c in PIECES.split(", ")]
            types = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.binary(), pa.int32(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return staged(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECES), folder, "pieces")


def packed_sequences(docs: DataFrame, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, vocabulary: str | None = None) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``doc_ids`` and ``ids``, in order."""
    folder = run_folder(docs.sparkSession, "packing")
    placed = with_places(document_pieces(docs, folder, size, end_id, vocabulary), folder, size)
    parts = placed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts"))
    # A sequence holds at most ``size`` tokens.
    ids = F.aggregate("parts", F.lit(b""), lambda all_, part: F.concat(all_, part["ids"]))
    return parts.select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), ids.alias("ids"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all ``documents``; one row per piece with its place."""
    work = run_folder(spark, "packing")
    docs = read_table(spark, folder, "documents")
    return with_places(document_pieces(docs, work, keep_ids=False).drop("ids"), work)
