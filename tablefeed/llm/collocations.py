"""Finds collocations: phrases whose words stand together far more often than apart.

The words of a language form a weighted de Bruijn graph. Its nodes are runs of
three words, and every run of four is an edge from its first three to its last
three. Each word of the corpus begins exactly one edge; near the end of a piece,
where fewer than four words are left, it begins a shorter run instead. These
runs are all that is counted from texts. The counts of shorter phrases follow:
what leaves a node, plus the runs that end there, is how often its words occur,
and the same holds for phrases of two words and of one.

Most runs of four words are rare, and no rare phrase is part of a frequent one.
So hashes of two words are counted first, then those of three and of four
whose parts may be frequent. A run then ends where it becomes rare. Hashes that
meet by chance only make some runs longer than they need be; counts stay exact.

A node that is only ever left by one edge is no fork. It is kept as part of
that edge, since both have the same count.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefeed.llm.bag_minhash import WORD_STEPS, mixed, placed_hashes
from tablefeed.llm.common import PIECE_BYTES, pieces, run_folder, staged
from tablefeed.sources.tables import read_table

LONGEST = 4
FEWEST = 30
MOST_PHRASES = 2000
SCORE_AT_ONE = 2_000_000
UNKNOWN_LANGUAGE = "und"
# A-Z become a-z, a tab a space, and what ends a piece a line feed.
LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else 32 if b == 9 else 10 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256)
)
PIECE_END = re.compile(rb"\n")
WORDS_AT_ONCE = 50_000
COUNTED_AT_ONCE = 600_000
SHARES = 64
# Hashes are counted in ranges, by their first bits. The next 32 bits tell them apart there.
RANGE_BITS = 10
HASHES_AT_ONCE = 2_000_000
# What may be frequent is marked in this many bits, 16 MB, however large the corpus is.
MARK_BITS = 27


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes, int | None]]:
    """The texts of each language (``lang, text``), joined and cut into stretches of about a megabyte.

    With each comes how many of its words begin a run there; None means all. In a
    piece too long for one stretch, the words after these are only there to
    complete runs, and begin their own in the next stretch.
    """
    texts: dict[str, list[bytes]] = {}

    def flush() -> Iterator[tuple[str, bytes, int | None]]:
        for lang, found in texts.items():
            for part in pieces(b"\n".join(found).translate(LETTERS), at=PIECE_END):
                if len(part) <= 2 * PIECE_BYTES:
                    yield lang, part, None
                    continue
                for piece in part.split(b"\n"):
                    words = piece.split()
                    for at in range(0, len(words), WORDS_AT_ONCE):
                        yield lang, b" ".join(words[at : at + WORDS_AT_ONCE + LONGEST - 1]), WORDS_AT_ONCE
        texts.clear()

    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            texts.setdefault(lang, []).append(text.as_py() or b"")
            size += len(texts[lang][-1]) + 1
            if size > 4 * PIECE_BYTES:
                yield from flush()
                size = 0
    yield from flush()


def run_hashes(lang: str, text: bytes, marks: np.ndarray | None, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many words may stand together frequently from each word of a stretch on, less than ``words``.

    Also the places where ``words`` of them still may, since both their first and
    last ``words - 1`` do, and the hashes of these runs.
    """
    hashes, starts = placed_hashes(text.replace(b"\n", b" "))
    piece = np.cumsum(np.frombuffer(text, np.uint8) == 10)[starts]
    total = hashes * WORD_STEPS[0] + np.uint64(zlib.crc32(lang.encode()))
    length = np.ones(len(hashes), np.int8)
    at = np.arange(len(hashes))
    for size in range(2, words + 1):
        # ``at`` has the places where runs of size - 1 may be frequent.
        at = at[at + size <= len(hashes)]
        at = at[(length[at + 1] >= size - 1) & (piece[at] == piece[at + size - 1])]
        total[at] += hashes[at + size - 1] * WORD_STEPS[size - 1]
        found = mixed(total[at])
        if size < words:
            place = found >> np.uint64(64 - MARK_BITS)
            frequent = (marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            at = at[frequent]
            length[at] = size
    return length, at, found


def _counted_hashes(words: int, marks, fewest: int):
    """Counts the runs of ``words`` words that may be frequent by their hashes; a row per range of hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held) >> np.uint64(32 - RANGE_BITS), return_counts=True)
            held.clear()
            cuts = np.searchsorted(keys, np.arange((1 << RANGE_BITS) + 1, dtype=np.uint64) << np.uint64(32))
            keys, counts = keys.astype("<u4"), np.minimum(counts, fewest).astype("<u4")
            parts = [(r, a, b) for r, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)) if a < b]
            columns = [[r for r, _, _ in parts], [keys[a:b].tobytes() for _, a, b in parts], [counts[a:b].tobytes() for _, a, b in parts]]
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()), strict=True)]
            return pa.RecordBatch.from_arrays(arrays, ["range", "hashes", "counts"])

        for lang, text, begun in stretches(batches):
            _, at, found = run_hashes(lang, text, marks and marks.value, words)
            held.append(found if begun is None else found[at < begun])
            if sum(map(len, held)) > HASHES_AT_ONCE:
                yield flush()
        if held:
            yield flush()

    return count


def _marked(fewest: int):
    """Adds up the counts of one range of hashes; marks those that reach ``fewest``."""

    def mark(found: pa.Table) -> pa.Table:
        hashes, counts = (np.frombuffer(b"".join(found.column(c).to_pylist()), "<u4") for c in ("hashes", "counts"))
        order = np.argsort(hashes)
        hashes = hashes[order]
        first = np.flatnonzero(np.diff(hashes, prepend=hashes[0] ^ np.uint32(1)))
        frequent = hashes[first][np.add.reduceat(counts[order], first, dtype=np.int64) >= fewest]
        marks = np.zeros(1 << (MARK_BITS - RANGE_BITS), bool)
        marks[frequent >> np.uint32(32 - MARK_BITS + RANGE_BITS)] = True
        bits = np.packbits(marks, bitorder="little").tobytes() if len(frequent) else None
        return pa.table({"range": found.column("range")[:1], "marks": pa.array([bits], pa.binary())})

    return mark


def frequent_marks(texts: DataFrame, fewest: int):
    """A broadcast bitmap of hashes: marked are all runs of two to four words that occur ``fewest`` times, and few others."""
    spark = texts.sparkSession
    marks, shared = np.zeros(1 << (MARK_BITS - 3), np.uint8), None
    for words in range(2, LONGEST + 1):
        counted = texts.mapInArrow(_counted_hashes(words, shared, fewest), "range int, hashes binary, counts binary")
        found = counted.groupBy("range").applyInArrow(_marked(fewest), "range int, marks binary").where("marks is not null")
        for row in found.collect():
            size = len(row.marks)
            marks[row.range * size : (row.range + 1) * size] |= np.frombuffer(row.marks, np.uint8)
        if shared:
            shared.unpersist()
        shared = spark.sparkContext.broadcast(marks)
    return shared


def _count_runs(marks):
    """Counts, for every word, the run of up to ``LONGEST`` words that begins there, up to where it becomes rare."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                columns = [pa.repeat(lang, len(found)), pa.array(found.keys(), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "run", "n"])
            counts.clear()

        for lang, text, begun in stretches(batches):
            length, _, _ = run_hashes(lang, text, marks.value, LONGEST + 1)
            length, words = length[:begun], text.split()
            found = counts.setdefault(lang, Counter())
            found.update(compress(words, (length == 1).tolist()))
            for size in range(2, LONGEST + 1):
                found.update(b" ".join(words[at : at + size]) for at in np.flatnonzero(length == size).tolist())
            if sum(map(len, counts.values())) > COUNTED_AT_ONCE:
                yield from flush()
        yield from flush()

    return count


def counted_runs(texts: DataFrame, fewest: int) -> DataFrame:
    """``lang, run, n`` of ``texts`` (``lang, text``); equal runs are added up only where they lie."""
    return texts.mapInArrow(_count_runs(frequent_marks(texts, fewest)), "lang string, run string, n bigint")


def _first_words(phrase: str, words: int) -> Column:
    return F.substring_index(phrase, " ", words)


def phrase_counts(docs: DataFrame, fewest: int = FEWEST) -> DataFrame:
    """``lang, phrase, n, from_words`` of all phrases of up to ``LONGEST`` words with ``n >= fewest``.

    ``docs`` has ``lang, text``. From its first ``from_words`` words on, every
    beginning of the phrase has the same count and no row of its own. The phrase
    ``""`` counts all words of the language. Null texts have no words.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text"))
    counted = counted_runs(texts, fewest)
    # One shuffle brings the edges of a node together. Equal runs were already added up where they lie.
    node = _first_words("run", LONGEST - 1)
    edges = counted.repartition("lang", node).withColumn("node", node).groupBy("lang", "node", "run").agg(F.sum("n").alias("n"))
    # One order for both, so that the edges are sorted once.
    heaviest = Window.partitionBy("lang", "node").orderBy(F.desc("n"))
    edges = edges.withColumns(
        {
            "flow": F.sum("n").over(heaviest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
            "leads": F.row_number().over(heaviest) == 1,
        }
    )
    is_edge = F.col("run") != F.col("node")
    whole = is_edge & (F.col("n") == F.col("flow"))

    def counts(phrase: Column, n: str, from_words: int, when: Column) -> Column:
        return F.when(when, F.struct(phrase.alias("phrase"), F.col(n).alias("n"), F.lit(from_words).alias("from_words")))

    # A run that is shorter than a node is only a correction: it counts for its own words.
    words = F.size(F.split("node", " "))
    leads = F.col("leads")
    found = [
        counts(F.col("run"), "n", LONGEST - 1, whole & (F.col("n") >= fewest)),
        counts(F.col("run"), "n", LONGEST, is_edge & ~whole & (F.col("n") >= fewest)),
        counts(F.col("node"), "flow", LONGEST - 1, leads & ~whole & (words == LONGEST - 1) & (F.col("flow") >= fewest)),
        *[counts(_first_words("node", k), "flow", k, leads & (words >= k)) for k in range(LONGEST - 2, 0, -1)],
        counts(F.lit(""), "flow", 0, leads),
    ]
    shares = edges.select("lang", F.inline(F.array_compact(F.array(*found))))
    total = shares.groupBy("lang", "phrase", "from_words").agg(F.sum("n").alias("n"))
    return total.where((F.col("n") >= fewest) | (F.col("phrase") == "")).select("lang", "phrase", "n", "from_words")


def _part(phrase: Column, first: Column, words: Column) -> Column:
    """``words`` words of a phrase from its ``first`` on, counted from 1."""
    return F.array_join(F.slice(F.split(phrase, " "), first, words), " ")


def collocations(docs: DataFrame, fewest: int = FEWEST, most: int = MOST_PHRASES) -> DataFrame:
    """The ``most`` best collocations of every language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of two to four words that occurs ``a >= fewest`` times is cut in two
    where that gives the lowest score, ``2,000,000 * a / (l + r)`` for parts that
    occur ``l`` and ``r`` times. Left out are phrases that stand inside a longer
    one at least four times in five. ``n`` counts the words of the language.
    """
    folder = run_folder(docs.sparkSession, "collocations")
    graph = staged(phrase_counts(docs, fewest), folder, "graph")
    totals = graph.where("phrase = ''").select("lang", F.col("n").alias("n"))
    length = F.size(F.split("phrase", " "))
    paths = graph.where("phrase <> ''").withColumn("words", F.explode(F.sequence("from_words", length)))
    phrases = staged(paths.select("lang", _part(F.col("phrase"), F.lit(1), F.col("words")).alias("phrase"), "n", "words"), folder, "phrases")

    longer = phrases.where("words > 2").select(
        "lang", "phrase", "n", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("part_words")
    )
    inside = longer.select("lang", "phrase", "n", "part_words", F.explode(F.sequence(F.lit(1), F.expr("words - part_words + 1"))).alias("first"))
    inside = inside.groupBy("lang", _part(F.col("phrase"), F.col("first"), F.col("part_words")).alias("phrase")).agg(F.max("n").alias("most"))
    kept = phrases.where("words > 1").join(inside, ["lang", "phrase"], "left")
    kept = kept.where(F.col("most").isNull() | (5 * F.col("most") < 4 * F.col("n")))

    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns(
        {"left": _part(F.col("phrase"), F.lit(1), F.col("k")), "right": _part(F.col("phrase"), F.col("k") + 1, F.col("words") - F.col("k"))}
    )
    # Common words are a part of very many phrases: their counts are copied to many tasks.
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.when(F.col("words") == 1, SHARES - 1).otherwise(0)))
    cuts = cuts.withColumns({"left_share": F.when(F.col("k") == 1, share).otherwise(0), "right_share": F.when(F.col("words") - F.col("k") == 1, share).otherwise(0)})
    for side, name in (("left", "l"), ("right", "r")):
        sizes = phrases.where(F.col("words") < LONGEST).select("lang", F.col("phrase").alias(side), F.col("n").alias(name), every.alias(f"{side}_share"))
        cuts = cuts.join(sizes, ["lang", side, f"{side}_share"])
    score = F.expr(f"cast(a as decimal(20, 0)) * {SCORE_AT_ONE} div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # Rank within shares first, so that no task holds all phrases of a language.
    best = [F.desc("score"), F.desc("a"), "phrase"]
    within = F.row_number().over(Window.partitionBy("lang", share).orderBy(*best))
    ranked = scored.withColumn("rank", within).where(F.col("rank") <= most)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of every language of ``documents``."""
    return collocations(read_table(spark, folder, "documents").select("lang", "text"))
