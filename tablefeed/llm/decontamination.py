"""Finds and removes passages of benchmark items in training documents.

All items go into one generalised suffix automaton over words. A document's
words stream through it, which tracks the longest match that ends at each word.
Where that match is as long as a window, every word of the window is hit.

Benchmarks are small by nature, but nothing here relies on it: items are dealt
into parts of bounded size, and documents pass through one automaton per part.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm.common import held, run_folder, staged, unused, words_of
from tablefeed.sources.tables import read_table

WINDOW = 10
MOST_COVERAGE = 0.5
PART_BYTES = 4 << 20


class SuffixAutomaton:
    """The windows of a set of items, found in one pass over a document.

    A window is ``window`` consecutive words of an item, or the whole item when
    it is shorter. Each window is the only string of its length in its state.
    """

    def __init__(self, items: list[tuple[int | None, str | None]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(item, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(t)]) for item, t in items]
        texts = [(item, words) for item, words in texts if words]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.items: dict[tuple[int, int], set] = {}
        for item, words in texts:
            size = min(window, len(words))
            for end, state in enumerate(self._states(words, size), 1):
                if end >= size:
                    found = self.items.setdefault((state, size), set())
                    if item is not None:
                        found.add(item)
        self.sizes = sorted({size for _, size in self.items}, reverse=True)
        shortest = min(self.sizes, default=1)
        self.runs = re.compile(rb"\x01{%d,}" % shortest)

    def _extend(self, last: int, word: int) -> int:
        """Add one word after the string that ``last`` stands for; returns the new string's state."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        state = None if known is not None else self._add({}, self.length[last] + 1)
        at = last
        if state is not None:
            while at != -1 and word not in self.next[at]:
                self.next[at][word] = state
                at = self.link[at]
            if at == -1:
                self.link[state] = 0
                return state
        target = self.next[at][word]
        if self.length[target] != self.length[at] + 1:
            copy = self._add(dict(self.next[target]), self.length[at] + 1)
            self.link[copy], self.link[target] = self.link[target], copy
            while at != -1 and self.next[at].get(word) == target:
                self.next[at][word] = copy
                at = self.link[at]
            target = copy
        if state is None:
            return target
        self.link[state] = target
        return state

    def _add(self, follow: dict[int, int], length: int) -> int:
        self.next.append(follow)
        self.link.append(-1)
        self.length.append(length)
        return len(self.next) - 1

    def _states(self, words: list[int], size: int) -> Iterator[int]:
        """After each word, the state of the last ``size`` words, or of all that match if fewer."""
        state, length = 0, 0
        for word in words:
            state, length = self._step(state, length, word)
            state = self._shorten(state, size)
            length = min(length, size)
            yield state

    def _step(self, state: int, length: int, word: int) -> tuple[int, int]:
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        follow = self.next[state].get(word)
        return (0, 0) if follow is None else (follow, length + 1)

    def _shorten(self, state: int, size: int) -> int:
        while self.length[self.link[state]] >= size if state else False:
            state = self.link[state]
        return state

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """The hit spans of a document, as separate ``(start, end)`` word ranges, and the items found."""
        spans: list[tuple[int, int]] = []
        items: set = set()
        known = bytes(map(self.vocabulary.__contains__, words))
        for run in self.runs.finditer(known):
            state, length = 0, 0
            for at in range(*run.span()):
                state, length = self._step(state, length, self.vocabulary[words[at]])
                # No window is longer than this, so longer matches need not be kept apart.
                state, length = self._shorten(state, self.window), min(length, self.window)
                for size in self.sizes:
                    if size > length:
                        continue
                    found = self.items.get((self._shorten(state, size), size))
                    if found is None:
                        continue
                    items |= found
                    start = at + 1 - size
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, at + 1))
        return spans, items


def benchmark_parts(benchmark: DataFrame, part_bytes: int = PART_BYTES) -> Iterator[list[tuple[int | None, str]]]:
    """The benchmark's ``(item_id, text)`` rows in lists of about ``part_bytes`` of text each."""
    rows = benchmark.where("text is not null").select("item_id", "text")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // part_bytes + 1
    if parts > 1:
        rows = staged(rows.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(parts))), run_folder(rows.sparkSession, "benchmark"), "parts")
    for part in range(parts):
        chosen = rows.where(F.col("part") == part).drop("part") if parts > 1 else rows
        yield [(r[0], r[1]) for r in chosen.distinct().collect()]


HITS = "struct<n_words:bigint,spans:array<struct<start:int,end:int>>,items:array<string>>"


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> tuple[DataFrame, list[str]]:
    """Add one column of type ``HITS`` per part of the benchmark; returns the frame and their names.

    ``spans`` are the hit word ranges, in order and apart from each other, and
    ``items`` the ids, as text, of items with a window in the document. Texts
    are compared by their lower-cased words. Null and empty texts have no words;
    items without an id still hit; an empty benchmark hits nothing.
    """

    def finder(items: list[tuple[int | None, str]]):
        shared, key = docs.sparkSession.sparkContext.broadcast(items), uuid.uuid4().hex

        @F.arrow_udf(HITS)
        def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            automaton = held(("automaton", key), lambda: SuffixAutomaton(shared.value, window))
            kind = pa.struct([
                ("n_words", pa.int64()),
                ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                ("items", pa.list_(pa.string())),
            ])
            for texts in batches:
                rows = []
                for t in texts:
                    words = words_of(t.as_py())
                    spans, items = automaton.find(words)
                    rows.append((len(words), [{"start": a, "end": b} for a, b in spans], sorted(map(str, items))))
                counts, spans, found = zip(*rows, strict=True) if rows else ((), (), ())
                arrays = [pa.array(v, kind.field(i).type) for i, v in enumerate((counts, spans, found))]
                yield pa.StructArray.from_arrays(arrays, fields=list(kind))

        return find(text)

    names = []
    for part in benchmark_parts(benchmark):
        name = unused(docs, f"hits_{len(names)}")[0]
        docs = docs.withColumn(name, finder(part))
        names.append(name)
    return docs, names


WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given ranges of words and what stands between them."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


def united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as ranges that are in order and apart from each other."""
    apart: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if apart and apart[-1][1] >= start:
            start, end = apart[-1][0], max(apart.pop()[1], end)
        apart.append((start, end))
    return apart


def remove_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    most_coverage: float = MOST_COVERAGE,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Cut benchmark passages out of ``text``; drop documents they cover beyond ``most_coverage``.

    All columns stay as they are, except ``text`` and, where present, ``n_chars``
    of the documents that lose a passage. Null and empty texts are kept. Every
    part of the benchmark reads the whole text; the last one's step cuts out
    what any of them found.
    """
    spans_type = "array<array<int>>"

    def searcher(items: list[tuple[int | None, str]], cuts: bool):
        shared, key = docs.sparkSession.sparkContext.broadcast(items), uuid.uuid4().hex

        def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            automaton = held(("automaton", key), lambda: SuffixAutomaton(shared.value, window))
            for texts, earlier in batches:
                found, kept, coverage = [], [], []
                for text, before in zip(texts, earlier, strict=True):
                    text, before = text.as_py(), before.as_py()
                    words = words_of(text)
                    spans, _ = automaton.find(words)
                    if before:
                        spans = united([*map(tuple, before), *spans])
                    if cuts:
                        coverage.append(sum(end - start for start, end in spans) / max(len(words), 1))
                        kept.append(without_words(text, spans) if spans else text)
                    else:
                        found.append(spans)
                if cuts:
                    columns = [pa.array(kept, pa.string()), pa.array(coverage, pa.float64())]
                    yield pa.StructArray.from_arrays(columns, ["text", "coverage"])
                else:
                    yield pa.array(found, pa.list_(pa.list_(pa.int32())))

        # A copy of a deterministic function would move below the filter on coverage and read every text twice.
        return F.arrow_udf(search, "struct<text:string,coverage:double>" if cuts else spans_type).asNondeterministic()

    result, spans, text, coverage = unused(docs, "cut", "spans", "cut_text", "coverage")
    kept = docs.withColumn(spans, F.expr(f"cast(array() as {spans_type})"))
    parts = benchmark_parts(benchmark, part_bytes)
    part = next(parts)
    for following in parts:
        kept = kept.withColumn(spans, searcher(part, cuts=False)("text", spans))
        part = following
    kept = kept.withColumn(result, searcher(part, cuts=True)("text", spans)).withColumns(
        {text: F.col(f"{result}.text"), coverage: F.col(f"{result}.coverage")}
    )
    kept = kept.where(F.col(coverage) <= most_coverage)
    changes = {"text": F.col(text)}
    if "n_chars" in docs.columns:
        length = F.when(F.col(coverage) > 0, F.length(text)).otherwise(F.col("n_chars"))
        changes["n_chars"] = length.cast(docs.schema["n_chars"].dataType)
    return kept.withColumns(changes).select(*docs.columns)


def benchmark_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document of ``documents`` repeat a passage of ``benchmark``, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found, names = benchmark_hits(docs, read_table(spark, folder, "benchmark"))

    spans, items = (F.flatten(F.array(*[F.col(f"{n}.{part}") for n in names])) for part in ("spans", "items"))
    # Parts of the benchmark can hit the same words; those count once.
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("hit"))
    counted = F.aggregate(
        F.array_sort(spans),
        start,
        lambda done, span: F.struct(
            F.greatest(done["end"], span["end"]).alias("end"),
            (done["hit"] + F.greatest(span["end"] - F.greatest(done["end"], span["start"]), F.lit(0))).alias("hit"),
        ),
    )
    found = found.withColumns({"hit": counted["hit"], "items": F.array_sort(F.array_distinct(items))})
    return found.select(
        "doc_id",
        F.col(f"{names[0]}.n_words").alias("n_words"),
        F.col("hit").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("hit") > 0).alias("contaminated"),
    )
