"""Finds license statements in texts by ordered signature rules.

The rules in ``license_rules.txt`` are regular expressions over a text's
words. A text is searched only for rules whose keyword it contains. Where finds
overlap, the rule that stands first in the file wins, and finds that lie within
a longer one of equal standing are dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm.common import words_of
from tablefeed.sources.tables import read_table

# Phrases counted wherever they stand, whatever rule covers them.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: bytes
    weight: float
    pattern: re.Pattern


@cache
def rules() -> list[Rule]:
    """The rules in order of priority."""
    lines = resources.files(__package__).joinpath("license_rules.txt").read_text("utf-8").splitlines()
    found = []
    for line in lines:
        if line and not line.startswith("#"):
            label, keyword, weight, pattern = (part.strip() for part in line.split("|", 3))
            found.append(Rule(label, keyword.encode(), float(weight), re.compile(f"(?<= )(?:{pattern})(?= )".encode())))
    return found


@cache
def _keywords() -> dict[bytes, set[bytes]]:
    """The rules' keywords by a part that they share, so that most texts are searched for few of them."""
    found: dict[bytes, set[bytes]] = {}
    for rule in rules():
        shared = next(part for part in (b"licen", b"cc by", b"") if part in rule.keyword)
        found.setdefault(shared, set()).add(rule.keyword)
    return found


@dataclass(frozen=True)
class Scan:
    """``places`` are the first words of the phrases; ``kept`` the finds that no other suppresses."""

    n_words: int
    places: list[tuple[int, str]]
    kept: list[tuple[int, int, Rule]]


@cache
def _places(phrases: tuple[tuple[str, str], ...]) -> list[tuple[bytes, re.Pattern, str]]:
    # A look-ahead finds places that overlap, too.
    return [(p.encode(), re.compile(f"(?<= )(?={re.escape(p)} )".encode()), label) for p, label in phrases]


def scan(text: str | None, phrases: tuple[tuple[str, str], ...] = tuple(PHRASES.items())) -> Scan:
    """Scan one text; null and empty texts have no words and no finds."""
    words = words_of(text)
    joined = b" %b " % b" ".join(words)
    places = []
    for phrase, pattern, label in _places(phrases):
        word = counted = 0
        for m in pattern.finditer(joined) if phrase in joined else ():
            word, counted = word + joined.count(b" ", counted, m.start()), m.start()
            places.append((word - 1, label))
    # A keyword may stand within a longer word, such as bsd in freebsd.
    present = {k for shared, keywords in _keywords().items() if shared in joined for k in keywords if k in joined}
    finds = [
        (order, m.start(), m.end(), rule)
        for order, rule in enumerate(rules())
        if rule.keyword in present
        for m in rule.pattern.finditer(joined)
    ]
    # Kept finds lie apart from each other, so a find can only overlap its two neighbours among them.
    starts: list[int] = []
    kept: dict[int, tuple[int, int, Rule]] = {}
    for _, start, end, rule in sorted(finds, key=lambda f: (f[0], f[1] - f[2])):
        place = bisect_left(starts, start)
        if (place == len(starts) or end <= starts[place]) and (not place or kept[starts[place - 1]][1] <= start):
            starts.insert(place, start)
            kept[start] = (start, end, rule)
    return Scan(len(words), sorted(places), [kept[start] for start in starts])


SCAN = (
    "struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
    "base_labels:string,labels:string,score:double>"
)


def _scan_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64()]
    for texts in batches:
        rows = []
        for text in texts:
            found = scan(text.as_py())
            starts = [start for start, _ in found.places]
            base = {label for _, label in found.places}
            labels = base | {rule.label for _, _, rule in found.kept}
            score = max((rule.weight for _, _, rule in found.kept), default=1.0 if base else 0.0)
            ends = (min(starts, default=None), max(starts, default=None))
            rows.append((found.n_words, len(starts), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), score))
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def license_scan(text: str) -> Column:
    """What a text column says about licenses, as a struct.

    ``n_base`` counts the places of ``PHRASES``, ``first_word`` and
    ``last_word`` are the smallest and largest word they start at (null without
    any), and ``base_labels`` their labels. ``labels`` adds those of the rules,
    and ``score`` is the weight of the strongest find, 0 without any.
    """
    return F.arrow_udf(_scan_texts, SCAN)(text)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Scan every text of ``documents`` for license statements."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", license_scan("text").alias("found")).select("doc_id", "found.*")
