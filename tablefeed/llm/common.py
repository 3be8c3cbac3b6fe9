"""Staging, column names and word splitting shared by the corpus operators."""

from __future__ import annotations

import gc
import re
import uuid
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.workspace import checkpoint_root

T = TypeVar("T")

# Bytes of a word stay, A-Z become a-z, and everything else becomes a space.
# Every byte of a character beyond ASCII belongs to a word.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text, in order; none for null."""
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split() if text else []


PIECE_BYTES = 1 << 20
WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def pieces(text: bytes, size: int = PIECE_BYTES, at: re.Pattern = WHITE_SPACE) -> Iterator[bytes]:
    """Cut a long text where ``at`` matches, each time at the first match past ``size`` bytes.

    What is made of a very long text then never stands in memory whole.
    """
    start = 0
    while len(text) - start > size and (found := at.search(text, start + size)):
        yield text[start : found.end()]
        start = found.end()
    yield text[start:] if start else text


_held: dict = {}


def held(key: tuple, make: Callable[[], T]) -> T:
    """What ``make`` returned, kept by this worker process until another key is asked for.

    Worker processes outlive their tasks. Keeping one operator's state at a time
    lets the next one have the memory.
    """
    if key not in _held:
        _held.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
        _held[key] = make()
    return _held[key]


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder name for this run's tables, on the shared checkpoint storage."""
    return f"{checkpoint_root(spark)}/corpus/{label}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that no later step recomputes it."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, *names: str) -> list[str]:
    """Column names like ``names`` that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        found.append(name)
    return found


def fold(key: Column, parts: int) -> Column:
    """Which of ``parts`` equal shares a key falls in: the CRC-32 of its text, modulo ``parts``."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(parts))
