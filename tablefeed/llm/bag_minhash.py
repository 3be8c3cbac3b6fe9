"""Weighted MinHash signatures of word shingles, by hierarchical Poisson processes.

A text is a bag of shingles; a shingle's weight is how often it occurs. Weights
are cut into intervals [0, 1), [1, 2), [2, 4), [4, 8) and so on. Each shingle and
interval has a Poisson process whose points carry a time, a slot of the
signature and a weight level. The points depend only on the shingle and the
interval. A slot keeps its earliest point whose level lies below the shingle's
weight, so two texts agree in a slot with the probability of their weighted
Jaccard similarity. A process ends once its time passes the latest slot's,
which for most shingles is after their first point.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np

from tablefeed.llm.common import WORD_BYTES

SHINGLE_WORDS = 5
PIECE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_STEPS = np.array([0x8CB92BA72F3D8DD7, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x589965CC75374CC3], np.uint64)


def _times(number: int, factor: np.uint64) -> np.uint64:
    """Their product modulo 2 ** 64."""
    return np.uint64(number * int(factor) & 0xFFFFFFFFFFFFFFFF)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse, modulo 2 ** 64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, b, np.uint64)])) for b in (_BASE, inverse))


def placed_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in ``data``, which holds only word bytes and spaces, and where it starts."""
    letters = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], letters != 32, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    size = PIECE_BYTES
    while size < len(data):
        size *= 2
    up, down = _powers(size)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(letters * up[: len(letters)])])
    return mixed((sums[ends] - sums[starts]) * down[starts]), starts


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of every lower-cased word of a text, in order. Long texts are read in pieces."""
    rest = text.encode("utf-8", "replace").translate(WORD_BYTES) if text else b""
    found = []
    while len(rest) > PIECE_BYTES:
        cut = rest.rfind(b" ", 0, PIECE_BYTES)
        cut = cut if cut > 0 else rest.find(b" ", PIECE_BYTES)
        if cut < 0:
            break
        found.append(placed_hashes(rest[:cut])[0])
        rest = rest[cut + 1 :]
    return np.concatenate([*found, placed_hashes(rest)[0]])


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of every ``SHINGLE_WORDS`` consecutive words; shorter texts are one shingle."""
    size = min(len(words), SHINGLE_WORDS)
    count = len(words) - size + 1 if size else 0
    total = np.zeros(count, np.uint64)
    for place in range(size):
        total += words[place : place + count] * WORD_STEPS[place]
    return mixed(total)


def bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text and how often each occurs."""
    return np.unique(shingle_hashes(word_hashes(text)), return_counts=True)


def numbered(found: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A bag as a set: one hash for the first occurrence of a shingle, another for its second, and so on."""
    shingles, counts = found
    places = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return mixed(np.repeat(shingles, counts) + places.astype(np.uint64) * _BASE)


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The weighted Jaccard similarity of two bags; 0 when either is empty."""
    if not len(a[0]) or not len(b[0]):
        return 0.0
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = np.minimum(a[1][at_a], b[1][at_b]).sum()
    return float(both / (a[1].sum() + b[1].sum() - both))


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], slots: int) -> np.ndarray:
    """One row of ``slots`` point times per bag; infinite for empty bags."""
    times = np.full(len(bags) * slots, np.inf)
    keys = np.concatenate([b[0] for b in bags] or [np.zeros(0, np.uint64)])
    weights = np.concatenate([b[1] for b in bags] or [np.zeros(0, np.int64)]).astype(float)
    owners = np.repeat(np.arange(len(bags)), [len(b[0]) for b in bags])

    seeds, rates, levels, owner = [], [], [], []
    low, high = 0.0, 1.0
    while len(keys):
        seeds.append(mixed(keys + _times(int(high), _BASE)))
        rates.append(np.full(len(keys), high - low))
        levels.append((np.minimum(weights, high) - low) / (high - low))
        owner.append(owners)
        more = weights > high
        keys, weights, owners = keys[more], weights[more], owners[more]
        low, high = high, high * 2
    if not seeds:
        return times.reshape(len(bags), slots)
    seed, rate, level, at = (np.concatenate(x) for x in (seeds, rates, levels, owner))
    time, point = np.zeros(len(seed)), 0
    while len(seed):
        point += 1
        draw = mixed(seed + _times(point, WORD_STEPS[0]))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / rate
        draw = mixed(draw ^ _BASE)
        slot = (draw & np.uint64(0xFFFFFFFF)) % np.uint64(slots)
        counts = (draw >> np.uint64(32)).astype(float) * 2.0**-32 < level
        np.minimum.at(times, (at * slots + slot.astype(np.int64))[counts], time[counts])
        open_ = time < times.reshape(-1, slots).max(axis=1)[at]
        seed, rate, level, at, time = (x[open_] for x in (seed, rate, level, at, time))
    return times.reshape(len(bags), slots)


def band_keys(texts: Iterable[str | None], bands: int, rows: int) -> list[list[int] | None]:
    """For each text one signed 64-bit key per band of its signature; none for texts without words."""
    found: list[list[int] | None] = []
    group, size = [], 0

    def flush() -> None:
        points = signatures(group, bands * rows).view(np.uint64).reshape(len(group), bands, rows)
        keys = np.arange(bands, dtype=np.uint64) * _BASE
        for row in range(rows):
            keys = mixed(keys + points[:, :, row] * WORD_STEPS[1])
        found.extend(k if len(b[0]) else None for k, b in zip(keys.view(np.int64).tolist(), group, strict=True))

    for text in texts:
        group.append(bag(text))
        size += len(group[-1][0])
        if size > PIECE_BYTES // 8:
            flush()
            group, size = [], 0
    if group:
        flush()
    return found
