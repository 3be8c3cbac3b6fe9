"""Packing against exhaustive search on small instances, and a round trip through the vocabulary."""

import os
import random
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablefeed.llm.packing import Plan, pack, pack_documents, packed_sequences, reduce_by_dominance


def fewest(lengths, size):
    """The fewest sequences that hold all pieces, by trying every way to fill the next one."""

    @lru_cache(maxsize=None)
    def search(rest):
        if not rest:
            return 0
        best = len(rest)

        def fill(left, start, room):
            nonlocal best
            best = min(best, 1 + search(left))
            for i in range(start, len(left)):
                if left[i] <= room and (i == start or left[i] != left[i - 1]):
                    fill(left[:i] + left[i + 1 :], i, room - left[i])

        fill(rest[1:], 0, size - rest[0])
        return best

    return search(tuple(sorted(lengths, reverse=True)))


def places(plan, counts):
    """(sequence, offset, length) of every piece, from the placements."""
    found = []
    for length, n in counts.items():
        own = sorted(p for p in plan.placements if p[0] == length)
        for number in range(n):
            _, first, copies, sequence, offset = [p for p in own if p[1] <= number][-1]
            found.append((sequence + (number - first) // copies, offset + (number - first) % copies * length, length))
    return sorted(found)


def check_gapless(found, size):
    end = Counter()
    for sequence, offset, length in found:
        assert offset == end[sequence]
        end[sequence] += length
    assert all(n <= size for n in end.values())
    return len(end)


@pytest.mark.parametrize("seed", range(300))
def test_reduction_keeps_a_best_packing(seed):
    rng = random.Random(seed)
    size = rng.choice([10, 17, 30])
    lengths = [rng.randint(rng.choice([1, 3, 5]), size) for _ in range(rng.randint(0, 11))]
    plan = Plan(size)
    left = reduce_by_dominance(dict(Counter(lengths)), plan)
    rest = [x for x, n in left.items() for _ in range(n)]
    assert plan.sequences + fewest(rest, size) == fewest(lengths, size)
    whole = pack(dict(Counter(lengths)), size)
    assert check_gapless(places(whole, Counter(lengths)), size) == whole.sequences <= fewest(lengths, size) + 1


def test_many_pieces_need_hardly_more_than_their_tokens():
    rng = random.Random(5)
    counts = Counter(min(2048, int(rng.lognormvariate(5.5, 1.2)) + 1) for _ in range(20_000))
    plan = pack({x: n * 10**6 for x, n in counts.items()})
    assert plan.sequences <= 1.001 * 10**6 * sum(x * n for x, n in counts.items()) / 2048 and len(plan.placements) < 20_000
    assert check_gapless(places(pack(counts), counts), 2048) == pack(counts).sequences


def test_documents_come_back_from_their_sequences(spark, documents, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["plain", "Words,", "naïve", "x1", "it's"], k=rng.randint(0, 90)))) for i in range(150)]
    rows += [(200, None), (201, "long " * 5000), (7, rows[7][1]), (None, "no id")]
    docs = documents([(i, t, None, None) for i, t in rows])
    docs.repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    want = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in rows]

    got = pack_documents(spark, str(tmp_path)).collect()
    pieces = []
    for doc_id, ids in want:
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[at : at + 2048], "<u4").tobytes()
            pieces.append((doc_id or -1, piece, at, len(part) // 4, zlib.crc32(part)))
    assert sorted((r.doc_id or -1, r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(pieces)
    total = check_gapless(sorted((r.sequence_id, r.offset, r.length) for r in got), 2048)
    assert total == -(-sum(len(ids) for _, ids in want) // 2048)

    # Short documents come back whole, and long ones in order of their places.
    packed = [np.frombuffer(r.ids, "<u4").tolist() for r in packed_sequences(docs, size=64).collect()]
    assert max(map(len, packed)) <= 64
    assert sum(map(len, packed)) == sum(len(ids) for _, ids in want)
    found = {tuple(part) for ids in packed for part in np.split(ids, np.flatnonzero(np.array(ids) == 0) + 1)}
    assert {tuple(ids) for _, ids in want if len(ids) <= 64} <= {tuple(int(i) for i in part) for part in found}
    assert packed_sequences(docs.limit(0)).count() == 0
