"""Collocations against counting every phrase over plain lists."""

import random
import re
from collections import Counter, defaultdict

from tablefeed.llm import collocations as operator
from tablefeed.llm.collocations import collocations, counted_runs, document_collocations, phrase_counts


def plain_collocations(rows, fewest=30, most=2000):
    """``(lang, rank, phrase, a, l, r, n, score)`` for (lang, text) rows."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(a for p, a in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= fewest}
        covered = Counter()
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    covered[p[i : i + k]] = max(covered[p[i : i + k]], a)
        found = []
        for p, a in candidates.items():
            if covered[p] and 100 * covered[p] >= 80 * a:
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n, -score))
    return sorted(out)


def texts(seed):
    rng = random.Random(seed)
    words = ["new", "York", "city", "hall", "of", "the", "Ärger", "ärger", "a-b", "x y", "\x1c"]
    weights = [5, 1, 2, 1, 9, 9, 1, 1, 1, 1, 1]
    rows = []
    for i in range(400):
        parts = []
        for _ in range(rng.randint(0, 25)):
            parts += rng.choice([["new", "york", "city"], ["New", "York", "City", "Hall"], rng.choices(words, weights, k=rng.randint(1, 6))])
            parts[-1] += rng.choice(["", "", "", ".", ", ", "\n", "\t", ";;"])
        rows.append((i, " ".join(parts), rng.choice(["en", "en", "de", None, "und"]), None))
    # A repeated text, whose only way on is always the same, a null one and an empty one.
    return rows + [(500 + i, "one two three four five six", "en", None) for i in range(40)] + [(600, None, "en", None), (601, "", "fr", None)]


def test_collocations_equal_counting_every_phrase(spark, documents, tmp_path):
    rows = texts(1)
    documents(rows).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(map(tuple, document_collocations(spark, str(tmp_path)).collect()))
    want = plain_collocations([(lang, text) for _, text, lang, _ in rows])
    assert got == want and len(want) > 30


def test_lower_limits_and_no_rows(documents):
    rows = texts(2)
    got = sorted(map(tuple, collocations(documents(rows), fewest=3, most=40).collect()))
    assert got == plain_collocations([(lang, text) for _, text, lang, _ in rows], 3, 40)
    assert collocations(documents([])).count() == 0


def test_nodes_with_one_way_on_are_part_of_their_edge(documents):
    rows = [(i, "one two three four five", "en", None) for i in range(30)]
    found = {r.phrase: (r.n, r.from_words) for r in phrase_counts(documents(rows)).collect()}
    assert found["one two three four"] == found["two three four five"] == (30, 3)
    assert "one two three" not in found and found["three four five"] == (30, 3) and found[""] == (150, 0)


def test_rare_runs_are_not_kept(documents):
    """Words in random order: nearly every run of two occurs once, so little more than the words is left to shuffle."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(1000)]
    rows = [(i, " ".join(rng.choices(words, k=500)) + ". new york city hall", "en", None) for i in range(40)]
    runs = counted_runs(documents(rows).repartition(1).selectExpr("lang", "cast(text as binary) text"), 30).collect()
    assert len(runs) < 1100 and sum(r.n for r in runs) == 40 * 504
    assert {r.run: r.n for r in runs}["new york city hall"] == 40


def test_pieces_longer_than_a_stretch(documents, monkeypatch):
    monkeypatch.setattr(operator, "PIECE_BYTES", 40)
    monkeypatch.setattr(operator, "WORDS_AT_ONCE", 7)
    rows = [(i, "a b c a b d " * 30 + "." + " e f" * 9, "en", None) for i in range(3)]
    batches = documents(rows).selectExpr("lang", "cast(text as binary)").toArrow().to_batches()
    begun = [len(text.split()[:words]) for _, text, words in operator.stretches(iter(batches))]
    assert sum(begun) == 3 * 198 and max(begun) == 7
    found = Counter()
    for _, text, words in operator.stretches(iter(batches)):
        every = text.split()
        found.update(tuple(every[i : i + 4]) for i in range(len(every[:words])))
    assert found[b"a", b"b", b"c", b"a"] == 90 and found[b"b", b"d", b"a", b"b"] == 87
