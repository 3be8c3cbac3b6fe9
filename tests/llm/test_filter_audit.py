"""The filter audit against running every filter in every order over plain lists."""

import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tablefeed.llm.filter_audit import audit_documents, failed_filters, order_report

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def plain_failures(rows):
    """The failing filters of every (doc_id, text) as a set of letters."""
    found = []
    for doc_id, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = set()
        if len(words) < 50:
            fails.add("A")
        if 100 * len(set(words)) < 65 * len(words):
            fails.add("B")
        if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text):
            fails.add("C")
        if re.search(r"[#$%&*|]", text):
            fails.add("D")
        if any(i is not None and doc_id is not None and i < doc_id and (t or "") == text for i, t in rows):
            fails.add("E")
        found.append(fails)
    return found


def plain_audit(docs, labels):
    """Runs all 120 orders; docs are (doc_id, text, source), labels (doc_id, quality, toxic)."""
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    fails = plain_failures([(i, t) for i, t, _ in docs])
    out = {}
    for part in {s or "" for _, _, s in docs}:
        rows = [(i, f) for (i, _, s), f in zip(docs, fails, strict=True) if (s or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                removed_by[f] += len(gone)
                failing = sum(f in r[1] for r in rows)
                only = sum(r[1] == {f} for r in rows)
                lost = [sum(r[0] in kind for r in gone) for kind in (good, toxic)]
                out[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), only, *lost]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(removed_by[order[step - 1]])
    return out


def test_audit_equals_running_every_order(spark, documents, tmp_path):
    prose = " ".join(f"word{i}" for i in range(60))
    texts = [prose, prose, None, "", "SHOUT " * 60, prose + " 100%", "a b " * 40, prose.upper(), "é" * 30, prose + "\x0b|"]
    rows = [(i, texts[i * 7 % len(texts)], None, ["web", "web", None, "", "books"][i % 5]) for i in range(80)]
    rows += [(3, rows[3][1], None, "web"), (90, "x\x1cy " * 60, None, "wiki")]  # a repeated row; not a white space
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 80, 2)] + [(4, 1, 0), (4, 1, 0)]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = audit_documents(spark, str(tmp_path)).collect()
    want = plain_audit([(i, t, s) for i, t, _, s in rows], labels)
    assert len(got) == len(want) == 4 * 600
    assert {(r.part, r.filter_order, r.step): [r[c] for c in COLUMNS] for r in got} == want


@pytest.mark.parametrize("rows", [[], [(None, "a", None, None), (None, "a", None, None), (1, "a", None, None)]])
def test_missing_ids_and_empty_tables(spark, documents, tmp_path, rows):
    failed = failed_filters(documents(rows), str(tmp_path / "work"))
    assert sorted(r.failures & 16 for r in failed.collect()) == [0] * len(rows)
    assert order_report(failed, F.lit(None), F.lit(True)).count() == (600 if rows else 0)
