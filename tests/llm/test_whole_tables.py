"""Whole jobs over a small folder of tables made here, against plain-Python versions."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tablefeed.llm.decontamination import benchmark_report
from tablefeed.llm.language import document_languages
from tablefeed.llm.quality import document_quality
from tablefeed.llm.tokens import read_vocabulary
from test_text_operators import plain_hits, plain_words

PASSAGE = " ".join(f"item{i}" for i in range(40))


def sentence(rng, length=80):
    """Made-up words, in lower case and with few marks."""
    return " ".join(rng.choice("kst") + rng.choice("aeio") + rng.choice("lmnr") + str(rng.randrange(30)) for _ in range(length))


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    good = [(i, sentence(rng), "xa", "s") for i in range(200)]
    bad = [(200 + i, " ".join(w.upper() + "!!" for w in sentence(rng, 30).split()), "xb", "s") for i in range(200)]
    copies = [(400 + i, good[i][1], "xa", "s") for i in range(20)]
    near = [(420 + i, good[20 + i][1] + " end", "xa", "s") for i in range(20)]
    planted = [(440, f"{good[50][1]} {PASSAGE.title()}", "xa", "s"), (441, PASSAGE[:120], "xa", "s")]
    return [*good, *bad, *copies, *near, *planted, (442, None, None, None), (443, "", "xa", "s")]


@pytest.fixture
def folder(spark, documents, rows, tmp_path):
    def write(marks=lambda i: int(not 200 <= i < 400), languages=lambda i, lang: lang):
        home = str(tmp_path / str(len(list(tmp_path.iterdir()))))
        documents([(i, t, languages(i, lang), s) for i, t, lang, s in rows]).write.parquet(f"{home}/documents.parquet")
        labels = [(i, marks(i), 0) for i, *_ in rows]
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{home}/labels.parquet")
        items = [(1, PASSAGE), (2, "item3 item4 item5"), (3, "not there"), (4, None)]
        spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{home}/benchmark.parquet")
        return home

    return write


def test_held_out_labels_never_change_a_score(spark, rows, folder):
    scored = sorted(document_quality(spark, folder()).collect())
    assert [r.doc_id for r in scored] == [i for i, *_ in rows]
    assert all(r.held_out == (fold(r.doc_id, 4) == 2) and r.predicted == (r.score >= 0.7) for r in scored)
    held = [r for r in scored if r.held_out and r.doc_id < 400]
    assert np.mean([r.predicted == (r.doc_id < 200) for r in held]) > 0.95
    flipped = folder(marks=lambda i: int(not 200 <= i < 400) ^ (fold(i, 4) == 2))
    assert sorted(document_quality(spark, flipped).collect()) == scored


def test_held_out_languages_never_change_a_prediction(spark, rows, folder):
    found = sorted(document_languages(spark, folder()).collect())
    assert [r.doc_id for r in found] == [i for i, *_ in rows]
    assert all(r.held_out == (fold(r.doc_id, 5) == 0) for r in found)
    assert {r.lang_pred for r in found} <= {"xa", "xb", "und"} and all(r.lang_pred == "und" for r in found if r.doc_id > 441)
    changed = folder(languages=lambda i, lang: "zz" if fold(i, 5) == 0 else lang)
    assert sorted(document_languages(spark, changed).collect()) == found


def test_benchmark_report_equals_a_search_for_every_window(spark, rows, folder):
    items = [(1, PASSAGE), (2, "item3 item4 item5"), (3, "not there"), (4, None)]
    got = {r.doc_id: r for r in benchmark_report(spark, folder()).collect()}
    assert len(got) == len(rows) and got[440].n_items == 2
    for i, text, *_ in rows:
        hit, found = plain_hits(text, items, 10)
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        expected = (len(plain_words(text)), len(hit), len(found), digest, bool(hit))
        assert (got[i].n_words, got[i].n_hit, got[i].n_items, got[i].items_sha256, got[i].contaminated) == expected


def test_pipeline_keeps_clean_documents_once_and_in_order(spark, rows, folder):
    got = sorted(corpus_pipeline.run(spark, folder()).collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in got]
    assert ids == sorted(ids) and [r.start for r in got] == [sum(r.n_tokens for r in got[:i]) for i in range(len(got))]
    kept = set(ids)
    assert not kept & {*range(200, 400), 441, 442, 443}
    pairs = [(i, 400 + i) for i in range(40)]
    assert all(len(kept & {a, b}) == 1 for a, b in pairs) and kept >= set(range(40, 200)) - {50}
    # One source grows to 150 % of its words, so every document is there once or twice.
    assert max(ids.count(i) for i in kept) == 2 and 1.4 < len(ids) / len(kept) < 1.6
    whole, texts = Tokenizer.from_str(read_vocabulary()), {i: t for i, t, *_ in rows}
    for r in got:
        if r.doc_id != 440:
            tokens = [*whole.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
            assert r.ids_crc32 == zlib.crc32(np.array(tokens, "<u4").tobytes())
