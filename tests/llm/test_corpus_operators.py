"""Mixing, duplicates, search and the trained models on small tables made here."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefeed.llm import language, quality
from tablefeed.llm.bag_minhash import bag, overlap, signatures
from tablefeed.llm.mixing import mix, mix_documents, source_targets, steady_chance, text_size
from tablefeed.llm.near_duplicates import (
    _keys,
    drop_near_duplicates,
    duplicate_classes,
    rarest_shingles,
    similar_texts,
    text_node,
)
from tablefeed.llm.top_k import SortedLists, top_k


def plain_targets(sizes, share=1.5, most=2.0):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_, targets = share * sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return targets


@pytest.mark.parametrize(
    "sizes", [{"a": 10, "b": 900, "ä": 30, None: 5}, {"a": 0, "b": 0}, {"x": 7}, {f"s{i}": 3 + i * i for i in range(11)}]
)
def test_targets_equal_resharing_step_by_step(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
    got = {r.source: r.target for r in source_targets(rows).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def test_mix_meets_targets_and_repeats_itself(spark, documents):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 60), None, rng.choice(["a", "a", "a", "b", "c", None])) for i in range(600)]
    docs = documents([*rows, (600, None, None, "a"), (5, "w w", None, "b"), (5, "w w", None, "b")])
    docs = docs.withColumnRenamed("lang", "tilt").withColumnRenamed("n_chars", "size")  # names of its own
    got = mix(docs, text_size(), steady_chance("doc_id", "text")).collect()
    assert len(got) == 603 and {r.copies for r in got} <= {0, 1, 2}
    for source in ("a", "b", "c", None):
        own = [r for r in got if r.source == source]
        assert sum(r.copies * r._size for r in own) == pytest.approx(own[0].target, rel=0.01)
    again = mix(docs.repartition(5), text_size(), steady_chance("doc_id", "text")).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in got)
    assert mix(docs.limit(0), text_size(), steady_chance("doc_id", "text")).count() == 0


def test_a_source_of_repeated_rows_meets_its_target(spark, documents, tmp_path):
    docs = documents([(1, "w " * 10, None, "a")] * 1000 + [(2, "w " * 5, None, "a")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = mix_documents(spark, str(tmp_path)).collect()
    assert sum(r.taken for r in got) == pytest.approx(got[0].target, abs=30)


def test_priors_are_tilted_until_the_target_is_met(spark, documents):
    docs = documents([(i, "w " * 10, None, "a" if i % 2 else "b") for i in range(2000)])
    prior = F.when(F.col("doc_id") % 4 < 2, 0.5).otherwise(1.5)
    got = mix(docs, text_size(), steady_chance("doc_id"), prior, weights=(1.0,), share=1.2).collect()
    often = [r.copies for r in got if r.doc_id % 4 >= 2]
    seldom = [r.copies for r in got if r.doc_id % 4 < 2]
    assert sum(often) + sum(seldom) == pytest.approx(2400, abs=4)
    assert np.mean(often) > 2 * np.mean(seldom)


def test_signatures_estimate_the_weighted_overlap():
    rng = np.random.default_rng(2)
    keys = np.unique(rng.integers(1, 2**62, 80).astype(np.uint64))
    left = rng.choice([1, 2, 5, 17], len(keys))
    right = np.where(rng.random(len(keys)) < 0.6, left, 3)
    points = signatures([(keys, left), (keys[:60], right[:60]), (keys[:0], left[:0])], 4000)
    assert np.mean(points[0] == points[1]) == pytest.approx(overlap((keys, left), (keys[:60], right[:60])), abs=0.03)
    assert np.isinf(points[2]).all()


def plain_classes(rows):
    label = {i: i for i, _ in rows}

    def root(i):
        return i if label[i] == i else root(label[i])

    bags = {i: bag(t) for i, t in rows}
    for i, a in rows:
        for j, b in rows:
            if i < j and a is not None and (a == b or overlap(bags[i], bags[j]) >= 0.8):
                first, second = sorted((root(i), root(j)))
                label[second] = first
    return {i: root(i) for i, _ in rows}


def test_classes_equal_comparing_every_pair(spark, documents):
    rng = random.Random(3)
    rows = []
    for _ in range(12):
        words = [f"w{rng.randint(0, 400)}" for _ in range(rng.choice([3, 40, 120]))]
        for _ in range(rng.randint(1, 9)):
            rows.append((len(rows), " ".join(words)))
            for _ in range(rng.randint(0, 3)):  # drifts away from the first one
                words[rng.randrange(len(words))] = f"n{rng.randint(0, 400)}"
    rows += [(len(rows) + i, t) for i, t in enumerate([None, None, "", "", "!!", "one", "one", "ONE."])]
    docs = documents([(i, t, None, None) for i, t in rows])
    classes = {}
    for r in duplicate_classes(docs).collect():
        classes.setdefault(("none", r.doc_id) if r.label is None else bytes(r.label), []).append(r.doc_id)
    got = {i: min(ids) for ids in classes.values() for i in ids}
    assert got == plain_classes(rows)
    kept = drop_near_duplicates(docs.union(docs).withColumnRenamed("lang", "node"))
    assert sorted(r.doc_id for r in kept.where("text is not null").collect()) == sorted(
        {first for i, first in got.items() if dict(rows)[i] is not None}
    )
    assert kept.where("text is null").count() == 4
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_only_rows_within_the_bounds_are_scored():
    rng = np.random.default_rng(5)
    vectors, queries = np.floor(rng.normal(0, 256, (2000, 64))), np.floor(rng.normal(0, 256, (20, 64)))
    lists = SortedLists(vectors)
    for query, left, (rows, scores) in zip(queries, lists.candidates(queries, 6), lists.search(queries, 6), strict=True):
        products = vectors @ query
        assert len(left) < len(vectors)
        assert sorted(scores) == sorted(products)[-6:] and (products[rows] == scores).all()


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(0)
    vectors = np.round(rng.normal(0, 0.3, (300, 8)), 2)
    vectors[50:90] = vectors[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (None, [0.5] * 8), (903, [float("inf")] * 8)]
    table = spark.createDataFrame([*rows, *odd], "vec_id bigint, embedding array<double>")
    got = top_k(table, F.col("vec_id") % 10 == 0, k=5, block_rows=60, query_rows=9).collect()
    whole = np.floor(vectors * 256).astype(int)
    for query in range(0, 300, 10):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert own == [(n + 1, i, scores[i]) for n, i in enumerate(best)]
    assert len(got) == 150
    assert top_k(table.where("vec_id = 0"), F.lit(True)).count() == 0
    assert top_k(table.limit(0), F.lit(True)).count() == 0


ENDINGS = {"xx": ["ka", "ko", "kuri"], "yy": ["lente", "mi", "le"]}


def made_text(lang, rng, length):
    """Made-up words of a made-up language."""
    return " ".join("".join(rng.choices(ENDINGS[lang], k=rng.randint(1, 3))) for _ in range(length))


def test_languages_are_told_apart_on_texts_not_trained_on(spark):
    rng = random.Random(5)
    rows = [(lang, made_text(lang, rng, rng.randint(1, 40))) for lang in ENDINGS for _ in range(150)]
    table = "lang string, text string"
    model = language.fit(spark.createDataFrame([*rows, (None, "ka ko"), ("xx", None), ("xx", "")], table))
    fresh = [(lang, made_text(lang, rng, 6)) for lang in ENDINGS for _ in range(60)]
    docs = spark.createDataFrame([*fresh, ("und", None), ("und", ""), ("und", "12 !?"), ("xx", "ka ko " * 300_000)], table)
    got = docs.select("lang", language.predict_language(spark, "text", model).alias("p")).select("lang", "p.*").collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.97
    assert all(r.lang_pred == "und" and r.score == 0 for r in got if r.lang == "und")
    nothing = language.fit(docs.limit(0))
    assert {r.p.lang_pred for r in docs.select(language.predict_language(spark, "text", nothing).alias("p")).collect()} == {"und"}


def test_quality_ranks_held_out_texts(spark, documents):
    rng = random.Random(6)
    good = [made_text("xx", rng, 30) for _ in range(220)]
    bad = [made_text("xx", rng, 15).upper().replace(" ", "!! ") for _ in range(110)] + ["same " * 30] * 30
    docs = documents([(i, t, None, None) for i, t in enumerate([*good, *bad])])
    marks = [(i, int(i < 220)) for i in range(360) if i % 3]
    labels = spark.createDataFrame([*marks, (0, 1), (0, 0), (1, None), (None, 1)], "doc_id bigint, good int")
    model = quality.fit(docs, labels)
    scores = model.scores([*good[::3], *bad[::3], None, ""])
    assert np.mean((scores[:-2] > 0.5) == ([True] * len(good[::3]) + [False] * len(bad[::3]))) > 0.95
    assert ((scores >= 0) & (scores <= 1)).all()
    assert quality.fit(docs, labels.limit(0)).scores(["a", None]).shape == (2,)
    full = labels.withColumnRenamed("good", "quality")
    kept = quality.keep_good_documents(docs.withColumnRenamed("lang", "score").union(documents([(999, " ", "x", None)])), full)
    assert {r.doc_id for r in kept.collect()} >= set(range(0, 200)) - {0}
    assert "score" in kept.columns and kept.where("doc_id = 999").count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_similar_texts_share_one_of_their_rarest_shingles(spark, documents, tmp_path, seed):
    rng = random.Random(seed)
    base = [rng.choice("abcdefgh") for _ in range(60)]
    texts = {" ".join(rng.choice("xyz") if rng.random() < edits else w for w in base) for edits in (0.0, 0.01, 0.03, 0.06) for _ in range(25)}
    texts |= {"a " * n for n in (5, 40, 44, 60)} | {"one", "two words"}
    rows = spark.createDataFrame([(t.encode(), t) for t in texts], "node binary, text string")
    met = {}
    for r in rarest_shingles(rows, str(tmp_path / "work"), 0.8).collect():
        met.setdefault(r.key, []).append((r.size, bytes(r.node).decode(), r.early))
    pairs = {tuple(sorted((a[1], b[1]))) for found in met.values() for a in found for b in found if a[2] and a[0] <= b[0]}
    similar = {(a, b) for a in texts for b in texts if a < b and overlap(bag(a), bag(b)) >= 0.8}
    assert similar <= pairs


def test_edited_copies_of_an_original_take_few_comparisons_each(spark, documents, tmp_path):
    rng = random.Random(4)
    for copies in (100, 400):
        base = [f"w{rng.randrange(500)}" for _ in range(150)]
        texts = [base] + [[*base[: (n := rng.randrange(150))], f"e{rng.randrange(10**12)}", *base[n + 1 :]] for _ in range(copies)]
        docs = documents([(i, " ".join(t), None, None) for i, t in enumerate(texts)])
        sketches = docs.select(text_node().alias("node"), F.arrow_udf(_keys, "array<bigint>")("text").alias("keys"))
        similar_texts(sketches, docs, str(tmp_path / str(copies)))
        assert sum(spark.read.parquet(str(p)).count() for p in (tmp_path / str(copies)).glob("compared-*")) < 5 * copies


def test_copies_with_many_edits_take_few_comparisons_each(spark, documents, tmp_path):
    """Up to eight edits each: some copies are similar to the original, the others to nothing."""
    rng = random.Random(7)
    base, copies = [f"w{rng.randrange(500)}" for _ in range(150)], 300
    texts = [" ".join(base)]
    for _ in range(copies):
        places = set(rng.sample(range(150), rng.randint(1, 8)))
        texts.append(" ".join(f"e{rng.randrange(10**12)}" if n in places else w for n, w in enumerate(base)))
    docs = documents([(i, t, None, None) for i, t in enumerate(texts)])
    sketches = docs.select(text_node().alias("node"), F.arrow_udf(_keys, "array<bigint>")("text").alias("keys"))
    linked = similar_texts(sketches, docs, str(tmp_path / "work")).count()
    classes = list(plain_classes(list(enumerate(texts))).values())
    assert linked == sum(classes.count(c) > 1 for c in classes)
    assert sum(spark.read.parquet(str(p)).count() for p in (tmp_path / "work").glob("compared-*")) < 5 * copies


def test_every_language_is_learned(spark):
    rows = [(f"l{n}", f"{chr(97 + n % 26) * 3}{chr(97 + n // 26) * 2} word") for n in range(300) for _ in range(3)]
    model = language.fit(spark.createDataFrame(rows, "lang string, text string"), sample_rows=100)
    assert len(model.languages) == 300


def test_large_components_are_scored_exactly(spark):
    vectors = [(0, [1e12, 1.0]), (1, [1e12, 0.5]), (2, [1e12, -0.5]), (3, [-1e3, 0.0]), (4, [1e1, 1.0])]
    table = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>")
    got = [(r.rank, r.vec_id, r.score) for r in top_k(table, F.col("vec_id") == 4, k=5).orderBy("rank").collect()]
    whole = {i: [int(x * 256) for x in v] for i, v in vectors}
    scores = sorted((-sum(a * b for a, b in zip(whole[4], v, strict=True)), i) for i, v in whole.items() if i != 4)
    assert got == [(n, i, -score) for n, (score, i) in enumerate(scores, 1)]
    beyond = top_k(table, F.col("vec_id") == 0, k=2).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in beyond] == [(1, 2**63 - 1), (2, 2**63 - 1)]
