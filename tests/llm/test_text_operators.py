"""License scans, benchmark passages and token ids against plain-Python versions."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablefeed.llm.decontamination import SuffixAutomaton, benchmark_hits, remove_benchmark
from tablefeed.llm.licenses import PHRASES, license_scan, rules, scan
from tablefeed.llm.preferences import format_preferences, gather_turns
from tablefeed.llm.token_counts import length_report
from tablefeed.llm.token_files import open_token_file, read_token_files, write_token_files
from tablefeed.llm.tokens import PieceEncoder, read_vocabulary

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_hits(text, items, window):
    words, hit, found = plain_words(text), set(), set()
    for item, content in items:
        own = plain_words(content)
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    return hit, found


def test_automaton_finds_what_a_search_for_every_window_finds():
    rng = random.Random(4)
    for _ in range(400):
        letters = "abcd"[: rng.randint(2, 4)]
        items = [(i, " ".join(rng.choices(letters, k=rng.randint(0, 9)))) for i in range(4)]
        text = " ".join(rng.choices(letters + "z", k=rng.randint(0, 40)))
        spans, found = SuffixAutomaton(items, window=5).find([w.encode() for w in plain_words(text)])
        assert ({i for a, b in spans for i in range(a, b)}, found) == plain_hits(text, items, 5)


def test_benchmark_passages_are_cut_and_mostly_copied_documents_dropped(spark, documents):
    passage = "one two three four five six seven eight nine ten eleven"
    own = " ".join(f"own{i}" for i in range(30))
    docs = documents(
        [(1, f"{own}. {passage.upper()}! End.", "en", "a"), (2, passage, "en", "a"), (3, own, "en", None), (4, None, None, "a"), (5, "", "en", "a")]
    )
    docs = docs.withColumnRenamed("lang", "hits_0")  # a name the operator would use itself
    items = spark.createDataFrame([(7, passage), (8, None), (None, ""), (7, passage)], "item_id bigint, text string")
    kept = {r.doc_id: r for r in remove_benchmark(docs, items).collect()}
    assert sorted(kept) == [1, 3, 4, 5]
    assert kept[1].text == f"{own}. ! End." and kept[1].n_chars == len(kept[1].text)
    assert kept[3].text == own and kept[4].text is None and kept[5].text == ""
    assert remove_benchmark(docs, items.limit(0)).count() == 5
    found, (name,) = benchmark_hits(docs.limit(0), items)
    assert found.select(f"{name}.n_words").collect() == []


def test_a_benchmark_in_parts_is_cut_like_one_in_a_single_part(spark, documents):
    shared = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(shared[7 * i : 7 * i + 14])) for i in range(6)]  # neighbours overlap by seven words
    items += [(10 + i, " ".join(f"p{i}x{j}" for j in range(12))) for i in range(4)]
    own = [f"own{i}" for i in range(52)]
    docs = documents(
        [
            (1, " ".join([*own, *shared[:49], *own]), "en", "a"),
            (2, " ".join([*own, *(text for _, text in items[6:])]), "en", "a"),  # 48 of 100 words
            (3, " ".join([*own[:40], *(text for _, text in items[6:])]), "en", "a"),
            (4, None, None, "a"),
        ]
    )
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    kept = {r.doc_id: r for r in remove_benchmark(docs, benchmark, part_bytes=250).collect()}
    assert kept == {r.doc_id: r for r in remove_benchmark(docs, benchmark).collect()}
    assert sorted(kept) == [1, 2, 4]
    assert kept[1].text.split() == own * 2 and kept[2].text.split() == own


def test_license_phrases_are_counted_at_every_place(spark, documents):
    texts = [
        "CC-BY cc by, mit license; Apache License 2.0",
        "GNU General Public License, version 3 or any later version",
        None,
        "",
        "accby license",
        "cc by " * 300,
    ]
    rows = documents([(i, t, None, None) for i, t in enumerate(texts)]).select("doc_id", license_scan("text").alias("s")).collect()
    for row in rows:
        words = plain_words(texts[row.doc_id])
        places = [
            (i, label)
            for phrase, label in PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in places]
        assert (row.s.n_words, row.s.n_base) == (len(words), len(places))
        assert (row.s.first_word, row.s.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.s.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.s.base_labels.split(","))) <= set(row.s.labels.split(","))


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc-4.0"]),  # not the shorter cc-by inside it
        ("GNU Lesser General Public License version 2.1", ["lgpl-2.1"]),
        ("3-clause BSD license, or AGPLv3", ["bsd-3-clause", "agpl-3.0"]),
        ("no licence here", []),
        ("0BSD", ["0bsd"]),  # from here on, the keyword is only part of a word
        ("FreeBSD license", ["bsd-2-clause"]),
        ("LGPLv2.1", ["lgpl-2.1"]),
        ("GPL3", ["gpl-3.0"]),
        ("MPL2.0", ["mpl-2.0"]),
        ("Beerware license", ["beerware"]),
    ],
)
def test_overlapping_license_finds_leave_the_most_specific(text, labels):
    assert [rule.label for _, _, rule in scan(text).kept] == labels


FOUNDATION = "as published by the Free Software Foundation"


@pytest.mark.parametrize(
    ("text", "label"),
    [
        (f"GNU General Public License {FOUNDATION}, either version 3 of the License, or (at your option) any later version.", "gpl-3.0-or-later"),
        (f"GNU General Public License {FOUNDATION}; either version 2 of the License, or (at your option) any later version.", "gpl-2.0-or-later"),
        (f"GNU Lesser General Public License {FOUNDATION}; either version 2.1 of the License, or (at your option) any later version.", "lgpl-2.1-or-later"),
        (f"GNU Affero General Public License {FOUNDATION}, either version 3 of the License, or (at your option) any later version.", "agpl-3.0-or-later"),
        (f"GNU General Public License {FOUNDATION}; version 2 of the License.", "gpl-2.0"),
        (f"version 2 of the GNU General Public License {FOUNDATION}.", "gpl-2.0"),
    ],
)
def test_standard_notices_name_their_version(text, label):
    assert [rule.label for _, _, rule in scan(text).kept] == [label]


def texts_of(pattern):
    """Every text that a rule's pattern describes, with two words for a wildcard."""

    def choices(at):
        found = []
        while True:
            texts = [""]
            while at < len(pattern) and pattern[at] not in "|)":
                if pattern[at] == "(":
                    part, at = choices(at + 1)
                elif pattern[at] == "[":
                    part, at = list(pattern[at + 1 : pattern.index("]", at)]), pattern.index("]", at)
                elif pattern[at] == ".":
                    part, at = ["some words"], pattern.index("}", at)
                else:
                    part = [pattern[at]]
                at += 1
                if pattern[at : at + 1] == "?":
                    part, at = ["", *part], at + 1
                texts = [a + b for a in texts for b in part]
            found += texts
            if pattern[at : at + 1] != "|":
                return found, at
            at += 1

    return choices(0)[0]


def test_every_license_rule_fires_on_texts_of_its_own():
    for rule in rules():
        texts = texts_of(rule.pattern.pattern.decode().removeprefix("(?<= )(?:").removesuffix(")(?= )"))
        assert all(rule.keyword.decode() in text for text in texts), rule
        assert any(found is rule for text in texts for _, _, found in scan(text).kept), rule


ODD_TEXTS = ["", None, "a..b .. it's THE end.", "ALİ. ΣΑΣ. é, É. ½.", "1.5, 3. a_b.", "x" * 90 + ". Y", "<|endoftext|>. b", "K. \x1fy", "naïve,Été. 3×4÷2 ñ1é\u0301 l'été, «oui»—ÿ"]


def test_cached_encoding_equals_encoding_whole_texts():
    vocabulary = read_vocabulary()
    whole = Tokenizer.from_str(vocabulary)
    for text, ids in zip(ODD_TEXTS, PieceEncoder(vocabulary).encode(ODD_TEXTS), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_token_files_return_every_document_in_order(spark, documents, tmp_path):
    rows = [(9 - i, t, None, None) for i, t in enumerate(ODD_TEXTS)] + [(4, "a copy", None, None), (None, "no id", None, None)]
    manifest = write_token_files(documents(rows).repartition(3), str(tmp_path / "files"))
    got = sorted(read_token_files(manifest).collect(), key=lambda r: (r.start))
    ids = [r.doc_id for r in got]
    assert ids == [None, *sorted(i for i, *_ in rows if i is not None)]
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:i]) for i in range(len(got))]
    whole = Tokenizer.from_str(read_vocabulary())
    sums = {(i, zlib.crc32(np.array([*whole.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes())) for i, t, *_ in rows}
    assert {(r.doc_id, r.ids_crc32) for r in got} == sums
    found = [x for r in manifest.collect() for x in open_token_file(r.file).find(4)]
    assert len(found) == 2
    assert read_token_files(write_token_files(documents([]), str(tmp_path / "none"))).count() == 0


def test_copies_of_one_id_over_several_files_stay_in_order(spark, documents, tmp_path):
    rows = [(49, "before")] + [(50, f"copy {i}") for i in range(400)] + [(99, "after")]
    docs = documents([(i, t, None, None) for i, t in rows])
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    manifest = write_token_files(docs.repartition(6), str(tmp_path / "files"))
    spark.conf.unset(coalesce)
    assert manifest.count() > 2
    got = sorted(read_token_files(manifest).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [i for i, _ in rows]


def test_a_damaged_frame_is_noticed(spark, documents, tmp_path):
    (row,) = write_token_files(documents([(1, "some words", None, None)]), str(tmp_path / "files")).collect()
    with open(row.file, "r+b") as file:
        content = file.read()
        file.seek(content.index(b"\x28\xb5\x2f\xfd") + 9)
        file.write(b"\xff\xff")
    with pytest.raises(Exception):
        open_token_file(row.file).content(0)


def test_length_report_answers_every_limit(spark):
    lengths = [0, 5, 5, 2000, 3100, None, 70_000]
    got = length_report(spark.createDataFrame([(n,) for n in lengths], "n_tokens bigint")).collect()
    known = [n or 0 for n in lengths]
    assert sorted(r.n_tokens for r in got) == sorted(set(known))
    for r in got:
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in known)
        assert r.fit_documents == sum(n <= r.n_tokens for n in known)
        assert r.fit_tokens == sum(n for n in known if n <= r.n_tokens)
        assert r.quantile == pytest.approx(r.fit_documents / len(known))


def test_preferences_share_a_prompt_and_mask_the_rest(spark):
    # Made-up chat turns.
    turns = [(1, 1, "user", "Hi"), (1, 2, "assistant", "Hello"), (1, 2, "assistant", "Hello"), (1, 3, None, None)]
    (row,) = gather_turns(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"), "conv_id").collect()
    assert [tuple(t) for t in row.turns] == [("user", "Hi"), ("assistant", "Hello"), ("user", "")]
    start = [("user", "Hi")]
    pairs = [
        (1, [*start, ("assistant", "Good")], [*start, ("assistant", "Bad"), ("user", "?")]),
        (2, start, start),
        (3, None, start),
    ]
    kind = "array<struct<role:string,text:string>>"
    rows = format_preferences(spark.createDataFrame(pairs, f"start int, chosen {kind}, rejected {kind}")).collect()
    first, same, missing = sorted(rows, key=lambda r: r.start)
    assert first.prompt == "<|im_start|>user\nHi<|im_end|>\n" and first.prompt_turns == 1
    assert [first.chosen[a:b] for a, b in first.chosen_mask] == ["Good<|im_end|>"]
    assert [first.rejected[a:b] for a, b in first.rejected_mask] == ["Bad<|im_end|>"]
    assert first.usable and not same.usable and not missing.usable
    assert os.path.commonprefix([same.prompt, first.prompt]) == first.prompt
