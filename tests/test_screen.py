"""Size guard, UTF-8 decoding and the JSON shape check."""

from itertools import product

import pytest

from tablefeed.functions.text import decode_utf8, json_shaped
from tablefeed.operators.screen import screen_messages, size_guard

# Texts are put together from every choice of these: what stands around the outermost characters, these, and what is between.
AROUND = ["", " ", "\t\r\n", "\x00\x1f", "\x7f", "\u00a0", "\u2028", "\ufeff", "x"]
OPENING = ["{", "[", "", "<", '"']
CLOSING = ["}", "]", "", ">", '"']
BETWEEN = ["", "no json", "}{", "\n"]


def looks_like_json(text):
    """Whether the first and the last character above U+0020 at either end are a pair of brackets."""
    places = [i for i, c in enumerate(text) if c > " "]
    return len(places) > 1 and text[places[0]] + text[places[-1]] in ("{}", "[]")


def test_shape_is_told_from_the_ends(spark):
    texts = {"".join(parts) for parts in product(AROUND, OPENING, BETWEEN, CLOSING, AROUND)}
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "body string")
    got = {r.body: r.shaped for r in df.select("body", json_shaped("body").alias("shaped")).collect()}
    assert got == {t: looks_like_json(t) for t in texts} | {None: False}


def test_invalid_utf8_is_replaced_not_rejected(spark):
    df = spark.createDataFrame(
        [(bytearray(b'{"a":"\xff"}'),), (bytearray(b"{}\xff"),), (bytearray(b""),), (None,)], "content binary"
    )
    rows = df.select(decode_utf8("content").alias("b"), json_shaped(decode_utf8("content")).alias("s")).collect()
    assert rows[0].b == '{"a":"�"}' and rows[0].s is True
    assert rows[1].b == "{}�" and rows[1].s is False
    assert rows[2].b == "" and rows[2].s is False
    assert rows[3].b is None and rows[3].s is False


def test_size_guard_boundary_and_order(spark):
    limit = 1024
    # Made-up messages around the size limit.
    rows = [
        (1, bytearray(b"{" + b" " * 1022 + b"}"), 1024),
        (2, bytearray(b"{" + b" " * 1023 + b"}"), 1025),
        (3, bytearray(b"x" * 2000), 2000),
        (4, None, None),
        (5, bytearray(b"<e/>"), 4),
    ]
    df = spark.createDataFrame(rows, "record_id long, content binary, size long")
    guarded = {r.record_id: r.oversized for r in size_guard(df, limit).collect()}
    assert guarded == {1: False, 2: True, 3: True, 4: False, 5: False}
    screened = {r.record_id: (r.reason, r.body is not None) for r in screen_messages(df, limit).collect()}
    assert screened == {
        1: ("ok", True),
        2: ("oversized", False),
        3: ("oversized", False),
        4: ("not_json", False),
        5: ("not_json", False),
    }


def test_size_guard_reads_no_content(spark, medium):
    from tablefeed.plans.feed_reports import size_guard as query

    plan = query(spark, medium)._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("table", ["feed_messages"])
def test_screen_matches_bruteforce(spark, medium, odd, table):
    import bruteforce as bf

    from tablefeed.plans.inputs import feed

    for folder in (medium, odd):
        df = screen_messages(feed(spark, folder, keep=["lane", "lane_offset"]))
        for r in df.select("size", "content", "reason").collect():
            assert bf.screen(r.size, r.content) == r.reason
