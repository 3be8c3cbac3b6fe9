"""Groups documents whose texts are equal or nearly so.

Equal texts are one text from the start. Different ones meet in the buckets of
their BagMinHash bands, and a pair counts only when the overlap of their whole
bags of five-word shingles reaches the threshold. Linked texts form a class.

No bucket is expanded into all its pairs. Its texts are first compared with one
leader: the text that shares buckets with the most others, such as the original
of many edited copies. That settles most buckets. The others choose one leader of
those that their texts have met, the same for as many buckets as possible. Every
text is then described by the shingles that set it apart from it. Two texts that
are similar, but not both to the leader, differ from it in the same way, so they
meet anew by the rarest of these shingles. Independent edits have next to none in
common. Most of these buckets are small, and all their pairs that can be similar
are compared. The others go on with leaders of their own, until none is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefeed.llm.bag_minhash import bag, band_keys, numbered, overlap
from tablefeed.llm.common import held, run_folder, staged, unused
from tablefeed.sources.tables import read_table

SIMILARITY = 0.8
BANDS, ROWS = 24, 5
FEW = 256
DIFFERENCES = "size int, led_size int, keys array<bigint>"


def text_node(text: str = "text") -> Column:
    """What stands for a text in the graph of similar texts: its digest; null for a null text."""
    return F.unhex(F.md5(F.col(text).cast("binary")))


def _keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    held(("near duplicates",), dict)
    for texts in batches:
        yield pa.array(band_keys((t.as_py() for t in texts), BANDS, ROWS), pa.list_(pa.int64()))


def _similarities(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    held(("near duplicates",), dict)
    known = lru_cache(maxsize=64)(bag)
    for left, right in batches:
        pairs = zip(left, right, strict=True)
        yield pa.array([overlap(known(a.as_py()), known(b.as_py())) for a, b in pairs], pa.float64())


def _differences(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    held(("near duplicates",), dict)
    known = lru_cache(maxsize=64)(lambda text: numbered(bag(text)))
    for texts, leaders in batches:
        sets = [(known(a.as_py()), known(b.as_py())) for a, b in zip(texts, leaders, strict=True)]
        sizes = [pa.array([len(pair[side]) for pair in sets], pa.int32()) for side in (0, 1)]
        keys = pa.array([np.setxor1d(a, b, assume_unique=True).view("i8") for a, b in sets], pa.list_(pa.int64()))
        yield pa.StructArray.from_arrays([*sizes, keys], ["size", "led_size", "keys"])


def connected(edges: DataFrame, folder: str) -> DataFrame:
    """``node, label`` for every node of ``edges`` (``a, b``): the smallest node it is connected to.

    Each turn takes the smallest label among a node's neighbours and then the
    label of that label, which shortens long chains by half.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    labels = staged(labels.select("node", F.least("node", "near").alias("label")), folder, "labels-0")
    turn = 0
    while True:
        turn += 1
        target = labels.select(F.col("node").alias("b"), F.col("label").alias("theirs"))
        near = both.join(target, "b").groupBy(F.col("a").alias("node")).agg(F.min("theirs").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = lower.join(jump, "label").select("node", "old", F.least("label", "next").alias("label"))
        moved = staged(moved, folder, f"labels-{turn}")
        if moved.where("label <> old").isEmpty():
            return moved.select("node", "label")
        labels = moved.select("node", "label")


def crowded(members: DataFrame) -> DataFrame:
    """The rows of ``members`` (``group, key, node, size, part, common, early``) whose key several nodes share.

    ``weight`` says how many nodes the node meets over all its keys in the group,
    and ``n_early`` how many nodes are early in the key. Nodes whose ``part`` and
    ``common`` fit no other node of the key are left out.
    """
    counts = members.groupBy("key").agg(
        F.count("*").alias("n"),
        F.count_if("early").alias("n_early"),
        F.min("part").alias("least_part"),
        F.max(F.expr("common - part")).alias("most_left"),
    )
    counts = counts.where("n > 1 and n_early > 0")
    keys = F.collect_list(F.struct("key", "early", "n_early")).alias("keys")
    node = ["group", "node", "size", "part", "common"]
    fitting = members.join(counts, "key").where("part <= most_left + 1e-9 and common - part >= least_part - 1e-9")
    by_node = fitting.groupBy(*node).agg(F.sum("n").alias("weight"), keys)
    return by_node.select(*node, "weight", F.inline("keys"))


def rarest_shingles(texts: DataFrame, folder: str, similarity: float) -> DataFrame:
    """What ``rarest_differences`` finds for ``texts`` (``node, text``) in one group without a leader."""
    apart = F.arrow_udf(_differences, DIFFERENCES)("text", F.lit("")).alias("apart")
    sets = staged(texts.select(F.expr("0L as group"), "node", apart), folder, "shingles")
    return rarest_differences(sets.select("group", "node", "apart.*"), similarity)


def rarest_differences(sets: DataFrame, similarity: float) -> DataFrame:
    """``group, key, node, size, part, common, early``: the shingles by which every text meets all that are similar to it.

    ``sets`` has ``group, node, size, led_size, keys``, where ``keys`` are the
    shingles that either the text or the group's leader has, not both. Texts meet
    within their group. Pairs that are both similar to the leader are left out.

    Repeated shingles are numbered, which makes a bag a set. Let ``c`` be
    ``(1 - s) / (1 + s)``. Sets of ``m`` and ``n`` elements are similar enough if
    they differ in at most ``c * (m + n)``. If they differ from the leader in ``d``
    and ``e`` elements, they must share ``(d - c * m) / 2 + (e - c * n) / 2`` of
    these. Each text adds its own ``part`` to that sum, and cannot share more than
    the ``common`` ones that other texts of the group have too. Of two sets sorted
    alike, the first common element has that many in either set from there on. It
    is ``early`` in the text with the smaller part.
    """
    c = (1 - similarity) / (1 + similarity)
    part = (F.size("keys") - F.col("size") * c) / 2
    similar_to_leader = F.col("led_size") * c / 2  # the part of a text that is just similar to it
    # No similar text has a smaller part than one of this size that differs from the leader in length only.
    nearest = F.greatest(F.col("size") * similarity, F.least(F.col("size") / similarity, "led_size"))
    least_part = (F.abs(nearest - F.col("led_size")) - nearest * c) / 2
    with_larger = part + F.greatest(part, similar_to_leader)
    with_any = F.when(part > similar_to_leader - 1e-9, part + least_part).otherwise(with_larger)
    members = sets.select(
        "group",
        "node",
        "size",
        part.alias("part"),
        F.ceil(with_larger - 1e-9).cast("int").alias("with_larger"),
        F.ceil(with_any - 1e-9).cast("int").alias("with_any"),
        F.explode("keys").alias("shingle"),
    )
    members = members.withColumn("key", F.xxhash64("group", "shingle")).drop("shingle")
    shared = members.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1")
    # Shingles of one text alone are the rarest. They need no row, only their places.
    own = Window.partitionBy("group", "node")
    ranked = members.join(shared, "key").withColumn("place", F.row_number().over(own.orderBy(F.desc("texts"), "key")))
    ranked = ranked.withColumn("common", F.count("*").over(own)).where("place >= with_any")
    return ranked.select("group", "key", "node", "size", "part", "common", F.expr("place >= with_larger").alias("early"))


def similar_texts(sketches: DataFrame, docs: DataFrame, folder: str, similarity: float = SIMILARITY) -> DataFrame | None:
    """``node, label`` of all texts linked to a different one; None when there are none.

    ``sketches`` has ``node, keys``, and ``docs`` has the ``text`` of each node.
    """
    distinct = sketches.where("keys is not null").groupBy("node").agg(F.first("keys").alias("keys"))
    unknown = "0L as group", "1 as size", "0D as part", "0L as common", "true as early"
    buckets = distinct.selectExpr("node", "explode(keys) as key", *unknown)
    members = staged(crowded(buckets), folder, "members-0")
    texts = docs.where("text is not null").select(text_node().alias("node"), "text")
    texts = texts.join(members.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.first("text").alias("text"))
    texts = staged(texts, folder, "texts")

    def labelled(rows: DataFrame) -> DataFrame:
        if labels is None:
            return rows.withColumn("label", F.col("node"))
        return rows.join(labels, "node", "left").select(*rows.columns, F.coalesce("label", "node").alias("label"))

    labels, edges, to_leaders = None, None, None
    turn, few = 0, 1
    while not members.isEmpty() or to_leaders is not None and not to_leaders.isEmpty():
        met = labelled(members)
        # Few early texts all lead, which settles the bucket. Of many, one does.
        place = F.when(F.col("n_early") <= few, F.col("node")).alias("place")
        most_met = F.max(F.struct("weight", "node", "label", "size", "part", "common")).alias("first")
        led = met.where("early").groupBy("key", place).agg(most_met).select("key", "first")
        pairs = met.join(led, "key").where("label <> first.label and part + first.part <= least(common, first.common) + 1e-9")
        pairs = pairs.where(F.least("size", "first.size") >= F.greatest("size", "first.size") * similarity - 1e-9)
        pairs = pairs.select(F.least("node", "first.node").alias("a"), F.greatest("node", "first.node").alias("b")).distinct()
        left = texts.select(F.col("node").alias("a"), F.col("text").alias("left_text"))
        right = texts.select(F.col("node").alias("b"), F.col("text").alias("right_text"))
        compare = F.arrow_udf(_similarities, "double")("left_text", "right_text")
        compared = pairs.join(right, "b").join(left, "a").select("a", "b", compare.alias("similarity"))
        compared = staged(compared, folder, f"compared-{turn}")

        links = compared.where(F.col("similarity") >= similarity).select("a", "b")
        links = links if to_leaders is None else links.union(to_leaders)
        if not links.isEmpty():
            edges = links if edges is None else edges.union(links)
            labels = connected(edges, f"{folder}/classes-{turn}")
        # Leaders have met everyone in their bucket. The rest go on where classes still differ.
        leader = led.groupBy("key").agg(F.max("first").alias("first")).select("key", F.struct("first.weight", "first.node").alias("leader"))
        known = members.join(leader, "key").groupBy("group", "node").agg(F.max("leader").alias("leader"))
        rest = members.join(led.select("key", "first.node"), ["key", "node"], "left_anti").join(known, ["group", "node"])
        rest = labelled(rest)
        mixed = rest.groupBy("key").agg(
            F.min("label").alias("low"), F.max("label").alias("high"), F.max("early").alias("any"), F.max("leader").alias("leader")
        )
        rest = rest.drop("leader").join(mixed.where("low <> high and any"), "key")
        # A group shrinks by its leader each time, so this comes to an end.
        groups = rest.select(F.xxhash64("group", "leader.node").alias("group"), "node", F.col("leader.node").alias("leader")).distinct()
        groups = staged(groups, folder, f"groups-{turn}")
        if groups.isEmpty():
            break
        leader_texts = texts.select(F.col("node").alias("leader"), F.col("text").alias("leader_text"))
        apart = F.arrow_udf(_differences, DIFFERENCES)("text", "leader_text").alias("apart")
        turn, few = turn + 1, FEW
        sets = groups.join(texts, "node").join(leader_texts, "leader").select("group", "node", "leader", apart)
        sets = staged(sets, folder, f"apart-{turn}").select("group", "node", "leader", "apart.*")
        both = (F.col("size") + F.col("led_size") - F.size("keys")) / 2
        to_leaders = sets.where(both / (F.col("size") + F.col("led_size") - both) >= similarity)
        ends = labelled(to_leaders.select("node", "leader")).toDF("a", "node", "class")
        to_leaders = labelled(ends).where("class <> label").select("a", F.col("node").alias("b"))
        members = staged(crowded(rarest_differences(sets, similarity)), folder, f"members-{turn}")
    return labels


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, node, label`` per row of ``docs``: rows with the same label are one class.

    Equal texts are always one class, even when they have no words. A null text
    has a null label and is like no other. Repeated rows stay repeated.
    """
    folder = run_folder(docs.sparkSession, "near-duplicates")
    keys = F.arrow_udf(_keys, "array<bigint>")("text")
    sketches = staged(docs.select("doc_id", text_node().alias("node"), keys.alias("keys")), folder, "sketches")
    labels = similar_texts(sketches, docs, folder, similarity)
    if labels is None:
        return sketches.select("doc_id", "node", F.col("node").alias("label"))
    return sketches.join(labels, "node", "left").select("doc_id", "node", F.coalesce("label", "node").alias("label"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every row of ``documents``.

    ``class_id`` is the smallest ``doc_id`` of the class and ``class_size`` its
    number of rows. A document without copies is a class of its own.
    """
    classes = duplicate_classes(read_table(spark, folder, "documents").select("doc_id", "text"))
    sizes = classes.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    return classes.join(sizes, "label", "left").select(
        "doc_id",
        F.coalesce("first", "doc_id").alias("class_id"),
        F.coalesce("n", F.lit(1)).cast("bigint").alias("class_size"),
    )


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Keep one document of each class: that with the smallest ``doc_id``. Null texts all stay.

    Only rows that repeat both id and text of a kept document are compared as
    whole rows; all columns stay as they are.
    """
    classes = duplicate_classes(docs.select("doc_id", "text"), similarity).where("label is not null")
    rows = classes.groupBy("label", "doc_id", "node").agg(F.count("*").alias("n"))
    first = rows.groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node", "n")).alias("kept"))
    kept_id, kept_node, repeats, node = unused(docs, "kept_id", "kept_node", "repeats", "node")
    kept = first.select(
        F.col("kept.doc_id").alias(kept_id), F.col("kept.node").alias(kept_node), F.col("kept.n").alias(repeats)
    )
    marked = docs.withColumn(node, text_node())
    chosen = marked.join(kept, F.col("doc_id").eqNullSafe(F.col(kept_id)) & (F.col(node) == F.col(kept_node)))
    single = chosen.where(F.col(repeats) == 1).select(*docs.columns)
    several = chosen.where(F.col(repeats) > 1).dropDuplicates([kept_id, kept_node]).select(*docs.columns)
    return single.unionByName(several).unionByName(docs.where("text is null"))
