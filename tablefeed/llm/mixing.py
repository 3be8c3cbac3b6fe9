"""Mixes sources to target sizes by entropy balancing, in DataFrame operations only.

Each document gets a rate, the expected number of its copies. The rates stay as
close as they can, in relative entropy weighted by size, to the documents'
prior rates while every source meets its target. The solution tilts the prior
exponentially, ``rate = min(most_copies, prior * exp(tilt))``, with one tilt
per source. Newton iterations on the convex dual find the tilts. Rates are then
rounded to whole copies so that each source still comes out at its target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefeed.llm.common import run_folder, staged, unused
from tablefeed.sources.tables import read_table

SPACES = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2
NEWTON_STEPS = 40
TOLERANCE = 1e-9
# Documents are rounded in the order of a 56-bit rank, whose last 14 bits tell those with the same chance apart.
RANK_BITS, TIE_BITS = 56, 14
ROUNDING_PASSES = 3


def text_size(text: str = "text") -> Column:
    """The number of space-separated words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(SPACES)), F.lit(0)).cast("bigint")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES
) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows.

    Sources in the order of their names, null last, take the weights in turn and
    share ``share`` times the total size by them. No target exceeds ``most``
    times its source's size; the others share what is cut off. Filling all
    sources to one common level per weight gives the same result at once.
    """
    by_name, by_level = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("full_at", "place")
    table = F.array(*[F.lit(float(w)) for w in weights])
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(table, (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * float(most))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
    )
    below = by_level.rowsBetween(Window.unboundedPreceding, -1)
    above = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("cap").over(below), F.lit(0.0))
    levels = totals.withColumn("level", left / F.sum("weight").over(above))
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    target = F.least("cap", F.coalesce(level, F.lit(math.inf)) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def balance(sizes: DataFrame, targets: DataFrame, folder: str, most: float = MOST_COPIES) -> DataFrame:
    """Find each source's tilt; returns ``targets`` with the column ``tilt``.

    ``sizes`` has ``source, prior, size``. One pass sums the sizes by source and
    prior; every Newton iteration then reads only those sums. A step that would
    leave the interval known to hold the solution halves it instead. Sources
    without a positive target or size get a null tilt, which stands for a rate of 0.
    """
    masses = staged(
        sizes.where("size > 0 and prior > 0").groupBy("source", "prior").agg(F.sum("size").alias("mass")),
        folder,
        "masses",
    )
    bounds = masses.groupBy(F.col("source").alias("s")).agg(
        F.min("prior").alias("least"), F.sum(F.col("prior") * F.col("mass")).alias("untilted")
    )
    # Past this tilt every document is at its most copies.
    highest = F.greatest(F.log(F.lit(float(most)) / F.col("least")), F.lit(0.0))
    # Without a limit on copies, this tilt would be the solution.
    start = F.when(F.col("target") > 0, F.least(F.log(F.col("target") / F.col("untilted")), highest))
    state = targets.join(bounds, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", "target", start.alias("tilt"), F.lit(-60.0).alias("low"), highest.alias("high")
    )
    state = staged(state, folder, "tilt-0")
    masses = masses.withColumnRenamed("source", "s")
    for step in range(1, NEWTON_STEPS + 1):
        tilted = F.col("prior") * F.exp("tilt")
        free = tilted <= float(most) * (1 + 1e-12)
        sums = (
            state.where("tilt is not null")
            .join(masses, F.col("source").eqNullSafe(F.col("s")))
            .groupBy("s")
            .agg(
                F.sum(F.col("mass") * F.least(tilted, F.lit(float(most)))).alias("now"),
                F.sum(F.when(free, F.col("mass") * tilted).otherwise(0.0)).alias("slope"),
            )
        )
        gap = F.col("now") - F.col("target")
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.when(F.col("slope") > 0, gap / F.col("slope"))
        settled = F.abs(gap) <= TOLERANCE * F.col("target")
        moved = F.when(settled, F.col("tilt")).otherwise(
            F.when(newton.between(low, high), newton).otherwise((low + high) / 2)
        )
        state = staged(
            state.join(sums, F.col("source").eqNullSafe(F.col("s")), "left").select(
                "source", "source_size", "target", moved.alias("tilt"), low.alias("low"), high.alias("high"),
                (~settled).alias("open"),
            ),
            folder,
            f"tilt-{step}",
        )
        if state.where("open").isEmpty():
            break
        state = state.drop("open")
    return state.select("source", "source_size", "target", "tilt")


def _rate(most: float) -> Column:
    return F.coalesce(F.least(F.col("prior") * F.exp("tilt"), F.lit(float(most))), F.lit(0.0))


def _rank(rate: Column, chance: Column, place: Column) -> Column:
    """Documents in the order in which they get one copy more than their rate's whole part."""
    order, bits = (chance - (rate - F.floor(rate)) + 1) / 2, RANK_BITS - TIE_BITS
    first = F.least((order * (1 << bits)).cast("bigint"), F.lit((1 << bits) - 1))
    return F.shiftleft(first, TIE_BITS) + F.pmod(F.xxhash64(place), F.lit(1 << TIE_BITS))


def rounding_plan(sizes: DataFrame, tilts: DataFrame, folder: str, most: float = MOST_COPIES) -> DataFrame:
    """Say which documents of a source are rounded up, so that it meets its target.

    Adds ``spans``: an array of ``from_rank, to_rank, largest``. A document is
    rounded up when its rank lies in a span and its size is at most ``largest``.
    The first span reaches up to the rank where the source would exceed its
    target. Each further one fills what is left with smaller documents. The
    documents are dealt out by source and rank once. Sums per partition tell in
    which one the rank lies, and only that one is added up document by document.
    """
    joined = sizes.join(tilts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    rated = joined.withColumn("rate", _rate(most)).where("size > 0 and rate > 0")
    ranked = rated.select(
        "source",
        "size",
        F.floor("rate").alias("whole"),
        _rank(F.col("rate"), F.col("chance"), F.col("place")).alias("rank"),
        (F.floor("rate") < most).alias("fits"),
    )
    rows = staged(ranked.repartitionByRange("source", "rank").withColumn("part", F.spark_partition_id()), folder, "ranks")
    base = rows.groupBy(F.col("source").alias("s")).agg(F.sum(F.col("whole") * F.col("size")).alias("base"))
    spans_type = "array<struct<from_rank:bigint,to_rank:bigint,largest:double>>"
    plan = tilts.join(base, F.col("source").eqNullSafe(F.col("s")), "left").select(
        *tilts.columns,
        (F.col("target") - F.coalesce("base", F.lit(0))).alias("rest"),
        F.lit(0).cast("bigint").alias("after"),
        F.expr(f"cast(array() as {spans_type})").alias("spans"),
    )
    plan = staged(plan, folder, "spans-0")
    by_part, by_rank = Window.partitionBy("source").orderBy("part"), Window.partitionBy("source").orderBy("rank")
    for turn in range(1, ROUNDING_PASSES + 1):
        open_rows = (
            rows.where("fits")
            .join(plan.select(F.col("source").alias("s"), "rest", "after"), F.col("source").eqNullSafe(F.col("s")))
            .where("rank >= after and size <= rest")
            .select("source", "part", "rank", "size", "rest")
        )
        sums = open_rows.groupBy("source", "part", "rest").agg(F.sum("size").alias("mass"))
        sums = staged(sums.withColumn("end", F.sum("mass").over(by_part)), folder, f"sums-{turn}")
        here = sums.where("end > rest and end - mass <= rest").select(
            F.col("source").alias("h"), F.col("part").alias("p"), (F.col("end") - F.col("mass")).alias("before")
        )
        inside = open_rows.join(here, F.col("source").eqNullSafe(F.col("h")) & (F.col("part") == F.col("p")))
        # Documents of one rank go together.
        inside = inside.withColumn("upto", F.col("before") + F.sum("size").over(by_rank))
        fits = F.col("upto") <= F.col("rest")
        ends = inside.groupBy(F.col("source").alias("e")).agg(
            F.min(F.when(~fits, F.col("rank"))).alias("cut"), F.coalesce(F.max(F.when(fits, F.col("upto"))), F.max("before")).alias("taken")
        )
        # Sources whose open documents all fit have no such rank.
        totals = sums.groupBy(F.col("source").alias("s")).agg(F.sum("mass").alias("all"))
        found = totals.join(ends, F.col("s").eqNullSafe(F.col("e")), "left")
        span = F.struct(
            F.col("after").alias("from_rank"),
            F.coalesce("cut", F.lit(1 << RANK_BITS)).alias("to_rank"),
            F.col("rest").cast("double").alias("largest"),
        )
        plan = staged(
            plan.join(found, F.col("source").eqNullSafe(F.col("s")), "left").select(
                *tilts.columns,
                (F.col("rest") - F.coalesce("taken", "all", F.lit(0))).alias("rest"),
                F.coalesce("cut", F.lit(1 << RANK_BITS)).alias("after"),
                F.when(F.col("all").isNotNull(), F.concat("spans", F.array(span))).otherwise(F.col("spans")).alias("spans"),
            ),
            folder,
            f"spans-{turn}",
        )
        if plan.where(F.col("after") < (1 << RANK_BITS)).isEmpty():
            break
    return plan.select(*tilts.columns, "spans")


def mix(
    docs: DataFrame,
    size: Column,
    chance: Column,
    prior: Column | None = None,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: int = MOST_COPIES,
    place: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    ``docs`` needs a column ``source``; null is a source of its own. ``chance``
    is a number in [0, 1) that a document keeps from run to run, which makes
    reruns agree. ``prior`` is the rate a document would have without targets,
    1 by default. Empty documents are taken once when their source has a target;
    no document gets more than ``most`` copies. An empty table stays empty.
    Repeated rows share a chance. ``place``, a number that differs between them
    and is the same whenever ``docs`` is read, lets a target take only some of
    them; without it, they are rounded alike.
    """
    folder = run_folder(docs.sparkSession, "mix")
    place = place if place is not None else F.lit(0)
    prior = F.coalesce(prior if prior is not None else F.lit(1.0), F.lit(0.0)).cast("double")
    sizes = staged(
        docs.select(
            "source", size.alias("size"), chance.alias("chance"), prior.alias("prior"),
            place.alias("place"),
        ),
        folder,
        "sizes",
    )
    tilts = balance(sizes, staged(source_targets(sizes, weights, share, most), folder, "targets"), folder, most)
    plan = rounding_plan(sizes, staged(tilts, folder, "tilts"), folder, most)

    own = unused(docs, "size", "source_size", "target", "copies")
    temporary = unused(docs, *own, "mix_source", "chance", "prior", "tilt", "spans", "place")[len(own) :]
    key, luck, base, tilt, spans, own_place = temporary
    plan = plan.select(
        F.col("source").alias(key), F.col("source_size").alias(own[1]), F.col("target").alias(own[2]),
        F.col("tilt").alias(tilt), F.col("spans").alias(spans),
    )
    joined = docs.withColumns({own[0]: size, luck: chance, base: prior, own_place: place}).join(
        plan, docs["source"].eqNullSafe(F.col(key)), "left"
    )
    rate = F.coalesce(F.least(F.col(base) * F.exp(tilt), F.lit(float(most))), F.lit(0.0))
    rank = _rank(rate, F.col(luck), F.col(own_place))
    up = F.exists(spans, lambda x: (rank >= x["from_rank"]) & (rank < x["to_rank"]) & (F.col(own[0]) <= x["largest"]))
    copies = F.when(F.col(own[0]) > 0, F.floor(rate) + (up & (F.floor(rate) < most)).cast("int"))
    copies = copies.otherwise(F.when(F.col(tilt).isNotNull(), 1).otherwise(0)).cast("int")
    return joined.withColumn(own[3], copies).drop(*temporary)


def steady_chance(*columns: str) -> Column:
    """A number in [0, 1) from the columns' values alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / float(1 << 40)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all ``documents`` to their sources' targets; one row per document."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", text_size().alias("words"), steady_chance("doc_id", "text").alias("luck"),
        F.monotonically_increasing_id().alias("row"),
    )
    docs = staged(docs, run_folder(spark, "mix-documents"), "sizes")
    mixed = mix(docs, F.col("words"), F.col("luck"), place=F.col("row"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")
