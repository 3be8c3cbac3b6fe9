"""Exact and approximate quantiles per group.

The exact form never gathers a group in one place. Equal values are counted
first, so that a value held by many rows is one row from then on. The values
are range-partitioned by ``(group, value)``, and sums per partition tell which
partition holds a wanted rank. Only there are values counted through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefeed.workspace import checkpoint_root

COPIES = "n_copies"


def exact_quantiles(
    df: DataFrame,
    by: list[str],
    value: str,
    quantiles: dict[str, float],
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Per group: ``n`` (non-null values) and, for each named q, the exact
    lower quantile: the smallest value v with at least a fraction q of the
    group's values <= v, i.e. the value at rank ``ceil(q * n)``.

    ``extra`` names further aggregates over the group's distinct values, each
    with its number of rows in ``n_copies`` (``max``, sums of ``n_copies``
    under a condition, ...). The input is read once. Groups with no non-null
    value are absent. ``by`` may be empty for one overall group.
    """
    checkpoint_root(df.sparkSession)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias(COPIES))
    # Partition ids must not change between the passes below.
    counts = counts.repartitionByRange(*by, value).withColumn("_part", F.spark_partition_id()).checkpoint()
    total = F.coalesce(F.sum(COPIES), F.lit(0))
    sizes = counts.groupBy(*by).agg(total.alias("n"), *[c.alias(name) for name, c in (extra or {}).items()])

    # One row per partition and group: bounded by partitions x groups, not by rows.
    group = Window.partitionBy(*by)
    parts = counts.groupBy("_part", *by).agg(total.alias("_rows"))
    parts = parts.withColumns({"_n": F.sum("_rows").over(group), "_end": F.sum("_rows").over(group.orderBy("_part"))})
    ranks = {name: F.greatest(F.ceil(F.lit(q) * F.col("_n")), F.lit(1)) for name, q in quantiles.items()}
    holds = F.exists(F.array(*ranks.values()), lambda rank: rank.between(F.col("_end") - F.col("_rows") + 1, F.col("_end")))
    holding = parts.where(holds).select(
        F.col("_part").alias("_p"), *[F.col(c).alias(f"_g_{c}") for c in by], "_n", (F.col("_end") - F.col("_rows")).alias("_before")
    )

    on = [counts["_part"] == holding["_p"]] + [counts[c].eqNullSafe(holding[f"_g_{c}"]) for c in by]
    last = F.col("_before") + F.sum(COPIES).over(Window.partitionBy("_part", *by).orderBy(value))
    held = counts.join(holding, on).withColumn("_last", last)
    here = {name: rank.between(F.col("_last") - F.col(COPIES) + 1, F.col("_last")) for name, rank in ranks.items()}
    picked = held.groupBy(*by).agg(*[F.max(F.when(match, F.col(value))).alias(name) for name, match in here.items()])
    if not by:
        return sizes.crossJoin(picked)
    same = [sizes[c].eqNullSafe(picked[c]) for c in by]
    return sizes.join(picked, same).select(*[sizes[c] for c in by], "n", *(extra or {}), *quantiles)


def lower_quantile(column: str, q: float) -> Column:
    """Exact P``q`` as an aggregate (``percentile_disc``) for small groups.

    Its aggregation buffer holds the group's distinct values, so use
    ``exact_quantiles`` when a group can be large.
    """
    return F.expr(f"percentile_disc({float(q)}) WITHIN GROUP (ORDER BY `{column}`)")


def approx_quantile(column: str, q: float, accuracy: int = 10_000) -> Column:
    """Approximate P``q`` with rank error at most n / ``accuracy``."""
    return F.percentile_approx(F.col(column), q, accuracy)
