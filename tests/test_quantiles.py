"""Exact quantiles agree with a plain sort, whatever the partitioning."""

import math
import random

from pyspark.sql import functions as F

from tablefeed.operators.quantiles import COPIES, exact_quantiles, lower_quantile


def _lower(values, q):
    v = sorted(values)
    return v[max(math.ceil(q * len(v)), 1) - 1]


def test_exact_quantiles_match_sort(spark):
    rnd = random.Random(7)
    rows = [("hot", rnd.random()) for _ in range(3000)] + [(g, float(rnd.randint(0, 5))) for g in ("a", "b") for _ in range(17)]
    rows += [(None, 1.0), (None, 3.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: (r.n, r.p50, r.p95) for r in exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert got == {g: (len(v), _lower(v, 0.5), _lower(v, 0.95)) for g, v in groups.items()}
    over = {"n_over": F.sum(F.when(F.col("v") > 0.5, F.col(COPIES)).otherwise(0))}
    got_over = {r.g: r.n_over for r in exact_quantiles(df, ["g"], "v", {"p50": 0.5}, over).collect()}
    assert got_over == {g: sum(x > 0.5 for x in v) for g, v in groups.items()}
    agg = {r.g: r.p for r in df.groupBy("g").agg(lower_quantile("v", 0.95).alias("p")).collect() if r.p is not None}
    assert agg == {g: p95 for g, (_, _, p95) in got.items()}


def test_overall_quantile(spark):
    df = spark.range(1, 1001).select(F.col("id").cast("double").alias("v"))
    row = exact_quantiles(df, [], "v", {"p50": 0.5, "p99": 0.99}).first()
    assert (row.n, row.p50, row.p99) == (1000, 500.0, 990.0)


def test_a_value_held_by_most_rows(spark):
    values = [5.0] * 4000 + [float(i) for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    wanted = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    row = exact_quantiles(df, [], "v", wanted).first()
    assert {name: row[name] for name in wanted} == {name: _lower(values, q) for name, q in wanted.items()}
    row = exact_quantiles(df.limit(0), [], "v", wanted).first()
    assert (row.n, row.p50) == (0, None)
