"""Exact token totals, quantiles and truncated totals for every context limit.

Documents are counted by encoded length. All answers are running sums over
that histogram, so none of them needs the documents again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefeed.llm.common import run_folder, staged
from tablefeed.llm.tokens import encoder, read_vocabulary
from tablefeed.sources.tables import read_table

LENGTHS_PER_BLOCK = 1024


def token_length(spark: SparkSession, text: str, vocabulary: str | None = None) -> Column:
    """The number of ids the column ``text`` encodes to; 0 for null and blank texts."""
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder(shared.value).encode
        for texts in batches:
            ids = encode(t.as_py() for t in texts)
            yield pa.array(np.fromiter((len(i) // 4 for i in ids), np.int64, len(texts)))

    return count(text)


def length_report(lengths: DataFrame, column: str = "n_tokens") -> DataFrame:
    """One row per distinct length, read as a context limit.

    ``documents`` and ``tokens`` have exactly this length. ``fit_documents``
    and ``fit_tokens`` are no longer than it, ``quantile`` is their share of
    all documents, and ``truncated_tokens`` is what remains of the corpus when
    longer documents are cut to it. Null lengths count as 0; no rows give no
    rows.

    The histogram is split into blocks of neighbouring lengths. Each block sums
    for itself and adds the totals of the blocks below it, so no task sees the
    whole histogram.
    """
    length = F.coalesce(F.col(column).cast("bigint"), F.lit(0))
    histogram = staged(
        lengths.groupBy(length.alias("n_tokens")).agg(F.count("*").alias("documents")),
        run_folder(lengths.sparkSession, "token-lengths"),
        "histogram",
    )
    histogram = histogram.select(
        "n_tokens",
        "documents",
        (F.col("n_tokens") * F.col("documents")).alias("tokens"),
        F.expr(f"n_tokens div {LENGTHS_PER_BLOCK}").alias("block"),
    )
    blocks = histogram.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    below = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(below), F.lit(0)).alias("d_below"),
        F.coalesce(F.sum("t").over(below), F.lit(0)).alias("t_below"),
        F.sum("d").over(Window.partitionBy()).alias("d_all"),
    )
    upto = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    fits = F.sum("documents").over(upto) + F.col("d_below")
    fit_tokens = F.sum("tokens").over(upto) + F.col("t_below")
    return histogram.join(blocks, "block").select(
        "n_tokens",
        "documents",
        "tokens",
        fits.alias("fit_documents"),
        fit_tokens.alias("fit_tokens"),
        (fits / F.col("d_all")).alias("quantile"),
        (fit_tokens + F.col("n_tokens") * (F.col("d_all") - fits)).alias("truncated_tokens"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``length_report`` of every text of ``documents``."""
    docs = read_table(spark, folder, "documents")
    return length_report(docs.select(token_length(spark, "text").alias("n_tokens")))
