"""Exact top-k inner products without random access to the vectors.

For every dimension, a block of vectors is one list sorted by value. A query
reads each list from its good end: the highest values where its own component
is positive, the lowest where it is negative. What has been read gives every
vector a lower and an upper bound on its score. Reading stops for a query once
no other vector can reach the lower bound of its k-th best. Only the vectors
that are left get their final scores.

Lists are read in slices, and one product of matrices updates the bounds of all
queries at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefeed.llm.common import run_folder, staged
from tablefeed.sources.tables import read_table

SCALE = 256
K = 5
BLOCK_ROWS = 8192
QUERY_ROWS = 2048
DEPTHS = (0.25, 0.5, 0.75)
EXACT_DOUBLE = float(1 << 53)

RESULT = "query_row bigint, query_id bigint, vec_id bigint, score bigint"


def whole_vector(vector: str, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` for every component; null when any is null or not finite."""
    usable = F.col(vector).isNotNull() & F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x)
    )
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


class SortedLists:
    """A block's vectors as one sorted list per dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.sorted = np.sort(vectors, axis=0)

    def bounds(self, queries: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper scores of all vectors after reading ``depth`` entries of each list.

        An unread value is no better than the last one read, and no worse than
        the list's far end.
        """
        last_high, last_low = self.sorted[-depth], self.sorted[depth - 1]
        first, final = self.sorted[0], self.sorted[-1]
        up, down = np.maximum(queries, 0).T, np.minimum(queries, 0).T
        high, low = self.vectors >= last_high, self.vectors <= last_low
        seen_high, seen_low = np.where(high, self.vectors, last_high), np.where(low, self.vectors, last_low)
        upper = seen_high @ up + seen_low @ down
        lower = np.where(high, self.vectors, first) @ up + np.where(low, self.vectors, final) @ down
        return lower, upper

    def candidates(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """For each query, the rows whose upper bound reaches the lower bound of its ``k``-th best."""
        rows = len(self.vectors)
        found = [np.arange(rows)] * len(queries)
        reading = np.arange(len(queries))
        for share in DEPTHS if rows > 4 * k else ():
            if not len(reading):
                break
            lower, upper = self.bounds(queries[reading], max(1, int(rows * share)))
            left = upper >= np.partition(lower, rows - k, axis=0)[rows - k]
            done = left.sum(axis=0) <= max(4 * k, rows // 64)
            if share == DEPTHS[-1]:
                done[:] = True
            for column in np.flatnonzero(done):
                found[reading[column]] = np.flatnonzero(left[:, column])
            reading = reading[~done]
        return found

    def search(self, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, the rows that are among its ``k`` best, ties included, and their exact scores."""
        for vector, left in zip(queries, self.candidates(queries, k), strict=True):
            scores = self.vectors[left] @ vector
            if len(left) > k:
                best = scores >= np.partition(scores, len(left) - k)[len(left) - k]
                left, scores = left[best], scores[best]
            yield left, scores


def _best(k: int):
    nothing = pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_row", "query_id", "vec_id", "score")})

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        queries, block, parts = rows[rows["asks"]], rows[~rows["asks"]], []
        if queries.empty or block.empty:
            return nothing
        for size, same in queries.groupby(queries["whole"].map(len)):
            rows = block[block["whole"].map(len) == size]
            if not len(rows) or not size:
                continue
            wanted, vectors = np.stack(same["whole"].to_numpy()), np.stack(rows["whole"].to_numpy())
            if np.abs(wanted).max() * np.abs(vectors).max() * size >= EXACT_DOUBLE:
                parts += [_plain_best(row, query_id, query, rows, k) for row, query_id, query in zip(same["row"], same["vec_id"], wanted, strict=True)]
                continue
            ids, places = rows["vec_id"].to_numpy(), rows["row"].to_numpy()
            # The query's own row may take one of the places.
            answers = SortedLists(vectors).search(wanted, min(k + 1, len(rows)))
            for row, query_id, (left, scores) in zip(same["row"], same["vec_id"], answers, strict=True):
                other = places[left] != row
                left, scores = left[other], scores[other]
                top = np.lexsort((ids[left], -scores))[:k]
                parts.append(pd.DataFrame({"query_row": row, "query_id": query_id, "vec_id": ids[left[top]], "score": scores[top].astype(np.int64)}))
        return pd.concat(parts) if parts else nothing

    return best


def _plain_best(row: int, query_id: int, query: np.ndarray, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best rows of a block for a query whose products may pass what doubles hold exactly.

    Scores are ranked as they are; one beyond 64 bits is returned as the nearest 64-bit integer.
    """
    query = [int(x) for x in query]
    found = [
        (-sum(a * int(b) for a, b in zip(query, vector, strict=True)), vec_id)
        for vec_id, place, vector in zip(rows["vec_id"], rows["row"], rows["whole"], strict=True)
        if place != row
    ]
    best = sorted(found)[:k]
    scores = [min(max(-score, -(2**63)), 2**63 - 1) for score, _ in best]
    return pd.DataFrame({"query_row": row, "query_id": query_id, "vec_id": [i for _, i in best], "score": np.array(scores, np.int64)})


def top_k(vectors: DataFrame, is_query: Column, k: int = K, block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """Each query's ``k`` highest integer inner products with all other rows.

    ``vectors`` has ``vec_id`` and ``embedding``; rows for which ``is_query``
    holds are the queries. Returns ``query_id, rank, vec_id, score``, with ties
    to the smaller id and fewer ranks when there are fewer candidates. Rows with
    a null id or a null or non-finite component take no part; vectors of
    different lengths are not compared. Repeated rows are separate candidates.

    Rows and queries are dealt into blocks of bounded size, and one task compares
    one block of each. Every task returns at most ``k`` rows per query.
    """
    folder = run_folder(vectors.sparkSession, "top-k")
    rows = staged(
        vectors.select(
            "vec_id", whole_vector("embedding").alias("whole"), is_query.alias("asks"), F.monotonically_increasing_id().alias("row")
        ).where("vec_id is not null and whole is not null"),
        folder,
        "vectors",
    )
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = total // block_rows + 1, asking // query_rows + 1
    dealt = F.xxhash64("row")
    every_group, every_block = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (groups, blocks))
    columns = ["vec_id", "row", "whole"]
    block = rows.select(
        *columns, F.lit(False).alias("asks"), F.pmod(dealt, F.lit(blocks)).cast("int").alias("block"), every_group.alias("group")
    )
    asks = rows.where("asks").select(
        *columns, "asks", every_block.alias("block"), F.pmod(dealt, F.lit(groups)).cast("int").alias("group")
    )
    found = block.unionByName(asks).groupBy("block", "group").applyInPandas(_best(k), RESULT)
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all ``embeddings`` for every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return top_k(vectors, F.col("vec_id") % 50 == 0)
