"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are treated as documents whose terms are their dimensions, with integer
weights. Blocks of documents keep a forward index (their weights) and, for each
term, the largest and smallest weight. For a query, the sum of the best a block
can give for each term bounds every score in it. Blocks are scored whole, in the
order of their bounds, until the next bound is below the query's kth score.

Blocks of queries meet blocks of documents in a grid: each cell is one task's
work of bounded size and gives k rows a query, and the best of these are merged.

Null vectors and vectors with a null or non-finite component take no part, as
candidates or queries. Vectors of another length than a query's are not scored for
it. Ties go to the smaller id. Candidates that repeat an id are scored one by one, but
a query never finds its own id; queries that repeat an id are one query, with the first
of their vectors in order. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.sources import table_path

BLOCK = 256
#: Rows of one cell of the grid, on the side of the documents and of the queries.
CELL_DOCUMENTS, CELL_QUERIES = 1 << 15, 1 << 12


def scores(queries: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(documents).max(initial=0)) * max(1, queries.shape[-1])
    if most < 2**53:  # every sum is exact in floating point, which is faster
        return (queries.astype(float) @ documents.astype(float).T).astype(np.int64)
    return queries @ documents.T


class BlockIndex:
    """Documents in blocks, each with a forward index and its terms' extremes."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        order = np.lexsort((ids, np.argmax(np.abs(weights), axis=1)))  # like documents share blocks, which tightens bounds
        self.ids, self.weights = ids[order], weights[order]
        starts = np.arange(0, len(ids), BLOCK)
        self.most = np.maximum.reduceat(self.weights, starts, axis=0)
        self.least = np.minimum.reduceat(self.weights, starts, axis=0)

    def search(self, query: int, weights: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents for one query, best first."""
        ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for block in np.argsort(-bounds, kind="stable"):
            if len(best) == k and bounds[block] < best[-1]:
                break
            at = slice(block * BLOCK, (block + 1) * BLOCK)
            own = scores(weights[None], self.weights[at])[0]
            able = self.ids[at] != query
            if len(best) == k:
                able &= own >= best[-1]
            ids, best = np.append(ids, self.ids[at][able]), np.append(best, own[able])
            order = np.lexsort((ids, -best))[:k]
            ids, best = ids[order], best[order]
        return ids, best

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The most that each query can score in each block."""
        return scores(np.maximum(queries, 0), self.most) + scores(np.minimum(queries, 0), self.least)


def exact_top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k best candidates for every query: query_id, rank, vec_id, score.

    vectors: vec_id, weights (array<long>); is_query marks the rows that are queries.
    """
    vectors = vectors.where("vec_id IS NOT NULL AND weights IS NOT NULL")
    sizes = vectors.agg(F.count("*").alias("documents"), F.count_if(is_query).alias("queries")).first()
    columns, rows = 1 + sizes["documents"] // CELL_DOCUMENTS, 1 + sizes["queries"] // CELL_QUERIES

    def deal(df: DataFrame, own: str, number: int, other: str, copies: int) -> DataFrame:
        return df.select("vec_id", "weights", F.pmod(F.xxhash64("vec_id"), F.lit(number)).alias(own), F.explode(F.expr(f"sequence(0L, {copies - 1}L)")).alias(other))

    def search(queries: pd.DataFrame, documents: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple] = []
        for length, asked in queries.groupby(queries["weights"].map(len)):
            there = documents[documents["weights"].map(len) == length]
            if not len(there) or not length:
                out += [(int(q), int(d), 0) for q in asked["vec_id"] for d in sorted(there["vec_id"][there["vec_id"] != q])[:k]]
                continue
            index = BlockIndex(there["vec_id"].to_numpy(), np.stack(there["weights"].to_numpy()))
            weights = np.stack(asked["weights"].to_numpy())
            for query, own, bounds in zip(asked["vec_id"], weights, index.bounds(weights), strict=True):
                out += [(int(query), int(d), int(s)) for d, s in zip(*index.search(query, own, bounds, k), strict=True)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    cell = ["row", "column"]
    asked = vectors.where(is_query).groupBy("vec_id").agg(F.min("weights").alias("weights"))
    queries = deal(asked, "row", rows, "column", columns).groupBy(*cell)
    documents = deal(vectors, "column", columns, "row", rows).groupBy(*cell)
    found = queries.cogroup(documents).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def integer_weights(vector: Column, scale: int = 256) -> Column:
    """Each component times scale, rounded down; null if a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest integer inner product for every fiftieth one."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return exact_top_k(vectors.select("vec_id", integer_weights(F.col("embedding")).alias("weights")), F.col("vec_id") % 50 == 0, 5)
