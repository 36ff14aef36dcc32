"""Exact top-k search by inner product over a vector-approximation file.

Vectors become integers, and each block of them is kept in two forms: exact, and
as one small cell number per component. A query first scans the cells, which bound its score with
every vector from above and below. It then reads exact vectors in the order of their upper
bounds, until the k-th best score read exceeds the bounds of all that are left.
Blocks of queries meet blocks of candidates in separate groups of bounded size, and each
returns at most k rows a query for the final ranking.

Nulls and edge cases: a vector that is null or holds a null or non-finite component takes no part,
nor does a row without id. Only vectors of equal length are compared. Rows that repeat a query's id
are never its candidates; a repeated id is one query, with its smallest vector. Ties
go to the smaller id. Exact scores must stay below 2**62.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orewatch.llm.tables import materialize, read

SCALE = 1024
BLOCK = 16384
CELLS = 64


def integer_vectors(rows: DataFrame) -> DataFrame:
    """vec_id and the embedding as whole multiples of 1/1024, without unusable vectors."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")).cast("long"))
    return rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~odd).select("vec_id", scaled.alias("vector"))


class ApproximationFile:
    """Exact integer vectors with the cell of each component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.low = vectors.min(0, initial=0).astype(float)
        self.width = np.maximum((vectors.max(0, initial=0) - self.low) / CELLS, 1e-9)
        self.cells = np.minimum((vectors - self.low) / self.width, CELLS - 1).astype(np.uint8)

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best (score, id) of all vectors but the query's own."""
        middle = self.cells @ (query * self.width) + query @ (self.low + self.width / 2)
        slack = np.abs(query) @ self.width / 2 + 1 + 1e-9 * np.abs(middle).max(initial=0)
        middle[self.ids == query_id] = -np.inf
        if len(middle) > k:  # the k-th best lower bound rules out most vectors
            possible = np.flatnonzero(middle + slack >= np.partition(middle, -k)[-k] - slack)
        else:
            possible = np.arange(len(middle))
        possible = possible[np.argsort(-middle[possible], kind="stable")]
        possible = possible[middle[possible] > -np.inf]
        best: list[tuple[int, int]] = []
        for first in range(0, len(possible), 4 * k):
            if len(best) == k and middle[possible[first]] + slack < -best[-1][0]:
                break
            rows = possible[first:first + 4 * k]
            scores = self.vectors[rows] @ query
            best = sorted([*best, *zip((-scores).tolist(), self.ids[rows].tolist())])[:k]
        return [(-score, vec_id) for score, vec_id in best]


def nearest(rows: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """Each query's k best rows: query_id, rank, vec_id, score."""
    vectors = materialize(integer_vectors(rows))
    queries = vectors.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks, query_blocks = 1 + vectors.count() // BLOCK, 1 + vectors.where(is_query).count() // BLOCK
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    length = F.size("vector").alias("length")
    stored = vectors.select("*", length, block(blocks).alias("block")).select("*", every(query_blocks).alias("query_block"))
    asked = queries.select("*", length, block(query_blocks).alias("query_block")).select("*", every(blocks).alias("block"))

    def search(candidates: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(wanted):
            file = ApproximationFile(candidates["vec_id"].to_numpy(), np.stack(candidates["vector"].to_numpy()))
            for query_id, query in zip(wanted["vec_id"], wanted["vector"]):
                found += [(query_id, vec_id, score) for score, vec_id in file.search(query_id, np.asarray(query), k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    keys = ["length", "block", "query_block"]
    found = stored.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return nearest(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
