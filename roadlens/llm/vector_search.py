"""Nearest neighbours by cosine through a permutation index.

A vector is represented by the order of its nearest pivots. Blocks of vectors
keep for every pivot a list of its places in their orders. A query adds up the
footrule distance (how far each of its pivots has moved) over the lists of its
own pivots, and the best of a block are ranked
again by their exact cosine. Equal vectors are indexed once, with the smallest
of their ids, so that copies do not crowd out other vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.common import read_table
from roadlens.session import staged

PIVOTS = 128  # a seeded sample of the vectors
PLACES = 96  # nearest pivots kept per vector
RERANKED = 160  # vectors of a block whose cosine is computed, per query
BLOCK_VECTORS = 1024
BLOCK_QUERIES = 2048
NEIGHBOURS = 5


def _usable(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``(id, v)`` in double precision, without vectors that have no direction."""
    v = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    some = F.exists("v", lambda x: x != 0)
    return df.select(F.col(key).alias("id"), v.alias("v")).where(F.col("id").isNotNull() & finite & some)


def _distinct(items: DataFrame, most: int) -> DataFrame:
    """``(id, ids, v)``: every distinct vector once, with its ``most`` smallest ids and the smallest of them."""
    same = Window.partitionBy("h", "v").orderBy("id")
    first = (items.dropDuplicates(["id"]).withColumn("h", F.xxhash64("v"))
             .withColumn("n", F.row_number().over(same)).where(F.col("n") <= most))
    return (first.groupBy("h", "v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
            .select(F.col("ids")[0].alias("id"), "ids", "v"))


class PermutationIndex:
    """The places of every pivot in the orders of one block of unit vectors."""

    def __init__(self, pivots: np.ndarray, vectors: np.ndarray, places: int):
        self.pivots, self.vectors, self.places = pivots, vectors, min(places, len(pivots))
        order = self.order(vectors)
        # A pivot that a vector lacks counts as standing behind its last place.
        self.at = np.full((len(pivots), len(vectors)), self.places, np.int32)
        self.at[order, np.arange(len(vectors))[:, None]] = np.arange(self.places)

    def order(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")[:, :self.places]

    def nearest(self, queries: np.ndarray, reranked: int) -> Iterator[np.ndarray]:
        """For each query the ``reranked`` vectors of least footrule distance, and all that tie with the last of them."""
        n, standing = len(self.vectors), np.arange(self.places, dtype=np.int32)[:, None]
        for own in self.order(queries):
            distance = np.abs(self.at[own] - standing).sum(axis=0)
            if n > reranked:
                yield np.flatnonzero(distance <= np.partition(distance, reranked - 1)[reranked - 1])
            else:
                yield np.arange(n)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding",
                       k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` nearest vectors found.

    The query's own id is no candidate; of equal scores the smaller id comes
    first. Null vectors, null ids, vectors of zeros and those with null or
    non-finite numbers take no part, neither do vectors of another length than
    the query's. Of repeated ids the first row met counts.
    """
    # One id more than asked for, as the query's own may be among them.
    items = staged(_distinct(_usable(vectors, key, vector), k + 1), "vectors")
    asked = staged(_usable(queries, key, vector), "queries")
    counts = items.agg(F.count("*").alias("n")).crossJoin(asked.agg(F.count("*").alias("q"))).first()
    item_blocks, query_blocks = -(-counts["n"] // BLOCK_VECTORS), -(-counts["q"] // BLOCK_QUERIES)
    # The pivots are a bounded sample: the vectors with the smallest hashes.
    pivots = [r["v"] for r in items.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()]

    def block(ids: str, count: int) -> Column:
        return F.pmod(F.xxhash64(ids), F.lit(max(count, 1)))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(count, 1) - 1).cast("long")))

    def search(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        for size in sorted(set(map(len, right["v"]))):
            ours = left[left["v"].map(len) == size]
            theirs = right[right["v"].map(len) == size].drop_duplicates("id")
            if ours.empty:
                continue
            v, q = np.stack(ours["v"]), np.stack(theirs["v"])
            ids, copies, unit = ours["id"].to_numpy(), ours["ids"].to_numpy(), _unit(v)
            near = np.array([p for p in pivots if len(p) == size])
            index = PermutationIndex(_unit(near if len(near) else v[:PIVOTS]), unit, PLACES)
            for query_id, x, some in zip(theirs["id"], _unit(q), index.nearest(_unit(q), RERANKED), strict=True):
                scores = unit[some] @ x
                best = np.lexsort((ids[some], -scores))[:k + 1]
                near_ids = np.concatenate(copies[some[best]])
                near_scores = np.repeat(scores[best], [len(c) for c in copies[some[best]]])
                other = near_ids != query_id
                near_ids, near_scores = near_ids[other], near_scores[other]
                best = np.lexsort((near_ids, -near_scores))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": near_ids[best], "score": near_scores[best]}))
        columns = {"query_id": "int64", "vec_id": "int64", "score": "float64"}
        return pd.concat(found) if found else pd.DataFrame({c: pd.Series(dtype=t) for c, t in columns.items()})

    left = items.select(block("id", item_blocks).alias("b"), every(query_blocks).alias("c"), "id", "ids", "v")
    right = asked.select(every(item_blocks).alias("b"), block("id", query_blocks).alias("c"), "id", "v")
    found = (left.groupBy("b", "c").cogroup(right.groupBy("b", "c"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def neighbour_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding among all others."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))
