"""Connected components of an undirected edge table by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import cut_lineage

ROWS_PER_PARTITION = 500_000


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(vertex, component)`` for every vertex of ``edges``; component = smallest vertex.

    Each round every vertex joins the one with the least hash among itself and
    its neighbours, and edges then run between the vertices that were joined.
    A star is done after two rounds and a chain shrinks by a constant share a
    round, so the rounds grow with the logarithm of the graph's size. The
    choice is a grouped minimum, combined before the shuffle, so a vertex with
    many edges is no burden. Every round is checkpointed to the session's
    checkpoint folder, which survives lost executors; a small graph keeps few
    partitions, as each round would otherwise write a file for every one.
    """
    a, b = F.col(src), F.col(dst)
    both = F.array(F.struct(a.alias("a"), b.alias("b")), F.struct(b.alias("a"), a.alias("b")))
    left = cut_lineage(edges.select(F.inline(both)).distinct())
    partitions = 1 + left.count() // ROWS_PER_PARTITION
    left = left.coalesce(partitions)

    def kept(rows: DataFrame) -> DataFrame:
        return cut_lineage(rows.coalesce(partitions))

    joined = []
    while not left.isEmpty():
        least = F.min_by("b", F.xxhash64("b"))
        choice = kept(left.groupBy("a").agg(least.alias("to"))
                             .select("a", F.when(F.xxhash64("to") < F.xxhash64("a"), F.col("to"))
                                     .otherwise(F.col("a")).alias("to")))
        joined.append(choice)
        left = kept(left.join(choice.withColumnRenamed("to", "to_a"), "a")
                           .join(choice.select(F.col("a").alias("b"), F.col("to").alias("to_b")), "b")
                           .where(F.col("to_a") != F.col("to_b"))
                           .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct())
    if not joined:
        return left.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    ends = joined.pop()
    while joined:
        later = ends.select(F.col("a").alias("to"), F.col("to").alias("end"))
        ends = joined.pop().join(later, "to", "left").select("a", F.coalesce("end", "to").alias("to"))
    ends = kept(ends)
    names = kept(ends.groupBy("to").agg(F.min("a").alias("component")))
    return ends.join(names, "to").select(F.col("a").alias("vertex"), "component")
