"""Connected components of a graph that lies in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlytics.session import ensure_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge, named by the smallest node it is joined to.

    ``edges`` has two long columns ``a`` and ``b`` in any order, repeats included.  Each round
    ties every node's larger neighbours, and then its smaller ones, to the smallest
    of all, until only stars are left.  Minima come from partial aggregates, so a node
    with very many neighbours burdens no single task.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            pairs.join(low, "a").select("a", F.col("low").alias("b"))).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("edge"))
        pairs = small.select("edge.a", "edge.b").where("a <> b").distinct().checkpoint()
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
