"""Connected components of a graph that is given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lociform.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node that it is connected to: ``id, component``.

    ``edges`` has the columns ``a, b``, not null. Large and small stars alternate: each node links its
    larger neighbours to the smallest one it knows, then its smaller ones. The number of steps grows
    with the logarithm of the longest path. A node with very many neighbours costs one row for each
    of them, and its smallest neighbour is found before rows are shuffled.
    """
    links = cut_lineage(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _star(both, F.col("b") > F.col("a"))
        links = cut_lineage(_star(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")),
                                  F.lit(True)))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def _star(links: DataFrame, moved) -> DataFrame:
    """Link each node ``a`` and those of its neighbours ``b`` that are ``moved`` to the smallest."""
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("smallest"))
    least = least.withColumn("smallest", F.least("node", "smallest"))
    joined = links.join(least, F.col("a") == F.col("node"))
    linked = joined.where(moved).select(F.col("b").alias("a"), F.col("smallest").alias("b"))
    own = least.select(F.col("node").alias("a"), F.col("smallest").alias("b"))
    return linked.union(own).where("a != b").distinct()
