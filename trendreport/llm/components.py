"""Connected components of a link table, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node ``a`` to the smallest of them (or to ``a``, if it is smaller)."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("to"))
    moved = links.join(smallest, "a")
    moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b")) if larger_only else \
        moved.select(F.col("b").alias("a"), F.col("to").alias("b")).union(smallest.select("a", F.col("to").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of ``links(a, b)`` that is not the smallest of its component: ``node``, and ``component``, the smallest.

    Every round links each node's neighbours to the smallest one, first the larger neighbours and then the smaller
    ones, until all components are stars. The number of rounds grows with the logarithm of the longest chain. Each
    round is checkpointed, so a lost executor costs no more than one round.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = links.checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both_ways = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _to_smallest(_to_smallest(both_ways, larger_only=True), larger_only=False).checkpoint()
