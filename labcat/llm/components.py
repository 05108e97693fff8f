"""Connected components of a graph given by its edges, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labcat.session import write_and_read


def _contract(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step; edges point from the larger node to the smaller."""
    both = edges.select("node", "other").union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    large = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    large = large.distinct()
    least = large.groupBy("node").agg(F.min("other").alias("least"))
    small = large.join(least, "node").where("other > least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return small.union(least).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of the edges (columns ``a``, ``b``) that is not the least of its component, with the least one.

    Returns ``node`` and ``component``. Self-loops and repeated edges do not
    matter. Each round is written, so lost executors repeat one round at
    most; the rounds end when nothing changes, after about as many rounds as
    the longest chain has binary digits.
    """
    current = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    current, before = write_and_read(current, "links"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select("node", F.col("other").alias("component"))
        current, before = write_and_read(_contract(current), "links"), state
