"""Connected components of a link table, by alternating star contractions.

Each round is two grouped minimums over the links, so no component is ever held in
one place: a component of any size costs one row per node.  Links are dealt by node at
any size, as they grow with the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerprice.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two bigint columns ``a, b``).

    ``component`` is the smallest node reachable, the node itself included.  Links to
    itself and repeated links change nothing; an empty table gives an empty table.
    """
    current = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours of a node move to its smallest neighbour, then smaller ones do.
        large = _star(both).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = _star(large.where("a <> b").distinct())
        small = small.select("b", "low").union(small.select("a", "low")).toDF("a", "b")
        current = materialize(small.where("a <> b").distinct(), "links")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select(F.col("b"), F.col("b")).distinct()
    )


def _star(links: DataFrame) -> DataFrame:
    """``links`` with ``low``: the smallest of a node ``a`` and its neighbours ``b``."""
    lows = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return links.join(lows.hint("merge"), "a")
