"""Connected components of a large graph, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (``a``, ``b``, long).

    The component is its smallest node. Edges may repeat, point either way and
    join a node to itself; nodes joined only to themselves are left out, as are
    edges with a null end.

    Every round hangs each node's larger neighbours on its smallest one, then
    does the same with the smaller neighbours, until only stars are left. The
    number of rounds grows with the logarithm of the longest path. Rounds are
    cut from each other with ``checkpoint``, so a lost executor costs one round.
    """
    now = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a is not null and b is not null and a <> b").distinct())
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        before = state
        both = now.union(now.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        hung = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = hung.groupBy("a").agg(F.min("b").alias("m"))
        now = checkpointed(hung.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            smallest.select("a", "m")).where("a <> b").distinct())
