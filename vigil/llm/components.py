"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import store


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours (``both_ways``: the larger ones only) and itself to its smallest neighbour.

    A node may be the smaller end of very many links, so there the smallest neighbours are found
    first and joined back, which spreads one node's links over many tasks.  It is the larger end of
    few: each round leaves a node at most as many as it had neighbours at the start.
    """
    if both_ways:
        links = links.union(links.select("b", "a"))
        near = store(links.groupBy("a").agg(F.least("a", F.min("b")).alias("least")))
        joined = links.join(near, "a")
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    rows = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"), F.collect_set("b").alias("near"))
    return rows.select(F.explode(F.concat("near", F.array("a"))).alias("a"), F.col("least").alias("b"))


def components(links: DataFrame, most_rounds: int = 100) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link.

    ``links`` has two long columns; direction and repeats do not matter.  Each round links nodes to
    the smallest node of their surroundings, first among larger neighbours, then among smaller ones,
    until the graph is made of stars; the number of rounds grows with the logarithm of its size.
    """
    a, b = links.columns
    now = store(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct())
    sums = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    state = sums(now)
    for _ in range(most_rounds):
        now = store(_to_smallest(_to_smallest(now, True).where("a <> b").distinct(), False).where("a <> b").distinct())
        before, state = state, sums(now)
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
    raise RuntimeError(f"the links did not settle in {most_rounds} rounds")
